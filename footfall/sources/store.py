"""Versioned Parquet tables with atomic multi-table commits.

Every write goes to a new folder. A numbered manifest under ``_versions`` then lists the folders
that make up each table, and readers use only the latest manifest. A job that fails before committing
therefore has no visible effect, and a running query keeps reading its snapshot. Only one writer at
a time is supported; a commit fails if another writer has committed first.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.files import Folder
from footfall.operators.frames import empty_table, union_all

# ``gather`` compacts a table once it has more than this many folders.
MAX_FOLDERS = 12


class Layout(NamedTuple):
    """Partition and sort columns for a table's files, which enable partition pruning and data skipping."""

    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()


class TableStore:
    """Versioned store for the tables declared in ``schemas``, under a single root location."""

    layouts: Mapping[str, Layout] = {}

    def __init__(self, spark: SparkSession, location: str, schemas: Mapping[str, str]):
        self.spark = spark
        self.schemas = schemas
        self.folder = Folder(spark, location)

    def version(self) -> int:
        """Return the number of commits so far, using binary search to avoid listing a long history."""
        upper_bound = 1
        while self.folder.has(_version_file_path(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda n: not self.folder.has(_version_file_path(n)),
        )

    def begin(self) -> "Change":
        version = self.version()
        manifest = (
            json.loads(self.folder.read(_version_file_path(version))) if version else {}
        )
        return Change(
            self, version, manifest.get("tables", {}), manifest.get("notes", {})
        )

    def read(self, table: str) -> DataFrame:
        """Read the table's latest committed snapshot, or return an empty DataFrame if there is none."""
        return self.begin().read(table)

    def holds(self, *tables: str) -> bool:
        """Return whether all the given tables have been committed and all their folders still exist."""
        folders = self.begin().folders
        return all(
            table in folders and all(map(self.folder.has, folders[table]))
            for table in tables
        )

    def compact(self) -> None:
        """Compact each table that spans multiple folders into a single folder."""
        change = self.begin()
        for table in self.schemas:
            if len(change.folders.get(table, [])) > 1:
                change.replace(table, change.read(table))
        change.commit()

    def unused_folders(self) -> list[str]:
        """List the orphaned folders left by interrupted jobs and table overwrites.

        They are not deleted automatically, because only the owner knows when no job or older query still uses them.
        """
        referenced = {
            folder for folders in self.begin().folders.values() for folder in folders
        }
        existing = (
            f"{table}/{name}"
            for table in self.schemas
            for name in self.folder.names_in(table)
        )
        return sorted(
            self.folder.child(folder) for folder in existing if folder not in referenced
        )


class Change:
    """A transaction on one version of a store. Its writes become visible to others only after ``commit``.

    ``notes`` holds small metadata values committed with the tables, such as a stream's last batch id.
    """

    def __init__(
        self,
        store: TableStore,
        version: int,
        folders: dict[str, list[str]],
        notes: dict,
    ):
        self.store = store
        self.version = version
        self.folders = folders
        self.notes = notes

    def read(self, table: str) -> DataFrame:
        """Read the table, including this transaction's uncommitted writes."""
        return self._scan(table, self.folders.get(table, []))

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df``, conformed to the table's schema, and return a DataFrame that reads only the new rows."""
        folder = self.new_folder(table)
        df = df.to(StructType.fromDDL(self.store.schemas[table]))
        partition_by, sort_by = self.store.layouts.get(table, Layout())
        df = df.sortWithinPartitions(*partition_by, *sort_by) if sort_by else df
        df.write.partitionBy(*partition_by).parquet(self.store.folder.child(folder))
        self.folders.setdefault(table, []).append(folder)
        return self._scan(table, [folder])

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self.folders[table] = []
        return self.append(table, df)

    def link(self, table: str, path: str) -> None:
        """Register an existing Parquet file or folder in the table without copying it. It is never modified."""
        self.folders.setdefault(table, []).append(Folder(self.store.spark, path).uri)

    def gather(self, table: str) -> None:
        """Compact the table's newest folders if it has more than ``MAX_FOLDERS``.

        An older folder is included only if it does not exceed their total size, so large folders are rarely rewritten.
        """
        folders = self.folders.get(table, [])
        if len(folders) > MAX_FOLDERS:
            to_compact = [folders.pop(), folders.pop()]
            total_bytes = sum(map(self.store.folder.bytes_in, to_compact))
            while (
                folders
                and (folder_bytes := self.store.folder.bytes_in(folders[-1]))
                <= total_bytes
            ):
                to_compact.append(folders.pop())
                total_bytes += folder_bytes
            self.append(table, self._scan(table, to_compact))

    def new_folder(self, prefix: str) -> str:
        """Generate a unique folder path, relative to the store's location."""
        return f"{prefix}/{self.version + 1:08d}-{uuid.uuid4().hex}"

    def commit(self) -> None:
        manifest = {"tables": self.folders, "notes": self.notes}
        self.store.folder.publish(
            _version_file_path(self.version + 1), json.dumps(manifest, indent=1)
        )
        self.version += 1

    def _scan(self, table: str, folders: list[str]) -> DataFrame:
        spark = self.store.spark
        schema = self.store.schemas[table]
        if not folders:
            return empty_table(spark, schema)
        paths = list(map(self.store.folder.child, folders))
        if not self.store.layouts.get(table, Layout()).partition_by:
            return spark.read.schema(schema).parquet(*paths)
        # Partition discovery does not support multiple root paths in a single scan.
        scans = (spark.read.schema(schema).parquet(path) for path in paths)
        return union_all(scans).select(*StructType.fromDDL(schema).names)


def _version_file_path(version: int) -> str:
    return f"_versions/{version:08d}.json"
