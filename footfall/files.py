"""Utilities for small control files on any file system accessible to the Spark session."""

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Resolve ``name`` against this directory. Fully qualified URIs are returned unchanged."""
        return name if re.match(r"[\w+.-]+:/", name) else f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        return self._fs.makeQualified(self._to_path(self.path)).toString()

    def has(self, name: str) -> bool:
        path = self._to_path(self.child(name))
        return path.getFileSystem(self._fs.getConf()).exists(path)

    def bytes_in(self, name: str) -> int:
        path = self._to_path(self.child(name))
        return (
            path.getFileSystem(self._fs.getConf()).getContentSummary(path).getLength()
        )

    def names_in(self, name: str) -> list[str]:
        entries = (
            self._fs.listStatus(self._to_path(self.child(name)))
            if self.has(name)
            else []
        )
        return [entry.getPath().getName() for entry in entries]

    def require_replaceable(self) -> None:
        """Raise ``FileExistsError`` if overwriting this path would delete anything other than Spark output."""

        def count_matches(pattern: str) -> int:
            return len(
                self._fs.globStatus(self._to_path(f"{escaped_path}/{pattern}")) or []
            )

        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)
        if self._fs.isFile(self._to_path(self.path)) or count_matches(
            "*"
        ) > count_matches("{part-*,.*.crc,_SUCCESS,_temporary}"):
            raise FileExistsError(
                f"{self.path} holds other files than an earlier result, so it is not replaced"
            )

    def read(self, name: str) -> str:
        stream = self._fs.open(self._to_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Write a new file atomically. An existing file is never overwritten."""
        temp_path = self._to_path(self.child(f".draft-{uuid.uuid4().hex}"))
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(
            temp_path, self._to_path(self.child(name))
        ):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self.child(name))


class TemporaryFolder(Folder):
    """A temporary directory created under ``parent`` and deleted when Spark exits, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/footfall-{uuid.uuid4().hex}")
        self._made = self._to_path(self.path)
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def remove_part(self, name: str) -> None:
        """Recursively delete a file or subdirectory within this directory."""
        if not re.fullmatch(r"[\w-]+(/[\w-]+)*", name):
            raise ValueError(f"{name!r} does not name a part of {self.path}")
        self._fs.delete(self._to_path(self.child(name)), True)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._made)
        self._fs.delete(self._made, True)
