"""Shared file source and exactly-once sink for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.scratch import is_local_mode, scratch_scope
from footfall.sources.schemas import SCHEMAS
from footfall.sources.store import Change, TableStore

# Late rows are never dropped, so state is unbounded. Keep it on disk in RocksDB and upload only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The state row count is only used for progress metrics and costs an extra lookup for every new id.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# An update table is compacted to its current rows once it has this many folders.
MAX_UPDATE_FOLDERS = 16

# A backlog is processed in micro-batches of about this size, so an interruption loses at most one batch of work.
MAX_BATCH_BYTES = 2**33

_query_start_lock = Lock()


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from an input folder into a table store.

    Each micro-batch is committed atomically with its batch id. Writes are therefore idempotent: a batch that
    Spark replays after a restart is applied only if it has not been committed yet.
    """

    source_table: str
    output_mode = "append"

    def __init__(self, store: TableStore):
        self.store = store

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return stream_df

    @abstractmethod
    def write(self, change: Change, batch_df: DataFrame) -> None:
        """Write one micro-batch of ``transform``'s output."""

    def start(
        self,
        inbox: str,
        interval: str | None = None,
        max_batch_bytes: int = MAX_BATCH_BYTES,
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``. Without one, process the available files and stop."""
        spark = self.store.spark
        reader = spark.readStream.schema(SCHEMAS[self.source_table]).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        writer = (
            self.transform(reader.parquet(inbox))
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                self.store.folder.child(f"_checkpoints/{type(self).__name__}"),
            )
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self._commit_once)
        )
        settings = dict(STATE_SETTINGS)
        if is_local_mode(spark):
            # Each shuffle partition has its own state store, and Spark's default of 200 overloads a single machine.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        with _apply_default_settings(spark, settings):
            return writer.start()

    def catch_up(self, inbox: str) -> None:
        """Process the files that have arrived since the last run."""
        self.start(inbox).awaitTermination()

    def _commit_once(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.store.spark
        last_batch_key = (
            f"stream {spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        )
        change = self.store.begin()
        if batch_id <= change.notes.get(last_batch_key, -1):
            # The output is already committed, but the batch must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(spark):
            self.write(change, batch_df)
        change.notes[last_batch_key] = batch_id
        change.commit()


def append_updates(
    change: Change,
    table: str,
    updates: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Append to a merge-on-read table whose readers apply ``merge_fn``, avoiding a full rewrite on every batch."""
    change.append(table, updates)
    if len(change.folders[table]) >= MAX_UPDATE_FOLDERS:
        change.replace(table, merge_fn(change.read(table)))


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session settings while a query starts and copies the configuration."""
    with _query_start_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
