"""Intermediate results, kept where the loss of an executor cannot take them along."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from footfall.files import TemporaryFolder
from footfall.session import ARROW_BATCH_SETTINGS, fallback_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in the cluster's shared checkpoint folder.

    What is written there lasts until the enclosing ``scratch_scope`` ends, or else the application.
    """
    folder = _scope_folder.get() or _get_application_folder(spark)
    return folder.child(f"{label}-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession, keep: bool = False) -> Iterator[TemporaryFolder]:
    """Remove the scratch tables made within when it ends, so that a long-running job does not pile them up.

    With ``keep`` they stay until the caller removes the folder that this yields, or the enclosing scope ends.
    """
    folder = TemporaryFolder(
        spark, (_scope_folder.get() or _get_application_folder(spark)).path
    )
    outer = _scope_folder.set(folder)
    try:
        yield folder
    finally:
        _scope_folder.reset(outer)
        if not keep:
            folder.remove()


def materialize(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Compute ``rows`` once, as a scratch table, and return its reader. ``options`` go to the Parquet writer.

    This cuts the lineage as a checkpoint does. Unlike a checkpoint, the table can be read column by
    column, and it tells the optimizer its true size.
    """
    return _write_scratch_table(rows, scratch_path(rows.sparkSession, label), options)


def materialize_result(
    spark: SparkSession, label: str, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Keep what ``steps`` returns as a scratch table, and remove the scratch tables made on the way."""
    path = scratch_path(spark, label)
    with scratch_scope(spark):
        return _write_scratch_table(steps(), path, {})


def leaves_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Run an operator whose first argument is a DataFrame through ``materialize_result``."""

    @wraps(operator)
    def run(rows: DataFrame, *arguments, **options) -> DataFrame:
        return materialize_result(
            rows.sparkSession,
            operator.__name__,
            lambda: operator(rows, *arguments, **options),
        )

    return run


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep ``rows`` on the executors during a series of passes. Lost parts are computed again."""
    kept_by_caller = rows.is_cached
    try:
        yield rows if kept_by_caller else rows.persist()
    finally:
        if not kept_by_caller:
            rows.unpersist()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _write_scratch_table(
    rows: DataFrame, path: str, options: dict[str, str]
) -> DataFrame:
    """Nothing reads the shuffle files behind a written table again, so they go, unless the session says otherwise."""
    with fallback_settings(
        rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS | ARROW_BATCH_SETTINGS
    ):
        rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    shared = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared:
        if not is_local_mode(spark):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        shared = tempfile.gettempdir()
    key = (spark.sparkContext.applicationId, shared)
    if key not in _application_folders:
        _application_folders[key] = TemporaryFolder(spark, shared)
    return _application_folders[key]
