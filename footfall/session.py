"""Spark session setup with tuned defaults. The jobs also run in any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Limit the Arrow batch size because a Python worker holds several copies of each batch of pages or text.
ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**23)}

SETTINGS = {
    **ARROW_BATCH_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Repeated passes and micro-batches reuse more generated classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("footfall").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any ``settings`` not already set on the session, and unset them on exit."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in missing_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
