"""Test helpers for building small tables and comparing results."""

import math
import random
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from threading import Event, Thread

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.sources.schemas import SCHEMAS

# Disable auto-broadcast and partition coalescing, so joins are salted and groups span several range partitions.
LARGE_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def losing_outputs(spark):
    """Simulate executor loss by dropping shuffle outputs and cached blocks at random intervals."""
    env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()
    rng = random.Random(0)

    def drop_outputs():
        while not stop_event.wait(rng.uniform(0.3, 2.5)):
            env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
            for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                env.blockManager().removeRdd(rdd_id)

    thread = Thread(target=drop_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def at(hours: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema: str):
    """Create a DataFrame from tuples. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_tables(data_dir: Path, **tables) -> str:
    """Write every input table as Parquet and return the directory path. Tables not passed in are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(table_name, []), schema),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_stored_rows(data_dir, table_name: str) -> list[tuple]:
    return collect_tuples(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def run_sql(statement: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(statement))


def collect_tuples(result) -> list[tuple]:
    """Collect the rows of a DataFrame, an Arrow table or any iterable as tuples."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected, tolerance: float = 1e-7) -> None:
    """Assert that the rows match in any order, comparing floats within a relative or absolute tolerance."""

    def sort_key(row):
        exact_values = [
            value for value in row if value is not None and not isinstance(value, float)
        ]
        return (
            repr(exact_values),
            [value is None for value in row],
            [value for value in row if isinstance(value, float)],
        )

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b and type(a) is type(b)

    actual = sorted(collect_tuples(actual), key=sort_key)
    expected = sorted(collect_tuples(expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows should be {len(expected)}"


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
