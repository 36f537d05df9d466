import re

import pytest
from pyspark.sql.functions import spark_partition_id

from footfall.jobs import load
from footfall.operators.enrichment import gazetteer_lookup
from footfall.plans.warehouse import table_scan
from footfall.sources.database import Database
from tests.support import assert_same_rows, at, make_df, collect_tuples

CITIES = [(5, "Alba", "Avaria", None), (9, "Brno", "Avaria", 0)]
MUSEUMS = [(40, "Salt", 100, 2024, 5), (41, "Orphan", 1, 2024, 777)]
RECORDS = [
    (1, "Salt", "Alba", "Avaria", 999, 2024, 50),
    (2, None, "Eger", "Avaria", 5, 2024, None),
    (3, "Ink", "Eger", "Avaria", 6, 2024, 70),
    (4, "Ink", "Eger", "Avaria", 7, 2024, 70),
    (5, "Ink", "eger", "Avaria", 8, 2024, 80),
    (6, "Lost", None, "Avaria", 9, 2024, 90),
]
LOADED_CITIES = [*CITIES, (10, "Eger", "Avaria", None), (11, "eger", "Avaria", 80)]
LOADED_MUSEUMS = [*MUSEUMS, (42, "Ink", 6, 2024, 10), (43, "Ink", 8, 2024, 11)]


def delivery(spark, records, hour=0):
    return make_df(
        spark,
        [(row_ord, 1, at(hour), *record) for row_ord, *record in records],
        "enriched_rows",
    )


def raise_connection_error(*_):
    raise ConnectionError("The job is gone")


def test_database_round_trip_with_batched_commits_balances_partitions_across_id_gaps(
    spark, monkeypatch
):
    monkeypatch.setattr("footfall.sources.database.ROWS_PER_COMMIT", 5)
    database = Database.from_session(spark)
    ids = [(n,) for n in [-(2**63), *range(78), 2**63 - 1]]
    database.execute('CREATE TABLE numbers ("id" BIGINT PRIMARY KEY)')
    database.append("numbers", make_df(spark, ids, "id bigint"))
    assert_same_rows(database.read("numbers"), ids)
    assert {
        row[1]
        for row in database.read("numbers")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    } == {10}
