"""Test the Bloom filter that prunes stored rows before the shuffle during a load."""

import pytest

from footfall.operators import loading
from footfall.scratch import materialize
from tests.support import assert_same_rows


@pytest.fixture
def stored(spark):
    columns = (
        "id",
        "concat('Museum ', id div 2) AS name",
        "int(2023 + id % 2) AS year",
        "'own' AS _block0",
    )
    return spark.range(200_000).selectExpr(*columns)


@pytest.fixture
def wanted(spark):
    """Return lookup keys with a hot key (a third of the rows), some null names and a wider year type than `stored`."""
    name_expr = "CASE WHEN id % 3 = 0 THEN 'Museum 7' WHEN id % 50 > 0 THEN concat('Museum ', id * 7) END AS name"
    return spark.range(15_000).selectExpr(name_expr, "2024L AS year")


def measure_false_positive_rate(filtered_df, stored_df, keys_df) -> float:
    """Return the filter's false positive rate, asserting that every matching row is retained exactly once."""
    matching_df = stored_df.join(keys_df, keys_df.columns, "left_semi")
    assert_same_rows(
        filtered_df.join(keys_df, keys_df.columns, "left_semi"), matching_df
    )
    n_matching = matching_df.count()
    assert n_matching > 9000 and filtered_df.columns == stored_df.columns
    return (filtered_df.count() - n_matching) / (stored_df.count() - n_matching)


def test_large_batch_prunes_stored_museums_and_adds_only_new_rows(
    spark, large_cluster, monkeypatch
):
    museum_exprs = (
        "concat('Museum ', id) AS name",
        "5L AS visitors_count",
        "2024 AS visitors_year",
    )
    cities_df = spark.range(5000).selectExpr(
        "id", "concat('City ', id) AS name", "'Land' AS country", "9L AS population"
    )
    museums_df = spark.range(100_000).selectExpr(
        "id", *museum_exprs, "id % 100 AS city_id"
    )
    location_exprs = "concat('City ', id % 100) AS city", "'Land' AS country"
    batch_df = materialize(
        spark.range(98_000, 101_000).selectExpr(
            "id AS row_ord", *museum_exprs, *location_exprs
        ),
        "records",
    )
    candidate_counts = []
    original_absent = loading._absent
    monkeypatch.setattr(
        loading,
        "_absent",
        lambda *args: candidate_counts.append(args[1].count())
        or original_absent(*args),
    )
    new_museums_df = loading.new_museums(batch_df, cities_df, museums_df).rows.select(
        "id", "name", "city_id"
    )
    assert_same_rows(
        new_museums_df, [(n, f"Museum {n}", n % 100) for n in range(100_000, 101_000)]
    )
    assert 2000 <= candidate_counts[0] < 3500
