"""Tests for detecting museums with conflicting visitor counts, with and without pre-aggregation before the shuffle."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from footfall.operators import profiling
from footfall.operators.profiling import conflicting_counts
from tests.support import assert_same_rows, make_df, get_executed_plan

LISTING_SCHEMA = "row_ord bigint, page_title string, name string, city string, country string, visitors_count bigint"


def conflicting_counts_reference(rows):
    listings_by_museum = defaultdict(list)
    for row_ord, page, *museum_key, count in rows:
        if None not in museum_key:
            listings_by_museum[tuple(museum_key)].append((row_ord, page, count))
    for museum_key, listings in listings_by_museum.items():
        pages_by_count = defaultdict(set)
        for _, page, count in listings:
            pages_by_count[count] |= {page} - {None}
        first_listing = min(
            ((row_ord, count) for row_ord, _, count in listings if row_ord is not None),
            default=(None, None),
        )
        consensus = min(
            pages_by_count, key=lambda count: (-len(pages_by_count[count]), count)
        )
        if len(pages_by_count) > 1:
            yield *museum_key, len(listings), len(pages_by_count), min(
                pages_by_count
            ), max(pages_by_count), first_listing[1], consensus, len(
                pages_by_count[consensus]
            )


def make_listings(names):
    rng = random.Random(1)
    return [
        (n, f"page {rng.randrange(500)}", name, "Alba", "K", rng.randrange(3))
        for n, name in enumerate(names)
    ]


@pytest.fixture
def uncombined(monkeypatch):
    """Capture the listings that each call shuffles without pre-aggregation."""
    captured_dfs = []
    original_ranked_listings = profiling._ranked_listings

    def ranked_listings_spy(listings_df):
        captured_dfs.append(listings_df)
        return original_ranked_listings(listings_df)

    monkeypatch.setattr(profiling, "_ranked_listings", ranked_listings_spy)
    return captured_dfs


def test_unskewed_listings_are_shuffled_and_sorted_once(spark):
    rows = make_listings(f"museum {n // 2}" for n in range(30_000))
    conflicts_df = conflicting_counts(make_df(spark, rows, LISTING_SCHEMA))
    plan = get_executed_plan(conflicts_df)
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)
    assert_same_rows(conflicts_df, conflicting_counts_reference(rows))


def test_only_hot_keys_are_preaggregated(spark, uncombined):
    rows = make_listings(f"museum {n // 2}" if n % 5 else "hot" for n in range(30_000))
    assert_same_rows(
        conflicting_counts(make_df(spark, rows, LISTING_SCHEMA)),
        conflicting_counts_reference(rows),
    )
    assert (
        uncombined[0].count() == 24_000
        and uncombined[0].where("name = 'hot'").isEmpty()
    )


def test_heavily_duplicated_listings_are_preaggregated(spark, uncombined):
    rows = [
        row
        for row in make_listings(f"museum {n // 2}" for n in range(10_000))
        for _ in range(4)
    ]
    rows = [(n, *listing) for n, (_, *listing) in enumerate(rows)]
    assert_same_rows(
        conflicting_counts(make_df(spark, rows, LISTING_SCHEMA)),
        conflicting_counts_reference(rows),
    )
    assert uncombined[0].isEmpty()


@pytest.mark.parametrize("combine", [False, True])
def test_handles_nulls_duplicates_and_ties_with_and_without_preaggregation(
    spark, monkeypatch, combine
):
    monkeypatch.setattr(profiling, "_worth_combining", lambda listings_df: lit(combine))
    rng = random.Random(2)
    names = [None, "", *(f"museum {n}" for n in range(40))]
    column_values = (
        [None, "", "P", "Q"],
        names,
        [None, "Alba", "alba"],
        [None, "K", "K"],
        [1, 2, 3],
    )
    rows = [
        (rng.choice([None, n]), *map(rng.choice, column_values)) for n in range(600)
    ]
    rows += [
        *rows[:200],
        (None, None, "unplaced", "Alba", "K", 2),
        (None, None, "unplaced", "Alba", "K", 1),
    ]
    expected = list(conflicting_counts_reference(rows))
    assert ("unplaced", "Alba", "K", 2, 2, 1, 2, None, 1, 0) in expected
    assert_same_rows(conflicting_counts(make_df(spark, rows, LISTING_SCHEMA)), expected)


def test_no_listings(spark):
    assert conflicting_counts(make_df(spark, [], LISTING_SCHEMA)).collect() == []
