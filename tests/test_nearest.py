import random

import pytest

from footfall.operators import nearest
from footfall.operators.nearest import (
    impute_populations_from_nearest,
    nearest_populated,
)
from footfall.plans.populations_sql import NEAREST_POPULATED_PLACE
from footfall.sources.tables import read_table
from tests.support import assert_same_rows, make_df, run_sql, write_tables

# Degrees of arc per metre along a great circle.
DEGREES_PER_METRE = 360 / 40_030_173.6


def gazetteer(places):
    return [
        (place_id, f"P{place_id}", "K", *place) for place_id, place in enumerate(places)
    ]


def test_handles_ties_antimeridian_poles_and_invalid_coordinates(spark):
    places = [
        (None, 0.0, 0.0),
        (10, 0.0, 99.6 * DEGREES_PER_METRE),
        (20, 100.4 * DEGREES_PER_METRE, 0.0),
        (20, -100.1 * DEGREES_PER_METRE, 0.0),
        (99, 0.0, -100.6 * DEGREES_PER_METRE),
        (0, 0.0, 180 - 3 * DEGREES_PER_METRE),
        (5, 0.0, -180 + 4 * DEGREES_PER_METRE),
        (7, 0.0, -180 + 4 * DEGREES_PER_METRE),
        (-1, 90 - 10 * DEGREES_PER_METRE, 0.0),
        (1, 90 - 10 * DEGREES_PER_METRE, 180.0),
        (None, float("nan"), 0.0),
        (None, None, None),
        (10**9, 0.0, 360.0),
    ]
    gazetteer_df = make_df(spark, gazetteer(places), "gazetteer")
    assert_same_rows(
        nearest_populated(gazetteer_df, parts_per_box=2).drop("city", "country"),
        [
            (0, 2, "P2", 20, 100),
            (5, 7, "P7", 7, 7),
            (8, 9, "P9", 1, 20),
            (10, *[None] * 4),
            (11, *[None] * 4),
        ],
    )
    imputed_df = impute_populations_from_nearest(gazetteer_df, max_km=0.02).where(
        "place_id IN (0, 1, 5, 8)"
    )
    assert_same_rows(
        imputed_df.select("place_id", "population"),
        [(0, None), (1, 10), (5, 7), (8, 1)],
    )


@pytest.mark.parametrize(
    "population, found", [(3, (1, "P1", 3, 20_015_087)), (None, (None,) * 4)]
)
def test_handles_antipodal_or_missing_candidate(spark, population, found):
    gazetteer_df = make_df(
        spark, gazetteer([(None, 10.0, 20.0), (population, -10.0, -160.0)]), "gazetteer"
    )
    assert_same_rows(
        nearest_populated(gazetteer_df).where("place_id = 0"), [(0, "P0", "K", *found)]
    )


def test_dense_area_and_distant_query_points_match_brute_force_with_few_visits(
    spark, large_cluster, tmp_path, monkeypatch
):
    rng = random.Random(0)
    visit_counts = []
    materialize = nearest.materialize

    def materialize_spy(df, label):
        materialized_df = materialize(df, label)
        visit_counts.extend([materialized_df.count()] * (label == "visits"))
        return materialized_df

    def jitter(latitude, longitude, spread):
        return latitude + rng.uniform(-spread, spread), longitude + rng.uniform(
            -2 * spread, 2 * spread
        )

    places = [(rng.randint(1, 4), *jitter(45, 7, 0.002)) for _ in range(6000)]
    places += [(rng.randint(1, 4), *jitter(50, 10, 20)) for _ in range(3000)]
    places += [
        (None, *jitter(*rng.choice([(45, 7, 0.003), (0, 0, 90), (-30, 150, 0)])))
        for _ in range(1500)
    ]
    data_dir = write_tables(tmp_path, gazetteer=gazetteer(places))
    monkeypatch.setattr(nearest, "materialize", materialize_spy)
    matches_df = nearest_populated(
        read_table(spark, data_dir, "gazetteer"), parts_per_box=16
    )
    assert_same_rows(matches_df, run_sql(NEAREST_POPULATED_PLACE, data_dir))
    n_query_points = len({place for place in places if place[0] is None})
    n_leaves = 9000 / 16
    assert max(visit_counts) < 0.03 * n_query_points * n_leaves
