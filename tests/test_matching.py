"""Test fuzzy matching, spatial search and connected components against brute-force references."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit, pmod

from footfall.operators import nearby, spelling
from footfall.operators.components import connected_components
from footfall.operators.nearby import surroundings
from footfall.operators.spelling import SHORT_NAME, duplicate_groups, nearest_places
from footfall.scratch import materialize
from tests.support import assert_same_rows, make_df, get_executed_plan, collect_tuples

LETTERS = "abcdefgé東🏛"


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, right in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (left != right))
            )
    return row[-1]


def add_typos(rng, name: str, edits: int) -> str:
    for _ in range(edits):
        position = rng.randrange(len(name) + 1)
        name = (
            name[:position]
            + rng.choice(["", rng.choice(LETTERS)])
            + name[position + rng.randrange(2) :]
        )
    return name


def generate_base_names(rng):
    lengths = [0, 1, 2, 2, 3, 5, 8, *range(SHORT_NAME - 1, SHORT_NAME + 4), 50]
    return ["".join(rng.choices(LETTERS, k=length)) for length in lengths]


def find_connected_components(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


@pytest.fixture
def written(monkeypatch):
    """Count the rows that the searches write to scratch tables, by label."""
    row_counts = Counter()

    def materialize_spy(df, label):
        materialized_df = materialize(df, label)
        row_counts[label] += materialized_df.count()
        return materialized_df

    for module in (nearby, spelling):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    return row_counts


def test_long_names_with_shared_prefix_generate_few_candidates(spark, written):
    rng = random.Random(3)
    names = [
        "sankt johann an der unteren saale "
        + "".join(rng.choices("abcdefghijklmnop", k=9))
        for _ in range(400)
    ]
    expected_ids = {
        add_typos(rng, name, 2): place_id for place_id, name in enumerate(names)
    }
    places_df = make_df(
        spark,
        [(place_id, name, "K", 1, 0.0, 0.0) for place_id, name in enumerate(names)],
        "gazetteer",
    )
    lookup_df = make_df(
        spark,
        [(name, "K") for name in expected_ids],
        "lookup_city string, lookup_country string",
    )
    assert_same_rows(
        nearest_places(lookup_df, places_df).select("lookup_city", "place_id"),
        expected_ids.items(),
    )
    assert written["candidates"] < 3 * len(names)


@pytest.mark.parametrize("stem, is_hot", [("{}", False), ("sankt {}dorf", True)])
def test_remainders_are_shuffled_only_for_hot_blocks(spark, monkeypatch, stem, is_hot):
    plans = {}

    def materialize_spy(df, label):
        plans[label] = get_executed_plan(df)
        return materialize(df, label)

    monkeypatch.setattr(spelling, "materialize", materialize_spy)
    rng = random.Random(5)
    names = [
        stem.format("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=10)))
        for _ in range(10_000)
    ]
    expected_ids = {
        add_typos(rng, name, 2): place_id for place_id, name in enumerate(names[:2000])
    }
    places_df = make_df(
        spark,
        [(place_id, name, "K", 1, 0.0, 0.0) for place_id, name in enumerate(names)],
        "gazetteer",
    )
    lookup_df = make_df(
        spark,
        [(name, "K") for name in expected_ids],
        "lookup_city string, lookup_country string",
    )
    assert_same_rows(
        nearest_places(lookup_df, places_df).select("lookup_city", "place_id"),
        expected_ids.items(),
    )
    assert ("Exchange hashpartitioning(high" in plans["candidates"]) == is_hot


@pytest.mark.parametrize("hot_share", [0, 0.5])
def test_finds_edits_at_any_position_in_hot_and_regular_blocks(
    spark, monkeypatch, hot_share
):
    monkeypatch.setattr(
        spelling, "has_hot_key", lambda df, keys: pmod("block", lit(2)) < 2 * hot_share
    )
    names = [
        "".join(letters)
        for length in range(6)
        for letters in product("a東", repeat=length)
    ]
    lookup_names = [
        "".join(letters)
        for length in range(6)
        for letters in product("ab東", repeat=length)
    ]
    # Give each place its own country so that a better match cannot mask a false negative.
    places = [
        (place_id, name, str(place_id), 1, 0.0, 0.0)
        for place_id, name in enumerate(names)
    ]
    distances = [
        (city, country, edit_distance(city, name))
        for city in lookup_names
        for _, name, country, *_ in places
    ]
    lookup_df = make_df(
        spark,
        [row[:2] for row in distances],
        "lookup_city string, lookup_country string",
    )
    matches_df = nearest_places(lookup_df, make_df(spark, places, "gazetteer")).select(
        "lookup_city", "lookup_country", "edits"
    )
    assert_same_rows(
        matches_df,
        [
            (city, country, edits if edits <= 2 else None)
            for city, country, edits in distances
        ],
    )


def test_preserves_rows_with_null_empty_and_duplicate_names(spark, either_scale):
    places = [
        (1, "Alba", "K", 5),
        (1, "Alba", "K", 5),
        (2, None, "K", 9),
        (3, "Albe", None, 9),
        (4, " ", "K", 1),
    ]
    gazetteer_df = make_df(spark, [(*place, 0.0, 0.0) for place in places], "gazetteer")
    unmatched_keys = [(None, "K"), ("Albi", None), (None, None), ("Albi", "")]
    expected = [(*key, None, None, None, None) for key in unmatched_keys]
    expected += [("Albi", "K", 1, "Alba", 5, 1)] * 2 + [
        ("", "K", 4, " ", 1, 0),
        ("xy", "K", 4, " ", 1, 2),
    ]
    lookup_df = make_df(
        spark,
        [row[:2] for row in expected],
        "lookup_city string, lookup_country string",
    )
    assert_same_rows(nearest_places(lookup_df, gazetteer_df), expected)
    assert nearest_places(lookup_df.limit(0), gazetteer_df.limit(0)).collect() == []


def test_dense_area_materializes_fewer_pairs_than_places(spark, written):
    coords = np.random.default_rng(4).uniform((48.0, 2.0), (48.18, 2.38), (6000, 2))
    lat, lon = np.radians(coords).T
    haversines = (
        np.sin((lat - lat0) / 2) ** 2
        + np.cos(lat) * np.cos(lat0) * np.sin((lon - lon0) / 2) ** 2
        for lat0, lon0 in zip(lat, lon)
    )
    expected = [
        int((haversine <= np.sin(10 / 6371) ** 2).sum()) for haversine in haversines
    ]
    surroundings_df = surroundings(
        make_df(
            spark,
            [(i, None, None, 1, *coord) for i, coord in enumerate(coords.tolist())],
            "gazetteer",
        )
    )
    assert_same_rows(
        surroundings_df.select("place_id", "n_places"), enumerate(expected)
    )
    assert written["pairs"] < len(coords) / 2


def test_nearest_places_matches_brute_force_within_two_edits(spark, either_scale):
    rng = random.Random(8)
    names = generate_base_names(rng)
    places = [
        (
            i,
            add_typos(rng, rng.choice(names), rng.randrange(3)).upper(),
            rng.choice("KKL"),
            rng.randrange(4),
            0.0,
            0.0,
        )
        for i in range(90)
    ]
    lookup_keys = {
        (
            add_typos(rng, rng.choice(places)[1].lower(), rng.randrange(1, 5)),
            rng.choice("kkl"),
        )
        for _ in range(200)
    }
    expected = []
    for city, country in lookup_keys:
        edits, _, *best_match = min(
            (edit_distance(city, name.lower()), -population, place_id, name, population)
            for place_id, name, place_country, population, _, _ in places
            if population and place_country.lower() == country
        )
        expected.append(
            (city, country, *((*best_match, edits) if edits <= 2 else [None] * 4))
        )
    lookup_df = make_df(spark, lookup_keys, "lookup_city string, lookup_country string")
    assert_same_rows(
        nearest_places(lookup_df, make_df(spark, places, "gazetteer")), expected
    )


def test_duplicate_groups_match_brute_force_within_one_edit(spark, either_scale):
    rng = random.Random(9)
    names = generate_base_names(rng)
    for _ in range(250):
        names.append(add_typos(rng, rng.choice(names), rng.choice([1, 1, 2])))
    museums = [
        (10**15 - 7 * i, name, 1, 2024, rng.choice([1, 1, 1, 2]))
        for i, name in enumerate(names)
    ]
    edges = [
        (a, b)
        for a in museums
        for b in museums
        if a < b
        and a[4] == b[4]
        and abs(len(a[1]) - len(b[1])) <= 1
        and edit_distance(a[1], b[1]) <= 1
    ]
    expected = [
        (row[0], min(group)[0], len({member[1] for member in group}))
        for row, group in find_connected_components(museums, edges).items()
    ]
    assert_same_rows(duplicate_groups(make_df(spark, museums, "museums")), expected)


@pytest.mark.parametrize("edges_per_batch", [4, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_batch):
    rng = random.Random(10)
    edges = [(node, node + 1) for node in range(300)] + [
        (-(2**63), 1000 + node) for node in range(200)
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ] + [(5000, 5000)]
    rng.shuffle(edges)
    nodes_by_component = {}
    for node, component in collect_tuples(
        connected_components(
            make_df(spark, edges, "a bigint, b bigint"), edges_per_batch
        )
    ):
        nodes_by_component.setdefault(component, set()).add(node)
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert set(map(frozenset, nodes_by_component.values())) == set(
        map(frozenset, expected.values())
    )


@pytest.mark.parametrize("points_per_leaf", [2, 128])
def test_surroundings_handles_dense_areas_poles_and_antimeridian(
    spark, points_per_leaf
):
    rng = np.random.default_rng(11)
    coords = np.concatenate(
        [
            rng.normal((48.0, 2.0), 0.12, (400, 2)),
            rng.normal((48.1, 2.1), 0.0001, (100, 2)),
            np.tile((48.0, 2.2), (300, 1)),
            np.column_stack(
                [rng.normal(0, 0.1, 80), (rng.normal(180, 0.15, 80) + 180) % 360 - 180]
            ),
            np.column_stack(
                [-np.minimum(90, rng.normal(89.9, 0.1, 80)), rng.uniform(-180, 180, 80)]
            ),
            [(0, 180), (0, -180), (90, 0), (90, 77)],
        ]
    )
    populations = rng.integers(1, 50, len(coords))
    lat, lon = np.radians(coords).T[:, :, None]
    haversine = (
        np.sin((lat - lat.T) / 2) ** 2
        + np.cos(lat) * np.cos(lat.T) * np.sin((lon - lon.T) / 2) ** 2
    )
    in_radius = 2 * 6371 * np.arcsin(np.sqrt(np.minimum(haversine, 1))) <= 20
    expected = np.column_stack(
        [
            range(len(coords)),
            in_radius.sum(1),
            in_radius @ populations,
            (in_radius * populations).argmax(1),
        ]
    )
    places = [
        (i, None, None, int(populations[i]), *coord)
        for i, coord in enumerate(coords.tolist())
    ]
    assert_same_rows(
        surroundings(
            make_df(spark, places, "gazetteer"), points_per_leaf=points_per_leaf
        ),
        expected.tolist(),
    )


@pytest.mark.parametrize("setting", [{"radius_km": 0}, {"points_per_leaf": 0}])
def test_surroundings_rejects_invalid_settings(spark, setting):
    with pytest.raises(ValueError):
        surroundings(make_df(spark, [], "gazetteer"), **setting)
