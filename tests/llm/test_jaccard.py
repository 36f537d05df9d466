import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import hub_links, neighbourhoods
from footfall.llm.arrays import Ragged, mix64
from footfall.llm.jaccard import (
    ParitySketchJoin,
    drop_near_duplicates,
    group_near_duplicates,
)
from footfall.llm.neighbourhoods import (
    BAND_BITS,
    assign_sets_to_hubs,
    assign_keys_to_hubs,
)
from footfall.llm.spot_signatures import group_by_signatures
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    preserves_conflicting_columns,
    generate_text,
    find_connected_components,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, make_df, session_settings


def shingles(text):
    words = split_words((text or "").encode().lower().decode())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def jaccard_clusters_reference(rows, percent=80):
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    edges = (
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    )
    component_ids = find_connected_components(sets, edges)
    return [(doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id, _ in rows]


def numbered(prefix, start, end):
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def test_hamming_distance_is_a_tight_lower_bound():
    rng = random.Random(0)
    method = ParitySketchJoin(0.8, 5)
    base = generate_text(rng, 500)
    texts = [apply_random_edits(rng, base, n) for n in range(30)]
    bounds = method.difference_bound(method.sets(pa.array(texts)))(0, np.arange(30))
    exact_distances = np.array([len(shingles(base) ^ shingles(text)) for text in texts])
    assert (
        bounds <= exact_distances
    ).all() and bounds.sum() > 0.9 * exact_distances.sum()


def test_threshold_is_exact_across_size_bands(spark):
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, "Two WORDS"),
        (4, "two\twords "),
        (5, "two words more"),
        (6, "É"),
        (7, "é"),
    ]
    for size in (4, 8, 28, 52, 64, 120, 256, 1000, 16_000):
        rows += [
            (10 * size + i, numbered(f"a{size}.", 0, 4 + size + n_extra))
            for i, n_extra in enumerate([0, size // 4])
        ]
        rows += [
            (10 * size + 2 + i, numbered(f"b{size}.", 0, 4 + size + n_extra))
            for i, n_extra in enumerate([0, size // 4 + 1])
        ]
    rows += [
        (-step, numbered("chain", 10 * step, 10 * step + 104)) for step in range(1, 30)
    ]
    expected = jaccard_clusters_reference(rows)
    assert {(41, 5, 40), (43, 6, 43), (-1, 100, -29)} <= set(expected)
    assert_same_rows(
        group_near_duplicates(with_conflicting_columns(documents(spark, rows))),
        expected,
    )


@pytest.mark.parametrize("percent, tile_bytes", [(80, 45_000), (45, 2**22)])
def test_large_groups_near_threshold_match_brute_force(
    spark, large_cluster, percent, tile_bytes
):
    rng = random.Random(percent)
    base = generate_text(rng, 150)
    passage = generate_text(rng, 70)
    texts = [apply_random_edits(rng, base, rng.randint(1, 7)) for _ in range(150)]
    texts += [
        apply_random_edits(rng, rng.choice(texts), rng.randint(0, 4))
        for _ in range(100)
    ]
    texts += [
        f"{passage} {generate_text(rng, rng.randint(5, 90))}" for _ in range(100)
    ] + [generate_text(rng, 20)] * 150
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    grouped_df = group_near_duplicates(
        documents(spark, rows), percent / 100, tile_bytes=tile_bytes
    )
    assert_same_rows(grouped_df, jaccard_clusters_reference(rows, percent))


@pytest.fixture
def shipped(monkeypatch):
    """Record the number of texts shuffled to tiles by each ``_compare_tiles`` call."""
    counts = []
    original_compare_tiles = hub_links._compare_tiles

    def spy_compare_tiles(tiled_df, method):
        counts.append(tiled_df.count())
        return original_compare_tiles(tiled_df, method)

    monkeypatch.setattr(hub_links, "_compare_tiles", spy_compare_tiles)
    return counts


@pytest.mark.parametrize(
    "group, n_own", [(group_near_duplicates, 16), (group_by_signatures, 6)]
)
def test_shuffle_size_scales_linearly_for_templated_pages(spark, shipped, group, n_own):
    prefix = "" if group is group_near_duplicates else "the big "
    template = numbered(f"{prefix}t", 0, 5 * n_own)
    totals = []
    for size in (2000, 4000):
        rows = [
            (
                n,
                f"{template} {numbered(f'{prefix}own{n % (size - 50)}x', 0, n_own)} {n}",
            )
            for n in range(size)
        ]
        grouped_df = group(documents(spark, rows), tile_bytes=2**18).select(
            "doc_id", "component_id"
        )
        assert_same_rows(grouped_df, [(n, n % (size - 50)) for n in range(size)])
        totals.append(sum(shipped) - sum(totals))
    assert 2000 < totals[0] < 3 * 2000 and totals[1] < 2.1 * totals[0]


def test_templated_pages_of_varying_length_match_brute_force(
    spark, large_cluster, shipped
):
    rng = random.Random(4)
    template = numbered("t", 0, 80)
    texts = [
        f"{template} {numbered(f'own{n}x', 0, rng.randint(5, 30))}" for n in range(500)
    ]
    texts += [
        template,
        *(f"{text} more" for text in texts[:40]),
        *(apply_random_edits(rng, template, 3) for _ in range(100)),
    ]
    rows = list(enumerate(texts))
    assert_same_rows(
        group_near_duplicates(documents(spark, rows), tile_bytes=25_000),
        jaccard_clusters_reference(rows),
    )
    assert sum(shipped) < 8 * len(rows)


def test_sets_share_a_hub_only_through_keys_that_cannot_be_pruned(spark):
    def make_entry(set_id, spare, *keys):
        return (
            set_id << BAND_BITS,
            spare,
            len(keys),
            mix64(np.array(keys, np.uint64)).tobytes(),
        )

    # Key 1 is boilerplate common to every set, and key 2 is shared by two sets.
    rows = [make_entry(set_id, 1, 1, 100 + set_id) for set_id in range(10, 60)]
    rows += [
        make_entry(3, 1, 1, 2),
        make_entry(4, 1, 1, 2),
        make_entry(5, -1, 7),
        make_entry(6, -1, 8),
    ]
    entries_df = make_df(
        spark, rows, "entry bigint, spare bigint, n_keys bigint, keys binary"
    )
    members_df = assign_sets_to_hubs(
        entries_df,
        entries_df,
        lambda batch: (
            batch["entry"].to_numpy(),
            Ragged.from_binary(batch["keys"], np.int64),
        ),
    )
    assert_same_rows(members_df, [(3, 3), (3, 4), (-1, 5), (-1, 6)])


def test_set_is_counted_only_in_buckets_of_its_band(spark):
    def make_keys(band):
        return mix64(np.arange(200, dtype=np.uint64) + 1000 * band).tobytes()

    rows = [
        ((2 * band + i) << BAND_BITS | band, 0, 200, make_keys(band))
        for band in range(16)
        for i in (0, 1)
    ]
    entries_df = make_df(
        spark, rows, "entry bigint, spare bigint, n_keys bigint, keys binary"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        counts_df = assign_keys_to_hubs(
            entries_df,
            entries_df,
            lambda batch: (
                batch["entry"].to_numpy(),
                Ragged.from_binary(batch["keys"], np.int64),
            ),
        )
        assert_same_rows(
            counts_df, [(set_id - set_id % 2, set_id, 200) for set_id in range(32)]
        )


def test_buckets_are_balanced_when_one_band_has_most_keys(spark):
    sizes = {0: 0, 3: 100, 7: 90_000, 8: 6000, 63: 3900}
    entries_df = make_df(spark, sizes.items(), "entry bigint, n_keys bigint")
    n_keys, bands = neighbourhoods._allocate_buckets(entries_df)
    keys = Ragged.of_sizes(
        mix64(np.arange(n_keys, dtype=np.uint64)).view(np.int64),
        np.array([*sizes.values()]),
    )
    no_hot_keys = neighbourhoods._HotKeys(*np.zeros((3, 0), np.int64))
    buckets = neighbourhoods._deal(np.array([*sizes]), keys, 25, no_hot_keys, bands)
    bucket_sizes = Ragged.from_binary(buckets["tags"], np.uint32).sizes
    assert (
        buckets["bucket"].to_pylist() == list(range(25))
        and bucket_sizes.sum() == 100_000
        and bucket_sizes.max() < 4200
    )


def test_preserves_rows_with_null_ids_duplicate_ids_or_no_keys(spark, large_cluster):
    short_text = numbered("s", 0, 24)
    long_text = numbered("l", 0, 604)
    keyless = [
        ((1, None), (1, 0, 1)),
        ((2, ""), (2, 0, 2)),
        ((None, long_text), (None, 600, None)),
    ]
    linked = [((3, short_text), (3, 20, 3))] * 2 + [
        ((4, f"{short_text} more"), (4, 21, 3)),
        ((4, "alone"), (4, 1, 3)),
    ]
    for cases in (keyless, keyless + linked):
        rows, expected = zip(*cases)
        assert_same_rows(group_near_duplicates(documents(spark, rows)), expected)


def test_bucketing_deduplicates_entries_and_spreads_hot_key_across_all_buckets():
    hot_keys = neighbourhoods._HotKeys(*np.array([[7], [10**6], [0]]))
    entries = np.array([5] * 1000 + list(range(100, 1100)))
    buckets = neighbourhoods._deal(
        entries, Ragged(np.full(2000, 7), np.arange(2001)), 10, hot_keys
    )
    sizes = Ragged.from_binary(buckets["entries"], np.int64).sizes
    assert (len(sizes), sizes.sum()) == (10, 1001) and sizes.max() < 150


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text = numbered("w", 0, 50)
    other_text = numbered("v", 0, 50)
    expected = [
        (1, text),
        (None, text),
        (None, text),
        (5, None),
        (6, None),
        (7, "alone"),
    ]
    duplicates = [
        (1, text),
        (2, text + " more"),
        (2, other_text),
        (3, other_text),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, expected + duplicates))
    )
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
    assert preserves_conflicting_columns(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
