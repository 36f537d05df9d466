import math

import numpy as np
import pyarrow as pa

from footfall.llm import embeddings
from footfall.llm.embeddings import link_near_duplicates
from footfall.llm.pivots import EXACT_INDEX, IndexSettings, Pivots
from tests.llm.corpus import (
    generate_vectors_at_cosine,
    cosine_clusters_reference,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def table(spark, vectors, labels):
    return make_df(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        VECTOR_SCHEMA,
    )


def test_high_recall_without_false_positives_at_threshold_and_in_dense_cluster(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(1500, 64))
    dense = generate_vectors_at_cosine(
        rng, np.tile(rng.normal(size=64), (1400, 1)), 0.9905
    )
    vectors = np.vstack(
        [
            base,
            generate_vectors_at_cosine(rng, base[:1000], 0.9801),
            generate_vectors_at_cosine(rng, base[1000:], 0.9799),
            dense,
        ]
    )
    labels = np.zeros(len(vectors), int)
    actual = np.array(
        sorted(collect_tuples(link_near_duplicates(table(spark, vectors, labels))))
    )[:, 1]
    expected = np.array(cosine_clusters_reference(vectors, labels))[:, 1]
    assert (actual <= expected).all()
    assert actual[:3000].sum() >= 0.97 * expected[:3000].sum() > 0
    assert actual[3000:].sum() >= 0.97 * expected[3000:].sum() > 0


def test_splitting_and_tiling_posting_lists_counts_each_link_once(spark, large_cluster):
    rng = np.random.default_rng(2)
    vectors = generate_vectors_at_cosine(
        rng,
        rng.normal(size=(6, 8))[rng.choice(6, 240, p=[0.5, 0.1, 0.1, 0.1, 0.1, 0.1])],
        0.988,
    )
    vectors[:30], labels = vectors[30:60], rng.integers(2, size=240)
    # With n_nearest equal to n_pivots, every pair is a candidate and appears in many posting lists.
    settings = IndexSettings(n_pivots=4, n_nearest=4, n_shared=2, tile_rows=16)
    linked_df = link_near_duplicates(table(spark, vectors, labels), index=settings)
    assert_same_rows(linked_df, cosine_clusters_reference(vectors, labels))


def test_vectors_are_shuffled_only_to_the_posting_list_of_their_candidate_pair(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(600, 64))
    candidate_counts = []
    original_links = embeddings._links

    def spy_links(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_links(candidates_df, *args)

    monkeypatch.setattr(embeddings, "_links", spy_links)
    vectors = np.vstack([base, generate_vectors_at_cosine(rng, base[:20], 0.999)])
    linked_df = link_near_duplicates(
        table(spark, vectors, np.zeros(620, int)), index=IndexSettings(n_pivots=32)
    )
    assert candidate_counts == [40] and linked_df.where("n_links = 1").count() == 40


def test_index_stays_selective_when_all_vectors_share_a_direction(spark, monkeypatch):
    rng = np.random.default_rng(4)
    n_postings = []
    original_gather = embeddings._gather

    def spy_gather(postings_df, *columns):
        n_postings[-1] += postings_df.count()
        return original_gather(postings_df, *columns)

    monkeypatch.setattr(embeddings, "_gather", spy_gather)
    for size in (10_000, 40_000):
        # Pairwise cosine similarity is about 0.9, so only the injected near-duplicates are linked.
        base = generate_vectors_at_cosine(rng, np.ones((size, 64)), math.sqrt(0.9))
        vectors = np.vstack([base, generate_vectors_at_cosine(rng, base[:500], 0.9805)])
        n_postings.append(0)
        duplicates_df = link_near_duplicates(
            table(spark, vectors, np.zeros(len(vectors), int))
        ).where("NOT kept")
        pairs = collect_tuples(duplicates_df.select("vec_id", "component_id"))
        assert len(pairs) >= 0.95 * 500 and all(
            vec_id == size + component_id for vec_id, component_id in pairs
        )
    assert n_postings[1] < 6 * n_postings[0]


def test_exact_index_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = generate_vectors_at_cosine(rng, np.ones((2500, 64)), 0.9845)
    labels = np.zeros(2500, int)
    expected = cosine_clusters_reference(vectors, labels)
    assert 1000 < sum(n_links for _, n_links, _, _ in expected) < 100_000
    assert_same_rows(
        link_near_duplicates(table(spark, vectors, labels), index=EXACT_INDEX), expected
    )


def test_nearest_pivot_ties_are_broken_by_sampling_order():
    axes = np.eye(40)
    pivots = Pivots.fit(
        pa.array(axes[:30].tolist()), 30, 0.98, IndexSettings(min_recall=0)
    )
    descriptors = pivots.describe(
        pa.array([axes[20], 3 * axes[20] + 0.1 * axes[35], axes[39]])
    )
    assert descriptors.field("pivots").to_pylist() == [
        [20, *range(6)],
        [20, *range(6)],
        list(range(7)),
    ]


def test_invalid_or_incomparable_vectors_are_not_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (10 + i, vector, 0)
        for i, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    isolated = [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0], 1),
        (33, [1.0, 1.0, 0.0], 0),
    ]
    similar = [
        (3, [1.0, 1.0], 0),
        (3, [1.0, 1.0], 0),
        (2, [1e200, 1.01e200], 0),
        (4, [1e-200, 1e-200], 0),
    ]
    linked_df = link_near_duplicates(
        with_conflicting_columns(
            make_df(
                spark,
                [*rows, *isolated, *similar, (None, [1.0, 1.0], 0)],
                VECTOR_SCHEMA,
            )
        )
    )
    expected = [(id_, 0, id_, True) for id_, _, _ in rows + isolated] + [
        (id_, 3, 2, id_ == 2) for id_, _, _ in similar
    ]
    assert_same_rows(linked_df, [*expected, (None, 0, None, True)])


def test_empty_input_returns_no_rows(spark):
    assert link_near_duplicates(make_df(spark, [], VECTOR_SCHEMA)).collect() == []
