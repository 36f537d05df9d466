import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from footfall.llm import mixing
from footfall.llm.mixing import cycling_weights, named_weights, plan_mix
from tests.llm.corpus import preserves_conflicting_columns, with_conflicting_columns
from tests.support import assert_same_rows, make_df

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def test_targets_are_capped_and_excess_is_redistributed_by_weight(spark):
    # In code point order the weights are Z 5, a 2, é 1 and null 5. Of the 1,500-word budget, Z is capped at 100. The
    # remaining shares of 350, 175 and 875 put null over its cap of 800; redistributing the excess gives 400 and 200.
    sizes = {"Z": 50, "a": 300, "é": 250, None: 400}
    rows = [
        (n, "one\ttwo  three\nfour\xa0x five", source)
        for source, size in sizes.items()
        for n in range(size // 5)
    ]
    rows += [(None, None, "a"), (None, None, "a"), (7, " ", "a")]
    mix = plan_mix(
        with_conflicting_columns(make_df(spark, rows, SOURCE_DOCUMENT_SCHEMA)),
        cycling_weights(5, 2, 1),
        [1.5],
        max_repeats=2,
    )
    ledger = mix.ledger(1.5)
    summary = ledger.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.max("copies"), count("*")
    )
    expected = [
        ("Z", 50, 100.0, 100, 2, 10),
        ("a", 300, 400.0, 400, 2, 63),
        ("é", 250, 200.0, 200, 1, 50),
        (None, 400, 800.0, 800, 2, 80),
    ]
    assert_same_rows(summary, expected)
    mixed = mix.documents(1.5)
    expected_counts = Counter(
        (row.doc_id, row.source) for row in ledger.collect() for _ in range(row.copies)
    )
    assert (
        Counter((row.doc_id, row.source) for row in mixed.collect()) == expected_counts
    )
    assert preserves_conflicting_columns(mixed)


def test_thresholds_match_sort_based_reference_and_samples_are_nested(
    spark, large_cluster, monkeypatch
):
    # Use few buckets so that the boundary bucket has to be refined several times.
    monkeypatch.setattr(mixing, "BUCKET_BITS", 4)
    rng, budgets = random.Random(0), [0.1, 0.5]
    rows = [(n, "w " * rng.randint(0, 40), rng.choice("aaabbc")) for n in range(2000)]
    mix = plan_mix(
        make_df(spark, rows, SOURCE_DOCUMENT_SCHEMA),
        named_weights({"a": 1, "b": 1}),
        budgets,
    )
    by_source = defaultdict(list)
    for row in sorted(mix.measured.collect(), key=lambda row: row.draw):
        by_source[row.key].append(row)
    samples = []
    for budget in budgets:
        target = round(budget * sum(len(text) for _, text, _ in rows) / 4 + 1e-9)
        expected = set()
        for key in ("=a", "=b"):
            cumulative_size = 0
            for row in by_source[key]:
                if 2 * (target - cumulative_size) >= row.size > 0:
                    expected.add(row.doc_id)
                cumulative_size += row.size
        samples.append(
            {row.doc_id for row in mix.ledger(budget).where("taken > 0").collect()}
        )
        assert samples[-1] == expected
    assert samples[0] < samples[1]
    with pytest.raises(ValueError, match="budgets"):
        mix.ledger(0.3)


def test_mix_is_independent_of_row_order(spark):
    rows = [(n, "w " * (n % 9), str(n % 2)) for n in range(99)] + [
        (-1, "long " * 100_000, "1"),
        (-2, "", "empty"),
    ]
    forward, backward = (
        plan_mix(
            make_df(spark, ordering, SOURCE_DOCUMENT_SCHEMA),
            cycling_weights(1),
            [0.004],
        ).ledger(0.004)
        for ordering in (rows, rows[::-1])
    )
    assert_same_rows(forward, backward)


def test_duplicate_rows_are_sampled_as_one_document(spark):
    rows = [(1, "five words in a row", "same")] * 100 + [
        (n, "five words in a row", "distinct") for n in range(100)
    ]
    mix = plan_mix(
        make_df(spark, rows, SOURCE_DOCUMENT_SCHEMA),
        cycling_weights(1),
        [1.4, 1.6],
        max_repeats=2,
    )
    for budget, expected_duplicate_words in ((1.4, 500), (1.6, 1000)):
        sampled_words = mix.ledger(budget).groupBy("source").sum("taken")
        assert_same_rows(
            sampled_words,
            [("same", expected_duplicate_words), ("distinct", round(500 * budget))],
        )


def test_no_documents(spark):
    assert (
        plan_mix(make_df(spark, [], SOURCE_DOCUMENT_SCHEMA), cycling_weights(1))
        .documents(1.0)
        .collect()
        == []
    )
