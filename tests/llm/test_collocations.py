import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import collocations, exchange, phrase_counts
from footfall.llm.collocations import mine_collocations
from footfall.llm.phrase_counts import count_phrases
from footfall.llm.word_windows import Windows, iter_sorted_window_chunks
from footfall.scratch import materialize
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_tuples

TEXT_SCHEMA = "lang string, text string"
ROW = st.tuples(st.sampled_from(["", "a", "en"]), st.text("aAbé\0 \t.\n", max_size=40))
SPLITTER = st.lists(st.sampled_from([b"", b"a", b"b"]), max_size=3)


def count_ngrams_reference(rows, max_words=4):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            spans = (
                (i, i + n)
                for i in range(len(words))
                for n in range(min(max_words, len(words) - i) + 1)
            )
            counts.update(
                ("und" if lang is None else lang, *words[start:end])
                for start, end in spans
            )
    return counts


def collocations_reference(rows, min_count, per_language=2000):
    counts = count_ngrams_reference(rows)
    candidates = {
        key: n for key, n in counts.items() if len(key) > 2 and n >= min_count
    }
    subsumed = {
        subphrase
        for (lang, *words), n in candidates.items()
        for size in range(2, len(words))
        for i in range(len(words) - size + 1)
        if 100 * n >= 80 * counts[subphrase := (lang, *words[i : i + size])]
    }
    scored, ranks = [], Counter()
    for lang, *words in candidates.keys() - subsumed:
        count = counts[lang, *words]
        split_counts = [
            (counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        weakest = min(split_counts, key=lambda pair: 2_000_000 * count // sum(pair))
        scored.append(
            (
                lang,
                " ".join(words),
                count,
                *weakest,
                counts[(lang,)],
                2_000_000 * count // sum(weakest),
            )
        )
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if ranks[lang] <= per_language:
            yield lang, ranks[lang], *rest


@settings(deadline=None)
@given(
    st.lists(ROW, min_size=1, max_size=5),
    st.integers(1, 5),
    st.integers(1, 40),
    st.lists(SPLITTER),
)
def test_splitting_serializing_and_merging_runs_preserves_phrase_counts(
    rows, width, chunk_bytes, splitters
):
    batches = (pa.record_batch({"lang": [lang], "text": [text]}) for lang, text in rows)
    parts = [
        part
        for chunk in iter_sorted_window_chunks(batches, width, chunk_bytes)
        for part in chunk.cut(sorted(splitters))
    ]
    counts, n_rows = Counter(), Counter()
    for range_id in {range_id for range_id, _ in parts}:
        merged = Windows.merge(
            [
                Windows.decode(run.encode())
                for run_range, run in parts
                if run_range == range_id
            ]
        )
        for lang, words, count, is_partial in collect_tuples(
            pa.Table.from_batches(merged.prefix_counts(1))
        ):
            counts[lang, *words] += count
            n_rows[lang, *words] += not is_partial
    assert (
        counts == count_ngrams_reference(rows, width)
        and max(n_rows.values(), default=0) <= 1
    )


def test_matches_hand_computed_example(spark):
    # "new york" is part of "new york city" in 4 of its 5 occurrences, exactly the threshold for excluding it.
    rows = [("en", "New York City")] * 4 + [
        ("en", "new york. York city, york\tcity; new"),
        (None, "la la la la la"),
    ]
    assert_same_rows(
        mine_collocations(make_df(spark, rows, TEXT_SCHEMA), min_count=4),
        [
            ("en", 1, "york city", 6, 7, 6, 19, 923_076),
            ("en", 2, "new york city", 4, 6, 6, 19, 666_666),
            ("und", 1, "la la", 4, 5, 5, 5, 800_000),
        ],
    )


def test_multi_hop_shuffle_matches_brute_force_with_edge_cases_and_skew(
    spark, large_cluster, monkeypatch
):
    monkeypatch.setattr(exchange, "FAN_OUT", 4)
    rng = random.Random(0)
    words = ["of the"] * 8 + [
        "Of",
        "É",
        "é",
        "a\0",
        "a",
        "x\xa0y",
        "😀",
        "～",
        "sea level",
        "in so far as",
        *".\r!",
    ]

    def make_text(n_words):
        return " ".join(
            rng.choice([*words, f"w{rng.randrange(40)}"]) for _ in range(n_words)
        )

    rows = [
        (rng.choice(["en", "en", "en", "", "und", None]), make_text(rng.randrange(150)))
        for _ in range(300)
    ]
    rows += [
        ("en", None),
        ("de", ""),
        ("de", " . "),
        ("en", make_text(130_000)),
        *rows[:1] * 20,
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows, TEXT_SCHEMA))
    result_df = mine_collocations(
        docs_df, min_count=9, per_language=1500, range_bytes=30_000
    )
    expected = list(collocations_reference(rows, 9, 1500))
    assert Counter(row[0] for row in expected)["en"] == 1500 < len(expected)
    assert_same_rows(result_df, expected)


def test_range_partitions_are_balanced_when_one_bigram_starts_a_third_of_windows(
    spark, monkeypatch
):
    rng = random.Random(1)
    range_sizes = Counter()
    original_deliver = exchange.deliver

    def spy_deliver(hop, runs_df):
        for range_id, run in collect_tuples(runs_df := materialize(runs_df, "runs")):
            range_sizes[range_id] += len(Windows.decode(run).counts)
        return original_deliver(hop, runs_df)

    monkeypatch.setattr(phrase_counts, "deliver", spy_deliver)
    rows = [
        ("en", generate_text(rng, 100).replace(" ", " again again "))
        for _ in range(300)
    ]
    counts_df = count_phrases(
        make_df(spark, rows, TEXT_SCHEMA), 4, 30, range_bytes=20_000
    )
    assert_same_rows(
        counts_df,
        [
            (lang, words, n)
            for (lang, *words), n in count_ngrams_reference(rows).items()
            if n >= 30
        ],
    )
    assert len(range_sizes) > 20 and max(
        range_sizes.values()
    ) < 3 * range_sizes.total() / len(range_sizes)


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    large_n = 2**62 + 12_345
    counts = [
        ([], large_n + 9),
        (["a"], large_n),
        (["b"], large_n + 1),
        (["a", "b"], large_n),
    ]
    counts_df = make_df(
        spark,
        [("en", *row) for row in counts],
        "lang string, words array<string>, count bigint",
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts_df)
    assert collect_tuples(mine_collocations(counts_df)) == [
        ("en", 1, "a b", large_n, large_n, large_n + 1, large_n + 9, 999_999)
    ]


def test_invalid_utf8_counts_as_replacement_characters(spark):
    # The text is corrupted on purpose.
    docs_df = spark.sql("SELECT 'en' AS lang, cast(x'61ff2062' AS string) AS text")
    assert collect_tuples(count_phrases(docs_df, 2, 1).where("size(words) = 2")) == [
        ("en", ["a�", "b"], 1)
    ]


@pytest.mark.parametrize("rows", [[], [("en", None), (None, "too rare")]])
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert mine_collocations(make_df(spark, rows, TEXT_SCHEMA)).collect() == []
