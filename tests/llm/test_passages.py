import random
from collections import Counter

import pytest

from footfall.llm import substrings
from footfall.llm.passages import CODE_BYTES, remove_repeated_passages
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    remove_repeats_reference,
)


def deduplicate_passages_reference(rows, min_words, min_length):
    results = remove_repeats_reference(
        [text for _, text in rows], min_words, min_length
    )
    return Counter((doc_id, *result) for (doc_id, _), result in zip(rows, results))


def outcome(result):
    return Counter(
        (row.doc_id, bytes(row.unique), row.n_passage_words) for row in result.collect()
    )


def test_removes_passage_meeting_word_threshold_but_below_byte_threshold(spark):
    words_51, words_50 = (
        [f"{letter}{n}" for n in range(size)] for letter, size in (("a", 51), ("b", 50))
    )
    rows = [
        (1, f"one {' '.join(words_51)} two"),
        (2, "three\n" + " \n".join(words_51)),
        (3, " ".join(words_51).upper()),
    ]
    rows += [
        (4, f"four {' '.join(words_50)} five"),
        (5, f"six {' '.join(words_50)} seven"),
    ]
    result = sorted(remove_repeated_passages(documents(spark, rows)).collect())
    assert [row.n_passage_words for row in result] == [51, 51, 0, 0, 0]
    assert [row.unique.decode() for row in result] == [
        "one  two",
        "three\n",
        *(text for _, text in rows[2:]),
    ]
    assert all(row.kept.decode() == row.text and not row.removed for row in result)


def test_removes_whitespace_between_adjacent_duplicate_passages(spark):
    rows = [(1, "own a b c\td e f too"), (2, "a b c"), (3, "d e f")]
    result = remove_repeated_passages(documents(spark, rows), min_words=3)
    assert outcome(result) == Counter([(1, b"own  too", 6), (2, b"", 3), (3, b"", 3)])


def test_edge_cases_match_brute_force_window_counts(spark):
    rng = random.Random(0)
    long_text = generate_text(rng, 100_000)
    passage = generate_text(rng, 55)
    long_word = generate_text(rng, 99).replace(" ", "")
    rows = [
        (1, long_text),
        (2, apply_random_edits(rng, long_text, 1500)),
        (3, None),
        (4, ""),
        (5, " \n" * 300),
        (6, "a " * 51),
    ]
    rows += [
        (7, "b " * 52),
        (None, f"{passage} between {passage}"),
        (None, f"{long_word} {generate_text(rng, 9)} {passage}"),
    ]
    rows += [(8, generate_text(rng, 52))] * 2 + [
        (8, f"{generate_text(rng, 60)} {long_word}")
    ]
    result = remove_repeated_passages(with_conflicting_columns(documents(spark, rows)))
    assert outcome(result) == deduplicate_passages_reference(rows, 51, 400)
    assert preserves_conflicting_columns(result)


def test_frequent_passage_triggers_extra_sort_passes_and_matches_reference(
    spark, large_cluster, monkeypatch
):
    rng = random.Random(1)
    lengths = []
    original_sort = substrings._sort
    shared = [generate_text(rng, 19), generate_text(rng, 24), ""]
    rows = [
        (
            n,
            f"{generate_text(rng, n % 30)} {rng.choice(shared)} {generate_text(rng, n % 17)}",
        )
        for n in range(400)
    ]
    monkeypatch.setattr(
        substrings,
        "_sort",
        lambda *args: lengths.append(args[1].length) or original_sort(*args),
    )
    result = remove_repeated_passages(
        documents(spark, rows), min_words=20, suffixes_per_range=32
    )
    assert outcome(result) == deduplicate_passages_reference(rows, 20, 400)
    assert lengths.count(20 * CODE_BYTES) > 1


def test_no_documents(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_rejects_zero_min_words(spark):
    with pytest.raises(ValueError, match="min_words"):
        remove_repeated_passages(documents(spark, []), min_words=0)
