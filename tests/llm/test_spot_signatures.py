import random
import re
import string
from functools import cache, reduce
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.arrays import GOLDEN, Words, make_translation_table, mix64
from footfall.llm.spot_signatures import (
    ANCHORS,
    STOP_WORDS,
    SpotSignatureConfig,
    compare_texts,
    fingerprint,
    group_by_signatures,
    fingerprint_similarity,
)
from footfall.llm.successors import with_next_text
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    preserves_conflicting_columns,
    generate_text,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

WORD = st.sampled_from(["the", "The", "is", "of", "cat", "dog", "été", "-", "a,b"])
TEXT = st.lists(WORD, max_size=40).map(" ".join)


@cache
def chain_hash(chain, chain_length):
    hashes = Words.of(
        pa.array(chain), make_translation_table()
    ).hashes().values.tolist() + [0] * (1 + chain_length - len(chain))
    rolling_hash = reduce(
        lambda acc, word_hash: (acc * int(GOLDEN) + word_hash) % 2**64, hashes
    )
    return mix64(np.array([rolling_hash], np.uint64)).item() >> 16


def signatures(text, rules=SpotSignatureConfig()):
    words = re.findall(
        f"[^\\s{re.escape(string.punctuation)}]+",
        (text or "").encode().lower().decode(),
        re.ASCII,
    )
    words, chains = words or (text or "").split(), []
    for i, word in enumerate(words):
        content_words = [
            candidate
            for candidate in words[i + 1 :]
            if candidate not in ANCHORS + STOP_WORDS
        ]
        chains.append(
            (
                word,
                *content_words[rules.distance - 1 :: rules.distance][
                    : rules.chain_length
                ],
            )
        )
    anchored = {chain for chain in chains if chain[0] in ANCHORS and chain[1:]}
    if rules.window is None:
        return anchored
    windows = [
        chains[i : i + rules.window]
        for i in range(max(len(chains) - rules.window, 0) + 1)
    ]
    return anchored | {
        min(
            window,
            key=lambda chain: (-len(chain), chain_hash(chain, rules.chain_length)),
        )
        for window in windows
        if window and anchored.isdisjoint(window)
    }


@settings(deadline=None)
@given(
    st.lists(TEXT | st.none(), max_size=4),
    st.integers(1, 2),
    st.integers(1, 3),
    st.integers(1, 12) | st.none(),
)
def test_hashed_signatures_match_reference_chain_hashes(
    texts, distance, chain_length, window
):
    for rules in (
        SpotSignatureConfig(),
        SpotSignatureConfig(
            distance=distance, chain_length=chain_length, window=window
        ),
    ):
        hashed = rules.signatures(pa.array(texts, pa.string()))
        chains = [signatures(text, rules) for text in texts]
        assert len(set(hashed.values)) == len(set().union(*chains))
        for i, text_chains in enumerate(chains):
            assert hashed.at(i).tolist() == sorted(
                chain_hash(chain, rules.chain_length) for chain in text_chains
            )


def test_falls_back_to_non_anchor_words_in_long_lists_and_short_texts():
    items = [f"item{n}" for n in range(400)]
    listing = " | ".join(items)
    hashed = SpotSignatureConfig().signatures(
        pa.array([listing, f"The index is below: {listing}", "end of long days"])
    )
    assert hashed.at(2).tolist() == [
        min(chain_hash((word, "long", "days"), 2) for word in ("end", "of"))
    ]
    assert set(hashed.at(0)) < set(hashed.at(1))
    is_selected = [
        chain_hash(tuple(items[i : i + 3]), 2) in hashed.at(0) for i in range(400)
    ]
    assert (
        all(any(is_selected[i : i + 5]) for i in range(396))
        and sum(is_selected) == hashed.sizes[0] < 160
    )


def test_distinct_tables_with_shared_footer_are_not_grouped(spark):
    # Synthetic tables, each with its own six-word vocabulary.
    rng = random.Random(2)
    tables = [
        [f"t{n}v{rng.randrange(6)}" for _ in range(size)]
        for n, size in enumerate([28, 38, 150, 1500] * 5)
    ]
    texts = [
        " | ".join(cells) + "\nThe figures are given without warranty"
        for cells in tables
    ]
    grouped = group_by_signatures(documents(spark, list(enumerate([*texts, texts[3]]))))
    assert_same_rows(
        grouped.select("doc_id", "component_id"),
        [*((n, n) for n in range(20)), (20, 3)],
    )


def test_near_duplicates_of_30_and_31_words_are_grouped(spark):
    text = (
        "The old museum is closed on Mondays, but a small garden behind the north wing stays open. "
        "Guided tours are offered daily, and an audio guide costs three euros extra"
    )
    assert len(text.split()) == 30
    grouped = group_by_signatures(documents(spark, [(1, text), (2, f"{text} today")]))
    assert_same_rows(grouped.select("doc_id", "component_id"), [(1, 1), (2, 1)])


def test_appending_word_changes_at_most_two_signatures():
    items = [f"item{n}" for n in range(100)]
    hashed = SpotSignatureConfig().signatures(
        pa.array([" ".join(items[:size]) for size in range(1, 101)])
    )
    assert max(len(set(hashed.at(i)) ^ set(hashed.at(i + 1))) for i in range(99)) <= 2


def test_similarity_ignores_page_boilerplate(spark):
    text = "The quick fox is faster than a lazy dog"
    long_text = generate_text(random.Random(0), 100_000)
    cases = [
        (text, f"Home | News | Login\n{text.upper()}!\nImprint", 1.0),
        (text, text.replace("lazy", "sleepy"), 0.5),
        ("no anchors here", "no anchors here", 1.0),
        ("no anchors here", "nothing alike", 0.0),
        (long_text, long_text, 1.0),
        (text, None, 0.0),
        (None, "", 1.0),
        ("?! ...", "?!\n...", 1.0),
        ("?! ...", "---", 0.0),
        ("---", "", 0.0),
    ]
    pairs = with_conflicting_columns(
        make_df(spark, cases, "text string, other string, expected double")
    )
    compared = compare_texts(pairs, other="other")
    assert preserves_conflicting_columns(compared)
    recomputed_columns = {
        "own": fingerprint("text"),
        "near": fingerprint_similarity("fingerprint", "other_fingerprint"),
    }
    for row in compared.withColumns(recomputed_columns).collect():
        assert row.near_other == row.near == row.expected and row.own == row.fingerprint
        assert (row.fingerprint == row.other_fingerprint) == (row.expected == 1)
        assert list(batched(row.own, 12)) == sorted(set(batched(row.own, 12)))


def test_groups_match_all_pairs_reference(spark, large_cluster):
    rng = random.Random(1)
    bases = [generate_text(rng, size) for size in (12, 45, 90, 180)]
    texts = [
        apply_random_edits(rng, base, rng.randint(0, len(base) // 90))
        for base in bases
        for _ in range(50)
    ]
    texts += [None, "", "...", "..."]
    sets = dict(enumerate(map(signatures, texts)))
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    component_ids = find_connected_components(sets, edges)
    rows = [*enumerate(texts), (7, texts[7]), (None, texts[7])]
    expected = [
        (doc_id, len(signatures(text)), component_ids.get(doc_id))
        for doc_id, text in rows
    ]
    grouped = group_by_signatures(documents(spark, rows), tile_bytes=30_000)
    assert_same_rows(grouped, expected)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(2**63 - 1, "alone")],
        [(-1, None), (3, "a"), (3, "a"), (3, "b"), (None, "c")],
    ],
)
def test_pairs_each_document_with_next_and_wraps_around(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows[::-1]))
    texts = [text or "" for _, text in rows]
    paired = with_next_text(docs, docs.selectExpr("doc_id", "doc_id AS component_id"))
    ids = [doc_id for doc_id, _ in rows]
    assert_same_rows(paired, zip(ids, texts, texts[1:] + texts[:1], ids))


def test_no_documents(spark):
    assert compare_texts(documents(spark, []), same="text").collect() == []
    assert group_by_signatures(documents(spark, [])).collect() == []
