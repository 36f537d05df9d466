import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm import packing
from footfall.llm.packing import assemble_sequences, pack_documents
from footfall.llm.packing_plan import (
    Layout,
    best_fit_decreasing,
    choose_packing_patterns,
    non_negative_least_squares,
)
from footfall.llm.tokens import Encoder, default_tokenizer_path
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "\xa0",
    "\u2003",
    "\x1c",
    "\x85",
    ".",
    ",",
    "'s",
    "'",
    "word",
    "É",
    "7",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder_and_tokenizer(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return Encoder(path), Tokenizer.from_file(path)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(
    encoder_and_tokenizer, texts
):
    encoder, tokenizer = encoder_and_tokenizer
    ids = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [ids.at(index).tolist() for index in range(len(texts))] == expected


def test_nnls_solver_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    for _ in range(30):
        matrix = rng.integers(0, 3, (12, 40)).astype(float)
        target = rng.integers(0, 100, 12).astype(float)
        x = non_negative_least_squares(matrix, target)
        gradient = (target - matrix @ x) @ matrix
        assert (
            (x >= 0).all()
            and (gradient < 1e-6).all()
            and np.abs(gradient[x > 0]).max() < 1e-6
        )


def test_solver_uses_fewer_sequences_than_greedy_packing():
    counts = np.bincount(
        [5] * 1000 + [4] * 1000 + [3] * 3000 + [2] * 1000, minlength=11
    )
    assert (
        choose_packing_patterns(counts, 3).total()
        == 2000
        < best_fit_decreasing(counts).total()
    )


@settings(deadline=None, max_examples=40)
@given(
    st.sampled_from([1, 7, 40, 700]).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n), max_size=60))
    )
)
def test_layout_places_pieces_without_gaps_or_overlaps(case):
    window = case[0]
    lengths = np.sort(np.array(case[1] * 3, int))
    sequences, offsets = Layout.of(np.bincount(lengths, minlength=window + 1), 3).place(
        np.arange(len(lengths))
    )
    sequence_lengths = Counter()
    for sequence, offset, length in sorted(zip(sequences, offsets, lengths)):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values(), default=0) <= window
    )


@pytest.mark.parametrize("max_broadcast", [packing.MAX_BROADCAST_COUNTS, 0])
def test_sequences_contain_every_token_once_with_little_padding(
    spark, large_cluster, monkeypatch, max_broadcast
):
    monkeypatch.setattr(packing, "MAX_BROADCAST_COUNTS", max_broadcast)
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    rows = [(n, generate_text(rng, rng.randint(1, 90))) for n in range(300)]
    rows += [
        (-1, None),
        (-2, ""),
        (None, "no id"),
        (-3, generate_text(rng, 20_000)),
        (-4, " a" * 127),
        *[rows[0]] * 150,
    ]
    pieces = pack_documents(
        with_conflicting_columns(documents(spark, rows)), end_id=1, window=128
    )

    piece_rows = pieces.collect()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces, pad_id=9, window=128).collect()
    }
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected.update(
            (doc_id, start, len(ids), ids[start : start + 128].tobytes())
            for start in range(0, len(ids), 128)
        )
    actual = (
        (
            piece.doc_id,
            piece.start,
            piece.doc_tokens,
            bytes(
                sequences[piece.sequence_id].ids[4 * piece.offset :][: 4 * piece.length]
            ),
        )
        for piece in piece_rows
    )
    assert Counter(actual) == expected
    assert all(
        row.ids[4 * sum(row.lengths) :] == b"\x09\0\0\0" * (128 - sum(row.lengths))
        for row in sequences.values()
    )
    assert sum(piece.length for piece in piece_rows) > 0.95 * 128 * len(sequences)


def test_invalid_utf8_does_not_fail_the_job(spark):
    # The first text is deliberately invalid UTF-8.
    docs = spark.sql(
        "SELECT * FROM VALUES (1L, string(x'61ff')), (2L, string(x'61efbfbd')) AS docs(doc_id, text)"
    )
    first, second = pack_documents(docs, end_id=1).collect()
    assert first.ids == second.ids


def test_no_documents(spark):
    assert pack_documents(documents(spark, []), end_id=1).collect() == []
