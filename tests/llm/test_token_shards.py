import math
import random
import shutil
import struct
from itertools import accumulate, batched

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from footfall.llm.arrays import Ragged
from footfall.llm.patched_blocks import decode_range, encode_blocks
from footfall.llm.token_shards import (
    CorruptCorpusError,
    Shard,
    TokenCorpus,
    write_token_corpus,
)
from footfall.llm.tokens import default_tokenizer_path
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import collect_tuples

VALUES = st.lists(
    st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
    min_size=1,
    max_size=40,
)


def encode_block_reference(values, percentile):
    deltas = [value - min(values) for value in values] + [0] * (128 - len(values))
    bit_width = sorted(deltas)[math.ceil(percentile * 128 / 100) - 1].bit_length()
    high_bits = {
        pos: value >> bit_width
        for pos, value in enumerate(deltas)
        if value >> bit_width
    }
    patch_size = (max(high_bits.values(), default=0).bit_length() + 7) // 8
    low_bits = sum(
        value % 2**bit_width << pos * bit_width for pos, value in enumerate(deltas)
    ).to_bytes(16 * bit_width, "little")
    patches = b"".join(
        bits.to_bytes(patch_size, "little") for bits in high_bits.values()
    )
    return (
        struct.pack("<IBBB", min(values), bit_width, len(high_bits), patch_size)
        + low_bits
        + bytes(list(high_bits))
        + patches
    )


@settings(deadline=None)
@given(VALUES, st.integers(1, 12), st.sampled_from([1, 50, 90, 100]), st.data())
def test_blocks_match_documented_format_and_any_range_round_trips(
    values, repeats, percentile, data
):
    values = values * repeats
    blocks = encode_blocks(np.array(values, np.uint32), percentile)
    assert blocks.to_binary().to_pylist() == [
        encode_block_reference(block, percentile) for block in batched(values, 128)
    ]
    start, end = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert decode_range(blocks, start, end).tolist() == values[start:end]
    assert decode_range(blocks, 0, len(values)).tolist() == values


def test_outliers_do_not_increase_bit_width_and_range_decode_skips_other_blocks():
    values = 1_000_000 + np.random.default_rng(0).integers(16, size=300_000).astype(
        np.uint32
    )
    values[::50] = 2**32 - 1
    blocks = encode_blocks(values, 90)
    assert 8 * len(blocks.values) / len(values) < 5.5 and np.array_equal(
        decode_range(blocks, 0, len(values)), values
    )
    corrupted = np.full_like(blocks.values, 255)
    corrupted[blocks.bounds[7] : blocks.bounds[9]] = blocks.values[
        blocks.bounds[7] : blocks.bounds[9]
    ]
    assert np.array_equal(
        decode_range(Ragged(corrupted, blocks.bounds), 900, 1100), values[900:1100]
    )


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    """Write a corpus with edge-case rows and return it, its directory and the ordered (doc_id, token IDs) pairs."""
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    rows = [(3 * n, generate_text(rng, rng.randrange(200))) for n in range(-50, 150)]
    rows += [
        (1, None),
        (2, ""),
        (4, "😀 <|endoftext|>\n\n"),
        (5, generate_text(rng, 100_000)),
        (2**63 - 1, "last with an id"),
    ]
    rows += [(7, "once more")] * 120 + [(None, "no id")] * 2
    corpus_dir = tmp_path_factory.mktemp("tokens") / "corpus"
    docs_df = with_conflicting_columns(documents(spark, rng.sample(rows, len(rows))))
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in sorted_rows
    ]
    return (
        write_token_corpus(docs_df, str(corpus_dir), end_id=0, shard_tokens=2000),
        corpus_dir,
        expected,
    )


def test_documents_round_trip_in_doc_id_order(written):
    corpus, _, expected = written
    offsets = accumulate((len(ids) for _, ids in expected), initial=0)
    assert collect_tuples(corpus.documents().orderBy("start")) == [
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, ids), start in zip(expected, offsets)
    ]


def test_shards_are_readable_without_spark(written):
    corpus, corpus_dir, expected = written
    stream = []
    manifest = corpus.manifest().orderBy("first_token").collect()
    for entry in manifest:
        shard = Shard.from_file(
            content := (corpus_dir / "shards" / entry.file).read_bytes()
        )
        assert entry[1:] == (
            len(stream),
            shard.n_tokens,
            len(shard.doc_ids),
            len(content),
        )
        assert shard.doc_bounds[-2] < 2000
        stream += shard.tokens(0, shard.n_tokens).tolist()
    assert len(manifest) > 20 and stream == [
        token_id for _, ids in expected for token_id in ids
    ]


@pytest.mark.parametrize(
    "start, end", [(0, 1), (1900, 7000), (50, 50), (10**9, 10**10)]
)
def test_token_range_reads_only_overlapping_shards(written, start, end):
    corpus, _, expected = written
    tokens_df = corpus.tokens(start, end)
    chunks = sorted(collect_tuples(tokens_df))
    assert len(tokens_df.inputFiles()) == len(chunks)
    stream = [token_id for _, ids in expected for token_id in ids]
    assert (
        np.frombuffer(b"".join(ids for _, ids in chunks), "<u4").tolist()
        == stream[start:end]
    )


def test_detects_corrupt_and_missing_shards(spark, written, tmp_path):
    _, corpus_dir, _ = written
    shard_path = next((corpus_dir / "shards").glob("part-*"))
    content = shard_path.read_bytes()
    # These copies of a shard are intentionally corrupted.
    for corrupted in (
        b"",
        content[:-9],
        content[:99] + bytes([content[99] ^ 1]) + content[100:],
    ):
        with pytest.raises(CorruptCorpusError):
            Shard.from_file(corrupted)
    shutil.copytree(corpus_dir, tmp_path / "copy", ignore=lambda *_: [shard_path.name])
    with pytest.raises(CorruptCorpusError, match="missing"):
        TokenCorpus(spark, str(tmp_path / "copy")).documents()


def test_existing_corpus_is_not_overwritten(spark, written):
    with pytest.raises(AnalysisException, match="exists"):
        write_token_corpus(documents(spark, []), str(written[1]), end_id=0)


def test_orders_duplicate_ids_deterministically_and_tolerates_invalid_utf8(
    spark, tmp_path
):
    # The last value is intentionally invalid UTF-8.
    text_exprs = ["'a'", "'b'", "'c'", "cast(x'61ff' AS string)"]
    forward_corpus, reversed_corpus = (
        write_token_corpus(
            spark.sql(f"SELECT 1 doc_id, explode(array({values_sql})) text"),
            f"{tmp_path}/{n}",
            end_id=0,
        )
        for n, values_sql in enumerate(
            [",".join(text_exprs), ",".join(text_exprs[::-1])]
        )
    )
    assert len(
        rows := sorted(collect_tuples(forward_corpus.documents()))
    ) == 4 and rows == sorted(collect_tuples(reversed_corpus.documents()))


def test_no_documents(spark, tmp_path):
    assert (
        write_token_corpus(documents(spark, []), str(tmp_path), end_id=0)
        .documents()
        .collect()
        == []
    )
