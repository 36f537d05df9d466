"""Word-level deduplication of long passages, regardless of their length in bytes.

A byte threshold misses passages made of short words and those with different line wrapping. To catch them, each word
is hashed to a fixed-width code, and the codes go through the same suffix sort that ``substrings`` applies to bytes.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from footfall.llm.arrays import Ragged, Words, make_translation_table, is_oversized_text
from footfall.llm.documents import join_document_attributes, document_key, make_text_udf
from footfall.llm.substrings import (
    SUFFIXES_PER_RANGE,
    find_repeated_spans,
    remove_repeated_substrings,
)
from footfall.llm.suffix_anchors import merge_spans, remove_spans
from footfall.operators.frames import unique_column_name, repartition_if_small
from footfall.scratch import materialize, materialize_result

# The collision probability for two different words is about 1 in 16 million.
CODE_BYTES = 3

_BYTE_MAP = make_translation_table(lower=False)


def remove_repeated_passages(
    docs_df: DataFrame,
    min_words: int = 51,
    min_length: int = 400,
    suffixes_per_range: int = SUFFIXES_PER_RANGE,
) -> DataFrame:
    """Apply ``remove_repeated_substrings`` and also remove every run of ``min_words`` words that occurs more than once.

    Words are split on any run of ASCII whitespace and compared case-sensitively. Both rules are evaluated against the
    original input, and all occurrences are removed, within and across documents. Whitespace between two words of
    repeated passages is removed too, even at the boundary between adjacent passages.

    Null text is treated as empty. ``doc_id`` may be null or non-unique, duplicate rows count as ordinary repeats, and
    empty input produces no rows. Very long texts are split into words one chunk at a time.

    Returns:
        The result of ``remove_repeated_substrings`` plus ``n_passage_words`` (the number of words in repeated
        passages) and ``unique`` (the bytes that neither rule removes).
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    substring_result_df = remove_repeated_substrings(
        docs_df, min_length, suffixes_per_range
    )
    spans_df = materialize_result(
        docs_df.sparkSession,
        "passages",
        lambda: _find_repeated_spans(docs_df, min_words, suffixes_per_range),
    )
    temp_col = unique_column_name(substring_result_df, "passages")
    code_spans = col(temp_col)["spans"]
    remove_spans_udf = make_text_udf(
        _remove_passage_spans, "unique binary, n_words bigint"
    )
    text, byte_spans = (
        when(code_spans.isNotNull(), value)
        for value in (col("text").cast("binary"), col("removed"))
    )
    deduplicated_df = join_document_attributes(
        substring_result_df, spans_df, temp_col
    ).withColumn(temp_col, remove_spans_udf(text, code_spans, byte_spans))
    output_columns = {
        "n_passage_words": coalesce(col(temp_col)["n_words"], lit(0)),
        "unique": coalesce(col(temp_col)["unique"], "kept"),
    }
    return deduplicated_df.withColumns(output_columns).drop(temp_col)


def _find_repeated_spans(
    docs_df: DataFrame, min_words: int, suffixes_per_range: int
) -> DataFrame:
    """Return the repeated ``spans`` of word codes, for each document that has any."""
    texts_df = repartition_if_small(docs_df.select("doc_id", "text"), "doc_id")
    encode_udf = make_text_udf(_encode_words, "binary")
    codes_df = materialize(
        texts_df.select(
            *document_key(), encode_udf(col("text").cast("binary")).alias("data")
        ),
        "codes",
    )
    return find_repeated_spans(codes_df, CODE_BYTES * min_words, suffixes_per_range)


def _encode_words(texts: pa.Array) -> pa.Array:
    codes, bounds = [], 0
    for words in _iter_word_chunks(texts):
        codes.append(
            words.hashes().values.view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES].ravel()
        )
        bounds += words.bounds * CODE_BYTES
    return Ragged(np.concatenate(codes), bounds).to_binary()


def _iter_word_chunks(texts: pa.Array) -> Iterable[Words]:
    """Split a slice of texts into words, using multiple chunks for an oversized text."""
    return (
        Words.in_stretches(texts, _BYTE_MAP)
        if is_oversized_text(texts)
        else [Words.of(texts, _BYTE_MAP)]
    )


def _remove_passage_spans(
    texts: pa.Array, code_spans: pa.Array, byte_spans: pa.Array
) -> pa.Array:
    """Return each text's bytes with both kinds of span removed, and the number of words covered by ``code_spans``."""
    text_bytes = Ragged.from_binary(texts, np.uint8)
    word_spans = _spans_to_rows(code_spans)
    # Round inward to whole words, since a match can extend a byte or two into the code of a non-matching word.
    word_spans[:, 2:] = (word_spans[:, 2:] + [CODE_BYTES - 1, 0]) // CODE_BYTES
    word_spans = merge_spans(word_spans[word_spans[:, 2] < word_spans[:, 3]])
    removed_spans = merge_spans(
        np.vstack(
            [
                _to_byte_spans(word_spans, texts, text_bytes.bounds),
                _spans_to_rows(byte_spans),
            ]
        )
    )
    n_words = _covered_lengths(word_spans, len(texts))
    n_removed_bytes = _covered_lengths(removed_spans, len(texts))
    remaining_bytes = remove_spans(
        text_bytes.values.tobytes(),
        removed_spans[:, 2:] + text_bytes.bounds[removed_spans[:, :1]],
    )
    deduplicated = Ragged.of_sizes(
        np.frombuffer(remaining_bytes, np.uint8), text_bytes.sizes - n_removed_bytes
    ).to_binary()
    return pa.StructArray.from_arrays(
        [deduplicated, pa.array(n_words)], ["unique", "n_words"], mask=texts.is_null()
    )


def _spans_to_rows(spans: pa.Array) -> np.ndarray:
    """Flatten lists of spans into the row format that ``merge_spans`` expects, using each list's index as its ID."""
    list_indices = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0))
    return np.column_stack(
        [list_indices, np.zeros_like(list_indices), *spans.flatten().flatten()]
    )


def _covered_lengths(spans: np.ndarray, n_texts: int) -> np.ndarray:
    return np.bincount(spans[:, 0], spans[:, 3] - spans[:, 2], n_texts).astype(np.int64)


def _to_byte_spans(
    word_spans: np.ndarray, texts: pa.Array, text_starts: np.ndarray
) -> np.ndarray:
    """Convert spans from word offsets to byte offsets within each text."""
    byte_spans = word_spans.copy()
    text_index = word_spans[:, 0]
    boundary_words = word_spans[:, 2:] - [0, 1]
    # Account for the space that follows every text or chunk in ``Words.data``.
    offset = -(text_starts[text_index] + text_index)
    for words in _iter_word_chunks(texts):
        n_words = np.diff(words.bounds)[text_index, None]
        span_index, side = np.nonzero(
            (boundary_words >= 0) & (boundary_words < n_words)
        )
        word_index = (
            words.bounds[text_index[span_index]] + boundary_words[span_index, side]
        )
        byte_spans[span_index, 2 + side] = offset[span_index] + np.where(
            side, words.ends[word_index], words.starts[word_index]
        )
        boundary_words = boundary_words - n_words
        offset = offset + len(words.data) - 1
    return byte_spans
