import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from footfall.llm.arrays import (
    Ragged,
    Words,
    make_translation_table,
    ngram_hashes,
    iter_slices,
)
from footfall.llm.bloom import BloomFilter
from footfall.llm.documents import join_document_attributes, document_key
from footfall.scratch import materialize
from tests.llm.corpus import documents, split_words
from tests.support import assert_same_rows, get_executed_plan

TEXTS = st.lists(
    st.none() | st.text("aAb é\n\x00\xa0", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, width):
    hashes = ngram_hashes(
        Words.of(pa.array(texts, pa.string()), make_translation_table()).hashes(), width
    )
    tokenized = [split_words(text and text.lower()) for text in texts]
    ngrams = [
        [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in tokenized
    ]
    assert hashes.sizes.tolist() == list(map(len, ngrams))
    pairs = set(
        zip(
            hashes.values.tolist(),
            (ngram for doc_ngrams in ngrams for ngram in doc_ngrams),
        )
    )
    assert (
        len(pairs)
        == len({value for value, _ in pairs})
        == len({ngram for _, ngram in pairs})
    )
    assert hashes.distinct().sizes.tolist() == [
        len(set(doc_ngrams)) for doc_ngrams in ngrams
    ]


def test_slices_cover_column_without_splitting_values():
    column = pa.array([b"xxxx", b"abcd" * 500, None, b"", b"wxyz"])[1:]
    parts = [
        Ragged.from_binary(column[part], np.uint32).to_binary().to_pylist()
        for part in iter_slices(column, 1000, 0)
    ]
    assert parts == [[b"abcd" * 500], [b"", b"", b"wxyz"]]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter.of(spark.range(1000), 1000, 0.02)
    filtered_df = bloom.filter(spark.range(21_000), col("id"))
    assert filtered_df.where("id < 1000").count() == 1000
    assert 200 < filtered_df.where("id >= 1000").count() < 600
    assert "_words0" not in get_executed_plan(filtered_df)
    with pytest.raises(ValueError, match="bits"):
        BloomFilter.of(spark.range(1), 10**9, 0.02)


def test_attributes_join_only_to_matching_documents(spark, either_scale):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "a"),
        (None, None),
        (2**63 - 1, "a"),
        (3, "c"),
    ]
    attrs_df = documents(spark, [(1, "a"), (None, "a"), (None, None)]).select(
        *document_key(), lit(7).alias("n")
    )
    joined_df = join_document_attributes(
        documents(spark, rows), materialize(attrs_df, "facts"), "facts"
    ).select("doc_id", "text", "facts.n")
    assert_same_rows(
        joined_df, [(*row, n) for row, n in zip(rows, [7, 7, None, 7, 7, None, None])]
    )
