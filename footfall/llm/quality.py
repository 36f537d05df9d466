"""A k-nearest-neighbours text quality classifier over latent semantic analysis (LSA) embeddings.

Each text is a bag of hashed terms: words, word shapes, and repetition and length features. Term frequencies
are weighted by corpus-wide inverse document frequency (TF-IDF) and projected onto the top singular vectors of
the labelled examples. The model has a bounded size and is broadcast, so scoring needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast

from footfall.llm.arrays import (
    Ragged,
    Words,
    make_translation_table,
    ngram_hashes,
    is_oversized_text,
    mix64,
    iter_slices,
    is_run_start,
)
from footfall.llm.documents import bounded_sample, share, make_text_udf
from footfall.llm.word_sets import Shingles, feature_sets
from footfall.operators.frames import repartition_if_small
from footfall.scratch import materialize
from footfall.session import ARROW_BATCH_SETTINGS, fallback_settings

WORD_TERMS = 512
SHAPE_TERMS = 494
LENGTH_TERMS = 16
N_TERMS = WORD_TERMS + SHAPE_TERMS + LENGTH_TERMS + 2

# Number of cosine similarities held in memory at once (4 MiB).
_BLOCK_CELLS = 2**19

# Cosines within this tolerance are ties, regardless of floating-point summation order.
_EPSILON = 1e-12

# Prevents an example that is nearly identical to a text from dominating the other neighbours.
_SMOOTHING = 0.05

# Term occurrences counted per repetition, and per word for the length term.
_REPETITION_WEIGHT, _LENGTH_WEIGHT = 8, 0.02

_WORD_BYTES = make_translation_table(lower=False)

# Word shapes keep punctuation and map every other byte to its character class.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("a") : ord("z") + 1], _BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord(
    "a"
), ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1], _BYTE_CLASSES[0x80:] = ord("0"), ord("a")


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model: labelled unit vectors, and the matrix that projects term frequencies into their space."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    n_neighbours: int

    @classmethod
    def of(
        cls,
        frequencies: np.ndarray,
        labels: np.ndarray,
        idf: np.ndarray,
        n_dimensions: int,
        n_neighbours: int,
    ) -> "NeighbourModel":
        blocks = np.array_split(frequencies, 1 + frequencies.size // _BLOCK_CELLS)
        _, eigenvectors = np.linalg.eigh(
            sum((tfidf := _l2_normalize(block * idf)).T @ tfidf for block in blocks)
        )
        projection = (
            idf[:, None] * eigenvectors[:, ::-1][:, : min(n_dimensions, len(labels))]
        )
        return cls(
            projection,
            np.concatenate([_l2_normalize(block @ projection) for block in blocks]),
            labels,
            n_neighbours,
        )

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _l2_normalize(term_frequencies(texts) @ self.projection)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the weighted mean label of each text's nearest examples. Weights increase with cosine similarity."""
        if not len(self.labels):
            return np.zeros(len(texts))
        n_blocks = 1 + len(texts) * len(self.labels) // _BLOCK_CELLS
        return np.concatenate(
            [self._vote(block) for block in np.array_split(self.embed(texts), n_blocks)]
        ).round(9)

    def _vote(self, vectors: np.ndarray) -> np.ndarray:
        cosines = vectors @ self.examples.T
        k = min(self.n_neighbours, len(self.labels))
        min_cosine = np.maximum(
            np.partition(cosines, -k)[:, -k, None] - _EPSILON, _EPSILON
        )
        text_idx, example_idx = np.divmod(
            np.flatnonzero(cosines >= min_cosine), len(self.labels)
        )
        weights = (
            cosines[text_idx, example_idx]
            / (1 + _SMOOTHING - cosines[text_idx, example_idx])
        ) ** 2
        label_sum, weight_sum = (
            np.bincount(text_idx, w, len(vectors))
            for w in (weights * self.labels[example_idx], weights)
        )
        return label_sum / np.maximum(weight_sum, _EPSILON)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    n_dimensions: int = 48,
    n_neighbours: int = 7,
) -> NeighbourModel:
    """Fit the model on the documents that have a row in ``labels`` (``doc_id``, and ``label`` as 0 or 1).

    IDF is computed over all of ``docs``. At most ``max_examples`` labelled documents are sampled by a hash of
    their ID as training examples, which caps the model at about 4 MB by default.

    Null IDs and labels are ignored. An ID with multiple labels uses their mean, and one with multiple texts uses
    the first in code point order. With no examples, the model scores every text 0.
    """
    if min(max_examples, n_dimensions, n_neighbours) < 1:
        raise ValueError("max_examples, n_dimensions and n_neighbours must be positive")
    texts = docs.select("doc_id", "text")
    mean_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    matched_labels = materialize(
        mean_labels.join(docs.select("doc_id").distinct(), "doc_id"), "labelled"
    )
    sample = bounded_sample(matched_labels, max_examples, "doc_id")
    examples = (
        texts.join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    terms = make_text_udf(_packed_frequencies, "binary")("text")
    with fallback_settings(docs.sparkSession, ARROW_BATCH_SETTINGS):
        idf = _compute_idf(repartition_if_small(texts, "doc_id"))
        table = (
            examples.select("doc_id", "label", terms.alias("terms"))
            .toArrow()
            .sort_by("doc_id")
        )
    frequencies = Ragged.from_binary(table["terms"], np.float32).values.reshape(
        -1, N_TERMS
    )
    return NeighbourModel.of(
        frequencies, table["label"].to_numpy(), idf, n_dimensions, n_neighbours
    )


def score_quality(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1: the weighted mean label of the examples nearest to each full ``text``.

    Every text is compared with every example, and all examples tied with the k-th nearest are included. The score
    depends only on the text. A text that is null, has no words or is similar to no example scores 0. Very long texts
    are processed in chunks, and only their word trigrams, at 8 bytes each, are held in memory all at once.
    """
    broadcast_model = share(docs.sparkSession, model)
    score_udf = make_text_udf(
        lambda texts: pa.array(broadcast_model.value.score(texts)), "double"
    )
    # Mark the UDF nondeterministic, or a filter on the score would get its own copy and score every text twice.
    return repartition_if_small(docs, "text").withColumn(
        "score", score_udf.asNondeterministic()("text")
    )


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return a document-term matrix of ``sqrt(term count / word count)``."""
    if is_oversized_text(texts):
        counts, last_word = 0, []
        for words in Words.in_stretches(texts, _WORD_BYTES):
            hashes = words.hashes()
            counts += _count_words(words, hashes)
            counts[0, -1] += np.isin(hashes.values[:1], last_word).sum()
            last_word = hashes.values[-1:] if len(hashes.values) else last_word
        trigrams = feature_sets(texts, _WORD_BYTES, Shingles(3))
    else:
        hashes = (words := Words.of(texts, _WORD_BYTES)).hashes()
        counts = _count_words(words, hashes)
        trigrams = ngram_hashes(hashes, 3).distinct()
    n_words = counts[:, :WORD_TERMS].sum(axis=1)
    repeated_trigrams = np.maximum(n_words - 2 - trigrams.sizes, 0)
    repetition_terms = _REPETITION_WEIGHT * np.column_stack(
        [repeated_trigrams, counts[:, -1]]
    )
    length_bucket = np.minimum(np.frexp(n_words)[1], LENGTH_TERMS - 1)
    length_terms = (
        _LENGTH_WEIGHT * n_words[:, None] * np.eye(LENGTH_TERMS)[length_bucket]
    )
    terms = np.hstack([counts[:, :-1], length_terms, repetition_terms])
    return np.sqrt(terms / np.maximum(n_words, 1)[:, None]).astype(np.float32)


def _count_words(words: Words, hashes: Ragged) -> np.ndarray:
    """Return each text's word term counts, shape term counts and number of consecutive repeated words, in that order."""
    text_idx, n_texts = hashes.owners, hashes.n_lists

    def count_terms(term_hashes: np.ndarray, n_terms: int) -> np.ndarray:
        flat_idx = text_idx * n_terms + ((term_hashes >> 32) * n_terms >> 32).view(
            np.int64
        )
        return np.bincount(flat_idx, minlength=n_texts * n_terms).reshape(-1, n_terms)

    offsets = words.starts, (words.starts + words.ends) // 2, words.ends - 1
    first, middle, last = (_BYTE_CLASSES[words.data[offset]] for offset in offsets)
    length_bucket = np.minimum((words.ends - words.starts) // 4, 4).view(np.uint64)
    shapes = mix64(first << 24 | middle << 16 | last << 8 | length_bucket)
    n_repeats = np.bincount(
        text_idx[~is_run_start(hashes.values, text_idx)], minlength=n_texts
    )
    return np.column_stack(
        [
            count_terms(hashes.values, WORD_TERMS),
            count_terms(shapes, SHAPE_TERMS),
            n_repeats,
        ]
    )


def _packed_frequencies(texts: pa.Array) -> pa.Array:
    return Ragged(
        term_frequencies(texts).ravel(), N_TERMS * np.arange(len(texts) + 1)
    ).to_binary()


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute each term's smoothed inverse document frequency. Each task emits one partial count per term."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freq, n_docs = np.zeros(N_TERMS, np.int64), 0
        for batch in batches:
            n_docs += len(batch)
            for row_slice in iter_slices(batch["text"]):
                doc_freq += np.count_nonzero(
                    term_frequencies(batch["text"][row_slice]), axis=0
                )
        yield pa.record_batch(
            {
                "term": np.arange(N_TERMS),
                "holders": doc_freq,
                "n_docs": np.full(N_TERMS, n_docs),
            }
        )

    counts = docs.select("text").mapInArrow(
        count_doc_freqs, "term bigint, holders bigint, n_docs bigint"
    )
    idf = np.ones(N_TERMS)
    for term, doc_freq, n_docs in (
        counts.groupBy("term").sum("holders", "n_docs").collect()
    ):
        idf[term] += np.log((1 + n_docs) / (1 + doc_freq))
    return idf


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), _EPSILON
    )
