"""Exact near-duplicate detection by Jaccard similarity of word shingles, using parity sketches.

Each shingle is hashed to a bucket of a sketch and XORed into it. Shared shingles cancel out, so the number of
buckets in which two sketches differ is at most the size of the sets' symmetric difference. The sketch has two uses:

* Candidate generation: when it is split into more blocks than similar sets can differ in, they must agree on at
  least one block, by the pigeonhole principle. Sets in the same size band are joined on their blocks.
* Filtering: with one bit per bucket, the Hamming distance prunes nearly all false positives from the join.

The remaining candidate pairs are verified against the full shingle sets.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, struct

from footfall.llm.arrays import GOLDEN, Ragged, make_translation_table, mix64
from footfall.llm.documents import (
    DOC_KEY_COLUMNS,
    join_document_attributes,
    document_key,
)
from footfall.llm.join_method import DifferenceBound, JoinMethod
from footfall.llm.set_join import TILE_BYTES, group_similar
from footfall.llm.word_sets import Shingles, feature_sets
from footfall.operators.frames import unique_column_name
from footfall.operators.joins import join_dimension
from footfall.scratch import materialize

# Allocating more blocks than may differ lets a set skip those that contain only boilerplate.
_BLOCKS_PER_DIFFERENCE, _LEAST_BLOCKS = 1.5, 128

# At this width the Hamming distance underestimates a difference near the threshold by about 2%.
_BITS_PER_SHINGLE = 12


class ParitySketchJoin(JoinMethod):
    def __init__(self, threshold: float, width: int):
        super().__init__(threshold)
        if width < 1:
            raise ValueError("width must be positive")
        self.width = width

    def sets(self, texts: pa.Array) -> Ragged:
        return feature_sets(texts, make_translation_table(), Shingles(self.width))

    def keys(self, sets: Ragged, bands: np.ndarray) -> tuple[Ragged, np.ndarray]:
        """Return each set's join keys, one per nonzero 64-bit sketch block, and how many of them it may skip."""
        band_size = 1 << bands
        n_blocks = np.maximum(
            _BLOCKS_PER_DIFFERENCE * self.allowed_difference(band_size, band_size),
            _LEAST_BLOCKS,
        )
        n_blocks = n_blocks.astype(np.int64)
        sketches = Ragged.of_sizes(np.zeros(n_blocks.sum(), np.uint64), n_blocks)
        for chunk in sets.in_parts():
            set_indices, shingles = chunk.owners, chunk.values
            np.bitwise_xor.at(
                sketches.values,
                sketches.bounds[set_indices] + _place(shingles, n_blocks[set_indices]),
                shingles,
            )
        nonzero = np.flatnonzero(sketches.values)
        keys = Ragged(
            sketches.values[nonzero], np.searchsorted(nonzero, sketches.bounds)
        )
        max_diffs = self.allowed_difference(
            sets.sizes, np.minimum(self.largest_partner(sets.sizes), band_size)
        )
        band_keys = mix64(
            keys.values + np.repeat(bands.view(np.uint64) * GOLDEN, keys.sizes)
        )
        return Ragged(band_keys, keys.bounds), keys.sizes - max_diffs - 1

    def difference_bound(self, sets: Ragged) -> DifferenceBound:
        n_bits = 64 * (1 + _BITS_PER_SHINGLE * len(sets.values) // (64 * sets.n_lists))
        sketches = np.zeros((sets.n_lists, n_bits // 64), np.uint64)
        for chunk in sets.in_parts():
            bits = chunk.owners * n_bits + _place(chunk.values, n_bits)
            np.bitwise_xor.at(
                sketches.ravel(), bits >> 6, np.uint64(1) << (bits & 63).view(np.uint64)
            )
        return lambda left, candidates: np.bitwise_count(
            sketches[candidates] ^ sketches[left]
        ).sum(axis=1, dtype=np.int64)


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= ``threshold``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A document's set contains its distinct shingles
    of ``width`` words, or the whole word sequence if that is shorter. Shingles are compared by 64-bit hash;
    barring collisions, there are no false positives or false negatives.

    A row has no links if its text is null or has no words. A row with a null ``doc_id`` has no links and a null
    component. Rows with the same ``doc_id`` are all returned, in one component. Other columns are ignored.
    Very long texts are read in chunks, but a few copies of the set, at 8 bytes per shingle, are held in memory.

    Returns:
        One row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in its group.
    """
    return group_similar(
        docs, ParitySketchJoin(threshold, width), tile_bytes
    ).withColumnRenamed("size", "n_shingles")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` in each ``group_near_duplicates`` group.

    If several rows have that id, a single row with the lowest text hash is kept. Rows with a null
    ``doc_id`` belong to no group and are all kept.
    """
    grouped = group_near_duplicates(docs, threshold, width).where(
        col("doc_id").isNotNull()
    )
    is_canonical = (col("doc_id") == col("component_id")).alias("stays")
    affected = materialize(
        grouped.groupBy("doc_id", is_canonical).count().where("count > 1 OR NOT stays"),
        "affected",
    )
    keys = docs.select(col("doc_id").cast("bigint"), *document_key())
    keep_flags = materialize(
        join_dimension(keys, affected, ["doc_id"])
        .select(*DOC_KEY_COLUMNS, "stays")
        .distinct(),
        "fates",
    )
    flag_col = unique_column_name(docs, "fate")
    unaffected = (
        join_document_attributes(docs, keep_flags, flag_col)
        .where(col(flag_col).isNull())
        .drop(flag_col)
    )
    if keep_flags.where("stays").isEmpty():
        return unaffected
    canonical_rows = join_document_attributes(
        docs, keep_flags.where("stays"), flag_col, "inner"
    ).drop(flag_col)
    doc_id, variant = document_key()
    return unaffected.union(
        canonical_rows.groupBy(doc_id)
        .agg(min_by(struct("*"), variant).alias("row"))
        .select("row.*")
    )


def _place(shingles: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
    return (shingles >> 36).view(np.int64) * n_buckets >> 28
