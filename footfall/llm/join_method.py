"""Strategy interface for exact Jaccard self-joins, and generation of each set's entries and keys per size band."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from footfall.llm.arrays import GOLDEN, Ragged, mix64, ranges, iter_slices
from footfall.llm.neighbourhoods import BAND_BITS
from footfall.scratch import materialize

DIGEST = ("number", "check")

_SUMMARY_SCHEMA = "size bigint, number bigint, check bigint, entries array<struct<entry bigint, spare bigint, n_keys bigint>>"

DifferenceBound = Callable[[int, np.ndarray], np.ndarray]
"""Returns a lower bound on the symmetric difference size between one set in a tile and each of its candidates."""


class JoinMethod(ABC):
    """Strategy for finding sets with Jaccard similarity of at least ``threshold``. Band b covers sizes up to 2**b."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        self.threshold = Fraction(threshold).limit_denominator(10**6)

    @abstractmethod
    def sets(self, texts: pa.Array) -> Ragged:
        """Convert each text to a set of unsigned 64-bit integers, sorted ascending."""

    @abstractmethod
    def keys(self, sets: Ragged, bands: np.ndarray) -> tuple[Ragged, np.ndarray]:
        """Return each set's blocking keys in its given band, and how many can be dropped without missing a match."""

    @abstractmethod
    def difference_bound(self, sets: Ragged) -> DifferenceBound:
        """Build the candidate filter for the sets in one tile."""

    def element_keys(
        self, sets: Ragged, bands: np.ndarray
    ) -> tuple[Ragged, np.ndarray]:
        """Like ``keys``, but use the elements as keys. A set that needs an overlap of n can drop any n - 1."""
        min_overlap = -(
            -sets.sizes * self.threshold.numerator // self.threshold.denominator
        )
        band_keys = mix64(
            sets.values + np.repeat(bands.view(np.uint64) * GOLDEN, sets.sizes)
        )
        return Ragged(band_keys, sets.bounds), min_overlap - 1

    def largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.threshold.denominator // self.threshold.numerator

    def allowed_difference(
        self, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still meet the threshold."""
        max_ratio = (1 - self.threshold) / (1 + self.threshold)
        return (sizes + other_sizes) * max_ratio.numerator // max_ratio.denominator


class _Entries(NamedTuple):
    sizes: np.ndarray
    digests: list[np.ndarray]
    numbers: Ragged
    keys: Ragged
    spare: np.ndarray


@dataclass(frozen=True)
class KeyGenerator:
    """Generates keys for each text's set in its own size band and in every larger band that could hold a match.

    Uses the join method's keys, or the set's elements if ``by_element`` is true.
    """

    method: JoinMethod
    by_element: bool = False

    def list_keys(self, batch: pa.RecordBatch) -> tuple[np.ndarray, Ragged]:
        chunks = [
            self._enter(batch["text"][row_slice])
            for row_slice in iter_slices(batch["text"])
        ]
        keys = Ragged.concatenate(chunk.keys for chunk in chunks)
        return np.concatenate([chunk.numbers.values for chunk in chunks]), Ragged(
            keys.values.view(np.int64), keys.bounds
        )

    def summaries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                chunk = self._enter(batch["text"][row_slice])
                fields = chunk.numbers.values, chunk.spare, chunk.keys.sizes
                entries = pa.StructArray.from_arrays(
                    fields, ["entry", "spare", "n_keys"]
                )
                entries_per_set = pa.ListArray.from_arrays(
                    chunk.numbers.bounds, entries
                )
                passthrough = batch[row_slice].drop_columns("text")
                columns = [
                    *passthrough.columns,
                    chunk.sizes,
                    *chunk.digests,
                    entries_per_set,
                ]
                yield pa.record_batch(
                    columns, [*passthrough.column_names, "size", *DIGEST, "entries"]
                )

    def _enter(self, texts: pa.Array) -> _Entries:
        sets = self.method.sets(texts)
        set_ids, checksums = sum(map(_digest_sets, sets.in_parts()))
        set_ids = (set_ids >> (BAND_BITS + 1)).view(np.int64)
        first_band = _size_band(sets.sizes)
        last_band = _size_band(self.method.largest_partner(sets.sizes))
        bands = Ragged.of_sizes(
            ranges(first_band, last_band - first_band + 1), last_band - first_band + 1
        )
        entry_ids = Ragged(
            set_ids[bands.owners] << BAND_BITS | bands.values, bands.bounds
        )
        key_fn = self.method.element_keys if self.by_element else self.method.keys
        keys, n_droppable = key_fn(sets.take(bands.owners), bands.values)
        return _Entries(
            sets.sizes,
            [set_ids, checksums.view(np.int64)],
            entry_ids,
            keys,
            n_droppable,
        )


def summarise_sets(texts_df: DataFrame, key_generator: KeyGenerator) -> DataFrame:
    """Replace ``text`` with the ``size``, ``DIGEST`` and ``entries`` of its set, and materialize the result."""
    schema = StructType(
        [*texts_df.drop("text").schema, *StructType.fromDDL(_SUMMARY_SCHEMA)]
    )
    return materialize(
        texts_df.mapInArrow(key_generator.summaries, schema), "summaries"
    )


def _digest_sets(sets: Ragged) -> np.ndarray:
    """Compute two order-independent digests per set, each a sum of element hashes."""
    hashes = mix64(sets.values)
    return np.stack(
        [Ragged(values, sets.bounds).sums() for values in (hashes, mix64(hashes))]
    )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(sizes, 1) - 1)[1].astype(np.int64)
