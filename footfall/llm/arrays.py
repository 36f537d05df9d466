"""Vectorized NumPy helpers for Arrow batches of text."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in slices of this size so temporary arrays stay small and fit in the CPU cache.
SLICE_BYTES = 2**19

WHITESPACE = b" \t\n\x0b\x0c\r"
SPACE = WHITESPACE[0]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_FIRST_BYTES = np.array([256**n - 1 for n in range(9)], np.uint64)


class Ragged(NamedTuple):
    """A ragged array stored as flat values and offsets: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_one(cls, values: np.ndarray) -> "Ragged":
        return cls(values, np.array([0, len(values)]))

    @classmethod
    def concatenate(cls, parts: Iterable["Ragged"]) -> "Ragged":
        """Concatenate one or more ragged arrays in order."""
        first, *rest = parts = list(parts)
        if not rest:
            return first
        return cls.of_sizes(
            np.concatenate([part.values for part in parts]),
            np.concatenate([part.sizes for part in parts]),
        )

    @classmethod
    def from_binary(cls, column: pa.Array | pa.ChunkedArray, dtype) -> "Ragged":
        """Read each string or binary value as a list of ``dtype``. Nulls become empty lists."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values.tobytes()),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.n_lists, buffers).cast(
            pa.binary()
        )

    @property
    def n_lists(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        return self.bounds[1:] - self.bounds[:-1]

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(self.n_lists), self.sizes)

    def at(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def take(self, indices: np.ndarray) -> "Ragged":
        sizes = self.sizes[indices]
        if self.n_lists == 1:
            return Ragged.of_sizes(np.tile(self.at(0), len(sizes)), sizes)
        return Ragged.of_sizes(self.values[ranges(self.bounds[indices], sizes)], sizes)

    def in_parts(self) -> Iterator["Ragged"]:
        """Yield one or more chunks of bounded size. Each contains every list, clipped to that chunk's values."""
        for start in range(0, max(len(self.values), 1), SLICE_BYTES):
            values = self.values[start : start + SLICE_BYTES]
            yield Ragged(values, np.clip(self.bounds - start, 0, len(values)))

    def sums(self) -> np.ndarray:
        prefix_sums = np.cumulative_sum(self.values, include_initial=True)
        return prefix_sums[self.bounds[1:]] - prefix_sums[self.bounds[:-1]]

    def distinct(self) -> "Ragged":
        """Return each list deduplicated and sorted in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_first = is_run_start(values)
        is_first[self.bounds[:-1][self.sizes > 0]] = True
        unique_indices = np.flatnonzero(is_first)
        return Ragged(
            values[unique_indices], np.searchsorted(unique_indices, self.bounds)
        )


class Words(NamedTuple):
    """The words in a batch of texts, as byte ranges of ``data``. ``bounds`` holds the word offset of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Tokenize texts by mapping each byte through ``translation_table`` and splitting on spaces."""
        texts = texts.cast(pa.binary()).fill_null(b"")
        padded = Ragged.from_binary(
            pc.binary_join_element_wise(texts, b"", b" "), np.uint8
        )
        data = np.frombuffer(
            padded.values.tobytes().translate(translation_table), np.uint8
        )
        word_boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
        starts, ends = word_boundaries.reshape(-1, 2).T.copy()
        return cls(data, starts, ends, np.searchsorted(starts, padded.bounds))

    @classmethod
    def in_stretches(
        cls, text: pa.Array, translation_table: bytes
    ) -> Iterator["Words"]:
        """Tokenize a single text in chunks, each with a bounded number of words."""
        is_separator = np.frombuffer(translation_table, np.uint8) == SPACE
        return (
            cls.of(chunk, translation_table)
            for chunk in iter_text_chunks(text, is_separator.take)
        )

    def hashes(self) -> Ragged:
        """Compute a 64-bit hash of each word, reading it in 8-byte blocks."""
        blocks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            (blocks[self.starts] & _FIRST_BYTES[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN
        )
        long_idx = np.flatnonzero(lengths > 8)
        tail_sizes = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, tail_sizes)
        offsets = 8 * ranges(np.ones_like(long_idx), tail_sizes)
        tail_blocks = (
            blocks[self.starts[word_idx] + offsets]
            & _FIRST_BYTES[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        hashes[long_idx] = mix64(
            hashes[long_idx]
            + Ragged.of_sizes(
                mix64(tail_blocks - offsets.view(np.uint64) * GOLDEN), tail_sizes
            ).sums()
        )
        return Ragged(hashes, self.bounds)


def make_translation_table(separators: bytes = WHITESPACE, lower: bool = True) -> bytes:
    """Build a byte translation table that maps ``separators`` to spaces and, if ``lower`` is set, A-Z to a-z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower else table


def ngram_hashes(words: Ragged, n: int) -> Ragged:
    """Hash the n-grams of each list. A non-empty list shorter than ``n`` counts as a single n-gram."""
    pad_offsets = (n - 1) * np.arange(words.n_lists + 1)
    padded = np.zeros(len(words.values) + pad_offsets[-1] + n, np.uint64)
    padded[ranges((words.bounds + pad_offsets)[:-1], words.sizes)] = words.values
    window_hashes = padded[:-n].copy()
    for step in range(1, n):
        window_hashes *= GOLDEN
        window_hashes += padded[step : step - n]
    ngram_counts = np.maximum(words.sizes - n + 1, np.minimum(words.sizes, 1))
    return Ragged.of_sizes(
        mix64(window_hashes[ranges((words.bounds + pad_offsets)[:-1], ngram_counts)]),
        ngram_counts,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that differ from the previous row."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last run."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def iter_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, row_overhead: int = 256
) -> Iterator[slice]:
    """Split a column into slices of about ``max_bytes``, counting ``row_overhead`` extra bytes per row.

    Individual texts are never split, and an oversized text gets its own slice.
    """
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + row_overhead
    )
    for start, end in pairwise(
        run_bounds((np.cumsum(sizes) - sizes) // max_bytes, sizes > max_bytes).tolist()
    ):
        yield slice(start, end)


def is_oversized_text(texts: pa.Array) -> bool:
    """Return whether a slice is a single oversized text that should be read with ``iter_text_chunks``."""
    return len(texts) == 1 and texts.nbytes > SLICE_BYTES


def iter_text_chunks(
    text: pa.Array, is_boundary: Callable[[np.ndarray], np.ndarray]
) -> Iterator[pa.Array]:
    """Split a single-text array into single-element chunks of about ``SLICE_BYTES``.

    ``is_boundary`` takes an array of bytes and returns a mask of those that may start a chunk.
    """
    data = Ragged.from_binary(text, np.uint8).values
    block_starts = range(SLICE_BYTES, len(data), SLICE_BYTES)
    split_points = [
        pos + i
        for pos in block_starts
        for i in np.flatnonzero(is_boundary(data[pos : pos + SLICE_BYTES]))[:1].tolist()
    ]
    for start, end in pairwise([0, *split_points, len(data)]):
        yield Ragged.of_one(data[start:end]).to_binary()
