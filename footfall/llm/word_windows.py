"""Sorted runs of sliding word windows, used to count all n-grams up to the window width.

Each word in a text starts one *window*: the language, the word itself, and the following words in the same
segment, padded to a fixed width. In lexicographic order, windows that start with a given n-gram are contiguous, and
their count is its frequency (Berberich and Bedathur, "Computing n-gram statistics in MapReduce", 2013).
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate, batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from footfall.llm.arrays import (
    SPACE,
    Ragged,
    is_oversized_text,
    run_bounds,
    iter_slices,
    is_run_start,
    iter_text_chunks,
)

# Delimiters that end a text segment ("piece"), and those that separate words within a segment.
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
WORD_GAPS = " \t"

_PIECE_END = ord("\n")
_NORMALIZATION_TABLE = bytes.maketrans(
    (PIECE_ENDS + WORD_GAPS).encode(), b"\n" * len(PIECE_ENDS) + b"  "
).lower()


class Windows(NamedTuple):
    """Distinct windows in lexicographic order.

    Attributes:
        vocabulary: The words and languages in byte order. The first entry is the empty padding token.
        ranks: Indices into ``vocabulary``, with one row for the language and one per window position.
        counts: The number of occurrences of each window.
    """

    vocabulary: pa.Array
    ranks: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_words(cls, words: pa.Table, n_windows: int, width: int) -> "Windows":
        """Build the windows that start at the first ``n_windows`` rows (``lang``, ``word``, ``ends_piece``)."""
        vocabulary, ranks = _rank([*words["lang"].chunks, *words["word"].chunks])
        lang_ranks, word_ranks = np.split(ranks, 2)
        word_ranks, has_next = (
            np.pad(column, (0, width))
            for column in (word_ranks, ~words["ends_piece"].to_numpy())
        )
        rows = [lang_ranks[:n_windows]]
        in_segment = np.ones(n_windows, bool)
        for offset in range(width):
            rows.append(word_ranks[offset : offset + n_windows] * in_segment)
            in_segment &= has_next[offset : offset + n_windows]
        return cls._sorted(vocabulary, np.stack(rows), np.ones(n_windows, np.int64))

    @classmethod
    def merge(cls, runs: Sequence["Windows"]) -> "Windows":
        vocabulary, ranks = _rank([run.vocabulary for run in runs])
        offsets = accumulate((len(run.vocabulary) for run in runs), initial=0)
        remapped_ranks = np.hstack(
            [ranks[offset:][run.ranks] for offset, run in zip(offsets, runs)]
        )
        return cls._sorted(
            vocabulary, remapped_ranks, np.concatenate([run.counts for run in runs])
        )

    @classmethod
    def _sorted(
        cls, vocabulary: pa.Array, ranks: np.ndarray, counts: np.ndarray
    ) -> "Windows":
        order = _radix_argsort(ranks, len(vocabulary))
        ranks = ranks.take(order, axis=1)
        starts = run_bounds(*ranks)[:-1]
        return cls(
            vocabulary,
            ranks.take(starts, axis=1),
            np.add.reduceat(counts[order], starts),
        )

    def cut(self, splitters: Sequence[list[bytes]]) -> Iterator[tuple[int, "Windows"]]:
        """Range-partition by ascending ``splitters``, yielding the index and windows of each non-empty partition."""

        def get_sort_key(window_index: int) -> list[bytes]:
            return [
                self.vocabulary[rank].as_py()
                for rank in self.ranks[:, window_index].tolist()
            ]

        bounds = (
            bisect_left(range(len(self.counts)), splitter, key=get_sort_key)
            for splitter in splitters
        )
        rank_map = np.empty(len(self.vocabulary), np.uint32)
        for partition_id, (start, end) in enumerate(
            pairwise([0, *bounds, len(self.counts)])
        ):
            if start < end:
                ranks = self.ranks[:, start:end]
                is_used = np.zeros(len(self.vocabulary), bool)
                is_used[ranks] = is_used[0] = True
                used_ranks = np.flatnonzero(is_used)
                rank_map[used_ranks] = np.arange(len(used_ranks))
                yield partition_id, Windows(
                    self.vocabulary.take(used_ranks),
                    rank_map[ranks],
                    self.counts[start:end],
                )

    def prefix_counts(self, min_count: int) -> Iterator[pa.RecordBatch]:
        """Yield ``lang``, ``words`` and ``count`` for prefixes that occur at least ``min_count`` times.

        This includes the empty prefix. Prefixes of the first and last windows may continue in other runs,
        so they are always emitted and flagged as ``is_partial``.
        """
        is_new_prefix = np.zeros(len(self.counts), bool)
        tokens = self.vocabulary.cast(pa.string())
        for length, row in enumerate(self.ranks):
            is_new_prefix |= is_run_start(row)
            starts = np.flatnonzero(is_new_prefix)
            counts = np.add.reduceat(self.counts, starts)
            is_partial = (starts == 0) | (starts == starts[-1])
            mask = ((counts >= min_count) | is_partial) & (
                (row[starts] > 0) | (length == 0)
            )
            ranks = self.ranks[: length + 1, starts[mask]]
            words = pa.ListArray.from_arrays(
                length * np.arange(mask.sum() + 1), tokens.take(ranks[1:].T.ravel())
            )
            columns = tokens.take(ranks[0]), words, counts[mask], is_partial[mask]
            yield pa.record_batch(
                list(columns), ["lang", "words", "count", "is_partial"]
            )

    def encode(self) -> bytes:
        """Serialize and compress the windows. Integers are split into byte planes, as most are nearly constant."""
        words = Ragged.from_binary(self.vocabulary, np.uint8)
        sizes = words.sizes.astype(np.uint32)
        integers = np.concatenate(
            [sizes, self.ranks.ravel(), self.counts.view(np.uint32)]
        )
        header = np.array([words.n_lists, *self.ranks.shape])
        planes = integers.view(np.uint8).reshape(-1, 4).T.copy()
        return zstandard.compress(b"".join([header, planes, words.values]), 1)

    @classmethod
    def decode(cls, encoded: bytes) -> "Windows":
        data = np.frombuffer(zstandard.decompress(encoded), np.uint8)
        n_words, n_rows, n_windows = data[:24].view(np.int64).tolist()
        planes, word_bytes = np.split(
            data[24:], [4 * (n_words + (n_rows + 2) * n_windows)]
        )
        integers = np.column_stack(planes.reshape(4, -1)).view(np.uint32).ravel()
        sizes, ranks, counts = np.split(
            integers, [n_words, n_words + n_rows * n_windows]
        )
        return cls(
            Ragged.of_sizes(word_bytes, sizes).to_binary(),
            ranks.reshape(n_rows, -1),
            counts.view(np.int64),
        )


def iter_sorted_window_chunks(
    batches: Iterator[pa.RecordBatch], width: int, chunk_bytes: int
) -> Iterator[Windows]:
    """Yield the windows of (``lang``, ``text``) rows per roughly ``chunk_bytes`` of text. A chunk may end mid-text."""
    buffer, n_bytes = [], 0
    for words in _word_stream(batches):
        buffer.append(words)
        n_bytes += words["word"].total_values_length + len(words)
        if (
            n_bytes >= chunk_bytes
            and (n_complete := sum(map(len, buffer)) - width + 1) > 0
        ):
            table = pa.Table.from_batches(buffer)
            buffer = table[n_complete:].to_batches()
            n_bytes = 0
            yield Windows.of_words(table, n_complete, width)
    if n_remaining := sum(map(len, buffer)):
        yield Windows.of_words(pa.Table.from_batches(buffer), n_remaining, width)


def _word_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for span in iter_slices(batch["text"]):
            texts = pc.binary_join_element_wise(
                batch["text"][span].cast(pa.binary()), b"", b"\n"
            )
            for chunk in (
                iter_text_chunks(texts, _starts_word)
                if is_oversized_text(texts)
                else [texts]
            ):
                yield _split_words(chunk, batch["lang"][span].cast(pa.binary()))


def _split_words(texts: pa.Array, langs: pa.Array) -> pa.RecordBatch:
    text_bytes = Ragged.from_binary(texts, np.uint8)
    data, in_word = _normalize_bytes(text_bytes.values)
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        .reshape(-1, 2)
        .T.copy()
    )
    starts_segment = np.zeros(len(starts) + 1, bool)
    starts_segment[np.searchsorted(starts, np.flatnonzero(data == _PIECE_END))] = True
    return pa.record_batch(
        {
            "lang": langs.take(
                Ragged(starts, np.searchsorted(starts, text_bytes.bounds)).owners
            ),
            "word": Ragged.of_sizes(data[in_word], ends - starts).to_binary(),
            "ends_piece": starts_segment[1:],
        }
    )


def _normalize_bytes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased bytes with normalized word and segment delimiters, and a mask of the bytes in words."""
    data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    return data, (data != SPACE) & (data != _PIECE_END)


def _starts_word(data: np.ndarray) -> np.ndarray:
    _, in_word = _normalize_bytes(data)
    return in_word & np.diff(in_word, prepend=True)


def _rank(arrays: list[pa.Array]) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``arrays`` into a byte-sorted vocabulary (including the empty word) and an index per value."""
    encoded = pa.concat_arrays([*arrays, pa.array([b""])]).dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    ranks = np.empty(len(order), np.uint32)
    ranks[order] = np.arange(len(order))
    return encoded.dictionary.take(order), ranks[encoded.indices.to_numpy()[:-1]]


def _radix_argsort(ranks: np.ndarray, n_words: int) -> np.ndarray:
    """Argsort the columns by LSD radix sort. Each pass packs the position and as many rows as fit into an int64 key."""
    size = ranks.shape[1]
    rank_bits = n_words.bit_length()
    position_bits = size.bit_length()
    order = np.arange(size)
    for rows in batched(ranks[::-1], (63 - position_bits) // rank_bits):
        keys = sum(row.astype(np.int64) << rank_bits * i for i, row in enumerate(rows))
        keys = keys[order] << position_bits | np.arange(size)
        keys.sort()
        order = order[keys & 2**position_bits - 1]
    return order
