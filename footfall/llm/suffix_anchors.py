"""Select the suffixes to sort to find every duplicate window, and extract the duplicates from the sorted order.

Each window of ``length`` bytes has an *anchor* (its minimizer): the position with the lowest hash among its first
``reach`` positions. Identical windows have their anchor at the same offset, and adjacent windows usually share one.
Two identical windows therefore appear as two anchors whose suffixes and preceding bytes form a long enough match.
The ``length - reach + 1`` bytes starting at an anchor, its *core*, are contained in all of its windows, so
matching anchors are grouped together when the suffixes are sorted.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import GOLDEN, Ragged, sliding_uint64, is_run_start
from footfall.llm.suffix_runs import common_prefix

_POSITIONS_PER_BATCH = 2**16


class Anchors(NamedTuple):
    """Anchors for a batch of texts, stored as offsets into their concatenated bytes.

    An anchor's *context* is the union of its windows: the byte range ``[start, end)``.
    """

    texts: np.ndarray
    starts: np.ndarray
    positions: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Ragged, length: int, reach: int) -> "Anchors":
        n_windows = len(texts.values) - length + 1
        batch_changes = [
            _anchor_changes(
                texts,
                batch_start,
                min(batch_start + _POSITIONS_PER_BATCH, n_windows),
                length,
                reach,
            )
            for batch_start in range(0, n_windows, _POSITIONS_PER_BATCH)
        ]
        starts, positions = np.concatenate(
            [np.zeros((2, 0), np.int64), *batch_changes], axis=1
        )
        text_indices = np.searchsorted(texts.bounds, starts, side="right") - 1
        is_new = is_run_start(text_indices, positions)
        text_indices = text_indices[is_new]
        starts = starts[is_new]
        positions = positions[is_new]
        ends = np.minimum(
            np.append(starts, n_windows)[1:] + length - 1,
            texts.bounds[text_indices + 1],
        )
        return cls(text_indices, starts, positions, ends).take(ends - starts >= length)

    def take(self, selection: np.ndarray) -> "Anchors":
        return Anchors(*(column[selection] for column in self))


def repeated_extents(
    lead_ins: list[bytes], lcps: list[int], length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (anchor index, backward length, forward length) for matches among sorted anchors with the same core.

    Only matches of at least ``length`` bytes are yielded, including each anchor's longest in either direction.
    ``lcps`` holds the longest common prefix (LCP) lengths of adjacent suffixes. Each LCP interval is sorted by
    its suffixes' reversed preceding bytes, which makes the best matches adjacent.
    """
    rev_lead_ins = [lead_in[::-1] for lead_in in lead_ins]
    intervals = [(0, len(lead_ins))]
    while intervals:
        start, end = intervals.pop()
        forward_len = min(lcps[start + 1 : end])
        min_len = max(length - forward_len, 0)
        candidates = sorted(
            (i for i in range(start, end) if len(rev_lead_ins[i]) >= min_len),
            key=rev_lead_ins.__getitem__,
        )
        for i, j in pairwise(candidates):
            if rev_lead_ins[i][:min_len] == rev_lead_ins[j][:min_len]:
                backward_len = common_prefix(rev_lead_ins[i], rev_lead_ins[j], min_len)
                yield from (
                    (i, backward_len, forward_len),
                    (j, backward_len, forward_len),
                )
        split_points = [
            start,
            *(i for i in range(start + 1, end) if lcps[i] == forward_len),
            end,
        ]
        intervals += [
            (low, high) for low, high in pairwise(split_points) if high - low > 1
        ]


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent (id, variant, start, end) spans within each document and return them sorted."""
    spans = spans[np.lexsort(spans.T[::-1])]
    # Offset each document past the previous one so that a single running maximum works across all documents.
    doc_offsets = np.cumsum(is_run_start(spans[:, 0], spans[:, 1])) << 32
    max_ends = np.maximum.accumulate(spans[:, 3] + doc_offsets)
    is_span_start = spans[:, 2] + doc_offsets > np.append(0, max_ends)[:-1]
    return np.column_stack(
        [spans[is_span_start, :3], (max_ends - doc_offsets)[np.roll(is_span_start, -1)]]
    )


def remove_spans(text: bytes, spans: np.ndarray) -> bytes:
    """Remove ``spans`` from ``text``. The spans must be sorted and non-overlapping."""
    bounds = [0, *spans.ravel().tolist(), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[0::2], bounds[1::2]))


def cut_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Remove the spans from each text, returning the remaining bytes (``kept``) and the merged ``spans``."""
    results = []
    for text, *endpoints in zip(
        texts.to_pylist(), starts.to_pylist(), ends.to_pylist()
    ):
        if text is None:
            results.append(None)
            continue
        spans = merge_spans(np.array([(0, 0, *span) for span in zip(*endpoints)]))[
            :, 2:
        ]
        results.append((remove_spans(text, spans), list(map(tuple, spans.tolist()))))
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    return pa.array(
        results, pa.struct({"kept": pa.binary(), "spans": pa.list_(span_type)})
    )


def _anchor_changes(
    texts: Ragged, start: int, end: int, length: int, reach: int
) -> np.ndarray:
    """Return the windows in ``[start, end)`` where a text begins or the anchor changes, with their anchors."""
    ngram_size = min(8, length - reach + 1)
    n_positions = end - start + reach - 1
    ngrams = sliding_uint64(texts.values[start : end + length - 1])[
        :n_positions
    ] & np.uint64(256**ngram_size - 1)
    # Pack the position into the low 32 bits so that hash ties resolve to the leftmost position.
    minimizers = (ngrams * GOLDEN & np.uint64(2**64 - 2**32)) | np.arange(
        n_positions, dtype=np.uint64
    )
    width = 1
    while width < reach:
        step = min(width, reach - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    is_change = is_run_start(minimizers)
    is_change[
        texts.bounds[slice(*np.searchsorted(texts.bounds, [start, end]))] - start
    ] = True
    windows = np.flatnonzero(is_change)
    return start + np.stack([windows, minimizers[windows].astype(np.uint32)])
