"""Sorted suffix runs with longest common prefix (LCP) arrays: front coding and k-way merging with a loser tree.

See Bingmann, Sanders and Schimek, "Communication-efficient string sorting", 2020.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import zstandard

# Sentinel LCP for an exhausted run, so that it sorts after every other run.
_EXHAUSTED = -1


class Run(NamedTuple):
    """A run of suffixes sorted in ascending order.

    Attributes:
        suffixes: The bytes starting at each position.
        shared: The LCP length of each suffix with its predecessor; 0 for the first.
        lead_ins: The bytes that precede each position.
        origins: One row of three integers per suffix, identifying its source.
    """

    suffixes: list[bytes]
    shared: list[int]
    lead_ins: list[bytes]
    origins: np.ndarray

    @classmethod
    def of(
        cls, suffixes: list[bytes], lead_ins: list[bytes], origins: np.ndarray
    ) -> "Run":
        """Build a run and compute its LCP array. ``suffixes`` must be sorted and non-empty."""
        return cls(
            suffixes,
            [0, *map(common_prefix, suffixes, suffixes[1:])],
            lead_ins,
            origins,
        )

    def encode(self) -> bytes:
        """Front-code and compress the run, omitting the prefix that each suffix shares with its predecessor."""
        parts = [b""] * (2 * len(self.suffixes))
        parts[0::2] = self.lead_ins
        parts[1::2] = [suffix[lcp:] for suffix, lcp in zip(self.suffixes, self.shared)]
        header = np.concatenate(
            [
                [len(self.suffixes)],
                self.shared,
                list(map(len, parts)),
                self.origins.ravel(),
            ]
        )
        return zstandard.compress(b"".join([header.tobytes(), *parts]), 1)

    @classmethod
    def decode(cls, encoded: bytes) -> "Run":
        data = zstandard.decompress(encoded)
        size = int(np.frombuffer(data, np.int64, 1)[0])
        lcps, lengths, origins = np.split(
            np.frombuffer(data, np.int64, 6 * size, 8), [size, 3 * size]
        )
        bounds = 8 + 48 * size + np.cumulative_sum(lengths, include_initial=True)
        parts = [data[start:end] for start, end in pairwise(bounds.tolist())]
        suffix = b""
        suffixes = [
            suffix := suffix[:lcp] + tail
            for lcp, tail in zip(lcps.tolist(), parts[1::2])
        ]
        return cls(suffixes, lcps.tolist(), parts[0::2], origins.reshape(-1, 3).copy())


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the LCP length of two byte strings, assuming that their first ``known`` bytes match."""
    if one[known : known + 1] != other[known : known + 1]:
        return known
    limit = min(len(one), len(other))
    for end in (min(known + 16, limit), limit):
        if diff_bits := int.from_bytes(one[known:end]) ^ int.from_bytes(
            other[known:end]
        ):
            return end - (diff_bits.bit_length() + 7) // 8
        known = end
    return limit


def merge(runs: Sequence[Run]) -> Iterator[tuple[int, int, int]]:
    """Merge runs in ascending order, yielding (run index, index in the run, LCP with the previous suffix).

    Each tree node stores the loser of its comparison and the loser's LCP with the winner. A candidate tracks
    its LCP with the last emitted suffix, which beat every loser on its path, so the suffix with the longer LCP
    is the smaller one. Bytes are compared only when the LCPs are equal, starting after the common prefix.
    """
    heads = [run.suffixes[0] for run in runs]
    cursors = [0] * len(runs)
    losers: list[int | None] = [None] * len(runs)
    loser_lcps = [0] * len(runs)

    def sift_up(candidate: int, lcp: int) -> tuple[int, int] | None:
        """Replay comparisons from leaf to root. During initialization, store the candidate at the first empty node."""
        node = (candidate + len(heads)) >> 1
        while node:
            opponent = losers[node]
            opponent_lcp = loser_lcps[node]
            if opponent is None:
                losers[node] = candidate
                return None
            if opponent_lcp > lcp:
                losers[node], loser_lcps[node] = candidate, lcp
                candidate, lcp = opponent, opponent_lcp
            elif opponent_lcp == lcp != _EXHAUSTED:
                candidate_head = heads[candidate]
                opponent_head = heads[opponent]
                loser_lcps[node] = pair_lcp = common_prefix(
                    candidate_head, opponent_head, lcp
                )
                if (
                    opponent_head[pair_lcp : pair_lcp + 1]
                    < candidate_head[pair_lcp : pair_lcp + 1]
                ):
                    losers[node], candidate = candidate, opponent
            node >>= 1
        return candidate, lcp

    winner, lcp = [sift_up(leaf, 0) for leaf in range(len(runs))][-1]
    while lcp != _EXHAUSTED:
        yield winner, cursors[winner], lcp
        run = runs[winner]
        cursors[winner] = index = cursors[winner] + 1
        if index < len(run.suffixes):
            heads[winner] = run.suffixes[index]
            winner, lcp = sift_up(winner, run.shared[index])
        else:
            winner, lcp = sift_up(winner, _EXHAUSTED)
