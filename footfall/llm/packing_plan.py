"""Plan how to pack chunks into sequences with little padding, given a histogram of chunk lengths.

Uses non-negative least squares histogram packing (Krell et al., "Efficient sequence packing
without cross-contamination", 2021). The problem size depends only on the window, not on the corpus.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from footfall.llm.arrays import Ragged, ranges

# Lengths are rounded up into at most this many size classes. With a window of 2,048, this costs 3.5 tokens per
# chunk and reduces the combinations of three from 350,000 to 5,000.
MAX_CLASSES = 256

PackingPattern = tuple[int, ...]


@dataclass(frozen=True)
class Layout:
    """Maps each chunk, identified by its rank in length order, to a sequence and an offset.

    A slot is one position in a packing pattern. It holds consecutive ranks, one per sequence that uses the pattern.

    Attributes:
        length_ends: For each length, the number of chunks of at most that length.
        first_rank: For each slot, the rank of its first chunk.
        first_sequence: For each slot, the first sequence that uses its pattern.
        n_before: For each slot, the number of earlier slots in its pattern. They are stored directly before it.
    """

    length_ends: np.ndarray
    first_rank: np.ndarray
    first_sequence: np.ndarray
    n_before: np.ndarray

    @classmethod
    def of(cls, histogram: np.ndarray, depth: int) -> "Layout":
        """Build a layout from chunk counts indexed by length, from 0 to the window size. ``histogram[0]`` must be 0."""
        window = len(histogram) - 1
        n_classes = min(window, MAX_CLASSES)
        counts = np.zeros(n_classes + 1, np.int64)
        np.add.at(counts, -(-np.arange(window + 1) * n_classes // window), histogram)
        next_rank = np.cumsum(counts) - counts
        n_sequences = 0
        slots = []
        for pattern, repeats in choose_packing_patterns(counts, depth).items():
            for position, size in enumerate(pattern):
                slots.append((next_rank[size], n_sequences, position))
                next_rank[size] += repeats
            n_sequences += repeats
        return cls(np.cumsum(histogram), *np.array(slots, np.int64).reshape(-1, 3).T)

    def place(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's sequence ID and offset, which is the sum of the preceding chunks' unrounded lengths."""
        slot_order = np.argsort(self.first_rank)
        slot = slot_order[
            np.searchsorted(self.first_rank[slot_order], ranks, side="right") - 1
        ]
        rank_in_slot = ranks - self.first_rank[slot]
        n_before = self.n_before[slot]
        preceding_ranks = self.first_rank[
            ranges(slot - n_before, n_before)
        ] + np.repeat(rank_in_slot, n_before)
        preceding_lengths = np.searchsorted(
            self.length_ends, preceding_ranks, side="right"
        )
        return (
            self.first_sequence[slot] + rank_in_slot,
            Ragged.of_sizes(preceding_lengths, n_before).sums(),
        )


def choose_packing_patterns(counts: np.ndarray, depth: int) -> Counter[PackingPattern]:
    """Return packing patterns and repeat counts that use exactly ``counts[size]`` chunks of each size."""
    capacity = len(counts) - 1
    patterns = list(iter_exact_fit_patterns(capacity, depth, capacity))
    usage_matrix = np.array(
        [np.bincount(pattern, minlength=capacity + 1) for pattern in patterns]
    )
    # Exclude full-length chunks: they need no packing, and their count could dominate the least squares fit.
    target_counts = np.append(counts[:-1], 0).astype(float)
    repeats = np.rint(
        non_negative_least_squares(usage_matrix.T.astype(float), target_counts)
    ).astype(np.int64)
    pattern_counts, remaining = Counter(), counts.copy()
    # Allocate patterns with long chunks first in case chunks run out, since short leftovers are easier to pack.
    for index in np.flatnonzero(repeats):
        pattern_counts[patterns[index]] = int(
            min(
                repeats[index],
                *(
                    remaining[size] // usage_matrix[index, size]
                    for size in patterns[index]
                ),
            )
        )
        remaining -= pattern_counts[patterns[index]] * usage_matrix[index]
    return pattern_counts + best_fit_decreasing(remaining)


def iter_exact_fit_patterns(
    capacity: int, depth: int, max_size: int
) -> Iterator[PackingPattern]:
    """Yield every descending tuple of at most ``depth`` sizes, each up to ``max_size``, that sums to ``capacity``."""
    if capacity == 0:
        yield ()
    elif depth:
        for size in range(min(capacity, max_size), (capacity - 1) // depth, -1):
            yield from (
                (size, *rest)
                for rest in iter_exact_fit_patterns(capacity - size, depth - 1, size)
            )


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find the ``x >= 0`` that minimises ``|matrix @ x - target|`` using the Lawson-Hanson active-set method.

    The solution has at most as many non-zero entries as the matrix has rows, so rounding it adds little error.
    """
    x, residual = np.zeros(matrix.shape[1]), target
    tolerance = 1e-9 * np.abs(target).max()
    while (gradient := np.where(x > 0, 0, residual @ matrix)).max() > tolerance:
        active = np.append(np.flatnonzero(x), gradient.argmax())
        while True:
            columns = matrix[:, active]
            solution = np.linalg.solve(columns.T @ columns, target @ columns)
            if (solution >= 0).all():
                break
            infeasible = np.flatnonzero(solution < 0)
            steps = x[active[infeasible]] / (
                x[active[infeasible]] - solution[infeasible]
            )
            x[active] = np.maximum(x[active] + steps.min() * (solution - x[active]), 0)
            x[active[infeasible[steps.argmin()]]] = 0
            active = np.delete(active, infeasible[steps.argmin()])
        x[active] = solution
        previous_residual = residual
        residual = target - columns @ solution
        if residual @ residual >= previous_residual @ previous_residual:
            break
    return x


def best_fit_decreasing(counts: np.ndarray) -> Counter[PackingPattern]:
    """Pack chunks greedily, longest first, each into the fullest sequence that can hold it."""
    capacity = len(counts) - 1
    bins_by_free_space: list[list[tuple[PackingPattern, int]]] = [[] for _ in counts]
    for size in range(capacity, 0, -1):
        remaining = int(counts[size])
        while remaining:
            free_space = next(
                (space for space in range(size, capacity) if bins_by_free_space[space]),
                capacity,
            )
            pattern, n_bins = (
                bins_by_free_space[free_space].pop()
                if free_space < capacity
                else ((), remaining)
            )
            chunks_per_bin = min(free_space // size, remaining)
            repeats = min(n_bins, remaining // chunks_per_bin)
            bins_by_free_space[free_space - chunks_per_bin * size].append(
                (pattern + (size,) * chunks_per_bin, repeats)
            )
            if pattern and repeats < n_bins:
                bins_by_free_space[free_space].append((pattern, n_bins - repeats))
            remaining -= chunks_per_bin * repeats
    pattern_counts = Counter()
    for bins in bins_by_free_space:
        for pattern, repeats in bins:
            pattern_counts[pattern] += repeats
    return pattern_counts
