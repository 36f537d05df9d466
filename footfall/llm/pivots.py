"""Index vectors by their nearest pivots and a random-hyperplane (SimHash) sketch, both fitted on a sample.

Real embeddings often share a dominant direction, so even unrelated ones have a cosine similarity of 0.9. Pivots and
sketches therefore use the residual of a unit vector after subtracting the common *centre*. Near duplicates are less
similar after centring, so the sample is used to estimate how many nearest pivots are needed to still find them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of sampled vectors used to estimate the similarity distribution and the recall of the pivots.
N_PROBES = 1024

_FEWEST_PIVOTS = 2048
_MOST_PIVOTS = 16_384
_MOST_NEAREST = 24

# Maximum fraction of below-threshold pairs that may be too close for both vectors to be pivots.
_CROWDED_SHARE = 1e-3

_SKETCH_BITS, _ANGLE_STEPS = 128, 512

# Number of vector-to-pivot cosines held in memory at once (16 MiB).
_BLOCK_CELLS = 2**21

# Slightly above a cosine's rounding error. To break ties, each pivot counts as this much farther than the previous one.
_ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class IndexSettings:
    """Tuning parameters for the pivot index.

    Attributes:
        n_pivots: Size of the sample the pivots are drawn from, and therefore the maximum number of pivots. By
            default it grows with the square root of the row count, from 2,048 to 16,384.
        n_nearest: Minimum number of nearest pivots assigned to each vector.
        n_shared: Number of those pivots two vectors must share to become a candidate pair.
        min_recall: Target recall. More pivots are assigned per vector until it is reached, both on the sample's
            matching pairs and on synthetic pairs at the threshold.
        sketch_miss_rate: Probability that the sketch filter rejects a pair at the threshold. 0 disables the filter.
        tile_rows: Number of vectors from an inverted list that a task holds at once, on each side of a comparison.
    """

    n_pivots: int | None = None
    n_nearest: int = 7
    n_shared: int = 3
    min_recall: float = 0.98
    sketch_miss_rate: float = 1e-6
    tile_rows: int = 1024

    def __post_init__(self):
        if (
            not 1 <= self.n_shared <= self.n_nearest <= self.pivots_for(0)
            or self.tile_rows < 1
        ):
            raise ValueError(
                "Need 1 <= n_shared <= n_nearest <= n_pivots, and tile_rows of at least 1"
            )
        if not (0 <= self.min_recall <= 1 and 0 <= self.sketch_miss_rate < 1):
            raise ValueError("min_recall and sketch_miss_rate must be shares")

    def pivots_for(self, n_vectors: int) -> int:
        return self.n_pivots or min(
            max(8 * math.isqrt(n_vectors), _FEWEST_PIVOTS), _MOST_PIVOTS
        )


# Brute force, with one inverted list and no sketch filter: all pairs within a label are compared, tile by tile.
# Recall is perfect, but the cost is quadratic.
EXACT_INDEX = IndexSettings(n_pivots=1, n_nearest=1, n_shared=1, sketch_miss_rate=0)


class _PivotSet(NamedTuple):
    """The centre of the vectors of one dimension, and the direction from it to each pivot."""

    centre: np.ndarray
    directions: np.ndarray

    def nearest(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """Return the indices of each vector's ``n`` nearest pivots, nearest first.

        If there are fewer than ``n`` pivots, they are padded with placeholders that all vectors share.
        """
        directions = np.pad(
            self.directions, ((0, max(n - len(self.directions), 0)), (0, 0))
        )
        tie_breakers = _ROUNDING_TOLERANCE * np.arange(len(directions))
        results = []
        for block in np.array_split(
            vectors, 1 + len(vectors) * len(directions) // _BLOCK_CELLS
        ):
            distances = (self.centre - block) @ directions.T
            distances += tie_breakers
            top_n = np.argpartition(distances, n - 1)[:, :n]
            results.append(
                np.take_along_axis(
                    top_n, np.take_along_axis(distances, top_n, 1).argsort(), 1
                )
            )
        return np.concatenate(results)


@dataclass(frozen=True)
class Pivots:
    """Fitted pivot sets, one per vector dimension.

    Attributes:
        reach: Euclidean distance between two unit vectors whose cosine similarity equals the threshold.
        tolerances: Maximum Hamming distance between two sketches, for each quantized angle at the centre.
    """

    frames: dict[int, _PivotSet]
    n_nearest: int
    reach: float
    tolerances: np.ndarray

    @classmethod
    def fit(
        cls, sample: pa.Array, n_pivots: int, threshold: float, settings: IndexSettings
    ) -> "Pivots":
        pivot_sets, n_nearest = {}, settings.n_nearest
        for _, vectors in _group_by_dimension(sample):
            pivot_set, n_required = _fit_pivot_set(
                vectors[:n_pivots], vectors[-N_PROBES:], threshold, settings
            )
            pivot_sets[vectors.shape[1]], n_nearest = pivot_set, max(
                n_nearest, n_required
            )
        steps = range(_ANGLE_STEPS + 1)
        tolerances = np.array(
            [
                _max_differing_bits(step / _ANGLE_STEPS, settings.sketch_miss_rate)
                for step in steps
            ]
        )
        return cls(
            pivot_sets,
            n_nearest,
            math.sqrt(2 - 2 * threshold + _ROUNDING_TOLERANCE),
            tolerances,
        )

    def describe(self, embeddings: pa.Array) -> pa.Array:
        """Compute each vector's nearest ``pivots``, its ``sketch`` as 64-bit words, and its ``tolerance``.

        Each sketch bit records the vector's side of a random hyperplane through the centre. For two near duplicates,
        the one closer to the centre bounds their angle there, so their Hamming distance is at most the larger tolerance.
        """
        n_vectors = len(embeddings)
        nearest = np.zeros((n_vectors, self.n_nearest), np.int32)
        tolerance = np.zeros(n_vectors, np.int32)
        sketches = np.zeros((n_vectors, _SKETCH_BITS // 64), np.int64)
        for rows, vectors in _group_by_dimension(embeddings):
            pivot_set = self.frames.get(
                vectors.shape[1], _PivotSet(0 * vectors[0], vectors[:0])
            )
            hyperplanes = np.random.RandomState(0).normal(
                size=(vectors.shape[1], _SKETCH_BITS)
            )
            residuals, nearest[rows] = vectors - pivot_set.centre, pivot_set.nearest(
                vectors, self.n_nearest
            )
            sketches[rows] = np.packbits(residuals @ hyperplanes > 0, axis=1).view(
                np.int64
            )
            half_angle = np.arctan2(
                self.reach,
                np.sqrt(np.maximum(4 * (residuals**2).sum(axis=1) - self.reach**2, 0)),
            )
            tolerance[rows] = self.tolerances[
                np.ceil(2 * half_angle / math.pi * _ANGLE_STEPS).astype(np.intp)
            ]
        offsets = np.arange(n_vectors + 1)
        lists = (
            pa.ListArray.from_arrays(offsets * matrix.shape[1], matrix.ravel())
            for matrix in (nearest, sketches)
        )
        return pa.StructArray.from_arrays(
            [*lists, tolerance], ["pivots", "sketch", "tolerance"]
        )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale ``vectors`` to unit length. A zero vector stays zero."""
    # Scaling by a power of two is exact, and prevents overflow and underflow when the components are squared.
    vectors = np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 0.5)


def _fit_pivot_set(
    candidates: np.ndarray,
    probes: np.ndarray,
    threshold: float,
    settings: IndexSettings,
) -> tuple[_PivotSet, int]:
    """Select pivots from ``candidates``, and return them with the number needed per vector for the target recall.

    If that number exceeds the limit, the pivot set is halved until it fits, which makes the index less selective.
    """
    left, right = np.triu_indices(len(probes), 1)
    cosines = (probes @ probes.T)[left, right]
    matches = np.flatnonzero(cosines >= threshold)
    matches = matches[:: 1 + len(matches) // N_PROBES]
    pivots = _prune_close_pivots(candidates, cosines[cosines < threshold], threshold)
    centre = pivots.mean(axis=0)
    directions = l2_normalize(pivots - centre)
    eval_sets = [
        (probes, _simulate_neighbours(probes, centre, threshold)),
        (probes[left[matches]], probes[right[matches]]),
    ]
    max_nearest = max(_MOST_NEAREST, settings.n_nearest)
    while True:
        pivot_set = _PivotSet(centre, directions)
        n_required = max(
            _required_n_nearest(
                *(pivot_set.nearest(side, max_nearest) for side in pairs), settings
            )
            for pairs in eval_sets
        )
        if n_required <= max_nearest:
            return pivot_set, n_required
        directions = directions[: len(directions) // 2]


def _prune_close_pivots(
    vectors: np.ndarray, non_match_cosines: np.ndarray, threshold: float
) -> np.ndarray:
    """Greedily drop pivots that are too close together, requiring no more separation than unrelated vectors have.

    Among near-duplicate pivots, noise would determine which are nearest.
    """
    separation_cosine = math.cos(min(2.5 * math.acos(threshold), math.pi / 3))
    max_cosine = max(
        separation_cosine,
        np.quantile(np.append(non_match_cosines, -1), 1 - _CROWDED_SHARE),
    )
    keep_mask = np.ones(len(vectors), bool)
    for block in np.array_split(
        np.arange(len(vectors)), 1 + len(vectors) ** 2 // _BLOCK_CELLS
    ):
        for i, is_separated in zip(block, vectors[block] @ vectors.T < max_cosine):
            if keep_mask[i]:
                keep_mask[i + 1 :] &= is_separated[i + 1 :]
    return vectors[keep_mask]


def _simulate_neighbours(
    vectors: np.ndarray, centre: np.ndarray, cosine: float
) -> np.ndarray:
    """Randomly rotate each unit vector about the centre axis to a similarity of ``cosine``, by at most 90 degrees."""

    def project_out(rows: np.ndarray, directions: np.ndarray) -> np.ndarray:
        return rows - directions * (rows * directions).sum(axis=1, keepdims=True)

    axis = l2_normalize(centre[None])
    noise = np.random.RandomState(1).normal(size=vectors.shape)
    radial = project_out(vectors, axis)
    radius_sq = (radial**2).sum(axis=1, keepdims=True)
    cos_angle = 1 - np.minimum((1 - cosine) / (radius_sq + _ROUNDING_TOLERANCE), 1)
    tangent = l2_normalize(project_out(project_out(noise, axis), l2_normalize(radial)))
    return (
        vectors
        - (1 - cos_angle) * radial
        + np.sqrt(radius_sq * (1 - cos_angle**2)) * tangent
    )


def _required_n_nearest(
    left: np.ndarray, right: np.ndarray, settings: IndexSettings
) -> int:
    """Return the depth of the pivot rankings at which a ``min_recall`` fraction of pairs share ``n_shared`` pivots.

    The result exceeds the length of the rankings if that recall is never reached.
    """
    if not len(left):
        return 0
    pair, left_rank, right_rank = np.nonzero(left[:, :, None] == right[:, None, :])
    match_depth = np.full(left.shape, left.shape[1] + 1)
    match_depth[pair, left_rank] = np.maximum(left_rank, right_rank) + 1
    return int(
        np.quantile(
            np.sort(match_depth)[:, settings.n_shared - 1],
            settings.min_recall,
            method="lower",
        )
    )


def _max_differing_bits(p_flip: float, miss_rate: float) -> int:
    """Return the smallest Hamming distance that two sketches exceed with probability at most ``miss_rate``.

    A random hyperplane separates two vectors with probability ``p_flip`` (angle / pi), so the distance is binomial.
    """
    pmf = (
        math.comb(_SKETCH_BITS, n) * p_flip**n * (1 - p_flip) ** (_SKETCH_BITS - n)
        for n in range(_SKETCH_BITS)
    )
    return (
        sum(cdf < 1 - miss_rate for cdf in accumulate(pmf))
        if miss_rate
        else _SKETCH_BITS
    )


def _group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct embedding dimension."""
    dimensions = pc.list_value_length(embeddings).to_numpy()
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        yield rows, l2_normalize(
            embeddings.take(rows).flatten().to_numpy().reshape(-1, dimension)
        )
