"""Near-duplicate detection for embeddings using a pivot-permutation index.

Each vector is indexed by its nearest pivots, in order. Similar vectors have nearly the same nearest pivots, so two
vectors are a candidate pair if they share enough of them (Tellez, Chávez and Navarro, "Succinct nearest
neighbor search", 2013). Candidates are verified by exact cosine similarity.

A pair is retrieved only from the posting list of its lowest-numbered shared pivot, so it is counted once.
Long lists are split by the next shared pivot and finally into tiles. Neither step changes the result.

A vector appears in many posting lists, so postings store only its pivots and a 128-bit sign sketch. The full
vector is shuffled only to the tiles where it has a candidate that passes the sketch's Hamming distance filter.
"""

import math
from collections.abc import Iterator
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    arrow_udf,
    ceil,
    coalesce,
    collect_list,
    count,
    exists,
    explode,
    first,
    forall,
    get,
    greatest,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.llm.documents import bounded_sample, share
from footfall.llm.graph import smallest_reachable
from footfall.llm.pivots import N_PROBES, IndexSettings, Pivots, l2_normalize
from footfall.llm.tiles import with_tile_pairs
from footfall.operators.frames import shuffle_partitions, union_all
from footfall.operators.joins import join_dimension
from footfall.scratch import leaves_only_its_result, materialize, materialize_result

_DIGEST = ("hash", "check")
_LIST = ("label", "dimension", "prefix")
_MEETING = (*_LIST, "low", "high")
_POSTING = ("number", "tile", "pivots")
_FOUND = "number bigint, a bigint, b bigint, n_links bigint"


def link_near_duplicates(
    vectors: DataFrame, threshold: float = 0.98, index: IndexSettings = IndexSettings()
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``, ``label``) with the same label and cosine similarity >= ``threshold``.

    Similarity is computed in double precision. Pairs below the threshold are never linked, and identical vectors
    always are. Every row is indexed; only the pivots are sampled, and ties between equidistant pivots go to the one
    sampled first. The default ``index`` has about 99% recall, and ``pivots.EXACT_INDEX`` finds every link. Links
    within a dense cluster are counted per tile and never emitted as a full list of pairs.

    A row has no links if its id or label is null, or if its vector is null, empty, all zeros or contains a null or
    non-finite value. Vectors of different dimensions are not linked. Rows with the same ``vec_id`` are all returned,
    belong to one component, and count as each other's links if they are similar. Other columns are ignored.

    Returns:
        One row per input row: ``vec_id``, ``n_links`` (number of other directly linked rows), ``component_id`` (the
        smallest id in its connected component) and ``kept`` (whether ``component_id`` equals ``vec_id``).
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    digests = [
        when(_is_valid_vector(), xxhash64(lit(name), "label", "embedding")).alias(name)
        for name in _DIGEST
    ]
    hashed = vectors.select(
        F.col("vec_id").cast("bigint"), "label", "embedding", *digests
    )

    def build_result() -> DataFrame:
        content_aggs = (first(name).alias(name) for name in ("label", "embedding"))
        by_content = hashed.dropna(subset=_DIGEST).groupBy(*_DIGEST)
        distinct = by_content.agg(
            F.min("vec_id").alias("id"), count("*").alias("copies"), *content_aggs
        )
        distinct = materialize(
            distinct.withColumn("number", monotonically_increasing_id()), "vectors"
        )
        pivots = _fit_pivots(distinct, threshold, index)
        candidates = _candidates(
            _index_vectors(distinct, pivots),
            replace(index, n_pivots=None, n_nearest=pivots.n_nearest),
        )
        matches = materialize(_links(candidates, distinct, threshold, index), "found")
        match_counts = matches.groupBy("number").agg(F.sum("n_links").alias("n_links"))
        n_links = (coalesce("n_links", lit(0)) + F.col("copies") - 1).alias("n_links")
        counts = materialize(
            distinct.join(match_counts, "number", "left").select(
                *_DIGEST, "id", n_links
            ),
            "counts",
        )
        with_counts = join_dimension(
            hashed.select("vec_id", *_DIGEST),
            counts,
            _DIGEST,
            "left",
            costly_facts=True,
        )
        with_counts = materialize(
            with_counts.select("vec_id", "id", "n_links"), "counted"
        )
        edges = (
            matches.select("a", "b")
            .union(with_counts.select("id", "vec_id"))
            .where("a != b")
        )
        labels = smallest_reachable(edges).withColumnRenamed("node", "vec_id")
        labelled = join_dimension(with_counts, labels, ["vec_id"], "left")
        component = coalesce("component_id", "vec_id")
        return labelled.select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(F.col("vec_id")).alias("kept"),
        )

    return materialize_result(vectors.sparkSession, "links", build_result)


def _is_valid_vector() -> Column:
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return (
        isnotnull("vec_id")
        & isnotnull("label")
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _fit_pivots(distinct: DataFrame, threshold: float, index: IndexSettings) -> Pivots:
    n_pivots = index.pivots_for(distinct.count())
    sample = bounded_sample(distinct, n_pivots + N_PROBES, *_DIGEST).toArrow()[
        "embedding"
    ]
    return Pivots.fit(sample.combine_chunks(), n_pivots, threshold, index)


def _index_vectors(distinct: DataFrame, pivots: Pivots) -> DataFrame:
    """Return each vector's ``number``, ``label``, ``dimension``, nearest ``pivots``, ``sketch`` and ``tolerance``."""
    broadcast_pivots = share(distinct.sparkSession, pivots)

    @arrow_udf("pivots array<int>, sketch array<bigint>, tolerance int")
    def encode(embeddings: pa.Array) -> pa.Array:
        return broadcast_pivots.value.describe(embeddings)

    encoded = distinct.withColumns(
        {"dimension": size("embedding"), "description": encode("embedding")}
    )
    return materialize(
        encoded.select("number", "label", "dimension", "description.*"), "permutations"
    )


@leaves_only_its_result
def _candidates(described: DataFrame, index: IndexSettings) -> DataFrame:
    """Return one row per vector and tile pair in which the vector has a candidate match."""
    n_tiles = (
        ceil(n / index.tile_rows)
        for n in (F.col("n") - F.col("n_passive"), F.col("n_passive"))
    )
    postings = with_tile_pairs(
        _build_postings(described, index),
        "number",
        F.col("skipped") == F.col("most_skipped"),
        *n_tiles,
    )

    def filter_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
        *posting_cols, sketch, tolerance = batch["members"].flatten().flatten()
        tiles = posting_cols[1].to_numpy()
        pivots = _to_matrix(posting_cols[2])
        sketches = _to_matrix(sketch).view(np.uint64)
        bounds = np.cumulative_sum(
            batch["members"].value_lengths().to_numpy(), include_initial=True
        )
        tolerances = tolerance.to_numpy().astype(np.uint8)
        is_candidate = np.zeros(len(tiles), bool)
        for (start, end), *pair_args in zip(pairwise(bounds), *_tile_pair_args(batch)):
            members = (
                tiles[start:end],
                pivots[start:end],
                sketches[start:end],
                tolerances[start:end],
            )
            is_candidate[
                start + _filter_by_sketch(*members, *pair_args, index.n_shared)
            ] = True
        tile_pairs = batch.select(_MEETING).take(
            np.repeat(np.arange(len(batch)), np.diff(bounds))[is_candidate]
        )
        return pa.record_batch(
            [*tile_pairs.columns, *(col.filter(is_candidate) for col in posting_cols)],
            [*_MEETING, *_POSTING],
        )

    schema = postings.select(*_MEETING, *_POSTING).schema
    return _gather(postings, "sketch", "tolerance").mapInArrow(
        lambda batches: map(filter_candidates, batches), schema
    )


def _links(
    candidates: DataFrame, distinct: DataFrame, threshold: float, index: IndexSettings
) -> DataFrame:
    """Return, per linked vector and tile pair, its link count and an edge (``a``, ``b``) to its local component root."""
    vector_cols = ("id", "copies", "embedding")
    tile_pairs = _gather(
        candidates.join(distinct.select("number", *vector_cols), "number"), *vector_cols
    )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = zip(batch["members"], *_tile_pair_args(batch))
            matches = [
                _verify_candidates(
                    members.values, *pair_args, threshold, index.n_shared
                )
                for members, *pair_args in groups
            ]
            yield from pa.Table.from_batches(matches).combine_chunks().to_batches()

    return tile_pairs.select("prefix", "low", "high", "members").mapInArrow(
        verify_batches, _FOUND
    )


def _gather(postings: DataFrame, *columns: str) -> DataFrame:
    """Group postings by tile pair and collect them into ``members``, including the extra ``columns``."""
    # Fix the partition count: AQE sizes partitions by bytes, which greatly underestimates the compute cost of tiles.
    partitioned = postings.repartition(shuffle_partitions(postings), *_MEETING)
    return partitioned.groupBy(*_MEETING).agg(
        collect_list(struct(*_POSTING, *columns)).alias("members")
    )


def _tile_pair_args(tile_pairs: pa.RecordBatch) -> list[list]:
    return [tile_pairs[name].to_pylist() for name in ("prefix", "low", "high")]


def _build_postings(described: DataFrame, index: IndexSettings) -> DataFrame:
    """Return one row per vector and posting list in which it may have a match, joined with ``_posting_list_sizes``.

    A list contains the vectors whose lowest pivots shared with a match could equal its ``prefix``. ``skipped`` is
    the vector's lowest pivot that the prefix skips.
    """
    initial_cols = {
        "pivots": sort_array("pivots"),
        "prefix": array().cast("array<int>"),
        "last": lit(-1),
    }
    next_prefix = array_append("prefix", get("pivots", "last"))
    skipped = get(array_except(F.slice("pivots", 1, F.col("last")), "prefix"), 0)
    postings = described.withColumns(initial_cols)
    finalized = []
    for depth in range(1, index.n_shared + 1):
        positions = sequence(
            F.col("last") + 1, lit(index.n_nearest - index.n_shared + depth - 1)
        )
        postings = (
            postings.withColumn("last", explode(positions))
            .withColumn("prefix", next_prefix)
            .withColumn("skipped", skipped)
        )
        sizes = materialize(_posting_list_sizes(postings), "lists")
        # Splitting a list replicates its postings by about this factor. Tiling is cheaper up to half as many tiles.
        replication_factor = (index.n_nearest - index.n_shared + depth + 1) / (
            depth + 1
        )
        is_oversized = F.col("n") > index.tile_rows * max(1, replication_factor // 2)
        with_sizes = join_dimension(postings, sizes, _LIST, counted_in="n")
        if depth == index.n_shared or sizes.where(is_oversized).isEmpty():
            break
        with_sizes = materialize(with_sizes, "postings")
        finalized.append(with_sizes.where(~is_oversized))
        postings = with_sizes.where(is_oversized).select(*postings.columns)
    return union_all([*finalized, with_sizes])


def _posting_list_sizes(postings: DataFrame) -> DataFrame:
    """Return the size ``n`` of each list that can yield a pair, its ``most_skipped`` pivot and ``n_passive``.

    Passive vectors are those that skip ``most_skipped``. They share that lower pivot and are paired in its list,
    so a dense cluster is compared once instead of in every list it appears in.
    """
    skipped_count = when(F.col("skipped").isNotNull(), F.col("count"))
    sizes = (
        postings.groupBy(*_LIST, "skipped")
        .count()
        .groupBy(*_LIST)
        .agg(
            F.sum("count").alias("n"),
            zeroifnull(F.max(skipped_count)).alias("n_passive"),
            max_by("skipped", skipped_count).alias("most_skipped"),
        )
    )
    return sizes.where(F.col("n") > greatest("n_passive", lit(1)))


def _filter_by_sketch(
    tiles: np.ndarray,
    pivots: np.ndarray,
    sketches: np.ndarray,
    tolerances: np.ndarray,
    prefix: list[int],
    low: int,
    high: int,
    n_shared: int,
) -> np.ndarray:
    """Return the member indices of this list's candidate pairs whose sketches are within either member's tolerance."""
    left, right = np.flatnonzero(tiles == low), np.flatnonzero(tiles == high)
    hamming_distances = sum(
        np.bitwise_count(word[left, None] ^ word[right]) for word in sketches.T
    )
    is_close = (
        hamming_distances <= np.maximum(tolerances[left, None], tolerances[right])
    ) & (left[:, None] != right)
    if not is_close.any():
        return left[:0]
    row_mask = is_close.any(axis=1)
    col_mask = is_close.any(axis=0)
    left, right = left[row_mask], right[col_mask]
    is_close = is_close[row_mask][:, col_mask] & _candidate_pair_mask(
        pivots[left], pivots[right], prefix, n_shared
    )
    return np.concatenate([left[is_close.any(axis=1)], right[is_close.any(axis=0)]])


def _candidate_pair_mask(
    left: np.ndarray, right: np.ndarray, prefix: list[int], n_shared: int
) -> np.ndarray:
    """Return a mask of the row pairs that share at least ``n_shared`` pivots, the lowest of which are ``prefix``."""
    pivot_ids, columns = np.unique(np.concatenate([left, right]), return_inverse=True)
    multi_hot = np.zeros((len(left) + len(right), len(pivot_ids)), np.float32)
    multi_hot[
        np.arange(len(multi_hot))[:, None], columns.reshape(len(multi_hot), -1)
    ] = 1
    lhs = multi_hot[: len(left)]
    rhs = multi_hot[len(left) :]
    prefix_mask = pivot_ids <= prefix[-1]
    return (lhs @ rhs.T >= n_shared) & (
        lhs[:, prefix_mask] @ rhs[:, prefix_mask].T == len(prefix)
    )


def _verify_candidates(
    members: pa.StructArray,
    prefix: list[int],
    low: int,
    high: int,
    threshold: float,
    n_shared: int,
) -> pa.RecordBatch:
    """Verify this posting list's pairs by cosine similarity and count the links, within one tile or between two."""
    row_ids, tiles, ids, copies = (
        members.field(name).to_numpy() for name in ("number", "tile", "id", "copies")
    )
    pivots = _to_matrix(members.field("pivots"))
    vectors = l2_normalize(_to_matrix(members.field("embedding")))
    left = np.flatnonzero(tiles == low)
    right = np.flatnonzero(tiles == high)

    is_match = _candidate_pair_mask(pivots[left], pivots[right], prefix, n_shared)
    is_match &= vectors[left] @ vectors[right].T >= threshold
    adjacency = np.zeros((len(members), len(members)), bool)
    adjacency[np.ix_(left, right)] = np.triu(is_match, 1) if low == high else is_match
    adjacency |= adjacency.T

    matched = np.flatnonzero(adjacency.any(axis=1))
    adjacency = adjacency[np.ix_(matched, matched)]
    columns = (
        row_ids[matched],
        ids[matched],
        ids[matched[_component_roots(adjacency)]],
        adjacency @ copies[matched],
    )
    return pa.record_batch(list(columns), ["number", "a", "b", "n_links"])


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the lowest index in its connected component, using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    while len(frontier := np.flatnonzero(roots < 0)[:1]):
        root = frontier[0]
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
