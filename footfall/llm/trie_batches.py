"""Build an arbitrarily large z-fast trie in batches.

Paths that exit the current trie through the same edge form a *group*, whose subtrie is independent of all other
groups. A small group is inserted as a single batch. For a large group, a sample is replicated to several tasks and
inserted in each. The remaining paths are partitioned across those tasks, which only look up their exit nodes, and
form the smaller groups of the next pass. Sampling is hash-based, so the number of passes is logarithmic regardless
of the trie's shape.
"""

from collections.abc import Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.tiles import assign_tile
from footfall.llm.z_fast import ZFastTrie
from footfall.operators.frames import shuffle_partitions, union_all
from footfall.operators.joins import join_dimension
from footfall.scratch import materialize

HASH_BYTES = 16

# Target minimum of lookups per inserted path, and the cap on a group's tile count as a multiple of the task count.
_LOCATED_PER_INSERTED, _TILES_PER_TASK = 4, 8

# Rows with a non-null ``rest`` are paths for the next pass; all other rows are branch points.
_OUTCOMES = pa.schema({"path": pa.binary(), "depth": pa.int64(), "rest": pa.binary()})
_ROWS_AT_ONCE = 4096


def find_branch_points(paths: DataFrame, batch_size: int) -> DataFrame:
    """Insert distinct paths into the trie and return its branch points.

    For each path, ``rest`` holds the concatenated hashes of its prefixes deeper than ``depth``. Each trie edge
    ends up owned by exactly one ``path``, which is identified by its last hash.

    Returns:
        Rows of an owning ``path`` and a ``depth`` at which one of its compacted nodes starts or ends. May contain
        duplicates.
    """
    branch_points = []
    while True:
        results = materialize(
            _deal(paths, batch_size).mapInArrow(
                _insert_paths, from_arrow_schema(_OUTCOMES)
            ),
            "exits",
        )
        branch_points.append(results.where("rest IS NULL").select("path", "depth"))
        paths = results.where("rest IS NOT NULL")
        if paths.isEmpty():
            return union_all(branch_points)


def _deal(paths: DataFrame, batch_size: int) -> DataFrame:
    """Partition paths by ``group`` and ``tile``. Each tile of a group starts with the same batch, in the same order."""
    n_tasks = shuffle_partitions(paths)
    n = col("n")
    path_hash = col("draw")
    keys = substring("rest", 1, HASH_BYTES).alias("group"), xxhash64("rest").alias(
        "draw"
    )
    keyed = paths.select(*keys, "depth", "rest")
    group_stats = keyed.groupBy("group").agg(
        count("*").alias("n"), F.min(path_hash).alias("lowest")
    )
    large_groups = materialize(group_stats.where(n > batch_size), "groups")
    with_stats = join_dimension(
        keyed, large_groups, ["group"], "left", counted_in="n"
    ).fillna({"n": 1})
    in_batch = (
        (n <= batch_size)
        | (path_hash == col("lowest"))
        | (path_hash / 2.0**64 + 0.5 < batch_size / n)
    )
    n_tiles = least(
        ceil(n / (_LOCATED_PER_INSERTED * batch_size)), lit(_TILES_PER_TASK * n_tasks)
    )
    tiles = when(in_batch, sequence(lit(0), n_tiles - 1)).otherwise(
        array(assign_tile(n_tiles, path_hash))
    )
    tiled = with_stats.select(
        "group",
        explode(tiles).alias("tile"),
        in_batch.alias("in_batch"),
        "depth",
        "rest",
    )
    return tiled.repartition(n_tasks, "group", "tile").sortWithinPartitions(
        "group", "tile", desc("in_batch"), "rest"
    )


def _insert_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    results = (
        result
        for _, tile_rows in groupby(rows, lambda row: row[:2])
        for result in _process_tile(tile_rows)
    )
    for chunk in batched(results, _ROWS_AT_ONCE):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(_OUTCOMES)))


def _process_tile(tile_rows: Iterator[tuple]) -> Iterator[tuple]:
    """Build a trie from the tile's batch and stream lookups of the remaining paths. Only the batch stays in memory."""
    trie = ZFastTrie()
    for _, tile_index, in_batch, base_depth, rest in tile_rows:
        path = np.frombuffer(rest, f"V{HASH_BYTES}").tolist()
        node, depth = trie.insert(path) if in_batch else trie.locate(path)
        if in_batch and tile_index > 0:
            continue
        if node:
            yield node.owner[-1], base_depth + depth, None
        if depth == len(path):
            continue
        if in_batch:
            yield from (
                (path[-1], base_depth + offset, None) for offset in (depth, len(path))
            )
        else:
            yield path[-1], base_depth + depth, rest[depth * HASH_BYTES :]
