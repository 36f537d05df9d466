"""Connected components of a graph with bigint nodes.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020): each iteration draws a new pseudo-random ranking, assigns every node the lowest-ranked
nearby node as its leader, and rewrites the edges between leaders. The graph shrinks by a constant factor per
iteration, regardless of its diameter. Here "nearby" means connected within one task's bounded batch of edges,
which covers at least the node's neighbours and eliminates most of the iterations.
"""

import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from footfall.operators.joins import join_dimension
from footfall.scratch import materialize, scratch_scope

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_BATCH = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_batch: int = EDGES_PER_BATCH
) -> DataFrame:
    """Return one row per ``node`` in ``edges`` (``a``, ``b``), with its ``component`` identified by a member node."""
    spark = edges.sparkSession
    labels_df = None
    previous_scope = None
    for seed in count():
        with scratch_scope(spark, keep=True) as scope:
            leaders_df = materialize(
                _choose_leaders(edges, seed, edges_per_batch), "leaders"
            )
            mapping_df = leaders_df.select("node", "leader")
            labels_df = (
                mapping_df
                if labels_df is None
                else materialize(
                    _replace_with_leaders(labels_df, "leader", mapping_df), "labels"
                )
            )
            if not (has_converged := leaders_df.where(~col("unanimous")).isEmpty()):
                contracted_df = _replace_with_leaders(
                    _replace_with_leaders(edges, "a", mapping_df), "b", mapping_df
                ).where(col("a") != col("b"))
                canonical_edges_df = contracted_df.select(
                    least("a", "b").alias("a"), greatest("a", "b").alias("b")
                )
                edges = materialize(canonical_edges_df.distinct(), "edges")
        if previous_scope:
            previous_scope.remove()
        if has_converged:
            return labels_df.withColumnRenamed("leader", "component")
        previous_scope = scope


def with_component(nodes_df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` to rows that are unique by ``node``. An isolated node is its own component."""
    labelled_df = nodes_df.join(
        connected_components(materialize(edges.distinct(), "edges")), "node", "left"
    )
    return labelled_df.withColumn("component", coalesce("component", "node"))


def _choose_leaders(edges: DataFrame, seed: int, edges_per_batch: int) -> DataFrame:
    """Select each node's leader. If all batches agree on every node's leader, no edge connects two leaders."""
    ranked_df = edges.select(
        "a",
        "b",
        *(xxhash64(lit(seed), endpoint).alias(f"{endpoint}_rank") for endpoint in "ab"),
    )
    candidates_df = ranked_df.mapInArrow(
        lambda batches: map(_local_leaders, _rebatch(batches, edges_per_batch)),
        "node bigint, leader bigint, rank bigint",
    )
    return candidates_df.groupBy("node").agg(
        min_by("leader", "rank").alias("leader"),
        (F.min("rank") == F.max("rank")).alias("unanimous"),
    )


def _replace_with_leaders(
    df: DataFrame, column: str, mapping_df: DataFrame
) -> DataFrame:
    """Replace the nodes in ``column`` with their leaders."""
    joined_df = join_dimension(df, mapping_df.toDF(column, "_next"), [column], "left")
    return joined_df.withColumn(column, coalesce("_next", column)).select(*df.columns)


def _rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of at most ``batch_size`` rows."""
    buffer = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        while len(table) >= batch_size:
            yield table.slice(0, batch_size)
            table = table.slice(batch_size)
        buffer = table.to_batches() if len(table) else []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _local_leaders(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in a batch to the lowest-ranked node reachable through that batch's edges."""
    a, b, a_rank, b_rank = (column.to_numpy() for column in edges.columns)
    ranks, first_indices, endpoint_indices = np.unique(
        np.concatenate([a_rank, b_rank]), return_index=True, return_inverse=True
    )
    nodes = np.concatenate([a, b])[first_indices]
    left, right = np.split(endpoint_indices, 2)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return pa.record_batch({"node": nodes, "leader": nodes[root], "rank": ranks[root]})
