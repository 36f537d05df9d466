"""Connected components of linked ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from footfall.operators.components import EDGES_PER_BATCH, connected_components
from footfall.operators.joins import join_dimension
from footfall.scratch import materialize


def components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the materialized ``edges`` (``a``, ``b``) with a representative node as ``component``."""
    # Coalesce so that each task gets a full batch of edges, which reduces the number of contraction passes.
    return connected_components(edges.coalesce(1 + edges.count() // EDGES_PER_BATCH))


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of ``edges`` (``a``, ``b``) with ``component_id``, the smallest node in its component."""
    labels = components(edges)
    min_nodes = labels.groupBy("component").agg(
        F.min("node").alias("component_id"), count("*").alias("n_nodes")
    )
    labelled = join_dimension(
        labels, materialize(min_nodes, "smallest"), ["component"], counted_in="n_nodes"
    )
    return materialize(labelled.select("node", "component_id"), "components")
