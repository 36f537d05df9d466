"""Build a trie of conversation turns to measure the savings from deduplicating shared prefixes.

Turns are hashed map-side to avoid shuffling their text. A node is identified by a 128-bit hash of the turns leading
to it. Conversations are split into paths of bounded length, which are deduplicated and inserted into a z-fast trie.
Subtree totals are aggregated on its compacted nodes, whose edges are then expanded.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    lpad,
    nvl,
    octet_length,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from footfall.functions.columns import integer_divide
from footfall.llm.trie_batches import HASH_BYTES, find_branch_points
from footfall.operators.joins import join_dimension
from footfall.operators.ordering import OrderedGroups, RunningAggregate
from footfall.scratch import leaves_only_its_result, materialize, materialize_result

PATH_TURNS, BATCH_SIZE = 256, 32

ROOT = bytes(HASH_BYTES)

_HASH_COLUMNS = ("hash", "check")

# Subtree statistics and their aggregate functions. ``said_bytes`` is the total size of the subtree's complete
# conversations, and ``trie_bytes`` is the size of the turns stored in the subtree itself.
_SUBTREE_AGGREGATES = {
    "conv_id": F.min,
    "n_convs": F.sum,
    "n_leaves": F.sum,
    "said_bytes": F.sum,
    "trie_bytes": F.sum,
}


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns. A node's members are the conversations with that prefix.

    Attributes:
        nodes: One row per ``node``, with its ``parent``, ``depth``, ``conv_id`` (the smallest member ID, whose turn
            at that depth is the node's turn), ``parent_conv_id``, ``n_bytes`` (size of that turn's text), ``n_convs``
            (member count), ``n_children``, ``n_leaves`` (leaves in its subtree, including itself) and
            ``saved_bytes`` (bytes saved by storing each turn in its subtree only once).
        ends: One row per ``conv_id``, with its terminal ``node``.
    """

    nodes: DataFrame
    ends: DataFrame


@leaves_only_its_result
def digest_turns(turns: DataFrame) -> DataFrame:
    """Number and hash the turns (``conv_id``, ``turn``, ``role``, ``text``) of each conversation.

    A null role or text is treated as empty. Null turns sort first, and ties are broken by role and then text.
    Duplicate rows count as separate turns. Rows with a null ``conv_id`` belong to no conversation and are dropped.
    Texts are hashed in full regardless of length, and other columns are ignored.

    Returns:
        ``conv_id``, ``position`` (zero-based), ``n_bytes`` (text size), and ``hash`` and ``check`` of role and text.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    key_cols = (
        col("conv_id").cast("bigint"),
        isnotnull("turn").alias("numbered"),
        zeroifnull("turn").alias("turn"),
    )
    valid_turns = turns.select(*key_cols, role, text).dropna(subset="conv_id")
    keys = ["conv_id", "numbered", "turn"]
    duplicate_keys = materialize(
        valid_turns.groupBy(*keys).count().where("count > 1"), "ties"
    )
    digests = join_dimension(
        valid_turns, duplicate_keys, keys, "left", counted_in="count"
    ).select(
        *keys,
        when(isnotnull("count"), struct("role", "text", spark_partition_id())).alias(
            "tie_break"
        ),
        octet_length("text").cast("bigint").alias("n_bytes"),
        *(xxhash64(lit(name), "role", "text").alias(name) for name in _HASH_COLUMNS),
    )
    ordered = OrderedGroups.stored_in_order(
        materialize(digests, "turns"), keys[:1], [*keys[1:], "tie_break"]
    )
    numbered = ordered.with_columns(depth=ordered.running_sum(lit(1))).rows
    return numbered.select(
        "conv_id", (col("depth") - 1).alias("position"), "n_bytes", *_HASH_COLUMNS
    )


def build_trie(
    digests: DataFrame,
    empty_convs: DataFrame | None = None,
    path_turns: int = PATH_TURNS,
    batch_size: int = BATCH_SIZE,
) -> PrefixTrie:
    """Build the trie of the conversations in ``digests``, the output of ``digest_turns``.

    ``empty_convs`` lists the ``conv_id`` of additional conversations with no turns, which end at the root. With no
    conversations the trie has no nodes, not even the root. Prefixes are compared by hash. A conversation, a shared
    prefix or a group of duplicate conversations may be any size, since no task holds more than one batch of paths.
    """
    if path_turns < 1 or batch_size < 1:
        raise ValueError("path_turns and batch_size must be positive")
    paths = _paths(digests, path_turns)
    path_end = struct(
        "depth", element_at("bytes", -1).alias("said_bytes"), col("path").alias("node")
    )
    ends = (
        paths.groupBy("conv_id")
        .agg(F.max(path_end).alias("last"))
        .select("conv_id", "last.node", "last.said_bytes")
    )
    if empty_convs is not None:
        ends = ends.union(
            empty_convs.select(col("conv_id").cast("bigint"), lit(ROOT), lit(0))
            .dropna()
            .distinct()
        )
    ends = materialize(ends, "ends")

    def build_nodes() -> DataFrame:
        path_aggs = (F.first(name).alias(name) for name in ("depth", "hashes", "bytes"))
        unique_paths = materialize(paths.groupBy("path").agg(*path_aggs), "distinct")
        branch_points = find_branch_points(
            unique_paths.withColumn("rest", substr("hashes", lit(HASH_BYTES + 1))),
            batch_size,
        )
        compacted = _with_own_totals(
            _compacted_nodes(unique_paths, branch_points), ends
        )
        return _expand_edges(
            compacted.drop(*_SUBTREE_AGGREGATES), _aggregate_subtrees(compacted)
        )

    return PrefixTrie(
        materialize_result(digests.sparkSession, "nodes", build_nodes),
        ends.select("conv_id", "node"),
    )


@leaves_only_its_result
def _paths(digests: DataFrame, path_turns: int) -> DataFrame:
    """Split each conversation into segments of up to ``path_turns`` turns, each starting just below its ``depth``.

    A segment holds the ``hashes`` and sizes in ``bytes`` of the prefixes from that depth on, and its last hash is its
    ``path`` ID. A prefix hash is the XOR of its turns' hashes, each salted with the turn's position.
    """
    turn_hashes = {name: xxhash64("position", name) for name in _HASH_COLUMNS}
    ordered = OrderedGroups.of(digests, ["conv_id"], ["position"])
    running_hashes = {
        f"{name}_after": RunningAggregate(turn_hashes[name], bit_xor, _xor)
        for name in _HASH_COLUMNS
    }
    cumulative = ordered.with_columns(
        **running_hashes, bytes_after=ordered.running_sum(col("n_bytes"))
    ).rows

    def make_prefix(get_hash: Callable[[str], Column], n_bytes: Column) -> Column:
        hex_digest = concat(
            *(lpad(F.hex(get_hash(name)), HASH_BYTES, "0") for name in _HASH_COLUMNS)
        )
        return struct("position", hex_digest.alias("digits"), n_bytes.alias("n_bytes"))

    after = make_prefix(lambda name: col(f"{name}_after"), col("bytes_after"))
    before = make_prefix(
        lambda name: turn_hashes[name].bitwiseXOR(col(f"{name}_after")),
        col("bytes_after") - col("n_bytes"),
    )
    is_path_start = col("position") % path_turns == 0
    depth = integer_divide(col("position"), path_turns) * path_turns
    prefixes = concat(
        collect_list(when(is_path_start, before)), sort_array(collect_list(after))
    )
    segments = cumulative.groupBy("conv_id", depth.alias("depth")).agg(
        prefixes.alias("prefixes")
    )
    return segments.select(
        "conv_id",
        "depth",
        unhex(element_at("prefixes.digits", -1)).alias("path"),
        unhex(array_join("prefixes.digits", "")).alias("hashes"),
        col("prefixes.n_bytes").alias("bytes"),
    )


def _compacted_nodes(paths: DataFrame, branch_points: DataFrame) -> DataFrame:
    """Return each compacted ``node`` with its ``parent`` (at depth ``top``) and its edge's ``hashes`` and ``bytes``."""
    path_branches = (
        branch_points.groupBy("path")
        .agg(sort_array(collect_set("depth")).alias("joints"))
        .join(paths, "path")
    )

    def make_node(parent_depth: Column, node_depth: Column) -> Column:
        first, last = (
            (depth - col("depth")).cast("int") for depth in (parent_depth, node_depth)
        )
        return struct(
            _slice_hashes(last).alias("node"),
            _slice_hashes(first).alias("parent"),
            parent_depth.alias("top"),
            _slice_hashes(first, last - first + 1).alias("hashes"),
            F.slice("bytes", first + 1, last - first + 1).alias("bytes"),
        )

    parent_depths, node_depths = (
        F.slice("joints", start, size("joints") - 1) for start in (1, 2)
    )
    return materialize(
        path_branches.select(inline(zip_with(parent_depths, node_depths, make_node))),
        "compacted",
    )


def _with_own_totals(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Add the root node, plus each node's ``n_children`` and its own contribution to ``_SUBTREE_AGGREGATES``."""
    children = nodes.select(col("parent").alias("node"), lit(True).alias("is_child"))
    by_node = children.unionByName(ends, allowMissingColumns=True).groupBy("node")
    node_stats = by_node.agg(
        count("is_child").alias("n_children"),
        F.min("conv_id").alias("conv_id"),
        count("conv_id").alias("n_convs"),
        F.sum("said_bytes").alias("said_bytes"),
    )
    root_defaults = {
        "top": nvl("top", lit(-1)),
        "bytes": nvl("bytes", array_repeat(lit(0).cast("bigint"), 2)),
    }
    is_leaf = col("n_children") == 0
    edge_bytes = element_at("bytes", -1) - get("bytes", 0)
    totals = {"n_leaves": is_leaf.cast("bigint"), "trie_bytes": edge_bytes}
    return materialize(
        node_stats.join(nodes, "node", "left")
        .withColumns(root_defaults)
        .withColumns(totals),
        "counted",
    )


def _aggregate_subtrees(nodes: DataFrame) -> DataFrame:
    """Compute ``_SUBTREE_AGGREGATES`` over each ``node``'s subtree by pointer doubling.

    After k iterations, a node's totals cover descendants less than 2**k levels down, and ``ancestor`` is 2**k levels up.
    """
    subtrees = nodes.select(
        "node", col("parent").alias("ancestor"), *_SUBTREE_AGGREGATES
    )
    while not (active := subtrees.where(isnotnull("ancestor"))).isEmpty():
        pointers = active.select("node", "ancestor")
        doubled = join_dimension(
            pointers, pointers.toDF("ancestor", "farther"), ["ancestor"]
        ).select("node", "farther")
        partials = subtrees.select("node", *_SUBTREE_AGGREGATES).union(
            active.select("ancestor", *_SUBTREE_AGGREGATES)
        )
        aggs = F.max("farther").alias("ancestor"), *(
            agg_fn(name).alias(name) for name, agg_fn in _SUBTREE_AGGREGATES.items()
        )
        subtrees = materialize(
            partials.unionByName(doubled, True).groupBy("node").agg(*aggs), "subtrees"
        )
    return subtrees.drop("ancestor")


def _expand_edges(nodes: DataFrame, subtrees: DataFrame) -> DataFrame:
    """Explode each compacted node into one row per depth along its edge. These rows all have the same members."""
    parents = subtrees.select(
        col("node").alias("parent"), col("conv_id").alias("parent_conv_id")
    )
    enriched = join_dimension(nodes, parents, ["parent"], "left").join(subtrees, "node")
    step, n_steps = col("step"), size("bytes") - 1
    prefix_bytes = get("bytes", step - 1)
    edge_offset = get("bytes", step - 1) - get("bytes", 0)
    raw_bytes = col("said_bytes") - col("n_convs") * prefix_bytes
    stored_bytes = col("trie_bytes") - edge_offset
    return enriched.withColumn("step", explode(sequence(lit(1), n_steps))).select(
        coalesce(_slice_hashes(step), lit(ROOT)).alias("node"),
        _slice_hashes(step - 1).alias("parent"),
        (col("top") + step).alias("depth"),
        "conv_id",
        when(step == 1, col("parent_conv_id"))
        .otherwise(col("conv_id"))
        .alias("parent_conv_id"),
        (get("bytes", step) - prefix_bytes).alias("n_bytes"),
        "n_convs",
        when(step == n_steps, col("n_children")).otherwise(1).alias("n_children"),
        "n_leaves",
        (raw_bytes - stored_bytes).alias("saved_bytes"),
    )


def _slice_hashes(start: Column, n: Column | int = 1) -> Column:
    return substr("hashes", start * HASH_BYTES + 1, lit(n) * HASH_BYTES)


def _xor(left: Column, right: Column) -> Column:
    return left.bitwiseXOR(right)
