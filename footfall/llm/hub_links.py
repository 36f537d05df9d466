"""Link similar sets within each hub (a block of candidates), using tasks of bounded size.

Most hubs fit in one tile. An oversized hub is tiled twice, independently, and the set with the highest ``appeal``
is replicated to every tile. This connects a large cluster of near duplicates, even one linked only through a bare
template. Any set still outside the hub's main component must then be compared against every tile.

If those sets fill more than a few tiles, they share a template without being similar, and the number of tile pairs
would grow quadratically. They are instead reassigned to new hubs by their rarest elements. A set is pruned from a
hub if its rarer elements already rule out every match there, so the template alone generates no candidate pairs
(Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    sequence,
    when,
)

from footfall.functions.columns import integer_divide, total
from footfall.llm.documents import (
    DOC_KEY_COLUMNS,
    join_document_attributes,
    document_key,
)
from footfall.llm.graph import components
from footfall.llm.join_method import JoinMethod, KeyGenerator, summarise_sets
from footfall.llm.neighbourhoods import assign_keys_to_hubs
from footfall.llm.tiles import assign_tile, with_tile_pairs
from footfall.operators.frames import repartition_if_small
from footfall.operators.joins import join_dimension
from footfall.scratch import materialize

# Fixed overhead added to the size of each text, which bounds the number of sets per tile.
_MEMBER_BYTES = 2**11

# A hub is split by element if it has more than this many tiles outside its main component.
_FEW_TILES = 2


def link_members(
    members: DataFrame, texts: DataFrame, method: JoinMethod, tile_bytes: int
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect every pair of similar sets in a ``hub``, directly or transitively.

    ``members`` must have the ``DOC_KEY_COLUMNS`` of a row in ``texts`` and the size of its text as ``n_bytes``.
    """
    unlinked = members.withColumns(
        {"component": col("id"), "appeal": -col("n_bytes"), "is_passive": lit(False)}
    )
    links, oversized = _link_within_tiles(unlinked, texts, method, tile_bytes)
    if oversized.isEmpty():
        return links
    unresolved = _find_unresolved_members(oversized, links, tile_bytes)
    needs_split = col("n_outer") > _FEW_TILES
    links = links.union(_link_across_tiles(unresolved.where(~needs_split), method))
    if unresolved.where(needs_split).isEmpty():
        return links

    split_docs = unresolved.where(needs_split).select(
        col("id").alias("doc_id"), "n_bytes", "component", "text"
    )
    split_docs = materialize(split_docs.distinct(), "crowd")
    new_links, oversized = _link_within_tiles(
        _split_hubs_by_element(split_docs, method), split_docs, method, tile_bytes
    )
    links = links.union(new_links)
    if oversized.isEmpty():
        return links
    return links.union(
        _link_across_tiles(
            _find_unresolved_members(oversized, links, tile_bytes), method
        )
    )


def _link_within_tiles(
    members: DataFrame, texts: DataFrame, method: JoinMethod, tile_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the edges found within individual tiles, and the members of multi-tile hubs with their texts."""
    hubs = members.groupBy("hub").agg(
        count("*").alias("n"),
        ceil(F.sum(_estimated_member_bytes()) / tile_bytes).alias("n_tiles"),
        max_by("id", "appeal").alias("visitor"),
        (F.min("component") < F.max("component")).alias("is_open"),
    )
    hubs = materialize(hubs.where("is_open").drop("is_open"), "hubs")
    n_tiles = col("n_tiles")
    members = _with_texts(
        materialize(join_dimension(members, hubs, ["hub"], counted_in="n"), "members"),
        texts,
    )
    tiles = (
        when(n_tiles == 1, array(lit(0)))
        .when(col("id") == col("visitor"), sequence(lit(0), 2 * n_tiles - 1))
        .otherwise(
            array(
                *(
                    tiling * n_tiles + assign_tile(n_tiles, lit(tiling), "id")
                    for tiling in (0, 1)
                )
            )
        )
    )
    tiled = members.withColumn("tile", explode(tiles)).withColumns(
        {"low": col("tile"), "high": col("tile")}
    )
    return _compare_tiles(tiled, method), members.where(n_tiles > 1)


def _find_unresolved_members(
    crowded: DataFrame, links: DataFrame, tile_bytes: int
) -> DataFrame:
    """Return the members of hubs that may still be missing links, with their current ``component``.

    Comparisons can be skipped within the main component, and also among passive members. The larger of these two
    groups is flagged ``is_idle`` and occupies ``n_idle`` tiles. The rest of the hub occupies ``n_outer`` tiles.
    """
    labelled = crowded.drop("component").join(
        components(links).toDF("id", "component"), "id", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "id")), "crowded"
    )
    size_aggs = F.sum(_estimated_member_bytes()).alias("load"), total(
        when(col("is_passive"), _estimated_member_bytes())
    ).alias("passive_load")
    idle_bytes = greatest(F.max("load"), F.sum("passive_load"))
    hub_stats = (
        labelled.groupBy("hub", "component")
        .agg(*size_aggs)
        .groupBy("hub")
        .agg(
            when(F.max("load") == idle_bytes, max_by("component", "load")).alias(
                "main"
            ),
            ceil(idle_bytes / tile_bytes).alias("n_idle"),
            ceil((F.sum("load") - idle_bytes) / tile_bytes).alias("n_outer"),
        )
    )
    unresolved = join_dimension(
        labelled, materialize(hub_stats.where("n_outer > 0"), "divided"), ["hub"]
    )
    return unresolved.withColumn(
        "is_idle", coalesce(col("component") == col("main"), "is_passive")
    )


def _link_across_tiles(unresolved: DataFrame, method: JoinMethod) -> DataFrame:
    return _compare_tiles(
        with_tile_pairs(unresolved, "id", *map(col, ("is_idle", "n_outer", "n_idle"))),
        method,
    )


def _split_hubs_by_element(docs: DataFrame, method: JoinMethod) -> DataFrame:
    """Reassign sets to new hubs so that any two similar sets share the hub of their rarest common element.

    Their overlap can only include elements at least as frequent as that one, which bounds the size of a set's
    matches in that hub. A set ``is_passive`` if its matches must be smaller than it, so two passive sets never match.
    """
    key_generator = KeyGenerator(method, by_element=True)
    partitioned = repartition_if_small(docs, "doc_id")
    threshold = method.threshold
    sets = summarise_sets(
        partitioned.select(*document_key(), "n_bytes", "component", "text"),
        key_generator,
    )
    assignments = assign_keys_to_hubs(
        sets.select(inline("entries")),
        partitioned.select("text"),
        key_generator.list_keys,
    )
    max_pair_size = integer_divide(
        F.max("n_as_frequent") * (threshold.numerator + threshold.denominator),
        threshold.numerator,
    )
    members = (
        assignments.groupBy("hub", "number")
        .agg(max_pair_size.alias("both_sizes"))
        .join(sets.drop("entries"), "number")
    )
    size = col("size")
    max_match_size = col("both_sizes") - col("size")
    members = materialize(
        members.withColumn("is_passive", max_match_size < size), "members"
    )
    hubs = members.groupBy("hub").agg(
        F.min(when(~col("is_passive"), size)).alias("least"), count("*").alias("n")
    )
    with_hub_stats = join_dimension(
        members, materialize(hubs.dropna(), "hubs"), ["hub"], counted_in="n"
    )
    candidates = with_hub_stats.where(max_match_size >= col("least"))
    return candidates.select(
        "hub",
        *DOC_KEY_COLUMNS,
        "n_bytes",
        "component",
        max_match_size.alias("appeal"),
        "is_passive"
    )


def _estimated_member_bytes() -> Column:
    return col("n_bytes").cast("bigint") + _MEMBER_BYTES


def _with_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each member to its text. Shuffling texts instead of sets takes about half the bytes."""
    joined = join_document_attributes(
        texts.select("doc_id", "text").dropna(), members, "member", "inner"
    )
    member_texts = materialize(
        joined.select("member.*", col("doc_id").alias("id"), "text"), "texts"
    )
    has_duplicates = member_texts.count() > members.count()
    return (
        materialize(member_texts.distinct(), "texts")
        if has_duplicates
        else member_texts
    )


def _compare_tiles(placed: DataFrame, method: JoinMethod) -> DataFrame:
    tile_pairs = placed.select(
        "hub", "low", "high", "tile", "id", "component", "text"
    ).groupBy("hub", "low", "high")
    return materialize(
        tile_pairs.applyInArrow(
            lambda rows: _link_similar_sets(rows, method), "a bigint, b bigint"
        ),
        "links",
    )


def _link_similar_sets(rows: pa.Table, method: JoinMethod) -> pa.Table:
    """Return edges that merge the components of similar sets, within one tile or between two."""
    sets = method.sets(rows["text"].combine_chunks())
    tiles = rows["tile"].to_numpy()
    ids = rows["id"].to_numpy()
    sizes = sets.sizes
    labels = rows["component"].to_numpy().copy()
    low, high = (
        np.flatnonzero(tiles == rows[side][0].as_py()) for side in ("low", "high")
    )
    is_same_tile = rows["low"][0] == rows["high"][0]
    diff_lower_bound = method.difference_bound(sets)
    edges = []
    for position, left in enumerate(low):
        candidates = high[position + 1 :] if is_same_tile else high
        candidates = candidates[labels[candidates] != labels[left]]
        if not len(candidates):
            continue
        max_diffs = method.allowed_difference(sizes[candidates], sizes[left])
        slack = max_diffs - np.maximum(
            diff_lower_bound(left, candidates), np.abs(sizes[candidates] - sizes[left])
        )
        for right, max_diff in zip(
            candidates[slack >= 0].tolist(), max_diffs[slack >= 0].tolist()
        ):
            if (
                labels[right] != labels[left]
                and len(np.setxor1d(sets.at(left), sets.at(right), True)) <= max_diff
            ):
                labels[labels == labels[right]] = labels[left]
                edges.append((left, right))
    a, b = ids[np.array(edges, np.intp).reshape(-1, 2).T]
    return pa.table({"a": a, "b": b})
