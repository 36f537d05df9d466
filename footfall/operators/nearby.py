"""Exact aggregates over the places within a radius of each place, without an all-pairs join in dense areas.

Places are mapped to points on the unit sphere, which avoids special cases at the date line and the poles. Colocated
places are aggregated into one point. Space is partitioned into cubic grid cells, and each cell's points are sorted in
Z-order and packed into a bounding-box tree with fixed-size leaves. A dual-tree traversal then compares box pairs:
those fully within the radius contribute their totals, those outside it are pruned, and the rest are expanded.
Individual points are compared only for the remaining leaf pairs, locally in the task that holds each pair.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from footfall.functions.sphere import (
    AXES,
    EARTH_RADIUS_KM,
    z_order_index,
    has_valid_coordinates,
    unit_vector,
    vector_length,
)
from footfall.operators.frames import shuffle_partitions, union_all
from footfall.operators.joins import join_dimension
from footfall.operators.ordering import OrderedGroups, number_rows
from footfall.scratch import leaves_only_its_result, materialize

METRO_RADIUS_KM = 20.0
POINTS_PER_LEAF = 128
BOXES_PER_BOX = 8

_CUBE = tuple(f"cube_{axis}" for axis in AXES)

# A box is identified by its grid cell, its tree level (0 for a leaf) and its index within that level.
_BOX = (*_CUBE, "level", "index")

# Per-box statistics and their aggregate functions. ``core`` is the rank of the box's most populous place.
_TOTALS = {"n_places": F.sum, "metro_population": F.sum, "core": F.min}
_EXTENT = {
    f"{bound}_{axis}": agg_func
    for bound, agg_func in (("low", F.min), ("high", F.max))
    for axis in AXES
}


@leaves_only_its_result
def surroundings(
    gazetteer: DataFrame,
    radius_km: float = METRO_RADIUS_KM,
    points_per_leaf: int = POINTS_PER_LEAF,
) -> DataFrame:
    """For each populated place, return the place count, total population and most populous place within the radius."""
    if radius_km <= 0 or points_per_leaf < 1:
        raise ValueError("The radius and the size of a leaf must be positive")
    reach = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    side = 2 * reach
    places = _ranked_points(gazetteer)
    initial_totals = {"n_places": lit(1), "metro_population": -col("smallness")}
    leaves = _build_leaves(
        places.withColumns(initial_totals)
        .groupBy(*AXES)
        .agg(*_build_aggregates(_TOTALS)),
        side,
        points_per_leaf,
    )
    levels = _build_tree_levels(leaves)
    pairs = _find_box_pairs(union_all(levels), side, reach)
    partial_totals = _propagate_box_totals(pairs.where("wholly"), leaves, len(levels))
    partial_totals = partial_totals.union(
        _compare_leaf_pairs(pairs.where("NOT wholly"), leaves, reach)
    )
    area_totals = partial_totals.groupBy("point").agg(*_build_aggregates(_TOTALS))

    with_coordinates = materialize(
        area_totals.join(places.select(col("core").alias("point"), *AXES), "point"),
        "areas",
    )
    with_core_place = join_dimension(
        with_coordinates,
        places.select("core", col("place_id").alias("core_place_id")),
        ["core"],
    )
    return join_dimension(places.select("place_id", *AXES), with_core_place, AXES).drop(
        *AXES, "point", "core"
    )


def _ranked_points(gazetteer: DataFrame) -> DataFrame:
    """Convert valid places to unit vectors, ranked by descending population so ``min`` finds an area's largest."""
    valid_places = gazetteer.where(
        (col("population") > 0) & has_valid_coordinates()
    ).withColumns(unit_vector())
    points = valid_places.select(
        "place_id", (-col("population")).alias("smallness"), *AXES
    )
    return number_rows(points, ["smallness", "place_id"], "core").rows


def _build_leaves(points: DataFrame, side: float, points_per_leaf: int) -> DataFrame:
    """Build the leaf boxes, each with its ``points``. A point is identified by its ``core`` rank."""
    cell_columns = (
        floor(col(axis) / side).alias(name) for axis, name in zip(AXES, _CUBE)
    )
    indexed_points = points.select(
        "*", *cell_columns, z_order_index(side).alias("curve")
    )
    z_ordered = OrderedGroups.of(indexed_points, _CUBE, ["curve", "core"])
    numbered = z_ordered.with_columns(position=z_ordered.running_sum(lit(1))).rows
    leaves = (
        numbered.withColumns({name: col(name[-1]) for name in _EXTENT})
        .groupBy(
            *_CUBE,
            lit(0).alias("level"),
            expr(f"(position - 1) div {points_per_leaf}").alias("index"),
        )
        .agg(
            collect_list(struct(*AXES, *_TOTALS)).alias("points"),
            *_build_aggregates(_TOTALS | _EXTENT),
        )
    )
    return materialize(leaves.withColumn("box", struct(*_BOX)), "leaves")


def _build_tree_levels(leaves: DataFrame) -> list[DataFrame]:
    """Build each level's boxes, with their ``summary`` and child summaries (``parts``). A leaf is its own only child."""
    summary = struct(struct(*_BOX).alias("box"), *_TOTALS, *_EXTENT).alias("summary")
    boxes = leaves.withColumn("parts", array(summary))
    levels = []
    while True:
        multi_box_cells = boxes.where(col("index") == 1).select(
            *_CUBE, lit(True).alias("has_parent")
        )
        flagged_boxes = join_dimension(boxes, multi_box_cells, _CUBE, "left")
        levels.append(
            flagged_boxes.select(
                summary, "parts", col("has_parent").isNull().alias("is_outermost")
            )
        )
        if multi_box_cells.isEmpty():
            return levels
        parent_key = (col("level") + 1).alias("level"), expr(
            f"index div {BOXES_PER_BOX}"
        ).alias("index")
        aggregates = collect_list(summary).alias("parts"), *_build_aggregates(
            _TOTALS | _EXTENT
        )
        boxes = materialize(
            flagged_boxes.where("has_parent")
            .groupBy(*_CUBE, *parent_key)
            .agg(*aggregates),
            "boxes",
        )


def _find_box_pairs(boxes: DataFrame, side: float, reach: float) -> DataFrame:
    """Find (``own``, ``other``) box pairs that cover each point pair within chord distance ``reach`` exactly once.

    Each pair carries the totals of ``other``, and is either fully in range (``wholly``) or a pair of leaves.
    """
    boxes = materialize(boxes, "boxes")
    roots = boxes.where("is_outermost")
    pairs = roots.select(col("summary").alias("own"))
    for axis, name in zip(AXES, _CUBE):
        low = col(f"own.low_{axis}") - reach
        high = col(f"own.high_{axis}") + reach
        pairs = pairs.withColumn(
            name, explode(sequence(floor(low / side), floor(high / side)))
        )
    pairs = pairs.join(
        roots.select("summary.box.*", col("summary").alias("other")), list(_CUBE)
    )

    own_extent = [(col(f"own.low_{axis}"), col(f"own.high_{axis}")) for axis in AXES]
    any_in_range, all_in_range = _within_radius(own_extent, col("other"), reach)
    is_terminal = col("wholly") | (col("own.level") + col("other.level") == 0)
    pair_columns = (
        col("own.box").alias("own"),
        col("other.box").alias("other"),
        *(f"other.{name}" for name in _TOTALS),
    )
    terminal_pairs = []
    while True:
        candidate_pairs = materialize(
            pairs.where(any_in_range).select(
                *pair_columns, all_in_range.alias("wholly")
            ),
            "pairs",
        )
        terminal_pairs.append(candidate_pairs.where(is_terminal))
        pairs = candidate_pairs.where(~is_terminal).select("own", "other")
        if pairs.isEmpty():
            return union_all(terminal_pairs)
        for box_column in ("own", "other"):
            with_children = pairs.join(
                boxes.select(col("summary.box").alias(box_column), "parts"), box_column
            )
            pairs = with_children.withColumn(box_column, explode("parts")).drop("parts")


def _propagate_box_totals(
    pairs: DataFrame, leaves: DataFrame, n_levels: int
) -> DataFrame:
    """Propagate the totals of box pairs that are fully in range down to each ``point`` in the ``own`` box."""
    box_totals = pairs.groupBy("own").agg(*_build_aggregates(_TOTALS))
    ancestor_ids = (
        _box_id(lit(level), expr(f"index div {BOXES_PER_BOX**level}"))
        for level in range(n_levels)
    )
    ancestor_totals = join_dimension(
        leaves.select("box", explode(array(*ancestor_ids)).alias("own")),
        box_totals,
        ["own"],
    )
    leaf_totals = (
        ancestor_totals.groupBy("box")
        .agg(*_build_aggregates(_TOTALS))
        .join(leaves.select("box", "points"), "box")
    )
    return leaf_totals.select(explode("points.core").alias("point"), *_TOTALS)


def _compare_leaf_pairs(pairs: DataFrame, leaves: DataFrame, reach: float) -> DataFrame:
    """Return partial totals per ``point`` from its paired leaves, scanning only leaves that are partly in range."""
    other_leaves = leaves.select(
        col("box").alias("other"), struct("points", *_TOTALS, *_EXTENT).alias("leaf")
    )
    with_other_leaf = (
        pairs.select("own", "other")
        .join(other_leaves, "other")
        .repartition(shuffle_partitions(pairs), "own")
    )
    leaf_pairs = with_other_leaf.join(
        leaves.select(col("box").alias("own"), "points"), "own"
    )
    point_leaf_pairs = leaf_pairs.select("leaf", explode("points").alias("own"))
    own_coords = [col("own")[axis] for axis in AXES]
    any_in_range, all_in_range = _within_radius(
        list(zip(own_coords, own_coords)), col("leaf"), reach
    )
    leaf_as_point = array(
        struct(*(f"own.{axis}" for axis in AXES), *(f"leaf.{name}" for name in _TOTALS))
    )
    candidates = point_leaf_pairs.where(any_in_range).select(
        "own", inline(when(all_in_range, leaf_as_point).otherwise(col("leaf.points")))
    )
    is_in_range = (
        vector_length(col(axis) - coord for axis, coord in zip(AXES, own_coords))
        <= reach
    )
    return candidates.where(is_in_range).select(
        col("own.core").alias("point"), *_TOTALS
    )


def _within_radius(
    extent: list[tuple[Column, Column]], box: Column, reach: float
) -> tuple[Column, Column]:
    """Return predicates for whether the minimum and maximum distances from ``extent`` to ``box`` are within ``reach``."""
    gaps = [
        (box[f"low_{axis}"] - high, low - box[f"high_{axis}"])
        for axis, (low, high) in zip(AXES, extent)
    ]
    min_distance = vector_length(greatest(*gap, lit(0.0)) for gap in gaps)
    return min_distance <= reach, vector_length(least(*gap) for gap in gaps) <= reach


def _box_id(level: Column, index: Column) -> Column:
    return struct(*_CUBE, level.alias("level"), index.alias("index"))


def _build_aggregates(agg_funcs: dict) -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
