"""Exact nearest-neighbor search, with no distance limit, from places without a population to populated places.

Colocated candidates are deduplicated to the best-ranked one, sorted in Z-order and packed into a bounding-box tree
with a fixed fanout. All query points then traverse the tree together, level by level. Each tracks the distance to
its nearest candidate so far and prunes the boxes that cannot contain one at least as close. The cost therefore
depends on the number of similarly close candidates, not on the density of an area or the distance to it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    atan2,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    transform,
    when,
)

from footfall.functions.columns import integer_divide
from footfall.functions.sphere import (
    AXES,
    EARTH_RADIUS_KM,
    z_order_index,
    has_valid_coordinates,
    unit_vector,
    vector_length,
)
from footfall.operators.frames import with_columns_evaluated_once
from footfall.operators.joins import join_dimension
from footfall.operators.ordering import first_per_key, number_rows
from footfall.scratch import leaves_only_its_result, materialize

PARTS_PER_BOX = 32

_RADIUS_M = 1000 * EARTH_RADIUS_KM
_FOUND = {
    "place_id": "nearest_place_id",
    "city": "nearest_city",
    "population": "nearest_population",
}
_EXTENT = {
    f"{bound}_{axis}": agg_func
    for bound, agg_func in (("low", F.min), ("high", F.max))
    for axis in AXES
}

# Pruning tolerance: distances that round to the same meter tie, so boxes just beyond the best must be searched too.
_SLACK = 1.01 / _RADIUS_M


@leaves_only_its_result
def nearest_populated(
    gazetteer: DataFrame, parts_per_box: int = PARTS_PER_BOX
) -> DataFrame:
    """For each place without a positive population, return the nearest populated place and its ``distance_m``.

    Distances are great-circle distances rounded to meters. Ties are broken by highest population, then by lowest
    id. A place without valid coordinates is excluded from the candidates, and its own results are null.
    """
    if parts_per_box < 2:
        raise ValueError("A box must hold at least two parts")
    places = gazetteer.withColumns(
        {
            axis: when(has_valid_coordinates(), value)
            for axis, value in unit_vector().items()
        }
    )
    is_populated = col("population") > 0
    query_places = places.where(~is_populated.eqNullSafe(True)).select(
        "place_id", "city", "country", *AXES
    )
    leaves, *upper_levels = _build_tree(
        places.where(is_populated & has_valid_coordinates()), parts_per_box
    )

    frontier = (
        query_places.select(*AXES)
        .dropna()
        .distinct()
        .withColumns({"box": lit(0), "reach": lit(2.0)})
    )
    for boxes in reversed(upper_levels):
        frontier = materialize(
            _descend_level(
                join_dimension(frontier, boxes.select("box", "parts"), ["box"])
            ),
            "visits",
        )
    nearest_in_leaf = array_min(transform("parts", _candidate_sort_key))
    leaf_matches = join_dimension(
        frontier, leaves.select("box", "parts"), ["box"]
    ).select(*AXES, nearest_in_leaf.alias("best"))
    nearest_matches = materialize(
        leaf_matches.groupBy(*AXES).agg(F.min("best").alias("best")), "nearest"
    )
    result_columns = (
        col("best")[name].alias(name) for name in (*_FOUND.values(), "distance_m")
    )
    return join_dimension(query_places, nearest_matches, AXES, "left").select(
        "place_id", "city", "country", *result_columns
    )


def impute_populations_from_nearest(gazetteer: DataFrame, max_km: float) -> DataFrame:
    """Impute missing gazetteer populations from the nearest populated place within ``max_km``, if any."""
    neighbors = nearest_populated(gazetteer).where(col("distance_m") <= 1000 * max_km)
    joined = gazetteer.join(
        neighbors.select("place_id", "nearest_population"), "place_id", "left"
    )
    return joined.withColumn(
        "population", coalesce("nearest_population", "population")
    ).select(*gazetteer.columns)


def _build_tree(candidates: DataFrame, parts_per_box: int) -> list[DataFrame]:
    """Build the bounding-box tree and return one DataFrame per level, from the leaves to the root.

    Each ``box`` has its children (``parts``), its extent and one of its points as a representative (``x``, ``y``, ``z``).
    """
    with_sort_key = candidates.select(
        *AXES, (-col("population")).alias("smallness"), *_FOUND
    )
    points = first_per_key(with_sort_key, AXES, ["smallness", "place_id"]).withColumn(
        "curve", z_order_index(2.0)
    )
    nodes, n_nodes = number_rows(points, ["curve", *AXES], "position")
    nodes = nodes.withColumns(
        {"box": col("position") - 1, **{name: col(name[-1]) for name in _EXTENT}}
    )
    levels = []
    while not levels or n_nodes > 1:
        child = struct(*AXES, *(["box", *_EXTENT] if levels else _FOUND))
        boxes = nodes.groupBy(
            integer_divide(col("box"), parts_per_box).alias("parent")
        ).agg(
            collect_list(child).alias("parts"),
            *(min_by(axis, "box").alias(axis) for axis in AXES),
            *(agg_func(name).alias(name) for name, agg_func in _EXTENT.items()),
        )
        nodes = materialize(boxes.withColumnRenamed("parent", "box"), "boxes")
        n_nodes = -(-n_nodes // parts_per_box)
        levels.append(nodes)
    return levels


def _descend_level(frontier: DataFrame) -> DataFrame:
    """Tighten each query point's search radius (``reach``) and return the child boxes that lie within it."""

    def min_distance_to(box: Column) -> Column:
        gaps = (
            greatest(box[f"low_{axis}"] - col(axis), col(axis) - box[f"high_{axis}"])
            for axis in AXES
        )
        return vector_length(greatest(gap, lit(0.0)) for gap in gaps)

    with_upper_bound = with_columns_evaluated_once(
        frontier,
        nearer=least("reach", array_min(transform("parts", _chord_distance_to))),
    )
    children_in_range = F.filter(
        "parts", lambda child: min_distance_to(child) <= col("nearer") + _SLACK
    )
    children = with_upper_bound.select(
        *AXES, "nearer", explode(children_in_range).alias("part")
    )
    with_distance = children.select(
        *AXES, "nearer", "part.box", min_distance_to(col("part")).alias("gap")
    )
    with_search_radius = with_distance.withColumn(
        "reach", F.min("nearer").over(Window.partitionBy(*AXES))
    )
    return with_search_radius.where(col("gap") <= col("reach") + _SLACK).select(
        *AXES, "box", "reach"
    )


def _candidate_sort_key(candidate: Column) -> Column:
    """Build a struct of a candidate's sort keys followed by its output fields, so the best candidate sorts first."""
    # Unlike asin, atan2 is as accurate for antipodal points as for nearby ones.
    angle = 2 * atan2(
        _chord_distance_to(candidate),
        vector_length(candidate[axis] + col(axis) for axis in AXES),
    )
    sort_keys = F.round(angle * _RADIUS_M).cast("bigint").alias("distance_m"), (
        -candidate["population"]
    ).alias("smallness")
    return struct(
        *sort_keys, *(candidate[name].alias(alias) for name, alias in _FOUND.items())
    )


def _chord_distance_to(point: Column) -> Column:
    return vector_length(point[axis] - col(axis) for axis in AXES)
