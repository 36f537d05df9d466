"""Urban areas inferred from compound city names in the listings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from footfall.functions import places
from footfall.operators.components import with_component
from footfall.operators.enrichment import CITY, MATCH_KEY
from footfall.operators.joins import join_dimension
from footfall.scratch import materialize


def group_linked_places(lookup_results: DataFrame) -> DataFrame:
    """Group places linked by compound city names, directly or transitively, into connected components.

    ``lookup_results`` holds the lookup keys of distinct cities after ``gazetteer_lookup``. Each matched place is
    returned with its component's most populous place, size and total population.
    """
    matched = lookup_results.where(col("status") == places.OK).withColumnRenamed(
        "place_id", "node"
    )
    matched = materialize(
        matched.select(*CITY, *MATCH_KEY, "node", "population"), "places"
    )
    # Each window partition contains only the parts of one city name.
    edges = matched.select(
        col("node").alias("a"), F.min("node").over(Window.partitionBy(*CITY)).alias("b")
    )
    members = with_component(
        matched.drop(*CITY).distinct(), edges.where(col("a") != col("b"))
    )
    members = materialize(members, "members")
    component_stats = members.groupBy("component").agg(
        min_by("city_key", struct(-col("population"), "city_key")).alias("core_city"),
        count("*").alias("group_size"),
        F.sum("population").alias("group_population"),
    )
    joined = join_dimension(
        members.select(*MATCH_KEY, "component"), component_stats, ["component"]
    )
    return joined.drop("component")
