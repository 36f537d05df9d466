"""Fuzzy name matching without an all-pairs comparison.

Uses the symmetric delete approach: two names within edit distance k become equal after deleting at most k
characters from each. Candidates come from an equi-join on these deletion variants, so the cost scales with
the number of near matches, not the size of a city or country.

A name has dozens of variants, but they fall into at most ten blocks, keyed by length and first and last
character. A lookup shuffles names by blocking key, then generates and joins the variants within each partition.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    explode,
    inline,
    lag,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from footfall.functions.columns import all_not_null, literal_array
from footfall.functions.text import match_key, normalize_text
from footfall.operators.components import with_component
from footfall.operators.enrichment import CITY, LOOKUP_KEY, MATCH_KEY, match_keys
from footfall.operators.frames import shuffle_partitions
from footfall.operators.joins import has_hot_key, join_dimension
from footfall.operators.ordering import first_per_key
from footfall.scratch import leaves_only_its_result, materialize
from footfall.session import fallback_settings

MAX_EDITS = 2

# A name has about length^2 / 2 variants, so names longer than this first try the coarse keys from ``_long_name_keys``.
SHORT_NAME = 32
_CHARACTER_CLASSES = 8

# A long name has 70 coarse keys, and comparing a pair costs as much as several variants. A key is therefore
# considered hot once its pair count exceeds this fraction of its names' variant count.
_PAIRS_PER_REMAINDER = 1 / 500

# Fraction of names whose variants are counted to detect blocks too large for one task.
_SAMPLED = 0.02

# Lets Spark join inputs that are co-partitioned on only one of the join keys without another shuffle.
_JOIN_IN_PLACE = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_UNCUT = 0
_KEY = ["high", "low"]
_PREFERENCE = ("smallness", "place_id")


@leaves_only_its_result
def nearest_places(missed: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Match each distinct lookup key to a populated place in the same country within edit distance 2.

    Candidates are ranked by lowest edit distance, then largest population, then lowest ``place_id``. The search
    has no false negatives. Unmatched keys get nulls.
    """
    lookups = materialize(
        missed.select(*LOOKUP_KEY, *match_keys(*LOOKUP_KEY)), "wanted"
    )
    queries = (
        lookups.select(*MATCH_KEY)
        .distinct()
        .withColumn("asked_id", monotonically_increasing_id())
    )
    queries = materialize(queries, "asked")
    populated = gazetteer.where(all_not_null(CITY) & (col("population") > 0))
    places = populated.select(
        *match_keys(*CITY), (-col("population")).alias("smallness"), "place_id"
    )

    places = materialize(first_per_key(places, MATCH_KEY, _PREFERENCE), "offered")
    with fallback_settings(missed.sparkSession, _JOIN_IN_PLACE):
        candidates = materialize(_find_candidates(queries, places), "candidates")
    place_details = populated.select(
        "place_id", col("city").alias("matched_city"), "population"
    )
    pairs = (
        join_dimension(candidates, place_details, ["place_id"])
        .join(queries, "asked_id")
        .drop("asked_id")
    )
    scored = pairs.withColumn(
        "edits", levenshtein("city_key", match_key(col("matched_city")), MAX_EDITS)
    )
    best_matches = first_per_key(
        scored.where(col("edits") >= 0), MATCH_KEY, ("edits", *_PREFERENCE)
    )
    return join_dimension(lookups, best_matches, MATCH_KEY, "left").select(
        *LOOKUP_KEY, *place_details.columns, "edits"
    )


@leaves_only_its_result
def duplicate_groups(museums: DataFrame) -> DataFrame:
    """Cluster rows within a city whose normalized names are transitively connected by single edits.

    Each row gets its cluster's lowest id as ``entity_id``, and the cluster's number of distinct spellings.
    """
    spelling_key = ["city_id", "name"]
    name_key = ["city_id", "plain"]
    spellings = museums.groupBy(*spelling_key).agg(
        F.min("id").alias("node"), count("*").alias("n_rows")
    )
    spellings = materialize(
        spellings.withColumn("plain", normalize_text(col("name"))), "spellings"
    )
    names = spellings.groupBy(*name_key).agg(
        F.min("node").alias("node"), count("*").alias("spellings")
    )
    labelled = materialize(with_component(names, _single_edit_links(names)), "names")
    clusters = labelled.groupBy("component").agg(
        F.min("node").alias("entity_id"), F.sum("spellings").alias("n_spellings")
    )
    by_name = join_dimension(
        spellings.drop("node"), labelled.drop("node"), name_key, counted_in="spellings"
    )
    clustered = join_dimension(
        by_name.drop("plain"), clusters, ["component"], counted_in="n_spellings"
    )
    entity_lookup = materialize(
        clustered.select(*spelling_key, "n_rows", "entity_id", "n_spellings"),
        "spellings",
    )
    resolved = join_dimension(
        museums.select("id", *spelling_key),
        entity_lookup,
        spelling_key,
        counted_in="n_rows",
    )
    return resolved.select(col("id").alias("museum_id"), "entity_id", "n_spellings")


def _single_edit_links(names: DataFrame) -> DataFrame:
    """Build edges connecting a city's names at edit distance 1, using stars and chains instead of all pairs.

    Among names that share a deletion variant, those with the same deletion position differ by a substitution,
    and all differ by an insertion from the name that equals the variant. The number of such names is bounded
    by the alphabet size and the name length.
    """
    deletions = _repartition_before_explode(names, "node").select(
        "node",
        "city_id",
        "plain",
        explode(sequence(lit(_UNCUT), F.length("plain"))).alias("cut"),
    )
    variants = deletions.withColumn(
        "remainder", _delete_char(col("plain"), col("cut"))
    ).select("node", "cut", *_fingerprint("city_id", "remainder"))
    window = Window.partitionBy(*_KEY).orderBy("cut", "node")
    hub = F.min(when(col("cut") == _UNCUT, col("node"))).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    predecessor = when(lag("cut").over(window) == col("cut"), lag("node").over(window))
    edges = variants.select(
        col("node").alias("a"), coalesce(hub, predecessor).alias("b")
    )
    return edges.where(col("a") != col("b"))


def _find_candidates(queries: DataFrame, places: DataFrame) -> DataFrame:
    """Generate candidate places for each query name.

    Long names are joined on their coarse keys. Names with a hot key, as when many share a stem, fall back to
    deletion variants like short names do. In both cases the work per name is bounded by its length.
    """
    length = F.length("city_key")
    all_names = queries.unionByName(places, allowMissingColumns=True)
    long_names = _repartition_before_explode(
        all_names.where(length > SHORT_NAME), *MATCH_KEY
    )
    keyed = long_names.select(
        "*", explode(_long_name_keys(col("city_key"))).alias("coarse")
    ).select(
        *_fingerprint("country_key", "coarse"),
        "asked_id",
        *_PREFERENCE,
        (length**2 / 2).alias("n_remainders")
    )
    keyed = materialize(keyed, "keys")
    n_pairs = count("asked_id") * count("place_id").cast("double")
    is_hot = n_pairs > _PAIRS_PER_REMAINDER * F.sum("n_remainders")
    key_stats = keyed.groupBy(*_KEY).agg(
        count("*").alias("n"), n_pairs.alias("n_pairs"), is_hot.alias("is_crowded")
    )
    matched = join_dimension(
        keyed,
        materialize(key_stats.where("n_pairs > 0"), "sizes"),
        _KEY,
        counted_in="n",
    )

    def filter_side(id_col: str, hot: bool) -> DataFrame:
        return matched.where((col("is_crowded") == hot) & col(id_col).isNotNull())

    def get_short_or_hot(names: DataFrame, id_col: str) -> DataFrame:
        is_short = length <= SHORT_NAME + MAX_EDITS
        hot_names = names.where(~is_short).join(
            filter_side(id_col, hot=True).select(id_col), id_col, "left_semi"
        )
        return names.where(is_short).unionByName(hot_names)

    pairs = filter_side("asked_id", hot=False).select(*_KEY, "asked_id")
    pairs = join_dimension(
        pairs, filter_side("place_id", hot=False).select(*_KEY, *_PREFERENCE), _KEY
    ).drop(*_KEY)
    return (
        _match_deletion_variants(
            get_short_or_hot(queries, "asked_id"), get_short_or_hot(places, "place_id")
        )
        .union(pairs)
        .distinct()
    )


def _match_deletion_variants(queries: DataFrame, places: DataFrame) -> DataFrame:
    """Return pairs of query names and places that share a deletion variant.

    Both sides are co-partitioned by block and joined locally. Individual variants are shuffled only for hot
    blocks, which occur when many names have the same first and last character.
    """
    sample = (
        queries.select(*MATCH_KEY)
        .union(places.select(*MATCH_KEY))
        .sample(_SAMPLED, seed=0)
    )
    is_hot = has_hot_key(_explode_deletion_variants(_explode_blocks(sample)), ["block"])
    sides = _explode_blocks(queries, "asked_id"), _explode_blocks(places, *_PREFERENCE)
    # Blocks distribute less evenly than individual variants, so use twice as many partitions.
    regular_sides = (
        side.where(~is_hot).repartition(2 * shuffle_partitions(side), "block")
        for side in sides
    )
    hot_sides = (
        _repartition_before_explode(side.where(is_hot), "country_key", "core")
        for side in sides
    )
    local_matches = _join_deletion_variants(
        *map(_explode_deletion_variants, regular_sides), [*_KEY, "block"]
    )
    return local_matches.union(
        _join_deletion_variants(*map(_explode_deletion_variants, hot_sides), _KEY)
    )


def _join_deletion_variants(
    queries: DataFrame, places: DataFrame, key: list[str]
) -> DataFrame:
    """Join each query name to the top-ranked place per shared variant and deletion pattern (``route``)."""
    queries = queries.select(*key, "asked_id")
    places = places.select(*key, "route", *_PREFERENCE)
    # Size estimates ignore the row growth from exploding keys. The hints prevent a broadcast join.
    matched_places = places.join(
        queries.select(*key).hint("shuffle_merge"), key, "left_semi"
    )
    # Names that yield the same variant by deleting the same positions are interchangeable for that pattern, so
    # keep only the top-ranked one. This bounds the join fan-out per key, even for two-letter names.
    best_places = first_per_key(matched_places, [*key, "route"], _PREFERENCE)
    return (
        queries.hint("shuffle_merge")
        .join(best_places, key)
        .select("asked_id", *_PREFERENCE)
    )


def _explode_blocks(names: DataFrame, *keep: str) -> DataFrame:
    """Explode each ``city_key`` into one row per split of up to two deletions across its prefix, suffix and interior.

    Trimming ``front`` and ``back`` characters leaves the ``core``, whose first and last character are preserved.
    All variants of a row therefore share a ``block``, regardless of the positions of the ``inside`` deletions.
    """
    splits = [
        split
        for split in product(range(MAX_EDITS + 1), repeat=3)
        if sum(split) <= MAX_EDITS
    ]
    front, back, inside, core = map(col, ("front", "back", "inside", "core"))
    splits_array = array(*(struct(*map(lit, split)) for split in splits))
    variant_length = F.length("city_key") - front - back - inside
    return (
        names.select("*", inline(splits_array).alias("front", "back", "inside"))
        .where(variant_length >= when(inside > 0, 2).otherwise(0))
        .withColumn("core", substring("city_key", front + 1, variant_length + inside))
        .withColumn(
            "block",
            F.hash(
                "country_key",
                variant_length,
                substring(core, 1, 1),
                substring(core, -1, 1),
            ),
        )
        .select("block", "country_key", "front", "back", "inside", "core", *keep)
    )


def _explode_deletion_variants(blocks: DataFrame) -> DataFrame:
    """Expand each ``_explode_blocks`` row into one row per deletion pattern (``route``), keyed by variant hash."""
    core, inside, first, second = map(col, ("core", "inside", "first", "second"))
    no_deletion = array(lit(_UNCUT))
    second_positions = when(
        inside > 0, sequence(inside + 1, F.length(core) - 1)
    ).otherwise(no_deletion)
    first_positions = when(inside > 1, sequence(lit(2), second - 1)).otherwise(
        no_deletion
    )
    return (
        blocks.withColumn("second", explode(second_positions))
        .withColumn("shorter", _delete_char(core, second))
        .withColumn("first", explode(first_positions))
        .withColumn("remainder", _delete_char(col("shorter"), first))
        .withColumn("route", xxhash64("front", "back", first, second))
        .select("*", *_fingerprint("country_key", "remainder"))
    )


def _fingerprint(*columns: str) -> list[Column]:
    """Return a 128-bit hash as two columns. The collision probability is about 1e-9 even for 10^15 values."""
    return [
        xxhash64(lit(seed), *columns).alias(col_name)
        for seed, col_name in enumerate(_KEY)
    ]


def _long_name_keys(name: Column) -> Column:
    """Build 70 coarse keys for a name of any length, each hashing a subsequence of about half its characters.

    Characters are bucketed into 8 classes by code point. Two edits affect at most 4 classes, so both names
    have the same subsequence for some combination of 4 classes.
    """
    class_combinations = combinations(
        range(_CHARACTER_CLASSES), _CHARACTER_CLASSES - 2 * MAX_EDITS
    )
    characters = F.split(name, "")

    def build_key(classes: Column) -> Column:
        subsequence = F.filter(
            characters,
            lambda c: array_contains(classes, F.ascii(c) % _CHARACTER_CLASSES),
        )
        return xxhash64(classes, subsequence)

    return transform(literal_array(list(class_combinations), "array<int>"), build_key)


def _delete_char(text: Column, position: Column) -> Column:
    """Remove the character at the 1-based ``position`` from ``text``."""
    return when(position == _UNCUT, text).otherwise(overlay(text, lit(""), position, 1))


def _repartition_before_explode(df: DataFrame, *key: str) -> DataFrame:
    """Spread rows over all shuffle partitions before an explode. AQE would size them for the smaller input."""
    return df.repartition(shuffle_partitions(df), *key)
