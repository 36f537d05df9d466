"""Skew-aware joins that keep partitions balanced in the presence of hot keys."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from footfall.operators.frames import fits_broadcast, shuffle_partitions
from footfall.scratch import materialize

# Keys below this share of the rows are never salted, which caps the number of hot keys at 1,000.
MIN_HOT_SHARE = 0.001

# Salted keys are hash-partitioned, so an even distribution needs several salts per partition.
SALTS_PER_PARTITION = 32

# Sketch counters per top-k key. This keeps the estimation error below a fifth of the share threshold.
_COUNTERS_PER_KEY = 20


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    counted_in: str | None = None,
    costly_facts: bool = False,
) -> DataFrame:
    """Join ``facts`` to a dimension table with one or a few rows per key. ``how`` must be inner or a left join type.

    A dimension within the session's broadcast threshold is broadcast automatically by Spark. Otherwise both
    sides are shuffled. The fact rows of each hot key are then salted in proportion to the key's share, and only
    the dimension rows of those keys are replicated across the salts.

    Detecting hot keys takes an extra pass over the facts, unless ``counted_in`` names a dimension column that
    holds the fact row count per key. With ``costly_facts``, the facts are materialized before that pass
    to avoid computing them twice.
    """
    keys = list(keys)
    if fits_broadcast(dimension):
        return facts.join(dimension, keys, how)
    if costly_facts:
        facts = materialize(facts, "facts")
    n_partitions = shuffle_partitions(facts)
    key_hash = key_hash_sql(facts, keys)
    min_share = max(0.25 / n_partitions, MIN_HOT_SHARE)
    hot_key_shares = (
        _key_shares_from_counts(dimension, key_hash, counted_in, min_share)
        if counted_in
        else _estimate_key_shares(facts, key_hash, min_share)
    )
    if not hot_key_shares:
        return facts.join(dimension, keys, how)

    salts_per_key = {
        key: math.ceil(share * n_partitions * SALTS_PER_PARTITION)
        for key, share in hot_key_shares.items()
    }
    n_salts = _lookup_by_key_hash(key_hash, salts_per_key, otherwise=1)
    salted_facts = facts.withColumn("_salt", pmod(_row_hash(facts), n_salts))
    replicated_dimension = dimension.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_facts.join(replicated_dimension, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_keys(stored: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``stored`` to ``keys_df`` on the latter's columns, if only ``keys_df`` is small enough to broadcast.

    This lets a small batch be compared with a large table by scanning that table instead of shuffling it.
    """
    if fits_broadcast(stored) or not fits_broadcast(keys_df):
        return stored
    return stored.join(keys_df, keys_df.columns, "left_semi")


def has_frequent_key(df: DataFrame, keys: Sequence[str], min_share: float) -> Column:
    """Build a predicate matching every key with at least ``min_share`` of the rows. Some rarer keys may match too."""
    key_hash = key_hash_sql(df, keys)
    return _lookup_by_key_hash(
        key_hash,
        dict.fromkeys(_estimate_key_shares(df, key_hash, min_share / 2), True),
        otherwise=False,
    )


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate matching keys frequent enough to skew a shuffle. ``df`` may be a sample."""
    return has_frequent_key(df, keys, max(0.25 / shuffle_partitions(df), MIN_HOT_SHARE))


def key_hash_sql(df: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL for a 64-bit key hash. The casts make an int in another table hash like the bigint it joins to."""
    cast_keys = (
        f"try_cast(`{key}` AS {dtype})" for key, dtype in df.select(*keys).dtypes
    )
    return f"xxhash64({', '.join(cast_keys)})"


def _estimate_key_shares(
    df: DataFrame, key_hash: str, min_share: float
) -> dict[int, float]:
    """Estimate the key shares of at least ``min_share``, largest first, in one pass with a fixed-size sketch."""
    k = math.ceil(1 / min_share)
    total, top_keys = df.selectExpr(
        "count(*)", f"approx_top_k({key_hash}, {k}, {k * _COUNTERS_PER_KEY})"
    ).first()
    return {key: n / total for key, n in top_keys if n >= min_share * total}


def _key_shares_from_counts(
    counts: DataFrame, key_hash: str, count_column: str, min_share: float
) -> dict[int, float]:
    total = counts.agg(F.sum(count_column)).first()[0] or 0
    top_keys = (
        counts.where(col(count_column) >= max(min_share * total, 1))
        .selectExpr(count_column, key_hash)
        .collect()
    )
    return {key: n / total for n, key in sorted(top_keys, reverse=True)}


def _lookup_by_key_hash(
    key_hash: str, values: Mapping[int, int | bool], otherwise: int | bool
) -> Column:
    """Look up a value by key hash. Spark scans maps linearly, so an IN check skips the scan for absent keys."""
    if not values:
        return lit(otherwise)
    keys_sql = ", ".join(f"{key}L" for key in values)
    entries_sql = ", ".join(f"{key}L, {value}" for key, value in values.items())
    return expr(
        f"if({key_hash} IN ({keys_sql}), map({entries_sql})[{key_hash}], {otherwise})"
    )


def _row_hash(facts: DataFrame) -> Column:
    """Return a row hash that is stable across task retries, which random numbers or computed doubles may not be.

    Including the partition id spreads out exact duplicates.
    """
    stable_columns = (
        name
        for name, dtype in facts.dtypes
        if dtype in ("bigint", "int", "string", "timestamp")
    )
    return F.hash(spark_partition_id(), *stable_columns)
