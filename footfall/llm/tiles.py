"""Split arbitrarily large groups into tiles so that pairwise comparisons run in tasks of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)


def assign_tile(n_tiles: Column | str, *key_cols: Column | str) -> Column:
    """Hash the key columns to a tile index from 0 to ``n_tiles - 1``."""
    return pmod(xxhash64(*key_cols), n_tiles)


def explode_tile_pairs(tile: Column, n_pairs: Column) -> Column:
    """Pair ``tile`` with each of the first ``n_pairs`` tiles, producing one (``low``, ``high``) row per pair."""

    def make_pair(other_tile: Column) -> Column:
        return struct(
            least(tile, other_tile).alias("low"),
            greatest(tile, other_tile).alias("high"),
        )

    return inline(transform(sequence(lit(0).cast("bigint"), n_pairs - 1), make_pair))


def with_tile_pairs(
    df: DataFrame, key_col: str, is_passive: Column, n_active: Column, n_passive: Column
) -> DataFrame:
    """Assign each row a ``tile`` and replicate the row for every tile pair that includes it.

    A group has ``n_active`` tiles that are paired with all tiles, and ``n_passive`` tiles that are paired only with
    active ones, because passive rows do not need to be compared with each other.
    """
    tile = when(is_passive, n_active + assign_tile(n_passive, key_col)).otherwise(
        assign_tile(n_active, key_col)
    )
    n_pairs = when(is_passive, n_active).otherwise(n_active + n_passive)
    return df.withColumn("tile", tile).select(
        "*", explode_tile_pairs(col("tile"), n_pairs)
    )
