"""Bloom filters built and probed with native Spark functions."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    explode,
    forall,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from footfall.functions.columns import let
from footfall.operators.frames import unique_column_name
from footfall.scratch import materialize

# Cap filters at 16 MiB, since every task that probes a filter gets its own copy.
MAX_BITS = 2**27


def optimal_num_bits(n_keys: int, error_rate: float) -> int:
    return 64 * max(
        1, math.ceil(-n_keys * math.log(error_rate) / math.log(2) ** 2 / 64)
    )


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter whose bit array is stored in a single-row table and sent to tasks as a scalar subquery."""

    table: DataFrame
    n_bits: int
    n_probes: int
    seed: int

    @classmethod
    def of(
        cls, keys: DataFrame, n_keys: int, error_rate: float, seed: int = 0
    ) -> "BloomFilter":
        """Build a filter from the single column of ``keys``. Different seeds give independent false positives."""
        n_bits = optimal_num_bits(n_keys, error_rate)
        n_probes = max(1, round(-math.log2(error_rate)))
        if n_bits > MAX_BITS:
            raise ValueError(
                f"{n_keys} keys at an error rate of {error_rate} need more than {MAX_BITS} bits"
            )
        probes = keys.toDF("key").select(
            "key", explode(sequence(lit(1), lit(n_probes))).alias("probe")
        )
        bits = probes.select(
            _bit_index(col("key"), col("probe"), seed, n_bits).alias("bit")
        )
        words = (
            bits.selectExpr(
                "shiftright(bit, 6) AS index", "shiftleft(1L, int(bit & 63)) AS word"
            )
            .union(
                keys.sparkSession.range(n_bits // 64, numPartitions=1).selectExpr(
                    "id", "0L"
                )
            )
            .groupBy("index")
            .agg(bit_or("word").alias("word"))
        )
        bit_array = words.agg(
            sort_array(collect_list(struct("index", "word")))["word"].alias("words")
        )
        return cls(materialize(bit_array, "bloom"), n_bits, n_probes, seed)

    def filter(self, df: DataFrame, key: Column, passing: bool = True) -> DataFrame:
        """Return rows whose ``key`` might be in the filter, or the remaining rows if ``passing`` is False."""
        words_col = unique_column_name(df, "words")
        might_contain = let(
            col(words_col), lambda bit_array: self.probe(bit_array, key)
        )
        return (
            df.withColumn(words_col, self.table.scalar())
            .where(might_contain == passing)
            .drop(words_col)
        )

    def probe(self, bit_array: Column, key: Column) -> Column:
        """Test whether ``key`` might be in the filter, given the bit array from ``table``.

        Lambdas cannot contain a subquery, so the array must come from a column. If that column is referenced once,
        through ``let``, Catalyst inlines it into the expression and the array is never copied into each row.
        """

        def is_set(bit: Column) -> Column:
            return (
                getbit(
                    get(bit_array, shiftright(bit, 6).cast("int")),
                    bit.bitwiseAND(63).cast("int"),
                )
                == 1
            )

        probes = sequence(lit(1), lit(self.n_probes))
        return forall(
            probes, lambda probe: is_set(_bit_index(key, probe, self.seed, self.n_bits))
        )


def _bit_index(key: Column, probe: Column, seed: int, n_bits: int) -> Column:
    return pmod(xxhash64(lit(seed), probe, key), lit(n_bits))
