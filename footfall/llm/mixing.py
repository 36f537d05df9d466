"""Mix sources to target weights using hash-based threshold sampling.

Each document gets a deterministic pseudo-random hash (``draw``). A source's target is met by full passes over it,
plus one extra copy of the documents whose hash is below its threshold. The threshold is computed from a histogram
of token counts by hash prefix, refining only the bucket that contains the target.
No documents are sorted, and the mix for a smaller budget is always a subset of the mix for a larger one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    substr,
    when,
    xxhash64,
)

from footfall.functions.columns import literal_array, total
from footfall.llm.documents import document_key
from footfall.operators.frames import union_all, repartition_if_small
from footfall.operators.joins import join_dimension
from footfall.operators.ordering import number_rows
from footfall.scratch import materialize, materialize_result

DRAW_BITS, BUCKET_BITS = 60, 12

Weights = Callable[[DataFrame], DataFrame]
"""A function that adds a ``weight`` column to a DataFrame with one row per ``source``."""


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def named_weights(
    weights: Mapping[str | None, float], otherwise: float = 0.0
) -> Weights:
    """Assign weights by source name, using ``otherwise`` for unlisted sources."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(otherwise)))
    )


def cycling_weights(*weights: float) -> Weights:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = number_rows(
            sources.withColumn("unnamed", isnull("source")),
            ["unnamed", "source"],
            "rank",
        ).rows
        weight_index = ((col("rank") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns,
            get(literal_array(weights, "double"), weight_index).alias("weight"),
        )

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan returned by ``plan_mix``.

    Attributes:
        quotas: One row per ``source`` and ``budget``, with ``source_size``, ``target``, the number of full ``passes``
            over the source, and the hash ``threshold`` below which a document gets one extra copy.
    """

    docs: DataFrame
    measured: DataFrame
    quotas: DataFrame
    budgets: Sequence[float]
    seed: int

    def ledger(self, budget: float) -> DataFrame:
        """Return sampling statistics for each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``copies``.
        """
        sampled_tokens = (col("size") * col("copies")).alias("taken")
        with_copies = self._with_copies(self.measured, budget)
        return with_copies.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_tokens,
            "source",
            "copies",
        )

    def documents(self, budget: float) -> DataFrame:
        """Return the mixed corpus, with each input row appearing once per sampled copy."""
        with_copies = self._with_copies(
            self.docs.select(*_sampling_keys(self.seed), struct("*").alias("row")),
            budget,
        )
        return with_copies.select(
            "row", explode(array_repeat(lit(0), col("copies").cast("int")))
        ).select("row.*")

    def _with_copies(self, rows: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"The mix was planned for the budgets {self.budgets}, not for {budget}"
            )
        joined = join_dimension(
            rows, self.quotas.where(col("budget") == budget), ["key"]
        )
        return joined.withColumn(
            "copies", col("passes") + (col("draw") < col("threshold")).cast("bigint")
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan how many times to sample each row of ``docs``, which must also have a ``source`` column.

    Each budget is a multiple of the total corpus size and is allocated to sources by weight. Targets are capped at
    ``max_repeats`` times the source size; any excess is redistributed to the other sources, up to their own
    caps. ``size`` is a document's token count and defaults to its word count. Documents are never split, so a
    source deviates from its target by at most half a document. The mix is deterministic for a given input and seed.

    A null source is treated as a separate source. Null or negative sizes and weights count as 0, and sources with
    size or weight 0 are not sampled. Rows with the same ``doc_id`` and ``text`` are indistinguishable and are sampled
    together as one document, so the deviation can reach half their combined size. Very long texts are counted
    in full and sampled like any other. Empty input produces an empty mix.
    """
    if not budgets or min(budgets) < 0 or max_repeats < 1:
        raise ValueError(
            "budgets must not be negative, and max_repeats must be at least 1"
        )
    budgets = sorted({float(budget) for budget in budgets})
    size = greatest(word_count() if size is None else size.cast("bigint"), lit(0))
    with_size = repartition_if_small(docs, "doc_id").select(
        "doc_id", *_sampling_keys(seed), size.alias("size")
    )
    doc_sizes = materialize(with_size, "sizes")

    def compute_quotas() -> DataFrame:
        source_sizes = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
        with_source = source_sizes.withColumn(
            "source", when(col("key") != "", substr("key", lit(2)))
        )
        sources = materialize(
            weights(with_source).withColumn("weight", greatest("weight", lit(0.0))),
            "sources",
        )
        targets = union_all(
            _compute_targets(sources, budget, max_repeats) for budget in budgets
        )
        quotas = targets.join(
            _compute_thresholds(doc_sizes, targets), ["key", "budget"], "left"
        )
        return quotas.fillna({"threshold": 0}).drop("rest")

    return MixPlan(
        docs,
        doc_sizes,
        materialize_result(docs.sparkSession, "quotas", compute_quotas),
        budgets,
        seed,
    )


def _sampling_keys(seed: int) -> list[Column]:
    """Return a non-null join key for the source (``key``) and the document's seeded hash (``draw``)."""
    key = coalesce(concat(lit("="), col("source").cast("string")), lit(""))
    return [
        key.alias("key"),
        shiftrightunsigned(xxhash64(lit(seed), *document_key()), 64 - DRAW_BITS).alias(
            "draw"
        ),
    ]


def _compute_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Compute each source's ``target``, split into full ``passes`` and a remainder in tokens (``rest``).

    Uses water-filling: the tokens per unit of weight increase until no additional source reaches its cap.
    """
    size = col("source_size")
    weight = col("weight")
    cap = col("source_size") * max_repeats
    tokens_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * tokens_per_weight > cap
        aggs = (
            count_if(is_capped),
            total(size),
            total(when(is_capped, cap)),
            total(when(~is_capped, weight)),
        )
        n_capped, total_size, capped_tokens, uncapped_weight = sources.agg(
            *aggs
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        tokens_per_weight = max(
            tokens_per_weight, (budget * total_size - capped_tokens) / uncapped_weight
        )
        prev_n_capped = n_capped
    target = least(weight * tokens_per_weight, cap.cast("double"))
    tokens = F.round(target).cast("bigint")
    passes = when(size > 0, call_function("div", tokens, size)).otherwise(0)
    return sources.withColumns(
        {
            "budget": lit(budget),
            "target": target,
            "passes": passes,
            "rest": tokens - passes * size,
        }
    )


def _compute_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the hash ``threshold`` for each ``key`` and ``budget`` with a positive remainder.

    The threshold is chosen so that the total size of the documents below it is closest to the remainder.
    """
    candidates = doc_sizes.where(col("size") > 0)
    pending = targets.where(col("rest") > 0).select(
        "key", "budget", "rest", lit(0).cast("bigint").alias("parent")
    )
    remainder = col("rest")
    tokens = col("tokens")
    resolved = []
    for shift in range(DRAW_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucket = shiftright("draw", shift)
        buckets = (
            _histogram(candidates, bucket)
            .join(pending, ["key", "parent"])
            .withColumn("rest", remainder - col("below"))
        )
        boundaries = materialize(
            buckets.where((remainder >= 0) & (remainder < tokens)), "boundaries"
        )
        has_single_hash = col("lowest") == col("highest")
        threshold = col("lowest") + (2 * remainder >= tokens).cast("bigint")
        resolved.append(
            boundaries.where(has_single_hash).select(
                "key", "budget", threshold.alias("threshold")
            )
        )
        pending = boundaries.where(~has_single_hash).select(
            "key", "budget", "rest", col("bucket").alias("parent")
        )
        if pending.isEmpty():
            break
        candidates = materialize(
            join_dimension(
                candidates.withColumn("parent", bucket),
                pending,
                ["key", "parent"],
                "left_semi",
            ),
            "refined",
        )
    return union_all(resolved)


def _histogram(rows: DataFrame, bucket: Column) -> DataFrame:
    """Sum ``tokens`` per key and bucket, with the total of preceding buckets in the same ``parent`` as ``below``."""
    bucket_stats = rows.groupBy("key", bucket.alias("bucket")).agg(
        F.sum("size").alias("tokens"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    running_total = F.sum("tokens").over(
        Window.partitionBy("key", "parent").orderBy("bucket")
    )
    parent = shiftright("bucket", BUCKET_BITS)
    return bucket_stats.withColumn("parent", parent).withColumn(
        "below", running_total - col("tokens")
    )
