"""Collocation mining: find phrases whose parts rarely occur separately.

Scoring a phrase requires the counts of its prefixes, its suffixes and its one-word extensions. Instead of joining
on each of these keys, the counts are stored as sorted streams and merged, as in disk-based language model
estimation (Heafield et al., "Scalable modified Kneser-Ney language model estimation", 2013):

* In *prefix order* a phrase follows each of its prefixes with no other entry of that length in between, so the
  latest entry of each length is its prefix. A second stream keys every phrase by all but its last word. Merging
  it in places the most frequent right extension immediately before the phrase.
* In *suffix order*, with the words reversed, the same pass finds the suffixes and the left extension.

The streams are evenly range-partitioned, so a frequent word or language spans multiple tasks without causing skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_min,
    coalesce,
    col,
    element_at,
    get,
    greatest,
    lit,
    reverse,
    sequence,
    size,
    struct,
    transform,
    when,
)

from footfall.functions.columns import integer_divide
from footfall.llm.phrase_counts import RANGE_BYTES, count_phrases
from footfall.operators.ordering import OrderedGroups
from footfall.scratch import leaves_only_its_result, materialize

# Maximum score, reached when the parts of a phrase only occur together.
FULL_SCORE = 1_000_000

# Stream ids. For equal keys, extensions sort before the phrase itself.
_EXTENSIONS, _PHRASES = range(2)


@leaves_only_its_result
def mine_collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    nested_percent: int = 80,
    per_language: int = 2000,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Rank each language's phrases of 2 to ``max_words`` words that occur at least ``min_count`` times.

    The score is the minimum Dice coefficient over all two-way splits of the phrase, in millionths, rounded down.
    Ties go to the earliest split. All arithmetic is exact. A phrase is excluded if it is nested in a longer
    qualifying phrase that accounts for at least ``nested_percent`` percent of its occurrences.

    ``docs`` must have ``text`` and ``lang``. See ``count_phrases`` for tokenization and the handling of nulls,
    long texts and duplicate rows. The result is empty if the input is empty or has no frequent phrase.

    Returns:
        The top ``per_language`` phrases per ``lang``, ordered by score descending, count descending, then byte order:
        ``rank`` (1-based), ``phrase`` (space-separated), ``count``, ``left_count`` and ``right_count`` (of the parts
        at the chosen split), ``n_words`` (total for the language) and ``score``.
    """
    counts = count_phrases(docs, max_words, min_count, range_bytes)
    with_prefixes = _sort_merge_counts(
        counts, col("words"), max_words, parts="lefts", extension="extended_right"
    )
    with_parts = _sort_merge_counts(
        with_prefixes,
        reverse("words"),
        max_words,
        parts="rights",
        extension="extended_left",
    )
    count, length = col("count"), size("words")

    def score_split(position: Column) -> Column:
        left = get("lefts", position)
        right = get("rights", length - position)
        score = integer_divide(
            _widen_count(count) * (2 * FULL_SCORE), _widen_count(left) + right
        )
        return struct(
            score.alias("score"),
            position,
            left.alias("left_count"),
            right.alias("right_count"),
        )

    is_nested = (
        _widen_count(greatest("extended_left", "extended_right")) * 100
        >= _widen_count(count) * nested_percent
    )
    scored = with_parts.where((length > 1) & coalesce(~is_nested, lit(True))).select(
        "lang",
        array_join("words", " ").alias("phrase"),
        "count",
        get("lefts", 0).alias("n_words"),
        array_min(transform(sequence(lit(1), length - 1), score_split)).alias("cut"),
    )
    keyed = materialize(scored, "scored").withColumns(
        {"weakness": -col("cut.score"), "rarity": -count}
    )
    ordered = OrderedGroups.of(keyed, ["lang"], ["weakness", "rarity", "phrase"])
    ranked = ordered.with_columns(rank=ordered.running_sum(lit(1))).rows.where(
        col("rank") <= per_language
    )
    return ranked.select(
        "lang",
        "rank",
        "phrase",
        "count",
        "cut.left_count",
        "cut.right_count",
        "n_words",
        "cut.score",
    )


def _sort_merge_counts(
    counts: DataFrame, words: Column, max_words: int, parts: str, extension: str
) -> DataFrame:
    """Sort-merge the phrases with their one-word extensions, using ``words`` (forward or reversed) as the key.

    Adds two columns: ``parts``, the counts of the prefixes of ``words`` of length 0, 1, 2..., and ``extension``,
    the highest count of a phrase that appends one word to ``words``, or null if there is none.
    """
    count = col("count")
    length = size("words")
    is_phrase = col("stream") == _PHRASES
    phrases = counts.withColumns({"key": _sort_key(words), "stream": lit(_PHRASES)})
    extension_keys = _sort_key(F.slice(words, 1, length - 1)).alias("key"), element_at(
        words, -1
    ).alias("last_word")
    extensions = counts.where(length > 2).select(
        "lang", *extension_keys, "count", lit(_EXTENSIONS).alias("stream")
    )
    merged = phrases.unionByName(extensions, allowMissingColumns=True)
    streams = OrderedGroups.stored_in_order(
        merged, [], ["lang", "key", "stream", "count", "last_word"]
    )

    prefix_counts = {
        f"head{n}": streams.latest(when(is_phrase & (length == n), count))
        for n in range(max_words)
    }
    enriched = streams.with_columns(
        **prefix_counts, **{extension: streams.previous(when(~is_phrase, count))}
    ).rows
    return materialize(
        enriched.where(is_phrase).select(
            *counts.columns, array(*prefix_counts).alias(parts), extension
        ),
        parts,
    )


def _sort_key(words: Column) -> Column:
    """A space after every word keeps the phrases that begin with the same words together."""
    return array_join(array_append(words, ""), " ")


def _widen_count(count: Column) -> Column:
    """Cast a count to decimal to avoid overflow in multiplication."""
    return count.cast("decimal(20, 0)")
