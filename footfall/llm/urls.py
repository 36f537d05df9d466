"""Classify URLs against allowlist and blocklist rules using a Bloom filter cascade.

The first filter holds the rule keys. The second holds its false positives among the corpus keys, the third
holds the second's false positives among the rule keys, and so on until none remain (Larisch et al., "CRLite",
2017). The cascade is exact for the keys of that corpus and takes a few bytes per rule, so pages are classified
map-side, without a join or a shuffle. Only built-in Spark functions are used.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    instr,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from footfall.functions.columns import let, literal_array
from footfall.llm.bloom import MAX_BITS, BloomFilter, optimal_num_bits
from footfall.operators.frames import unique_column_name, with_columns_evaluated_once
from footfall.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Approximate rule limit per cascade (about 15 MB). Longer lists are split across cascades, with one pass each.
RULES_PER_CASCADE = 2_000_000

# False positive rate of the levels after the first. Each pair of levels leaves this fraction of keys unresolved.
_LEVEL_ERROR_RATE = 1 / 64


@dataclass(frozen=True)
class Cascade:
    """A Bloom filter cascade with exact membership tests for the key universe it was built from."""

    levels: Sequence[BloomFilter]

    @classmethod
    def of(
        cls, listed_df: DataFrame, universe_df: DataFrame, n_universe: int
    ) -> "Cascade":
        """Build a cascade from two single-column (``key``) tables. ``n_universe`` bounds the distinct universe keys."""
        n_listed = listed_df.count()
        # Size the first level to yield about one false positive per listed key, regardless of corpus size.
        error_rate = min(max(n_listed, 1) / max(n_universe, 1), _LEVEL_ERROR_RATE)
        levels = [BloomFilter.of(listed_df, n_listed, error_rate)]
        positives_df = (
            levels[0].filter(universe_df, col("key")).withColumn("listed", lit(False))
        )
        labeled_df = positives_df.union(listed_df.withColumn("listed", lit(True)))
        unresolved_df = materialize(
            labeled_df.groupBy("key").agg(F.max("listed").alias("listed")), "undecided"
        )
        while n_errors := (
            errors_df := unresolved_df.where(col("listed") == (len(levels) % 2 == 0))
        ).count():
            levels.append(
                BloomFilter.of(
                    errors_df.select("key"),
                    n_errors,
                    _LEVEL_ERROR_RATE,
                    seed=len(levels),
                )
            )
            unresolved_df = materialize(
                levels[-1].filter(unresolved_df, col("key")), "undecided"
            )
        return cls(levels)

    def with_listed(self, df: DataFrame, output_col: str, keys: Column) -> DataFrame:
        """Add ``output_col``, containing each row's ``keys`` array filtered to the listed keys."""

        def is_listed(words: Column, key: Column) -> Column:
            """Test membership by the first level that rejects the key: odd means listed, even means not listed."""
            cases = (
                when(~level.probe(words[depth], key), depth % 2 == 1)
                for depth, level in enumerate(self.levels)
            )
            return coalesce(*cases, lit(len(self.levels) % 2 == 1))

        with_filters_df = df.withColumn(
            output_col, array(*(level.table.scalar() for level in self.levels))
        )
        listed_keys = let(
            col(output_col),
            lambda words: F.filter(keys, lambda key: is_listed(words, key)),
        )
        return with_filters_df.withColumn(output_col, listed_keys)


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, and lowercase A-Z. Empty if missing."""
    return _lower_ascii(_url_part(url, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``. Empty if missing."""
    return _url_part(url, 2)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_cascade: int = RULES_PER_CASCADE,
) -> DataFrame:
    """Assign each page's ``url`` the verdict of the longest matching rule, or ``default`` if none matches.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains when its path is a prefix of the
    URL's path. Rule length is the combined length of host and path. Ties go to block over allow, and then to
    the rule that sorts last in code point order.

    A null path is treated as empty and matches every path. Rules are ignored if the host is null, empty or contains
    a slash, a non-empty path has no leading slash, or the verdict is neither allow nor block. A URL that is null
    or lacks ``://`` has an empty host and path and matches no rule. Duplicate pages and rules do not affect verdicts.

    Returns:
        The rows of ``pages`` with ``host``, ``path``, ``rule`` (the rule's host and path, or null) and ``verdict``.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}")
    if rules_per_cascade < 1 or optimal_num_bits(rules_per_cascade, 2**-40) > MAX_BITS:
        raise ValueError(
            "rules_per_cascade must be positive, and small enough for one filter"
        )
    rule_keys_df = materialize(_build_rule_keys(rules), "rules")
    # Safe to collect: the number of shapes is bounded by host label count times path length, not by rule count.
    shapes = [row.asDict() for row in rule_keys_df.drop("key").distinct().collect()]
    n_cascades = 1 + rule_keys_df.count() // rules_per_cascade
    n_universe = pages.count() * len(shapes)
    best_col = unique_column_name(pages, "best")
    df = pages.withColumn(best_col, lit(None).cast("struct<length int, key string>"))
    for bucket in range(n_cascades):
        if bucket:
            df = materialize(df, "judged")
        keys = F.filter(
            _candidate_keys(shapes), lambda key: _is_in_bucket(key, bucket, n_cascades)
        )
        bucket_rules_df = rule_keys_df.where(
            _is_in_bucket(col("key"), bucket, n_cascades)
        ).select("key")
        cascade = Cascade.of(
            bucket_rules_df, pages.select(explode(keys).alias("key")), n_universe
        )
        matches_col = unique_column_name(df, "fitting")
        new_best_col = unique_column_name(df, "best")
        longest_match = array_max(
            transform(
                matches_col,
                lambda key: struct(length(key).alias("length"), key.alias("key")),
            )
        )
        matched_df = cascade.with_listed(df, matches_col, keys)
        df = with_columns_evaluated_once(
            matched_df, **{new_best_col: greatest(best_col, longest_match)}
        ).drop(matches_col, best_col)
        best_col = new_best_col
    key = col(best_col)["key"]
    output_columns = {
        "host": url_host("url"),
        "path": url_path("url"),
        "rule": substr(key, instr(key, " ") + 1),
        "verdict": coalesce(substring_index(key, " ", 1), lit(default)),
    }
    return df.withColumns(output_columns).drop(best_col)


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Return each valid rule's ``key`` and shape (host label count, path length and verdict), deduplicated."""
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    verdict = col("verdict")
    is_valid = (
        (host != "")
        & ~host.contains("/")
        & ((path == "") | path.startswith("/"))
        & verdict.isin(ALLOW, BLOCK)
    )
    shape = (
        size(split(host, r"\.")).alias("n_labels"),
        length(path).alias("path_length"),
        verdict,
    )
    return (
        rules.where(is_valid)
        .select(_rule_key(verdict, host, path).alias("key"), *shape)
        .distinct()
    )


def _candidate_keys(shapes: list[dict]) -> Column:
    """Build one lookup key per rule shape: the key a rule of that shape must have to match ``url``."""
    shapes_array = literal_array(
        shapes, "struct<n_labels int, path_length int, verdict string>"
    )

    def build_key(url: Column, shape: Column) -> Column:
        host = call_function(
            "substring_index", url["host"], lit("."), -shape["n_labels"]
        )
        return _rule_key(
            shape["verdict"], host, substring(url["path"], 1, shape["path_length"])
        )

    url_parts = struct(url_host("url").alias("host"), url_path("url").alias("path"))
    return let(
        url_parts,
        lambda url: transform(shapes_array, lambda shape: build_key(url, shape)),
    )


def _rule_key(verdict: Column, host: Column, path: Column) -> Column:
    return concat(verdict, lit(" "), host, path)


def _is_in_bucket(key: Column, bucket: int, n_buckets: int) -> Column:
    return pmod(F.hash(key), lit(n_buckets)) == bucket


def _url_part(url: Column | str, group: int) -> Column:
    return coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
