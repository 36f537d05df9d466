"""Corpus-wide line deduplication using sliding windows of consecutive lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from footfall.functions.columns import let
from footfall.llm.arrays import WHITESPACE
from footfall.llm.documents import (
    DOC_KEY_COLUMNS,
    join_document_attributes,
    document_key,
)
from footfall.operators.frames import unique_column_name, repartition_if_small
from footfall.operators.joins import join_dimension
from footfall.scratch import materialize, materialize_result

_WINDOW_KEY = ("hash", "check")


def remove_repeated_lines(docs_df: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove the lines in every duplicate window of ``window_size`` consecutive lines, except its first occurrence.

    Texts are split on line feeds, and lines are compared after trimming ASCII whitespace. Blank lines are skipped
    when building windows, and are removed only if they fall inside a removed window. Windows overlap and are
    evaluated against the original input. The first occurrence is the earliest one in the document with the lowest
    ``doc_id`` (nulls last).

    Rows with the same ``doc_id`` and ``text`` are treated as one document and get the same result. Different texts
    with the same ``doc_id`` are ordered by hash. Texts that are null, empty or shorter than a window are unchanged,
    and no rows are dropped. Even a very long text is split and rejoined in a single task, so its lines and windows
    must fit in that task's memory.

    Returns:
        The rows of ``docs_df`` with the deduplicated ``text`` and an ``n_lines_removed`` column.
    """
    if window_size < 1:
        raise ValueError("window must be positive")
    spans_col = unique_column_name(docs_df, "cuts")
    joined_df = join_document_attributes(
        docs_df,
        materialize_result(
            docs_df.sparkSession,
            "cuts",
            lambda: _find_duplicate_windows(docs_df, window_size),
        ),
        spans_col,
    )
    starts = col(spans_col)["spans"]["start"]
    ends = col(spans_col)["spans"]["end"]
    # Spans are sorted by start, and therefore by end. Keep the lines in the gaps between consecutive spans.
    previous_ends = array_prepend(ends, 0)
    clipped_starts = zip_with(
        starts, previous_ends, lambda start, previous_end: greatest(start, previous_end)
    )
    removed_per_span = zip_with(ends, clipped_starts, lambda end, start: end - start)
    n_removed = aggregate(
        array_compact(removed_per_span), lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    deduplicated_text = let(
        _split_lines(),
        lambda lines: _join_line_ranges(
            lines, previous_ends, array_append(starts, size(lines))
        ),
    )
    output_columns = {
        "text": when(starts.isNull(), col("text")).otherwise(deduplicated_text),
        "n_lines_removed": coalesce(n_removed, lit(0)),
    }
    return joined_df.withColumns(output_columns).drop(spans_col)


def _find_duplicate_windows(docs_df: DataFrame, window_size: int) -> DataFrame:
    """Return the sorted line ``spans`` of previously seen windows, for each document that has any."""
    texts_df = repartition_if_small(docs_df.select("doc_id", "text"), "doc_id")
    windows_df = materialize(
        texts_df.select(*document_key(), inline(_hash_windows(window_size))), "windows"
    )
    location = struct(*DOC_KEY_COLUMNS, "start")
    counts_df = windows_df.groupBy(*_WINDOW_KEY).agg(
        F.min(location).alias("first"), count("*").alias("n")
    )
    repeated_keys_df = materialize(counts_df.where(col("n") > 1), "repeated")
    duplicates_df = join_dimension(windows_df, repeated_keys_df, _WINDOW_KEY).where(
        location != col("first")
    )
    return duplicates_df.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )


def _hash_windows(window_size: int) -> Column:
    """Return an array with each window's two 64-bit hashes, start line and exclusive end line."""

    def hash_line(line: Column, position: Column) -> Column:
        return when(
            line != "", struct(position.alias("position"), xxhash64(line).alias("hash"))
        )

    def build_window(non_blank_lines: Column, start: Column) -> Column:
        lines = [get(non_blank_lines, start + offset) for offset in range(window_size)]
        hashes = [line["hash"] for line in lines]
        key = xxhash64(*hashes).alias("hash"), xxhash64(
            lit(window_size), *reversed(hashes)
        ).alias("check")
        span = lines[0]["position"].alias("start"), (lines[-1]["position"] + 1).alias(
            "end"
        )
        return when(lines[-1].isNotNull(), struct(*key, *span))

    trimmed_lines = transform(
        _split_lines(), lambda line: trim(line, lit(WHITESPACE.decode()))
    )
    return let(
        array_compact(transform(trimmed_lines, hash_line)),
        lambda non_blank_lines: array_compact(
            transform(
                non_blank_lines, lambda _, start: build_window(non_blank_lines, start)
            )
        ),
    )


def _split_lines() -> Column:
    return split("text", "\n", -1)


def _join_line_ranges(lines: Column, starts: Column, ends: Column) -> Column:
    """Concatenate the lines in each ``[start, end)`` range into one text, skipping empty and reversed ranges."""
    positions = zip_with(
        starts, ends, lambda start, end: when(start < end, sequence(start, end - 1))
    )
    return array_join(
        transform(flatten(array_compact(positions)), lambda index: get(lines, index)),
        "\n",
    )
