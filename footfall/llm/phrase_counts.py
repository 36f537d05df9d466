"""Exact counts of all frequent phrases (n-grams), using a distributed external sort. Phrases are never hashed.

Each task sorts its word windows in chunks, pre-aggregates duplicates, and range-partitions the chunks on shared
splitters. Each range then merges its sorted runs and computes the counts. To handle skew, splitters are whole
windows: phrases that start with a very frequent word or bigram span as many ranges as they need. A very frequent
window is shuffled only once per chunk.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    rand,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    substr,
    translate,
)

from footfall.functions.columns import total
from footfall.llm.documents import share
from footfall.llm.exchange import (
    ShuffleStage,
    group_batches_by_range,
    deliver,
    plan_shuffle_stages,
    iter_run_batches,
)
from footfall.llm.word_windows import (
    PIECE_ENDS,
    WORD_GAPS,
    Windows,
    iter_sorted_window_chunks,
)
from footfall.operators.frames import shuffle_partitions, repartition_if_small
from footfall.operators.ordering import number_rows
from footfall.scratch import leaves_only_its_result, materialize

UNKNOWN_LANGUAGE = "und"

# Bytes of input text per chunk or range. Sorting the resulting windows takes about 100 MB.
RANGE_BYTES = 2**22

# The splitters are broadcast, so their number and length are capped. Beyond 4 TB of text the ranges grow instead.
MAX_RANGES = 2**20
_SPLITTER_CHARS = 40
_LANGUAGE_CHARS = 16

_SAMPLES_PER_RANGE, _LEAST_RANGE_BYTES = 32, 2**14
_RUNS = "range int, run binary"
_COUNTS = "lang string, words array<string>, count bigint, is_partial boolean"


@leaves_only_its_result
def count_phrases(
    docs: DataFrame, max_words: int, min_count: int, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return, per ``lang``, every phrase of up to ``max_words`` ``words`` whose ``count`` is at least ``min_count``.

    Text is lowercased (A-Z only), split into segments on line breaks and ``.,;:!?``, and tokenized on spaces and
    tabs. Every occurrence of a phrase within a segment is counted, including overlapping ones. The count of the
    empty phrase is the total word count.

    A null ``text`` is treated as empty, and a null ``lang`` as ``und``. Invalid UTF-8 is replaced with U+FFFD.
    Duplicate rows are each counted, very long texts are processed in chunks, and other columns are ignored.
    """
    if min(max_words, min_count, range_bytes) < 1:
        raise ValueError("max_words, min_count and range_bytes must be positive")
    lang = coalesce(make_valid_utf8("lang"), lit(UNKNOWN_LANGUAGE))
    texts = docs.where(col("text") != "").select(
        lang.alias("lang"), make_valid_utf8("text").alias("text")
    )
    n_bytes = docs.agg(total(octet_length("text"))).first()[0]
    bytes_per_range = min(
        range_bytes, max(n_bytes // shuffle_partitions(docs), _LEAST_RANGE_BYTES)
    )
    splitter_keys = _choose_splitters(
        texts, max_words, max(bytes_per_range, n_bytes // MAX_RANGES)
    )
    splitters = share(docs.sparkSession, splitter_keys)
    stages = plan_shuffle_stages(len(splitter_keys) + 1)

    def build_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_sorted_window_chunks(batches, max_words, range_bytes):
            yield _partition_runs(
                chunk,
                range(stages[0].n_ranges),
                stages[0],
                splitters.value,
                TaskContext.get().partitionId(),
            )

    def merge_and_count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in group_batches_by_range(batches):
            yield from _merge_runs(
                run for part in parts for run in part["run"].to_pylist()
            ).prefix_counts(min_count)

    runs = repartition_if_small(texts).mapInArrow(build_sorted_runs, _RUNS)
    for stage, next_stage in pairwise(stages):
        runs = deliver(stage, runs).mapInArrow(
            partial(
                _merge_and_repartition,
                hop=stage,
                onward=next_stage,
                splitters=splitters,
            ),
            _RUNS,
        )
    counts = materialize(
        deliver(stages[-1], runs).mapInArrow(merge_and_count, _COUNTS), "counts"
    )
    merged_counts = (
        counts.where("is_partial")
        .groupBy("lang", "words")
        .agg(F.sum("count").alias("count"))
    )
    return (
        counts.where("NOT is_partial")
        .drop("is_partial")
        .union(merged_counts.where(col("count") >= min_count))
    )


def _choose_splitters(texts: DataFrame, max_words: int, range_bytes: int) -> pa.Array:
    """Sample sorted windows to use as boundaries of evenly sized ranges. They affect only load balancing."""
    step = max(1, range_bytes // _SAMPLES_PER_RANGE)
    n_bytes = octet_length("text")
    sampled_texts = texts.withColumn("first", floor(rand(0) * step)).where(
        col("first") < n_bytes
    )
    offsets = sampled_texts.withColumn(
        "byte", explode(sequence("first", n_bytes - 1, lit(step)))
    )
    window = _window_after(
        (col("byte") / n_bytes * length("text")).cast("int"), max_words
    )
    sample = materialize(
        offsets.select(window.alias("key"), monotonically_increasing_id().alias("tie")),
        "sample",
    )
    ranked, sample_size = number_rows(sample, ["key", "tie"], "rank")
    splitters = ranked.where(
        col("rank") % max(_SAMPLES_PER_RANGE, sample_size // MAX_RANGES + 1) == 0
    )
    return (
        splitters.select("rank", "key")
        .toArrow()
        .sort_by("rank")["key"]
        .combine_chunks()
    )


def _window_after(position: Column, max_words: int) -> Column:
    """Return a prefix of the window at the next word after character ``position``, wrapping around at the end."""
    delimiters = f"{PIECE_ENDS}{WORD_GAPS}"
    text = col("text")
    max_chars = lit(_SPLITTER_CHARS)
    excerpt = concat_ws(
        "\n", substr(text, position + 1, 8 * max_chars), left(text, max_chars)
    )
    trimmed = left(
        regexp_replace(excerpt, f"^[^{delimiters}]*+[{delimiters}]++", ""), max_chars
    )
    segment = regexp_extract(
        translate(trimmed, ascii_uppercase, ascii_lowercase), f"^[^{PIECE_ENDS}]*", 0
    )
    words = F.slice(
        regexp_extract_all(segment, lit(f"[^{WORD_GAPS}]+"), 0), 1, max_words
    )
    return array_prepend(words, left("lang", lit(_LANGUAGE_CHARS))).cast(
        "array<binary>"
    )


def _partition_runs(
    lot: Windows, reach: range, hop: ShuffleStage, splitters: pa.Array, source_id: int
) -> pa.RecordBatch:
    """Split the sorted windows in ``lot`` into one run per non-empty group of ranges in ``reach``."""
    boundaries = [
        splitters[group_start - 1].as_py()
        for group_start in reach[hop.stride :: hop.stride]
    ]
    part_indices, runs = zip(*((i, part.encode()) for i, part in lot.cut(boundaries)))
    group_ids = reach.start // hop.stride + np.array(part_indices)
    return pa.record_batch({"range": hop.address(group_ids, source_id), "run": runs})


def _merge_and_repartition(
    batches: Iterator[pa.RecordBatch],
    hop: ShuffleStage,
    onward: ShuffleStage,
    splitters: Broadcast[pa.Array],
) -> Iterator[pa.RecordBatch]:
    for range_id, parts in group_batches_by_range(batches):
        group_ranges = range(hop.n_ranges)[range_id - range_id % hop.stride :][
            : hop.stride
        ]
        for runs in iter_run_batches(parts, "run"):
            yield _partition_runs(
                _merge_runs(runs), group_ranges, onward, splitters.value, range_id
            )


def _merge_runs(runs: Iterable[bytes]) -> Windows:
    return Windows.merge(list(map(Windows.decode, runs)))
