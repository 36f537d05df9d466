"""Exact deduplication of long substrings using a distributed merge sort of suffixes.

Each task sorts the suffixes at its texts' anchors, range-partitions them by shared splitters, and sends each range
a front-coded run. A loser tree merges the runs of a range, and the resulting longest common prefixes (LCPs)
identify the repeats. Matching compares the raw bytes; hashes are used only to select anchors and samples. With very
many ranges, intermediate shuffle stages merge and repartition the runs to keep them long.

Suffixes with the same core (a fixed-length prefix) must go to the same range, so a hot core would cause skew. The
contexts of hot cores are deferred to another, much smaller sort pass with denser anchors and longer cores.
In the final pass a core spans a whole window, so a hot core is known to be a repeat.
"""

import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    desc,
    lit,
    struct,
    when,
)

from footfall.functions.columns import total
from footfall.llm.arrays import GOLDEN, Ragged, mix64, run_bounds, iter_slices
from footfall.llm.documents import (
    DOC_KEY_COLUMNS,
    join_document_attributes,
    bounded_sample,
    document_key,
    share,
    make_text_udf,
)
from footfall.llm.exchange import (
    ShuffleStage,
    group_batches_by_range,
    deliver,
    plan_shuffle_stages,
    iter_run_batches,
)
from footfall.llm.suffix_anchors import (
    Anchors,
    cut_spans,
    merge_spans,
    repeated_extents,
)
from footfall.llm.suffix_runs import Run, merge
from footfall.operators.frames import (
    unique_column_name,
    shuffle_partitions,
    union_all,
    repartition_if_small,
)
from footfall.scratch import materialize, materialize_result

# A range of this many suffixes takes about 30 MB to merge.
SUFFIXES_PER_RANGE = 32_768

# These limits cap the broadcast size. If more ranges are needed, each is subpartitioned by a hash of the core.
MAX_SPLITTERS, MAX_HOT_CORES = 4096, 65_536

_SAMPLES_PER_RANGE = 32
_RUN_BYTES = 2**23

# Kinds of shuffle rows: sorted runs, text segments deferred to a later sort pass, and repeated spans.
_RUN, _SEGMENT, _SPAN = range(3)
_ROWS = "range int, kind int, id bigint, variant bigint, start bigint, end bigint, data binary"


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 400, suffixes_per_range: int = SUFFIXES_PER_RANGE
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs at another position.

    Texts are compared as UTF-8 bytes. All occurrences are removed, whether they are in different documents, in the
    same document, or overlapping. Matches never cross document boundaries and are evaluated on the original input.

    Null text is treated as empty. ``doc_id`` may be null or non-unique, and duplicate rows count as repeats. The
    suffixes of a very long text are sorted in several chunks, and a task holds a few copies of the text in memory.

    Returns:
        The rows of ``docs`` with ``kept``, the remaining bytes, which may end mid-character, and
        ``removed``, the maximal removed spans in order, each with its ``start`` and exclusive ``end``.
    """
    if min_length < 1 or suffixes_per_range < 1:
        raise ValueError("min_length and suffixes_per_range must be positive")
    temp_col = unique_column_name(docs, "cut")
    text_bytes = col("text").cast("binary")
    strings = repartition_if_small(docs.select("doc_id", "text"), "doc_id").select(
        *document_key(), text_bytes.alias("data")
    )
    find_spans = partial(find_repeated_spans, strings, min_length, suffixes_per_range)
    spans = materialize_result(docs.sparkSession, "spans", find_spans)
    spans_col = col(temp_col)["spans"]
    cut_spans_udf = make_text_udf(
        cut_spans, "kept binary, spans array<struct<start bigint, end bigint>>"
    )
    affected_text = when(spans_col.isNotNull(), text_bytes)
    annotated = join_document_attributes(docs, spans, temp_col).withColumn(
        temp_col, cut_spans_udf(affected_text, spans_col["start"], spans_col["end"])
    )
    output_columns = {
        "kept": coalesce(col(temp_col)["kept"], text_bytes, lit(b"")),
        "removed": coalesce(spans_col, array()),
    }
    return annotated.withColumns(output_columns).drop(temp_col)


def find_repeated_spans(
    strings: DataFrame, length: int, suffixes_per_range: int
) -> DataFrame:
    """Return the repeated ``spans``, which may overlap, for each document key whose binary ``data`` has any."""
    segments = strings.select(
        *DOC_KEY_COLUMNS, lit(0).cast("bigint").alias("start"), "data"
    )
    spans, reach = [], max(1, length * 7 // 8)
    while True:
        pass_output = materialize(
            _sort(segments, _Sampling(length, reach), suffixes_per_range), "repeats"
        )
        spans.append(pass_output.where(col("kind") == _SPAN))
        segments = pass_output.where(col("kind") == _SEGMENT)
        reach = max(1, reach // 16)
        if segments.isEmpty():
            return (
                union_all(spans)
                .groupBy(*DOC_KEY_COLUMNS)
                .agg(collect_set(struct("start", "end")).alias("spans"))
            )


def _sort(
    segments: DataFrame, sampling: "_Sampling", suffixes_per_range: int
) -> DataFrame:
    """Sort the suffixes of ``segments`` and return the repeated spans and the segments deferred to the next pass."""
    expected_suffixes = (
        2 * segments.agg(total(F.length("data"))).first()[0] // (sampling.reach + 1)
    )
    range_size = min(
        suffixes_per_range, max(expected_suffixes // shuffle_partitions(segments), 1024)
    )
    sample_cores = partial(
        sampling.draw_cores, one_in=max(1, range_size // _SAMPLES_PER_RANGE)
    )
    sample = materialize(
        segments.mapInArrow(sample_cores, "core binary, lot bigint"), "cores"
    )
    partitioner = _Ranges.of(sample)
    ranges = share(segments.sparkSession, partitioner)
    stages = plan_shuffle_stages(partitioner.n_ranges)
    # Identical contexts are deduplicated within each batch, so a retried task must produce the same batches.
    sorted_segments = segments.sortWithinPartitions(*DOC_KEY_COLUMNS, "start")
    runs = sorted_segments.mapInArrow(
        lambda batches: _make_runs(batches, sampling, ranges.value, stages[0]), _ROWS
    )
    for stage, next_stage in pairwise(stages):
        runs = deliver(stage, runs).mapInArrow(
            partial(
                _merge_and_repartition,
                core=sampling.core,
                ranges=ranges,
                hop=next_stage,
            ),
            _ROWS,
        )
    return deliver(stages[-1], runs).mapInArrow(
        partial(_merge_ranges, sampling=sampling), _ROWS
    )


@dataclass(frozen=True)
class _AnchorContexts:
    """The distinct anchor contexts in a chunk of segments.

    Attributes:
        places: Each context's location: its document's ``id`` and ``variant``, and its start and end offsets.
        copies: The locations of all contexts that occur more than once in the chunk.
    """

    suffixes: list[bytes]
    lead_ins: list[bytes]
    places: np.ndarray
    copies: np.ndarray


@dataclass(frozen=True)
class _Sampling:
    """Anchor sampling for one sort pass. Each ``length``-byte window is anchored in its first ``reach`` positions."""

    length: int
    reach: int

    @property
    def core(self) -> int:
        return self.length - self.reach + 1

    def contexts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[_AnchorContexts]:
        """Yield the contexts of all segments in chunks of bounded size, regardless of how many anchors a text has."""
        chunk_size = max(1, 4 * _RUN_BYTES // (self.length + self.reach))
        for batch in batches:
            for row_slice in iter_slices(
                batch["data"], min(_RUN_BYTES, chunk_size * self.reach)
            ):
                texts = Ragged.from_binary(batch["data"][row_slice], np.uint8)
                data = texts.values.tobytes()
                anchors = Anchors.of(texts, self.length, self.reach)
                ids, variants, starts = (
                    batch[name][row_slice].to_numpy()
                    for name in (*DOC_KEY_COLUMNS, "start")
                )
                origins = np.column_stack(
                    [ids, variants, *[starts - texts.bounds[:-1]] * 2]
                )
                for offset in range(0, len(anchors.texts), chunk_size):
                    yield _distinct_contexts(
                        data, anchors.take(slice(offset, offset + chunk_size)), origins
                    )

    def draw_cores(
        self, batches: Iterator[pa.RecordBatch], one_in: int
    ) -> Iterator[pa.RecordBatch]:
        """Sample the suffixes to be sorted and yield their cores, each with a pseudo-random sampling key ``lot``."""
        for chunk_index, contexts in enumerate(self.contexts(batches)):
            ids, variants, starts, _ = contexts.places.view(np.uint64).T
            sampling_keys = mix64(
                mix64(ids * GOLDEN + variants)
                + starts * GOLDEN
                + np.uint64(chunk_index)
            )
            sampled_indices = np.flatnonzero(sampling_keys % np.uint64(one_in) == 0)
            cores = pa.array(
                [contexts.suffixes[i][: self.core] for i in sampled_indices],
                pa.binary(),
            )
            yield pa.record_batch(
                {"core": cores, "lot": sampling_keys[sampled_indices].view(np.int64)}
            )


@dataclass(frozen=True)
class _Ranges:
    """Range partitioner that assigns suffixes to ranges by their core."""

    hot: frozenset[bytes]
    splitters: list[bytes]
    n_lanes: int

    @classmethod
    def of(cls, sample: DataFrame) -> "_Ranges":
        counts = (
            sample.groupBy("core").count().where(col("count") >= _SAMPLES_PER_RANGE)
        )
        hot_counts = (
            counts.orderBy(desc("count"), "core").limit(MAX_HOT_CORES).toArrow()
        )
        hot_cores = frozenset(hot_counts["core"].to_pylist())
        n_ranges = (
            1
            + (sample.count() - sum(hot_counts["count"].to_pylist()))
            // _SAMPLES_PER_RANGE
        )
        sampled_cores = (
            bounded_sample(sample, MAX_SPLITTERS * _SAMPLES_PER_RANGE, "lot")
            .toArrow()["core"]
            .to_pylist()
        )
        cores = sorted(core for core in sampled_cores if core not in hot_cores)
        splitters = cores[_SAMPLES_PER_RANGE - 1 :: _SAMPLES_PER_RANGE]
        return cls(hot_cores, splitters, -(-n_ranges // (len(splitters) + 1)))

    @property
    def n_ranges(self) -> int:
        return (len(self.splitters) + 1) * self.n_lanes

    def find(self, core: bytes) -> int:
        """Return the range id for ``core``, or -1 for a hot core that is too frequent to fit in one range."""
        if core in self.hot:
            return -1
        return (
            bisect_right(self.splitters, core) * self.n_lanes
            + zlib.crc32(core) % self.n_lanes
        )


def _distinct_contexts(
    data: bytes, anchors: Anchors, origins: np.ndarray
) -> _AnchorContexts:
    """Deduplicate anchor contexts. ``origins`` maps each text's positions in ``data`` to locations in its document."""
    seen: dict[tuple[bytes, bytes], int] = {}
    offsets = zip(
        anchors.starts.tolist(), anchors.positions.tolist(), anchors.ends.tolist()
    )
    first_indices = [
        seen.setdefault((data[anchor:end], data[start:anchor]), i)
        for i, (start, anchor, end) in enumerate(offsets)
    ]
    locations = origins[anchors.texts]
    locations[:, 2:] += np.column_stack([anchors.starts, anchors.ends])
    suffixes, left_contexts = map(list, zip(*seen))
    return _AnchorContexts(
        suffixes,
        left_contexts,
        locations[list(seen.values())],
        locations[np.bincount(first_indices)[first_indices] > 1],
    )


def _make_runs(
    batches: Iterator[pa.RecordBatch],
    sampling: _Sampling,
    ranges: _Ranges,
    hop: ShuffleStage,
) -> Iterator[pa.RecordBatch]:
    for contexts in sampling.contexts(batches):
        suffixes, left_contexts, locations = (
            contexts.suffixes,
            contexts.lead_ins,
            contexts.places,
        )
        yield _make_shuffle_batch(_SPAN, merge_spans(contexts.copies))
        order = np.array(sorted(range(len(suffixes)), key=suffixes.__getitem__))
        range_ids = np.array(
            [ranges.find(suffixes[i][: sampling.core]) for i in order.tolist()]
        )
        hot_indices = order[range_ids < 0]
        if sampling.reach == 1:
            yield _make_shuffle_batch(_SPAN, merge_spans(locations[hot_indices]))
        else:
            yield _make_shuffle_batch(
                _SEGMENT,
                locations[hot_indices],
                [left_contexts[i] + suffixes[i] for i in hot_indices],
            )
        chunk = suffixes, left_contexts, locations[:, :3]
        yield _partition_runs(
            chunk,
            order[range_ids >= 0],
            range_ids[range_ids >= 0],
            hop,
            TaskContext.get().partitionId(),
        )


def _merge_and_repartition(
    batches: Iterator[pa.RecordBatch],
    core: int,
    ranges: Broadcast[_Ranges],
    hop: ShuffleStage,
) -> Iterator[pa.RecordBatch]:
    """Merge the runs received for each group of ranges and repartition them for the next shuffle stage, ``hop``."""
    for range_id, range_batches in group_batches_by_range(batches):
        if range_id < 0:
            yield from range_batches
            continue
        for encoded in iter_run_batches(range_batches, "data"):
            runs = list(map(Run.decode, encoded))
            suffixes = [suffix for run in runs for suffix in run.suffixes]
            run_offsets = list(
                accumulate((len(run.suffixes) for run in runs), initial=0)
            )
            order = [run_offsets[run] + index for run, index, _ in merge(runs)]
            range_ids = np.array([ranges.value.find(suffixes[i][:core]) for i in order])
            chunk = (
                suffixes,
                [left_context for run in runs for left_context in run.lead_ins],
                np.vstack([run.origins for run in runs]),
            )
            yield _partition_runs(chunk, np.array(order), range_ids, hop, range_id)


def _partition_runs(
    lot: tuple, order: np.ndarray, range_ids: np.ndarray, hop: ShuffleStage, sender: int
) -> pa.RecordBatch:
    """Partition ``lot``, a tuple of suffixes, left contexts and origins, into sorted runs.

    ``order`` holds the indices that sort the suffixes, and ``range_ids`` is aligned with it.
    """
    suffixes, left_contexts, origins = lot
    group_order = np.argsort(range_ids // hop.stride, kind="stable")
    order, groups = order[group_order], range_ids[group_order] // hop.stride
    bounds = run_bounds(groups)
    run_indices = (order[start:end].tolist() for start, end in pairwise(bounds))
    runs = [
        Run.of(
            [suffixes[i] for i in run], [left_contexts[i] for i in run], origins[run]
        ).encode()
        for run in run_indices
    ]
    return _make_shuffle_batch(
        _RUN,
        np.zeros((len(runs), 4), np.int64),
        runs,
        hop.address(groups[bounds[:-1]], sender),
    )


def _merge_ranges(
    batches: Iterator[pa.RecordBatch], sampling: _Sampling
) -> Iterator[pa.RecordBatch]:
    """Merge the runs of each range and yield the repeated spans.

    Rows other than runs have negative range ids, so they arrive first. They pass through unchanged.
    """
    for range_id, range_batches in group_batches_by_range(batches):
        if range_id < 0:
            yield from range_batches
        else:
            runs = [
                Run.decode(run)
                for batch in range_batches
                for run in batch["data"].to_pylist()
            ]
            yield _make_shuffle_batch(
                _SPAN,
                merge_spans(
                    np.array(
                        list(_find_repeated_spans(runs, sampling)), np.int64
                    ).reshape(-1, 4)
                ),
            )


def _find_repeated_spans(
    runs: list[Run], sampling: _Sampling
) -> Iterator[tuple[int, int, int, int]]:
    for group in _group_by_common_prefix(merge(runs), sampling.core):
        left_contexts = [runs[run].lead_ins[index] for run, index, _ in group]
        max_extents: dict[int, tuple[int, int]] = {}
        for member, *extent in repeated_extents(
            left_contexts, [lcp for _, _, lcp in group], sampling.length
        ):
            max_extents[member] = tuple(
                map(max, extent, max_extents.get(member, extent))
            )
        for member, (left_extent, right_extent) in max_extents.items():
            run, index, _ = group[member]
            doc_id, variant, start = runs[run].origins[index].tolist()
            anchor = start + len(left_contexts[member])
            yield doc_id, variant, anchor - left_extent, anchor + right_extent


def _group_by_common_prefix(
    merged: Iterable[tuple[int, int, int]], core: int
) -> Iterator[list[tuple[int, int, int]]]:
    """Yield groups of two or more consecutive merged suffixes with a common prefix of at least ``core`` bytes."""
    group = []
    for item in merged:
        if item[2] < core:
            if len(group) > 1:
                yield group
            group = []
        group.append(item)
    if len(group) > 1:
        yield group


def _make_shuffle_batch(
    kind: int,
    locations: np.ndarray,
    data: list[bytes] | None = None,
    ranges: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Build a batch of shuffle rows. Rows without a range are hash-partitioned across all tasks by document key."""
    if ranges is None:
        ranges = -1 - (
            mix64(locations[:, 0].view(np.uint64) ^ locations[:, 1].view(np.uint64))
            >> 34
        ).view(np.int64)
    columns = {
        "range": ranges.astype(np.int32),
        "kind": np.full(len(locations), kind, np.int32),
    }
    columns |= zip((*DOC_KEY_COLUMNS, "start", "end"), locations.T)
    return pa.record_batch(
        columns | {"data": pa.array(data or [None] * len(locations), pa.binary())}
    )
