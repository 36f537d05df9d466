"""Multi-stage shuffle that routes sorted runs to the ranges of a distributed sort without fragmenting them.

Splitting a sorted batch across a million ranges would produce single-item runs, so above ``FAN_OUT`` ranges the
shuffle uses several stages. Each batch is split into one run per *group* of adjacent ranges, and the run is sent
to one range in that group. There the incoming runs are merged into new batches and split across smaller groups.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.llm.arrays import run_bounds
from footfall.operators.frames import shuffle_partitions

# Maximum number of runs that a batch is split into.
FAN_OUT = 1024

RANGES_PER_TASK = 8

_RELAYED_BYTES = 2**23


@dataclass(frozen=True)
class ShuffleStage:
    """A shuffle between groups of ``stride`` ranges. In the final stage each group is a single range."""

    n_ranges: int
    stride: int

    def address(self, groups: np.ndarray, source_id: int) -> np.ndarray:
        """Return the target range in each group for runs from ``source_id``, an input partition or a range.

        Routing is independent of how the source batches its data, so a retried task routes every item the same way.
        """
        group_starts = groups * self.stride
        return (
            group_starts
            + source_id % np.minimum(self.stride, self.n_ranges - group_starts)
        ).astype(np.int32)


def plan_shuffle_stages(n_ranges: int) -> list[ShuffleStage]:
    """Plan the fewest shuffle stages that ``FAN_OUT`` allows, all with the same fan-out."""
    n_stages = next(n for n in count(1) if FAN_OUT**n >= n_ranges)
    fan_out = next(n for n in count(1) if n**n_stages >= n_ranges)
    return [
        ShuffleStage(n_ranges, fan_out**n_remaining)
        for n_remaining in reversed(range(n_stages))
    ]


def deliver(hop: ShuffleStage, runs: DataFrame) -> DataFrame:
    """Repartition and sort by ``range`` to colocate its rows. The partition count grows with the number of ranges."""
    n_partitions = max(shuffle_partitions(runs), -(-hop.n_ranges // RANGES_PER_TASK))
    return runs.repartitionById(n_partitions, "range").sortWithinPartitions("range")


def group_batches_by_range(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group a task's shuffled rows by ``range``. All rows with a negative ``range`` come first, under key -1."""
    parts = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_bounds(np.maximum(batch["range"], -1)))
    )
    return groupby(parts, lambda part: max(part["range"][0].as_py(), -1))


def iter_run_batches(
    parts: Iterator[pa.RecordBatch], column: str
) -> Iterator[list[bytes]]:
    """Yield the runs received by an intermediate range in batches of bounded byte size."""
    batch, n_bytes = [], 0
    for run in (run for part in parts for run in part[column].to_pylist()):
        if n_bytes >= _RELAYED_BYTES:
            yield batch
            batch, n_bytes = [], 0
        batch.append(run)
        n_bytes += len(run)
    yield batch
