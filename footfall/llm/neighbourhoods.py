"""Candidate generation for similarity joins: group potentially similar sets without enumerating pairs.

Each set has a list of blocking keys in one or two size bands. Similar sets have enough keys in common that they
still share one after each drops its ``spare`` most frequent keys (prefix filtering), so boilerplate is dropped
first. Keys unique to one set produce no candidates, which prunes most sets. Each remaining key assigns its set to
the key's *hub*: the set with the lowest ID that has the key. Any two similar sets share at least one hub, and a
group of near-duplicates maps to only a few hubs, however many keys it shares.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, pmod, shiftright

from footfall.functions.columns import total
from footfall.llm.arrays import Ragged, mix64, run_bounds, is_run_start
from footfall.llm.documents import share
from footfall.operators.frames import shuffle_partitions

# An entry is a (set, band) pair. Its ID is the set ID followed by this many bits for the band.
BAND_BITS = 6

# Target number of keys counted per bucket, and the maximum number of hot keys to broadcast (24 MB).
KEYS_PER_BUCKET = 2_000_000
MAX_HOT_KEYS = 1_000_000

# Number of keys to sample per bucket, and the minimum count in the sample for a key to be hot.
_SAMPLED_PER_BUCKET, _HOT_IN_SAMPLE = 64, 8

KeyLister = Callable[[pa.RecordBatch], tuple[np.ndarray, Ragged]]
"""Returns the entry IDs for a batch of rows, and each entry's keys as uniformly hashed 64-bit integers."""


@dataclass(frozen=True)
class _HotKeys:
    """Hot keys in ascending order, with sample estimates of their frequencies (``holders``) and hubs."""

    keys: np.ndarray
    holders: np.ndarray
    hubs: np.ndarray


@dataclass(frozen=True)
class _BandRanges:
    """Start and width of each band's bucket range, as fractions of the total bucket count."""

    starts: np.ndarray
    shares: np.ndarray

    def buckets(
        self, entry_ids: np.ndarray, keys: Ragged, n_buckets: int
    ) -> np.ndarray:
        """Map each key to a bucket in its band's range, using the key's upper 32 bits."""
        band = entry_ids & (2**BAND_BITS - 1)
        positions = (keys.values >> 32) / 2**32 + 0.5
        positions *= np.repeat(self.shares[band] * n_buckets, keys.sizes)
        positions += np.repeat(self.starts[band] * n_buckets, keys.sizes)
        return np.minimum(positions.astype(np.int64), n_buckets - 1)


_ALL_BUCKETS = _BandRanges(np.zeros(2**BAND_BITS), np.ones(2**BAND_BITS))


def assign_sets_to_hubs(
    entries_df: DataFrame, source_df: DataFrame, list_keys: KeyLister
) -> DataFrame:
    """Return the distinct pairs of ``hub`` and assigned set ID (``number``).

    ``entries_df`` has the columns ``entry``, ``spare`` and ``n_keys``. The keys are too large to materialize, so they
    are recomputed from ``source_df`` when needed. Duplicate rows are allowed. If two set IDs collide, both sets are
    assigned to the union of their hubs.
    """
    # A set with a negative ``spare`` has too few keys to guarantee a shared one. Use one fallback hub per band.
    fallback_df = entries_df.where("spare < 0").select(
        -1 - pmod("entry", 2**BAND_BITS), shiftright("entry", BAND_BITS)
    )
    return (
        assign_keys_to_hubs(entries_df, source_df, list_keys)
        .select("hub", "number")
        .union(fallback_df)
        .distinct()
    )


def assign_keys_to_hubs(
    entries_df: DataFrame, source_df: DataFrame, list_keys: KeyLister
) -> DataFrame:
    """Return the ``hub`` and set ID (``number``) for the shared keys that pass the prefix filter.

    ``n_as_frequent`` is the running count of the entry's keys in descending order of frequency.
    """
    (n_keys, band_ranges), n_partitions = _allocate_buckets(
        entries_df
    ), shuffle_partitions(entries_df)
    n_buckets = n_partitions * (1 + n_keys // (KEYS_PER_BUCKET * n_partitions))
    sample_fraction = min(1.0, _SAMPLED_PER_BUCKET * n_buckets / max(n_keys, 1))
    hot_keys = share(
        entries_df.sparkSession, _find_hot_keys(source_df, list_keys, sample_fraction)
    )
    bucketed_df = source_df.mapInArrow(
        lambda batches: (
            _deal(*list_keys(batch), n_buckets, hot_keys.value, band_ranges)
            for batch in batches
        ),
        "bucket int, tags binary, entries binary",
    )
    shared_keys_df = (
        bucketed_df.repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _count_bucket_keys(bucket, hot_keys.value),
            "entry bigint, holders bigint, hub bigint, n bigint",
        )
    )
    drop_limits_df = entries_df.groupBy("entry").agg(F.min("spare").alias("spare"))
    frequency_window = Window.partitionBy("entry").orderBy(desc("holders"), desc("hub"))
    ranked_df = shared_keys_df.join(drop_limits_df, "entry").withColumn(
        "n_as_frequent", F.sum("n").over(frequency_window)
    )
    set_id = shiftright("entry", BAND_BITS).alias("number")
    return ranked_df.where(col("n_as_frequent") > col("spare")).select(
        "hub", set_id, "n_as_frequent"
    )


def _allocate_buckets(entries_df: DataFrame) -> tuple[int, _BandRanges]:
    """Return the total key count, and a bucket range for each band proportional to its key count.

    An entry is emitted and counted once in every bucket that receives any of its keys. Keys only match within a
    band, so co-locating each band avoids most of that overhead without adding skew.
    """
    keys_per_band = np.zeros(2**BAND_BITS, np.int64)
    for band, n_keys in (
        entries_df.groupBy(pmod("entry", 2**BAND_BITS)).agg(total("n_keys")).collect()
    ):
        keys_per_band[band] = n_keys
    fractions = keys_per_band / max(keys_per_band.sum(), 1)
    return int(keys_per_band.sum()), _BandRanges(
        np.cumsum(fractions) - fractions, fractions
    )


def _find_hot_keys(
    source_df: DataFrame, list_keys: KeyLister, sample_fraction: float
) -> _HotKeys:
    """Estimate hot keys from a sample. Any key order finds all similar sets, so errors only affect performance."""

    def explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry_ids, keys in map(list_keys, batches):
            yield pa.record_batch({"key": keys.values, "entry": entry_ids[keys.owners]})

    sample_df = source_df.sample(sample_fraction, seed=0).mapInArrow(
        explode_keys, "key bigint, entry bigint"
    )
    counts_df = sample_df.groupBy("key").agg(
        count("*").alias("n"), shiftright(F.min("entry"), BAND_BITS).alias("hub")
    )
    hot_keys_df = (
        counts_df.where(col("n") >= _HOT_IN_SAMPLE)
        .orderBy(desc("n"), "key")
        .limit(MAX_HOT_KEYS)
    )
    keys, counts, hubs = (
        column.to_numpy() for column in hot_keys_df.toArrow().sort_by("key").columns
    )
    return _HotKeys(keys, (counts / sample_fraction).astype(np.int64), hubs)


def _deal(
    entry_ids: np.ndarray,
    keys: Ragged,
    n_buckets: int,
    hot_keys: _HotKeys,
    band_ranges: _BandRanges = _ALL_BUCKETS,
) -> pa.RecordBatch:
    """Partition keys into one row per bucket by their upper 32 bits. Only the lower 32 bits (the tag) are shuffled.

    Duplicate sets are emitted once. Hot keys are salted by entry ID across negative bucket IDs, and are tagged with
    their index in ``hot_keys``.
    """
    _, unique_indices = np.unique(entry_ids ^ keys.sums(), return_index=True)
    keys = keys.take(unique_indices)
    buckets = band_ranges.buckets(entry_ids[unique_indices], keys, n_buckets)
    tags = keys.values.astype(np.uint32)
    entry_ids = entry_ids[unique_indices][keys.owners]
    if len(hot_keys.keys):
        hot_indices = np.searchsorted(hot_keys.keys, keys.values) % len(hot_keys.keys)
        is_hot = hot_keys.keys[hot_indices] == keys.values
        buckets[is_hot] = (
            -1
            - mix64((entry_ids ^ keys.values)[is_hot].view(np.uint64)).view(np.int64)
            % n_buckets
        )
        tags[is_hot] = hot_indices[is_hot]
    order = _stable_argsort(buckets + n_buckets)
    bounds = run_bounds(buckets[order])
    return pa.record_batch(
        {
            "bucket": buckets[order[bounds[:-1]]].astype(np.int32),
            "tags": Ragged(tags[order], bounds).to_binary(),
            "entries": Ragged(entry_ids[order], bounds).to_binary(),
        }
    )


def _count_bucket_keys(bucket: pa.Table, hot_keys: _HotKeys) -> pa.Table:
    """Count a bucket's keys (``n``) by ``entry``, ``hub`` and frequency (``holders``), skipping unshared keys."""
    tags = Ragged.from_binary(bucket["tags"], np.uint32).values
    entry_ids = Ragged.from_binary(bucket["entries"], np.int64).values
    is_hot = bucket["bucket"][0].as_py() < 0
    order = _stable_argsort(tags)
    if not is_hot:
        run_lengths = np.diff(run_bounds(tags[order]))
        order = order[np.repeat(run_lengths > 1, run_lengths)]
    order = order[np.lexsort((entry_ids[order], tags[order]))]
    order = order[is_run_start(tags[order], entry_ids[order])]
    tags, entry_ids = tags[order], entry_ids[order]
    if is_hot:
        frequencies = hot_keys.holders[tags]
        hubs = hot_keys.hubs[tags]
    else:
        postings = Ragged(entry_ids, run_bounds(tags))
        frequencies = postings.sizes[postings.owners]
        hubs = entry_ids[postings.bounds[postings.owners]] >> BAND_BITS
    shared_keys = pa.table(
        {"entry": entry_ids, "holders": frequencies, "hub": hubs}
    ).filter(frequencies > 1)
    counts = shared_keys.group_by(
        shared_keys.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    return counts.rename_columns({"count_all": "n"})


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of uint32 values by sorting packed (value, index) pairs, which is several times faster."""
    packed = values.astype(np.uint64) << 32 | np.arange(len(values), dtype=np.uint64)
    packed.sort()
    return packed.astype(np.uint32).astype(np.intp)
