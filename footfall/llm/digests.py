"""Streaming digests of id lists that are too large to collect in memory."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from footfall.llm.arrays import run_bounds

_DIGEST_TYPE = pa.struct({"key": pa.binary(), "sha256": pa.string()})
_ROWS_PER_BATCH = 10_000


def digest_id_lists(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """Compute the ``sha256`` of each binary key's distinct bigint ids, sorted ascending and joined by commas.

    Long lists are sorted and serialized in even range partitions. SHA-256 is sequential, so the serialized chunks
    of each key are then streamed through a single task, one at a time.
    """
    ids = df.select(key_col, id_col).toDF("key", "id")
    sorted_ids = ids.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    chunks = sorted_ids.mapInArrow(
        lambda batches: map(_serialize_id_lists, batches),
        "key binary, id bigint, text string",
    )
    sorted_chunks = chunks.repartition("key").sortWithinPartitions("key", "id")
    return sorted_chunks.mapInArrow(
        _digest_batches, "key binary, sha256 string"
    ).withColumnRenamed("key", key_col)


def _serialize_id_lists(batch: pa.RecordBatch) -> pa.RecordBatch:
    bounds = run_bounds(batch["key"].dictionary_encode().indices.to_numpy())
    id_lists = pa.ListArray.from_arrays(bounds, batch["id"].cast(pa.string()))
    return batch.take(bounds[:-1]).append_column("text", pc.binary_join(id_lists, ","))


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterator[tuple[bytes, str]]) -> str:
        digest = hashlib.sha256(next(chunks)[1].encode())
        for _, text in chunks:
            digest.update(f",{text}".encode())
        return digest.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["key"].to_pylist(), batch["text"].to_pylist())
    )
    for digests in batched(
        ((key, hash_chunks(group)) for key, group in groupby(rows, itemgetter(0))),
        _ROWS_PER_BATCH,
    ):
        yield pa.RecordBatch.from_struct_array(pa.array(digests, _DIGEST_TYPE))
