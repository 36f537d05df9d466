"""Store a corpus of token ids as compressed binary shards, with random access by token offset.

A corpus is a directory. Its ``shards`` subdirectory holds the files, each containing whole documents, and
``manifest`` is a Parquet table of each file's offset in the global token stream. A shard can be read without Spark
and has this layout:

    header         magic bytes, shard number, document count and token count
    doc_ids        8 bytes per document
    doc_bounds     4 bytes per document, plus 4: each document's first token offset, then the end offset
    block_starts   4 bytes per block, plus 4: each block's first byte offset, then the end offset
    null_bitmap    1 bit per document, set if its id is null
    blocks         token ids, encoded as described in ``patched_blocks``
    trailer        CRC-32 of all the above, followed by a line feed

All numbers are little-endian. Shards are written by Spark's text writer, one record per file, which appends the line
feed. They can therefore be stored on any file system Spark supports, and a rerun task leaves no duplicate files.
"""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    greatest,
    least,
    lit,
    make_valid_utf8,
    spark_partition_id,
    substring_index,
    xxhash64,
)

from footfall.llm.arrays import Ragged, run_bounds
from footfall.llm.documents import share
from footfall.llm.patched_blocks import BLOCK_SIZE, decode_range, encode_blocks
from footfall.llm.tokens import Encoder, default_tokenizer_path
from footfall.operators.frames import shuffle_partitions
from footfall.operators.ordering import OrderedGroups
from footfall.scratch import materialize, scratch_scope
from footfall.session import ARROW_BATCH_SETTINGS, fallback_settings

SHARD_TOKENS = 2**22

_MAGIC = b"TOKPFOR1"
_HEADER = "<8sQII"
_CHECKSUM = "<I"
_HEADER_BYTES = struct.calcsize(_HEADER)
_TRAILER_BYTES = struct.calcsize(_CHECKSUM) + 1
_MANIFEST_SCHEMA = (
    "file string, first_token bigint, n_tokens bigint, n_docs bigint, n_bytes bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_DECODE_BATCH_TOKENS = 2**19


class CorruptCorpusError(ValueError):
    """Raised when a shard file is missing, has the wrong format or fails its checksum."""


@dataclass(frozen=True)
class Shard:
    """The contents of one shard file. Shards are ordered by ``number``, which may have gaps."""

    number: int
    doc_ids: pa.Array
    doc_bounds: np.ndarray
    blocks: Ragged

    @property
    def n_tokens(self) -> int:
        return int(self.doc_bounds[-1])

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at shard offsets ``[start, end)``, decoding only the blocks that contain them."""
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(
                f"The shard has {self.n_tokens} ids, so none from {start} up to {end}"
            )
        return decode_range(self.blocks, start, end)

    def to_record(self) -> bytes:
        """Serialize the shard, without the trailing line feed."""
        sections = (
            struct.pack(_HEADER, _MAGIC, self.number, len(self.doc_ids), self.n_tokens),
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.doc_bounds.astype("<u4"),
            self.blocks.bounds.astype("<u4"),
            np.packbits(self.doc_ids.is_null(), bitorder="little"),
            self.blocks.values,
        )
        content = b"".join(sections)
        return content + struct.pack(_CHECKSUM, zlib.crc32(content))

    @classmethod
    def from_file(cls, content: bytes | memoryview) -> "Shard":
        """Validate and deserialize a shard file's contents without copying its blocks."""
        data, trailer = np.split(np.frombuffer(content, np.uint8), [-_TRAILER_BYTES])
        if data[: len(_MAGIC)].tobytes() != _MAGIC or struct.unpack_from(
            _CHECKSUM, trailer
        ) != (zlib.crc32(data),):
            raise CorruptCorpusError(
                "Not a token shard, or its checksum does not match"
            )
        _, number, n_docs, n_tokens = struct.unpack_from(_HEADER, data)
        sizes = (
            _HEADER_BYTES,
            8 * n_docs,
            4 * (n_docs + 1),
            4 * (-(-n_tokens // BLOCK_SIZE) + 1),
            -(-n_docs // 8),
        )
        _, doc_ids, doc_bounds, block_starts, null_bitmap, blocks = np.split(
            data, np.cumsum(sizes)
        )
        is_null = np.unpackbits(null_bitmap, count=n_docs, bitorder="little").view(bool)
        doc_ids = pa.array(doc_ids.view("<i8").copy(), mask=is_null)
        doc_bounds = doc_bounds.view("<u4")
        return cls(
            number,
            doc_ids,
            doc_bounds.astype(np.int64),
            Ragged(blocks, block_starts.view("<u4")),
        )


@dataclass(frozen=True)
class TokenCorpus:
    """Reader for a corpus directory written by ``write_token_corpus``."""

    spark: SparkSession
    path: str

    def manifest(self) -> DataFrame:
        """Return each shard's ``file``, ``first_token`` (global offset), ``n_tokens``, ``n_docs`` and ``n_bytes``."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{self.path}/manifest")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (global offset), ``n_tokens`` and ``ids``.

        ``ids`` holds little-endian uint32 values. Reading fails if a shard is missing or corrupt.
        """
        files = _read_shards(self.spark, self.path)
        offsets = self.manifest().select("file", "first_token")
        if missing := offsets.join(files.select("file"), "file", "left_anti").first():
            raise CorruptCorpusError(
                f"The shard {missing.file} of {self.path} is missing"
            )
        return (
            files.join(offsets, "file")
            .select("first_token", "content")
            .mapInArrow(_read_documents, _DOCUMENT_SCHEMA)
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Read a short token range, such as a training batch, as one row of ``start`` and ``ids`` per shard.

        Only files that overlap the range are opened, and only the overlapping blocks are decoded.
        """
        offset = col("first_token")
        size = col("n_tokens")
        overlapping = self.manifest().where(
            greatest(offset, lit(start)) < least(offset + size, lit(end))
        )
        offsets = dict(overlapping.select("file", "first_token").collect())

        def read_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for file, shard in _open_shards(batches, "file"):
                low = max(start - offsets[file], 0)
                high = min(end - offsets[file], shard.n_tokens)
                yield pa.record_batch(
                    {
                        "start": [offsets[file] + low],
                        "ids": [shard.tokens(low, high).tobytes()],
                    }
                )

        return _read_shards(self.spark, self.path, list(offsets)).mapInArrow(
            read_range, "start bigint, ids binary"
        )


def write_token_corpus(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    *,
    end_id: int,
    percentile: float = 90,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenCorpus:
    """Tokenize ``docs``, append ``end_id`` to each, and write them to the new directory ``path`` in ``doc_id`` order.

    Each block is packed at the bit width that fits ``percentile`` percent of its token ids. A shard is closed after
    the document that brings it to ``shard_tokens`` tokens. Texts are shuffled once and tokenized in the task that
    writes them. The manifest is written last, so a corpus without one is incomplete.

    Every row is a document, including duplicates. Null ids sort last, and texts with the same id are ordered by
    hash. A null or empty text produces only ``end_id``, and invalid UTF-8 is replaced with U+FFFD. A very long text
    is tokenized in chunks but stays in one shard. Empty input produces an empty corpus, and extra columns
    are ignored.
    """
    if not 0 < percentile <= 100 or shard_tokens < 1:
        raise ValueError(
            "percentile must be above 0 and at most 100, and shard_tokens must be positive"
        )
    spark = docs.sparkSession
    encoder = share(spark, Encoder(tokenizer_path or default_tokenizer_path()))

    def make_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = _split_into_shards(
            encoder.value.documents(batches, end_id), shard_tokens
        )
        return map(
            partial(_record, percentile=percentile),
            count(TaskContext.get().partitionId() << 32),
            groups,
        )

    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    # Salt with the input partition id so that a heavily duplicated row can span several range partitions.
    keyed = texts.withColumns(
        {"variant": xxhash64("text"), "origin": spark_partition_id()}
    )
    sort_keys = asc_nulls_last("doc_id"), "variant", "origin"
    sorted_docs = keyed.repartitionByRange(
        shuffle_partitions(docs), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    records = sorted_docs.select("doc_id", "text").mapInArrow(
        make_shards, "record binary"
    )
    with fallback_settings(spark, ARROW_BATCH_SETTINGS), scratch_scope(spark):
        writer = records.select(col("record").cast("string")).write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(f"{path}/shards", compression="none", lineSep="\n")
        _build_manifest(spark, path).write.parquet(f"{path}/manifest")
    return TokenCorpus(spark, path)


def _split_into_shards(
    documents: Iterator[tuple[pa.Array, Ragged]], size: int
) -> Iterator[list[tuple[pa.Array, Ragged]]]:
    """Regroup document batches into shards, closing each as soon as it holds at least ``size`` tokens."""
    group, remaining = [], size
    for doc_ids, (values, bounds) in documents:
        while len(doc_ids):
            n_docs = min(np.searchsorted(bounds, remaining), len(doc_ids))
            n_tokens = bounds[n_docs]
            group.append(
                (
                    doc_ids.take(np.arange(n_docs)),
                    Ragged(values[:n_tokens], bounds[: n_docs + 1]),
                )
            )
            doc_ids = doc_ids[n_docs:]
            values = values[n_tokens:]
            bounds = bounds[n_docs:] - n_tokens
            if (remaining := remaining - n_tokens) <= 0:
                yield group
                group, remaining = [], size
    if group:
        yield group


def _record(
    number: int, group: list[tuple[pa.Array, Ragged]], percentile: float
) -> pa.RecordBatch:
    """Encode ``group`` as a shard record, clearing it to avoid holding two copies of its tokens while encoding."""
    doc_ids = pa.concat_arrays([ids for ids, _ in group])
    tokens = Ragged.concatenate(chunk for _, chunk in group)
    group.clear()
    shard = Shard(
        number, doc_ids, tokens.bounds, encode_blocks(tokens.values, percentile)
    )
    return pa.record_batch({"record": [shard.to_record()]})


def _build_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Build the manifest by reading back the written shards, which also validates each one."""

    def extract_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, n_bytes, shard in _open_shards(batches, "file", "length"):
            sizes = {
                "n_tokens": shard.n_tokens,
                "n_docs": len(shard.doc_ids),
                "n_bytes": n_bytes,
            }
            yield pa.RecordBatch.from_pylist(
                [{"file": file, "number": shard.number, **sizes}]
            )

    schema = (
        "file string, number bigint, n_tokens bigint, n_docs bigint, n_bytes bigint"
    )
    metadata = materialize(
        _read_shards(spark, path).mapInArrow(extract_metadata, schema), "shards"
    )
    shards = OrderedGroups.of(metadata, [], ["number"])
    with_offsets = shards.with_columns(end=shards.running_sum(col("n_tokens"))).rows
    first_token = (col("end") - col("n_tokens")).alias("first_token")
    return with_offsets.select("file", first_token, "n_tokens", "n_docs", "n_bytes")


def _read_shards(
    spark: SparkSession, path: str, files: list[str] | None = None
) -> DataFrame:
    paths = (
        [f"{path}/shards"]
        if files is None
        else [f"{path}/shards/{file}" for file in files]
    )
    binary_files = spark.read.format("binaryFile").load(paths)
    return binary_files.select(
        substring_index("path", "/", -1).alias("file"), "length", "content"
    )


def _open_shards(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """Yield each file's values for ``columns``, followed by its deserialized shard."""
    for batch in batches:
        for content, *values in zip(
            batch["content"], *(batch[name].to_pylist() for name in columns)
        ):
            yield *values, Shard.from_file(content.as_buffer())


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first_token, shard in _open_shards(batches, "first_token"):
        for doc_start, doc_end in pairwise(
            run_bounds(shard.doc_bounds[:-1] // _DECODE_BATCH_TOKENS).tolist()
        ):
            bounds = shard.doc_bounds[doc_start : doc_end + 1]
            ids = Ragged(shard.tokens(bounds[0], bounds[-1]), bounds - bounds[0])
            columns = (
                shard.doc_ids[doc_start:doc_end],
                first_token + bounds[:-1],
                ids.sizes,
                ids.to_binary(),
            )
            yield pa.record_batch(list(columns), ["doc_id", "start", "n_tokens", "ids"])
