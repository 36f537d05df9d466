"""Pack tokenized documents into fixed-length training sequences.

Texts are tokenized once. The packing is solved on the histogram of chunk lengths alone, and each chunk's
position is derived from its rank, so no global sort is needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    count,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)

from footfall.llm.arrays import Ragged, ranges
from footfall.llm.documents import share
from footfall.llm.packing_plan import Layout
from footfall.llm.tokens import Encoder, default_tokenizer_path
from footfall.operators.frames import repartition_if_small
from footfall.scratch import materialize

# Maximum number of (partition, length) counts to broadcast. Above this, the chunks are shuffled for the join.
MAX_BROADCAST_COUNTS = 1_000_000

_PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, lot bigint, rank_in_lot bigint"


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str | None = None,
    *,
    end_id: int,
    window: int = 2048,
    depth: int = 3,
) -> DataFrame:
    """Tokenize and chunk each document, and assign each chunk a position in a sequence of at most ``window`` tokens.

    A document is encoded as its token IDs followed by ``end_id``, then split into full windows and one remainder,
    so a document that fits in a window is never split. The solver considers combinations of up to ``depth``
    remainders, and any leftover chunks are packed greedily.

    Each row is a separate document, even if it is a duplicate or its ``doc_id`` is null. A null or empty text is
    encoded as just ``end_id``, and empty input produces no chunks. Invalid UTF-8 is replaced with U+FFFD, and other
    columns are ignored. Chunks of equal length are assigned in input order. Very long texts are tokenized in
    segments where ``Encoder`` supports it, so a task only needs memory for the text and its token IDs.

    Returns:
        One row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids`` (as
        little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` (consecutive from 0)
        and ``offset`` (position in the sequence, with no gaps between chunks).
    """
    if window < 1 or depth < 1:
        raise ValueError("window and depth must be positive")
    encoder = share(
        docs_df.sparkSession, Encoder(tokenizer_path or default_tokenizer_path())
    )
    texts_df = docs_df.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    tokenized_df = repartition_if_small(texts_df, "doc_id").mapInArrow(
        lambda batches: _chunk_documents(batches, encoder.value, end_id, window),
        _PIECES,
    )
    chunks_df = materialize(
        tokenized_df,
        "pieces",
        compression="zstd",
        **{"parquet.compression.codec.zstd.level": "1"},
    )

    group_counts_df = materialize(chunks_df.groupBy("lot", "length").count(), "lots")
    histogram = np.zeros(window + 1, np.int64)
    n_groups = 0
    for length, n_chunks, n_partitions in (
        group_counts_df.groupBy("length").agg(F.sum("count"), count("*")).collect()
    ):
        histogram[length], n_groups = n_chunks, n_groups + n_partitions
    layout = Layout.of(histogram, depth)
    n_shorter = np.cumsum(histogram) - histogram

    @arrow_udf("sequence_id bigint, offset bigint")
    def assign_positions(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        positions = layout.place(n_shorter[lengths.to_numpy()] + ranks.to_numpy())
        return pa.StructArray.from_arrays(positions, ["sequence_id", "offset"])

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - col("count")
    rank_offsets_df = group_counts_df.select("lot", rank_offset.alias("first_rank"))
    ranked_df = chunks_df.join(
        (
            broadcast(rank_offsets_df)
            if n_groups <= MAX_BROADCAST_COUNTS
            else rank_offsets_df
        ),
        "lot",
    )
    assigned_df = ranked_df.withColumn(
        "place", assign_positions("length", col("first_rank") + col("rank_in_lot"))
    )
    return assigned_df.select(
        "doc_id", "start", "length", "ids", "doc_tokens", "place.*"
    )


def assemble_sequences(
    chunks_df: DataFrame, *, pad_id: int, window: int = 2048
) -> DataFrame:
    """Concatenate the chunks from ``pack_documents`` into one row per ``sequence_id``.

    ``ids`` is padded to ``window`` tokens. ``doc_ids`` and ``lengths`` list the chunks in order, for attention masks.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        chunks_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            call_function(
                "rpad", token_ids, lit(4 * window), lit(pad_id.to_bytes(4, "little"))
            ).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _chunk_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize and chunk one partition, ranking the chunks within each group (``lot``) of equal length."""
    base_group_id = TaskContext.get().partitionId() * window
    running_counts = np.zeros(window + 1, np.int64)
    for doc_ids, tokens in encoder.documents(batches, end_id):
        doc_tokens = tokens.sizes
        n_chunks = -(-doc_tokens // window)
        doc_index = np.repeat(np.arange(tokens.n_lists), n_chunks)
        start = window * ranges(0 * n_chunks, n_chunks)
        length = np.minimum(doc_tokens[doc_index] - start, window)
        counts = np.bincount(length, minlength=window + 1)
        rank = np.empty_like(length)
        rank[np.argsort(length, kind="stable")] = ranges(running_counts, counts)
        running_counts += counts
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_index),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[doc_index],
                "ids": Ragged.of_sizes(tokens.values, length).to_binary(),
                "lot": base_group_id + length,
                "rank_in_lot": rank,
            }
        )
