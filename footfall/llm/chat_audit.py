"""Audit formatted conversations to verify that turns round-trip and the loss mask covers the correct text."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from footfall.llm.chat import parse_tagged_turns, unescape
from footfall.scratch import materialize

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def audit_conversations(parts: DataFrame) -> DataFrame:
    """Compute digests using only the output of ``format_conversations``, rendered with ``TAGGED_TURNS_TEMPLATE``.

    Returns:
        Per ``conv_id``: ``n_turns``, ``turns_sha256`` (of each role and text, followed by a newline), ``loss_chars``
        and ``loss_sha256`` (of the unescaped text in the loss spans) and ``formatted_chars``.
    """
    schema = pa.schema(
        {
            "digest": pa.struct(_DIGEST_SCHEMA),
            "part": pa.struct(to_arrow_schema(parts.schema)),
        }
    )
    first_pass = materialize(
        parts.mapInArrow(
            partial(_digest_whole_conversations, schema=schema),
            from_arrow_schema(schema),
        ),
        "read-back",
    )
    split_parts = first_pass.where("part IS NOT NULL").select("part.*")
    sorted_parts = split_parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    unsplit_digests = first_pass.where("digest IS NOT NULL").select("digest.*")
    return unsplit_digests.union(
        sorted_parts.mapInArrow(
            _digest_split_conversations, from_arrow_schema(_DIGEST_SCHEMA)
        )
    )


def _digest_whole_conversations(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Hash unsplit conversations in their current partition, so only parts of split conversations are shuffled."""
    for batch in batches:
        parts = batch.to_pylist()
        rows = [
            (
                (_digest_conversation(part["conv_id"], [part]), None)
                if part["is_whole"]
                else (None, part)
            )
            for part in parts
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _digest_split_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash each split conversation by streaming its parts through a single task, since SHA-256 is sequential."""
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(conv_id, group)
        for conv_id, group in groupby(parts, lambda part: part["conv_id"])
    )
    for rows in batched(digests, 10_000):
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_DIGEST_SCHEMA))
        )


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_tagged_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
