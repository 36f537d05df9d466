"""Format conversations as training text, with a loss mask that selects assistant messages."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.templates import CompiledTemplate, TurnContext, compile_template
from footfall.operators.joins import join_dimension
from footfall.operators.ordering import OrderedGroups
from footfall.scratch import materialize

# Conversations above this size are rendered in parts. A turn's size is its bytes plus a fixed overhead for markup.
PART_BYTES, _TURN_BYTES = 2**22, 64

_ORDER = ("unnumbered", "turn", "role", "text")
_ESCAPED = re.compile(r"\\(\\|u\{([0-9a-f]+)\})")
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "n_turns": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "is_whole": pa.bool_(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    r"""A chat template in the ``templates`` syntax, with the control strings that only the template may emit.

    In message content, backslashes are doubled and the first character of a control string is escaped as its
    code point, so ``</turn>`` becomes ``\u{3c}/turn>``. A control string prefix at the end of a message is also
    escaped, since the template text that follows could complete it. ``unescape`` reverses the escaping.
    """

    source: str
    control_strings: Sequence[str]
    variables: Mapping[str, str | int | None] = field(default_factory=dict)

    def compile(self) -> CompiledTemplate:
        return compile_template(self.source, self.variables, self.escaper())

    def escaper(self) -> Callable[[str], str]:
        if any(
            re.match(r"$|[\\u{}0-9a-f]", control) for control in self.control_strings
        ):
            raise ValueError(
                "A control string must not be empty, or start with a character that escapes are made of"
            )
        prefix_patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:length])}{'' if length == len(control) else r'\Z'})"
            for control in self.control_strings
            for length in range(1, len(control) + 1)
        ]
        pattern = re.compile("|".join([r"\\", *prefix_patterns]))
        return partial(
            pattern.sub,
            lambda match: r"\\" if match[0] == "\\" else rf"\u{{{ord(match[0]):x}}}",
        )


TAGGED_TURNS_TEMPLATE = ChatTemplate(
    "{% for message in messages %}"
    "{{ open }}{{ message.role }}{{ says }}"
    "{% if message.role == trained_role %}{% generation %}{{ message.content }}{% endgeneration %}"
    "{% else %}{{ message.content }}{% endif %}"
    "{{ close }}\n"
    "{% endfor %}"
    "{% if add_generation_prompt %}{{ open + trained_role + says }}{% endif %}",
    control_strings=("<turn>", "<says>", "</turn>"),
    variables={
        "open": "<turn>",
        "says": "<says>",
        "close": "</turn>",
        "trained_role": "assistant",
        "add_generation_prompt": False,
    },
)


def unescape(text: str) -> str:
    return _ESCAPED.sub(
        lambda match: chr(int(match[2], 16)) if match[2] else "\\", text
    )


def parse_tagged_turns(text: str) -> list[tuple[str, str]]:
    """Parse text rendered with ``TAGGED_TURNS_TEMPLATE`` into one (role, text) pair per turn."""
    turns = re.findall("<turn>(.*?)<says>(.*?)</turn>\n", text, re.DOTALL)
    return [(unescape(role), unescape(content)) for role, content in turns]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = TAGGED_TURNS_TEMPLATE,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render each conversation's rows (``conv_id``, ``turn``, ``role``, ``text``), ordered by ``turn``.

    Each conversation produces one row. Conversations larger than ``part_bytes`` are split at turn boundaries so
    that no task holds more than one part in memory; concatenating the parts by ``first_turn`` gives the full text.
    Turns are never split, so a very long turn enlarges its part accordingly.

    A null role or text is treated as empty. Null turns sort last, and ties are broken by role and then text.
    Duplicate rows are all rendered. Rows with a null ``conv_id`` form one conversation. Invalid UTF-8 bytes are
    replaced with U+FFFD, and other columns are ignored.

    Returns:
        ``conv_id``, ``first_turn`` (the number of turns before this part), ``n_turns``, ``text``, ``loss_spans``
        (code point ranges in ``text`` that the template marks as generation) and ``is_whole`` (true if not split).
    """
    if part_bytes < 1:
        raise ValueError("part_bytes must be positive")
    template.compile()
    key = coalesce(col("conv_id").cast("bigint").cast("string"), lit("")).alias("key")
    role, text = (
        coalesce(make_valid_utf8(name), lit("")).alias(name)
        for name in ("role", "text")
    )
    size = octet_length("role") + octet_length("text").cast("bigint") + _TURN_BYTES
    normalized = turns.select(
        key, isnull("turn").alias("unnumbered"), "turn", role, text
    ).withColumn("size", size)
    parts = (
        _split_conversations(normalized, part_bytes)
        .groupBy("key", "part")
        .agg(
            coalesce(F.min("index"), lit(0)).alias("first_turn"),
            coalesce(F.max("n_turns"), count("*")).alias("n_turns"),
            sort_array(collect_list(struct(*_ORDER, "copies"))).alias("turns"),
        )
    )
    array_cols = (col("turns")[name].alias(name) for name in ("role", "text", "copies"))
    parts = parts.select(
        col("key").try_cast("bigint"), "first_turn", "n_turns", *array_cols
    )
    return parts.mapInArrow(
        partial(_render_batches, template=template),
        from_arrow_schema(_FORMATTED_SCHEMA),
    )


def _split_conversations(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Add ``part`` and ``copies`` to each turn, plus ``index`` and total ``n_turns`` for oversized conversations."""
    size, copies = col("size"), col("copies")
    sizes = turns.groupBy("key").agg(
        count("*").alias("n_turns"), F.sum(size).alias("size")
    )
    oversized = materialize(
        sizes.where(size > part_bytes).drop("size"), "long-conversations"
    )
    null_bigint = lit(None).cast("bigint")
    unsplit_cols = {
        "part": lit(0),
        "copies": lit(1),
        "index": null_bigint,
        "n_turns": null_bigint,
    }
    if oversized.isEmpty():
        return turns.withColumns(unsplit_cols)

    turns_to_split = join_dimension(turns, oversized, ["key"], counted_in="n_turns")
    distinct_turns = turns_to_split.groupBy("key", "n_turns", "size", *_ORDER).count()
    # Explode a heavily duplicated row into one row for each part that its copies fill.
    copies_per_part = greatest(floor(part_bytes / size), lit(1))
    exploded = distinct_turns.withColumn(
        "skipped", explode(sequence(lit(0), col("count") - 1, copies_per_part))
    )
    exploded = exploded.withColumn(
        "copies", least(copies_per_part, col("count") - col("skipped"))
    )
    ordered = OrderedGroups.of(exploded, ["key"], [*_ORDER, "skipped"])
    running_totals = ordered.with_columns(
        index=ordered.running_sum(copies), end=ordered.running_sum(size * copies)
    ).rows
    part = floor((col("end") - size * copies) / part_bytes)
    split_df = running_totals.withColumns(
        {"index": col("index") - copies, "part": part}
    )
    unsplit_df = join_dimension(
        turns, oversized, ["key"], "left_anti", counted_in="n_turns"
    ).withColumns(unsplit_cols)
    return unsplit_df.unionByName(split_df.select(*unsplit_df.columns))


def _render_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    compiled_template = template.compile()
    for batch in batches:
        rows = []
        for conv_id, first_turn, n_turns, *arrays in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            messages = [
                (role, text)
                for role, text, copies in zip(*arrays)
                for _ in range(copies)
            ]
            turns = [
                TurnContext(*message, i, i == 0, i == n_turns - 1)
                for i, message in enumerate(messages, first_turn)
            ]
            output = compiled_template.render(turns)
            rows.append(
                (
                    conv_id,
                    first_turn,
                    len(messages),
                    "".join(output.parts),
                    output.spans,
                    len(messages) == n_turns,
                )
            )
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_FORMATTED_SCHEMA))
        )
