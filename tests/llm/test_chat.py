"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.chat import (
    TAGGED_TURNS_TEMPLATE,
    ChatTemplate,
    format_conversations,
    parse_tagged_turns,
    unescape,
)
from footfall.llm.chat_audit import audit_conversations
from footfall.llm.templates import TemplateError, TurnContext
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, make_df

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
LOOP = "{%% for message in messages %%}%s{%% endfor %%}"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        ["<turn>", "</turn>", "<says>", "<", "/turn>", "\\", "u{3c}", "\n", "é😀"]
    )
).map("".join)

NUMBERED_TEMPLATE = ChatTemplate(
    "{{ bos }}"
    "{% for message in messages %}"
    "{{ loop.index0 + 1 }}{% generation %}{{ message.content }}{% endgeneration %}{{ '.' if loop.last else '|' }}"
    "{% endfor %}"
    "{{ upper(bos) }}",
    control_strings=["|"],
    variables={"bos": "<s>"},
)


def render(template, messages):
    turns = [
        TurnContext(role, text, i, i == 0, i == len(messages) - 1)
        for i, (role, text) in enumerate(messages)
    ]
    output = template.compile().render(turns)
    return "".join(output.parts), output.spans


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT),
        min_size=1,
        max_size=4,
    )
)
def test_conversation_round_trips_and_loss_spans_cover_only_assistant_turns(turns):
    text, spans = render(TAGGED_TURNS_TEMPLATE, turns)
    assert parse_tagged_turns(text) == turns
    assert [unescape(text[start:end]) for start, end in spans] == [
        body for role, body in turns if role == "assistant"
    ]
    assert all(
        text.count(control) == len(turns)
        for control in TAGGED_TURNS_TEMPLATE.control_strings
    )


def test_renders_conditionals_functions_and_loop_variables():
    body = (
        "{% if message.role in ('system', 'tool') and loop.first %}[{{ trim(message.content) }}]"
        "{% elif not loop.index0 % 2 == 0 or loop.last %}{{ capitalize(message.role) }}:"
        "{% else %}?{% endif %}"
    )
    messages = [
        ("system", " be brief "),
        ("user", "a"),
        ("tool", "b"),
        ("assistant", "c"),
    ]
    assert render(ChatTemplate(LOOP % body, []), messages) == (
        "[be brief]User:?Assistant:",
        [],
    )
    assert render(NUMBERED_TEMPLATE, [("user", "a|b"), ("user", "")]) == (
        "<s>1a\\u{7c}b|2.<S>",
        [(4, 12), (14, 14)],
    )


def test_constants_are_folded_into_plain_text():
    source = "{{ bos + '!' }}{% if n > 1 %}many{% else %}one{% endif %}"
    source += LOOP % "{% if n == 0 and loop.last %}x{% endif %}-"
    assert tuple(ChatTemplate(source, [], {"bos": "<s>", "n": 2}).compile()) == (
        "<s>!many",
        "-",
        "",
    )


@pytest.mark.parametrize(
    "source",
    [
        LOOP % "{{ message.__class__ }}",
        LOOP % "{{ message.role.format }}",
        LOOP % "{{ __import__('os') }}",
        LOOP % "{{ [x for x in 'ab'] }}",
        LOOP % "{{ 'a' * 99 }}",
        LOOP % "{{ '%9s' % 'a' }}",
        LOOP % "{% if False %}{{ unknown }}{% endif %}",
        LOOP % "{{ 1 + }}",
        LOOP % "{% if loop.last %}",
        LOOP % "{% include 'x' %}",
        LOOP % "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}",
        LOOP % (LOOP % ""),
        LOOP % "" + "{{ message.role }}",
        LOOP % "" + "{{ open",
        "no loop",
    ],
)
def test_rejects_invalid_or_unsupported_template_syntax(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source, []).compile()


def test_handles_nulls_ties_and_duplicate_rows(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 2, "assistant", None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (1, 1, None, "z"),
        (None, 0, "assistant", long_text),
    ]
    formatted = {
        row.conv_id: row
        for row in format_conversations(
            with_conflicting_columns(make_df(spark, rows, TURN_SCHEMA))
        ).collect()
    }
    expected_turns = [
        ("", "z"),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", ""),
        ("user", "last"),
    ]
    assert (parse_tagged_turns(formatted[1].text), formatted[1].n_turns) == (
        expected_turns,
        6,
    )
    assert formatted[None].text == f"<turn>assistant<says>{long_text}</turn>\n"
    assert [tuple(span) for span in formatted[None].loss_spans] == [
        (21, 21 + len(long_text))
    ]
    assert format_conversations(make_df(spark, [], TURN_SCHEMA)).collect() == []


def test_long_conversation_splits_into_parts_that_concatenate_to_full_text(
    spark, either_scale
):
    convs = {1: [f"text {n}" for n in range(60)], 2: ["short"], 3: ["again"] * 50}
    rows = [
        (conv, turn * (conv != 3), "user", text)
        for conv, texts in convs.items()
        for turn, text in enumerate(texts)
    ]
    parts = sorted(
        format_conversations(
            make_df(spark, rows[::-1], TURN_SCHEMA), NUMBERED_TEMPLATE, part_bytes=500
        ).collect()
    )
    assert max(part.n_turns for part in parts) <= 14
    for conv, texts in convs.items():
        conv_parts = [part for part in parts if part.conv_id == conv]
        assert (
            "".join(part.text for part in conv_parts)
            == render(NUMBERED_TEMPLATE, [("user", text) for text in texts])[0]
        )
        assert [
            part.text[start:end]
            for part in conv_parts
            for start, end in part.loss_spans
        ] == texts
        assert {part.is_whole for part in conv_parts} == {conv == 2}


def test_audit_matches_input_digests_for_whole_and_split_conversations(spark):
    convs = {
        1: [(("user", "assistant")[n % 2], f"{n} é😀 </turn> \\") for n in range(40)],
        2: [("assistant", "<says>"), ("user", ""), ("assistant", "ok")],
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in convs.items()
        for turn, message in enumerate(turns)
    ]
    expected = []
    for conv_id, turns in convs.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        n_escape_chars = 5 * transcript.count("<") + transcript.count("\\")
        n_chars = (
            len(transcript)
            + len(turns) * (len("<turn><says></turn>") - 1)
            + n_escape_chars
        )
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1], n_chars)
        )
    assert_same_rows(
        audit_conversations(
            format_conversations(make_df(spark, rows, TURN_SCHEMA), part_bytes=500)
        ),
        expected,
    )


def test_invalid_utf8_becomes_replacement_characters(spark):
    # Role and text are corrupted on purpose.
    turns_df = spark.sql(
        "SELECT 1 conv_id, 0 turn, cast(x'ff' AS string) role, cast(x'61c3' AS string) text"
    )
    assert parse_tagged_turns(format_conversations(turns_df).first().text) == [
        ("\ufffd", "a\ufffd")
    ]
