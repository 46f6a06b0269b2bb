"""Tests for chat formatting, using synthetic turns and attachments."""

import hashlib
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from rosterloom.llm import chat, chat_template, queries
from rosterloom.llm.chat_template import TurnRenderer, Template, Text
from rosterloom.llm.tokens import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_TOKENIZER,
    get_physical_plan,
    plain_ids,
)
from tests.support.compare import records, tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PARTS_SCHEMA = (
    "conv_id long, turn long, role string, parts array<struct<type: string, text: string,"
    " uri: string, width: int, height: int, seconds: double, pages: int>>"
)
FRAGMENTS = [*"<>\\/|%\n", "turn", "turn:", "</turn>", "image:0"]
MARKUP = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@given(st.lists(st.tuples(st.just("assistant") | MARKUP, st.lists(MARKUP))))
def test_text_and_roles_cannot_inject_markers(turns):
    renderer = TurnRenderer(Template())
    for role, texts in turns:
        renderer.add_turn(role, map(Text, texts))
    joined = [(role, "".join(texts)) for role, texts in turns]
    assert list(chat_template.parse_turns(renderer.text)) == joined
    assert (
        chat_template.without_placeholders(renderer.text) == renderer.text
        and "<|" not in renderer.text
    )
    loss_texts = [
        chat_template.unescape(renderer.text[start:end])
        for start, end in renderer.loss_spans
    ]
    assert loss_texts == [text for role, text in joined if role == "assistant" and text]


def test_ordinary_code_is_not_escaped():
    code = r"if a < b: print('<b>\n</b>')"
    assert chat_template.escape(code) == code


def test_unknown_part_type_raises():
    with pytest.raises(ValueError):
        chat_template.typed_part({"type": "smell"})


def test_typed_parts_become_ordered_placeholders(spark):
    user_parts = [
        {"type": "text", "text": "Compare "},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        None,
        {"text": " with <image:7>"},
        {"type": "audio", "uri": "b.ogg", "seconds": 1.5},
    ]
    assistant_parts = [
        {"text": "See "},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "image"},
    ]
    turns = spark.createDataFrame(
        [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)], PARTS_SCHEMA
    )
    (row,) = records(
        chat.format_conversations(turns, resolve_tokenizer_path(WORD_TOKENIZER))
    )
    assert row["text"] == (
        "<turn:user>\nCompare <image:0> with <\\image:7><audio:1></turn>\n"
        "<turn:assistant>\nSee <document:2><image:3></turn>\n"
    )
    assert [tuple(part.values()) for part in row["attachments"]] == [
        ("image", "a.png", 20, 3),
        ("audio", "b.ogg", 45, 38),
        ("document", "c.pdf", 83, 512),
        ("image", None, 95, 1),
    ]
    assert row["loss_spans"] == [{"start": 79, "end": 83}]
    assert (
        row["n_tokens"]
        == len(plain_ids(chat_template.without_placeholders(row["text"]))) + 554
    )


@pytest.mark.parametrize("cuts", [{}, {"section_turns": 7, "piece_characters": 60}])
def test_conversations_round_trip_regardless_of_splitting(spark, cuts):
    sorted_rows = [
        (None, 0, "user", "no id"),
        *(
            (1, turn, "assistant", text)
            for turn, text in enumerate(EDGE_CASE_TEXTS, -3)
        ),
        (2, 0, None, "no role"),
        *[(2, 0, "assistant", "again")] * 2,
        (2, 0, "assistant", "tied"),
        (2, None, "user", "no number " * 100_000),
        *(
            (3, turn, ["user", "assistant"][turn % 2], f"</turn>{turn}")
            for turn in range(3_000)
        ),
    ]
    turns = spark.createDataFrame(sorted_rows[::-1], TURNS_SCHEMA).withColumn(
        "section", lit("other")
    )
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    formatted = chat.format_conversations(chat.with_text_parts(turns), path, **cuts)

    expected = []
    for conv_id, rows in groupby(sorted_rows, lambda row: row[0]):
        messages = [(role or "", text or "") for _, _, role, text in rows]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected.append(
            (
                conv_id,
                len(messages),
                digest(transcript),
                len(loss_text),
                digest(loss_text),
            )
        )
    assert [
        row[:5] for row in tuples(chat.summarize_formatted_conversations(formatted))
    ] == expected


def test_splitting_preserves_attachment_numbering(spark):
    def make_parts(turn):
        images = [{"type": "image", "uri": f"{turn}.png"}] * (turn % 3)
        return [{"text": "look"}, *images, None] if turn % 7 else None

    def format_texts(**split_options):
        formatted = chat.format_conversations(
            turns, resolve_tokenizer_path(WORD_TOKENIZER), **split_options
        )
        return [
            row[-1]
            for row in tuples(formatted.select("conv_id", "section", "piece", "text"))
        ]

    rows = [
        (conv_id, turn, "user", make_parts(turn))
        for conv_id in (None, 1)
        for turn in range(-9, 21)
    ]
    turns = spark.createDataFrame(rows, PARTS_SCHEMA)
    split = format_texts(section_turns=5, piece_characters=70)
    unsplit = format_texts()
    assert len(split) > 12 and len(unsplit) == 2 and "".join(split) == "".join(unsplit)


def test_splits_only_long_conversations_regardless_of_turn_numbering(spark):
    rows = [
        *((1, turn, "user", "far apart") for turn in (-50, 0, 10**12, None)),
        *((2, turn, "user", "wordy " * 100) for turn in range(2)),
        *((None, turn, "user", "many") for turn in range(12)),
    ]
    turns = chat.with_text_parts(spark.createDataFrame(rows, TURNS_SCHEMA))
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    formatted = chat.format_conversations(
        turns, path, section_turns=4, piece_characters=500
    )
    piece_counts = tuples(formatted.groupBy("conv_id", "is_whole", "n_turns").count())
    assert piece_counts == [(None, False, 4, 3), (1, True, 4, 1), (2, False, 1, 2)]
    # One formatting pass each for unsplit and split conversations, plus one shared parsing pass.
    assert (
        get_physical_plan(chat.summarize_formatted_conversations(formatted)).count(
            "MapInArrow"
        )
        == 3
    )


def test_empty_input_returns_no_conversations(spark):
    assert queries.formatted_chat_summaries(
        spark.createDataFrame([], TURNS_SCHEMA)
    ).isEmpty()
