"""Test message reconstruction and chat formatting on synthetic conversations."""

from __future__ import annotations

import random

import pytest

from logweir.llm.chat import ChatTemplate, reconstruct_messages, format_chats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

EVENT_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"


def create_message_events_df(spark, turns):
    events = [
        (1, i, i, 0, "message", role, text) for i, (role, text) in enumerate(turns)
    ]
    return spark.createDataFrame(events, EVENT_SCHEMA)


def test_reconstructs_messages_from_out_of_order_events(spark):
    events = [
        (1, 0, 1, 1, "message", "user", "Helo"),
        (1, 0, 1, 2, "edit", None, "Hello"),
        (1, 1, 2, 3, "delta", "assistant", "Go "),
        (1, 1, 2, 4, "delta", None, "away"),
        (1, 1, 2, 5, "regenerate", None, None),
        *[(1, 1, 2, seq, "delta", None, "ha") for seq in (6, 7, 7)],
        (1, 1, 2, 10, "delta", None, "!"),
        (1, 1, 2, 11, "typing", None, "..."),
        (1, 2, 3, 12, "message", "user", "oops"),
        (1, 2, 3, 13, "delete", None, None),
        (1, 3, 4, 14, "delete", "user", None),
        (1, 3, 4, 15, "delta", None, " again"),
        (1, 3, 4, 15, "edit", None, "back"),
    ]
    random.Random(1).shuffle(events)
    assert rows(
        reconstruct_messages(spark.createDataFrame(events, EVENT_SCHEMA)),
        "turn",
        "role",
        "text",
    ) == [
        (0, "user", "Hello"),
        (1, "assistant", "haha!"),
        (3, "user", "back again"),
    ]


def test_loss_mask_covers_only_assistant_text(spark):
    chats_df = format_chats(
        create_message_events_df(spark, [("user", "😀?"), ("assistant", "### ok")])
    )
    assert_no_python_udfs(chats_df)
    assert rows(chats_df, "formatted", "loss_spans", "n_turns", "is_whole") == [
        ("### user: 😀?</turn>\n### assistant: #\\## ok</turn>\n", [(35, 7)], 2, True)
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|from|>", "|\n", "[$end.]")]
)
def test_arbitrary_text_round_trips_across_parts(spark, template):
    rng = random.Random(2)
    fragments = [
        "\\",
        "#",
        "<",
        "/turn>",
        "\n",
        "$1",
        template.begin,
        template.separator,
        template.end,
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(400)
    ]
    texts = [
        *fuzz_texts,
        *(text or "" for text in EDGE_CASE_TEXTS),
        generate_text(1, 200_000),
    ]
    turns = [
        (rng.choice(["assistant", rng.choice(fuzz_texts)]), text) for text in texts
    ]
    chats_df = format_chats(
        create_message_events_df(spark, turns), template, turns_per_part=50
    )
    parsed_cols = template.turns("formatted"), template.masked(
        "formatted", "loss_spans"
    )
    parts = rows(chats_df, "part", "is_whole", *parsed_cols)
    assert [part[:2] for part in parts] == [(i, False) for i in range(9)]
    assert [tuple(turn) for part in parts for turn in part[2]] == turns
    assert [text for part in parts for text in part[3]] == [
        t for r, t in turns if r == "assistant"
    ]


def test_handles_nulls_ties_and_conflicting_columns(spark):
    events = [
        (1, None, None, None, None, None, None),
        (1, 0, 1, 0, "message", "user", "b"),
        (1, 0, 2, 0, "message", "user", "a"),
        (None, 0, 3, 0, "message", "user", "lost"),
    ]
    events_df = with_conflicting_columns(
        spark.createDataFrame(events, EVENT_SCHEMA), "part", "formatted", "start"
    )
    assert rows(
        format_chats(events_df).orderBy("part"), "conv_id", "part > 0", "formatted"
    ) == [
        (1, False, "### user: a</turn>\n### user: b</turn>\n"),
        (1, True, "### : </turn>\n"),
    ]


def test_empty_event_log(spark):
    assert rows(format_chats(create_message_events_df(spark, []))) == []


@pytest.mark.parametrize("marks", [{"end": "\n"}, {"begin": "\\b"}, {"end": "|end|"}])
def test_rejects_templates_with_ambiguous_delimiters(marks):
    with pytest.raises(ValueError):
        ChatTemplate(**marks)
