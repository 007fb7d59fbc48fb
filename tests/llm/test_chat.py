"""Tests for chat reconstruction and formatting. All chat turns are synthetic."""

from random import Random

import pytest

from starmart.llm.chat import (
    ChatTemplate,
    turns_to_events,
    reconstruct_messages,
    format_chats,
    parse_formatted_chats,
    render_chunks,
)
from tests.llm.samples import collect_by_id, with_conflicting_columns
from tests.support import frame, get_physical_plan

TURNS_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
EVENTS_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "seq": "bigint",
    "kind": "string",
} | TURNS_SCHEMA
ADVERSARIAL_FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "&",
    "&amp;",
    "&#60;/s>",
    "</",
    "s>",
    "😀",
    "\n",
    "a",
]
ADVERSARIAL_FRAGMENTS += ["<|start|>", "<|end|>"]


def collect_turns(spark, events: list) -> dict:
    Random(8).shuffle(events)
    chats_df = format_chats(
        with_conflicting_columns(frame(spark, EVENTS_SCHEMA, events))
    )
    return collect_by_id(parse_formatted_chats(chats_df), "turns", key="conv_id")


def test_reconstructs_messages_from_deltas_edits_and_regenerations(spark):
    events = [
        (1, 0, 1, "message", "user", "Helo"),
        (1, 1, 2, "message", "assistant", None),
        (1, 1, 3, "delta", None, "Go"),
        (1, 1, 4, "delta", None, " away"),
        (1, 0, 5, "edit", None, "Hello"),
        (1, 1, 6, "regenerate", None, None),
        (1, 1, 7, "delta", None, "Good"),
        (1, 1, 7, "delta", None, "Good"),
        (1, 1, 10, "delta", None, " day"),
        (1, 2, 11, "message", "user", "Oops"),
        (1, 2, 12, "delete", None, None),
        (1, 2, 13, "delta", None, "!"),
        (1, 0, 14, "typing", "user", "ignored"),
        (2, 0, 1, "message", "user", "Gone"),
        (2, 0, 2, "delete", None, None),
        (None, None, 1, "delta", "tool", "no "),
        (None, None, 2, "delta", "user", "opening"),
        (None, 0, None, None, None, None),
    ]
    assert collect_turns(spark, events) == {
        1: [("user", "Hello"), ("assistant", "Good day")],
        None: [("", ""), ("tool", "no opening")],
    }


def test_renders_escaped_text_and_loss_mask(spark):
    rows = [
        (1, 0, "user", "😀 & </s>"),
        (1, 1, "assistant", "[INST]"),
        (1, 2, "assistant", ""),
    ]
    chat = format_chats(turns_to_events(frame(spark, TURNS_SCHEMA, rows))).first()
    assert chat.formatted == (
        "[INST]user[/INST]😀 &amp; &#60;/s></s>"
        "[INST]assistant[/INST]&#91;INST]</s>"
        "[INST]assistant[/INST]</s>"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        "&#91;INST]",
        "",
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|sep|>", "<|end|>", ())]
)
def test_adversarial_text_round_trips(spark, template):
    rng = Random(9)
    roles = ["user", "assistant", "assistant", "[/INST]", ""]
    chats = {
        conv_id: [
            (
                rng.choice(roles),
                "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.choice([0, 3, 900]))),
            )
            for _ in range(rng.randint(1, 30))
        ]
        for conv_id in range(25)
    }
    rows = [
        (conv_id, 3 * i - 9, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    formatted_df = format_chats(
        turns_to_events(frame(spark, TURNS_SCHEMA, rows)), template, turns_per_stretch=8
    )
    assert collect_by_id(
        parse_formatted_chats(formatted_df, template),
        "turns",
        "loss_text",
        key="conv_id",
    ) == {
        conv_id: (turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in chats.items()
    }


def test_preserves_duplicate_and_tied_turns(spark):
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, None, "user", None),
    ]
    chats_df = parse_formatted_chats(
        format_chats(turns_to_events(frame(spark, TURNS_SCHEMA, rows)))
    )
    assert [turn.text for turn in chats_df.first().turns] == ["a", "a", "b", ""]


def test_renders_large_conversation_in_bounded_chunks_with_one_shuffle(spark):
    turns_df = frame(
        spark, TURNS_SCHEMA, [(1, turn, "assistant", "x") for turn in range(5_000)]
    )
    chunks_df = render_chunks(
        reconstruct_messages(turns_to_events(turns_df), turns_per_stretch=100)
    )
    assert get_physical_plan(chunks_df).count("Exchange") == 1
    assert [len(row.loss_spans) for row in chunks_df.collect()] == [100] * 50
    assert (
        parse_formatted_chats(format_chats(turns_to_events(turns_df))).first().loss_text
        == "x" * 5_000
    )


def test_handles_empty_log_and_rejects_overlapping_control_tokens(spark):
    assert collect_turns(spark, []) == {}
    for control_tokens in [
        ("<<", "[a]", "[b]"),
        ("<a", "<a>", "<b>"),
        ("", "<a>", "<b>"),
    ]:
        with pytest.raises(ValueError, match="overlap"):
            ChatTemplate(*control_tokens)
