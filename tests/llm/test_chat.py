"""Tests for chat event replay and formatting. All chat turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import create_df
from tests.support import get_final_plan, get_physical_plan, collect_sorted_rows
from wayfold.llm.chat import (
    ChatTemplate,
    turns_to_events,
    replay_events,
    format_conversations,
)
from wayfold.llm.queries import conversation_digests

EVENTS_SCHEMA = "conv_id long, turn long, message_id int, seq long, kind string, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("long_history", [1000, 1])
def test_replay_applies_deltas_edits_regenerations_and_deletions(spark, long_history):
    event_log = [
        (0, 1, "message", "user", "Helo"),
        (0, 9, "edit", None, "Hello"),
        (1, 2, "message", "assistant", None),
        (1, 3, "delta", None, "Bad"),
        (1, 4, "regenerate", None, None),
        (1, 5, "delta", None, "Hi"),
        (1, 5, "delta", None, "Hi"),
        (1, 6, "delta", None, " you"),
        (1, 10, "delta", None, "!"),
        (1, 11, "rating", None, "5"),
        (2, 12, "message", "user", "oops"),
        (2, 13, "delete", None, ""),
        (2, 14, "delta", None, "x"),
        (3, 15, "delete", "user", None),
        (3, 16, "edit", "system", "back"),
        (3, 17, None, None, "?"),
        (4, None, "delta", None, "a"),
        (4, 18, "delta", None, "c"),
        (4, 18, "delta", None, "b"),
    ]
    random.Random(1).shuffle(event_log)
    rows = [
        (conv_id, turn, None, *event)
        for conv_id in (None, 7)
        for turn, *event in event_log
    ]
    expected_messages = [
        (0, "user", "Hello"),
        (1, "assistant", "Hi you!"),
        (3, "user", "back"),
        (4, "", "abc"),
    ]
    messages_df = replay_events(
        create_df(spark, rows, EVENTS_SCHEMA), long_history=long_history
    )
    result = collect_sorted_rows(messages_df, "conv_id", "turn", "role", "text")
    assert result == [
        (conv_id, *message) for conv_id in (None, 7) for message in expected_messages
    ]


def test_renders_text_and_loss_mask_without_python_udfs(spark):
    rows = [
        (1, 1, "assistant", "é</s>"),
        (1, 0, "user", "😀"),
        (1, 2, "assistant", None),
    ]
    result = format_conversations(turns_to_events(create_df(spark, rows, TURNS_SCHEMA)))
    expected_text = "<s>[INST]user[/INST]😀</s>[INST]assistant[/INST]é&#60;/s></s>[INST]assistant[/INST]</s>"
    assert collect_sorted_rows(result) == [(1, 0, expected_text, [(47, 9), (82, 0)])]
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "InArrow", "Pandas")
    )
    assert get_final_plan(result).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("", "<|a|>", "<|b|>", "<|end|>")]
)
def test_round_trip_preserves_arbitrary_text(spark, template):
    rng = random.Random(2)
    fragments = (
        "<s> </s> [INST] [/INST] [ /INST] < s> & # &# &#60; &#38; <|a|> <|end|> |> \n ä"
    )

    def random_text():
        return "".join(rng.choices(fragments.split(" "), k=rng.randrange(7)))

    def random_turn(index):
        return (
            index,
            rng.choice(["user", "assistant", "assistant", None, random_text()]),
            random_text(),
        )

    conversations = {
        conv_id: [random_turn(i) for i in range(rng.randint(1, 9))]
        for conv_id in range(150)
    }
    conversations[150] = [random_turn(i) for i in range(-5, 700)]
    conversations[151] = [
        (0, "assistant", "long" * 200_000),
        *[(1, "user", "twice")] * 2,
        (None, "", None),
    ]
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    events = turns_to_events(create_df(spark, rows, TURNS_SCHEMA))
    parts = format_conversations(events, template, turns_per_part=50)
    assert parts.where(col("conv_id") == 150).count() == 15

    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    digests = conversation_digests(events, template, turns_per_part=50)
    assert collect_sorted_rows(digests.drop("formatted_chars")) == expected


@pytest.mark.parametrize("turns", [[0], [0, 300], [300], [None]])
def test_one_digest_per_conversation_regardless_of_parts(spark, turns):
    rows = [
        (conv_id, turn, "assistant", "hi") for conv_id in (None, 1) for turn in turns
    ]
    events = turns_to_events(
        create_df(spark, [*rows, (2, 0, "user", "")], TURNS_SCHEMA)
    )
    expected = [
        *[(conv_id, len(turns), 2 * len(turns)) for conv_id in (None, 1)],
        (2, 1, 0),
    ]
    assert (
        collect_sorted_rows(
            conversation_digests(events), "conv_id", "n_turns", "loss_chars"
        )
        == expected
    )


def test_handles_empty_event_log(spark):
    events = create_df(spark, [], EVENTS_SCHEMA)
    assert (
        format_conversations(events).collect()
        == conversation_digests(events).collect()
        == []
    )
