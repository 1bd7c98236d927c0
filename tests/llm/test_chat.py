"""Tests for chat rendering and removal of duplicate and prefix conversations. All chat turns are synthetic."""

import hashlib
import random

import pytest

from tallydock.llm import queries
from tallydock.llm.chat import format_chats, get_deduplicated_turns
from tallydock.llm.corpus import SCHEMAS
from tallydock.sources.literals import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, get_fixture_dir, read_table_rows


def make_conversations_df(spark, rows):
    return create_local_df(spark, rows, SCHEMAS["conversations"])


def render_chat(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("turns_per_part", [1, 3, 256])
def test_snapshot_deduplication_matches_brute_force(spark, turns_per_part):
    rng = random.Random(1)
    chats = [
        [
            (rng.choice(["user", "assistant"]), rng.choice("xy"))
            for _ in range(rng.randint(1, 4))
        ]
        for _ in range(150)
    ]
    expected = [
        (conv_id, position, *turn, chats.count(chat))
        for conv_id, chat in enumerate(chats)
        if chats.index(chat) == conv_id
        and not any(other[: len(chat)] == chat != other for other in chats)
        for position, turn in enumerate(chat)
    ]
    rows = [
        (conv_id, conv_id + 2 * i, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    rows += rng.choices(rows, k=100)
    assert_rows(
        get_deduplicated_turns(
            make_conversations_df(spark, rng.sample(rows, len(rows))), turns_per_part
        ),
        expected,
    )


@pytest.mark.usefixtures("many_partitions")
def test_tied_and_null_turn_numbers_sort_consistently_across_parts(spark):
    turns = [
        (turn, role, str(text))
        for turn in (-1, 7, None)
        for role in ("assistant", "user")
        for text in range(9)
    ]
    turns.sort(
        key=lambda turn: (
            turn[0] is None,
            turn[0],
            turn[1],
            hashlib.md5(turn[2].encode()).digest(),
        )
    )
    rows = [
        (length, *turn) for length in (40, len(turns)) for turn in turns[:length]
    ] * 3
    expected = [
        (len(turns), position, role, text, 1)
        for position, (_, role, text) in enumerate(turns)
    ]
    assert_rows(
        get_deduplicated_turns(
            make_conversations_df(spark, rows[::-1]), turns_per_part=4
        ),
        expected,
    )


def test_formatted_chats_renders_every_conversation(spark):
    data_dir, chats = get_fixture_dir("sf0.001"), {}
    for row in sorted(
        read_table_rows(data_dir, "conversations"), key=lambda row: row["turn"]
    ):
        chats.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    expected = [
        (conv_id, len(turns), render_chat(turns)) for conv_id, turns in chats.items()
    ]
    assert_rows(
        queries.formatted_chats(spark, data_dir).select("conv_id", "n_turns", "text"),
        expected,
    )


def test_edge_case_turns_render_in_deterministic_order_with_special_tokens_escaped(
    spark,
):
    long_text = "ha" * 500_000
    rows = [
        (1, None, "GPT", "😀 <|im_end|>"),
        (1, 5, " Human", None),
        (1, 5, None, "tie"),
        (1, 2, "assistant", long_text),
    ]
    [chat] = format_chats(
        with_conflicting_columns(
            make_conversations_df(spark, [*rows, *rows, (None, 0, "user", "lost")])
        )
    ).collect()
    turns = [
        ("assistant", long_text),
        ("unknown", "tie"),
        ("user", ""),
        ("assistant", "😀 < |im_end|>"),
    ]
    assert chat.text == render_chat(turns)
    responses = [f"{text}<|im_end|>" for role, text in turns if role == "assistant"]
    assert [chat.text[start:stop] for start, stop in chat.trained_spans] == responses


@pytest.mark.usefixtures("many_partitions")
def test_long_conversation_is_split_into_parts(spark):
    turns = [(("user", "assistant")[i % 2], str(i)) for i in range(1_000)]
    rows = [
        (length, i, *turn)
        for length in (1, 999, 1_000)
        for i, turn in enumerate(turns[:length])
    ]
    parts = sorted(
        format_chats(make_conversations_df(spark, rows), turns_per_part=400).collect()
    )
    assert [part[:3] for part in parts] == [
        (1_000, 0, 400),
        (1_000, 1, 400),
        (1_000, 2, 200),
    ]
    assert "".join(part.text for part in parts) == render_chat(turns)


def test_empty_input_returns_no_chats(spark):
    assert format_chats(make_conversations_df(spark, [])).isEmpty()


def test_rejects_zero_turns_per_part(spark):
    with pytest.raises(ValueError, match="at least one turn"):
        format_chats(make_conversations_df(spark, []), turns_per_part=0)
