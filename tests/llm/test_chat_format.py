"""Tests for chat formatting. All conversations are synthetic."""

import itertools
import random
import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, spark_partition_id

from keepsight.core.runtime import create_local_dataframe
from keepsight.llm import chat_format
from keepsight.llm.chat_format import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    Role,
    check_turn_order,
    format_conversations,
    format_turns,
    extract_loss_text,
    parse_turns,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_by_key

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "stranger"}


def turns(spark, rows):
    return create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def decode_conversations(formatted_df):
    decoded_columns = {
        "turns": parse_turns(col("text")),
        "learned": extract_loss_text(col("segments")),
    }
    return collect_by_key(formatted_df.withColumns(decoded_columns), "conv_id")


def test_loss_mask_includes_only_assistant_text(spark, assert_native):
    formatted_df = format_conversations(
        turns(spark, [(1, 9, "assistant", "a</s>\\"), (1, 2, "user", "Hi")])
    )
    (row,) = formatted_df.collect()
    assert row.text == r"[INST]Hi[/INST]<s>a<\/s>\\</s>"
    assert [segment.loss for segment in row.segments] == [
        False,
        False,
        False,
        False,
        True,
        False,
    ]
    assert (row.end_state, row.valid, row.complete) == ("answered", True, True)
    assert_native(formatted_df)


def test_texts_and_roles_containing_template_markers_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *INSTRUCTION_TEMPLATE.markers,
        *"\\\\<>[]/\n\r$é \U0001f680",
        "INST",
        "s",
        "[\\INST]",
        "<<SYS",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = {
        key: [
            (rng.choice([*ROLES.values(), random_text()]), random_text())
            for _ in range(5)
        ]
        for key in range(300)
    }
    rows = [
        (key, index, *turn)
        for key, messages in conversations.items()
        for index, turn in enumerate(messages)
    ]
    actual = decode_conversations(
        format_conversations(turns(spark, rng.sample(rows, len(rows))))
    )
    assert {key: row.turns for key, row in actual.items()} == conversations
    for key, messages in conversations.items():
        assert actual[key].learned == "".join(
            text for role, text in messages if role == "assistant"
        )


def test_state_machine_accepts_exactly_the_valid_turn_orders_across_chunks(
    spark, monkeypatch
):
    monkeypatch.setattr(chat_format, "_TURNS_PER_PIECE", 2)
    orders = [
        "".join(order)
        for length in range(1, 6)
        for order in itertools.product(ROLES, repeat=length)
    ]
    rows = [
        (key, index - 3, ROLES[role], "")
        for key, order in enumerate(orders)
        for index, role in enumerate(order)
    ]
    actual = collect_by_key(check_turn_order(turns(spark, rows)), "conv_id")
    for key, order in enumerate(orders):
        matches = [
            bool(re.fullmatch("s?ua((u|t+)a)*", order + suffix))
            for suffix in ("", "a", "ua")
        ]
        assert (actual[key].complete, actual[key].valid) == (
            matches[0],
            any(matches),
        ), order


def test_edge_case_turns_are_preserved_in_deterministic_order(spark):
    long_text = "long </s> " * 100_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", None),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, 0, None, ""),
        (None, 1, "assistant", long_text),
        (None, 0, "user", "q"),
    ]
    actual = decode_conversations(
        format_conversations(with_conflicting_columns(turns(spark, rows)))
    )
    assert {key: (row.turns, row.valid) for key, row in actual.items()} == {
        1: ([("user", ""), ("assistant", "last")], True),
        2: ([("", ""), ("user", "a"), ("user", "a"), ("user", "b")], False),
        None: ([("user", "q"), ("assistant", long_text)], True),
    }


def test_long_conversation_is_split_across_partitions(
    spark, as_if_large, assert_native
):
    skewed_df = spark.range(0, 30_000, 1, 12).selectExpr(
        "7L AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "string(id) AS text",
    )
    formatted_df = format_turns(skewed_df)
    sizes = [
        count
        for _, count in formatted_df.filter("complete")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(sizes) == 30_000 and max(sizes) <= 15_000
    assert_native(formatted_df)


def test_custom_template_can_include_end_marker_in_loss(spark):
    template = ChatTemplate(
        roles={
            "user": Role("<|user|>", "<|end|>"),
            "bot": Role("<|bot|>", "<|end|>", loss=True, closing_loss=True),
        },
        transitions={"idle": {"bot": "greeted"}, "greeted": {"user": "idle"}},
        final_states=("greeted",),
    )
    formatted_df = format_conversations(
        turns(spark, [(1, 0, "bot", "Hi"), (1, 1, "user", "<|end|>")]), template
    )
    (row,) = formatted_df.select(
        extract_loss_text(col("segments")),
        parse_turns(col("text"), template),
        "end_state",
    ).collect()
    assert row == ("Hi<|end|>", [("bot", "Hi"), ("user", "<|end|>")], "idle")


def test_rejects_invalid_templates():
    with pytest.raises(ValueError, match="told apart"):
        replace(INSTRUCTION_TEMPLATE, unknown_markers=("[INST]:", "[SAYS]", "[/ROLE]"))
    with pytest.raises(ValueError, match="lacks"):
        replace(INSTRUCTION_TEMPLATE, final_states=("nowhere",))


def test_handles_empty_input(spark):
    assert (
        format_conversations(turns(spark, [])).collect()
        == format_turns(turns(spark, [])).collect()
        == []
    )
