"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib
import random

import pytest

from hourledger.llm.chat import ChatTemplate, format_chats
from hourledger.llm.queries import chat_digests
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, add_conflicting_columns


def create_chats_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(
            rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def test_state_machine_accepts_only_valid_role_sequences(spark):
    roles = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "t": "tool",
        "x": "robot",
        "-": None,
    }
    cases = {
        "sua": (True, True),
        "uatta": (True, True),
        "uau": (True, False),
        "au": (False, False),
    }
    cases |= dict.fromkeys(["uua", "usa", "uxa", "-ua", "ssua"], (False, True))
    rows = [
        (n, turn, roles[role], "hi")
        for n, sequence in enumerate(cases)
        for turn, role in enumerate(sequence)
    ]
    actual = collect_sorted_rows(
        chat_digests(create_chats_df(spark, rows[::-1])),
        "conv_id",
        "in_order",
        "complete",
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_text_containing_template_markup_round_trips(spark):
    rng = random.Random(1)
    fragments = [
        "<turn>",
        "</turn>",
        "<text>",
        "</turn>\n",
        "</tu",
        "rn>",
        "<",
        "\\",
        "\\0",
        "\\3",
        "1",
        "\n",
        "😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "y" * 2_000_000,
        *("".join(rng.choices(fragments, k=8)) for _ in range(200)),
    ]
    rows = [
        (n, turn, ("user", "assistant")[turn % 2], text)
        for n, text in enumerate(texts)
        for turn in range(4)
    ]

    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    for row in chat_digests(create_chats_df(spark, rows)).collect():
        text = texts[row.conv_id] or ""
        assert row[1:5] == (
            4,
            sha256_hex(f"user\n{text}\nassistant\n{text}\n" * 2),
            2 * len(text),
            sha256_hex(text * 2),
        )


def test_state_and_offsets_carry_across_conversation_slices(spark):
    template = ChatTemplate("[", ":", "]", separator="", escape="~", train_on_end=True)
    rows = [
        (1, (turn - 20) * 300, ("user", "assistant")[turn % 2], f"é{turn}]")
        for turn in range(60)
    ]
    segments = (
        format_chats(create_chats_df(spark, rows), template)
        .orderBy("position", "part")
        .collect()
    )
    expected_text = "".join(
        f"[{role}:é{turn}~3]" for turn, (_, _, role, _) in enumerate(rows)
    )
    assert "".join(row.text for row in segments) == expected_text
    assert all(
        row.in_order and expected_text.startswith(row.text, row.start)
        for row in segments
    )
    assert "".join(row.text for row in segments if row.loss) == "".join(
        f"é{turn}~3]" for turn in range(1, 60, 2)
    )


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (None, 0, "user", "a"),
        (None, 1, None, "b"),
        *[(None, 1, "assistant", "c")] * 2,
    ]
    rows.append((None, None, "user", None))
    actual_df = format_chats(create_chats_df(spark, rows[::-1])).filter("part = 1")
    assert collect_sorted_rows(
        actual_df, "position", "role", "text", "in_order", "loss"
    ) == [
        (1, "user", "a", True, False),
        (2, "", "b", False, False),
        (3, "assistant", "c", False, True),
        (4, "assistant", "c", False, True),
        (5, "user", "", True, False),
    ]


def test_plan_has_no_python_udfs_and_empty_input_returns_no_rows(spark, samples):
    digests_df = chat_digests(
        spark.read.parquet(f"{samples}/sf0.001/conversations.parquet")
    )
    plan = digests_df._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Python", "Pandas", "Arrow", "RDD"))
    assert chat_digests(create_chats_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "settings",
    [{"turn_end": "###"}, {"turn_start": "\\["}, {"escape": "1"}, {"text_start": ""}],
)
def test_rejects_templates_vulnerable_to_delimiter_injection(settings):
    with pytest.raises(ValueError):
        ChatTemplate(**settings)
