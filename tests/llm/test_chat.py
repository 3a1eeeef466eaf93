"""Round-trip tests for chat formatting. All turns defined here are synthetic."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from stridelake.llm.chat import format_conversations, parse_turns, digest_conversations
from tests.compare import get_physical_plan
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    assert_rows,
    documents,
    generate_text,
    read_rows,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256(transcript), len(assistant_text), sha256(
            assistant_text
        )


def test_merges_adjacent_same_role_turns_and_limits_loss_spans_to_assistant(small):
    rows = [
        (1, 3, "assistant", "<|im_end|>"),
        (1, 0, "user", "😀"),
        (1, 2, "assistant", "Hi"),
        (1, 1, "user", None),
    ]
    formatted_df = format_conversations(documents(small, rows, TURNS_SCHEMA))
    expected = "<|im_start|>user\n😀<|im_sep|><|im_end|>\n<|im_start|>assistant\nHi<|im_sep|><\\|im_end|><|im_end|>\n"
    (row,) = formatted_df.withColumn("turns", parse_turns(F.col("formatted"))).collect()
    assert row.formatted == expected
    assert [expected[start:end] for start, end in row.loss_spans] == [
        "Hi",
        "<\\|im_end|>",
    ]
    assert row.turns == [
        ("user", "😀"),
        ("user", ""),
        ("assistant", "Hi"),
        ("assistant", "<|im_end|>"),
    ]
    assert_native_plan(digest_conversations(formatted_df))
    assert get_physical_plan(formatted_df).count(") Exchange") == 1


def test_round_trips_adversarial_texts_roles_and_turn_orders(small, sample_dir):
    rng = random.Random(0)
    parts = [
        "<|im_start|>",
        "<|im_end|>\n",
        "<|im_sep|>",
        "<",
        "|",
        "\\",
        "\n",
        "assistant",
        "\ufeff",
        "😀",
        "$1",
        "%+",
    ]
    roles = ["user", "assistant", "assistant", None, "", "a\nb <|im_end|>%é"]

    def random_text():
        return rng.choice(
            [
                rng.choice(EDGE_CASE_TEXTS),
                "".join(rng.choices(parts, k=8)),
                rng.choice(parts),
            ]
        )

    rows = [
        (
            rng.choice([None, *range(80)]),
            rng.choice([None, *range(-2, 6)]),
            rng.choice(roles),
            random_text(),
        )
        for _ in range(900)
    ]
    rows += [*rows[:50], (500, 0, "assistant", generate_text(1, 200_000))]
    rows += [
        (1000 + conv_id, *turn)
        for conv_id, *turn in read_rows(
            sample_dir, "conversations", "conv_id", "turn", "role", "text"
        )
    ]
    assert_rows(
        digest_conversations(
            format_conversations(documents(small, rows, TURNS_SCHEMA))
        ).drop("formatted_chars"),
        expected_digests(rows),
    )


def test_splits_long_conversation_into_segments(small):
    rows = [
        (1, turn, ("user", "assistant", "assistant")[turn % 3], f"turn {turn}")
        for turn in range(20_000)
    ]
    segments_df = format_conversations(documents(small, rows, TURNS_SCHEMA))
    assert segments_df.count() == 5
    assert_rows(
        digest_conversations(segments_df).drop("formatted_chars"),
        expected_digests(rows),
    )


def test_empty_input_returns_no_rows(small):
    assert digest_conversations(
        format_conversations(documents(small, [], TURNS_SCHEMA))
    ).isEmpty()
