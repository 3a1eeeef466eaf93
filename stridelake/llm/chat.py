r"""Format conversations for training and parse them back, using only Spark expressions.

Consecutive turns with the same role are merged into one message, delimited by a separator token::

    <|im_start|>user\nfirst<|im_sep|>second<|im_end|>\n<|im_start|>assistant\nanswer<|im_end|>\n

Every special token begins with ``<|``. Text is escaped by inserting a backslash between those two characters, in
addition to any already there. This prevents text from injecting a turn and keeps the escaping reversible.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.expressions import (
    let,
    cumulative_offsets,
    coalesce_empty,
    span,
    extract_span_texts,
)

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Escape text so that it contains no special tokens."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Restore text escaped by `escape`."""
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def format_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = 4096,
) -> DataFrame:
    """Apply the chat template to `turns` (``conv_id``, ``turn``, ``role``, ``text``) with a single shuffle.

    Returns ``conv_id``, ``segment``, ``formatted`` and ``loss_spans``, the code point ranges in ``formatted`` that
    hold text from `trained_roles`. Each range of `turns_per_segment` turn numbers yields one row, so most conversations
    have one. Very long ones are spread across tasks, and their segments concatenated in order parse as the original.

    Null text and roles are treated as empty strings. Turns with a null number come last, in a null segment. Rows with
    duplicate turn numbers are all kept, ordered by role and text. Rows with a null ``conv_id`` form one conversation.
    """
    turn = F.struct(
        "turn",
        coalesce_empty("role").alias("role"),
        coalesce_empty("text").alias("text"),
    )
    segmented_df = turns.select(
        "conv_id",
        F.floor(F.col("turn") / turns_per_segment).alias("segment"),
        turn.alias("turn"),
    )
    grouped_df = segmented_df.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )

    def render(parts: Column) -> Column:
        def build_loss_spans(offsets: Column) -> Column:
            return F.transform(
                parts,
                lambda part, i: F.when(
                    part["is_trained"], span(offsets[i], offsets[i + 1])
                ),
            )

        spans = F.array_compact(
            let(
                cumulative_offsets(
                    F.transform(parts["text"], lambda text: F.length(text))
                ),
                build_loss_spans,
            )
        )
        return F.array(
            F.struct(
                F.array_join(parts["text"], "").alias("formatted"),
                spans.alias("loss_spans"),
            )
        )

    parts = F.flatten(
        F.transform(
            let(F.col("turns"), _merge_adjacent_turns),
            lambda message: _message_parts(message, trained_roles),
        )
    )
    return grouped_df.select("conv_id", "segment", F.inline(let(parts, render)))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into the original ``role`` and ``text`` of each turn."""

    def parse_message(message: Column) -> Column:
        role = F.url_decode(F.substr(message[0], F.lit(len(START) + 1)))
        texts = F.split(message[1], re.escape(SEPARATOR))
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    messages = F.array_remove(F.split(formatted, re.escape(END)), "")
    return F.flatten(
        F.transform(
            messages, lambda message: let(F.split(message, "\n", 2), parse_message)
        )
    )


def extract_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """Unescape and concatenate all text covered by the loss mask, with no separator."""
    return F.array_join(
        F.transform(extract_span_texts(formatted, loss_spans), unescape), ""
    )


def digest_conversations(segments_df: DataFrame) -> DataFrame:
    """Compute per-conversation checksums of `format_conversations` output, for comparison with the input turns.

    ``turns_sha256`` hashes the role, a newline, the text and a newline for each of the ``n_turns`` turns.
    ``loss_sha256`` hashes the ``loss_chars`` code points returned by `extract_trained_text`. Each conversation
    must fit in a single task.
    """
    formatted = F.col("formatted")
    lines = F.transform(
        parse_turns(formatted),
        lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit("")),
    )
    segment_struct = F.struct(
        F.isnull("segment"),
        "segment",
        lines.alias("lines"),
        extract_trained_text(formatted, F.col("loss_spans")).alias("trained"),
    )
    conversations_df = segments_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(segment_struct)).alias("parts"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
    )
    turns = F.flatten("parts.lines")
    trained_text = F.array_join("parts.trained", "")
    return conversations_df.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(trained_text).cast("long").alias("loss_chars"),
        F.sha2(trained_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role. The accumulator holds only message end indices, never the text."""

    def collect_end_index(ends: Column, i: Column) -> Column:
        is_same_role = F.get(turns, i)["role"] == turns[i - 1]["role"]
        return F.when(is_same_role, ends).otherwise(F.array_append(ends, i))

    def build_message(start: Column, end: Column) -> Column:
        texts = F.slice(turns, start + 1, end - start)["text"]
        return F.struct(turns[start]["role"].alias("role"), texts.alias("texts"))

    return let(
        F.aggregate(
            F.sequence(F.lit(1), F.size(turns)),
            F.array().cast("array<int>"),
            collect_end_index,
        ),
        lambda ends: F.transform(
            ends,
            lambda end, i: build_message(F.coalesce(F.get(ends, i - 1), F.lit(0)), end),
        ),
    )


def _message_parts(message: Column, trained_roles: Sequence[str]) -> Column:
    """Render a message as special token and text parts. The role is URL-encoded, a no-op for standard roles."""

    def build_part(text: Column, is_trained: Column) -> Column:
        return F.struct(text.alias("text"), is_trained.alias("is_trained"))

    header = F.concat(F.lit(START), F.url_encode(message["role"]), F.lit("\n"))
    parts = F.transform(
        message["texts"],
        lambda text, i: F.array(
            build_part(F.when(i == 0, header).otherwise(SEPARATOR), F.lit(False)),
            build_part(escape(text), message["role"].isin(*trained_roles)),
        ),
    )
    return F.concat(F.flatten(parts), F.array(build_part(F.lit(END), F.lit(False))))
