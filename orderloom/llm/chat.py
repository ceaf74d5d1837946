"""Format conversation turns as chat-template text with a loss mask, using only Spark expressions.

A message consists of ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Consecutive turns
with the same role are merged into one message, separated by ``<|im_sep|>``. Every ``<|`` in the text is escaped
with a backslash between the two characters, which prevents special token injection and is reversible.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.corpus import text_or_empty

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

# F.aggregate copies its accumulator at every step, so long conversations are folded in chunks of this many turns.
_TURNS_PER_FOLD = 64


def escape(text: Column) -> Column:
    """Insert a backslash between ``<`` and ``|``, including where they are already separated only by backslashes."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Remove the backslashes added by ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Build one training example per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``n_messages``, the formatted ``text``, and the same text split into ``segments``
    with ``text`` and ``loss`` fields. The loss mask covers exactly the text of the turns from ``loss_roles``.

    Null texts and roles become empty strings, and roles are percent-encoded. Null turn numbers sort last; ties
    are broken by role, then text. Duplicate rows are kept as repeated turns, and rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and empty input produces empty output.

    Each example is a single row, so it must fit in one task. Use ``turns_per_part`` to split larger conversations:
    each range of that many turn numbers becomes a separate example, numbered by ``part``. Null turns get a null part.
    """
    if turns_per_part is not None and turns_per_part < 1:
        raise ValueError("A part has at least one turn.")
    part_cols = (
        {"part": F.expr(f"bigint(turn) DIV {turns_per_part}")} if turns_per_part else {}
    )
    keys = ["conv_id", *part_cols]
    turn = F.struct(
        F.col("turn").isNull().alias("is_unplaced"),
        F.col("turn").cast("long").alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    ordered = (
        turns.withColumns(part_cols)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    )
    merged = ordered.select(
        *keys, _merge_adjacent_turns(F.col("turns")).alias("messages")
    )
    messages = F.col("messages")
    rendered = merged.select(
        *keys,
        F.size(F.filter(messages, lambda _, i: ~_is_continuation(messages, i)))
        .cast("long")
        .alias("n_messages"),
        _render_segments(messages, loss_roles).alias("segments"),
    )
    return rendered.select(
        *keys, "n_messages", F.array_join("segments.text", "").alias("text"), "segments"
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns within each chunk into structs of ``role`` and ``texts``."""

    def add_turn(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        extended = last.withField("texts", F.array_append(last.texts, turn.text))
        new_message = F.struct(
            turn.role.alias("role"), F.array(turn.text).alias("texts")
        )
        return F.when(
            last.role == turn.role,
            F.array_append(F.slice(messages, 1, F.size(messages) - 1), extended),
        ).otherwise(F.array_append(messages, new_message))

    def fold_chunk(start: Column) -> Column:
        empty_messages = F.array().cast(
            "array<struct<role: string, texts: array<string>>>"
        )
        return F.aggregate(
            F.slice(turns, start, _TURNS_PER_FOLD), empty_messages, add_turn
        )

    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size(turns), F.lit(_TURNS_PER_FOLD)), fold_chunk
        )
    )


def _is_continuation(messages: Column, index: Column) -> Column:
    """Check whether the message at ``index`` continues the last message of the previous chunk."""
    return F.get(messages, index - 1).role.eqNullSafe(F.get(messages, index).role)


def _render_segments(messages: Column, loss_roles: Sequence[str]) -> Column:
    def make_segment(text: Column, loss: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(loss).alias("loss"))

    def render_message(message: Column, index: Column) -> Column:
        header = F.concat(
            F.when(index > 0, END + START).otherwise(START),
            F.url_encode(message.role),
            F.lit("\n"),
        )

        def render_turn(text: Column, turn_index: Column) -> Column:
            prefix = F.when(
                (turn_index > 0) | _is_continuation(messages, index), SEPARATOR
            ).otherwise(header)
            return F.array(
                make_segment(prefix),
                make_segment(escape(text), message.role.isin(*loss_roles)),
            )

        return F.flatten(F.transform(message.texts, render_turn))

    return F.array_append(
        F.flatten(F.transform(messages, render_message)), make_segment(F.lit(END))
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into its unmerged turns, as an array of ``role`` and ``text`` structs."""

    def parse_message(message: Column) -> Column:
        role = F.url_decode(F.substring_index(message, "\n", 1))
        body = F.substr(message, F.instr(message, "\n") + 1)
        return F.transform(
            F.split(body, re.escape(SEPARATOR)),
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    messages = F.array_remove(
        F.split(formatted, f"{re.escape(START)}|{re.escape(END)}"), ""
    )
    return F.flatten(F.transform(messages, parse_message))


def summarize_conversations(examples: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests of each formatted conversation, for validation against its source.

    ``turns_sha256`` covers each turn's role and text, both followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text selected by the loss mask.
    """
    loss_texts = F.transform(
        F.filter("segments", lambda segment: segment.loss),
        lambda segment: unescape(segment.text),
    )
    parsed = examples.select(
        "conv_id",
        "n_messages",
        parse_turns(F.col("text")).alias("turns"),
        F.array_join(loss_texts, "").alias("learned"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_messages",
    )
