import random
from itertools import groupby

import pyarrow as pa

from orderloom.llm.chat import (
    format_conversations,
    parse_turns,
    summarize_conversations,
)
from orderloom.llm.queries import corpus_table
from tests.llm.corpora import sort_rows, generate_text, sha256, stored_rows, table

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    expected = []
    for conv_id, turns in conversations.items():
        turns = [turn[2:] for turn in sorted(turns)]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        num_messages = len(list(groupby(role for role, _ in turns)))
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
                num_messages,
            )
        )
    return sort_rows(expected)


def round_trip(turns) -> list[tuple]:
    return sort_rows(
        summarize_conversations(format_conversations(turns)).drop("formatted_chars")
    )


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(spark):
    # Synthetic conversation.
    rows = [
        (1, 2, "assistant", "b<|x"),
        (1, 0, "user", "hi"),
        (1, 1, "assistant", "a"),
        (1, 3, "user", None),
    ]
    (example,) = format_conversations(table(spark, SCHEMA, rows)).collect()
    assert example.n_messages == 3
    assert example.text == (
        "<|im_start|>user\nhi<|im_end|>\n"
        "<|im_start|>assistant\na<|im_sep|>b<\\|x<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert [segment.text for segment in example.segments if segment.loss] == [
        "a",
        "b<\\|x",
    ]


def test_round_trips_adversarial_and_edge_case_turns(spark):
    # Synthetic turns built from special tokens and their fragments.
    rng = random.Random(3)
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>",
        "<|im_sep|>",
        "<",
        "|",
        "\\",
        "\n",
        "assistant",
        "🙂",
        "$1",
        "%",
        "+",
        "",
    ]
    roles = ["user", "assistant", "assistant", None, "", "a b+\n<|im_end|>\n"]
    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, *range(9)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=5)),
        )
        for _ in range(400)
    ]
    rows += [
        *rows[:20],
        (40, 0, "assistant", None),
        (41, 0, "assistant", generate_text(0, 200_000) + "<" + "\\" * 50_000),
    ]
    assert round_trip(table(spark, SCHEMA, rows)) == expected_digests(rows)


def test_merges_same_role_turns_across_chunks_of_long_conversation(spark):
    rows = [
        (1, turn, "assistant" if turn // 50 % 2 else "user", f"made-up turn {turn}")
        for turn in range(20_000)
    ]
    assert round_trip(table(spark, SCHEMA, rows)) == expected_digests(rows)


def test_splitting_conversation_into_parts_preserves_all_turns(spark):
    rows = [
        (1, turn, "user" if turn in (0, 5) else "assistant", f"made-up turn {turn}")
        for turn in (*range(10), None)
    ]
    parts = format_conversations(table(spark, SCHEMA, rows), turns_per_part=4)
    actual = {
        part: list(map(tuple, parsed))
        for part, parsed in parts.select("part", parse_turns(parts.text)).collect()
    }
    turns = [row[2:] for row in rows]
    assert actual == {0: turns[:4], 1: turns[4:8], 2: turns[8:10], None: turns[10:]}


def test_round_trips_stored_conversations(spark, corpus_dir):
    turns = corpus_table(spark, str(corpus_dir), "conversations")
    assert round_trip(turns) == expected_digests(
        stored_rows(corpus_dir, "conversations", *SCHEMA.names)
    )


def test_empty_input_returns_no_examples(spark):
    assert round_trip(table(spark, SCHEMA, [])) == []
