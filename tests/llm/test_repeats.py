import random
import re

import numpy as np
import pytest

from orderloom.llm.queries import repeated_text
from orderloom.llm.repeats import remove_repeats
from orderloom.llm.suffixes import bucket_pointers
from tests.llm.corpora import (
    sort_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    sha256,
    stored_rows,
)


def brute_force_remove_repeats(rows: list[tuple], window: int) -> list[tuple]:
    """Return each row's ID, byte length, removed spans and retained bytes, using a set of all windows to find repeats."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        is_removed = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                is_removed[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", is_removed)]
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            bytes(b for b, is_repeat in zip(data, is_removed) if not is_repeat),
        )
    return sort_rows(results[row] for row in rows)


def removed(spark, rows: list[tuple], **kwargs) -> list[tuple]:
    result = remove_repeats(documents(spark, rows), **kwargs).collect()
    return sort_rows(
        (
            row.doc_id,
            row.n_bytes,
            [tuple(span) for span in row.removed],
            bytes(row.kept),
        )
        for row in result
    )


@pytest.mark.parametrize("depth", [8, 9, 21, 100])
def test_bucket_pointers_sort_suffixes_to_exact_depth(depth):
    rng = random.Random(depth)
    text = b"".join(rng.choices([b"a" * 40, b"ab" * 30, b"b", b"\0", b"\xff"], k=200))
    pointers = bucket_pointers(np.frombuffer(text, np.uint8), depth).tolist()
    buckets = sorted(
        {
            (text[start : start + depth], pointers[start])
            for start in range(len(text) - depth + 1)
        }
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(buckets, buckets[1:]))


def test_repeat_must_span_a_full_window_within_one_document(spark):
    text = generate_text(1, 60, "abcdefgh")[:200]
    rows = [
        (1, text[:100]),
        (2, text[100:]),
        (3, f"<{text[:99]}>"),
        (4, f"({text[:100]})"),
        (5, text[50:150]),
    ]
    assert [spans for _, _, spans, _ in removed(spark, rows)] == [
        [],
        [],
        [],
        [(1, 101)],
        [],
    ]


def test_edge_case_periodic_and_long_texts_match_brute_force(spark, many_partitions):
    rows = [
        *make_edge_case_rows(),
        (1, "a" * 300_000),
        (2, "ab " * 999),
        (3, "é" * 51),
        (4, generate_text(904, 40)),
    ]
    rows.append((909, generate_text(908, 30_000)[7:]))
    assert removed(spark, rows) == brute_force_remove_repeats(rows, 100)


def test_removes_repeats_within_a_document(spark):
    rows = [
        (
            n,
            (generate_text(n, 60, "abcdefghijklmnop")[: n // 3] * 200)[
                : 99 + n // 3 + n % 3
            ],
        )
        for n in range(3, 500)
    ]
    assert removed(spark, rows) == brute_force_remove_repeats(rows, 100)


@pytest.mark.parametrize("window", [8, 100])
def test_splitting_skewed_anchors_does_not_change_result(spark, window):
    line = generate_text(1, 14)
    passage = generate_text(2, 40)
    rows = [
        (
            n,
            f"{generate_text(n, 20, 'ab')} {line} {generate_text(-n, 9)} {passage[: 90 + n % 60]}{n}",
        )
        for n in range(10, 250)
    ]
    rows += [(n, passage) for n in range(300, 400)]
    assert removed(
        spark, rows, window=window, crowd_bytes=1000
    ) == brute_force_remove_repeats(rows, window)


def test_repeated_text_matches_brute_force_on_stored_documents(spark, corpus_dir):
    expected = brute_force_remove_repeats(
        stored_rows(corpus_dir, "documents", "doc_id", "text"), 100
    )
    assert any(spans for _, _, spans, _ in expected)
    assert sort_rows(repeated_text(spark, str(corpus_dir))) == sort_rows(
        (doc_id, size, size - len(retained), len(spans), sha256(retained))
        for doc_id, size, spans, retained in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert removed(spark, []) == []
