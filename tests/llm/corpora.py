"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
import random
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names the operators use internally, added to test inputs to catch name collisions.
COLLIDING_COLUMN_NAMES = (
    *(
        "_id",
        "_variant",
        "row",
        "rest",
        "place",
        "position",
        "term",
        "size",
        "copies",
        "start",
        "score",
        "rank",
    ),
    *(
        "fingerprint",
        "host",
        "path",
        "rule",
        "digest",
        "payload",
        "turns",
        "vector",
        "held_out",
        "found",
        "a.b",
    ),
)

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (id, text) rows covering nulls, blanks, duplicates, extreme ids and one very long text."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (903, "Ünï ÇÖDÉ \u00a0 漢字 🙂 \x00 İı ǅ"),
        (None, generate_text(904, 40)),
        (None, None),
        (905, generate_text(905, 40)),
        (905, generate_text(905, 40)),
        (906, generate_text(906, 30)),
        (906, generate_text(907, 30)),
        (-(2**63), "one"),
        (2**63 - 1, "two words"),
        (908, generate_text(908, 200_000)),
    ]


def table(spark: SparkSession, schema: pa.Schema, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame, padding short rows with nulls and adding extra columns with colliding names."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    extra_cols = (
        F.lit("extra").alias(name)
        for name in COLLIDING_COLUMN_NAMES
        if name not in schema.names
    )
    return spark.createDataFrame(arrow_table).select("*", *extra_cols)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, DOCUMENT_SCHEMA, rows)


def stored_rows(data_dir: Path, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(data_dir / f"{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_ASCII)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples, sorted deterministically by content."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)
