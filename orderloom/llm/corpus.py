"""Shared Spark helpers for corpus operators: row keys, case folding and size-limited broadcast joins."""

from __future__ import annotations

import string
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.keyed import top_n_per_key
from orderloom.session import ScratchSpace, changed_settings

ROW_KEY = ["_id", "_variant"]
ROW_KEY_SCHEMA = "_id long, _variant long"

MAX_BROADCAST_BYTES = 32 << 20

_MAX_ID = 2**63 - 1
_BYTES_PER_FIELD = 16


def row_key(*extra_cols: Column) -> list[Column]:
    """Build a non-null, two-column key that identifies documents even when ``doc_id`` is null or duplicated.

    Keys sort in ``doc_id`` order, nulls last. Rows with the same id, text and ``extra_cols`` share a key.
    """
    doc_id = F.col("doc_id").cast("long")
    content_hash = F.shiftrightunsigned(F.xxhash64(text_bytes(), *extra_cols), 1)
    variant = F.when(doc_id.isNull(), content_hash).otherwise(
        F.bitwise_not(content_hash)
    )
    return [F.coalesce(doc_id, F.lit(_MAX_ID)).alias("_id"), variant.alias("_variant")]


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def text_bytes(col_name: str = "text") -> Column:
    """Encode a text column as UTF-8, replacing null with empty bytes."""
    return text_or_empty(col_name).cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. ASCII-only strings use Spark's much faster ``lower``."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def deduplicate_by_row_key(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Deterministically keep one row per row key, returning the key and the full row as a ``row`` struct."""
    keyed_docs = docs.select(*row_key(*extra_cols), F.struct("*").alias("row"))
    metadata_hash = F.xxhash64(F.to_json(F.col("row").dropFields("text")))
    return top_n_per_key(
        keyed_docs.withColumn("rest", metadata_hash), ROW_KEY, ["rest"], 1
    ).select(*ROW_KEY, "row")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame of numbers and strings if its estimated size is small enough."""
    string_sizes = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    size_bytes = df.agg(
        F.sum(sum(string_sizes, F.lit(_BYTES_PER_FIELD * len(df.columns))))
    ).first()[0]
    return F.broadcast(df) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else df


@contextmanager
def working_space(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a ``ScratchSpace``, with Spark set to use small Arrow batches and delete shuffle files after each query."""
    conf_overrides = {
        "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    with changed_settings(spark, conf_overrides), ScratchSpace(spark) as scratch:
        yield scratch
