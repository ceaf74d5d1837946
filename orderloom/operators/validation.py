"""Fail-fast input checks, and row-level validation that separates invalid rows with their rejection reasons."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from orderloom.errors import InvalidInputError, RejectedRowsError

REASONS = "reasons"


class ValidationResult(NamedTuple):
    """Accepted and rejected rows. Each input row is in exactly one; rejected rows have a ``reasons`` array."""

    accepted: DataFrame
    rejected: DataFrame


def rejection_reasons(error_conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of the error conditions that are true."""
    return F.concat(
        *(
            F.when(condition, F.array(F.lit(name))).otherwise(F.array())
            for name, condition in error_conditions.items()
        )
    )


def has_any_error(error_conditions: Mapping[str, Column]) -> Column:
    """Return whether any error condition is true, treating null as false."""
    return reduce(operator.or_, error_conditions.values()).eqNullSafe(True)


def validate_rows(
    df: DataFrame, error_conditions: Mapping[str, Column]
) -> ValidationResult:
    """Split rows into accepted and rejected, rejecting those that match any error condition."""
    is_invalid = has_any_error(error_conditions)
    return ValidationResult(
        df.filter(~is_invalid),
        df.filter(is_invalid).withColumn(REASONS, rejection_reasons(error_conditions)),
    )


def require_non_empty(df: DataFrame, label: str) -> None:
    """Raise ``InvalidInputError`` if the input is empty."""
    if df.isEmpty():
        raise InvalidInputError(f"{label} holds no records.")


def require_columns(
    actual_cols: Iterable[str], required_cols: Iterable[str], label: str
) -> None:
    """Raise ``InvalidInputError`` if any required column is missing."""
    missing_cols = sorted(set(required_cols) - set(actual_cols))
    if missing_cols:
        raise InvalidInputError(
            f"{label} lacks required columns: {', '.join(missing_cols)}."
        )


def iter_column_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    """Yield the dotted path of every field in a schema, including fields nested in structs and arrays."""
    if isinstance(data_type, ArrayType):
        yield from iter_column_paths(data_type.elementType, prefix)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield prefix + field.name
            yield from iter_column_paths(field.dataType, f"{prefix}{field.name}.")


def raise_if_rejected(rejected_df: DataFrame, label: str, id_col: str) -> None:
    """Raise ``RejectedRowsError`` if any row was rejected, reporting a count and an example id per reason."""
    by_reason = rejected_df.select(F.explode(REASONS).alias("reason"), id_col).groupBy(
        "reason"
    )
    reason_counts = sorted(by_reason.agg(F.count("*"), F.min(id_col)).collect())
    if reason_counts:
        summary = "; ".join(
            f"{count} x {reason} (such as {id_col} {example_id})"
            for reason, count, example_id in reason_counts
        )
        raise RejectedRowsError(f"Rejected {label}: {summary}.")
