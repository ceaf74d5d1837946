"""Generic data quality checks for typed input tables."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from orderloom.functions.money import finite
from orderloom.operators.keyed import join_dimension, find_duplicate_keys
from orderloom.schemas import DOUBLE
from orderloom.session import materialize


def duplicate_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Find duplicate ids, with their row count (``copies``) and distinct record count (``versions``).

    Ids are counted first, so only rows with duplicate ids need a full comparison.
    """
    duplicates = join_dimension(
        df, materialize(find_duplicate_keys(df, [id_column])), [id_column], "left_semi"
    )
    versions = duplicates.groupBy(*(name for name in df.columns if name != "seq")).agg(
        F.count("*").alias("copies"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return versions.groupBy(F.col(id_column).alias("record_id")).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Count the non-missing values of each column, including nested struct fields, in a single pass.

    Null, NaN, infinity and empty arrays count as missing. The ``finding`` column distinguishes an
    empty table from a column with no values.
    """
    presence_checks = dict(_iter_presence_checks(df.schema))
    counts = (
        F.struct(F.lit(name), F.count_if(condition))
        for name, condition in presence_checks.items()
    )
    summary = df.agg(F.count("*").alias("row_count"), F.array(*counts).alias("counts"))
    finding = (
        F.when(F.col("row_count") == 0, "empty_input")
        .when(F.col("with_value") == 0, "missing_column")
        .when(F.col("with_value") < F.col("row_count"), "sparse")
        .otherwise("complete")
    )
    profile = summary.select(
        F.inline("counts").alias("column_name", "with_value"), "row_count"
    )
    return profile.withColumn("finding", finding)


def _iter_presence_checks(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, Column]]:
    for field in schema:
        name = prefix + field.name
        if isinstance(field.dataType, StructType):
            yield from _iter_presence_checks(field.dataType, f"{name}.")
        elif isinstance(field.dataType, ArrayType):
            yield name, F.array_size(name) > 0
        else:
            yield name, F.isnotnull(
                finite(F.col(name)) if field.dataType == DOUBLE else name
            )
