"""Validate the records of fetched collections for required keys and unique ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.json_values import integer_at, value_at
from orderloom.operators.keyed import join_dimension
from orderloom.operators.paging import COLLECTION_KEYS
from orderloom.operators.records import missing_keys_expr

MISSING_KEYS = "missing_keys"
DUPLICATE_ID = "duplicate_id"


def inspect_records(records_df: DataFrame) -> DataFrame:
    """Replace the ``record`` column from ``explode_page_records`` with the columns ``find_record_errors`` needs."""
    record = F.col("record")
    return records_df.withColumns(
        {
            "record_id": integer_at(record, "id"),
            "id_json": F.regexp_replace(
                F.to_json(value_at(record, "id")), r"\.0\z", ""
            ),
            MISSING_KEYS: F.nullif(
                missing_keys_expr(F.col("resource_name")), F.lit("")
            ),
        }
    ).drop("record")


def find_record_errors(inspected_df: DataFrame) -> DataFrame:
    """Return one row per record and ``fault``, with its missing keys or the ``first_index`` of its duplicate id.

    Ids are compared as JSON values, so 3 equals 3.0 but not "3". Repeated null ids are duplicates; absent ids are not.
    """
    record_keys = [*COLLECTION_KEYS, "record_index"]
    id_keys = [*COLLECTION_KEYS, "id_json"]
    ids_df = inspected_df.filter("id_json IS NOT NULL").select(
        *record_keys, "record_id", "id_json"
    )
    id_counts_df = ids_df.groupBy(*id_keys).agg(
        F.min("record_index").alias("first_index"), F.count("*").alias("copies")
    )
    duplicates_df = join_dimension(
        ids_df, id_counts_df.filter("copies > 1"), id_keys, "inner"
    ).filter("record_index > first_index")
    incomplete_df = inspected_df.filter(F.isnotnull(MISSING_KEYS))
    return incomplete_df.select(
        *record_keys, F.lit(MISSING_KEYS).alias("fault"), "record_id", MISSING_KEYS
    ).unionByName(
        duplicates_df.select(
            *record_keys, F.lit(DUPLICATE_ID).alias("fault"), "record_id", "first_index"
        ),
        allowMissingColumns=True,
    )
