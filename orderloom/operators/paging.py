"""Reconstruct paginated collections from a request log with one row per attempt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.json_documents import read_object
from orderloom.functions.json_values import as_integer, element_json
from orderloom.operators.chains import find_reachable_offsets
from orderloom.operators.keyed import first_per_key, join_dimension
from orderloom.session import materialize

COLLECTION_KEYS = ["run_id", "resource_name"]
PAGE_KEYS = [*COLLECTION_KEYS, "page_skip"]

# Retryable HTTP statuses. Network errors have a null status and are also retryable.
TRANSIENT_STATUSES = (429, 500, 502, 503, 504)
OK, THROTTLED = 200, 429
MAX_ATTEMPTS = 4


def is_transient(status: Column) -> Column:
    """Return whether an attempt failed with a retryable error."""
    return status.isNull() | status.isin(*TRANSIENT_STATUSES)


def get_final_attempts(
    responses_df: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return each page's first non-transient attempt, or its last attempt if all were transient."""
    attempt = F.col("attempt")
    priority = F.when(
        is_transient(F.col("http_status")), 2 * max_attempts + 1 - attempt
    ).otherwise(attempt)
    return first_per_key(
        responses_df.filter(attempt.between(1, max_attempts)), PAGE_KEYS, priority
    )


def resolve_page_chains(
    responses_df: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return the pages reached by paginating each collection, with their ``length`` or failure ``cause``.

    Pagination starts at offset 0 and advances by the number of records received, until a page is empty
    or fails, or the offset reaches the first page's total. Only page sizes are shuffled, not bodies.
    """
    attempts_df = materialize(
        get_final_attempts(summarize_pages(responses_df), max_attempts)
    )
    totals_df = attempts_df.filter("page_skip = 0").select(
        *COLLECTION_KEYS, F.coalesce("total", "length").alias("end")
    )
    edges_df = attempts_df.filter("length > 0").selectExpr(
        *COLLECTION_KEYS, "page_skip AS start", "page_skip + length AS target"
    )
    in_range_edges_df = join_dimension(
        edges_df, totals_df, COLLECTION_KEYS, "inner"
    ).filter("target < `end`")
    max_offset = attempts_df.agg(F.max("page_skip")).first()[0] or 0

    first_pages_df = (
        attempts_df.select(*COLLECTION_KEYS)
        .distinct()
        .withColumn("offset", F.lit(0).cast("bigint"))
    )
    reachable_df = first_pages_df.unionByName(
        find_reachable_offsets(in_range_edges_df, COLLECTION_KEYS, max_offset)
    )
    pages_df = reachable_df.withColumnRenamed("offset", "page_skip").join(
        attempts_df, PAGE_KEYS, "left"
    )
    cause = F.when(F.isnull("attempt"), "no_response").otherwise(F.col("cause"))
    return materialize(
        pages_df.select(
            *PAGE_KEYS,
            "attempt",
            "fetched_at",
            "http_status",
            "length",
            cause.alias("cause"),
        )
    )


def find_failed_pages(chains_df: DataFrame) -> DataFrame:
    """Return the failed page and failure cause for each collection that could not be read."""
    return chains_df.filter("cause IS NOT NULL").select(
        *PAGE_KEYS, "http_status", "cause"
    )


def get_page_bodies(responses_df: DataFrame, chains_df: DataFrame) -> DataFrame:
    """Return the ``body_text`` of every non-empty page in the fully fetched collections."""
    complete_df = join_dimension(
        chains_df.filter("length > 0"),
        find_failed_pages(chains_df).select(*COLLECTION_KEYS),
        COLLECTION_KEYS,
        "left_anti",
    )
    request_keys = [*PAGE_KEYS, "attempt"]
    successful_df = responses_df.filter(F.col("http_status") == OK).dropDuplicates(
        request_keys
    )
    return successful_df.join(complete_df, request_keys, "left_semi").select(
        *PAGE_KEYS, "body_text"
    )


def explode_page_records(pages_df: DataFrame) -> DataFrame:
    """Explode ``get_page_bodies`` output into one row per record: ``record_index``, ``record`` (VARIANT) and ``record_json``."""
    resource = F.col("resource_name")
    values = (
        _get_json_field(F.col("members"), resource)
        .try_cast("array<variant>")
        .alias("value")
    )
    json_texts = F.from_json(
        _get_json_field(F.col("member_texts"), resource), "array<string>"
    ).alias("text")
    return (
        _with_parsed_body(pages_df)
        .withColumn("member_texts", F.from_json("body_text", "map<string,string>"))
        .select(
            *PAGE_KEYS,
            F.posexplode(F.arrays_zip(values, json_texts)).alias("position", "element"),
        )
        .select(
            *COLLECTION_KEYS,
            F.expr("page_skip + position AS record_index"),
            F.col("element.value").alias("record"),
            element_json(F.col("element.value"), F.col("element.text")).alias(
                "record_json"
            ),
        )
    )


def _with_parsed_body(pages_df: DataFrame) -> DataFrame:
    page_label = F.format_string(
        "The page of %s at offset %s in run %s", "resource_name", "page_skip", "run_id"
    )
    return pages_df.withColumn(
        "members", read_object("body_text", "map<string,variant>", page_label)
    )


def _get_json_field(fields: Column, name: Column) -> Column:
    """Return a field's value from a parsed JSON map. Parsing retains duplicate keys, so use the last occurrence."""
    reverse_position = F.array_position(F.reverse(F.map_keys(fields)), name).cast("int")
    return F.get(F.map_values(fields), F.size(fields) - reverse_position)


def summarize_pages(responses_df: DataFrame) -> DataFrame:
    """Replace each response body with its record count, declared total and failure cause."""
    status = F.col("http_status")
    fields = F.col("members")
    records = _get_json_field(fields, F.col("resource_name"))
    length = F.when(
        records.isNotNull(), F.array_size(records.try_cast("array<variant>"))
    ).when(fields.isNotNull(), 0)
    cause = (
        F.when(is_transient(status), "retries_exhausted")
        .when(status != OK, "refused")
        .when(fields.isNull(), "invalid_json")
        .when(F.isnull("length"), "not_a_list")
    )
    return (
        _with_parsed_body(
            responses_df.withColumn(
                "body_text", F.when(status == OK, F.col("body_text"))
            )
        )
        .withColumns(
            {
                "length": length,
                "total": as_integer(
                    _get_json_field(fields, F.lit("total")).try_cast("string")
                ),
            }
        )
        .select(
            *PAGE_KEYS,
            "attempt",
            "fetched_at",
            "http_status",
            "length",
            "total",
            cause.alias("cause"),
        )
    )
