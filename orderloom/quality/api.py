"""Shop API reliability metrics, computed from the page request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.utc import utc_date
from orderloom.operators.paging import OK, PAGE_KEYS, get_final_attempts, is_transient


def build_retry_report(responses: DataFrame) -> DataFrame:
    """Aggregate final page outcomes, retries and backoff seconds by resource and day."""
    status = F.col("http_status")
    final_attempts = get_final_attempts(
        responses.select(*PAGE_KEYS, "attempt", "fetched_at", "http_status")
    )
    return final_attempts.groupBy(
        "resource_name", utc_date(F.col("fetched_at")).alias("fetch_date")
    ).agg(
        F.count("*").alias("pages"),
        F.count_if(status == OK).alias("succeeded"),
        F.count_if(~is_transient(status) & (status != OK)).alias("refused"),
        F.count_if(is_transient(status)).alias("given_up"),
        F.expr("sum(attempt - 1) AS retries"),
        F.expr("sum(shiftleft(1, attempt - 1) - 1) AS backoff_seconds"),
    )
