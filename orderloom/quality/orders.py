"""Data quality checks for order documents before the analytics stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.baskets import select_line_fields
from orderloom.functions.money import sum_money
from orderloom.functions.text import clean_email
from orderloom.functions.utc import DAY, HOUR, MICROS_PER_SECOND, utc_date
from orderloom.operators.analytics import (
    document_validation_checks,
    deduplicate_order_documents,
)
from orderloom.operators.ordering import with_running_max
from orderloom.operators.validation import REASONS, validate_rows


def document_rejects(documents: DataFrame) -> DataFrame:
    """Return one row per document and reason for its rejection from the analytics tables."""
    rejected = validate_rows(documents, document_validation_checks(documents)).rejected
    return rejected.select("seq", "order_id", F.explode(REASONS).alias("reason"))


def transaction_id_collisions(documents: DataFrame) -> DataFrame:
    """Find transaction ids shared by multiple orders, after deduplicating redelivered orders."""
    orders = deduplicate_order_documents(
        documents,
        "payment_details.transaction_id",
        F.col("customer.id").alias("customer_id"),
    )
    return (
        orders.filter("transaction_id != ''")
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.min("order_id").alias("first_order_id"),
            F.max("order_id").alias("last_order_id"),
        )
        .filter("order_count > 1")
    )


def customer_profile_conflicts(documents: DataFrame) -> DataFrame:
    """Find customers whose documents conflict on email, city or signup date, with the retained and latest values."""
    customer_records = documents.select("seq", "order_timestamp", "customer.*").filter(
        "id IS NOT NULL"
    )
    profiles = customer_records.groupBy(
        "id", clean_email(F.col("email")).alias("email"), "city", "signup_date"
    ).agg(
        F.count("*").alias("documents"),
        F.min("seq").alias("first_arrival"),
        F.max(F.struct("order_timestamp", "seq")).alias("latest_use"),
    )
    customers = profiles.groupBy(F.col("id").alias("customer_id")).agg(
        F.count("*").alias("profile_count"),
        F.sum("documents").alias("document_count"),
        *(
            F.min_by(name, "first_arrival").alias(f"kept_{name}")
            for name in ("email", "city")
        ),
        *(
            F.max_by(name, "latest_use").alias(f"latest_{name}")
            for name in ("email", "city")
        ),
    )
    return customers.filter("profile_count > 1")


def late_order_report(documents: DataFrame) -> DataFrame:
    """Report late-arriving documents per order date, measuring delay against the running maximum order timestamp."""
    event_times = documents.select(
        "seq", F.unix_micros("order_timestamp").alias("micros")
    ).dropna()
    delays = with_running_max(event_times, ["seq"], "micros", "latest").select(
        utc_date(F.timestamp_micros("micros")).alias("order_date"),
        F.expr(f"(latest - micros) DIV {MICROS_PER_SECOND} AS delay"),
    )
    delay_thresholds = {"late_count": 0, "late_over_hour": HOUR, "late_over_day": DAY}
    return delays.groupBy("order_date").agg(
        F.count("*").alias("document_count"),
        *(
            F.count_if(F.col("delay") > seconds).alias(name)
            for name, seconds in delay_thresholds.items()
        ),
        F.max("delay").alias("longest_delay_seconds"),
    )


def measure_upsample_fidelity(enriched: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Compare line count, mean quantity and mean discount between enriched and synthetic orders, per category.

    This exposes the bias introduced by upsampling: quantities are raised to at least 1, discounts are
    clamped between 0 and a cap, and the last templates may go unused.
    """

    def aggregate_by_category(documents: DataFrame, prefix: str) -> DataFrame:
        lines = documents.select(
            F.inline(select_line_fields("category", "quantity", "discount"))
        )
        return lines.groupBy("category").agg(
            F.count("*").alias(f"{prefix}_lines"),
            (F.sum("quantity") / F.count("*")).alias(f"{prefix}_quantity"),
            (sum_money(F.col("discount")) / F.count("*")).alias(f"{prefix}_discount"),
        )

    comparison = aggregate_by_category(enriched, "enriched").join(
        aggregate_by_category(synthetic, "synthetic"), "category", "left"
    )
    return comparison.fillna(0, ["synthetic_lines"])
