"""Reports on customer segment changes across load batches.

Rows are deduplicated first, so each customer's window partition has at most one row per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.operators.analytics import deduplicate_order_documents
from orderloom.operators.keyed import join_dimension


def customer_segment_history(staged: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer's segment and city. Current versions have a null ``valid_to``."""
    tracked_columns = F.struct("customer_segment", "city")
    versioned = (
        _get_segment_history(staged, "city")
        .withColumn(
            "is_change",
            ~tracked_columns.eqNullSafe(
                F.lag(tracked_columns).over(_customer_history_window())
            ),
        )
        .withColumn(
            "version_number", F.count_if("is_change").over(_customer_history_window())
        )
    )
    periods = versioned.groupBy(
        "customer_id", "version_number", "customer_segment", "city"
    ).agg(F.min("batch_at").alias("batch_at"), F.count("*").alias("batch_count"))
    return periods.select(
        "customer_id",
        "version_number",
        "customer_segment",
        "city",
        F.col("batch_at").alias("valid_from"),
        F.lead("batch_at").over(_customer_history_window()).alias("valid_to"),
        "batch_count",
    )


def segment_migration(staged: DataFrame, customers: DataFrame) -> DataFrame:
    """Count customers per batch and segment transition. New customers have a null ``from_segment``."""
    transitions = (
        _with_initial_segment(staged, customers)
        .withColumn(
            "from_segment", F.lag("customer_segment").over(_customer_history_window())
        )
        .filter("batch_at IS NOT NULL")
        .groupBy(
            "batch_at", "from_segment", F.col("customer_segment").alias("to_segment")
        )
        .agg(F.count("*").alias("customers"))
    )
    from_segment_total = F.sum("customers").over(
        Window.partitionBy("batch_at", "from_segment")
    )
    return transitions.withColumn("share", F.col("customers") / from_segment_total)


def segment_at_order_time(
    documents: DataFrame, staged: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join each order to its customer's segment as of the order timestamp, including that entry's batch time."""
    orders = deduplicate_order_documents(
        documents, F.col("customer.id").alias("customer_id"), "order_timestamp"
    ).dropna()
    entries = F.collect_list(F.struct("batch_at", "customer_segment"))
    timelines = (
        _with_initial_segment(staged, customers)
        .groupBy("customer_id")
        .agg(entries.alias("timeline"))
    )
    as_of_expr = "array_max(filter(timeline, entry -> entry.batch_at IS NULL OR entry.batch_at <= order_timestamp))"
    return (
        join_dimension(orders, timelines, ["customer_id"])
        .withColumn("entry", F.expr(as_of_expr))
        .selectExpr(
            "order_id",
            "customer_id",
            "order_timestamp",
            "entry.customer_segment",
            "entry.batch_at AS segment_since",
        )
    )


def _customer_history_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("batch_at"))


def _get_segment_history(staged: DataFrame, *extra_columns: str) -> DataFrame:
    segmented = staged.filter("customer_segment IS NOT NULL")
    return segmented.select(
        "customer_id", "batch_at", "customer_segment", *extra_columns
    ).distinct()


def _with_initial_segment(staged: DataFrame, customers: DataFrame) -> DataFrame:
    """Union the staged segment history with each customer's stored segment, whose null ``batch_at`` sorts first."""
    initial_segments = customers.select("customer_id", "customer_segment")
    return _get_segment_history(staged).unionByName(
        initial_segments, allowMissingColumns=True
    )
