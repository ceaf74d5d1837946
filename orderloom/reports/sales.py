"""Reports on revenue, order patterns, payment and shipping."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import SHIPPING_BASE_FEE, SHIPPING_ITEM_FEE, whole_cents
from orderloom.functions.utc import utc_month
from orderloom.operators.analytics import deduplicate_order_documents
from orderloom.operators.keyed import join_dimension
from orderloom.operators.ordering import with_previous_row
from orderloom.schemas import MONEY_SUM


def with_segment(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_segment`` from ``customers``, dropping rows with no matching customer."""
    return join_dimension(
        df,
        customers.select("customer_id", "customer_segment"),
        ["customer_id"],
        "inner",
    )


def first_orders(orders: DataFrame, limit: int = 10) -> DataFrame:
    """Return the orders with the lowest IDs as a post-load sanity check."""
    preview = orders.select(
        "order_id", "customer_id", "order_date", "final_amount", "dominant_category"
    )
    return preview.orderBy("order_id").limit(limit)


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate orders, buyers and revenue per category and day, with rolling seven-day and month-to-date revenue."""
    daily_totals = orders.groupBy("dominant_category", "order_date").agg(
        F.count("*").alias("order_count"),
        F.count_distinct("customer_id").alias("buyers"),
        F.sum("final_amount").alias("revenue"),
    )
    window_7d = (
        Window.partitionBy("dominant_category")
        .orderBy(F.unix_date("order_date"))
        .rangeBetween(-6, 0)
    )
    window_mtd = Window.partitionBy(
        "dominant_category", F.trunc("order_date", "month")
    ).orderBy("order_date")
    return daily_totals.withColumns(
        {
            "revenue_7_days": F.sum("revenue").over(window_7d),
            "revenue_month_to_date": F.sum("revenue").over(window_mtd),
        }
    )


def revenue_cube(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate orders by segment, category and month, including all subtotals.

    ``total_level`` is a bitmask of the rolled-up dimensions: 4 for segment, 2 for category and 1 for month.
    Each customer belongs to one segment, so even distinct buyer counts are additive across segments.
    Summing the per-segment results halves the row expansion compared with a full cube.
    """
    measures = {
        "gross_amount": "gross_amount",
        "discount_amount": "total_discount_amount",
        "revenue": "final_amount",
    }
    dimensions = segment, category, month = (
        "customer_segment",
        "dominant_category",
        "order_month",
    )
    segment_totals = (
        with_segment(orders, customers)
        .withColumn(month, F.trunc("order_date", "month"))
        .groupingSets(
            [dimensions, (segment, category), (segment, month), (segment,)], *dimensions
        )
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("buyers"),
            *(F.sum(source).alias(name) for name, source in measures.items()),
        )
    )
    segment_rollup = F.expr(
        f"stack(2, level, {segment}, level + 4, NULL) AS (total_level, {segment})"
    )
    return (
        segment_totals.select(
            segment_rollup, category, month, "order_count", "buyers", *measures
        )
        .groupBy("total_level", *dimensions)
        .agg(
            *(F.sum(name).alias(name) for name in ("order_count", "buyers")),
            *(F.sum(name).cast(MONEY_SUM).alias(name) for name in measures),
        )
    )


def hour_weekday_profile(orders: DataFrame) -> DataFrame:
    """Summarize order volume and basket complexity per weekday (1 is Monday) and hour."""
    hourly_stats = orders.groupBy(
        (F.weekday("order_date") + 1).alias("weekday"), "order_hour"
    ).agg(
        F.count("*").alias("order_count"),
        F.sum("total_items").alias("units"),
        F.sum("final_amount").alias("revenue"),
        F.avg("order_complexity_score").alias("mean_complexity"),
    )
    return hourly_stats.withColumn("share_of_weekday", _share("order_count", "weekday"))


def category_transitions(orders: DataFrame) -> DataFrame:
    """Count category transitions between consecutive orders, with distinct customers and mean days elapsed."""
    sort_keys = ["order_date", "order_hour", "order_id"]
    lagged = with_previous_row(
        orders.select("customer_id", *sort_keys, "dominant_category"),
        ["customer_id"],
        sort_keys,
    )
    transitions = lagged.filter("previous IS NOT NULL").selectExpr(
        "previous.dominant_category AS from_category",
        "dominant_category AS to_category",
        "customer_id",
        "datediff(order_date, previous.order_date) AS days",
    )
    stats = transitions.groupBy("from_category", "to_category").agg(
        F.count("*").alias("step_count"),
        F.count_distinct("customer_id").alias("customers"),
        F.avg("days").alias("mean_days"),
    )
    share = _share("step_count", "from_category")
    return stats.select(
        "from_category",
        "to_category",
        "step_count",
        "customers",
        share.alias("share"),
        "mean_days",
    )


def payment_shipping_mix(documents: DataFrame) -> DataFrame:
    """Compute the order share and shipping charges per month and payment method."""
    orders = deduplicate_order_documents(
        documents,
        utc_month(F.col("order_timestamp")).alias("order_month"),
        "payment_details.payment_method",
        whole_cents(F.col("shipping_cost")).alias("cents"),
    )
    monthly_totals = (
        orders.filter("order_month IS NOT NULL")
        .groupBy("order_month", "payment_method")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.col("cents") == 0).alias("free_orders"),
            F.count_if(F.isnull("cents")).alias("unknown_orders"),
            F.zeroifnull(F.sum("cents")).alias("shipping_cents"),
        )
    )
    share = _share("order_count", "order_month").alias("share")
    return monthly_totals.select(
        "order_month",
        "payment_method",
        "order_count",
        share,
        "free_orders",
        "unknown_orders",
        "shipping_cents",
    )


def free_shipping_thresholds(
    orders: DataFrame,
    customers: DataFrame,
    thresholds: Sequence[int] = (100, 200, 300, 400, 500),
) -> DataFrame:
    """Simulate shipping income per segment, with free shipping at or above each gross amount threshold."""
    is_free = F.col("gross_amount") >= F.col("threshold")
    shipping_fee = F.col("total_items") * Decimal(str(SHIPPING_ITEM_FEE)) + Decimal(
        str(SHIPPING_BASE_FEE)
    )
    return (
        with_segment(orders, customers)
        .withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .groupBy("threshold", "customer_segment")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_free).alias("free_orders"),
            F.count_distinct(F.when(is_free, F.col("customer_id"))).alias(
                "free_customers"
            ),
            F.sum(F.when(is_free, 0).otherwise(shipping_fee))
            .cast(MONEY_SUM)
            .alias("shipping_income"),
        )
    )


def _share(count_column: str, partition_column: str) -> Column:
    return F.col(count_column) / F.sum(count_column).over(
        Window.partitionBy(partition_column)
    )
