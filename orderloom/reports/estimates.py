"""Approximate reports that use fixed-size sketches and samples to avoid expensive shuffles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.derived import stable_hash
from orderloom.functions.utc import utc_month
from orderloom.operators.keyed import join_dimension
from orderloom.reports.products import explode_order_lines
from orderloom.reports.sales import with_segment
from orderloom.session import materialize, get_parallelism

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
BUYER_SKETCH_BITS = 14
# A KLL sketch of this size is within 0.04% of the true rank at 99% confidence.
QUANTILE_SKETCH_SIZE = 8192
# Tracking this many products bounds each count's error at 0.035% of the total line count.
TRACKED_PRODUCTS = 10_000
# This many bins per task keeps bins small even if all orders fall into one category.
SAMPLE_BINS_PER_TASK = 64


def buyer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a mergeable HyperLogLog ``sketch`` of buyers per category and month."""
    return orders.groupBy(
        "dominant_category", F.trunc("order_date", "month").alias("order_month")
    ).agg(
        F.count("*").alias("order_count"),
        F.hll_sketch_agg("customer_id", BUYER_SKETCH_BITS).alias("sketch"),
    )


def buyer_sketch_aggregates() -> list[Column]:
    """Return aggregates that merge ``buyer_sketches`` rows into ``order_count`` and estimated ``buyers``."""
    return [
        F.sum("order_count").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
    ]


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category and month from sketches, including subtotals and a grand total."""
    return sketches.cube("dominant_category", "order_month").agg(
        *buyer_sketch_aggregates()
    )


def estimate_order_value_quantiles(
    orders: DataFrame, customers: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of ``final_amount`` per segment and category.

    The sketch stores integer cents, so every estimate is an amount present in the data.
    """
    sketch = F.kll_sketch_agg_bigint(
        (F.col("final_amount") * 100).cast("bigint"), QUANTILE_SKETCH_SIZE
    )
    grouped = with_segment(orders, customers).groupBy(
        "customer_segment", "dominant_category"
    )
    estimates = {
        f"p{percentile}": (
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(percentile / 100)).cast(
                "decimal(20,0)"
            )
            / 100
        ).cast("decimal(18,2)")
        for percentile in percentiles
    }
    return (
        grouped.agg(F.count("*").alias("order_count"), sketch.alias("sketch"))
        .withColumns(estimates)
        .drop("sketch")
    )


def estimate_frequent_products(
    documents: DataFrame, min_share: float = 0.004
) -> DataFrame:
    """Return the products whose estimated share of a month's order lines is at least ``min_share``."""
    lines = explode_order_lines(
        documents, utc_month(F.col("order_timestamp")).alias("order_month"), "id"
    )
    top_products = F.expr(
        f"approx_top_k(product_id, {math.ceil(2 / min_share)}, {TRACKED_PRODUCTS})"
    )
    monthly_counts = (
        lines.dropna()
        .groupBy("order_month")
        .agg(F.count("*").alias("month_lines"), top_products.alias("leaders"))
    )
    return (
        monthly_counts.withColumn("leader", F.explode("leaders"))
        .selectExpr(
            "order_month",
            "leader.item AS product_id",
            "month_lines",
            "leader.count AS estimated_lines",
        )
        .filter(F.col("estimated_lines") >= F.col("month_lines") * min_share)
    )


def stratified_order_sample(orders: DataFrame, one_in_n: int = 100) -> DataFrame:
    """Sample exactly ``ceil(count / one_in_n)`` orders per category, selecting those with the lowest hashes.

    A histogram of the hashes identifies the bins that contribute to the sample. Only orders in
    those bins are ranked, and each bin is ranked independently.
    """
    bin_count = SAMPLE_BINS_PER_TASK * get_parallelism(orders.sparkSession)
    hashed_orders = (
        orders.select("order_id", "dominant_category", "customer_id", "final_amount")
        .withColumn("draw", stable_hash("sample", F.col("order_id")))
        .withColumn("bin", F.shiftright(F.col("draw") * bin_count, 32))
    )
    category_window = Window.partitionBy("dominant_category")
    bin_keys = ["dominant_category", "bin"]
    stratum_size = F.sum("count").over(category_window)
    quota = F.ceil(stratum_size / one_in_n)
    bin_offset = F.sum("count").over(category_window.orderBy("bin")) - F.col("count")
    histogram = hashed_orders.groupBy(*bin_keys).count()
    bins = histogram.select(
        *bin_keys,
        (quota - bin_offset).alias("room"),
        (stratum_size / quota).alias("sample_weight"),
    )
    return (
        join_dimension(
            hashed_orders, materialize(bins.filter("room > 0")), bin_keys, "inner"
        )
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(*bin_keys).orderBy("draw", "order_id")
            ),
        )
        .filter("place <= room")
        .drop("draw", "bin", "room", "place")
    )
