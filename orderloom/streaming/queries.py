"""Query wrappers for the streaming jobs: each replays a source table as a stream and returns the final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.streaming import jobs


def stream_api_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return API failure and throttling rates over a one-hour sliding window."""
    return jobs.API_HEALTH.backfill(spark, data_dir, arrival=["fetched_at", "run_id"])


def stream_snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validated catalog of snapshot files, flagging the latest for each dataset."""
    return jobs.SNAPSHOT_CATALOG.backfill(
        spark, data_dir, arrival=["written_at", "file_path"]
    )


def stream_cart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cart's totals and shipping cost, priced from the product catalog."""
    return jobs.CART_TOTALS.backfill(spark, data_dir, arrival=["seq"])


def stream_order_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact table, accounting for late and duplicate documents."""
    return jobs.ORDER_ANALYTICS.backfill(spark, data_dir, arrival=["seq"])


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, units and gross sales by order hour, counting each order once."""
    return jobs.HOURLY_SALES.backfill(spark, data_dir, arrival=["seq"])


def stream_double_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that duplicate the same customer's basket within ten minutes."""
    return jobs.DOUBLE_ORDERS.backfill(spark, data_dir, arrival=["seq"])


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase sessions."""
    return jobs.CUSTOMER_SESSIONS.backfill(spark, data_dir, arrival=["seq"])


def stream_customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer totals, scores and segments after all orders are processed."""
    return jobs.CUSTOMER_SCORES.backfill(
        spark, data_dir, arrival=["order_date", "order_id"]
    )


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the warehouse customer table with staged rows upserted as they arrive."""
    return jobs.CUSTOMER_UPSERT.backfill(
        spark, data_dir, arrival=["batch_at", "customer_id"]
    )
