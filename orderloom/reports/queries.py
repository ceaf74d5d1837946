"""Query entry points that run each report against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.reports import customers, estimates, products, sales, segments
from orderloom.session import new_work_folder
from orderloom.sources.snapshots import RECORDS, SnapshotStore
from orderloom.sources.tables import read_table, read_tables


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most valuable customers in the warehouse."""
    return customers.top_customers(read_table(spark, data_dir, "warehouse_customers"))


def top_customers_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most valuable customers per city, each with their latest order."""
    return customers.top_customers_per_city(
        *read_tables(spark, data_dir, "warehouse_customers", "warehouse_orders")
    )


def rescore_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore all customers on a common scale using the full order table."""
    return customers.rescore_customers(
        *read_tables(spark, data_dir, "warehouse_customers", "warehouse_orders")
    )


def email_domain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customers, segments and revenue per email domain."""
    return customers.email_domain_summary(
        *read_tables(spark, data_dir, "warehouse_customers", "warehouse_orders")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend for each monthly cohort of new buyers."""
    return customers.cohort_retention(read_table(spark, data_dir, "warehouse_orders"))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 to 5 by rank."""
    return customers.rfm_scores(read_table(spark, data_dir, "warehouse_orders"))


def reorder_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each repeat buyer's reorder intervals and flag overdue buyers."""
    return customers.reorder_gaps(read_table(spark, data_dir, "warehouse_orders"))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers by spend and compute running totals."""
    return customers.revenue_concentration(
        read_table(spark, data_dir, "warehouse_orders")
    )


def customer_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's segment and city."""
    return segments.customer_segment_history(
        read_table(spark, data_dir, "staged_customers")
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segment transitions in each load batch."""
    return segments.segment_migration(
        *read_tables(spark, data_dir, "staged_customers", "warehouse_customers")
    )


def segment_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its customer's segment as of the order timestamp."""
    tables = read_tables(
        spark, data_dir, "order_documents", "staged_customers", "warehouse_customers"
    )
    return segments.segment_at_order_time(*tables)


def first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten warehouse orders with the lowest IDs."""
    return sales.first_orders(read_table(spark, data_dir, "warehouse_orders"))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per category and day, with rolling seven-day and month-to-date totals."""
    return sales.daily_revenue(read_table(spark, data_dir, "warehouse_orders"))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by segment, category and month, including all subtotals."""
    return sales.revenue_cube(
        *read_tables(spark, data_dir, "warehouse_orders", "warehouse_customers")
    )


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order volume per weekday and hour."""
    return sales.hour_weekday_profile(read_table(spark, data_dir, "warehouse_orders"))


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize category transitions between customers' consecutive orders."""
    return sales.category_transitions(read_table(spark, data_dir, "warehouse_orders"))


def payment_shipping_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payment methods and shipping charges per month."""
    return sales.payment_shipping_mix(read_table(spark, data_dir, "order_documents"))


def free_shipping_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate shipping income per segment under five free-shipping thresholds."""
    return sales.free_shipping_thresholds(
        *read_tables(spark, data_dir, "warehouse_orders", "warehouse_customers")
    )


def category_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each order's gross amount by category."""
    return products.category_contribution(
        read_table(spark, data_dir, "order_documents")
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by net sales in each category."""
    return products.top_products_per_category(
        read_table(spark, data_dir, "order_documents")
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's price history from its order lines."""
    return products.product_price_history(
        read_table(spark, data_dir, "order_documents")
    )


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log quantity on discount percentage for each category."""
    return products.discount_response(read_table(spark, data_dir, "order_documents"))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a buyer sketch per category and month, and estimate every total from the saved sketches."""
    draft = SnapshotStore(
        spark, new_work_folder(spark, "sketches"), "buyer_sketches"
    ).draft()
    draft.write(
        RECORDS,
        estimates.buyer_sketches(read_table(spark, data_dir, "warehouse_orders")),
    )
    return estimates.estimate_distinct_buyers(draft.publish().read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 order values per segment and category."""
    return estimates.estimate_order_value_quantiles(
        *read_tables(spark, data_dir, "warehouse_orders", "warehouse_customers")
    )


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's most frequently ordered products with estimated line counts."""
    return estimates.estimate_frequent_products(
        read_table(spark, data_dir, "order_documents")
    )


def stratified_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 1% audit sample stratified by category."""
    return estimates.stratified_order_sample(
        read_table(spark, data_dir, "warehouse_orders")
    )
