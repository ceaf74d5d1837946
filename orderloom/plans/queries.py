"""Expose the batch jobs and their steps as queries over a data directory.

Each job runs in full, writes to a new directory under ``spark.checkpoint.dir`` and returns its output.
The input data directory is never modified.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.json_values import integer_at
from orderloom.operators import enrichment, paging
from orderloom.operators.constraints import CUSTOMERS, ORDERS
from orderloom.operators.keyed import join_dimension
from orderloom.operators.record_faults import inspect_records, find_record_errors
from orderloom.plans.backlog import replay_batches
from orderloom.plans.enrich import run_enrichment, run_upsampling
from orderloom.plans.export import export_json, read_raw_export
from orderloom.plans.extract import run_extraction
from orderloom.plans.full_run import run_all
from orderloom.plans.shops import SHOPS_TABLE, run_shop_transformation
from orderloom.plans.strict_shops import run_strict_pipeline
from orderloom.plans.transform import CUSTOMER_TABLE, ORDER_TABLE, run_transformation
from orderloom.schemas import RAW_RESOURCES
from orderloom.session import materialize, new_work_folder
from orderloom.sources.inputs import read_order_table, read_raw_tables
from orderloom.sources.saved_tables import report_skipped
from orderloom.sources.shop_api import RecordedPageSource, RetryPolicy
from orderloom.sources.snapshots import Snapshot
from orderloom.sources.tables import read_table, read_tables, table_path
from orderloom.sources.warehouse import Warehouse

# Queries default to a fixed as-of date so that results are comparable between runs.
REPORTING_DATE = date(2026, 4, 3)


def extract_raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded API runs into raw snapshots and return one outcome per run and resource."""
    source = RecordedPageSource(table_path(data_dir, "api_responses"))
    outcomes = run_extraction(spark, source, new_work_folder(spark, "raw"))
    return outcomes.select("run_id", "resource_name", "outcome", "record_count")


def paged_api_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unvalidated records of every recorded collection whose pagination completes."""
    responses = _read_unvalidated_responses(spark, data_dir)
    page_chains = paging.resolve_page_chains(responses)
    report_skipped(paging.find_failed_pages(page_chains), "collections")
    return paging.explode_page_records(
        paging.get_page_bodies(responses, page_chains)
    ).select(
        "run_id",
        "resource_name",
        "record_index",
        integer_at(F.col("record"), "id").alias("record_id"),
        "record_json",
    )


def extraction_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid records in recorded collections, with their missing keys or duplicate id."""
    responses = _read_unvalidated_responses(spark, data_dir)
    records = paging.explode_page_records(
        paging.get_page_bodies(responses, paging.resolve_page_chains(responses))
    )
    return find_record_errors(materialize(inspect_records(records).drop("record_json")))


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension, with one cleaned profile per user."""
    return enrichment.build_customer_dimension(
        read_table(spark, data_dir, "shop_users")
    )


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension used for enrichment, with one row per product."""
    return enrichment.build_product_dimension(read_table(spark, data_dir, "products"))


def priced_cart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cart line with its category, price, discount and amounts."""
    return enrichment.build_priced_lines(
        read_table(spark, data_dir, "carts"), product_dimension(spark, data_dir)
    )


def derived_order_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each cart's order time, payment details and customer signup date."""
    return enrichment.derive_order_fields(read_table(spark, data_dir, "carts"))


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build nested order documents for all valid carts."""
    return run_enrichment(
        spark, read_raw_tables(spark, data_dir), new_work_folder(spark, "interim")
    ).read()


def upsample_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsample the enriched orders to the default target row count."""
    return run_upsampling(
        spark, read_raw_tables(spark, data_dir), new_work_folder(spark, "interim")
    ).read()


def order_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table from the order documents."""
    return _transform(spark, data_dir, ORDER_TABLE).read(ORDER_TABLE)


def customer_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scored customer table from the order documents."""
    return _transform(spark, data_dir, CUSTOMER_TABLE).read(CUSTOMER_TABLE)


def analytics_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each shop's analytics tables from its snapshot files and return one summary row per shop."""
    files = read_table(spark, data_dir, "snapshot_files")
    snapshot = run_shop_transformation(
        spark, files, new_work_folder(spark, "processed"), as_of=REPORTING_DATE
    )
    return snapshot.read(SHOPS_TABLE).drop("source_resource", "as_of_date")


def json_records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the order documents as portable JSON and read them back."""
    documents = read_table(spark, data_dir, "order_documents")
    return read_raw_export(
        export_json(
            documents, new_work_folder(spark, "export"), "order_documents", ["seq"]
        )
    )


def load_batches_atomic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each staged batch atomically and return one row per batch with its outcome and the table sizes."""
    return replay_batches(
        _copy_warehouse(spark, data_dir), *_read_staged_tables(spark, data_dir)
    )


def raw_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the raw tables and return the loaded customers with their loaded order counts."""
    snapshot = run_all(
        spark, str(data_dir), new_work_folder(spark, "run"), REPORTING_DATE
    )
    order_counts = (
        snapshot.read(ORDERS.name)
        .groupBy("customer_id")
        .agg(F.count("*").alias("orders_held"))
    )
    return (
        snapshot.read(CUSTOMERS.name)
        .join(order_counts, "customer_id", "left")
        .fillna(0, ["orders_held"])
    )


def fail_fast_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich, transform and load each shop's files, atomically per stage; return one outcome per shop and stage."""
    files = read_table(spark, data_dir, "snapshot_files")
    return run_strict_pipeline(
        spark, files, new_work_folder(spark, "shops"), as_of=REPORTING_DATE
    ).outcomes()


def _read_unvalidated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    source = RecordedPageSource(table_path(data_dir, "api_responses"))
    return source.responses(
        spark, RAW_RESOURCES, RetryPolicy(), check=lambda responses, resource: True
    )


def _transform(spark: SparkSession, data_dir: str, *tables: str) -> Snapshot:
    processed_root = new_work_folder(spark, "processed")
    return run_transformation(
        spark,
        read_order_table(spark, data_dir),
        processed_root,
        REPORTING_DATE,
        tables=tables,
    )


def _copy_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.copy_of(spark, data_dir, new_work_folder(spark, "warehouse"))


def _read_staged_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "staged_customers", "staged_orders")
