"""Query entry points that run the data quality checks and audits on a data directory."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators import paging
from orderloom.operators.constraints import CUSTOMERS, ORDERS
from orderloom.plans.enrich import run_enrichment, run_upsampling
from orderloom.quality import api, carts, files, orders, records, tables, warehouse
from orderloom.session import run_in_parallel, new_work_folder
from orderloom.sources.inputs import read_raw_tables
from orderloom.sources.json_folders import read_snapshot_files
from orderloom.sources.saved_tables import report_skipped
from orderloom.sources.tables import read_table, read_tables

_RECORD_IDS = {
    "carts": "cart_id",
    "shop_users": "user_id",
    "products": "product_id",
    "order_documents": "order_id",
}


def api_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page request successes, failures and retries per resource and day."""
    return api.build_retry_report(read_table(spark, data_dir, "api_responses"))


def failed_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recorded collections with incomplete pagination, with the failed page and the cause."""
    return paging.find_failed_pages(
        paging.resolve_page_chains(read_table(spark, data_dir, "api_responses"))
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's latest raw files and whether they are usable."""
    return files.get_latest_snapshots(read_snapshot_files(spark, data_dir))


def preferred_source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each shop's order file for every source setting."""
    return files.resolve_order_sources(read_snapshot_files(spark, data_dir))


def unreadable_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unreadable snapshot files with the failure reason."""
    return files.find_unreadable_files(read_snapshot_files(spark, data_dir))


def snapshot_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each order file's raw source files still exist and are still the latest."""
    return files.audit_lineage(read_snapshot_files(spark, data_dir))


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from readable snapshot files, and report skipped files with their reasons."""
    snapshot_files = read_snapshot_files(spark, data_dir)
    report_skipped(files.find_unreadable_files(snapshot_files), "files")
    return records.scan_records(snapshot_files)


def check_required_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw JSON records that are missing a required key."""
    return records.find_missing_required_keys(read_snapshot_files(spark, data_dir))


def snapshot_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute field coverage per snapshot file to detect empty inputs, missing columns and schema drift."""
    return records.compute_field_coverage(read_snapshot_files(spark, data_dir))


def check_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each cart and order file for required nested customer and line item fields."""
    return records.compute_nested_field_coverage(read_snapshot_files(spark, data_dir))


def parse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all JSON catalogues into typed records and flag invalid fields."""
    return records.parse_catalogue(read_snapshot_files(spark, data_dir))


def parse_cart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all JSON carts into typed line items and flag invalid fields."""
    return records.parse_cart_lines(read_snapshot_files(spark, data_dir))


def parse_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the headers of all JSON order documents into typed columns."""
    return records.parse_order_headers(read_snapshot_files(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes between each shop's consecutive product snapshots."""
    return records.detect_catalogue_changes(read_snapshot_files(spark, data_dir))


def cart_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carts that cannot be enriched, with all rejection reasons."""
    return carts.cart_rejects(
        *read_tables(spark, data_dir, "carts", "shop_users", "products")
    )


def check_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate cart, user, product and order ids, and whether their records conflict."""
    return _for_each_input(
        spark,
        data_dir,
        lambda df, table_name: tables.duplicate_ids(df, _RECORD_IDS[table_name]),
    )


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column completeness for carts, users, products and order documents."""
    return _for_each_input(spark, data_dir, lambda df, _: tables.profile_columns(df))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cart references to users and products that cannot be resolved from the raw data."""
    return carts.orphan_references(
        *read_tables(spark, data_dir, "carts", "shop_users", "products")
    )


def line_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported and recomputed line totals per product."""
    return carts.line_amount_reconciliation(read_table(spark, data_dir, "carts"))


def document_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order documents that fail analytics validation, with all rejection reasons."""
    return orders.document_rejects(read_table(spark, data_dir, "order_documents"))


def transaction_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment transaction ids shared by multiple orders."""
    return orders.transaction_id_collisions(
        read_table(spark, data_dir, "order_documents")
    )


def customer_profile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with conflicting profiles across their orders."""
    return orders.customer_profile_conflicts(
        read_table(spark, data_dir, "order_documents")
    )


def late_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving order documents per order date."""
    return orders.late_order_report(read_table(spark, data_dir, "order_documents"))


def upsample_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely upsampled orders match enriched orders, per category."""
    raw = read_raw_tables(spark, data_dir)
    interim_root = new_work_folder(spark, "interim")
    enriched = run_enrichment(spark, raw, interim_root)
    synthetic = run_upsampling(spark, raw, interim_root, enriched=enriched)
    return orders.measure_upsample_fidelity(enriched.read(), synthetic.read())


def check_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that violate the warehouse's column constraints."""
    return warehouse.find_constraint_violations(
        *read_tables(spark, data_dir, "staged_customers", "staged_orders")
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged orders that would be loaded before the customer they reference."""
    inputs = read_tables(
        spark, data_dir, "staged_orders", "staged_customers", "warehouse_customers"
    )
    return warehouse.find_foreign_key_violations(*inputs)


def load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored values that merging the staged rows would change, per column."""
    staged = read_tables(spark, data_dir, "staged_customers", "staged_orders")
    return warehouse.load_preview(
        *staged,
        *read_tables(spark, data_dir, "warehouse_customers", "warehouse_orders"),
    )


def warehouse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and total amount of each warehouse table."""
    stored_customers, stored_orders = read_tables(
        spark, data_dir, "warehouse_customers", "warehouse_orders"
    )
    return warehouse.compute_table_totals(stored_customers, CUSTOMERS).union(
        warehouse.compute_table_totals(stored_orders, ORDERS)
    )


def warehouse_total_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose stored totals do not match their stored orders."""
    return warehouse.find_customer_total_drift(
        *read_tables(spark, data_dir, "warehouse_customers", "warehouse_orders")
    )


def order_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose amount is an outlier within their category."""
    return warehouse.order_value_outliers(
        read_table(spark, data_dir, "warehouse_orders")
    )


def _for_each_input(
    spark: SparkSession, data_dir: str, check: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    def run_check(table_name: str) -> DataFrame:
        return check(read_table(spark, data_dir, table_name), table_name).select(
            F.lit(table_name).alias("table_name"), "*"
        )

    return reduce(
        DataFrame.union,
        run_in_parallel(
            spark, *(partial(run_check, table_name) for table_name in _RECORD_IDS)
        ),
    )
