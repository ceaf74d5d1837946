"""Transform JSON snapshot files from multiple shops into JSON analytics snapshots in a single run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import sum_money
from orderloom.operators.analytics import (
    customer_facts,
    document_validation_checks,
    order_facts,
    order_lines,
)
from orderloom.operators.records import order_columns
from orderloom.operators.snapshot_files import (
    explode_records_with_metadata,
    latest_path,
    select_files,
    get_source_datasets,
)
from orderloom.operators.validation import REASONS, has_any_error, validate_rows
from orderloom.plans.transform import CUSTOMER_TABLE, ORDER_TABLE, today
from orderloom.session import run_in_parallel, materialize
from orderloom.sources.snapshots import SnapshotDraft, Snapshot, SnapshotStore

SHOP_KEYS = ["shop_id"]
SHOPS_TABLE = "shops"


def run_shop_transformation(
    spark: SparkSession,
    files: DataFrame,
    processed_root: str,
    source: str = "auto",
    as_of: date | None = None,
) -> Snapshot:
    """Build both analytics tables from each shop's selected order file, and publish them together.

    The tables are sorted by ``shop_id`` and then by order or customer id; ids and scores are scoped
    to a single shop. The ``shops`` table records each shop's source, as-of date, counts and totals.
    Rejected ``records`` and unreadable ``files`` are quarantined, with no fallback to an older file.
    """
    as_of = as_of or today()
    paths = files.groupBy(*SHOP_KEYS).agg(
        latest_path(get_source_datasets(source)).alias("file_path")
    )
    candidate_files = files.filter(
        F.col("dataset_name").isin(*get_source_datasets(source))
    ).select(*SHOP_KEYS, "file_path", "file_text")
    selected_files, columns = run_in_parallel(
        spark, lambda: select_files(candidate_files, paths), order_columns
    )
    typed_records = explode_records_with_metadata(
        selected_files, spread=True
    ).withColumns({"seq": F.col("record_index"), **columns})
    checks = document_validation_checks(typed_records)
    with_rejected_json = typed_records.withColumn(
        "record_json", F.when(has_any_error(checks), F.to_json("record"))
    )
    parsed = materialize(
        with_rejected_json.drop(
            "record_index", "record", "record_count", "declared_count"
        )
    )
    sources = parsed.filter("zeroifnull(seq) = 0").select(
        *SHOP_KEYS, "file_path", "resource_name", "fault"
    )
    accepted, rejected = validate_rows(
        parsed.filter("seq IS NOT NULL").drop("resource_name", "fault"), checks
    )
    unreadable_files = sources.filter("fault IS NOT NULL").select(
        *SHOP_KEYS, "file_path", F.array("fault").alias(REASONS)
    )
    draft = SnapshotStore(spark, processed_root, "shop_analytics").draft()

    def write_tables() -> None:
        orders = materialize(order_facts(order_lines(accepted, SHOP_KEYS), SHOP_KEYS))
        run_in_parallel(
            spark,
            lambda: draft.write(
                ORDER_TABLE, orders.orderBy(*SHOP_KEYS, "order_id"), file_format="json"
            ),
            lambda: draft.write(
                CUSTOMER_TABLE,
                customer_facts(accepted, orders, as_of, SHOP_KEYS).orderBy(
                    *SHOP_KEYS, "customer_id"
                ),
                file_format="json",
            ),
        )

    run_in_parallel(
        spark,
        write_tables,
        lambda: draft.quarantine("records", rejected),
        lambda: draft.quarantine("files", unreadable_files),
    )
    draft.write(
        SHOPS_TABLE,
        _summarize_shops(draft, sources, rejected).withColumn(
            "as_of_date", F.lit(as_of)
        ),
    )
    return draft.publish(source=source, as_of_date=as_of.isoformat())


def _summarize_shops(
    draft: SnapshotDraft, sources: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Return one row per shop with its source, outcome, row counts and totals."""
    rejected_counts = rejected.groupBy(*SHOP_KEYS).agg(
        F.count("*").alias("rejected_count")
    )
    order_stats = (
        draft.read(ORDER_TABLE)
        .groupBy(*SHOP_KEYS)
        .agg(
            F.count("*").alias("order_count"),
            sum_money(F.col("final_amount")).alias("final_amount_total"),
        )
    )
    customer_stats = (
        draft.read(CUSTOMER_TABLE)
        .groupBy(*SHOP_KEYS)
        .agg(
            F.count("*").alias("customer_count"),
            sum_money(F.col("lifetime_value_score")).alias("score_total"),
        )
    )
    is_readable = F.isnull("fault")
    outcome = (
        F.when(~is_readable, "unreadable")
        .when(F.isnull("order_count"), "empty")
        .otherwise("written")
    )
    metric_columns = (
        "rejected_count",
        "order_count",
        "customer_count",
        "final_amount_total",
        "score_total",
    )
    joined = (
        sources.join(rejected_counts, SHOP_KEYS, "left")
        .join(order_stats, SHOP_KEYS, "left")
        .join(customer_stats, SHOP_KEYS, "left")
    )
    return joined.select(
        *SHOP_KEYS,
        F.col("resource_name").alias("source_resource"),
        F.col("file_path").alias("source_path"),
        outcome.alias("outcome"),
        *(
            F.when(is_readable, F.zeroifnull(name)).alias(name)
            for name in metric_columns
        ),
    )
