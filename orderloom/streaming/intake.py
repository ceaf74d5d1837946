"""Streaming ingestion jobs: API health, the snapshot catalogue and cart totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.money import sum_money
from orderloom.operators.enrichment import (
    LINE_ERROR_FLAGS,
    basket_aggregates,
    validate_cart_lines,
    build_product_dimension,
    with_net_and_shipping,
)
from orderloom.operators.keyed import join_dimension
from orderloom.operators.paging import OK, PAGE_KEYS, THROTTLED
from orderloom.operators.snapshot_files import describe_files
from orderloom.operators.validation import has_any_error, validate_rows
from orderloom.session import ScratchSpace, run_in_parallel, materialize
from orderloom.sources.snapshots import RECORDS, SnapshotDraft, Snapshot
from orderloom.streaming.sink import (
    SnapshotSink,
    with_optional_watermark,
    store,
    union_with_stored,
)

_DATASET_KEYS = ["shop_id", "dataset_name"]


def watch_api_health(
    responses: DataFrame, sink: SnapshotSink, max_delay: str | None = None
) -> StreamingQuery:
    """Maintain failure and throttling counts per resource over a one-hour window that slides every 15 minutes."""
    status = F.col("http_status")
    windowed_df = (
        with_optional_watermark(
            responses.select(*PAGE_KEYS, "attempt", "fetched_at", "http_status"),
            "fetched_at",
            max_delay,
        )
        .dropDuplicates([*PAGE_KEYS, "attempt", "fetched_at"])
        .groupBy("resource_name", F.window("fetched_at", "1 hour", "15 minutes"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(~status.eqNullSafe(OK)).alias("failures"),
            F.count_if(status == THROTTLED).alias("throttled"),
        )
        .selectExpr(
            "resource_name",
            "window.start AS period_start",
            "requests",
            "failures",
            "throttled",
            "failures / requests AS failure_rate",
        )
    )

    def process_batch(
        draft: SnapshotDraft, updates_df: DataFrame, scratch: ScratchSpace
    ) -> None:
        draft.add(RECORDS, updates_df, key=["resource_name", "period_start"])

    return sink.start("api_health", windowed_df, process_batch, "update")


def catalogue_snapshots(files: DataFrame, sink: SnapshotSink) -> StreamingQuery:
    """Validate each snapshot file once on arrival and track the latest file per dataset. See ``read_catalogue``."""
    record_count = F.col("record_count")
    outcome = (
        F.when(record_count.isNull(), "unreadable")
        .when(record_count == 0, "empty")
        .when(record_count != F.col("declared_count"), "miscounted")
        .otherwise("ok")
    )
    entries_df = describe_files(files).select(
        "file_path",
        *_DATASET_KEYS,
        record_count,
        "declared_count",
        outcome.alias("outcome"),
    )

    def process_batch(
        draft: SnapshotDraft, batch_df: DataFrame, scratch: ScratchSpace
    ) -> None:
        new_files_df = (
            draft.add(RECORDS, batch_df)
            .read(draft.spark)
            .selectExpr(*_DATASET_KEYS, "file_path AS latest_path")
        )
        candidates_df = union_with_stored(
            new_files_df, draft, "latest", new_files_df.select(*_DATASET_KEYS)
        )
        latest_df = candidates_df.groupBy(*_DATASET_KEYS).agg(
            F.max("latest_path").alias("latest_path")
        )
        store(draft, "latest", latest_df, key=_DATASET_KEYS)

    return sink.start("snapshot_catalogue", entries_df, process_batch)


def read_catalogue(snapshot: Snapshot) -> DataFrame:
    """Return all catalogued files with their validation outcome, flagging the latest file per dataset."""
    entries_df = snapshot.read()
    joined_df = join_dimension(entries_df, snapshot.read("latest"), _DATASET_KEYS)
    return joined_df.selectExpr(
        *entries_df.columns, "file_path = latest_path AS is_latest"
    )


def total_carts(
    carts: DataFrame, products: DataFrame, sink: SnapshotSink
) -> StreamingQuery:
    """Incrementally update each cart's totals and shipping, quarantining invalid ``carts`` rows."""
    product_dim_df = materialize(build_product_dimension(products))
    error_conditions = {"null_cart_id": F.isnull("cart_id")} | {
        name: F.col(name) for name in LINE_ERROR_FLAGS
    }
    error_flag_aggs = [F.bool_or(name).alias(name) for name in LINE_ERROR_FLAGS]
    amount_aggs = [
        sum_money(F.col(name)).alias(name)
        for name in ("gross_amount", "total_discount_amount")
    ]

    def process_batch(
        draft: SnapshotDraft, batch_df: DataFrame, scratch: ScratchSpace
    ) -> None:
        lines_df = scratch.materialize(
            validate_cart_lines(batch_df, product_dim_df).drop("title", "category")
        )
        error_flags_df = (
            lines_df.filter(has_any_error(error_conditions))
            .groupBy("seq")
            .agg(*error_flag_aggs)
        )
        rejected_df = validate_rows(
            batch_df.join(error_flags_df, "seq"), error_conditions
        ).rejected
        batch_totals_df = (
            lines_df.join(error_flags_df, "seq", "left_anti")
            .groupBy("cart_id")
            .agg(*basket_aggregates())
        )
        partial_totals_df = union_with_stored(
            batch_totals_df, draft, RECORDS, batch_df.select("cart_id")
        )
        totals_df = partial_totals_df.groupBy("cart_id").agg(
            F.sum("total_items").alias("total_items"), *amount_aggs
        )
        run_in_parallel(
            draft.spark,
            lambda: store(
                draft, RECORDS, with_net_and_shipping(totals_df), key=["cart_id"]
            ),
            lambda: draft.quarantine("carts", rejected_df.drop(*LINE_ERROR_FLAGS)),
        )

    return sink.start("cart_totals", carts, process_batch)
