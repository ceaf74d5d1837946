"""Enrich, transform and load snapshot files from multiple shops, atomically per shop and stage.

Each stage first validates a shop's entire input. Any finding (validation error) excludes that shop from the
stage's output and is saved with its file, record and cause. The remaining shops are processed together.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.baskets import basket_validation_checks
from orderloom.functions.money import sum_money
from orderloom.operators.analytics import (
    customer_facts,
    document_validation_checks,
    order_facts,
    order_lines,
)
from orderloom.operators.constraints import CUSTOMERS, ORDERS, validate_constraints
from orderloom.operators.enrichment import enrich
from orderloom.operators.keyed import join_dimension, find_duplicate_keys
from orderloom.operators.records import RAW_COLUMN_BUILDERS, key_presence, order_columns
from orderloom.operators.snapshot_files import (
    explode_records_with_metadata,
    latest_path,
    select_files,
    get_source_datasets,
)
from orderloom.operators.validation import REASONS, validate_rows
from orderloom.plans.shops import SHOP_KEYS, SHOPS_TABLE
from orderloom.plans.transform import CUSTOMER_TABLE, ORDER_TABLE, today
from orderloom.schemas import RAW_RESOURCES
from orderloom.session import ScratchSpace, run_in_parallel
from orderloom.sources.snapshots import RECORDS, SnapshotDraft, Snapshot, SnapshotStore

FINDINGS = "findings"
DONE, SKIPPED = "done", "skipped"
# Stage failure types in priority order. If several apply, the first is reported as the outcome.
FAILURES = (
    *("missing", "unreadable", "empty", "missing_column"),
    *("bad_record", "duplicate_id", "unknown_reference", "no_orders"),
)


class StrictRunResult(NamedTuple):
    """Each stage's snapshot, with successful shops in its ``shops`` table and errors in its ``findings`` quarantine."""

    enrich: Snapshot
    transform: Snapshot
    load: Snapshot

    def outcomes(self) -> DataFrame:
        """Return the ``outcome`` per shop and stage, with the order count and total net amount on success."""
        failure_priority = F.lit(list(FAILURES))
        first_failure = F.min_by(
            "outcome", F.array_position(failure_priority, F.col("outcome"))
        ).alias("outcome")
        skipped_shops = self.transform.rejected(FINDINGS).select(*SHOP_KEYS).distinct()
        outcome_dfs = [
            skipped_shops.withColumns(
                {"stage": F.lit("load"), "outcome": F.lit(SKIPPED)}
            )
        ]
        for stage, snapshot in self._asdict().items():
            succeeded = snapshot.read(SHOPS_TABLE).select(
                *SHOP_KEYS,
                F.lit(DONE).alias("outcome"),
                "order_count",
                "net_amount_total",
            )
            failed = snapshot.rejected(FINDINGS).groupBy(*SHOP_KEYS).agg(first_failure)
            outcome_dfs += [
                df.withColumn("stage", F.lit(stage)) for df in (succeeded, failed)
            ]
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), outcome_dfs
        )


class _StageInput(NamedTuple):
    """One dataset across all shops: each shop's ``file_path``, the typed records and the file-level findings."""

    paths: DataFrame
    records: DataFrame
    findings: DataFrame


def run_strict_pipeline(
    spark: SparkSession,
    files: DataFrame,
    root: str,
    source: str = "auto",
    as_of: date | None = None,
) -> StrictRunResult:
    """Enrich each shop's latest raw files, transform its selected order file, and load the result into its warehouse.

    A failed shop's warehouse tables remain unchanged from the previous run.
    """
    with ScratchSpace(spark) as scratch:
        enriched, transformed = run_in_parallel(
            spark,
            lambda: _enrich(
                files,
                SnapshotStore(spark, f"{root}/interim", "shop_orders").draft(),
                scratch,
            ),
            lambda: _transform(
                files,
                SnapshotStore(spark, f"{root}/processed", "strict_analytics").draft(),
                source,
                as_of,
                scratch,
            ),
        )
    return StrictRunResult(
        enriched,
        transformed,
        _load(transformed, SnapshotStore(spark, root, "shop_warehouses").revise()),
    )


def _enrich(files: DataFrame, draft: SnapshotDraft, scratch: ScratchSpace) -> Snapshot:
    read_tasks = (
        partial(_read_input, files, (name,), RAW_COLUMN_BUILDERS[name](), scratch)
        for name in RAW_RESOURCES
    )
    inputs = carts, users, products = run_in_parallel(draft.spark, *read_tasks)
    cart_checks = {
        "cart_id": F.isnull("cart_id"),
        "user_id": F.isnull("user_id"),
        **basket_validation_checks(),
    }
    input_findings = scratch.materialize(
        _union(
            *(stage_input.findings for stage_input in inputs),
            _find_invalid_records(carts.records, cart_checks),
            _find_invalid_records(users.records, {"user_id": F.isnull("user_id")}),
            _find_invalid_records(
                products.records,
                {
                    "product_id": F.isnull("product_id"),
                    "price": F.col("malformed_price"),
                },
            ),
            _find_duplicate_ids(users.records, "user_id"),
            _find_duplicate_ids(products.records, "product_id"),
        )
    )
    documents, rejected = enrich(
        *(
            _exclude_shops(stage_input.records, input_findings)
            for stage_input in inputs
        ),
        within=SHOP_KEYS,
    )
    failure_type = F.when(
        F.array_contains(REASONS, "conflicting_users"), "duplicate_id"
    ).otherwise("unknown_reference")
    findings = _save_findings(
        draft,
        input_findings,
        _build_findings(
            rejected, failure_type, _format_reasons("cart_id"), F.col("seq")
        ),
    )

    valid_documents = scratch.materialize(_exclude_shops(documents, findings))
    shop_offsets = valid_documents.groupBy(*SHOP_KEYS).agg(
        F.min("order_sequence").alias("first")
    )
    renumbered = join_dimension(
        valid_documents, shop_offsets, SHOP_KEYS, "inner"
    ).withColumn("order_sequence", F.expr("order_sequence - first"))
    draft.write(RECORDS, renumbered.drop("first").orderBy(*SHOP_KEYS, "order_sequence"))
    return _publish(
        draft,
        draft.read(RECORDS),
        _union(*(stage_input.paths for stage_input in inputs)),
    )


def _transform(
    files: DataFrame,
    draft: SnapshotDraft,
    source: str,
    as_of: date | None,
    scratch: ScratchSpace,
) -> Snapshot:
    as_of = as_of or today()
    paths, records, file_findings = _read_input(
        files, get_source_datasets(source), order_columns(), scratch
    )
    input_findings = scratch.materialize(
        _union(
            file_findings,
            _find_invalid_records(records, document_validation_checks(records)),
        )
    )
    documents = _exclude_shops(records, input_findings)
    orders = scratch.materialize(
        order_facts(order_lines(documents, SHOP_KEYS), SHOP_KEYS)
    )
    no_order_findings = _build_findings(
        _exclude_shops(_exclude_shops(paths, input_findings), orders),
        "no_orders",
        F.lit("no line has a category"),
    )
    run_in_parallel(
        draft.spark,
        lambda: _save_findings(draft, input_findings, no_order_findings),
        lambda: draft.write(ORDER_TABLE, orders.orderBy(*SHOP_KEYS, "order_id")),
        lambda: draft.write(
            CUSTOMER_TABLE,
            customer_facts(documents, orders, as_of, SHOP_KEYS).orderBy(
                *SHOP_KEYS, "customer_id"
            ),
        ),
    )
    return _publish(
        draft,
        draft.read(ORDER_TABLE),
        paths,
        source=source,
        as_of_date=as_of.isoformat(),
    )


def _load(analytics: Snapshot, draft: SnapshotDraft) -> Snapshot:
    """Overwrite the warehouse rows of each shop that passes constraint validation.

    A shop's orders only reference its own customers, so the foreign key holds whenever no row is rejected.
    """
    tables = {
        CUSTOMERS: analytics.read(CUSTOMER_TABLE),
        ORDERS: analytics.read(ORDER_TABLE),
    }
    validated = {
        table: validate_constraints(rows, table) for table, rows in tables.items()
    }
    source_path = F.lit(analytics.path)
    constraint_findings = (
        _build_findings(
            result.rejected.withColumn("file_path", source_path),
            "bad_record",
            _format_reasons(table.key),
        )
        for table, result in validated.items()
    )
    findings = _save_findings(draft, *constraint_findings)
    valid_shops = _exclude_shops(analytics.read(SHOPS_TABLE), findings).select(
        *SHOP_KEYS
    )

    def overwrite_shop_rows(table_name: str, rows: DataFrame) -> None:
        unchanged = (
            [_exclude_shops(draft.read(table_name), valid_shops)]
            if table_name in draft.tables
            else []
        )
        draft.write(table_name, _union(*unchanged, _exclude_shops(rows, findings)))

    run_in_parallel(
        draft.spark,
        *(
            partial(overwrite_shop_rows, table.name, result.accepted)
            for table, result in validated.items()
        ),
    )
    loaded_orders = join_dimension(
        draft.read(ORDERS.name), valid_shops, SHOP_KEYS, "left_semi"
    )
    return _publish(
        draft, loaded_orders, valid_shops.withColumn("file_path", source_path)
    )


def _read_input(
    files: DataFrame,
    datasets: tuple[str, ...],
    columns: Mapping[str, Column],
    scratch: ScratchSpace,
) -> _StageInput:
    paths = scratch.materialize(
        files.groupBy(*SHOP_KEYS).agg(latest_path(datasets).alias("file_path"))
    )
    selected_files = select_files(
        files.filter(F.col("dataset_name").isin(*datasets)), paths
    )
    presence_checks = key_presence(datasets[0])
    typed_records = explode_records_with_metadata(
        selected_files.select(*SHOP_KEYS, "file_path", "file_text"), spread=True
    ).withColumns(
        {
            "seq": F.col("record_index"),
            **columns,
            "has_key": F.array(*presence_checks.values()),
        }
    )
    records = scratch.materialize(
        typed_records.select(
            *SHOP_KEYS, "file_path", "fault", "seq", "has_key", *columns
        )
    )

    missing_keys = (
        F.when(~F.bool_or(F.col("has_key")[index]), key_path)
        for index, key_path in enumerate(presence_checks)
    )
    file_stats = records.groupBy("file_path").agg(
        F.max("fault").alias("fault"),
        F.count("seq").alias("records"),
        F.concat_ws(",", *missing_keys).alias("absent"),
    )
    outcome = (
        F.when(F.isnull("file_path"), "missing")
        .when(F.isnotnull("fault"), "unreadable")
        .when(F.col("records") == 0, "empty")
        .when(F.col("absent") != "", "missing_column")
    )
    cause = F.coalesce(
        "fault",
        F.when(F.col("records") > 0, F.col("absent")),
        F.lit(" or ".join(datasets)),
    )
    findings = _build_findings(
        join_dimension(paths, file_stats, ["file_path"]), outcome, cause
    ).filter("outcome IS NOT NULL")
    return _StageInput(
        paths, records.filter("seq IS NOT NULL").drop("fault", "has_key"), findings
    )


def _build_findings(
    rows: DataFrame,
    outcome: Column | str,
    cause: Column,
    record_index: Column | None = None,
) -> DataFrame:
    index_column = F.lit(record_index).cast("bigint").alias("record_index")
    return rows.select(
        *SHOP_KEYS,
        F.lit(outcome).alias("outcome"),
        "file_path",
        index_column,
        cause.alias("cause"),
    )


def _find_invalid_records(
    records: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    return _build_findings(
        validate_rows(records, checks).rejected,
        "bad_record",
        F.array_join(REASONS, ","),
        F.col("seq"),
    )


def _find_duplicate_ids(records: DataFrame, key: str) -> DataFrame:
    return _build_findings(
        find_duplicate_keys(records, [*SHOP_KEYS, "file_path", key]),
        "duplicate_id",
        F.concat_ws(" ", F.lit(key), key),
    )


def _format_reasons(key: str) -> Column:
    return F.concat_ws(" ", F.lit(key), key, REASONS)


def _union(*dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _exclude_shops(rows: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows whose shop appears in ``excluded``."""
    return join_dimension(
        rows, excluded.select(*SHOP_KEYS).distinct(), SHOP_KEYS, "left_anti"
    )


def _save_findings(draft: SnapshotDraft, *findings: DataFrame) -> DataFrame:
    draft.quarantine(FINDINGS, _union(*findings))
    return draft.quarantined[FINDINGS].read(draft.spark)


def _publish(
    draft: SnapshotDraft, orders: DataFrame, paths: DataFrame, **details: str
) -> Snapshot:
    """Write each successful shop's source paths, order count and total net amount, then publish the snapshot."""
    net_total = sum_money(F.col("net_amount").cast("double")).alias("net_amount_total")
    totals = orders.groupBy(*SHOP_KEYS).agg(
        F.count("*").alias("order_count"), net_total
    )
    sources = paths.groupBy(*SHOP_KEYS).agg(
        F.sort_array(F.collect_list("file_path")).alias("source_paths")
    )
    draft.write(SHOPS_TABLE, totals.join(sources, SHOP_KEYS))
    return draft.publish(**details)
