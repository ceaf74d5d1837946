"""Replay pending load batches in chronological order, committing each one atomically.

Merging batches sequentially would scan the warehouse once per batch. Instead, all pending batches
are validated and written in one pass, partitioned by batch, and their row count and amount deltas
are computed together. Committing a batch then only publishes a manifest that lists its partition
directories. The driver holds just one summary per batch.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.constraints import (
    CUSTOMERS,
    FOREIGN_KEY_REASON,
    ORDERS,
    WarehouseTable,
    find_early_arriving_orders,
    validate_constraints,
    violations,
    find_orphan_orders,
)
from orderloom.operators.keyed import join_dimension
from orderloom.operators.validation import REASONS
from orderloom.session import run_in_parallel, materialize
from orderloom.sources.saved_tables import SavedTable
from orderloom.sources.snapshots import SnapshotDraft
from orderloom.sources.warehouse import Warehouse, upsert_saved_rows

COMMITTED = "committed"
CONSTRAINT_FAILED = "constraint_failed"
FOREIGN_KEY_FAILED = "foreign_key_failed"
VIOLATIONS = "violations"

_BATCH_LOG_SCHEMA = """
    details struct<batch struct<number bigint, outcome string, customer_rows bigint, order_rows bigint,
                                customers_held bigint, orders_held bigint, final_amount_held decimal(28,2)>>
"""


@dataclass
class _Batch:
    """A pending batch, identified by its ``batch_at`` in epoch microseconds."""

    number: int
    rows: dict[WarehouseTable, int]
    outcome: str


def replay_batches(
    warehouse: Warehouse,
    customers: DataFrame,
    orders: DataFrame,
    max_batches: int | None = None,
) -> DataFrame:
    """Apply unprocessed staged batches to the warehouse and return its batch log.

    A batch that violates a column constraint or the customer foreign key leaves the tables unchanged,
    and its ``violations`` are quarantined. ``max_batches`` limits the number of batches processed.
    A concurrent write to the warehouse invalidates the checks and causes the replay to fail.
    """
    initial_draft = warehouse.revise()
    current_snapshot = initial_draft.base or initial_draft.publish()
    spark = warehouse.spark
    batches_dir = f"{initial_draft.path}/batches"
    processed_batches = read_batch_log(warehouse).select("batch_at")

    def get_pending_rows(rows: DataFrame, table: WarehouseTable) -> DataFrame:
        pending = join_dimension(
            rows, processed_batches, ["batch_at"], "left_anti"
        ).dropDuplicates([table.key, "batch_at"])
        return materialize(pending.withColumn("batch", F.unix_micros("batch_at")))

    customers, orders = run_in_parallel(
        spark,
        partial(get_pending_rows, customers, CUSTOMERS),
        partial(get_pending_rows, orders, ORDERS),
    )
    validated = {
        CUSTOMERS: validate_constraints(customers, CUSTOMERS),
        ORDERS: validate_constraints(orders, ORDERS),
    }
    constraint_violations = reduce(
        DataFrame.union,
        (violations(result.rejected, table) for table, result in validated.items()),
    )
    batches = _list_batches(customers, orders, constraint_violations)
    if not batches:
        return read_batch_log(warehouse)
    fk_violations = _check_foreign_key(
        batches, customers, orders, initial_draft.read(CUSTOMERS.name)
    )

    committed = {
        table: _filter_by_outcome(result.accepted, batches, COMMITTED)
        for table, result in validated.items()
    }
    all_violations = constraint_violations.union(fk_violations)
    deltas, *_ = run_in_parallel(
        spark,
        lambda: _compute_batch_deltas(initial_draft, committed),
        partial(_write_by_batch, all_violations, f"{batches_dir}/{VIOLATIONS}"),
        *(
            partial(_write_by_batch, rows, f"{batches_dir}/{table.name}")
            for table, rows in committed.items()
        ),
    )

    totals = deltas.get(None, Counter())
    for batch in batches[:max_batches]:
        draft = warehouse.revise(current_snapshot)
        if batch.outcome != COMMITTED:
            draft.quarantined[VIOLATIONS] = SavedTable(
                all_violations.schema,
                (f"{batches_dir}/{VIOLATIONS}/batch={batch.number}",),
            )
        else:
            totals.update(deltas[batch.number])
            for table in filter(batch.rows.get, committed):
                upsert_saved_rows(
                    draft, table, f"{batches_dir}/{table.name}/batch={batch.number}"
                )
        current_snapshot = draft.publish(batch=_build_log_entry(batch, totals))
    return read_batch_log(warehouse)


def read_batch_log(warehouse: Warehouse) -> DataFrame:
    """Return each processed batch with its outcome, row counts and resulting warehouse totals."""
    manifests = warehouse.spark.read.schema(_BATCH_LOG_SCHEMA).json(
        warehouse.manifests.path
    )
    entries = manifests.filter("details.batch IS NOT NULL").select("details.batch.*")
    return entries.select(
        F.timestamp_micros("number").alias("batch_at"), *entries.columns[1:]
    )


def _build_log_entry(batch: _Batch, totals: Counter) -> dict:
    return {
        "number": batch.number,
        "outcome": batch.outcome,
        "customer_rows": batch.rows[CUSTOMERS],
        "order_rows": batch.rows[ORDERS],
        "customers_held": totals[CUSTOMERS.name, "rows"],
        "orders_held": totals[ORDERS.name, "rows"],
        "final_amount_held": f"{Decimal(totals[ORDERS.name, 'amount']):f}",
    }


def _filter_by_outcome(
    rows: DataFrame, batches: list[_Batch], outcome: str
) -> DataFrame:
    return rows.filter(
        F.col("batch").isin(
            [batch.number for batch in batches if batch.outcome == outcome]
        )
    )


def _list_batches(
    customers: DataFrame, orders: DataFrame, constraint_violations: DataFrame
) -> list[_Batch]:
    """List batches in order, provisionally marked as committed unless a row violates a column constraint."""
    dfs_by_kind = {
        "customers": customers,
        "orders": orders,
        "broken": constraint_violations,
    }
    tagged = (
        rows.select("batch_at", F.lit(kind).alias("kind"))
        for kind, rows in dfs_by_kind.items()
    )
    count_exprs = (F.count_if(F.col("kind") == kind) for kind in dfs_by_kind)
    batch_counts = (
        reduce(DataFrame.union, tagged)
        .groupBy(F.unix_micros("batch_at"))
        .agg(*count_exprs)
    )
    return [
        _Batch(
            number,
            {CUSTOMERS: customer_count, ORDERS: order_count},
            CONSTRAINT_FAILED if violation_count else COMMITTED,
        )
        for number, customer_count, order_count, violation_count in sorted(
            batch_counts.collect()
        )
    ]


def _check_foreign_key(
    batches: list[_Batch],
    customers: DataFrame,
    orders: DataFrame,
    existing_customers: DataFrame,
) -> DataFrame:
    """Mark batches that violate the foreign key as failed, and return their violations.

    Later batches cannot reference a failed batch's customers, so the check repeats until no more fail.
    """
    join_keys = ["customer_id", "batch"]
    unmatched_orders = find_orphan_orders(
        orders.select("order_id", "batch_at", *join_keys), existing_customers
    )
    cross_batch_orders = materialize(
        join_dimension(
            unmatched_orders, customers.select(*join_keys), join_keys, "left_anti"
        )
    )
    while True:
        orphans = find_early_arriving_orders(
            cross_batch_orders, _filter_by_outcome(customers, batches, COMMITTED)
        )
        newly_failed = {
            row.batch
            for row in _filter_by_outcome(orphans, batches, COMMITTED)
            .select("batch")
            .distinct()
            .collect()
        }
        if not newly_failed:
            rejected = _filter_by_outcome(orphans, batches, FOREIGN_KEY_FAILED)
            return violations(
                rejected.withColumn(REASONS, F.lit([FOREIGN_KEY_REASON])), ORDERS
            )
        for batch in batches:
            if batch.number in newly_failed:
                batch.outcome = FOREIGN_KEY_FAILED


def _compute_batch_deltas(
    initial_draft: SnapshotDraft, committed: dict[WarehouseTable, DataFrame]
) -> dict[int | None, Counter]:
    """Compute row count and amount deltas per batch and table. The ``None`` key holds the existing totals."""

    def compute_table_deltas(table: WarehouseTable) -> DataFrame:
        columns = table.key, F.col(table.amount).alias("amount")
        existing = initial_draft.read(table.name).select(
            *columns, F.lit(None).cast("bigint").alias("batch")
        )
        staged = committed[table].select(*columns, "batch")
        previous_amount = F.lag("amount").over(
            Window.partitionBy(table.key).orderBy("batch")
        )
        versions = (
            existing.join(staged, table.key, "left_semi")
            .union(staged)
            .withColumn("replaced", previous_amount)
        )
        changes = versions.filter("batch IS NOT NULL").unionByName(
            existing, allowMissingColumns=True
        )
        return changes.groupBy("batch").agg(
            F.lit(table.name),
            F.count_if(F.isnull("replaced")),
            F.sum(F.col("amount") - F.zeroifnull("replaced")),
        )

    deltas: dict[int | None, Counter] = {}
    for number, table_name, row_delta, amount_delta in reduce(
        DataFrame.union, map(compute_table_deltas, committed)
    ).collect():
        deltas.setdefault(number, Counter()).update(
            {(table_name, "rows"): row_delta, (table_name, "amount"): amount_delta}
        )
    return deltas


def _write_by_batch(rows: DataFrame, path: str) -> None:
    rows.withColumn("batch", F.unix_micros("batch_at")).write.partitionBy(
        "batch"
    ).parquet(path)
