"""Transform order documents into the analytics tables in the processed zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from orderloom.operators.analytics import (
    customer_facts,
    document_validation_checks,
    sorted_order_facts,
)
from orderloom.operators.validation import raise_if_rejected, validate_rows
from orderloom.session import run_in_parallel
from orderloom.sources.inputs import Dataset
from orderloom.sources.snapshots import Snapshot, SnapshotStore

ANALYTICS = "analytics"
ORDER_TABLE, CUSTOMER_TABLE = BOTH_TABLES = ("order_analytics", "customer_analytics")


def today() -> date:
    """Return the current UTC date, used as the default as-of date."""
    return datetime.now(timezone.utc).date()


def run_transformation(
    spark: SparkSession,
    source: Dataset,
    processed_root: str,
    as_of: date | None = None,
    strict: bool = False,
    file_format: str = "parquet",
    tables: Sequence[str] = BOTH_TABLES,
) -> Snapshot:
    """Publish the analytics tables, sorted by id, and quarantine rejected rows as ``documents``.

    When both tables are selected, they are published as one snapshot of the ``analytics`` resource.
    A single table is published under its own name. With ``strict``, any rejected document fails the run.
    """
    if not tables or not set(tables) <= set(BOTH_TABLES):
        raise ValueError(f"Choose tables from {', '.join(BOTH_TABLES)}.")
    as_of = as_of or today()
    accepted, rejected = validate_rows(
        source.rows, document_validation_checks(source.rows)
    )
    if strict:
        raise_if_rejected(rejected, "order documents", "order_id")
    draft = SnapshotStore(
        spark, processed_root, ANALYTICS if len(set(tables)) > 1 else tables[0]
    ).draft()

    def write_tables() -> None:
        orders = sorted_order_facts(accepted)
        if ORDER_TABLE in tables:
            draft.write(ORDER_TABLE, orders, file_format=file_format)
            orders = draft.read(ORDER_TABLE)
        if CUSTOMER_TABLE in tables:
            customers = customer_facts(accepted, orders, as_of)
            draft.write(
                CUSTOMER_TABLE,
                customers.orderBy("customer_id"),
                file_format=file_format,
            )

    run_in_parallel(
        spark, write_tables, lambda: draft.quarantine("documents", rejected)
    )
    return draft.publish(
        source_dataset_resource=source.resource,
        source_dataset_path=source.path,
        as_of_date=as_of.isoformat(),
    )
