"""Customer streaming jobs: warehouse upserts, scoring and sessionization."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.utc import MICROS_PER_SECOND, MINUTE
from orderloom.operators.constraints import (
    CUSTOMERS,
    get_latest_records,
    validate_constraints,
)
from orderloom.operators.scoring import score_customers
from orderloom.reports.customers import compute_customer_totals
from orderloom.session import ScratchSpace, run_in_parallel
from orderloom.sources.saved_tables import save_table
from orderloom.sources.snapshots import RECORDS, SnapshotDraft, Snapshot
from orderloom.sources.warehouse import CUSTOMER_BATCHES, upsert_saved_rows
from orderloom.streaming.sink import (
    SnapshotSink,
    with_optional_watermark,
    read_stored_rows,
)

SESSION_GAP_MINUTES = 30


def upsert_customers(staged: DataFrame, sink: SnapshotSink) -> StreamingQuery:
    """Upsert customer rows into the sink's warehouse.

    A late-arriving row never overwrites a row from a newer batch, regardless of which job loaded it.
    """

    def process_batch(
        draft: SnapshotDraft, batch_df: DataFrame, scratch: ScratchSpace
    ) -> None:
        valid_df, rejected_df = validate_constraints(batch_df, CUSTOMERS)
        stored_df = read_stored_rows(
            batch_df.select("customer_id", "batch_at"),
            draft,
            CUSTOMER_BATCHES,
            batch_df.select("customer_id"),
        )
        joined_df = get_latest_records(valid_df, CUSTOMERS).join(
            _rename_to_last_batch_at(stored_df), "customer_id", "left"
        )
        updates_df = joined_df.filter(
            "last_batch_at IS NULL OR last_batch_at < batch_at"
        ).drop("last_batch_at")
        saved, _ = run_in_parallel(
            draft.spark,
            lambda: save_table(
                updates_df.sortWithinPartitions("customer_id"),
                f"{draft.path}/{CUSTOMERS.name}",
            ),
            lambda: draft.quarantine(CUSTOMERS.name, rejected_df),
        )
        upsert_saved_rows(draft, CUSTOMERS, *saved.paths)

    return sink.start("customer_upserts", staged, process_batch)


def read_upserted_customers(snapshot: Snapshot) -> DataFrame:
    """Read warehouse customers with ``last_batch_at``, the timestamp of their last applied batch, if any."""
    return snapshot.read(CUSTOMERS.name).join(
        _rename_to_last_batch_at(snapshot.read(CUSTOMER_BATCHES)), "customer_id", "left"
    )


def _rename_to_last_batch_at(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("batch_at", "last_batch_at")


def maintain_scores(orders: DataFrame, sink: SnapshotSink) -> StreamingQuery:
    """Maintain per-customer totals, upserting only those changed by each micro-batch. See ``read_scores``."""
    totals_df = compute_customer_totals(orders).withColumn(
        "total_spent", F.col("total_spent").cast("double")
    )

    def process_batch(
        draft: SnapshotDraft, updates_df: DataFrame, scratch: ScratchSpace
    ) -> None:
        draft.add(RECORDS, updates_df, key=["customer_id"])

    return sink.start("customer_scores", totals_df, process_batch, "update")


def read_scores(snapshot: Snapshot) -> DataFrame:
    """Score all customers as of a snapshot. Scores are computed on read because one order can rescale them all."""
    metric_cols = ("total_orders", "total_spent", "avg_order_value", "last_order_date")
    return score_customers(snapshot.read()).select(
        "customer_id", *metric_cols, "lifetime_value_score", "customer_segment"
    )


def track_sessions(
    documents: DataFrame, sink: SnapshotSink, max_delay: str | None = None
) -> StreamingQuery:
    """Aggregate each customer's orders in tumbling windows the length of the session gap. See ``read_sessions``.

    Orders in the same window always share a session. A late order therefore updates only one window,
    even if it merges two sessions, and a high-volume customer is spread across many state keys.
    """
    events_df = documents.selectExpr(
        "customer.id AS customer_id", "order_id", "order_timestamp"
    ).dropna()
    windowed_df = (
        with_optional_watermark(events_df, "order_timestamp", max_delay)
        .dropDuplicates()
        .groupBy(
            "customer_id", F.window("order_timestamp", f"{SESSION_GAP_MINUTES} minutes")
        )
        .agg(
            F.min("order_timestamp").alias("first"),
            F.max("order_timestamp").alias("last"),
            F.count("*").alias("events"),
        )
        .selectExpr("customer_id", "window.start AS slot", "first", "last", "events")
    )

    def process_batch(
        draft: SnapshotDraft, updates_df: DataFrame, scratch: ScratchSpace
    ) -> None:
        draft.add(RECORDS, updates_df, key=["customer_id", "slot"])

    return sink.start("customer_sessions", windowed_df, process_batch, "update")


def read_sessions(snapshot: Snapshot) -> DataFrame:
    """Return all purchase sessions, including open ones. Inactivity beyond the session gap starts a new session."""
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    gap_micros = F.unix_micros("first") - F.unix_micros(
        F.lag("last").over(customer_window)
    )
    return (
        snapshot.read()
        .withColumn(
            "follows_gap", gap_micros > SESSION_GAP_MINUTES * MINUTE * MICROS_PER_SECOND
        )
        .withColumn("session", F.count_if("follows_gap").over(customer_window))
        .groupBy("customer_id", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("events").alias("event_count"),
        )
        .drop("session")
    )
