"""Streaming jobs over order documents: order facts, hourly sales and duplicate order detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.baskets import basket_validation_checks, total
from orderloom.functions.money import line_gross, whole_cents
from orderloom.functions.utc import MICROS_PER_SECOND, MINUTE, hour_start
from orderloom.operators.analytics import (
    document_validation_checks,
    merge_lines,
    order_facts,
    order_lines,
)
from orderloom.operators.keyed import join_dimension
from orderloom.operators.validation import validate_rows
from orderloom.session import ScratchSpace, run_in_parallel
from orderloom.sources.snapshots import RECORDS, SnapshotDraft, Snapshot
from orderloom.streaming.sink import (
    SnapshotSink,
    store,
    read_stored_rows,
    union_with_stored,
)

_COUNTED_ORDERS_TABLE = "counted_orders"
_SALES_METRICS = ("order_count", "units", "gross_cents")
_BASKET_KEYS = ["customer_id", "basket"]


def maintain_order_facts(documents: DataFrame, sink: SnapshotSink) -> StreamingQuery:
    """Keep the order fact table equal to the batch job's result, recomputing only the orders in each micro-batch."""
    checks = document_validation_checks(documents)

    def process_batch(
        draft: SnapshotDraft, batch_df: DataFrame, scratch: ScratchSpace
    ) -> None:
        accepted, rejected = validate_rows(batch_df, checks)
        new_lines = order_lines(accepted)
        orders = order_facts(
            union_with_stored(new_lines, draft, "lines", batch_df.select("order_id"))
        )
        run_in_parallel(
            draft.spark,
            lambda: store(draft, RECORDS, orders, key=["order_id"]),
            lambda: store(draft, "lines", merge_lines(new_lines)),
            lambda: draft.quarantine("documents", rejected),
        )

    return sink.start("order_facts", documents, process_batch)


def total_hourly_sales(documents: DataFrame, sink: SnapshotSink) -> StreamingQuery:
    """Aggregate sales by order hour, counting only each order's first document. See ``read_hourly_sales``.

    Each order's contribution is stored. If a document with a lower ``seq`` arrives late, the
    old contribution is retracted, so past hours are corrected without being recomputed.
    """
    gross = F.zip_with(
        "products.price",
        "products.quantity",
        lambda price, qty: whole_cents(line_gross(price, qty)),
    )
    summaries = documents.filter("order_id IS NOT NULL").select(
        "order_id",
        "seq",
        hour_start(F.col("order_timestamp")).alias("hour_start"),
        F.lit(1).cast("bigint").alias("order_count"),
        total(F.col("products.quantity"), "bigint").alias("units"),
        total(gross, "bigint").alias("gross_cents"),
    )

    def process_batch(
        draft: SnapshotDraft, batch_df: DataFrame, scratch: ScratchSpace
    ) -> None:
        contribution = F.struct("seq", "hour_start", *_SALES_METRICS)
        incoming = batch_df.groupBy("order_id").agg(F.min(contribution).alias("new"))
        existing = read_stored_rows(
            batch_df, draft, _COUNTED_ORDERS_TABLE, batch_df.select("order_id")
        )
        joined = incoming.join(
            existing.select("order_id", contribution.alias("old")), "order_id", "left"
        )
        upserts = scratch.materialize(joined.filter("old IS NULL OR new.seq < old.seq"))

        additions = upserts.selectExpr(
            "new.hour_start", *(f"new.{name}" for name in _SALES_METRICS)
        )
        retractions = upserts.selectExpr(
            "old.hour_start", *(f"-old.{name}" for name in _SALES_METRICS)
        )
        deltas = additions.union(retractions).filter("hour_start IS NOT NULL")
        by_hour = union_with_stored(
            deltas, draft, RECORDS, deltas.select("hour_start")
        ).groupBy("hour_start")
        totals = by_hour.agg(*(F.sum(name).alias(name) for name in _SALES_METRICS))
        run_in_parallel(
            draft.spark,
            lambda: store(draft, RECORDS, totals, key=["hour_start"]),
            lambda: store(
                draft,
                _COUNTED_ORDERS_TABLE,
                upserts.select("order_id", "new.*"),
                key=["order_id"],
            ),
        )

    return sink.start("hourly_sales", summaries, process_batch)


def read_hourly_sales(snapshot: Snapshot) -> DataFrame:
    """Return sales totals for the hours with at least one order."""
    return snapshot.read().filter("order_count > 0")


def flag_double_orders(
    documents: DataFrame, sink: SnapshotSink, minutes: int = 10
) -> StreamingQuery:
    """Flag orders with the same customer and basket as a lower order id placed up to ``minutes`` before or after.

    A duplicate is detected in the micro-batch that delivers the second of the two documents, by
    searching that batch together with the stored submissions in the same or adjacent time slots.
    """
    slot_us = minutes * MINUTE * MICROS_PER_SECOND
    complete_docs = documents.filter(
        "order_id IS NOT NULL AND order_timestamp IS NOT NULL AND customer.id IS NOT NULL"
    )
    submissions = validate_rows(
        complete_docs, basket_validation_checks()
    ).accepted.selectExpr(
        f"(unix_micros(order_timestamp) - pmod(unix_micros(order_timestamp), {slot_us})) DIV {slot_us} AS slot",
        "order_id",
        "customer.id AS customer_id",
        "unhex(sha2(to_json(array(products.id, products.quantity)), 256)) AS basket",
        f"pmod(unix_micros(order_timestamp), {slot_us}) AS offset",
    )
    flag_key = ["order_id", "customer_id"]

    def process_batch(
        draft: SnapshotDraft, batch_df: DataFrame, scratch: ScratchSpace
    ) -> None:
        lookup_keys = batch_df.selectExpr(
            "explode(sequence(slot - 1, slot + 1)) AS slot", *_BASKET_KEYS
        )
        candidates = scratch.materialize(
            union_with_stored(batch_df, draft, "submissions", lookup_keys)
        )

        def upsert_flags() -> None:
            duplicates = scratch.materialize(_find_duplicate_orders(candidates))
            flags = union_with_stored(
                duplicates, draft, RECORDS, duplicates.select(*flag_key)
            ).groupBy(*flag_key)
            store(
                draft,
                RECORDS,
                flags.agg(F.min("original_order_id").alias("original_order_id")),
                key=flag_key,
            )

        run_in_parallel(
            draft.spark,
            upsert_flags,
            lambda: store(draft, "submissions", batch_df.distinct()),
        )

    return sink.start("double_orders", submissions, process_batch)


def _find_duplicate_orders(submissions: DataFrame) -> DataFrame:
    """Return submissions that duplicate a lower order id within one slot width, along with the lowest such id.

    The search range covers the submission's own slot, the previous slot from the same offset onward,
    and the next slot up to that offset. Running minima per slot cover all three, avoiding a pairwise self-join.
    """
    group_keys = [*_BASKET_KEYS, "slot", "offset"]
    probes = (
        submissions.groupBy(*group_keys)
        .agg(F.min("order_id").alias("lowest"))
        .withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .withColumns(
            {
                "visited": F.expr("slot + step"),
                "resident": F.expr("if(step = 0, lowest, NULL)"),
            }
        )
    )
    slot_window = Window.partitionBy(*_BASKET_KEYS, "visited")
    prefix_min = F.when(
        F.col("step") >= 0, F.min("resident").over(slot_window.orderBy("offset"))
    )
    suffix_min = F.when(
        F.col("step") <= 0,
        F.min("resident").over(slot_window.orderBy(F.desc("offset"))),
    )
    slot_minima = probes.withColumn("seen", F.least(prefix_min, suffix_min))
    originals = slot_minima.groupBy(*group_keys).agg(
        F.min("seen").alias("original_order_id")
    )
    duplicates = join_dimension(submissions, originals, group_keys, "inner").filter(
        "original_order_id < order_id"
    )
    return duplicates.select("order_id", "customer_id", "original_order_id")
