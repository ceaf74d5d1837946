"""Deterministically upsample enriched orders to a target row count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.derived import varied_discount, varied_quantity
from orderloom.functions.money import cents
from orderloom.operators.enrichment import (
    DOCUMENT_COLUMNS,
    derive_signup_dates,
    with_net_and_shipping,
    with_time_and_payment,
)
from orderloom.operators.keyed import join_dimension
from orderloom.operators.ordering import join_by_position, repartition_by_position

FIRST_ORDER_ID = 1_000_001
REPLICAS_PER_CHUNK = 1024


def upsample(
    templates_df: DataFrame, template_count: int, target_rows: int
) -> DataFrame:
    """Generate exactly ``target_rows`` orders from enriched order templates, sorted by their new id.

    Each template in turn gets the same number of consecutive replicas until the target is reached, so
    the last templates may be unused. Quantities and discounts are perturbed by hash, and time, payment,
    totals, shipping and signup dates are recomputed.

    Only the templates are shuffled, and only once. They are split into replica chunks and range-partitioned,
    and each task then explodes its chunks in order. Signup dates are derived from the ids alone, which
    are read once: the same shuffle is reused to compute the dates and to join them back to the chunks.
    """
    if target_rows <= 0:
        raise ValueError("The target row count must be positive.")
    num_replicas = -(-target_rows // max(template_count, 1))
    chunks_df = _build_replica_chunks(templates_df, num_replicas, target_rows)

    chunk_customers_df = chunks_df.select(
        "first_row", F.col("customer.id").alias("customer_id")
    )
    chunk_customers_df = repartition_by_position(
        chunk_customers_df, "first_row", target_rows
    )
    signups_df = derive_signup_dates(
        _explode_replicas(chunk_customers_df, num_replicas, target_rows)
    )
    chunk_dates_df = join_dimension(
        chunk_customers_df, signups_df, ["customer_id"]
    ).select("first_row", "signup_date")
    replicas_df = _explode_replicas(
        join_by_position(chunks_df, chunk_dates_df, "first_row", target_rows),
        num_replicas,
        target_rows,
    ).withColumns(
        {
            "customer_id": F.col("customer.id"),
            "customer": F.col("customer").withField(
                "signup_date", F.col("signup_date")
            ),
            "products": F.transform("products", _perturb_line),
        }
    )
    orders_df = with_time_and_payment(
        with_net_and_shipping(_with_basket_totals(replicas_df))
    )
    return orders_df.select(
        "order_id", "template_order_id", "replica_index", *DOCUMENT_COLUMNS
    )


def _build_replica_chunks(
    templates_df: DataFrame, num_replicas: int, target_rows: int
) -> DataFrame:
    """Return one row per template and replica chunk, with the chunk's output offset in ``first_row``."""
    template_start = F.col("order_sequence") * num_replicas
    template_end = F.least(template_start + num_replicas, F.lit(target_rows)) - 1
    return templates_df.filter(template_start < target_rows).select(
        F.explode(
            F.sequence(template_start, template_end, F.lit(REPLICAS_PER_CHUNK))
        ).alias("first_row"),
        F.col("order_id").alias("template_order_id"),
        "customer",
        "products",
    )


def _explode_replicas(
    chunks_df: DataFrame, num_replicas: int, target_rows: int
) -> DataFrame:
    """Explode each chunk into one row per replica, with its ``order_id`` and ``replica_index``."""
    first_row = F.col("first_row")
    row_index = F.col("row")
    next_template_start = first_row - first_row % num_replicas + num_replicas
    last_row = (
        F.least(first_row + REPLICAS_PER_CHUNK, next_template_start, F.lit(target_rows))
        - 1
    )
    return chunks_df.withColumn(
        "row", F.explode(F.sequence(first_row, last_row))
    ).withColumns(
        {
            "order_id": row_index + FIRST_ORDER_ID,
            "replica_index": row_index % num_replicas,
        }
    )


def _perturb_line(line: Column) -> Column:
    seed_cols = F.col("order_id"), line["id"], F.col("replica_index")
    perturbed_line = line.withField(
        "quantity", varied_quantity(line["quantity"], *seed_cols)
    )
    return perturbed_line.withField(
        "discount", varied_discount(line["discount"], *seed_cols)
    )


def _with_basket_totals(orders_df: DataFrame) -> DataFrame:
    """Sum each order's line items without a shuffle. Prices and discounts must already be rounded."""

    def add_line(acc: Column, line: Column) -> Column:
        gross_cents = cents(line["price"] * line["quantity"])
        amounts = {
            "items": line["quantity"],
            "gross": gross_cents,
            "off": cents(gross_cents / 100.0 * (line["discount"] / 100.0)),
        }
        return F.struct(
            *(
                (acc[name] + F.zeroifnull(amount)).alias(name)
                for name, amount in amounts.items()
            )
        )

    totals = F.aggregate(
        "products", F.expr("struct(0L AS items, 0D AS gross, 0D AS off)"), add_line
    )
    return orders_df.withColumn("sums", totals).withColumns(
        {
            "total_items": F.col("sums.items"),
            "gross_amount": F.col("sums.gross") / 100.0,
            "total_discount_amount": F.col("sums.off") / 100.0,
        }
    )
