"""Data quality checks for raw carts, users and products before enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.baskets import select_line_fields
from orderloom.functions.money import finite, line_discount, line_gross, whole_cents
from orderloom.operators.enrichment import (
    validate_carts,
    validate_cart_lines,
    build_product_dimension,
)
from orderloom.operators.keyed import join_dimension
from orderloom.operators.validation import REASONS


def cart_rejects(carts: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per cart and enrichment rejection reason. Rows with a null cart id count as one cart."""
    validated_carts = validate_carts(
        validate_cart_lines(carts, build_product_dimension(products)), users
    )
    return validated_carts.select(
        "first_seq", F.explode(REASONS).alias("reason"), "cart_id", "record_count"
    )


def orphan_references(
    carts: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Find cart references to unknown users, unknown products and products without a category."""
    user_refs = carts.selectExpr("seq", "cart_id", "user_id AS missing_id").dropna(
        subset="missing_id"
    )
    known_users = users.selectExpr("user_id AS missing_id").distinct()
    invalid_user_refs = join_dimension(
        user_refs, known_users, ["missing_id"], "left_anti"
    ).withColumn("problem", F.lit("unknown_user"))

    product_refs = carts.selectExpr(
        "seq", "cart_id", "explode(products.id) AS missing_id"
    ).dropna(subset="missing_id")
    product_dim = build_product_dimension(products).selectExpr(
        "product_id AS missing_id", "category IS NULL AS lacks_category"
    )
    problem = F.when(F.isnull("lacks_category"), "unknown_product").when(
        F.col("lacks_category"), "no_category"
    )
    invalid_product_refs = (
        join_dimension(product_refs, product_dim, ["missing_id"])
        .withColumn("problem", problem)
        .dropna(subset="problem")
    )

    invalid_refs = invalid_user_refs.unionByName(
        invalid_product_refs.drop("lacks_category")
    )
    return invalid_refs.groupBy("problem", "missing_id").agg(
        F.count("*").alias("reference_count"),
        F.count_distinct("cart_id").alias("cart_count"),
        F.min("seq").alias("first_seq"),
    )


def line_amount_reconciliation(carts: DataFrame) -> DataFrame:
    """Return the differences in cents between shop-reported and recomputed line totals, per product.

    Enrichment uses the reported totals and analytics recomputes them, so this explains discrepancies between the two.
    """
    numeric_columns = ("price", "total", "discount_percentage", "discounted_total")
    lines = (
        carts.select(F.inline(select_line_fields("id", "quantity", *numeric_columns)))
        .withColumnRenamed("id", "product_id")
        .withColumns({name: finite(F.col(name)) for name in numeric_columns})
    )
    gross = line_gross(F.col("price"), F.col("quantity"))
    net = gross - line_discount(gross, F.col("discount_percentage"))
    differences = lines.dropna().select(
        "product_id",
        (whole_cents(F.col("total")) - whole_cents(gross)).alias("gross_gap"),
        (whole_cents(F.col("discounted_total")) - whole_cents(net)).alias("net_gap"),
    )
    return differences.groupBy("product_id").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("gross_gap") != 0).alias("gross_mismatches"),
        F.count_if(F.col("net_gap") != 0).alias("net_mismatches"),
        F.sum("gross_gap").alias("gross_gap_cents"),
        F.sum("net_gap").alias("net_gap_cents"),
        F.max(F.abs("net_gap")).alias("largest_net_gap_cents"),
    )
