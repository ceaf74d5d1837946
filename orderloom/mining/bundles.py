"""Frequent itemset mining by pattern growth.

Itemsets grow by one product per pass. Each row is a projected basket: a frequent prefix (``items``)
and the suffix that follows it (``rest``). Identical rows are aggregated with a count. Rows contain only
frequent products, whose number depends on the support threshold rather than the number of baskets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.mining.baskets import basket_lines
from orderloom.operators.keyed import join_dimension
from orderloom.session import materialize


def find_frequent_itemsets(
    documents: DataFrame, min_baskets: int = 5, support_denominator: int = 2000
) -> DataFrame:
    """Return all frequent itemsets of two or more products.

    An itemset must occur in at least ``min_baskets`` baskets and have support of at least ``1 / support_denominator``.
    """
    lines = materialize(basket_lines(documents))
    total_baskets = lines.select("order_id").distinct().count()
    min_count = max(min_baskets, -(-total_baskets // support_denominator))

    projections = _initial_projections(lines, min_count)
    levels = []
    while True:
        projections = materialize(_extend_prefixes(projections))
        extensions = materialize(_frequent_extensions(projections, min_count))
        levels.append(extensions)
        if extensions.isEmpty():
            break
        projections = _prune_suffixes(projections, extensions)

    return reduce(DataFrame.union, levels).select(
        F.concat_ws(
            ",", F.array_append("items", F.col("next")).cast("array<string>")
        ).alias("product_ids"),
        (F.size("items") + 1).alias("set_size"),
        F.col("baskets").alias("basket_count"),
        (F.col("baskets") / total_baskets).alias("support"),
    )


def _initial_projections(lines: DataFrame, min_count: int) -> DataFrame:
    """Project each basket to an empty prefix and a suffix of its frequent products in ascending order."""
    frequent_products = (
        lines.groupBy("product_id")
        .count()
        .filter(F.col("count") >= min_count)
        .select("product_id")
    )
    return (
        join_dimension(lines, frequent_products, ["product_id"], "left_semi")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list("product_id")).alias("rest"))
        .selectExpr("cast(array() AS array<bigint>) AS items", "rest", "1L AS baskets")
    )


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Extend each prefix with each product in its suffix, keeping the subsequent products as the new suffix."""
    return (
        projections.select(
            "items", "rest", "baskets", F.posexplode("rest").alias("position", "next")
        )
        .filter("position + 1 < size(rest)")
        .groupBy(
            F.expr("array_append(items, next) AS items"),
            F.expr("slice(rest, position + 2, size(rest)) AS rest"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )


def _frequent_extensions(projections: DataFrame, min_count: int) -> DataFrame:
    """Return the products (``next``) that extend each prefix to a frequent itemset."""
    candidates = projections.select("items", F.explode("rest").alias("next"), "baskets")
    support_counts = candidates.groupBy("items", "next").agg(
        F.sum("baskets").alias("baskets")
    )
    return support_counts.filter(F.col("baskets") >= min_count)


def _prune_suffixes(projections: DataFrame, extensions: DataFrame) -> DataFrame:
    """Filter each suffix to the products that extend its prefix to a frequent itemset."""
    allowed = extensions.groupBy("items").agg(F.collect_list("next").alias("allowed"))
    return join_dimension(projections, allowed, ["items"], "inner").withColumn(
        "rest", F.array_intersect("rest", "allowed")
    )
