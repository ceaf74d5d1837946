"""Market basket analysis. A basket is the set of distinct products across all documents of one order.

Baskets are never truncated or sampled. To limit the cost of very large baskets, each product's longest
basket is not expanded into pairs; it is only used to look up co-purchased products found in other baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.keyed import join_dimension, set_digest
from orderloom.operators.pairs import tiled_join
from orderloom.session import materialize

LONG_BASKET = 64


def basket_lines(documents: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``order_id`` and ``product_id``."""
    return (
        documents.select("order_id", F.explode("products.id").alias("product_id"))
        .dropna()
        .distinct()
    )


def basket_lines_with_size(documents: DataFrame) -> DataFrame:
    """Return ``basket_lines`` with the basket ``size`` added to each row."""
    lines = basket_lines(documents)
    sizes = lines.groupBy("order_id").agg(F.count("*").alias("size"))
    return materialize(join_dimension(lines, sizes, ["order_id"], "inner"))


def product_basket_stats(lines: DataFrame) -> DataFrame:
    """Compute each product's basket count (``baskets``), total co-occurrences (``weight``) and ``longest`` basket."""
    stats = lines.groupBy("product_id").agg(
        F.count("*").alias("baskets"),
        F.sum(F.col("size") - 1).alias("weight"),
        F.max(F.struct("size", "order_id")).alias("longest"),
    )
    return materialize(stats)


def find_cooccurring_pairs(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return pairs ``product_a`` < ``product_b`` that occur in at least two baskets, with their ``basket_count``.

    A pair's shortest basket is not the longest basket of either product, so excluding those loses no pairs.
    Only the shorter of the two longest baskets can contain both products, so a lookup there completes the count.
    """
    remaining_lines = _exclude_longest_basket(lines, products)

    def build_join_side(suffix: str) -> DataFrame:
        return remaining_lines.selectExpr(
            "order_id",
            f"product_id AS product_{suffix}",
            f"longest AS longest_{suffix}",
        )

    partial_counts = (
        tiled_join(build_join_side("a"), build_join_side("b"), ["order_id"])
        .filter("product_a < product_b")
        .groupBy(
            "product_a",
            "product_b",
            F.expr("least(longest_a, longest_b).order_id AS order_id"),
            F.expr("if(longest_a < longest_b, product_b, product_a) AS product_id"),
        )
        .agg(F.count("*").alias("found_in"))
    )
    basket_lookup = lines.select("order_id", "product_id", F.lit(1).alias("looked_up"))
    return (
        partial_counts.join(basket_lookup, ["order_id", "product_id"], "left")
        .selectExpr(
            "product_a", "product_b", "found_in + zeroifnull(looked_up) AS basket_count"
        )
        .filter("basket_count >= 2")
    )


def partner_counts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Count each product's distinct co-purchased products (``partners``).

    The count is the other products in its longest basket plus those that co-occur only in other baskets.
    Products in the same set of long baskets have the same partners there, so these are computed once
    for a representative product (``stand_in``).
    """
    is_long = F.col("size") > LONG_BASKET
    digests = (
        lines.filter(is_long)
        .groupBy("product_id")
        .agg(set_digest("order_id").alias("baskets"))
    )
    min_ids = digests.groupBy("baskets").agg(F.min("product_id").alias("stand_in"))
    representatives = materialize(
        join_dimension(digests, min_ids, ["baskets"], "inner").drop("baskets")
    )
    remaining_lines = join_dimension(
        _exclude_longest_basket(lines, products), representatives, ["product_id"]
    )
    partner_lines = lines.selectExpr("order_id", "product_id AS partner")

    def find_extra_partners(product_lines: DataFrame) -> DataFrame:
        left = materialize(
            product_lines.selectExpr(
                "order_id", "product_id", "stand_in", "longest.order_id AS home"
            )
        )
        pairs = (
            tiled_join(left, partner_lines, ["order_id"])
            .drop("order_id")
            .withColumnRenamed("home", "order_id")
        )
        return join_dimension(
            pairs.distinct(), partner_lines, ["order_id", "partner"], "left_anti"
        )

    long_pairs = find_extra_partners(
        remaining_lines.filter(is_long).filter("product_id = stand_in")
    )
    long_pairs = materialize(long_pairs.select("stand_in", "partner"))
    short_pairs = join_dimension(
        find_extra_partners(remaining_lines.filter(~is_long)),
        long_pairs,
        ["stand_in", "partner"],
        "left_anti",
    )
    long_counts = join_dimension(
        representatives,
        long_pairs.groupBy("stand_in").agg(F.count("*").alias("in_long")),
        ["stand_in"],
    )
    short_counts = short_pairs.groupBy("product_id").agg(F.count("*").alias("in_short"))
    counts = products.join(long_counts, "product_id", "left").join(
        short_counts, "product_id", "left"
    )
    return counts.selectExpr(
        "product_id",
        "longest.size - 1 + zeroifnull(in_long) + zeroifnull(in_short) AS partners",
    )


def pair_affinity(documents: DataFrame) -> DataFrame:
    """Compute confidence in both directions and lift for product pairs that occur in at least two baskets."""
    lines = basket_lines_with_size(documents)
    products = product_basket_stats(lines)
    pairs = find_cooccurring_pairs(lines, products)
    for side in ("a", "b"):
        counts = products.selectExpr(
            f"product_id AS product_{side}", f"double(baskets) AS baskets_{side}"
        )
        pairs = join_dimension(pairs, counts, [f"product_{side}"], "inner")

    total_baskets = lines.agg(F.count_distinct("order_id").cast("double")).scalar()
    pair_count = F.col("basket_count")
    count_a = F.col("baskets_a")
    count_b = F.col("baskets_b")
    return pairs.select(
        "product_a",
        "product_b",
        "basket_count",
        (pair_count / count_a).alias("confidence_a"),
        (pair_count / count_b).alias("confidence_b"),
        (pair_count * total_baskets / (count_a * count_b)).alias("lift"),
    )


def _exclude_longest_basket(lines: DataFrame, products: DataFrame) -> DataFrame:
    with_longest = join_dimension(
        lines.filter("size > 1"),
        products.select("product_id", "longest"),
        ["product_id"],
        "inner",
    )
    return with_longest.filter("order_id != longest.order_id")
