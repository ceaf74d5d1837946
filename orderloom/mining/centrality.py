"""PageRank over the product co-purchase graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from orderloom.mining.baskets import (
    basket_lines_with_size,
    partner_counts,
    product_basket_stats,
)
from orderloom.operators.keyed import join_dimension
from orderloom.session import (
    ScratchSpace,
    run_in_parallel,
    materialize,
    get_parallelism,
)

SHORT_BASKET_THRESHOLD = 8
ITERATIONS_PER_CHECKPOINT = 4
ROUTES_PER_LANE = 100_000

_NODE_KEY = ["stop", "is_basket"]


def product_rank(
    documents: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank (``rank_score``) and degree (``partners``) for every product that shares a basket.

    Edges are weighted by the number of baskets containing both products.
    """
    lines = basket_lines_with_size(documents).filter("size > 1")
    products = product_basket_stats(lines)
    degrees, scores = run_in_parallel(
        lines.sparkSession,
        lambda: materialize(partner_counts(lines, products)),
        lambda: _run_pagerank(lines, products, iterations, damping),
    )
    return degrees.join(scores, "product_id")


def _run_pagerank(
    lines: DataFrame, products: DataFrame, iterations: int, damping: float
) -> DataFrame:
    uniform_score = 1 / max(products.count(), 1)
    inbound, outbound = _build_transition_edges(lines, products)
    product_salts = _compute_salt_counts(inbound, ["product_id"])
    node_salts = _compute_salt_counts(outbound, _NODE_KEY)
    inbound = _salt_and_partition_edges(
        inbound, ["product_id"], product_salts, _NODE_KEY, node_salts
    )
    outbound = _salt_and_partition_edges(
        outbound, _NODE_KEY, node_salts, ["product_id"], product_salts
    )
    contribution_sum = F.sum(F.col("rank_score") * F.col("share")).alias("flow")
    new_score = ((1 - damping) * uniform_score + damping * F.sum("flow")).alias(
        "rank_score"
    )

    def propagate(
        edges: DataFrame, values: DataFrame, start: list[str], end: list[str]
    ) -> GroupedData:
        salted_values = values.withColumn(
            "lane", F.expr("explode(sequence(0L, lanes - 1))")
        ).drop("lanes")
        return edges.join(salted_values, [*start, "lane"]).groupBy(*end, "lanes")

    scores = product_salts.withColumn("rank_score", F.lit(uniform_score))
    try:
        with ScratchSpace(lines.sparkSession) as scratch:
            for iteration in range(iterations):
                if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
                    scores = scratch.materialize(scores)
                contributions = propagate(
                    inbound, scores, ["product_id"], _NODE_KEY
                ).agg(contribution_sum)
                scores = propagate(
                    outbound, contributions, _NODE_KEY, ["product_id"]
                ).agg(new_score)
            return materialize(scores.drop("lanes"))
    finally:
        inbound.unpersist()
        outbound.unpersist()


def _compute_salt_counts(edges: DataFrame, start: list[str]) -> DataFrame:
    """Compute the number of salt values (``lanes``) per source node, so best sellers do not cause partition skew."""
    return materialize(
        edges.groupBy(*start).agg(F.ceil(F.count("*") / ROUTES_PER_LANE).alias("lanes"))
    )


def _salt_and_partition_edges(
    edges: DataFrame,
    start: list[str],
    src_salts: DataFrame,
    end: list[str],
    dst_salts: DataFrame,
) -> DataFrame:
    """Add each edge's salt (``lane``) and its destination's salt count (``lanes``).

    The edges are partitioned by join key and persisted to avoid shuffling them on every iteration.
    """
    salted = (
        join_dimension(edges, src_salts, start, "inner")
        .withColumn("lane", F.pmod(F.xxhash64(*end), "lanes"))
        .drop("lanes")
    )
    materialized = materialize(join_dimension(salted, dst_salts, end, "inner"))
    join_keys = [*start, "lane"]
    return (
        materialized.repartition(get_parallelism(edges.sparkSession), *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )


def _build_transition_edges(
    lines: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return weighted edges from products to intermediate nodes (``stop``), and edges from those nodes to products.

    Short baskets produce direct edges to co-purchased products, aggregated across baskets. A long
    basket becomes its own node linked to all its products, so it needs two edges per line rather
    than one per pair; a negative weight cancels each product's contribution to itself.
    """
    is_short = F.col("size") <= SHORT_BASKET_THRESHOLD
    short_lines = lines.filter(is_short)
    long_lines = lines.filter(~is_short)
    product_edges = (
        short_lines.join(
            short_lines.selectExpr("order_id", "product_id AS stop"), "order_id"
        )
        .filter("product_id != stop")
        .selectExpr("product_id", "stop", "false AS is_basket", "1 AS times")
    )
    basket_edges = long_lines.selectExpr(
        "product_id", "order_id AS stop", "true AS is_basket", "1 AS times"
    )
    self_loop_corrections = long_lines.selectExpr(
        "product_id", "product_id AS stop", "false AS is_basket", "-1 AS times"
    )
    edges = product_edges.union(basket_edges).union(self_loop_corrections)
    edge_counts = edges.groupBy("product_id", *_NODE_KEY).agg(
        F.sum("times").alias("times")
    )
    weighted_edges = join_dimension(edge_counts, products, ["product_id"], "inner")
    inbound = weighted_edges.selectExpr(
        "product_id", *_NODE_KEY, "times / weight AS share"
    )

    identity_edges = products.selectExpr(
        "product_id", "product_id AS stop", "false AS is_basket"
    )
    return materialize(inbound), materialize(
        identity_edges.union(basket_edges.drop("times"))
    )
