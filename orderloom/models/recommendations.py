"""Product recommendations based on popularity and basket co-occurrence.

Co-occurrence is counted within a small context window around each line, so the number of pairs grows linearly
rather than quadratically with basket size. This gives one ranked list of co-occurring products per product,
plus a global popularity ranking.

A candidate's score is the maximum of its popularity share and its co-occurrence probability with each of the
customer's products, weighted by how often they buy that product. Because the score is a maximum rather than a
sum, the best candidates are at the top of each list once already purchased products are excluded. Reading only
that prefix gives exactly the same result as scoring every product.

Candidates far outnumber purchases. They are counted up front to choose the number of partitions for ranking,
so per-task memory does not grow with the dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.utc import DAY, MICROS_PER_SECOND
from orderloom.models.holdout import HORIZON_DAYS
from orderloom.operators.keyed import join_dimension, top_n_per_key
from orderloom.operators.ordering import with_row_number, estimate_partition_count
from orderloom.operators.pairs import tiled_join
from orderloom.session import run_in_parallel, materialize

# Context window size on each side of a line, and the weight of co-occurrence relative to popularity.
CONTEXT_LINES = 4
COOCCURRENCE_WEIGHT = 2
# Added to denominators to down-weight estimates based on few observations.
SMOOTHING = 3
# Ranked lists are packed into blocks of this many entries per row for the join.
PLACES_PER_ROW = 256
# To limit skew, a customer's candidates get one extra salt bucket (lane) per this many purchased products.
PRODUCTS_PER_LANE = 256


def recommend(
    documents: DataFrame, count: int = 10, held_out_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products, training on all but the last ``held_out_days``."""
    training_documents = _training_documents(documents, held_out_days)
    lines = training_documents.selectExpr(
        "customer.id AS customer_id", "explode(products.id) AS product_id"
    ).dropna()
    purchase_counts = materialize(
        lines.groupBy("customer_id", "product_id").agg(F.count("*").alias("lines"))
    )
    customer_totals = purchase_counts.groupBy("customer_id").agg(
        F.count("*").alias("products"), F.sum("lines").alias("all_lines")
    )
    customers, popularity, cooccurrences = run_in_parallel(
        documents.sparkSession,
        lambda: materialize(
            customer_totals.withColumn(
                "lanes", F.expr(f"products DIV {PRODUCTS_PER_LANE} + 1")
            )
        ),
        lambda: _rank_by_popularity(purchase_counts),
        lambda: _rank_cooccurring_products(training_documents),
    )

    purchases = join_dimension(purchase_counts, customers, ["customer_id"], "inner")
    rank_bounds = cooccurrences.groupBy("product_id").agg(
        F.min("place").alias("first"), F.max("place").alias("end")
    )
    cooccurrence_ranges = materialize(
        join_dimension(purchases, rank_bounds, ["product_id"], "inner").selectExpr(
            "customer_id",
            "lanes",
            f"{COOCCURRENCE_WEIGHT} * lines / (all_lines + {SMOOTHING}) AS weight",
            "first",
            f"least(first + products + {count - 1}, end) AS last",
        )
    )
    popularity_ranges = customers.selectExpr(
        "customer_id",
        "lanes",
        "1D AS weight",
        "0L AS first",
        f"products + {count - 1} AS last",
    )
    (candidate_count,) = (
        cooccurrence_ranges.union(popularity_ranges)
        .agg(F.expr("zeroifnull(sum(last - first + 1))"))
        .first()
    )
    candidates = (
        _expand_candidate_ranges(
            cooccurrence_ranges,
            cooccurrences.selectExpr("place", "companion AS product_id", "chance"),
        )
        .union(
            _expand_candidate_ranges(
                popularity_ranges,
                popularity.selectExpr("place", "product_id", "share AS chance"),
            )
        )
        .unionByName(
            purchases.select("customer_id", "lanes", "product_id", "lines"),
            allowMissingColumns=True,
        )
        .withColumn("lane", F.pmod(F.xxhash64("product_id"), "lanes"))
        .repartition(
            estimate_partition_count(documents.sparkSession, candidate_count),
            "customer_id",
            "lane",
        )
        .groupBy("customer_id", "lane", "product_id")
        .agg(F.max("score").alias("score"), F.count("lines").alias("owned"))
        .filter("owned = 0")
    )
    top_candidates = top_n_per_key(
        candidates, ["customer_id"], [F.desc("score"), "product_id"], count
    )
    return top_candidates.select(
        "customer_id", F.col("place").cast("int"), "product_id"
    )


def _training_documents(documents: DataFrame, held_out_days: int) -> DataFrame:
    purchases = documents.filter(
        "customer.id IS NOT NULL AND exists(products.id, id -> id IS NOT NULL)"
    )
    order_micros = F.unix_micros("order_timestamp")
    return purchases.filter(
        order_micros
        <= purchases.agg(F.max(order_micros)).scalar()
        - held_out_days * DAY * MICROS_PER_SECOND
    )


def _rank_by_popularity(purchase_counts: DataFrame) -> DataFrame:
    """Rank products by distinct buyers, returning each one's purchase ``share`` and zero-based rank ``place``."""
    buyer_counts = purchase_counts.groupBy("product_id").count()
    shares = buyer_counts.select(
        "product_id",
        (F.col("count") / purchase_counts.agg(F.count("*")).scalar()).alias("share"),
    )
    return with_row_number(shares, [F.desc("share"), "product_id"], "place")


def _rank_cooccurring_products(training_documents: DataFrame) -> DataFrame:
    """Rank each product's co-occurring products by descending probability (``chance``).

    Each product's list occupies a contiguous ``place`` range. Pairs seen only once are dropped as noise.
    """
    baskets = training_documents.selectExpr("array_compact(products.id) AS ids")
    shifted_ids_sql = ", ".join(
        f"slice(ids, {1 + offset}, size(ids))" for offset in range(1, CONTEXT_LINES + 1)
    )
    context = baskets.selectExpr(f"inline(arrays_zip(ids, {shifted_ids_sql}))")
    cooccurrences = context.select(
        F.col("ids").alias("one"),
        F.explode(F.array(*context.columns[1:])).alias("other"),
    )
    pairs = cooccurrences.filter("one != other").selectExpr(
        "least(one, other) AS low", "greatest(one, other) AS high"
    )
    pair_counts = pairs.groupBy("low", "high").count().filter("count > 1")
    symmetric_pairs = pair_counts.selectExpr(
        "stack(2, low, high, high, low) AS (product_id, companion)", "count"
    )
    line_counts = context.groupBy(F.col("ids").alias("product_id")).agg(
        F.count("*").alias("lines")
    )
    probabilities = join_dimension(
        symmetric_pairs, line_counts, ["product_id"], "inner"
    ).selectExpr(
        "product_id", "companion", f"(count - 1) / (lines + {SMOOTHING}) AS chance"
    )
    return with_row_number(
        probabilities, ["product_id", F.desc("chance"), "companion"], "place"
    )


def _expand_candidate_ranges(
    ranges: DataFrame, ranked_products: DataFrame
) -> DataFrame:
    """Expand each range into the ``ranked_products`` from rank ``first`` to ``last``, with their ``score``.

    Ranges are joined to whole blocks of ranks and exploded afterwards, so the join never sorts individual candidates.
    """
    entries = F.sort_array(F.collect_list(F.struct("place", "product_id", "chance")))
    blocks = ranked_products.groupBy(
        F.expr(f"place DIV {PLACES_PER_ROW}").alias("block")
    ).agg(entries.alias("entries"))
    block_ids = F.expr(
        f"explode(sequence(first DIV {PLACES_PER_ROW}, last DIV {PLACES_PER_ROW}))"
    )
    block_start = F.col("block") * PLACES_PER_ROW
    first = F.greatest("first", block_start)
    last = F.least("last", block_start + (PLACES_PER_ROW - 1))
    entries_in_range = F.slice(
        "entries", (first - block_start + 1).cast("int"), (last - first + 1).cast("int")
    )
    joined = tiled_join(ranges.withColumn("block", block_ids), blocks, ["block"])
    candidates = joined.select(
        "customer_id", "lanes", "weight", F.inline(entries_in_range)
    )
    return candidates.selectExpr(
        "customer_id", "lanes", "product_id", "weight * chance AS score"
    )
