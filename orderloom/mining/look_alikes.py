"""Find each customer's nearest neighbour by the Jaccard similarity of their purchased products.

Best sellers make the number of matching pairs quadratic, so the search uses prefix filtering to find
the best match without enumerating them all. Products are sorted by ascending frequency, and sets are
bucketed by the first products they could have in common. A set is active in a bucket while its match
could still improve there:

* A bucket with few active sets compares each of them with all its members.
* An oversized bucket compares its members with its smallest set only. That is the best match among
  sets with no further overlap; the rest are compared after the bucket is split by one more product.

A candidate is pruned only if an upper bound shows that it cannot improve a result by more than the tolerance.
Bitmap sketches reject most candidates during the join, so few pairs are shuffled or verified product by product.
Sets are always stored as one row per product, so there is no limit on account size.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.keyed import (
    first_per_key,
    join_dimension,
    set_digest,
    split_by_candidate_keys,
)
from orderloom.operators.ordering import with_row_number
from orderloom.session import materialize

# Number of 64-bit words in a set's bitmap sketch. Each product sets one bit.
SKETCH_WORDS = 4


@dataclass(frozen=True)
class MatchRule:
    """Minimum product overlap and Jaccard similarity required for two customers to match."""

    min_shared: int = 3
    min_similarity: float = 0.5

    def holds(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether sets with the given sizes and overlap meet both thresholds."""
        return (overlap >= self.min_shared) & (
            overlap / (size + other_size - overlap) >= self.min_similarity
        )


def find_similar_customers(
    documents: DataFrame,
    rule: MatchRule = MatchRule(),
    tolerance: float = 0.05,
    crowd: int = 100,
) -> DataFrame:
    """Return one match per customer who has any, with an exact ``similarity`` within ``tolerance`` of their best.

    A bucket is split when it has more than ``crowd`` active sets. This may affect which match
    within the tolerance is returned, but never whether a customer gets one.
    """
    set_items, set_stats = _product_sets(documents, rule)

    # Customers with identical sets have similarity 1. Deduplicate them, using the lowest ID as the representative.
    id_bounds = F.min("customer_id").alias("customer_id"), F.max("customer_id").alias(
        "twin"
    )
    distinct_sets = materialize(
        set_stats.groupBy("digest").agg(
            *id_bounds, F.min_by("sketch", "customer_id").alias("sketch")
        )
    )
    duplicate_sets = distinct_sets.filter("twin != customer_id").withColumn(
        "similarity", F.lit(1.0)
    )
    representatives = duplicate_sets.selectExpr(
        "digest", "customer_id AS similar_customer_id", "similarity"
    )
    duplicate_matches = join_dimension(
        set_stats, representatives, ["digest"], "inner"
    ).filter("customer_id != similar_customer_id")

    initial_matches = duplicate_sets.selectExpr(
        "customer_id", "twin AS similar_customer_id", "similarity"
    )
    best_matches = _refine_matches(
        distinct_sets.select("customer_id", "sketch"),
        set_items,
        initial_matches,
        rule,
        tolerance,
        crowd,
    )
    return best_matches.unionByName(duplicate_matches.select(*best_matches.columns))


def _refine_matches(
    customers: DataFrame,
    set_items: DataFrame,
    best_matches: DataFrame,
    rule: MatchRule,
    tolerance: float,
    crowd: int,
) -> DataFrame:
    """Improve ``best_matches`` by increasing the prefix length until no bucket is oversized."""
    prefixes = customers.selectExpr("customer_id", "0L AS bucket", "0L AS passed")
    most_similar_first = F.struct(-F.col("similarity"), "similar_customer_id")
    for depth in count(1):
        bucketed = _prune_buckets(
            _extend_prefixes(prefixes, set_items, depth, rule),
            best_matches,
            depth,
            tolerance,
        )
        oversized = bucketed.filter(F.col("seekers") > crowd)
        matches = _verify_pairs(
            materialize(_generate_candidate_pairs(bucketed, customers, rule, crowd)),
            set_items,
            rule,
        )
        best_matches = materialize(
            first_per_key(
                best_matches.union(matches), ["customer_id"], most_similar_first
            )
        )
        if oversized.isEmpty():
            return best_matches
        prefixes = oversized.select("customer_id", "bucket", "passed")


def _product_sets(documents: DataFrame, rule: MatchRule) -> tuple[DataFrame, DataFrame]:
    """Return the products of customers who could match, ranked rarest first (``place``), and per-set statistics."""
    exploded = documents.select(
        F.col("customer.id").alias("customer_id"),
        F.explode("products.id").alias("product_id"),
    )
    purchases = materialize(exploded.dropna().distinct())
    buyer_counts = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    eligible = join_dimension(
        purchases, _filter_by_set_size(purchases, rule), ["customer_id"], "left_semi"
    )
    ranked = with_row_number(
        join_dimension(eligible, buyer_counts, ["product_id"], "inner"),
        ["customer_id", "buyers", "product_id"],
        "row",
    )
    agg_exprs = (
        F.min("row").alias("first_row"),
        F.count("*").alias("size"),
        set_digest("product_id").alias("digest"),
    )
    set_stats = materialize(
        ranked.groupBy("customer_id").agg(*agg_exprs, _sketch().alias("sketch"))
    )
    set_items = join_dimension(ranked, set_stats, ["customer_id"], "inner")
    return (
        materialize(
            set_items.selectExpr(
                "customer_id", "size", "product_id", "row - first_row + 1 AS place"
            )
        ),
        set_stats,
    )


def _sketch() -> Column:
    """Return an aggregate expression that hashes a set's products into a bitmap."""
    bit = f"int(pmod(xxhash64(product_id), {64 * SKETCH_WORDS}))"
    words = (
        f"bit_or(if({bit} DIV 64 = {word}, shiftleft(1L, {bit} % 64), 0L))"
        for word in range(SKETCH_WORDS)
    )
    return F.array(*map(F.expr, words))


def _filter_by_set_size(purchases: DataFrame, rule: MatchRule) -> DataFrame:
    """Return customers whose set size is close enough to another's to match, so a single huge account is skipped."""
    sizes = (
        purchases.groupBy("customer_id")
        .count()
        .filter(F.col("count") >= rule.min_shared)
    )
    # Bins are slightly wider than the maximum size ratio of a match, so matches fall in the same or adjacent bins.
    binned = sizes.withColumn(
        "size_class", F.floor(F.log(1.01 / rule.min_similarity, F.col("count")))
    )
    adjacent_bins = binned.selectExpr(
        "explode(sequence(size_class - 1, size_class + 1)) AS size_class"
    )
    eligible_bins = (
        adjacent_bins.groupBy("size_class")
        .count()
        .filter("count > 1")
        .select("size_class")
    )
    return join_dimension(binned, eligible_bins, ["size_class"], "left_semi").select(
        "customer_id"
    )


def _extend_prefixes(
    prefixes: DataFrame, set_items: DataFrame, depth: int, rule: MatchRule
) -> DataFrame:
    """Extend each prefix with every product after position ``passed`` that still allows the minimum overlap."""
    min_overlap = F.greatest(
        F.lit(rule.min_shared), F.ceil(F.col("size") * rule.min_similarity - 1e-9)
    )
    candidates = set_items.filter(F.col("place") <= F.col("size") - min_overlap + depth)
    if depth > 1:
        candidates, _ = split_by_candidate_keys(candidates, prefixes, ["customer_id"])
    extended = join_dimension(candidates, prefixes, ["customer_id"], "inner").filter(
        "place > passed"
    )
    return extended.selectExpr(
        "customer_id",
        "size",
        "xxhash64(bucket, product_id) AS bucket",
        "place AS passed",
    )


def _prune_buckets(
    prefixes: DataFrame, best_matches: DataFrame, depth: int, tolerance: float
) -> DataFrame:
    """Flag active sets (``seeks``) and keep buckets with an active set and at least one other member.

    ``reach`` is an upper bound on a set's overlap with any set whose first shared products are this bucket's prefix.
    """
    could_improve = F.col("reach") / F.col("size") > F.col("similarity") + tolerance
    flagged = (
        join_dimension(
            prefixes, best_matches.select("customer_id", "similarity"), ["customer_id"]
        )
        .withColumn("reach", F.col("size") - F.col("passed") + depth)
        .withColumn("seeks", F.coalesce(could_improve, F.lit(True)))
    )
    bucket_stats = flagged.groupBy("bucket").agg(
        F.count("*").alias("members"),
        F.count_if("seeks").alias("seekers"),
        F.min(F.struct("size", "customer_id"))["customer_id"].alias("smallest"),
    )
    return materialize(
        join_dimension(
            flagged,
            bucket_stats.filter("seekers > 0 AND members > 1"),
            ["bucket"],
            "inner",
        )
    )


def _generate_candidate_pairs(
    bucketed: DataFrame, sketches: DataFrame, rule: MatchRule, crowd: int
) -> DataFrame:
    """Generate candidate pairs within each bucket.

    Active sets are paired with all members. Oversized buckets instead pair each member with the smallest set,
    in both directions. The Hamming distance of two sketches is a lower bound on the sets' symmetric difference.
    """
    with_sketches = join_dimension(
        bucketed,
        split_by_candidate_keys(sketches, bucketed, ["customer_id"])[0],
        ["customer_id"],
        "inner",
    )
    columns = ("bucket", "customer_id", "size", "reach", "sketch")
    members = with_sketches.select(*columns).toDF(
        "bucket", "other_id", "other_size", "other_reach", "other_sketch"
    )
    probes = (
        with_sketches.withColumn("is_crowded", F.col("seekers") > crowd)
        .filter("if(is_crowded, customer_id = smallest, seeks)")
        .select(*columns, "is_crowded")
    )
    size = F.col("size")
    other_size = F.col("other_size")
    hamming_distance = sum(
        F.expr(f"bit_count(sketch[{word}] ^ other_sketch[{word}])")
        for word in range(SKETCH_WORDS)
    )
    position_filter = F.col("is_crowded") | rule.holds(
        F.least("reach", "other_reach"), size, other_size
    )
    sketch_filter = rule.holds(
        F.least(size, other_size, F.floor((size + other_size - hamming_distance) / 2)),
        size,
        other_size,
    )
    pairs = join_dimension(members, probes, ["bucket"], "inner").filter(
        F.expr("customer_id != other_id") & position_filter & sketch_filter
    )
    directed_pairs = pairs.selectExpr(
        "stack(2, customer_id, other_id, true, other_id, customer_id, is_crowded)"
    )
    return (
        directed_pairs.toDF("customer_id", "similar_customer_id", "is_asked")
        .filter("is_asked")
        .drop("is_asked")
        .distinct()
    )


def _verify_pairs(pairs: DataFrame, set_items: DataFrame, rule: MatchRule) -> DataFrame:
    pair_keys = ["customer_id", "similar_customer_id"]
    candidate_items, _ = split_by_candidate_keys(
        set_items,
        pairs.select(F.explode(F.array(*pair_keys)).alias("customer_id")),
        ["customer_id"],
    )
    left = join_dimension(pairs, candidate_items, ["customer_id"], "inner")
    right = candidate_items.selectExpr(
        "customer_id AS similar_customer_id", "size AS other_size", "product_id"
    )
    shared_items = join_dimension(
        left, right, ["similar_customer_id", "product_id"], "inner"
    ).groupBy(*pair_keys, "size", "other_size")
    overlap = F.col("count")
    size = F.col("size")
    other_size = F.col("other_size")
    matches = shared_items.count().filter(rule.holds(overlap, size, other_size))
    return matches.select(
        *pair_keys, (overlap / (size + other_size - overlap)).alias("similarity")
    )
