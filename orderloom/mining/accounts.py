"""Entity resolution for accounts that belong to one person and split that person's lifetime value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import clean_email, squeeze
from orderloom.operators.components import component_roots
from orderloom.operators.enrichment import build_customer_dimension
from orderloom.operators.keyed import join_dimension
from orderloom.operators.pairs import tiled_join
from orderloom.session import materialize, get_parallelism


def linked_accounts(users: DataFrame, documents: DataFrame) -> DataFrame:
    """Assign each customer ID to a connected component of IDs linked by shared email addresses."""
    customer_emails = materialize(
        users.select("user_id", "email")
        .union(documents.select("customer.id", "customer.email"))
        .select(
            F.col("user_id").alias("customer_id"),
            clean_email(F.col("email")).alias("email"),
        )
        .dropna()
        .distinct()
    )
    # Link each ID to the minimum ID for its email, so only one edge per ID and email is needed.
    email_stats = customer_emails.groupBy("email").agg(
        F.min("customer_id").alias("first_id"), F.count("*").alias("ids")
    )
    edges = join_dimension(
        customer_emails,
        email_stats.filter("email != '' AND ids > 1"),
        ["email"],
        "inner",
    )
    roots = component_roots(edges.select("customer_id", "first_id")).toDF(
        "customer_id", "group_id"
    )

    customer_groups = (
        customer_emails.select("customer_id")
        .distinct()
        .join(roots, "customer_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "customer_id"))
    )
    group_sizes = roots.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    return join_dimension(customer_groups, group_sizes, ["group_id"]).fillna(
        1, ["group_size"]
    )


def near_duplicate_customers(users: DataFrame) -> DataFrame:
    """Return pairs of users in the same city with names within edit distance 1, ignoring case and extra whitespace.

    Names are deduplicated per city before matching, and the matches are then joined back to users.
    """
    normalised = build_customer_dimension(users).select(
        "customer_id",
        F.lower(squeeze(F.col("city"))).alias("city"),
        F.lower("name").alias("name"),
    )
    customers = materialize(normalised).filter("name != '' AND city != ''")
    name_counts = customers.groupBy("city", "name").count()
    exact_matches = name_counts.filter("count > 1").selectExpr(
        "city", "name AS name_a", "name AS name_b"
    )
    matches = materialize(
        exact_matches.unionByName(_find_single_edit_pairs(name_counts))
    )

    def build_join_side(side: str) -> DataFrame:
        renamed = customers.toDF(f"id_{side}", "city", f"name_{side}")
        return join_dimension(renamed, matches, ["city", f"name_{side}"], "inner")

    pairs = tiled_join(
        build_join_side("a"), build_join_side("b"), matches.columns
    ).filter("name_a != name_b OR id_a < id_b")
    return pairs.selectExpr(
        "least(id_a, id_b) AS customer_a",
        "greatest(id_a, id_b) AS customer_b",
        "int(name_a != name_b) AS edits",
    )


def _find_single_edit_pairs(names: DataFrame) -> DataFrame:
    """Return pairs of names in the same city with a Levenshtein distance of 1.

    Each blocking key hashes the prefix and suffix left by splitting a name around one code point or between two.
    Names that share a key differ in only one code point, so there are no false positives and block
    size is bounded by the alphabet size. The final distance check only guards against hash collisions.
    """
    prefix = F.expr("left(name, int(step DIV 2))")
    suffix = F.expr("substr(name, int((step + 3) DIV 2))")
    blocking_keys = (
        names.repartition(get_parallelism(names.sparkSession), "city", "name")
        .withColumn("step", F.expr("explode(sequence(0, 2 * length(name)))"))
        .select(F.xxhash64("city", prefix, suffix).alias("cut"), "city", "name")
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and could wrongly trigger a broadcast.
    right = blocking_keys.withColumnRenamed("name", "name_b").hint("merge")
    candidates = blocking_keys.withColumnRenamed("name", "name_a").join(
        right, ["cut", "city"]
    )
    return (
        candidates.filter("name_a < name_b AND levenshtein(name_a, name_b, 1) = 1")
        .drop("cut")
        .distinct()
    )
