"""Query entry points that run the mining jobs on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.mining import accounts, baskets, bundles, centrality
from orderloom.mining.look_alikes import find_similar_customers
from orderloom.sources.tables import read_table, read_tables


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased product pairs with their confidence and lift."""
    return baskets.pair_affinity(read_table(spark, data_dir, "order_documents"))


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank in the co-purchase graph."""
    return centrality.product_rank(read_table(spark, data_dir, "order_documents"))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets as candidates for product bundles."""
    return bundles.find_frequent_itemsets(
        read_table(spark, data_dir, "order_documents")
    )


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each customer to another who bought a similar set of products."""
    return find_similar_customers(read_table(spark, data_dir, "order_documents"))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of customer IDs linked by shared email addresses."""
    return accounts.linked_accounts(
        *read_tables(spark, data_dir, "shop_users", "order_documents")
    )


def near_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of accounts that are likely duplicate registrations of the same person."""
    return accounts.near_duplicate_customers(read_table(spark, data_dir, "shop_users"))
