"""Query entry points that run the models on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.models.categories import propose_categories
from orderloom.models.clusters import cluster_customers
from orderloom.models.demand import forecast_demand
from orderloom.models.outlook import future_spend, repeat_purchase
from orderloom.models.recommendations import recommend
from orderloom.sources.tables import read_table


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to five clusters by spend, frequency, order value and tenure."""
    return cluster_customers(read_table(spark, data_dir, "warehouse_customers"))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's probability of ordering again within 90 days, with the actual outcome."""
    return repeat_purchase(read_table(spark, data_dir, "warehouse_orders"))


def future_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual spend over 90 days."""
    return future_spend(read_table(spark, data_dir, "warehouse_orders"))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer, excluding the last 90 days from training."""
    return recommend(read_table(spark, data_dir, "order_documents"))


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product, including unlabelled ones."""
    return propose_categories(read_table(spark, data_dir, "products"))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily orders per category over the last four weeks."""
    return forecast_demand(read_table(spark, data_dir, "warehouse_orders"))
