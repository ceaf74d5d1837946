"""Customer lifetime value scores and segments. Scores are relative to the population being scored."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import round_money
from orderloom.operators.keyed import join_dimension

# Weights of the three score components, and minimum scores for the High and Medium segments.
SPENT_WEIGHT = 0.5
ORDERS_WEIGHT = 0.3
AVERAGE_WEIGHT = 0.2
HIGH_FROM, MEDIUM_FROM = 70, 40


def min_max_scale(
    df: DataFrame, features: Mapping[str, Column], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add each named feature, min-max scaled to 0..1. A constant feature scales to 1.

    Bounds are computed over the whole table, or per ``group_by`` group. ``df`` is read
    twice, so materialize it first if it is expensive to compute.
    """
    numeric_cols = {name: value.cast("double") for name, value in features.items()}
    bounds = F.struct(
        *(
            F.struct(F.min(x).alias("low"), F.max(x).alias("high")).alias(name)
            for name, x in numeric_cols.items()
        )
    )
    bounds_df = df.groupBy(*group_by).agg(bounds.alias("_bounds"))
    with_bounds_df = (
        join_dimension(df, bounds_df, group_by)
        if group_by
        else df.withColumn("_bounds", bounds_df.scalar())
    )

    def scale_feature(name: str) -> Column:
        low = F.col(f"_bounds.{name}.low")
        high = F.col(f"_bounds.{name}.high")
        return F.when(low == high, 1.0).otherwise(
            F.try_divide(numeric_cols[name] - low, high - low)
        )

    return with_bounds_df.withColumns(
        {name: scale_feature(name) for name in numeric_cols}
    ).drop("_bounds")


def segment(score: Column) -> Column:
    """Classify a rounded score as ``High``, ``Medium`` or ``Low``."""
    return (
        F.when(score >= HIGH_FROM, "High")
        .when(score >= MEDIUM_FROM, "Medium")
        .otherwise("Low")
    )


def score_customers(totals_df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Add average order value, scaled components, score and segment from ``total_orders`` and ``total_spent``."""
    total_spent = F.col("total_spent")
    total_orders = F.col("total_orders")
    metrics_df = totals_df.withColumn(
        "avg_order_value", round_money(total_spent / total_orders)
    )
    components = {
        "spent_scaled": total_spent,
        "orders_scaled": total_orders,
        "average_scaled": F.col("avg_order_value"),
    }
    weighted_score = (
        F.col("spent_scaled") * SPENT_WEIGHT
        + F.col("orders_scaled") * ORDERS_WEIGHT
        + F.col("average_scaled") * AVERAGE_WEIGHT
    )
    return (
        min_max_scale(metrics_df, components, group_by)
        .withColumn("lifetime_value_score", round_money(weighted_score * 100.0))
        .withColumn("customer_segment", segment(F.col("lifetime_value_score")))
    )
