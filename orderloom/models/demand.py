"""Forecast daily orders per category from its recent level and weekly seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.reports.customers import latest_order_date
from orderloom.session import materialize

LEVEL_DAYS = 56
# A category's own weekday distribution outweighs the shop-wide prior once it has this many orders.
POOLING_ORDERS = 1000


def forecast_demand(orders: DataFrame, test_days: int = 28) -> DataFrame:
    """Backtest the forecast on the last ``test_days`` days, training on the earlier data.

    ``baseline_orders`` is the benchmark: mean daily orders over the preceding window of the same length.
    """
    daily_orders = materialize(
        orders.groupBy("dominant_category", "order_date")
        .agg(F.count("*").alias("orders"))
        .withColumn(
            "age", F.datediff(latest_order_date(orders), "order_date") - test_days
        )
    )
    history = daily_orders.filter("age >= 0")

    def sum_orders_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("orders")).otherwise(0))

    by_weekday = F.array(
        *(sum_orders_if(F.weekday("order_date") == day) for day in range(7))
    ).alias("by_weekday")
    total = F.sum("orders").alias("total")
    shop_stats = history.agg(
        F.struct(by_weekday, total, (F.max("age") + 1).alias("days"))
    ).scalar()
    category_stats = history.groupBy("dominant_category").agg(
        by_weekday,
        total,
        sum_orders_if(F.col("age") < LEVEL_DAYS).alias("recent"),
        (sum_orders_if(F.col("age") < test_days) / test_days).alias("baseline_orders"),
        F.expr("max(date_add(order_date, age)) AS cutoff"),
    )

    weekday = F.weekday("order_date")
    shop_share = (F.col("shop.by_weekday")[weekday] + 1) / (F.col("shop.total") + 7)
    weekday_share = (F.col("by_weekday")[weekday] + shop_share * POOLING_ORDERS) / (
        F.col("total") + POOLING_ORDERS
    )
    weekly_level = F.col("recent") * 7 / F.least("shop.days", F.lit(LEVEL_DAYS))
    return (
        category_stats.withColumn("shop", shop_stats)
        .withColumn(
            "order_date",
            F.explode(
                F.sequence(F.date_add("cutoff", 1), F.date_add("cutoff", test_days))
            ),
        )
        .join(
            daily_orders.filter("age < 0"), ["dominant_category", "order_date"], "left"
        )
        .select(
            "dominant_category",
            "order_date",
            F.zeroifnull("orders").alias("actual_orders"),
            "baseline_orders",
            (weekly_level * weekday_share).alias("forecast_orders"),
        )
    )
