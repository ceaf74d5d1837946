"""Customer reports built from the warehouse tables.

Orders are always pre-aggregated before applying a window partitioned by customer, so each partition
has at most one row per day or month, regardless of skew in order counts.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.keyed import top_n_per_key
from orderloom.operators.ordering import exact_quantiles, with_running_sums
from orderloom.operators.scoring import score_customers
from orderloom.schemas import MONEY_SUM
from orderloom.session import materialize

RFM_LEVELS = 5


def compute_customer_totals(orders: DataFrame) -> DataFrame:
    """Aggregate orders by customer into ``total_orders``, exact ``total_spent`` and ``last_order_date``."""
    return orders.groupBy("customer_id").agg(
        F.count("*").alias("total_orders"),
        F.sum("final_amount").alias("total_spent"),
        F.max("order_date").alias("last_order_date"),
    )


def latest_order_date(orders: DataFrame) -> Column:
    """Return the table's latest order date as a scalar subquery."""
    return orders.agg(F.max("order_date")).scalar()


def top_customers(customers: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by lifetime value score, breaking ties by lowest id."""
    score = F.col("lifetime_value_score")
    output_columns = (
        "full_name",
        "email_domain",
        "customer_segment",
        "lifetime_value_score",
    )
    top_n = customers.orderBy(score.desc(), "customer_id").limit(n)
    ranking = top_n.agg(
        F.sort_array(
            F.collect_list(F.struct(-score, "customer_id", *output_columns))
        ).alias("podium")
    )
    return ranking.select(
        F.posexplode("podium").alias("position", "customer")
    ).selectExpr(
        "customer.customer_id",
        "position + 1L AS place",
        *(f"customer.{name}" for name in output_columns),
    )


def top_customers_per_city(
    customers: DataFrame, orders: DataFrame, n: int = 3
) -> DataFrame:
    """Return each city's top ``n`` customers by score, with their latest order. Null cities form their own group."""
    scores = customers.select("customer_id", "city", "lifetime_value_score")
    top_n = top_n_per_key(
        scores, ["city"], [F.desc("lifetime_value_score"), "customer_id"], n
    )
    latest_orders = orders.groupBy("customer_id").agg(
        F.max(F.struct("order_date", "order_hour", "order_id")).alias("last")
    )
    return top_n.join(latest_orders, "customer_id", "left").selectExpr(
        "customer_id",
        "city",
        "place",
        "lifetime_value_score",
        "last.order_id AS last_order_id",
        "last.order_date AS last_order_date",
    )


def rescore_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Recompute totals, scores and segments from all stored orders, and include the stored segment.

    Stored scores come from different loads and so have different scales; recomputed scores share one scale.
    """
    totals = compute_customer_totals(orders).selectExpr(
        "customer_id", "total_orders", "double(total_spent) AS total_spent"
    )
    stored_segments = customers.selectExpr(
        "customer_id", "customer_segment AS stored_segment"
    )
    return score_customers(totals).join(stored_segments, "customer_id", "left")


def email_domain_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate customer, segment and city counts, mean score and revenue by email domain."""
    segment_counts = [
        F.count_if(F.col("customer_segment") == name).alias(f"{name.lower()}_customers")
        for name in ("High", "Medium", "Low")
    ]
    return (
        customers.drop("total_orders", "total_spent")
        .join(compute_customer_totals(orders), "customer_id", "left")
        .groupBy("email_domain")
        .agg(
            F.count("*").alias("customers"),
            *segment_counts,
            F.count_distinct("city").alias("cities"),
            F.expr("double(sum(lifetime_value_score)) / count(*) AS mean_score"),
            F.zeroifnull(F.sum("total_orders")).alias("order_count"),
            F.zeroifnull(F.sum("total_spent")).cast(MONEY_SUM).alias("revenue"),
        )
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue per cohort, grouping customers by the month of their first order."""
    monthly_revenue = orders.groupBy(
        "customer_id", F.trunc("order_date", "month").alias("month")
    ).agg(F.sum("final_amount").alias("revenue"))
    cohort_activity = (
        monthly_revenue.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month")
            .cast("bigint")
            .alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        )
    )
    # Every customer is active in their cohort's first month, so the maximum active count is the cohort size.
    with_cohort_size = cohort_activity.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return with_cohort_size.selectExpr(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        "active_customers / cohort_size AS retention",
        "revenue",
    )


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Score each buyer's recency, frequency and spend from 1 to 5 by the share of buyers ranked strictly lower.

    A buyer outranks at least 20% of all buyers if and only if their value exceeds the first quintile,
    and so on. Twelve exact quantile thresholds therefore replace three global rankings.
    """
    customer_metrics = materialize(
        compute_customer_totals(orders).select(
            "customer_id",
            F.datediff(latest_order_date(orders), "last_order_date")
            .cast("bigint")
            .alias("recency_days"),
            F.col("total_orders").alias("order_count"),
            "total_spent",
        )
    )
    metric_exprs = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("total_spent"),
    }
    quintiles = {
        f"cut_{level}": Fraction(level, RFM_LEVELS) for level in range(1, RFM_LEVELS)
    }
    metric_values = customer_metrics.withColumns(metric_exprs).unpivot(
        [], list(metric_exprs), "score", "value"
    )
    thresholds = exact_quantiles(metric_values, ["score"], "value", quintiles)
    thresholds_by_score = thresholds.agg(
        F.map_from_entries(F.collect_list(F.struct("score", F.array(*quintiles))))
    ).scalar()

    def compute_score(name: str) -> Column:
        return (
            F.size(
                F.filter(
                    F.col("cut_offs")[name],
                    lambda threshold: metric_exprs[name] > threshold,
                )
            )
            + 1
        )

    return (
        customer_metrics.withColumn("cut_offs", thresholds_by_score)
        .withColumns({name: compute_score(name) for name in metric_exprs})
        .drop("cut_offs")
    )


def reorder_gaps(orders: DataFrame) -> DataFrame:
    """Compute each repeat buyer's median and longest gap between order dates, flagging a longer current gap as overdue."""
    previous_order_date = F.lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    gap_stats = (
        orders.select("customer_id", "order_date")
        .distinct()
        .withColumn("gap", F.datediff("order_date", previous_order_date).cast("bigint"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_days"),
            F.median("gap").alias("median_gap_days"),
            F.max("gap").alias("longest_gap_days"),
            F.max("order_date").alias("last_date"),
        )
    )
    return (
        gap_stats.filter("order_days > 1")
        .withColumn(
            "days_since_last",
            F.datediff(latest_order_date(orders), "last_date").cast("bigint"),
        )
        .withColumn("is_overdue", F.col("days_since_last") > F.col("longest_gap_days"))
        .drop("last_date")
    )


def revenue_concentration(orders: DataFrame) -> DataFrame:
    """Rank all buyers by spend, with the cumulative revenue and revenue share at each rank."""
    customer_spend = compute_customer_totals(orders).select(
        "customer_id", "total_spent"
    )
    running_sum_exprs = {"place": F.lit(1), "running_spent": F.col("total_spent")}
    ranked = with_running_sums(
        customer_spend, [F.desc("total_spent"), "customer_id"], running_sum_exprs
    )
    total_revenue = orders.agg(F.sum("final_amount").cast("double")).scalar()
    running_share = F.try_divide(F.col("running_spent").cast("double"), total_revenue)
    return ranked.select(
        "customer_id",
        "place",
        "total_spent",
        "running_spent",
        running_share.alias("running_share"),
    )
