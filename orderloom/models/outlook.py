"""Predict repeat purchases and future spend from each customer's order history.

The last ``HORIZON_DAYS`` of the order table are the prediction window. Features use only
orders up to that cutoff, and held-out customers are excluded from training.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.models.holdout import HORIZON_DAYS, is_held_out
from orderloom.reports.customers import latest_order_date
from orderloom.session import materialize

FEATURES = (
    "past_orders",
    "recent_orders",
    "days_since_last",
    "days_since_first",
    "past_spent",
)
# A small ridge penalty keeps the fit well defined when features are constant or perfectly separate the classes.
RIDGE = 1e-3
# Cap log-scale predictions so the resulting amounts do not overflow in the warehouse.
MAX_LOG_AMOUNT = 37.0


def customer_histories(orders: DataFrame) -> DataFrame:
    """Build one row of features and labels per customer with an order on or before the cutoff."""
    age = F.datediff(latest_order_date(orders), "order_date") - HORIZON_DAYS
    is_past = F.col("age") >= 0
    amount = F.col("final_amount")
    histories = (
        orders.withColumn("age", age)
        .groupBy("customer_id")
        .agg(
            F.count_if(is_past).alias("past_orders"),
            F.count_if(is_past & (F.col("age") < HORIZON_DAYS)).alias("recent_orders"),
            F.min(F.when(is_past, F.col("age"))).alias("days_since_last"),
            F.max("age").alias("days_since_first"),
            F.sum(F.when(is_past, amount)).alias("past_spent"),
            F.bool_or(~is_past).alias("ordered_again"),
            F.zeroifnull(F.sum(F.when(~is_past, amount))).alias("future_spent"),
        )
    )
    return materialize(
        histories.filter("past_orders > 0").withColumn(
            "held_out", is_held_out(F.col("customer_id"))
        )
    )


def repeat_purchase(orders: DataFrame) -> DataFrame:
    """Predict each customer's ``probability`` of ordering again within the horizon using logistic regression."""
    predictions = _fit_predict(
        customer_histories(orders), F.col("ordered_again"), "binomial", untrained=0.5
    )
    return predictions.selectExpr(
        "customer_id",
        "past_orders",
        "ordered_again",
        "held_out",
        "prediction AS probability",
    )


def future_spend(orders: DataFrame) -> DataFrame:
    """Predict each customer's spend within the horizon (``predicted_spent``) using log-scale linear regression."""
    predictions = _fit_predict(
        customer_histories(orders),
        _log_scale("future_spent"),
        "gaussian",
        untrained=0.0,
    )
    amount = F.expm1(
        F.least(F.greatest("prediction", F.lit(0.0)), F.lit(MAX_LOG_AMOUNT))
    )
    return predictions.select(
        "customer_id",
        "past_spent",
        "future_spent",
        "held_out",
        amount.alias("predicted_spent"),
    )


def _log_scale(name: str) -> Column:
    return F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))


def _fit_predict(
    histories: DataFrame, label: Column, family: str, untrained: float
) -> DataFrame:
    examples = histories.withColumns(
        {
            "features": array_to_vector(F.array(*map(_log_scale, FEATURES))),
            "label": label.cast("double"),
        }
    )
    training = examples.filter("NOT held_out")
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return examples.withColumn(
            "prediction", F.lit(untrained if min_label is None else min_label)
        )
    return (
        GeneralizedLinearRegression(family=family, regParam=RIDGE)
        .fit(training)
        .transform(examples)
    )
