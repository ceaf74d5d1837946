"""Data quality checks for staged batches and existing warehouse data."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.constraints import (
    CUSTOMERS,
    ORDERS,
    WarehouseTable,
    get_latest_records,
    find_early_arriving_orders,
    validate_load,
    validate_constraints,
    violations,
    find_orphan_orders,
)
from orderloom.operators.keyed import join_dimension
from orderloom.operators.ordering import exact_quantiles


def find_constraint_violations(
    staged_customers: DataFrame, staged_orders: DataFrame
) -> DataFrame:
    """Return each staged value the warehouse would reject, with the first constraint it violates."""
    customer_violations = violations(
        validate_constraints(staged_customers, CUSTOMERS).rejected, CUSTOMERS
    )
    return customer_violations.union(
        violations(validate_constraints(staged_orders, ORDERS).rejected, ORDERS)
    )


def find_foreign_key_violations(
    staged_orders: DataFrame, staged_customers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Find staged orders that would be loaded before the customer they reference."""
    orphan_orders = find_orphan_orders(
        staged_orders.select("order_id", "batch_at", "customer_id"), customers
    )
    return find_early_arriving_orders(orphan_orders, staged_customers).distinct()


def load_preview(
    staged_customers: DataFrame,
    staged_orders: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Dry-run the merge of the staged rows, counting matched and changed target rows per column."""
    validation_results = validate_load(staged_customers, staged_orders, customers)

    def preview_merge(table: WarehouseTable, target: DataFrame) -> DataFrame:
        matched = (
            get_latest_records(validation_results[table].accepted, table)
            .alias("new")
            .join(target.alias("old"), table.key)
        )
        change_counts = (
            F.struct(F.lit(name), F.count_if(F.expr(f"NOT new.{name} <=> old.{name}")))
            for name in table.schema.names
            if name != table.key
        )
        summary = matched.agg(
            F.count("*").alias("rows_matched"), F.array(*change_counts).alias("changes")
        )
        column_changes = F.inline("changes").alias("column_name", "rows_changed")
        return summary.select(
            F.lit(table.name).alias("table_name"), column_changes, "rows_matched"
        )

    return preview_merge(CUSTOMERS, customers).union(preview_merge(ORDERS, orders))


def compute_table_totals(df: DataFrame, table: WarehouseTable) -> DataFrame:
    """Return one row with a warehouse table's row count and the sum of its main amount column."""
    return df.agg(
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("rows_held"),
        F.zeroifnull(F.sum(table.amount)).alias("amount_held"),
    )


def find_customer_total_drift(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Find customers whose stored totals do not match their stored orders, as happens after partial loads."""
    actual_totals = orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.sum("final_amount").alias("spent")
    )
    comparison = customers.join(actual_totals, "customer_id", "left").selectExpr(
        "customer_id",
        "bigint(total_orders) AS stored_orders",
        "zeroifnull(orders) AS actual_orders",
        "total_spent AS stored_spent",
        "zeroifnull(spent) AS actual_spent",
        "total_spent - zeroifnull(spent) AS spent_gap",
    )
    return comparison.filter("stored_orders != actual_orders OR spent_gap != 0")


def order_value_outliers(orders: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find orders more than ``iqr_multiplier`` interquartile ranges outside their category's exact quartiles."""
    group_keys = ["dominant_category"]
    quartiles = {"lower_quartile": Fraction(1, 4), "upper_quartile": Fraction(3, 4)}
    category_quartiles = exact_quantiles(orders, group_keys, "final_amount", quartiles)
    amount = F.col("final_amount")
    q1 = F.col("lower_quartile")
    q3 = F.col("upper_quartile")
    margin = (q3 - q1) * iqr_multiplier
    direction = F.when(amount > q3 + margin, "high").when(amount < q1 - margin, "low")
    orders_with_quartiles = join_dimension(
        orders.select("order_id", "customer_id", *group_keys, "final_amount"),
        category_quartiles,
        group_keys,
        "inner",
    )
    return orders_with_quartiles.withColumn("direction", direction).dropna(
        subset="direction"
    )
