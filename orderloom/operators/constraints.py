"""Validate rows against the warehouse's column constraints, types and foreign key before loading."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, ShortType, StructField, StructType

from orderloom.operators.keyed import last_per_key, join_dimension
from orderloom.operators.validation import REASONS, ValidationResult
from orderloom.schemas import INT, TEXT, WAREHOUSE_CUSTOMERS, WAREHOUSE_ORDERS
from orderloom.session import materialize

# Maximum text lengths in code points, and the only nullable column.
DEFAULT_MAX_TEXT_LENGTH = 255
MAX_TEXT_LENGTH_OVERRIDES = {"email": 254, "customer_segment": 10}
NULLABLE_COLUMNS = ("city",)

FOREIGN_KEY_REASON = "customer_id:foreign_key"


@dataclass(frozen=True, eq=False)
class WarehouseTable:
    """A warehouse table's name, primary key, main amount column and schema."""

    name: str
    key: str
    amount: str
    schema: StructType


CUSTOMERS = WarehouseTable(
    "customers", "customer_id", "total_spent", WAREHOUSE_CUSTOMERS
)
ORDERS = WarehouseTable("orders", "order_id", "final_amount", WAREHOUSE_ORDERS)


def get_max_text_length(column: str) -> int:
    """Return a text column's maximum length in code points."""
    return MAX_TEXT_LENGTH_OVERRIDES.get(column, DEFAULT_MAX_TEXT_LENGTH)


def is_count_field(field: StructField) -> bool:
    """Return whether a field is an int or smallint count, which must be non-negative."""
    return field.dataType in (INT, ShortType())


def _first_violation_sql(field: StructField) -> str:
    """Build SQL that returns the first violated constraint as ``column:rule``, or null if the value is valid."""
    name = field.name
    is_decimal = isinstance(field.dataType, DecimalType)
    rules = {}
    if name not in NULLABLE_COLUMNS:
        rules["not_null"] = (
            f"{name} IS NULL OR isnan({name})" if is_decimal else f"{name} IS NULL"
        )
    if field.dataType == TEXT:
        rules["too_long"] = f"length({name}) > {get_max_text_length(name)}"
    if is_count_field(field):
        rules["negative"] = f"{name} < 0"
        rules["out_of_range"] = (
            f"try_cast({name} AS {field.dataType.simpleString()}) IS NULL"
        )
    if is_decimal:
        integer_digits = field.dataType.precision - field.dataType.scale
        scale = field.dataType.scale
        overflow_threshold = f"{'9' * integer_digits}.{'9' * scale}5"
        rules["out_of_range"] = f"abs({name}) >= {overflow_threshold}"
    branches = " ".join(
        f"WHEN {condition} THEN '{name}:{rule}'" for rule, condition in rules.items()
    )
    return f"CASE {branches} END"


def validate_constraints(
    df: DataFrame, table: WarehouseTable, customer_ids: DataFrame | None = None
) -> ValidationResult:
    """Split ``df`` into valid rows, cast to the table's schema, and rejected rows with their original values.

    Rejection reasons have the form ``column:rule``. If ``customer_ids`` is given, each row must also
    reference one of them. Columns outside the table's schema pass through.
    """
    violation_exprs: list[Column] = [
        F.expr(_first_violation_sql(field)) for field in table.schema
    ]
    checked = df
    if customer_ids is not None:
        # Scan the customers once, by id only, so the full rows are joined to just the few unknown ids.
        unknown_ids = materialize(
            df.select("customer_id")
            .distinct()
            .join(customer_ids, "customer_id", "left_anti")
        )
        checked = join_dimension(
            df, unknown_ids.withColumn("is_orphan", F.lit(True)), ["customer_id"]
        )
        violation_exprs.append(F.when(F.col("is_orphan"), FOREIGN_KEY_REASON))

    types = {field.name: field.dataType.simpleString() for field in table.schema}
    cast_exprs = [
        f"try_cast({name} AS {types[name]}) AS {name}" if name in types else name
        for name in df.columns
    ]
    is_valid = F.isnull(F.coalesce(*violation_exprs))
    return ValidationResult(
        checked.filter(is_valid).selectExpr(*cast_exprs),
        checked.filter(~is_valid).select(
            *df.columns, F.split(F.concat_ws(",", *violation_exprs), ",").alias(REASONS)
        ),
    )


def validate_load(
    customers: DataFrame, orders: DataFrame | None, stored_customers: DataFrame
) -> dict[WarehouseTable, ValidationResult]:
    """Validate the tables of one load. Each order's customer must be already stored or accepted in this load."""
    results = {CUSTOMERS: validate_constraints(customers, CUSTOMERS)}
    if orders is not None:
        known_ids = stored_customers.select("customer_id").union(
            results[CUSTOMERS].accepted.select("customer_id")
        )
        results[ORDERS] = validate_constraints(orders, ORDERS, known_ids)
    return results


def get_latest_records(staged: DataFrame, table: WarehouseTable) -> DataFrame:
    """Return the row from the latest batch for each primary key."""
    return last_per_key(staged, [table.key], "batch_at")


def violations(rejected: DataFrame, table: WarehouseTable) -> DataFrame:
    """Return one row per rejected staged row and violated constraint, with duplicates removed."""
    reasons = rejected.select(
        F.col(table.key).alias("row_id"), "batch_at", F.explode(REASONS).alias("reason")
    )
    return reasons.distinct().select(
        F.lit(f"staged_{table.name}").alias("table_name"),
        "row_id",
        "batch_at",
        F.substring_index("reason", ":", 1).alias("column_name"),
        F.substring_index("reason", ":", -1).alias("rule_name"),
    )


def find_orphan_orders(orders: DataFrame, stored_customers: DataFrame) -> DataFrame:
    """Return the orders with no matching stored customer."""
    return join_dimension(
        orders, stored_customers.select("customer_id"), ["customer_id"], "left_anti"
    )


def find_early_arriving_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the staged orders whose customer is not staged in the same or an earlier batch.

    ``customer_batch_at`` is the first batch that contains the customer, or null if there is none.
    """
    first_batches = customers.groupBy("customer_id").agg(
        F.min("batch_at").alias("customer_batch_at")
    )
    return join_dimension(orders, first_batches, ["customer_id"]).filter(
        "customer_batch_at IS NULL OR customer_batch_at > batch_at"
    )
