"""Expressions over the ``products`` array of an order document."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def select_line_fields(*field_names: str) -> Column:
    """Select these line item fields so Spark can prune the rest. A null line item becomes a struct of nulls."""
    return F.expr(
        f"arrays_zip({', '.join(f'products.{name}' for name in field_names)})"
    )


def any_line_missing_field(field_name: str) -> Column:
    """Check whether any line item is null or has a null in this field.

    Nulls sort first, so checking the first sorted element avoids an interpreted lambda.
    """
    return F.expr(
        f"array_size(products.{field_name}) > 0 AND get(sort_array(products.{field_name}), 0) IS NULL"
    )


def basket_validation_checks() -> dict[str, Column]:
    """Return the failure conditions for an order's line items, keyed by check name."""
    return {
        "empty_basket": F.expr("zeroifnull(array_size(products.id)) = 0"),
        "bad_line": any_line_missing_field("id") | any_line_missing_field("quantity"),
    }


def total(values: Column, data_type: str) -> Column:
    """Sum an array's non-null values, returning 0 if there are none."""
    return F.zeroifnull(
        F.aggregate(
            values, F.lit(0).cast(data_type), lambda acc, x: acc + F.zeroifnull(x)
        )
    )
