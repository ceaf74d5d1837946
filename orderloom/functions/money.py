"""Rounding, line amounts, order totals and shipping.

Amounts are doubles rounded to cents after every step, and are cast to decimals only in the
warehouse. The order of operations affects rounding, so it is part of the business rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shipping is free at or above this gross amount; otherwise it costs a base fee plus a per-item fee.
FREE_SHIPPING_THRESHOLD = 300
SHIPPING_BASE_FEE = 4.99
SHIPPING_ITEM_FEE = 0.50


def finite(number: Column) -> Column:
    """Replace NaN and infinity with null. Spark orders NaN above infinity, so one comparison covers both."""
    return F.when(F.abs(number) < math.inf, number)


def cents(amount: Column) -> Column:
    """Convert an amount to whole cents as a double, rounding half to even."""
    return F.rint(amount * 100.0)


def whole_cents(amount: Column) -> Column:
    """Convert an amount to whole cents as a bigint, or null if it is not finite. Overflow fails the job."""
    overflow_error = F.raise_error(
        F.concat(
            F.lit("The amount "),
            amount.cast("string"),
            F.lit(" has too many cents to count."),
        )
    )
    return F.coalesce(
        cents(amount).try_cast("bigint"),
        F.when(finite(amount).isNotNull(), overflow_error),
    )


def round_money(amount: Column) -> Column:
    """Round to cents: scale by 100, round half to even and scale back.

    ``round`` and ``bround`` convert through a decimal string and give different results for some amounts.
    """
    return cents(amount) / 100.0


def sum_money(amount: Column) -> Column:
    """Sum amounts across rows after rounding each to cents. Ignore nulls and return 0 if there are no values.

    Summing whole cents is exact, so the result does not depend on how rows are partitioned.
    """
    return F.coalesce(F.sum(cents(amount)), F.lit(0.0)) / 100.0


def line_gross(price: Column, quantity: Column) -> Column:
    """Recompute a line item's pre-discount amount from its price and quantity."""
    return round_money(round_money(finite(price)) * quantity)


def line_discount(gross: Column, percentage: Column) -> Column:
    """Compute a line item's discount amount from a percentage (10.0 means 10%)."""
    return round_money(gross * (round_money(finite(percentage)) / 100.0))


def discount_ratio(discount: Column, gross: Column) -> Column:
    """Return the ratio of discount to gross, rounded to four decimal places, or 0 if gross is zero."""
    return F.coalesce(
        F.rint(F.try_divide(discount, gross) * 10000.0) / 10000.0, F.lit(0.0)
    )


def shipping_cost(total_items: Column, gross: Column) -> Column:
    """Compute a basket's shipping cost. The free shipping threshold applies before discounts."""
    charge = round_money(total_items * SHIPPING_ITEM_FEE + SHIPPING_BASE_FEE)
    return F.when(gross >= FREE_SHIPPING_THRESHOLD, 0.0).otherwise(charge)
