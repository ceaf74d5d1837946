"""Order fields missing from the shop API, derived deterministically from ids."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.money import round_money
from orderloom.functions.utc import DAY, HOUR, MINUTE, utc_date

# Orders fall in the 365 days starting at the anchor; customers sign up 30 to 749 days before their first order.
ORDER_TIME_ANCHOR = datetime(2025, 1, 1, tzinfo=timezone.utc)
ORDER_TIME_DAYS = 365
SIGNUP_MIN_DAYS = 30
SIGNUP_SPREAD_DAYS = 720

# Order matters: the hash selects a payment method by index.
PAYMENT_METHODS = ("card", "paypal", "bank_transfer", "cash_on_delivery")

# Upsampling jitters a discount by up to two steps in either direction and clamps it to the cap.
DISCOUNT_STEP = 0.25
DISCOUNT_CAP = 35.0


def stable_hash(salt: str, *ids: Column) -> Column:
    """Return the first 32 bits of the MD5 of ``salt|id|id...`` as an unsigned value. The ids must not be null."""
    hash_input = F.concat_ws("|", F.lit(salt), *(value.cast("bigint") for value in ids))
    return F.conv(F.substring(F.md5(hash_input), 1, 8), 16, 10).cast("bigint")


def order_timestamp(order_id: Column, customer_id: Column) -> Column:
    """Derive the order timestamp with minute precision."""
    hash_value = stable_hash("order_ts", order_id, customer_id)
    days = hash_value % ORDER_TIME_DAYS
    hours = F.floor(hash_value / ORDER_TIME_DAYS) % 24
    minutes = F.floor(hash_value / 1000) % 60
    return F.timestamp_seconds(
        days * DAY
        + hours * HOUR
        + minutes * MINUTE
        + int(ORDER_TIME_ANCHOR.timestamp())
    )


def signup_date(customer_id: Column, first_order_at: Column) -> Column:
    """Derive the customer's signup date, which always precedes their first order."""
    offset_days = (
        stable_hash("signup", customer_id) % SIGNUP_SPREAD_DAYS + SIGNUP_MIN_DAYS
    )
    return F.date_sub(utc_date(first_order_at), offset_days.cast("int"))


def payment_details(order_id: Column, customer_id: Column) -> Column:
    """Build a struct of payment method, status and transaction id.

    Eight-digit transaction ids collide at scale, so they must not be used as a unique key.
    """
    methods = F.array(*map(F.lit, PAYMENT_METHODS))
    method_index = stable_hash("payment", order_id, customer_id) % len(PAYMENT_METHODS)
    return F.struct(
        F.get(methods, method_index.cast("int")).alias("payment_method"),
        F.lit("paid").alias("payment_status"),
        F.concat(
            F.lit("TXN-"),
            F.lpad((stable_hash("txn", order_id) % 10**8).cast("string"), 8, "0"),
        ).alias("transaction_id"),
    )


def varied_quantity(quantity: Column, *ids: Column) -> Column:
    """Jitter the quantity by -1, 0 or 1 and clamp it to a minimum of 1."""
    return F.greatest(quantity + (stable_hash("synthetic_qty", *ids) % 3 - 1), F.lit(1))


def varied_discount(discount: Column, *ids: Column) -> Column:
    """Jitter the discount percentage by up to two steps and clamp it between 0 and ``DISCOUNT_CAP``."""
    jittered = (
        discount + (stable_hash("synthetic_discount", *ids) % 5 - 2) * DISCOUNT_STEP
    )
    return round_money(F.least(F.greatest(jittered, F.lit(0.0)), F.lit(DISCOUNT_CAP)))
