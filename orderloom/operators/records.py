"""Expressions that extract typed columns from JSON records in the VARIANT column ``record``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.json_values import (
    date_at,
    integer_at,
    is_malformed_number,
    list_at,
    missing_keys,
    number_at,
    text_at,
    timestamp_at,
    value_at,
)
from orderloom.schemas import RAW_RESOURCES, REQUIRED_KEYS, REQUIRED_NESTED_KEYS


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def missing_keys_expr(resource: Column) -> Column:
    """Return the required keys missing from a raw record as a comma-separated string; empty if none are missing."""
    record = F.col("record")
    return F.coalesce(
        *(
            F.when(resource == name, missing_keys(record, REQUIRED_KEYS[name]))
            for name in RAW_RESOURCES
        )
    )


def nested_objects(name: str) -> Column:
    """Return the objects under a top-level key as an array of maps: line items for ``products``, else the value itself."""
    record = F.col("record")
    map_type = "map<string,variant>"
    if name == "products":
        return F.array_compact(
            F.try_variant_get(record, f"$.{name}", f"array<{map_type}>")
        )
    return F.array_compact(F.array(F.try_variant_get(record, f"$.{name}", map_type)))


def key_presence(dataset: str) -> dict[str, Column]:
    """Return a presence check for each required key of a dataset; null for a nested key with no parent object."""

    def has_nested_key(parent: str, name: str) -> Column:
        return F.array_max(
            F.transform(
                nested_objects(parent), lambda fields: F.map_contains_key(fields, name)
            )
        )

    top_level_checks = {
        key: value_at(F.col("record"), key).isNotNull()
        for key in REQUIRED_KEYS[dataset]
    }
    return top_level_checks | {
        path: has_nested_key(*path.split("."))
        for path in REQUIRED_NESTED_KEYS.get(dataset, ())
    }


def cart_line(line: Column) -> Column:
    """Parse a cart line item into a typed struct."""
    return _struct(
        id=integer_at(line, "id"),
        title=text_at(line, "title"),
        price=number_at(line, "price"),
        quantity=integer_at(line, "quantity"),
        total=number_at(line, "total"),
        discount_percentage=number_at(line, "discountPercentage"),
        discounted_total=number_at(line, "discountedTotal"),
    )


def cart_columns() -> dict[str, Column]:
    """Return the typed columns for a cart record."""
    record = F.col("record")
    return {
        "cart_id": integer_at(record, "id"),
        "user_id": integer_at(record, "userId"),
        "products": F.transform(list_at(record, "products"), cart_line),
    }


def user_columns() -> dict[str, Column]:
    """Return the typed columns for a user record."""
    record = F.col("record")
    return {
        "user_id": integer_at(record, "id"),
        "first_name": text_at(record, "firstName"),
        "last_name": text_at(record, "lastName"),
        "email": text_at(record, "email"),
        "address": _struct(city=text_at(record, "address.city")),
    }


def product_columns() -> dict[str, Column]:
    """Return the typed columns for a product record, with a flag that distinguishes malformed from missing prices."""
    record = F.col("record")
    return {
        "product_id": integer_at(record, "id"),
        "title": text_at(record, "title"),
        "category": text_at(record, "category"),
        "price": number_at(record, "price"),
        "discount_percentage": number_at(record, "discountPercentage"),
        "malformed_price": is_malformed_number(record, "price"),
    }


def _order_line(line: Column) -> Column:
    return _struct(
        id=integer_at(line, "id"),
        title=text_at(line, "title"),
        category=text_at(line, "category"),
        price=number_at(line, "price"),
        quantity=integer_at(line, "quantity"),
        discount=number_at(line, "discount"),
    )


def order_columns() -> dict[str, Column]:
    """Return the typed columns for an order, with flags for a malformed shipping cost or line item price or discount.

    These amounts are optional, so the flags are needed to distinguish malformed values from nulls.
    """
    record = F.col("record")
    lines = list_at(record, "products")
    return {
        "order_id": integer_at(record, "order_id"),
        "order_timestamp": timestamp_at(record, "order_timestamp"),
        "customer": _struct(
            id=integer_at(record, "customer.id"),
            name=text_at(record, "customer.name"),
            email=text_at(record, "customer.email"),
            city=text_at(record, "customer.city"),
            signup_date=date_at(record, "customer.signup_date"),
        ),
        "products": F.transform(lines, _order_line),
        "shipping_cost": number_at(record, "shipping_cost"),
        "malformed_shipping": is_malformed_number(record, "shipping_cost"),
        "malformed_line": F.exists(
            lines,
            lambda line: is_malformed_number(line, "price")
            | is_malformed_number(line, "discount"),
        ),
    }


MALFORMED_FLAGS = ("malformed_shipping", "malformed_line")
RAW_COLUMN_BUILDERS = {
    "carts": cart_columns,
    "users": user_columns,
    "products": product_columns,
}
