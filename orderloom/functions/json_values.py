"""Strict parsing of JSON documents and lenient type coercion of their values.

Records are stored as VARIANT, which preserves unknown fields, distinguishes missing keys from null
values and matches keys case-sensitively. Scalars are cast from their string form, so ``3``, ``3.0``
and ``" 3 "`` parse to the same value, and malformed values become null instead of raising an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StructType

from orderloom.functions.money import finite

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

_NUMBER = r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,3})?\s*"
_DATE = r"\d{4}-\d{2}-\d{2}"
_LOCAL_TIME = _DATE + r"[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
_OFFSET = r"(Z|[+-]\d{2}(:?\d{2})?)"
_WITHOUT_SECONDS = r"\A(.{16})(?!:)"
# Matches every digit after the 19th significant digit, with or without a preceding decimal point.
_EXCESS_DIGIT = r"(?<=[1-9]\d{18}|[1-9][\d.]{19,9999})\d"


def parse_object(text: Column, schema: str) -> Column:
    """Parse text as a struct or map with the DDL ``schema``; return null unless it is exactly one matching object.

    On its own, ``from_json`` ignores trailing content and returns partial results for malformed JSON.
    Wrapping the text in a single-element array followed by a sentinel field detects both cases.
    """
    wrapped = F.concat(F.lit('{"body":['), text, F.lit('],"closed":true}'))
    parsed = F.from_json(
        wrapped, f"body array<{schema}>, closed boolean, fault string", _STRICT_JSON
    )
    valid = F.filter(
        F.array(parsed),
        lambda x: x["closed"] & x["fault"].isNull() & (F.size(x["body"]) == 1),
    )
    return F.get(F.get(valid, 0)["body"], 0)


def value_at(record: Column, path: str) -> Column:
    """Return the JSON value at a dotted path. The result is SQL null only if the key is missing."""
    return F.try_variant_get(record, f"$.{path}", "variant")


def list_at(record: Column, path: str) -> Column:
    """Return the array at a path, or null if the value is not an array."""
    return F.try_variant_get(record, f"$.{path}", "array<variant>")


def text_at(record: Column, path: str) -> Column:
    """Return the value at a path as a string, or null if it is missing or null."""
    return F.try_variant_get(record, f"$.{path}", "string")


def string_value(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def integer_value(value: Column) -> Column:
    """Return a JSON integer as a bigint, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def element_json(value: Column, text: Column) -> Column:
    """Serialize an array element to JSON, given its VARIANT and string representations.

    The string representation preserves key order and number formatting, but drops the quotes of a JSON string.
    """
    is_object = value.try_cast("struct<_ string>").isNotNull()
    return F.when(is_object, text).otherwise(F.to_json(value))


def missing_keys(record: Column, keys: Sequence[str]) -> Column:
    """Return a record's missing top-level keys as a comma-separated string. A null value counts as present."""
    return F.concat_ws(
        ",", *(F.when(value_at(record, key).isNull(), key) for key in keys)
    )


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def as_integer(text: Column) -> Column:
    """Cast a decimal string to a bigint with full 64-bit precision, truncating the fractional part.

    Digits beyond bigint precision are zeroed first, since the cast to decimal would round them.
    """
    return (
        F.regexp_replace(_null_unless_matches(text, _NUMBER), _EXCESS_DIGIT, "0")
        .try_cast("decimal(38,19)")
        .try_cast("bigint")
    )


def integer_at(record: Column, path: str) -> Column:
    """Parse the JSON number or decimal string at a path as a bigint."""
    return as_integer(text_at(record, path))


def number_at(record: Column, path: str) -> Column:
    """Parse the JSON number or decimal string at a path as a finite double."""
    return finite(
        _null_unless_matches(text_at(record, path), _NUMBER).try_cast("double")
    )


def is_malformed_number(record: Column, path: str) -> Column:
    """Check whether the value fails to parse as a finite number. Missing keys, nulls and empty strings are allowed."""
    return number_at(record, path).isNull() & (
        F.coalesce(text_at(record, path), F.lit("")) != ""
    )


def date_at(record: Column, path: str) -> Column:
    """Parse the ISO date at a path."""
    return _null_unless_matches(text_at(record, path), _DATE).try_cast("date")


def timestamp_at(record: Column, path: str) -> Column:
    """Parse the ISO timestamp at a path. Seconds, fractional seconds and the offset (default UTC) are optional."""
    text = text_at(record, path)
    utc_text = F.concat(_null_unless_matches(text, _LOCAL_TIME), F.lit("Z"))
    with_offset = F.coalesce(
        _null_unless_matches(text, _LOCAL_TIME + _OFFSET), utc_text
    )
    return F.regexp_replace(with_offset, _WITHOUT_SECONDS, "$1:00").try_cast(
        "timestamp"
    )


def json_safe(value: Column, data_type: DataType) -> Column:
    """Recursively replace NaN and infinity with null, since JSON supports neither."""
    if not _contains_floats(data_type):
        return value
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: json_safe(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            json_safe(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return finite(value)


def _contains_floats(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _contains_floats(data_type.elementType)
    if isinstance(data_type, StructType):
        return any(_contains_floats(field.dataType) for field in data_type)
    return isinstance(data_type, (DoubleType, FloatType))
