"""Parse JSON documents independently of session settings, without reporting valid JSON as malformed.

Spark rejects objects with duplicate keys unless configured otherwise, and always rejects very long strings
and very deep nesting. This module keeps the last value of a duplicate key. A document that exceeds a parser
limit fails the job with an error that identifies it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.json_values import parse_object

# Limits of Spark's JSON parser. The wrapper added by parse_object takes two levels of nesting.
MAX_STRING_CHARS = 20_000_000
MAX_KEY_CHARS = 50_000
MAX_NUMBER_DIGITS = 1000
MAX_DEPTH = 998

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_MAX_DEPTH_BETWEEN_DUPLICATE_KEYS = 24


def read_object(col_name: str, schema: str, source: Column) -> Column:
    """Parse a column as a struct or map with the DDL ``schema``; return null unless it is exactly one JSON object.

    Fields that do not match the schema are null. ``source`` identifies the document in the error raised
    when a parser limit is exceeded. The fallback path runs only for documents that fail the initial parse.
    """

    def raise_limit_error(reason: Column) -> Column:
        return F.raise_error(
            F.concat(
                source, F.lit(" is beyond a limit of the JSON reader: it has "), reason
            )
        )

    limit = _exceeded_limit(col_name)
    is_object = parse_object(F.col(col_name), "struct<_ string>").isNotNull()
    parse_error = raise_limit_error(
        F.lit(
            "a value too large for a VARIANT, or repeated keys that cannot be told apart"
        )
    )
    variant = F.coalesce(F.try_parse_json(_drop_duplicate_keys(col_name)), parse_error)
    fallback = F.when(limit.isNotNull(), raise_limit_error(limit)).when(
        is_object, variant.try_cast(schema)
    )
    return F.coalesce(parse_object(F.col(col_name), schema), fallback)


def read_value(col_name: str) -> Column:
    """Parse a column known to contain valid JSON as a VARIANT."""
    return F.coalesce(
        F.try_parse_json(col_name), F.parse_json(_drop_duplicate_keys(col_name))
    )


def _drop_duplicate_keys(col_name: str) -> Column:
    """Deduplicate each object's keys in valid JSON, keeping the last occurrence.

    Other string literals are matched whole so that their contents are skipped.
    """
    nested_pattern = "(?!)"
    for _ in range(_MAX_DEPTH_BETWEEN_DUPLICATE_KEYS):
        nested_pattern = rf'[\[{{](?:{_STRING}|[^"\[\]{{}}]++|{nested_pattern})*+[\]}}]'
    value_pattern = rf'\s*+:(?:{_STRING}|[^"\[\]{{}},]++|{nested_pattern})*+,\s*+'
    return F.regexp_replace(
        col_name,
        rf"({_STRING}){value_pattern}(?=(?:(?!\1){_STRING}{value_pattern})*+\1)|({_STRING})",
        "$2",
    )


def _exceeded_limit(col_name: str) -> Column:
    """Describe the parser limit that a document exceeds.

    Return null if it is within all limits or has unbalanced brackets, as in truncated JSON.
    """
    depth_sql = r"""aggregate(
        regexp_extract_all(bare, r'[\[\]{}]', 0), struct(0 AS now, 0 AS most),
        (depth, bracket) -> struct(depth.now + if(bracket IN ('[', '{'), 1, -1), greatest(depth.most, depth.now))
    ).most"""

    def has_long_string(max_length: int, suffix: str = "") -> str:
        strings_sql = rf"regexp_extract_all({col_name}, r'{_STRING}(?:\s*+:)?', 0)"
        is_too_long = (
            f"length(found) > {max_length + 2} AND endswith(found, '{suffix}')"
        )
        return f"octet_length({col_name}) > {max_length} AND exists({strings_sql}, found -> {is_too_long})"

    return F.expr(
        rf"""transform(array(regexp_replace({col_name}, r'{_STRING}', '')), bare -> CASE
        WHEN NOT bare RLIKE r'\A\s*\{{' OR regexp_count(bare, r'[\[{{]') != regexp_count(bare, r'[\]}}]') THEN NULL
        WHEN {has_long_string(MAX_STRING_CHARS)} THEN 'a string of over {MAX_STRING_CHARS} characters'
        WHEN {has_long_string(MAX_KEY_CHARS, ":")} THEN 'a key of over {MAX_KEY_CHARS} characters'
        WHEN bare RLIKE r'[\d.]{{{MAX_NUMBER_DIGITS + 1}}}' THEN 'a number of over {MAX_NUMBER_DIGITS} digits'
        WHEN {depth_sql} > {MAX_DEPTH} THEN 'over {MAX_DEPTH} levels of nesting'
    END)[0]"""
    )
