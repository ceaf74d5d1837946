"""Normalization of names and email addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the separators U+001C to U+001F. Spark's trim removes only ASCII spaces.
WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def squeeze(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, f"{WHITE_SPACE}+", " "))


def full_name(first_name: Column, last_name: Column) -> Column:
    """Concatenate first and last name with normalized whitespace. Return an empty string if both are missing."""
    return squeeze(F.concat_ws(" ", first_name, last_name))


def trimmed_name(name: Column) -> Column:
    """Strip leading and trailing whitespace from a name. Null becomes an empty string."""
    return F.regexp_replace(
        F.coalesce(name, F.lit("")), rf"\A{WHITE_SPACE}+|{WHITE_SPACE}+\z", ""
    )


def clean_email(email: Column) -> Column:
    """Lowercase an email address without trimming it. Null becomes an empty string."""
    return F.lower(F.coalesce(email, F.lit("")))


def email_domain(email: Column) -> Column:
    """Return the text after the last ``@``, or the whole string if it has no ``@``."""
    return F.substring_index(email, "@", -1)
