"""Look up queries and their reference SQL definitions by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("plans", "quality", "reports", "mining", "models", "streaming")


def all_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module. Each takes a session and a data directory."""
    modules = [import_module(f"orderloom.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def defined_queries() -> list[str]:
    """Return the names of queries with a SQL definition. Estimates, models and open-ended searches have none."""
    return [name for name in all_queries() if name in _sql_files()]


def sql_definition(name: str) -> str:
    """Return a query's DuckDB SQL definition, which reads from views named after the input tables.

    Definitions are stored in each package's ``sql`` directory. They are written for clarity rather than
    scale, and tests use them as the reference for the Spark jobs. An ``{{other}}`` placeholder expands
    to the named definition as a subquery.
    """
    template = _sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{sql_definition(match[1])})", template
    )


@cache
def _sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}
