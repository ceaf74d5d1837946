"""Helpers for comparing Spark results with their reference SQL queries."""

from __future__ import annotations

import json
import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.catalog import sql_definition

# Unrounded results of sums or divisions, compared with a tolerance. All other doubles must match exactly.
APPROX_COLUMNS = {
    "mean_score",
    "running_share",
    "slope",
    "intercept",
    "r_squared",
    "rank_score",
    "lift",
    "mean_days",
}

# Disable partition coalescing and automatic broadcast joins so small inputs are executed like large ones.
FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def connect(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet file in ``data_dir``."""
    connection = duckdb.connect()
    for path in filter(Path.is_file, data_dir.glob("*.parquet")):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples with timestamps in UTC, optionally selecting only ``columns``."""
    return _sorted_rows((result.selectExpr(*columns) if columns else result).toArrow())


def assert_matches_reference_query(
    result: DataFrame, query_name: str, data_dir: Path
) -> int:
    """Assert that the result's columns and rows match the named reference query, and return the row count."""
    return assert_matches_sql(result, sql_definition(query_name), data_dir)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: Path) -> int:
    """Assert that the result's columns and rows match ``sql`` run in DuckDB, and return the row count."""
    with connect(data_dir) as connection:
        expected_table = pa.table(connection.sql(sql))
    assert result.columns == expected_table.column_names
    actual_rows = rows(result)
    expected_rows = _sorted_rows(expected_table)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for column, actual, expected in zip(result.columns, actual_row, expected_row):
            assert _values_match(
                column, actual, expected
            ), f"{column} differs:\n{actual_row}\n{expected_row}"
    assert len(actual_rows) == len(expected_rows)
    return len(actual_rows)


def _values_match(column: str, actual, expected) -> bool:
    if column in APPROX_COLUMNS and None not in (actual, expected):
        return math.isclose(actual, expected, abs_tol=1e-13)
    return actual == expected


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        [_normalize_value(value, name) for value in table[name].to_pylist()]
        for name in table.column_names
    ]
    exact_mask = [name not in APPROX_COLUMNS for name in table.column_names]
    return sorted(
        zip(*columns),
        key=lambda row: [
            _sort_key(value) for value, exact in zip(row, exact_mask) if exact
        ],
    )


def _normalize_value(value, column: str):
    if column == "record_json":
        return json.dumps(json.loads(value), sort_keys=True)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(value) -> tuple:
    return (
        value is not None,
        repr(value) if isinstance(value, (list, dict)) else value,
    )
