"""Read input tables stored as ``NAME.parquet`` files or folders within a data folder.

If the folder contains a loaded warehouse, its tables are exposed as ``warehouse_customers`` and ``warehouse_orders``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from orderloom.errors import InvalidInputError
from orderloom.operators.validation import (
    iter_column_paths,
    require_columns,
    require_non_empty,
)
from orderloom.schemas import TABLES
from orderloom.session import run_in_parallel, materialize
from orderloom.sources.files import Folder
from orderloom.sources.snapshots import SnapshotStore

WAREHOUSE = "warehouse"
_WAREHOUSE_TABLE_NAMES = {
    "warehouse_customers": "customers",
    "warehouse_orders": "orders",
}
# Parquet file sizes, in bytes, that are worth parallelizing but usually hold a single, unsplittable row group.
_SINGLE_ROW_GROUP_SIZE_RANGE = range(256 << 10, 128 << 20)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table within a data folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return read_tables(spark, data_dir, name)[0]


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read tables with their declared schemas. Tables in a loaded warehouse are read from the same snapshot."""
    snapshot = (
        SnapshotStore(spark, data_dir, WAREHOUSE).latest()
        if _WAREHOUSE_TABLE_NAMES.keys() & names
        else None
    )

    def read(name: str) -> DataFrame:
        if snapshot is not None and name in _WAREHOUSE_TABLE_NAMES:
            return snapshot.read(_WAREHOUSE_TABLE_NAMES[name])
        path = table_path(data_dir, name)
        if not Folder(spark, path).exists():
            raise InvalidInputError(f"There is no table {name} in {data_dir}.")
        return spark.read.schema(TABLES[name]).parquet(path)

    return [read(name) for name in names]


def repartition_if_single_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition a small single-file table, which would otherwise run as one task until the first shuffle.

    The result is materialized so that repeated reads do not repartition it again.
    """
    source = Folder(df.sparkSession, path)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        materialize(df.repartition(parallelism))
        if source.is_file() and source.size() in _SINGLE_ROW_GROUP_SIZE_RANGE
        else df
    )


def read_validated_table(
    spark: SparkSession, data_dir: str, name: str, required_columns: Iterable[str]
) -> DataFrame:
    """Read a table, failing if it is empty or lacks a required column, which would otherwise read as all null."""
    path = table_path(data_dir, name)
    df = read_table(spark, data_dir, name)
    run_in_parallel(
        spark,
        lambda: require_columns(
            iter_column_paths(spark.read.parquet(path).schema), required_columns, path
        ),
        lambda: require_non_empty(df, path),
    )
    return df
