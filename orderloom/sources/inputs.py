"""Read and validate batch job inputs from a data directory's tables or a zone's latest snapshots.

If a zone has no snapshot in this library's format, readers fall back to single-document JSON
snapshots for backward compatibility with existing data directories.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import InvalidInputError, MissingSnapshotError
from orderloom.functions.json_documents import read_value
from orderloom.operators import analytics
from orderloom.operators.records import RAW_COLUMN_BUILDERS, key_presence, order_columns
from orderloom.operators.snapshot_files import explode_file_records, get_source_datasets
from orderloom.operators.validation import require_columns
from orderloom.schemas import ENRICHED_ORDERS, RAW_RESOURCES
from orderloom.session import run_in_parallel, materialize
from orderloom.sources.files import Folder
from orderloom.sources.snapshots import Snapshot, SnapshotStore
from orderloom.sources.tables import (
    read_validated_table,
    repartition_if_single_file,
    table_path,
)

_RAW_TABLES = {"carts": "carts", "users": "shop_users", "products": "products"}
_REQUIRED_RAW_COLUMNS = {
    "carts": ("seq", "cart_id", "user_id", "products.id", "products.quantity"),
    "users": ("seq", "user_id", "first_name", "last_name", "email"),
    "products": ("seq", "product_id", "title", "category", "price"),
}


@dataclass(frozen=True)
class Dataset:
    """A typed DataFrame with its resource name and source path."""

    resource: str
    path: str
    rows: DataFrame


RawInputs = Mapping[str, Dataset]


def source_paths(raw_inputs: RawInputs) -> dict[str, str]:
    """Return the source path of each raw resource for lineage tracking."""
    return {resource: dataset.path for resource, dataset in raw_inputs.items()}


def read_raw_tables(spark: SparkSession, data_dir: str) -> RawInputs:
    """Read and validate the ``carts``, ``shop_users`` and ``products`` tables in ``data_dir``."""

    def read_resource(resource: str) -> Dataset:
        table_name = _RAW_TABLES[resource]
        df = read_validated_table(
            spark, data_dir, table_name, _REQUIRED_RAW_COLUMNS[resource]
        )
        path = table_path(data_dir, table_name)
        return Dataset(resource, path, repartition_if_single_file(df, path))

    return _read_all_resources(spark, read_resource)


def read_order_table(spark: SparkSession, data_dir: str) -> Dataset:
    """Read and validate the ``order_documents`` table in ``data_dir``."""
    table_name = "order_documents"
    df = read_validated_table(
        spark, data_dir, table_name, ("seq", *analytics.REQUIRED_COLUMNS)
    )
    return Dataset(table_name, table_path(data_dir, table_name), df)


def read_latest_raw(spark: SparkSession, raw_root: str) -> RawInputs:
    """Read carts, users and products from the raw zone, resolving the latest snapshot of each independently."""
    return _read_all_resources(
        spark, partial(_read_latest_raw_resource, spark, raw_root)
    )


def read_extracted_run(spark: SparkSession, raw_root: str, run_id: int) -> RawInputs:
    """Read the carts, users and products for ``run_id`` from the latest extraction."""
    return _read_all_resources(
        spark,
        lambda name: _read_run(SnapshotStore(spark, raw_root, name).current(), run_id),
    )


def read_latest_orders(
    spark: SparkSession, interim_root: str, source: str = "auto"
) -> Dataset:
    """Read the latest orders from the interim zone. ``auto`` prefers synthetic over enriched, regardless of age."""
    for resource in get_source_datasets(source):
        snapshot = SnapshotStore(spark, interim_root, resource).latest()
        if snapshot is not None:
            sequence_column = (
                "order_sequence" if resource == ENRICHED_ORDERS else "order_id"
            )
            return Dataset(
                resource,
                snapshot.path,
                _read_records(snapshot).withColumn("seq", F.col(sequence_column)),
            )
        folder = Folder(spark, f"{interim_root}/orders")
        file_names = [name for name in folder.names(".json") if f"{resource}_" in name]
        if file_names:
            return _read_document(
                spark, resource, f"{folder.path}/{file_names[-1]}", order_columns()
            )
    raise MissingSnapshotError(
        f"There are no orders for source {source!r} in {interim_root}."
    )


def _read_all_resources(
    spark: SparkSession, reader: Callable[[str], Dataset]
) -> RawInputs:
    return dict(
        zip(
            RAW_RESOURCES,
            run_in_parallel(spark, *(partial(reader, name) for name in RAW_RESOURCES)),
        )
    )


def _read_latest_raw_resource(
    spark: SparkSession, raw_root: str, resource: str
) -> Dataset:
    store = SnapshotStore(spark, raw_root, resource)
    snapshot = store.latest()
    if snapshot is None:
        file_names = Folder(spark, store.path).names(".json")
        if not file_names:
            raise MissingSnapshotError(f"There is no snapshot in {store.path}.")
        return _read_document(
            spark,
            resource,
            f"{store.path}/{file_names[-1]}",
            RAW_COLUMN_BUILDERS[resource](),
        )
    if "latest_run_id" in snapshot.details:
        return _read_run(snapshot, snapshot.details["latest_run_id"])
    return Dataset(resource, snapshot.path, _read_records(snapshot))


def _read_records(snapshot: Snapshot) -> DataFrame:
    if snapshot.record_count() == 0:
        raise InvalidInputError(f"{snapshot.path} holds no records.")
    return snapshot.read()


def _read_run(snapshot: Snapshot, run_id: int) -> Dataset:
    records = (
        snapshot.read()
        .filter(F.col("run_id") == run_id)
        .withColumn("record", read_value("record_json"))
    )
    return _parse_dataset(
        snapshot.resource,
        f"{snapshot.path}#run={run_id}",
        records,
        RAW_COLUMN_BUILDERS[snapshot.resource](),
    )


def _read_document(
    spark: SparkSession, resource: str, path: str, columns: Mapping[str, Column]
) -> Dataset:
    file_df = (
        spark.read.text(path, wholetext=True)
        .toDF("file_text")
        .withColumn("file_path", F.lit(path))
    )
    return _parse_dataset(
        resource, path, explode_file_records(file_df, spread=True), columns
    )


def _parse_dataset(
    resource: str, path: str, records: DataFrame, columns: Mapping[str, Column]
) -> Dataset:
    """Parse JSON records into typed columns and materialize the result.

    Fails if there are no records, or if a required top-level or nested key is missing from every record.
    """
    key_checks = key_presence(resource)
    parsed = records.withColumns(
        {
            "seq": F.col("record_index"),
            **columns,
            "has_key": F.array(*key_checks.values()),
        }
    )
    df = materialize(parsed.select("seq", *columns, "has_key"))
    count, *key_flags = df.agg(
        F.count("*"), *(F.bool_or(F.col("has_key")[i]) for i in range(len(key_checks)))
    ).first()
    if count == 0:
        raise InvalidInputError(f"{path} holds no list of records, or an empty one.")
    require_columns(
        (key for key, is_present in zip(key_checks, key_flags) if is_present),
        key_checks,
        path,
    )
    return Dataset(resource, path, df.drop("has_key"))
