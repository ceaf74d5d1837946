"""Audits of snapshot file availability and selection per shop. Only the selected files are parsed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.json_values import string_value, value_at
from orderloom.operators.keyed import join_dimension
from orderloom.operators.snapshot_files import (
    ORDER_SOURCES,
    describe_files,
    parse_file_fields,
    latest_path,
    select_files,
    get_source_datasets,
)
from orderloom.schemas import ORDER_RESOURCES, RAW_RESOURCES


def get_latest_snapshots(files: DataFrame) -> DataFrame:
    """Return each shop's latest carts, users and products file with its status: ok, unreadable or missing."""
    latest_files = _describe_latest_files(
        files, {resource: (resource,) for resource in RAW_RESOURCES}
    )
    return latest_files.selectExpr(
        "shop_id",
        "choice AS dataset_name",
        "file_path",
        "written_at",
        "outcome",
        "record_count",
        "greatest(candidates - 1, 0) AS older_files",
    )


def resolve_order_sources(
    files: DataFrame, sources: Sequence[str] = tuple(ORDER_SOURCES)
) -> DataFrame:
    """Resolve the order file for each shop and source setting. An unknown setting raises an error."""
    latest_files = _describe_latest_files(
        files, {source: get_source_datasets(source) for source in sources}
    )
    return latest_files.selectExpr(
        "shop_id",
        "choice AS source_choice",
        "file_path",
        "outcome",
        "resource_name",
        "record_count",
    )


def find_unreadable_files(files: DataFrame) -> DataFrame:
    """The files that yield no records because they are no valid JSON object or have no list of records."""
    return (
        describe_files(files)
        .select("file_path", "shop_id", "dataset_name", "fault")
        .filter("fault IS NOT NULL")
    )


def audit_lineage(files: DataFrame) -> DataFrame:
    """Classify each raw source of each order file as current, superseded, gone or undeclared."""
    declared_paths = parse_file_fields("source_snapshot_paths variant")[
        "source_snapshot_paths"
    ]
    sources = (
        files.filter(F.col("dataset_name").isin(*ORDER_RESOURCES))
        .select("file_path", "shop_id", declared_paths.alias("declared"))
        .withColumns(
            {
                name: string_value(value_at(F.col("declared"), name))
                for name in RAW_RESOURCES
            }
        )
        .unpivot(
            ["file_path", "shop_id"], list(RAW_RESOURCES), "source_name", "source_path"
        )
    )
    latest_paths = files.groupBy(
        "shop_id", F.col("dataset_name").alias("source_name")
    ).agg(F.max("file_path").alias("latest_path"))
    existing_paths = files.selectExpr("file_path AS source_path", "true AS is_present")
    lineage_status = (
        F.when(F.isnull("source_path"), "undeclared")
        .when(F.isnull("is_present"), "gone")
        .when(F.col("source_path") == F.col("latest_path"), "current")
        .otherwise("superseded")
    )
    joined = join_dimension(
        join_dimension(sources, latest_paths, ["shop_id", "source_name"]),
        existing_paths,
        ["source_path"],
    )
    return joined.select(
        "file_path",
        "source_name",
        "shop_id",
        "source_path",
        "latest_path",
        lineage_status.alias("lineage"),
    )


def _describe_latest_files(
    files: DataFrame, dataset_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the latest file and its metadata for each shop and dataset group."""
    group_aggs = [
        F.struct(
            F.lit(group_name).alias("choice"),
            latest_path(datasets).alias("file_path"),
            F.count_if(F.col("dataset_name").isin(*datasets)).alias("candidates"),
        )
        for group_name, datasets in dataset_groups.items()
    ]
    latest_files = (
        files.groupBy("shop_id")
        .agg(F.array(*group_aggs).alias("options"))
        .select("shop_id", F.inline("options"))
    )
    candidate_files = files.filter(
        F.col("dataset_name").isin(
            [name for datasets in dataset_groups.values() for name in datasets]
        )
    )
    file_metadata = describe_files(
        select_files(
            candidate_files.select("file_path", "written_at", "file_text"), latest_files
        )
    )
    outcome = (
        F.when(F.isnull("file_path"), "missing")
        .when(F.isnull("record_count"), "unreadable")
        .otherwise("ok")
    )
    return join_dimension(latest_files, file_metadata, ["file_path"]).withColumn(
        "outcome", outcome
    )
