"""Select and parse single-document JSON snapshots from a DataFrame with one row per file.

A file is valid if its text is a single JSON object whose ``records`` field is an array. For each
shop and dataset, the latest file is the one whose path sorts last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.json_documents import read_object
from orderloom.functions.json_values import element_json, integer_value, string_value
from orderloom.schemas import ENRICHED_ORDERS, SYNTHETIC_ORDERS
from orderloom.session import materialize, get_parallelism

# Datasets accepted by each source setting, in priority order.
ORDER_SOURCES = {
    "synthetic": (SYNTHETIC_ORDERS,),
    "enriched": (ENRICHED_ORDERS,),
    "auto": (SYNTHETIC_ORDERS, ENRICHED_ORDERS),
}
DEFAULT_RESOURCE_NAME = "orders"
RECORDS_PER_CHUNK = 64

_METADATA_COLUMNS = ("record_count", "declared_count", "resource_name", "fault")


def get_source_datasets(source: str) -> tuple[str, ...]:
    """Return the candidate datasets for a source setting, in priority order."""
    if source not in ORDER_SOURCES:
        raise ValueError(
            f"Unknown order source {source!r}; choose from {', '.join(ORDER_SOURCES)}."
        )
    return ORDER_SOURCES[source]


def latest_path(datasets: Sequence[str]) -> Column:
    """Return an aggregate expression for the latest path of the first dataset that has a file."""
    return F.coalesce(
        *(
            F.max(F.when(F.col("dataset_name") == name, F.col("file_path")))
            for name in datasets
        )
    )


def parse_file_fields(fields_ddl: str) -> Column:
    """Parse the given top-level fields of ``file_text`` into a struct; null unless it is a single JSON object."""
    return read_object("file_text", f"struct<{fields_ddl}>", F.col("file_path"))


def describe_files(files_df: DataFrame) -> DataFrame:
    """Replace each file's text with metadata about its contents.

    ``record_count`` is the actual array length, while ``declared_count`` and ``resource_name`` are the
    values declared in the file. All are null for an invalid file, and ``fault`` gives
    the reason.
    """
    return _parse_files(files_df).drop("file_text", "contents")


def _parse_files(files_df: DataFrame) -> DataFrame:
    is_valid = F.isnotnull("contents.records")
    resource = F.coalesce(
        string_value(F.col("contents.resource")), F.lit(DEFAULT_RESOURCE_NAME)
    )
    contents = parse_file_fields(
        "records array<variant>, record_count variant, resource variant"
    )
    return files_df.withColumn("contents", contents).withColumns(
        {
            "record_count": F.array_size("contents.records").cast("bigint"),
            "declared_count": F.when(
                is_valid, integer_value(F.col("contents.record_count"))
            ),
            "resource_name": F.when(is_valid, resource),
            "fault": F.when(F.isnull("contents"), "invalid_json").when(
                ~is_valid, "no_records_list"
            ),
        }
    )


def select_files(files_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Return the files whose ``file_path`` is in ``paths_df``. Filter by path first to avoid parsing other files."""
    return files_df.join(
        materialize(paths_df.select("file_path").dropna()), "file_path", "left_semi"
    )


def explode_file_records(
    files_df: DataFrame, with_json: bool = False, spread: bool = False
) -> DataFrame:
    """Explode valid files into one row per record: ``record_index``, ``record`` (VARIANT) and optionally ``record_json``.

    Each document must be parsed by a single task. If downstream processing is expensive, set ``spread``
    to repartition the records across the cluster in small chunks.
    """
    return (
        explode_records_with_metadata(files_df, with_json, spread)
        .filter("record_index IS NOT NULL")
        .drop(*_METADATA_COLUMNS)
    )


def explode_records_with_metadata(
    files_df: DataFrame, with_json: bool = False, spread: bool = False
) -> DataFrame:
    """Combine ``explode_file_records`` and ``describe_files`` in a single parse. A file without records yields one row."""
    json_texts = (
        F.from_json("file_text", "records array<string>")["records"]
        if with_json
        else F.array()
    )
    elements = F.arrays_zip(
        F.col("contents.records").alias("value"), json_texts.alias("text")
    )
    passthrough_cols = [
        *(name for name in files_df.columns if name != "file_text"),
        *_METADATA_COLUMNS,
    ]
    exploded_df = _parse_files(files_df).select(
        *passthrough_cols, F.posexplode_outer(elements).alias("position", "element")
    )
    json_cols = (
        [
            element_json(F.col("element.value"), F.col("element.text")).alias(
                "record_json"
            )
        ]
        if with_json
        else []
    )
    records_df = exploded_df.select(
        *passthrough_cols,
        F.expr("bigint(position) AS record_index"),
        F.col("element.value").alias("record"),
        *json_cols,
    )
    if spread:
        chunk_id = F.expr(f"record_index DIV {RECORDS_PER_CHUNK}")
        return records_df.repartition(
            get_parallelism(files_df.sparkSession), "file_path", chunk_id
        )
    return records_df
