"""Read folders of single-document JSON snapshots written by external tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.schemas import ORDER_RESOURCES, RAW_RESOURCES
from orderloom.sources.files import Folder
from orderloom.sources.tables import read_table, table_path

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_RAW_FOLDER_PATTERN = rf"/({'|'.join(RAW_RESOURCES)})/[^/]+$"
# Exclude analytics outputs, whose file names contain the source dataset name after "analytics_".
_ORDER_FILE_PATTERN = rf"(?<!analytics_)({'|'.join(ORDER_RESOURCES)})_[^/]+$"
_SHOP_FOLDER_PATTERN = r"(?:^|/)shop(\d+)/"
_FILE_TIMESTAMP_PATTERN = r"(\d{8}T\d{6}Z)\.json$"


def read_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's ``snapshot_files`` table if it exists, falling back to its JSON files."""
    if Folder(spark, table_path(folder, "snapshot_files")).exists():
        return read_table(spark, folder, "snapshot_files")
    return read_snapshot_folder(spark, folder)


def read_snapshot_folder(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read snapshot files into the ``SNAPSHOT_FILES`` schema, with paths relative to ``root``.

    Raw files are identified by parent folder (``carts/...json``) and order files by file name
    (``...enriched_orders_...json``). Files under ``shopN/`` belong to shop N; all others default to
    shop 0. File contents are read only if the query uses ``file_text``.
    """
    prefix = Folder(spark, root).path.rstrip("/") + "/"
    reader = spark.read.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files_df = reader.options(recursiveFileLookup="true", pathGlobFilter="*.json").load(
        prefix
    )

    # Paths are URL-encoded, but "+" is literal and must not be decoded as a space.
    path = F.url_decode(F.replace(F.col("path"), F.lit("+"), F.lit("%2B")))
    relative_path = F.substr(path, F.lit(len(prefix) + 1))
    dataset = F.concat(
        F.regexp_extract(path, _RAW_FOLDER_PATTERN, 1),
        F.regexp_extract(path, _ORDER_FILE_PATTERN, 1),
    )
    filename_ts = F.try_to_timestamp(
        F.regexp_extract(path, _FILE_TIMESTAMP_PATTERN, 1), F.lit("yyyyMMdd'T'HHmmssX")
    )
    return files_df.select(
        relative_path.alias("file_path"),
        F.zeroifnull(
            F.regexp_extract(relative_path, _SHOP_FOLDER_PATTERN, 1).try_cast("bigint")
        ).alias("shop_id"),
        dataset.alias("dataset_name"),
        F.coalesce(filename_ts, "modificationTime").alias("written_at"),
        F.col("content").cast("string").alias("file_text"),
    ).filter(F.col("dataset_name").isin(*RAW_RESOURCES, *ORDER_RESOURCES))
