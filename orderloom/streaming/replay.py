"""Streaming sources that read incoming files or replay static tables to backfill a streaming job."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from orderloom.schemas import TABLES
from orderloom.session import SHUFFLE_PARTITIONS, new_work_folder, get_parallelism
from orderloom.sources.files import Folder
from orderloom.sources.tables import read_table, table_path

SMALLEST_PIECE_BYTES = 256 << 10
LARGEST_PIECE_BYTES = 1 << 30
MAX_BATCH_BYTES = 64 << 30
BYTES_PER_STATE_PARTITION = 8 << 20


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing folder, oldest first, using the named table's schema."""
    reader = spark.readStream.schema(TABLES[table])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(str(folder))


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    arrival_cols: list[str],
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Replay all rows of a table, unchanged, as a stream ordered by ``arrival_cols``.

    A file stream does not preserve order within or across arbitrary files, so the table is first copied into
    range-partitioned files. These are read in at least three micro-batches, or more if needed to limit each
    to about ``batch_bytes``.
    """
    df = read_table(spark, data_dir, table)
    table_bytes = Folder(spark, table_path(data_dir, table)).size()
    num_batches = max(3, -(-table_bytes // batch_bytes))
    folder = _write_replay_batches(df, table_bytes, arrival_cols, num_batches)
    return read_file_stream(
        spark, folder.path, table, -(-len(folder.names(".parquet")) // num_batches)
    )


def get_replay_partition_count(spark: SparkSession, data_dir: str, table: str) -> int:
    """Return the shuffle partition count, reduced for small tables because every batch writes files per partition."""
    count_by_size = (
        Folder(spark, table_path(data_dir, table)).size() // BYTES_PER_STATE_PARTITION
    )
    return min(
        int(spark.conf.get(SHUFFLE_PARTITIONS)),
        max(spark.sparkContext.defaultParallelism, count_by_size),
    )


def _write_replay_batches(
    df: DataFrame, table_bytes: int, arrival_cols: list[str], num_batches: int
) -> Folder:
    spark = df.sparkSession
    batch_bytes = table_bytes // num_batches
    files_per_batch = max(
        batch_bytes // LARGEST_PIECE_BYTES + 1,
        min(batch_bytes // SMALLEST_PIECE_BYTES, get_parallelism(spark)),
    )
    landing = Folder(spark, new_work_folder(spark, "landing"))
    df.repartitionByRange(num_batches * files_per_batch, *arrival_cols).write.parquet(
        landing.path
    )

    part_files = sorted(
        landing.names(".parquet"), key=lambda name: int(name.split("-")[1])
    )
    for mtime_ms, part_file in enumerate(
        part_files, start=time.time_ns() // 1_000_000 - len(part_files)
    ):
        landing.set_modified(part_file, mtime_ms)
    return landing
