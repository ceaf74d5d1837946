"""Spark session helpers and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from orderloom.errors import ConfigurationError
from orderloom.sources.files import WorkFolder

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # JSON and nested rows compress so well that 1 MB of shuffle data takes about a second to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Iterative jobs and streaming micro-batches reuse more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Avoid reformatting unused plan descriptions after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "orderloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, which are only applied by calling this function."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use when the input size understates the amount of work."""
    return max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(SHUFFLE_PARTITIONS))
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a single-process session may do without one; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_process(spark):
        raise ConfigurationError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return sc.getCheckpointDir()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory. Its contents are deleted when the application exits."""
    return f"{WorkFolder(spark, get_shared_folder(spark), f'orderloom-{label}').path}/{label}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back, so the result survives executor loss.

    Like a checkpoint, this truncates the lineage. It also enables column pruning and gives the
    planner accurate size statistics, so a small result can be broadcast in joins. The table is
    kept until the application exits. Use ``ScratchSpace`` for shorter-lived tables.
    """
    return _materialize(df, new_work_folder(df.sparkSession, "step"))


class ScratchSpace:
    """Context manager that stores intermediate tables in the shared directory and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = WorkFolder(spark, get_shared_folder(spark), "orderloom-scratch")
        self._numbers = count()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        """Return a unique path that is deleted when the ``with`` block exits."""
        return f"{self._folder.path}/{next(self._numbers)}"

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in this scratch space. See the module-level ``materialize``."""
        return _materialize(df, self.new_path())


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
