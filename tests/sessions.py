"""Shared SparkSession for a test process, with helpers for inspecting its event log."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from orderloom.session import build_session

# On tiny inputs, the optimizing JIT compiler, checksum files and _SUCCESS markers are not worth their overhead.
SMALL_INPUT_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.codegen.cache.maxEntries": "10000",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.fs.AbstractFileSystem.file.impl": "org.apache.hadoop.fs.local.RawLocalFs",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@cache
def shared_session(scratch: Path) -> SparkSession:
    """Return the session shared by all test directories, since a process can have only one SparkContext."""
    settings = {
        "spark.checkpoint.dir": str(scratch / "checkpoints"),
        "spark.sql.warehouse.dir": str(scratch / "warehouse"),
        "spark.driver.memory": "6g",
        **SMALL_INPUT_SETTINGS,
        "spark.sql.shuffle.partitions": "4",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parent.parent),
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("orderloom tests", "local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@contextmanager
def event_log(
    spark: SparkSession, folder: Path
) -> Iterator[Callable[[str], list[dict]]]:
    """Log Spark events within a ``with`` block. Yield a function that returns the events of a given type so far."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    folder.mkdir(exist_ok=True)
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false"),
        sc.hadoopConfiguration(),
    )

    def get_events(event_type: str) -> list[dict]:
        sc.listenerBus().waitUntilEmpty()
        with (folder / "events.inprogress").open() as log_file:
            return [
                json.loads(line)
                for line in log_file
                if f'{event_type}"' in line[:99] and line.endswith("\n")
            ]

    listener.start()
    sc.addSparkListener(listener)
    try:
        yield get_events
    finally:
        sc.removeSparkListener(listener)
        listener.stop()


def get_task_metrics(
    get_events: Callable[[str], list[dict]], metric_group: str, metric_name: str
) -> list[int]:
    """Return the value of the given metric for each task in an ``event_log``."""
    return [
        task["Task Metrics"][metric_group][metric_name]
        for task in get_events("TaskEnd")
        if "Task Metrics" in task
    ]


def count_rows_read(get_events: Callable[[str], list[dict]]) -> int:
    """Count the rows read from files by the tasks in an ``event_log``, including intermediate tables."""
    return sum(get_task_metrics(get_events, "Input Metrics", "Records Read"))
