"""Tables stored as folders of immutable part files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.json_values import json_safe
from orderloom.operators.keyed import last_per_key, upsert
from orderloom.session import new_work_folder

log = logging.getLogger(__name__)

# JSON output is consumed by external tools: keep null fields and write ISO 8601 dates and UTC timestamps.
_FORMAT_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "json": {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX",
        "dateFormat": "yyyy-MM-dd",
        "mode": "FAILFAST",
    },
}
FILE_FORMATS = tuple(_FORMAT_OPTIONS)


@dataclass(frozen=True)
class SavedTable:
    """A table backed by data folders, ordered oldest first.

    If ``key`` is set, keys are unique within each folder and newer rows replace older ones on read, so
    an upsert writes only the changed rows. ``record_count`` is known for tables created by a single write.
    """

    schema: StructType
    paths: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    file_format: str = "parquet"
    record_count: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table's current rows, merging any upserts."""

        def load(*paths: str) -> DataFrame:
            reader = spark.read.format(self.file_format).options(
                **_FORMAT_OPTIONS[self.file_format]
            )
            return reader.schema(self.schema).load(list(paths))

        if not self.paths:
            return spark.range(0).select(
                *(
                    F.lit(None).cast(field.dataType).alias(field.name)
                    for field in self.schema
                )
            )
        base, *deltas = self.paths
        if not self.key or not deltas:
            return load(*self.paths)
        if len(deltas) == 1:
            return upsert(load(base), load(*deltas), self.key)
        deltas_df = reduce(
            DataFrame.union,
            (load(path).withColumn("_age", F.lit(i)) for i, path in enumerate(deltas)),
        )
        return upsert(
            load(base), last_per_key(deltas_df, self.key, "_age").drop("_age"), self.key
        )

    def followed_by(self, *paths: str) -> SavedTable:
        """Return a copy of the table with ``paths`` appended."""
        return replace(self, paths=(*self.paths, *paths), record_count=None)

    def to_manifest(self) -> dict[str, Any]:
        """Return the table metadata as a JSON-serializable manifest entry."""
        return {**vars(self), "schema": self.schema.jsonValue()}

    @classmethod
    def from_manifest(cls, entry: dict[str, Any]) -> SavedTable:
        """Deserialize a manifest entry produced by ``to_manifest``."""
        schema = StructType.fromJson(entry["schema"])
        return cls(
            schema,
            tuple(entry["paths"]),
            tuple(entry["key"]),
            entry["file_format"],
            entry["record_count"],
        )


def save_table(
    df: DataFrame, path: str, key: Sequence[str] = (), file_format: str = "parquet"
) -> SavedTable:
    """Write a DataFrame to a new folder, counting rows in the same pass. Fails if the folder exists."""
    schema = df.schema
    if file_format == "json":
        df = df.select(
            *(
                json_safe(F.col(field.name), field.dataType).alias(field.name)
                for field in schema
            )
        )
    observation = Observation()
    writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write
    writer.format(file_format).options(**_FORMAT_OPTIONS[file_format]).save(
        path, mode="errorifexists"
    )
    return SavedTable(schema, (path,), tuple(key), file_format, observation.get["rows"])


def report_skipped(skipped_df: DataFrame, label: str) -> SavedTable:
    """Write the inputs skipped by a scan to the shared work folder, and log a warning if there are any."""
    report = save_table(skipped_df, new_work_folder(skipped_df.sparkSession, label))
    if report.record_count:
        log.warning(
            "Left out %d %s; see the list and causes in %s",
            report.record_count,
            label,
            *report.paths,
        )
    return report
