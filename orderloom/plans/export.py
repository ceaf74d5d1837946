"""Export tables as portable JSON records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

from orderloom.schemas import DATE, TEXT, TIMESTAMP, struct
from orderloom.sources.snapshots import RECORDS, Snapshot, SnapshotStore


def export_json(
    rows: DataFrame, root: str, resource: str, sort_columns: Sequence[str]
) -> Snapshot:
    """Sort the rows and publish them as strictly valid JSON Lines.

    Every key is written, non-finite numbers become null, and timestamps are UTC with second precision.
    """
    draft = SnapshotStore(rows.sparkSession, root, resource).draft()
    draft.write(RECORDS, rows.orderBy(*sort_columns), file_format="json")
    return draft.publish()


def read_raw_export(snapshot: Snapshot) -> DataFrame:
    """Read an export with dates and timestamps as strings, as external tools would see them."""
    table = snapshot.tables[RECORDS]
    return replace(table, schema=_with_times_as_text(table.schema)).read(snapshot.spark)


def _with_times_as_text(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return struct(
            **{field.name: _with_times_as_text(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_times_as_text(data_type.elementType))
    return TEXT if data_type in (DATE, TIMESTAMP) else data_type
