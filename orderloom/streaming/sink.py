"""Exactly-once sink that commits streaming micro-batches to a snapshot store."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.keyed import join_dimension
from orderloom.session import SHUFFLE_PARTITIONS, ScratchSpace, changed_settings
from orderloom.sources.saved_tables import SavedTable
from orderloom.sources.snapshots import SnapshotDraft, SnapshotStore

# State never expires, so keep it on executor disks in RocksDB and checkpoint only each batch's changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MAX_RANGES = 32
_MAX_CELLS = 4096
_QUERY_START_LOCK = Lock()

ApplyBatch = Callable[[SnapshotDraft, DataFrame, ScratchSpace], None]


@dataclass(frozen=True)
class SnapshotSink:
    """Streaming sink for a snapshot store. Triggers every ``interval`` or, if unset, runs until caught up.

    A batch's changes to all tables are published with its batch id in one manifest. If Spark replays
    the batch after a restart, the id shows that it is already committed. ``partitions`` overrides the
    session's shuffle partition count for the job's state; Spark fixes this value when the job first starts.
    """

    store: SnapshotStore
    interval: str | None = None
    partitions: int | None = None

    def start(
        self,
        name: str,
        stream: DataFrame,
        process_batch: ApplyBatch,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start the job called ``name``, or resume it from its checkpoint under the store's path.

        ``process_batch`` receives the draft to update, the micro-batch, and scratch space released when it returns.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            draft = self.store.revise()
            if batch_id <= draft.progress.get(name, -1):
                # Stateful operators commit their state only when the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            with ScratchSpace(batch_df.sparkSession) as scratch:
                process_batch(draft, batch_df, scratch)
            draft.progress[name] = batch_id
            draft.publish()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(commit_batch)
            .trigger(**trigger)
        )
        settings = STATE_SETTINGS | (
            {SHUFFLE_PARTITIONS: str(self.partitions)} if self.partitions else {}
        )
        # A query copies the session's settings at startup, so the overrides are only needed until then.
        with _QUERY_START_LOCK, changed_settings(stream.sparkSession, settings):
            return writer.option(
                "checkpointLocation", f"{self.store.path}/checkpoints/{name}"
            ).start()


def store(
    draft: SnapshotDraft, table: str, df: DataFrame, key: Sequence[str] = ()
) -> SavedTable:
    """Add rows to a table, sorting each partition by the first column, which ``read_stored_rows`` filters on."""
    return draft.add(table, df.sortWithinPartitions(df.columns[0]), key)


def read_stored_rows(
    template_df: DataFrame, draft: SnapshotDraft, table: str, keys_df: DataFrame
) -> DataFrame:
    """Return stored rows matching ``keys_df`` with the columns of ``template_df``; empty if the table is missing.

    Range predicates on the first key column are pushed down so the scan skips files and pages outside
    them. The amount read therefore scales with the batch's keys rather than the table's history.
    """
    if table not in draft.tables:
        return template_df.filter("false")
    candidates = draft.read(table).filter(_build_range_filter(keys_df))
    return join_dimension(
        candidates, keys_df.distinct(), keys_df.columns, "left_semi"
    ).select(*template_df.columns)


def _build_range_filter(keys_df: DataFrame) -> Column:
    """Build a predicate of at most ``MAX_RANGES`` ranges covering the first column's integers or whole seconds."""
    field = keys_df.schema[0]
    key = F.col(field.name)
    int_key = F.col(field.name).cast("bigint")
    for bits in range(8, 64, 8):
        buckets = (
            keys_df.groupBy(F.shiftright(int_key, bits))
            .agg(F.min(int_key), F.max(int_key))
            .take(_MAX_CELLS + 1)
        )
        if len(buckets) <= _MAX_CELLS:
            break
    spans = sorted((low, high) for _, low, high in buckets if low is not None)
    widest_gaps = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )[: MAX_RANGES - 1]
    starts = [0, *sorted(widest_gaps)] if spans else []
    ranges = [
        (spans[start][0], spans[end - 1][1])
        for start, end in zip(starts, [*starts[1:], len(spans)])
    ]
    predicates = (
        key.between(*(F.lit(bound).cast(field.dataType) for bound in bounds))
        for bounds in ranges
    )
    return reduce(operator.or_, predicates, key.isNull() & (len(spans) < len(buckets)))


def union_with_stored(
    df: DataFrame, draft: SnapshotDraft, table: str, keys_df: DataFrame
) -> DataFrame:
    """Union ``df`` with the table's stored rows that match ``keys_df``."""
    return df.union(read_stored_rows(df, draft, table, keys_df))


def with_optional_watermark(
    stream: DataFrame, event_time_col: str, max_delay: str | None
) -> DataFrame:
    """Add a watermark that bounds state by dropping rows later than ``max_delay``; None keeps every row."""
    return stream.withWatermark(event_time_col, max_delay) if max_delay else stream
