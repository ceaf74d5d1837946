"""Test that streaming jobs produce the same results with out-of-order input and across restarts."""

from random import Random

import pyarrow.parquet as pq
import pytest
from orderloom.quality.orders import document_rejects
from orderloom.session import SHUFFLE_PARTITIONS, get_shared_folder
from orderloom.sources.snapshots import SnapshotStore
from orderloom.sources.tables import read_table
from orderloom.streaming import customers, orders
from orderloom.streaming.replay import read_file_stream, replay_table
from orderloom.streaming.sink import SnapshotSink, read_stored_rows
from tests.builders import (
    make_arrow_table,
    make_order_document,
    line,
    local_path,
    read_records,
)
from tests.compare import assert_matches_reference_query, rows
from tests.sessions import event_log


class LandingZone:
    """A streaming source directory that is read one file per micro-batch."""

    def __init__(self, spark, folder, table):
        folder.mkdir()
        self.folder, self.table = folder, table
        self.stream = read_file_stream(spark, folder, table, files_per_batch=1)

    def deliver(self, records):
        pq.write_table(
            make_arrow_table(self.table, records),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


def test_replay_emits_ordered_batches_and_quarantines_invalid_records_once(
    spark, messy_dir, tmp_path
):
    store = SnapshotStore(spark, tmp_path, "facts")
    stream = replay_table(spark, messy_dir, "order_documents", ["seq"])
    orders.maintain_order_facts(stream, SnapshotSink(store)).awaitTermination()
    rejects_by_batch = [
        rows(snapshot.rejected("documents"), "seq") for snapshot in store.history()
    ]
    expected = rows(
        document_rejects(read_table(spark, messy_dir, "order_documents"))
        .select("seq")
        .distinct()
    )
    assert len(rejects_by_batch) == 3 and sum(rejects_by_batch, []) == expected == rows(
        store.all_rejected("documents"), "seq"
    )


def test_multi_file_replay_is_ordered_and_uses_configured_state_partitions(
    spark, messy_dir, tmp_path
):
    orders_df = read_table(spark, messy_dir, "warehouse_orders")
    orders_df.repartition(6).write.parquet(f"{tmp_path}/warehouse_orders.parquet")
    store = SnapshotStore(spark, tmp_path, "scores")
    session_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    stream = replay_table(spark, tmp_path, "warehouse_orders", ["order_id"])
    query = customers.maintain_scores(stream, SnapshotSink(store, partitions=2))
    query.awaitTermination()
    assert len(store.history()) == 3
    assert any(
        "rocksdb" in name for name in query.lastProgress.stateOperators[0].customMetrics
    )
    first_batch_df = orders_df.orderBy("order_id").limit(
        query.recentProgress[0].numInputRows
    )
    assert rows(store.at(1).read(), "customer_id", "total_orders") == rows(
        first_batch_df.groupBy("customer_id").count()
    )
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    assert spark.conf.get(SHUFFLE_PARTITIONS) == session_partitions
    assert_matches_reference_query(
        customers.read_scores(store.current()), "stream_customer_scores", messy_dir
    )


@pytest.mark.parametrize(
    ("max_delay", "sizes"), [(None, [3, 1]), ("1 hour", [1, 1, 1])]
)
def test_late_order_merges_sessions_unless_it_exceeds_max_delay(
    spark, tmp_path, max_delay, sizes
):
    landing_zone = LandingZone(spark, tmp_path / "landing", "order_documents")
    sink = SnapshotSink(SnapshotStore(spark, tmp_path, "sessions"))
    for event_times in (["10:00", "11:00", "20:00"], ["10:30"]):
        landing_zone.deliver(
            [
                make_order_document(1, 1, line(1), time=f"2025-04-01T{time}")
                for time in event_times
            ]
        )
        customers.track_sessions(
            landing_zone.stream, sink, max_delay
        ).awaitTermination()
    sessions = rows(
        customers.read_sessions(sink.store.current()), "session_start", "event_count"
    )
    assert [event_count for _, event_count in sessions] == sizes


def test_small_batch_read_volume_stays_bounded_as_history_grows(spark, tmp_path):
    def measure_read_volume(history_batches: int) -> tuple[int, int]:
        landing_zone = LandingZone(
            spark, tmp_path / f"landing{history_batches}", "order_documents"
        )
        sink = SnapshotSink(SnapshotStore(spark, tmp_path, f"facts{history_batches}"))
        for batch in range(history_batches):
            landing_zone.deliver(
                [
                    make_order_document(5000 * batch + n, n, line(n, n / 7))
                    for n in range(5000)
                ]
            )
        orders.maintain_order_facts(landing_zone.stream, sink).awaitTermination()
        landing_zone.deliver(
            [
                make_order_document(17, 1, line(1)),
                make_order_document(10**9, 1, line(1)),
            ]
        )
        with event_log(spark, tmp_path / f"events{history_batches}") as read_events:
            orders.maintain_order_facts(landing_zone.stream, sink).awaitTermination()
            input_metrics = [
                task["Task Metrics"]["Input Metrics"] for task in read_events("TaskEnd")
            ]
        assert rows(
            sink.store.current().read().filter("order_id = 17"), "total_items"
        ) == [(2,)]
        return sum(m["Records Read"] for m in input_metrics), sum(
            m["Bytes Read"] for m in input_metrics
        )

    scratch_dirs_before = set(local_path(get_shared_folder(spark)).glob("orderloom-*"))
    (baseline_rows, baseline_bytes), (scaled_rows, scaled_bytes) = measure_read_volume(
        1
    ), measure_read_volume(10)
    assert scaled_rows <= 1.1 * baseline_rows and scaled_bytes < 2 * baseline_bytes
    assert (
        set(local_path(get_shared_folder(spark)).glob("orderloom-*"))
        == scratch_dirs_before
    )


def test_read_stored_rows_matches_sparse_negative_and_null_keys(spark, tmp_path):
    draft = SnapshotStore(spark, tmp_path, "state").draft()
    keys_df = spark.range(-10_000, 10_000).selectExpr(
        "nullif(id * id * id * 1001, 0) AS key"
    )
    draft.write("keys", keys_df)
    for lookup_keys_df in (
        keys_df.filter("zeroifnull(key) % 3 = 0"),
        keys_df.filter("key = 1001"),
        keys_df.filter("false"),
    ):
        assert rows(read_stored_rows(keys_df, draft, "keys", lookup_keys_df)) == rows(
            lookup_keys_df
        )
