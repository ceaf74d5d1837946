"""Registry of streaming jobs with their input tables, entry points and result readers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.session import new_work_folder
from orderloom.sources.snapshots import Snapshot, SnapshotStore
from orderloom.sources.tables import read_tables
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import customers, intake, orders
from orderloom.streaming.replay import get_replay_partition_count, replay_table
from orderloom.streaming.sink import SnapshotSink


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition. ``start`` takes the ``table`` stream, then the ``static_tables``, then a sink."""

    name: str
    table: str
    start: Callable[..., StreamingQuery]
    read: Callable[[Snapshot], DataFrame] = Snapshot.read
    static_tables: tuple[str, ...] = ()
    writes_warehouse: bool = False

    def backfill(
        self, spark: SparkSession, data_dir: str, arrival: list[str]
    ) -> DataFrame:
        """Replay the full input table through the job, writing to a new work folder, and return the result."""
        root = new_work_folder(spark, self.name)
        if self.writes_warehouse:
            store = Warehouse.copy_of(spark, data_dir, root)
        else:
            store = SnapshotStore(spark, root, self.name)
        sink = SnapshotSink(
            store, partitions=get_replay_partition_count(spark, data_dir, self.table)
        )
        stream_df = replay_table(spark, data_dir, self.table, arrival)
        self.start(
            stream_df, *read_tables(spark, data_dir, *self.static_tables), sink
        ).awaitTermination()
        return self.read(store.current())


API_HEALTH = StreamJob("api_health", "api_responses", intake.watch_api_health)
SNAPSHOT_CATALOG = StreamJob(
    "snapshot_catalog",
    "snapshot_files",
    intake.catalogue_snapshots,
    intake.read_catalogue,
)
CART_TOTALS = StreamJob(
    "cart_totals", "carts", intake.total_carts, static_tables=("products",)
)
ORDER_ANALYTICS = StreamJob(
    "order_analytics", "order_documents", orders.maintain_order_facts
)
HOURLY_SALES = StreamJob(
    "hourly_sales",
    "order_documents",
    orders.total_hourly_sales,
    orders.read_hourly_sales,
)
DOUBLE_ORDERS = StreamJob("double_orders", "order_documents", orders.flag_double_orders)
CUSTOMER_SESSIONS = StreamJob(
    "customer_sessions",
    "order_documents",
    customers.track_sessions,
    customers.read_sessions,
)
CUSTOMER_SCORES = StreamJob(
    "customer_scores",
    "warehouse_orders",
    customers.maintain_scores,
    customers.read_scores,
)
CUSTOMER_UPSERT = StreamJob(
    "customer_upsert",
    "staged_customers",
    customers.upsert_customers,
    customers.read_upserted_customers,
    writes_warehouse=True,
)

STREAM_JOBS = {
    job.name: job
    for job in (
        API_HEALTH,
        SNAPSHOT_CATALOG,
        CART_TOTALS,
        ORDER_ANALYTICS,
        HOURLY_SALES,
        DOUBLE_ORDERS,
        CUSTOMER_SESSIONS,
        CUSTOMER_SCORES,
        CUSTOMER_UPSERT,
    )
}
