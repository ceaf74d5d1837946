"""File-based warehouse whose customer and order tables are committed atomically."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import LongType, StructType, TimestampType

from orderloom.operators.constraints import CUSTOMERS, ORDERS, WarehouseTable
from orderloom.sources.saved_tables import SavedTable
from orderloom.sources.snapshots import SnapshotDraft, Snapshot, SnapshotStore
from orderloom.sources.tables import WAREHOUSE, table_path

# The source batch of each stored customer row. This is a projection over the customer table's data files.
CUSTOMER_BATCHES = "customer_batches"
_BATCH_SCHEMA = (
    StructType().add(CUSTOMERS.key, LongType()).add("batch_at", TimestampType())
)


def upsert_saved_rows(draft: SnapshotDraft, table: WarehouseTable, path: str) -> None:
    """Upsert the rows saved at ``path``, including their ``batch_at``. All writers use this function."""
    for name in (table.name, CUSTOMER_BATCHES) if table is CUSTOMERS else (table.name,):
        draft.attach(name, SavedTable(draft.tables[name].schema, (path,)))


class Warehouse(SnapshotStore):
    """Stores one snapshot of both tables per load. Read both from the same ``current()`` result for consistency."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, WAREHOUSE)

    def initial_tables(self) -> dict[str, SavedTable]:
        tables = {
            table.name: SavedTable(table.schema, key=(table.key,))
            for table in (CUSTOMERS, ORDERS)
        }
        return tables | {
            CUSTOMER_BATCHES: SavedTable(_BATCH_SCHEMA, key=(CUSTOMERS.key,))
        }

    def compact(self) -> Snapshot:
        """Compact past upserts into one folder per table so that reads no longer need a join."""
        draft = self.revise()
        for name, table in list(draft.tables.items()):
            if len(table.paths) > 1:
                draft.write(name, draft.read(name).orderBy(*table.key), table.key)
        return draft.publish()

    @classmethod
    def copy_of(cls, spark: SparkSession, data_dir: str, root: str) -> Warehouse:
        """Create a writable shallow clone of a data folder's ``warehouse_customers`` and ``warehouse_orders``.

        The clone references the source files without copying or modifying them.
        """
        warehouse = cls(spark, root)
        draft = warehouse.draft()
        for table in (CUSTOMERS, ORDERS):
            draft.attach(
                table.name,
                SavedTable(
                    table.schema, (table_path(data_dir, f"warehouse_{table.name}"),)
                ),
            )
        draft.publish(copied_from=str(data_dir))
        return warehouse
