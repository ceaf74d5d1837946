"""Run the end-to-end pipeline, from raw records to a full refresh of the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import SparkSession

from orderloom.plans.enrich import run_enrichment, run_upsampling
from orderloom.plans.extract import import_raw, require_saved, run_extraction
from orderloom.plans.load import load_analytics
from orderloom.plans.transform import ANALYTICS, run_transformation, today
from orderloom.schemas import ENRICHED_ORDERS
from orderloom.sources.inputs import (
    read_latest_orders,
    read_latest_raw,
    read_raw_tables,
)
from orderloom.sources.shop_api import PageSource, RetryPolicy
from orderloom.sources.snapshots import Snapshot, SnapshotStore
from orderloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("extract", "enrich", "upsample", "transform", "load")


def run_all(
    spark: SparkSession,
    source: str | PageSource,
    root: str,
    as_of: date | None = None,
    target_rows: int | None = None,
    stop_after: str = STAGES[-1],
    strict: bool = False,
    retry: RetryPolicy = RetryPolicy(),
) -> Snapshot | None:
    """Run all stages on a data directory's raw tables or an API, and return the latest warehouse snapshot.

    Stages exchange data through the latest snapshots in ``raw``, ``interim`` and ``processed`` under
    ``root``, and the load overwrites the warehouse. Completed stages are recorded in a journal, so an
    interrupted run resumes when called with the same arguments. In ``strict`` mode, the run fails at
    the first stage that would quarantine a row, before that stage publishes anything.
    """
    raw_root, interim_root, processed_root = (
        f"{root}/{zone}" for zone in ("raw", "interim", "processed")
    )
    warehouse = Warehouse(spark, root)
    journal = SnapshotStore(spark, root, "journal")

    def extract() -> None:
        if isinstance(source, str):
            import_raw(spark, read_raw_tables(spark, source), raw_root)
        else:
            require_saved(run_extraction(spark, source, raw_root, retry=retry))

    def enrich() -> None:
        run_enrichment(spark, read_latest_raw(spark, raw_root), interim_root, strict)

    def upsample() -> None:
        enriched = SnapshotStore(spark, interim_root, ENRICHED_ORDERS).current()
        run_upsampling(
            spark,
            read_latest_raw(spark, raw_root),
            interim_root,
            target_rows,
            enriched=enriched,
        )

    def transform() -> None:
        run_transformation(
            spark,
            read_latest_orders(spark, interim_root),
            processed_root,
            as_of or today(),
            strict,
        )

    def load() -> None:
        load_analytics(
            warehouse,
            SnapshotStore(spark, processed_root, ANALYTICS).current(),
            strict,
            truncate=True,
        )

    stage_runners: dict[str, Callable[[], None]] = dict(
        zip(STAGES, (extract, enrich, upsample, transform, load))
    )
    arguments = {
        "source": source if isinstance(source, str) else source.endpoint(""),
        "as_of": as_of and as_of.isoformat(),
        "target_rows": target_rows,
        "strict": strict,
    }
    for stage in STAGES[
        _count_completed_stages(journal, arguments) : STAGES.index(stop_after) + 1
    ]:
        log.info("Starting stage %s", stage)
        stage_runners[stage]()
        journal.draft().publish(finished=stage, arguments=arguments)
    return warehouse.latest()


def _count_completed_stages(journal: SnapshotStore, arguments: dict) -> int:
    """Count the last run's completed stages if it is unfinished and used the same arguments; otherwise return 0."""
    entry = journal.latest()
    if (
        entry is None
        or entry.details["arguments"] != arguments
        or entry.details["finished"] == STAGES[-1]
    ):
        return 0
    return STAGES.index(entry.details["finished"]) + 1
