"""Fetch the shop's collections, validate them and save them to the raw zone."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.errors import ExtractionError
from orderloom.operators.keyed import join_dimension
from orderloom.operators.paging import (
    COLLECTION_KEYS,
    get_page_bodies,
    resolve_page_chains,
    explode_page_records,
)
from orderloom.operators.record_faults import (
    DUPLICATE_ID,
    MISSING_KEYS,
    inspect_records,
    find_record_errors,
)
from orderloom.schemas import RAW_RESOURCES
from orderloom.session import ScratchSpace, run_in_parallel, materialize
from orderloom.sources.inputs import RawInputs
from orderloom.sources.shop_api import PageSource, RetryPolicy
from orderloom.sources.snapshots import RECORDS, SnapshotDraft, Snapshot, SnapshotStore

SAVED = "saved"
EXTRACTION_ERRORS = "extraction_faults"


def run_extraction(
    spark: SparkSession,
    source: PageSource,
    raw_root: str,
    resources: Sequence[str] = RAW_RESOURCES,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Extract the resources for every run in the source, and return each collection's ``outcome``.

    Each run processes resources in the given order and stops at the first failure. Saved collections
    keep their records unchanged and in order, and each has a row in ``collections`` with its endpoint,
    extraction time and record count. Collections of the same resource share part files, sorted by run,
    to avoid creating one directory per run; use ``read_extracted_run`` to read a single run.
    Invalid records are listed with their errors in the ``extraction_faults`` quarantine.
    """
    unknown = sorted(set(resources) - set(RAW_RESOURCES))
    if unknown:
        raise ValueError(
            f"Unknown resources {unknown}; choose from {', '.join(RAW_RESOURCES)}."
        )
    resources = list(dict.fromkeys(resources))

    def is_valid_collection(responses: DataFrame, resource: str) -> bool:
        with ScratchSpace(spark) as scratch:
            page_chains, records = _read_collections(responses, retry, scratch)
            return (
                _build_outcomes(
                    responses, [resource], page_chains, find_record_errors(records)
                )
                .filter(F.col("outcome") != SAVED)
                .isEmpty()
            )

    responses = source.responses(spark, resources, retry, is_valid_collection)
    error_draft = SnapshotStore(spark, raw_root, EXTRACTION_ERRORS).draft()
    with ScratchSpace(spark) as scratch:
        page_chains, records = _read_collections(
            responses.filter(F.col("resource_name").isin(resources)), retry, scratch
        )
        error_count = error_draft.quarantine(RECORDS, find_record_errors(records))
        outcomes = materialize(
            _build_outcomes(
                responses,
                resources,
                page_chains,
                error_draft.quarantined[RECORDS].read(spark),
            )
        )

        saved = outcomes.filter(F.col("outcome") == SAVED)
        recency_key = F.struct("extracted_at", "run_id")
        latest_runs = dict(
            saved.groupBy("resource_name")
            .agg(F.max_by("run_id", recency_key))
            .collect()
        )
        drafts = run_in_parallel(
            spark,
            *(
                partial(_write_raw_draft, source, raw_root, records, saved, name)
                for name in latest_runs
            ),
        )
    if error_count:
        error_draft.publish()
    for draft, (resource, run_id) in zip(drafts, latest_runs.items()):
        draft.publish(endpoint=source.endpoint(resource), latest_run_id=run_id)
    return outcomes


def require_saved(outcomes: DataFrame) -> None:
    """Raise ``ExtractionError`` if any collection was not saved, reporting the failure in the earliest failed run."""
    failure = (
        outcomes.filter(~F.col("outcome").isin(SAVED, "skipped"))
        .orderBy("run_id")
        .first()
    )
    if failure is not None:
        cause_suffix = f" ({failure.cause})" if failure.cause else ""
        raise ExtractionError(
            f"Run {failure.run_id} stopped at {failure.resource_name}: {failure.outcome}{cause_suffix}."
        )


def import_raw(
    spark: SparkSession, raw_inputs: RawInputs, raw_root: str
) -> list[Snapshot]:
    """Save already typed carts, users and products as raw snapshots, bypassing extraction."""

    def publish_resource(resource: str) -> Snapshot:
        draft = SnapshotStore(spark, raw_root, resource).draft()
        draft.write(RECORDS, raw_inputs[resource].rows)
        return draft.publish(source_path=raw_inputs[resource].path)

    return run_in_parallel(
        spark, *(partial(publish_resource, resource) for resource in raw_inputs)
    )


def _read_collections(
    responses: DataFrame, retry: RetryPolicy, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return each collection's pages and records. Records are parsed once for both validation and writing."""
    page_chains = resolve_page_chains(responses, retry.max_attempts)
    return page_chains, scratch.materialize(
        inspect_records(explode_page_records(get_page_bodies(responses, page_chains)))
    )


def _build_outcomes(
    responses: DataFrame,
    resources: list[str],
    page_chains: DataFrame,
    errors: DataFrame,
) -> DataFrame:
    fetch_stats = page_chains.groupBy(*COLLECTION_KEYS).agg(
        F.sum("length").alias("record_count"),
        F.min("fetched_at").alias("extracted_at"),
        F.expr("max(cause || ' at offset ' || page_skip) AS failure"),
    )
    message_sql = "'record ' || record_index || coalesce(' lacks ' || missing_keys, ' repeats the id of ' || first_index)"
    first_errors = errors.groupBy(*COLLECTION_KEYS).agg(
        F.expr(
            f"min(struct(missing_keys IS NULL, record_index, fault, {message_sql} AS complaint)) AS first"
        )
    )
    collection_outcome = (
        F.when(F.isnull("record_count") | F.isnotnull("failure"), "fetch_failed")
        .when(F.col("record_count") == 0, "empty")
        .when(F.col("first.fault") == MISSING_KEYS, "missing_keys")
        .when(F.col("first.fault") == DUPLICATE_ID, "duplicate_ids")
        .otherwise(SAVED)
    )
    preceding_window = (
        Window.partitionBy("run_id")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    outcome = F.when(
        F.bool_or(collection_outcome != SAVED).over(preceding_window), "skipped"
    ).otherwise(collection_outcome)
    indexed_resources = F.posexplode(F.lit(resources)).alias("turn", "resource_name")
    return (
        responses.select("run_id")
        .distinct()
        .select("run_id", indexed_resources)
        .join(fetch_stats, COLLECTION_KEYS, "left")
        .join(first_errors, COLLECTION_KEYS, "left")
        .withColumn("outcome", outcome)
        .withColumn(
            "record_count",
            F.when(
                ~F.col("outcome").isin("skipped", "fetch_failed"), F.col("record_count")
            ),
        )
        .selectExpr(
            *COLLECTION_KEYS,
            "outcome",
            "record_count",
            "extracted_at",
            "coalesce(failure, first.complaint) AS cause",
        )
    )


def _write_raw_draft(
    source: PageSource,
    raw_root: str,
    records: DataFrame,
    saved: DataFrame,
    resource: str,
) -> SnapshotDraft:
    collections = saved.filter(F.col("resource_name") == resource)
    resource_records = records.filter(F.col("resource_name") == resource).select(
        "run_id", "record_index", "record_json"
    )
    sorted_records = join_dimension(
        resource_records, collections.select("run_id"), ["run_id"], "left_semi"
    ).orderBy("run_id", "record_index")
    endpoint = F.lit(source.endpoint(resource)).alias("endpoint")
    metadata = collections.select(
        *COLLECTION_KEYS, endpoint, "extracted_at", "record_count"
    )

    draft = SnapshotStore(records.sparkSession, raw_root, resource).draft()
    run_in_parallel(
        draft.spark,
        lambda: draft.write(RECORDS, sorted_records),
        lambda: draft.write("collections", metadata),
    )
    return draft
