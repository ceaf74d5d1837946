"""Enrich and upsample raw records into order documents in the interim zone."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from orderloom.errors import RejectedRowsError
from orderloom.operators.enrichment import enrich
from orderloom.operators.keyed import find_duplicate_keys
from orderloom.operators.upsampling import upsample
from orderloom.operators.validation import raise_if_rejected, validate_rows
from orderloom.schemas import ENRICHED_ORDERS, SYNTHETIC_ORDERS
from orderloom.session import run_in_parallel
from orderloom.sources.inputs import RawInputs, source_paths
from orderloom.sources.snapshots import RECORDS, Snapshot, SnapshotStore

# The default upsampling target is the larger of DEFAULT_TARGET_ROWS and DEFAULT_GROWTH orders per template.
DEFAULT_TARGET_ROWS = 10_000
DEFAULT_GROWTH = 3


def run_enrichment(
    spark: SparkSession,
    raw_inputs: RawInputs,
    interim_root: str,
    strict: bool = False,
    file_format: str = "parquet",
) -> Snapshot:
    """Publish enriched orders, sorted by ``order_sequence``, and quarantine rejected ``carts``.

    JSON ``products`` with a malformed price are also quarantined, so that their carts are rejected rather than
    priced at zero. In ``strict`` mode, rejected rows and duplicate user or product ids raise an error.
    """
    products = raw_inputs["products"].rows
    rejected = {}
    if "malformed_price" in products.columns:
        products, rejected["products", "product_id"] = validate_rows(
            products, {"malformed_price": F.col("malformed_price")}
        )
    documents, rejected["carts", "cart_id"] = enrich(
        raw_inputs["carts"].rows, raw_inputs["users"].rows, products
    )
    if strict:
        for (resource, key), rows in rejected.items():
            raise_if_rejected(rows, resource, key)
        for resource, key in (("users", "user_id"), ("products", "product_id")):
            duplicate = (
                find_duplicate_keys(raw_inputs[resource].rows, [key])
                .orderBy(key)
                .first()
            )
            if duplicate is not None:
                raise RejectedRowsError(
                    f"The {resource} repeat ids, such as {key} {duplicate[key]}."
                )

    draft = SnapshotStore(spark, interim_root, ENRICHED_ORDERS).draft()
    run_in_parallel(
        spark,
        lambda: draft.write(RECORDS, documents, file_format=file_format),
        *(
            partial(draft.quarantine, resource, rows)
            for (resource, _), rows in rejected.items()
        ),
    )
    return draft.publish(source_snapshot_paths=source_paths(raw_inputs))


def run_upsampling(
    spark: SparkSession,
    raw_inputs: RawInputs,
    interim_root: str,
    target_rows: int | None = None,
    strict: bool = False,
    file_format: str = "parquet",
    enriched: Snapshot | None = None,
) -> Snapshot:
    """Publish ``target_rows`` synthetic orders, sorted by id, alongside the enriched orders.

    The raw inputs are enriched first, unless their ``enriched`` snapshot is provided.
    """
    if target_rows is not None and target_rows <= 0:
        raise ValueError("The target row count must be positive.")
    enriched = enriched or run_enrichment(
        spark, raw_inputs, interim_root, strict, file_format
    )
    template_count = enriched.record_count()
    target_rows = target_rows or max(
        DEFAULT_TARGET_ROWS, DEFAULT_GROWTH * template_count
    )

    draft = SnapshotStore(spark, interim_root, SYNTHETIC_ORDERS).draft()
    _, cart_count = run_in_parallel(
        spark,
        lambda: draft.write(
            RECORDS,
            upsample(enriched.read(), template_count, target_rows),
            file_format=file_format,
        ),
        raw_inputs["carts"].rows.count,
    )
    return draft.publish(
        source_snapshot_paths=source_paths(raw_inputs),
        template_snapshot_path=enriched.path,
        base_record_count=cart_count,
        target_record_count=target_rows,
        generation_strategy="consecutive replicas of each template; quantity, discount and time vary by hash",
    )
