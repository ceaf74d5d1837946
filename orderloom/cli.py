"""Command-line interface with one subcommand per job, plus ``query`` for reports, checks and models."""

from __future__ import annotations

import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from orderloom.catalog import all_queries
from orderloom.errors import ConfigurationError, OrderloomError
from orderloom.operators.paging import MAX_ATTEMPTS
from orderloom.operators.snapshot_files import ORDER_SOURCES
from orderloom.plans.backlog import replay_batches
from orderloom.plans.enrich import run_enrichment, run_upsampling
from orderloom.plans.extract import require_saved, run_extraction
from orderloom.plans.full_run import STAGES, run_all
from orderloom.plans.load import delete_customers, load_analytics, load_database
from orderloom.plans.shops import SHOPS_TABLE, run_shop_transformation
from orderloom.plans.strict_shops import run_strict_pipeline
from orderloom.plans.transform import CUSTOMER_TABLE, ORDER_TABLE, run_transformation
from orderloom.schemas import RAW_RESOURCES
from orderloom.session import build_session, is_single_process
from orderloom.sources.database import DEFAULT_BATCH_SIZE, Database
from orderloom.sources.files import Folder
from orderloom.sources.inputs import (
    RawInputs,
    read_extracted_run,
    read_latest_orders,
    read_latest_raw,
    read_order_table,
    read_raw_tables,
)
from orderloom.sources.json_folders import read_snapshot_files
from orderloom.sources.saved_tables import FILE_FORMATS, save_table
from orderloom.sources.shop_api import (
    HttpPageSource,
    PageSource,
    RecordedPageSource,
    RetryPolicy,
)
from orderloom.sources.snapshots import Snapshot, SnapshotStore
from orderloom.sources.tables import read_table, read_tables
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.jobs import STREAM_JOBS
from orderloom.streaming.replay import read_file_stream
from orderloom.streaming.sink import SnapshotSink

_OPTIONS = {
    "--root": {"default": "data", "help": "folder for all zones and the warehouse"},
    "--raw-root": {"default": "data/raw", "help": "folder of the raw snapshots"},
    "--interim-root": {
        "default": "data/interim",
        "help": "folder of the order snapshots",
    },
    "--processed-root": {
        "default": "data/processed",
        "help": "folder of the analytics snapshots",
    },
    "--warehouse-root": {"default": "data", "help": "folder that holds the warehouse"},
    "--data-dir": {"help": "folder of Parquet tables to read"},
    "--input": {"required": True, "help": "folder to read"},
    "--base-url": {"help": "address of the shop API"},
    "--recording": {"help": "Parquet log of API responses to replay"},
    "--resource": {
        "action": "append",
        "choices": RAW_RESOURCES,
        "help": "may be repeated; default: all",
    },
    "--page-size": {"type": int, "default": 100, "help": "records per request"},
    "--timeout-seconds": {"type": float, "default": 30.0},
    "--connections": {
        "type": int,
        "default": 8,
        "help": "most requests or database sessions at once",
    },
    "--max-attempts": {"type": int, "default": MAX_ATTEMPTS, "help": "tries per page"},
    "--backoff-seconds": {
        "type": float,
        "default": 1.0,
        "help": "first wait before a retry; it then doubles",
    },
    "--run-id": {
        "type": int,
        "help": "which extracted run to read; default: each resource's latest",
    },
    "--target-rows": {
        "type": int,
        "help": "default: three per enriched order, and at least 10000",
    },
    "--source": {
        "choices": tuple(ORDER_SOURCES),
        "default": "auto",
        "help": "which orders to analyse",
    },
    "--as-of-date": {
        "type": date.fromisoformat,
        "help": "date for customer tenure; default: today in UTC",
    },
    "--strict": {"action": "store_true", "help": "fail instead of quarantining rows"},
    "--format": {"choices": FILE_FORMATS, "default": "parquet"},
    "--truncate": {
        "action": "store_true",
        "help": "empty both tables as part of the load",
    },
    "--jdbc-url": {
        "required": True,
        "help": "credentials come from ORDERLOOM_DB_USER and ORDERLOOM_DB_PASSWORD",
    },
    "--batch-size": {
        "type": int,
        "default": DEFAULT_BATCH_SIZE,
        "help": "rows per database batch",
    },
    "--stop-after": {"choices": STAGES, "default": STAGES[-1]},
    "--output": {"help": "new folder for the result; default: show its first rows"},
    "--interval": {
        "help": "time between batches, such as '1 minute'; default: stop when caught up"
    },
    "--files-per-batch": {"type": int},
    "job": {"choices": tuple(STREAM_JOBS)},
    "name": {"help": "the query; the command 'queries' lists them"},
}
_RETRY_OPTIONS = ("--max-attempts", "--backoff-seconds")
_API_OPTIONS = (
    "--base-url",
    "--recording",
    "--page-size",
    "--timeout-seconds",
    "--connections",
    *_RETRY_OPTIONS,
)
_STAGE_OPTIONS = ("--data-dir", "--interim-root", "--strict", "--format")
_ENRICH_OPTIONS = (*_STAGE_OPTIONS, "--raw-root", "--run-id")
_TRANSFORM_OPTIONS = (*_STAGE_OPTIONS, "--processed-root", "--source", "--as-of-date")


def extract(spark: SparkSession, args: Namespace) -> None:
    """Fetch carts, users and products, validate them and save them as raw snapshots."""
    retry = RetryPolicy(args.max_attempts, args.backoff_seconds)
    outcomes = run_extraction(
        spark,
        _create_page_source(args),
        args.raw_root,
        args.resource or RAW_RESOURCES,
        retry,
    )
    outcomes.orderBy("run_id", "resource_name").show(truncate=False)
    require_saved(outcomes)


def enrich(spark: SparkSession, args: Namespace) -> None:
    """Build enriched order documents from the latest raw snapshots."""
    _report_snapshot(
        run_enrichment(
            spark,
            _resolve_raw_inputs(spark, args),
            args.interim_root,
            args.strict,
            args.format,
        )
    )


def upsample(spark: SparkSession, args: Namespace) -> None:
    """Enrich the latest raw snapshots and upsample the orders to a target row count."""
    raw_inputs = _resolve_raw_inputs(spark, args)
    _report_snapshot(
        run_upsampling(
            spark,
            raw_inputs,
            args.interim_root,
            args.target_rows,
            args.strict,
            args.format,
        )
    )


def transform(spark: SparkSession, args: Namespace) -> Snapshot:
    """Build the order and customer tables from the latest orders."""
    if args.data_dir:
        orders = read_order_table(spark, args.data_dir)
    else:
        orders = read_latest_orders(spark, args.interim_root, args.source)
    return _report_snapshot(
        run_transformation(
            spark,
            orders,
            args.processed_root,
            args.as_of_date,
            args.strict,
            args.format,
        )
    )


def transform_shops(spark: SparkSession, args: Namespace) -> None:
    """Build the order and customer tables for every shop in a directory of JSON snapshot files."""
    files = read_snapshot_files(spark, args.input)
    snapshot = run_shop_transformation(
        spark, files, args.processed_root, args.source, args.as_of_date
    )
    _report_snapshot(snapshot).read(SHOPS_TABLE).orderBy("shop_id").show(truncate=False)


def load(spark: SparkSession, args: Namespace) -> None:
    """Transform the latest orders and upsert the order and customer tables into the warehouse."""
    report = load_analytics(
        Warehouse(spark, args.warehouse_root),
        transform(spark, args),
        args.strict,
        args.truncate,
    )
    report.counts.show()
    print(f"Top customer: {report.top_customer}\nFirst order: {report.first_order}")


def load_jdbc(spark: SparkSession, args: Namespace) -> None:
    """Transform the latest orders and upsert the order and customer tables into a relational database."""
    env_vars = {"user": "ORDERLOOM_DB_USER", "password": "ORDERLOOM_DB_PASSWORD"}
    credentials = {
        name: os.environ[env_var]
        for name, env_var in env_vars.items()
        if env_var in os.environ
    }
    database = Database(spark, args.jdbc_url, credentials, args.connections)
    analytics = transform(spark, args)
    tables = analytics.read(CUSTOMER_TABLE), analytics.read(ORDER_TABLE)
    _report_snapshot(
        load_database(
            database, *tables, args.processed_root, args.batch_size, args.strict
        )
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Replay staged batches that have not been fully applied to the warehouse."""
    staged_tables = read_tables(spark, args.input, "staged_customers", "staged_orders")
    replay_batches(Warehouse(spark, args.warehouse_root), *staged_tables).orderBy(
        "batch_at", ascending=False
    ).show()


def delete(spark: SparkSession, args: Namespace) -> None:
    """Delete the customers listed in the deletion requests, along with their orders."""
    requests = read_table(spark, args.input, "customer_deletions")
    _report_snapshot(delete_customers(Warehouse(spark, args.warehouse_root), requests))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact accumulated upserts into the warehouse tables to speed up reads."""
    _report_snapshot(Warehouse(spark, args.warehouse_root).compact())


def run(spark: SparkSession, args: Namespace) -> None:
    """Run all stages and fully reload the warehouse, resuming a stopped run if there is one."""
    source = args.data_dir or _create_page_source(args)
    retry = RetryPolicy(args.max_attempts, args.backoff_seconds)
    run_all(
        spark,
        source,
        args.root,
        args.as_of_date,
        args.target_rows,
        args.stop_after,
        args.strict,
        retry,
    )
    print(f"Finished stage {args.stop_after} in {args.root}")


def run_shops(spark: SparkSession, args: Namespace) -> None:
    """Enrich, transform and load every shop in a directory of JSON snapshot files. Each stage is atomic."""
    stages = run_strict_pipeline(
        spark,
        read_snapshot_files(spark, args.input),
        args.root,
        args.source,
        args.as_of_date,
    )
    for snapshot in stages:
        _report_snapshot(snapshot)
    stages.outcomes().orderBy("shop_id", "stage").show(truncate=False)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job on the Parquet files that land in a directory."""
    job = STREAM_JOBS[args.job]
    if job.static_tables and not args.data_dir:
        raise ValueError(
            f"Give --data-dir, the folder with {' and '.join(job.static_tables)}."
        )
    store = (
        Warehouse(spark, args.root)
        if job.writes_warehouse
        else SnapshotStore(spark, args.root, args.job)
    )
    input_stream = read_file_stream(spark, args.input, job.table, args.files_per_batch)
    static_tables = read_tables(spark, args.data_dir, *job.static_tables)
    job.start(
        input_stream, *static_tables, SnapshotSink(store, args.interval)
    ).awaitTermination()
    print(f"Caught up with {args.input} in {store.path}")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a query against a directory of Parquet tables or the warehouse root."""
    if args.name not in all_queries():
        raise ValueError(f"There is no query named {args.name!r}.")
    result = all_queries()[args.name](spark, args.input)
    if args.output:
        print(
            f"{save_table(result, args.output, file_format=args.format).record_count} rows in {args.output}"
        )
    else:
        result.show(truncate=False)


_COMMANDS: dict[Callable, Sequence[str]] = {
    extract: (*_API_OPTIONS, "--resource", "--raw-root"),
    enrich: _ENRICH_OPTIONS,
    upsample: (*_ENRICH_OPTIONS, "--target-rows"),
    transform: _TRANSFORM_OPTIONS,
    transform_shops: ("--input", "--processed-root", "--source", "--as-of-date"),
    load: (*_TRANSFORM_OPTIONS, "--warehouse-root", "--truncate"),
    load_jdbc: (*_TRANSFORM_OPTIONS, "--jdbc-url", "--batch-size", "--connections"),
    replay: ("--input", "--warehouse-root"),
    delete: ("--input", "--warehouse-root"),
    compact: ("--warehouse-root",),
    run: (
        "--data-dir",
        *_API_OPTIONS,
        "--root",
        "--as-of-date",
        "--target-rows",
        "--stop-after",
        "--strict",
    ),
    run_shops: ("--input", "--root", "--source", "--as-of-date"),
    stream: (
        "job",
        "--input",
        "--root",
        "--data-dir",
        "--interval",
        "--files-per-batch",
    ),
    query: ("name", "--input", "--output", "--format"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    if args.command == "queries":
        for name, function in all_queries().items():
            print(f"{name:30} {function.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderloom").setLevel(args.log_level)
    try:
        spark = SparkSession.getActiveSession() or build_session(
            f"orderloom {args.command}"
        )
        _validate_shared_roots(spark, args)
        args.action(spark, args)
    except (OrderloomError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="orderloom", description="Order and customer analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for action, options in _COMMANDS.items():
        name = action.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.add_argument(
            "--log-level", default="INFO", choices=("DEBUG", "INFO", "WARNING", "ERROR")
        )
    subparsers.add_parser("queries", help="List the queries.")
    return parser


def _validate_shared_roots(spark: SparkSession, args: Namespace) -> None:
    """On a cluster, reject roots that resolve to the local filesystem unless they use an explicit ``file:`` URI."""
    roots = {
        name: path
        for name, path in vars(args).items()
        if name.endswith("root") and not path.startswith("file:")
    }
    for name, path in roots.items():
        if not is_single_process(spark) and Folder(spark, path).is_local:
            raise ConfigurationError(
                f"Give --{name.replace('_', '-')} a folder that all executors share, not {path}."
            )


def _create_page_source(args: Namespace) -> PageSource:
    if bool(args.base_url) == bool(args.recording):
        raise ValueError("Give either --base-url or --recording.")
    if args.recording:
        return RecordedPageSource(args.recording)
    return HttpPageSource(
        args.base_url, args.page_size, args.timeout_seconds, args.connections
    )


def _resolve_raw_inputs(spark: SparkSession, args: Namespace) -> RawInputs:
    if args.data_dir:
        return read_raw_tables(spark, args.data_dir)
    return (
        read_latest_raw(spark, args.raw_root)
        if args.run_id is None
        else read_extracted_run(spark, args.raw_root, args.run_id)
    )


def _report_snapshot(snapshot: Snapshot) -> Snapshot:
    print(f"{snapshot.resource} version {snapshot.version}: {snapshot.path}")
    for name in sorted(snapshot.tables):
        print(f"  {name}: {snapshot.record_count(name)} rows")
    for name, table in sorted(snapshot.quarantine.items()):
        print(f"  quarantined {name}: {table.record_count} rows")
    for name, value in snapshot.details.items():
        print(f"  {name}: {value}")
    return snapshot
