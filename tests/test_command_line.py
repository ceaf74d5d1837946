import pytest

from orderloom import cli
from orderloom.plans import full_run
from orderloom.quality.queries import warehouse_counts
from orderloom.sources.snapshots import SnapshotStore
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.customers import read_scores
from tests.builders import (
    AS_OF,
    response,
    make_staged_order,
    to_warehouse_row,
    write_tables,
)
from tests.compare import rows


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, exit_code=0):
        assert cli.main([str(arg) for arg in args]) == exit_code
        captured = capsys.readouterr()
        return captured.err if exit_code else captured.out

    return run_cli


def test_stages_run_individually(spark, run, messy_dir, tmp_path):
    zone_args = (
        "--interim-root",
        tmp_path / "interim",
        "--processed-root",
        tmp_path / "processed",
    )
    assert "no orders" in run("transform", *zone_args, exit_code=1)
    upsample_output = run(
        "upsample",
        "--data-dir",
        messy_dir,
        *zone_args[:2],
        "--target-rows",
        40,
        "--format",
        "json",
    )
    assert "records: 40 rows" in upsample_output
    assert "First order: Row(order_id=10000" in run(
        "load", *zone_args, "--warehouse-root", tmp_path, "--as-of-date", AS_OF
    )
    assert "constraint_failed" in run(
        "replay", "--input", messy_dir, "--warehouse-root", tmp_path
    )
    run("delete", "--input", messy_dir, "--warehouse-root", tmp_path)
    assert (
        Warehouse(spark, tmp_path)
        .current()
        .read("orders")
        .filter("customer_id IN (2, 5)")
        .isEmpty()
    )


def test_queries_are_listed_and_run(run, messy_dir, tmp_path):
    assert "top_customers" in run("queries")
    assert "10 rows" in run(
        "query", "top_customers", "--input", messy_dir, "--output", tmp_path / "top"
    )
    assert "no query named" in run(
        "query", "everything", "--input", messy_dir, exit_code=1
    )
    assert "no table warehouse_orders" in run(
        "query", "first_orders", "--input", tmp_path, exit_code=1
    )
    assert "either --base-url or --recording" in run("extract", exit_code=1)


def test_stream_processes_only_new_files(spark, run, tmp_path):
    for batch in (1, 2):
        write_tables(
            tmp_path / "landing" / str(batch),
            warehouse_orders=[to_warehouse_row(make_staged_order(batch, 1))],
        )
        run(
            "stream",
            "customer_scores",
            "--input",
            tmp_path / "landing/*",
            "--root",
            tmp_path,
        )
        scores = read_scores(
            SnapshotStore(spark, tmp_path, "customer_scores").current()
        )
        assert rows(scores, "total_orders", "customer_segment") == [(batch, "High")]


def test_strict_mode_fails_at_first_stage_with_invalid_rows(
    spark, run, messy_dir, tmp_path
):
    assert "Rejected carts" in run(
        "run", "--data-dir", messy_dir, "--root", tmp_path, "--strict", exit_code=1
    )
    assert SnapshotStore(spark, tmp_path, "interim/enriched_orders").latest() is None


def test_run_command_applies_retry_options(run, tmp_path):
    attempts = [response("carts", None, status=503), response("carts", "{}", attempt=2)]
    recording_path = (
        f"{write_tables(tmp_path, api_responses=attempts)}/api_responses.parquet"
    )
    assert "retries_exhausted" in run(
        "run",
        "--recording",
        recording_path,
        "--root",
        tmp_path,
        "--max-attempts",
        1,
        exit_code=1,
    )


def test_default_local_paths_are_rejected_on_cluster(run, monkeypatch):
    monkeypatch.setattr(cli, "is_single_process", lambda _: False)
    assert "Give --warehouse-root a folder that all executors share" in run(
        "compact", exit_code=1
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, messy_dir, tmp_path, monkeypatch
):
    def run_all():
        return full_run.run_all(
            spark, str(messy_dir), str(tmp_path), AS_OF, target_rows=200
        )

    def count_versions():
        stores = (
            "raw/carts",
            "interim/enriched_orders",
            "interim/synthetic_orders",
            "processed/analytics",
        )
        return [
            len(SnapshotStore(spark, tmp_path, store).history()) for store in stores
        ]

    def raise_storage_error(*_):
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(full_run, "run_transformation", raise_storage_error)
        run_all()
    assert (
        count_versions() == [1, 1, 1, 0] and Warehouse(spark, tmp_path).latest() is None
    )

    resumed = run_all()
    assert count_versions() == [1, 1, 1, 1]
    rerun = run_all()
    assert count_versions() == [2, 2, 2, 2]
    assert rows(rerun.read("customers")) == rows(resumed.read("customers")) != []
    assert rows(rerun.read("orders")) == rows(resumed.read("orders"))
