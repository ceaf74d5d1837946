import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from math import nan

import pytest

from orderloom.errors import (
    ConcurrentWriteError,
    InvalidInputError,
    MissingSnapshotError,
)
from orderloom.operators.snapshot_files import explode_file_records
from orderloom.plans.enrich import run_enrichment
from orderloom.plans.export import export_json
from orderloom.plans.transform import ORDER_TABLE, run_transformation
from orderloom.quality import queries
from orderloom.quality.files import resolve_order_sources
from orderloom.sources import snapshots
from orderloom.sources.files import Folder
from orderloom.sources.inputs import read_latest_orders, read_latest_raw
from orderloom.sources.json_folders import read_snapshot_folder
from orderloom.sources.snapshots import RECORDS, SnapshotStore
from orderloom.sources.tables import read_table
from tests.builders import (
    make_order_document,
    make_df,
    line,
    local_path,
    make_snapshot_file,
    write_document,
)
from tests.compare import rows


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, tmp_path, "things")


def test_draft_is_not_visible_until_published(spark, store):
    unpublished_draft = store.draft()
    unpublished_draft.write(RECORDS, spark.range(9))
    with pytest.raises(MissingSnapshotError):
        store.current()

    for size in (2, 0):
        draft = store.draft()
        draft.write(RECORDS, spark.range(size))
        assert draft.publish(size=size) == store.current()
    history = [
        (snapshot.version, snapshot.record_count(), snapshot.read().count())
        for snapshot in store.history()
    ]
    assert history == [(1, 2, 2), (2, 0, 0)]


def test_publishing_stale_draft_raises_concurrent_write_error(store):
    first_draft = store.revise()
    second_draft = store.revise()
    first_draft.publish(writer=1)
    with pytest.raises(ConcurrentWriteError):
        second_draft.publish(writer=2)
    assert store.current().details == {"writer": 1}


@pytest.mark.parametrize("stored_rows", [3, 5000])
def test_upserts_keep_latest_row_after_compaction(
    spark, store, monkeypatch, stored_rows
):
    monkeypatch.setattr(snapshots, "MAX_FOLDERS_PER_TABLE", 3)
    expected = {}
    for version, ids in enumerate(
        [range(stored_rows), *(range(start, start + 3) for start in range(6))]
    ):
        draft = store.revise()
        draft.add(
            RECORDS,
            spark.range(ids.start, ids.stop, 1, 1).selectExpr(
                "id", f"{version} AS version"
            ),
            key=["id"],
        )
        snapshot = draft.publish()
        expected |= dict.fromkeys(ids, version)
        assert rows(snapshot.read()) == sorted(expected.items())
        assert len(snapshot.tables[RECORDS].paths) <= 3
    keeps_first_folder = (
        snapshot.tables[RECORDS].paths[0] == store.history()[0].tables[RECORDS].paths[0]
    )
    assert keeps_first_folder == (stored_rows > 3)


def test_export_writes_strict_json_including_null_fields(spark, tmp_path):
    documents_df = make_df(
        spark,
        "order_documents",
        [
            make_order_document(
                2**62 + 1, 1, line(1, nan), time="2025-03-09T23:05:00.900"
            )
        ],
    )
    snapshot = export_json(documents_df, tmp_path, "orders", ["seq"])
    (text,) = (
        part_file.read_text()
        for part_file in local_path(f"{snapshot.path}/records").glob("part-*")
    )
    assert json.loads(text, parse_constant=pytest.fail) == {
        "seq": 0,
        "order_id": 2**62 + 1,
        "order_timestamp": "2025-03-09T23:05:00Z",
        "customer": {
            "id": 1,
            "name": "Mira Holt",
            "email": "mira@shop.example",
            "city": None,
            "signup_date": "2025-02-01",
        },
        "products": [
            {
                "id": 1,
                "title": None,
                "category": "tools",
                "price": None,
                "quantity": 1,
                "discount": 0.0,
            }
        ],
        "payment_details": None,
        "shipping_cost": 5.0,
    }


def test_auto_source_prefers_synthetic_over_newer_enriched_orders(spark, tmp_path):
    def publish_snapshot(resource):
        draft = SnapshotStore(spark, tmp_path, resource).draft()
        draft.write(
            RECORDS, spark.range(1).selectExpr("id AS order_id", "id AS order_sequence")
        )
        return draft.publish().path

    enriched_path = publish_snapshot("enriched_orders")
    assert read_latest_orders(spark, tmp_path).path == enriched_path
    with pytest.raises(MissingSnapshotError):
        read_latest_orders(spark, tmp_path, "synthetic")
    synthetic_path = publish_snapshot("synthetic_orders")
    newer_enriched_path = publish_snapshot("enriched_orders")
    assert read_latest_orders(spark, tmp_path).path == synthetic_path
    assert read_latest_orders(spark, tmp_path, "enriched").path == newer_enriched_path


def test_unknown_order_source_raises_value_error(spark, messy_dir, tmp_path):
    with pytest.raises(ValueError, match="Unknown order source"):
        read_latest_orders(spark, tmp_path, "newest")
    with pytest.raises(ValueError, match="Unknown order source"):
        resolve_order_sources(
            read_table(spark, messy_dir, "snapshot_files"), ["newest"]
        )


def test_jobs_read_single_document_json_from_raw_and_interim_zones(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    records_by_path = {
        "carts/carts_20260101T000000Z.json": {"id": 1, "userId": 5, "products": []},
        "carts/carts_20260102T000000Z.json": {
            "id": "2",
            "userId": 5,
            "products": [{"id": 7, "quantity": 3.7}],
        },
        "users/users_20260101T000000Z.json": {
            "id": 5,
            "firstName": "A",
            "lastName": "B",
            "email": None,
        },
        "products/p_20260101T000000Z.json": {
            "id": 7,
            "title": "Saw",
            "category": "tools",
            "price": "2.5",
        },
    }
    for path, record in records_by_path.items():
        write_document(raw_dir / path, [record])
    enriched = run_enrichment(
        spark, read_latest_raw(spark, raw_dir), tmp_path / "own", file_format="json"
    )
    assert rows(enriched.read(), "order_id", "products.title", "gross_amount") == [
        (2, ["Saw"], 7.5)
    ]

    part_files = local_path(f"{enriched.path}/records").glob("part-*")
    orders = [
        json.loads(text)
        for part_file in part_files
        for text in part_file.read_text().splitlines()
    ]
    orders.append(orders[0] | {"order_id": 3, "shipping_cost": "n/a"})
    write_document(
        tmp_path / "interim/orders/shop_enriched_orders_20260103T000000Z.json", orders
    )
    analytics = run_transformation(
        spark,
        read_latest_orders(spark, tmp_path / "interim"),
        tmp_path,
        tables=[ORDER_TABLE],
    )
    assert rows(analytics.read(ORDER_TABLE), "order_id", "final_amount") == [(2, 13.99)]
    assert rows(analytics.rejected("documents"), "order_id", "reasons") == [
        (3, ["malformed_shipping"])
    ]


@pytest.mark.parametrize(
    ("records", "complaint"),
    [
        ({"error": "aborted"}, "no list of records"),
        ([{"order_id": 1}], "lacks required columns"),
    ],
)
def test_malformed_latest_file_raises_invalid_input_error(
    spark, tmp_path, records, complaint
):
    write_document(tmp_path / "orders/enriched_orders_20260103T000000Z.json", records)
    with pytest.raises(InvalidInputError, match=complaint):
        read_latest_orders(spark, tmp_path)


def test_snapshot_folder_is_read_as_snapshot_files_table(spark, tmp_path):
    root = tmp_path / "all shops+co"
    write_document(
        root / "shop7/raw/carts/carts_20260102T030405Z.json",
        [{"id": " 4 ", "extra": None}, "text"],
    )
    write_document(
        root / "interim/orders/x_synthetic_orders_50_20260101T000000Z.json", None
    )
    write_document(
        root / "processed/x_order_analytics_synthetic_orders_20260101T000000Z.json",
        [{"order_id": 1}],
    )
    assert rows(read_snapshot_folder(spark, root).drop("file_text")) == [
        (
            "interim/orders/x_synthetic_orders_50_20260101T000000Z.json",
            0,
            "synthetic_orders",
            datetime(2026, 1, 1),
        ),
        (
            "shop7/raw/carts/carts_20260102T030405Z.json",
            7,
            "carts",
            datetime(2026, 1, 2, 3, 4, 5),
        ),
    ]
    assert rows(
        queries.snapshot_scan(spark, root), "record_index", "record_id", "record_json"
    ) == [
        (0, 4, '{"extra": null, "id": " 4 "}'),
        (1, None, '"text"'),
    ]
    assert rows(queries.unreadable_snapshots(spark, root), "shop_id", "fault") == [
        (0, "no_records_list")
    ]


def test_large_files_are_split_across_partitions_without_losing_records(
    spark, messy_dir, many_partitions
):
    large_file_df = make_df(
        spark,
        "snapshot_files",
        [make_snapshot_file("carts", [{"id": n} for n in range(1000)])],
    )
    files_df = read_table(spark, messy_dir, "snapshot_files").union(large_file_df)
    columns = ("file_path", "record_index", "record_json")
    repartitioned_df = explode_file_records(files_df, with_json=True, spread=True)
    assert rows(repartitioned_df, *columns) == rows(
        explode_file_records(files_df, with_json=True), *columns
    )
    file_partition_pairs = set(
        rows(repartitioned_df, "file_path", "spark_partition_id()")
    )
    assert len(file_partition_pairs) > len({path for path, _ in file_partition_pairs})


def test_exactly_one_concurrent_publish_succeeds_per_file_name(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    with ThreadPoolExecutor(max_workers=8) as pool:
        for name in map(str, range(20)):
            succeeded = list(pool.map(folder.publish_text, [name] * 8, "abcdefgh"))
            assert (
                succeeded.count(True) == 1
                and folder.read_text(name) == "abcdefgh"[succeeded.index(True)]
            )
    assert len(list(tmp_path.iterdir())) == 20
