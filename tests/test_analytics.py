import json
from datetime import date

import pytest

from orderloom.errors import InvalidInputError, RejectedRowsError
from orderloom.operators.analytics import sorted_order_facts
from orderloom.plans.shops import SHOPS_TABLE, run_shop_transformation
from orderloom.plans.transform import CUSTOMER_TABLE, ORDER_TABLE, run_transformation
from orderloom.sources.inputs import read_order_table
from orderloom.sources.tables import read_table
from tests.builders import (
    AS_OF,
    make_order_document,
    read_column_in_file_order,
    line,
    local_path,
    write_tables,
)
from tests.compare import rows
from tests.sessions import event_log, count_rows_read, get_task_metrics


@pytest.fixture
def transform(spark, tmp_path):
    def run(*documents, **options):
        source = read_order_table(
            spark, write_tables(tmp_path / "tables", order_documents=list(documents))
        )
        return run_transformation(spark, source, tmp_path, AS_OF, **options)

    return run


def test_builds_order_and_customer_tables(transform):
    snapshot = transform(
        make_order_document(
            1001, 10, line(1, 100.0, 1, 10.0), line(2, 30.0, 2, 5.0), shipping=6.99
        ),
        make_order_document(
            1002,
            10,
            line(3, 20.0, 2, category="paper"),
            time="2025-04-02T18:15",
            shipping=7.93,
        ),
        make_order_document(
            1003,
            11,
            line(4, 50.0, 1, 20.0),
            time="2025-04-03T09:00",
            name="Jon",
            signup_date=date(2025, 1, 15),
        ),
    )
    assert rows(snapshot.read(ORDER_TABLE)) == [
        (
            1001,
            10,
            date(2025, 4, 1),
            10,
            3,
            160.0,
            13.0,
            147.0,
            153.99,
            0.0812,
            7,
            "tools",
        ),
        (1002, 10, date(2025, 4, 2), 18, 2, 40.0, 0.0, 40.0, 47.93, 0.0, 4, "paper"),
        (1003, 11, date(2025, 4, 3), 9, 1, 50.0, 10.0, 40.0, 45.0, 0.2, 3, "tools"),
    ]
    assert rows(snapshot.read(CUSTOMER_TABLE)) == [
        (
            10,
            "Mira Holt",
            "mira@shop.example",
            "shop.example",
            None,
            426,
            2,
            201.92,
            100.96,
            100.0,
            "High",
        ),
        (
            11,
            "Jon",
            "mira@shop.example",
            "shop.example",
            None,
            443,
            1,
            45.0,
            45.0,
            0.0,
            "Low",
        ),
    ]
    assert (
        snapshot.record_count(ORDER_TABLE),
        snapshot.record_count(CUSTOMER_TABLE),
    ) == (3, 2)
    assert snapshot.details["as_of_date"] == "2026-04-03"


def test_duplicate_order_keeps_first_header_and_all_lines(transform):
    snapshot = transform(
        make_order_document(
            1,
            10,
            line(1),
            shipping=None,
            name=" Late\t",
            time="2025-09-01T00:00",
            signup_date=date(2030, 1, 1),
        ),
        make_order_document(1, 11, line(1), line(2), shipping=9.0),
        make_order_document(2, 10, line(1), name="Early", time="2025-01-01T00:00"),
    )
    assert rows(
        snapshot.read(ORDER_TABLE),
        "order_id",
        "customer_id",
        "final_amount",
        "order_complexity_score",
    ) == [
        (1, 10, None, 7),
        (2, 10, 15.0, 3),
    ]
    columns = (
        "full_name",
        "customer_tenure_days",
        "total_orders",
        "total_spent",
        "lifetime_value_score",
    )
    assert rows(snapshot.read(CUSTOMER_TABLE), *columns) == [
        ("Late", 0, 2, 15.0, 100.0)
    ]


def test_dominant_category_compares_cents_and_skips_null(transform):
    snapshot = transform(
        make_order_document(
            1,
            10,
            line(1, 0.1, category="b"),
            line(2, 0.2, category="b"),
            line(3, 0.3, category="a"),
        ),
        make_order_document(
            2,
            10,
            line(1, 90.0, category=None),
            line(2, None, category="z"),
            line(3, 5.0, -1, category="a"),
        ),
        make_order_document(3, 10, line(1, category=None)),
    )
    orders = snapshot.read(ORDER_TABLE)
    assert rows(orders, "order_id", "dominant_category", "gross_amount") == [
        (1, "a", 0.6),
        (2, "z", 85.0),
    ]


def test_invalid_documents_are_quarantined_or_raise_in_strict_mode(transform):
    documents = (
        make_order_document(1, 10, line(1)),
        make_order_document(2, 10, signup_date=None),
        make_order_document(3, 10, line(1, quantity=None)),
    )
    documents += (make_order_document(4, 10, line(1), None),)
    assert rows(transform(*documents).rejected("documents"), "order_id", "reasons") == [
        (2, ["null_signup_date", "empty_basket"]),
        (3, ["bad_line"]),
        (4, ["bad_line"]),
    ]
    with pytest.raises(RejectedRowsError, match="bad_line"):
        transform(*documents, strict=True)
    with pytest.raises(InvalidInputError, match="no records"):
        transform()


def test_tables_are_written_in_id_order(spark, messy_dir, tmp_path, many_partitions):
    snapshot = run_transformation(spark, read_order_table(spark, messy_dir), tmp_path)
    for table, key in ((ORDER_TABLE, "order_id"), (CUSTOMER_TABLE, "customer_id")):
        ids = read_column_in_file_order(f"{snapshot.path}/{table}", key)
        assert ids == sorted(ids) and len(ids) == snapshot.record_count(table)


def test_shop_transformation_writes_sorted_json_and_rejected_rows(
    spark, messy_dir, tmp_path, many_partitions
):
    files = read_table(spark, messy_dir, "snapshot_files")
    snapshot = run_shop_transformation(spark, files, tmp_path, "enriched", AS_OF)
    part_files = sorted(local_path(f"{snapshot.path}/{ORDER_TABLE}").glob("part-*"))
    orders = [
        json.loads(text)
        for path in part_files
        for text in path.read_text(encoding="utf-8").splitlines()
    ]
    assert orders == sorted(
        orders, key=lambda order: (order["shop_id"], order["order_id"])
    )
    assert {order["order_date"] for order in orders} == {"2025-03-09"}

    shops = snapshot.read(SHOPS_TABLE)
    assert rows(
        shops, "bool_and(source_path LIKE '%enriched%')", "min(as_of_date)"
    ) == [(True, AS_OF)]
    assert rows(
        shops,
        "sum(order_count)",
        "sum(rejected_count)",
        "count_if(outcome = 'unreadable')",
    ) == [
        (
            len(orders),
            snapshot.rejected("records").count(),
            snapshot.rejected("files").count(),
        )
    ]


def test_shuffles_lines_only_for_duplicate_orders(spark, transform, tmp_path):
    lines = [
        line(product_id, 1.0, category=("toys", "tools", None)[product_id % 3])
        for product_id in range(60)
    ]
    documents = [make_order_document(order_id, 1, *lines) for order_id in range(200)]
    with event_log(spark, tmp_path / "events") as get_events:
        snapshot = transform(
            *documents, make_order_document(7, 2, line(0, 1.0, category="toys"))
        )
        shuffle_records = sum(
            get_task_metrics(
                get_events, "Shuffle Write Metrics", "Shuffle Records Written"
            )
        )
    columns = (
        "order_id",
        "customer_id",
        "gross_amount",
        "order_complexity_score",
        "dominant_category",
    )
    assert rows(snapshot.read(ORDER_TABLE), *columns) == [
        (
            (7, 1, 61.0, 181, "toys")
            if order_id == 7
            else (order_id, 1, 60.0, 180, "tools")
        )
        for order_id in range(200)
    ]
    assert shuffle_records < 5 * len(documents)


def test_single_document_orders_are_aggregated_in_three_scans(
    spark, tmp_path, many_partitions
):
    documents = [make_order_document(n**3, 1, line(1)) for n in range(150, -150, -1)]
    source = read_order_table(
        spark, write_tables(tmp_path / "tables", order_documents=documents)
    )
    with event_log(spark, tmp_path / "events") as get_events:
        ids = [order.order_id for order in sorted_order_facts(source.rows).collect()]
        assert count_rows_read(get_events) == 3 * len(documents)
    assert ids == [n**3 for n in range(-149, 151)]


def test_orders_stay_sorted_with_null_and_duplicate_ids(transform, many_partitions):
    snapshot = transform(
        *(
            make_order_document(order_id, 1, line(1, 1.0))
            for order_id in (7, None, 2**62, 7, -3, None, 7)
        )
    )
    assert read_column_in_file_order(f"{snapshot.path}/{ORDER_TABLE}", "order_id") == [
        -3,
        7,
        2**62,
    ]
    assert rows(snapshot.read(ORDER_TABLE), "order_id", "gross_amount") == [
        (-3, 1.0),
        (7, 3.0),
        (2**62, 1.0),
    ]
    assert rows(snapshot.rejected("documents"), "seq", "reasons") == [
        (1, ["null_order_id"]),
        (5, ["null_order_id"]),
    ]


def test_tables_are_empty_when_all_documents_are_rejected(transform):
    snapshot = transform(
        make_order_document(None, 1, line(1)), make_order_document(2, None, line(1))
    )
    assert (
        snapshot.record_count(ORDER_TABLE),
        snapshot.record_count(CUSTOMER_TABLE),
    ) == (0, 0)
