from datetime import date, datetime
from random import Random

import pyarrow.parquet as pq
import pytest

from orderloom.errors import InvalidInputError, RejectedRowsError
from orderloom.operators.enrichment import enrich
from orderloom.operators.upsampling import upsample
from orderloom.plans.enrich import run_enrichment, run_upsampling
from orderloom.schemas import ENRICHED_ORDERS
from orderloom.sources.inputs import read_raw_tables
from orderloom.sources.snapshots import SnapshotStore
from tests.builders import (
    make_arrow_table,
    cart,
    read_column_in_file_order,
    product,
    read_records,
    user,
    write_tables,
)
from tests.compare import rows
from tests.sessions import event_log, count_rows_read, get_task_metrics

USERS = [user(10, email="MIRA@shop.example"), user(11, "Jon", "Berg")]
PRODUCTS = [product(100, "tools", 100.0, "Drill"), product(101, "garden", 25.0, "Rake")]
DRILLS = {
    "id": 100,
    "quantity": 2,
    "total": 200.0,
    "discount_percentage": 10.0,
    "discounted_total": 180.0,
}
RAKE = {"id": 101, "quantity": 1, "discount_percentage": 5.0}


@pytest.fixture
def raw(spark, tmp_path):
    def make_inputs(carts, users=USERS, products=PRODUCTS):
        return read_raw_tables(
            spark,
            write_tables(
                tmp_path / "tables", carts=carts, shop_users=users, products=products
            ),
        )

    return make_inputs


def test_enrichment_converts_carts_to_order_documents(spark, raw, tmp_path):
    snapshot = run_enrichment(
        spark, raw([cart(1, 10, DRILLS), cart(2, 10, RAKE)]), tmp_path
    )
    profile = {
        "id": 10,
        "name": "Mira Holt",
        "email": "mira@shop.example",
        "city": "Lund",
    }
    customer = profile | {"signup_date": date(2024, 8, 23)}
    assert rows(
        snapshot.read(), "order_id", "order_timestamp", "customer", "payment_details.*"
    ) == [
        (
            1,
            datetime(2025, 4, 5, 16, 18),
            customer,
            "cash_on_delivery",
            "paid",
            "TXN-76921712",
        ),
        (2, datetime(2025, 12, 20, 7, 13), customer, "card", "paid", "TXN-61275991"),
    ]
    amount_columns = (
        "shipping_cost",
        "gross_amount",
        "total_discount_amount",
        "net_amount",
    )
    assert rows(snapshot.read(), "inline(products)", *amount_columns) == [
        (100, "Drill", "tools", 100.0, 2, 10.0, 5.99, 200.0, 20.0, 180.0),
        (101, "Rake", "garden", 25.0, 1, 5.0, 5.49, 25.0, 1.25, 23.75),
    ]
    assert snapshot.record_count() == 2
    assert set(snapshot.details["source_snapshot_paths"]) == {
        "carts",
        "users",
        "products",
    }


def test_merges_duplicate_carts_in_arrival_order_and_prefers_reported_totals(
    spark, raw, tmp_path
):
    carts = [
        cart(9, 10, RAKE),
        cart(3, 11, DRILLS | {"total": 250.0}),
        cart(9, 10, DRILLS, RAKE),
    ]
    documents = run_enrichment(spark, raw(carts), tmp_path).read()
    assert rows(
        documents, "order_sequence", "order_id", "products.id", "gross_amount"
    ) == [
        (0, 9, [101, 100, 101], 250.0),
        (1, 3, [100], 250.0),
    ]


def test_every_cart_is_written_in_order_or_quarantined(
    spark, messy_dir, tmp_path, many_partitions
):
    snapshot = run_enrichment(spark, read_raw_tables(spark, messy_dir), tmp_path)
    written_ids = {order_id for (order_id,) in rows(snapshot.read(), "order_id")}
    expected_rejects = sorted(
        (row["seq"],)
        for row in read_records(messy_dir, "carts")
        if row["cart_id"] not in written_ids
    )
    assert (
        rows(snapshot.rejected("carts").filter("size(reasons) > 0"), "seq")
        == expected_rejects
    )
    assert read_column_in_file_order(
        f"{snapshot.path}/records", "order_sequence"
    ) == list(range(len(written_ids)))


@pytest.mark.parametrize(
    ("carts", "users", "complaint"),
    [
        ([cart(1, 10, RAKE), cart(1, 11, RAKE)], USERS, "conflicting_users"),
        (
            [cart(1, 12, {"id": 7, "quantity": 1})],
            USERS,
            "unknown_product.*unknown_user",
        ),
        ([cart(1, 10, RAKE)], [*USERS, user(11)], "users repeat ids"),
    ],
)
def test_strict_mode_fails_without_publishing(
    spark, raw, tmp_path, carts, users, complaint
):
    with pytest.raises(RejectedRowsError, match=complaint):
        run_enrichment(spark, raw(carts, users), tmp_path, strict=True)
    assert SnapshotStore(spark, tmp_path, ENRICHED_ORDERS).latest() is None


def test_empty_inputs_and_missing_columns_fail(spark, raw, tmp_path):
    with pytest.raises(InvalidInputError, match="products.parquet holds no records"):
        raw([cart(1, 10, RAKE)], products=[])
    incomplete_table = make_arrow_table("products", PRODUCTS).drop_columns(
        ["price", "category"]
    )
    pq.write_table(incomplete_table, tmp_path / "tables/products.parquet")
    with pytest.raises(
        InvalidInputError, match="lacks required columns: category, price"
    ):
        read_raw_tables(spark, tmp_path / "tables")


def test_upsampling_replicates_in_blocks_and_varies_by_hash(spark, raw, tmp_path):
    snapshot = run_upsampling(
        spark,
        raw([cart(1, 10, DRILLS), cart(2, 11, RAKE), cart(3, 99, RAKE)]),
        tmp_path,
        5,
    )
    columns = (
        "order_id",
        "template_order_id",
        "replica_index",
        "order_timestamp",
        "customer.signup_date",
    )
    columns += (
        "products[0].quantity",
        "products[0].discount",
        "net_amount",
        "shipping_cost",
    )
    assert rows(snapshot.read(), *columns) == [
        (
            1000001,
            1,
            0,
            datetime(2025, 12, 7, 0, 44),
            date(2024, 12, 6),
            3,
            10.5,
            268.5,
            0.0,
        ),
        (
            1000002,
            1,
            1,
            datetime(2025, 7, 19, 7, 57),
            date(2024, 12, 6),
            3,
            10.5,
            268.5,
            0.0,
        ),
        (
            1000003,
            1,
            2,
            datetime(2025, 8, 13, 1, 4),
            date(2024, 12, 6),
            1,
            10.5,
            89.5,
            5.49,
        ),
        (
            1000004,
            2,
            0,
            datetime(2025, 1, 11, 18, 17),
            date(2023, 2, 3),
            1,
            4.75,
            23.81,
            5.49,
        ),
        (
            1000005,
            2,
            1,
            datetime(2025, 5, 19, 16, 11),
            date(2023, 2, 3),
            1,
            5.0,
            23.75,
            5.49,
        ),
    ]
    assert (
        snapshot.details["base_record_count"],
        snapshot.details["target_record_count"],
    ) == (3, 5)


def test_upsampling_produces_exact_target_row_count(spark, raw, tmp_path):
    inputs = raw([cart(cart_id, 10, RAKE) for cart_id in range(50)])
    enriched = run_enrichment(spark, inputs, tmp_path)
    for target_rows, templates_used in ((7, 7), (51, 26)):
        upsampled = upsample(enriched.read(), 50, target_rows)
        assert rows(upsampled, "count(*)", "count(DISTINCT template_order_id)") == [
            (target_rows, templates_used)
        ]

    large_snapshot = run_upsampling(spark, inputs, tmp_path, 60_001, enriched=enriched)
    assert read_column_in_file_order(
        f"{large_snapshot.path}/records", "order_id"
    ) == list(range(1_000_001, 1_060_002))
    with pytest.raises(ValueError, match="positive"):
        run_upsampling(spark, inputs, tmp_path, 0)


def test_upsampling_produces_no_orders_without_valid_carts(spark, raw, tmp_path):
    assert run_upsampling(spark, raw([cart(1, 99, RAKE)]), tmp_path).record_count() == 0


def make_long_title_carts(count=200, title_bytes=4000):
    # Random titles resist compression, so each shuffle adds their full size to the shuffle metrics.
    titles = [Random(seed).randbytes(title_bytes // 2).hex() for seed in range(count)]
    return [
        cart(count - index, 10, RAKE | {"title": title})
        for index, title in enumerate(titles)
    ], count * title_bytes


def test_enrichment_shuffles_cart_lines_once(spark, raw, tmp_path, many_partitions):
    carts, title_bytes = make_long_title_carts()
    inputs = raw([*carts, cart(200, 10, DRILLS), cart(999, 99, RAKE)])
    with event_log(spark, tmp_path / "events") as get_events:
        snapshot = run_enrichment(spark, inputs, tmp_path)
        shuffle_bytes = sum(
            get_task_metrics(
                get_events, "Shuffle Write Metrics", "Shuffle Bytes Written"
            )
        )
    assert read_column_in_file_order(f"{snapshot.path}/records", "order_id") == list(
        range(200, 0, -1)
    )
    assert rows(snapshot.read(), "order_sequence", "size(products)") == [
        (0, 2),
        *((n, 1) for n in range(1, 200)),
    ]
    assert rows(snapshot.rejected("carts"), "cart_id", "reasons") == [
        (999, ["unknown_user"])
    ]
    assert shuffle_bytes < 1.5 * title_bytes


def test_upsampling_shuffles_templates_once(spark, raw, tmp_path, many_partitions):
    carts, title_bytes = make_long_title_carts()
    inputs = raw(carts)
    enriched = run_enrichment(spark, inputs, tmp_path)
    with event_log(spark, tmp_path / "events") as get_events:
        snapshot = run_upsampling(spark, inputs, tmp_path, 600, enriched=enriched)
        shuffle_bytes = sum(
            get_task_metrics(
                get_events, "Shuffle Write Metrics", "Shuffle Bytes Written"
            )
        )
    assert read_column_in_file_order(
        f"{snapshot.path}/records", "template_order_id"
    ) == [200 - n // 3 for n in range(600)]
    assert shuffle_bytes < 1.5 * title_bytes


def test_enrichment_scans_carts_fewer_than_ten_times(spark, raw, tmp_path):
    carts = [
        *(cart(cart_id, 10 + cart_id % 2, RAKE) for cart_id in range(1000)),
        cart(5, 11, DRILLS),
        cart(-1, 99, RAKE),
    ]
    inputs = raw(carts)
    with event_log(spark, tmp_path / "events") as get_events:
        snapshot = run_enrichment(spark, inputs, tmp_path)
        assert count_rows_read(get_events) < 10 * len(carts)
    assert snapshot.record_count() == 1000


def test_null_duplicate_and_swapped_ids_are_validated_per_cart(
    spark, raw, tmp_path, many_partitions
):
    carts = [
        cart(1, 10, RAKE),
        cart(None, 10, RAKE),
        cart(2, None, RAKE),
        cart(3, 10),
        cart(4, 10) | {"products": None},
        cart(5, 10, RAKE | {"id": None}),
        cart(6, 10, RAKE),
        cart(6, 10, RAKE | {"quantity": None}),
        cart(7, RAKE["id"], RAKE),
        cart(8, 10, RAKE | {"id": 10}),
        cart(9, 11, DRILLS),
        cart(1, 10, RAKE),
        cart(10, 10, DRILLS),
    ]
    snapshot = run_enrichment(
        spark, raw(carts, [*USERS, user(None), user(10, "Later")]), tmp_path
    )
    assert rows(
        snapshot.read(), "order_sequence", "order_id", "customer.name", "products.id"
    ) == [
        (0, 1, "Mira Holt", [101, 101]),
        (1, 9, "Jon Berg", [100]),
        (2, 10, "Mira Holt", [100]),
    ]
    assert rows(snapshot.rejected("carts"), "seq", "cart_id", "reasons") == [
        (1, None, ["null_cart_id"]),
        (2, 2, ["unknown_user"]),
        (3, 3, ["empty_basket"]),
        (4, 4, ["empty_basket"]),
        (5, 5, ["bad_line"]),
        (6, 6, ["bad_line"]),
        (7, 6, ["bad_line"]),
        (8, 7, ["unknown_user"]),
        (9, 8, ["unknown_product"]),
    ]


def test_empty_carts_table_produces_no_orders_or_rejects(raw):
    inputs = raw([cart(1, 10, RAKE)])
    documents, rejected = enrich(
        inputs["carts"].rows.filter("seq < 0"),
        inputs["users"].rows,
        inputs["products"].rows,
    )
    assert rows(documents) == rows(rejected) == []


def test_upsampling_scans_templates_and_their_ids_once_each(
    spark, raw, tmp_path, many_partitions
):
    templates = run_enrichment(
        spark,
        raw([cart(cart_id, 10 + cart_id % 2, RAKE) for cart_id in range(100)]),
        tmp_path,
    )
    with event_log(spark, tmp_path / "events") as get_events:
        assert len(rows(upsample(templates.read(), 100, 300))) == 300
        assert count_rows_read(get_events) == 2 * 100
