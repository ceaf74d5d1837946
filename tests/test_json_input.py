"""Test that valid JSON is fully parsed and JSON that would corrupt amounts fails the job. All records are synthetic."""

import json
import re
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from orderloom.errors import InvalidInputError, RejectedRowsError
from orderloom.plans import queries as jobs
from orderloom.plans.enrich import run_enrichment
from orderloom.plans.extract import run_extraction
from orderloom.plans.strict_shops import FINDINGS, run_strict_pipeline
from orderloom.quality import files, records
from orderloom.sources.inputs import read_latest_orders, read_latest_raw
from orderloom.sources.shop_api import RecordedPageSource
from tests.builders import (
    AS_OF,
    make_df,
    response,
    make_snapshot_file,
    write_document,
    write_tables,
)
from tests.compare import rows

CART = {"id": 1, "userId": 5, "products": [{"id": 7, "quantity": 2}]}
USER = {"id": 5, "firstName": "Mira", "lastName": "Holt", "email": "mira@shop.example"}
PRODUCT = {"id": 7, "title": "Saw", "category": "tools", "price": 2.5}
LINE = {"id": 7, "category": "tools", "price": 10, "quantity": 3, "discount": 10}
CUSTOMER = {
    "id": 5,
    "name": "Mira",
    "email": "mira@shop.example",
    "city": None,
    "signup_date": "2025-01-01",
}
ORDER = {
    "order_id": 1,
    "order_timestamp": "2025-03-09T07:05Z",
    "customer": CUSTOMER,
    "products": [LINE],
    "shipping_cost": 5,
}
ALMOST_FIVE = "4.9999999999999999999"


def table(spark, *snapshot_files):
    return make_df(spark, "snapshot_files", list(snapshot_files))


def test_duplicate_keys_use_last_value_regardless_of_session_config(spark):
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    text = '{"records":7,"records":[{"id":1},{"id":9,"x":{"a":1,"a":2},"id":2},null,{"id":3}]}'
    files_df = table(spark, make_snapshot_file("carts", text))
    assert rows(records.scan_records(files_df), "record_index", "record_id") == [
        (0, 1),
        (1, 2),
        (2, None),
        (3, 3),
    ]
    assert ("carts", "ok", 4) in rows(
        files.get_latest_snapshots(files_df), "dataset_name", "outcome", "record_count"
    )


def test_pages_with_duplicate_keys_are_extracted_and_read_back(spark, tmp_path):
    bodies = {"carts": [CART], "users": [USER], "products": [PRODUCT]}
    pages = [
        response(name, json.dumps({name: data}).replace("{", f'{{"id":0,"{name}":[],'))
        for name, data in bodies.items()
    ]
    data_dir = write_tables(tmp_path, api_responses=pages)
    assert rows(jobs.paged_api_scan(spark, data_dir), "record_id") == [(1,), (5,), (7,)]
    run_extraction(
        spark, RecordedPageSource(f"{data_dir}/api_responses.parquet"), tmp_path / "raw"
    )
    assert rows(
        read_latest_raw(spark, tmp_path / "raw")["carts"].rows, "cart_id", "products.id"
    ) == [(1, [7])]


@pytest.mark.parametrize(
    ("limit", "make_value"),
    [
        ("a string of over", lambda: json.dumps("x" * 21_000_000)),
        ("levels of nesting", lambda: "[" * 1100 + "]" * 1100),
        ("a number of over", lambda: "1" * 1200),
        ("a key of over", lambda: json.dumps({"k" * 60_000: 1})),
    ],
)
def test_valid_file_exceeding_parser_limit_raises_with_path_and_limit(
    spark, limit, make_value
):
    file = make_snapshot_file(
        "carts", f'{{"records":[{{"id":1}},{{"id":2,"x":{make_value()}}}]}}'
    )
    with pytest.raises(
        PySparkException, match=f"{file['file_path']} is beyond a limit.*{limit}"
    ):
        files.find_unreadable_files(table(spark, file)).collect()


def test_scan_reads_each_file_once_and_prunes_exploded_array(spark, tmp_path):
    files_df = spark.read.parquet(
        write_tables(
            tmp_path, snapshot_files=[make_snapshot_file("carts", [CART] * 100_000)]
        )
    )
    records_df = records.scan_records(files_df)
    plan = records_df._jdf.queryExecution().sparkPlan().toString()
    (passthrough_columns,) = re.findall(r"Generate .*\), \[([^\]]*)\], true", plan)
    assert (
        plan.count("FileScan") == 1
        and re.sub(r"#\d+", "", passthrough_columns) == "file_path, dataset_name"
    )
    assert rows(records_df, "count(record_json)", "max(record_index)") == [
        (100_000, 99_999)
    ]


def test_timestamps_without_seconds_and_high_precision_decimals_parse_end_to_end(
    spark, tmp_path
):
    cart = {
        "id": ALMOST_FIVE,
        "userId": f"-{ALMOST_FIVE}",
        "products": [{"id": "49.99999999999999999999e-1"}],
    }
    order = ORDER | {
        "order_id": ALMOST_FIVE,
        "products": [LINE | {"quantity": ALMOST_FIVE}],
    }
    snapshot_files = [
        make_snapshot_file("carts", [cart]),
        make_snapshot_file("enriched_orders", [order]),
    ]
    lines_df = records.parse_cart_lines(table(spark, *snapshot_files))
    assert rows(lines_df, "cart_id", "user_id", "product_id", "bad_fields") == [
        (4, -4, 4, "quantity")
    ]
    headers_df = records.parse_order_headers(table(spark, *snapshot_files))
    assert rows(headers_df, "order_id", "order_timestamp", "is_valid") == [
        (4, datetime(2025, 3, 9, 7, 5), True)
    ]
    outcomes_df = jobs.analytics_snapshots(
        spark, write_tables(tmp_path, snapshot_files=snapshot_files)
    )
    assert rows(outcomes_df, "outcome", "rejected_count", "final_amount_total") == [
        ("written", 0, 41.0)
    ]


def test_renamed_nested_fields_raise_with_missing_field_names(spark, tmp_path):
    renamed = json.loads(
        json.dumps(ORDER).replace('"price"', '"unitPrice"').replace('"city"', '"town"')
    )
    write_document(tmp_path / "orders/enriched_orders_20260103T000000Z.json", [renamed])
    with pytest.raises(InvalidInputError, match="customer.city, products.price"):
        read_latest_orders(spark, tmp_path)


def test_nested_field_coverage_is_computed_over_parent_objects(spark):
    lines = [{"id": None, "Quantity": 1}, {"x": {"id": 1}}, {"id": "a"}, None, 7]
    cart_files = [
        make_snapshot_file("carts", [{"products": lines}, 3]),
        make_snapshot_file("carts", [], day=2),
    ]
    coverage_df = records.compute_nested_field_coverage(
        table(
            spark,
            *cart_files,
            make_snapshot_file("carts", "{", day=3),
            make_snapshot_file("users", []),
        )
    )
    assert [row[1:] for row in rows(coverage_df)] == [
        ("products.id", 3, 2, 1, "sparse"),
        ("products.quantity", 3, 0, 0, "missing_column"),
        ("products.id", 0, 0, 0, "no_parents"),
        ("products.quantity", 0, 0, 0, "no_parents"),
    ]


def test_catalogue_price_may_be_missing_but_not_malformed(spark):
    entries = [
        {"id": " 3.9 ", "title": [1], "price": "-2", "discountPercentage": "x"},
        {"id": 4, "price": ""},
    ]
    entries += [
        {"id": 2**63, "category": True, "price": "n/a", "discountPercentage": 5},
        None,
    ]
    assert [
        row[2:]
        for row in rows(
            records.parse_catalogue(
                table(spark, make_snapshot_file("products", entries))
            )
        )
    ] == [
        (3, "[1]", None, -2.0, 0.0, ""),
        (4, None, None, None, 0.0, ""),
        (None, None, "true", None, 5.0, "product_id,price"),
        (None, None, None, None, 0.0, "product_id"),
    ]


def test_malformed_catalogue_price_is_rejected_instead_of_defaulting_to_zero(
    spark, tmp_path
):
    raw_files = {
        "carts": [CART],
        "users": [USER],
        "products": [PRODUCT | {"price": "n/a"}],
    }
    for resource, resource_records in raw_files.items():
        write_document(tmp_path / resource / "20260101T000000Z.json", resource_records)
    raw = read_latest_raw(spark, tmp_path)
    with pytest.raises(
        RejectedRowsError, match=r"malformed_price \(such as product_id 7\)"
    ):
        run_enrichment(spark, raw, tmp_path / "interim", strict=True)
    lenient_snapshot = run_enrichment(spark, raw, tmp_path / "interim")
    assert (lenient_snapshot.version, lenient_snapshot.record_count()) == (1, 0)
    assert rows(lenient_snapshot.rejected("products"), "product_id", "reasons") == [
        (7, ["malformed_price"])
    ]


def test_strict_pipeline_isolates_failures_by_shop_and_stage(
    spark, tmp_path, many_partitions
):
    valid_data = {
        "carts": [CART, CART | {"id": 2}],
        "users": [USER],
        "products": [PRODUCT],
        "enriched_orders": [ORDER],
    }
    overrides_and_outcomes = [
        ({}, "done", "done", "done"),
        (
            {"users": None, "carts": "{", "enriched_orders": None},
            "missing",
            "missing",
            "skipped",
        ),
        (
            {"users": [], "carts": "{", "synthetic_orders": "{}"},
            "unreadable",
            "unreadable",
            "skipped",
        ),
        ({"users": [], "enriched_orders": []}, "empty", "empty", "skipped"),
        (
            {"carts": [CART | {"products": [{"id": 7}]}], "enriched_orders": [{}]},
            *["missing_column"] * 2,
            "skipped",
        ),
        (
            {
                "products": [PRODUCT | {"price": "?"}] * 2,
                "enriched_orders": [ORDER, None],
            },
            *["bad_record"] * 2,
            "skipped",
        ),
        (
            {
                "carts": [CART | {"products": []}],
                "enriched_orders": [ORDER | {"products": []}],
            },
            *["bad_record"] * 2,
            "skipped",
        ),
        (
            {
                "users": [USER, USER | {"id": "5.5"}],
                "enriched_orders": [ORDER | {"products": [LINE | {"category": None}]}],
            },
            *("duplicate_id", "no_orders", "skipped"),
        ),
        (
            {
                "carts": [CART, CART | {"userId": 6}],
                "enriched_orders": [ORDER | {"shipping_cost": None}],
            },
            *("duplicate_id", "done", "bad_record"),
        ),
        ({"products": [PRODUCT | {"id": 8}]}, "unknown_reference", "done", "done"),
        ({"products": [PRODUCT | {"price": 1}]}, "done", "done", "done"),
    ]
    snapshot_files = [
        make_snapshot_file(dataset, content, shop=shop)
        for shop, (overrides, *_) in enumerate(overrides_and_outcomes)
        for dataset, content in (valid_data | overrides).items()
        if content is not None
    ]
    run = run_strict_pipeline(
        spark, table(spark, *snapshot_files), tmp_path, as_of=AS_OF
    )
    outcomes = {row[:2]: row[2:] for row in rows(run.outcomes())}
    stages = ("enrich", "transform", "load")
    assert {key: row[0] for key, row in outcomes.items()} == {
        (shop, stage): outcome
        for shop, case in enumerate(overrides_and_outcomes)
        for stage, outcome in zip(stages, case[1:])
    }
    assert [outcomes[0, stage][1:] for stage in stages] == [
        (2, 10.0),
        (1, 27.0),
        (1, 27.0),
    ]
    assert (outcomes[10, "enrich"][1:], outcomes[8, "load"][1:]) == (
        (2, 4.0),
        (None, None),
    )
    assert rows(run.enrich.read(), "shop_id", "order_sequence") == [
        (0, 0),
        (0, 1),
        (10, 0),
        (10, 1),
    ]
    assert all(
        rows(run.load.read(name), "shop_id") == [(0,), (9,), (10,)]
        for name in ("customers", "orders")
    )
    causes = rows(
        run.enrich.rejected(FINDINGS).filter("shop_id = 5"), "record_index", "cause"
    )
    assert causes == [(None, "product_id 7"), (0, "price"), (1, "price")]
