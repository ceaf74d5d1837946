"""Test every report and audit against hand-calculated results on small, synthetic datasets."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from hashlib import md5
from math import inf, log, nan

import pytest
from pytest import approx

from orderloom.catalog import all_queries
from orderloom.quality.orders import measure_upsample_fidelity
from orderloom.schemas import TABLES
from tests.builders import (
    cart,
    make_order_document,
    make_df,
    line,
    product,
    response,
    make_snapshot_file,
    make_staged_customer,
    make_staged_order,
    to_warehouse_row,
    user,
    write_tables,
)
from tests.compare import rows

EXAMPLES = {}


def example(
    name: str,
    expected: list[tuple],
    columns: str = "*",
    where: str = "true",
    **tables: list[dict],
) -> None:
    EXAMPLES[name] = (tables, columns.split(", "), where, expected)


def day(month_and_day: str) -> date:
    return date.fromisoformat(f"2025-{month_and_day}")


def batch(batch_number: int) -> datetime:
    return datetime(2026, 1, batch_number, 2)


def customer(customer_id, score=50.0, segment="Medium", **overrides) -> dict:
    return to_warehouse_row(
        make_staged_customer(
            customer_id,
            lifetime_value_score=score,
            customer_segment=segment,
            **overrides,
        )
    )


def order(
    order_id, customer_id, amount=20.0, on="04-01", category="tools", **overrides
) -> dict:
    values = {
        "final_amount": amount,
        "order_date": day(on),
        "dominant_category": category,
    }
    return to_warehouse_row(
        make_staged_order(order_id, customer_id, **values, **overrides)
    )


def paid(order_id, customer_id=1, method=None, transaction=None, **overrides) -> dict:
    payment_details = {"payment_method": method, "transaction_id": transaction}
    return make_order_document(order_id, customer_id, **overrides) | {
        "payment_details": payment_details
    }


def segment(customer_id, batch_number, segment_name, **overrides) -> dict:
    return make_staged_customer(
        customer_id, batch_number, customer_segment=segment_name, **overrides
    )


example(
    "top_customers",
    [*((n, n + 2) for n in range(9)), (11, 1)],
    "customer_id, place",
    warehouse_customers=[*(customer(n) for n in range(11)), customer(11, 50.01)],
)
example(
    "first_orders",
    [(n,) for n in range(-1, 9)],
    "order_id",
    warehouse_orders=[order(9 - n, 1) for n in range(11)],
)
example(
    "top_customers_per_city",
    [
        (1, None, 2, 21),
        (2, None, 3, None),
        (4, None, 1, None),
        (5, "Lund", 1, None),
        (6, "lund", 1, None),
    ],
    "customer_id, city, place, last_order_id",
    warehouse_customers=[
        *(customer(n, 60.0 if n == 4 else 50.0, city=None) for n in range(1, 5)),
        customer(5),
        customer(6, city="lund"),
    ],
    warehouse_orders=[
        order(20, 1),
        order(21, 1),
        order(22, 1, order_hour=9),
        order(23, 1, on="03-31", order_hour=23),
    ],
)
example(
    "rescore_customers",
    [
        (1, 100.0, 70.0, "High", "Low"),
        (2, 20.0, 30.0, "Low", None),
        (3, 35.0, 58.75, "Medium", None),
    ],
    "customer_id, avg_order_value, lifetime_value_score, customer_segment, stored_segment",
    warehouse_customers=[customer(1, segment="Low"), customer(9)],
    warehouse_orders=[
        order(1, 1, 100.0),
        order(2, 2, 50.0),
        order(3, 2, -10.0),
        order(4, 3, 35.0),
        order(5, 3, 35.0),
    ],
)
example(
    "email_domain_summary",
    [("", 1, 0, 0, 0, 0, 50.0, 0, 0), ("shop.example", 2, 1, 1, 0, 2, 65.0, 2, 15)],
    warehouse_customers=[
        customer(1),
        customer(2, 80.0, "High", city="LUND"),
        customer(3, 50.0, "low", email_domain="", city=None),
    ],
    warehouse_orders=[order(1, 1), order(2, 1, -5.0)],
)
example(
    "cohort_retention",
    [
        (day("01-01"), 0, 2, 2, 1.0, 40),
        (day("01-01"), 1, 1, 2, 0.5, -5),
        (day("02-01"), 0, 1, 1, 1.0, 20),
    ],
    warehouse_orders=[
        *(
            order(1, 1, on="01-31"),
            order(2, 1, 0.0, "02-01"),
            order(3, 1, -5.0, "02-28"),
        ),
        *(order(4, 2, on="01-01"), order(5, 3, on="02-01")),
    ],
)
example(
    "rfm_scores",
    [
        (1, 0, 2, 20, 3, 4, 2),
        (2, 0, 1, 20, 3, 1, 2),
        (3, 1, 1, 30, 2, 1, 4),
        (4, 31, 1, -1, 1, 1, 1),
    ],
    warehouse_orders=[
        *(order(1, 1, 10.0), order(2, 1, 10.0, "01-01"), order(3, 2)),
        *(order(4, 3, 30.0, "03-31"), order(5, 4, -1.0, "03-01")),
    ],
)
example(
    "reorder_gaps",
    [(1, 3, 2.5, 4, 4, False), (2, 2, 1.0, 1, 2, True)],
    warehouse_orders=[
        order(n, customer_id, on=f"04-{day_of_month:02d}")
        for n, (customer_id, day_of_month) in enumerate(
            [(1, 1), (1, 1), (1, 2), (1, 6), (2, 7), (2, 8), (3, 10), (3, 10)]
        )
    ],
)
example(
    "revenue_concentration",
    [(1, 3, -20, 40, 1.0), (2, 1, 30, 30, 0.75), (3, 2, 30, 60, 1.5)],
    warehouse_orders=[
        order(1, 1, -20.0),
        order(2, 3, 30.0),
        order(3, 2, 10.0),
        order(4, 2, 20.0),
    ],
)
example(
    "customer_segment_history",
    [
        (1, 1, "Low", None, batch(1), batch(5), 2),
        (1, 2, "Low", "Lund", batch(5), batch(6), 1),
        (1, 3, "Low", None, batch(6), None, 1),
    ],
    staged_customers=[
        segment(1, 5, "Low"),
        segment(1, 2, None),
        *(segment(1, n, "Low", city=None) for n in (6, 1, 4, 4)),
    ],
)
example(
    "segment_migration",
    [
        (batch(1), None, "Low", 1, 1.0),
        (batch(1), "Medium", "High", 1, 0.5),
        (batch(1), "Medium", "Medium", 1, 0.5),
        (batch(3), "High", "Low", 1, 1.0),
    ],
    warehouse_customers=[customer(1), customer(2)],
    staged_customers=[
        *(
            segment(1, n, name)
            for n, name in [(1, "High"), (1, "High"), (2, None), (3, "Low")]
        ),
        *(segment(2, 1, "Medium"), segment(3, 1, "Low")),
    ],
)
example(
    "segment_at_order_time",
    [
        (1, "Medium", None),
        (2, "High", batch(2)),
        (3, "High", batch(2)),
        (4, None, None),
    ],
    "order_id, customer_segment, segment_since",
    warehouse_customers=[customer(1)],
    staged_customers=[
        segment(1, n, name)
        for n, name in [(2, "High"), (2, "High"), (3, None), (5, "Low")]
    ],
    order_documents=[
        *(
            make_order_document(1, 1, time="2026-01-02T01:59:59.999999"),
            make_order_document(2, 1, time="2026-01-02T02:00"),
        ),
        *(
            make_order_document(3, 1, time="2026-01-04T00:00"),
            make_order_document(4, 2),
            make_order_document(5, 1, time=None),
            make_order_document(5, 1),
        ),
    ],
)
example(
    "daily_revenue",
    [
        ("tools", day("03-31"), 1, 1, 1, 1, 1),
        ("tools", day("04-06"), 2, 1, 10, 11, 10),
        ("tools", day("04-07"), 1, 1, 100, 110, 110),
    ],
    warehouse_orders=[
        order(1, 1, 1.0, "03-31"),
        order(2, 1, 15.0, "04-06"),
        order(3, 1, -5.0, "04-06"),
        order(4, 2, 100.0, "04-07"),
    ],
)
example(
    "revenue_cube",
    [
        *(
            (0, "Medium", "a", day("04-01"), 1, 1, 20),
            (0, "Medium", "b", day("04-01"), 1, 1, 5),
        ),
        *((1, "Medium", "a", None, 1, 1, 20), (1, "Medium", "b", None, 1, 1, 5)),
        *(
            (2, "Medium", None, day("04-01"), 2, 1, 25),
            (3, "Medium", None, None, 2, 1, 25),
        ),
        *(
            (4, None, "a", day("04-01"), 1, 1, 20),
            (4, None, "b", day("04-01"), 1, 1, 5),
        ),
        *((5, None, "a", None, 1, 1, 20), (5, None, "b", None, 1, 1, 5)),
        *((6, None, None, day("04-01"), 2, 1, 25), (7, None, None, None, 2, 1, 25)),
    ],
    "total_level, customer_segment, dominant_category, order_month, order_count, buyers, revenue",
    warehouse_customers=[customer(1)],
    warehouse_orders=[
        order(1, 1, category="a"),
        order(2, 1, 5.0, "04-30", "b"),
        order(3, 9),
    ],
)
example(
    "hour_weekday_profile",
    [
        (1, 10, 1, 1, 20, 3.0, 1.0),
        (7, 10, 3, 3, 60, 2.0, 0.75),
        (7, 24, 1, 1, 20, 3.0, 0.25),
    ],
    warehouse_orders=[
        *(order(n, 1, on="04-06", order_complexity_score=n) for n in (1, 2, 3)),
        *(order(4, 1, on="04-13", order_hour=24), order(5, 1, on="04-07")),
    ],
)
example(
    "category_transitions",
    [
        ("a", "a", 1, 1, 0.5, 0.0),
        ("a", "b", 1, 1, 0.5, 0.0),
        ("b", "a", 1, 1, 1.0, 3.0),
    ],
    warehouse_orders=[
        *(
            order(9, 1, category="a", order_hour=9),
            order(2, 1, category="a"),
            order(3, 1, category="b"),
        ),
        *(order(1, 1, on="04-04", category="a"), order(5, 2, category="c")),
    ],
)
example(
    "payment_shipping_mix",
    [(day("04-01"), None, 3, 0.75, 1, 1, 12), (day("04-01"), "card", 1, 0.25, 0, 1, 0)],
    order_documents=[
        *(
            paid(1, shipping=0.005),
            paid(2, shipping=0.125),
            paid(3, shipping=nan),
            paid(1),
            paid(None),
            paid(5, time=None),
        ),
        paid(4, method="card", shipping=None, time="2025-04-30T23:59"),
    ],
)
example(
    "free_shipping_thresholds",
    [
        *((100, "Medium", 2, 2, 1, 0), (200, "Medium", 2, 1, 1, Decimal("5.49"))),
        *(
            (threshold, "Medium", 2, 0, 0, Decimal("12.48"))
            for threshold in (300, 400, 500)
        ),
    ],
    warehouse_customers=[customer(1)],
    warehouse_orders=[
        order(1, 1, gross_amount=199.99),
        order(2, 1, gross_amount=200.0, total_items=4),
        order(3, 9),
    ],
)
example(
    "category_contribution",
    [(1, "B", 1000, 2, 1, 0.5), (1, "a", 1000, 1, 2, 0.5), (2, "tools", 0, 1, 1, None)],
    order_documents=[
        make_order_document(
            1,
            1,
            line(1, category="a"),
            line(2, 5.0, category="B"),
            line(3, category=None),
            line(4, quantity=None),
        ),
        *(
            make_order_document(1, 1, line(None, 5.0, category="B")),
            make_order_document(2, 1, line(1, nan)),
            make_order_document(None, 1, line(1)),
        ),
    ],
)
example(
    "top_products_per_category",
    [
        *(("tools", n, n + 1, 1000, 1, 1) for n in (1, 2, 3, 4)),
        ("tools", 9, 1, 1700, 3, 2),
    ],
    order_documents=[
        make_order_document(
            1,
            1,
            *(line(n, discount=None) for n in range(1, 6)),
            line(9, 10.0, 3, 10.0),
            line(9, None),
        ),
        make_order_document(2, 1, line(9, quantity=-1)),
    ],
)
example(
    "product_price_history",
    [
        (1, day("04-01"), day("04-09"), 100, 2, None),
        (1, day("04-10"), day("04-10"), 200, 1, 100),
    ],
    order_documents=[
        make_order_document(1, 1, line(1, 2.0), line(1, 1.0)),
        make_order_document(
            None, 1, line(1, 1.004), line(1, nan), time="2025-04-09T23:59"
        ),
        make_order_document(
            2, 1, line(1, 2.0), line(1, 2.0), line(1, 1.0), time="2025-04-10T00:00"
        ),
    ],
)
example(
    "discount_response",
    [
        ("fixed", 2, None, None, None),
        ("flat", 2, 0.0, 0.0, None),
        ("tools", 2, approx(log(4) / 10), approx(0), approx(1)),
    ],
    order_documents=[
        make_order_document(
            1,
            1,
            line(1),
            line(1, 1.0, 4, 10.0),
            line(1, quantity=0),
            line(1, discount=inf),
        ),
        make_order_document(
            2,
            1,
            *(line(1, 1.0, n, 5.0, "fixed") for n in (1, 2)),
            *(line(1, 1.0, 1, n, "flat") for n in (1.0, 2.0)),
        ),
        make_order_document(1, 1, line(1, 1.0, 9, 9.0)),
    ],
)
_ORDER_IDS_BY_SAMPLE_HASH = sorted(
    range(101), key=lambda order_id: md5(f"sample|{order_id}".encode()).digest()
)
example(
    "stratified_order_sample",
    [
        *((order_id, 50.5) for order_id in sorted(_ORDER_IDS_BY_SAMPLE_HASH[:2])),
        (200, 1.0),
    ],
    "order_id, sample_weight",
    warehouse_orders=[
        *(order(n, 1) for n in range(101)),
        order(200, 1, category="rare"),
    ],
)

_ATTEMPTS = [
    *(
        response("carts", None, 0, attempt, status)
        for attempt, status in [(1, None), (1, None), (2, 429), (4, 404)]
    ),
    response("carts", '{"total":2,"carts":[{}]}', attempt=3),
    *(
        response("carts", None, 1, attempt, status)
        for attempt, status in [(4, 503), (5, 200)]
    ),
    response("users", None, status=403, time="2026-01-01T23:59"),
    response("products", '{"products":7}'),
]
example(
    "api_retry_report",
    [
        ("carts", 2, 1, 0, 1, 5, 10),
        ("products", 1, 1, 0, 0, 0, 0),
        ("users", 1, 0, 1, 0, 0, 0),
    ],
    "resource_name, pages, succeeded, refused, given_up, retries, backoff_seconds",
    "fetch_date = '2026-01-01'",
    api_responses=_ATTEMPTS,
)
example(
    "failed_collections",
    [
        (1, "carts", 1, 503, "retries_exhausted"),
        (1, "products", 0, 200, "not_a_list"),
        (1, "users", 0, 403, "refused"),
    ],
    api_responses=_ATTEMPTS,
)

_SOURCES = {
    "carts": "shop1/carts/10.json",
    "users": "shop1/users/1.json",
    "products": "shop1/products/1.json",
}
_FILES = [
    make_snapshot_file("carts", [{"id": None, "UserId": 1, "products": []}, 7], day=10),
    make_snapshot_file("carts", '{"records":[', day=9),
    make_snapshot_file("users", [], record_count=5),
    make_snapshot_file(
        "enriched_orders", [None], day=5, resource=3, source_snapshot_paths=_SOURCES
    ),
    make_snapshot_file(
        "synthetic_orders", '{"records":{},"source_snapshot_paths":{"carts":1}}'
    ),
]
example(
    "latest_snapshot",
    [
        ("carts", "shop1/carts/9.json", "unreadable", None, 1),
        ("products", None, "missing", None, 0),
        ("users", "shop1/users/1.json", "ok", 0, 0),
    ],
    "dataset_name, file_path, outcome, record_count, older_files",
    snapshot_files=_FILES,
)
example(
    "preferred_source_scan",
    [
        ("auto", "unreadable", None, None),
        ("enriched", "ok", "orders", 1),
        ("synthetic", "unreadable", None, None),
    ],
    "source_choice, outcome, resource_name, record_count",
    snapshot_files=_FILES,
)
example(
    "unreadable_snapshots",
    [("carts", "invalid_json"), ("synthetic_orders", "no_records_list")],
    "dataset_name, fault",
    snapshot_files=_FILES,
)
example(
    "snapshot_lineage_audit",
    [
        *(("carts", "superseded"), ("carts", "undeclared"), ("products", "gone")),
        *(("products", "undeclared"), ("users", "current"), ("users", "undeclared")),
    ],
    "source_name, lineage",
    snapshot_files=_FILES,
)
example(
    "check_required_keys",
    [(0, "userId"), (1, "id,userId,products")],
    "record_index, missing_keys",
    snapshot_files=_FILES,
)
example(
    "snapshot_field_coverage",
    [
        *(("UserId", False, 2, 1, 1, "sparse"), ("id", True, 0, 0, 0, "empty_input")),
        *(("id", True, 2, 1, 0, "sparse"), ("userId", True, 2, 0, 0, "missing_column")),
    ],
    "field_name, is_required, record_count, with_key, with_value, finding",
    "lower(field_name) IN ('id', 'userid')",
    snapshot_files=_FILES,
)
example(
    "snapshot_changes",
    [(2, "changed", 1.0, 1.0), (3, "removed", 5.0, None), (4, "added", None, None)],
    "product_id, change_type, old_price, new_price",
    snapshot_files=[
        make_snapshot_file(
            "products",
            [
                {"id": 1, "price": 2},
                {"id": 2, "price": 1, "title": "a"},
                {"id": 3, "price": 5},
            ],
        ),
        make_snapshot_file("products", "{", day=2),
        make_snapshot_file(
            "products",
            [
                {"id": "1.9", "price": " 2.0 ", "title": None},
                {"id": 1},
                {"id": 2, "price": 1, "title": "A"},
                {"id": 4},
                {},
            ],
            day=3,
        ),
    ],
)
example(
    "cart_rejects",
    [
        (0, "null_cart_id", None, 1),
        (1, "conflicting_users", 1, 2),
        (1, "unknown_user", 1, 2),
        (3, "empty_basket", 2, 1),
    ]
    + [(4, "bad_line", 3, 1), (4, "unknown_product", 3, 1)],
    shop_users=[user(5, email=None)],
    products=[product(7, price=None), product(8, None), product(8)],
    carts=[
        cart(None, 6),
        *(cart(1, user_id, {"id": 7, "quantity": 0}) for user_id in (5, 6)),
        *(
            cart(2, 5, {"id": 7, "quantity": 1}, None),
            cart(3, 5, {"id": 8}),
            cart(4, 5, {"id": 7, "quantity": -1}),
        ),
    ],
)
example(
    "check_duplicate_ids",
    [
        ("carts", 1, 2, 2, 0, 1),
        ("products", 1, 2, 1, 0, 1),
        ("products", 2, 2, 2, 2, 3),
    ],
    carts=[
        cart(1, 1, {"id": 1}, {"id": 2}),
        cart(1, 1, {"id": 2}, {"id": 1}),
        cart(None, 1),
        cart(None, 1),
    ],
    products=[
        product(1, price=nan),
        product(1, price=nan),
        product(2, price=nan),
        product(2, price=None),
    ],
)
example(
    "input_profile",
    [
        ("cart_id", 0, "empty_input"),
        ("category", 1, "sparse"),
        ("price", 0, "missing_column"),
        ("title", 2, "complete"),
    ],
    "column_name, with_value, finding",
    "column_name IN ('cart_id', 'category', 'price', 'title')",
    products=[product(1, "", nan), product(2, None, None)],
)
example(
    "orphan_references",
    [
        ("no_category", 8, 1, 1, 1),
        ("unknown_product", 9, 3, 1, 0),
        ("unknown_user", 6, 1, 0, 0),
    ],
    shop_users=[user(5, email=None), user(None)],
    products=[product(7, ""), product(8, None), product(8)],
    carts=[
        cart(None, 6, {"id": 9}),
        cart(1, 5, *({"id": n} for n in (7, 8, 9, 9, None))),
        cart(2, None),
    ],
)
example(
    "line_amount_reconciliation",
    [(1, 2, 1, 2, 1, -1, 3)],
    carts=[
        cart(
            1,
            1,
            {
                "id": 1,
                "price": 5.004,
                "quantity": 2,
                "discount_percentage": 10.0,
                "total": total,
                "discounted_total": discounted_total,
            },
        )
        for total, discounted_total in [(10.01, 9.02), (10.0, 8.97), (nan, 9.0)]
    ],
)
example(
    "document_rejects",
    [
        (0, None, "empty_basket"),
        (0, None, "null_order_id"),
        (1, 1, "bad_line"),
        (1, 1, "null_signup_date"),
    ],
    order_documents=[
        make_order_document(None, 1),
        make_order_document(1, 1, line(1), None, signup_date=None),
        make_order_document(2, 1, line(1, None)),
    ],
)
example(
    "transaction_id_collisions",
    [("T", 2, 1, 1, 2)],
    order_documents=[
        *(
            paid(2, transaction="T"),
            paid(1, None, transaction="T"),
            paid(3, transaction="t"),
            paid(3, transaction="T"),
        ),
        *(
            paid(4, transaction=""),
            paid(5, transaction=""),
            paid(None, transaction="t"),
        ),
    ],
)
example(
    "customer_profile_conflicts",
    [(1, 3, 3, "", "a", "b@x", "c")],
    order_documents=[
        make_order_document(1, 1, time=None, email=None, city="a"),
        *(make_order_document(2, 1, email="B@x", city=city) for city in "bc"),
        *(make_order_document(3, 2, email=email) for email in ("A@x", "a@X")),
    ],
)
example(
    "late_order_report",
    [(day("04-01"), 2, 2, 2, 1, 86401), (day("04-02"), 4, 2, 1, 0, 3601)],
    order_documents=[
        make_order_document(1, 1, time=time and f"2025-04-{time}")
        for time in (
            "02T12:00",
            "02T11:59:59.100",
            None,
            "02T11:00",
            "02T10:59:59",
            "01T12:00",
            "01T11:59:59",
        )
    ],
)
example(
    "check_table_constraints",
    [
        *(
            (2, "email", "too_long"),
            (2, "lifetime_value_score", "out_of_range"),
            (2, "total_spent", "not_null"),
        ),
        *((4, "order_hour", "out_of_range"), (4, "total_items", "negative")),
    ],
    "row_id, column_name, rule_name",
    staged_customers=[
        make_staged_customer(
            1, city=None, full_name="🙂" * 255, email="", lifetime_value_score=99999.994
        ),
        *[
            make_staged_customer(
                2, email="x" * 255, total_spent=nan, lifetime_value_score=-99999.996
            )
        ]
        * 2,
    ],
    staged_orders=[
        make_staged_order(3, 1, order_hour=32767, net_amount=-1.0),
        make_staged_order(4, 1, order_hour=32768, total_items=-1),
    ],
)
example(
    "check_foreign_key",
    [(2, batch(1), 2, batch(2)), (3, batch(1), 3, None)],
    warehouse_customers=[customer(1)],
    staged_customers=[
        make_staged_customer(2, 3),
        make_staged_customer(2, 2, email=None),
    ],
    staged_orders=[
        make_staged_order(1, 1),
        make_staged_order(2, 2),
        make_staged_order(2, 2),
        make_staged_order(2, 2, 2),
        make_staged_order(3, 3),
    ],
)
example(
    "load_preview",
    [("customers", "city", 1, 2), ("orders", "customer_id", 1, 1)],
    where="rows_changed > 0",
    warehouse_customers=[customer(1), customer(2)],
    warehouse_orders=[order(1, 1), order(2, 1)],
    staged_customers=[
        *(
            make_staged_customer(1, 1, total_orders=7),
            make_staged_customer(1, 2, city=None),
            make_staged_customer(1, 3, email=None),
        ),
        *(make_staged_customer(2, total_spent=20.004), make_staged_customer(3)),
    ],
    staged_orders=[make_staged_order(1, 3), make_staged_order(2, 9)],
)
example(
    "warehouse_counts",
    [("customers", 0, 0), ("orders", 2, Decimal("19.99"))],
    warehouse_orders=[order(1, 1), order(2, 1, -0.01)],
)
example(
    "warehouse_total_drift",
    [(2, 1, 1, Decimal("-0.01")), (3, 1, 2, 0), (4, 1, 0, 20)],
    "customer_id, stored_orders, actual_orders, spent_gap",
    warehouse_customers=[
        *(customer(n) for n in (1, 2, 3, 4)),
        customer(5, total_orders=0, total_spent=0.0),
    ],
    warehouse_orders=[
        order(1, 1),
        order(2, 2, 20.01),
        order(3, 3, 25.0),
        order(4, 3, -5.0),
    ],
)
example(
    "order_value_outliers",
    [(0, 10, 12, "low"), (8, 10, 12, "high")],
    "order_id, lower_quartile, upper_quartile, direction",
    warehouse_orders=[
        order(n, 1, amount)
        for n, amount in enumerate(
            [3.99, 4.0, 10.0, 10.0, 11.0, 12.0, 12.0, 18.0, 18.01]
        )
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Return a future for each selected example. Examples run concurrently because they mostly wait on Spark."""
    root = tmp_path_factory.mktemp("examples")
    queries = all_queries()

    def run_example(name: str) -> list[tuple]:
        tables, columns, where, _ = EXAMPLES[name]
        data_dir = write_tables(
            root / name, **{table: tables.get(table, []) for table in TABLES}
        )
        return rows(queries[name](spark, data_dir).filter(where), *columns)

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_example, name) for name in selected_names}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == EXAMPLES[name][-1]


def test_upsample_fidelity_includes_categories_missing_from_synthetic_orders(spark):
    enriched = [
        make_order_document(
            1, 1, line(1, 1.0, 1, 10.0), line(2, 1.0, 4, 0.5), line(3, category="toys")
        )
    ]
    synthetic = [make_order_document(2, 1, line(1, 1.0, 2, 9.75))]
    fidelity_df = measure_upsample_fidelity(
        *(
            make_df(spark, "order_documents", records)
            for records in (enriched, synthetic)
        )
    )
    assert rows(fidelity_df) == [
        ("tools", 2, 2.5, 5.25, 1, 2.0, 9.75),
        ("toys", 1, 1.0, 0.0, 0, None, None),
    ]
