from decimal import Decimal
from math import nan

import pytest

from orderloom.catalog import sql_definition
from orderloom.operators.constraints import CUSTOMERS, ORDERS
from orderloom.plans import queries
from orderloom.plans.backlog import VIOLATIONS, replay_batches
from orderloom.sources.warehouse import Warehouse
from tests.builders import (
    make_df,
    read_records,
    make_staged_customer,
    make_staged_order,
    to_warehouse_row,
    write_tables,
)
from tests.compare import connect, rows


@pytest.fixture
def warehouse(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        warehouse_customers=[
            to_warehouse_row(make_staged_customer(1)),
            to_warehouse_row(make_staged_customer(2)),
        ],
        warehouse_orders=[
            to_warehouse_row(make_staged_order(10, 1)),
            to_warehouse_row(make_staged_order(11, 2)),
        ],
    )
    return Warehouse.copy_of(spark, data_dir, tmp_path)


def make_staged_frames(spark, customers, orders):
    return make_df(spark, "staged_customers", customers), make_df(
        spark, "staged_orders", orders
    )


def contents(snapshot):
    return rows(snapshot.read(CUSTOMERS.name)), rows(snapshot.read(ORDERS.name))


@pytest.mark.parametrize("first_stop", [None, 3])
def test_replay_commits_batches_atomically_and_resumes(spark, warehouse, first_stop):
    customers = [make_staged_customer(3, 1)] * 2 + [
        make_staged_customer(4, 2, total_spent=nan),
        make_staged_customer(5, 3),
    ]
    orders = [
        make_staged_order(10, 3, 1, final_amount=1.005),
        make_staged_order(20, 1, 2),
        make_staged_order(21, 4, 3),
        make_staged_order(22, 5, 4),
        make_staged_order(23, 3, 5),
        make_staged_order(10, 2, 5, final_amount=7.0),
    ]
    backlog = make_staged_frames(spark, customers, orders)
    assert replay_batches(warehouse, *backlog, max_batches=first_stop).count() == (
        first_stop or 5
    )
    load_log = [entry[1:] for entry in rows(replay_batches(warehouse, *backlog))]
    assert load_log == [
        ("committed", 1, 1, 3, 2, Decimal("21.01")),
        ("constraint_failed", 1, 1, 3, 2, Decimal("21.01")),
        ("foreign_key_failed", 1, 1, 3, 2, Decimal("21.01")),
        ("foreign_key_failed", 0, 1, 3, 2, Decimal("21.01")),
        ("committed", 0, 2, 3, 3, Decimal("47.00")),
    ]
    for entry, snapshot in zip(load_log, warehouse.history()[1:], strict=True):
        (order_totals,) = rows(
            snapshot.read(ORDERS.name), "count(*)", "sum(final_amount)"
        )
        assert (snapshot.record_count(CUSTOMERS.name), *order_totals) == entry[3:]
    assert rows(
        warehouse.all_rejected(VIOLATIONS), "row_id", "column_name", "rule_name"
    ) == [
        (4, "total_spent", "not_null"),
        (21, "customer_id", "foreign_key"),
        (22, "customer_id", "foreign_key"),
    ]


def test_replaying_long_backlog_triggers_compaction(spark, warehouse):
    orders = [
        make_staged_order(100 + day // 2, 1, day, final_amount=float(day))
        for day in range(1, 21)
    ]
    last_entry = rows(
        replay_batches(warehouse, *make_staged_frames(spark, [], orders))
    )[-1]
    order_totals = rows(
        warehouse.current().read(ORDERS.name), "count(*)", "sum(final_amount)"
    )
    assert order_totals == [last_entry[-2:]] == [(13, 40 + sum(range(1, 20, 2)) + 20)]
    assert len(warehouse.current().tables[ORDERS.name].paths) < 16


def test_replay_initializes_new_warehouse(spark, tmp_path):
    load_log_df = replay_batches(
        Warehouse(spark, tmp_path),
        *make_staged_frames(
            spark, [make_staged_customer(1, 2)], [make_staged_order(1, 1, 1)]
        )
    )
    assert [entry[1:] for entry in rows(load_log_df)] == [
        ("foreign_key_failed", 0, 1, 0, 0, 0),
        ("committed", 1, 0, 1, 0, 0),
    ]


def test_replay_matches_sequential_batch_loads(spark, data_root):
    data_dir = data_root / "sf0.01"
    with connect(data_dir) as connection:
        invalid_batches = {
            row[2]
            for row in connection.sql(
                sql_definition("check_table_constraints")
            ).fetchall()
        }
    customers = read_records(data_dir, "staged_customers")
    orders = read_records(data_dir, "staged_orders")
    known_customer_ids = {
        row["customer_id"] for row in read_records(data_dir, "warehouse_customers")
    }
    amounts = {
        row["order_id"]: row["final_amount"]
        for row in read_records(data_dir, "warehouse_orders")
    }
    expected = []
    for batch_at in sorted({row["batch_at"] for row in customers + orders}):
        batch_customer_ids = {
            row["customer_id"] for row in customers if row["batch_at"] == batch_at
        }
        batch_orders = {
            row["order_id"]: row for row in orders if row["batch_at"] == batch_at
        }
        if batch_at in invalid_batches:
            outcome = "constraint_failed"
        elif (
            {row["customer_id"] for row in batch_orders.values()}
            - known_customer_ids
            - batch_customer_ids
        ):
            outcome = "foreign_key_failed"
        else:
            outcome = "committed"
            known_customer_ids |= batch_customer_ids
            amounts |= {
                order_id: Decimal(str(row["final_amount"]))
                for order_id, row in batch_orders.items()
            }
        expected.append(
            (
                outcome,
                len(batch_customer_ids),
                len(batch_orders),
                len(known_customer_ids),
                len(amounts),
                sum(amounts.values()),
            )
        )
    assert [
        entry[1:] for entry in rows(queries.load_batches_atomic(spark, str(data_dir)))
    ] == expected
