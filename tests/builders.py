"""Test data builders. All people, addresses and orders are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom.schemas import TABLES

AS_OF = date(2026, 4, 3)


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=timezone.utc)


def make_arrow_table(name: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table with the named schema; ``seq`` defaults to the record's index in the list."""
    numbered = [{"seq": index} | record for index, record in enumerate(records)]
    return pa.Table.from_pylist(numbered, to_arrow_schema(TABLES[name]))


def make_df(spark: SparkSession, name: str, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, records), TABLES[name])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        pq.write_table(make_arrow_table(name, records), folder / f"{name}.parquet")
    return str(folder)


def read_records(folder: Path, name: str) -> list[dict]:
    return pq.read_table(folder / f"{name}.parquet").to_pylist()


def write_document(path: Path, records, **metadata) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        json.dumps({**metadata, "records": records}, indent=2), encoding="utf-8"
    )


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def read_column_in_file_order(uri: str, column: str) -> list:
    """Read one column of a saved Parquet table, preserving part file and row order."""
    parts = sorted(local_path(uri).glob("part-*"))
    return [
        value for part in parts for value in pq.read_table(part)[column].to_pylist()
    ]


def response(
    resource, body, skip=0, attempt=1, status=200, run=1, time="2026-01-01T00:00"
) -> dict:
    request = {
        "run_id": run,
        "resource_name": resource,
        "page_skip": skip,
        "page_limit": 100,
        "attempt": attempt,
    }
    return request | {"fetched_at": at(time), "http_status": status, "body_text": body}


def make_snapshot_file(dataset, content, shop=1, day=1, **metadata) -> dict:
    """Build a snapshot file row from raw text or from a list of records to serialize as JSON."""
    return {
        "file_path": f"shop{shop}/{dataset}/{day}.json",
        "shop_id": shop,
        "dataset_name": dataset,
        "written_at": at(f"2026-01-{day:02d}T00:00"),
        "file_text": (
            content
            if isinstance(content, str)
            else json.dumps({**metadata, "records": content})
        ),
    }


def user(
    user_id, first_name="Mira", last_name="Holt", email="mira@shop.example", city="Lund"
) -> dict:
    return {
        "user_id": user_id,
        "first_name": first_name,
        "last_name": last_name,
        "email": email,
        "address": {"city": city},
    }


def product(
    product_id, category="tools", price=10.0, title="Hammer", **extra_fields
) -> dict:
    return {
        "product_id": product_id,
        "title": title,
        "category": category,
        "price": price,
        **extra_fields,
    }


def cart(cart_id, user_id, *lines) -> dict:
    return {"cart_id": cart_id, "user_id": user_id, "products": list(lines)}


def line(product_id, price=10.0, quantity=1, discount=0.0, category="tools") -> dict:
    return {
        "id": product_id,
        "category": category,
        "price": price,
        "quantity": quantity,
        "discount": discount,
    }


def make_order_document(
    order_id, customer_id, *lines, time="2025-04-01T10:30", shipping=5.0, **profile
) -> dict:
    customer = {
        "id": customer_id,
        "name": "Mira Holt",
        "email": "mira@shop.example",
        "signup_date": date(2025, 2, 1),
    }
    return {
        "order_id": order_id,
        "order_timestamp": time and at(time),
        "customer": customer | profile,
        "products": list(lines),
        "shipping_cost": shipping,
    }


def make_staged_customer(customer_id, batch=1, **overrides) -> dict:
    return {
        "customer_id": customer_id,
        "batch_at": at(f"2026-01-{batch:02d}T02:00"),
        "full_name": "Mira Holt",
        "email": "mira@shop.example",
        "email_domain": "shop.example",
        "city": "Lund",
        "customer_tenure_days": 10,
        "total_orders": 1,
        "total_spent": 20.0,
        "avg_order_value": 20.0,
        "lifetime_value_score": 50.0,
        "customer_segment": "Medium",
    } | overrides


def make_staged_order(order_id, customer_id, batch=1, **overrides) -> dict:
    return {
        "order_id": order_id,
        "batch_at": at(f"2026-01-{batch:02d}T02:00"),
        "customer_id": customer_id,
        "order_date": date(2025, 4, 1),
        "order_hour": 10,
        "total_items": 1,
        "gross_amount": 15.0,
        "total_discount_amount": 0.0,
        "net_amount": 15.0,
        "final_amount": 20.0,
        "discount_ratio": 0.0,
        "order_complexity_score": 3,
        "dominant_category": "tools",
    } | overrides


def to_warehouse_row(staged: dict) -> dict:
    """Convert a staged row to its warehouse representation, with floats as decimals."""
    return {
        name: Decimal(str(value)) if isinstance(value, float) else value
        for name, value in staged.items()
    }
