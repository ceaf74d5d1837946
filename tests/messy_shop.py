"""A small test dataset with many nulls, duplicates, ties, skewed keys and boundary values.

All data, including the deliberately corrupted JSON, is synthetic.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

from orderloom.schemas import ORDER_RESOURCES, RAW_RESOURCES
from tests.builders import (
    at,
    make_staged_customer,
    make_staged_order,
    to_warehouse_row,
    write_tables,
)

BIG_ID = 2**62 + 1
CATEGORIES = ["tools", "Tools", "toys", "", "ｚ", "\U0001f600"]
CITIES = ["Lund", "lund ", "Lund", " LUND", "Umeå", "", None]
NAMES = [
    "Ann",
    "ann",
    "Anne",
    "Ana",
    "Ånn",
    "An\U0001f600",
    " Ann\t",
    "A  n\x1fn",
    'O"B\\\n',
    "",
    None,
]
EMAILS = [
    "a@x.example",
    "A@X.example",
    " a@x.example",
    "b@c@y.example",
    "plain",
    "É@y.example",
    "",
    None,
]
EDGE_CASE_TIMESTAMPS = [
    "2025-03-09T23:59:59.5",
    "2025-03-10T01:00:00+05:30",
    "2025-02-30T00:00:00Z",
    "2025-03-09",
    "",
    None,
    7,
]
EDGE_CASE_JSON_NUMBERS = [
    "3",
    " 4 ",
    3.7,
    -3.7,
    "2.50",
    "",
    "n/a",
    "NaN",
    None,
    True,
    [1],
    {"a": 1},
    BIG_ID,
    2**63,
    1e2,
]


def write_messy_shop(folder: Path, seed: int = 7) -> Path:
    shop = MessyShop(seed)
    write_tables(
        folder,
        api_responses=shop.with_repeats(shop.api_responses()),
        snapshot_files=shop.snapshot_files(),
        carts=shop.in_arrival_order([shop.cart() for _ in range(150)]),
        shop_users=shop.in_arrival_order([shop.user() for _ in range(60)]),
        products=shop.in_arrival_order([shop.product() for _ in range(50)]),
        order_documents=shop.in_arrival_order(shop.documents()),
        staged_customers=shop.with_repeats(shop.staged_customers()),
        staged_orders=shop.with_repeats(shop.staged_orders()),
        warehouse_customers=[
            to_warehouse_row(shop.customer_row(customer_id, 1))
            for customer_id in range(1, 15)
        ],
        warehouse_orders=[
            to_warehouse_row(shop.order_row(order_id, shop.customer_id(), 1))
            for order_id in range(1, 260)
        ],
        customer_deletions=[
            {"customer_id": customer_id} for customer_id in (2, 2, None, 5, 999)
        ],
    )
    return folder


class MessyShop(Random):
    def mostly(self, default, *edge_cases, share=0.06):
        return self.choice(edge_cases) if self.random() < share else default

    def with_repeats(self, records):
        records = records + self.choices(records, k=len(records) // 8)
        return self.sample(records, len(records))

    def in_arrival_order(self, records):
        records = self.with_repeats(records)
        return [
            record | {"seq": seq}
            for record, seq in zip(records, self.sample(range(-50, 5000), len(records)))
        ]

    def customer_id(self):
        return self.mostly(self.randint(2, 15), 1, share=0.33)

    def product_id(self):
        return self.mostly(self.randint(1, 14), None, BIG_ID, 99, share=0.04)

    def amount(self):
        valid_amount = self.choice(
            [0.0, 0.115, 0.545, 9.995, 10.0, 20.0, 149.99, 150.0]
        )
        return self.mostly(valid_amount, None, nan, inf, -inf, -5.0)

    def quantity(self):
        return self.mostly(self.randint(1, 3), None, 0, -2, 40)

    def discount(self):
        return self.mostly(
            self.choice([0.0, 5.0, 7.255, 12.5, 34.9, 50.0]), None, nan, inf, share=0.15
        )

    def basket(self, make_line):
        return self.mostly(
            [
                self.mostly(make_line(), None, share=0.02)
                for _ in range(self.randint(1, 5))
            ],
            None,
            [],
        )

    def cart(self):
        def make_line():
            amounts = {
                name: self.amount()
                for name in ("price", "total", "discounted_total")
                if self.random() < 0.8
            }
            base_fields = {
                "id": self.product_id(),
                "title": self.choice(["Own", None]),
                "quantity": self.quantity(),
            }
            return base_fields | amounts | {"discount_percentage": self.discount()}

        cart_id = self.randint(1, 130)
        user_id = self.mostly(cart_id % 15 + 1, None, 3, 999)
        return {
            "cart_id": self.mostly(cart_id, None, BIG_ID),
            "user_id": user_id,
            "products": self.basket(make_line),
        }

    def user(self):
        return {
            "user_id": self.mostly(self.randint(1, 30), None, BIG_ID),
            "first_name": self.mostly(self.choice(NAMES), "x" * 300),
            "last_name": self.choice(["Ek", "EK", "Eke", None]),
            "email": self.mostly(
                f"{self.randint(1, 90)}@z.example", *EMAILS, share=0.3
            ),
            "address": self.mostly({"city": self.choice(CITIES)}, None),
        }

    def product(self):
        return {
            "product_id": self.mostly(self.randint(1, 14), None, BIG_ID),
            "title": self.choice(["Saw", " red BALL ", None]),
            "category": self.mostly(self.choice(CATEGORIES), None),
            "price": self.amount(),
            "discount_percentage": self.discount(),
        }

    def order_line(self):
        return {
            "id": self.product_id(),
            "title": self.choice(NAMES),
            "category": self.mostly(self.choice(CATEGORIES), None, share=0.2),
            "price": self.amount(),
            "quantity": self.quantity(),
            "discount": self.discount(),
        }

    def documents(self):
        documents = []
        for _ in range(220):
            customer = {
                "id": self.mostly(self.customer_id(), None, 40, BIG_ID),
                "name": self.mostly(self.choice(NAMES), "x" * 256),
                "email": self.choice(EMAILS),
                "city": self.choice(CITIES),
                "signup_date": self.mostly(date(2024, 2, 29), None, date(2030, 1, 1)),
            }
            base_time = self.choice(
                [
                    "2025-12-31T22:00",
                    "2026-01-03T02:00",
                    "2026-01-31T20:00",
                    "1969-12-31T22:00",
                ]
            )
            order_ts = at(base_time) + timedelta(
                minutes=10 * self.randint(0, 30),
                microseconds=self.mostly(0, 1, 999_999),
            )
            payment = {
                "payment_method": self.choice(["card", "Card", None]),
                "transaction_id": self.choice(NAMES),
            }
            documents.append(
                {
                    "order_id": self.mostly(
                        self.randint(200, 500), None, BIG_ID, 7, 7, 7, share=0.2
                    ),
                    "order_timestamp": self.mostly(order_ts, None),
                    "customer": self.mostly(customer, None, {}, share=0.03),
                    "products": self.basket(self.order_line),
                    "payment_details": self.mostly(payment, None),
                    "shipping_cost": self.amount(),
                }
            )
            while self.random() < 0.25:
                gap = timedelta(
                    minutes=self.choice([-10, 0, 3, 10]),
                    microseconds=self.choice([-1, 0, 0, 1]),
                )
                documents.append(
                    documents[-1]
                    | {
                        "order_id": self.randint(100, 900),
                        "order_timestamp": order_ts + gap,
                    }
                )
        return documents

    def customer_row(self, customer_id, batch):
        return make_staged_customer(
            customer_id,
            batch,
            city=self.choice(["Lund", "lund", None]),
            email_domain=self.mostly("shop.example", "", share=0.2),
            lifetime_value_score=self.mostly(50.0, 0.0, 100.0, share=0.3),
            customer_segment=self.mostly("Low", "High", "Medium", "low", share=0.4),
        )

    def order_row(self, order_id, customer_id, batch):
        return make_staged_order(
            order_id,
            customer_id,
            batch,
            order_date=date(2025, 11, 20)
            + timedelta(days=self.choice([0, 1, 6, 7, 11, 12, 40, 43, 200])),
            order_hour=self.choice([0, 9, 23, 30]),
            total_items=self.randint(0, 4),
            gross_amount=self.choice([-1.0, 99.99, 100.0, 300.0, 700.0]),
            final_amount=self.mostly(
                self.choice([19.99, 20.0, 25.5]), 0.0, -80.0, 123456789012.34, share=0.1
            ),
            dominant_category=self.choice(CATEGORIES),
        )

    def staged_customers(self):
        edge_cases = [
            {"full_name": "\U0001f600" * 255},
            {"full_name": "x" * 255 + " "},
            {"email": "x" * 255},
            {"city": "x" * 256},
            {"city": " "},
            {"customer_segment": None},
            {"customer_segment": "Exceptional"},
            {"total_orders": -1},
            {"customer_tenure_days": 2**31},
            {"total_spent": 1.005},
            {"total_spent": nan, "avg_order_value": -1e16},
            {"lifetime_value_score": 99999.995},
            {"lifetime_value_score": 99999.994},
        ]
        keys = [
            (customer_id, batch)
            for customer_id in range(5, 25)
            for batch in range(1, 7)
            if self.random() < 0.5
        ]
        return [
            self.customer_row(*key) | self.mostly({}, *edge_cases, share=0.35)
            for key in keys
        ]

    def staged_orders(self):
        edge_cases = [
            {"order_date": None},
            {"order_hour": 32767},
            {"order_hour": 32768},
            {"total_items": -(2**40)},
            {"final_amount": 2.675},
            {"net_amount": inf},
            {"discount_ratio": 9999.99995},
            {"dominant_category": None},
        ]
        keys = [
            (order_id, batch)
            for order_id in range(240, 290)
            for batch in range(1, 7)
            if self.random() < 0.3
        ]
        return [
            self.order_row(order_id, self.randint(1, 26), batch)
            | self.mostly({}, *edge_cases, share=0.25)
            for order_id, batch in keys
        ]

    def json_number(self, default):
        return self.mostly(default, *EDGE_CASE_JSON_NUMBERS, share=0.1)

    def json_amount(self):
        return self.mostly(
            self.choice([0.115, 5.0, 12.5]), " 7.25 ", "", "n/a", None, 3, share=0.15
        )

    def raw_record(self, resource, record_id, share):
        line = {
            "id": self.json_number(1),
            "quantity": self.json_number(2),
            "price": self.json_number(1.5),
            "Total": 3,
        }
        fields = {
            "carts": {
                "userId": self.json_number(1),
                "products": self.mostly([line, None, "x"], None, {}, "[1]", share=0.2),
            },
            "users": {
                "firstName": self.choice(NAMES),
                "lastName": None,
                "email": "a@x.example",
                "x.y": {"id": 1},
            },
            "products": {
                "title": self.choice(["Saw", "saw"]),
                "category": self.mostly("a", None),
                "price": self.json_amount(),
            },
        }[resource]
        record = {"id": record_id} | fields
        key_to_uppercase = self.choice(list(record))
        malformed = {
            key.upper() if key == key_to_uppercase else key: value
            for key, value in record.items()
        }
        return self.mostly(
            record,
            malformed,
            malformed,
            None,
            5,
            "text",
            json.dumps(record),
            [record],
            share=share,
        )

    def order_record(self):
        lines = [
            {
                "id": self.json_number(self.randint(1, 3)),
                "category": self.mostly(self.choice(CATEGORIES), None),
                "price": self.json_amount(),
                "quantity": self.mostly(2, "3", 3.7, "", None),
                "discount": self.json_amount(),
            }
            for _ in range(self.randint(1, 3))
        ]
        customer = {
            "id": self.json_number(self.randint(1, 3)),
            "name": self.choice(NAMES),
            "email": self.choice(EMAILS),
            "signup_date": self.mostly(
                "2024-02-29", "2025-02-29", "2024-2-1", "", share=0.1
            ),
        }
        record = {
            "order_id": self.json_number(self.randint(1, 6)),
            "order_timestamp": self.mostly(
                "2025-03-09T07:05:00Z", *EDGE_CASE_TIMESTAMPS, share=0.3
            ),
            "customer": self.mostly(customer, None, "someone"),
            "products": self.mostly(lines, None, [], [None]),
            "shipping_cost": self.json_amount(),
        }
        return self.mostly(record, None, {})

    def corrupted(self, text, share):
        return self.mostly(
            text,
            text[:-9],
            text + " x",
            text + text,
            f"[{text}]",
            "<html>",
            "",
            "null",
            share=share,
        )

    def snapshot_files(self):
        files = []
        for shop_id in range(1, 8):
            for dataset in (*RAW_RESOURCES, *ORDER_RESOURCES):
                for file_number in self.sample(
                    [9, 10, 11, 500], self.choice([0, 1, 2, 4])
                ):
                    records = [
                        (
                            self.order_record()
                            if dataset in ORDER_RESOURCES
                            else self.raw_record(
                                dataset, self.json_number(self.randint(1, 6)), 0.2
                            )
                        )
                        for _ in range(self.randint(0, 8))
                    ]
                    source_paths = {
                        name: self.mostly(
                            f"shop{shop_id}/{name}_9.json", 5, None, share=0.2
                        )
                        for name in RAW_RESOURCES
                    }
                    payload = {
                        "resource": self.mostly(dataset, None, 5, "", share=0.3),
                        "record_count": self.mostly(
                            len(records), 99, "3", 2.5, None, share=0.4
                        ),
                        "source_snapshot_paths": self.mostly(
                            source_paths, None, "x", share=0.2
                        ),
                        self.mostly("records", "Records"): self.mostly(
                            records, None, {}, "[1]", share=0.1
                        ),
                    }
                    files.append(
                        {
                            "file_path": f"shop{shop_id}/{dataset}_{file_number}.json",
                            "shop_id": shop_id,
                            "dataset_name": dataset,
                            "written_at": at("2026-01-01")
                            + timedelta(hours=self.randint(0, 99)),
                            "file_text": self.corrupted(
                                json.dumps(payload, indent=1), 0.12
                            ),
                        }
                    )
        return files

    def api_responses(self):
        responses = []
        for run_id in range(1, 41):
            for resource in RAW_RESOURCES[: self.mostly(3, 1, 2)]:
                total = self.randint(0, 7)
                for skip in (
                    offset for offset in range(total + 1) if self.random() < 0.97
                ):
                    record_count = self.choice([0, 1, 2, 3, 3, 3])
                    ids = [
                        self.mostly(skip + n, 0, str(skip), None, share=0.03)
                        for n in range(record_count)
                    ]
                    records = [
                        self.raw_record(resource, record_id, 0.02) for record_id in ids
                    ]
                    body = {
                        self.mostly(resource, "other", share=0.02): self.mostly(
                            records, None, {}, share=0.03
                        ),
                        "total": self.mostly(total, None, "many", 2, share=0.15),
                    }
                    statuses = [
                        self.choice([None, 429, 503])
                        for _ in range(self.mostly(0, 1, 1, 2, 3, 4, share=0.2))
                    ]
                    statuses += [
                        self.mostly(200, 404, 501, share=0.03),
                        *self.mostly([], [200], [403]),
                    ]
                    for attempt, status in enumerate(statuses, start=1):
                        responses.append(
                            {
                                "run_id": run_id,
                                "resource_name": resource,
                                "page_skip": skip,
                                "page_limit": 3,
                                "attempt": attempt,
                                "fetched_at": at("2026-01-01T23:00")
                                + timedelta(minutes=5 * self.randint(0, 30)),
                                "http_status": status,
                                "body_text": status
                                and self.corrupted(json.dumps(body), 0.03),
                            }
                        )
        return responses
