"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product

import pytest

from orderloom.reports import estimates, queries
from tests.builders import read_records
from tests.compare import rows


@pytest.fixture(params=["shop", "messy"])
def data_dir(request, data_root, messy_dir):
    return data_root / "sf0.1" if request.param == "shop" else messy_dir


def test_approx_distinct_buyers_within_tolerance_at_every_cube_level(spark, data_dir):
    buyers_by_group = defaultdict(list)
    for order in read_records(data_dir, "warehouse_orders"):
        for group_key in product(
            [order["dominant_category"], None],
            [order["order_date"].replace(day=1), None],
        ):
            buyers_by_group[group_key].append(order["customer_id"])
    result = rows(queries.approx_distinct_buyers(spark, str(data_dir)))
    assert len(result) == len(buyers_by_group)
    for category, month, order_count, estimate in result:
        assert order_count == len(buyers_by_group[category, month])
        assert estimate == pytest.approx(
            len(set(buyers_by_group[category, month])), rel=0.05, abs=2
        )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    segments = {
        row["customer_id"]: row["customer_segment"]
        for row in read_records(data_dir, "warehouse_customers")
    }
    amounts_by_group = defaultdict(list)
    for order in read_records(data_dir, "warehouse_orders"):
        if order["customer_id"] in segments:
            amounts_by_group[
                segments[order["customer_id"]], order["dominant_category"]
            ].append(order["final_amount"])
    result = rows(queries.approx_order_value_quantiles(spark, str(data_dir)))
    assert len(result) == len(amounts_by_group)
    for segment, category, count, *values in result:
        amounts = sorted(amounts_by_group[segment, category])
        tolerance = 0.002 * count + 1
        assert (
            count == len(amounts)
            and values == sorted(values)
            and set(values) <= set(amounts)
        )
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert (
                bisect_left(amounts, value) + 1 - tolerance
                <= quantile * count
                <= bisect_right(amounts, value) + tolerance
            )


def test_finds_heavy_hitter_products_per_month(spark, data_dir):
    counts_by_month = defaultdict(Counter)
    for row in read_records(data_dir, "order_documents"):
        if row["order_timestamp"]:
            product_ids = [
                item["id"]
                for item in row["products"] or []
                if item and item["id"] is not None
            ]
            counts_by_month[row["order_timestamp"].date().replace(day=1)].update(
                product_ids
            )
    result = rows(queries.approx_heavy_products(spark, str(data_dir)))
    for month, product_id, total, estimate in result:
        assert (
            total == counts_by_month[month].total()
            and counts_by_month[month][product_id] >= 0.003 * total
        )
        assert estimate == pytest.approx(
            counts_by_month[month][product_id], abs=0.001 * total
        )
    for month, counts in counts_by_month.items():
        total = counts.total()
        heavy_hitters = {
            (month, item) for item, count in counts.items() if count >= 0.005 * total
        }
        assert heavy_hitters <= {row[:2] for row in result}


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    documents = spark.range(200_000).selectExpr(
        "timestamp_seconds(0) AS order_timestamp",
        "array(named_struct('id', CASE WHEN id % 200 = 0 THEN -1 WHEN id % 400 = 1 THEN -2 ELSE id END)) AS products",
    )
    heavy_hitters = estimates.estimate_frequent_products(documents)
    assert rows(heavy_hitters, "product_id", "estimated_lines") == [
        (-1, pytest.approx(1000, abs=200))
    ]
