from collections import defaultdict
from pathlib import Path
from random import Random

import pytest

from orderloom.mining import baskets, centrality, queries
from orderloom.mining.accounts import near_duplicate_customers
from orderloom.mining.look_alikes import find_similar_customers
from tests.builders import (
    make_order_document,
    make_df,
    line,
    read_records,
    user,
    write_tables,
)
from tests.compare import assert_matches_reference_query, rows
from tests.sessions import event_log, get_task_metrics


def compute_pairwise_similarities(documents):
    purchases = defaultdict(set)
    for row in documents:
        purchases[(row["customer"] or {}).get("id")] |= {
            item["id"] for item in row["products"] or [] if item
        } - {None}
    purchases.pop(None, None)
    similarities = defaultdict(dict)
    for customer_a, products_a in purchases.items():
        for customer_b, products_b in purchases.items():
            if customer_a != customer_b and len(products_a & products_b) >= max(
                3, len(products_a | products_b) / 2
            ):
                similarities[customer_a][customer_b] = len(
                    products_a & products_b
                ) / len(products_a | products_b)
    return similarities


def assert_best_matches(result_df, documents, tolerance):
    expected = compute_pairwise_similarities(documents)
    actual = rows(result_df)
    assert [customer_id for customer_id, _, _ in actual] == sorted(expected) != []
    for customer_id, match_id, similarity in actual:
        assert (
            similarity
            == expected[customer_id][match_id]
            >= max(expected[customer_id].values()) - tolerance
        )


def test_similar_customers_on_shop_data(spark, data_root):
    data_dir = data_root / "sf0.01"
    result_df = queries.similar_customers(spark, str(data_dir))
    assert_best_matches(result_df, read_records(data_dir, "order_documents"), 0.05)


def make_best_seller_sets():
    rng = Random(5)
    product_sets = [
        rng.sample(range(6), rng.randint(1, 5))
        + rng.sample(range(10, 90), rng.randint(0, 3))
        for _ in range(150)
    ]
    return [*product_sets, list(range(400))]


def make_near_duplicate_sets():
    return [
        [*range(500, 512), unique_product_id] for unique_product_id in range(600, 620)
    ]


@pytest.mark.parametrize(
    ("sets", "tolerance"),
    [
        (make_best_seller_sets(), 0),
        (make_best_seller_sets() + make_near_duplicate_sets(), 0.1),
    ],
)
def test_similar_customers_stay_within_tolerance_when_all_buckets_are_oversized(
    spark, sets, tolerance
):
    documents = [
        make_order_document(index, index, None, *map(line, products))
        for index, products in enumerate(sets)
    ]
    result_df = find_similar_customers(
        make_df(spark, "order_documents", documents), tolerance=tolerance, crowd=3
    )
    assert_best_matches(result_df, documents, tolerance)


def test_shuffle_size_is_bounded_for_low_overlap_sets(spark, tmp_path, many_partitions):
    rng = Random(7)
    sets = [rng.sample(range(300), 30) for _ in range(300)]
    sets.append([*sets[0][:20], *range(1000, 1010)])
    documents = [
        make_order_document(index, index, *map(line, products))
        for index, products in enumerate(sets)
    ]
    with event_log(spark, tmp_path) as events:
        assert_best_matches(
            find_similar_customers(make_df(spark, "order_documents", documents)),
            documents,
            0,
        )
        shuffle_record_count = sum(
            get_task_metrics(events, "Shuffle Write Metrics", "Shuffle Records Written")
        )
    assert shuffle_record_count < 20 * sum(map(len, sets))


@pytest.mark.parametrize(
    "name", ["product_pair_affinity", "product_rank", "frequent_product_sets"]
)
def test_large_baskets_are_not_truncated(spark, tmp_path, name):
    rng = Random(6)
    product_sets = [
        range(1200),
        range(640, 1300),
        *(rng.sample(range(8), 4) for _ in range(40)),
        [2000],
    ]
    documents = [
        make_order_document(order_id, 1, *map(line, ids))
        for order_id, ids in enumerate(product_sets)
    ]
    data_dir = write_tables(tmp_path, order_documents=documents)
    assert (
        assert_matches_reference_query(
            getattr(queries, name)(spark, data_dir), name, Path(data_dir)
        )
        > 0
    )


def test_edit_distance_uses_code_points_and_counts_transposition_as_two_edits(spark):
    names = ["abc", " ABC ", "acb", "ab\U0001f600", "ab", "xabc", "abcde"]
    users = [
        *(user(n, name, None) for n, name in enumerate(names)),
        user(7, "abc", None, city="Umeå"),
        user(0, "zzz"),
    ]
    assert rows(near_duplicate_customers(make_df(spark, "shop_users", users))) == [
        (0, 1, 0),
        *((a, b, 1) for a in (0, 1) for b in (3, 4, 5)),
        (2, 4, 1),
        (3, 4, 1),
    ]


def test_overlapping_baskets_of_50k_products_are_not_truncated(spark):
    documents_df = spark.range(3).selectExpr(
        "id AS order_id",
        "struct(id) AS customer",
        "transform(sequence(id * 5000, id * 5000 + 49999), product -> struct(product AS id)) AS products",
    )
    rank_totals_df = (
        centrality.product_rank(documents_df)
        .groupBy("partners")
        .agg({"*": "count", "rank_score": "sum"})
    )
    actual = rows(rank_totals_df, "partners", "`count(1)`", "`sum(rank_score)`")
    assert [row[:2] for row in actual] == [
        (49_999, 10_000),
        (54_999, 10_000),
        (59_999, 40_000),
    ]
    assert sum(row[2] for row in actual) == pytest.approx(1)
    assert rows(find_similar_customers(documents_df)) == [
        (0, 1, 45 / 55),
        (1, 0, 45 / 55),
        (2, 1, 45 / 55),
    ]


def test_salting_does_not_change_product_rank(spark, messy_dir, monkeypatch):
    monkeypatch.setattr(centrality, "ROUTES_PER_LANE", 3)
    monkeypatch.setattr(baskets, "LONG_BASKET", 2)
    assert_matches_reference_query(
        queries.product_rank(spark, str(messy_dir)), "product_rank", messy_dir
    )
