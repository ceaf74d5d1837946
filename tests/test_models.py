"""Test the models against simple baselines on held-out data, and check their behaviour on minimal input."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.errors import ModelConvergenceError
from orderloom.models import queries, recommendations
from orderloom.models.categories import propose_categories
from orderloom.models.clusters import AXES, cluster_customers
from orderloom.models.demand import forecast_demand
from orderloom.models.outlook import future_spend, repeat_purchase
from orderloom.models.recommendations import recommend
from orderloom.operators import ordering
from orderloom.sources.tables import read_table
from tests.builders import (
    make_order_document,
    make_df,
    line,
    product,
    read_records,
    make_staged_customer,
    make_staged_order,
    to_warehouse_row,
)
from tests.compare import rows
from tests.sessions import event_log, get_task_metrics


@pytest.fixture
def data_dir(data_root):
    return data_root / "sf0.01"


def mean_squared_error(predicted, actual):
    return np.mean((predicted - actual) ** 2)


def test_clustering_converges_beats_spend_quintiles_and_is_deterministic(
    spark, data_dir, settings
):
    customers = sorted(
        read_records(data_dir, "warehouse_customers"),
        key=lambda row: row["customer_id"],
    )
    points = np.log1p(
        np.array(
            [[float(row[name]) for name in AXES.values()] for row in customers]
        ).clip(0)
    )
    points = (points - points.min(0)) / np.ptp(points, axis=0)

    def compute_centroid_distances(labels):
        centroids = np.array([points[labels == label].mean(0) for label in range(5)])
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    result = rows(queries.customer_clusters(spark, str(data_dir)))
    clusters = np.array([row[1] for row in result])
    row_indices = np.arange(len(points))
    quintiles = (
        np.argsort(np.argsort([row["total_spent"] for row in customers], kind="stable"))
        * 5
        // len(points)
    )
    assigned_distances = compute_centroid_distances(clusters)[row_indices, clusters]
    assert set(clusters) == set(range(5))
    assert [row[2] for row in result] == pytest.approx(assigned_distances, abs=1e-12)
    assert np.mean(compute_centroid_distances(clusters).argmin(1) == clusters) >= 0.98
    assert np.sum(assigned_distances**2) <= np.sum(
        compute_centroid_distances(quintiles)[row_indices, quintiles] ** 2
    )

    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        rows(
            cluster_customers(
                read_table(spark, data_dir, "warehouse_customers").repartition(3)
            )
        )
        == result
    )


@pytest.mark.parametrize(
    "spends", [[], [5.0], [5.0] * 9 + [9.0], [5.0] * 40 + [-1.0, 6.0, 7.0, 800.0]]
)
def test_up_to_five_distinct_points_get_separate_clusters(spark, spends):
    customers = [
        to_warehouse_row(make_staged_customer(index, total_spent=spent))
        for index, spent in enumerate(spends)
    ]
    result = rows(cluster_customers(make_df(spark, "warehouse_customers", customers)))
    pairs = {(spends[index], cluster) for index, cluster, _ in result}
    assert len(pairs) == len({cluster for _, cluster in pairs}) == len(set(spends))


def test_repeat_purchase_model_beats_base_rate(spark, data_dir):
    result = queries.repeat_purchase_model(spark, str(data_dir)).toArrow().to_pandas()
    test_set = result[result.held_out]
    base_rate = result.ordered_again[~result.held_out].mean()
    assert result.probability.between(0, 1).all() and len(test_set) >= 50
    assert mean_squared_error(
        test_set.probability, test_set.ordered_again
    ) <= 0.8 * mean_squared_error(base_rate, test_set.ordered_again)


def test_future_spend_model_beats_mean_baseline(spark, data_dir):
    result = queries.future_spend_model(spark, str(data_dir)).toArrow().to_pandas()
    actual = np.log1p(result.future_spent.astype(float).clip(0))
    predicted = np.log1p(result.predicted_spent)
    test_mask = result.held_out
    assert (result.predicted_spent >= 0).all()
    baseline_error = mean_squared_error(actual[~test_mask].mean(), actual[test_mask])
    assert (
        mean_squared_error(predicted[test_mask], actual[test_mask])
        <= 0.8 * baseline_error
    )


def test_order_history_is_split_at_cutoff(spark, messy_dir):
    orders = read_records(messy_dir, "warehouse_orders")
    cutoff = max(order["order_date"] for order in orders) - timedelta(days=90)
    past = defaultdict(list)
    future = defaultdict(list)
    for order in orders:
        (past if order["order_date"] <= cutoff else future)[
            order["customer_id"]
        ].append(order["final_amount"])
    repeats = rows(
        queries.repeat_purchase_model(spark, str(messy_dir)).drop("probability")
    )
    assert repeats == [
        (customer, len(past[customer]), bool(future[customer]), customer % 5 == 0)
        for customer in sorted(past)
    ]
    spends = rows(
        queries.future_spend_model(spark, str(messy_dir)).drop("predicted_spent")
    )
    assert spends == [
        (customer, sum(past[customer]), sum(future[customer]), customer % 5 == 0)
        for customer in sorted(past)
    ]


@pytest.mark.parametrize(
    ("model", "column"),
    [(repeat_purchase, "probability"), (future_spend, "predicted_spent")],
)
def test_future_orders_of_held_out_customers_do_not_leak_into_predictions(
    spark, data_dir, model, column
):
    orders_df = read_table(spark, data_dir, "warehouse_orders")
    (latest_date,) = orders_df.agg(F.max("order_date")).first()
    is_held_out = (F.col("customer_id") % 5 == 0) & F.datediff(
        F.lit(latest_date), "order_date"
    ).between(1, 89)
    predictions = [
        dict(rows(model(df), "customer_id", column))
        for df in (orders_df, orders_df.where(~is_held_out))
    ]
    assert predictions[1] == pytest.approx(predictions[0], rel=1e-9)


def test_models_return_default_predictions_for_empty_training_set(spark):
    first = to_warehouse_row(make_staged_order(1, 5))
    second = first | {
        "order_id": 2,
        "order_date": first["order_date"] + timedelta(days=90),
    }
    orders_df = make_df(spark, "warehouse_orders", [first, second])
    assert rows(repeat_purchase(orders_df)) == [(5, 1, True, True, 0.5)]
    assert rows(future_spend(orders_df), "predicted_spent") == [(0.0,)]


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, data_dir
):
    purchases = [
        (row["customer"]["id"], item["id"], row["order_timestamp"])
        for row in read_records(data_dir, "order_documents")
        for item in row["products"] or []
        if item
        and row["customer"]
        and None not in (row["customer"]["id"], item["id"], row["order_timestamp"])
    ]
    cutoff = max(timestamp for _, _, timestamp in purchases) - timedelta(days=90)
    past = defaultdict(set)
    future = defaultdict(set)
    recommended = defaultdict(list)
    for customer, item, timestamp in purchases:
        (past if timestamp <= cutoff else future)[customer].add(item)
    buyer_counts = Counter(item for items in past.values() for item in items)
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))

    for customer, rank, item in rows(
        queries.product_recommendations(spark, str(data_dir))
    ):
        recommended[customer].append(item)
        assert (
            rank == len(recommended[customer])
            and item in buyer_counts
            and item not in past[customer]
        )
    assert {
        customer: len(set(items)) for customer, items in recommended.items()
    } == dict.fromkeys(past, 10)
    hits = sum(
        not future[customer].isdisjoint(recommended[customer]) for customer in past
    )
    popular_items = {
        customer: [item for item in best_sellers if item not in past[customer]][:10]
        for customer in past
    }
    baseline_hits = sum(
        not future[customer].isdisjoint(popular_items[customer]) for customer in past
    )
    assert hits >= 1.1 * baseline_hits


def test_co_purchases_of_high_degree_product_are_not_truncated(spark):
    pair_orders = [
        make_order_document(n, 0, line(0), line(1000 + n % 300)) for n in range(900)
    ]
    long_tail_orders = [make_order_document(None, 1, line(n)) for n in range(1, 999)]
    repeat_orders = [make_order_document(None, 2, line(0))] * 20
    result_df = recommend(
        make_df(
            spark, "order_documents", pair_orders + long_tail_orders + repeat_orders
        ),
        held_out_days=0,
    )
    assert rows(result_df.where("customer_id = 2"), "product_id") == [
        (1000 + n,) for n in range(10)
    ]


def test_candidates_are_ranked_in_tasks_of_bounded_size(
    spark, tmp_path, monkeypatch, many_partitions
):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 10_000)
    documents_df = spark.range(1000).selectExpr(
        "struct(id) AS customer",
        "timestamp_seconds(0) AS order_timestamp",
        "transform(sequence(1, 20), n -> named_struct('id', pmod(xxhash64(id, n), 60))) AS products",
    )
    with event_log(spark, tmp_path) as events:
        assert len(rows(recommend(documents_df, held_out_days=0))) == 10_000
        assert (
            max(get_task_metrics(events, "Shuffle Read Metrics", "Total Records Read"))
            < 20_000
        )


def test_salting_and_block_size_do_not_change_recommendations(
    spark, messy_dir, monkeypatch
):
    expected = rows(queries.product_recommendations(spark, str(messy_dir)))
    monkeypatch.setattr(recommendations, "PLACES_PER_ROW", 3)
    monkeypatch.setattr(recommendations, "PRODUCTS_PER_LANE", 2)
    assert (
        rows(queries.product_recommendations(spark, str(messy_dir))) == expected != []
    )


def test_clustering_raises_if_not_converged_within_max_iterations(spark, data_dir):
    with pytest.raises(ModelConvergenceError, match="after 1 iterations"):
        cluster_customers(
            read_table(spark, data_dir, "warehouse_customers"),
            settled_share=1.0,
            max_iterations=1,
        )


def test_returns_fewer_recommendations_when_candidates_are_exhausted(spark):
    documents = [
        make_order_document(1, 1, line(1), line(2), line(3)),
        make_order_document(None, 2, line(3), None),
        make_order_document(3, 3, line(2)),
    ]
    result_df = recommend(make_df(spark, "order_documents", documents), held_out_days=0)
    assert rows(result_df) == [(2, 1, 2), (2, 2, 1), (3, 1, 3), (3, 2, 1)]


def test_category_model_beats_majority_class_baseline(spark, data_dir):
    result = queries.product_category_model(spark, str(data_dir)).toArrow().to_pandas()
    train_set = result[result.data_split == "train"]
    test_set = result[result.data_split == "test"]
    assert result.product_id.is_unique and set(result.predicted_category) <= set(
        train_set.category
    )
    assert ((result.data_split == "unlabelled") == result.category.isna()).all() and (
        test_set.product_id % 5 == 0
    ).all()
    baseline_errors = (test_set.category != train_set.category.mode()[0]).sum()
    assert (
        test_set.predicted_category != test_set.category
    ).sum() <= 0.5 * baseline_errors


def test_predicted_categories_come_from_training_rows_only(spark):
    unseen = [product(5, "secret", title=" RED saw "), product(6, None, None, None)]
    train = [
        product(1, "tools", title="Red saw"),
        product(2, "toys", title="Ball"),
        product(3, "toys", title="Kite"),
    ]
    columns = ("product_id", "data_split", "predicted_category")
    assert rows(
        propose_categories(make_df(spark, "products", train + unseen)), *columns
    )[3:] == [
        (5, "test", "tools"),
        (6, "unlabelled", "toys"),
    ]
    assert rows(
        propose_categories(make_df(spark, "products", unseen)), "predicted_category"
    ) == [(None,), (None,)]


def test_forecast_beats_mean_baseline_without_data_leakage(spark, data_dir):
    orders = read_records(data_dir, "warehouse_orders")
    counts = Counter((row["dominant_category"], row["order_date"]) for row in orders)
    days = [
        max(day for _, day in counts) - timedelta(days=offset) for offset in range(56)
    ]
    result = rows(queries.category_demand_forecast(spark, str(data_dir)))
    assert [row[:4] for row in result] == [
        (
            category,
            day,
            counts[category, day],
            sum(counts[category, train_day] for train_day in days[28:]) / 28,
        )
        for category in sorted(
            {category for category, day in counts if day <= days[28]}
        )
        for day in sorted(days[:28])
    ]
    actual, baseline, forecast = np.array([row[2:] for row in result]).T
    assert forecast.min() >= 0 and mean_squared_error(
        forecast, actual
    ) <= 0.9 * mean_squared_error(baseline, actual)

    masked_df = read_table(spark, data_dir, "warehouse_orders").where(
        ~F.col("order_date").between(days[27], days[1])
    )
    assert [row[4] for row in rows(forecast_demand(masked_df))] == forecast.tolist()
