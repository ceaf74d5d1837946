"""Test the generic operators against brute-force results, with data spread across multiple partitions."""

import math
from fractions import Fraction
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderloom.errors import RejectedRowsError
from orderloom.operators import keyed, ordering
from orderloom.operators.chains import find_reachable_offsets
from orderloom.operators.components import component_roots
from orderloom.operators.pairs import tiled_join
from orderloom.operators.scoring import min_max_scale
from orderloom.operators.validation import raise_if_rejected, validate_rows
from tests.compare import rows

pytestmark = pytest.mark.usefixtures("many_partitions")

_random = Random(1)
_steps = _random.sample(range(999), 200)
RECORDS = [
    (_random.choice([0, 0, 0, 1, 2, 3]), step, _random.randint(-9, 9))
    for step in _steps
]
RECORDS_BY_STEP = sorted(RECORDS, key=lambda record: record[1])


def table(spark, records, *column_names):
    return spark.createDataFrame(pa.table(dict(zip(column_names, zip(*records)))))


@pytest.fixture
def numbers(spark):
    return table(spark, RECORDS, "key", "step", "value")


def test_rows_are_numbered_without_gaps(numbers):
    numbered_df = ordering.with_row_number(
        numbers, [F.desc("value"), "step"], "place", start=1
    )
    expected = sorted(RECORDS, key=lambda record: (-record[2], record[1]))
    assert rows(numbered_df, "place", "step") == [
        (rank, record[1]) for rank, record in enumerate(expected, 1)
    ]


def test_running_sum_and_max_accumulate_across_partitions(numbers):
    values = [value for _, _, value in RECORDS_BY_STEP]
    running_sum_df = ordering.with_running_sums(
        numbers, ["step"], {"total": F.col("value")}
    )
    assert [total for _, total in rows(running_sum_df, "step", "total")] == list(
        accumulate(values)
    )
    running_max_df = ordering.with_running_max(numbers, ["step"], "value", "highest")
    assert [value for _, value in rows(running_max_df, "step", "highest")] == list(
        accumulate(values, max)
    )


def test_previous_row_is_found_when_key_spans_partitions(numbers):
    sorted_records = sorted(RECORDS)
    expected = [
        (key, step, previous[1] if previous and previous[0] == key else None)
        for (key, step, _), previous in zip(sorted_records, [None, *sorted_records])
    ]
    lagged_df = ordering.with_previous_row(numbers, ["key"], ["step"])
    assert rows(lagged_df, "key", "step", "previous.step AS before") == expected


def test_quantiles_are_exact(numbers):
    quantiles = {"low": Fraction(1, 4), "high": Fraction(4, 5), "top": Fraction(1)}
    expected = []
    for key in range(4):
        values = sorted(value for record_key, _, value in RECORDS if record_key == key)
        expected.append(
            (key, *(values[math.ceil(q * len(values)) - 1] for q in quantiles.values()))
        )
    assert (
        rows(ordering.exact_quantiles(numbers, ["key"], "value", quantiles)) == expected
    )


def test_ordering_operators_accept_empty_dataframe(numbers):
    empty_df = numbers.filter("step < 0")
    assert ordering.with_row_number(empty_df, ["step"], "place").count() == 0
    assert ordering.with_previous_row(empty_df, ["key"], ["step"]).count() == 0
    assert (
        ordering.exact_quantiles(
            empty_df, ["key"], "value", {"half": Fraction(1, 2)}
        ).count()
        == 0
    )


def test_first_last_and_top_n_per_key(numbers):
    groups = [
        [record for record in RECORDS_BY_STEP if record[0] == key] for key in range(4)
    ]
    assert rows(keyed.first_per_key(numbers, ["key"], "step")) == [
        group[0] for group in groups
    ]
    assert rows(keyed.last_per_key(numbers, ["key"], "step")) == [
        group[-1] for group in groups
    ]
    expected_top_n = [
        (*record, rank) for group in groups for rank, record in enumerate(group[:2], 1)
    ]
    assert rows(keyed.top_n_per_key(numbers, ["key"], ["step"], 2)) == expected_top_n


def test_join_dimension_allows_aqe_skew_join_against_aggregate(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    joined_df = keyed.join_dimension(facts_df, facts_df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_tiled_join_matches_inner_join_and_splits_hot_key_across_partitions(numbers):
    left = numbers.selectExpr("key", "step AS a")
    right = numbers.filter("value > 3").selectExpr("key", "step AS b")
    joined_df = tiled_join(left, right, ["key"], tile_side=8)
    assert rows(joined_df) == rows(left.join(right, "key"))
    assert (
        joined_df.withColumn("task", F.spark_partition_id())
        .filter("key = 0")
        .select("task")
        .distinct()
        .count()
        > 1
    )


@pytest.mark.parametrize("fan_out", [4, 4096])
def test_offset_traversal_ignores_unreachable_edges_and_stops_at_gap(spark, fan_out):
    rng = Random(2)
    edges = {
        (key, start): start + rng.choice([1, 2, 3, 20])
        for key in range(8)
        for start in range(150)
        if rng.random() > 0.01 * key and (key, start) != (7, 0)
    }
    expected = []
    for key in range(8):
        offset = 0
        while (key, offset) in edges:
            offset = edges[key, offset]
            expected.append((key, offset))
    edges_df = table(
        spark,
        [(*start, target) for start, target in edges.items()],
        "key",
        "start",
        "target",
    )
    assert rows(find_reachable_offsets(edges_df, ["key"], 149, fan_out)) == expected


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path = Random(3).sample(range(100, 300), 200)
    edges = [
        *zip(path, path[1:]),
        *((50, leaf) for leaf in range(10, 40)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (5, 5),
    ]
    expected = [(2, 1), (3, 1), *((node, 10) for node in [*range(11, 40), 50])]
    expected += [(node, 100) for node in range(101, 300)]
    assert rows(component_roots(table(spark, edges, "a", "b"))) == expected


def test_min_max_scale_is_per_group_and_maps_constant_group_to_one(spark):
    df = table(spark, [(1, 10), (1, 15), (1, 30), (2, 7)], "shop", "value")
    scaled_df = min_max_scale(df, {"scaled": F.col("value")}, ["shop"])
    assert rows(scaled_df) == [(1, 10, 0.0), (1, 15, 0.25), (1, 30, 1.0), (2, 7, 1.0)]


def test_validation_preserves_all_rows_and_reports_all_rejection_reasons(spark):
    df = table(spark, [(1, -3), (2, None), (3, 4)], "id", "value")
    valid_df, rejected_df = validate_rows(
        df, {"negative": F.col("value") < 0, "odd": F.col("value") % 2 != 0}
    )
    assert rows(valid_df) == [(2, None), (3, 4)]
    assert rows(rejected_df) == [(1, -3, ["negative", "odd"])]
    with pytest.raises(RejectedRowsError, match=r"1 x negative \(such as id 1\)"):
        raise_if_rejected(rejected_df, "values", "id")


@pytest.mark.parametrize(
    ("words", "most_passed"), [(keyed.SIEVE_WORDS, 110), (1, 2000)]
)
def test_bloom_filter_has_no_false_negatives_and_does_not_split_keys(
    spark, monkeypatch, words, most_passed
):
    monkeypatch.setattr(keyed, "SIEVE_WORDS", words)
    facts_df = spark.range(2000).selectExpr("nullif(id % 1000, 0) AS key", "id")
    keys_df = spark.range(0, 1000, 20).selectExpr("nullif(id, 0) AS key")
    candidates, excluded = map(
        rows, keyed.split_by_candidate_keys(facts_df, keys_df, ["key"])
    )
    assert sorted(row_id for _, row_id in candidates + excluded) == list(range(2000))
    assert {None, *range(20, 1000, 20)} <= {key for key, _ in candidates}
    assert {key for key, _ in candidates}.isdisjoint(
        key for key, _ in excluded
    ) and len(candidates) <= most_passed
