"""Global row numbers, running totals, previous-row lookups and exact quantiles.

An unpartitioned window, or one over a hot key, sorts all its rows in a single task. These operators
range-partition by the sort order, compute within each partition, and carry one aggregate per
partition forward. The number of aggregates equals the number of shuffle partitions, regardless of
table size. The sort order must have no ties.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.operators.keyed import join_dimension
from orderloom.session import materialize, get_parallelism

SortOrder = Sequence[Column | str]

ROWS_PER_TASK = 1_000_000

_SAMPLES_PER_PARTITION = 100
# Smaller partitions do not justify the overhead of an extra task and file.
_MIN_ROWS_PER_PARTITION = 50_000
_PARTITION_ID = "_slice"
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = 2**33 - 1


def with_row_number(
    df: DataFrame, order_by: SortOrder, name: str, start: int = 0
) -> DataFrame:
    """Add a column of consecutive global row numbers beginning at ``start``."""
    sorted_df = _partition_by_range(df, order_by).sortWithinPartitions(*order_by)
    partitioned_df = materialize(
        sorted_df.withColumn(
            name, F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
        )
    )
    prefixed_df = _with_partition_prefix(
        partitioned_df, {"_before": F.count("*")}, operator.add
    )
    return prefixed_df.withColumn(
        name, F.col(name) + F.zeroifnull("_before") + start
    ).drop(_PARTITION_ID, "_before")


def estimate_partition_count(spark: SparkSession, size: int) -> int:
    """Return a partition count for ``size`` rows that uses every core and caps tasks at about ``ROWS_PER_TASK`` rows."""
    return max(spark.sparkContext.defaultParallelism, -(-size // ROWS_PER_TASK))


def repartition_by_position(df: DataFrame, position: str, size: int) -> DataFrame:
    """Range-partition by a column uniformly distributed over 0 to ``size``, without a sampling pass."""
    return _partition_by_position(df, position, size).drop(_PARTITION_ID)


def join_by_position(
    df: DataFrame, details: DataFrame, position: str, size: int
) -> DataFrame:
    """Join and sort on a column uniformly distributed over 0 to ``size``, shuffling each side once."""
    left_df, right_df = (
        _partition_by_position(side_df, position, size) for side_df in (df, details)
    )
    return (
        left_df.join(right_df.hint("merge"), [_PARTITION_ID, position])
        .sortWithinPartitions(_PARTITION_ID, position)
        .drop(_PARTITION_ID)
    )


def range_partition_id(
    df: DataFrame, order_by: Sequence[str], size: int, num_partitions: int
) -> Column:
    """Return a 0-based partition id expression that splits about ``size`` rows into balanced ascending ranges.

    The range bounds are sampled once. Tables partitioned by this id are therefore co-partitioned, and can be
    joined, grouped and sorted within each partition without another shuffle.
    """
    sort_key = F.struct(*order_by)
    sample_interval = max(size // (num_partitions * _SAMPLES_PER_PARTITION), 1)
    sample_df = df.filter(F.pmod(F.xxhash64(*order_by), sample_interval) == 0).agg(
        F.sort_array(F.collect_set(sort_key)).alias("keys")
    )
    bounds_sql = f"transform(sequence(1L, {num_partitions}L), n -> get(keys, int(n * size(keys) DIV {num_partitions})))"
    bounds_df = sample_df.selectExpr(f"array_compact({bounds_sql})")
    bounds = F.array(
        *(F.struct(*map(F.lit, bound)) for bound in bounds_df.first()[0])
    ).cast(bounds_df.schema[0].dataType)

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    return F.aggregate(
        F.lit([2**power for power in reversed(range(num_partitions.bit_length()))]),
        F.lit(0),
        binary_search_step,
    )


def sort_by_sampled_ranges(
    df: DataFrame, keys_df: DataFrame, order_by: Sequence[str], size: int
) -> DataFrame:
    """Sort ``size`` rows using bounds sampled from the cheaper ``keys_df``, since ``orderBy`` would compute ``df`` twice.

    Sampled ranges are uneven, so a large table gets at least two ranges per shuffle partition.
    """
    spark = df.sparkSession
    num_partitions = max(
        estimate_partition_count(spark, size),
        min(2 * get_parallelism(spark), size // _MIN_ROWS_PER_PARTITION),
    )
    return df.repartitionById(
        num_partitions, range_partition_id(keys_df, order_by, size, num_partitions)
    ).sortWithinPartitions(*order_by)


def with_running_sums(
    df: DataFrame, order_by: SortOrder, sum_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add a running sum, including the current row, for each named non-null expression."""
    totals = {f"_before_{name}": F.sum(value) for name, value in sum_exprs.items()}
    prefixed_df = _with_partition_prefix(
        materialize(_partition_by_range(df, order_by)), totals, operator.add
    )
    running_sums = {
        name: F.sum(value).over(_cumulative_window(order_by))
        + F.zeroifnull(f"_before_{name}")
        for name, value in sum_exprs.items()
    }
    return prefixed_df.withColumns(running_sums).drop(_PARTITION_ID, *totals)


def with_running_max(
    df: DataFrame, order_by: SortOrder, value: str, name: str
) -> DataFrame:
    """Add the running maximum of a non-null column, including the current row."""
    prefixed_df = _with_partition_prefix(
        materialize(_partition_by_range(df, order_by)), {"_before": F.max(value)}, max
    )
    running_max = F.greatest(F.max(value).over(_cumulative_window(order_by)), "_before")
    return prefixed_df.withColumn(name, running_max).drop(_PARTITION_ID, "_before")


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str = "previous"
) -> DataFrame:
    """Add the previous row for the same key, in ascending order, as a struct; null for each key's first row."""
    sort_cols = [*keys, *order_by]
    row_struct = F.struct(*df.columns)
    partitioned_df = materialize(_partition_by_range(df, sort_cols))
    prefixed_df = _with_partition_prefix(
        partitioned_df,
        {"_before": F.max_by(row_struct, F.struct(*sort_cols))},
        lambda _, x: x,
    )
    previous_row = F.coalesce(
        F.lag(row_struct).over(Window.partitionBy(_PARTITION_ID).orderBy(*sort_cols)),
        "_before",
    )
    same_key = F.expr(" AND ".join(f"_before.`{key}` <=> `{key}`" for key in keys))
    lagged_df = prefixed_df.withColumn("_before", previous_row).withColumn(
        name, F.when(same_key, F.col("_before"))
    )
    return lagged_df.drop(_PARTITION_ID, "_before")


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Compute each named quantile q per key, as the value at rank ceil(q * n) of the key's n sorted values."""
    histogram_df = df.groupBy(*keys, value).agg(F.count("*").alias("_rows"))
    cumulative_df = with_running_sums(
        histogram_df, [*keys, value], {"_through": F.col("_rows")}
    )
    key_ranges_df = cumulative_df.groupBy(*keys).agg(
        F.expr("min(_through - _rows) AS _start"), F.sum("_rows").alias("_size")
    )
    rank = F.col("_through") - F.col("_start")
    quantile_exprs = [
        F.min(
            F.when(
                rank * quantile.denominator >= F.col("_size") * quantile.numerator,
                F.col(value),
            )
        ).alias(name)
        for name, quantile in quantiles.items()
    ]
    return materialize(
        join_dimension(cumulative_df, key_ranges_df, keys, "inner")
        .groupBy(*keys)
        .agg(*quantile_exprs)
    )


def _partition_by_position(df: DataFrame, position: str, size: int) -> DataFrame:
    num_partitions = estimate_partition_count(df.sparkSession, size)
    # A join would add a null filter on a nullable partition id, preventing shuffle reuse with other consumers.
    partition_id = F.expr(
        f"zeroifnull(int({position} DIV {size // num_partitions + 1}))"
    )
    return df.withColumn(_PARTITION_ID, partition_id).repartitionById(
        num_partitions, _PARTITION_ID
    )


def _partition_by_range(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition and add the partition id. Every action resamples the bounds, so materialize before reuse."""
    return df.repartitionByRange(*order_by).withColumn(
        _PARTITION_ID, F.spark_partition_id()
    )


def _cumulative_window(order_by: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(_PARTITION_ID)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _with_partition_prefix(
    df: DataFrame,
    aggregations: Mapping[str, Column],
    combine: Callable[[Any, Any], Any],
) -> DataFrame:
    """Add the combined aggregates of all preceding partitions to each row; null in the first partition."""
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    partition_aggs = (
        df.groupBy(_PARTITION_ID).agg(*agg_exprs).toArrow().sort_by(_PARTITION_ID)
    )
    prefixes = {_PARTITION_ID: partition_aggs[_PARTITION_ID][1:]}
    for name in aggregations:
        prefixes[name] = pa.array(
            list(accumulate(partition_aggs[name].to_pylist(), combine))[:-1],
            partition_aggs[name].type,
        )
    return df.join(
        F.broadcast(df.sparkSession.createDataFrame(pa.table(prefixes))),
        _PARTITION_ID,
        "left",
    )
