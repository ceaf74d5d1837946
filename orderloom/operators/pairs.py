"""Many-to-many joins that salt hot keys to distribute them across the cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.keyed import join_dimension
from orderloom.session import get_parallelism

TILE_SIDE = 512


def tiled_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Inner join with salting, limiting each task to about ``tile_side`` rows per key from either side.

    Adaptive query execution splits joins by input size, a poor estimate of a many-to-many join's cost.
    Instead, each hot key is split into a grid of tiles: a left row is replicated across one grid row and
    a right row across one grid column, so every match is produced exactly once. Both sides are read twice.
    """
    tagged_keys_df = left_df.select(*keys, F.lit(True).alias("_is_left")).union(
        right_df.select(*keys, F.lit(False))
    )
    grid_sizes_df = tagged_keys_df.groupBy(*keys).agg(
        F.ceil(F.count_if("_is_left") / tile_side).alias("_rows"),
        F.ceil(F.count_if(~F.col("_is_left")) / tile_side).alias("_columns"),
    )
    hot_keys_df = grid_sizes_df.filter("_rows * _columns > 1")

    def add_salt(df: DataFrame, hashed_axis: str, replicated_axis: str) -> DataFrame:
        return (
            join_dimension(df, hot_keys_df, keys)
            .withColumn(
                hashed_axis,
                F.pmod(
                    F.xxhash64(*df.columns), F.coalesce(f"{hashed_axis}s", F.lit(1))
                ),
            )
            .withColumn(
                replicated_axis,
                F.expr(f"explode(sequence(0L, coalesce({replicated_axis}s, 1) - 1))"),
            )
            .drop("_rows", "_columns")
        )

    salted_keys = [*keys, "_row", "_column"]
    salted_left_df = add_salt(left_df, "_row", "_column").repartition(
        get_parallelism(left_df.sparkSession), *salted_keys
    )
    return salted_left_df.join(add_salt(right_df, "_column", "_row"), salted_keys).drop(
        "_row", "_column"
    )
