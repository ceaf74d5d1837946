"""Traverse chains of forward hops from offset 0 without needing one job per hop or one task per chain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.session import materialize

BLOCK_FAN_OUT = 4096

_PATH_THROUGH_BLOCK = """
    aggregate(hops, array(offset), (path, hop) ->
        if(hop.start = element_at(path, -1), concat(path, array(hop.target)), path))
"""


def find_reachable_offsets(
    hops: DataFrame, keys: Sequence[str], max_start: int, fan_out: int = BLOCK_FAN_OUT
) -> DataFrame:
    """Return, per key, every ``offset`` reachable from 0 via hops from ``start`` to a higher ``target``.

    Each offset may have at most one outgoing hop. Offsets are partitioned into blocks, and each traversal
    stays within one block. The path from every possible entry point to its block's exit is compressed into a
    single hop; traversing these shortcuts recursively finds where the actual chain enters each block.
    """

    def traverse(hops: DataFrame, block_size: int) -> DataFrame:
        blocks = hops.groupBy(*keys, F.expr(f"start DIV {block_size} AS block")).agg(
            F.sort_array(F.collect_list(F.struct("start", "target"))).alias("hops")
        )
        first_blocks = blocks.filter("block = 0").withColumn(
            "offset", F.lit(0).cast("bigint")
        )

        def trace_paths(entry_points: DataFrame | None = None) -> DataFrame:
            entry_blocks = first_blocks
            if entry_points is not None:
                entries_with_block = entry_points.withColumn(
                    "block", F.expr(f"offset DIV {block_size}")
                )
                entry_blocks = entry_blocks.unionByName(
                    entries_with_block.join(blocks, [*keys, "block"])
                )
            return entry_blocks.select(
                *keys, "offset", F.expr(_PATH_THROUGH_BLOCK).alias("path")
            )

        if max_start < block_size:
            paths = trace_paths()
        else:
            cross_block_targets = hops.filter(
                f"start DIV {block_size} != target DIV {block_size}"
            ).selectExpr(*keys, "target AS offset")
            shortcuts = trace_paths(cross_block_targets.distinct()).selectExpr(
                *keys, "offset AS start", "array_max(path) AS target"
            )
            paths = trace_paths(
                traverse(
                    materialize(shortcuts.filter("target > start")),
                    block_size * fan_out,
                )
            )
        return paths.selectExpr(*keys, "explode(slice(path, 2, size(path))) AS offset")

    return traverse(hops.filter("start >= 0"), fan_out)
