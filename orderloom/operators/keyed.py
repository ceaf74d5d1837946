"""Key-based deduplication and join operators that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from orderloom.session import materialize

# Maximum Bloom filter size in 64-bit words, enough for a few million keys.
SIEVE_WORDS = 2**18


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key, partially aggregating before the shuffle."""
    return _pick_per_key(df, keys, F.min_by, order_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key, partially aggregating before the shuffle."""
    return _pick_per_key(df, keys, F.max_by, order_by)


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], agg_func, order_by: Column | str
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduped_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), order_by).alias("_picked")
    )
    return deduped_df.select(
        *(name if name in keys else f"_picked.{name}" for name in df.columns)
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key, with a 1-based row number in ``place``.

    Spark also applies the limit map-side, so a hot key shuffles only ``count`` rows per task.
    """
    ranked_df = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col("place") <= count).withColumn(
        "place", F.col("place").cast("bigint")
    )


def join_dimension(
    fact_df: DataFrame, dimension_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed fact table to a dimension with few rows per key.

    Adaptive query execution (AQE) broadcasts the dimension if it is small at runtime, and otherwise
    splits hot keys across tasks. Skew join optimization only applies when the join reads two shuffles
    directly, which is not the case for a plain equi-join to a dimension just aggregated by the join key.
    The null-safe comparison forces a separate shuffle on each side. It also makes null keys match each
    other, so dimensions should exclude null ids unless that is intended.
    """
    key_aliases = {key: f"_dimension_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return fact_df.join(
        dimension_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def split_by_candidate_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], saved: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys_df`` and rows that definitely do not.

    A selective join then only needs to shuffle the first result. The split uses a Bloom filter of bounded
    size: more keys cause more false positives but never false negatives, and rows with the same key stay
    together. Key types must match on both sides. As in ``join_dimension``, null keys match each other.
    If ``saved`` is set, the filter is materialized in this call instead of rebuilt by every action on either result.
    """
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = F.expr(f"pmod({hash_sql}, {SIEVE_WORDS})")
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 48, 56)
        )
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    if saved:
        bloom_df = materialize(bloom_df)
    joined_df = df.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    might_match = F.zeroifnull("_bits").bitwiseAND(bit_mask) == bit_mask
    return joined_df.filter(might_match).drop(*bloom_df.columns), joined_df.filter(
        ~might_match
    ).drop(*bloom_df.columns)


def upsert(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert incoming rows, replacing existing rows with the same key. ``incoming_df`` must be unique by key."""
    return (
        existing_df.join(incoming_df.select(*keys), list(keys), "left_anti")
        .unionByName(incoming_df)
        .select(*existing_df.columns)
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], observation: Observation | None = None
) -> DataFrame:
    """Return the non-null keys that occur more than once, with their row count in ``copies``.

    The result must be empty for the right side of a many-to-one join, and for both sides of a one-to-one join.
    When the result is materialized, ``observation`` records the number of distinct non-null keys as ``keys``.
    """
    key_counts_df = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("copies"))
    )
    if observation is not None:
        key_counts_df = key_counts_df.observe(observation, F.count("*").alias("keys"))
    return key_counts_df.filter("copies > 1")


def set_digest(value_col: str) -> Column:
    """Aggregate any number of distinct values into an order-independent digest of about 128 bits."""
    hashes = {
        name: F.xxhash64(F.lit(name), value_col).cast("decimal(20,0)")
        for name in ("high", "low")
    }
    return F.struct(
        *(F.sum(hash_expr).alias(name) for name, hash_expr in hashes.items())
    )
