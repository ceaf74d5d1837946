"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source gets a target word count and is included in full as many times as fits. The remainder is filled
by a fixed-size sample with unequal inclusion probabilities: documents are ranked by the odds of a uniform
random value divided by their odds of inclusion, then selected in rank order until the target is reached.

Planning shuffles document sizes rather than text, and ranking is range-partitioned, so a source of any size is
distributed across the cluster. Random values come from document hashes, so reruns and retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.corpus import (
    ROW_KEY,
    deduplicate_by_row_key,
    row_key,
    text_or_empty,
    working_space,
)
from orderloom.operators.keyed import join_dimension
from orderloom.operators.ordering import with_running_sums
from orderloom.session import ScratchSpace, materialize, get_parallelism

_WORD = r"[^ \t\n\x0B\f\r]+"
_COPIES_PER_RUN = 256


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    ``weights`` maps sources to weights; ``None`` is the key for the null source, and unlisted sources get 0. A sequence
    is assigned round-robin to the sources in name order. The mix targets ``volume`` times the corpus word count,
    with at most ``max_copies`` copies of any document. Inclusion probabilities are proportional to document
    size raised to ``size_exponent``: 0 samples uniformly, and 1 samples in proportion to size.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_copies: int = 1
    size_exponent: float = 0.5
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        values = (*weights, self.volume, self.max_copies, self.size_exponent)
        if not weights or not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "A recipe has weights, and its amounts are finite and not negative."
            )
        if self.max_copies % 1:
            raise ValueError("A document is taken a whole number of times.")


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each ``doc_id``, ``text`` and ``source`` row to include in the mix.

    Returns each row's ``doc_id``, ``size`` in words, its source's ``source_size`` and ``target``, words
    ``taken``, ``copies``, ``source``, and the ``inclusion`` probability of one copy beyond the guaranteed ones.
    Targets are allocated by weight, and any source's shortfall is redistributed among the others. The selected
    word count of each source is within half a document of its target.

    Rows with null text have size 0 and get only the guaranteed copies. Null is treated as a separate source
    and sorts last. Every row is counted, even if its id is null or duplicated. Identical rows tie in rank, and
    the cutoff may fall within a tie. Other columns are ignored, and empty input produces empty output.
    """
    selected_words = (F.col("copies") * F.col("size")).alias("taken")
    return _sample_copy_counts(docs, config).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        selected_words,
        "copies",
        "source",
        "inclusion",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate rows according to the copy counts from ``plan_mix``, preserving all columns.

    Rows with the same id, text and source use one representative row for all their copies. To avoid skew,
    large copy counts are split into chunks that are repartitioned before being exploded.
    """
    sampled = _sample_copy_counts(docs, config).filter("copies > 0")
    copy_counts = materialize(
        sampled.groupBy(*ROW_KEY).agg(F.sum("copies").alias("copies"))
    )
    chunk_starts = F.sequence(F.lit(1), "copies", F.lit(_COPIES_PER_RUN))
    chunks = deduplicate_by_row_key(docs, _source()).join(
        copy_counts.withColumn("first", F.explode(chunk_starts)), ROW_KEY
    )
    if not copy_counts.filter(F.col("copies") > _COPIES_PER_RUN).isEmpty():
        extra_chunks = chunks.filter("first > 1").repartition(
            get_parallelism(docs.sparkSession), *ROW_KEY, "first"
        )
        chunks = chunks.filter("first = 1").union(extra_chunks)
    copy_indices = F.sequence(
        "first", F.least(F.col("first") + _COPIES_PER_RUN - 1, "copies")
    )
    return chunks.select("row", F.explode(copy_indices)).select("row.*")


def _source() -> Column:
    return F.col("source").cast("string")


def _sample_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    size = F.regexp_count(text_or_empty(), F.lit(_WORD)).cast("long").alias("size")
    tie_break = F.monotonically_increasing_id().alias("tie_break")
    with working_space(docs.sparkSession) as scratch:
        doc_sizes = scratch.materialize(
            docs.select(*row_key(_source()), "doc_id", _source(), size, tie_break)
        )
        histogram = scratch.materialize(
            doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("words"))
        )
        sources = _add_sampling_scale(
            _compute_source_quotas(histogram, config, scratch), histogram, config
        )
        with_quotas = join_dimension(
            doc_sizes, scratch.materialize(sources), ["source"], "inner"
        )

        inclusion_prob = F.when(
            F.col("size") > 0,
            F.least(F.col("scale") * _size_weight(config), F.lit(1.0)),
        ).otherwise(0.0)
        uniform = (
            F.shiftrightunsigned(F.xxhash64(*ROW_KEY, F.lit(config.seed)), 12) + 0.5
        ) / 2**52
        rank = F.try_divide(
            uniform * (1 - F.col("inclusion")), (1 - uniform) * F.col("inclusion")
        )
        ranked = with_quotas.withColumn("inclusion", inclusion_prob).withColumn(
            "rank", F.coalesce(rank, F.lit(math.inf))
        )
        sort_keys = [F.asc_nulls_last("source"), "rank", "_variant", "_id", "tie_break"]
        running_totals = with_running_sums(
            ranked, sort_keys, {"through": F.col("size")}
        )
    is_sampled = F.expr(
        "inclusion > 0 AND through - words_before - size / 2 < sample_words"
    )
    return running_totals.withColumn(
        "copies", F.col("certain") + is_sampled.cast("long")
    )


def _compute_source_quotas(
    histogram: DataFrame, config: MixConfig, scratch: ScratchSpace
) -> DataFrame:
    """Compute each source's size and target, split into guaranteed copies (``certain``) and ``sample_words``."""
    source_sizes = histogram.groupBy("source").agg(F.sum("words").alias("source_size"))
    running_totals = with_running_sums(
        source_sizes,
        [F.asc_nulls_last("source")],
        {"place": F.lit(1), "through": F.col("source_size")},
    )
    sources = scratch.materialize(
        running_totals.select(
            "source",
            "source_size",
            F.expr("through - source_size AS words_before"),
            _source_weight(config).alias("weight"),
            (F.col("source_size") * config.max_copies).alias("supply"),
        )
    )
    words_per_weight = _solve_words_per_weight(sources, config.volume)
    return (
        sources.withColumn(
            "target",
            F.least(F.col("supply").cast("double"), F.col("weight") * words_per_weight),
        )
        .withColumn(
            "certain", F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
        )
        .withColumn("sample_words", F.expr("target - certain * source_size"))
        .drop("weight", "supply")
    )


def _source_weight(config: MixConfig) -> Column:
    if isinstance(config.weights, Mapping):
        weights = {
            source: float(weight)
            for source, weight in config.weights.items()
            if source is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit(list(weights.values()))
        ).cast("map<string, double>")
        fallback_weight = F.when(
            F.isnull("source"), float(config.weights.get(None, 0))
        ).otherwise(0.0)
        return F.coalesce(F.try_element_at(weight_map, "source"), fallback_weight)
    return F.get(
        F.lit([float(w) for w in config.weights]),
        ((F.col("place") - 1) % len(config.weights)).cast("int"),
    )


def _solve_words_per_weight(sources: DataFrame, volume: float) -> float:
    """Solve for words per unit of weight by water-filling, redistributing the shortfall of exhausted sources."""
    words_per_weight = 0.0
    while True:
        is_exhausted = F.col("supply") <= F.col("weight") * words_per_weight
        total_words, exhausted_supply, active_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_exhausted, F.col("supply")).otherwise(0)),
            F.sum(F.when(~is_exhausted, F.col("weight"))),
        ).first()
        next_estimate = (
            (volume * total_words - exhausted_supply) / active_weight
            if active_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight * (1 + 1e-12):
            return words_per_weight
        words_per_weight = next_estimate


def _size_weight(config: MixConfig) -> Column:
    return F.pow("size", F.lit(float(config.size_exponent)))


def _add_sampling_scale(
    sources: DataFrame, histogram: DataFrame, config: MixConfig
) -> DataFrame:
    """Add the ``scale`` at which probabilities ``min(1, scale * size_weight)`` yield ``sample_words`` in expectation.

    Each distinct size is tried as the largest with probability below 1. Incorrect cutoffs underestimate the scale, so
    the maximum is correct. The number of cutoffs per source is bounded by its longest document's word count.
    """
    cumulative_window = Window.partitionBy("source").orderBy("size")
    cutoffs = histogram.filter("size > 0").select(
        "source",
        F.sum("words").over(cumulative_window).alias("uncertain_words"),
        F.sum(F.col("words") * _size_weight(config))
        .over(cumulative_window)
        .alias("measured_words"),
    )
    scale = F.expr(
        "max((sample_words - (source_size - uncertain_words)) / measured_words) AS scale"
    )
    return join_dimension(
        sources,
        join_dimension(cutoffs, sources, ["source"], "inner")
        .groupBy("source")
        .agg(scale),
        ["source"],
    )
