"""Benchmark decontamination with a positional inverted index, using only Spark expressions.

The index has a posting for every word in the training documents. Phrase search starts from the rarest
terms: their posting lists are shifted back by each term's offset in the phrase and intersected. Only the
resulting candidate positions are checked against the longer posting lists of the remaining terms.

The index is sharded by document and bucketed by shard. Posting lists are intersected within each shard,
and candidates are joined back to their shard, so only postings near a candidate are shuffled.
This avoids task skew from very common words and from passages that appear in many documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.corpus import (
    ROW_KEY,
    broadcast_if_small,
    lower_ascii,
    row_key,
    text_or_empty,
    working_space,
)
from orderloom.operators.keyed import join_dimension, top_n_per_key
from orderloom.session import (
    ScratchSpace,
    changed_settings,
    materialize,
    get_parallelism,
)

# All non-alphanumeric ASCII characters, listed individually so the regex matches them with one table lookup.
_SEPARATORS = (
    "["
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
# Size the dictionary page for a file's entire vocabulary so that terms stay dictionary-encoded.
_INDEX_OPTIONS = {"parquet.dictionary.page.size": str(16 << 20)}
# Each task writes one bucket. Allowing a second open writer lets Spark skip sorting the rows by bucket.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}
# Allow joins on shard plus other keys to reuse the bucketing by shard.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_LEADING_TERMS = 2
_REGION_WORDS = 32


def _split_words() -> Column:
    return F.array_remove(F.split(text_or_empty(), _SEPARATORS), "")


def build_postings(docs: DataFrame) -> DataFrame:
    """Return each word's ``shard``, row key, zero-based ``position`` and ``term``. Each input partition is one shard.

    A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
    """
    sharded = docs.select(F.spark_partition_id().alias("shard"), *row_key(), "text")
    words = sharded.select(
        "shard", *ROW_KEY, F.posexplode(_split_words()).alias("position", "word")
    )
    return words.select(
        "shard", *ROW_KEY, "position", lower_ascii(F.col("word")).alias("term")
    )


def save_index(docs: DataFrame, table: str, path: str) -> DataFrame:
    """Write the output of ``build_postings`` to ``path`` as a new ``table`` bucketed by shard, without a shuffle."""
    spark = docs.sparkSession
    num_buckets = min(
        get_parallelism(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    with changed_settings(spark, _CONCURRENT_WRITERS_CONF):
        build_postings(docs).write.bucketBy(num_buckets, "shard").saveAsTable(
            table, "parquet", path=path, **_INDEX_OPTIONS
        )
    return spark.table(table)


@contextmanager
def temporary_index(docs: DataFrame) -> Iterator[DataFrame]:
    """Yield an index saved in the shared scratch directory, and drop it on exit."""
    table = f"postings_{uuid.uuid4().hex}"
    with ScratchSpace(docs.sparkSession) as scratch:
        try:
            yield save_index(docs, table, scratch.new_path())
        finally:
            docs.sparkSession.sql(f"DROP TABLE IF EXISTS {table}")


def benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return ``item_id`` and ``terms`` per sliding window of ``window_words`` words. Shorter items form one window."""
    items = benchmark.select(
        "item_id", F.transform(_split_words(), lower_ascii).alias("words")
    ).filter("size(words) > 0")
    window_starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    exploded = items.select("item_id", "words", F.explode(window_starts).alias("first"))
    return exploded.select(
        "item_id", F.slice("words", F.col("first"), window_words).alias("terms")
    )


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all phrase matches in a saved index. Each phrase needs a unique ``phrase_id`` and a ``terms`` array.

    Each match has the row key, ``phrase_id``, the ``first`` and ``last`` positions, and ``distance``, the
    largest displacement of any term. Exact matches have distance 0. A positive ``slop`` also returns proximity
    matches: each term may be up to ``slop`` words from its expected position relative to the phrase's rarest
    term. In that case, one document word may match several nearby occurrences of the same term in the phrase.
    """
    shifts = F.explode(F.sequence(F.lit(-slop), F.lit(slop))).alias("shift")
    match_key = [*ROW_KEY, "phrase_id", "length", "start"]
    with working_space(index.sparkSession) as scratch, changed_settings(
        index.sparkSession, _COPARTITIONED_JOIN_CONF
    ):
        with_length = phrases.select(
            "phrase_id", "terms", F.size("terms").alias("length")
        )
        terms = scratch.materialize(
            with_length.select(
                "phrase_id", "length", F.posexplode("terms").alias("offset", "term")
            )
        )

        leading_terms = scratch.materialize(_rarest_terms(index, terms, scratch))
        postings = _lookup_postings(index, leading_terms, scratch).join(
            broadcast_if_small(leading_terms), "term"
        )
        postings = postings.select("*", shifts).filter("place > 1 OR shift = 0")
        starts = postings.withColumn(
            "start", F.expr("position - offset - shift")
        ).groupBy("shard", *match_key)
        starts = starts.agg(
            F.expr("bit_count(bit_or(shiftleft(1, int(place)))) AS lists")
        )
        candidates = scratch.materialize(
            starts.filter(f"lists = least(length, {_LEADING_TERMS})").drop("lists")
        )

        expected_terms = candidates.join(
            broadcast_if_small(terms), ["phrase_id", "length"]
        ).select("*", shifts)
        expected_terms = expected_terms.withColumn(
            "position", F.expr("start + offset + shift")
        )
        nearby_postings = _postings_near_candidates(index, candidates, slop, scratch)
        term_hits = expected_terms.join(
            nearby_postings, [*ROW_KEY, "position", "term"], "left_semi"
        )
        nearest_hits = term_hits.groupBy(*match_key, "offset").agg(
            F.expr("min(struct(abs(shift) AS distance, position)) AS word")
        )
        matches = nearest_hits.groupBy(*match_key).agg(
            F.count("*").alias("found"),
            F.min("word.position").alias("first"),
            F.max("word.position").alias("last"),
            F.max("word.distance").alias("distance"),
        )
        return materialize(
            matches.filter("found = length").select(
                *ROW_KEY, "phrase_id", "first", "last", "distance"
            )
        )


def _rarest_terms(
    index: DataFrame, terms: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each phrase's least frequent terms across the whole index, ranked from 1 in ``place``."""
    term_counts = join_dimension(
        terms, _lookup_postings(index, terms, scratch).groupBy("term").count(), ["term"]
    )
    return top_n_per_key(
        term_counts,
        ["phrase_id"],
        [F.asc_nulls_first("count"), "offset"],
        _LEADING_TERMS,
    ).drop("count")


def _lookup_postings(
    index: DataFrame, terms: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the postings for ``terms``. Distinct terms can often be broadcast even when the phrases are too large."""
    return index.join(
        broadcast_if_small(scratch.materialize(terms.select("term").distinct())),
        "term",
        "left_semi",
    )


def _postings_near_candidates(
    index: DataFrame, candidates: DataFrame, slop: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the postings in document regions that overlap a candidate. Hash collisions may add a few more.

    Each bucket probes a hash table of its own candidate regions, bounded by the number of regions in that bucket.
    """
    region_bounds = f"greatest(start - {slop}, 0) DIV {_REGION_WORDS}, (start + length + {slop}) DIV {_REGION_WORDS}"
    regions = candidates.select(
        "shard", *ROW_KEY, F.expr(f"explode(sequence({region_bounds})) AS region")
    )
    regions = scratch.materialize(
        regions.select(
            "shard", F.xxhash64(*ROW_KEY, "region").alias("region")
        ).distinct()
    )
    postings = index.withColumn(
        "region", F.xxhash64(*ROW_KEY, F.expr(f"position DIV {_REGION_WORDS}"))
    )
    return postings.join(
        regions.hint("shuffle_hash"), ["shard", "region"], "left_semi"
    ).drop("shard", "region")


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Measure each document's overlap with a benchmark that has ``item_id`` and ``text`` columns.

    A word is a hit if it falls within a match of any window from ``benchmark_windows``. Returns ``doc_id``,
    ``n_words``, ``n_hit``, the sorted distinct ``item_ids`` of the matches, and ``contaminated``, which is true if
    there are hits and they cover at least ``min_percent`` percent of the words. See ``find_phrases`` for ``slop``.

    Null text has no words, and items without words match nothing. Items with a null id produce hits but are
    omitted from ``item_ids``. Each row is scored on its own text, even if its id is null or duplicated. Other
    columns are ignored. An empty benchmark produces no hits, and empty ``docs`` produces empty output.
    """
    overlap = _compute_overlap(docs, benchmark, window_words, min_percent, slop)
    scored_docs = join_dimension(docs.select(*row_key(), "doc_id"), overlap, ROW_KEY)
    return scored_docs.select(
        "doc_id",
        F.zeroifnull("n_words").alias("n_words"),
        F.zeroifnull("n_hit").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Drop rows that ``benchmark_overlap`` flags as contaminated, preserving all columns and remaining duplicates."""
    contaminated_keys = (
        _compute_overlap(docs, benchmark, window_words, min_percent, slop)
        .filter("contaminated")
        .select(*ROW_KEY)
    )
    keyed_docs = docs.select(*row_key(), F.struct("*").alias("row"))
    return keyed_docs.join(
        broadcast_if_small(contaminated_keys), ROW_KEY, "left_anti"
    ).select("row.*")


def _compute_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    min_percent: int,
    slop: int,
) -> DataFrame:
    """Compute overlap metrics by row key for documents with words. Hit metrics are null when nothing matches."""
    if window_words < 1 or slop < 0:
        raise ValueError(
            "A window has at least one word, and the slop is not negative."
        )
    with working_space(docs.sparkSession) as scratch, temporary_index(docs) as index:
        windows = scratch.materialize(
            benchmark_windows(benchmark, window_words).distinct()
        )
        unique_phrases = (
            windows.select("terms")
            .distinct()
            .withColumn("phrase_id", F.monotonically_increasing_id())
        )
        phrases = scratch.materialize(unique_phrases)
        matches = find_phrases(index, phrases, slop)

        hit_positions = matches.select(
            *ROW_KEY, F.explode(F.sequence("first", "last")).alias("position")
        )
        hit_counts = hit_positions.groupBy(*ROW_KEY).agg(
            F.count_distinct("position").alias("n_hit")
        )
        phrase_items = scratch.materialize(
            windows.join(phrases, "terms").select("phrase_id", "item_id")
        )
        matched_items = matches.join(phrase_items, "phrase_id").groupBy(*ROW_KEY)
        matched_items = matched_items.agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        word_counts = index.groupBy(*ROW_KEY).agg(
            F.expr("max(position) + 1L AS n_words")
        )
        overlap = word_counts.join(hit_counts, ROW_KEY, "left").join(
            matched_items, ROW_KEY, "left"
        )
        return materialize(
            overlap.withColumn(
                "contaminated", 100 * F.col("n_hit") >= min_percent * F.col("n_words")
            )
        )
