"""Approximate nearest neighbour search by cosine similarity with a permutation index (Amato and Savino, 2008).

Each vector is represented by its permutation prefix, the ordered list of its nearest pivots, and is added
to those pivots' posting lists with their positions. A query reads the posting lists of its own nearest pivots
to compute its footrule distance to every vector, then reranks the closest candidates by exact cosine similarity.

The index is sharded by vector id, so duplicate vectors do not cause skew. Queries run against
each shard in blocks, and a task holds one shard and one block in memory at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import lengths_to_offsets
from orderloom.llm.corpus import working_space
from orderloom.operators.keyed import top_n_per_key
from orderloom.session import materialize

MAX_PIVOTS = 4096

_ROWS_PER_BATCH = 1024
_CLUSTER_PREFIX_LENGTH = 3


@dataclass(frozen=True)
class PermutationIndex:
    """The ``pivots``, the permutation prefix length, and one entry per indexed vector."""

    pivots: np.ndarray
    prefix_length: int
    entries: DataFrame


def build_index(
    vectors: DataFrame, pivot_count: int = 1024, prefix_length: int = 96
) -> PermutationIndex:
    """Build an index over ``vec_id`` and ``embedding``, choosing pivots from a sample of ``pivot_count`` vectors.

    Rows with a null id are dropped, as are vectors that are null, empty, zero or contain a null or non-finite
    component. Duplicate ids are resolved by keeping the smallest vector. Other columns are ignored.
    """
    if not 0 < pivot_count <= MAX_PIVOTS or prefix_length < 1:
        raise ValueError(
            f"An index has from 1 to {MAX_PIVOTS} pivots, and a vector is posted under at least one."
        )
    with working_space(vectors.sparkSession) as scratch:
        valid_vectors = scratch.materialize(_filter_valid_vectors(vectors))
        sample = (
            valid_vectors.select("vector")
            .distinct()
            .orderBy(F.xxhash64("vector"))
            .limit(pivot_count)
            .collect()
        )
        pivots = np.zeros(
            (len(sample), max((len(row.vector) for row in sample), default=1))
        )
        for pivot, row in zip(pivots, sample):
            pivot[: len(row.vector)] = row.vector
        pivots = _drop_close_pivots(_l2_normalise(pivots))
        prefix_length = min(prefix_length, len(pivots))
        return PermutationIndex(
            pivots,
            prefix_length,
            materialize(_build_index_entries(valid_vectors, pivots, prefix_length)),
        )


def search(
    index: PermutationIndex,
    queries: DataFrame,
    count: int = 5,
    first_depth: int = 256,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Find the ``count`` approximate nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and the exact cosine similarity as ``score``. Queries use the
    same schema and validation as ``build_index``. A query never matches its own id or a vector of a different
    dimension. Ties go to the smaller id. An empty index or query table returns no rows.

    Rerank depth is adaptive. Each shard reranks the ``first_depth`` vectors with the smallest footrule distance,
    then doubles the depth until the result stops changing. Vectors with the same leading pivots count as one
    towards the depth, so that a cluster of near duplicates cannot displace all other candidates.
    """
    num_shards = max(math.ceil(index.entries.count() / shard_rows), 1)
    query_entries = materialize(
        _build_index_entries(
            _filter_valid_vectors(queries), index.pivots, index.prefix_length
        )
    )
    num_blocks = max(math.ceil(query_entries.count() / block_rows), 1)

    def search_group(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, count, first_depth)

    group_keys = ["length", "shard", "block"]
    index_shards = index.entries.select(
        "*",
        F.size("vector").alias("length"),
        _hash_partition_id("shard", num_shards),
        _explode_partition_ids("block", num_blocks),
    )
    query_blocks = query_entries.select(
        "*",
        F.size("vector").alias("length"),
        _explode_partition_ids("shard", num_shards),
        _hash_partition_id("block", num_blocks),
    )
    cogrouped = index_shards.groupBy(*group_keys).cogroup(
        query_blocks.groupBy(*group_keys)
    )
    candidates = cogrouped.applyInArrow(
        search_group, "query_id long, vec_id long, score double"
    )
    top_matches = top_n_per_key(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], count
    )
    return top_matches.select(
        "query_id", F.col("place").cast("int").alias("rank"), "vec_id", "score"
    )


def _hash_partition_id(name: str, num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int").alias(name)


def _explode_partition_ids(name: str, num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1))).alias(name)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by ``vec_id``.

    Single-precision vectors keep their type in storage and shuffles. All arithmetic is in double precision.
    """
    storage_type = (
        "array<float>"
        if dict(vectors.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    typed = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(storage_type).alias("vector"),
    )
    is_valid = F.forall("vector", lambda x: F.abs(x) < math.inf) & F.exists(
        "vector", lambda x: x != 0
    )
    return (
        typed.filter(F.col("vec_id").isNotNull() & is_valid)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _drop_close_pivots(pivots: np.ndarray) -> np.ndarray:
    """Drop pivots within a tenth of the median distance of an earlier pivot, as they would fill whole prefixes."""
    if len(pivots) < 2:
        return pivots
    distances = 1 - pivots @ pivots.T
    return pivots[~np.triu(distances < np.median(distances) / 10, 1).any(axis=0)]


def _build_index_entries(
    vectors: DataFrame, pivots: np.ndarray, prefix_length: int
) -> DataFrame:
    def add_nearest_pivots(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                length_group = batch.filter(lengths == length)
                common_dims = min(length, pivots.shape[1])
                for offset in range(0, len(length_group), _ROWS_PER_BATCH):
                    rows = length_group.slice(offset, _ROWS_PER_BATCH)
                    similarities = (
                        _l2_normalise(_to_matrix(rows["vector"]))[:, :common_dims]
                        @ pivots[:, :common_dims].T
                    )
                    nearest = np.argsort(-similarities, axis=1)[
                        :, :prefix_length
                    ].astype(np.int16)
                    yield rows.append_column(
                        "nearest_pivots", pa.array(list(nearest), pa.list_(pa.int16()))
                    )

    schema = f"vec_id long, vector {dict(vectors.dtypes)['vector']}, nearest_pivots array<short>"
    return vectors.mapInArrow(add_nearest_pivots, schema)


class InvertedFiles:
    """One posting list per pivot: the rows whose prefix contains the pivot, and its position in each prefix."""

    def __init__(self, nearest_pivots: np.ndarray):
        self._size, self._prefix_length = nearest_pivots.shape
        by_pivot = np.argsort(nearest_pivots, axis=None, kind="stable")
        self._rows, self._positions = np.divmod(by_pivot, self._prefix_length)
        pivots, sizes = np.unique(nearest_pivots, return_counts=True)
        offsets = lengths_to_offsets(sizes).tolist()
        self._files = dict(zip(pivots.tolist(), map(slice, offsets, offsets[1:])))

    def footrule_distances(self, nearest_pivots: np.ndarray) -> np.ndarray:
        """Return each row's Spearman footrule distance to a query. Missing pivots rank just after the prefix."""
        prefix_length = self._prefix_length
        posting_slices = [
            self._files.get(pivot, slice(0, 0)) for pivot in nearest_pivots.tolist()
        ]
        rows = np.concatenate([self._rows[span] for span in posting_slices])
        row_positions = np.concatenate(
            [self._positions[span] for span in posting_slices]
        )
        query_positions = np.repeat(
            np.arange(prefix_length),
            [span.stop - span.start for span in posting_slices],
        )
        overlap = np.bincount(
            rows, prefix_length - np.maximum(query_positions, row_positions), self._size
        )
        return (prefix_length * (prefix_length + 1) - 2 * overlap).astype(
            np.min_scalar_type(prefix_length * (prefix_length + 1))
        )


def _search_shard(
    shard: pa.Table, block: pa.Table, count: int, first_depth: int
) -> pa.Table:
    results = {"query_id": [], "vec_id": [], "score": []}
    if len(shard) and len(block):
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        vectors = _l2_normalise(_to_matrix(shard["vector"].combine_chunks()))
        nearest_pivots = _to_matrix(shard["nearest_pivots"].combine_chunks())
        inverted_files = InvertedFiles(nearest_pivots)
        leading_pivots = nearest_pivots[:, :_CLUSTER_PREFIX_LENGTH]
        _, cluster_ids, cluster_sizes = np.unique(
            leading_pivots, axis=0, return_inverse=True, return_counts=True
        )
        weights = 1 / cluster_sizes[cluster_ids.ravel()]
        queries = _l2_normalise(_to_matrix(block["vector"].combine_chunks()))
        prefixes = _to_matrix(block["nearest_pivots"].combine_chunks())
        for query_id, query, prefix in zip(
            block["vec_id"].to_pylist(), queries, prefixes
        ):
            candidates = np.argsort(
                inverted_files.footrule_distances(prefix), kind="stable"
            )
            rows, scores = _rerank(
                candidates[ids[candidates] != query_id],
                weights,
                vectors,
                query,
                count,
                first_depth,
            )
            results["query_id"] += [query_id] * len(rows)
            results["vec_id"] += ids[rows].tolist()
            results["score"] += scores.tolist()
    return pa.table(
        results,
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ),
    )


def _rerank(
    candidates: np.ndarray,
    weights: np.ndarray,
    vectors: np.ndarray,
    query: np.ndarray,
    count: int,
    first_depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top rows and their cosine similarities. Each candidate adds 1 / its cluster size to the depth."""
    best_rows = candidates[:0]
    best_scores = np.empty(0)
    num_scored = 0
    depth = first_depth
    depths = np.cumsum(weights[candidates])
    while num_scored < len(candidates):
        next_rows = candidates[
            num_scored : np.searchsorted(depths, depth, side="right")
        ]
        num_scored = num_scored + len(next_rows)
        depth = 2 * depth
        # Use a row-wise sum, not a matrix product, so equal vectors get equal scores regardless of position.
        scores = np.concatenate([best_scores, (vectors[next_rows] * query).sum(axis=1)])
        rows = np.concatenate([best_rows, next_rows])
        top = np.lexsort((rows, -scores))[:count]
        if np.array_equal(rows[top], best_rows):
            break
        best_rows, best_scores = rows[top], scores[top]
    return best_rows, best_scores


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length. Prescaling by a power of two is exact and avoids overflow and underflow."""
    scaled = np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
