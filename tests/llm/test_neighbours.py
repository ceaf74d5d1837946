import math

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.neighbours import InvertedFiles, build_index, search
from orderloom.llm.queries import nearest_embeddings
from tests.llm.corpora import stored_rows, table

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def compute_recall(result_df, vectors: list[tuple]) -> float:
    """Return mean recall@5, asserting that ranks run from 1 to 5 and scores are the exact cosine similarities."""
    ids = np.array([row[0] for row in vectors])
    matrix = np.array([row[1] for row in vectors], np.float64)
    norms = np.linalg.norm(matrix, axis=1)
    rows = result_df.collect()
    hits = []
    for query_idx in np.flatnonzero(ids % 50 == 0):
        cosines = dict(
            zip(ids.tolist(), matrix @ matrix[query_idx] / (norms * norms[query_idx]))
        )
        del cosines[ids[query_idx]]
        neighbours = sorted(
            (row for row in rows if row.query_id == ids[query_idx]),
            key=lambda row: (-row.score, row.vec_id),
        )
        assert [row.rank for row in neighbours] == [1, 2, 3, 4, 5]
        assert [row.score for row in neighbours] == pytest.approx(
            [cosines[row.vec_id] for row in neighbours], abs=1e-13
        )
        hits.append(
            len(
                {row.vec_id for row in neighbours}
                & set(sorted(cosines, key=cosines.get)[-5:])
            )
        )
    return np.mean(hits) / 5


def test_recall_on_stored_embeddings(spark, data_root):
    result_df = nearest_embeddings(spark, str(data_root / "sf0.1"))
    assert (
        result_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert (
        compute_recall(
            result_df,
            stored_rows(data_root / "sf0.1", "embeddings", "vec_id", "embedding"),
        )
        >= 0.95
    )


def test_recall_on_random_vectors_across_shards_and_blocks(spark):
    vectors = list(
        enumerate(np.random.default_rng(1).normal(size=(10_000, 64)).tolist())
    )
    df = table(spark, SCHEMA, vectors)
    assert (
        compute_recall(
            search(build_index(df), df.filter("vec_id % 50 = 0"), block_rows=100),
            vectors,
        )
        >= 0.9
    )


def test_recall_when_a_third_of_vectors_are_near_duplicates(spark):
    matrix = np.random.default_rng(3).normal(size=(6000, 64))
    matrix[::3] = matrix[0] + matrix[::3] / 1000
    vectors = list(enumerate(matrix.tolist()))
    df = table(spark, SCHEMA, vectors)
    assert (
        compute_recall(search(build_index(df), df.filter("vec_id % 50 = 0")), vectors)
        >= 0.95
    )


def test_inverted_files_compute_footrule_distance():
    rng = np.random.default_rng(2)
    query, *indexed = [rng.permutation(12)[:4].tolist() for _ in range(30)]

    def get_pivot_rank(prefix, pivot):
        return prefix.index(pivot) if pivot in prefix else 4

    expected = [
        sum(
            abs(get_pivot_rank(query, pivot) - get_pivot_rank(other, pivot))
            for pivot in range(12)
        )
        for other in indexed
    ]
    assert (
        InvertedFiles(np.array(indexed)).footrule_distances(np.array(query)).tolist()
        == expected
    )


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    df = table(spark, SCHEMA, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(700)])
    result_df = search(
        build_index(df), df.filter("vec_id IN (0, 650)"), first_depth=8, shard_rows=200
    )
    assert [row.vec_id for row in result_df.orderBy("query_id", "rank").collect()] == [
        1,
        2,
        3,
        4,
        5,
        0,
        1,
        2,
        3,
        4,
    ]


def test_invalid_vectors_are_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (2, [-1e-300, 0.0]),
        (2, [5.0, 0.0]),
        (3, [1.0, 0.0, 0.0]),
    ]
    df = table(
        spark,
        SCHEMA,
        [*valid_rows, (None, [1.0, 0.0]), *zip(range(50, 1000, 50), invalid_vectors)],
    )
    neighbours = (
        search(build_index(df), df.filter("vec_id % 50 = 0")).orderBy("rank").collect()
    )
    assert [tuple(row) for row in neighbours] == [
        (0, 1, 1, pytest.approx(math.sqrt(0.5))),
        (0, 2, 2, -1.0),
    ]


def test_empty_index_returns_no_rows(spark):
    assert (
        search(
            build_index(table(spark, SCHEMA, [])), table(spark, SCHEMA, [(0, [1.0])])
        ).count()
        == 0
    )
