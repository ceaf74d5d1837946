import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from orderloom.llm import simhash
from orderloom.llm.queries import simhash_groups
from orderloom.session import ScratchSpace
from tests.llm.corpora import (
    sort_rows,
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    stored_rows,
)


def compute_reference_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def find_pairs_within_distance(fingerprints, max_distance: int = 4) -> list[tuple]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    components = find_connected_components(
        set(fingerprints), find_pairs_within_distance(set(fingerprints))
    )
    cluster_ids = {}
    for doc_id, fingerprint in sorted(
        (row[0], fp) for row, fp in zip(rows, fingerprints) if row[0] is not None
    ):
        cluster_ids.setdefault(components[fingerprint], doc_id)
    return sort_rows(
        (row[0], fp, cluster_ids.get(components[fp]))
        for row, fp in zip(rows, fingerprints)
    )


def make_near_duplicate_rows() -> list[tuple]:
    base = generate_text(1, 600)
    return [
        *((n, f"{base} {generate_text(n, n % 7)}") for n in range(10, 60)),
        (5, base.replace(" ", "\t\n").replace("a", "A")),
    ]


def test_simhash_groups_match_brute_force_on_stored_documents(spark, corpus_dir):
    expected = brute_force_clusters(
        stored_rows(corpus_dir, "documents", "doc_id", "text")
    )
    assert sort_rows(simhash_groups(spark, str(corpus_dir))) == sort_rows(
        (doc_id, f"{fp:016x}", cluster_id) for doc_id, fp, cluster_id in expected
    )


def test_near_duplicates_and_edge_cases_match_brute_force(spark, many_partitions):
    rows = make_edge_case_rows() + make_near_duplicate_rows()
    actual = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    assert sort_rows(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == brute_force_clusters(rows)


@pytest.mark.parametrize(
    ("segments", "distance", "cell_size"),
    [(1, 1, 128), (2, 4, 128), (3, 4, 128), (5, 4, 128), (3, 7, 128), (3, 4, 1)],
)
def test_each_segmentation_matches_brute_force_components_on_skewed_data(
    spark, segments, distance, cell_size
):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(40)] + [2**63 + 1] * 120
    perturbed = (
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 4)))
        for _ in range(1000)
    )
    fingerprints = {value - 2**63 for value in perturbed}
    with ScratchSpace(spark) as scratch:
        fingerprints_df = spark.createDataFrame(
            pa.table({"fingerprint": list(fingerprints)})
        )
        segmentation = simhash.split_into_segments(segments, distance)
        edges = sort_rows(
            simhash.find_spanning_edges(
                fingerprints_df, segmentation, distance, scratch, cell_size
            )
        )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )
    assert len(edges) < 8 * len(fingerprints)


@pytest.mark.parametrize("shared", range(3))
def test_skewed_bucket_yields_all_close_pairs_without_all_pairs_comparison(
    spark, shared
):
    rng = random.Random(shared)
    segments = simhash.split_into_segments(3, 4)
    shift, width, _ = segments[shared]
    free_bits = [bit for bit in range(64) if not shift <= bit < shift + width]
    skewed_bucket = [
        sum(rng.getrandbits(1) << bit for bit in free_bits) for _ in range(2100)
    ]
    perturbed = [
        fp ^ sum(1 << bit for bit in rng.sample(range(64), 4))
        for fp in skewed_bucket[:500]
    ]
    fingerprints = {value - 2**63 for value in skewed_bucket + perturbed}
    with ScratchSpace(spark) as scratch:
        fingerprints_df = spark.createDataFrame(
            pa.table({"fingerprint": list(fingerprints)})
        )
        candidates_df = simhash.find_candidate_matches(
            fingerprints_df, segments, 4, scratch, cell_size=1
        )
        pairs_df = candidates_df.selectExpr("fingerprint AS a", "explode(matches) AS b")
        close_pairs_expr = "collect_set(if(bit_count(a ^ b) BETWEEN 1 AND 4, struct(least(a, b), greatest(a, b)), NULL))"
        n_comparisons, close_pairs = pairs_df.selectExpr(
            "count(*)", close_pairs_expr
        ).first()
    assert set(map(tuple, close_pairs)) == set(find_pairs_within_distance(fingerprints))
    assert n_comparisons < math.comb(len(fingerprints), 2) / 3


def test_segment_width_grows_with_fingerprint_count():
    assert simhash.choose_segments(10**5, 4) == [(0, 22, 1), (22, 21, 1), (43, 21, 0)]
    assert simhash.choose_segments(10**10, 4) == [(0, 32, 2), (32, 32, 1)]


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    rows = [
        *make_near_duplicate_rows(),
        (70, generate_text(70, 50), "en"),
        (70, generate_text(70, 50), "de"),
        (None, generate_text(71, 50)),
        (None, None),
        (72, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sort_rows(deduplicated_df.select("doc_id")) == sort_rows(
        {
            (cluster_id,)
            for _, _, cluster_id in brute_force_clusters([row[:2] for row in rows])
        }
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0
