"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Fingerprints are split into segments, with one hash table per segment. Two close fingerprints must be even
closer in at least one segment, so each fingerprint probes a small Hamming ball around each of its segments
and verifies the full Hamming distance to every candidate. There are no false negatives.

Fingerprints are deduplicated before the search. A skewed bucket is split into cells by the bits outside its
segment, and a probe reads only a Hamming ball of those cells, a fraction that shrinks as the bucket grows.
Each task reduces its edges to a spanning forest before emitting them.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    broadcast_if_small,
    deduplicate_by_row_key,
    row_key,
    text_bytes,
    working_space,
)
from orderloom.operators.components import component_roots
from orderloom.operators.keyed import join_dimension
from orderloom.session import ScratchSpace, materialize

BITS = 64
HASH_SEED = 42
CELL_SIZE = 128

_TILE_SIZE = 512
_BLOCK_BYTES = 1 << 20
_FOREST_EDGE_LIMIT = 1 << 18


class Segment(NamedTuple):
    """A contiguous bit range of a fingerprint and its Hamming search radius."""

    shift: int
    width: int
    radius: int

    def ball(self) -> list[int]:
        """Return every XOR mask that flips at most ``radius`` of the segment's bits."""
        flips = (
            bits
            for size in range(self.radius + 1)
            for bits in combinations(range(self.width), size)
        )
        return [sum(1 << bit for bit in bits) for bits in flips]

    def cut(self, fingerprint_col: Column) -> Column:
        """Split a fingerprint into a struct of the segment's ``value`` and the other bits, concatenated as ``rest``."""
        value = F.shiftrightunsigned(fingerprint_col, self.shift).bitwiseAND(
            _low_bits_mask(self.width)
        )
        low_bits = fingerprint_col.bitwiseAND(_low_bits_mask(self.shift))
        high_bits = F.shiftrightunsigned(fingerprint_col, self.width).bitwiseAND(
            ~_low_bits_mask(self.shift)
        )
        return F.struct(
            value.alias("value"), high_bits.bitwiseOR(low_bits).alias("rest")
        )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints match at a Hamming distance of ``max_distance`` or less, and groups are transitive. Null or
    blank text has fingerprint zero and is matched like any other. Each row is fingerprinted from its own text,
    even if its id is duplicated. ``component_id`` is null only if all ids in the group are null. Other columns
    are ignored, and empty input returns no rows.
    """
    fingerprints, representatives = _group_by_fingerprint(
        docs, shingle_words, max_distance
    )
    grouped = join_dimension(fingerprints, representatives, ["fingerprint"], "inner")
    return grouped.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row with the smallest id from each of the ``near_duplicate_groups``, preserving all columns."""
    _, representatives = _group_by_fingerprint(docs, shingle_words, max_distance)
    representative_keys = (
        representatives.filter("fingerprint = first.fingerprint")
        .select("first.*")
        .select(*ROW_KEY)
    )
    return (
        deduplicate_by_row_key(docs)
        .join(representative_keys, ROW_KEY, "left_semi")
        .select("row.*")
    )


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and a mapping from each distinct fingerprint to its group's ``first`` row."""
    if shingle_words < 1 or not 0 <= max_distance < BITS:
        raise ValueError(
            f"A shingle has at least one word, and a distance lies from 0 to {BITS - 1}."
        )
    texts = docs.select(
        *row_key(), F.col("doc_id").cast("long"), text_bytes().alias("text")
    )
    add_fingerprints = partial(_add_fingerprints, shingle_words=shingle_words)
    with working_space(docs.sparkSession) as scratch:
        fingerprints = materialize(
            texts.mapInArrow(
                add_fingerprints, f"{ROW_KEY_SCHEMA}, doc_id long, fingerprint long"
            )
        )
        first_row = F.min(F.struct(*fingerprints.columns)).alias("first")
        distinct = scratch.materialize(
            fingerprints.groupBy("fingerprint").agg(first_row)
        )
        segments = choose_segments(distinct.count(), max_distance)
        edges = find_spanning_edges(
            distinct.select("fingerprint"), segments, max_distance, scratch
        )
        components = distinct.join(
            component_roots(edges).toDF("fingerprint", "root"), "fingerprint", "left"
        )
        components = scratch.materialize(
            components.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        representatives = components.groupBy("root").agg(F.min("first").alias("first"))
        return fingerprints, materialize(
            join_dimension(
                components.drop("first"), representatives, ["root"], "inner"
            ).drop("root")
        )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of a text: the bits set in more than half of its word shingle hashes.

    Text is split on ASCII whitespace, with A to Z lowercased. Fewer than ``shingle_words`` words form one shingle.
    """
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for shingles in _shingle_blocks(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _shingle_blocks(text: bytes, size: int) -> Iterator[Iterable[bytes]]:
    """Yield a text's shingles one block at a time, to avoid holding all words of a very long text in memory."""
    words, start, has_shingles = [], 0, False
    while start < len(text):
        separator = re.compile(rb"\s").search(text, start + _BLOCK_BYTES)
        end = separator.end() if separator else len(text)
        words += text[start:end].lower().split()
        start = end
        if len(words) >= size:
            yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
            words, has_shingles = words[len(words) - size + 1 :], True
    if words and not has_shingles:
        yield [b" ".join(words)]


def _add_fingerprints(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in batch["text"]],
            pa.int64(),
        )
        yield batch.drop_columns("text").append_column("fingerprint", fingerprints)


def split_into_segments(num_segments: int, max_distance: int) -> list[Segment]:
    """Split the bits into segments, with radii such that any pair within ``max_distance`` matches in at least one."""
    widths = [len(range(i, BITS, num_segments)) for i in range(num_segments)]
    radii = [
        len(range(i, max_distance + 1, num_segments)) - 1 for i in range(num_segments)
    ]
    return [
        Segment(sum(widths[:i]), widths[i], radii[i])
        for i in range(num_segments)
        if radii[i] >= 0
    ]


def choose_segments(num_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose the split with the fewest probes and expected collisions. Larger inputs get wider segments and radii."""

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            math.comb(width, flips) * (1 + num_fingerprints / 2**width)
            for _, width, radius in segments
            for flips in range(radius + 1)
        )

    return min(
        (
            split_into_segments(count, max_distance)
            for count in range(1, max_distance // 2 + 2)
        ),
        key=estimate_cost,
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    segments: list[Segment],
    max_distance: int,
    scratch: ScratchSpace,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return ``fingerprint`` edges that give the same connected components as all pairs within ``max_distance``."""
    candidates = find_candidate_matches(
        fingerprints, segments, max_distance, scratch, cell_size
    )
    return candidates.mapInArrow(
        partial(_verify_matches, max_distance=max_distance), "high long, low long"
    )


def find_candidate_matches(
    fingerprints: DataFrame,
    segments: list[Segment],
    max_distance: int,
    scratch: ScratchSpace,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return each ``fingerprint`` with short lists of unverified candidate ``matches``.

    For every pair within ``max_distance``, at least one fingerprint lists the other. Each bucket is split into the
    largest power-of-two number of cells that averages at least ``cell_size`` fingerprints per cell.
    """
    bucket_key = ["segment", "value"]
    cell_key = ["segment", "value", "cell"]
    exploded_segments = F.posexplode(
        F.array(*(segment.cut(F.col("fingerprint")) for segment in segments))
    ).alias("segment", "cut")
    entries = fingerprints.select("fingerprint", exploded_segments).select(
        "fingerprint", "segment", "cut.*"
    )
    bucket_cell_bits = entries.groupBy(*bucket_key).agg(
        F.floor(F.log2(F.count("*") / cell_size)).cast("int").alias("cell_bits")
    )
    skewed_buckets = scratch.materialize(bucket_cell_bits.filter("cell_bits > 0"))
    max_cell_bits = skewed_buckets.agg(F.max("cell_bits")).first()[0] or 0
    skewed_buckets = broadcast_if_small(skewed_buckets)

    tile = F.floor(
        F.row_number().over(Window.partitionBy(*cell_key).orderBy("fingerprint"))
        / _TILE_SIZE
    )
    tiled = (
        entries.join(skewed_buckets, bucket_key, "left")
        .withColumn("cell", _cell_id())
        .withColumn("tile", tile)
    )
    lookup_table = tiled.groupBy(*cell_key, "tile").agg(
        F.collect_list("fingerprint").alias("matches")
    )

    flip_masks = F.array(
        *(
            F.lit(np.array(segment.ball(), np.uint64).view(np.int64))
            for segment in segments
        )
    )
    flipped = entries.withColumn("flip", F.explode(F.get(flip_masks, "segment")))
    # Hamming distance is symmetric, so only probe from the higher bucket, or the higher cell within a bucket.
    probes = flipped.filter("value ^ flip <= value").withColumn(
        "value", F.expr("value ^ flip")
    )
    probes = probes.join(skewed_buckets, bucket_key, "left").withColumn(
        "cell", _cell_id()
    )
    probes = probes.withColumn(
        "step", F.explode(_cell_probe_masks(max_cell_bits, max_distance))
    )
    probes = probes.filter(
        f"bit_count(flip) + bit_count(step) <= {max_distance} AND (flip != 0 OR cell ^ step <= cell)"
    )
    probes = probes.selectExpr("fingerprint", *bucket_key, "cell ^ step AS cell")
    return join_dimension(probes, lookup_table, cell_key, "inner").select(
        "fingerprint", "matches"
    )


def _cell_id() -> Column:
    """XOR-fold ``rest`` to ``cell_bits`` bits. Each bit maps to one output bit, so Hamming distance never grows."""
    shifts = f"sequence(0, {BITS - 1}, cell_bits)"
    folded = f"aggregate({shifts}, 0L, (folded, shift) -> folded ^ shiftrightunsigned(rest, shift))"
    return F.expr(f"nvl({folded} & (shiftleft(1L, cell_bits) - 1), 0L)")


def _cell_probe_masks(max_cell_bits: int, radius: int) -> Column:
    """Return the XOR masks that flip at most ``radius`` of a row's ``cell_bits``.

    The masks are sorted, so those for any smaller bit width form a prefix of the list.
    """
    masks = sorted(Segment(0, max_cell_bits, radius).ball())
    mask_counts = F.lit(
        [bisect_left(masks, 1 << bits) for bits in range(max_cell_bits + 1)]
    )
    return F.slice(
        F.lit(np.array(masks)), 1, F.get(mask_counts, F.zeroifnull("cell_bits"))
    )


def _low_bits_mask(width: int) -> int:
    return (1 << width) - 1 if width < BITS else -1


def _verify_matches(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    forest = empty_forest = np.empty((2, 0), np.int64)
    for batch in batches:
        probes = np.repeat(
            batch["fingerprint"].to_numpy(), batch["matches"].value_lengths().to_numpy()
        )
        candidates = batch["matches"].flatten().to_numpy()
        distances = np.bitwise_count((probes ^ candidates).view(np.uint64))
        is_match = (distances > 0) & (distances <= max_distance)
        forest = _spanning_forest(
            np.concatenate([forest, [probes[is_match], candidates[is_match]]], axis=1)
        )
        if forest.shape[1] > _FOREST_EDGE_LIMIT:
            yield pa.record_batch(list(forest), names=["high", "low"])
            forest = empty_forest
    yield pa.record_batch(list(forest), names=["high", "low"])


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return np.stack([nodes[is_non_root], nodes[roots[is_non_root]]])
