"""Exact substring deduplication with a suffix array built in independent shards.

A global suffix array is several times the size of the corpus, and refining it needs random access to all of
it. But suffixes only need to be sorted up to the window length, and equal windows have the same anchor
(see ``suffixes.anchor_runs``). Suffixes are therefore partitioned by anchor, together with their text:

1. A window with a unique anchor needs no sorting. The others are duplicate candidates.
2. Runs of candidates are extracted as passages. Passages are deduplicated before the shuffle, keeping the
   earliest, and those with a skewed anchor are repartitioned by longer anchors.
3. Each task sorts the suffixes of its passages by bucket-pointer refinement. The earliest window in each
   final bucket is a first occurrence.
4. All other candidates are duplicates, and the bytes they cover are removed.

Hashes are only used for partitioning. Window equality is always decided by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    lengths_to_offsets,
    flatten_binary_array,
    chunk_ranges,
    concat_ranges,
    split_batches,
)
from orderloom.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    broadcast_if_small,
    row_key,
    text_bytes,
    working_space,
)
from orderloom.llm.suffixes import Q, anchor_runs, bucket_pointers, changes
from orderloom.operators.keyed import join_dimension
from orderloom.session import ScratchSpace, materialize, get_parallelism

Batches = Iterable[pa.RecordBatch]

# Anchor lengths as percentages of the window length. At 100%, only equal windows are grouped together.
ANCHOR_PERCENTAGES = (32, 64, 88, 100)

_RUN_SCHEMA = f"{ROW_KEY_SCHEMA}, start int, windows int"
_PASSAGE_SCHEMA = f"{ROW_KEY_SCHEMA}, start int, text binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

_SCAN_BYTES = 16 << 20
_CUT_BYTES = 1 << 18
_SORT_BYTES = 1 << 16


def remove_repeats(
    docs: DataFrame, window: int = 100, crowd_bytes: int = 1 << 17
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that also occurs earlier in the corpus.

    Text is compared as UTF-8 bytes, and substrings never span documents. Earlier means in a document with a
    smaller ``doc_id``, or at a lower offset in the same one; occurrences may overlap. Each input row returns its
    ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as ``start`` and exclusive ``end``, and the ``kept``
    bytes. A span may split a multi-byte character; use ``make_valid_utf8`` to convert ``kept`` to valid text.

    Null text is treated as empty and null ids sort last. Rows with the same id and text count as one document
    and get the same result. Different texts with the same id are ordered by hash. Other columns are ignored,
    and empty input returns no rows. ``crowd_bytes`` is the skew threshold: it limits how much text is sorted
    together and does not affect the result.
    """
    if window < Q:
        raise ValueError(f"A window has at least {Q} bytes.")
    gram_sizes = sorted(
        {max(Q, window * percentage // 100) for percentage in ANCHOR_PERCENTAGES}
    )
    texts = docs.select(
        *row_key(), F.col("doc_id").cast("long"), text_bytes().alias("text")
    )
    with working_space(docs.sparkSession) as scratch:
        candidates = scratch.materialize(
            _find_candidate_runs(texts, window, gram_sizes[0])
        )
        candidate_docs = join_dimension(
            texts, _collect_runs_by_document(candidates, "suspects"), ROW_KEY, "inner"
        )
        regions = candidate_docs.mapInArrow(
            partial(_extract_regions, window=window), _PASSAGE_SCHEMA
        )
        passages = _bucket_passages(
            scratch.materialize(_deduplicate_passages(regions)),
            window,
            gram_sizes,
            crowd_bytes,
            scratch,
        )
        shards = passages.repartition(
            get_parallelism(docs.sparkSession), "anchor"
        ).sortWithinPartitions("anchor")
        first_occurrences = shards.mapInArrow(
            partial(_find_first_occurrences, window=window), _RUN_SCHEMA
        )
        runs_by_doc = _collect_runs_by_document(candidates, "suspects").join(
            _collect_runs_by_document(first_occurrences, "originals"), ROW_KEY, "left"
        )
        duplicate_spans = materialize(
            runs_by_doc.mapInArrow(
                partial(_find_duplicate_spans, window=window),
                f"{ROW_KEY_SCHEMA}, cuts array<long>",
            )
        )
    return join_dimension(texts, duplicate_spans, ROW_KEY).mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _find_candidate_runs(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Return the runs of windows that share their anchor with another run."""
    scan = partial(_scan_anchors, window=window, gram=gram)
    runs = texts.mapInArrow(scan, f"{_RUN_SCHEMA}, route long, is_shared boolean")
    flagged_runs = runs.withColumn(
        "is_shared", F.expr("is_shared OR count(*) OVER (PARTITION BY route) > 1")
    )
    return flagged_runs.filter("is_shared").drop("route", "is_shared")


def _scan_anchors(batches: Batches, window: int, gram: int) -> Iterator[pa.RecordBatch]:
    """Yield runs with a ``route`` shuffle key. To avoid skew, all but one run per anchor and batch are salted."""
    for batch in split_batches(batches, "text", _SCAN_BYTES):
        anchors, rows, starts, window_counts = anchor_runs(
            *flatten_binary_array(batch["text"]), window, gram
        )
        _, first_indices, group_ids, sizes = np.unique(
            anchors, return_index=True, return_inverse=True, return_counts=True
        )
        shuffle_keys = anchors + (np.arange(len(anchors)) - first_indices[group_ids])
        yield _build_keyed_batch(
            batch,
            rows,
            starts,
            windows=window_counts.astype(np.int32),
            route=shuffle_keys,
            is_shared=sizes[group_ids] > 1,
        )


def _collect_runs_by_document(runs: DataFrame, output_col: str) -> DataFrame:
    """Collect each document's runs into an array of longs, with the start in the high 32 bits and the end in the low."""
    return runs.groupBy(*ROW_KEY).agg(
        F.expr("collect_set(shiftleft(bigint(start), 32) + start + windows)").alias(
            output_col
        )
    )


def _symmetric_difference_bounds(*run_lists: pa.ListScalar) -> np.ndarray:
    """Return alternating start and end offsets of the maximal window ranges that are in exactly one list."""
    runs = np.concatenate(
        [run_list.values.to_numpy() for run_list in run_lists if run_list.is_valid]
    )
    bounds, counts = np.unique(
        np.concatenate(np.divmod(runs, 1 << 32)), return_counts=True
    )
    return bounds[counts % 2 == 1]


def _extract_regions(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _CUT_BYTES):
        bounds_by_doc = [
            _symmetric_difference_bounds(runs) for runs in batch["suspects"]
        ]
        rows = np.repeat(
            np.arange(len(batch)),
            [len(doc_bounds) // 2 for doc_bounds in bounds_by_doc],
        )
        starts, ends = np.concatenate(bounds_by_doc).reshape(-1, 2).T
        yield _build_keyed_batch(
            batch,
            rows,
            starts,
            text=_slice_texts(batch, rows, starts, ends - starts + window - 1),
        )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    position_cols = [*ROW_KEY, "start"]
    content_cols = [name for name in passages.columns if name not in position_cols]
    return (
        passages.groupBy(*content_cols)
        .agg(F.min(F.struct(*position_cols)).alias("place"))
        .select("place.*", *content_cols)
    )


def _bucket_passages(
    regions: DataFrame,
    window: int,
    gram_sizes: list[int],
    crowd_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return distinct passages keyed by ``anchor``. Equal windows share an anchor, and text per anchor is bounded."""
    bucketed, pending = [], regions
    for gram in gram_sizes:
        extract = partial(_extract_passages, window=window, gram=gram)
        passages = pending.mapInArrow(
            extract, f"{ROW_KEY_SCHEMA}, start int, anchor long, text binary"
        )
        passages = scratch.materialize(_deduplicate_passages(passages))
        sizes = passages.groupBy("anchor").agg(F.sum(F.length("text")).alias("size"))
        skewed_anchors = scratch.materialize(
            sizes.filter(F.col("size") > crowd_bytes).select("anchor")
        )
        if gram == window or skewed_anchors.isEmpty():
            break
        skewed_anchors = broadcast_if_small(skewed_anchors)
        bucketed.append(passages.join(skewed_anchors, "anchor", "left_anti"))
        pending = passages.join(skewed_anchors, "anchor", "left_semi")
    return reduce(DataFrame.unionByName, bucketed, passages)


def _extract_passages(
    batches: Batches, window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _CUT_BYTES):
        runs = anchor_runs(*flatten_binary_array(batch["text"]), window, gram)
        for start, end in chunk_ranges(
            lengths_to_offsets(runs[-1] + window - 1), 4 * _CUT_BYTES
        ):
            anchors, rows, starts, window_counts = (
                column[start:end] for column in runs
            )
            text = _slice_texts(batch, rows, starts, window_counts + window - 1)
            yield _build_keyed_batch(
                batch,
                rows,
                batch["start"].to_numpy()[rows] + starts,
                anchor=anchors,
                text=text,
            )


def _find_first_occurrences(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that are the earliest in their bucket. Passages must be sorted by anchor."""
    for passages in _rebatch_by_anchor(batches):
        passages = passages.sort_by(
            [(name, "ascending") for name in (*ROW_KEY, "start")]
        )
        data, offsets = flatten_binary_array(passages["text"])
        window_starts = concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)
        buckets = bucket_pointers(data, window)[window_starts]
        earliest = np.full(len(data), len(data))
        np.minimum.at(earliest, buckets, window_starts)
        first_occurrences = window_starts[earliest[buckets] == window_starts]
        run_starts = np.flatnonzero(
            changes(first_occurrences - np.arange(len(first_occurrences)))
        )
        rows = np.searchsorted(offsets, first_occurrences[run_starts], side="right") - 1
        starts = (
            passages["start"].to_numpy()[rows]
            + first_occurrences[run_starts]
            - offsets[rows]
        )
        yield _build_keyed_batch(
            passages,
            rows,
            starts,
            windows=np.diff(run_starts, append=len(first_occurrences)).astype(np.int32),
        )


def _rebatch_by_anchor(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Regroup passages into small batches without splitting an anchor across batches."""
    carryover = []
    for batch in batches:
        passages = pa.concat_batches([*carryover, batch])
        anchor_bounds = np.append(
            np.flatnonzero(changes(passages["anchor"].to_numpy())), len(passages)
        )
        byte_offsets = flatten_binary_array(passages["text"])[1][anchor_bounds]
        groups = [
            passages[anchor_bounds[start] : anchor_bounds[end]]
            for start, end in chunk_ranges(byte_offsets, _SORT_BYTES)
        ]
        yield from groups[:-1]
        carryover = groups[-1:]
    yield from carryover


def _find_duplicate_spans(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Yield alternating start and end byte offsets of the duplicate spans, for each document that has any."""
    for batch in batches:
        bounds_by_doc = []
        for candidates, first_occurrences in zip(batch["suspects"], batch["originals"]):
            bounds = _symmetric_difference_bounds(candidates, first_occurrences)
            bounds[1::2] += window - 1
            is_boundary = np.ones(len(bounds), bool)
            is_boundary[1:-1] = np.repeat(bounds[1:-1:2] < bounds[2::2], 2)
            bounds_by_doc.append(bounds[is_boundary])
        result = batch.select(ROW_KEY).append_column(
            "cuts", pa.array(bounds_by_doc, pa.list_(pa.int64()))
        )
        yield result.filter(
            pa.array([len(doc_bounds) > 0 for doc_bounds in bounds_by_doc], pa.bool_())
        )


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", 4 * _CUT_BYTES):
        removed_spans, deduplicated_texts = [], []
        for text, span_bounds in zip(
            batch["text"].to_pylist(), batch["cuts"].to_pylist()
        ):
            bounds = [0, *(span_bounds or []), len(text)]
            removed_spans.append(list(zip(bounds[1::2], bounds[2::2])))
            deduplicated_texts.append(
                b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(flatten_binary_array(batch["text"])[1]),
                "removed": pa.array(
                    removed_spans,
                    pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
                ),
                "kept": pa.array(deduplicated_texts, pa.binary()),
            }
        )


def _slice_texts(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    data, offsets = flatten_binary_array(batch["text"])
    view, starts = memoryview(data), offsets[rows] + starts
    return pa.array(
        [
            bytes(view[start:end])
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ],
        pa.binary(),
    )


def _build_keyed_batch(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, **columns
) -> pa.RecordBatch:
    """Build a batch from the keys of ``batch`` at ``rows``, the document offsets ``starts``, and extra columns."""
    keys = {name: batch[name].take(rows) for name in ROW_KEY}
    return pa.record_batch({**keys, "start": starts.astype(np.int32), **columns})
