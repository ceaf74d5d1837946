"""NumPy routines for duplicate substring detection: minimizer anchors and suffix sorting by bucket-pointer refinement."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from orderloom.llm.arrays import concat_ranges

# Length of the q-grams used for the initial buckets, chosen to fill one machine word.
Q = 8

_BLOCK_BYTES = 1 << 16
_MAX_RUN = 1024
_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes using bucket-pointer refinement (Schürmann and Stoye, 2007).

    Returns, for each suffix, the start index of its bucket in the suffix array. Two suffixes of at least
    ``depth`` bytes share a pointer if and only if their first ``depth`` bytes are equal.

    Suffixes are first bucketed by q-gram. Members of a bucket share a prefix, so the bucket is refined by
    sorting on the pointers of the suffixes that follow that prefix. The updated pointers become the sort keys
    of the next pass, doubling the sorted prefix length. Singleton buckets need no further refinement.
    """
    padded = np.concatenate([data, np.zeros(Q - 1, np.uint8)])
    pointers = np.full(len(data) + depth, -1, np.int64)
    pointers[: len(data)] = 0
    unsorted = _refine_buckets(pointers, np.arange(len(data)), _q_grams(padded))
    for offset in _doubling_offsets(Q, depth):
        unsorted = _refine_buckets(
            pointers,
            unsorted,
            pointers[unsorted] * (len(data) + 1) + pointers[unsorted + offset],
        )
    return pointers[: len(data)]


def _refine_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Split complete buckets by ``keys``, update ``pointers`` in place, and return suffixes that still share a bucket."""
    order = np.argsort(keys)
    suffixes, positions = suffixes[order], np.arange(len(suffixes))
    old_pointers = pointers[suffixes]
    is_bucket_start = changes(keys[order])
    new_starts, old_starts = (
        np.maximum.accumulate(positions * mask)
        for mask in (is_bucket_start, changes(old_pointers))
    )
    pointers[suffixes] = old_pointers + new_starts - old_starts
    return suffixes[~(is_bucket_start & np.roll(is_bucket_start, -1))]


def anchor_runs(
    data: np.ndarray, bounds: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Group each text's sliding windows of ``window`` bytes into consecutive runs with the same anchor.

    A window's anchor is its minimizer, the minimum hash of its ``gram``-byte substrings, so equal windows have
    equal anchors at any position. Returns each run's anchor, text index, offset in that text and window count.
    """
    blocks = [(np.empty(0, np.int64),) * 4]
    for block_start in range(0, len(data) - window + 1, _BLOCK_BYTES):
        hashes = _gram_hashes(
            data[block_start : block_start + _BLOCK_BYTES + window - 1], gram
        )
        anchors = _sliding_minima(hashes, window - gram + 1)
        text_starts = bounds[
            slice(*np.searchsorted(bounds, [block_start, block_start + len(anchors)]))
        ]
        starts = block_start + _run_starts(hashes, anchors, text_starts - block_start)
        text_indices = np.searchsorted(bounds, starts, side="right") - 1
        ends = np.minimum(
            np.append(starts[1:], block_start + len(anchors)),
            bounds[text_indices + 1] - window + 1,
        )
        runs = (
            anchors[starts - block_start].view(np.int64),
            text_indices,
            starts - bounds[text_indices],
            ends - starts,
        )
        blocks.append(tuple(column[ends > starts] for column in runs))
    return tuple(map(np.concatenate, zip(*blocks)))


def _run_starts(
    hashes: np.ndarray, anchors: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    """Return the run start offsets. A run starts at every anchor change and every text boundary.

    In periodic text the same anchor keeps recurring. Such a run is split at the first recurrence, so that the
    anchor is detected as a duplicate, and then every ``_MAX_RUN`` windows.
    """
    is_run_start = changes(anchors)
    is_run_start[text_starts] = True
    recurrences = (
        np.flatnonzero((hashes[: len(anchors) - 1] == anchors[1:]) & ~is_run_start[1:])
        + 1
    )
    is_run_start[
        recurrences[changes(np.searchsorted(np.flatnonzero(is_run_start), recurrences))]
    ] = True
    starts = np.flatnonzero(is_run_start)
    chunk_counts = -(-np.diff(starts, append=len(anchors)) // _MAX_RUN)
    return np.repeat(starts, chunk_counts) + _MAX_RUN * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    hashes = _mix_bits(_q_grams(data))
    for offset in _doubling_offsets(Q, gram):
        hashes = _mix_bits(hashes[:-offset] * _MULTIPLIERS[0] + hashes[offset:])
    return hashes


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    for offset in _doubling_offsets(1, window_size):
        values = np.minimum(values[:-offset], values[offset:])
    return values


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value and every value that differs from the previous one."""
    is_changed = np.ones(len(values), bool)
    is_changed[1:] = values[1:] != values[:-1]
    return is_changed


def _doubling_offsets(span_length: int, target_length: int) -> Iterator[int]:
    """Yield offsets that repeatedly double a span, capping the last so the span is exactly ``target_length`` long."""
    while span_length < target_length:
        offset = min(span_length, target_length - span_length)
        yield offset
        span_length += offset


def _q_grams(data: np.ndarray) -> np.ndarray:
    return np.ndarray(len(data) - Q + 1, ">u8", data, strides=1).astype(np.uint64)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values ^= values >> np.uint64(32)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(29)
    return values
