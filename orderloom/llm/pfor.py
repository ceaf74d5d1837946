"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block encodes 128 values as deltas from the block minimum. All fields are little-endian:

    minimum     4 bytes
    width       1 byte: bit width of the delta at the chosen percentile
    exceptions  1 byte: number of deltas that do not fit in ``width`` bits
    high_bytes  1 byte: bytes needed for the largest exception's bits above ``width``
    16 * width bytes: the low ``width`` bits of every delta
    per exception: 1 byte for its position in the block, and ``high_bytes`` for its high bits
"""

from __future__ import annotations

import math

import numpy as np

from orderloom.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128
HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def pack(values: np.ndarray, percentile: float = 95) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and the block boundary offsets. The last block is padded with the last value."""
    blocks = (
        np.append(values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE))
        .astype("<u4")
        .reshape(-1, BLOCK_SIZE)
    )
    sorted_blocks = np.sort(blocks, axis=1)
    minima = sorted_blocks[:, 0]
    widths = _bit_lengths(
        sorted_blocks[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1] - minima
    )
    deltas = blocks - minima[:, None]
    exception_blocks, exception_positions = np.nonzero(
        deltas > ((1 << widths) - 1).astype(np.uint32)[:, None]
    )

    headers = np.empty(len(blocks), HEADER)
    headers["minimum"], headers["width"] = minima, widths
    headers["exceptions"] = np.bincount(exception_blocks, minlength=len(blocks))
    headers["high_bytes"] = (
        _bit_lengths(sorted_blocks[:, -1] - minima) - widths + 7
    ) // 8
    exception_bytes = headers["exceptions"].astype(np.int64) * (
        1 + headers["high_bytes"]
    )
    offsets = lengths_to_offsets(
        HEADER.itemsize + BLOCK_SIZE // 8 * widths + exception_bytes
    )
    starts = offsets[:-1]

    data = np.empty(offsets[-1], np.uint8)
    data[_header_offsets(starts)] = headers.view(np.uint8)
    for width, block_ids, body_offsets in _body_offsets_by_width(headers, starts):
        bits = np.unpackbits(
            deltas[block_ids].view(np.uint8).reshape(-1, 4),
            axis=1,
            count=width,
            bitorder="little",
        )
        data[body_offsets] = np.packbits(bits, bitorder="little")
    exception_offsets = _exception_offsets(headers, starts)
    high_bits = (
        deltas[exception_blocks, exception_positions] >> widths[exception_blocks]
    )
    data[exception_offsets] = exception_positions
    for byte in range(4):
        is_stored = headers["high_bytes"][exception_blocks] > byte
        data[exception_offsets[is_stored] + 1 + byte] = (
            high_bits[is_stored] >> 8 * byte & 0xFF
        )
    return data, offsets


def unpack(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the byte offsets in ``starts``."""
    headers = data[_header_offsets(starts)].view(HEADER)
    blocks = np.zeros((len(starts), BLOCK_SIZE), "<u4")
    for width, block_ids, body_offsets in _body_offsets_by_width(headers, starts):
        bits = np.zeros((len(block_ids) * BLOCK_SIZE, 32), np.uint8)
        bits[:, :width] = np.unpackbits(data[body_offsets], bitorder="little").reshape(
            -1, width
        )
        blocks[block_ids] = (
            np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK_SIZE)
        )
    exception_offsets = _exception_offsets(headers, starts)
    exception_blocks = np.repeat(np.arange(len(starts)), headers["exceptions"])
    high_bits = np.zeros(len(exception_offsets), np.uint32)
    for byte in range(4):
        is_stored = headers["high_bytes"][exception_blocks] > byte
        high_bits[is_stored] |= (
            data[exception_offsets[is_stored] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    blocks[exception_blocks, data[exception_offsets]] |= (
        high_bits << headers["width"][exception_blocks]
    )
    return (blocks + headers["minimum"][:, None]).ravel()


def _header_offsets(starts: np.ndarray) -> np.ndarray:
    return (starts[:, None] + np.arange(HEADER.itemsize)).ravel()


def _body_offsets_by_width(
    headers: np.ndarray, starts: np.ndarray
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return each nonzero bit width with the indices of its blocks and the byte offsets of their packed bits."""
    groups = [
        (width, np.flatnonzero(headers["width"] == width))
        for width in np.unique(headers["width"]).tolist()
    ]
    return [
        (
            width,
            block_ids,
            (
                starts[block_ids, None]
                + HEADER.itemsize
                + np.arange(BLOCK_SIZE // 8 * width)
            ).ravel(),
        )
        for width, block_ids in groups
        if width
    ]


def _exception_offsets(headers: np.ndarray, starts: np.ndarray) -> np.ndarray:
    counts = headers["exceptions"].astype(np.int64)
    list_starts = (
        starts + HEADER.itemsize + BLOCK_SIZE // 8 * headers["width"].astype(np.int64)
    )
    entry_bytes = np.repeat(1 + headers["high_bytes"], counts)
    return np.repeat(list_starts, counts) + entry_bytes * concat_ranges(
        np.zeros_like(counts), counts
    )


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)
