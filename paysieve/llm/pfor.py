"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores 256 values as deltas from the block minimum. All numbers are little-endian.

    header      the minimum, the bit width, the exception count, and the byte length of each exception's high part
    low bits    the lowest `width` bits of every delta
    exceptions  for each delta that exceeds the bit width, a one-byte index followed by its high part
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from paysieve.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

BLOCK_SIZE = 256
HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def pack(values: np.ndarray, percentile: float) -> Ragged:
    """Encode values as blocks of bytes, each using the smallest bit width that fits `percentile` percent of its deltas.

    A partial final block is padded with its last value.
    """
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    headers = np.zeros(len(blocks), HEADER)
    headers["minimum"] = blocks.min(axis=1)
    deltas = blocks - headers["minimum"][:, None]
    rank = int(np.ceil(BLOCK_SIZE * percentile / 100)) - 1
    headers["width"] = _bit_length(np.partition(deltas, rank, axis=1)[:, rank])
    high_parts = deltas >> headers["width"][:, None]
    block_indices, value_indices = np.nonzero(high_parts)
    headers["exceptions"] = np.bincount(block_indices, minlength=len(blocks))
    headers["high_bytes"] = (_bit_length(high_parts.max(axis=1)) + 7) // 8

    starts = lengths_to_offsets(
        _size_before_exceptions(headers)
        + headers["exceptions"] * _exception_size(headers)
    )
    data = np.zeros(starts[-1], np.uint8)
    data[starts[:-1, None] + np.arange(HEADER.itemsize)] = headers.view(
        np.uint8
    ).reshape(-1, HEADER.itemsize)
    for width, group in _group_blocks_by_width(headers):
        bits = np.unpackbits(deltas[group].view(np.uint8), bitorder="little").reshape(
            -1, 32
        )
        low_bits = np.packbits(bits[:, :width], bitorder="little").reshape(
            len(group), -1
        )
        sliding_window_view(data, low_bits.shape[1], writeable=True)[
            starts[group] + HEADER.itemsize
        ] = low_bits
    _, positions = _exception_positions(headers, starts[:-1])
    data[positions] = value_indices
    high_parts = high_parts[block_indices, value_indices]
    for byte in range(4):
        has_byte = headers["high_bytes"][block_indices] > byte
        data[positions[has_byte] + 1 + byte] = high_parts[has_byte] >> 8 * byte & 0xFF
    return Ragged(data, starts)


def unpack(blocks: Ragged) -> np.ndarray:
    """Decode blocks into a flat array of values, including any padding."""
    data, starts = blocks.values, blocks.offsets[:-1]
    headers = data[starts[:, None] + np.arange(HEADER.itemsize)].ravel().view(HEADER)
    deltas = np.zeros((blocks.size, BLOCK_SIZE), "<u4")
    for width, group in _group_blocks_by_width(headers):
        low_bits = sliding_window_view(data, BLOCK_SIZE // 8 * width)[
            starts[group] + HEADER.itemsize
        ]
        bits = np.zeros((len(group) * BLOCK_SIZE, 32), np.uint8)
        bits[:, :width] = np.unpackbits(low_bits, bitorder="little").reshape(-1, width)
        deltas[group] = (
            np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK_SIZE)
        )
    block_indices, positions = _exception_positions(headers, starts)
    high_parts = np.zeros(len(positions), np.uint32)
    for byte in range(4):
        has_byte = headers["high_bytes"][block_indices] > byte
        high_parts[has_byte] |= (
            data[positions[has_byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    deltas[block_indices, data[positions]] |= (
        high_parts << headers["width"][block_indices]
    )
    return (deltas + headers["minimum"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _group_blocks_by_width(headers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each nonzero bit width and the indices of the blocks that use it."""
    for width in np.unique(headers["width"]).tolist():
        if width:
            yield width, np.flatnonzero(headers["width"] == width)


def _size_before_exceptions(headers: np.ndarray) -> np.ndarray:
    return HEADER.itemsize + BLOCK_SIZE // 8 * headers["width"].astype(np.int64)


def _exception_size(headers: np.ndarray) -> np.ndarray:
    return 1 + headers["high_bytes"].astype(np.int64)


def _exception_positions(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of each exception."""
    counts = headers["exceptions"]
    block_indices = np.repeat(np.arange(len(headers)), counts)
    relative_offsets = (
        concat_ranges(np.zeros_like(starts), counts)
        * _exception_size(headers)[block_indices]
    )
    return (
        block_indices,
        (starts + _size_before_exceptions(headers))[block_indices] + relative_offsets,
    )
