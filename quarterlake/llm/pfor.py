"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are split into blocks of 128. Each block subtracts its minimum and bit-packs the differences at the width
needed for a given percentile of them. The overflowing high bits of larger values are stored in an exception list.

    minimum u32 | width u8 | exceptions u8 | bytes per exception u8 | 128 x width bits | positions | high parts

Numbers are little-endian. Packed bits are stored as bit planes, least significant first. A partial final block is
padded with its last value. Blocks vary in size, so random access uses an index of their start offsets.
"""

from __future__ import annotations

import math

import numpy as np

from quarterlake.llm.batches import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128
PLANE_BYTES = BLOCK_SIZE // 8
VALUE_DTYPE = np.dtype("<u4")
HEADER_DTYPE = np.dtype(
    [
        ("minimum", VALUE_DTYPE),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty array, returning the encoded bytes and the size of each block."""
    blocks = np.pad(
        values.astype(VALUE_DTYPE, copy=False), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    ordered = np.sort(blocks, axis=1)
    headers = np.zeros(len(blocks), HEADER_DTYPE)
    headers["minimum"] = ordered[:, 0]
    headers["width"] = _bit_length(
        ordered[:, max(math.ceil(percentile * BLOCK_SIZE), 1) - 1] - ordered[:, 0]
    )

    differences = blocks - ordered[:, :1]
    high_parts = differences >> headers["width"][:, None]
    block_idx, positions = np.nonzero(high_parts)
    headers["exceptions"] = np.bincount(block_idx, minlength=len(blocks))
    headers["exception_bytes"] = (_bit_length(high_parts.max(axis=1)) + 7) // 8

    packed_size, position_size, high_size = _section_sizes(headers)
    sizes = HEADER_DTYPE.itemsize + packed_size + position_size + high_size
    bounds = lengths_to_offsets(sizes)
    header_idx, packed_idx, position_idx, high_idx = _section_byte_indices(
        headers, bounds[:-1]
    )
    data = np.empty(bounds[-1], np.uint8)
    data[header_idx] = headers.view(np.uint8)

    planes = np.empty((len(blocks), int(headers["width"].max()), PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits(
            differences & (1 << bit) != 0, bitorder="little"
        ).reshape(-1, PLANE_BYTES)
    data[packed_idx] = planes[_prefix_mask(headers["width"], planes.shape[1])].ravel()

    high_bytes = (
        high_parts[block_idx, positions]
        .view(np.uint8)
        .reshape(-1, VALUE_DTYPE.itemsize)
    )
    data[position_idx] = positions
    data[high_idx] = high_bytes[
        _prefix_mask(headers["exception_bytes"][block_idx], VALUE_DTYPE.itemsize)
    ]
    return data, sizes


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode one or more blocks at byte offsets ``starts`` in ``data``, returning 128 values per block."""
    headers = data[
        concat_ranges(starts, np.full(len(starts), HEADER_DTYPE.itemsize))
    ].view(HEADER_DTYPE)
    _, packed_idx, position_idx, high_idx = _section_byte_indices(headers, starts)

    planes = np.zeros((len(starts), int(headers["width"].max()), PLANE_BYTES), np.uint8)
    planes[_prefix_mask(headers["width"], planes.shape[1])] = data[packed_idx].reshape(
        -1, PLANE_BYTES
    )
    differences = np.zeros((len(starts), BLOCK_SIZE), VALUE_DTYPE)
    for bit in reversed(range(planes.shape[1])):
        differences <<= 1
        differences |= np.unpackbits(planes[:, bit].ravel(), bitorder="little").reshape(
            -1, BLOCK_SIZE
        )

    block_idx = np.repeat(np.arange(len(starts)), headers["exceptions"])
    high_bytes = np.zeros((len(block_idx), VALUE_DTYPE.itemsize), np.uint8)
    high_bytes[
        _prefix_mask(headers["exception_bytes"][block_idx], VALUE_DTYPE.itemsize)
    ] = data[high_idx]
    differences[block_idx, data[position_idx]] |= (
        high_bytes.view(VALUE_DTYPE).ravel() << headers["width"][block_idx]
    )
    return (differences + headers["minimum"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _prefix_mask(counts: np.ndarray, n_columns: int) -> np.ndarray:
    """Return a mask selecting the first ``counts[row]`` columns of each row."""
    return np.arange(n_columns) < counts[:, None]


def _section_sizes(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    exceptions = headers["exceptions"].astype(np.int64)
    return (
        headers["width"].astype(np.int64) * PLANE_BYTES,
        exceptions,
        exceptions * headers["exception_bytes"],
    )


def _section_byte_indices(headers: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Return the byte indices of all headers, packed bits, exception positions and high parts."""
    sections = []
    for sizes in (
        np.full(len(starts), HEADER_DTYPE.itemsize),
        *_section_sizes(headers),
    ):
        sections.append(concat_ranges(starts, sizes))
        starts = starts + sizes
    return sections
