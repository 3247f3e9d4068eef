"""Compact binary encodings for unsigned integer lists, to avoid shuffling eight bytes per value."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard

from cohortlake.llm.words import (
    RaggedArray,
    arrow_to_bytes,
    bytes_to_arrow,
    lengths_to_offsets,
)


def pack(lists: RaggedArray) -> pa.Array:
    """Encode each list as base-128 varints."""
    values = lists.values.astype(np.uint64)
    widths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << shift
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = (values.astype(np.uint8) & 127) | (
            has_more.view(np.uint8) << 7
        )
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return bytes_to_arrow(data, byte_offsets[lists.offsets], pa.binary())


def unpack(cells: pa.ChunkedArray) -> RaggedArray:
    """Decode lists encoded by ``pack``."""
    data, offsets = arrow_to_bytes(cells.cast(pa.binary()).combine_chunks())
    end_positions = np.flatnonzero(data < 128)
    widths = np.diff(end_positions, prepend=-1).astype(np.uint8)
    values = data[end_positions].astype(np.uint64)
    for offset_from_end in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > offset_from_end)
        values[pending] = (values[pending] << 7) | (
            data[end_positions[pending] - offset_from_end] & 127
        )
    return RaggedArray(values, np.searchsorted(end_positions, offsets))


def pack_ascending(lists: RaggedArray) -> pa.Array:
    """Delta-encode each ascending list and pack it as varints."""
    deltas = np.diff(lists.values, prepend=np.uint64(0))
    list_starts = lists.offsets[:-1][lists.lengths > 0]
    deltas[list_starts] = lists.values[list_starts]
    return pack(RaggedArray(deltas, lists.offsets))


def unpack_ascending(cells: pa.ChunkedArray) -> RaggedArray:
    """Decode lists encoded by ``pack_ascending``."""
    deltas = unpack(cells)
    prefix_sums = np.cumulative_sum(deltas.values, include_initial=True)
    return RaggedArray(
        prefix_sums[1:] - np.repeat(prefix_sums[deltas.offsets[:-1]], deltas.lengths),
        deltas.offsets,
    )


def compress(values: np.ndarray) -> bytes:
    """Compress an array of 32-bit integers with Zstandard after splitting it into byte planes."""
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def decompress(data: bytes | pa.Buffer) -> np.ndarray:
    """Decode an array encoded by ``compress``."""
    byte_planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.frombuffer(byte_planes.T.tobytes(), "<u4")
