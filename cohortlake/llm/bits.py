"""Utilities shared by both SimHash operators: 64-bit fingerprint computation and blocking masks."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, lower, lpad

from cohortlake.llm.words import RaggedArray

# Row b maps each bit of byte b, least significant first, to +1 if set and -1 otherwise.
_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    * 2.0
    - 1
)

_MAX_MASKS = 128


def compute_simhash(
    hashes: RaggedArray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Compute a signed 64-bit SimHash per row, setting each bit that is set in a weighted majority of its hashes.

    Integer weights are summed exactly, so the result is order-independent. A row with no hashes returns 0.
    """
    num_rows = len(hashes.lengths)
    bin_offsets = hashes.owners * 256
    hash_bytes = hashes.values.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
    bit_sums = [
        np.bincount(
            bin_offsets + hash_bytes[:, byte_index], weights, num_rows * 256
        ).reshape(num_rows, 256)
        @ _SIGNS
        for byte_index in range(8)
    ]
    return (
        np.packbits(np.hstack(bit_sums) > 0, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def build_block_masks(radius: int, key_bits: int) -> list[int]:
    """Build signed 64-bit masks so that fingerprints within Hamming distance ``radius`` match under at least one.

    The bits are split into ``radius + k`` blocks. At most ``radius`` blocks can differ, so at least ``k`` match, and
    each combination of ``k`` blocks gets a mask. ``k`` is the smallest value that gives each mask ``key_bits`` bits,
    or the largest that needs at most 128 masks. Returns a single zero mask if blocking would not save comparisons.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be between 0 and 63 bits")
    mask_bits: list[list[int]] = [[]]
    for num_matching in range(1, 65 - radius):
        blocks = [
            block.tolist()
            for block in np.array_split(np.arange(64), radius + num_matching)
        ]
        combinations = list(
            itertools.islice(
                itertools.combinations(blocks, num_matching), _MAX_MASKS + 1
            )
        )
        if min(map(len, mask_bits)) >= key_bits or len(combinations) > _MAX_MASKS:
            break
        mask_bits = [
            list(itertools.chain(*combination))[:key_bits]
            for combination in combinations
        ]
    if sum(0.5 ** len(bits) for bits in mask_bits) >= 1:
        return [0]
    masks = dict.fromkeys(sum(1 << bit for bit in bits) for bits in mask_bits)
    return np.array(list(masks), np.uint64).view(np.int64).tolist()


def apply_masks(fingerprint_col: str, masks: list[int]) -> Column:
    """Return an array column with the bitwise AND of the fingerprint and each mask."""
    return array(
        *(col(fingerprint_col).bitwiseAND(lit(mask).cast("long")) for mask in masks)
    )


def to_hex(fingerprint_col: Column | str) -> Column:
    """Format the unsigned fingerprint as 16 lowercase hexadecimal digits."""
    return lpad(lower(F.hex(fingerprint_col)), 16, "0")
