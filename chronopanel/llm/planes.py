"""Bit-plane and byte-plane compression for blocks of token ids.

A plane holds the same bit or byte of every id in a block. High-order planes are nearly constant and low-order planes
nearly random, so they compress best separately. Leading all-zero planes are omitted.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard


def compress_block(
    ids: np.ndarray, plane_bits: int, compressor: zstandard.ZstdCompressor
) -> list[bytes]:
    """Compress uint32 `ids` into one zstandard frame per 1-bit or 8-bit plane, least significant plane first."""
    shifts = np.arange(0, int(ids.max()).bit_length(), plane_bits, dtype=np.uint32)
    planes = (ids >> shifts[:, None]).astype(np.uint8)
    return [
        compressor.compress(plane)
        for plane in (planes if plane_bits == 8 else np.packbits(planes & 1, axis=1))
    ]


def decompress_block(
    frames: Sequence[bytes],
    n_ids: int,
    plane_bits: int,
    decompressor: zstandard.ZstdDecompressor,
) -> np.ndarray:
    """Restore the token ids from frames produced by `compress_block`."""
    ids = np.zeros(n_ids, "<u4")
    for plane_index, frame in enumerate(frames):
        plane = np.frombuffer(decompressor.decompress(frame), np.uint8)
        ids |= (plane if plane_bits == 8 else np.unpackbits(plane, count=n_ids)).astype(
            "<u4"
        ) << plane_index * plane_bits
    return ids
