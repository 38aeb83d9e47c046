"""Vectorised NumPy operations on batches of texts, avoiding per-word and per-byte Python loops.

A ragged array is a flat array and its `offsets`: row i is `values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for a slice's temporary arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19

# The SplitMix64 increment and multipliers (all odd).
GOLDEN, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of `batches` with about `slice_bytes` bytes of `text` each, never splitting a row."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // slice_bytes
        )
        for start, end in pairwise(
            [*np.flatnonzero(differs_from_previous(slice_ids)), batch.num_rows]
        ):
            yield batch.slice(start, end - start)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Convert `batches` to dicts one row at a time, for tables with very large rows."""
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(batch.num_rows)
    )


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous one. The first element is always True."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array as float64. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    has_values = np.diff(offsets) > 0
    sums[has_values] = np.add.reduceat(
        values, offsets[:-1][has_values], dtype=np.float64
    )
    return sums


def distinct_per_row(
    values: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values as a ragged array. Values must lie in [0, 2**32)."""
    packed_keys = np.sort(row_indices << 32 | values)
    packed_keys = packed_keys[differs_from_previous(packed_keys)]
    return packed_keys & 0xFFFFFFFF, np.searchsorted(
        packed_keys, np.arange(n_rows + 1) << 32
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    list_array: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list array to a ragged array."""
    return pc.list_flatten(list_array).to_numpy(), lengths_to_offsets(
        pc.list_value_length(list_array).to_numpy()
    )


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of each text's bytes as a ragged array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged byte array to an Arrow binary array. Inverse of `to_utf8_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ values >> 30) * _FIRST_FACTOR
    values = (values ^ values >> 27) * _SECOND_FACTOR
    return values ^ values >> 31


def find_runs(offsets: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of True values in `mask`. Runs never cross row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return starts, np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of `data`. Spans must be non-empty."""
    # Read spans in 8-byte blocks through a strided view with an overlapping uint64 at every byte offset.
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = (
        mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra_blocks)
    byte_offsets = 8 * concat_ranges(np.ones_like(long_spans), n_extra_blocks)
    extra_blocks = (
        blocks[starts[span_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    np.add.at(
        hashes, span_ids, mix64(mix64(extra_blocks) + byte_offsets.view(np.uint64))
    )
    return mix64(hashes)


def hash_runs(
    data: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array with the 64-bit hash of each run of bytes selected by `mask` in each row of `data`."""
    starts, lengths = find_runs(offsets, mask)
    return hash_spans(data, starts, lengths), np.searchsorted(starts, offsets)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word hashes as a ragged array, after lowercasing A-Z and splitting on ASCII whitespace."""
    data, offsets = to_utf8_bytes(pc.ascii_lower(texts))
    return hash_runs(data, offsets, ~is_whitespace(data))
