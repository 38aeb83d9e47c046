"""Build each document's set of word shingles, globally ordered from rarest to most frequent."""

from __future__ import annotations

import hashlib
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chronopanel.llm import arrays
from chronopanel.llm.corpus import total_text_bytes, select_texts
from chronopanel.llm.corpus_counts import choose_block_count, map_with_corpus_counts

# A shingle's rank packs its frequency class into the high bits, followed by this many bits of its hash.
_HASH_BITS = 57
_TOP_CLASS = (1 << 63 - _HASH_BITS) - 1

PARITY_WORDS = 4


def build_ranked_shingle_sets(
    docs: DataFrame, width: int, min_shared_percent: int, block_bytes: int
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `ranks`, `signature`, `parities`, `bitmap` and `typicality`.

    `ranks` holds the sorted global ranks of the shingles that may also occur in another row. The remaining shingles
    would sort first and cannot contribute to any overlap. A row that shares less than `min_shared_percent` of its
    shingles has no ranks and a null signature. Identical sets have identical signatures. Each rank toggles one bit of
    `parities`, so the Hamming distance between two rows is a lower bound on the number of ranks in which they differ.
    `bitmap` works the same way, with two to four bits per rank and a power-of-two word count. `typicality` is the mean
    frequency class of the set, which is highest for the original document among its edited copies.
    """
    texts = select_texts(docs)
    n_bytes = total_text_bytes(texts)
    # Frequencies are keyed by truncated hashes. A collision only moves both shingles later in the order.
    key_bits = min(n_bytes.bit_length() + 8, _HASH_BITS)
    return map_with_corpus_counts(
        texts,
        choose_block_count(docs.sparkSession, n_bytes, block_bytes),
        key_bits,
        [partial(_count_document_frequencies, width=width, key_bits=key_bits)],
        partial(
            _rank_sets,
            width=width,
            key_bits=key_bits,
            min_shared_percent=min_shared_percent,
        ),
        "doc_id bigint, n_shingles bigint, ranks array<bigint>, signature binary, parities array<bigint>, "
        "bitmap array<bigint>, typicality double",
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the count per text. A non-empty text under `width` words is one padded shingle."""
    word_hashes, offsets = arrays.hash_words(texts)
    n_words = np.diff(offsets)
    starts = offsets[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(word_hashes) + width * (len(texts) + 1), np.uint64)
    padded[arrays.concat_ranges(starts, n_words)] = word_hashes
    hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        hashes = hashes * arrays.GOLDEN + padded[shift : shift + len(hashes)]
    counts = np.maximum(n_words - width + 1, n_words > 0)
    return (
        arrays.mix64(hashes[arrays.concat_ranges(starts, counts)]) >> 64 - _HASH_BITS
    ).view(np.int64), counts


def _sets(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingle hashes and a ragged array of each row's indices into them."""
    hashes, counts = zip(
        *(
            _hash_shingles(batch["text"], width)
            for batch in arrays.slice_text_batches(rows.to_batches())
        )
    )
    distinct, inverse = np.unique(np.concatenate(hashes), return_inverse=True)
    row_indices = np.repeat(np.arange(rows.num_rows), np.concatenate(counts))
    return distinct, *arrays.distinct_per_row(inverse, row_indices, rows.num_rows)


def _count_document_frequencies(
    rows: pa.Table, width: int, key_bits: int
) -> np.ndarray:
    distinct, shingle_indices, _ = _sets(rows, width)
    keys = distinct >> _HASH_BITS - key_bits
    is_new_key = arrays.differs_from_previous(keys)
    return np.stack(
        [keys[is_new_key], np.bincount((np.cumsum(is_new_key) - 1)[shingle_indices])]
    )


def _build_parity_bitmaps(
    ranks: np.ndarray, offsets: np.ndarray, n_words: np.ndarray
) -> pa.ListArray:
    """Build a bitmap of `n_words` 64-bit words per row, where each rank toggles the bit at rank modulo bitmap size."""
    row_indices = arrays.offsets_to_row_indices(offsets)
    word_offsets = arrays.lengths_to_offsets(n_words)
    toggle_counts = np.zeros(64 * word_offsets[-1], np.uint8)
    np.add.at(
        toggle_counts,
        64 * word_offsets[row_indices] + ranks % (64 * n_words[row_indices]),
        np.uint8(1),
    )
    return arrays.to_list_array(
        np.packbits(toggle_counts & 1).view(np.int64), word_offsets
    )


def _rank_sets(
    rows: pa.Table,
    holders: np.ndarray,
    width: int,
    key_bits: int,
    min_shared_percent: int,
) -> pa.Table:
    distinct, shingle_indices, offsets = _sets(rows, width)
    frequencies = holders[0][
        np.cumsum(arrays.differs_from_previous(distinct >> _HASH_BITS - key_bits)) - 1
    ]
    # The frequency class is floor(log2(document frequency)), so class 0 holds shingles that occur in only one row.
    frequency_classes = np.minimum(np.frexp(frequencies)[1] - 1, _TOP_CLASS).astype(
        np.int64
    )
    ranks = (frequency_classes << _HASH_BITS | distinct)[shingle_indices]

    sizes = np.diff(offsets)
    n_shared = arrays.row_sums(ranks >> _HASH_BITS > 0, offsets).astype(np.int64)
    n_shared[100 * n_shared < min_shared_percent * sizes] = 0
    signatures = []
    for (start, end), shared_count in zip(pairwise(offsets), n_shared):
        if shared_count:
            ranks[start:end].sort()
        signatures.append(
            hashlib.sha256(ranks[start:end]).digest() if shared_count else None
        )
    shared = ranks[arrays.concat_ranges(offsets[1:] - n_shared, n_shared)]
    shared_offsets = arrays.lengths_to_offsets(n_shared)
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_shingles": sizes,
            "ranks": arrays.to_list_array(shared, shared_offsets),
            "signature": pa.array(signatures, pa.binary()),
            "parities": _build_parity_bitmaps(
                shared, shared_offsets, np.full(rows.num_rows, PARITY_WORDS)
            ),
            "bitmap": _build_parity_bitmaps(
                shared,
                shared_offsets,
                1 << np.frexp(n_shared // 32)[1].astype(np.int64),
            ),
            "typicality": arrays.row_sums(ranks >> _HASH_BITS, offsets)
            / np.maximum(sizes, 1),
        }
    )
