"""Encode batches of texts to token ids with the `tokenizers` library, caching the ids of each distinct word."""

from __future__ import annotations

import json
import re
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from chronopanel.llm import arrays

# Pipeline config of a word-level tokenizer that lowercases, drops whitespace, and splits letters from punctuation.
_WORD_LEVEL = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

_IS_STOP = np.isin(np.arange(256), list(b".,;:!?"))

# The encoder clears its cache once it exceeds this many bytes.
_MEMORY_BYTES = 96 << 20


def _is_word_level(config: dict) -> bool:
    """Check whether encoding a text's `_words` separately gives the same ids as encoding the whole text.

    This also requires that `_words` never splits or lowercases a special token.
    """
    added_tokens = config["added_tokens"]
    is_safe = (
        re.fullmatch(r"<[\w|/]+>", token["content"]) and not token["single_word"]
        for token in added_tokens
    )
    return all(config[step] == _WORD_LEVEL[step] for step in _WORD_LEVEL) and all(
        is_safe
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and before punctuation that follows a lowercase letter. Return a ragged array.

    A segment's leading capital is lowercased unless a combining accent might follow it. Neither step changes the token
    ids, but together they greatly reduce the number of distinct segments.
    """
    data, offsets = arrays.to_utf8_bytes(texts)
    is_non_space = ~arrays.is_whitespace(data)
    punct_indices = np.flatnonzero(_IS_STOP.take(data))
    punct_indices = punct_indices[
        (data[punct_indices - 1] >= ord("a")) & (data[punct_indices - 1] <= ord("z"))
    ]
    starts, lengths = arrays.find_runs(np.append(offsets, punct_indices), is_non_space)
    first = data[starts]
    second = data.take(starts + 1, mode="clip")
    word_bytes = data[is_non_space]
    bounds = arrays.lengths_to_offsets(lengths)
    word_bytes[
        bounds[:-1][(first >= ord("A")) & (first <= ord("Z")) & (second < 0x80)]
    ] += ord("a") - ord("A")
    return arrays.to_binary_array(word_bytes, bounds).view(
        pa.string()
    ), np.searchsorted(starts, offsets)


def _whole(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return texts.cast(pa.string()), np.arange(len(texts) + 1)


class Encoder:
    """Encodes with the tokenizer in the JSON `description`, without adding special tokens, truncating or padding.

    Any tokenizer is supported. Those not known to be word-level fall back to encoding whole texts, which is slower.
    """

    def __init__(self, description: str) -> None:
        self._split = _words if _is_word_level(json.loads(description)) else _whole
        self._tokenizer = Tokenizer.from_str(description)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        self._known, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _learn(self, distinct: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct segment, encoding and caching any misses."""
        if self._known.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        hits = pc.index_in(self._known, distinct)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[hits.drop_null().to_numpy()] = np.flatnonzero(hits.is_valid())
        misses = distinct.filter(cache_indices < 0)
        id_arrays = [self._ids]
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        for segments in batched(misses.to_pylist(), 1000):
            ids = [
                self._tokenizer.encode(segment, add_special_tokens=False).ids
                for segment in segments
            ]
            id_arrays.append(pa.array(ids, self._ids.type))
        self._known, self._ids = pa.concat_arrays(
            [self._known, misses]
        ), pa.concat_arrays(id_arrays)
        return cache_indices

    def encode(self, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the uint32 token ids of each `text` as a ragged array (values, offsets)."""
        segments, offsets = zip(
            *(self._split(batch["text"]) for batch in arrays.slice_text_batches([rows]))
        )
        encoded = pa.chunked_array(segments).dictionary_encode().combine_chunks()
        cache_indices = self._learn(encoded.dictionary)
        cached_ids, bounds = arrays.from_list_array(self._ids.take(cache_indices))
        codes = np.split(
            encoded.indices.to_numpy(), np.cumsum([len(chunk) for chunk in segments])
        )
        sizes = np.diff(bounds)
        ids, lengths = [], []
        for batch_codes, batch_offsets in zip(codes, offsets):
            ids.append(
                cached_ids[
                    arrays.concat_ranges(bounds[batch_codes], sizes[batch_codes])
                ]
            )
            lengths.append(
                np.diff(arrays.lengths_to_offsets(sizes[batch_codes])[batch_offsets])
            )
        return np.concatenate(ids), arrays.lengths_to_offsets(np.concatenate(lengths))
