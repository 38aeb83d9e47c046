"""Index the exact token count of every prefix of every text, and query the counts without a tokenizer.

Truncating a text can change its final tokens, so a prefix's count is not simply the number of complete tokens before
the cut, and is not even monotonic in prefix length. `index_prefixes` computes the exact counts once. Stored alongside
the texts, they let later truncation and token budget queries run as native Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronopanel.llm import arrays
from chronopanel.llm.corpus import select_texts
from chronopanel.llm.prefix_bpe import PrefixBpe

# Bytes of text per batch. Each distinct word is tokenized once per batch.
_BATCH_BYTES = 32 << 20


def _segments(texts: pa.Array) -> pa.BinaryArray:
    """Split the texts before each run of whitespace. No token of any prefix crosses these boundaries."""
    data, offsets = arrays.to_utf8_bytes(texts)
    is_space = arrays.is_whitespace(data)
    # Non-ASCII whitespace starts with one of these UTF-8 lead bytes. Skipping a boundary is always safe.
    may_be_space = is_space.copy()
    may_be_space[1:] |= data[:-1] == 0xC2
    may_be_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~may_be_space[:-1]
    is_boundary[offsets] = True
    return arrays.to_binary_array(data, np.flatnonzero(is_boundary))


def _index_batch(batch: pa.RecordBatch, bpe: PrefixBpe) -> Iterator[pa.RecordBatch]:
    """Compute prefix counts once per distinct segment by dynamic programming, then accumulate them within each text."""
    sub_batches = list(arrays.slice_text_batches([batch]))
    segments = [_segments(sub_batch["text"]) for sub_batch in sub_batches]
    encoded = pa.chunked_array(segments).dictionary_encode().combine_chunks()
    distinct = encoded.dictionary.cast(pa.string())
    counts = np.fromiter(
        chain.from_iterable(map(bpe.prefix_counts, distinct.to_numpy(False))), np.int32
    )
    bounds = arrays.lengths_to_offsets(pc.utf8_length(distinct).to_numpy())
    deltas = np.diff(counts, prepend=np.int32(0))
    deltas[bounds[:-1]] = counts[bounds[:-1]]

    codes_by_batch = np.split(
        encoded.indices.to_numpy(), np.cumsum([len(chunk) for chunk in segments])
    )
    for sub_batch, codes in zip(sub_batches, codes_by_batch):
        cumsum = arrays.lengths_to_offsets(
            deltas[
                arrays.concat_ranges(bounds[codes], bounds[codes + 1] - bounds[codes])
            ]
        )
        n_characters = pc.utf8_length(sub_batch["text"]).to_numpy()
        offsets = arrays.lengths_to_offsets(n_characters)
        prefix_counts = (
            cumsum[1:] - np.repeat(cumsum[offsets[:-1]], n_characters)
        ).astype(np.int32)
        yield sub_batch.append_column(
            "prefix_tokens", arrays.to_list_array(prefix_counts, offsets)
        )


def index_prefixes(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's `doc_id`, `text` and `prefix_tokens`, the token counts of its first 1, 2, ... characters.

    Counts match the `tokenizers` library for the byte-level BPE file at `tokenizer_path`, which is read only on the
    driver. No special tokens are added, and a special token string in a text counts as one token. Null texts are treated
    as empty and have no prefixes. Invalid UTF-8 is replaced first. Duplicate rows are each indexed.
    """
    bpe = PrefixBpe.from_file(tokenizer_path)

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches, _BATCH_BYTES):
            yield from _index_batch(batch, bpe)

    texts = select_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    return texts.mapInArrow(
        index_batches, "doc_id bigint, text string, prefix_tokens array<int>"
    )


def tokens_in_prefix(n_characters: Column | int | None = None) -> Column:
    """Return the token count of an index row's first `n_characters`, or of its whole text if None or past the end."""
    length = F.least(F.size("prefix_tokens"), F.lit(n_characters).cast("int"))
    return F.coalesce(F.get("prefix_tokens", length - 1), F.lit(0)).cast("bigint")


def max_prefix_length(budget: Column | int) -> Column:
    """Return the character length of an index row's longest prefix with at most `budget` tokens."""
    position_from_end = F.array_position(
        F.reverse(F.transform("prefix_tokens", lambda count: count <= budget)), True
    )
    max_length = F.coalesce(
        F.size("prefix_tokens") + 1 - F.nullif(position_from_end, F.lit(0)), F.lit(0)
    )
    return F.when(tokens_in_prefix() <= budget, F.size("prefix_tokens")).otherwise(
        max_length
    )


def truncate(index: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate each text to its longest prefix of at most `budget` tokens. Return `doc_id`, `text` and `n_tokens`."""
    return index.withColumn("kept", max_prefix_length(budget).cast("int")).select(
        "doc_id",
        F.left("text", F.col("kept")).alias("text"),
        tokens_in_prefix(F.col("kept")).alias("n_tokens"),
    )
