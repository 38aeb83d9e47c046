"""Extract two separate views of a document for co-training, content and page, each a set of hashed binary features."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronopanel.llm import arrays
from chronopanel.llm.corpus import select_texts

VIEWS = ("content", "page")

# Thermometer encoding: a metric between 0 and 1 sets one feature for each edge that it exceeds.
_BUCKET_EDGES = np.array(
    [
        0.005,
        0.01,
        0.02,
        0.04,
        0.07,
        0.1,
        0.15,
        0.2,
        0.3,
        0.4,
        0.5,
        0.6,
        0.7,
        0.8,
        0.9,
        0.95,
    ]
)


def _extract_views(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = arrays.to_utf8_bytes(batch["text"])
    lower, _ = arrays.to_utf8_bytes(pc.ascii_lower(batch["text"]))
    is_digit = (data >= ord("0")) & (data <= ord("9"))
    is_space = arrays.is_whitespace(data)
    in_word = ((lower >= ord("a")) & (lower <= ord("z"))) | is_digit | (data >= 0x80)
    is_punct = ~in_word & ~is_space

    word_hashes, word_offsets = arrays.hash_runs(lower, offsets, in_word)
    punct_hashes, punct_offsets = arrays.hash_runs(lower, offsets, is_punct)
    row_indices = np.concatenate(
        [
            arrays.offsets_to_row_indices(word_offsets),
            arrays.offsets_to_row_indices(punct_offsets),
        ]
    )
    hashes = (np.concatenate([word_hashes, punct_hashes]) >> 32).view(np.int64)
    content, content_offsets = arrays.distinct_per_row(
        hashes, row_indices, batch.num_rows
    )

    n_bytes = np.diff(offsets)
    n_tokens = np.diff(word_offsets + punct_offsets)
    char_class_masks = (lower != data, is_digit, is_punct, is_space, data == ord("\n"))
    metrics = [
        np.log2(n_bytes + 1) / 20,
        (n_tokens - np.diff(content_offsets)) / np.maximum(n_tokens, 1),
        1 - np.log(np.diff(content_offsets) + 2) / np.log(n_tokens + 2),
        *(
            arrays.row_sums(mask, offsets) / np.maximum(n_bytes, 1)
            for mask in char_class_masks
        ),
    ]
    exceeds_edge = np.hstack([metric[:, None] > _BUCKET_EDGES for metric in metrics])
    layout = np.nonzero(exceeds_edge)[1].astype(np.int32)
    return (
        batch.drop_columns("text")
        .append_column(
            "content", arrays.to_list_array(content.astype(np.int32), content_offsets)
        )
        .append_column(
            "layout",
            arrays.to_list_array(
                layout, arrays.lengths_to_offsets(exceeds_edge.sum(axis=1))
            ),
        )
    )


def build_document_views(docs: DataFrame, metadata_columns: Sequence[str]) -> DataFrame:
    """Return `doc_id` and the `content` and `page` features of each row.

    `content` holds the distinct words and punctuation runs. `page` has no lexical features: it encodes the values of
    `metadata_columns` (null counts as a value), the text's size and repetitiveness, and its proportions of uppercase
    letters, digits, punctuation, whitespace and line breaks.
    """
    metadata_hashes = F.array(
        *[
            F.hash(F.lit(column), F.col(column).cast("string"))
            for column in metadata_columns
        ]
    ).cast("array<int>")

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_extract_views, arrays.slice_text_batches(batches))

    views = select_texts(docs, metadata_hashes.alias("metadata")).mapInArrow(
        extract_features,
        "doc_id bigint, metadata array<int>, content array<int>, layout array<int>",
    )
    return views.select(
        "doc_id", "content", F.concat("metadata", "layout").alias("page")
    )
