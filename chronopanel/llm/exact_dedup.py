"""Exact deduplication using content-defined chunking.

A rolling hash splits every text into chunks. Chunks are deduplicated by content, in the only shuffle that carries text,
and get short fingerprints that are verified to be collision-free. A document's recipe is the ordered list of its chunk
fingerprints, about 1% of its size. Two texts are equal if and only if their recipes are equal.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronopanel.llm import arrays
from chronopanel.llm.corpus import pack_rows, select_texts
from chronopanel.operators.skew import skew_join
from chronopanel.sources.storage import materialize

CHUNK_BYTES = 1024

# A fingerprint is a prefix of the chunk's SHA-256 digest. The first of these lengths without collisions is used.
IDENTIFIER_BYTES = (8, 16, 32)

# Caps how many of the largest duplicate groups are broadcast. Any other group has under 1/MAX_LISTED_GROUPS of the rows.
MAX_LISTED_GROUPS = 100_000

# Gear hash lookup table: a fixed pseudorandom number for each byte value.
_GEAR_TABLE = arrays.mix64(np.arange(1, 257, dtype=np.uint64) * arrays.GOLDEN).astype(
    np.uint16
)


def _chunk_offsets(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return the chunk boundaries in concatenated texts. Each depends only on the preceding bytes of its own text."""
    rolling_hash = _GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        rolling_hash[shift:] += rolling_hash[:-shift] << shift
    cut_points = np.flatnonzero(rolling_hash < 2**16 // chunk_bytes) + 1
    text_indices = np.searchsorted(offsets, cut_points) - 1
    # The hash window is 16 bytes, so near the start of a text it includes bytes from the previous text.
    is_valid = cut_points - offsets[text_indices] >= max(16, chunk_bytes // 8)
    cut_points = cut_points[is_valid]
    text_indices = text_indices[is_valid]
    cut_points = np.union1d(
        cut_points[
            arrays.differs_from_previous(text_indices)
            | (np.diff(cut_points, prepend=0) >= chunk_bytes // 8)
        ],
        offsets,
    )
    max_chunk_bytes = 8 * chunk_bytes
    n_chunks = -(-np.diff(cut_points) // max_chunk_bytes)
    return np.append(
        np.repeat(cut_points[:-1], n_chunks)
        + max_chunk_bytes * arrays.concat_ranges(np.zeros_like(n_chunks), n_chunks),
        len(data),
    )


def chunk_texts(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split each text into byte strings of about `chunk_bytes`, returning `doc_id`, `text_sha256` and `chunks`."""
    if not 1 < chunk_bytes <= 2**16:
        raise ValueError("chunk_bytes must be from 2 to 65536")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            data, offsets = arrays.to_utf8_bytes(batch["text"])
            cut_points = _chunk_offsets(data, offsets, chunk_bytes)
            chunks = arrays.to_list_array(
                arrays.to_binary_array(data, cut_points),
                np.searchsorted(cut_points, offsets),
            )
            yield batch.drop_columns("text").append_column("chunks", chunks)

    texts = select_texts(docs).withColumn("text_sha256", F.sha2("text", 256))
    return texts.mapInArrow(
        chunk_batches, "doc_id bigint, text_sha256 string, chunks array<binary>"
    )


def _chunk_fingerprint(chunk: Column, length: int) -> Column:
    return F.unhex(F.substring(F.sha2(chunk, 256), 1, 2 * length))


def _find_collision_free_length(chunked: DataFrame, lengths: Sequence[int]) -> int:
    """Return the first fingerprint length in `lengths` at which no two distinct chunks collide."""
    distinct_chunks = chunked.select(F.explode("chunks").alias("chunk")).distinct()
    for length in lengths:
        if (
            distinct_chunks.groupBy(_chunk_fingerprint(F.col("chunk"), length))
            .count()
            .filter("count > 1")
            .count()
            == 0
        ):
            return length
    raise ValueError(
        f"different chunks share an identifier of each of the lengths {lengths}"
    )


def build_chunk_recipes(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    identifier_bytes: Sequence[int] = IDENTIFIER_BYTES,
) -> DataFrame:
    """Return `doc_id`, `text_sha256` and `recipe`, the ordered collision-free chunk fingerprints, for each row.

    Texts are chunked twice, which is cheaper than storing the chunks. An empty text has an empty recipe.
    """
    chunked = chunk_texts(docs, chunk_bytes)
    length = _find_collision_free_length(chunked, identifier_bytes)
    recipe = F.transform("chunks", lambda chunk: _chunk_fingerprint(chunk, length))
    return chunked.select("doc_id", "text_sha256", recipe.alias("recipe"))


def find_exact_duplicates(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    identifier_bytes: Sequence[int] = IDENTIFIER_BYTES,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

    Among identical texts, the one with the largest id is kept. Null and empty texts form one group. Every occurrence
    of a duplicate row counts towards `group_size` and gets the same result.
    """
    recipes = materialize(build_chunk_recipes(docs, chunk_bytes, identifier_bytes))
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return skew_join(recipes, groups, ["recipe"], spread_by="doc_id").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def _drop_largest_group_duplicates(
    docs: DataFrame, docs_to_keep: DataFrame, n_groups: int
) -> DataFrame:
    """Return packed rows with `text_sha256`, minus duplicates in the `n_groups` largest groups. Shuffles no text."""
    largest_groups = (
        docs_to_keep.filter("group_size > 1")
        .orderBy(F.desc("group_size"), "text_sha256")
        .limit(n_groups)
    )
    keep_ids = largest_groups.select(F.col("text_sha256").alias("listed"), "keep_id")
    rows = pack_rows(
        docs, F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    )
    is_duplicate = (F.col("text_sha256") == F.col("listed")) & (
        F.col("doc_id") != F.col("keep_id")
    )
    # Avoid an anti-join: Spark would push it below the digest projection and compute the digest twice.
    return (
        rows.join(F.broadcast(keep_ids), is_duplicate, "left")
        .filter(F.isnull("listed"))
        .select(rows.columns)
    )


def drop_exact_duplicates(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    max_listed_groups: int = MAX_LISTED_GROUPS,
) -> DataFrame:
    """Deduplicate `docs` by text, keeping one row with the largest id. Different texts that share an id are all kept.

    Duplicates in the `max_listed_groups` largest groups are dropped during the scan, and the rest after the shuffle.
    """
    docs_to_keep = materialize(find_exact_duplicates(docs, chunk_bytes).filter("kept"))
    keys = ["doc_id", "text_sha256"]
    rows = _drop_largest_group_duplicates(
        docs, docs_to_keep, max_listed_groups
    ).repartition(*keys)
    row_number = F.row_number().over(
        Window.partitionBy(keys).orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    return (
        rows.withColumn("place", row_number)
        .filter("place = 1")
        .join(docs_to_keep, keys, "left_semi")
        .select("row.*")
    )
