"""Spark expressions for word tokenisation and sliding word windows (n-grams)."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronopanel.llm.corpus import select_texts

# Any character except ASCII whitespace.
NON_SPACE = r"[^\x20\x09-\x0D]"

# An ASCII letter or digit, or any non-ASCII character.
WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def word_count(text: Column) -> Column:
    """Count the tokens separated by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(f"{NON_SPACE}+")), F.lit(0)).cast(
        "bigint"
    )


def plain_words(text: Column) -> Column:
    """Tokenise text into words, dropping ASCII punctuation and lowercasing only A-Z."""
    is_ascii = F.octet_length(text) == F.length(text)
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.regexp_extract_all(lowercased, F.lit(f"{WORD_CHARACTER}+"), 0)


def split_after_words(text: Column, char_class: str) -> Column:
    """Split `text` losslessly after each run of `char_class`, keeping each run with its preceding separators."""
    return F.split(text, f"(?<={char_class})(?!{char_class})")


def word_hashes(words: Column) -> Column:
    """Hash each word. Hashing a slice of the result gives the hash of a window."""
    return F.transform(words, lambda word: F.xxhash64(word))


def word_windows(docs_df: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return `doc_id`, `n_words`, `start`, `length` and `hash` for each window length at each word position.

    Windows are truncated at the end of a text, and a text with no words gets one empty window, so every document has
    a row with `start` 0. Each row also references its document's full `words` array, which is free within a stage:
    filter the rows with a broadcast join, apply `window_phrase` to the rest, and drop `words` before any shuffle.
    """
    words_df = select_texts(docs_df).select(
        "doc_id", plain_words(F.col("text")).alias("words")
    )
    hashed_df = words_df.withColumns(
        {"hashes": word_hashes(F.col("words")), "n_words": F.size("words")}
    )
    starts_df = hashed_df.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.greatest(F.col("n_words") - 1, F.lit(0)))),
    )
    slice_start = F.col("start") + 1
    length = F.col("length")
    return starts_df.withColumn("length", F.explode(F.lit(list(lengths)))).select(
        "doc_id",
        "n_words",
        "start",
        "words",
        "length",
        F.xxhash64(F.slice("hashes", slice_start, length)).alias("hash"),
    )


def window_phrase() -> Column:
    """Return the words in the window of a `word_windows` row, joined by spaces."""
    return F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ")
