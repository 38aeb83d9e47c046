"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronopanel.session import create_small_dataframe

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "words",
    "hash",
    "start",
    "spans",
    "keep",
    "kept_id",
    "block",
    "epoch",
    "_salt",
    "content",
)


def random_words(seed: int, n_words: int, vocab_size: int = 5000) -> list[str]:
    """Return `n_words` random words, deterministic for a given `seed`."""
    return [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocab_size), k=n_words)
    ]


def documents(spark, texts) -> DataFrame:
    """Build a three-partition DataFrame from a list of texts or an id-to-text dict, adding `CONFLICTING_COLUMNS`."""
    rows = list(texts.items() if isinstance(texts, dict) else enumerate(texts))
    df = create_small_dataframe(spark, rows, "doc_id bigint, text string").repartition(
        3
    )
    return df.withColumns({name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def add_duplicate_and_null_id_rows(docs: DataFrame, duplicate_id: int) -> DataFrame:
    """Append two copies of the row with `duplicate_id`: an exact duplicate and one with a null `doc_id`."""
    duplicate_df = docs.filter(F.col("doc_id") == duplicate_id)
    return docs.union(duplicate_df).union(
        duplicate_df.withColumn("doc_id", F.lit(None))
    )


def ids(docs: DataFrame) -> list[int]:
    """Return the sorted `doc_id` values, including duplicates."""
    return sorted(row.doc_id for row in docs.select("doc_id").collect())
