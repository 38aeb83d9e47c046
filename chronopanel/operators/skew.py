"""Mitigate data skew when a few hot keys account for most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronopanel.session import parallelism

ROWS_PER_SALT = 250

# Caps the broadcast size. Any key beyond this limit accounts for less than 1 / MAX_HOT_KEYS of the rows anyway.
MAX_HOT_KEYS = 20_000


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows of hot keys, which have more than `threshold` rows, and all other rows.

    Null is treated as a regular key. Counting requires an extra scan of the key columns. Only the `MAX_HOT_KEYS`
    most frequent keys can be hot.
    """
    key_hash = F.xxhash64(*keys)
    hot_keys_df = (
        df.groupBy(key_hash.alias("_hot_key"))
        .count()
        .filter(F.col("count") > threshold)
        .orderBy(F.desc("count"), "_hot_key")
        .limit(MAX_HOT_KEYS)
        .select("_hot_key")
    )
    is_hot = key_hash == F.col("_hot_key")
    return df.join(F.broadcast(hot_keys_df), is_hot, "left_semi"), df.join(
        F.broadcast(hot_keys_df), is_hot, "left_anti"
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    once: bool = False,
) -> DataFrame:
    """Run `left.join(right, keys, how)` as a salted join on the hot keys of `left`. Supports inner and left joins.

    Rows with a hot key are salted by a hash of the `spread_by` column, and only the hot-key rows of `right` are
    replicated across salts. `left` is scanned twice, so materialize it first if it is expensive to compute. If `once`
    is set, `right` is deduplicated on the join keys without an additional shuffle.
    """
    key_hash = F.xxhash64(*keys)
    hash_column = f"_hash_of_{'_'.join(keys)}"
    required_salts = F.least(
        F.ceil(F.col("count") / ROWS_PER_SALT),
        F.lit(4 * parallelism(left.sparkSession)),
    )
    hot_keys_df = (
        left.groupBy(key_hash.alias(hash_column))
        .count()
        .filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), hash_column)
        .limit(MAX_HOT_KEYS)
        .select(hash_column, required_salts.alias("_salts"))
    )
    left, right = (
        df.withColumn(hash_column, key_hash).join(
            F.broadcast(hot_keys_df), hash_column, "left"
        )
        for df in (left, right)
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    left = left.withColumn("_salt", F.pmod(F.xxhash64(spread_by), n_salts)).drop(
        hash_column, "_salts"
    )
    right = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    ).drop(hash_column, "_salts")
    salted_keys = [*keys, "_salt"]
    if once:
        right = right.repartition(*salted_keys).dropDuplicates(salted_keys)
    return left.join(right, salted_keys, how).drop("_salt")
