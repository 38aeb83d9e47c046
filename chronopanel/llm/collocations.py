"""Collocation extraction: find phrases that occur far more often than their parts would co-occur by chance.

A phrase's score is the minimum over all its two-way splits. All counts come from the automata in `phrase_counts`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronopanel.llm.corpus_counts import strides
from chronopanel.llm.phrase_counts import PhraseCounts
from chronopanel.session import parallelism
from chronopanel.sources.storage import materialize

_PARTIAL_RANKINGS_PER_MERGE = 256


def _part(start: Column | int, length: Column | int) -> Column:
    """Return the sub-gram made of the row's language and `length` words from the zero-based index `start`."""
    return F.concat(F.slice("gram", 1, 1), F.slice("gram", F.lit(start) + 2, length))


def _min_score_splits(counts: PhraseCounts, phrases: DataFrame) -> DataFrame:
    """Return `gram`, `a` and the `score`, `l`, `r` and `n` of its lowest-scoring split. Ties go to the earliest."""
    k, n_words = F.col("k"), F.size("gram") - 1
    parts = {"l": _part(0, k), "r": _part(k, n_words - k), "n": _part(0, 0)}
    splits = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), n_words - 1)))
    split_parts = splits.select(
        "*", F.posexplode(F.array(*parts.values())).alias("role", "part")
    )
    # Look up each part once per range that needs it, so that common words do not become hot keys.
    part_counts = counts.look_up(
        split_parts.select("range", F.col("part").alias("gram")).distinct()
    )
    joined = split_parts.join(
        part_counts.withColumnRenamed("gram", "part"), ["range", "part"]
    )
    by_role = [
        F.max(F.when(F.col("role") == role, F.col("count"))).alias(name)
        for role, name in enumerate(parts)
    ]

    a, n, left, right = (F.col(name).cast("decimal(19, 0)") for name in "anlr")
    score = F.call_function("div", 1000 * a * n, left * right).alias("score")
    scored = (
        joined.groupBy("gram", "a", "k")
        .agg(*by_role)
        .select("gram", "a", F.struct(score, k, *parts).alias("cut"))
    )
    return (
        scored.groupBy("gram", "a")
        .agg(F.min("cut").alias("cut"))
        .select("gram", "a", "cut.*")
        .drop("k")
    )


def score_collocations(counts: PhraseCounts, nested_percent: int = 100) -> DataFrame:
    """Return `lang`, `phrase`, `a`, `l`, `r`, `n` and `score` for every frequent phrase of two or more words.

    `a` is the phrase count and `n` is the total word count of its language. A split into parts with counts `l` and `r`
    scores floor(1000 * a * n / (l * r)), in exact arithmetic. A phrase is excluded if a longer frequent phrase contains
    it and has at least `nested_percent` of its count. The result is empty if the corpus has no frequent phrases.
    """
    phrases = materialize(
        counts.grams().filter(F.size("gram") > 2).withColumnRenamed("count", "a")
    )
    # Counts never increase with length, so it is enough to check containing phrases that are one word longer.
    subphrase = F.explode(
        F.array(*[_part(start, F.size("gram") - 2) for start in (0, 1)])
    )
    parent_counts = phrases.filter(F.size("gram") > 3).select(
        subphrase.alias("gram"), "a"
    )
    max_parent_counts = parent_counts.groupBy("gram").agg(F.max("a").alias("longer"))
    return (
        _min_score_splits(counts, phrases)
        .join(max_parent_counts, "gram", "left")
        .filter(
            F.isnull("longer") | (100 * F.col("longer") < nested_percent * F.col("a"))
        )
        .withColumns(
            {
                "lang": F.col("gram")[0],
                "phrase": F.array_join(F.slice("gram", 2, F.size("gram")), " "),
            }
        )
        .select("lang", "phrase", "a", "l", "r", "n", "score")
    )


def rank_collocations(phrases: DataFrame, places: int) -> DataFrame:
    """Return the top `places` collocations per language with a 1-based `rank`, by score, count, then phrase bytes."""
    ranked = phrases
    # Take the top k over progressively fewer hash buckets, so that no task ranks all phrases of a language.
    for n_buckets in strides(
        parallelism(phrases.sparkSession), _PARTIAL_RANKINGS_PER_MERGE
    ):
        bucket = F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        rank_window = Window.partitionBy("lang", bucket).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        ranked = ranked.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= places
        )
    return ranked.select(
        "lang", F.col("rank").cast("bigint"), *phrases.drop("lang").columns
    )
