"""Resample the sources of a corpus to match target mixture weights.

Each source gets a budget and is repeated for as many full epochs as fit. The remainder is filled, to the exact word,
with documents in pseudorandom hash order. Running totals over that order are distributed: hash keys are bucketed into
ranges, each range is sorted and summed independently, and only the range totals are accumulated per source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronopanel.llm.corpus import deduplicate_by_id, unpack_rows
from chronopanel.llm.words import NON_SPACE, split_after_words, word_count
from chronopanel.operators.blocks import split_into_blocks, with_running_totals
from chronopanel.session import parallelism
from chronopanel.sources.storage import materialize


def _dedup_tiebreaker() -> Column:
    return F.xxhash64("text", "source")


def _with_null_safe_key(df: DataFrame) -> DataFrame:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return df.withColumn("source", F.struct("source"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `source` and `size` (word count, split on ASCII whitespace), deduplicated by `doc_id`."""
    sizes = docs.filter(F.isnotnull("doc_id")).select(
        "doc_id",
        F.struct(
            _dedup_tiebreaker(), "source", word_count(F.col("text")).alias("size")
        ).alias("row"),
    )
    deduplicated = sizes.groupBy("doc_id").agg(F.min("row").alias("row"))
    return materialize(deduplicated.select("doc_id", "row.source", "row.size"))


def cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return `source` and `weight`, assigning `weights` round-robin to sources in code point order, nulls last."""
    sources = sizes.select("source").distinct()
    sort_keys = {"is_null": F.isnull("source"), "name": F.coalesce("source", F.lit(""))}
    blocks = split_into_blocks(
        materialize(sources.withColumns({**sort_keys, "one": F.lit(1)})),
        ["one"],
        list(sort_keys),
    )
    index = ((F.col("place") - 1) % len(weights)).cast("int")
    return with_running_totals(blocks, {"place": "one"}).select(
        "source", F.lit(list(weights))[index].alias("weight")
    )


@dataclass(frozen=True)
class Mixture:
    """A data mixture of `share` times the corpus size, with each source capped at `max_epochs` epochs."""

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "share must not be negative, and max_epochs must be at least 1"
            )

    def targets(self, sizes: DataFrame, weights: DataFrame) -> DataFrame:
        """Allocate the budget across sources by weight and return `source`, `source_size` and `target`.

        Any budget a source cannot fill within `max_epochs` is redistributed to the others by weight. If all sources are
        capped, the mixture falls short of the budget. Sources without a positive weight get a target of 0. If a source
        has several weights, the largest is used.
        """
        totals = (
            _with_null_safe_key(sizes)
            .groupBy("source")
            .agg(F.sum("size").alias("source_size"))
        )
        weights = (
            _with_null_safe_key(weights)
            .groupBy("source")
            .agg(F.max("weight").alias("weight"))
        )
        weight = F.col("weight")
        capacity = (self.max_epochs * F.col("source_size")).cast("double")
        sources = totals.join(weights, "source", "left").withColumn(
            "weight", F.greatest(weight, F.lit(0.0))
        )
        sources = materialize(sources)

        # Water-filling: size per unit weight only increases as sources hit their cap, and converges once no more do.
        size_per_weight, prev_n_uncapped = 0.0, None
        while True:
            is_uncapped = capacity > size_per_weight * weight
            budget, capped_size, uncapped_weight, n_uncapped = sources.agg(
                F.sum("source_size") * self.share,
                F.sum(F.when(is_uncapped, 0.0).otherwise(capacity)),
                F.sum(F.when(is_uncapped, weight)),
                F.count_if(is_uncapped),
            ).first()
            if not uncapped_weight or n_uncapped == prev_n_uncapped:
                return sources.select(
                    "source.source",
                    "source_size",
                    F.least(capacity, size_per_weight * weight).alias("target"),
                )
            size_per_weight = max(
                size_per_weight, (budget - capped_size) / uncapped_weight
            )
            prev_n_uncapped = n_uncapped

    def plan(self, sizes: DataFrame, weights: DataFrame) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` and `source` for each row of `sizes`.

        `taken` is the amount sampled from the document across all epochs. For each source, `taken` sums exactly to the
        rounded target, with at most one document truncated. Sizes may be in any unit, such as tokens; null or negative
        sizes are treated as 0. Null is a valid source. The sampling order depends only on `seed` and the document ids.
        """
        sizes = sizes.select(
            "doc_id",
            "source",
            F.greatest("size", F.lit(0)).cast("bigint").alias("size"),
        )
        n_ranges = 4 * parallelism(sizes.sparkSession)
        key = F.xxhash64("doc_id", F.lit(self.seed))
        bucketed = _with_null_safe_key(sizes).withColumns(
            {"key": key, "range": F.shiftright(key, 64 - n_ranges.bit_length())}
        )

        def sum_preceding_sizes(
            *partition_cols: str, order_by: Sequence[str]
        ) -> Column:
            window = (
                Window.partitionBy(*partition_cols)
                .orderBy(*order_by)
                .rowsBetween(Window.unboundedPreceding, 0)
            )
            return F.sum("size").over(window) - F.col("size")

        ranges = bucketed.groupBy("source", "range").agg(F.sum("size").alias("size"))
        ranges = ranges.select(
            "source",
            "range",
            sum_preceding_sizes("source", order_by=["range"]).alias("before_range"),
        )
        ranges = ranges.join(
            _with_null_safe_key(self.targets(sizes, weights)), "source"
        )
        doc_offsets = bucketed.withColumn(
            "before",
            sum_preceding_sizes("source", "range", order_by=["key", "doc_id", "size"]),
        )

        budget = F.round("target").cast("bigint")
        epoch_size = F.greatest("source_size", F.lit(1))
        remaining_budget = budget % epoch_size - F.col("before_range") - F.col("before")
        full_epochs = F.call_function("div", budget, epoch_size)
        sampled_size = full_epochs * F.col("size") + F.least(
            "size", F.greatest(remaining_budget, F.lit(0))
        )
        return doc_offsets.join(ranges, ["source", "range"]).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_size.alias("taken"),
            "source.source",
        )

    def mixed_documents(self, docs: DataFrame, plan: DataFrame) -> DataFrame:
        """Apply a plan built from `document_sizes(docs)`, returning each document once per `epoch` that samples it.

        A partially sampled text is truncated after the last word within the budget. Texts without words are never
        sampled. Sorting by `mix_key` randomly interleaves all sources and epochs. Existing `epoch` and `mix_key`
        columns are overwritten.
        """
        sampled = plan.filter("taken > 0").select("doc_id", "size", "taken")
        last_epoch = F.call_function("div", F.col("taken") - 1, F.col("size")).cast(
            "int"
        )
        copies = deduplicate_by_id(docs, _dedup_tiebreaker()).join(sampled, "doc_id")
        copies = copies.withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        n_words = F.col("taken") - F.col("epoch") * F.col("size")
        text = F.col("row.text")
        truncated_text = F.array_join(
            F.slice(split_after_words(text, NON_SPACE), 1, n_words.cast("int")), ""
        )
        return unpack_rows(
            copies,
            text=F.when(n_words < F.col("size"), truncated_text).otherwise(text),
            epoch=F.col("epoch"),
            mix_key=F.xxhash64("doc_id", "epoch", F.lit(self.seed)),
        )
