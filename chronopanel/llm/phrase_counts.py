"""Exact counts of frequent n-grams in a corpus, stored as one weighted automaton per prefix range.

Each corpus shard builds a count transducer from its sorted n-grams. Range boundaries (`fences`) sampled from all shards
partition the lexicographic order evenly, so a dominant language or first word is spread over as many ranges as it
needs. The per-shard transducers are split at these boundaries and merged within each range. Counts are looked up by
composing the query phrases with the transducer for their range.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronopanel.llm.arrays import iter_rows
from chronopanel.llm.automata import END, CountAutomaton, NgramCounts
from chronopanel.llm.corpus import total_text_bytes, select_valid_texts
from chronopanel.llm.corpus_counts import (
    choose_block_count,
    map_with_corpus_counts,
    strides,
)
from chronopanel.llm.phrase_shards import Shard
from chronopanel.operators.blocks import split_into_blocks, with_running_totals
from chronopanel.session import parallelism, create_small_dataframe
from chronopanel.sources.storage import materialize

UNKNOWN_LANGUAGE = "und"

# Caps the number of range boundaries, the only data held on the driver. Beyond this limit, ranges grow instead.
MAX_RANGES = 500_000

_SAMPLES_PER_SHARD = 64

# Each row holds the union of the shards in one `lane` (a merge bucket), covering `range` up to the next row's range.
_PIECE_SCHEMA = "range bigint, lane bigint, automaton binary"

RangeBounds = list[list[str]]
_RANGE_BOUNDS_SCHEMA = "gram array<string>"


@dataclass(frozen=True)
class PhraseCounts:
    """Range-partitioned n-gram counts. `table` has one `automaton` per `range`; range i starts at `fences[i - 1]`.

    A `gram` is a list holding a language followed by words. A language-only gram counts all words in that language.
    """

    table: DataFrame
    fences: RangeBounds

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> PhraseCounts:
        """Load counts saved by `write`, so phrases can be looked up and scored without the corpus."""
        fences = sorted(
            row.gram
            for row in spark.read.schema(_RANGE_BOUNDS_SCHEMA)
            .parquet(f"{path}/fences")
            .collect()
        )
        return cls(
            spark.read.schema(_PIECE_SCHEMA).parquet(f"{path}/automata").drop("lane"),
            fences,
        )

    def write(self, path: str) -> PhraseCounts:
        """Save the counts to `path`, which must not already contain any.

        The range boundaries are written last, so a partial write cannot be read.
        """
        spark = self.table.sparkSession
        self.table.write.parquet(f"{path}/automata")
        create_small_dataframe(
            spark, [(fence,) for fence in self.fences], _RANGE_BOUNDS_SCHEMA
        ).write.parquet(f"{path}/fences")
        return self.read(spark, path)

    def grams(self) -> DataFrame:
        """Return the `range`, `gram` and `count` of every frequent n-gram."""

        def decode_ngrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in iter_rows(batches):
                ngrams = CountAutomaton.from_bytes(row["automaton"]).grams()
                range_ids = np.full(len(ngrams.counts), row["range"])
                yield pa.record_batch(
                    {"range": range_ids, "gram": ngrams.words(), "count": ngrams.counts}
                )

        return self.table.mapInArrow(
            decode_ngrams, "range bigint, gram array<string>, count bigint"
        )

    def look_up(self, queries: DataFrame) -> DataFrame:
        """Add the `count` of each row's `gram` to `queries`, or 0 if it is infrequent. `gram` must not be null.

        A single task handles all queries for a range, so limit repeated lookups of very common n-grams to avoid skew.
        """
        fences = self.fences
        query_columns = queries.columns

        @F.arrow_udf("bigint")
        def get_range_id(ngrams: pa.Array) -> pa.Array:
            return pa.array(
                [bisect_right(fences, ngram) for ngram in ngrams.to_pylist()],
                pa.int64(),
            )

        def look_up_counts(
            range_queries: pa.Table, range_automata: pa.Table
        ) -> pa.Table:
            counts = np.zeros(range_queries.num_rows, np.int64)
            for automaton in range_automata["automaton"].to_pylist():
                counts += CountAutomaton.from_bytes(automaton).compose(
                    range_queries["gram"]
                )
            return range_queries.select(query_columns).append_column(
                "count", pa.array(counts)
            )

        queries_by_range = queries.withColumn("_range", get_range_id("gram")).groupBy(
            "_range"
        )
        schema = StructType([*queries.schema]).add("count", "long")
        return queries_by_range.cogroup(self.table.groupBy("range")).applyInArrow(
            look_up_counts, schema
        )


@dataclass(frozen=True)
class PhraseCounter:
    """Counts, per language, the n-grams of up to `max_words` words that occur at least `min_count` times.

    Texts are ASCII-lowercased and split into segments at line breaks and at any of `.,;:!?`. Words are separated by
    spaces and tabs, and n-grams never cross a segment boundary. The other settings only affect performance: the text
    size per shard, the number of n-grams per merge, and the number of pieces a transducer is split into per round.
    """

    min_count: int = 100
    max_words: int = 5
    shard_bytes: int = 4 << 20
    range_grams: int = 1_000_000
    fan_out: int = 64

    def __post_init__(self) -> None:
        if (
            min(self.min_count, self.max_words, self.shard_bytes, self.range_grams) < 1
            or self.fan_out < 2
        ):
            raise ValueError("all settings must be positive, and fan_out at least 2")

    def count(self, docs: DataFrame) -> PhraseCounts:
        """Count n-grams over all rows of `docs`, including duplicates.

        A null `lang` is treated as "und" and a null text as empty.
        """
        shards = materialize(self._shards(docs))
        fences = self._fences(shards)
        pieces = shards.select(
            F.lit(0).alias("range"), F.col("shard").alias("lane"), "automaton"
        )
        n_partitions = max(parallelism(docs.sparkSession), len(fences) // 4)
        # With many ranges, merge in rounds: a few shards over a wide span first, then more shards over narrower spans.
        for wide, narrow in pairwise(strides(len(fences) + 1, self.fan_out)):
            split_pieces = pieces.mapInArrow(
                partial(_split_automata, fences, wide, narrow), _PIECE_SCHEMA
            ).repartition(n_partitions, "range", "lane")
            pieces = _merge_automata(split_pieces, self.min_count if narrow == 1 else 1)
        return PhraseCounts(materialize(pieces.drop("lane")), fences)

    def _shards(self, docs: DataFrame) -> DataFrame:
        """Build one row per `shard` with its `automaton`, `n_grams` and an evenly spaced `sample` of its n-grams."""
        lang = F.make_valid_utf8(
            F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
        )
        texts = select_valid_texts(
            docs, lang.alias("lang"), F.xxhash64(lang).alias("lang_hash")
        )
        n_bytes = total_text_bytes(docs)
        # Size the hash space so that collisions add at most `min_count` / 8 to the average bucket.
        key_bits = min(max((8 * n_bytes // self.min_count).bit_length(), 16), 62)

        def build_shard(rows: pa.Table, corpus_counts: np.ndarray) -> pa.Table:
            ngrams = Shard(rows, key_bits).grams(
                corpus_counts[0] >= self.min_count, self.max_words
            )
            shard_id = rows["block"][0]
            n_grams = len(ngrams.counts)
            sample_offset = np.random.default_rng(shard_id.as_py()).random()
            sample_indices = np.unique(
                (
                    (np.arange(_SAMPLES_PER_SHARD) + sample_offset)
                    * n_grams
                    / _SAMPLES_PER_SHARD
                ).astype(int)
            )
            sample = ngrams.take(sample_indices[sample_indices < n_grams]).words()
            return pa.table(
                {
                    "shard": [shard_id],
                    "automaton": [CountAutomaton.from_sorted(ngrams).to_bytes()],
                    "n_grams": [n_grams],
                    "sample": pa.ListArray.from_arrays([0, len(sample)], sample),
                }
            )

        return map_with_corpus_counts(
            texts,
            choose_block_count(docs.sparkSession, n_bytes, self.shard_bytes),
            key_bits,
            [lambda rows: Shard(rows, key_bits).key_counts()],
            build_shard,
            "shard bigint, automaton binary, n_grams bigint, sample array<array<string>>",
        )

    def _fences(self, shards: DataFrame) -> RangeBounds:
        """Compute range boundaries as weighted quantiles of the n-grams sampled from the shards."""
        n_grams = shards.agg(F.sum("n_grams")).first()[0] or 1
        n_ranges = min(
            max(parallelism(shards.sparkSession), n_grams // self.range_grams),
            MAX_RANGES,
        )
        weights = shards.select(
            F.try_divide("n_grams", F.size("sample")).alias("weight"), "sample"
        )
        sample = (
            weights.select("weight", F.explode("sample").alias("gram"))
            .groupBy("gram")
            .sum("weight")
        )
        sample = materialize(sample.toDF("gram", "weight").withColumn("one", F.lit(1)))
        cumulative = with_running_totals(
            split_into_blocks(sample, ["one"], ["gram"]), {"through": "weight"}
        )
        bucketed = cumulative.withColumn(
            "filled", F.floor((F.col("through") - F.col("weight")) * n_ranges / n_grams)
        )
        return sorted(
            fence
            for _, fence in bucketed.filter("filled > 0")
            .groupBy("filled")
            .agg(F.min("gram"))
            .collect()
        )


def _count_ngrams_before(ngrams: NgramCounts, fence: list[str]) -> int:
    def decode_labels(labels: np.ndarray) -> list[str]:
        return [
            ngrams.symbols[label].as_py() for label in labels.tolist() if label != END
        ]

    return bisect_left(ngrams.labels, fence, key=decode_labels)


def _split_automata(
    fences: RangeBounds, wide: int, narrow: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split automata spanning `wide` ranges into pieces spanning `narrow` ranges, distributed over `narrow` lanes."""
    for row in iter_rows(batches):
        ngrams = CountAutomaton.from_bytes(row["automaton"]).grams()
        range_ids = range(
            row["range"], min(row["range"] + wide, len(fences) + 1), narrow
        )
        offsets = [
            0,
            *(
                _count_ngrams_before(ngrams, fences[range_id - 1])
                for range_id in range_ids[1:]
            ),
            len(ngrams.counts),
        ]
        for range_id, (start, end) in zip(range_ids, pairwise(offsets)):
            if start < end:
                piece = CountAutomaton.from_sorted(
                    ngrams.take(slice(start, end))
                ).to_bytes()
                yield pa.record_batch(
                    {
                        "range": [range_id],
                        "lane": [row["lane"] % narrow],
                        "automaton": [piece],
                    }
                )


def _merge_automata(pieces: DataFrame, min_count: int) -> DataFrame:
    """Merge the pieces of each range and lane, dropping n-grams whose count is below `min_count`."""

    def merge_group(group: pa.Table) -> pa.Table:
        merged = CountAutomaton.union(
            [
                CountAutomaton.from_bytes(piece)
                for piece in group["automaton"].to_pylist()
            ]
        )
        if min_count > 1:
            ngrams = merged.grams()
            merged = CountAutomaton.from_sorted(ngrams.take(ngrams.counts >= min_count))
        return (
            group.select(["range", "lane"])
            .slice(0, 1)
            .append_column("automaton", [[merged.to_bytes()]])
        )

    return pieces.groupBy("range", "lane").applyInArrow(merge_group, _PIECE_SCHEMA)
