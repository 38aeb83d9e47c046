"""Detect and remove benchmark passages in training documents, using only built-in Spark functions.

The hashes of the benchmark's word windows are broadcast, and every document window is looked up in that set during the
scan. Only the few hash matches are passed on, and they are then verified against the benchmark's words.

A window, such as part of a shared instruction, may occur in most items. A hit therefore carries only a 128-bit digest
of its window's item set, and a document is joined to each set's members once, however many of its windows match.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronopanel.llm.corpus import filter_documents, pack_rows, unpack_rows
from chronopanel.llm.words import (
    WORD_CHARACTER,
    plain_words,
    split_after_words,
    window_phrase,
    word_hashes,
    word_windows,
)
from chronopanel.operators.skew import skew_join
from chronopanel.sources.storage import materialize


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents for overlap with a benchmark that has `item_id` and `text` columns.

    Word comparison ignores ASCII case and punctuation. An item's windows are all its runs of `window` words; a shorter
    item is a single window, and a null or wordless item has none. A document is contaminated if these windows cover at
    least one word and at least `min_percent` of its words. Each broadcast is limited to about `max_broadcast_hashes`
    hashes; a larger benchmark takes several scans and gives the same result.
    """

    window: int = 13
    min_percent: int = 5
    max_broadcast_hashes: int = 4_000_000

    def __post_init__(self) -> None:
        if min(self.window, self.max_broadcast_hashes) < 1:
            raise ValueError("window and max_broadcast_hashes must be positive")

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return `n_words`, `n_hit`, `contaminated`, `item_ids` and `spans` for each `doc_id`.

        `spans` are the maximal runs of matched words, with a zero-based `start` and exclusive `end`. `item_ids` are
        sorted and distinct; an item with a null id matches words but is not listed. Rows with the same `doc_id` have
        their hits merged and use the largest word count.
        """
        item_windows = materialize(self._item_windows(benchmark))
        windows = materialize(_distinct_windows(item_windows))
        scanned = self._scan(docs, windows)
        candidates = scanned.filter(F.isnotnull("phrase")).drop("n_words")
        hits = skew_join(
            candidates, windows.drop("hash"), ["phrase"], spread_by="doc_id"
        )
        hits = hits.select(
            "doc_id",
            "start",
            (F.col("start") + F.col("length")).alias("end"),
            "item_set",
        )

        by_position = Window.partitionBy("doc_id").orderBy("start", "end")
        running_max_end = F.max("end").over(
            by_position.rowsBetween(Window.unboundedPreceding, 0)
        )
        is_span_start = F.coalesce(
            F.col("start") > F.lag("reach").over(by_position), F.lit(True)
        )
        is_span_end = F.coalesce(
            F.lead("start").over(by_position) > F.col("reach"), F.lit(True)
        )
        flagged = hits.withColumn("reach", running_max_end).withColumns(
            {"opens": is_span_start, "closes": is_span_end}
        )
        doc_hits = flagged.groupBy("doc_id").agg(
            F.sort_array(F.collect_list(F.when(F.col("opens"), F.col("start")))).alias(
                "start"
            ),
            F.sort_array(F.collect_list(F.when(F.col("closes"), F.col("reach")))).alias(
                "end"
            ),
            F.collect_set("item_set").alias("item_sets"),
        )
        doc_hits = _with_item_ids(materialize(doc_hits), windows, item_windows)

        word_counts = (
            scanned.filter("start = 0")
            .groupBy("doc_id")
            .agg(F.max("n_words").cast("bigint").alias("n_words"))
        )
        spans = F.coalesce(F.arrays_zip("start", "end"), F.array())
        n_hit = F.aggregate(
            spans,
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        )
        return word_counts.join(doc_hits, "doc_id", "left").select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            ((n_hit > 0) & (100 * n_hit >= self.min_percent * F.col("n_words"))).alias(
                "contaminated"
            ),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            spans.alias("spans"),
        )

    def drop_documents(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows of `docs` that are not contaminated, unchanged."""
        return filter_documents(
            docs, self.report(docs, benchmark).filter("NOT contaminated")
        )

    def remove_spans(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Remove every matched word from `text`, along with the punctuation and whitespace before it.

        A null text stays null. Different texts with the same id also lose the words at each other's matched positions.
        """
        spans = self.report(docs, benchmark).select("doc_id", "spans")
        text = F.col("row.text")
        has_hits = F.size("spans") > 0
        rows = pack_rows(docs).join(spans, "doc_id")
        rows = rows.withColumn(
            "pieces", F.when(has_hits, split_after_words(text, WORD_CHARACTER))
        )
        unmatched_slices = F.zip_with(
            F.array_prepend(F.col("spans.end"), 0),
            F.array_append(F.col("spans.start"), F.size("pieces")),
            lambda start, end: F.slice(
                "pieces", start + 1, F.greatest(end - start, F.lit(0))
            ),
        )
        cleaned = F.when(
            has_hits, F.array_join(F.flatten(unmatched_slices), "")
        ).otherwise(text)
        return unpack_rows(rows, text=cleaned)

    def _item_windows(self, benchmark: DataFrame) -> DataFrame:
        """Return `item_id`, `phrase`, `length` and `hash` for each item's distinct windows."""
        items = benchmark.select(
            "item_id", plain_words(F.col("text")).alias("words")
        ).filter(F.size("words") > 0)
        starts = F.sequence(
            F.lit(1), F.greatest(F.size("words") - self.window + 1, F.lit(1))
        )
        windows = items.withColumn("start", F.explode(starts)).select(
            "item_id", F.slice("words", F.col("start"), self.window).alias("words")
        )
        window_cols = {
            "phrase": F.array_join("words", " "),
            "length": F.size("words"),
            "hash": F.xxhash64(word_hashes(F.col("words"))),
        }
        return (
            windows.withColumns(window_cols).select("item_id", *window_cols).distinct()
        )

    def _scan(self, docs: DataFrame, windows: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_words` and `start` for first windows and hash matches. Only matches have a `phrase`."""
        n_windows, lengths = windows.agg(
            F.count("*"), F.sort_array(F.collect_set("length"))
        ).first()
        n_scans = max(1, -(-n_windows // self.max_broadcast_hashes))
        scans = []
        for scan_index in range(n_scans):
            hashes = windows.filter(
                F.pmod("hash", F.lit(n_scans)) == scan_index
            ).select(F.col("hash").alias("known"))
            joined = word_windows(docs, lengths or [self.window]).join(
                F.broadcast(hashes), F.col("hash") == F.col("known"), "left"
            )
            phrase = F.when(F.isnotnull("known"), window_phrase())
            filtered = joined.filter(F.isnotnull("known") | (F.col("start") == 0))
            scans.append(
                materialize(
                    filtered.select(
                        "doc_id", "n_words", "start", phrase.alias("phrase")
                    )
                )
            )
        return reduce(DataFrame.union, scans)


def _distinct_windows(item_windows: DataFrame) -> DataFrame:
    """Return `phrase`, `length` and `hash` per distinct window, with an `item_set` digest that is combined map-side."""
    digest_halves = [
        F.bit_xor(F.xxhash64(F.lit(half), "item_id")).alias(half)
        for half in ("high", "low")
    ]
    return item_windows.groupBy("phrase", "length", "hash").agg(
        F.struct(*digest_halves).alias("item_set")
    )


def _with_item_ids(
    doc_hits: DataFrame, windows: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Add the sorted `item_ids` of each document's `item_sets` to `doc_hits`."""
    representatives = windows.groupBy("item_set").agg(F.min("phrase").alias("phrase"))
    members = skew_join(
        item_windows, representatives, ["phrase"], spread_by="item_id"
    ).select("item_set", "item_id")
    doc_item_sets = doc_hits.select("doc_id", F.explode("item_sets").alias("item_set"))
    items_by_doc = skew_join(
        doc_item_sets, members, ["item_set"], spread_by="doc_id"
    ).groupBy("doc_id")
    return doc_hits.join(
        items_by_doc.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")),
        "doc_id",
    )
