"""Detect and collapse periodic runs: spans in which a text repeats the same word sequence consecutively.

These runs come from broken crawlers, spam and degenerate model output. Detection is exact for any period and uses
word-level Lyndon arrays (see `lyndon`). Every word in a run is part of an n-gram that occurs at least twice in the
text, so the arrays are only built for spans covered by duplicate n-grams. Documents are processed independently,
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronopanel.llm import arrays
from chronopanel.llm.corpus import select_valid_texts
from chronopanel.llm.lyndon import find_maximal_runs

_RUN_FIELDS = ("start", "length", "period")


def _span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions covered by any `[start, end)` span."""
    start_counts, end_counts = (
        np.bincount(bounds, minlength=size + 1)[:size] for bounds in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts) > 0


class _TokenizedTexts(NamedTuple):
    """The words of concatenated texts, with each word's byte offset and length, and each text's word `offsets`."""

    strings: pa.Array
    firsts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray


def _split(data: np.ndarray, byte_offsets: np.ndarray) -> _TokenizedTexts:
    is_word_byte = ~arrays.is_whitespace(data)
    starts, lengths = arrays.find_runs(byte_offsets, is_word_byte)
    strings = arrays.to_binary_array(
        data[is_word_byte], arrays.lengths_to_offsets(lengths)
    ).view(pa.string())
    return _TokenizedTexts(
        strings, starts, lengths, np.searchsorted(starts, byte_offsets)
    )


@dataclass(frozen=True)
class RunFinder:
    """Finds runs of at least `min_words` words and `min_repeats` periods.

    Words are split on ASCII whitespace and compared byte for byte. A run is a maximal periodic span: words that are its
    smallest period apart are equal, and it cannot be extended in either direction.
    """

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if min(self.min_words, self.min_repeats) < 2:
            raise ValueError("min_words and min_repeats must be at least 2")

    def find(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_words`, `runs` and `collapsed` for each row.

        Each run has a `start` (zero-based word offset), a `length` and a `period`. Runs are sorted by start and period,
        and may overlap or nest. `collapsed` is the space-joined words left after dropping all but the first period of
        every run. Null or blank texts have no runs and collapse to "". Duplicate rows each produce an output row.
        """

        def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(self._scan, arrays.slice_text_batches(batches))

        run_schema = ", ".join(f"{name}: bigint" for name in _RUN_FIELDS)
        schema = f"doc_id bigint, n_words bigint, runs array<struct<{run_schema}>>, collapsed string"
        return select_valid_texts(docs).mapInArrow(scan_batches, schema)

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Return all rows and columns of `docs`, with each run in `text` collapsed to its first period.

        This keeps the same words as `collapsed`, but removes only the whitespace preceding each dropped word, so line
        and paragraph breaks are preserved. Null texts stay null. Texts without runs are unchanged, except that invalid
        UTF-8 is replaced.
        """

        @F.arrow_udf("string")
        def collapse_runs(texts: pa.Array) -> pa.Array:
            batches = arrays.slice_text_batches([pa.record_batch({"text": texts})])
            return pa.chunked_array(
                [self._shorten(batch["text"]) for batch in batches], pa.string()
            ).combine_chunks()

        valid_text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
        return docs.withColumn(
            "text", F.when(F.isnotnull("text"), collapse_runs(valid_text))
        )

    def _runs(
        self, data: np.ndarray, tokens: _TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts, lengths and periods of the runs. Starts are word indices across all texts in `tokens`."""
        span_starts, span_lengths = self._repetitive_stretches(
            arrays.hash_spans(data, tokens.firsts, tokens.sizes), tokens.offsets
        )
        positions = arrays.concat_ranges(span_starts, span_lengths)
        runs = find_maximal_runs(
            tokens.strings.take(positions).dictionary_encode().indices.to_numpy(),
            arrays.lengths_to_offsets(span_lengths),
        )
        starts, lengths, periods = runs[
            runs[:, 1] >= np.maximum(self.min_words, self.min_repeats * runs[:, 2])
        ].T
        return positions[starts], lengths, periods

    def _shorten(self, texts: pa.Array) -> pa.Array:
        data, byte_offsets = arrays.to_utf8_bytes(texts)
        tokens = _split(data, byte_offsets)
        (starts, lengths, periods), word_ends = (
            self._runs(data, tokens),
            tokens.firsts + tokens.sizes,
        )
        keep_mask = ~_span_mask(
            len(data), word_ends[starts + periods - 1], word_ends[starts + lengths - 1]
        )
        return arrays.to_binary_array(
            data[keep_mask], arrays.lengths_to_offsets(keep_mask)[byte_offsets]
        ).view(pa.string())

    def _scan(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        data, byte_offsets = arrays.to_utf8_bytes(batch["text"])
        tokens = _split(data, byte_offsets)
        words, offsets, (starts, lengths, periods) = (
            tokens.strings,
            tokens.offsets,
            self._runs(data, tokens),
        )

        keep_indices = np.flatnonzero(
            ~_span_mask(len(words), starts + periods, starts + lengths)
        )
        run_offsets = np.searchsorted(starts, offsets)
        relative_starts = starts - offsets[arrays.offsets_to_row_indices(run_offsets)]
        run_structs = pa.StructArray.from_arrays(
            [relative_starts, lengths, periods], _RUN_FIELDS
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(offsets),
                "runs": arrays.to_list_array(run_structs, run_offsets),
                "collapsed": pc.binary_join(
                    arrays.to_list_array(
                        words.take(keep_indices), np.searchsorted(keep_indices, offsets)
                    ),
                    " ",
                ),
            }
        )

    def _repetitive_stretches(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of candidate spans that fully contain every run.

        A run without its last period equals the same run without its first, and those two copies cover it, so duplicate
        n-grams cover it too. Hash collisions can only widen the spans.
        """
        min_copy_length = self.min_words - self.min_words // self.min_repeats
        ngram_hashes = arrays.mix64(
            hashes + arrays.offsets_to_row_indices(offsets).view(np.uint64)
        )
        ngram_size = 1
        while 2 * ngram_size <= min_copy_length:
            ngram_hashes = (
                arrays.mix64(ngram_hashes[:-ngram_size]) + ngram_hashes[ngram_size:]
            )
            ngram_size = 2 * ngram_size
        duplicate_starts = np.flatnonzero(pd.Index(ngram_hashes).duplicated(keep=False))
        starts, lengths = arrays.find_runs(
            offsets,
            _span_mask(len(hashes), duplicate_starts, duplicate_starts + ngram_size),
        )
        return starts[lengths >= self.min_words], lengths[lengths >= self.min_words]


def most_repeated_run() -> Column:
    """Return the first run in `runs` with the highest length-to-period ratio (compared exactly), or null if empty."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate("runs", F.get("runs", 0), pick_more_repeated)


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Flatten each `RunFinder.find` row into its run count, most repeated run, and hashes of runs and collapsed text."""
    lines = F.transform(
        "runs",
        lambda run: F.concat(
            F.concat_ws(",", *(run[name] for name in _RUN_FIELDS)), F.lit("\n")
        ),
    )
    return runs_df.withColumn("best", most_repeated_run()).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
