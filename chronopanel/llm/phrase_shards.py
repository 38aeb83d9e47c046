"""Extract the sorted n-grams of one corpus shard, pruning those that cannot be frequent.

An n-gram is no more frequent than any of its unigrams or bigrams, whose corpus-wide counts are precomputed and keyed by
truncated hashes. A hash collision can only overestimate a count, so at worst a few rare n-grams escape pruning.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chronopanel.llm import arrays
from chronopanel.llm.automata import END, NgramCounts, build_symbol_table

# Byte lookup tables: a break ends a segment, which no phrase can cross; a blank only separates words.
_IS_BREAK, _IS_BLANK = (
    np.isin(np.arange(256), list(delimiters))
    for delimiters in (b".,;:!?\n\v\f\r", b" \t")
)
_IS_LETTER = ~_IS_BREAK & ~_IS_BLANK


class Shard:
    """The concatenated words of a table with `text`, `lang` and `lang_hash` columns."""

    def __init__(self, rows: pa.Table, key_bits: int) -> None:
        words, hashes, has_next, n_words = zip(
            *map(self._split, arrays.slice_text_batches(rows.to_batches()))
        )
        self._words = pa.concat_arrays(words)
        self._langs = rows["lang"].combine_chunks()
        self._goes_on = np.concatenate(has_next)
        self._n_words = np.concatenate(n_words)
        unigram_hashes = np.concatenate(hashes) + np.repeat(
            rows["lang_hash"].to_numpy().view(np.uint64), self._n_words
        )
        bigram_hashes = arrays.mix64(
            unigram_hashes[:-1] * arrays.GOLDEN + unigram_hashes[1:]
        )[self._goes_on[:-1]]
        self._keys = (
            np.concatenate([unigram_hashes, bigram_hashes]) >> 64 - key_bits
        ).view(np.int64)

    @staticmethod
    def _split(
        rows: pa.RecordBatch,
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Return the words, their hashes, whether each has a next word in its segment, and each text's word count."""
        data, offsets = arrays.to_utf8_bytes(pc.ascii_lower(rows["text"]))
        in_word = _IS_LETTER.take(data)
        starts, lengths = arrays.find_runs(offsets, in_word)
        has_previous = np.ones(len(starts) + 1, bool)
        has_previous[
            np.searchsorted(
                starts, np.append(offsets, np.flatnonzero(_IS_BREAK.take(data)))
            )
        ] = False
        words = arrays.to_binary_array(
            data[in_word], arrays.lengths_to_offsets(lengths)
        ).view(pa.string())
        return (
            words,
            arrays.hash_spans(data, starts, lengths),
            has_previous[1:],
            np.diff(np.searchsorted(starts, offsets)),
        )

    def key_counts(self) -> np.ndarray:
        """Return a two-row array: the sorted distinct unigram and bigram hash keys, and their counts in this shard."""
        return np.stack(np.unique(self._keys, return_counts=True))

    def grams(self, is_frequent: np.ndarray, max_words: int) -> NgramCounts:
        """Count the n-grams whose unigrams and bigrams are all frequent. `is_frequent` aligns with `key_counts`.

        An n-gram's first symbol is its language. A language-only entry counts all of its words, frequent or not.
        """
        is_frequent_key = is_frequent[np.unique(self._keys, return_inverse=True)[1]]
        is_frequent_word = is_frequent_key[: len(self._words)]
        has_next = self._goes_on.copy()
        has_next[self._goes_on] = is_frequent_key[len(self._words) :]
        has_next = (has_next & np.roll(is_frequent_word, -1))[is_frequent_word]
        symbols, labels = build_symbol_table(
            pa.concat_arrays(
                [self._langs.cast(pa.string()), self._words.filter(is_frequent_word)]
            )
        )
        (lang_labels, lang_indices), word_labels = (
            np.unique_inverse(labels[: len(self._langs)]),
            labels[len(self._langs) :],
        )

        lang_only_ngrams = np.full((len(lang_labels), 1 + max_words), END, np.int32)
        lang_only_ngrams[:, 0], prefix_ids = lang_labels, np.repeat(
            lang_indices, self._n_words
        )
        ngrams_by_length = [lang_only_ngrams]
        counts_by_length = [np.bincount(prefix_ids, minlength=len(lang_labels))]
        positions = np.arange(len(word_labels))
        prefix_ids = prefix_ids[is_frequent_word]
        for length in range(1, max_words + 1):
            ngram_codes = prefix_ids * len(symbols) + word_labels[positions]
            distinct_codes, prefix_ids, counts = np.unique(
                ngram_codes, return_inverse=True, return_counts=True
            )
            ngrams_by_length.append(
                ngrams_by_length[-1][distinct_codes // len(symbols)]
            )
            ngrams_by_length[-1][:, length] = distinct_codes % len(symbols)
            counts_by_length.append(counts)
            positions, prefix_ids = (
                positions[has_next[positions]] + 1,
                prefix_ids[has_next[positions]],
            )
        ngrams = NgramCounts(
            symbols, np.concatenate(ngrams_by_length), np.concatenate(counts_by_length)
        )
        order = np.lexsort(ngrams.labels.T[::-1])
        return ngrams.take(order[ngrams.counts[order] > 0])
