"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two word bigram models are trained: a target model on in-domain documents and a background model on the whole corpus.
They share a vocabulary and smoothing, and the background counts are scaled to the target size, so differences in loss
reflect the text rather than the models.

The vocabulary and counts are never collected on one node, so both can grow with the corpus. Blocks of documents
exchange counts in two rounds (see `corpus_counts`): first unigram counts, which determine the vocabulary, and then
bigram counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronopanel.llm import arrays
from chronopanel.llm.corpus import total_text_bytes, select_texts
from chronopanel.llm.corpus_counts import choose_block_count, map_with_corpus_counts

_KEY_BITS = 62

# The lowest keys are reserved and never assigned to a hash. For unigrams, they are the out-of-vocabulary (OOV) and text
# boundary tokens. For bigrams, they hold three totals: OOV token count, total token count and vocabulary size.
_UNKNOWN, _BOUNDARY = 0, 1
_N_RESERVED = 3

# Each block holds a fraction of each word's occurrences, and these fractions sum to the vocabulary size. They are sent
# as fixed-point integers with this scale, which keeps the rounded sum exact for up to this many blocks.
_SHARE_UNITS = 1 << 24


def _keys(hashes: np.ndarray) -> np.ndarray:
    return np.maximum((hashes >> 64 - _KEY_BITS).view(np.int64), _N_RESERVED)


def _within_row_counts(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the number of times each value occurs within its own row."""
    codes, _ = pd.factorize(rows << 32 | values)
    return np.bincount(codes)[codes]


class _TokenizedBlock:
    """A dictionary-encoded block of texts, where `places` holds each token's index into the distinct `words`.

    Every text with at least one word ends with a boundary token. Rows with null text are markers, not documents: they
    flag their `doc_id` as part of the target set.
    """

    def __init__(self, rows: pa.Table) -> None:
        is_document = rows["text"].is_valid()
        docs = rows.filter(is_document)
        target_ids = rows["doc_id"].filter(pc.invert(is_document))
        self.doc_ids = docs["doc_id"]
        self.is_target = pc.is_in(
            docs["doc_id"], target_ids.combine_chunks()
        ).to_numpy()

        keys = [np.zeros(0, np.int64)]
        lengths = [np.zeros(0, np.int64)]
        for batch in arrays.slice_text_batches(docs.to_batches()):
            hashes, offsets = arrays.hash_words(batch["text"])
            has_words = np.diff(offsets) > 0
            keys.append(np.insert(_keys(hashes), offsets[1:][has_words], _BOUNDARY))
            lengths.append(np.diff(offsets) + has_words)
        self.places, self.words = pd.factorize(np.concatenate(keys), sort=True)
        self.n_tokens = np.concatenate(lengths)
        self.in_target = np.repeat(self.is_target, self.n_tokens).astype(bool)

    def tally(self, keys: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Return `keys` stacked with their target and overall counts. `places` is each token's index into `keys`."""
        counts = (
            np.bincount(indices, minlength=len(keys))
            for indices in (places[self.in_target], places)
        )
        return np.stack([keys, *counts])

    def pairs(self, in_vocab: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct bigram keys and, for each token, the index of the bigram that ends with it."""
        tokens = np.where(in_vocab, self.words, _UNKNOWN).view(np.uint64)[self.places]
        return np.unique(
            _keys(arrays.mix64(np.roll(tokens, 1) * arrays.GOLDEN + tokens)),
            return_inverse=True,
        )


def _count_words(rows: pa.Table) -> np.ndarray:
    block = _TokenizedBlock(rows)
    return block.tally(block.words, block.places)


@dataclass(frozen=True)
class CrossEntropyDifference:
    """Scores documents using a target and a background bigram model.

    Texts are split on ASCII whitespace, with A-Z lowercased. The vocabulary has no size limit and contains every word
    that occurs at least `min_count` times in the target set. All other words map to a single OOV token. Bigrams use
    Dirichlet smoothing: P(b | a) = (count(a, b) + `prior_weight` * P(b)) / (count(a) + `prior_weight`).
    `block_bytes` is the amount of text a task holds at a time; it affects performance but not results.
    """

    min_count: int = 2
    prior_weight: float = 1000.0
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if min(self.min_count, self.prior_weight, self.block_bytes) <= 0:
            raise ValueError("min_count, prior_weight and block_bytes must be positive")

    def score(self, docs: DataFrame, target_ids: DataFrame) -> DataFrame:
        """Return `doc_id`, `is_target`, `n_tokens`, `target_loss`, `background_loss` and `score` for each row.

        The target set is the rows of `docs` whose `doc_id` is in `target_ids`; to use an external sample, union it into
        `docs` first. Losses are mean bits per token, including the end-of-text token. `score` is the target loss minus
        the background loss, so lower means more similar to the target. Scoring is leave-one-out: each row's own counts
        are excluded from both models, so target documents gain no advantage from being in the training data. Duplicate
        rows count as separate documents. Texts without words have null losses. If the target set has no words, both
        models are uniform and all scores are 0.
        """
        texts = select_texts(docs)
        markers = target_ids.select(F.col("doc_id").cast("bigint")).dropna().distinct()
        n_bytes = total_text_bytes(texts)
        # Each target marker is partitioned into the same block as its document, which avoids a join on the texts.
        return map_with_corpus_counts(
            texts.unionByName(markers, allowMissingColumns=True),
            choose_block_count(docs.sparkSession, n_bytes, self.block_bytes),
            _KEY_BITS,
            [_count_words, self._count_pairs],
            self._losses,
            "doc_id bigint, is_target boolean, n_tokens bigint, target_loss double, background_loss double",
        ).withColumn("score", F.col("target_loss") - F.col("background_loss"))

    def _is_known(self, block: _TokenizedBlock, unigrams: np.ndarray) -> np.ndarray:
        return (unigrams[0] >= self.min_count) | (block.words == _BOUNDARY)

    def _count_pairs(self, rows: pa.Table, unigrams: np.ndarray) -> np.ndarray:
        """Return a block's partial counts for the three reserved totals and its bigrams, given corpus unigram counts."""
        block = _TokenizedBlock(rows)
        in_vocab = self._is_known(block, unigrams)
        local_counts = block.tally(block.words, block.places)[1:]
        fractions = (local_counts[-1] / unigrams[-1])[
            in_vocab & (block.words != _BOUNDARY)
        ]
        totals = [
            local_counts[:, ~in_vocab].sum(axis=1),
            local_counts.sum(axis=1),
            [round(fractions.sum() * _SHARE_UNITS)] * 2,
        ]
        reserved = np.vstack([np.arange(_N_RESERVED), np.column_stack(totals)])
        return np.hstack([reserved, block.tally(*block.pairs(in_vocab))])

    def _losses(
        self, rows: pa.Table, unigrams: np.ndarray, bigrams: np.ndarray
    ) -> pa.Table:
        """Compute each document's mean loss under both models from the corpus counts of its block's n-grams."""
        block = _TokenizedBlock(rows)
        (n_oov, token_totals, scaled_vocab_size), bigrams = (
            bigrams[:, :_N_RESERVED].T,
            bigrams[:, _N_RESERVED:],
        )
        vocab_size = round(scaled_vocab_size[0] / _SHARE_UNITS) + len(
            (_UNKNOWN, _BOUNDARY)
        )
        in_vocab = self._is_known(block, unigrams)
        n_tokens = block.n_tokens
        offsets = arrays.lengths_to_offsets(block.n_tokens)
        # The OOV token uses the index after the block's last distinct word.
        token_ids, (_, bigram_ids) = np.where(
            in_vocab[block.places], block.places, len(block.words)
        ), block.pairs(in_vocab)
        doc_indices = arrays.offsets_to_row_indices(offsets)
        doc_unigrams = _within_row_counts(token_ids, doc_indices)
        doc_bigrams = _within_row_counts(bigram_ids, doc_indices)
        target_size = token_totals[0] - block.in_target * n_tokens[doc_indices]

        result = {
            "doc_id": block.doc_ids,
            "is_target": pa.array(block.is_target, pa.bool_()),
            "n_tokens": n_tokens,
        }
        for loss_col, model_idx, in_training in (
            ("target_loss", 0, block.in_target),
            ("background_loss", -1, 1),
        ):
            scale = target_size / np.maximum(
                token_totals[model_idx] - in_training * n_tokens[doc_indices], 1
            )
            unigram_counts = scale * (
                np.append(unigrams[model_idx], n_oov[model_idx])[token_ids]
                - in_training * doc_unigrams
            )
            bigram_counts = scale * (
                bigrams[model_idx][bigram_ids] - in_training * doc_bigrams
            )
            unigram_probs = (unigram_counts + 1) / (target_size + vocab_size)
            # The context of a text's first token is the boundary token, whose count is stored at the end of that text.
            context_counts = np.roll(unigram_counts, 1)
            context_counts[offsets[:-1][n_tokens > 0]] = unigram_counts[
                offsets[1:][n_tokens > 0] - 1
            ]
            bits = -np.log2(
                (bigram_counts + self.prior_weight * unigram_probs)
                / (context_counts + self.prior_weight)
            )
            result[loss_col] = pa.array(
                arrays.row_sums(bits, offsets) / np.maximum(n_tokens, 1),
                mask=n_tokens == 0,
            )
        return pa.table(result)
