"""Compare losses with leave-one-out reference models that are rebuilt for each document."""

import math
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from chronopanel.llm.corpus import DOCUMENTS, LABELS
from chronopanel.llm.lm_scoring import CrossEntropyDifference
from chronopanel.session import create_small_dataframe
from tests.comparison import assert_same_rows, collect_by_key
from tests.llm.samples import (
    documents,
    ids,
    random_words,
    add_duplicate_and_null_id_rows,
)


def reference_loss(tokens, training_texts, target_size, vocab_size, prior_weight):
    unigram_counts = Counter(token for text in training_texts for token in text[1:])
    bigram_counts = Counter(
        bigram for text in training_texts for bigram in pairwise(text)
    )
    scale = target_size / unigram_counts.total()
    total_bits = 0
    for prev_word, word in pairwise(tokens):
        unigram_prob = (scale * unigram_counts[word] + 1) / (target_size + vocab_size)
        total_bits -= math.log2(
            (scale * bigram_counts[prev_word, word] + prior_weight * unigram_prob)
            / (scale * unigram_counts[prev_word] + prior_weight)
        )
    return total_bits / (len(tokens) - 1)


@pytest.mark.parametrize(("min_count", "block_bytes"), [(2, 10**7), (6, 5000)])
def test_losses_match_brute_force(spark, min_count, block_bytes):
    texts = [
        random_words(seed, seed % 30, 40 if seed < 20 else 80) for seed in range(60)
    ] + [random_words(60, 50_000, 90)]
    word_counts = Counter(word for text in texts[:20] for word in text)
    vocab = {word for word, n in word_counts.items() if n >= min_count}
    tokens_by_doc = {
        n: ["|", *(word if word in vocab else "?" for word in text), "|"]
        for n, text in enumerate(texts)
        if text
    }

    docs = documents(spark, ["\t".join(text).upper() or None for text in texts])
    scorer = CrossEntropyDifference(min_count, 5.0, block_bytes)
    scores = collect_by_key(scorer.score(docs, docs.where("doc_id < 20")), "doc_id")
    assert scores[0][1:] == (True, 0, None, None, None)
    for doc_id, tokens in tokens_by_doc.items():
        target = [
            text
            for other_id, text in tokens_by_doc.items()
            if other_id != doc_id and other_id < 20
        ]
        background = [
            text for other_id, text in tokens_by_doc.items() if other_id != doc_id
        ]
        target_size = sum(len(text) - 1 for text in target)
        losses = [
            reference_loss(tokens, training_texts, target_size, len(vocab) + 2, 5.0)
            for training_texts in (target, background)
        ]
        assert scores[doc_id][2:] == pytest.approx(
            (len(tokens) - 1, *losses, losses[0] - losses[1])
        )


def test_held_out_documents_in_target_language_score_lowest(spark, small_dir):
    docs = DOCUMENTS.read(spark, small_dir)
    scores = CrossEntropyDifference().score(
        docs, docs.where("lang = 'de' AND doc_id % 2 = 0")
    )
    prose_ids = LABELS.read(spark, small_dir).where("quality = 1")
    held_out = (
        scores.where("NOT is_target AND n_tokens > 50")
        .join(docs, "doc_id")
        .join(prose_ids, "doc_id")
        .toPandas()
    )
    german = held_out[held_out.lang == "de"]
    assert german.score.quantile(0.9) < held_out[held_out.lang != "de"].score.quantile(
        0.1
    )


def test_vocabulary_over_one_million_words_is_not_truncated(spark):
    n_docs, n_words = 1100, 1000
    words = F.transform(
        F.sequence(F.lit(1), F.lit(n_words)),
        lambda position: F.concat_ws("-", "id", position),
    )
    docs = spark.range(n_docs).select(
        F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text")
    )
    losses = (
        CrossEntropyDifference(min_count=1, prior_weight=1.0)
        .score(docs, docs)
        .toPandas()
        .target_loss
    )

    # With leave-one-out counts, all of a document's words are unseen and the boundary token occurs once per other document.
    n_other_docs = n_docs - 1
    unseen_prob = 1 / (n_other_docs * (n_words + 1) + n_docs * n_words + 2)
    probs = [
        unseen_prob / (n_other_docs + 1),
        *[unseen_prob] * (n_words - 1),
        unseen_prob * (n_other_docs + 1),
    ]
    assert list(losses) == pytest.approx(
        [-sum(map(math.log2, probs)) / len(probs)] * n_docs, rel=1e-10
    )


def test_ignores_null_duplicate_and_unknown_target_ids(spark):
    docs = documents(spark, ["a b a", "b a c", "c c", " "])
    target_ids = create_small_dataframe(
        spark,
        [(0,), (0,), (None,), *((doc_id,) for doc_id in range(50, 90))],
        "doc_id bigint",
    )
    scorer = CrossEntropyDifference(min_count=1)
    assert_same_rows(
        scorer.score(docs, target_ids), scorer.score(docs, docs.where("doc_id = 0"))
    )


def test_handles_duplicate_ids_null_ids_and_empty_inputs(spark):
    docs = add_duplicate_and_null_id_rows(documents(spark, ["a b", "b c c"]), 0)
    scores = CrossEntropyDifference().score(docs, docs.limit(0))
    assert sorted((row.doc_id, row.score) for row in scores.collect()) == [
        (0, 0),
        (0, 0),
        (1, 0),
    ]
    assert ids(CrossEntropyDifference().score(documents(spark, []), docs)) == []
