"""Test count automata against dicts, and collocations against brute-force n-gram counts. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chronopanel.llm.automata import END, CountAutomaton, NgramCounts
from chronopanel.llm.collocations import score_collocations, rank_collocations
from chronopanel.llm.corpus import DOCUMENTS
from chronopanel.llm.phrase_counts import PhraseCounter, PhraseCounts
from chronopanel.llm.queries import top_collocations
from chronopanel.session import create_small_dataframe
from tests.llm.samples import random_words


def build_automaton(counts):
    symbols = sorted({word for gram in counts for word in gram})
    grams = sorted(counts)
    labels = np.array(
        [[*map(symbols.index, gram), *[END] * (6 - len(gram))] for gram in grams], int
    ).reshape(-1, 6)
    weights = np.array([counts[gram] for gram in grams], np.int64)
    return CountAutomaton.from_sorted(
        NgramCounts(pa.array(symbols, pa.string()), labels, weights)
    )


def get_automaton_items(automaton):
    grams = automaton.grams()
    return list(zip(map(tuple, grams.words().to_pylist()), grams.counts))


def count_ngrams(rows, max_words):
    counts = Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            counts[(lang,)] += len(words)
            for length in range(1, max_words + 1):
                counts.update(
                    (lang, *words[start : start + length])
                    for start in range(len(words) - length + 1)
                )
    return counts


def brute_force_collocations(rows, min_count, max_words, places, nested_percent=100):
    counts = count_ngrams(rows, max_words)
    scored = []
    nested = set()
    candidates = {
        gram: freq
        for gram, freq in counts.items()
        if len(gram) > 2 and freq >= min_count
    }
    for (lang, *words), freq in candidates.items():
        subgrams = (
            (lang, *words[start : start + n])
            for n in range(2, len(words))
            for start in range(len(words) - n + 1)
        )
        nested.update(
            gram for gram in subgrams if 100 * freq >= nested_percent * counts[gram]
        )
    for lang, *words in candidates.keys() - nested:
        freq, n = counts[lang, *words], counts[(lang,)]
        splits = [
            (counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            splits, key=lambda split: 1000 * freq * n // (split[0] * split[1])
        )
        scored.append(
            (
                lang,
                " ".join(words),
                freq,
                left,
                right,
                n,
                1000 * freq * n // (left * right),
            )
        )
    scored.sort(key=lambda row: (-row[-1], -row[2], row[1].encode()))
    top_per_lang = (
        [row for row in scored if row[0] == lang][:places]
        for lang in {row[0] for row in scored}
    )
    return sorted(
        (lang, rank, *rest)
        for rows in top_per_lang
        for rank, (lang, *rest) in enumerate(rows, start=1)
    )


def make_corpus_df(spark, rows):
    rows_with_ids = [(i // 2, *row) for i, row in enumerate(rows)]
    df = create_small_dataframe(
        spark, rows_with_ids, "doc_id bigint, text string, lang string"
    )
    return df.repartition(3).withColumns(
        dict.fromkeys(["block", "gram", "range", "lang_hash", "a"], F.lit("own"))
    )


def make_edge_case_rows():
    rng = random.Random(0)
    parts = [
        *random_words(0, 40, 12),
        "New\tYork  CITY",
        "É é",
        "a\x01 b",
        "\U0001f600 ￮",
        "en",
        "x x x x x x",
        *".,;\n\v!",
    ]
    rows = [
        (
            " ".join(rng.choices(parts, k=80)),
            rng.choice(["en", "en", "en", "und", None, ""]),
        )
        for _ in range(200)
    ]
    return (
        rows
        + rows[:9]
        + [
            (None, "en"),
            ("", None),
            (" . ", "blank"),
            (" ".join(random_words(1, 200_000, 20)), "long"),
        ]
    )


def test_union_and_composition_match_dict_counts():
    rng = random.Random(0)
    shards = [
        Counter(
            tuple(rng.choices("abcé"[:n], k=rng.randint(1, 5))) for _ in range(60 * n)
        )
        for n in range(5)
    ]
    automata = [
        CountAutomaton.from_bytes(build_automaton(shard).to_bytes()) for shard in shards
    ]
    assert [get_automaton_items(automaton) for automaton in automata] == [
        sorted(shard.items()) for shard in shards
    ]
    union = CountAutomaton.union(automata)
    total = sum(shards, Counter())
    assert get_automaton_items(union) == sorted(total.items())
    phrases = [rng.choices("abcéz", k=rng.randint(0, 6)) for _ in range(2000)]
    assert list(union.compose(pa.array(phrases))) == [
        total[tuple(phrase)] for phrase in phrases
    ]
    assert not automata[0].compose(pa.array(phrases)).any()


def test_common_suffixes_share_states():
    automaton = build_automaton(
        {(first, second, "end"): 1 for first in "abcdefgh" for second in "stuvwxyz"}
    )
    assert (len(automaton.degrees), len(automaton.arcs)) == (4, 17)


@pytest.mark.parametrize(
    ("counter", "nested_percent"),
    [
        (PhraseCounter(5), 100),
        (PhraseCounter(12, 4, shard_bytes=20_000, range_grams=5000, fan_out=3), 60),
    ],
)
def test_collocations_match_brute_force(spark, counter, nested_percent):
    rows = make_edge_case_rows()
    counts = counter.count(make_corpus_df(spark, rows))
    frequent = {
        gram: n
        for gram, n in count_ngrams(rows, counter.max_words).items()
        if n >= counter.min_count
    }
    assert sorted(
        (tuple(gram), n) for _, gram, n in counts.grams().collect()
    ) == sorted(frequent.items())
    expected = brute_force_collocations(
        rows, counter.min_count, counter.max_words, 150, nested_percent
    )
    assert {row[0] for row in expected} == {"en", "und", "", "long"}
    assert (
        sorted(
            rank_collocations(score_collocations(counts, nested_percent), 150).collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows()[:-1], []], ids=["awkward", "empty"]
)
def test_saved_counts_support_lookups_in_new_session(spark, tmp_path, rows):
    PhraseCounter(5, range_grams=5000).count(make_corpus_df(spark, rows)).write(
        str(tmp_path)
    )
    new_session = spark.newSession()
    counts = {("en", "unseen"): 0, **count_ngrams(rows, 3)}
    lookup_df = create_small_dataframe(
        new_session, [(list(gram),) for gram in counts], "gram array<string>"
    )
    actual = PhraseCounts.read(new_session, str(tmp_path)).look_up(lookup_df).collect()
    assert {tuple(gram): n for gram, n in actual} == {
        gram: n * (n >= 5) for gram, n in counts.items()
    }


def test_top_collocations_match_brute_force(spark, small_dir):
    expected = brute_force_collocations(
        DOCUMENTS.read(spark, small_dir).select("text", "lang").collect(), 100, 5, 2000
    )
    assert expected and sorted(top_collocations(spark, small_dir).collect()) == expected


def test_skewed_prefix_is_split_across_range_partitions(spark):
    rows = [
        (
            ". ".join(
                f"of the {' '.join(random_words(50 * n + i, 3, 9))}" for i in range(50)
            ),
            "en",
        )
        for n in range(100)
    ]
    grams = PhraseCounter(2, range_grams=200).count(make_corpus_df(spark, rows)).grams()
    assert (
        grams.filter("slice(gram, 2, 2) = array('of', 'the')")
        .select("range")
        .distinct()
        .count()
        > 5
    )


def test_scores_are_exact_beyond_64_bits(spark):
    n = 9 * 10**15 + 1
    left = 3 * 10**14 + 7
    right = 10**15 - 1
    freq = 10**14 + 3
    automaton = build_automaton(
        {("en",): n, ("en", "x"): left, ("en", "y"): right, ("en", "x", "y"): freq}
    )
    counts = PhraseCounts(
        create_small_dataframe(
            spark, [(0, automaton.to_bytes())], "range bigint, automaton binary"
        ),
        [],
    )
    assert score_collocations(counts).collect() == [
        ("en", "x y", freq, left, right, n, 1000 * freq * n // (left * right))
    ]


@pytest.mark.parametrize("rows", [[], [(None, None), ("", "en"), ("too rare", "en")]])
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert (
        rank_collocations(
            score_collocations(PhraseCounter().count(make_corpus_df(spark, rows))), 10
        ).count()
        == 0
    )
