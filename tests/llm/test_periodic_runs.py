"""Compare Lyndon arrays and periodic runs with brute-force references. All texts are synthetic."""

import hashlib
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import groupby, product

import numpy as np
import pytest

from chronopanel.llm.lyndon import lyndon_array, find_maximal_runs
from chronopanel.llm.periodic_runs import RunFinder, summarize_runs
from tests.llm.samples import (
    documents,
    ids,
    random_words,
    add_duplicate_and_null_id_rows,
)


def brute_force_runs(words, min_words, min_repeats):
    """Find runs by trying every period. A span with multiple periods is reported with the smallest one."""
    symbols = np.unique(words, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(np.r_[False, symbols[period:] == symbols[:-period], False])
        ).tolist()
        for start, end in zip(boundaries[::2], boundaries[1::2]):
            if end + period - start >= max(min_words, min_repeats * period):
                period_by_span.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def collapsed(words, runs):
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_positions)


def build_expected_report(words):
    runs = brute_force_runs(words, 24, 3)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    texts = "".join("{},{},{}\n".format(*run) for run in runs), collapsed(words, runs)
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
    return (
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        *digests,
    )


def make_nested_repeats(rng, depth):
    if not depth:
        return rng.choices(["a", "A", "b", "é"], k=rng.randrange(4))
    unit = make_nested_repeats(rng, depth - 1)
    return (
        make_nested_repeats(rng, depth - 1)
        + unit * rng.randrange(1, 6)
        + unit[: rng.randrange(len(unit) + 1)]
    )


def test_lyndon_array_returns_longest_lyndon_word_lengths():
    def is_lyndon(word):
        return all(word < word[start:] for start in range(1, len(word)))

    rng = random.Random(0)
    for text in [
        (),
        *product(range(3), repeat=7),
        *(rng.choices(range(2), k=40) for _ in range(100)),
    ]:
        expected = [
            max(n for n in range(1, len(text) - i + 1) if is_lyndon(text[i:][:n]))
            for i in range(len(text))
        ]
        assert lyndon_array(np.array(text)) == expected


def test_finds_all_runs_in_short_sequences_without_crossing_row_boundaries():
    rows = list(product(range(2), repeat=11))
    runs = find_maximal_runs(np.ravel(rows), 11 * np.arange(len(rows) + 1)).tolist()
    actual = {
        row: [(start % 11, *rest) for start, *rest in row_runs]
        for row, row_runs in groupby(runs, lambda run: run[0] // 11)
    }
    assert actual == {
        row: brute_force_runs(symbols, 2, 2) for row, symbols in enumerate(rows)
    }


@pytest.mark.parametrize("finder", [RunFinder(), RunFinder(2, 2), RunFinder(9, 4)])
def test_runs_and_collapsed_texts_match_brute_force(spark, finder):
    rng = random.Random(1)
    texts = [make_nested_repeats(rng, 3) for _ in range(300)]
    texts += [
        ["x"] * 23,
        ["x"] * 24,
        random_words(0, 8) * 3,
        (random_words(0, 9) * 3)[1:],
    ]
    actual = sorted(
        finder.find(
            documents(spark, [" \n".join(["", *words, ""]) for words in texts])
        ).collect()
    )
    runs = [
        brute_force_runs(words, finder.min_words, finder.min_repeats) for words in texts
    ]
    assert sum(map(len, runs)) > 100
    assert actual == list(
        zip(range(len(texts)), map(len, texts), runs, map(collapsed, texts, runs))
    )


def test_very_long_runs_avoid_quadratic_time(spark):
    unit = random_words(0, 40_000)
    texts = [
        " ".join(["x"] * 150_000 + ["y"] + ["x"] * 150_001),
        " ".join(["start", *unit * 3, "end"]),
    ]
    assert [
        row[2:] for row in sorted(RunFinder().find(documents(spark, texts)).collect())
    ] == [
        ([(0, 150_000, 1), (150_001, 150_001, 1)], "x y x"),
        ([(1, 120_000, 40_000)], " ".join(["start", *unit, "end"])),
    ]


def test_report_breaks_ties_by_start_and_handles_edge_case_rows(spark):
    texts = [
        "a b " * 24 + "c " * 24,
        "a b c " * 8 + "d e " * 12 + "d",
        None,
        "",
        " \t",
        "no loop",
    ]
    report = summarize_runs(
        RunFinder().find(add_duplicate_and_null_id_rows(documents(spark, texts), 1))
    )
    expected = [
        (doc_id, *build_expected_report((texts[doc_id] or "").split()))
        for doc_id in (0, 1, 1, 2, 3, 4, 5)
    ]
    assert [row[1:6] for row in expected[:2]] == [
        (2, 0, 48, 2, 24_000),
        (2, 24, 25, 2, 12_500),
    ]
    assert sorted(report.collect()) == expected


def test_handles_empty_input(spark):
    assert ids(summarize_runs(RunFinder().find(documents(spark, [])))) == []
    assert ids(RunFinder().remove_repeats(documents(spark, []))) == []


def remove_repeats(text):
    runs = brute_force_runs(text.split(), 24, 3)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return "".join(
        token
        for i, token in enumerate(re.findall(r"\s*\S+|\s+", text))
        if i not in dropped_positions
    )


def test_remove_repeats_preserves_whitespace_and_other_columns(spark):
    rng = random.Random(2)
    separators = [" ", "\n\n", "\t "]
    texts = [
        "".join(
            word + rng.choice(separators) for word in ["", *make_nested_repeats(rng, 3)]
        )
        for _ in range(200)
    ]
    manual_cases = {
        None: None,
        "": "",
        "Title\n\n" + "buy now " * 100_000 + "\nEnd": "Title\n\nbuy now \nEnd",
    }
    expected = {text: remove_repeats(text) for text in texts} | manual_cases
    assert sum(text != cleaned for text, cleaned in expected.items()) > 50
    docs = add_duplicate_and_null_id_rows(documents(spark, [*texts, *manual_cases]), 1)
    actual = Counter(RunFinder().remove_repeats(docs).collect())
    assert actual == Counter(
        tuple({**row.asDict(), "text": expected[row.text]}.values())
        for row in docs.collect()
    )
