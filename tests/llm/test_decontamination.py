"""Test benchmark matching against a brute-force search, and removal against hand-computed examples."""

import re

import pytest

from chronopanel.llm.decontamination import Decontaminator
from chronopanel.session import create_small_dataframe
from tests.comparison import collect_by_key
from tests.llm.samples import (
    documents,
    ids,
    random_words,
    add_duplicate_and_null_id_rows,
)


def benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def split_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def search(text, items, ngram_size):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item)) for item_id, item in items
    ):
        length = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[start : start + length])
            for start in range(len(item_words) - length + 1)
        }
        for start in range(len(words) if item_words else 0):
            if tuple(words[start : start + length]) in ngrams:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return len(words), hit_positions, sorted(matched_ids)


@pytest.mark.parametrize("max_broadcast_hashes", [1000, 12])
def test_hits_match_brute_force_regardless_of_broadcast_limit(
    spark, max_broadcast_hashes
):
    items = [
        (i, " ".join(random_words(100 + i, length, 4)))
        for i, length in enumerate([3, 4, 6, 9, 20])
    ]
    items += [(7, None), (8, "?!"), (9, "ÉTÉ"), (10, items[0][1]), items[1]]
    texts = [", ".join(random_words(seed, seed * 3, 4)).upper() for seed in range(30)]
    texts += [
        None,
        "",
        "été",
        "Été",
        "ÉtÉ!",
        items[0][1],
        " ".join(random_words(0, 50_000, 4)),
    ]
    report = Decontaminator(6, 5, max_broadcast_hashes).report(
        documents(spark, texts), benchmark(spark, items)
    )
    report = collect_by_key(report, "doc_id")
    for doc_id, text in enumerate(texts):
        n_words, hit_positions, item_ids = search(text, items, 6)
        row = report[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert [position for span in row.spans for position in range(*span)] == sorted(
            hit_positions
        )


def test_reports_instruction_shared_by_many_items_and_documents(spark):
    instruction = random_words(1, 30)
    items = [(i, " ".join(instruction + [f"question{i}"])) for i in range(2000)]
    items += [
        (None, " ".join(instruction)),
        (2000, " ".join(instruction[:13])),
        (2001, "own words"),
        items[5],
    ]
    texts = [" ".join(instruction[1:])] * 300 + [
        " ".join(instruction * 500),
        " ".join(instruction[-12:]),
    ]
    texts += [f"{texts[-1]} question5, own words"]
    report = Decontaminator().report(documents(spark, texts), benchmark(spark, items))
    actual = report.orderBy("doc_id").toArrow().to_pydict()
    assert actual["item_ids"] == [[*range(2000)]] * 300 + [
        [*range(2001)],
        [],
        [5, 2001],
    ]
    assert actual["n_hit"] == [29] * 300 + [15_000, 0, 15]


def test_drops_documents_at_five_percent_overlap(spark):
    item = random_words(1, 13)
    texts = [
        " ".join(item + ["x"] * 247),
        " ".join(item + ["x"] * 248),
        " ".join(item[:12]),
        None,
    ]
    docs = add_duplicate_and_null_id_rows(documents(spark, texts), 2)
    cleaned_df = Decontaminator().drop_documents(
        docs, benchmark(spark, [(None, " ".join(item))])
    )
    assert cleaned_df.columns == docs.columns
    assert ids(cleaned_df) == [1, 2, 2, 3]


def test_remove_spans_preserves_other_text_and_columns(spark):
    texts = [
        "Keep \U0001f600: What is LOVE? Keep, what-is love.",
        "what is love",
        " clean  text ",
        None,
    ]
    cleaned_df = Decontaminator().remove_spans(
        documents(spark, texts), benchmark(spark, [(1, "what is love")])
    )
    rows = cleaned_df.orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        "Keep \U0001f600? Keep.",
        "",
        " clean  text ",
        None,
    ]
    assert rows[0].spans == "own spans"


def test_remove_spans_handles_duplicate_rows_and_long_texts(spark):
    docs = add_duplicate_and_null_id_rows(
        documents(spark, ["a secret b", "x " * 200_000 + "secret."]), 0
    )
    rows = (
        Decontaminator()
        .remove_spans(docs, benchmark(spark, [(1, "secret")]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == ["a b", "a b", "x " * 199_999 + "x."]


def test_empty_tables(spark):
    assert (
        ids(
            Decontaminator().remove_spans(
                documents(spark, []), benchmark(spark, [(1, "a")])
            )
        )
        == []
    )
    assert ids(
        Decontaminator().drop_documents(documents(spark, ["a"]), benchmark(spark, []))
    ) == [0]
    assert (
        ids(Decontaminator().report(documents(spark, []), benchmark(spark, [(1, "a")])))
        == []
    )
