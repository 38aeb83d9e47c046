"""Test source targets against hand-computed values, and budget allocation against a sequential reference."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from chronopanel.llm.mixing import Mixture, cyclic_weights, document_sizes
from chronopanel.llm.queries import source_mix
from chronopanel.session import create_small_dataframe
from tests.comparison import collect_by_key
from tests.llm.samples import documents, random_words, add_duplicate_and_null_id_rows

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = [None, "\U0001f600", "～", "a", "B", ""]
    sizes = create_small_dataframe(
        spark,
        [(doc_id, source, 1) for doc_id, source in enumerate(sources)],
        SIZES_SCHEMA,
    )
    weights = dict(cyclic_weights(sizes, (1.0, 2.0, 3.0)).collect())
    assert weights == {"": 1, "B": 2, "a": 3, "～": 1, "\U0001f600": 2, None: 3}


def test_shortfall_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = create_small_dataframe(
        spark,
        [(1, "a", 860), (2, "b", 130), (3, None, 10), (4, "c", None), (5, "d", 0)],
        SIZES_SCHEMA,
    )
    weights = create_small_dataframe(
        spark, [("a", 1.0), ("b", 2.0), (None, 3.0), ("c", 1.0)], WEIGHTS_SCHEMA
    )
    plan = collect_by_key(Mixture().plan(sizes, weights), "source")
    # Source b's share exceeds its cap of 390 only after the null source is capped at 30.
    assert {source: row.target for source, row in plan.items()} == {
        "a": 580,
        "b": 390,
        None: 30,
        "c": 0,
        "d": 0,
    }
    assert all(row.taken == row.target for row in plan.values())


def test_distributed_allocation_matches_sequential_reference(spark, small_dir):
    rows = (
        source_mix(spark, small_dir).orderBy(F.xxhash64("doc_id", F.lit(0))).collect()
    )
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    remaining_budget = {source: int(target + 0.5) for source, target in targets.items()}
    expected = Counter()
    for row in rows * 3:
        allocated = min(row.size, remaining_budget[row.source])
        expected[row.doc_id] += allocated
        remaining_budget[row.source] -= allocated
    assert not any(remaining_budget.values())
    assert {row.doc_id: row.taken for row in rows} == expected


def test_mixed_documents_match_word_budgets_exactly(spark):
    texts = {
        doc_id: " \n".join(random_words(doc_id, 10)) + " " for doc_id in range(10)
    } | {10: None, 11: " "}
    docs = documents(spark, texts).withColumn(
        "source", F.when(F.col("doc_id") < 3, "rare")
    )
    docs = add_duplicate_and_null_id_rows(docs, 1)
    sizes = document_sizes(docs)
    plan = Mixture().plan(
        sizes,
        create_small_dataframe(spark, [("rare", 3.0), (None, 1.0)], WEIGHTS_SCHEMA),
    )
    mixed = Mixture().mixed_documents(docs, plan).collect()
    word_counts = Counter(row.source for row in mixed for _ in row.text.split())
    assert word_counts == {"rare": 75, None: 25}
    assert all(
        texts[row.doc_id].startswith(row.text) and row["size"] == "own size"
        for row in mixed
    )
    assert Counter(row.epoch for row in mixed if row.source) == {0: 3, 1: 3, 2: 2}
    assert len({row.mix_key for row in mixed}) == len(mixed)


@pytest.mark.parametrize("rows", [[], [(1, "a", 0)]])
def test_corpus_without_words_gets_zero_allocation(spark, rows):
    sizes = create_small_dataframe(spark, rows, SIZES_SCHEMA)
    plan = Mixture().plan(sizes, cyclic_weights(sizes, (1.0,)))
    assert [(row.target, row.taken) for row in plan.collect()] == [(0, 0)] * len(rows)
