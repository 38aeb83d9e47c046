"""Test that each pipeline stage drops exactly the documents it is meant to filter out. All texts are synthetic."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from chronopanel.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from chronopanel.session import create_small_dataframe
from tests.llm.samples import CONFLICTING_COLUMNS, documents, ids, random_words


def write_corpus(spark, data_dir, docs, labels, benchmark_items):
    for table, rows in (
        (DOCUMENTS, docs),
        (LABELS, labels),
        (BENCHMARK, benchmark_items),
    ):
        create_small_dataframe(spark, rows, table.ddl).write.parquet(
            table.path(str(data_dir))
        )


def test_each_stage_produces_expected_output(spark, tmp_path):
    texts = {doc_id: " ".join(random_words(doc_id, 100)) for doc_id in range(160)}
    low_quality_ids = range(100, 130)
    toxic_ids = range(130, 160)
    benchmark_text = " ".join(random_words(999, 20))
    texts |= {
        doc_id: texts[doc_id].upper().replace(" ", "!! ") for doc_id in low_quality_ids
    }
    texts |= {doc_id: texts[doc_id] + " insult" for doc_id in toxic_ids}
    texts |= {200: texts[1], 201: texts[2] + " more", 3: f"{texts[3]} {benchmark_text}"}
    docs = [
        (doc_id, text, "en", "web" if doc_id % 2 else None, None)
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(doc_id not in low_quality_ids), int(doc_id in toxic_ids))
        for doc_id in range(160)
        if doc_id % 5
    ]
    write_corpus(
        spark,
        tmp_path,
        [*docs, docs[7], (None, "no id", None, None, None)],
        labels,
        [(1, benchmark_text)],
    )

    mixed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    expected_ids = sorted([*texts, 7])
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, ([*low_quality_ids, *toxic_ids], [1, 7], [201], [3])
    ):
        expected_ids = sorted((Counter(expected_ids) - Counter(dropped_ids)).elements())
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert (stage_df.schema, ids(stage_df)) == (DOCUMENTS.schema, expected_ids)
    word_counts = dict(
        mixed_df.groupBy("source").agg(F.sum(F.size(F.split("text", " ")))).collect()
    )
    assert word_counts == {"web": 3300, None: 6600}
    assert (
        mixed_df.filter(F.length("text") == F.col("n_chars")).count()
        == mixed_df.count()
    )


def test_each_stage_handles_edge_case_texts_and_preserves_extra_columns(
    spark, tmp_path
):
    write_corpus(spark, tmp_path, [], [], [(1, "never seen")])
    texts = [None, "", " ", "two words", " ".join(random_words(0, 100_000))]
    docs = documents(spark, texts).withColumnRenamed("epoch", "Epoch")
    docs = docs.withColumns(
        dict.fromkeys(["lang", "source", "MIX_KEY"], F.lit(None).cast("string"))
    )
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, ([0, 1, 2, 3, 4], *[[1, 2, 3, 4]] * 3, [3, 4])
    ):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert sorted(docs.select("doc_id", "text").collect()) == [
            (doc_id, texts[doc_id]) for doc_id in expected_ids
        ]
    row = docs.filter("doc_id = 3").first()
    assert [row[name] for name in CONFLICTING_COLUMNS] == [
        0 if name == "epoch" else f"own {name}" for name in CONFLICTING_COLUMNS
    ]


def test_empty_inputs_produce_empty_mix(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
