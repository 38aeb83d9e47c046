"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage takes a Spark session, the previous stage's output, and the data directory containing the labels and the
benchmark. The four filter stages return their retained rows unchanged, including any extra columns. Every stage treats
null text as empty, drops rows with a null `doc_id`, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronopanel.llm.corpus import BENCHMARK, DOCUMENTS
from chronopanel.llm.decontamination import Decontaminator
from chronopanel.llm.exact_dedup import drop_exact_duplicates
from chronopanel.llm.jaccard_join import JaccardJoin
from chronopanel.llm.mixing import Mixture, cyclic_weights, document_sizes
from chronopanel.llm.quality import CoTraining
from chronopanel.llm.queries import SOURCE_WEIGHTS, quality_criteria
from chronopanel.sources.storage import resolve_output_dir, write_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the co-trained classifier flags as low quality or toxic. Keep all if there are no labels."""
    return CoTraining().drop_rejected(docs, quality_criteria(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Distinct texts that share an id are all kept."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts with no words never match and are always kept."""
    return JaccardJoin().drop_near_copies(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages account for at least 5% of the words."""
    return Decontaminator().drop_documents(docs, BENCHMARK.read(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, preserving the total word count.

    Returns one row per document and `epoch`, with `mix_key` as the sort key. A null source is weighted like any other.
    Texts with no words are excluded, and only one row per id is used. `n_chars` is recomputed because one text per
    source may be truncated. Existing `epoch`, `mix_key` and `n_chars` columns (case-insensitive) are overwritten.
    """
    mixture, sizes = Mixture(), document_sizes(docs)
    plan = mixture.plan(sizes, cyclic_weights(sizes, SOURCE_WEIGHTS))
    return mixture.mixed_documents(docs, plan).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the training mix from the documents in `sf_dir`, writing each stage to Parquet under `output_dir`."""
    base_dir = resolve_output_dir(spark, output_dir)
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs
