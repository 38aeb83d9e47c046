"""Queries that run each operator on the full tables in a data directory and return one flat row per document or phrase."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronopanel.llm.collocations import score_collocations, rank_collocations
from chronopanel.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from chronopanel.llm.decontamination import Decontaminator
from chronopanel.llm.exact_dedup import find_exact_duplicates
from chronopanel.llm.jaccard_join import JaccardJoin
from chronopanel.llm.license_templates import CORE_PHRASES, TEMPLATES
from chronopanel.llm.licenses import scan_licenses
from chronopanel.llm.lm_scoring import CrossEntropyDifference
from chronopanel.llm.mixing import Mixture, cyclic_weights, document_sizes
from chronopanel.llm.periodic_runs import RunFinder, summarize_runs
from chronopanel.llm.phrase_counts import PhraseCounter
from chronopanel.llm.quality import CoTraining
from chronopanel.llm.revisits import resolve_revisits
from chronopanel.llm.secret_scan import MIN_LENGTH, PATTERNS, RANDOM, scan_secrets
from chronopanel.llm.token_counts import (
    max_prefix_length,
    index_prefixes,
    tokens_in_prefix,
)
from chronopanel.llm.token_files import TokenWriter
from chronopanel.llm.warc import RANGE_BYTES, read_archives
from chronopanel.sources.storage import resolve_output_dir

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)


def quality_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels as criteria that a good document meets: `quality` and `civility` (the inverse of `toxic`)."""
    return LABELS.read(spark, data_dir).select(
        "doc_id", "quality", (1 - F.col("toxic")).alias("civility")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mixture weighted by `SOURCE_WEIGHTS`."""
    sizes = document_sizes(DOCUMENTS.read(spark, data_dir))
    return Mixture().plan(sizes, cyclic_weights(sizes, SOURCE_WEIGHTS))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark passages, the matched items, and a contamination flag."""
    report = Decontaminator().report(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    n_items = F.size("item_ids").cast("bigint")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items.alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def secret_spans(
    spark: SparkSession, data_dir: str, *, min_length: int = MIN_LENGTH
) -> DataFrame:
    """List each document's secrets as `kind:start:end` spans, with counts and a digest of the pattern-based matches.

    A span covers the whole match, so for an assignment it includes the name. Spans are sorted by start, then by kind.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = secret["match_start"]
        rank = F.array_position(F.lit([*PATTERNS, RANDOM]), kind)
        label = F.concat_ws(":", kind, start, secret["end"])
        return F.struct(start.alias("start"), rank.alias("rank"), label.alias("label"))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["label"], ","
        )

    counts_by_kind = {
        kind: F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in (*PATTERNS, RANDOM)
    }
    return scan_secrets(DOCUMENTS.read(spark, data_dir), min_length=min_length).select(
        "doc_id",
        *map(counts_by_kind.get, PATTERNS),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        counts_by_kind[RANDOM],
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_path: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds `limit` tokens, and how many characters fit.

    The tokenizer defaults to `$TOKENIZER_DIR/byte_bpe_50k.json`.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    return index_prefixes(DOCUMENTS.read(spark, data_dir), path).select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        tokens_in_prefix().alias("n_tokens"),
        (tokens_in_prefix() > limit).alias("over_limit"),
        max_prefix_length(limit).alias("n_chars_within_limit"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and civility probabilities, and whether to keep it."""
    return CoTraining().classify(
        DOCUMENTS.read(spark, data_dir), quality_criteria(spark, data_dir)
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and best match score. The "base" columns cover only `CORE_PHRASES`."""

    def format_labels(matches_column: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(F.col(matches_column)["label"])), ","
        )

    core_template_ids = [TEMPLATES.index(phrase) for phrase in CORE_PHRASES]
    scanned_docs = scan_licenses(DOCUMENTS.read(spark, data_dir))
    return scanned_docs.withColumn(
        "base",
        F.filter("matches", lambda match: match["template"].isin(core_template_ids)),
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").cast("bigint").alias("first_word"),
        F.array_max("base.start").cast("bigint").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the subset labelled high-quality and civil and the corpus."""
    target = quality_criteria(spark, data_dir).filter("quality = 1 AND civility = 1")
    return CrossEntropyDifference().score(DOCUMENTS.read(spark, data_dir), target)


def archive_revisits(
    spark: SparkSession, archives_dir: str, *, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Resolve each not-modified revisit record in a directory of WARC files to the headers and payload it refers to."""
    return resolve_revisits(read_archives(spark, archives_dir, range_bytes))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the size of its exact-duplicate group and which member is retained."""
    return find_exact_duplicates(DOCUMENTS.read(spark, data_dir))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates.

    Two documents are linked if their 5-word shingles have a Jaccard similarity of at least 0.75.
    """
    return JaccardJoin().components(DOCUMENTS.read(spark, data_dir))


def top_collocations(
    spark: SparkSession,
    data_dir: str,
    *,
    min_count: int = 100,
    max_words: int = 5,
    places: int = 2000,
) -> DataFrame:
    """Return the strongest collocations per language, excluding those that occur only within longer phrases."""
    counts = PhraseCounter(min_count, max_words).count(DOCUMENTS.read(spark, data_dir))
    return rank_collocations(score_collocations(counts), places)


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_path: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write all token ids to `tokens`, then read them back and return each document's offset, length and checksum.

    The tokenizer defaults to `$TOKENIZER_DIR/word_bpe_49k.json`.
    """
    writer = TokenWriter(
        tokenizer_path
        or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        end_id,
    )
    files = writer.write(
        DOCUMENTS.read(spark, data_dir),
        f"{resolve_output_dir(spark, output_dir)}/tokens",
    )
    return files.documents(packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def periodic_runs(
    spark: SparkSession, data_dir: str, *, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Return each document's number of repeated-word runs, its strongest run, and a digest of the text without them."""
    return summarize_runs(
        RunFinder(min_words, min_repeats).find(DOCUMENTS.read(spark, data_dir))
    )
