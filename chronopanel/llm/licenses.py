"""License detection by n-gram diagonal voting, using only built-in Spark functions.

Each word trigram in a document is joined to the template trigrams on its hash. Every hit votes for a diagonal: its
position in the document minus its position in the template. An exact copy puts all votes on one diagonal, while each
inserted or deleted word shifts later votes to an adjacent one. Nearby diagonals are therefore merged into bands, and
the span that each band covers is verified word by word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronopanel.llm.license_templates import TEMPLATES, LicenseTemplate
from chronopanel.llm.words import plain_words, window_phrase, word_hashes, word_windows
from chronopanel.session import create_small_dataframe

NGRAM_SIZE = 3

# Limits the broadcast size while still fitting the full texts of a few hundred licenses.
MAX_TEMPLATE_CHARACTERS = 4_000_000


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return one row per template n-gram: `hash`, `place` (position), `wording` and a `template` metadata struct."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARACTERS} characters of templates at a time"
        )
    rows = [
        (index, label, text, float(min_score))
        for index, (label, text, min_score) in enumerate(templates)
    ]
    df = create_small_dataframe(
        spark, rows, "number int, label string, text string, min_score double"
    )
    df = df.withColumn("words", plain_words(F.col("text")))
    if invalid_row := df.filter(
        (F.size("words") < NGRAM_SIZE) | ~F.col("min_score").between(0.1, 1)
    ).first():
        raise ValueError(
            f"template {invalid_row.number} needs {NGRAM_SIZE} words and a min_score from 0.1 to 1"
        )
    ngram = F.slice("words", F.col("place") + 1, NGRAM_SIZE)
    return df.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.size("words") - NGRAM_SIZE))
    ).select(
        F.xxhash64(word_hashes(ngram)).alias("hash"),
        "place",
        F.array_join(ngram, " ").alias("wording"),
        F.struct(
            "number", "label", "min_score", F.size("words").alias("n_words")
        ).alias("template"),
    )


def _align_votes(votes: Column) -> Column:
    """Greedily align votes and return the span's `start`, `end` and matched word count (`n_matched`).

    A vote counts only if its words equal the template's and it advances in both the document and the template.
    """

    def make_state(
        start: Column, end: Column, template_end: Column, n_matched: Column
    ) -> Column:
        return F.struct(
            start.alias("start"),
            end.alias("end"),
            template_end.alias("place"),
            n_matched.alias("n_matched"),
        )

    def extend_span(acc: Column, vote: Column) -> Column:
        end = vote["start"] + NGRAM_SIZE
        template_end = vote["place"] + NGRAM_SIZE
        n_added = F.least(
            F.lit(NGRAM_SIZE), end - acc["end"], template_end - acc["place"]
        )
        extended = make_state(
            F.coalesce(acc["start"], vote["start"]),
            end,
            template_end,
            acc["n_matched"] + n_added,
        )
        return F.when(vote["is_equal"] & (n_added > 0), extended).otherwise(acc)

    return F.aggregate(
        F.sort_array(votes),
        make_state(F.lit(None).cast("int"), F.lit(0), F.lit(0), F.lit(0)),
        extend_span,
    )


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Scan documents for license text and return `n_words` and `matches` for each `doc_id`.

    Matches are sorted by position and have `start`, `end`, `template`, `label` and `score` fields. Word comparison
    ignores ASCII case and punctuation. Word offsets are zero-based and `end` is exclusive. `template` is the index into
    `templates`. The score is the number of matched words divided by the template or span length, whichever is greater.
    Matches may overlap. Null texts and texts without words have no matches. Rows with a duplicate `doc_id` have their
    votes combined and report the largest word count.
    """
    template_ngrams = _build_template_ngrams(docs.sparkSession, templates)
    diagonal = F.col("start") - F.col("place")
    vote = F.struct(
        "start", "place", (window_phrase() == F.col("wording")).alias("is_equal")
    )
    # Keep each document's first n-gram even if unmatched, so that every document appears in the output. All later
    # steps reuse a single shuffle on doc_id, and no group is larger than one document's votes.
    votes = (
        word_windows(docs, [NGRAM_SIZE])
        .join(F.broadcast(template_ngrams), "hash", "left")
        .filter(F.isnotnull("template") | (F.col("start") == 0))
        .select(
            "doc_id",
            "n_words",
            "template",
            diagonal.alias("diagonal"),
            vote.alias("vote"),
        )
        .repartition("doc_id")
    )
    diagonals = votes.groupBy("doc_id", "template", "diagonal").agg(
        F.max("n_words").alias("n_words"), F.collect_set("vote").alias("votes")
    )

    # Treat a single-vote diagonal as a common phrase and never merge it, so it cannot widen a true match's span.
    diagonals = diagonals.withColumn("is_lone", F.size("votes") == 1)
    diagonal_window = Window.partitionBy("doc_id", "template", "is_lone").orderBy(
        "diagonal"
    )
    max_gap = F.col("template.n_words") * (1 - F.col("template.min_score"))
    is_same_band = (
        F.col("diagonal") - F.lag("diagonal").over(diagonal_window) <= max_gap
    ) & ~F.col("is_lone")
    bands = (
        diagonals.withColumn("opens", F.when(is_same_band, 0).otherwise(1))
        .withColumn("band", F.sum("opens").over(diagonal_window))
        .groupBy("doc_id", "template", "is_lone", "band")
        .agg(
            F.max("n_words").alias("n_words"),
            _align_votes(F.flatten(F.collect_list("votes"))).alias("span"),
        )
    )

    score = F.try_divide(
        "span.n_matched",
        F.greatest("template.n_words", F.col("span.end") - F.col("span.start")),
    )
    match = F.struct(
        "span.start",
        "span.end",
        F.col("template.number").alias("template"),
        "template.label",
        score.alias("score"),
    )
    return bands.groupBy("doc_id").agg(
        F.max("n_words").cast("bigint").alias("n_words"),
        F.sort_array(
            F.collect_list(F.when(score >= F.col("template.min_score"), match))
        ).alias("matches"),
    )
