"""Detect credentials using regex patterns and statistical randomness tests.

Every long run of key-like characters goes through the tests in `randomness` and is reported unless they reject it as
non-random. Across millions of tests, some real secrets would be rejected by chance, so the Benjamini-Hochberg procedure
controls the false discovery rate of rejections over the whole corpus. Statistical power grows with length, so each
combination of encoding and length bucket has its own threshold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chronopanel.llm.arrays import slice_text_batches
from chronopanel.llm.corpus import pack_rows, select_texts, unpack_rows
from chronopanel.llm.randomness import infer_encoding, randomness_p_value
from chronopanel.sources.storage import materialize

# Maps each kind of secret to (regex whose capture group is the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
RANDOM = "random"

# Default minimum length for a run of key-like characters to be tested.
MIN_LENGTH = 20

# P-values are counted in log-scale buckets to avoid a global sort.
_LEVELS_PER_DECADE = 20
_DECADES = 20


def _search(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) for each match, using Arrow's regex engine to skip texts that have none."""
    for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
        for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
            yield row, match


def _find_candidates(docs: DataFrame, min_length: int) -> DataFrame:
    """Return each row's `doc_id` and `secrets`: all pattern matches, plus all candidates with their p-values."""
    schema = StructType.fromDDL(
        "doc_id bigint, "
        "secrets array<struct<kind: string, start: int, end: int, encoding: string, p_value: double, match_start: int>>"
    )
    arrow_schema = to_arrow_schema(schema)
    candidate_pattern = f"([A-Za-z0-9+/_-]{{{min_length},}})={{0,2}}"

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            findings = [[] for _ in range(batch.num_rows)]
            for kind, (pattern, min_secret_length) in PATTERNS.items():
                for row, match in _search(batch["text"], pattern):
                    if len(match[1]) >= min_secret_length:
                        findings[row].append(
                            (kind, *match.span(1), None, None, match.start())
                        )
            for row, match in _search(batch["text"], candidate_pattern):
                if encoding := infer_encoding(match[1]):
                    p_value = randomness_p_value(match[1], encoding)
                    findings[row].append(
                        (RANDOM, *match.span(), encoding, p_value, match.start())
                    )
            sorted_spans = [
                sorted(spans, key=lambda span: span[1]) for spans in findings
            ]
            yield pa.record_batch(
                [batch["doc_id"], pa.array(sorted_spans, arrow_schema[1].type)],
                schema=arrow_schema,
            )

    return (
        select_texts(docs)
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(scan_batches, schema)
    )


def _stratum(finding: Column) -> Column:
    """Return a candidate's stratum key: its encoding and length bucket, with two buckets per doubling of length."""
    return F.concat_ws(
        "/", finding["encoding"], F.floor(2 * F.log2(finding["end"] - finding["start"]))
    )


def _p_value_level(finding: Column) -> Column:
    """Return the log-scale bucket (level) of a candidate's p-value, rounding the p-value up."""
    return F.floor(
        -_LEVELS_PER_DECADE
        * F.log10(F.greatest(finding["p_value"], F.lit(10.0**-_DECADES)))
    )


def _compute_fdr_thresholds(findings: DataFrame, fdr: float) -> dict[str, int]:
    """Return the minimum level at which candidates are rejected as non-random, per stratum (fewer than 1,000)."""
    finding = F.col("finding")
    candidates = findings.select(F.explode("secrets").alias("finding")).where(
        finding["kind"] == RANDOM
    )
    counts = candidates.groupBy(
        _stratum(finding).alias("stratum"), _p_value_level(finding).alias("level")
    ).count()
    by_stratum = Window.partitionBy("stratum")
    rank_fraction = F.sum("count").over(by_stratum.orderBy(F.desc("level"))) / F.sum(
        "count"
    ).over(by_stratum)
    p_value = F.pow(10, -F.col("level") / _LEVELS_PER_DECADE)
    significant = counts.withColumn("share", rank_fraction).where(
        p_value <= fdr * F.col("share")
    )
    return dict(significant.groupBy("stratum").agg(F.min("level")).collect())


def scan_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.01, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Scan each row for secrets and return its `doc_id` and `secrets`.

    Each secret has `kind`, `start`, `end`, `encoding`, `p_value` and `match_start`. `start` is the offset of the secret
    itself, and `match_start` is the offset of the full match, which for an assignment begins at the key name.

    `kind` is either a key of `PATTERNS`, whose matches are always reported, or "random", the only kind with an encoding
    and p-value. Offsets are zero-based code points, and `end` is exclusive. Secrets are sorted by start, then by kind
    in the order above; different kinds may overlap. The expected fraction of rejected candidates that are actually
    random is at most about `false_discovery_rate`. Null texts have no secrets, and duplicate rows are each scanned.

    Candidates are runs of at least `min_length` key-like characters. Lowering it finds shorter keys but produces more
    false positives, because the tests are less able to distinguish short random strings from words.
    """
    if not 0 < false_discovery_rate < 1 or not 4 <= min_length <= 1000:
        raise ValueError(
            "false_discovery_rate must lie between 0 and 1, and min_length be from 4 to 1000"
        )
    findings = materialize(_find_candidates(docs, min_length))
    levels = _compute_fdr_thresholds(findings, false_discovery_rate)
    thresholds = F.map_from_arrays(
        F.lit(list(levels)), F.lit(list(levels.values()))
    ).cast("map<string, bigint>")

    def should_report(finding: Column) -> Column:
        is_rejected = (finding["kind"] == RANDOM) & (
            _p_value_level(finding) >= thresholds[_stratum(finding)]
        )
        return ~F.coalesce(is_rejected, F.lit(False))

    return findings.withColumn("secrets", F.filter("secrets", should_report))


def redact_secrets(
    docs: DataFrame, scan_results: DataFrame, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each span of `text` covered by the document's secrets in `scan_results` with `mask`.

    Null texts stay null. If different texts share a `doc_id`, each is masked at the secret offsets of all of them.
    """
    secrets = scan_results.groupBy("doc_id").agg(
        F.flatten(F.collect_set("secrets")).alias("secrets")
    )
    spans = F.sort_array(
        F.transform("secrets", lambda secret: F.array(secret["start"], secret["end"]))
    )
    rows = pack_rows(docs).join(secrets, "doc_id")
    text = F.col("row.text")

    def mask_span(acc: Column, span: Column) -> Column:
        unmasked = F.substring(text, acc["end"] + 1, span[0] - acc["end"])
        suffix = F.when(
            span[0] >= acc["end"], F.concat(unmasked, F.lit(mask))
        ).otherwise("")
        return F.struct(
            F.concat(acc["text"], suffix).alias("text"),
            F.greatest(acc["end"], span[1]).alias("end"),
        )

    def append_tail(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text, acc["end"] + 1))

    redacted = F.aggregate(
        spans,
        F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        mask_span,
        append_tail,
    )
    return unpack_rows(rows, text=redacted)
