"""Test secret patterns against hand-computed spans, and the error rates of the randomness tests. All credentials are fake."""

import base64
import hashlib
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from chronopanel.llm import randomness
from chronopanel.llm.queries import secret_spans
from chronopanel.llm.secret_scan import redact_secrets, scan_secrets
from tests.comparison import collect_by_key
from tests.llm.samples import documents, ids, add_duplicate_and_null_id_rows

NON_SECRETS = [
    "internationalization",
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "OneVsRestModelReader",
    "getHttpUrlForUserIdV2",
    "MAXIMUM_NUMBER_OF_RETRIES",
    "/usr/local/share/applications",
    "12345678901234567890123",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "-" * 40,
]


def test_patterns_use_code_point_offsets_and_drop_invalid_matches(spark, tmp_path):
    texts = [
        '\U0001f600é API_Key" : "aaaaaaaaaaaaaaa1" AKIAAAAAAAAAAAAAAA',
        "token=secret: zzzzzzzzzzzzzz AKIAAAAAAAAAAAAAA aaaaaaaaaaaaaaa toKen=zzzzzzzzzzzzzz",
        None,
        " " * 1_000_000 + "passwd=zzzzzzzzzzzz",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.spans for row in rows] == [
        "assign:3:31,hex:15:31,access:33:51",
        "",
        "",
        "assign:1000000:1000019",
    ]
    assert [row[1:4] for row in rows] == [(1, 1, 1), (0, 0, 0), (0, 0, 0), (1, 0, 0)]
    assert all(
        row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        for row in rows
    )


def test_reported_spans_are_full_matches_sorted_by_start(spark, tmp_path):
    assignment_pattern = r"""(?ia)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", assignment_pattern, 12),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    fragments = [
        "apikey=",
        "TOKEN' : '",
        "AKIA",
        "0123456789",
        "abcdef",
        "XYZ",
        " ",
        "\n",
        "\0",
        "\U0001f600",
        "\u0130",
    ]
    rng = random.Random(5)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for text, row in zip(
        texts,
        secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect(),
        strict=True,
    ):
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern, min_value_length) in enumerate(patterns)
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_value_length
        )
        assert row[1:4] == tuple(
            sum(span[1] == rank for span in spans) for rank in range(3)
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest()
        )


@pytest.mark.parametrize(
    ("statistic", "degrees"), [(3.841, 1), (5.991, 2), (11.070, 5), (82.529, 63)]
)
def test_chi_squared_sf_matches_tabulated_critical_values(statistic, degrees):
    assert randomness.chi_squared_sf(statistic, degrees) == pytest.approx(
        0.05, abs=1e-4
    )


@pytest.mark.parametrize("length", [20, 200])
@pytest.mark.parametrize("encoding", randomness.ENCODINGS)
def test_rejection_rate_of_random_strings_is_close_to_significance_level(
    encoding, length
):
    rng = random.Random(1)
    alphabet = "".join(randomness.ENCODINGS[encoding])
    strings = ["".join(rng.choices(alphabet, k=length)) for _ in range(1000)]
    p_values = np.array(
        [randomness.randomness_p_value(string, encoding) for string in strings]
    )
    assert 0.01 < np.mean(p_values < 0.05) < 0.09


def test_randomness_tests_detect_complementary_patterns():
    ramp = list(range(16)) * 4
    assert (
        randomness.uniformity_test(ramp, 16) == 1
        and randomness.serial_correlation_test(ramp, 16) < 1e-6
    )
    assert (
        randomness.uniformity_test([7, 8] * 32, 16) < 1e-6
        and randomness.serial_correlation_test([7, 8] * 32, 16) > 0.5
    )
    assert randomness.runs_test(list("ab" * 32), [0.5, 0.5]) < 1e-6


def test_detects_unprefixed_keys_and_ignores_long_words(spark):
    rng = random.Random(2)
    encoders = (
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    )
    keys = [
        encode(rng.randbytes(size)).decode().rstrip("=")
        for encode in encoders
        for size in range(18, 68)
    ]
    scan = collect_by_key(
        scan_secrets(documents(spark, [f"see {word}." for word in keys + NON_SECRETS])),
        "doc_id",
    )
    detected_spans = [
        [secret[:3] for secret in scan[doc_id].secrets if secret.kind == "random"]
        for doc_id in sorted(scan)
    ]
    assert (
        np.mean(
            [
                spans == [("random", 4, 4 + len(key))]
                for key, spans in zip(keys, detected_spans)
            ]
        )
        >= 0.97
    )
    assert not any(detected_spans[len(keys) :])


def test_threshold_adapts_to_other_candidates_of_same_length(spark):
    borderline_key = "aB3dE5getHomeDir7xYzQ"
    assert 1e-4 < randomness.randomness_p_value(borderline_key, "base62") < 0.9
    rate = min(0.99, 1.5 * randomness.randomness_p_value(borderline_key, "base62"))
    rng = random.Random(3)
    alphabet = "".join(randomness.ENCODINGS["base62"])
    keys = ("".join(rng.choices(alphabet, k=21)) for _ in range(3000))
    keys = [key for key in keys if randomness.randomness_p_value(key, "base62") > 0.95]

    def is_reported(other_texts):
        return bool(
            scan_secrets(documents(spark, [borderline_key, *other_texts]), rate)
            .filter("doc_id = 0")
            .first()
            .secrets
        )

    assert not is_reported(["z" * 21] * 50)
    assert is_reported(keys + ["z" * 80] * 500)


def brute_force_scan(texts, rate, min_length):
    """Match every pattern against every text, and apply Benjamini-Hochberg to the sorted p-values of each stratum."""
    assignment_pattern = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", f"(?ia){assignment_pattern}", 12),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    detected_spans, strata = set(), defaultdict(list)
    for doc_id, text in enumerate(texts):
        for kind, pattern, min_value_length in patterns:
            detected_spans |= {
                (doc_id, kind, *match.span(1))
                for match in re.finditer(pattern, text)
                if len(match[1]) >= min_value_length
            }
        for match in re.finditer("([A-Za-z0-9+/_-]+)={0,2}", text):
            if len(match[1]) >= min_length and (
                encoding := randomness.infer_encoding(match[1])
            ):
                unrounded_p_value = max(
                    randomness.randomness_p_value(match[1], encoding), 1e-20
                )
                candidate = 10 ** (
                    math.ceil(20 * math.log10(unrounded_p_value)) / 20
                ), (doc_id, "random", *match.span())
                strata[encoding, (len(match[0]) ** 2).bit_length()].append(candidate)
    for candidates in map(sorted, strata.values()):
        ranks = [
            rank
            for rank, (p_value, _) in enumerate(candidates, start=1)
            if p_value <= rate * rank / len(candidates)
        ]
        detected_spans |= {span for _, span in candidates[max(ranks, default=0) :]}
    return detected_spans


@pytest.mark.parametrize(("rate", "min_length"), [(0.01, 20), (0.3, 9)])
def test_scan_matches_brute_force(spark, rate, min_length):
    rng = random.Random(4)
    alphabets = ["".join(classes) for classes in randomness.ENCODINGS.values()]

    def make_candidate():
        key = "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(40)))
        return (
            rng.choice(["", "", "AKIA", "Token = '", "é"])
            + key
            + rng.choice(["", "==", "Reader", "internal"])
        )

    texts = [" ".join(make_candidate() for _ in range(20)) for _ in range(150)]
    scan = scan_secrets(documents(spark, texts), rate, min_length).collect()
    assert {
        (row.doc_id, *secret[:3]) for row in scan for secret in row.secrets
    } == brute_force_scan(texts, rate, min_length)


def test_redaction_masks_overlapping_secrets_once(spark):
    long_prefix = "x " * 500_000
    docs = documents(
        spark,
        [
            "é token=aaaaaaaaaaaaaaaa.xyz and 0000000000000000",
            "clean",
            None,
            long_prefix + "f" * 16,
        ],
    )
    docs = add_duplicate_and_null_id_rows(docs, 0)
    rows = redact_secrets(docs, scan_secrets(docs)).orderBy("doc_id").collect()
    assert [row.text for row in rows] == ["é token=[SECRET] and [SECRET]"] * 2 + [
        "clean",
        None,
        long_prefix + "[SECRET]",
    ]


def test_handles_empty_input(spark):
    scan = scan_secrets(documents(spark, []))
    assert ids(scan) == ids(redact_secrets(documents(spark, []), scan)) == []
