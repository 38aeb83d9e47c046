"""Test exact license phrase matching against a brute-force search, and fuzzy matching of edited notices."""

import random
import re

import pytest

from chronopanel.llm.license_templates import NOTICES, LicenseTemplate
from chronopanel.llm.licenses import scan_licenses
from chronopanel.llm.queries import license_labels
from tests.comparison import collect_by_key
from tests.llm.samples import (
    documents,
    ids,
    random_words,
    add_duplicate_and_null_id_rows,
)

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def test_core_phrases_match_brute_force_search(spark, tmp_path):
    fragments = [
        *LICENSE_PHRASES,
        "UNDER the MIT",
        "the mit license",
        "license",
        "Apache license, version",
        "2.0",
        "CC-BY",
        "ncé",
    ]
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(fragments, k=length)) for length in [*range(40), 20_000]
    ] + [None, "cc by"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_by_key(license_labels(spark, str(tmp_path)), "doc_id")
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[a-z0-9é]+", (text or "").lower())
        matches = [
            (start, label)
            for start in range(len(words))
            for phrase, label in LICENSE_PHRASES.items()
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        first_and_last_start = (
            (matches[0][0], matches[-1][0]) if matches else (None, None)
        )
        labels = ",".join(sorted({label for _, label in matches}))
        assert actual[doc_id][1:] == (
            len(words),
            len(matches),
            *first_and_last_start,
            labels,
            labels,
            float(bool(matches)),
        )


def test_edited_notice_yields_single_match_across_alignment_diagonals(spark):
    words = re.findall(
        r"\w+", next(notice.text for notice in NOTICES if notice.label == "mit")
    )
    edited = [*words[:15], "really", "truly", *words[15:30], *words[31:]]
    texts = [
        random_words(0, 7) + edited + random_words(1, 50) + words,
        words[:25],
        words[25:] + words[:25],
    ]
    scan = collect_by_key(
        scan_licenses(documents(spark, list(map(" ".join, texts)))), "doc_id"
    )
    first, second = scan[0].matches
    assert (first.label, first.start, first.end) == ("mit", 7, 7 + len(edited))
    assert (first.score, second.score) == ((len(words) - 1) / len(edited), 1)
    assert scan[1].matches == scan[2].matches == []


def test_each_notice_matches_only_its_own_label(spark):
    scan = collect_by_key(
        scan_licenses(documents(spark, [notice.text for notice in NOTICES])), "doc_id"
    )
    for doc_id, notice in enumerate(NOTICES):
        assert {match.label for match in scan[doc_id].matches} == {notice.label}


def test_handles_edge_case_inputs_and_rejects_short_templates(spark, capsys):
    scan = scan_licenses(
        add_duplicate_and_null_id_rows(documents(spark, ["cc by nc"]), 0)
    )
    assert [(row.n_words, len(row.matches)) for row in scan.collect()] == [(3, 1)]
    scan.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)
    assert ids(scan_licenses(documents(spark, []))) == []
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("mit", "MIT License")])
