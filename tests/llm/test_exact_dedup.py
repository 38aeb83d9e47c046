"""Test that chunking is lossless and that grouping by chunk recipe matches grouping by text equality."""

import hashlib

import pytest

from chronopanel.llm import exact_dedup
from chronopanel.llm.exact_dedup import (
    build_chunk_recipes,
    chunk_texts,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.comparison import collect_by_key
from tests.llm.samples import (
    documents,
    ids,
    random_words,
    add_duplicate_and_null_id_rows,
)

LONG_TEXT = " é ".join(random_words(0, 100_000))


def test_chunking_is_lossless_and_stable_under_insertion(spark):
    texts = [LONG_TEXT, "new start " + LONG_TEXT, "a" * 100_000, "short", "", None]
    chunked = collect_by_key(chunk_texts(documents(spark, texts)), "doc_id")
    for doc_id, text in enumerate(texts):
        assert b"".join(chunked[doc_id].chunks) == (text or "").encode()
        assert all(0 < len(chunk) <= 8 * 1024 for chunk in chunked[doc_id].chunks)
    assert len(chunked[0].chunks) > 300
    assert len(set(chunked[1].chunks) - set(chunked[0].chunks)) <= 2


def test_duplicate_groups_match_text_equality(spark):
    first, second = (" ".join(random_words(seed, 300)) for seed in (1, 2))
    texts = [" ".join(random_words(i % 70, i % 70)) for i in range(300)] + ["hot"] * 600
    texts += [
        first + second,
        second + first,
        LONG_TEXT,
        LONG_TEXT + " ",
        LONG_TEXT,
        "Hot",
        None,
    ]
    actual = collect_by_key(
        find_exact_duplicates(documents(spark, texts), chunk_bytes=32), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        group = [
            other_id
            for other_id, other_text in enumerate(texts)
            if (other_text or "") == (text or "")
        ]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        assert actual[doc_id][1:] == (
            group[-1],
            len(group),
            doc_id == group[-1],
            digest,
        )


def test_identifier_collision_falls_back_to_longer_identifiers_or_raises(spark):
    docs = documents(spark, [f"text {i}" for i in range(300)])
    recipes = [
        row.recipe
        for row in build_chunk_recipes(docs, identifier_bytes=(1, 4)).collect()
    ]
    assert (
        len(
            {
                identifier
                for recipe in recipes
                for identifier in recipe
                if len(identifier) == 4
            }
        )
        == 300
    )
    with pytest.raises(ValueError, match="share an identifier"):
        build_chunk_recipes(docs, identifier_bytes=(1,))


def test_keeps_one_row_per_text(spark):
    docs = add_duplicate_and_null_id_rows(
        documents(spark, ["a", "b", "a", None, ""]), 1
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert ids(deduplicated_df) == [1, 2, 4]
    assert ids(find_exact_duplicates(documents(spark, []))) == []


@pytest.mark.parametrize("n_listed", [1, exact_dedup.MAX_LISTED_GROUPS])
def test_keeps_one_row_per_text_when_ids_are_not_unique(spark, n_listed):
    docs = documents(spark, {1: "a", 2: "b", 3: "c", 4: "a"}).union(
        documents(spark, {1: "d", 2: "a", 3: "b", 4: None})
    )
    rows = drop_exact_duplicates(docs.union(docs), max_listed_groups=n_listed).collect()
    actual = [(row.doc_id, row.text or "") for row in rows]
    assert sorted(actual) == [(1, "d"), (3, "b"), (3, "c"), (4, ""), (4, "a")]


def test_drops_duplicates_in_largest_groups_before_shuffle(spark):
    docs = documents(spark, ["hot"] * 50 + ["twice", "twice", "once"])
    assert ids(
        exact_dedup._drop_largest_group_duplicates(
            docs, find_exact_duplicates(docs).filter("kept"), 1
        )
    ) == [49, 50, 51, 52]
