"""Compare connected components with an all-pairs reference on corpora with many pairs near the similarity threshold."""

import random
from itertools import combinations, pairwise

import pytest

from chronopanel.llm.components import connected_components
from chronopanel.llm.jaccard_join import JaccardJoin
from chronopanel.session import create_small_dataframe
from tests.llm.samples import (
    documents,
    ids,
    random_words,
    add_duplicate_and_null_id_rows,
)


def build_shingle_sets(texts, width):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    return [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]


def find_similar_pairs(shingle_sets, threshold_percent):
    sizes = {
        (a, b): (len(x & y), len(x) + len(y))
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
    }
    return {
        pair: overlap / (total - overlap)
        for pair, (overlap, total) in sizes.items()
        if overlap and 100 * overlap >= threshold_percent * (total - overlap)
    }


def brute_force_clusters(texts, width, threshold_percent):
    shingle_sets, component_ids = build_shingle_sets(texts, width), list(
        range(len(texts))
    )
    for a, b in find_similar_pairs(shingle_sets, threshold_percent):
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = (
            [low if label == high else label for label in component_ids]
            if low < high
            else component_ids
        )
    return list(zip(range(len(texts)), map(len, shingle_sets), component_ids))


def make_near_duplicates(seed, n_texts):
    """Generate near-duplicates by replacing a word in an earlier text, then optionally truncating it or appending a shared passage."""
    rng = random.Random(seed)
    texts = [random_words(seed + i, 20 + 15 * i) for i in range(6)]
    while len(texts) < n_texts:
        words, position = list(rng.choice(texts)), rng.randrange(100)
        words[position % len(words)] = f"edit{rng.randrange(3)}"
        texts.append(
            rng.choice(
                [words, words[: max(1, len(words) - 6)], words + random_words(99, 12)]
            )
        )
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(), JaccardJoin(width=2, percent=85, fragments=1, block_bytes=20_000)],
)
def test_components_match_brute_force(spark, join):
    long_doc_words = random_words(7, 30_000)
    texts = make_near_duplicates(join.width, 400) + [
        None,
        "",
        " \n",
        "a b",
        "A\tB",
        "a b c",
        "é",
        "É",
    ]
    texts += [
        "x " * 50,
        "x " * 9,
        " ".join(long_doc_words),
        " ".join(long_doc_words[:25_000]),
    ]
    expected = brute_force_clusters(texts, join.width, join.percent)
    assert 20 < len({component for *_, component in expected}) < 300
    assert sorted(join.components(documents(spark, texts)).collect()) == expected


def test_similarity_threshold_is_inclusive(spark):
    first = random_words(1, 104)
    second = random_words(2, 104)
    texts = [first, first[:79], second, second[:78], [], []]
    docs = add_duplicate_and_null_id_rows(
        documents(spark, list(map(" ".join, texts))), 3
    )
    deduplicated_df = JaccardJoin().drop_near_copies(docs)
    assert deduplicated_df.columns == docs.columns
    assert ids(deduplicated_df) == [0, 2, 3, 3, 4, 5]


def test_similar_pairs_returns_all_edges_between_distinct_shingle_sets(spark):
    texts = make_near_duplicates(1, 200) * 2
    shingle_sets = build_shingle_sets(texts, 5)
    representative_ids = [shingle_sets.index(shingles) for shingles in shingle_sets]
    edges, members = JaccardJoin().similar_pairs(documents(spark, texts))
    assert sorted(members.collect()) == list(
        zip(range(400), map(len, shingle_sets), representative_ids)
    )
    assert sorted(edges.collect()) == [
        (*pair, similarity)
        for pair, similarity in find_similar_pairs(shingle_sets, 75).items()
        if set(pair) <= set(representative_ids)
    ]


def test_large_groups_above_and_below_threshold_verify_few_candidate_pairs(
    spark, monkeypatch
):
    def replace_words(words, variant_id, positions):
        return " ".join(
            f"own{variant_id}" if i in positions else word
            for i, word in enumerate(words)
        )

    similar_base = random_words(3, 200)
    dissimilar_base = random_words(4, 1000)
    rng = random.Random(0)
    texts = [
        replace_words(similar_base, variant_id, {variant_id % 200})
        for variant_id in range(1500)
    ]
    texts += [
        replace_words(dissimilar_base, variant_id, rng.sample(range(4, 996, 5), 24))
        for variant_id in range(300)
    ]
    candidate_counts = []
    original_links = JaccardJoin._links
    monkeypatch.setattr(
        JaccardJoin,
        "_links",
        lambda *args: candidate_counts.append(args[1].count()) or original_links(*args),
    )
    actual = (
        JaccardJoin().components(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.component_id for row in actual] == [0] * 1500 + list(range(1500, 1800))
    assert sum(candidate_counts) <= 3 * len(texts)


@pytest.mark.parametrize("n_pages", [150, 300])
def test_pages_with_shared_paragraphs_avoid_all_pairs_comparison(
    spark, monkeypatch, n_pages
):
    paragraphs = [" ".join(random_words(seed, 100)) for seed in range(60)]
    rng = random.Random(0)
    pages = [rng.sample(paragraphs, 20) for _ in range(n_pages)]
    # These pages are near-duplicates of their originals, and are just long enough to double the bitmap size.
    pages += [
        [*page[:-1], *rng.sample(sorted(set(paragraphs) - set(page)), 3)]
        for page in pages[:20]
    ]
    texts = list(map(" ".join, pages))
    candidate_counts = []
    original_links = JaccardJoin._links
    monkeypatch.setattr(
        JaccardJoin,
        "_links",
        lambda *args: candidate_counts.append(args[1].count()) or original_links(*args),
    )
    expected = brute_force_clusters(texts, 5, 75)
    assert len({component for *_, component in expected}) == n_pages
    assert (
        sorted(JaccardJoin().components(documents(spark, texts)).collect()) == expected
    )
    assert sum(candidate_counts) <= 2 * len(texts) + 20


def test_handles_empty_input(spark):
    assert ids(JaccardJoin().components(documents(spark, []))) == []


def test_connected_components_handles_long_chain_and_star_centered_on_max_id(spark):
    chain = random.Random(0).sample(range(-20, 40), 60)
    edges = [*pairwise(chain), *((2000, leaf) for leaf in range(1000, 2000)), (5, 5)]
    actual = dict(
        connected_components(
            create_small_dataframe(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert actual == dict.fromkeys(range(-19, 40), -20) | dict.fromkeys(
        range(1001, 2001), 1000
    )


def test_overlaps_are_not_summed_across_texts_with_duplicate_id(spark):
    words = random_words(0, 104)
    first, second = (" ".join([*words[:-1], ending]) for ending in ("one", "two"))
    docs = documents(spark, {1: " ".join(words), 2: first}).union(
        documents(spark, {2: second})
    )
    edges, _ = JaccardJoin().similar_pairs(docs)
    assert edges.collect() == [(1, 2, pytest.approx(99 / 101))] * 2
