"""Compare prefix token counts with the tokenizers library, which encodes each prefix from scratch."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chronopanel.llm.corpus import DOCUMENTS
from chronopanel.llm.prefix_bpe import PrefixBpe
from chronopanel.llm.queries import token_counts
from chronopanel.llm.token_counts import index_prefixes, truncate
from tests.comparison import collect_by_key
from tests.llm.samples import (
    documents,
    ids,
    random_words,
    add_duplicate_and_null_id_rows,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0   　​\x00'.=-!<|0179aelrstvéßÿɏ×中́\U0001f600\U00031350",
    *[
        "  ",
        "\n\n",
        "'ll",
        "'re",
        "'ve",
        "'s",
        " the",
        "tion",
        "aaaa",
        "====",
        "<|endoftext|>",
        "<|endof",
    ],
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def bpe(path):
    return PrefixBpe.from_file(path)


@settings(max_examples=600, deadline=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=14).map(
        "".join
    )
)
def test_prefix_counts_match_reference_tokenizer(bpe, count, text):
    assert bpe.prefix_counts(text) == [
        count(text[: end + 1]) for end in range(len(text))
    ]


def test_prefix_index_matches_reference_tokenizer_on_full_texts(spark, path, count):
    texts = [
        "".join(
            TEXT_FRAGMENTS[int(word[1:])]
            for word in random_words(seed, seed % 40, len(TEXT_FRAGMENTS))
        )
        for seed in range(400)
    ]
    texts += ["=" * 300, " " * 70 + "a", None]
    index = collect_by_key(index_prefixes(documents(spark, texts), path), "doc_id")
    for doc_id, text in enumerate(texts):
        assert index[doc_id].prefix_tokens == [
            count(text[: end + 1]) for end in range(len(text or ""))
        ]


def test_handles_very_long_words_and_texts(spark, tmp_path, count):
    texts = ["ab" * 100_000, " ".join(random_words(0, 200_000))]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    counts = token_counts(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.n_tokens for row in counts] == list(map(count, texts))


def test_corpus_token_counts_match_reference_tokenizer(spark, small_dir, count):
    counts = collect_by_key(token_counts(spark, small_dir), "doc_id")
    for doc_id, text, *_ in DOCUMENTS.read(spark, small_dir).collect():
        n_tokens = count(text)
        assert counts[doc_id][1:4] == (len(text.encode()), n_tokens, n_tokens > 1024)


@pytest.mark.parametrize("budget", [0, 1, 3, 100])
def test_truncation_keeps_longest_prefix_within_budget(spark, path, count, budget):
    texts = [" internationally acclaimed, they'll say", "\U0001f600\U0001f600", ""]
    truncated = collect_by_key(
        truncate(index_prefixes(documents(spark, texts), path), budget), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        longest_prefix = max(
            (text[:end] for end in range(len(text) + 1) if count(text[:end]) <= budget),
            key=len,
        )
        assert truncated[doc_id][1:] == (longest_prefix, count(longest_prefix))


def test_handles_edge_case_inputs_and_rejects_unsupported_tokenizers(spark, path):
    assert ids(index_prefixes(documents(spark, []), path)) == []
    assert ids(
        index_prefixes(
            add_duplicate_and_null_id_rows(documents(spark, [None, ""]), 0), path
        )
    ) == [0, 0, 1]
    with pytest.raises(ValueError, match="byte-level"):
        PrefixBpe.from_file(path.replace("byte_bpe_50k", "word_bpe_49k"))
