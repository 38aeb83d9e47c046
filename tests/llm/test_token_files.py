"""Tests that token files round-trip the tokenizer's output exactly. All texts are synthetic."""

import os
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from chronopanel.llm import token_ids
from chronopanel.llm.corpus import DOCUMENTS
from chronopanel.llm.planes import compress_block, decompress_block
from chronopanel.llm.queries import token_id_files
from chronopanel.llm.token_files import TokenReader, TokenWriter
from tests.llm.samples import documents, random_words, add_duplicate_and_null_id_rows

EDGE_CASE_FRAGMENTS = [
    *"aAJIsSt.,!?' \t\n\v\x1c\x85\xa0 ̸̌̇éΣİ7<>|\U0001f600\x00",
    "'re",
    "'LL",
    "The",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>"]


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name="word_bpe_49k.json", end=(1,)):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, *end]
        for text in texts
    ]


def make_edge_case_texts(seed, n_texts):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(25)))
        for _ in range(n_texts)
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("memory_bytes", [0, 1 << 30])
def test_per_word_encoding_matches_reference_tokenizer(monkeypatch, name, memory_bytes):
    monkeypatch.setattr(token_ids, "_MEMORY_BYTES", memory_bytes)
    with open(get_tokenizer_path(name), encoding="utf-8") as file:
        encoder = token_ids.Encoder(file.read())
    for texts in (
        [""],
        make_edge_case_texts(0, 4000),
        [" "],
        make_edge_case_texts(1, 4000),
    ):
        ids, offsets = encoder.encode(pa.record_batch({"text": texts}))
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, name, end=())


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("n_bits", [0, 1, 16, 17, 32])
def test_blocks_round_trip_with_minimum_plane_count(plane_bits, n_bits):
    ids = np.random.default_rng(0).integers(1 << n_bits, size=1001).astype(np.uint32)
    frames = compress_block(ids, plane_bits, zstandard.ZstdCompressor())
    assert len(frames) == -(-n_bits // plane_bits)
    assert np.array_equal(
        decompress_block(frames, len(ids), plane_bits, zstandard.ZstdDecompressor()),
        ids,
    )


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_documents_and_spans_round_trip(spark, tmp_path, plane_bits):
    texts = dict(
        zip(
            range(-300, 900, 3),
            [
                None,
                "",
                " ".join(random_words(0, 60_000)),
                *make_edge_case_texts(2, 397),
            ],
        )
    )
    writer = TokenWriter(
        get_tokenizer_path(),
        70_000,
        plane_bits,
        block_ids=100,
        chunk_ids=300,
        shard_bytes=30_000,
    )
    writer.write(
        add_duplicate_and_null_id_rows(documents(spark, texts), 30), str(tmp_path)
    )
    reader = TokenReader(spark, str(tmp_path))
    doc_ids = sorted([*texts, 30])
    ids = reference_token_ids(map(texts.get, doc_ids), end=[70_000])
    expected = list(
        zip(doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), ids)
    )
    assert sorted(reader.documents().collect()) == expected
    assert sorted(reader.documents(29, 90).collect()) == [
        row for row in expected if 29 <= row[0] <= 90
    ]

    stream = [token for tokens in ids for token in tokens]
    for start, end in (
        (0, 1),
        (150, 451),
        (len(stream) - 5000, len(stream) + 9),
        (7, 7),
    ):
        assert [
            token
            for row in sorted(reader.span(start, end).collect())
            for token in row.ids
        ] == stream[start:end]
    index = reader.index().orderBy("start").collect()
    assert [row.start for row in index] + [len(stream)] == list(
        accumulate((row.n_ids for row in index), initial=0)
    )
    assert len({row.shard for row in index}) > 8


def test_chunks_can_be_decoded_from_format_spec(spark, tmp_path):
    texts = [" ".join(random_words(seed, 500)) for seed in range(20)]
    reader = TokenWriter(get_tokenizer_path(), 1, block_ids=1000).write(
        documents(spark, texts), str(tmp_path)
    )
    stream = []
    for chunk in reader.chunks().orderBy("shard", "offset").collect():
        planes = [
            [zstandard.decompress(frame) for frame in frames] for frames in chunk.blocks
        ]
        assert {len(plane) for block in planes[:-1] for plane in block} == {1000}
        stream += [
            int.from_bytes(id_bytes, "little")
            for block in planes
            for id_bytes in zip(*block)
        ]
    assert stream == sum(reference_token_ids(texts), [])
    assert sum(row.n_bytes for row in reader.index().collect()) < len(stream)
    with pytest.raises(zstandard.ZstdError):
        zstandard.decompress(bytes(chunk.blocks[0][0][:-4]) + bytes(4))


def test_reports_every_fault_in_corrupt_copy(spark, tmp_path):
    texts = [" ".join(random_words(seed, 300)) for seed in range(20)]
    reader = TokenWriter(get_tokenizer_path(), 1, chunk_ids=100).write(
        documents(spark, texts), f"{tmp_path}/sound"
    )
    assert reader.faults().count() == 0

    # Inject four faults: a missing chunk, a bad checksum, a duplicate chunk and a chunk that is not in the index.
    missing, corrupted, duplicated, *others = (
        reader.chunks().orderBy("shard", "offset").toArrow().to_pylist()
    )
    corrupted["blocks"][0][0] = corrupted["blocks"][0][0][:-4] + bytes(4)
    copied_chunks = [
        corrupted,
        duplicated,
        duplicated,
        *others,
        {**missing, "shard": 10**6},
    ]
    spark.createDataFrame(copied_chunks, reader.chunks().schema).write.parquet(
        f"{tmp_path}/copy/chunks"
    )
    reader.index().write.parquet(f"{tmp_path}/copy/index")
    faults_df = (
        TokenReader(spark, f"{tmp_path}/copy").faults().select("fault", "first_doc_id")
    )
    assert sorted(faults_df.collect()) == [
        ("damaged", 1),
        ("missing", 0),
        ("not_indexed", None),
        ("repeated", 2),
    ]


def test_query_checksums_match_reference_tokenizer(spark, tiny_dir):
    doc_ids, texts = zip(
        *sorted(DOCUMENTS.read(spark, tiny_dir).select("doc_id", "text").collect())
    )
    ids = reference_token_ids(texts)
    checksums = [zlib.crc32(np.array(tokens, "<u4")) for tokens in ids]
    expected = list(
        zip(doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), checksums)
    )
    assert sorted(token_id_files(spark, tiny_dir).collect()) == expected


def test_empty_input_writes_empty_files_and_overwrite_is_rejected(spark, tmp_path):
    writer = TokenWriter(get_tokenizer_path(), 1)
    assert writer.write(documents(spark, []), str(tmp_path)).documents().count() == 0
    assert TokenReader(spark, str(tmp_path)).faults().count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        writer.write(documents(spark, ["a"]), str(tmp_path))
