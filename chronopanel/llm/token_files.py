"""Store a corpus as a single stream of token ids, in compressed byte or bit planes with a random-access index.

The stream is sorted by `doc_id` and split into shards, one per file. A shard is a sequence of chunks of whole
documents, and a chunk is a sequence of fixed-size blocks of ids, of which only the last may be shorter. Each block's
planes are stored as checksummed zstandard frames (see `planes`). The output folder contains two tables:

- `chunks`: one row per chunk with its `shard`, `offset` within the shard, `n_ids`, `first_doc_id`, `last_doc_id`, its
  documents' `doc_ids` and `lengths`, `block_ids`, `plane_bits`, the frames in `blocks` and their total size `n_bytes`.
- `index`: the scalar columns of `chunks`, plus each chunk's `start` offset in the whole stream. It is written last.

Parquet is only the container format. It lets Spark commit each file exactly once, on any file system and despite
executor loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chronopanel.llm import arrays
from chronopanel.llm.corpus import total_text_bytes, select_valid_texts
from chronopanel.llm.planes import compress_block, decompress_block
from chronopanel.llm.token_ids import Encoder

# Caps the table of shard start offsets, which is computed in one task and broadcast. Beyond this, shards get larger.
MAX_SHARDS = 200_000

# Bytes of text per batch. Each distinct word is looked up once per batch.
_BATCH_BYTES = 16 << 20

_ID_RANGE_COLUMNS = ("first_doc_id", "last_doc_id")
_INDEX_COLUMNS = (
    "shard",
    "offset",
    "n_ids",
    *_ID_RANGE_COLUMNS,
    "block_ids",
    "plane_bits",
    "n_bytes",
)
_CHUNK_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_INDEX_COLUMNS, pa.int64()),
        **dict.fromkeys(["doc_ids", "lengths"], pa.list_(pa.int64())),
        "blocks": pa.list_(pa.list_(pa.binary())),
    }
)


@dataclass(frozen=True)
class TokenWriter:
    """Writes token ids using the `tokenizers` file at `tokenizer_path`, appending `end_id` to each document.

    The file is read only on the driver. `plane_bits` is 8 for byte planes or 1 for bit planes, and `level` is the
    zstandard compression level. A block holds `block_ids` ids, a chunk about `chunk_ids` ids, and a shard about
    `shard_bytes` of input text.
    """

    tokenizer_path: str
    end_id: int
    plane_bits: int = 8
    level: int = 1
    block_ids: int = 1 << 16
    chunk_ids: int = 1 << 20
    shard_bytes: int = 64 << 20

    def __post_init__(self) -> None:
        if (
            self.plane_bits not in (1, 8)
            or min(self.block_ids, self.chunk_ids, self.shard_bytes) < 1
        ):
            raise ValueError("plane_bits must be 1 or 8, and the sizes positive")
        if not 0 <= self.end_id < 1 << 31:
            raise ValueError("end_id must be an id from 0 to 2**31 - 1")

    def write(self, docs: DataFrame, folder: str) -> TokenReader:
        """Tokenize `docs` and write the ids to `folder`, which must not already contain token files.

        A null or empty text produces only `end_id`, and invalid UTF-8 is replaced first. Special token strings in a
        text are encoded as those tokens. Rows with a duplicate `doc_id` are all written, ordered by text hash. A
        document longer than `chunk_ids` produces an oversized chunk. Empty input produces files with no chunks.
        """
        spark = docs.sparkSession
        sort_keys = [F.col("doc_id"), F.xxhash64("text")]
        n_cores = spark.sparkContext.defaultParallelism
        n_shards = min(
            n_cores * (total_text_bytes(docs) // (n_cores * self.shard_bytes) + 1),
            MAX_SHARDS,
        )
        texts = (
            select_valid_texts(docs)
            .repartitionByRange(n_shards, *sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        broadcast = spark.sparkContext.broadcast(
            {"description": Path(self.tokenizer_path).read_text(encoding="utf-8")}
        )

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Workers keep the broadcast value across tasks, so storing the encoder in it preserves its word cache.
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = Encoder(broadcast.value["description"])
            return self._shard(batches, broadcast.value["encoder"])

        chunks = texts.withColumn("shard", F.spark_partition_id()).mapInArrow(
            encode, from_arrow_schema(_CHUNK_SCHEMA)
        )
        write_options = {
            "compression": "none",
            "parquet.block.size": 16 << 20,
            "parquet.page.size.row.check.min": 1,
        }
        chunks.write.options(**write_options).parquet(f"{folder}/chunks")
        reader = TokenReader(spark, folder)
        _build_chunk_index(reader.chunks()).write.parquet(f"{folder}/index")
        return reader

    def _shard(
        self, batches: Iterator[pa.RecordBatch], encoder: Encoder
    ) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(self.level, write_checksum=True)
        offset = 0
        for batch in arrays.slice_text_batches(batches, _BATCH_BYTES):
            ids, offsets = encoder.encode(batch)
            ids = np.insert(ids, offsets[1:], self.end_id)
            offsets = offsets + np.arange(len(offsets))
            chunk_starts = np.flatnonzero(
                arrays.differs_from_previous(offsets[:-1] // self.chunk_ids)
            )
            for start, end in pairwise([*chunk_starts, batch.num_rows]):
                token_ids = ids[offsets[start] : offsets[end]]
                doc_ids = batch["doc_id"].to_numpy()[start:end]
                raw_blocks = np.split(
                    token_ids, range(self.block_ids, len(token_ids), self.block_ids)
                )
                blocks = [
                    compress_block(block, self.plane_bits, compressor)
                    for block in raw_blocks
                ]
                n_bytes = sum(len(frame) for frames in blocks for frame in frames)
                metadata = (
                    batch["shard"][0].as_py(),
                    offset,
                    len(token_ids),
                    doc_ids[0],
                    doc_ids[-1],
                )
                contents = doc_ids, np.diff(offsets[start : end + 1]), blocks
                row = *metadata, self.block_ids, self.plane_bits, n_bytes, *contents
                yield pa.record_batch([[value] for value in row], schema=_CHUNK_SCHEMA)
                offset += len(token_ids)


def _build_chunk_index(chunks: DataFrame) -> DataFrame:
    sizes = chunks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    starts = sizes.select(
        "shard",
        (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"),
    )
    return chunks.join(F.broadcast(starts), "shard").select(
        *_INDEX_COLUMNS, F.expr("before + offset").alias("start")
    )


def _decompress_chunk(chunk: dict, start: int, end: int) -> np.ndarray:
    """Return a chunk's token ids in [`start`, `end`), decompressing only the blocks that overlap the range."""
    size = chunk["block_ids"]
    decompressor = zstandard.ZstdDecompressor()
    blocks = [
        decompress_block(
            chunk["blocks"][pos // size],
            min(size, chunk["n_ids"] - pos),
            chunk["plane_bits"],
            decompressor,
        )
        for pos in range(start - start % size, end, size)
    ]
    return np.concatenate(blocks)[start % size :][: end - start]


def _is_valid_chunk(chunk: dict) -> bool:
    try:
        return len(_decompress_chunk(chunk, 0, chunk["n_ids"])) == sum(chunk["lengths"])
    except (zstandard.ZstdError, ValueError, IndexError):
        return False


@dataclass(frozen=True)
class TokenReader:
    """Reads the token files in `folder` without a tokenizer or a shuffle of ids. Reading a corrupt plane raises."""

    spark: SparkSession
    folder: str

    def chunks(self) -> DataFrame:
        """Read the `chunks` table."""
        return self.spark.read.schema(from_arrow_schema(_CHUNK_SCHEMA)).parquet(
            f"{self.folder}/chunks"
        )

    def index(self) -> DataFrame:
        """Read the chunk index."""
        schema = ", ".join(f"{name} bigint" for name in (*_INDEX_COLUMNS, "start"))
        return self.spark.read.schema(schema).parquet(f"{self.folder}/index")

    def faults(self) -> DataFrame:
        """Check file integrity and return any chunks that are 'missing', 'damaged', 'repeated' or 'not_indexed'.

        Each row has `shard`, `offset` and `fault`, plus `start` and the document id range from the index. Normal reads
        do not detect missing or duplicate files, so run this after copying a folder. It decompresses every block.
        """

        def validate_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                is_valid = pa.array(
                    [_is_valid_chunk(chunk) for chunk in arrays.iter_rows([batch])],
                    pa.bool_(),
                )
                yield batch.select(["shard", "offset"]).append_column(
                    "is_whole", is_valid
                )

        checked = self.chunks().mapInArrow(
            validate_chunks, "shard bigint, offset bigint, is_whole boolean"
        )
        stored = checked.groupBy("shard", "offset").agg(
            F.count("*").alias("copies"), F.every("is_whole").alias("ok")
        )
        fault = (
            F.when(F.isnull("copies"), "missing")
            .when(F.isnull("start"), "not_indexed")
            .when(~F.col("ok"), "damaged")
            .when(F.col("copies") > 1, "repeated")
        )
        reconciled = (
            self.index()
            .join(stored, ["shard", "offset"], "full")
            .withColumn("fault", fault)
        )
        return reconciled.dropna(subset="fault").select(
            "shard", "offset", "fault", "start", *_ID_RANGE_COLUMNS
        )

    def _located(self, chunks: DataFrame) -> DataFrame:
        shard_starts = self.index().where("offset = 0").select("shard", "start")
        return chunks.join(F.broadcast(shard_starts), "shard").withColumn(
            "start", F.col("start") + F.col("offset")
        )

    def documents(
        self,
        first_id: int = -(2**63),
        last_id: int = 2**63 - 1,
        *,
        packed: bool = False,
    ) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens` and `ids` for documents with `doc_id` in [`first_id`, `last_id`].

        `ids` includes the end id. It is an integer array or, if `packed`, little-endian uint32 values as binary.
        """

        def read_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in arrays.iter_rows(batches):
                ids = _decompress_chunk(chunk, 0, chunk["n_ids"])
                offsets = arrays.lengths_to_offsets(chunk["lengths"])
                ids_col = (
                    arrays.to_binary_array(ids, 4 * offsets)
                    if packed
                    else arrays.to_list_array(ids.view("<i4"), offsets)
                )
                columns = (
                    chunk["doc_ids"],
                    chunk["start"] + offsets[:-1],
                    chunk["lengths"],
                    ids_col,
                )
                yield pa.record_batch(
                    list(columns), ["doc_id", "start", "n_tokens", "ids"]
                )

        chunks = self.chunks().where(
            (F.col("last_doc_id") >= first_id) & (F.col("first_doc_id") <= last_id)
        )
        schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
        return (
            self._located(chunks)
            .mapInArrow(read_documents, schema)
            .where(F.col("doc_id").between(first_id, last_id))
        )

    def span(self, start: int, end: int) -> DataFrame:
        """Return the stream range [`start`, `end`), clipped to the stream's bounds, as `start` and `ids` per chunk."""

        def read_span(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in arrays.iter_rows(batches):
                read_start = max(start, chunk["start"])
                ids = _decompress_chunk(
                    chunk,
                    read_start - chunk["start"],
                    min(end - chunk["start"], chunk["n_ids"]),
                )
                yield pa.record_batch(
                    {
                        "start": [read_start],
                        "ids": arrays.to_list_array(ids.view("<i4"), [0, len(ids)]),
                    }
                )

        overlaps = F.greatest("start", F.lit(start)) < F.least(
            F.col("start") + F.col("n_ids"), F.lit(end)
        )
        # Unlike a stream offset filter, a document id filter is pushed down, so the scan skips files and row groups.
        min_id, max_id = (
            self.index()
            .where(overlaps)
            .agg(F.min("first_doc_id"), F.max("first_doc_id"))
            .first()
        )
        chunks = self._located(
            self.chunks().where(F.col("first_doc_id").between(min_id, max_id))
        ).where(overlaps)
        return chunks.mapInArrow(read_span, "start bigint, ids array<int>")
