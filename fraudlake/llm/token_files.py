"""Token files: every document's ids in as few bits as the vocabulary needs.

A file row is a block of whole documents in ``doc_id`` order.  Its payload holds
each id in ``width`` bits, lowest bit first, so id ``i`` begins at bit
``i * width`` and any stretch unpacks with a few numpy operations, without
reading what comes before it.  ``offsets`` says where each document begins.
The blocks are rows of a Parquet table: Spark commits them atomically, on any
storage, and row statistics let a reader skip to the documents it wants.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlake.llm.common import prepare
from fraudlake.llm.token_ids import encoder

BLOCK_SCHEMA = ("shard int, start_in_shard long, n_tokens long, first_doc long, last_doc long, "
                "doc_ids array<long>, offsets array<long>, width int, payload binary")
#: A block closes once it holds this many ids.
BLOCK_IDS = 1 << 16


def bits_needed(vocabulary_size: int) -> int:
    """Bits that hold every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def id_width(tokenizer_file: str, end_id: int) -> int:
    """Bits that hold every id of a vocabulary file, and ``end_id``."""
    from tokenizers import Tokenizer

    return bits_needed(max(end_id, *Tokenizer.from_file(tokenizer_file).get_vocab().values()) + 1)


def pack(ids: np.ndarray, width: int) -> bytes:
    """The ids in ``width`` bits each, one after the other."""
    if width == 16:  # the same layout, without spreading out the bits
        return ids.astype("<u2").tobytes()
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack(payload: bytes, width: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` on, as 32-bit integers."""
    first = np.arange(start, start + count, dtype=np.int64) * width
    stored = np.frombuffer(payload, np.uint8, offset=start * width // 8)
    stored = np.concatenate([stored[:(count * width + 7) // 8 + 1], np.zeros(8, np.uint8)])
    at = first // 8 - start * width // 8
    value = sum(stored[at + k].astype(np.uint64) << np.uint64(8 * k) for k in range((width + 14) // 8))
    return ((value >> (first % 8).astype(np.uint64)) & np.uint64((1 << width) - 1)).astype("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write the blocks under ``path``.

    Each document's ids are followed by ``end_id``; a null text counts as an
    empty one, so it holds that id alone.  Ids take as many bits as the greatest
    one of the vocabulary, or ``end_id``, needs.  Rows of one ``doc_id`` stay side by
    side.  Documents are dealt by ranges of ``doc_id``: one shuffle of texts.
    """
    prepare(docs.sparkSession)
    width, end = id_width(tokenizer_file, end_id), np.uint32(end_id).tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        doc_ids, parts, size = [], [], 0

        def block() -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in parts])])
            row = {"shard": shard, "start_in_shard": start, "n_tokens": int(offsets[-1]), "first_doc": doc_ids[0],
                   "last_doc": doc_ids[-1], "doc_ids": doc_ids, "offsets": offsets.tolist(), "width": width,
                   "payload": pack(np.frombuffer(b"".join(parts), "<u4"), width)}
            return pa.RecordBatch.from_pylist([row], schema=arrow_schema)

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(),
                                   encoder(tokenizer_file, True).encode(batch.column("text")), strict=True):
                doc_ids.append(doc_id)
                parts.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= BLOCK_IDS:
                    yield block()
                    start, doc_ids, parts, size = start + size, [], [], 0
        if parts:
            yield block()

    arrow_schema = pa.schema([
        ("shard", pa.int32()), ("start_in_shard", pa.int64()), ("n_tokens", pa.int64()), ("first_doc", pa.int64()),
        ("last_doc", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())),
        ("width", pa.int32()), ("payload", pa.binary())])
    docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text") \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id") \
        .mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``start``: how many ids come before them in the whole corpus.

    Only one total per file shard is summed up in order, never documents.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    return blocks.join(F.broadcast(before), "shard").withColumn("start", F.col("before") + F.col("start_in_shard"))


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every stored document, from its unpacked ids."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, at = unpack(row["payload"], row["width"], 0, row["n_tokens"]), row["offsets"]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array([row["start"] + a for a in at[:-1]], pa.int64()),
                    "n_tokens": pa.array(np.diff(at), pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(at, at[1:])], pa.int64())})

    return read_blocks(spark, path).select("start", "n_tokens", "doc_ids", "offsets", "width", "payload") \
        .mapInArrow(digests, "doc_id long, start long, n_tokens long, ids_crc32 long")
