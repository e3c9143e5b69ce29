"""Training sequences as they are read in training: token ids, bit-packed, one row per sequence."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.llm.common import prepare
from fraudlake.llm.token_files import id_width, pack
from fraudlake.llm.token_ids import encoder


def sequence_payloads(docs: DataFrame, packed: DataFrame, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """The ids of every sequence that ``packing.pack_documents`` made of ``docs``.

    Returns sequence_id, n_tokens, width and payload; ``token_files.unpack`` reads
    any part of a payload.  ``docs`` (doc_id, text), the vocabulary file and ``end_id``
    must be those that were packed.  Repeated documents come as often as they were
    packed, and each piece is told from others of its doc_id by its checksum.
    An empty table gives an empty table.
    """
    prepare(docs.sparkSession)
    end, width = np.uint32(end_id).tobytes(), id_width(tokenizer_file, end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [i + end for i in encoder(tokenizer_file, False).encode(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(b"".join(parts), "<u4") for parts in batch.column("parts").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("sequence_id"), pa.array(map(len, ids), pa.int64()), pa.array([width] * len(ids), pa.int32()),
                pa.array([pack(i, width) for i in ids], pa.binary())], ["sequence_id", "n_tokens", "width", "payload"])

    tokens = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text") \
        .mapInArrow(encode, "doc_id long, ids binary")
    part = F.expr("substring(ids, cast(4 * start + 1 as int), cast(4 * length as int))")
    pieces = packed.select("doc_id", "start", "length", "ids_crc32", "sequence_id", "offset").join(tokens, "doc_id") \
        .select("sequence_id", "offset", "ids_crc32", part.alias("part")).where(F.crc32("part") == F.col("ids_crc32"))
    # a set, as equal documents under one id meet each of their places more than once
    return pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_set(F.struct("offset", "part"))).alias("pieces")) \
        .select("sequence_id", F.col("pieces.part").alias("parts")) \
        .mapInArrow(shrink, "sequence_id long, n_tokens long, width int, payload binary")
