"""Best-fit packing of documents into training sequences, certified by lower bounds.

Every partition packs its own pieces, longest first, each into the fullest
sequence with room.  Dual feasible functions then give a number of sequences
that no packing of the partition can beat.  A partition that meets its bound is
settled, except for its emptiest sequence.  The others hand on what lies in
sequences with room; these pieces are dealt anew and packed again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.llm.common import prepare, stored
from fraudlake.llm.token_ids import encoder

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Pieces that one task packs together: the unit of memory, not a cap on results.
PARTITION_PIECES = 20_000
#: Rounds of packing at most; the last one keeps all that it has packed.
ROUNDS = 64


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Each document's ids with ``end_id`` behind them, cut only where they exceed ``capacity``."""
    prepare(docs.sparkSession)
    end = np.uint32(end_id).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            texts = encoder(tokenizer_file, False).encode(batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 3), strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(cut, PIECE_SCHEMA)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing of ``lengths`` needs, by dual feasible functions.

    Such a function maps lengths so that what fits into one sequence still fits
    afterwards; the mapped total is thus a bound.  The first family drops pieces
    below a threshold and rounds up those that leave less room than it; the
    second rounds to multiples of 1/k.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)[:capacity + 1].astype(np.int64)
    size = np.arange(capacity + 1)
    pieces, total = np.cumsum(count), np.cumsum(count * size)
    least = np.arange(1, capacity // 2 + 1)
    mapped = total[capacity - least] - total[least - 1] + (pieces[capacity] - pieces[capacity - least]) * capacity
    best = max(-(-int(total[capacity]) // capacity), -(-int(mapped.max(initial=0)) // capacity))
    for k in range(1, 21):
        scaled = (k + 1) * size
        # in units of 1 / (k * capacity)
        value = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int((count * value).sum()) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece and the room left in each sequence."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, room = 0, []  # bit r of rooms: some sequence has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        if fitting := rooms >> n:
            r = n + (fitting & -fitting).bit_length() - 1
            at = with_room[r].pop()
            if not with_room[r]:
                rooms &= ~(1 << r)
        else:
            r, at = capacity, len(room)
            room.append(capacity)
        sequence[i], offset[i], room[at] = at, capacity - r, r - n
        with_room[r - n].append(at)
        rooms |= 1 << (r - n)
    return sequence, offset, np.array(room, np.int64)


def pack(pieces: DataFrame, capacity: int, partition_pieces: int = PARTITION_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: gapless sequences of at most ``capacity`` tokens.

    Every piece is placed; ``pieces`` needs a ``length`` from 1 to ``capacity``
    and keeps its other columns.  Rounds end when all pieces are settled, when
    one task has packed all that was left, when a round settles little, or after
    ``ROUNDS``.
    """
    def pack_partition(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=False, ignore_index=True)
        lengths = rows["length"].to_numpy()
        sequence, offset, room = best_fit(lengths, capacity)
        if len(room) == lower_bound(lengths, capacity):
            settled = np.ones(len(room), bool)
            settled[np.argmax(room)] = room.max() == 0
        else:
            settled = room == 0
        return rows.assign(sequence=sequence, offset=offset, settled=settled[sequence])

    left, done, n_left = pieces, [], pieces.count()
    for round_no in range(ROUNDS):
        parts = max(1, -(-n_left // partition_pieces))
        deal = F.pmod(F.xxhash64("doc_id", "piece", F.lit(round_no)), F.lit(parts)).cast("int")
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in left.schema)
        packed = stored(left.withColumn("part", deal).groupBy("part").applyInPandas(
            pack_partition, f"{schema}, part int, sequence long, offset long, settled boolean"), "packing")
        packed = packed.withColumn(
            "sequence_id", F.lit(round_no << 56) + F.col("part").cast("long") * (1 << 24) + F.col("sequence"))
        n_next = 0 if parts == 1 else packed.where(~F.col("settled")).count()
        last = n_next == 0 or n_next > 0.9 * n_left or round_no == ROUNDS - 1
        done.append((packed if last else packed.where("settled")).drop("part", "sequence", "settled"))
        if last:
            break
        left = packed.where(~F.col("settled")).select(*pieces.columns)
        n_left = n_next
    return reduce(DataFrame.unionByName, done)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Pack all of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id,
    offset.  A null or empty text is its end token alone; repeated rows are
    packed as often as they occur; an empty table gives an empty table.
    """
    return pack(stored(token_pieces(docs, tokenizer_file, end_id, capacity), "token-pieces"), capacity)
