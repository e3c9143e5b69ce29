"""Removal of long word passages that an earlier document has as well.

Recompression: three rounds give every pair of neighbouring symbols, a left one
followed by a right one, a name of its own.  Sides and names are hashes of what
the symbols stand for, so all tasks agree on them without exchanging a table.
Equal neighbours share a side and stay as they are, which leaves a run with one
name for all its members.  Two equal passages are therefore cut alike inside,
except for at most one symbol at either end in each round: 1 + 2 + 4 words.

The symbols with the smallest names of their neighbourhood are anchors.  Each
passage of ``window`` words holds one whose surroundings lie inside the passage,
so documents that share no anchor share no passage.  Around shared anchors all
windows are compared by 96-bit hashes, which decides what is removed.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.llm.common import WordCache, prepare, stored, texts_of

ROUNDS = 3
#: Words that all rounds together can leave cut differently at one end of a passage.
FRAYED = 2 ** ROUNDS - 1
#: Words from an anchor on that must agree for documents to meet.
KEY_WORDS = 12
#: Odd multipliers of the two rolling hashes.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
NOTHING = hashlib.sha256(b"").hexdigest()

_CODES = WordCache(lambda words: map(xxhash.xxh64_intdigest, words))


def word_codes(texts: list[list[bytes]]) -> Iterator[np.ndarray]:
    """Each text's words as 64-bit hashes."""
    for codes in _CODES.values_of(texts):
        yield np.array(codes, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def recompress(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(names, first words) of the symbols that are left after all rounds."""
    names, starts = codes, np.arange(len(codes))
    for round_no in range(ROUNDS):
        right = (mix(names + np.uint64(round_no)) & np.uint64(1)).astype(bool)
        joined = np.flatnonzero(~right[:-1] & right[1:])
        names = names.copy()
        names[joined] = mix(names[joined] * np.uint64(3) + mix(names[joined + 1]))
        names, starts = np.delete(names, joined + 1), np.delete(starts, joined + 1)
    return names, starts


def window_hashes(codes: np.ndarray, size: int, base: int) -> np.ndarray:
    """A polynomial hash of every run of ``size`` words."""
    power = np.full(len(codes), base, np.uint64).cumprod()
    back = np.full(len(codes), pow(base, -1, 1 << 64), np.uint64).cumprod()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * power)])
    return mix((sums[size:] - sums[:-size]) * back[:len(codes) - size + 1])


def anchors(codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(keys, positions) of a text's anchors; none if it is shorter than a window."""
    if len(codes) < window:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    names, starts = recompress(codes)
    rank = np.full(len(codes), ~np.uint64(0))
    rank[starts] = mix(names) >> np.uint64(1)
    reach = window - 2 * FRAYED - KEY_WORDS + 1
    least = np.lib.stride_tricks.sliding_window_view(rank, reach).argmin(axis=1) + np.arange(len(codes) - reach + 1)
    at = np.unique(least)
    at = at[at <= len(codes) - KEY_WORDS]
    return window_hashes(codes, KEY_WORDS, BASES[0])[at], at


def _scan(docs: DataFrame, window: int) -> DataFrame:
    """One row per document: its words' count and digest, and its anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [t.encode().split() for t in texts_of(batch)]
            found = [anchors(c, window) for c in word_codes(words)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(map(len, words), pa.int64()),
                pa.array([hashlib.sha256(b" ".join(w)).hexdigest() for w in words], pa.string()),
                pa.array([zlib.crc32(t.encode()) for t in texts_of(batch)], pa.int64()),
                pa.array([k.view(np.int64) for k, _ in found], pa.list_(pa.int64())),
                pa.array([a.astype(np.int32) for _, a in found], pa.list_(pa.int32()))],
                ["doc_id", "n_words", "sha256", "text_crc", "keys", "places"])

    return docs.mapInArrow(run, "doc_id long, n_words long, sha256 string, text_crc long, keys array<long>, "
                                "places array<int>")


def _windows(near: DataFrame, window: int) -> DataFrame:
    """Hashes of all windows that hold a shared anchor's surroundings, one row each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(texts_of(batch))
            ids, versions, places = (batch.column(c).to_pylist() for c in ("doc_id", "version", "places"))
            for doc_id, version, codes, at in zip(ids, versions, word_codes([t.encode().split() for t in texts]), places,
                                                  strict=True):
                if len(codes) < window:  # anchors of another text under this doc_id
                    continue
                at = [a for a in at if a <= len(codes) - KEY_WORDS]
                first = np.maximum(np.array(at, np.int64) + KEY_WORDS - window, 0)
                last = np.minimum(np.array(at, np.int64), len(codes) - window) + 1
                edge = np.zeros(len(codes) + 2, np.int64)
                np.add.at(edge, first, last > first)
                np.subtract.at(edge, last, last > first)
                begins = np.flatnonzero(np.cumsum(edge) > 0)
                hashes, check = (window_hashes(codes, window, b)[begins].view(np.int64) for b in BASES)
                yield pa.RecordBatch.from_arrays([
                    pa.array(hashes), pa.array((check >> 32).astype(np.int32)),
                    pa.array(np.full(len(begins), doc_id, np.int64)),
                    pa.array(np.full(len(begins), version, np.int32)),
                    pa.array(begins.astype(np.int32))], ["hash", "checked", "doc_id", "version", "begins"])

    return near.select("doc_id", "version", "text", "places") \
        .mapInArrow(run, "hash long, checked int, doc_id long, version int, begins int")


def _cut(found: DataFrame, window: int) -> DataFrame:
    """Texts without the words that the listed windows cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, begins in zip(texts_of(batch), batch.column("begins").to_pylist(), strict=True):
                words = text.encode().split()
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, begins, 1)
                np.subtract.at(edge, np.array(begins) + window, 1)
                keep = np.cumsum(edge)[:-1] == 0
                rows.append((int((~keep).sum()), b" ".join([w for w, k in zip(words, keep.tolist()) if k]).decode()))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("sha256"), pa.array([r[0] for r in rows], pa.int64()),
                pa.array([r[1] for r in rows], pa.string())], ["doc_id", "sha256", "n_removed", "kept"])

    return found.select("doc_id", "sha256", "text", "begins") \
        .mapInArrow(run, "doc_id long, sha256 string, n_removed long, kept string")


def text_crc() -> Column:
    """Checksum of ``text``; a missing text counts as an empty one."""
    return F.crc32(F.coalesce("text", F.lit("")).cast("binary"))


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """What is left of each row of ``docs`` (doc_id, text) without passages of earlier documents.

    Returns doc_id, text_crc (checksum of the text, which tells apart different
    texts under one doc_id), n_words, sha256 (of the words joined by one space),
    n_removed and ``kept``: the remaining words joined by one space, or null if
    nothing was removed.  A word goes if one of the ``window`` consecutive words
    around it, as a sequence, also starts in a document with a smaller doc_id.
    Null and empty texts have no words.  Repeated rows get the same result each.
    """
    if window < 2 * FRAYED + KEY_WORDS + 2 ** ROUNDS:
        raise ValueError(f"window must be at least {2 * FRAYED + KEY_WORDS + 2 ** ROUNDS} words")
    prepare(docs.sparkSession)
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    rows = stored(_scan(docs, window), "passage-anchors")
    # whole copies go without any comparison of passages
    first = rows.where(F.col("n_words") >= window).groupBy("sha256").agg(F.min("doc_id").alias("first_id"))
    states = stored(rows.select("doc_id", "n_words", "sha256", "text_crc").join(first, "sha256", "left")
                    .withColumn("copy", F.coalesce(F.col("first_id") < F.col("doc_id"), F.lit(False))), "passage-copies")

    # keys and hashes that several documents have are written before they are joined:
    # a join of two plain shuffles can split what one common passage sends to a task
    placed = rows.select("doc_id", F.explode(F.arrays_zip("keys", "places")).alias("a")) \
        .select("doc_id", F.col("a.keys").alias("key"), F.col("a.places").alias("place"))
    shared = stored(placed.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                    .where("low < high").select("key"), "passage-keys")
    originals = states.where(~F.col("copy")).select("doc_id", "sha256", "text_crc").distinct() \
        .withColumn("version", F.row_number().over(Window.partitionBy("doc_id").orderBy("text_crc", "sha256")))
    hits = placed.join(shared, "key").groupBy("doc_id").agg(F.collect_set("place").alias("places")) \
        .join(originals, "doc_id")
    near = stored(docs.withColumn("text_crc", text_crc())
                  .join(hits, ["doc_id", "text_crc"]), "passage-texts")

    windows = stored(_windows(near, window), "passage-windows")
    earliest = stored(windows.groupBy("hash", "checked").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                      .where("low < high").drop("high"), "passage-repeats")
    covered = windows.join(earliest, ["hash", "checked"]).where("doc_id > low") \
        .groupBy("doc_id", "version").agg(F.collect_set("begins").alias("begins"))
    cut = _cut(near.join(covered, ["doc_id", "version"]), window).dropDuplicates(["doc_id", "sha256"])
    return states.join(cut, ["doc_id", "sha256"], "left").select(
        "doc_id", "text_crc", "n_words", "sha256",
        F.when(F.col("copy"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copy"), F.lit("")).otherwise(F.col("kept")).alias("kept"))


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with ``text`` and ``n_chars`` after the removal; untouched texts stay as they are."""
    kept = repeated_passages(docs, window).where(F.col("kept").isNotNull()) \
        .select(F.col("doc_id").alias("_doc_id"), F.col("text_crc").alias("_text_crc"), F.col("kept").alias("_kept")).distinct()
    return docs.join(kept, (F.col("doc_id") == F.col("_doc_id")) & (text_crc() == F.col("_text_crc")), "left") \
        .withColumn("text", F.coalesce("_kept", "text")).withColumn(
            "n_chars", F.when(F.col("_kept").isNull(), F.col("n_chars")).otherwise(F.length("_kept")).cast("long")) \
        .select(*docs.columns)
