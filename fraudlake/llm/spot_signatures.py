"""Document fingerprints from what follows common words.

A signature is a common word (an anchor) with the chain of the next content words
behind it.  Running prose is full of anchors, while menus and lists have few.  Where
no chain reaches a content word, the least hash among it and the words before it
makes one of them an anchor too, so the set of signatures describes the whole text
and an edit changes only the signatures near it.  Sets are compared by Jaccard.  Sets
whose lengths lie too far apart cannot reach the least likeness of interest and
are told apart by length alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.llm.common import WordCache, prepare, stored, texts_of

#: Common words of English, German, French and Spanish.
ANCHORS = ("a an and are as at be by for from in is it of on that the this to was with "
           "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
           "au avec dans de des du en est et la le les par pas pour que qui sur un une "
           "al con del el en la las los para por que se su un una y").split()
CHAIN = 3
#: Likeness below which sets are not compared element by element and count as unlike.
LEAST_LIKENESS = 0.02

_NOT_LETTERS = re.compile(r"[\W_]+")
_ANCHOR_CODES = {w: i + 2 for i, w in enumerate(dict.fromkeys(ANCHORS))}
_FIRST_CONTENT = 1 << 20


def _code(word: str) -> int:
    """0 for a word without letters or digits, a small number for an anchor, a hash for content."""
    bare = _NOT_LETTERS.sub("", word.lower())
    return _ANCHOR_CODES.get(bare) or (bare and xxhash.xxh64_intdigest(bare) | _FIRST_CONTENT) or 0


_CODES = WordCache(lambda words: map(_code, words))


def signatures(texts: list[str], chain: int = CHAIN) -> Iterator[np.ndarray]:
    """Each text's sorted set of signatures.

    The start of a text counts as an anchor, and chains may end early.  Every content
    word is part of a signature.  A text without content words is described by all it
    has, and an empty one by nothing.
    """
    for text, codes in zip(texts, _CODES.values_of(t.split() for t in texts), strict=True):
        codes = np.array([1, *codes], np.uint64)
        codes = codes[codes > 0]
        content = np.flatnonzero(codes >= _FIRST_CONTENT)
        if not len(content):
            yield np.array([xxhash.xxh64_intdigest(text)] if text else [], np.uint64)
            continue
        anchors = np.flatnonzero(codes < _FIRST_CONTENT)
        after = np.searchsorted(content, anchors)
        anchors, after = anchors[after < len(content)], after[after < len(content)]
        words = codes[content]
        padded = np.concatenate([words, np.zeros(chain, np.uint64)])
        found = codes[anchors]
        reached = np.zeros(len(padded), bool)
        for k in range(chain):
            reached[after + k] = True
        bare = np.flatnonzero(~reached[:len(words)])
        if len(bare):  # the start reaches the first words, so each of these has ``chain`` words before it
            more = np.unique(bare - chain + words[bare[:, None] + np.arange(-chain, 1)].argmin(axis=1))
            found, after = np.concatenate([found, words[more]]), np.concatenate([after, more + 1])
        for k in range(chain):
            found = (found ^ (found >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + padded[after + k]
        yield np.unique(found)


def likeness(a: np.ndarray, b: np.ndarray, least: float = LEAST_LIKENESS) -> float:
    """Jaccard of two signature sets; 0 where their lengths rule out ``least``; 1 for two empty ones."""
    short, long = sorted((len(a), len(b)))
    if not long:
        return 1.0
    if short < least * long:
        return 0.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (short + long - both)


def digest(found: np.ndarray) -> str:
    """A signature set as 32 hexadecimal digits."""
    return xxhash.xxh128_hexdigest(found.tobytes())


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _compare(rows: list[tuple[int, str, str]]) -> list[list]:
    """RESULT's columns for rows of (doc_id, text, next text)."""
    edited = [t[:len(t) - len(t) // 4] + after[:len(t) // 4] for _, t, after in rows]
    own, other, following = (list(signatures(x)) for x in ([r[1] for r in rows], edited, [r[2] for r in rows]))
    return [[r[0] for r in rows], [len(r[1]) for r in rows], [hashlib.sha256(e.encode()).hexdigest() for e in edited],
            [*map(digest, own)], [*map(digest, other)], [*map(likeness, own, other)], [*map(likeness, own, following)]]


_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
_NAMES = [c.split()[0] for c in RESULT.split(", ")]


def edit_likeness(docs: DataFrame) -> DataFrame:
    """How fingerprints react to an edit: RESULT for every row of ``docs`` (doc_id, text).

    In the edited text the last quarter gives way to the beginning of the next
    document by ``doc_id``; after the last comes the first.  A null text counts
    as an empty one; rows of one doc_id follow each other in the order of their texts.
    Texts are shuffled once, by ranges of doc_id.  Only the first and last document
    of each range are kept aside, to be joined with their neighbours.
    """
    spark = prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), None

        def batch_of(columns: list[list], edge: str | None = None, texts: list | None = None) -> pa.RecordBatch:
            n = len(columns[0])
            extra = [pa.array([shard] * n, pa.int32()), pa.array([edge] * n, pa.string()),
                     pa.array(texts or [None] * n, pa.string())]
            return pa.RecordBatch.from_arrays(
                [*(pa.array(c, t) for c, t in zip(columns, _TYPES, strict=True)), *extra],
                [*_NAMES, "shard", "edge", "text"])

        alone = lambda row, edge: batch_of([[row[0]], *[[None]] * 6], edge, [row[1]])
        for batch in batches:
            rows = [(i, t or "") for i, t in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())]
            if not rows:
                continue
            if before is None:
                yield alone(rows[0], "first")
            else:
                rows.insert(0, before)
            before = rows[-1]
            if len(rows) > 1:
                yield batch_of(_compare([(i, t, after) for (i, t), (_, after) in zip(rows, rows[1:])]))
        if before is not None:
            yield alone(before, "last")

    done = stored(docs.selectExpr("cast(doc_id as long) doc_id", "coalesce(cast(text as string), '') text")
                  .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
                  .mapInArrow(run, f"{RESULT}, shard int, edge string, text string"), "spot-signatures")
    first = done.where("edge = 'first'").select("shard", F.col("text").alias("after"))
    # one narrow row per range of documents
    order = Window.orderBy("shard")
    following = first.select("shard").withColumn("next", F.lead("shard").over(order)) \
        .withColumn("next", F.coalesce("next", F.min("shard").over(Window.partitionBy())))
    edges = done.where("edge = 'last'").select("doc_id", "text", "shard").join(following, "shard") \
        .join(first.withColumnRenamed("shard", "next"), "next").select("doc_id", "text", "after")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(r["doc_id"], r["text"], r["after"]) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(_compare(rows), _TYPES, strict=True)], _NAMES)

    return done.where("edge is null").select(*_NAMES).unionByName(edges.mapInArrow(finish, RESULT))


def length_starts(least: float) -> np.ndarray:
    """The first set length of each partition; sets two partitions apart are never ``least`` alike."""
    starts = [1]
    while starts[-1] < 1 << 31:
        starts.append(int(starts[-1] / least) + 1)
    return np.array(starts)


def like_fingerprints(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """All pairs of different fingerprints in ``docs`` (text) that are at least ``least`` alike.

    Returns fingerprint, other (the greater one) and likeness.  Texts without
    signatures are like no other.  Signature sets are partitioned by length and
    meet only within a partition and between neighbouring ones, on their rarest
    signatures: two sets that share none of these are too different.
    """
    if not 0 < least < 1:
        raise ValueError("least must lie between 0 and 1")
    prepare(docs.sparkSession)
    starts = length_starts(least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(signatures(list(texts_of(batch))))
            yield pa.RecordBatch.from_arrays([
                pa.array(map(digest, found), pa.string()),
                pa.array([int(np.searchsorted(starts, len(f), "right")) for f in found], pa.int32()),
                pa.array([f.view(np.int64) for f in found], pa.list_(pa.int64()))], ["fingerprint", "part", "found"])

    sets = stored(docs.selectExpr("cast(text as string) text")
                  .mapInArrow(run, "fingerprint string, part int, found array<long>")
                  .where("size(found) > 0").dropDuplicates(["fingerprint"]), "signature-sets")
    each = sets.select("fingerprint", "part", F.explode("found").alias("signature"))
    ranked = each.join(each.groupBy("signature").agg(F.count("*").alias("n")), "signature") \
        .groupBy("fingerprint", "part").agg(F.array_sort(F.collect_list(F.struct("n", "signature"))).alias("ranked"))
    # the small amount keeps a rounded product from dropping a signature
    rarest = f"slice(ranked, 1, size(ranked) - cast(ceil(size(ranked) * {least!r}D - 1e-6D) as int) + 1)"
    keys = stored(ranked.select("fingerprint", "part", F.explode(F.expr(rarest)).alias("key")).where("key.n > 1")
                  .select("fingerprint", "part", F.col("key.signature").alias("signature")), "signature-keys")
    pairs = keys.selectExpr("fingerprint a", "signature", "part own", "explode(array(part, part + 1)) part") \
        .join(keys.withColumnRenamed("fingerprint", "b"), ["part", "signature"]).where("own < part or a < b") \
        .selectExpr("least(a, b) fingerprint", "greatest(a, b) other").distinct()
    return pairs.join(sets.select("fingerprint", "found"), "fingerprint") \
        .join(sets.selectExpr("fingerprint other", "found other_found"), "other") \
        .withColumn("both", F.size(F.array_intersect("found", "other_found"))) \
        .withColumn("likeness", F.col("both") / (F.size("found") + F.size("other_found") - F.col("both"))) \
        .where(F.col("likeness") >= least).select("fingerprint", "other", "likeness")
