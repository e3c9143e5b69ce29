"""SimHash near-duplicates through a self-join of binary tries.

Two fingerprints within ``max_bits`` of each other agree fully in at least one
of ``max_bits + 1`` blocks of bits, so documents meet in buckets keyed by block
and value.  Inside a bucket the sorted fingerprints are a binary trie.  Pairs of
nodes are walked down together, adding up the bits in which their branches
differ, and a pair is dropped as soon as it exceeds the budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.llm.common import prepare, stored, texts_of
from fraudlake.operators.graph import connected_components

BITS = 64
#: A bucket with more fingerprints is divided by a further block of bits.
BUCKET_ROWS = 50_000


def fingerprint(text: str, shingle_words: int) -> int:
    """The text's SimHash over lower-cased word shingles, repeats included; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, last)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint) of every row; the 64 bits are kept in a signed long."""
    prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in texts_of(batch)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text") \
        .mapInArrow(run, "doc_id long, fingerprint long")


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of a[i] and b[i]; a group's label is its smallest row."""
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        if (low == high).all():
            break
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label = label[label]
    return label


def trie_groups(bucket: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each row the smallest row that it is linked to within its bucket.

    Rows are sorted by (bucket, fingerprint) and distinct.  The budget rises step
    by step, and node pairs whose rows are linked already are dropped, so that a
    dense group costs about as much as its size and not the square of it.
    """
    n = len(prints)
    label = np.arange(n)
    edges = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    ones = None
    for budget in range(1, max_bits + 1):
        changes = np.cumsum(np.r_[0, label[1:] != label[:-1]])
        lo = edges
        hi = np.r_[edges[1:], n]
        # a node pair: rows [a, b) and [c, d), and the bits in which they differ so far
        pairs = np.stack([lo, hi, lo, hi, np.zeros_like(lo)])
        found = []
        for bit in range(BITS - 1, -1, -1):
            a, b, c, d, _ = pairs
            alone = (b - a == 1) & (d - c == 1)
            found.append(pairs[:, alone & (a != c)][[0, 2]])
            linked = (changes[b - 1] == changes[a]) & (changes[d - 1] == changes[c]) & (label[a] == label[c])
            pairs = pairs[:, ~alone & ~linked]
            if not pairs.shape[1]:
                break
            a, b, c, d, differ = pairs
            ones = np.r_[0, np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)]
            ab, cd = b - (ones[b] - ones[a]), d - (ones[d] - ones[c])
            same = a == c
            pairs = np.concatenate([
                np.stack([a, ab, c, cd, differ]), np.stack([ab, b, cd, d, differ]),
                np.stack([a, ab, cd, d, differ + 1]),
                np.stack([ab, b, c, cd, differ + 1])[:, ~same]], axis=1)
            pairs = pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= budget)]
        else:
            found.append(pairs[:, pairs[0] != pairs[2]][[0, 2]])
        a, b = np.concatenate(found, axis=1)
        near = np.bitwise_count(prints[a] ^ prints[b]) <= budget
        label = _merge(label, a[near], b[near])
    return label


def _masks(fixed: int, blocks: int) -> list[int]:
    """The bits outside ``fixed`` in ``blocks`` masks of almost equal size."""
    free = [i for i in range(BITS - 1, -1, -1) if not fixed >> i & 1]
    return [m for part in np.array_split(free, blocks) if (m := sum(1 << int(i) for i in part))]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def fingerprint_links(prints: DataFrame, max_bits: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits``, without all their pairs."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links(rows: pa.Table) -> pa.RecordBatch:
            fixed, value, own = (rows.column(c).to_numpy() for c in ("fixed", "value", "fingerprint"))
            bucket = np.cumsum(np.r_[0, (fixed[1:] != fixed[:-1]) | (value[1:] != value[:-1])])
            unsigned = own.view(np.uint64)
            order = np.lexsort((unsigned, bucket))
            label = trie_groups(bucket, unsigned[order], max_bits)
            linked = label != np.arange(len(label))
            return pa.RecordBatch.from_arrays(
                [pa.array(own[order][label[linked]]), pa.array(own[order][linked])], ["a", "b"])

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= 4 * bucket_rows:
                rows = pa.Table.from_batches(held)
                fixed, value = rows.column("fixed").to_numpy(), rows.column("value").to_numpy()
                whole = np.flatnonzero((fixed != fixed[-1]) | (value != value[-1]))
                if len(whole):  # the last bucket may go on in the next batch
                    cut = int(whole[-1]) + 1
                    yield links(rows.slice(0, cut).combine_chunks())
                    held = rows.slice(cut).combine_chunks().to_batches()
        if held:
            yield links(pa.Table.from_batches(held))

    keyed, fixed_masks, out = prints.select("fingerprint"), [0], []
    while True:
        parts = {m: [m | p for p in _masks(m, max_bits + 1)] for m in fixed_masks if m != (1 << BITS) - 1}
        options = F.array(*[F.lit(_signed(p)).cast("long") for p in parts[0]]) if 0 in parts else reduce(
            lambda rest, m: F.when(F.col("fixed") == _signed(m), F.array(*[F.lit(_signed(p)).cast("long") for p in parts[m]]))
            .otherwise(rest), parts, F.array().cast("array<bigint>"))
        keyed = keyed.select("fingerprint", F.explode(options).alias("fixed")) \
            .select("fingerprint", "fixed", F.col("fingerprint").bitwiseAND(F.col("fixed")).alias("value"))
        large = stored(keyed.groupBy("fixed", "value").count().where(F.col("count") > bucket_rows), "simhash-buckets")
        more = large.count() > 0
        small = keyed.join(large, ["fixed", "value"], "left_anti") if more else keyed
        out.append(small.repartition("fixed", "value").sortWithinPartitions("fixed", "value")
                   .mapInArrow(join, "a long, b long"))
        if not more:
            return reduce(DataFrame.unionByName, out).distinct()
        keyed = keyed.join(large, ["fixed", "value"], "left_semi")
        fixed_masks = [p for group in parts.values() for p in group]


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text).

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the smallest
    doc_id that links of at most ``max_bits`` differing bits reach.  A text
    without words (null, empty) has fingerprint zero and is linked like any
    other.  Equal fingerprints are joined first, so copies cost no comparison.
    """
    rows = stored(fingerprints(docs, shingle_words), "simhash-rows")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "simhash-prints")
    links = stored(fingerprint_links(prints, max_bits), "simhash-links")
    group = connected_components(links, "a", "b").withColumnRenamed("vertex", "fingerprint")
    of_print = prints.join(group, "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = of_print.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    ids = of_print.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(ids, "fingerprint") \
        .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
