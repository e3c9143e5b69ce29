"""Alignment of two tokenizers over the same texts.

A byte-level vocabulary and a sentence-piece vocabulary cut every text in their
own places.  Both token lists of a batch are flattened, and a running sum of the
tokens' byte lengths gives the offset at which each token ends.  As both lists
spell the same bytes, these offsets agree at the end of every document, and a
full outer hash join on them yields all places where either side cuts.  Each such
place closes one stretch of bytes that lies in exactly one token of each side: a
link.  Places where both sides cut close a group.

How many documents hold each pair of linked ids is counted per batch of documents
and summed by Spark.  Pairs held by more than one document in ``1 / shared`` of all
holdings number at most ``shared``, so they go to the tasks by broadcast.  All
others are joined, which no frequent pair can slow down then.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.llm.common import SplitTexts, WordCache, joined_batches, list_column, prepare, stored
from fraudlake.llm.token_ids import TextEncoder, byte_characters

#: Bytes of text that are aligned at a time; a longer text is taken alone.
PORTION_BYTES = 1 << 20
#: Bytes of id lists that are counted or looked up at a time.
LIST_BYTES = 8 << 20
#: Most id pairs that are broadcast.
SHARED_PAIRS = 500_000

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "a_ids array<int>, b_ids array<int>, times array<int>")


class ByteLevel:
    """A ``tokenizers`` file whose entries spell bytes; strings of special tokens count as text."""

    def __init__(self, path: str):
        self.encoder = TextEncoder(path, keeps_space=True)
        self.encoder.tokenizer.encode_special_tokens = True
        byte_of = {c: b for b, c in byte_characters().items()}
        entries = sorted(self.encoder.tokenizer.get_vocab().items(), key=lambda x: x[1])
        self.spelling = {i: bytes(byte_of.get(c, 0) for c in entry) for entry, i in entries}

    def encode(self, texts: pa.Array) -> list[bytes]:
        return self.encoder.encode(pc.binary_join_element_wise("", texts, " "))


class SentencePieces:
    """A ``sentencepiece`` model with byte fallback, which puts a space before each text.

    No piece goes on after a space, so a text is the sum of its words unless it
    has spaces at an end or in a row.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = ((i, self.model.id_to_piece(i)) for i in range(self.model.vocab_size()))
        self.spelling = {i: bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                         for i, p in pieces}
        self.words = WordCache(self._ids, limit=200_000)

    def _ids(self, texts: list[str]) -> Iterator[bytes]:
        return (array("I", ids).tobytes() for ids in self.model.encode(texts, num_threads=1))

    def encode(self, texts: pa.Array) -> list[bytes]:
        whole = pc.match_substring_regex(texts, "^ |  | $")
        split = SplitTexts(pc.split_pattern(pc.if_else(whole, "", texts), " "))
        ids = split.join(pa.array(split.values(self.words), pa.binary())).to_pylist()
        places = pc.indices_nonzero(whole).to_pylist()
        for i, own in zip(places, self._ids(texts.filter(whole).to_pylist()), strict=True):
            ids[i] = own
        return ids


def _table(values: dict[int, bytes]) -> pa.Array:
    """Values by id as an array; ids that a vocabulary leaves out are empty."""
    return pa.array([values.get(i, b"") for i in range(max(values) + 1)], pa.large_binary())


class Aligner:
    """Aligns batches of texts; the two vocabularies stay loaded."""

    def __init__(self, byte_file: str, piece_file: str):
        self.sides = ByteLevel(byte_file), SentencePieces(piece_file)
        self.bytes = [_table(s.spelling) for s in self.sides]
        self.lengths = [pc.binary_length(b) for b in self.bytes]
        # how an id is written in the list of groups: first of its side in a group, or a later one
        self.written = pa.array([f"{mark}{i}".encode() for table, marks in zip(self.bytes, (";,", "|,"))
                                 for mark in marks for i in range(len(table))], pa.large_binary())

    def _tokens(self, texts: pa.Array) -> list[pa.ListArray]:
        """Both sides' ids; none for a text that is empty or that a side spells otherwise."""
        spelled = pc.binary_join_element_wise("", texts, " ").cast(pa.large_binary())
        lists = [list_column(side.encode(texts), pa.uint32(), 4) for side in self.sides]
        same = pc.not_equal(texts, "")
        for ids, table in zip(lists, self.bytes):
            parts = pa.LargeListArray.from_arrays(ids.offsets.cast(pa.int64()), table.take(ids.flatten()))
            same = pc.and_(same, pc.equal(pc.binary_join(parts, pa.scalar(b"", pa.large_binary())), spelled))
        empty = pa.scalar([], lists[0].type)
        return [pc.if_else(same, ids, empty) for ids in lists]

    def align(self, doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        n = len(texts)
        lists = self._tokens(pc.fill_null(texts, ""))
        flat = [ids.flatten() for ids in lists]
        doc = [pc.list_parent_indices(ids) for ids in lists]
        a, b = (pa.table({"end": pc.cumulative_sum(pc.take(length, ids).cast(pa.int64())), side: np.arange(len(ids))})
                for side, ids, length in zip("ab", flat, self.lengths))
        links = a.join(b, "end", join_type="full outer", use_threads=False).sort_by("end")
        at = [links.column(side).combine_chunks() for side in "ab"]
        own = [pc.is_valid(x).to_numpy(zero_copy_only=False) for x in at]
        at = [pc.fill_null_backward(x) for x in at]
        of_link = pc.take(doc[0], at[0])
        common = own[0] & own[1]
        group = np.cumsum(common) - common

        # one row for each document and pair of ids
        pairs = pa.table({"doc": of_link, "a": pc.take(flat[0], at[0]), "b": pc.take(flat[1], at[1])}) \
            .group_by(["doc", "a", "b"], use_threads=False).aggregate([([], "count_all")]).sort_by("doc")
        ends = np.searchsorted(pairs.column("doc").to_numpy(), np.arange(n + 1)).astype(np.int32)

        def per_doc(column: str) -> pa.ListArray:
            return pa.ListArray.from_arrays(ends, pairs.column(column).combine_chunks().cast(pa.int32()))

        def count(docs) -> pa.Array:
            return pa.array(np.bincount(np.asarray(docs), minlength=n).astype(np.int64))

        return pa.RecordBatch.from_arrays(
            [doc_ids.cast(pa.int64()), count(doc[0]), count(doc[1]), count(np.asarray(of_link)[common]), count(of_link),
             self._groups([group[x] for x in own], flat, lists), per_doc("a"), per_doc("b"), per_doc("count_all")],
            ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "a_ids", "b_ids", "times"])

    def _groups(self, group: list[np.ndarray], flat: list[pa.Array], lists: list[pa.ListArray]) -> pa.Array:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        n_groups = max(int(g[-1]) + 1 if len(g) else 0 for g in group)
        upto = [np.r_[0, np.cumsum(np.bincount(g, minlength=n_groups))] for g in group]
        codes = np.empty(len(flat[0]) + len(flat[1]), np.int64)
        base = 0
        for side, (g, ids, table) in enumerate(zip(group, flat, self.bytes)):
            later = np.r_[False, g[1:] == g[:-1]] if len(g) else np.zeros(0, bool)
            # before a token stand the other side's tokens of all earlier groups, and for side b of its own group
            codes[np.arange(len(g)) + upto[1 - side][g + side]] = base + later * len(table) + ids.to_numpy()
            base += 2 * len(table)
        offsets = sum(ids.offsets.to_numpy().astype(np.int64) for ids in lists)
        text = pc.binary_join(pa.LargeListArray.from_arrays(offsets, self.written.take(pa.array(codes))),
                              pa.scalar(b"", pa.large_binary()))
        return pc.ascii_ltrim(text.cast(pa.large_string()), ";")


@lru_cache(maxsize=2)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """This process's aligner; Spark reuses its Python workers."""
    return Aligner(byte_file, piece_file)


def align_texts(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Tokens, groups and links of every row of ``docs`` (doc_id, text; others are ignored).

    Returns doc_id, n_a, n_b (tokens of the byte-level and the piece vocabulary),
    n_groups, n_links, groups (``a1,a2|b1;a3|b2,b3``) and the distinct linked ids as
    parallel lists a_ids, b_ids, times.  A text that is null, empty, or that one of
    the vocabularies can't spell byte for byte has no tokens.  Repeated rows are
    aligned one by one.
    """
    prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_file, piece_file)
        for doc_ids, texts in joined_batches(batches, PORTION_BYTES):
            yield both.align(doc_ids, texts)

    schema = ALIGNED
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(run, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, docs, best): in how many rows each id pair is linked, and whether no other b has more for that a."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, b in joined_batches(batches, LIST_BYTES):
            counts = pa.table({"a": a.flatten(), "b": b.flatten()}) \
                .group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")])
            yield from counts.select(["a", "b", "count_all"]).rename_columns(["a", "b", "docs"]).to_batches(100_000)

    counts = stored(aligned.select("a_ids", "b_ids").mapInArrow(run, "a int, b int, docs long")
                    .groupBy("a", "b").agg(F.sum("docs").alias("docs")), "alignment-pairs")
    # one row for each id of the vocabulary at most
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    return counts.join(F.broadcast(most), "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best"))


def count_links(aligned: DataFrame, shared: int = SHARED_PAIRS) -> DataFrame:
    """``aligned`` with n_best and count_sum in place of its lists of ids.

    A link's count is the number of rows in which its pair of ids is linked.
    count_sum adds these counts over a row's links, and n_best says how many links
    have the highest count of their a id, ties included.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "alignment-rows")
    counts = stored(pair_counts(rows), "alignment-counts")
    total = counts.agg(F.sum("docs")).first()[0] or 0
    frequent = counts.where(F.col("docs") * shared > total).toArrow()
    # ids are below 2**31, so one long holds a pair
    key = frequent.column("a").to_numpy().astype(np.int64) << 32 | frequent.column("b").to_numpy()
    order = np.argsort(key)
    broadcast = rows.sparkSession.sparkContext.broadcast(
        (key[order], frequent.column("docs").to_numpy()[order], frequent.column("best").to_numpy()[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, docs, best = broadcast.value
        for row, a, b, times in joined_batches(batches, LIST_BYTES):
            n = np.asarray(times.flatten(), np.int64)
            own = np.asarray(a.flatten(), np.int64) << 32 | np.asarray(b.flatten(), np.int64)
            at = np.minimum(np.searchsorted(keys, own), max(len(keys) - 1, 0))
            known = keys[at] == own if len(keys) else np.zeros(len(own), bool)
            of_row = np.asarray(pc.list_parent_indices(a))
            place, n_known = of_row[known], n[known]
            sums = [np.zeros(len(row), np.int64) for _ in range(2)]
            np.add.at(sums[0], place, n_known * best[at[known]])
            np.add.at(sums[1], place, n_known * docs[at[known]])
            rest = ~known
            ends = np.r_[0, np.cumsum(np.bincount(of_row[rest], minlength=len(row)))].astype(np.int32)
            others = pa.StructArray.from_arrays([pa.array((own[rest] >> 32).astype(np.int32)),
                                                 pa.array((own[rest] & 0x7FFFFFFF).astype(np.int32)),
                                                 pa.array(n[rest])], ["a", "b", "n"])
            yield pa.RecordBatch.from_arrays([row, *map(pa.array, sums), pa.ListArray.from_arrays(ends, others)],
                                             ["row", "n_best", "count_sum", "others"])

    looked_up = stored(rows.select("row", "a_ids", "b_ids", "times").mapInArrow(
        run, "row long, n_best long, count_sum long, others array<struct<a: int, b: int, n: long>>"), "alignment-sums")
    rare = looked_up.select("row", F.inline("others")).join(counts, ["a", "b"]) \
        .select("row", F.when(F.col("best"), F.col("n")).otherwise(0).alias("n_best"),
                (F.col("n") * F.col("docs")).alias("count_sum"))
    sums = looked_up.select("row", "n_best", "count_sum").unionByName(rare) \
        .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.drop("a_ids", "b_ids", "times").join(sums, "row").drop("row")
