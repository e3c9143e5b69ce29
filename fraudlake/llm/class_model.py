"""A language model of word classes, learned by exchange clustering.

A word's probability is that of its class after the class of the word before it,
times the word's share of its class.  The exchange algorithm takes a word out of
its class and puts it where the likelihood of all class pairs gains most.

What takes part in the clustering are *items*: each frequent word is one, and all
other words with the same two last characters share one.  So every word has a
class, also one that was never seen.  An item holds more than one in ``ITEMS`` of
all tokens (the rest share one more item), so there can't be more than ``2 * ITEMS``
of them, and their classes fit into every task.  In the same way the counts of words
that hold more than one in ``SHARED_WORDS`` of all tokens go to the tasks, and only
the others are joined: no word in that join is frequent in the training texts.

Every class keeps back the share of one discount for each of its words.  That share
is the probability of an unknown word, so all known words and the unknown one add
up to 1 after any word.  Words are known by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.llm.common import joined_batches, prepare, stored

ITEMS = 50_000
SHARED_WORDS = 1_000_000
#: Bytes of text that are counted or scored at a time; a longer text is taken alone.
PORTION_BYTES = 4 << 20
#: Tokens that the overall share of a class counts for beside what was seen after a class.
PRIOR_TOKENS = 10.0


def _hashes(words: pa.Array) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(w) for w in words.cast(pa.binary()).to_pylist()), np.uint64, len(words)).view(np.int64)


class Tokens:
    """The words of several texts, each text closed by an end token (the empty word)."""

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        lists = pc.ascii_split_whitespace(pc.binary_join_element_wise(trimmed, pc.if_else(
            pc.equal(trimmed, ""), "", " "), ""))
        coded = lists.flatten().dictionary_encode()
        self.text = pc.list_parent_indices(lists).to_numpy()
        self.codes = coded.indices.to_numpy()
        self.words = _hashes(coded.dictionary)
        endings = pc.utf8_slice_codeunits(coded.dictionary, -2, None).dictionary_encode()
        self.endings = _hashes(endings.dictionary)[endings.indices.to_numpy()]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in sorted ``keys``, and which of them are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class Lexicon:
    """Counts of frequent words, and the item of every word."""

    words: np.ndarray
    counts: np.ndarray
    word_items: np.ndarray
    endings: np.ndarray
    ending_items: np.ndarray
    n_items: int

    def items(self, tokens: Tokens) -> np.ndarray:
        """The item of each distinct word; 0 is the item of words that share none."""
        at, known = _find(self.endings, tokens.endings)
        items = np.where(known, self.ending_items[at], 0) if len(self.endings) else np.zeros(len(at), np.int64)
        at, known = _find(self.words, tokens.words)
        own = self.word_items[at] if len(self.words) else items
        return np.where(known & (own > 0), own, items)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, ending, n) over all rows of ``docs`` (text); words and endings are hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, in joined_batches(batches, PORTION_BYTES):
            t = Tokens(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(t.words), pa.array(t.endings), pa.array(np.bincount(t.codes, minlength=len(t.words)))],
                ["word", "ending", "n"])

    return docs.selectExpr("cast(text as string) text").mapInArrow(run, "word long, ending long, n long") \
        .groupBy("word", "ending").agg(F.sum("n").alias("n"))


def _lexicon(words: DataFrame, n_tokens: int) -> tuple[Lexicon, np.ndarray]:
    """The lexicon, and how many distinct words each item has."""
    frequent = words.where(F.col("n") * SHARED_WORDS > n_tokens).select("word", "n").toArrow().sort_by("word")
    counts = frequent.column("n").to_numpy()
    own = counts * ITEMS > n_tokens
    by_ending = words.where(F.col("n") * ITEMS <= n_tokens) \
        .groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words"))
    shared = by_ending.where(F.col("n") * ITEMS > n_tokens).toArrow().sort_by("ending")
    rest = by_ending.where(F.col("n") * ITEMS <= n_tokens).agg(F.sum("words")).first()[0] or 0
    n_own = int(own.sum())
    lexicon = Lexicon(frequent.column("word").to_numpy(), counts, np.where(own, np.cumsum(own), 0),
                      shared.column("ending").to_numpy(), n_own + 1 + np.arange(len(shared)), n_own + 1 + len(shared))
    return lexicon, np.r_[rest, np.ones(n_own, np.int64), shared.column("words").to_numpy()]


def item_pairs(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(item, contexts): for each item all items beside it, with how often they come before and after it."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for texts, in joined_batches(batches, PORTION_BYTES):
            t = Tokens(texts)
            item = known.items(t)[t.codes].astype(np.int64)
            # a text begins after the end of the one before it, the first one after the last
            pairs, n = np.unique(np.roll(item, 1) * known.n_items + item, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array((pairs // known.n_items).astype(np.int32)), pa.array((pairs % known.n_items).astype(np.int32)),
                 pa.array(n)], ["before", "item", "n"])

    pairs = stored(docs.selectExpr("cast(text as string) text").mapInArrow(run, "before int, item int, n long")
                   .groupBy("before", "item").agg(F.sum("n").alias("n")), "class-pairs")
    # an item meets at most all items on either side, which bounds its list
    both = pairs.selectExpr("item", "before other", "false after", "n") \
        .unionByName(pairs.selectExpr("before item", "item other", "true after", "n"))
    return stored(both.groupBy("item").agg(F.collect_list(F.struct("other", "after", "n")).alias("contexts")),
                  "class-contexts")


def _beside(item: pa.Array, contexts: pa.ListArray, classes: np.ndarray, n_classes: int) -> np.ndarray:
    """[item, side, class]: how often words of each class stand before (0) and after (1) each item."""
    entries = contexts.flatten()
    at = pc.list_parent_indices(contexts).to_numpy() * 2 + entries.field("after").to_numpy(zero_copy_only=False)
    at = at * n_classes + classes[entries.field("other").to_numpy()]
    return np.bincount(at, entries.field("n").to_numpy(), len(item) * 2 * n_classes).reshape(-1, 2, n_classes)


def transitions(contexts: DataFrame, classes: np.ndarray, n_classes: int) -> np.ndarray:
    """How often each class follows each class."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_classes, n_classes))
        for batch in batches:
            before = _beside(*batch.columns, classes, n_classes)[:, 0]
            np.add.at(total.T, classes[batch.column(0).to_numpy()], before)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells].astype(np.int64))], ["cell", "n"])

    rows = contexts.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(n_classes * n_classes)
    total[rows.column("cell").to_numpy()] = rows.column("n").to_numpy()
    return total.reshape(n_classes, n_classes)


def _weight(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def best_classes(beside: np.ndarray, own: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """For each item the class in which the likelihood of the class pairs is highest."""
    rows, gain = np.arange(len(own)), 0.0
    for side, pairs in enumerate((follows.T, follows)):
        # pairs[k, c]: class k with class c on this side; the item's own part is taken out first
        without = np.repeat(pairs[None], len(own), axis=0)
        without[rows, own] = np.maximum(without[rows, own] - beside[:, side], 0)
        gain = gain + (_weight(without + beside[:, side, None]) - _weight(without)).sum(axis=2)
        size = without.sum(axis=2)
        gain -= _weight(size + beside[:, side].sum(axis=1)[:, None]) - _weight(size)
    best = gain.argmax(axis=1)
    return np.where(gain[rows, best] > gain[rows, own] + 1e-6, best, own)


def likelihood(follows: np.ndarray) -> float:
    """What the classes add to the log likelihood of the training texts."""
    return _weight(follows).sum() - _weight(follows.sum(axis=0)).sum() - _weight(follows.sum(axis=1)).sum()


def exchange(contexts: DataFrame, n_items: int, n_classes: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all items after ``rounds`` of exchange, and how often they follow each other.

    All items are weighed against the same counts and move at once.  Where the
    likelihood falls by that, the round is taken back, and only half as many items
    may move from then on.
    """
    classes, part = np.arange(n_items) % n_classes, 1024
    follows = transitions(contexts, classes, n_classes)
    for turn in range(rounds):
        def run(batches: Iterator[pa.RecordBatch], classes=classes, follows=follows) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                item = batch.column(0).to_numpy()
                best = best_classes(_beside(*batch.columns, classes, n_classes), classes[item], follows)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best)], ["item", "class"])

        moving = contexts.where(F.pmod(F.xxhash64("item", F.lit(turn)), F.lit(1024)) < part)
        found = moving.mapInArrow(run, "item int, class long").toArrow()
        moved = classes.copy()
        moved[found.column("item").to_numpy()] = found.column("class").to_numpy()
        after = transitions(contexts, moved, n_classes)
        if likelihood(after) >= likelihood(follows):
            classes, follows = moved, after
        else:
            part = max(part // 2, 1)
    return classes, follows


@dataclass
class ClassModel:
    """Word counts, classes, and the logarithms (base 10) that a score adds up."""

    words: DataFrame
    n_tokens: int
    n_words: int
    lexicon: Lexicon
    classes: np.ndarray
    discount: float
    #: [class before, class]: the class's probability over its number of tokens
    member: np.ndarray
    #: [class before]: probability of an unknown word
    unknown: np.ndarray


def train(docs: DataFrame, n_classes: int = 64, rounds: int = 10) -> ClassModel:
    """Learn from all rows of ``docs`` (text).  A null text is empty; without rows every word is unknown."""
    prepare(docs.sparkSession)
    words = stored(count_words(docs), "class-words")
    n_tokens, n_words, once, twice = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    lexicon, item_words = _lexicon(words, n_tokens)
    classes, follows = exchange(item_pairs(docs, lexicon), lexicon.n_items, n_classes, rounds)
    discount = (once + 1) / (once + 2 * twice + 2)
    size = follows.sum(axis=0)
    share = size / size.sum() if n_tokens else np.full(n_classes, 1 / n_classes)
    chance = (follows + PRIOR_TOKENS * share) / (follows.sum(axis=1, keepdims=True) + PRIOR_TOKENS)
    kept_back = discount * np.bincount(classes, item_words, n_classes) / np.maximum(size, 1)
    with np.errstate(divide="ignore"):
        member = np.log10(chance / np.maximum(size, 1))
        unknown = np.log10(chance @ kept_back) if n_tokens else np.zeros(n_classes)
    return ClassModel(words, n_tokens, n_words, lexicon, classes, discount, member, unknown)


def score(model: ClassModel, docs: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of every row of ``docs`` (doc_id, text).

    Both scores are log10 probabilities of the whole text with its end: base_score
    by single words with one added to each count, score by this model.  A null text
    is empty and has its end alone.  Repeated rows are scored one by one.
    """
    prepare(docs.sparkSession)
    lexicon, classes, member, unknown = model.lexicon, model.classes, model.member, model.unknown
    discount, all_counts = model.discount, model.n_tokens + model.n_words + 1
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    end = int(classes[lexicon.items(Tokens(pa.array([""])))[0]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for row, doc_id, texts in joined_batches(batches, PORTION_BYTES):
            t, n = Tokens(texts), len(texts)
            group = classes[known.items(t)][t.codes]
            before = np.r_[end, group[:-1]]
            own, missing = member[before, group], unknown[before]
            at, frequent = _find(known.words, t.words)
            counts = np.where(frequent, known.counts[at] if len(known.counts) else 0, 1)
            seen = frequent[t.codes]
            words = np.where(frequent, np.log10(counts - discount), 0)[t.codes]
            base = np.log10((counts + 1) / all_counts)[t.codes]

            def sums(values) -> pa.Array:
                return pa.array(np.bincount(t.text[seen], values, n), pa.float64())

            yield pa.RecordBatch.from_arrays(
                [row, doc_id, pa.array(np.bincount(t.text, minlength=n)), pa.nulls(n, pa.int64()),
                 pa.array(np.bincount(t.text[seen], minlength=n)), sums((own + words)[seen]), pa.nulls(n, pa.float64()),
                 sums(base[seen])], names)
            # other words need their counts: one row for each text and word
            place = t.text[~seen].astype(np.int64) * len(t.words) + t.codes[~seen]
            if not len(place):
                continue
            place, inverse, times = np.unique(place, return_inverse=True, return_counts=True)
            none = pa.nulls(len(place), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [row.take(pa.array(place // len(t.words))), none, none, pa.array(t.words[place % len(t.words)]),
                 pa.array(times), pa.array(np.bincount(inverse, own[~seen], len(place))),
                 pa.array(np.bincount(inverse, missing[~seen], len(place))), pa.nulls(len(place), pa.float64())], names)

    schema = ("row long, doc_id long, n_tokens long, word long, times long, known double, missing double, base double")
    names = [c.split()[0] for c in schema.split(", ")]
    parts = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                               F.col("text").cast("string")).mapInArrow(run, schema), "class-scores")
    counts = model.words.select("word", F.col("n").alias("count"))
    found, times = F.col("count").isNotNull(), F.col("times")
    others = parts.where("word is not null").select("row", "word", "times", "known", "missing") \
        .join(counts, "word", "left").select(
            "row", F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("long").alias("n_tokens"),
            F.when(found, times).otherwise(0).alias("n_known"),
            (times * F.log10((F.coalesce("count", F.lit(0)) + 1) / F.lit(float(all_counts)))).alias("base_score"),
            F.when(found, F.col("known") + times * F.log10(F.col("count") - discount))
            .otherwise(F.col("missing")).alias("score"))
    texts = parts.where("word is null").selectExpr("row", "doc_id", "n_tokens", "times n_known", "base base_score",
                                                   "known score")
    return texts.unionByName(others).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]) \
        .drop("row")
