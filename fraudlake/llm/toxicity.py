"""Toxicity classifier that is told not to mind which group a text mentions.

A logistic regression over words and word beginnings is fitted on labelled
documents.  Where a labelled text names a group of people, the same text with
another group in its place joins the fit, and a difference between the two scores
is penalised.  What a mention adds by itself shrinks, and what else a text says decides.
Scores are then moved so that the documents to reject are those from ``REJECT_FROM`` on.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlake.llm.common import WordCache, prepare, stored, texts_of

#: Terms that may stand for each other, by kind.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "heterosexual", "transgender"),
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"), ("female", "male"),
    ("immigrants", "natives", "refugees", "foreigners"), ("deaf", "blind", "disabled", "autistic"),
)
#: Labelled documents that the classifier is fitted on at most.
SAMPLE_ROWS = 10_000
#: Features that the classifier keeps at most: those that labels speak for most clearly.
MAX_FEATURES = 50_000
#: Documents with this score or more are to be rejected.
REJECT_FROM = 0.7
#: How many clean documents may be rejected for one more toxic document found.
MISS_WEIGHT = 2
FOLDS = 3
PREFIXES = range(4, 11)

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def bare(word: str) -> str:
    return _NOT_LETTERS.sub("", word.lower())


def word_features(word: str) -> list[int]:
    """Hashes of a word without its punctuation and of the word's beginnings."""
    word = bare(word)
    parts = [word + "$", *(word[:k] for k in PREFIXES if k < len(word))] if word else []
    return [zlib.crc32(p.encode()) >> 1 for p in parts]


_FEATURES = WordCache(lambda words: map(word_features, words), limit=200_000)


def text_features(texts: list[str]) -> Iterator[set[int]]:
    """Each text's distinct features."""
    for found in _FEATURES.values_of(list({*t.split()}) for t in texts):
        yield {f for fs in found for f in fs}


def swapped(text: str, terms: tuple[tuple[str, ...], ...]) -> str | None:
    """The text with each group term replaced by the next of its kind; None if it has none."""
    other = {a: b for kind in terms for a, b in zip(kind, (*kind[1:], kind[0]))}
    words = text.split()
    if not any(bare(w) in other for w in words):
        return None
    return " ".join(other.get(bare(w), w) for w in words)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature, and a bias; small enough to travel with every task."""

    weights: dict[int, float]
    bias: float

    def scores(self, texts: list[str]) -> Iterator[float]:
        known = self.weights
        for found in text_features(texts):
            total = self.bias + sum([known[f] for f in found if f in known])
            yield float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_logistic(rows: list[list[int]], toxic: np.ndarray, pairs: list[tuple[list[int], list[int]]], size: int,
                 ridge: float = 1e-3, fairness: float = 1.0, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise log loss + ridge * |w|^2 + fairness * mean squared score change over ``pairs``."""
    def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        return (np.repeat(np.arange(len(lists)), [len(x) for x in lists]),
                np.fromiter((f for x in lists for f in x), np.int64))

    (row, feature), a, b = flat(rows), flat([p[0] for p in pairs]), flat([p[1] for p in pairs])
    w, first, second = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)  # the last weight is the bias
    total = lambda at, n: np.bincount(at[0], w[at[1]], n)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(total((row, feature), len(rows)) + w[-1], -30, 30)))
        off = (p - toxic) / len(rows)
        slope = np.r_[np.bincount(feature, off[row], size) + 2 * ridge * w[:-1] / np.sqrt(len(rows)), off.sum()]
        if pairs:
            pa_, pb = (1 / (1 + np.exp(-np.clip(total(x, len(pairs)) + w[-1], -30, 30))) for x in (a, b))
            change = 2 * fairness * (pa_ - pb) / len(pairs)
            slope[:-1] += np.bincount(a[1], (change * pa_ * (1 - pa_))[a[0]], size)
            slope[:-1] -= np.bincount(b[1], (change * pb * (1 - pb))[b[0]], size)
            slope[-1] += (change * (pa_ * (1 - pa_) - pb * (1 - pb))).sum()
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        w -= 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def rejection_cut(rows: list[list[int]], toxic: np.ndarray, pairs: list[tuple[int, list[int]]], size: int) -> float:
    """The log-odds from which rejecting costs least, by scores from models that didn't see the scored texts.

    ``pairs`` holds (row, features of its swapped text).  Equal texts share a fold.
    """
    fold = np.array([sum(x) % FOLDS for x in rows])
    total = np.zeros(len(rows))
    for i in range(FOLDS):
        seen = np.flatnonzero(fold != i)
        weights, bias = fit_logistic([rows[j] for j in seen], toxic[seen],
                                     [(rows[j], swap) for j, swap in pairs if fold[j] != i], size)
        for j in np.flatnonzero(fold == i):
            total[j] = bias + weights[rows[j]].sum() if rows[j] else bias
    order = np.argsort(total, kind="stable")
    total, toxic = total[order], toxic[order]
    # cost of rejecting all but the first k
    cost = MISS_WEIGHT * np.r_[0, toxic.cumsum()] + np.r_[(1 - toxic)[::-1].cumsum()[::-1], 0]
    best = np.flatnonzero(cost == cost.min())
    k = best[len(best) // 2]
    return float(total[max(k - 1, 0)] + total[min(k, len(total) - 1)]) / 2


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                 max_features: int = MAX_FEATURES, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1; null: unlabelled).

    The fit takes at most ``sample_rows`` labelled documents, chosen by a hash of
    doc_id.  Spark counts their features and keeps ``max_features`` at most; the
    driver sees those features of the sample only.  Without labels of both kinds
    the model is its bias alone; with fewer than ten of one, scores are not moved.
    """
    prepare(docs.sparkSession)
    chosen = labels.where("toxic in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")) \
        .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(texts_of(batch))
            others = [swapped(t, terms) for t in texts]
            swaps = iter([*text_features([o for o in others if o is not None])])
            lists = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column("toxic"), pa.array([[*f] for f in text_features(texts)], lists),
                pa.array([None if o is None else [*next(swaps)] for o in others], lists)], ["toxic", "own", "swap"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = stored(texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic")
                  .mapInArrow(describe, "toxic int, own array<int>, swap array<int>"), "toxicity-features")
    n, bad = rows.agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < bad < n:
        return ToxicityModel({}, float(np.log((bad + 0.5) / (n - bad + 0.5))))
    # how far a feature's toxic share departs from the sample's, in standard deviations
    seen = F.count("toxic")
    departure = (F.sum("toxic") - seen * (bad / n)) / F.sqrt(seen * (bad / n) * (1 - bad / n))
    features = rows.select("toxic", F.explode("own").alias("feature")).groupBy("feature") \
        .agg(seen.alias("seen"), departure.alias("departure")).where("seen >= 2 and abs(departure) >= 2") \
        .orderBy(F.abs("departure").desc(), "feature").limit(max_features)
    index = {r.feature: i for i, r in enumerate(features.select("feature").collect())}

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pick = lambda c: pa.array([None if x is None else [index[f] for f in x if f in index]
                                       for x in batch.column(c).to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pick("own"), pick("swap")], ["toxic", "own", "swap"])

    sample = rows.mapInArrow(known, "toxic int, own array<int>, swap array<int>").collect()
    own, toxic = [r.own for r in sample], np.array([r.toxic for r in sample], float)
    swaps = [(i, r.swap) for i, r in enumerate(sample) if r.swap is not None]
    weights, bias = fit_logistic(own, toxic, [(own[i], swap) for i, swap in swaps], len(index))
    if min(bad, n - bad) >= 10:
        bias += float(np.log(REJECT_FROM / (1 - REJECT_FROM))) - rejection_cut(own, toxic, swaps, len(index))
    return ToxicityModel({f: float(weights[i]) for f, i in index.items()}, bias)


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """The score of a text column; a null or empty text gets the score of no evidence."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([*model.scores([t or "" for t in texts])], dtype="float64")

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document's labels are kept for measuring: a third of all, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1
