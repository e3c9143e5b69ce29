"""Quality filter: a decision list learned from labelled documents.

Every document is described by a few shares and counts, all computed by Spark
expressions.  Sequential covering then looks for a conjunction of thresholds that
catches rejected documents and few good ones, grows it condition by condition,
prunes it on rows held back from growing, removes what it covers and starts
again.  The list is readable text and becomes one conditional Spark expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlake.llm.common import prepare, stored

SPACE = r"\x20\x09-\x0D"
REPEAT_WINDOW = 8
FEATURES = ("symbol_share", "capital_share", "exclaim_share", "repeat_share", "dup_line_share", "stutter_share")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once even where a lambda reads it for each element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _paired(hashes: Column, step: int) -> Column:
    """Hashes of twice as many words: element i combined with element i + step."""
    return let(hashes, lambda h: F.transform(
        F.slice(h, F.lit(1), F.greatest(F.size(h) - step, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(h, i + step))))


def _covered(hashes: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more."""
    ordered = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
    twice = let(ordered, lambda s: F.array_compact(F.transform(s, lambda e, k: F.when(
        F.coalesce(e["x"] == F.get(s, k - 1)["x"], F.lit(False)) |
        F.coalesce(e["x"] == F.get(s, k + 1)["x"], F.lit(False)), e["i"]))))
    return F.aggregate(
        F.sort_array(twice), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, i: F.struct((acc["n"] + i + REPEAT_WINDOW - F.greatest(acc["end"], i)).alias("n"),
                                (i + REPEAT_WINDOW).alias("end")), lambda acc: acc["n"])


def document_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, the base counts and FEATURES.

    Counts: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (words
    in 8-word windows that occur more than once in the text).  A null or empty
    text has zero everywhere.
    """
    prepare(docs.sparkSession)
    count = lambda pattern: F.length(F.regexp_replace("marks", f"[^{pattern}]+", ""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    words = F.array_remove(F.split("text", f"[{SPACE}]+"), "")
    eights = let(F.col("hashes"), lambda h: _paired(_paired(_paired(h, 1), 2), 4))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")) \
        .select("doc_id", F.length("text").alias("chars"),
                F.regexp_replace("text", "[a-z]+", "").alias("marks"),
                let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
                .alias("lines"),
                F.transform(words, lambda w: F.xxhash64(w)).alias("hashes")) \
        .select("doc_id", (F.col("chars") - count(SPACE)).cast("long").alias("word_chars"),
                count("#*$%&|<>").cast("long").alias("n_symbols"), count("A-Z").alias("capitals"),
                count("!").alias("exclaims"), F.col("lines.n").alias("n_lines"),
                (F.col("lines.n") - F.col("lines.distinct")).cast("long").alias("n_dup_lines"),
                F.size("hashes").cast("long").alias("n_words"),
                let(F.col("hashes"), lambda h: F.size(F.filter(h, lambda x, i: x == F.get(h, i + 1)))).alias("n_stutters"),
                let(eights, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_covered(h)))
                .cast("long").alias("n_repeat_words")) \
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                share("n_symbols", "word_chars").alias("symbol_share"),
                share("capitals", "word_chars").alias("capital_share"),
                share("exclaims", "word_chars").alias("exclaim_share"),
                share("n_repeat_words", "n_words").alias("repeat_share"),
                share("n_dup_lines", "n_lines").alias("dup_line_share"),
                share("n_stutters", "n_words").alias("stutter_share"))


@dataclass(frozen=True)
class Condition:
    """``feature`` at least (or below) ``threshold``."""

    feature: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature).cast("double")
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _fits(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


#: Documents of equal steps: the step of each feature, whether they only prune, and how many are bad and good.
Cell = tuple[tuple[int, ...], bool, int, int]


def learn_rules(rows: DataFrame, sample_rows: int = 200_000, thresholds: int = 20, max_rules: int = 12,
                max_conditions: int = 4, least_precision: float = 0.9, least_caught: int = 5) -> list[Rule]:
    """Rules that reject documents, learned from ``rows``: doc_id, FEATURES and ``good`` (1 keep, 0 reject).

    Of more than ``sample_rows`` rows, so many are chosen by a hash of doc_id.
    Spark counts them by the step that each feature reaches among ``thresholds``
    quantiles of either label, and covering works on those counts.  A third of the
    rows only prunes.  A rule stays if at least ``least_precision`` of what it
    catches there is labelled 0 and it catches ``least_caught`` such rows.
    """
    rows = stored(rows.select("doc_id", "good", *FEATURES).orderBy(F.xxhash64("doc_id")).limit(sample_rows),
                  "quality-labels")
    at = [k / (thresholds - 1) for k in range(thresholds)]
    of_label = rows.groupBy("good").agg(*[F.percentile_approx(f, at, 10_000).alias(f) for f in FEATURES]).collect()
    cuts = {f: sorted({c for r in of_label for c in r[f]}) for f in FEATURES}
    step = lambda f: F.size(F.filter(F.lit(cuts[f]).cast("array<double>"), lambda c: c <= F.col(f)))
    counts = rows.groupBy(F.array(*[step(f) for f in FEATURES]).alias("steps"),
                          (F.pmod(F.xxhash64("doc_id", F.lit("prune")), F.lit(3)) == 0).alias("prunes")) \
        .agg(F.sum(1 - F.col("good")).alias("bad"), F.sum("good").alias("good")).collect()
    left: list[Cell] = [(tuple(r.steps), r.prunes, r.bad, r.good) for r in counts]
    rules: list[Rule] = []
    while len(rules) < max_rules:
        tests = _grow([c for c in left if not c[1]], max_conditions)
        tests = _prune([c for c in left if c[1]], tests, least_precision, least_caught)
        if not tests:
            break
        left = [c for c in left if not _passes(c, tests)]
        rules.append(tuple(Condition(FEATURES[i], up, cuts[FEATURES[i]][k - 1]) for i, up, k in tests))
    return rules


#: (feature's number, whether at least that step, step)
Test = tuple[int, bool, int]


def _passes(cell: Cell, tests: list[Test]) -> bool:
    return all((cell[0][i] >= k) == up for i, up, k in tests)


def _grow(cells: list[Cell], max_conditions: int) -> list[Test]:
    """Add the test with the largest information gain until only bad documents are covered."""
    tests: list[Test] = []
    while len(tests) < max_conditions:
        bad, good = (sum(c[i] for c in cells) for i in (2, 3))
        if not bad or not good:
            break
        before, best, most = math.log2(bad / (bad + good)), None, 0.0
        for i in range(len(FEATURES)):
            low_bad = low_good = 0
            by_step: dict[int, list[int]] = {}
            for c in cells:
                there = by_step.setdefault(c[0][i], [0, 0])
                there[0] += c[2]
                there[1] += c[3]
            steps = sorted(by_step)
            for below, k in zip(steps, steps[1:]):
                low_bad, low_good = low_bad + by_step[below][0], low_good + by_step[below][1]
                for up, b, g in ((True, bad - low_bad, good - low_good), (False, low_bad, low_good)):
                    if b and (gain := b * (math.log2(b / (b + g)) - before)) > most:
                        best, most = (i, up, k), gain
        if best is None:
            break
        tests.append(best)
        cells = [c for c in cells if _passes(c, [best])]
    return tests


def _prune(cells: list[Cell], tests: list[Test], least_precision: float, least_caught: int) -> list[Test]:
    """The beginning of ``tests`` that does best on rows held back from growing; empty if none is good enough."""
    best, most = [], (0.0, 0)
    for n in range(1, len(tests) + 1):
        covered = [c for c in cells if _passes(c, tests[:n])]
        bad, good = (sum(c[i] for c in covered) for i in (2, 3))
        if bad >= least_caught and bad / (bad + good) >= least_precision and ((bad - good) / (bad + good), bad) > most:
            best, most = tests[:n], ((bad - good) / (bad + good), bad)
    return best


def keeps(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: false at the first rule that fits, else true."""
    if not rules:
        return F.lit(True)
    out = F.when(_fits(rules[0]), False)
    for rule in rules[1:]:
        out = out.when(_fits(rule), False)
    return out.otherwise(True)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every row of ``docs`` (doc_id, text).

    ``labels`` has doc_id and ``quality`` (1 good, 0 bad; null: unlabelled).
    ``base_failed``: fewer than 20 words, or over 30 % of them in repeated
    windows.  ``kept`` is false for those and for what a learned rule fits;
    without usable labels there are no learned rules.
    """
    rows = stored(document_statistics(docs.select(F.col("doc_id").cast("long"), "text")), "quality-statistics") \
        .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    known = labels.where("quality in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")) \
        .agg(F.min("quality").alias("good"))
    rules = learn_rules(rows.where(~F.col("base_failed")).join(known, "doc_id"))
    return rows.withColumn("kept", ~F.col("base_failed") & keeps(rules))
