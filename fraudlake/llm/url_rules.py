"""URL filter: the longest host and path rule that fits a URL decides.

Every URL is expanded into the expressions a rule could be written as: each of
its host suffixes joined with each of its path prefixes.  Expressions meet the
rules on a short prefix of their digest, an equi-join on few bytes, and a match
counts only if the full digests agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hexadecimal digits of a digest that the join compares first.
SHORT_DIGITS = 8
#: A rule list of at most this many rows is sent to every task; a longer one is shuffled.
BROADCAST_RULES = 100_000


def url_parts(urls: DataFrame, url: str = "url") -> DataFrame:
    """``urls`` with ``host`` and ``path``; both are empty for a null and where ``://`` is missing."""
    rest = F.expr(f"CASE WHEN locate('://', `{url}`) > 0 THEN substring(`{url}`, locate('://', `{url}`) + 3) ELSE '' END")
    host = F.regexp_extract("_rest", "^[^/?#]*", 0)
    return urls.withColumn("_rest", rest).withColumn("_host", host) \
        .withColumn("path", F.regexp_extract(F.expr("substring(_rest, length(_host) + 1)"), "^[^?#]*", 0)) \
        .withColumn("host", F.translate("_host", UPPER, LOWER)).drop("_rest", "_host")


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow",
               broadcast_rules: int = BROADCAST_RULES) -> DataFrame:
    """``urls`` (any columns, with ``url``) plus ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains where the URL's path begins with the rule's.  The longest
    fitting rule wins; of two verdicts for one rule the later in the alphabet
    (block before allow).  URLs that no rule fits, null ones among them, get a
    null rule and ``default``.  Every input row comes back once; input columns
    named like the new ones are replaced.
    """
    urls = urls.drop("host", "path", "rule", "verdict")
    known = rules.select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"),
                         "verdict").where(F.col("host").isNotNull()) \
        .select(F.concat("host", "path").alias("rule"), "verdict", "host", "path") \
        .withColumn("digest", F.sha2("rule", 256)).withColumn("short", F.substring("digest", 1, SHORT_DIGITS))
    # one row for each number of host labels and path length in use, not for each rule
    shapes = known.select(F.size(F.split("host", "\\.")).alias("labels"), F.length("path").alias("chars")) \
        .distinct().collect()
    expressions = F.array_compact(F.array(*[
        F.when(F.length("path") >= s.chars,
               F.concat(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.chars)))
        for s in shapes])) if shapes else F.array().cast("array<string>")
    small = known.count() <= broadcast_rules
    known = known.drop("host", "path")

    distinct = url_parts(urls.select("url").where(F.col("url").isNotNull()).distinct())
    matches = distinct.select("url", F.explode(F.array_distinct(expressions)).alias("expression")) \
        .select("url", F.sha2("expression", 256).alias("full")) \
        .withColumn("short", F.substring("full", 1, SHORT_DIGITS)) \
        .join(F.broadcast(known) if small else known, "short").where(F.col("full") == F.col("digest"))
    best = matches.groupBy("url").agg(F.max(F.struct(F.length("rule").alias("n"), "verdict", "rule")).alias("best"))
    # the caller's columns travel as one, so none of them can clash with those made here
    return url_parts(urls.select("url", F.struct(*urls.columns).alias("row"))).join(best, "url", "left").select(
        "row.*", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
