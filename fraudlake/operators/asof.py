"""Point-in-time (as-of) join of a keyed feature series onto a spine.

For every spine row the newest feature row of the same key with
``spine_ts - ttl <= feature_ts <= spine_ts`` is attached, its values taken
as a whole (a NULL field is never filled from an older row); with no such
row the features are NULL.  Every spine row is kept, duplicates included.

Spark has no as-of join.  A range join (key equality plus a time band) would
emit every feature row in the band for each spine row.  Instead spine and
feature rows are unioned and a running ``last(struct, ignorenulls)`` over
(key, time) picks the newest feature row at or before each spine row:
one sort, linear work, no pair explosion.

To keep a hot key from landing in one task, rows are partitioned by
(key, time chunk) with short chunks (one day by default), whatever the TTL.
The newest feature row before each chunk is carried into it: the last row of
every (key, chunk) is found with a grouped ``max`` (map-side combined), and a
running ``last`` over a key's chunk list (one row per chunk) hands it to the
next chunks.  Each partition then holds one chunk of spine and feature rows
plus one carried row, and no feature row is copied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.operators.dedup import latest_per_key
from fraudlake.operators.windows import DAY_US


def latest_created(view: DataFrame, keys: Sequence[str], ts: str, created: str) -> DataFrame:
    """Among rows with equal keys and event time, keep the latest ``created``."""
    return latest_per_key(view, [*keys, ts], [created], drop_null_order=False)


def asof_join(spine: DataFrame, features: DataFrame, keys: Sequence[str], spine_ts: str,
              feature_ts: str, feature_cols: Sequence[str], ttl_us: int,
              chunk_us: int = DAY_US) -> DataFrame:
    """Spine columns plus ``feature_cols`` from the newest feature row within the TTL.

    ``features`` must already hold one row per (keys, feature_ts).
    """
    keys = list(keys)
    feature_cols = list(feature_cols)
    chunk = max(int(chunk_us), 1)
    spine_cols = spine.columns
    spine_type = spine.select(F.struct(*spine_cols).alias("_s")).schema["_s"].dataType
    kcols = [f"_k{i}" for i in range(len(keys))]
    key_cols = [F.col(k).alias(kc) for k, kc in zip(keys, kcols)]

    live = features
    for k in keys:
        live = live.where(F.col(k).isNotNull())
    f_t = F.unix_micros(F.col(feature_ts))
    feat = live.select(
        *key_cols, f_t.alias("_t"), F.lit(0).alias("_kind"),
        F.struct(f_t.alias("_ft"), *[F.col(c) for c in feature_cols]).alias("_feat"),
        F.lit(None).cast(spine_type).alias("_spine"),
    ).withColumn("_chunk", F.expr(f"_t div {chunk}"))
    feat_type = feat.schema["_feat"].dataType

    s_t = F.unix_micros(F.col(spine_ts))
    sp = spine.select(
        *key_cols, s_t.alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast(feat_type).alias("_feat"),
        F.struct(*[F.col(c) for c in spine_cols]).alias("_spine"),
    ).withColumn("_chunk", F.expr(f"_t div {chunk}"))

    # newest feature row of each (key, chunk); spine chunks join the list with none
    last_in_chunk = feat.groupBy(*kcols, "_chunk").agg(F.max("_feat").alias("_last"))
    spine_chunks = sp.select(*kcols, "_chunk").distinct() \
        .withColumn("_last", F.lit(None).cast(feat_type))
    chunks = last_in_chunk.unionByName(spine_chunks).groupBy(*kcols, "_chunk") \
        .agg(F.max("_last").alias("_last"))
    before = Window.partitionBy(*kcols).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = chunks.select(
        *kcols, "_chunk", F.last("_last", ignorenulls=True).over(before).alias("_feat")) \
        .where(F.col("_feat").isNotNull()) \
        .select(*kcols, F.col("_chunk"), F.col("_feat._ft").alias("_t"), F.lit(0).alias("_kind"),
                "_feat", F.lit(None).cast(spine_type).alias("_spine"))

    both = feat.unionByName(carried).unionByName(sp)
    w = (Window.partitionBy(*kcols, "_chunk").orderBy("_t", "_kind")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.withColumn("_found", F.last("_feat", ignorenulls=True).over(w)) \
                .where(F.col("_kind") == 1)
    fresh = F.col("_found._ft") >= F.col("_t") - F.lit(int(ttl_us))
    return found.select(
        *[F.col(f"_spine.{c}").alias(c) for c in spine_cols],
        *[F.when(fresh, F.col(f"_found.{c}")).alias(c) for c in feature_cols])
