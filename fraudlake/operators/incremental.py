"""Incremental extraction and merge operators.

* ``changed_since``: rows whose cursor is at or after a watermark (inclusive,
  so rows sharing the boundary instant are never lost; they are resolved
  later by ``latest_per_key``).  NULL cursors never pass.  The filter is a
  plain column predicate, so it is pushed into Parquet and JDBC scans.
* ``batch_watermark``: the next watermark from a batch, keeping the previous
  one when the batch is empty.
* ``newer_than``: rows strictly newer than the newest row already in a
  target; an empty or missing target means a first run.
* ``upsert``: replace rows whose key matches, insert the rest, delete none.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from fraudlake.functions.timestamps import from_micros, instant


def changed_since(df: DataFrame, cursor: str, since: dt.datetime | None) -> DataFrame:
    """Rows with ``cursor >= since``; with no watermark, every non-NULL cursor."""
    if since is None:
        return df.where(F.col(cursor).isNotNull())
    return df.where(F.col(cursor) >= instant(since))


def batch_watermark(batch: DataFrame, cursor: str, previous: dt.datetime | None) -> DataFrame:
    """One row: ``batch_rows`` and ``new_watermark`` (max cursor, else ``previous``)."""
    prev = instant(previous)
    return batch.agg(
        F.count(F.col(cursor)).alias("batch_rows"),
        F.coalesce(F.max(cursor), prev).alias("new_watermark"))


def newer_than(source: DataFrame, target: DataFrame | None, cursor: str) -> DataFrame:
    """Source rows strictly newer than the target's newest cursor.

    The target's maximum is one scalar; it is read first so that the source
    filter becomes a literal predicate that reaches the scan.
    """
    newest = None
    if target is not None:
        newest = from_micros(target.agg(F.unix_micros(F.max(cursor))).first()[0])
    if newest is None:
        return source.where(F.col(cursor).isNotNull())
    return source.where(F.col(cursor) > instant(newest))


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keyed merge: update rows replace target rows with the same key.

    ``updates`` must hold one row per key.  Applying the same updates again
    gives the same table.
    """
    keys = list(keys)
    kept = target.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*target.columns))
