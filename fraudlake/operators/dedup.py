"""Latest row per key.

Append-only feeds deliver the same entity many times (re-deliveries,
corrections, boundary rows of an inclusive cursor).  ``latest_per_key`` keeps
one row per key: the greatest ``order_cols`` value, with the remaining columns
as a deterministic tie-break, so exact duplicates collapse and the result does
not depend on input order.

It is a grouped ``max`` over a struct, which Spark runs as a partial
(map-side) aggregation followed by a final one: re-deliveries collapse before
the shuffle, and a hot key never needs its rows in one buffer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                   drop_null_order: bool = True) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_cols``.

    Rows whose first order column is NULL are dropped when
    ``drop_null_order`` (a NULL cursor never qualifies as "latest").  Output
    columns keep the input's order.
    """
    keys = list(keys)
    order_cols = list(order_cols)
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    src = df.where(F.col(order_cols[0]).isNotNull()) if drop_null_order else df
    packed = F.struct(*[F.col(c) for c in order_cols + rest]).alias("_latest")
    best = src.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return best.select(*[F.col(k) for k in keys],
                       *[F.col(f"_latest.{c}").alias(c) for c in order_cols + rest]) \
               .select(df.columns)
