"""Dense surrogate keys for dimension members.

A global ``row_number() over (order by ...)`` runs in a single task, which
does not survive a dimension with hundreds of millions of members.
``number_rows`` instead range-partitions the members by the ordering, sorts
inside each range, takes each row's position from the generated row id, and
adds the row count of all earlier ranges.  The ranged members are
stored first so that the counts and the positions see exactly the same
rows.  The offsets table has one row per partition, so broadcasting it is
bounded by the partition count.

``extend_keys`` keeps keys already issued and numbers only new members after
the current maximum, so a rebuilt dimension never renumbers its members.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.session import stored


def _order_exprs(order_cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order_cols]


def number_rows(df: DataFrame, order_cols: Sequence[str], key: str,
                start: int | Column = 1, partitions: int | None = None) -> DataFrame:
    """Add ``key`` = start, start+1, ... in ascending ``order_cols`` (NULLs first).

    ``df`` should already hold distinct members; equal rows get distinct keys.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _order_exprs(order_cols)
    # range partitions sorted inside; the generated id encodes (partition, position)
    # and is stored with them, so no second shuffle is needed to number rows
    ranged = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id())
                .transform(stored))
    local = ranged.withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33) + 1)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn(key, (F.col("_offset") + F.col("_local") - 1 + start_col).cast("long")) \
              .drop("_pid", "_mid", "_local", "_offset")


def assign_keys(members: DataFrame, natural_cols: Sequence[str], key: str) -> DataFrame:
    """Number distinct members 1..n by their natural columns; key column first."""
    numbered = number_rows(members.select(*natural_cols).distinct(), natural_cols, key)
    return numbered.select(key, *natural_cols)


def new_keys(existing: DataFrame, members: DataFrame, natural_cols: Sequence[str], key: str) -> DataFrame:
    """The members not yet in ``existing``, numbered from its greatest key on in their natural order.

    Membership is null-safe on every natural column.
    """
    natural_cols = list(natural_cols)
    fresh = members.select(*natural_cols).distinct().alias("m") \
        .join(existing.alias("e"), [F.col(f"m.{c}").eqNullSafe(F.col(f"e.{c}"))
                                    for c in natural_cols], "left_anti")
    # the current maximum key is one scalar
    top = existing.agg(F.max(key)).first()[0] or 0
    return number_rows(fresh, natural_cols, key, start=int(top) + 1).select(key, *natural_cols)


def extend_keys(existing: DataFrame, members: DataFrame, natural_cols: Sequence[str],
                key: str) -> DataFrame:
    """Keep issued keys; give members not yet in ``existing`` the next keys.

    Running it again with the same members returns the same dimension.
    """
    return existing.select(key, *natural_cols).unionByName(new_keys(existing, members, natural_cols, key))
