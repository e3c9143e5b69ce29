"""Extraction from operational databases over JDBC.

Rows changed since a watermark are read with a column predicate that Spark
pushes into the database query, in parallel ranges of a numeric column when
bounds are given.  Credentials come from the caller (e.g. the environment of
the job), never from code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fraudlake.operators.incremental import changed_since
from fraudlake.sources.schemas import CURSORS
from fraudlake.sources.tables import conform


def jdbc_extract(spark: SparkSession, url: str, table: str, since: dt.datetime | None,
                 properties: dict[str, str], partition_column: str | None = None,
                 lower_bound: int | None = None, upper_bound: int | None = None,
                 num_partitions: int | None = None) -> DataFrame:
    """All columns of ``table`` whose cursor is at or after ``since``."""
    if table not in CURSORS:
        raise ValueError(f"unknown source table: {table}")
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                        .option("lowerBound", str(lower_bound))
                        .option("upperBound", str(upper_bound))
                        .option("numPartitions", str(num_partitions or 8)))
    return changed_since(conform(reader.load(), table), CURSORS[table], since)
