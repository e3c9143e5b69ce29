"""Reading the source tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Tables with a known schema are read with it (columns selected and cast), so
column pruning and filter pushdown still reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.session import use_utc
from fraudlake.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` in order, cast to their types."""
    schema = SCHEMAS[name]
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from data folder ``root`` with its declared schema."""
    use_utc(spark)
    df = spark.read.parquet(table_path(root, name))
    if name in SCHEMAS:
        df = conform(df, name)
    return df
