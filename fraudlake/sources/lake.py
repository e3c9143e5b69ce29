"""Raw zone, stage tables, watermarks and versioned tables on shared storage.

* Raw zone: ``<raw>/<table>/dt=<run date>/batch_id=<id>/``.  ``dt`` is the
  run date, never an event date.  A batch is written with dynamic partition
  overwrite, so a retried batch replaces itself and never duplicates; other
  batches and days are untouched.
* Stage: ``<stage>/<table>/`` partitioned the same way.  Every landing has an id
  of its own, and loading copies each batch whose newest landing the stage ledger
  doesn't list, of whatever day.  A load rewrites exactly its batch's partition,
  so a batch landed again with more rows replaces itself, and a load retried
  after a crash (batch written, ledger not) adds nothing.
* Watermarks: an append-only control table ``(table_name, high_water)``; the
  current watermark of a table is its maximum, so it never moves back.
* Versioned tables: each publish writes ``version=<n>`` and then records it in
  a control table; readers use the newest recorded version, so a failed
  publish leaves the previous version in place.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlake.functions.timestamps import as_utc, from_micros
from fraudlake.sources.schemas import SCHEMAS

LOAD_COLUMNS = [T.StructField("dt", T.StringType()), T.StructField("batch_id", T.StringType())]


#: One row per landing in the raw zone, and again in the stage ledger once it is loaded.
LANDING_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("dt", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("landing", T.StringType()),
    T.StructField("at", T.TimestampType()),
])


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


# ---- raw zone ----------------------------------------------------------------

def land_raw(batch: DataFrame, raw_root: str, table: str, run_date: dt.date,
             batch_id: str) -> None:
    """Write one extracted batch under ``raw/<table>/dt=<run_date>/batch_id=<id>``."""
    (batch.withColumns({"dt": F.lit(run_date.isoformat()), "batch_id": F.lit(str(batch_id))})
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy("dt", "batch_id").parquet(os.path.join(raw_root, table)))
    spark = batch.sparkSession
    spark.createDataFrame([(table, run_date.isoformat(), str(batch_id), uuid.uuid4().hex, _now())], LANDING_SCHEMA) \
        .coalesce(1).write.mode("append").parquet(landings_path(raw_root))


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def landings_path(raw_root: str) -> str:
    return os.path.join(raw_root, "_landings")


def read_zone(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A raw or stage table with its load columns (dt, batch_id)."""
    schema = T.StructType(SCHEMAS[table].fields + LOAD_COLUMNS)
    return spark.read.schema(schema).parquet(os.path.join(root, table))


def read_raw(spark: SparkSession, raw_root: str, table: str, run_date: dt.date,
             batch_id: str | None = None) -> DataFrame:
    """One day's landed rows (optionally one batch), without the load columns."""
    df = read_zone(spark, raw_root, table).where(F.col("dt") == run_date.isoformat())
    if batch_id is not None:
        df = df.where(F.col("batch_id") == str(batch_id))
    return df.drop("dt", "batch_id")


# ---- stage -------------------------------------------------------------------



def _ledger_path(stage_root: str) -> str:
    return os.path.join(stage_root, "_loaded_batches")


def _landings(spark: SparkSession, path: str, table: str) -> DataFrame:
    if not exists(spark, path):
        return spark.createDataFrame([], LANDING_SCHEMA)
    return spark.read.schema(LANDING_SCHEMA).parquet(path).where(F.col("table_name") == table)


def load_batches(batches: DataFrame, raw_root: str, stage_root: str, table: str) -> None:
    """Copy the landed batches listed in ``batches`` (dt, batch_id) to stage, in place of what it holds of them."""
    spark = batches.sparkSession
    if exists(spark, os.path.join(raw_root, table)):
        # one row per batch, so the list is short
        (read_zone(spark, raw_root, table).join(F.broadcast(batches.select("dt", "batch_id").distinct()),
                                                ["dt", "batch_id"], "left_semi")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("dt", "batch_id").parquet(os.path.join(stage_root, table)))


def load_stage_once(spark: SparkSession, raw_root: str, stage_root: str, table: str) -> int:
    """Load every batch whose newest landing is not in stage yet; returns how many."""
    newest = _landings(spark, landings_path(raw_root), table).groupBy("table_name", "dt", "batch_id") \
        .agg(F.max_by("landing", F.struct("at", "landing")).alias("landing"))
    done = _landings(spark, _ledger_path(stage_root), table).select("landing")
    # one row per batch that waits to be loaded
    todo = newest.join(done, "landing", "left_anti").select("table_name", "dt", "batch_id", "landing").collect()
    if not todo:
        return 0
    batches = spark.createDataFrame([(r["dt"], r["batch_id"]) for r in todo], "dt string, batch_id string")
    load_batches(batches, raw_root, stage_root, table)
    spark.createDataFrame([(*r, _now()) for r in todo], LANDING_SCHEMA).coalesce(1).write.mode("append") \
        .parquet(_ledger_path(stage_root))
    return len(todo)


def read_stage(spark: SparkSession, stage_root: str, table: str) -> DataFrame:
    return read_zone(spark, stage_root, table).drop("dt", "batch_id")


# ---- watermarks --------------------------------------------------------------

WATERMARK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("high_water", T.TimestampType()),
    T.StructField("committed_at", T.TimestampType()),
])


class WatermarkStore:
    """Per-table extraction watermarks in an append-only control table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def get(self, table: str) -> dt.datetime | None:
        if not exists(self.spark, self.path):
            return None
        row = (self.spark.read.schema(WATERMARK_SCHEMA).parquet(self.path)
               .where(F.col("table_name") == table).agg(F.unix_micros(F.max("high_water"))).first())
        return from_micros(row[0])

    def commits(self, table: str) -> int:
        """How often a watermark of the table has been committed."""
        if not exists(self.spark, self.path):
            return 0
        return self.spark.read.schema(WATERMARK_SCHEMA).parquet(self.path).where(F.col("table_name") == table).count()

    def commit(self, table: str, high_water: dt.datetime | None) -> None:
        if high_water is None:
            return
        self.spark.createDataFrame([(table, as_utc(high_water), _now())], WATERMARK_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(self.path)


# ---- versioned tables --------------------------------------------------------

VERSION_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("folder", T.StringType()),
])


class VersionedTable:
    """A table published atomically as numbered versions.

    Each attempt to write a version has a folder of its own, so what a stopped
    one left behind is neither read nor overwritten.
    """

    def __init__(self, spark: SparkSession, root: str, partition_by: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root
        self.partition_by = partition_by
        self.data_path = os.path.join(root, "data")
        self.control_path = os.path.join(root, "versions")

    def version(self) -> int | None:
        if not exists(self.spark, self.control_path):
            return None
        return self.spark.read.schema(VERSION_SCHEMA).parquet(self.control_path) \
            .agg(F.max("version")).first()[0]

    def exists(self) -> bool:
        return self.version() is not None

    def read(self, version: int | None = None) -> DataFrame:
        v = version if version is not None else self.version()
        if v is None:
            raise FileNotFoundError(f"no version published under {self.root}")
        folder = self.spark.read.schema(VERSION_SCHEMA).parquet(self.control_path).where(F.col("version") == v) \
            .agg(F.max_by("folder", "committed_at")).first()[0]
        return self.spark.read.parquet(os.path.join(self.data_path, folder))

    def publish(self, df: DataFrame) -> int:
        """Write ``df`` as the next version, then record it."""
        new = (self.version() or 0) + 1
        folder = f"{new}-{uuid.uuid4().hex}"
        writer = df.write
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(os.path.join(self.data_path, folder))
        self.spark.createDataFrame([(new, _now(), folder)], VERSION_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(self.control_path)
        return new
