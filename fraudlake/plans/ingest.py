"""Hourly ingestion of the operational tables and daily label ingestion.

Per table and run: extract rows changed since the stored watermark
(inclusive cursor), land them as one raw batch under the run date, derive the
next watermark from the rows actually landed, commit it only after landing,
and load every landed batch into stage exactly once.  The batch id is derived
from the run date and the watermark used, so repeating a run with the same
watermark rewrites the same batch instead of adding one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlake.functions.timestamps import as_utc, from_micros
from fraudlake.operators.incremental import changed_since
from fraudlake.sources import labels_csv
from fraudlake.sources.lake import WatermarkStore, land_raw, load_stage_once, read_raw
from fraudlake.sources.schemas import CURSORS

SUMMARY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_extracted", T.LongType()),
    T.StructField("new_watermark", T.TimestampType()),
])


def batch_id_for(run_date: dt.date, since: dt.datetime | None) -> str:
    mark = since.isoformat() if since is not None else "full"
    return hashlib.sha1(f"{run_date.isoformat()}|{mark}".encode()).hexdigest()[:16]


def ingest_table(spark: SparkSession, source: DataFrame, table: str, lake_root: str,
                 run_date: dt.date) -> tuple[int, dt.datetime | None]:
    if table not in CURSORS:
        raise ValueError(f"unknown source table: {table}")
    cursor = CURSORS[table]
    marks = WatermarkStore(spark, os.path.join(lake_root, "watermarks"))
    since = marks.get(table)
    raw_root = os.path.join(lake_root, "raw")
    bid = batch_id_for(run_date, since)
    land_raw(changed_since(source, cursor, since), raw_root, table, run_date, bid)
    landed = read_raw(spark, raw_root, table, run_date, bid)
    stats = landed.agg(F.count(F.lit(1)).alias("n"), F.unix_micros(F.max(cursor)).alias("hw")).first()
    new_mark = from_micros(stats["hw"]) if stats["hw"] is not None else since
    marks.commit(table, new_mark)
    load_stage_once(spark, raw_root, os.path.join(lake_root, "stage"), table)
    return int(stats["n"]), new_mark


def hourly_ingest(spark: SparkSession, sources: Mapping[str, DataFrame], lake_root: str,
                  run_date: dt.date, extract: bool = True) -> DataFrame:
    """Run one hourly ingestion over ``sources`` (table name -> DataFrame).

    With ``extract=False`` nothing is extracted: landed batches not yet in stage are loaded, and the summary reports no new rows.
    """
    unknown = [t for t in sources if t not in CURSORS]
    if unknown:
        raise ValueError(f"unknown source table(s): {unknown}")
    rows = []
    for table, df in sources.items():
        if extract:
            n, mark = ingest_table(spark, df, table, lake_root, run_date)
        else:
            load_stage_once(spark, os.path.join(lake_root, "raw"),
                            os.path.join(lake_root, "stage"), table)
            n, mark = 0, WatermarkStore(spark, os.path.join(lake_root, "watermarks")).get(table)
        rows.append((table, n, as_utc(mark)))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def ingest_labels_daily(spark: SparkSession, csv_path: str, store_path: str) -> int:
    """Append the day's new labels from a CSV file to the stored label table."""
    return labels_csv.append_new_labels(spark, labels_csv.read_labels_csv(spark, csv_path),
                                        store_path)


# ---- reference SQL (DuckDB dialect) ----

def _tz(col: str) -> str:
    return f"{col} AT TIME ZONE 'UTC' AS {col}"


_TX_UTC = f"SELECT * REPLACE ({_tz('ingestion_timestamp')}) FROM transactions"

CHANGED_ROWS_EXTRACT_SQL = f"""
SELECT * FROM ({_TX_UTC}) WHERE ingestion_timestamp >= TIMESTAMP '2024-03-01 00:00:00'"""

LAND_RAW_BATCH_SQL = f"""
SELECT * FROM ({_TX_UTC}) WHERE ingestion_timestamp IS NOT NULL"""

HOURLY_INGEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count({c}) AS rows_extracted, "
    f"max({c}) AT TIME ZONE 'UTC' AS new_watermark FROM {t}"
    for t, c in CURSORS.items())

HIGH_WATERMARK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS batch_rows, "
    f"coalesce(max({c}) AT TIME ZONE 'UTC', TIMESTAMP '2024-04-15 00:00:00') AS new_watermark "
    f"FROM {t} WHERE {c} >= TIMESTAMPTZ '2024-04-15 00:00:00+00'"
    for t, c in CURSORS.items())

ACCOUNT_STATE_AS_OF_SQL = """
SELECT * EXCLUDE (_rn) REPLACE (last_account_update AT TIME ZONE 'UTC' AS last_account_update)
FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY last_account_update DESC,
        customer_id DESC NULLS LAST, joint_customer_ids DESC NULLS LAST,
        account_status DESC NULLS LAST, credit_limit DESC NULLS LAST,
        account_balance DESC NULLS LAST, opening_date DESC NULLS LAST) AS _rn
      FROM customer_accounts
      WHERE last_account_update <= TIMESTAMPTZ '2024-03-15 00:00:00+00')
WHERE _rn = 1"""

CHECK_UNIQUE_SQL = """
SELECT transaction_id, count(*) AS occurrences FROM transactions
WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1"""

CHECK_NOT_NULL_SQL = f"SELECT * FROM ({_TX_UTC}) WHERE device_id IS NULL"
