"""Daily fraud-label files: CSV with a header, read with an explicit schema.

Notes can hold commas, quotes, newlines and non-ASCII text, so the reader
uses multi-line, quote-aware parsing.  The stored label table is
unpartitioned Parquet; a day's file only adds rows not already stored (a
re-delivered file adds nothing, exact duplicates collapse to one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.sources.schemas import FRAUD_LABELS

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}


def read_labels_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Parse a label file (or folder of files) with the declared label schema."""
    opts = {**CSV_OPTIONS, **options}
    return spark.read.options(**opts).schema(FRAUD_LABELS).csv(path)


def write_labels_csv(labels: DataFrame, path: str) -> None:
    """Write labels as CSV text in the format ``read_labels_csv`` expects."""
    opts = {k: v for k, v in CSV_OPTIONS.items() if k not in ("multiLine", "mode")}
    labels.write.mode("overwrite").options(**opts).csv(path)


def stored_labels(spark: SparkSession, store_path: str) -> DataFrame:
    from fraudlake.sources.lake import exists
    if not exists(spark, store_path):
        return spark.createDataFrame([], FRAUD_LABELS)
    return spark.read.schema(FRAUD_LABELS).parquet(store_path)


def append_new_labels(spark: SparkSession, incoming: DataFrame, store_path: str) -> int:
    """Append labels not yet stored (whole-row identity, NULL equal to NULL)."""
    fresh = incoming.distinct().checkpoint(eager=True)
    # only stored rows with one of the incoming label dates can equal an incoming
    # row; the date list (bounded by the calendar) becomes a pushed-down filter
    dates = [r[0] for r in fresh.select("label_date").distinct().collect()]
    known = [d for d in dates if d is not None]
    keep = F.col("label_date").isin(known)
    if None in dates:
        keep = keep | F.col("label_date").isNull()
    existing = stored_labels(spark, store_path).where(keep)
    cond = [fresh[c].eqNullSafe(existing[c]) for c in fresh.columns]
    # cut lineage: the append target is also read above
    new_rows = fresh.join(existing, cond, "left_anti").checkpoint(eager=True)
    n = new_rows.count()
    if n:
        new_rows.write.mode("append").parquet(store_path)
    return n
