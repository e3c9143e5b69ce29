"""Staging views: one current row per entity from the append-only stage tables.

Stage tables receive every delivery of a row (hourly extracts with an
inclusive cursor, re-deliveries, corrections).  The staging views resolve
them to the latest delivery per natural key; rows whose cursor is NULL never
reach stage.  Transactions additionally get a typed event timestamp; a
transaction whose latest delivery has unreadable timestamp text is
quarantined into a side table with a reason instead of being guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.functions.timestamps import parse_event_timestamp
from fraudlake.operators.dedup import latest_per_key
from fraudlake.sources.schemas import CURSORS, KEYS, SCHEMAS, TRANSACTIONS

LABEL_COLUMNS = [
    "transaction_id", "is_fraud", "fraud_type", "investigation_status",
    "flagged_timestamp", "resolved_timestamp", "investigated_by",
    "fraud_amount", "recovery_amount", "notes",
]


def current_rows(df: DataFrame, table: str) -> DataFrame:
    """Latest delivery per natural key of an operational table."""
    return latest_per_key(df, KEYS[table], [CURSORS[table]])


def _carried(columns) -> list[str]:
    """Requested transaction columns in table order, without key and cursor."""
    wanted = set(columns)
    return [f.name for f in TRANSACTIONS.fields
            if f.name in wanted and f.name not in ("transaction_id", "ingestion_timestamp")]


def transactions_latest(transactions: DataFrame, columns=None) -> DataFrame:
    """Latest delivery of each transaction, all columns as delivered.

    With ``columns``, only those columns (plus key and cursor) are carried, so
    the scan reads just them; ties between different deliveries at the same
    cursor are then broken on the carried columns.
    """
    if columns is None:
        return current_rows(transactions, "transactions")
    narrowed = transactions.select("transaction_id", *_carried(columns), "ingestion_timestamp")
    return latest_per_key(narrowed, ["transaction_id"], ["ingestion_timestamp"])


def transaction_versions(transactions: DataFrame, columns) -> DataFrame:
    """Every delivery that was once a transaction's latest, with ``replaced_at``.

    A version is current from just after its ``ingestion_timestamp`` until
    ``replaced_at``, the next one's (NULL for the latest).  Only ``columns`` are carried.
    """
    narrowed = transactions.select("transaction_id", *_carried(columns), "ingestion_timestamp")
    versions = latest_per_key(narrowed.withColumn("_at", F.col("ingestion_timestamp")),
                              ["transaction_id", "_at"], ["ingestion_timestamp"])
    following = Window.partitionBy("transaction_id").orderBy("ingestion_timestamp")
    return versions.drop("_at").withColumn("replaced_at", F.lead("ingestion_timestamp").over(following))


def stg_transactions(transactions: DataFrame, columns=None) -> DataFrame:
    """Current transactions with ``transaction_timestamp`` as a UTC timestamp.

    Transactions whose latest delivery has an unreadable timestamp are left
    out (see ``quarantined_transactions``).  ``columns`` narrows the carried
    columns as in ``transactions_latest``.
    """
    if columns is not None:
        columns = ["transaction_timestamp", *columns]
    return with_event_time(transactions_latest(transactions, columns))


def with_event_time(latest: DataFrame) -> DataFrame:
    """Latest deliveries with their event time as a timestamp; unreadable ones are left out."""
    return latest.withColumn("transaction_timestamp", parse_event_timestamp(F.col("transaction_timestamp"))) \
        .where(F.col("transaction_timestamp").isNotNull())


def quarantined_transactions(transactions: DataFrame) -> DataFrame:
    """Latest deliveries held back from staging, with the reason."""
    return transactions_latest(transactions) \
                .where(parse_event_timestamp(F.col("transaction_timestamp")).isNull()) \
                .withColumn("quarantine_reason", F.lit("unreadable transaction_timestamp"))


def write_quarantine(transactions: DataFrame, path: str) -> None:
    """Write the quarantined latest deliveries (with the reason) as a side table."""
    quarantined_transactions(transactions).write.mode("overwrite").parquet(path)


def stg_customers(profiles: DataFrame) -> DataFrame:
    return current_rows(profiles, "customer_profiles")


def stg_accounts(accounts: DataFrame) -> DataFrame:
    return current_rows(accounts, "customer_accounts")


def stg_merchants(merchants: DataFrame) -> DataFrame:
    return current_rows(merchants, "merchant_profiles")


def stg_ip_intel(ip_intel: DataFrame) -> DataFrame:
    return current_rows(ip_intel, "ip_intelligence")


def latest_labels(labels: DataFrame) -> DataFrame:
    """Latest investigation outcome per transaction (all label columns)."""
    return latest_per_key(labels, ["transaction_id"], ["label_time"], drop_null_order=False)


def stg_fraud_labels(labels: DataFrame) -> DataFrame:
    """The latest decision per transaction, ten columns."""
    return latest_labels(labels).select(*LABEL_COLUMNS)


# ---- reference SQL (DuckDB dialect, tables registered as views by name) ----

def latest_sql(table: str, key: str, cursor: str) -> str:
    """Latest row per key among non-NULL cursors.

    Ties on the cursor go to the greatest remaining columns in table order
    (NULL lowest), the same deterministic choice ``latest_per_key`` makes.
    """
    others = [f.name for f in SCHEMAS[table].fields if f.name not in (key, cursor)]
    tiebreak = ", ".join(f"{c} DESC NULLS LAST" for c in others)
    return f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {cursor} DESC, {tiebreak}) AS _rn
  FROM {table} WHERE {cursor} IS NOT NULL) WHERE _rn = 1"""


READABLE_TS_SQL = (r"'^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.(\d{1,6}))?(Z|\+00:00)?$'")


def parse_ts_sql(col: str) -> str:
    p = READABLE_TS_SQL
    return (f"CASE WHEN regexp_matches({col}, {p}) THEN TRY_CAST("
            f"regexp_extract({col}, {p}, 1) || ' ' || regexp_extract({col}, {p}, 2) || '.' || "
            f"rpad(regexp_extract({col}, {p}, 4), 6, '0') AS TIMESTAMP) END")


def transactions_latest_sql(columns=None) -> str:
    """Latest delivery per transaction; with ``columns``, ties break on those only."""
    if columns is None:
        inner = latest_sql("transactions", "transaction_id", "ingestion_timestamp")
    else:
        cols = _carried(columns)
        tiebreak = "".join(f", {c} DESC NULLS LAST" for c in cols)
        select = ", ".join(["transaction_id", *cols, "ingestion_timestamp"])
        inner = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT {select}, row_number() OVER (PARTITION BY transaction_id
                               ORDER BY ingestion_timestamp DESC{tiebreak}) AS _rn
  FROM transactions WHERE ingestion_timestamp IS NOT NULL) WHERE _rn = 1"""
    return f"""
SELECT * REPLACE (ingestion_timestamp AT TIME ZONE 'UTC' AS ingestion_timestamp)
FROM ({inner})"""


def current_transactions_sql(columns=None) -> str:
    """Current transactions (typed timestamp, unreadable ones left out)."""
    if columns is not None:
        columns = ["transaction_timestamp", *columns]
    return f"""
SELECT * FROM (
  SELECT * REPLACE ({parse_ts_sql('transaction_timestamp')} AS transaction_timestamp)
  FROM ({transactions_latest_sql(columns)})) WHERE transaction_timestamp IS NOT NULL"""


TRANSACTIONS_LATEST_SQL = transactions_latest_sql()
CURRENT_TRANSACTIONS_SQL = current_transactions_sql()

STG_TRANSACTIONS_SQL = CURRENT_TRANSACTIONS_SQL

STG_CUSTOMERS_SQL = f"""
SELECT * REPLACE (last_profile_update AT TIME ZONE 'UTC' AS last_profile_update)
FROM ({latest_sql('customer_profiles', 'customer_id', 'last_profile_update')})"""

STG_ACCOUNTS_SQL = f"""
SELECT * REPLACE (last_account_update AT TIME ZONE 'UTC' AS last_account_update)
FROM ({latest_sql('customer_accounts', 'account_id', 'last_account_update')})"""

STG_MERCHANTS_SQL = f"""
SELECT * REPLACE (last_merchant_update AT TIME ZONE 'UTC' AS last_merchant_update)
FROM ({latest_sql('merchant_profiles', 'merchant_id', 'last_merchant_update')})"""

STG_IP_INTEL_SQL = f"""
SELECT * REPLACE (last_updated AT TIME ZONE 'UTC' AS last_updated)
FROM ({latest_sql('ip_intelligence', 'ip_address', 'last_updated')})"""

_LABEL_TIEBREAK = ", ".join(
    f"{f.name} DESC NULLS LAST" for f in SCHEMAS["fraud_labels"].fields
    if f.name not in ("transaction_id", "label_time"))

LATEST_LABELS_SQL = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
                               ORDER BY label_time DESC NULLS LAST, {_LABEL_TIEBREAK}) AS _rn
  FROM fraud_labels) WHERE _rn = 1"""

STG_FRAUD_LABELS_SQL = f"""
SELECT transaction_id, is_fraud, fraud_type, investigation_status,
       flagged_timestamp AT TIME ZONE 'UTC' AS flagged_timestamp,
       resolved_timestamp AT TIME ZONE 'UTC' AS resolved_timestamp,
       investigated_by, fraud_amount, recovery_amount, notes
FROM ({LATEST_LABELS_SQL})"""

QUARANTINED_TRANSACTIONS_SQL = f"""
SELECT *, 'unreadable transaction_timestamp' AS quarantine_reason
FROM ({TRANSACTIONS_LATEST_SQL})
WHERE ({parse_ts_sql('transaction_timestamp')}) IS NULL"""
