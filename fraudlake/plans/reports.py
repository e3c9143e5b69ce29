"""Analytical reports over current transactions, labels and reference data.

Each report is a grouped aggregation with partial (map-side) aggregation, so
hot groups such as a very large customer or chain merchant are pre-reduced
before any shuffle.  Distinct counts are exact unless the name says
"approx"; approximate ones use mergeable HLL sketches and are suited to very
large groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.functions.timestamps import parse_event_timestamp
from fraudlake.plans import dimensions as D
from fraudlake.plans import staging as S
from fraudlake.plans.staging import latest_labels


# Columns each report reads from current transactions (the scan reads only these).
WEEKEND_CHANNEL_SPEND_COLUMNS = ["transaction_date", "channel", "amount"]
ORPHAN_REFERENCE_REPORT_COLUMNS = ["customer_id", "account_id", "merchant_id", "reference_transaction_id"]
LABEL_LATENCY_COLUMNS = []
FRAUD_RATE_BY_CHANNEL_COLUMNS = ["channel", "amount"]
REFUND_CHAIN_COLUMNS = ["transaction_type", "reference_transaction_id", "amount"]
PROXY_TOR_EXPOSURE_COLUMNS = ["customer_ip_address", "amount", "customer_id"]
SHARED_DEVICE_CUSTOMERS_COLUMNS = ["device_id", "customer_id"]
MERCHANT_DAILY_DECLINES_COLUMNS = ["merchant_id", "transaction_date", "amount", "processor_response_code"]
AMOUNT_QUANTILES_BY_CATEGORY_COLUMNS = ["merchant_category_code", "amount"]
DAILY_ACTIVE_CUSTOMERS_APPROX_COLUMNS = ["transaction_date", "customer_id"]
FACT_WITH_IP_COLUMNS = ["customer_ip_address"]
FACT_WITH_LABELS_COLUMNS = []


def weekend_channel_spend(stg_tx: DataFrame, dim_date: DataFrame,
                          dim_channel: DataFrame) -> DataFrame:
    """Count and amount per channel, weekend versus weekday."""
    tx = stg_tx.select("transaction_date", "channel", "amount")
    dates = F.broadcast(dim_date.select("date_key", "is_weekend"))
    chans = dim_channel.select(F.col("channel_name").alias("_cn"), "channel_name")
    joined = (tx.join(dates, tx["transaction_date"] == dates["date_key"], "left")
                .join(chans, tx["channel"] == chans["_cn"], "left"))
    return joined.groupBy("channel_name", "is_weekend").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"))


def orphan_reference_report(stg_tx: DataFrame, stg_customers: DataFrame,
                            stg_accounts: DataFrame, stg_merchants: DataFrame) -> DataFrame:
    """Transactions whose customer, account, merchant or referenced transaction is unknown."""
    checks = [
        ("customer", "customer_id", stg_customers.select(F.col("customer_id").alias("_k"))),
        ("account", "account_id", stg_accounts.select(F.col("account_id").alias("_k"))),
        ("merchant", "merchant_id", stg_merchants.select(F.col("merchant_id").alias("_k"))),
        ("reference_transaction", "reference_transaction_id",
         stg_tx.select(F.col("transaction_id").alias("_k"))),
    ]
    parts = []
    for name, col, known in checks:
        # one row per id (with its row count) before the anti-join: a hot id is
        # reduced map-side instead of meeting the join with all of its rows
        per_id = stg_tx.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_id")) \
            .agg(F.count(F.lit(1)).alias("_n"))
        per_id = per_id.join(known, per_id["_id"] == known["_k"], "left_anti")
        parts.append(per_id.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("missing_rows"),
            F.count(F.lit(1)).cast("long").alias("missing_ids"))
            .select(F.lit(name).alias("reference"), "missing_rows", "missing_ids"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_delivery_profile(transactions: DataFrame) -> DataFrame:
    """One-row profile of raw deliveries: duplicates, re-deliveries, gaps, lateness.

    Identical rows are first collapsed with a count (map-side), then a single
    global aggregation derives every figure from those groups.
    """
    groups = transactions.groupBy(*transactions.columns).agg(F.count(F.lit(1)).alias("_n"))
    ts = parse_event_timestamp(F.col("transaction_timestamp"))
    late = (ts.isNotNull() & F.col("ingestion_timestamp").isNotNull()
            & ((F.unix_micros("ingestion_timestamp") - F.unix_micros(ts))
               > F.lit(24 * 3600 * 1_000_000)))

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("long")

    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.countDistinct("transaction_id").cast("long").alias("distinct_ids"),
        rows_where(F.col("ingestion_timestamp").isNull()).alias("null_cursor_rows"),
        rows_where(ts.isNull()).alias("unreadable_ts_rows"),
        rows_where(late).alias("late_rows"))


def label_latency(stg_tx: DataFrame, labels: DataFrame) -> DataFrame:
    """Average hours from transaction to flag and to final label, per status."""
    lab = latest_labels(labels).select("transaction_id", "investigation_status",
                                       "flagged_timestamp", "label_time")
    tx = stg_tx.select(F.col("transaction_id").alias("_tid"), "transaction_timestamp")
    j = lab.join(tx, lab["transaction_id"] == tx["_tid"], "inner")
    hours = lambda c: (F.unix_micros(c) - F.unix_micros("transaction_timestamp")) / F.lit(3.6e9)
    return j.groupBy("investigation_status").agg(
        F.count(F.lit(1)).alias("labels"),
        F.avg(hours("flagged_timestamp")).alias("avg_hours_to_flag"),
        F.avg(hours("label_time")).alias("avg_hours_to_label"))


def fraud_rate_by_channel(stg_tx: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled count, fraud count, rate and fraud amount per channel."""
    lab = latest_labels(labels).select(F.col("transaction_id").alias("_tid"), "is_fraud")
    j = stg_tx.select("transaction_id", "channel", "amount") \
        .join(lab, F.col("transaction_id") == F.col("_tid"), "left")
    labelled = F.col("is_fraud").isNotNull()
    fraud = F.col("is_fraud") == 1
    agg = j.groupBy("channel").agg(
        F.count(F.when(labelled, 1)).alias("labelled"),
        F.count(F.when(fraud, 1)).alias("frauds"),
        F.sum(F.when(fraud, F.col("amount"))).cast("decimal(28,2)").alias("fraud_amount"))
    return agg.select(
        "channel", "labelled", "frauds",
        F.when(F.col("labelled") > 0, F.col("frauds").cast("double") / F.col("labelled"))
         .alias("fraud_rate"),
        "fraud_amount")


def fraud_loss_recovery(labels: DataFrame) -> DataFrame:
    """Fraud cases, losses and recoveries per fraud type and label month."""
    lab = latest_labels(labels).where(F.col("is_fraud") == 1)
    agg = lab.groupBy("fraud_type", F.trunc("label_date", "month").alias("label_month")).agg(
        F.count(F.lit(1)).alias("cases"),
        F.sum("fraud_amount").cast("decimal(28,2)").alias("fraud_amount"),
        F.sum("recovery_amount").cast("decimal(28,2)").alias("recovery_amount"))
    return agg.withColumn(
        "recovery_rate",
        F.when(F.col("fraud_amount") != 0,
               F.col("recovery_amount").cast("double") / F.col("fraud_amount").cast("double")))


def refund_chain(stg_tx: DataFrame) -> DataFrame:
    """Refunds and chargebacks linked to the transaction they reference."""
    refunds = stg_tx.where(F.col("transaction_type").isin("refund", "chargeback")
                           & F.col("reference_transaction_id").isNotNull()) \
        .select("transaction_id", "reference_transaction_id", "amount", "transaction_timestamp")
    orig = stg_tx.select(F.col("transaction_id").alias("_oid"),
                         F.col("amount").alias("original_amount"),
                         F.col("transaction_timestamp").alias("_ots"))
    j = refunds.join(orig, refunds["reference_transaction_id"] == orig["_oid"], "left")
    # integral division truncates toward zero
    seconds = F.expr("(unix_micros(transaction_timestamp) - unix_micros(_ots)) div 1000000")
    return j.select("transaction_id", "reference_transaction_id",
                    F.col("_oid").isNotNull().alias("original_found"),
                    "original_amount", "amount", seconds.alias("seconds_after"))


def proxy_tor_exposure(stg_tx: DataFrame, stg_ip: DataFrame) -> DataFrame:
    """Transaction volume, value and customers by the proxy/Tor flags of the source IP."""
    ip = stg_ip.select(F.col("ip_address").alias("_ip"), "is_proxy", "is_tor")
    j = stg_tx.select("customer_ip_address", "amount", "customer_id") \
        .join(ip, F.col("customer_ip_address") == F.col("_ip"), "left")
    return j.groupBy("is_proxy", "is_tor").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        F.countDistinct("customer_id").alias("customers"))


def account_credit_utilization(stg_accounts: DataFrame) -> DataFrame:
    """Balance over limit for every current account."""
    return stg_accounts.select(
        "account_id", "customer_id", "credit_limit", "account_balance",
        F.when(F.col("credit_limit") != 0,
               F.col("account_balance").cast("double") / F.col("credit_limit").cast("double"))
         .alias("utilization"),
        (F.col("account_balance") > F.col("credit_limit")).alias("over_limit"))


def shared_device_customers(stg_tx: DataFrame) -> DataFrame:
    """Devices seen with two or more customers, with activity span."""
    tx = stg_tx.where(F.col("device_id").isNotNull())
    # pre-aggregate per (device, customer) so a shared device's rows shrink map-side
    per_pair = tx.groupBy("device_id", "customer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("transaction_timestamp").alias("_first"),
        F.max("transaction_timestamp").alias("_last"))
    agg = per_pair.groupBy("device_id").agg(
        F.count("customer_id").alias("customers"),
        F.sum("_n").cast("long").alias("tx_count"),
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"))
    return agg.where(F.col("customers") >= 2)


def merchant_daily_declines(stg_tx: DataFrame) -> DataFrame:
    """Per merchant and day: count, value, declines and decline rate."""
    declined = F.col("processor_response_code") != "00"
    agg = stg_tx.groupBy("merchant_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        F.count(F.when(declined, 1)).alias("declines"))
    return agg.withColumn("decline_rate", F.col("declines").cast("double") / F.col("tx_count"))


def amount_quantiles_by_category(stg_tx: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of amount per merchant category.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group
    (rank error about 1/accuracy), merged across partitions, so a huge
    category never has to be sorted in one task.
    """
    tx = stg_tx.where(F.col("amount").isNotNull()) \
        .select("merchant_category_code", F.col("amount").cast("double").alias("a"))
    q = F.percentile_approx("a", [0.5, 0.9, 0.99], accuracy)
    agg = tx.groupBy("merchant_category_code").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("merchant_category_code", "n",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def daily_active_customers_approx(stg_tx: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Exact transaction count and approximate distinct customers per date.

    Uses mergeable HLL sketches: exact-like while a day's sketch is still in its
    sparse (coupon list) mode, about 1.04 / sqrt(2^lg_config_k) relative error
    (0.4% by default) for large days, with bounded memory per group.
    """
    return stg_tx.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k))
         .cast("double").alias("active_customers"))


def fact_with_ip(stg_tx: DataFrame, stg_ip: DataFrame) -> DataFrame:
    """IP intelligence of each transaction's customer address (exact text match)."""
    ip = D.dim_ip(stg_ip).select("ip_address", "is_proxy", "is_tor", "risk_score")
    j = stg_tx.select("transaction_id", "customer_ip_address") \
        .join(ip, F.col("customer_ip_address") == F.col("ip_address"), "left")
    return j.select("transaction_id", "ip_address", "is_proxy", "is_tor", "risk_score")


def fact_with_labels(stg_tx: DataFrame, stg_labels: DataFrame) -> DataFrame:
    """Latest fraud decision and fraud-type key of each transaction."""
    types = D.dim_fraud_type(stg_labels)
    lab = stg_labels.select(F.col("transaction_id").alias("_tid"),
                            F.col("is_fraud").alias("fraud_flag"), "fraud_type")
    j = stg_tx.select("transaction_id").join(lab, F.col("transaction_id") == F.col("_tid"), "left")
    t = types.select(F.col("fraud_type").alias("_ft"), "fraud_type_key")
    j = j.join(t, F.col("fraud_type") == F.col("_ft"), "left")
    return j.select("transaction_id", "fraud_flag", "fraud_type", "fraud_type_key")


# ---- reference SQL (DuckDB dialect) ----

_cur = S.current_transactions_sql
_LABELS = S.LATEST_LABELS_SQL

WEEKEND_CHANNEL_SPEND_SQL = f"""
WITH dd AS ({D.DIM_DATE_SQL}), ch AS ({D.dim_channel_sql(_cur(WEEKEND_CHANNEL_SPEND_COLUMNS))})
SELECT ch.channel_name, dd.is_weekend, count(*) AS tx_count,
       CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_amount
FROM ({_cur(WEEKEND_CHANNEL_SPEND_COLUMNS)}) t LEFT JOIN dd ON t.transaction_date = dd.date_key
LEFT JOIN ch ON t.channel = ch.channel_name
GROUP BY ALL"""

ORPHAN_REFERENCE_REPORT_SQL = f"""
WITH t AS ({_cur(ORPHAN_REFERENCE_REPORT_COLUMNS)}),
c AS ({S.STG_CUSTOMERS_SQL}), a AS ({S.STG_ACCOUNTS_SQL}), m AS ({S.STG_MERCHANTS_SQL}),
miss AS (
  SELECT 'customer' AS reference, customer_id AS id FROM t
   WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM c WHERE customer_id IS NOT NULL)
  UNION ALL
  SELECT 'account', account_id FROM t
   WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM a WHERE account_id IS NOT NULL)
  UNION ALL
  SELECT 'merchant', merchant_id FROM t
   WHERE merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM m WHERE merchant_id IS NOT NULL)
  UNION ALL
  SELECT 'reference_transaction', reference_transaction_id FROM t
   WHERE reference_transaction_id IS NOT NULL
     AND reference_transaction_id NOT IN (SELECT transaction_id FROM t))
SELECT r.reference, count(miss.id) AS missing_rows, count(DISTINCT miss.id) AS missing_ids
FROM (VALUES ('customer'), ('account'), ('merchant'), ('reference_transaction')) r(reference)
LEFT JOIN miss ON miss.reference = r.reference GROUP BY r.reference"""

RAW_DELIVERY_PROFILE_SQL = f"""
WITH p AS (SELECT *, {S.parse_ts_sql('transaction_timestamp')} AS ts FROM transactions)
SELECT count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions)) AS distinct_rows,
       count(DISTINCT transaction_id) AS distinct_ids,
       count(*) FILTER (WHERE ingestion_timestamp IS NULL) AS null_cursor_rows,
       count(*) FILTER (WHERE ts IS NULL) AS unreadable_ts_rows,
       count(*) FILTER (WHERE ts IS NOT NULL AND ingestion_timestamp IS NOT NULL
            AND epoch_us(ingestion_timestamp AT TIME ZONE 'UTC') - epoch_us(ts) > 86400000000)
         AS late_rows
FROM p"""

LABEL_LATENCY_SQL = f"""
SELECT l.investigation_status, count(*) AS labels,
       avg((epoch_us(l.flagged_timestamp AT TIME ZONE 'UTC') - epoch_us(t.transaction_timestamp)) / 3.6e9)
         AS avg_hours_to_flag,
       avg((epoch_us(l.label_time AT TIME ZONE 'UTC') - epoch_us(t.transaction_timestamp)) / 3.6e9)
         AS avg_hours_to_label
FROM ({_LABELS}) l JOIN ({_cur(LABEL_LATENCY_COLUMNS)}) t USING (transaction_id)
GROUP BY l.investigation_status"""

FRAUD_RATE_BY_CHANNEL_SQL = f"""
SELECT t.channel, count(l.is_fraud) AS labelled, count(*) FILTER (WHERE l.is_fraud = 1) AS frauds,
       CASE WHEN count(l.is_fraud) > 0
            THEN (count(*) FILTER (WHERE l.is_fraud = 1))::DOUBLE / count(l.is_fraud) END AS fraud_rate,
       CAST(sum(t.amount) FILTER (WHERE l.is_fraud = 1) AS DECIMAL(28,2)) AS fraud_amount
FROM ({_cur(FRAUD_RATE_BY_CHANNEL_COLUMNS)}) t LEFT JOIN ({_LABELS}) l USING (transaction_id)
GROUP BY t.channel"""

FRAUD_LOSS_RECOVERY_SQL = f"""
SELECT fraud_type, date_trunc('month', label_date)::DATE AS label_month, count(*) AS cases,
       CAST(sum(fraud_amount) AS DECIMAL(28,2)) AS fraud_amount,
       CAST(sum(recovery_amount) AS DECIMAL(28,2)) AS recovery_amount,
       CASE WHEN sum(fraud_amount) <> 0
            THEN sum(recovery_amount)::DOUBLE / sum(fraud_amount)::DOUBLE END AS recovery_rate
FROM ({_LABELS}) WHERE is_fraud = 1
GROUP BY ALL"""

REFUND_CHAIN_SQL = f"""
WITH t AS ({_cur(REFUND_CHAIN_COLUMNS)})
SELECT r.transaction_id, r.reference_transaction_id, o.transaction_id IS NOT NULL AS original_found,
       o.amount AS original_amount, r.amount,
       CAST(trunc((epoch_us(r.transaction_timestamp) - epoch_us(o.transaction_timestamp)) / 1e6)
            AS BIGINT) AS seconds_after
FROM t r LEFT JOIN t o ON r.reference_transaction_id = o.transaction_id
WHERE r.transaction_type IN ('refund', 'chargeback') AND r.reference_transaction_id IS NOT NULL"""

PROXY_TOR_EXPOSURE_SQL = f"""
SELECT i.is_proxy, i.is_tor, count(*) AS tx_count,
       CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_amount, count(DISTINCT t.customer_id) AS customers
FROM ({_cur(PROXY_TOR_EXPOSURE_COLUMNS)}) t LEFT JOIN ({S.STG_IP_INTEL_SQL}) i ON t.customer_ip_address = i.ip_address
GROUP BY ALL"""

ACCOUNT_CREDIT_UTILIZATION_SQL = f"""
SELECT account_id, customer_id, credit_limit, account_balance,
       CASE WHEN credit_limit <> 0 THEN account_balance::DOUBLE / credit_limit::DOUBLE END
         AS utilization,
       account_balance > credit_limit AS over_limit
FROM ({S.STG_ACCOUNTS_SQL})"""

SHARED_DEVICE_CUSTOMERS_SQL = f"""
SELECT device_id, count(DISTINCT customer_id) AS customers, count(*) AS tx_count,
       min(transaction_timestamp) AS first_seen, max(transaction_timestamp) AS last_seen
FROM ({_cur(SHARED_DEVICE_CUSTOMERS_COLUMNS)}) WHERE device_id IS NOT NULL
GROUP BY device_id HAVING count(DISTINCT customer_id) >= 2"""

MERCHANT_DAILY_DECLINES_SQL = f"""
SELECT merchant_id, transaction_date, count(*) AS tx_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       count(*) FILTER (WHERE processor_response_code <> '00') AS declines,
       (count(*) FILTER (WHERE processor_response_code <> '00'))::DOUBLE / count(*) AS decline_rate
FROM ({_cur(MERCHANT_DAILY_DECLINES_COLUMNS)}) GROUP BY ALL"""

FACT_WITH_IP_SQL = f"""
SELECT t.transaction_id, i.ip_address, i.is_proxy, i.is_tor, i.risk_score
FROM ({_cur(FACT_WITH_IP_COLUMNS)}) t LEFT JOIN ({D.DIM_IP_SQL}) i ON t.customer_ip_address = i.ip_address"""

FACT_WITH_LABELS_SQL = f"""
WITH l AS ({S.STG_FRAUD_LABELS_SQL}),
ft AS (SELECT row_number() OVER (ORDER BY fraud_type NULLS FIRST) AS fraud_type_key, fraud_type
       FROM (SELECT DISTINCT fraud_type FROM l))
SELECT t.transaction_id, l.is_fraud AS fraud_flag, l.fraud_type, ft.fraud_type_key
FROM ({_cur(FACT_WITH_LABELS_COLUMNS)}) t LEFT JOIN l USING (transaction_id)
LEFT JOIN ft ON l.fraud_type = ft.fraud_type"""


# ---- customer risk profile and label audit ----

CUSTOMER_RISK_PROFILE_COLUMNS = ["customer_id", "transaction_date", "amount", "device_id",
                                 "merchant_id", "processor_response_code"]


def customer_risk_profile(stg_tx: DataFrame, labels: DataFrame) -> DataFrame:
    """Per customer and transaction date: activity, spend, distinct devices and
    merchants, declines, and frauds among the latest labels.

    Grouping by (customer, date) splits a very active customer over its days;
    distinct counts are exact (two-phase distinct aggregation).
    """
    lab = latest_labels(labels).select(F.col("transaction_id").alias("_tid"), "is_fraud")
    tx = stg_tx.join(lab, F.col("transaction_id") == F.col("_tid"), "left")
    return tx.groupBy("customer_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        F.countDistinct("device_id").alias("devices"),
        F.countDistinct("merchant_id").alias("merchants"),
        F.count(F.when(F.col("processor_response_code") != "00", 1)).alias("declines"),
        F.count(F.when(F.col("is_fraud") == 1, 1)).alias("labelled_frauds"))


def label_reversals(labels: DataFrame) -> DataFrame:
    """Transactions whose investigation outcome flipped: first and latest
    decision (by label time, exact duplicates once) when they differ."""
    decided = labels.where(F.col("is_fraud").isNotNull() & F.col("label_time").isNotNull()) \
        .select("transaction_id", "label_time", "is_fraud").distinct()
    per_tx = decided.groupBy("transaction_id").agg(
        F.min(F.struct("label_time", "is_fraud")).alias("_first"),
        F.max(F.struct("label_time", "is_fraud")).alias("_last"),
        F.count(F.lit(1)).alias("decisions"))
    return per_tx.where(F.col("_first.is_fraud") != F.col("_last.is_fraud")).select(
        "transaction_id",
        F.col("_first.is_fraud").alias("first_is_fraud"),
        F.col("_first.label_time").alias("first_label_time"),
        F.col("_last.is_fraud").alias("latest_is_fraud"),
        F.col("_last.label_time").alias("latest_label_time"),
        "decisions")


CUSTOMER_RISK_PROFILE_SQL = f"""
SELECT t.customer_id, t.transaction_date, count(*) AS tx_count,
       CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_amount,
       count(DISTINCT t.device_id) AS devices, count(DISTINCT t.merchant_id) AS merchants,
       count(*) FILTER (WHERE t.processor_response_code <> '00') AS declines,
       count(*) FILTER (WHERE l.is_fraud = 1) AS labelled_frauds
FROM ({_cur(CUSTOMER_RISK_PROFILE_COLUMNS)}) t LEFT JOIN ({_LABELS}) l USING (transaction_id)
GROUP BY ALL"""

LABEL_REVERSALS_SQL = """
WITH d AS (SELECT DISTINCT transaction_id, label_time, is_fraud FROM fraud_labels
           WHERE is_fraud IS NOT NULL AND label_time IS NOT NULL),
r AS (SELECT transaction_id,
             min({'label_time': label_time, 'is_fraud': is_fraud}) AS f,
             max({'label_time': label_time, 'is_fraud': is_fraud}) AS l,
             count(*) AS decisions
      FROM d GROUP BY transaction_id)
SELECT transaction_id, f.is_fraud AS first_is_fraud,
       f.label_time AT TIME ZONE 'UTC' AS first_label_time,
       l.is_fraud AS latest_is_fraud, l.label_time AT TIME ZONE 'UTC' AS latest_label_time,
       decisions
FROM r WHERE f.is_fraud <> l.is_fraud"""
