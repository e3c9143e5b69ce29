"""Business summaries over the star schema and the delivery log.

Rows are grouped by their finest keys before they meet a dimension, so a customer
or merchant with a large share of all rows enters a join with few of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.functions.timestamps import parse_event_timestamp
from fraudlake.operators.windows import DAY_US
from fraudlake.plans import staging as S

SPEND_SUMMARY_COLUMNS = ["transaction_date", "customer_id", "merchant_id", "amount"]
RESTATEMENT_COLUMNS = ["transaction_timestamp", "transaction_date", "amount"]
COMPROMISED_MERCHANT_COLUMNS = ["customer_id", "merchant_id"]
#: Days from the start of a day to the moment its figures are reported.
CLOSED_AFTER_DAYS = 2
#: How long before a victim's first fraud a payment may have leaked the card.
EXPOSURE_US = 30 * DAY_US


def spend_summary_cube(stg_tx: DataFrame, dim_customer: DataFrame, dim_merchant: DataFrame) -> DataFrame:
    """Transactions, spend and active customers by month, segment and category, with every subtotal.

    ``all_*`` tells a total from a group whose value is NULL (an unknown customer or merchant).
    """
    sums = [F.sum("n").alias("n"), F.sum("amount").cast("decimal(28,2)").alias("amount")]
    customers = dim_customer.select("customer_id", "segment")
    merchants = dim_merchant.select("merchant_id", "category_code")
    active = stg_tx.withColumns({"month": F.trunc("transaction_date", "month"), "n": F.lit(1)}) \
        .groupBy("month", "customer_id", "merchant_id").agg(*sums) \
        .join(merchants, "merchant_id", "left").groupBy("month", "customer_id", "category_code").agg(*sums) \
        .join(customers, "customer_id", "left")
    return active.cube("month", "segment", "category_code").agg(
        F.grouping("month").cast("boolean").alias("all_months"),
        F.grouping("segment").cast("boolean").alias("all_segments"),
        F.grouping("category_code").cast("boolean").alias("all_categories"),
        F.sum("n").alias("tx_count"), F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        F.count_distinct("customer_id").alias("active_customers")) \
        .where("tx_count > 0")  # without transactions, the grand total would be a row of nothing


def daily_spend_restatements(transactions: DataFrame) -> DataFrame:
    """Each day's count and spend as reported at its close, and as they stand after all deliveries."""
    versions = S.transaction_versions(transactions, RESTATEMENT_COLUMNS) \
        .where(parse_event_timestamp(F.col("transaction_timestamp")).isNotNull())
    close = F.date_add("transaction_date", CLOSED_AFTER_DAYS).cast("timestamp")
    closed = (F.col("ingestion_timestamp") < close) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= close))
    final = F.col("replaced_at").isNull()

    def total(state):
        return F.coalesce(F.sum(F.when(state, F.col("amount"))), F.lit(0)).cast("decimal(28,2)")

    return versions.where(closed | final).groupBy("transaction_date").agg(
        F.count(F.when(closed, 1)).alias("closed_count"), total(closed).alias("closed_amount"),
        F.count(F.when(final, 1)).alias("final_count"), total(final).alias("final_amount")) \
        .withColumn("restated_amount", (F.col("final_amount") - F.col("closed_amount")).cast("decimal(28,2)"))


def compromised_merchants(stg_tx: DataFrame, labels: DataFrame) -> DataFrame:
    """Per merchant, how many of its customers paid there shortly before their first fraud."""
    frauds = S.latest_labels(labels.select("transaction_id", "label_time", "is_fraud")).where("is_fraud = 1")
    tx = stg_tx.select("transaction_id", "customer_id", "merchant_id", F.unix_micros("transaction_timestamp").alias("t"))
    victims = tx.join(frauds, "transaction_id", "left_semi").groupBy("customer_id").agg(F.min("t").alias("first_fraud"))
    exposed = (F.col("t") >= F.col("first_fraud") - EXPOSURE_US) & (F.col("t") < F.col("first_fraud"))
    per_customer = tx.join(victims, "customer_id", "left").groupBy("merchant_id", "customer_id") \
        .agg(F.max(F.coalesce(exposed, F.lit(False)).cast("long")).alias("victim"))
    return per_customer.groupBy("merchant_id").agg(
        F.count("customer_id").alias("customers"), F.sum("victim").alias("victims")) \
        .withColumn("victim_share", F.col("victims") / F.col("customers"))


# ---- reference SQL (DuckDB dialect) ----

SPEND_SUMMARY_CUBE_SQL = f"""
SELECT date_trunc('month', t.transaction_date)::DATE AS month, c.customer_segment AS segment,
       m.merchant_category_code AS category_code,
       grouping(date_trunc('month', t.transaction_date)::DATE) = 1 AS all_months,
       grouping(c.customer_segment) = 1 AS all_segments,
       grouping(m.merchant_category_code) = 1 AS all_categories,
       count(*) AS tx_count, CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_amount,
       count(DISTINCT t.customer_id) AS active_customers
FROM ({S.current_transactions_sql(SPEND_SUMMARY_COLUMNS)}) t
LEFT JOIN ({S.STG_CUSTOMERS_SQL}) c USING (customer_id) LEFT JOIN ({S.STG_MERCHANTS_SQL}) m USING (merchant_id)
GROUP BY CUBE (date_trunc('month', t.transaction_date)::DATE, c.customer_segment, m.merchant_category_code)"""

# each day's state at its close is looked up among the deliveries before it
DAILY_SPEND_RESTATEMENTS_SQL = f"""
WITH d AS (SELECT transaction_id, transaction_date, amount, ingestion_timestamp AT TIME ZONE 'UTC' AS arrived,
                  ({S.parse_ts_sql('transaction_timestamp')}) IS NOT NULL AS readable,
                  {{'a': ingestion_timestamp, 't': coalesce(transaction_timestamp, ''), 'd': transaction_date, 'b': coalesce(amount, -1e12)}} AS rank
           FROM transactions WHERE ingestion_timestamp IS NOT NULL),
days AS (SELECT DISTINCT transaction_id, transaction_date AS day FROM d),
closed AS (SELECT day, arg_max(d.transaction_date, rank) AS dated, arg_max({{'v': amount}}, rank).v AS amount,
                  arg_max(readable, rank) AS readable
           FROM days JOIN d USING (transaction_id) WHERE arrived < day + INTERVAL 2 DAY GROUP BY transaction_id, day),
c AS (SELECT day, count(*) AS n, coalesce(sum(amount), 0) AS amount FROM closed WHERE readable AND dated = day GROUP BY day),
f AS (SELECT transaction_date AS day, count(*) AS n, coalesce(sum(amount), 0) AS amount
      FROM ({S.current_transactions_sql(RESTATEMENT_COLUMNS)}) GROUP BY transaction_date)
SELECT day AS transaction_date, coalesce(c.n, 0) AS closed_count, coalesce(c.amount, 0) AS closed_amount,
       coalesce(f.n, 0) AS final_count, coalesce(f.amount, 0) AS final_amount,
       coalesce(f.amount, 0) - coalesce(c.amount, 0) AS restated_amount
FROM c FULL JOIN f USING (day)"""

COMPROMISED_MERCHANTS_SQL = f"""
WITH t AS ({S.current_transactions_sql(COMPROMISED_MERCHANT_COLUMNS)}),
v AS (SELECT customer_id, min(transaction_timestamp) AS f FROM t
      WHERE transaction_id IN (SELECT transaction_id FROM ({S.LATEST_LABELS_SQL}) WHERE is_fraud = 1) GROUP BY customer_id)
SELECT merchant_id, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (WHERE transaction_timestamp < f
             AND transaction_timestamp >= f - INTERVAL 30 DAY) AS victims,
       victims / customers AS victim_share
FROM t LEFT JOIN v USING (customer_id) GROUP BY merchant_id"""
