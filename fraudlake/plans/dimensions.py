"""Conformed dimensions and the first-load entity dimensions.

Conformed dimensions (date, time, channel, payment method, device, location)
are rebuilt from current transactions.  Their surrogate keys follow the
natural order of the members with NULL first, in code-point order (Spark
compares strings by UTF-8 bytes, which is code-point order).

The entity dimensions (customer, account, merchant, IP) are the first-load
shape: one row per current entity stamped valid from 2024-01-01 to
9999-12-31.  Real type-2 history is in ``fraudlake.plans.history``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlake.functions.calendar import is_weekend, sunday_week_of_year
from fraudlake.operators.surrogate import assign_keys, extend_keys, new_keys
from fraudlake.plans.staging import (
    CURRENT_TRANSACTIONS_SQL, STG_ACCOUNTS_SQL, STG_CUSTOMERS_SQL, STG_IP_INTEL_SQL,
    STG_MERCHANTS_SQL, current_transactions_sql)
from fraudlake.sources.keyed import GrowingTable

CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)
FIRST_LOAD_FROM = dt.date(2024, 1, 1)
OPEN_END = dt.date(9999, 12, 31)


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date_key"))
    d = F.col("date_key")
    return days.select(
        d,
        F.dayofmonth(d).alias("day"),
        sunday_week_of_year(d).alias("week"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        F.dayofweek(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """One row per minute of the day; bucket_15min is the quarter of the hour (0-3)."""
    minutes = spark.range(1440)
    hour = (F.col("id") / 60).cast("int")
    minute = (F.col("id") % 60).cast("int")
    return minutes.select(
        F.format_string("%02d:%02d:00", hour, minute).alias("time_key"),
        hour.alias("hour"),
        minute.alias("minute"),
        F.floor(minute / 15).cast("int").alias("bucket_15min"),
    )


def dim_channel(stg_tx: DataFrame) -> DataFrame:
    members = stg_tx.select(F.col("channel").alias("channel_name"))
    return assign_keys(members, ["channel_name"], "channel_key")


def dim_payment_method(stg_tx: DataFrame) -> DataFrame:
    return assign_keys(stg_tx.select("payment_method"), ["payment_method"], "payment_method_key")


def device_members(stg_tx: DataFrame) -> DataFrame:
    return stg_tx.where(F.col("device_id").isNotNull()).select("device_id", "user_agent")


def dim_device(stg_tx: DataFrame) -> DataFrame:
    """Distinct (device, agent) pairs with a device; a NULL agent is a member."""
    return assign_keys(device_members(stg_tx), ["device_id", "user_agent"], "device_key")


def dim_device_incremental(existing: DataFrame, stg_tx: DataFrame) -> DataFrame:
    """The device dimension extended with new pairs; issued keys never change."""
    return extend_keys(existing, device_members(stg_tx), ["device_id", "user_agent"],
                       "device_key")


class DimensionStore:
    """A dimension below ``root`` whose issued keys never change; new members are appended with the next keys."""

    def __init__(self, spark: SparkSession, root: str, key: str, natural_cols: list[str]):
        self.key, self.natural_cols = key, natural_cols
        schema = T.StructType().add(key, "long")
        for column in natural_cols:
            schema.add(column, "string")
        self.table = GrowingTable(spark, root, schema)

    def extend(self, members: DataFrame) -> bool:
        """Add the members that are missing; returns whether there were any."""
        return self.table.append(new_keys(self.read(), members, self.natural_cols, self.key))

    def read(self) -> DataFrame:
        return self.table.read()


def device_dimension(spark: SparkSession, root: str) -> DimensionStore:
    return DimensionStore(spark, root, "device_key", ["device_id", "user_agent"])


def dim_location(stg_tx: DataFrame) -> DataFrame:
    """Distinct customer (country, state, city) with a country, dense keys from 1."""
    members = stg_tx.where(F.col("customer_location_country").isNotNull()).select(
        F.col("customer_location_country").alias("country_code"),
        F.col("customer_location_state").alias("state"),
        F.col("customer_location_city").alias("city"))
    return assign_keys(members, ["country_code", "state", "city"], "location_key")


def _first_load_stamps() -> dict:
    return {
        "effective_from": F.lit(FIRST_LOAD_FROM),
        "effective_to": F.lit(OPEN_END),
        "current_flag": F.lit(True),
    }


def dim_customer(stg_customers: DataFrame) -> DataFrame:
    return stg_customers.select(
        "customer_id", "customer_since", "kyc_status",
        F.col("customer_segment").alias("segment"),
        "income_bracket", "employment_status", "gender",
        F.year("date_of_birth").alias("birth_year"),
    ).withColumns(_first_load_stamps())


def dim_account(stg_accounts: DataFrame) -> DataFrame:
    return stg_accounts.select(
        "account_id", "customer_id", "account_status", "credit_limit", "opening_date",
    ).withColumns(_first_load_stamps())


def dim_merchant(stg_merchants: DataFrame) -> DataFrame:
    return stg_merchants.select(
        "merchant_id",
        F.col("merchant_category_code").alias("category_code"),
        F.col("merchant_registration_country").alias("registration_country"),
        F.col("is_high_risk_merchant").alias("high_risk_flag"),
        F.col("merchant_reputation_score").alias("reputation_score"),
    ).withColumns(_first_load_stamps())


def dim_ip(stg_ip: DataFrame) -> DataFrame:
    return stg_ip.select(
        "ip_address", "is_proxy", "is_tor",
        F.col("ip_risk_score").alias("risk_score"),
    ).withColumns(_first_load_stamps())


def dim_fraud_type(stg_labels: DataFrame) -> DataFrame:
    """Distinct fraud types of the latest labels, NULL included, keyed from 1."""
    return assign_keys(stg_labels.select("fraud_type"), ["fraud_type"], "fraud_type_key")


# ---- reference SQL (DuckDB dialect) ----


DIM_DATE_SQL = """
SELECT d::DATE AS date_key, day(d) AS day, CAST(strftime(d, '%U') AS INTEGER) AS week,
       month(d) AS month, quarter(d) AS quarter, year(d) AS year,
       dayofweek(d) + 1 AS day_of_week, dayofweek(d) IN (0, 6) AS is_weekend
FROM generate_series(DATE '2000-01-01', DATE '2030-12-31', INTERVAL 1 DAY) t(d)"""

def dim_channel_sql(cur: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY channel NULLS FIRST) AS channel_key, channel AS channel_name
FROM (SELECT DISTINCT channel FROM ({cur}))"""


def dim_payment_method_sql(cur: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY payment_method NULLS FIRST) AS payment_method_key, payment_method
FROM (SELECT DISTINCT payment_method FROM ({cur}))"""


def dim_device_sql(cur: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY device_id NULLS FIRST, user_agent NULLS FIRST) AS device_key,
       device_id, user_agent
FROM (SELECT DISTINCT device_id, user_agent FROM ({cur}) WHERE device_id IS NOT NULL)"""


def dim_location_sql(cur: str) -> str:
    return f"""
SELECT dense_rank() OVER (ORDER BY country_code NULLS FIRST, state NULLS FIRST, city NULLS FIRST)
         AS location_key, country_code, state, city
FROM (SELECT DISTINCT customer_location_country AS country_code,
             customer_location_state AS state, customer_location_city AS city
      FROM ({cur}) WHERE customer_location_country IS NOT NULL)"""


# Columns each standalone dimension reads from current transactions.
DIM_CHANNEL_COLUMNS = ["channel"]
DIM_PAYMENT_METHOD_COLUMNS = ["payment_method"]
DIM_DEVICE_COLUMNS = ["device_id", "user_agent"]
DIM_LOCATION_COLUMNS = ["customer_location_country", "customer_location_state",
                        "customer_location_city"]
#: What all dimensions built from transactions read together.
CONFORMED_COLUMNS = [*DIM_CHANNEL_COLUMNS, *DIM_PAYMENT_METHOD_COLUMNS, *DIM_DEVICE_COLUMNS, *DIM_LOCATION_COLUMNS]

DIM_CHANNEL_SQL = dim_channel_sql(current_transactions_sql(DIM_CHANNEL_COLUMNS))
DIM_PAYMENT_METHOD_SQL = dim_payment_method_sql(current_transactions_sql(DIM_PAYMENT_METHOD_COLUMNS))
DIM_DEVICE_SQL = dim_device_sql(current_transactions_sql(DIM_DEVICE_COLUMNS))
DIM_LOCATION_SQL = dim_location_sql(current_transactions_sql(DIM_LOCATION_COLUMNS))

_STAMPS = "DATE '2024-01-01' AS effective_from, DATE '9999-12-31' AS effective_to, TRUE AS current_flag"

DIM_CUSTOMER_SQL = f"""
SELECT customer_id, customer_since, kyc_status, customer_segment AS segment, income_bracket,
       employment_status, gender, CAST(year(date_of_birth) AS INTEGER) AS birth_year, {_STAMPS}
FROM ({STG_CUSTOMERS_SQL})"""

DIM_ACCOUNT_SQL = f"""
SELECT account_id, customer_id, account_status, credit_limit, opening_date, {_STAMPS}
FROM ({STG_ACCOUNTS_SQL})"""

DIM_MERCHANT_SQL = f"""
SELECT merchant_id, merchant_category_code AS category_code,
       merchant_registration_country AS registration_country,
       is_high_risk_merchant AS high_risk_flag, merchant_reputation_score AS reputation_score,
       {_STAMPS}
FROM ({STG_MERCHANTS_SQL})"""

DIM_IP_SQL = f"""
SELECT ip_address, is_proxy, is_tor, ip_risk_score AS risk_score, {_STAMPS}
FROM ({STG_IP_INTEL_SQL})"""
