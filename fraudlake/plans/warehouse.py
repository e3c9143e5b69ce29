"""Whole-warehouse build and its quality suite.

Models are built in dependency order: staging views, then conformed and
first-load dimensions, then the fact.  Staging is published as temporary
views (current transactions over a stored table, as every downstream model
reads some of their columns); dimensions and the fact are published as
versioned tables, so a model that fails leaves its previous version readable.
The quality suite runs on the published models afterwards, and its results
are published like a model.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from collections.abc import Sequence

from fraudlake.operators.incremental import upsert
from fraudlake.operators.quality import Check, run_checks
from fraudlake.plans import dimensions as D
from fraudlake.plans import facts as FA
from fraudlake.plans import staging as S
from fraudlake.session import stored
from fraudlake.sources.lake import VersionedTable

DEFAULT_SUITE = (
    *[Check(m, c, t) for m, c in [
        ("stg_customers", "customer_id"), ("stg_accounts", "account_id"),
        ("stg_merchants", "merchant_id"), ("stg_ip_intel", "ip_address"),
        ("stg_transactions", "transaction_id"), ("fact_transactions", "transaction_id")]
      for t in ("unique", "not_null")],
    Check("stg_accounts", "customer_id", "not_null"),
    Check("fact_transactions", "amount", "not_null"),
    Check("fact_transactions", "date_key", "not_null"),
    Check("fact_transactions", "customer_id", "not_null"),
    # a documented key column the fact does not carry: reported as an error
    Check("fact_transactions", "customer_key", "not_null"),
)

STAMPS = ("effective_from", "effective_to", "current_flag")
#: The checks that the models declare for themselves.
DECLARED_SUITE = (
    *[Check(m, c, t) for m, c in [
        ("stg_customers", "customer_id"), ("stg_accounts", "account_id"), ("stg_merchants", "merchant_id"),
        ("stg_ip_intel", "ip_address"), ("stg_transactions", "transaction_id"), ("dim_date", "date_key"),
        ("dim_time", "time_key"), ("dim_channel", "channel_key"), ("dim_channel", "channel_name"),
        ("dim_payment_method", "payment_method_key"), ("dim_payment_method", "payment_method"),
        ("dim_location", "location_key"), ("fact_transactions", "transaction_id")]
      for t in ("unique", "not_null")],
    *[Check(m, c, "not_null") for m, columns in [
        ("stg_accounts", ("customer_id",)), ("dim_customer", ("customer_id", *STAMPS)),
        ("dim_account", ("account_id", *STAMPS)), ("dim_merchant", ("merchant_id", *STAMPS)),
        ("dim_ip", ("ip_address", *STAMPS)),
        ("fact_transactions", ("date_key", "time_key", "customer_key", "account_key", "merchant_key", "channel_key",
                               "location_key", "payment_method_key", "amount", "ingestion_ts", "last_updated_ts"))]
      for c in columns],
)
#: Where a warehouse keeps the results of its checks.
QUALITY_TABLE = "quality_results"


def staging_models(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "stg_transactions": S.stg_transactions(sources["transactions"]),
        "stg_customers": S.stg_customers(sources["customer_profiles"]),
        "stg_accounts": S.stg_accounts(sources["customer_accounts"]),
        "stg_merchants": S.stg_merchants(sources["merchant_profiles"]),
        "stg_ip_intel": S.stg_ip_intel(sources["ip_intelligence"]),
        "stg_fraud_labels": S.stg_fraud_labels(sources["fraud_labels"]),
    }


def quality_suite(spark: SparkSession, sources: dict[str, DataFrame],
                  run_ts: dt.datetime) -> DataFrame:
    """Build the checked models (lazily) and run the default suite."""
    models = staging_models(sources)
    stg_tx = models["stg_transactions"].transform(stored)
    models["stg_transactions"] = stg_tx
    dims = FA.build_dimensions(spark, stg_tx, models["stg_customers"],
                               models["stg_accounts"], models["stg_merchants"])
    models["fact_transactions"] = FA.fact_transactions(stg_tx, dims, run_ts)
    return run_checks(spark, models, DEFAULT_SUITE)


def materialize(spark: SparkSession, df: DataFrame, name: str, kind: str, root: str,
                key: Sequence[str] = (), partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Publish a model as a ``view`` (lazy temporary view), a rebuilt ``table``
    (new version of a versioned table) or an ``incremental`` table (keyed upsert
    of ``df`` into the current version).  Returns the published model."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    table = VersionedTable(spark, os.path.join(root, name), partition_by)
    if kind == "incremental" and table.exists():
        df = upsert(table.read(), df, list(key)).transform(stored)
    elif kind not in ("table", "incremental"):
        raise ValueError(f"unknown materialization: {kind}")
    table.publish(df)
    return table.read()


BUILD_SCHEMA = T.StructType([T.StructField("model_name", T.StringType()),
                             T.StructField("rows", T.LongType())])


def build_warehouse(spark: SparkSession, sources: dict[str, DataFrame], warehouse_root: str,
                    run_ts: dt.datetime, suite: Sequence[Check] = DEFAULT_SUITE) -> tuple[DataFrame, DataFrame]:
    """Build and publish every model; returns (rows per model, quality results).

    The results are published beside the models, as the table ``QUALITY_TABLE``.
    """
    counts: list[tuple[str, int]] = []
    published: dict[str, DataFrame] = {}

    S.write_quarantine(sources["transactions"],
                       os.path.join(warehouse_root, "stg_transactions_quarantine"))
    for name, df in staging_models(sources).items():
        if name == "stg_transactions":  # every later model reads some of its columns
            df = materialize(spark, df, name, "table", warehouse_root)
        published[name] = materialize(spark, df, name, "view", warehouse_root)
        counts.append((name, published[name].count()))

    def publish(name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        published[name] = materialize(spark, df, name, "table", warehouse_root, partition_by=partition_by)
        counts.append((name, published[name].count()))

    stg_tx = published["stg_transactions"]
    publish("dim_date", D.dim_date(spark))
    publish("dim_time", D.dim_time(spark))
    publish("dim_channel", D.dim_channel(stg_tx))
    publish("dim_payment_method", D.dim_payment_method(stg_tx))
    publish("dim_device", D.dim_device(stg_tx))
    publish("dim_location", D.dim_location(stg_tx))
    publish("dim_customer", D.dim_customer(published["stg_customers"]))
    publish("dim_account", D.dim_account(published["stg_accounts"]))
    publish("dim_merchant", D.dim_merchant(published["stg_merchants"]))
    publish("dim_ip", D.dim_ip(published["stg_ip_intel"]))
    dims = FA.Dimensions(**{k: published[f"dim_{n}"] for k, n in [
        ("date", "date"), ("time", "time"), ("channel", "channel"),
        ("payment_method", "payment_method"), ("device", "device"), ("location", "location"),
        ("customer", "customer"), ("account", "account"), ("merchant", "merchant")]})
    publish("fact_transactions", FA.fact_transactions(stg_tx, dims, run_ts), ("date_key",))
    quality = materialize(spark, run_checks(spark, published, suite), QUALITY_TABLE, "table", warehouse_root)
    return spark.createDataFrame(counts, BUILD_SCHEMA), quality


# ---- reference SQL (DuckDB dialect) ----

def _check_sql(model_sql: str, model: str, column: str, test: str) -> str:
    if test == "unique":
        fail = (f"(SELECT count(*) FROM (SELECT {column} FROM ({model_sql}) WHERE {column} "
                f"IS NOT NULL GROUP BY {column} HAVING count(*) > 1))")
    else:
        fail = f"(SELECT count(*) FROM ({model_sql}) WHERE {column} IS NULL)"
    return (f"SELECT '{model}' AS model, '{column}' AS column_name, '{test}' AS test, "
            f"CASE WHEN {fail} = 0 THEN 'pass' ELSE 'fail' END AS status, {fail} AS failures")


_MODEL_SQL = {
    "stg_customers": S.STG_CUSTOMERS_SQL, "stg_accounts": S.STG_ACCOUNTS_SQL,
    "stg_merchants": S.STG_MERCHANTS_SQL, "stg_ip_intel": S.STG_IP_INTEL_SQL,
    "stg_transactions": S.STG_TRANSACTIONS_SQL, "fact_transactions": FA.FACT_TRANSACTIONS_SQL,
}

DATA_QUALITY_SUITE_SQL = "\nUNION ALL\n".join(
    [_check_sql(_MODEL_SQL[c.model], c.model, c.column, c.test)
     for c in DEFAULT_SUITE if c.column != "customer_key"]
    + ["SELECT 'fact_transactions', 'customer_key', 'not_null', 'error', CAST(NULL AS BIGINT)"])

_DECLARED_SQL = _MODEL_SQL | {
    "dim_date": D.DIM_DATE_SQL, "dim_time": "SELECT range AS time_key FROM range(1440)",
    "dim_channel": D.DIM_CHANNEL_SQL, "dim_payment_method": D.DIM_PAYMENT_METHOD_SQL, "dim_location": D.DIM_LOCATION_SQL,
    "dim_customer": D.DIM_CUSTOMER_SQL, "dim_account": D.DIM_ACCOUNT_SQL, "dim_merchant": D.DIM_MERCHANT_SQL,
    "dim_ip": D.DIM_IP_SQL}
#: Declared columns that the fact does not carry.
_ABSENT = ("customer_key", "account_key", "merchant_key", "last_updated_ts")
DECLARED_CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c.model}' AS model, '{c.column}' AS column_name, '{c.test}' AS test, 'error' AS status, NULL::BIGINT AS failures"
    if c.column in _ABSENT else _check_sql(_DECLARED_SQL[c.model], c.model, c.column, c.test) for c in DECLARED_SUITE)

WAREHOUSE_BUILD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS model_name, count(*) AS rows FROM ({sql})" for name, sql in [
        ("stg_transactions", S.STG_TRANSACTIONS_SQL), ("stg_customers", S.STG_CUSTOMERS_SQL),
        ("stg_accounts", S.STG_ACCOUNTS_SQL), ("stg_merchants", S.STG_MERCHANTS_SQL),
        ("stg_ip_intel", S.STG_IP_INTEL_SQL), ("stg_fraud_labels", S.STG_FRAUD_LABELS_SQL),
        ("dim_date", D.DIM_DATE_SQL),
        ("dim_time", "SELECT * FROM range(1440)"),
        ("dim_channel", D.dim_channel_sql(S.CURRENT_TRANSACTIONS_SQL)),
        ("dim_payment_method", D.dim_payment_method_sql(S.CURRENT_TRANSACTIONS_SQL)),
        ("dim_device", D.dim_device_sql(S.CURRENT_TRANSACTIONS_SQL)),
        ("dim_location", D.dim_location_sql(S.CURRENT_TRANSACTIONS_SQL)),
        ("dim_customer", D.DIM_CUSTOMER_SQL), ("dim_account", D.DIM_ACCOUNT_SQL),
        ("dim_merchant", D.DIM_MERCHANT_SQL), ("dim_ip", D.DIM_IP_SQL),
        ("fact_transactions", FA.FACT_TRANSACTIONS_SQL)])
