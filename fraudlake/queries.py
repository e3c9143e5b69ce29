"""Ready-to-run jobs over a data folder.

Each function takes a ``SparkSession`` and the folder holding the source
tables (``<table>.parquet``) and returns the job's result as a lazy
``DataFrame``.  Jobs that keep state (watermarks, stage tables, snapshots)
work in a fresh folder under the session's checkpoint directory.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.functions.timestamps import as_utc, instant
from fraudlake.functions.transforms import with_conv_rate_transforms
from fraudlake.operators import incremental as I
from fraudlake.plans import dimensions as D
from fraudlake.plans import facts
from fraudlake.plans import features as FE
from fraudlake.plans import households as HH
from fraudlake.plans import ingest as IN
from fraudlake.plans import network, reports, skew
from fraudlake.plans import staging as S
from fraudlake.plans import summaries
from fraudlake.plans import warehouse as WH
from fraudlake.plans.feature_registry import REGISTRY, FeatureStore
from fraudlake.session import checkpoint_root, scratch_dir, stored, use_utc
from fraudlake.sources import lake
from fraudlake.sources.schemas import CURSORS
from fraudlake.sources.tables import read_table

RUN_TS = dt.datetime(2024, 5, 1, 0, 0, 0)


def _tx(spark: SparkSession, root: str) -> DataFrame:
    return read_table(use_utc(spark), root, "transactions")


def _stg_tx(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """Current transactions; ``columns`` limits what is read and carried."""
    return S.stg_transactions(_tx(spark, root), columns)


def _materialized_stg_tx(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """Current transactions, computed once when several steps reuse them."""
    return _stg_tx(spark, root, columns).transform(stored)


# ---- staging -------------------------------------------------------------

def transactions_latest(spark: SparkSession, root: str) -> DataFrame:
    return S.transactions_latest(_tx(spark, root))


def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    return S.stg_customers(read_table(use_utc(spark), root, "customer_profiles"))


def stg_accounts(spark: SparkSession, root: str) -> DataFrame:
    return S.stg_accounts(read_table(use_utc(spark), root, "customer_accounts"))


def stg_merchants(spark: SparkSession, root: str) -> DataFrame:
    return S.stg_merchants(read_table(use_utc(spark), root, "merchant_profiles"))


def stg_ip_intel(spark: SparkSession, root: str) -> DataFrame:
    return S.stg_ip_intel(read_table(use_utc(spark), root, "ip_intelligence"))


def stg_fraud_labels(spark: SparkSession, root: str) -> DataFrame:
    return S.stg_fraud_labels(read_table(use_utc(spark), root, "fraud_labels"))


def fact_input(spark: SparkSession, root: str) -> DataFrame:
    return facts.fact_input(_stg_tx(spark, root))


# ---- dimensions ----------------------------------------------------------

def dim_channel(spark: SparkSession, root: str) -> DataFrame:
    return D.dim_channel(_stg_tx(spark, root, D.DIM_CHANNEL_COLUMNS))


def dim_payment_method(spark: SparkSession, root: str) -> DataFrame:
    return D.dim_payment_method(_stg_tx(spark, root, D.DIM_PAYMENT_METHOD_COLUMNS))


def dim_device(spark: SparkSession, root: str) -> DataFrame:
    return D.dim_device(_stg_tx(spark, root, D.DIM_DEVICE_COLUMNS))


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    return D.dim_location(_stg_tx(spark, root, D.DIM_LOCATION_COLUMNS))


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return D.dim_customer(stg_customers(spark, root))


def dim_account(spark: SparkSession, root: str) -> DataFrame:
    return D.dim_account(stg_accounts(spark, root))


def dim_merchant(spark: SparkSession, root: str) -> DataFrame:
    return D.dim_merchant(stg_merchants(spark, root))


def dim_ip(spark: SparkSession, root: str) -> DataFrame:
    return D.dim_ip(stg_ip_intel(spark, root))


# ---- fact ----------------------------------------------------------------

def _dimensions(spark: SparkSession, root: str, stg_tx: DataFrame) -> facts.Dimensions:
    return facts.build_dimensions(spark, stg_tx, stg_customers(spark, root),
                                  stg_accounts(spark, root), stg_merchants(spark, root))


def _published_fact(spark: SparkSession, fact: DataFrame) -> DataFrame:
    """Write the fact partitioned by date_key and read it back."""
    path = os.path.join(scratch_dir(spark, "fact"), "fact_transactions")
    facts.write_fact(fact, path)
    return facts.read_fact(spark, path)


# ---- reports -------------------------------------------------------------

def weekend_channel_spend(spark: SparkSession, root: str) -> DataFrame:
    stg_tx = _stg_tx(spark, root, reports.WEEKEND_CHANNEL_SPEND_COLUMNS)
    return reports.weekend_channel_spend(stg_tx, D.dim_date(spark), D.dim_channel(stg_tx))


def orphan_reference_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.orphan_reference_report(
        _stg_tx(spark, root, reports.ORPHAN_REFERENCE_REPORT_COLUMNS), stg_customers(spark, root), stg_accounts(spark, root),
        stg_merchants(spark, root))


def raw_delivery_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.raw_delivery_profile(_tx(spark, root))


def label_latency(spark: SparkSession, root: str) -> DataFrame:
    return reports.label_latency(_stg_tx(spark, root, reports.LABEL_LATENCY_COLUMNS), read_table(spark, root, "fraud_labels"))


def fraud_rate_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return reports.fraud_rate_by_channel(_stg_tx(spark, root, reports.FRAUD_RATE_BY_CHANNEL_COLUMNS),
                                         read_table(spark, root, "fraud_labels"))


def fraud_loss_recovery(spark: SparkSession, root: str) -> DataFrame:
    return reports.fraud_loss_recovery(read_table(use_utc(spark), root, "fraud_labels"))


def refund_chain(spark: SparkSession, root: str) -> DataFrame:
    return reports.refund_chain(_stg_tx(spark, root, reports.REFUND_CHAIN_COLUMNS))


def proxy_tor_exposure(spark: SparkSession, root: str) -> DataFrame:
    return reports.proxy_tor_exposure(_stg_tx(spark, root, reports.PROXY_TOR_EXPOSURE_COLUMNS), stg_ip_intel(spark, root))


def account_credit_utilization(spark: SparkSession, root: str) -> DataFrame:
    return reports.account_credit_utilization(stg_accounts(spark, root))


def shared_device_customers(spark: SparkSession, root: str) -> DataFrame:
    return reports.shared_device_customers(
        _stg_tx(spark, root, reports.SHARED_DEVICE_CUSTOMERS_COLUMNS))


def merchant_daily_declines(spark: SparkSession, root: str) -> DataFrame:
    return reports.merchant_daily_declines(
        _stg_tx(spark, root, reports.MERCHANT_DAILY_DECLINES_COLUMNS))


def amount_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.amount_quantiles_by_category(
        _stg_tx(spark, root, reports.AMOUNT_QUANTILES_BY_CATEGORY_COLUMNS))


def daily_active_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_active_customers_approx(
        _stg_tx(spark, root, reports.DAILY_ACTIVE_CUSTOMERS_APPROX_COLUMNS))


def fact_with_ip(spark: SparkSession, root: str) -> DataFrame:
    return reports.fact_with_ip(_stg_tx(spark, root, reports.FACT_WITH_IP_COLUMNS), stg_ip_intel(spark, root))


def fact_with_labels(spark: SparkSession, root: str) -> DataFrame:
    return reports.fact_with_labels(_stg_tx(spark, root, reports.FACT_WITH_LABELS_COLUMNS), stg_fraud_labels(spark, root))


# ---- history ---------------------------------------------------------------


# ---- risk metrics ----------------------------------------------------------


# ---- incremental extraction and quality ------------------------------------

CHANGED_SINCE = dt.datetime(2024, 3, 1)
PREVIOUS_WATERMARK = dt.datetime(2024, 4, 15)
TARGET_CUTOFF = dt.datetime(2024, 3, 1)


def changed_rows_extract(spark: SparkSession, root: str) -> DataFrame:
    return I.changed_since(_tx(spark, root), CURSORS["transactions"], CHANGED_SINCE)


def high_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Next watermark of every source table after a batch cut at the previous one.

    The previous watermark is stored in a fresh control table; each table's
    batch is landed, and its watermark is advanced (from the landed rows) only
    after landing succeeds.
    """
    lake_root = scratch_dir(spark, "watermarks")
    marks = lake.WatermarkStore(spark, os.path.join(lake_root, "watermarks"))
    rows = []
    for table in CURSORS:
        marks.commit(table, PREVIOUS_WATERMARK)
        n, mark = IN.ingest_table(spark, read_table(use_utc(spark), root, table), table,
                                  lake_root, INGEST_RUN_DATE)
        rows.append((table, n, as_utc(mark)))
    return spark.createDataFrame(rows, "table_name string, batch_rows long, "
                                       "new_watermark timestamp")


def account_state_as_of(spark: SparkSession, root: str,
                        as_of: dt.datetime = dt.datetime(2024, 3, 15)) -> DataFrame:
    accounts = read_table(use_utc(spark), root, "customer_accounts")
    known = accounts.where(F.col("last_account_update") <= instant(as_of))
    return S.stg_accounts(known)


# ---- feature retrieval -----------------------------------------------------

BATCH_AS_OF = dt.datetime(2024, 4, 30, 12, 0, 0)
LABEL_CUTOFF = dt.datetime(2024, 5, 1, 0, 0, 0)


def _driver_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(use_utc(spark), root, "driver_hourly_stats")


def _spine(spark: SparkSession, root: str) -> DataFrame:
    return read_table(use_utc(spark), root, "driver_entity_rows")


def driver_stats_dedup(spark: SparkSession, root: str) -> DataFrame:
    return FE.dedup_view(_driver_rows(spark, root), FE.DRIVER_HOURLY_STATS)


def driver_asof_join(spark: SparkSession, root: str) -> DataFrame:
    return FE.historical_features(_spine(spark, root), _driver_rows(spark, root),
                                  FE.DRIVER_HOURLY_STATS)


def historical_features_v2(spark: SparkSession, root: str) -> DataFrame:
    return REGISTRY.training_set(_spine(spark, root), {"driver_hourly_stats": _driver_rows(spark, root)},
                                 "driver_activity_v2")


def feature_service_v1(spark: SparkSession, root: str) -> DataFrame:
    return REGISTRY.training_set(_spine(spark, root), {"driver_hourly_stats": _driver_rows(spark, root)},
                                 "driver_activity_v1")


def on_demand_conv_rate(spark: SparkSession, root: str) -> DataFrame:
    return historical_features_v2(spark, root).select(
        "driver_id", "event_timestamp", "conv_rate_plus_val1", "conv_rate_plus_val2")


def batch_scoring_features(spark: SparkSession, root: str) -> DataFrame:
    return FE.batch_scoring_features(_spine(spark, root), _driver_rows(spark, root),
                                     FE.DRIVER_HOURLY_STATS, BATCH_AS_OF)


def fraud_training_set(spark: SparkSession, root: str) -> DataFrame:
    return FE.fraud_training_set(_stg_tx(spark, root, FE.TRAINING_SET_COLUMNS), read_table(spark, root, "fraud_labels"),
                                 LABEL_CUTOFF)


MATERIALIZE_ENDS = (dt.datetime(2024, 3, 1, 0, 0, 0), dt.datetime(2024, 4, 30, 23, 0, 0))
SERVE_RUN_TS = dt.datetime(2024, 5, 1, 8, 0, 0)


def _materialized_store(spark: SparkSession, root: str) -> FE.SnapshotStore:
    store = FE.SnapshotStore(spark, scratch_dir(spark, "feature-store"))
    rows = _driver_rows(spark, root)
    for end in MATERIALIZE_ENDS:
        store.materialize(rows, end)
    return store


def materialize_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return _materialized_store(spark, root).snapshot()


def _entity_requests(spark: SparkSession, root: str) -> DataFrame:
    return _spine(spark, root).select("driver_id", "val_to_add", "val_to_add_2")


def online_lookup(spark: SparkSession, root: str) -> DataFrame:
    snap = materialize_snapshot(spark, root)
    out = FE.lookup_features(snap, _entity_requests(spark, root), ["driver_id"],
                             list(FE.DRIVER_HOURLY_STATS.features))
    return with_conv_rate_transforms(out)


def push_features(spark: SparkSession, root: str) -> DataFrame:
    store = _materialized_store(spark, root)
    store.push(read_table(spark, root, "driver_stats_push"), to="both", batch_id="push-1")
    return store.snapshot()


def feature_service_v3_lookup(spark: SparkSession, root: str) -> DataFrame:
    snap = push_features(spark, root)
    out = FE.lookup_features(snap, _entity_requests(spark, root), ["driver_id"],
                             list(FE.DRIVER_HOURLY_STATS.features))
    return with_conv_rate_transforms(out)


def feature_service_v3_training(spark: SparkSession, root: str) -> DataFrame:
    """Training rows of the service whose view takes pushed rows, with its pandas transform."""
    store = FeatureStore(spark, scratch_dir(use_utc(spark), "feature-store"), REGISTRY)
    view = "driver_hourly_stats_fresh"
    store.push(view, read_table(spark, root, "driver_stats_push"), to="offline", batch_id="push-1")
    return store.training_set(_spine(spark, root), {view: _driver_rows(spark, root)}, "driver_activity_v3")


def serve_features_by_reference(spark: SparkSession, root: str) -> DataFrame:
    """Materialize all four views and serve features of several by reference, for every driver and transaction."""
    store = FeatureStore(spark, scratch_dir(use_utc(spark), "feature-store"), REGISTRY)
    drivers, labels = _driver_rows(spark, root), read_table(spark, root, "fraud_labels")
    history = {"driver_hourly_stats": drivers, "driver_hourly_stats_fresh": drivers,
               "transaction_features": _stg_tx(spark, root, FE.TRAINING_SET_COLUMNS)
               .withColumn("amount", F.col("amount").cast("double")), "fraud_labels": labels}
    for end in MATERIALIZE_ENDS:
        store.materialize(history, end)
    store.push("driver_hourly_stats_fresh", read_table(spark, root, "driver_stats_push"), batch_id="push-1")

    def served(entity: str, ids: DataFrame, *references: str) -> DataFrame:
        return store.serve(ids.distinct(), references, full_names=True) \
            .withColumnRenamed(ids.columns[0], "entity_id").withColumn("entity", F.lit(entity))

    by_driver = served("driver", _spine(spark, root).select("driver_id"), "driver_hourly_stats:conv_rate",
                       "driver_hourly_stats_fresh:conv_rate")
    by_transaction = served("transaction", _tx(spark, root).select("transaction_id").union(labels.select("transaction_id")),
                            "transaction_features", "fraud_labels:is_fraud")
    return by_driver.unionByName(by_transaction, allowMissingColumns=True).select(
        "entity", "entity_id", "driver_hourly_stats__conv_rate", "driver_hourly_stats_fresh__conv_rate",
        "transaction_features__amount", "transaction_features__channel", "fraud_labels__is_fraud")


def log_served_features(spark: SparkSession, root: str) -> DataFrame:
    snap = materialize_snapshot(spark, root)
    served = with_conv_rate_transforms(FE.lookup_features(
        snap, _entity_requests(spark, root), ["driver_id"], ["conv_rate"]))
    log_path = scratch_dir(spark, "served-log")
    FE.log_served(served, log_path, "driver_activity_v1", SERVE_RUN_TS)
    return FE.read_served_log(spark, log_path).select(
        "driver_id", "val_to_add", "val_to_add_2", "conv_rate", "conv_rate_plus_val1",
        "conv_rate_plus_val2", "service_name", "request_ts", "log_date")


def training_serving_skew(spark: SparkSession, root: str) -> DataFrame:
    """Logged features of the first driver service against training rows that know the pushed values."""
    store = FeatureStore(spark, scratch_dir(use_utc(spark), "feature-store"), REGISTRY)
    view, names = "driver_hourly_stats_fresh", ["conv_rate", "conv_rate_plus_val1", "conv_rate_plus_val2"]
    store.push(view, read_table(spark, root, "driver_stats_push"), to="offline", batch_id="push-1")
    served = log_served_features(spark, root).select("driver_id", "val_to_add", "val_to_add_2", "request_ts", *names)
    return skew.feature_skew(skew.with_training_values(
        served, store, {view: _driver_rows(spark, root)}, [f"{view}:conv_rate", "transformed_conv_rate_fresh"], names), names)


# ---- ingestion ---------------------------------------------------------------

INGEST_RUN_DATE = dt.date(2024, 4, 30)


def hourly_ingest(spark: SparkSession, root: str) -> DataFrame:
    """First hourly run into an empty lake: every table is fully extracted."""
    lake = scratch_dir(spark, "lake")
    sources = {t: read_table(use_utc(spark), root, t) for t in CURSORS}
    return IN.hourly_ingest(spark, sources, lake, INGEST_RUN_DATE)


def land_raw_batch(spark: SparkSession, root: str) -> DataFrame:
    """Land all delivered transactions as one batch (twice: the retry replaces it)."""
    raw = scratch_dir(spark, "raw")
    batch = I.changed_since(_tx(spark, root), CURSORS["transactions"], None)
    for _ in range(2):
        lake.land_raw(batch, raw, "transactions", INGEST_RUN_DATE, "batch-0001")
    return lake.read_raw(spark, raw, "transactions", INGEST_RUN_DATE)


# ---- warehouse, quality, households, models ----------------------------------

WAREHOUSE_TABLES = ("transactions", "customer_profiles", "customer_accounts",
                    "merchant_profiles", "ip_intelligence", "fraud_labels")
MODEL_CUTOFF = dt.datetime(2024, 4, 1)


def _sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(use_utc(spark), root, t) for t in WAREHOUSE_TABLES}


def data_quality_suite(spark: SparkSession, root: str) -> DataFrame:
    return WH.quality_suite(spark, _sources(spark, root), RUN_TS)


def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    return WH.build_warehouse(spark, _sources(spark, root), scratch_dir(spark, "warehouse"), RUN_TS)[0]


def declared_checks_report(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse with all checks its models declare, and read their stored results."""
    return WH.build_warehouse(spark, _sources(spark, root), scratch_dir(spark, "warehouse"), RUN_TS, WH.DECLARED_SUITE)[1]


def joint_account_households(spark: SparkSession, root: str) -> DataFrame:
    return HH.joint_account_households(stg_accounts(spark, root))


# ---- added jobs --------------------------------------------------------------

def quarantined_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Latest deliveries held out of staging (unreadable event time), with the reason."""
    return S.quarantined_transactions(_tx(spark, root))


def customer_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and day: activity, spend, devices, merchants, declines, frauds."""
    return reports.customer_risk_profile(
        _stg_tx(spark, root, reports.CUSTOMER_RISK_PROFILE_COLUMNS),
        read_table(spark, root, "fraud_labels"))


def label_reversals(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose fraud decision flipped between first and latest label."""
    return reports.label_reversals(read_table(use_utc(spark), root, "fraud_labels"))


def spend_summary_cube(spark: SparkSession, root: str) -> DataFrame:
    """Monthly spend by customer segment and merchant category, with every subtotal."""
    return summaries.spend_summary_cube(_stg_tx(spark, root, summaries.SPEND_SUMMARY_COLUMNS),
                                        dim_customer(spark, root), dim_merchant(spark, root))


def daily_spend_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How far late and corrected deliveries moved each day's reported figures."""
    return summaries.daily_spend_restatements(_tx(spark, root))


def compromised_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Merchants by how many fraud victims had paid there shortly before their first fraud."""
    return summaries.compromised_merchants(_stg_tx(spark, root, summaries.COMPROMISED_MERCHANT_COLUMNS),
                                           read_table(spark, root, "fraud_labels"))


def fraud_network_risk(spark: SparkSession, root: str) -> DataFrame:
    """Customers by how closely shared devices and addresses tie them to known fraud."""
    return network.fraud_network_risk(_stg_tx(spark, root, network.NETWORK_COLUMNS), read_table(spark, root, "fraud_labels"))


BACKTEST_MONTHS = (dt.date(2024, 2, 1), dt.date(2024, 3, 1), dt.date(2024, 4, 1))
