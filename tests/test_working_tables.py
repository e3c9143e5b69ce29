"""How much the jobs on transactions shuffle and keep while they run."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import support
from fraudlake import queries as Q
from fraudlake.plans import dimensions as D
from fraudlake.plans import facts as FA
from fraudlake.plans import staging as S
from fraudlake.session import stored


def _exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def _checkpoints(spark):
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return {name for name in os.listdir(folder) if name.startswith("rdd-")}


def _columns_read(df):
    """Names of the columns that the scans below ``df`` take from their files."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    outputs = [leaves.apply(i).output() for i in range(leaves.size())]
    return {o.apply(j).name() for o in outputs for j in range(o.size())}


@pytest.fixture
def kept(monkeypatch):
    """Makes a list of what a module stores while it runs: (columns read, columns stored)."""
    def watch(module):
        rows = []
        monkeypatch.setattr(module, "stored", lambda df: rows.append((_columns_read(df), df.columns)) or stored(df))
        return rows
    return watch


def test_fact_store_reads_only_what_fact_rows_need(spark, tmp_dir, kept):
    tx = Q.read_table(spark, support.data_dir("sf0.001"), "transactions")
    tx = tx.where(F.col("transaction_id") % 50 == 0).transform(stored)
    stg = S.stg_transactions(tx, FA.FACT_SOURCE_COLUMNS).transform(stored)
    none = spark.createDataFrame([], "customer_id long, account_id long, merchant_id long")
    dims = FA.Dimensions(D.dim_date(spark), D.dim_time(spark), D.dim_channel(stg), D.dim_payment_method(stg),
                         D.dim_device(stg), D.dim_location(stg), none, none, none)
    rows = kept(FA)
    store = FA.FactStore(spark, tmp_dir)
    store.apply(tx, dims, dt.datetime(2024, 5, 1), "one")
    assert store.read().count() == stg.count() > 0
    assert rows and not any("session_id" in read for read, _ in rows)
    assert sum("user_agent" in columns for _, columns in rows) == 1  # deliveries are kept once
