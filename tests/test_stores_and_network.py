"""Histories, dimensions and the warehouse carried forward run by run, and the fraud network."""

import datetime as dt
import random

import pytest

import support
from fraudlake import queries as Q
from fraudlake.plans import dimensions as D
from fraudlake.plans import network
from fraudlake.plans import skew
from fraudlake.sources.tables import read_table

CHANGES = "account_id long, customer_id long, account_status string, credit_limit decimal(18,2), opening_date date, " \
          "last_account_update timestamp"


def _change(account, day, status, hour=1):
    return account, 1, status, None, None, dt.datetime(2024, 1, day, hour)


def test_dimension_store_appends_new_members_only(spark, tmp_dir):
    members = lambda *r: spark.createDataFrame(r, "device_id string, user_agent string")
    store = D.device_dimension(spark, tmp_dir)
    assert not store.extend(members(("a", "")).limit(0)) and store.read().count() == 0
    store.extend(members(("m", None), ("m", "x"), ("c", "x"), ("c", "x")))
    first = store.table.folders()
    assert not store.extend(members(("m", None))) and store.table.folders() == first
    assert store.extend(members(("a", "x"), ("m", ""), ("m", None)))
    assert store.table.folders()[:1] == first and len(store.table.folders()) == 2
    assert {tuple(r) for r in store.read().collect()} == {
        (1, "c", "x"), (2, "m", None), (3, "m", "x"), (4, "a", "x"), (5, "m", "")}


def test_network_risk_matches_the_walk(spark):
    for folder in ("sf0.001", "odd"):
        root = support.data_dir(folder)
        support.assert_same_rows(support.rows_of(Q.fraud_network_risk(spark, root)),
                                 support.sql_rows(support.duck(root), network.FRAUD_NETWORK_RISK_SQL), tol=0.01)


def test_network_risk_of_small_graphs(spark, monkeypatch):
    tx = spark.createDataFrame([
        (1, 1, "d1", None), (2, 1, "d1", None), (3, 2, "d1", None),  # 1 and 2 share a device
        (4, 3, None, "d1"),                                          # an address of the same text is another place
        (5, 4, None, None), (6, None, "d1", None)], "transaction_id long, customer_id long, device_id string, customer_ip_address string")
    labels = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 1), (3, dt.datetime(2024, 1, 1), 1), (3, dt.datetime(2024, 1, 2), 0),
                                    (5, dt.datetime(2024, 1, 1), 1)], "transaction_id long, label_time timestamp, is_fraud int")
    again = 0.85 ** 2
    shared = 0.15 * again / (1 - again) / 2  # every later visit is as likely at 1 as at 2
    for share in (network.BUSY_SHARE, 0.4, 1):  # all, some and no places are busy
        monkeypatch.setattr(network, "BUSY_SHARE", share)
        found = {r["customer_id"]: (r["known_fraud"], r["risk"]) for r in network.fraud_network_risk(tx, labels).collect()}
        assert found == {1: (True, pytest.approx(0.15 + shared, rel=0.01)), 2: (False, pytest.approx(shared, rel=0.01)), 3: (False, 0.0)}
    assert {r["risk"] for r in network.fraud_network_risk(tx, labels.limit(0)).collect()} == {0.0}
    assert network.fraud_network_risk(tx.limit(0), labels).count() == 0


def test_skew_counts_each_case_once(spark):
    nan = float("nan")
    rows = spark.createDataFrame([(1.0, 1.0), (None, None), (nan, nan), (1.0, 3.5), (nan, 2.0), (2.0, None), (None, 2.0), (None, nan)],
                                 "served_x double, x double")
    assert [tuple(r) for r in skew.feature_skew(rows, ["x"]).collect()] == [("x", 8, 3, 2, 1, 2, 2.5)]
    assert [tuple(r) for r in skew.feature_skew(rows.limit(0), ["x"]).collect()] == [("x", 0, 0, 0, 0, 0, None)]
