"""Fraud rates of merchants and devices, over runs that split the input in different ways."""

import datetime as dt
import os
import random

import pytest

from fraudlake.plans.label_features import LabelFeatureStore
from test_edge_cases import tx_rows

START = dt.datetime(2024, 1, 1)


def hours(n):
    return START + dt.timedelta(hours=n)


def made_up_input(seed):
    """Deliveries with corrections and unreadable times, and labels that are revised; made up for the test."""
    rng = random.Random(seed)
    deliveries, labels = [], []
    for i in range(40):
        for k in range(rng.choice([1, 1, 2, 3])):
            readable = rng.random() > 0.1
            deliveries.append({"transaction_id": i, "merchant_id": rng.choice([-1, -1, -1, 7]),
                               "device_id": rng.choice([None, "a", "A", "a "]),
                               "transaction_timestamp": str(hours(rng.randrange(30))) if readable else "n/a",
                               "ingestion_timestamp": hours(40 + 10 * k + rng.randrange(9))})
        for at in rng.sample(range(30), rng.choice([0, 1, 2, 3])):
            labels.append((i, hours(at), rng.choice([None, 0, 1, 1])))
    labels.append((99, hours(1), 1))  # no such transaction
    return deliveries + deliveries[:5], labels + labels[:5]


def expected(deliveries, labels):
    current = {}
    for d in sorted(deliveries, key=lambda d: d["ingestion_timestamp"]):
        current[d["transaction_id"]] = d
    current = {i: d for i, d in current.items() if d["transaction_timestamp"] != "n/a"}
    rows = {}
    for i, d in current.items():
        row = []
        for place in ("merchant_id", "device_id"):
            known = []
            for j, other in current.items():
                if j != i and other[place] == d[place]:
                    seen = [(at, f) for k, at, f in labels if k == j and str(at) < d["transaction_timestamp"]]
                    known += [max(seen)[1]] if seen else []
            known = [f for f in known if f is not None]
            row += [None, None] if d[place] is None else [len(known), sum(known) / len(known) if known else None]
        rows[i] = tuple(row)
    return rows


@pytest.mark.parametrize("seed, runs", [(1, 1), (2, 3)])
def test_features_equal_brute_force_after_any_runs(spark, tmp_dir, seed, runs):
    deliveries, labels = made_up_input(seed)
    store = LabelFeatureStore(spark, tmp_dir, buckets=2)
    rng = random.Random(seed)
    parts = [([], []) for _ in range(runs)]
    for d in deliveries:
        rng.choice(parts)[0].append(d)
    for row in labels:
        rng.choice(parts)[1].append(row)
    for part, some_labels in parts:
        store.run(tx_rows(spark, part),
                  spark.createDataFrame(some_labels, "transaction_id long, label_time timestamp, is_fraud long"))
    assert {r[0]: tuple(r[1:]) for r in store.read().collect()} == expected(deliveries, labels)


def test_stopped_run_is_repeated(spark, tmp_dir, monkeypatch):
    deliveries, labels = made_up_input(3)
    store = LabelFeatureStore(spark, os.path.join(tmp_dir, "store"), buckets=2)
    all_labels = spark.createDataFrame(labels, "transaction_id long, label_time timestamp, is_fraud long")
    store.run(tx_rows(spark, deliveries[::2]), all_labels.limit(0))

    def stop(rows):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(store.transactions, "merge", stop)
        with pytest.raises(RuntimeError):
            store.run(tx_rows(spark, deliveries), all_labels)
    store.run(tx_rows(spark, deliveries), all_labels)
    assert {r[0]: tuple(r[1:]) for r in store.read().collect()} == expected(deliveries, labels)
