"""Edge cases on small literal rows built by the tests."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlake.functions.timestamps import parse_event_timestamp
from fraudlake.operators.asof import asof_join
from fraudlake.operators.dedup import latest_per_key
from fraudlake.operators.graph import connected_components
from fraudlake.operators.incremental import batch_watermark, changed_since, newer_than, upsert
from fraudlake.operators.surrogate import assign_keys, extend_keys
from fraudlake.operators.windows import DAY_US, trailing_distinct_counts, trailing_sums
from fraudlake.plans import dimensions as D
from fraudlake.plans import facts as FA
from fraudlake.plans import staging as S
from fraudlake.plans.features import SnapshotStore, fraud_training_set
from fraudlake.sources import labels_csv, lake
from fraudlake.sources.schemas import TRANSACTIONS

US = 1_000_000


def tx_rows(spark, rows):
    """Transactions with the given overrides; other columns filled plainly."""
    base = {f.name: None for f in TRANSACTIONS.fields}
    full = []
    for i, r in enumerate(rows):
        row = dict(base, transaction_id=i + 1, customer_id=1, merchant_id=1, account_id=11,
                   transaction_type="purchase", currency="USD", processor_response_code="00",
                   session_id="s", transaction_date=dt.date(2024, 1, 1),
                   transaction_timestamp="2024-01-01 00:00:00",
                   ingestion_timestamp=dt.datetime(2024, 1, 2))
        row.update(r)
        full.append(tuple(row[f.name] for f in TRANSACTIONS.fields))
    return spark.createDataFrame(full, TRANSACTIONS)


def test_timestamp_spellings(spark):
    texts = ["2024-01-31 10:00:00", "2024-01-31T10:00:00.5Z", "2024-01-31 10:00:00+00:00",
             "2024-01-31 10:00:00.123456", "31/01/2024 10:00", "N/A", "", "0000-00-00 00:00:00",
             "2024-02-30 10:00:00", None, "2024-01-31 10:00:00.1234567"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_event_timestamp(F.col("t"))).collect()]
    assert got[:4] == [dt.datetime(2024, 1, 31, 10), dt.datetime(2024, 1, 31, 10, 0, 0, 500000),
                       dt.datetime(2024, 1, 31, 10), dt.datetime(2024, 1, 31, 10, 0, 0, 123456)]
    assert got[4:] == [None] * 7


def test_latest_per_key_duplicates_and_null_cursor(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 5, "a"), (1, 7, "b"), (2, None, "c"),
                                (3, 1, None), (3, 1, "x")], "k long, c long, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["c"]).collect())
    assert got == [(1, 7, "b"), (3, 1, "x")]


def test_calendar_edges(spark):
    dd = {r["date_key"]: r for r in D.dim_date(spark).collect()}
    assert len(dd) == 11323
    sat, sun = dd[dt.date(2000, 1, 1)], dd[dt.date(2000, 1, 2)]
    assert (sat["week"], sat["day_of_week"], sat["is_weekend"]) == (0, 7, True)
    assert (sun["week"], sun["day_of_week"], sun["is_weekend"]) == (1, 1, True)
    times = D.dim_time(spark)
    assert times.count() == 1440
    last = times.where("time_key = '23:59:00'").first()
    assert last["bucket_15min"] == 3


def test_null_channel_and_two_agents_keep_fact_grain(spark):
    tx = tx_rows(spark, [
        dict(channel=None, device_id="d1", user_agent="A"),
        dict(channel="web", device_id="d1", user_agent="B"),
        dict(channel="Web", device_id="d1", user_agent=None),
        dict(channel="web", device_id="d2", user_agent=None,
             transaction_date=dt.date(2031, 1, 1), transaction_timestamp="2031-01-01 23:59:59.999"),
    ])
    from fraudlake.plans.staging import stg_transactions
    stg = stg_transactions(tx)
    chan = {r["channel_name"]: r["channel_key"] for r in D.dim_channel(stg).collect()}
    assert chan == {None: 1, "Web": 2, "web": 3}
    assert D.dim_device(stg).count() == 4
    empty = spark.createDataFrame([], "customer_id long, customer_since date, date_of_birth date,"
                                  " gender string, income_bracket string, employment_status string,"
                                  " customer_segment string, kyc_status string,"
                                  " last_profile_update timestamp")
    dims = FA.Dimensions(
        D.dim_date(spark), D.dim_time(spark), D.dim_channel(stg), D.dim_payment_method(stg),
        D.dim_device(stg), D.dim_location(stg), D.dim_customer(empty),
        spark.createDataFrame([], "account_id long"), spark.createDataFrame([], "merchant_id long"))
    fact = {r["transaction_id"]: r for r in
            FA.fact_transactions(stg, dims, dt.datetime(2024, 5, 1)).collect()}
    assert len(fact) == 4
    assert fact[1]["channel_key"] is None          # NULL never matches
    assert fact[4]["date_key"] is None             # outside the calendar, row kept
    assert fact[4]["time_key"] == "23:59:00"
    assert fact[1]["customer_id"] is None          # unknown customer becomes NULL
    assert fact[3]["device_key"] is not None       # NULL agents match each other


def test_extend_keys_keeps_issued_keys(spark):
    first = assign_keys(spark.createDataFrame([("m",), ("z",)], "v string"), ["v"], "k")
    again = extend_keys(first, spark.createDataFrame([("a",), ("m",), (None,)], "v string"),
                        ["v"], "k")
    got = {r["v"]: r["k"] for r in again.collect()}
    assert got == {"m": 1, "z": 2, None: 3, "a": 4}
    assert {r["v"]: r["k"] for r in extend_keys(again, again.select("v"), ["v"], "k")
            .collect()} == got


def _brute_trailing(rows, lower, upper):
    out = {}
    for i, k, t, v in rows:
        vals = [vv for (_, kk, tt, vv) in rows if kk == k and t - lower <= tt <= t - upper]
        out[i] = (sum(vals), len(vals))
    return out


def test_trailing_sums_match_brute_force(spark):
    rnd = random.Random(5)
    base = 1_700_000_000 * US
    rows = []
    for i in range(400):
        k = 1 if rnd.random() < 0.5 else rnd.randint(2, 6)   # one hot key
        t = base + rnd.randint(0, 90) * DAY_US + rnd.choice([0, 1, 7]) * US * rnd.randint(0, 10)
        rows.append((i, k, t, rnd.randint(-5, 20)))
    # exact boundary rows: 30 days and 30 days + 1 microsecond before row 0
    rows.append((1000, 1, rows[0][2] - 30 * DAY_US, 3))
    rows.append((1001, 1, rows[0][2] - 30 * DAY_US - 1, 4))
    df = spark.createDataFrame(rows, "id long, k long, t long, v long")
    for upper in (0, 1):
        got = {r["id"]: (r["s"], r["n"]) for r in trailing_sums(
            df, "id", ["k"], "t", {"s": F.col("v"), "n": F.lit(1).cast("long")},
            lower_us=30 * DAY_US, upper_us=upper, chunk_us=DAY_US // 3).collect()}
        assert got == _brute_trailing(rows, 30 * DAY_US, upper)


def test_trailing_distinct_counts_match_brute_force(spark):
    rnd = random.Random(9)
    base = 1_700_000_000 * US
    rows = [(i, rnd.randint(1, 3), base + rnd.randint(0, 40 * 24) * 3600 * US,
             rnd.choice([1, 2, 3, 4, None])) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, k long, t long, m long")
    got = {r["id"]: r["distinct_count"] for r in trailing_distinct_counts(
        df, "id", ["k"], "t", "m", lower_us=7 * DAY_US, chunk_us=DAY_US).collect()}
    for i, k, t, _ in rows:
        want = len({m for (_, kk, tt, m) in rows if kk == k and t - 7 * DAY_US <= tt <= t})
        assert got[i] == want


def test_asof_ttl_edges_duplicates_and_null_fields(spark):
    d = dt.datetime
    feats = spark.createDataFrame([
        (1, d(2024, 1, 10, 12), 0.5), (1, d(2024, 1, 9, 12), 0.4), (1, d(2024, 1, 8, 11), 0.3),
        (2, d(2024, 1, 10, 0), None), (2, d(2024, 1, 9, 23), 0.9), (1, d(2024, 1, 11), 0.7)],
        "driver_id long, event_timestamp timestamp, conv_rate double")
    spine = spark.createDataFrame([
        (1, d(2024, 1, 10, 12), "at spine time"), (1, d(2024, 1, 10, 12), "at spine time"),
        (1, d(2024, 1, 10, 11), "exactly one ttl old"), (1, d(2024, 1, 9, 12, 0, 1), "older"),
        (2, d(2024, 1, 10, 1), "newest has NULL"), (3, d(2024, 1, 10), "unknown"),
        (None, d(2024, 1, 10), "no key")],
        "driver_id long, ts timestamp, note string")
    got = sorted((r["note"], r["conv_rate"]) for r in asof_join(
        spine, feats.withColumnRenamed("event_timestamp", "fts"), ["driver_id"], "ts", "fts",
        ["conv_rate"], DAY_US).collect())
    assert got == sorted([("at spine time", 0.5), ("at spine time", 0.5),
                          ("exactly one ttl old", 0.4), ("older", 0.4),
                          ("newest has NULL", None), ("unknown", None), ("no key", None)])


def test_label_cutoff_hides_future_labels(spark):
    d = dt.datetime
    stg = spark.createDataFrame([(1, d(2024, 4, 28), Decimal("5.00"), "web")],
                                "transaction_id long, transaction_timestamp timestamp,"
                                " amount decimal(18,2), channel string")
    labels = spark.createDataFrame([(1, 1, d(2024, 4, 30))],
                                   "transaction_id long, is_fraud long, label_time timestamp")
    early = fraud_training_set(stg, labels, d(2024, 4, 29)).first()
    late = fraud_training_set(stg, labels, d(2024, 5, 1)).first()
    assert early["is_fraud"] is None and late["is_fraud"] == 1


def test_push_older_than_snapshot_goes_to_history_only(spark, tmp_dir):
    d = dt.datetime
    schema = "driver_id long, event_timestamp timestamp, created timestamp, conv_rate float," \
             " acc_rate float, avg_daily_trips long"
    store = SnapshotStore(spark, tmp_dir)
    store.materialize(spark.createDataFrame([(1, d(2024, 1, 10), d(2024, 1, 10), 0.5, 0.5, 5)],
                                            schema), d(2024, 1, 10, 1))
    old = spark.createDataFrame([(1, d(2024, 1, 5), d(2024, 1, 11), 0.1, 0.1, 1)], schema)
    store.push(old, batch_id="b1")
    store.push(old, batch_id="b1")   # replayed batch
    store.push(old, batch_id="b2")   # duplicate delivery in another batch
    assert store.snapshot().first()["conv_rate"] == 0.5
    assert store.history().count() == 1


def test_cursor_operators(spark):
    d = dt.datetime
    df = spark.createDataFrame([(1, d(2024, 1, 1)), (2, d(2024, 1, 2)), (3, None)],
                               "id long, c timestamp")
    assert changed_since(df, "c", d(2024, 1, 2)).count() == 1
    assert changed_since(df, "c", None).count() == 2
    empty = changed_since(df, "c", d(2025, 1, 1))
    assert batch_watermark(empty, "c", d(2024, 6, 1)).first()["new_watermark"] == d(2024, 6, 1)
    assert newer_than(df, None, "c").count() == 2
    assert newer_than(df, df.limit(0), "c").count() == 2
    assert newer_than(df, df.where("id = 1"), "c").count() == 1
    merged = upsert(df, spark.createDataFrame([(2, d(2024, 3, 1)), (4, d(2024, 3, 2))],
                                              "id long, c timestamp"), ["id"])
    assert sorted(r["id"] for r in merged.collect()) == [1, 2, 3, 4]


def test_connected_components_match_brute_force(spark):
    rnd = random.Random(3)
    edges = [(rnd.randint(1, 60), rnd.randint(1, 60)) for _ in range(50)]
    edges += [(i, i + 1) for i in range(100, 140)]   # a long chain
    comps = {r["vertex"]: r["component"] for r in connected_components(
        spark.createDataFrame(edges, "src long, dst long")).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    want = {v: find(v) for a, b in edges if a != b for v in (a, b)}
    assert comps == want


def test_raw_zone_and_stage_load_once(spark, tmp_dir):
    tx = tx_rows(spark, [dict(), dict(), dict()])
    raw, stage = os.path.join(tmp_dir, "raw"), os.path.join(tmp_dir, "stage")
    day = dt.date(2024, 4, 30)
    lake.land_raw(tx, raw, "transactions", day, "b1")
    lake.land_raw(tx, raw, "transactions", day, "b1")   # retry replaces
    assert lake.read_raw(spark, raw, "transactions", day).count() == 3
    assert lake.load_stage_once(spark, raw, stage, "transactions") == 1
    lake.land_raw(tx.limit(1), raw, "transactions", day, "b2")
    assert lake.load_stage_once(spark, raw, stage, "transactions") == 1
    assert lake.load_stage_once(spark, raw, stage, "transactions") == 0
    assert lake.read_stage(spark, stage, "transactions").count() == 4


def test_label_csv_round_trip(spark, tmp_dir):
    # made-up investigation notes with commas, quotes, newlines and non-ASCII text
    notes = ['disputed, "card" not present', "line one\nline two", "rückbuchung ✓", None]
    schema = labels_csv.FRAUD_LABELS
    d = dt.datetime(2024, 1, 1, 10, 0, 0, 123456)
    rows = [(i, 1, "takeover", "closed", d, None, "analyst", Decimal("1.50"), None, n,
             dt.date(2024, 1, 2), d) for i, n in enumerate(notes)]
    df = spark.createDataFrame(rows + rows[:1], schema)
    path = os.path.join(tmp_dir, "labels.csv")
    labels_csv.write_labels_csv(df, path)
    store = os.path.join(tmp_dir, "stored")
    assert labels_csv.append_new_labels(spark, labels_csv.read_labels_csv(spark, path), store) == 4
    assert labels_csv.append_new_labels(spark, labels_csv.read_labels_csv(spark, path), store) == 0
    back = sorted((r["transaction_id"], r["notes"], r["flagged_timestamp"])
                  for r in labels_csv.stored_labels(spark, store).collect())
    assert back == [(i, n, d) for i, n in enumerate(notes)]


def test_fact_store_moves_transaction_to_new_date(spark, tmp_dir):
    d = dt.datetime
    first = tx_rows(spark, [dict(transaction_date=dt.date(2024, 1, 1),
                                 transaction_timestamp="2024-01-01 10:00:00",
                                 ingestion_timestamp=d(2024, 1, 1, 11))])
    moved = tx_rows(spark, [dict(transaction_date=dt.date(2024, 1, 2),
                                 transaction_timestamp="2024-01-02 10:00:00",
                                 ingestion_timestamp=d(2024, 1, 3))])
    from fraudlake.plans.staging import stg_transactions
    stg = stg_transactions(first.unionByName(moved))
    none = spark.createDataFrame([], "k long")
    dims = FA.Dimensions(D.dim_date(spark), D.dim_time(spark), D.dim_channel(stg),
                         D.dim_payment_method(stg), D.dim_device(stg), D.dim_location(stg),
                         none.withColumnRenamed("k", "customer_id"),
                         none.withColumnRenamed("k", "account_id"),
                         none.withColumnRenamed("k", "merchant_id"))
    store = FA.FactStore(spark, tmp_dir)
    store.run_increment(first, dims, d(2024, 1, 2))
    store.run_increment(first.unionByName(moved), dims, d(2024, 1, 4))
    store.run_increment(first.unionByName(moved), dims, d(2024, 1, 5))   # rerun: no-op
    rows = store.read().collect()
    assert [(r["transaction_id"], r["date_key"], r["ingestion_ts"]) for r in rows] == [
        (1, dt.date(2024, 1, 2), d(2024, 1, 4))]


def test_asof_join_matches_brute_force_across_chunks(spark):
    rnd = random.Random(21)
    base = dt.datetime(2024, 1, 1)
    feats = {}
    for _ in range(300):
        k = rnd.choice([1, 1, 1, 2, 3])
        t = base + dt.timedelta(minutes=rnd.randint(0, 20 * 24 * 60))
        feats[(k, t)] = rnd.choice([None, rnd.random()])
    spine = [(i, rnd.choice([1, 2, 3, 4]), base + dt.timedelta(minutes=rnd.randint(0, 21 * 24 * 60)))
             for i in range(200)]
    f_df = spark.createDataFrame([(k, t, v) for (k, t), v in feats.items()],
                                 "k long, ft timestamp, v double")
    s_df = spark.createDataFrame(spine, "i long, k long, st timestamp")
    ttl = dt.timedelta(days=3)
    got = {r["i"]: r["v"] for r in asof_join(s_df, f_df, ["k"], "st", "ft", ["v"],
                                             int(ttl.total_seconds()) * US,
                                             chunk_us=3600 * US).collect()}
    for i, k, st in spine:
        cands = [(t, v) for (kk, t), v in feats.items() if kk == k and st - ttl <= t <= st]
        assert got[i] == (max(cands)[1] if cands else None)


def test_on_demand_views_keep_other_columns(spark):
    from fraudlake.plans.feature_registry import REGISTRY
    rows = spark.createDataFrame([(1, 0.25, 1, 10), (2, None, 2, 20), (3, 0.5, None, 2 ** 60)],
                                 "driver_id long, rate float, val_to_add long, val_to_add_2 long")
    snapshot = rows.selectExpr("driver_id", "rate conv_rate", "0F acc_rate", "1L avg_daily_trips")
    found = [sorted(map(tuple, REGISTRY.serve(rows, {view: snapshot}, [on_demand]).collect()))
             for view, on_demand in (("driver_hourly_stats", "transformed_conv_rate"),
                                     ("driver_hourly_stats_fresh", "transformed_conv_rate_fresh"))]
    assert found[0] == found[1] == [(1, 0.25, 1, 10, 1.25, 10.25), (2, None, 2, 20, None, None),
                                    (3, 0.5, None, 2 ** 60, None, 2.0 ** 60)]


def test_feature_references(spark, tmp_dir):
    from fraudlake.plans.feature_registry import REGISTRY, FeatureStore
    d = dt.datetime
    for wrong in (["no_view:conv_rate"], ["driver_hourly_stats:no_feature"], "no_service", ["fraud_labels", "nope"]):
        with pytest.raises(ValueError, match="unknown|has no feature"):
            REGISTRY.resolve(wrong)
    store = FeatureStore(spark, tmp_dir, REGISTRY)
    entities = spark.createDataFrame([(7, 1), (7, 1), (8, None)], "transaction_id long, driver_id long")
    both = ["driver_hourly_stats:conv_rate", "driver_hourly_stats_fresh:conv_rate", "fraud_labels:is_fraud"]
    assert store.serve(entities, both, full_names=True).count() == 3   # nothing is materialized yet
    with pytest.raises(ValueError, match="full names"):
        store.serve(entities, both)
    labels = spark.createDataFrame([(7, 1, d(2024, 1, 2)), (7, None, d(2024, 1, 5)), (7, 0, d(2024, 1, 9))],
                                   "transaction_id long, is_fraud long, label_time timestamp")
    store.materialize({"fraud_labels": labels.where("is_fraud = 1")}, d(2024, 1, 3))
    fresh = spark.createDataFrame([(1, d(2024, 1, 1), d(2024, 1, 1), 0.5, 0.5, 5)], REGISTRY.views["driver_hourly_stats"].types)
    store.push("driver_hourly_stats_fresh", fresh)
    assert sorted(map(tuple, store.serve(entities, both, full_names=True).collect()), key=str) == [
        (7, 1, None, 0.5, 1), (7, 1, None, 0.5, 1), (8, None, None, None, None)]
    store.materialize({"fraud_labels": labels}, d(2024, 1, 6))   # the newest row wins with its missing value
    assert store.serve(entities.limit(1), ["fraud_labels"]).first()["is_fraud"] is None


def test_training_set_joins_each_view_at_its_own_time(spark):
    from fraudlake.plans.feature_registry import REGISTRY
    d = dt.datetime
    spine = spark.createDataFrame([(7, 1, d(2024, 1, 5))], "transaction_id long, driver_id long, event_timestamp timestamp")
    history = {
        "driver_hourly_stats": spark.createDataFrame(
            [(1, d(2024, 1, 5), d(2024, 1, 5), 0.5, 0.1, 5), (1, d(2024, 1, 5), d(2024, 1, 6), None, 0.2, 5),
             (1, d(2024, 1, 6), d(2024, 1, 6), 0.9, 0.9, 9)], REGISTRY.views["driver_hourly_stats"].types),
        "fraud_labels": spark.createDataFrame([(7, 0, d(2023, 12, 1)), (7, 1, d(2024, 1, 6))],
                                              "transaction_id long, is_fraud long, label_time timestamp")}
    found = REGISTRY.training_set(spine, history, ["driver_hourly_stats:acc_rate", "driver_hourly_stats:conv_rate",
                                                   "fraud_labels"]).first()
    assert (round(found["acc_rate"], 3), found["conv_rate"], found["is_fraud"]) == (0.2, None, 0)


def test_materialize_kinds_and_ingest_without_extraction(spark, tmp_dir):
    from fraudlake.plans import ingest as IN
    from fraudlake.plans.warehouse import materialize
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k long, v string")
    b = spark.createDataFrame([(2, "z"), (3, "w")], "k long, v string")
    assert materialize(spark, a, "m_view", "view", tmp_dir).count() == 2
    materialize(spark, a, "m_inc", "incremental", tmp_dir, key=["k"])
    got = materialize(spark, b, "m_inc", "incremental", tmp_dir, key=["k"])
    assert sorted(map(tuple, got.collect())) == [(1, "x"), (2, "z"), (3, "w")]
    assert materialize(spark, b, "m_tab", "table", tmp_dir).count() == 2
    tx = tx_rows(spark, [dict(), dict()])
    lake.land_raw(tx, os.path.join(tmp_dir, "lake", "raw"), "transactions",
                  dt.date(2024, 4, 30), "manual")
    summary = IN.hourly_ingest(spark, {"transactions": tx}, os.path.join(tmp_dir, "lake"),
                               dt.date(2024, 4, 30), extract=False).first()
    assert summary["rows_extracted"] == 0
    stage = lake.read_stage(spark, os.path.join(tmp_dir, "lake", "stage"), "transactions")
    assert stage.count() == 2
    import pytest
    with pytest.raises(ValueError):
        IN.hourly_ingest(spark, {"accounts_typo": tx}, os.path.join(tmp_dir, "lake"),
                         dt.date(2024, 4, 30))


def test_number_rows_across_many_partitions(spark):
    from fraudlake.operators.surrogate import number_rows
    rnd = random.Random(4)
    vals = list({(rnd.choice([None, "a", "b", "é", "Z"]), rnd.randint(0, 500)) for _ in range(900)})
    df = spark.createDataFrame(vals, "s string, n long").repartition(7)
    got = sorted((r["k"], r["s"], r["n"]) for r in
                 number_rows(df, ["s", "n"], "k", partitions=6).collect())
    want = sorted(vals, key=lambda v: ((v[0] is not None), (v[0] or "").encode(), v[1]))
    assert [(s, n) for _, s, n in got] == want
    assert [k for k, _, _ in got] == list(range(1, len(vals) + 1))


def test_ingestion_over_many_runs_keeps_every_row(spark, tmp_dir):
    from fraudlake.plans.ingest import hourly_ingest
    hour = lambda h: dt.datetime(2024, 4, 30, h)
    rows = {i: dict(transaction_id=i, ingestion_timestamp=hour(h)) for i, h in ((1, 1), (2, 2), (3, 2), (4, 3), (5, 4))}

    def run(ids, day=30, **kw):
        source = {"transactions": tx_rows(spark, [rows[i] for i in ids])}
        return hourly_ingest(spark, source, tmp_dir, dt.date(2024, 4, day), **kw).first()

    def staged():
        return sorted({r[0] for r in lake.read_stage(spark, os.path.join(tmp_dir, "stage"), "transactions")
                       .select("transaction_id").collect()})

    run([1])
    run([1])                     # an hour without changes
    run([1, 2, 3])
    run([1, 2, 3, 4])
    assert staged() == [1, 2, 3, 4]
    before = lake.read_stage(spark, os.path.join(tmp_dir, "stage"), "transactions").count()
    run([1, 2, 3, 4], extract=False)
    assert lake.read_stage(spark, os.path.join(tmp_dir, "stage"), "transactions").count() == before
    # a run that stops between landing and loading, shortly before midnight
    lake.land_raw(tx_rows(spark, [rows[5]]), os.path.join(tmp_dir, "raw"), "transactions", dt.date(2024, 4, 30), "late")
    run([1, 2, 3, 4], day=31 - 30, extract=False)
    assert staged() == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("stops", [["before"], ["after"], ["after", "before"], ["cursor"], ["after", "cursor", "before"]])
def test_moved_transaction_appears_once_after_stops(spark, tmp_dir, monkeypatch, stops):
    """A run stops before or after it writes the fact, or before its cursor; the transaction moves each time."""
    day = lambda n: dt.datetime(2024, 1, n)
    delivery = lambda n: dict(transaction_id=1, channel="web", transaction_date=day(n).date(), ingestion_timestamp=day(n),
                              transaction_timestamp=f"2024-01-{n:02d} 10:00:00")
    other = dict(transaction_id=2, channel="web", transaction_date=day(1).date(), ingestion_timestamp=day(1),
                 transaction_timestamp="2024-01-01 11:00:00")
    deliveries = [other, delivery(1)]
    stg = S.stg_transactions(tx_rows(spark, deliveries))
    none = spark.createDataFrame([], "k long")
    dims = FA.Dimensions(D.dim_date(spark), D.dim_time(spark), D.dim_channel(stg), D.dim_payment_method(stg),
                         D.dim_device(stg), D.dim_location(stg), none.withColumnRenamed("k", "customer_id"),
                         none.withColumnRenamed("k", "account_id"), none.withColumnRenamed("k", "merchant_id"))
    store = FA.FactStore(spark, tmp_dir)
    store.run_increment(tx_rows(spark, deliveries), dims, day(1))
    write = FA.write_fact
    for n, stop in enumerate(stops, 2):
        def stopping(fact, path, stop=stop):
            if stop != "before":
                write(fact, path)
            if stop != "cursor":
                raise InterruptedError

        deliveries.append(delivery(n))
        with monkeypatch.context() as m, pytest.raises((InterruptedError, TypeError)):
            m.setattr(FA, "write_fact", stopping)
            m.setattr(store.cursor, "commit", None)
            store.run_increment(tx_rows(spark, deliveries), dims, day(n))
    deliveries.append(delivery(9))
    for _ in range(2):
        store.run_increment(tx_rows(spark, deliveries), dims, day(9))
        assert sorted((r["transaction_id"], r["date_key"]) for r in store.read().collect()) == [
            (1, day(9).date()), (2, day(1).date())]


def test_parameters_are_utc_on_any_machine(spark, monkeypatch):
    import time

    from fraudlake.operators.incremental import changed_since, newer_than
    df = spark.sql("SELECT id, timestamp'2024-03-01 00:00:00Z' + make_interval(0, 0, 0, 0, id) AS at FROM range(-3, 3)")
    try:
        monkeypatch.setenv("TZ", "America/New_York")
        time.tzset()
        since = [r["id"] for r in changed_since(df, "at", dt.datetime(2024, 3, 1)).select("id").collect()]
        newer = [r["id"] for r in newer_than(df, df.where("id < 0"), "at").select("id").collect()]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert since == newer == [0, 1, 2]


def test_retried_batch_is_streamed_once(spark, tmp_dir):
    from fraudlake.streaming.raw_to_stage import run_raw_to_stage
    raw, stage, checkpoint = (os.path.join(tmp_dir, x) for x in ("raw", "stage", "checkpoint"))
    batches = {"a": [1, 1, 2], "b": [3]}
    for batch in ("a", "b", "a", "b", "b"):
        rows = tx_rows(spark, [dict(transaction_id=i) for i in batches[batch]])
        lake.land_raw(rows, raw, "transactions", dt.date(2024, 1, 1), batch)
        lake.land_raw(rows.limit(1), raw, "customer_profiles", dt.date(2024, 1, 1), batch)
        if batch == "b":
            run_raw_to_stage(spark, raw, stage, checkpoint)
    assert sorted(r[0] for r in lake.read_stage(spark, stage, "transactions").select("transaction_id").collect()) == [1, 1, 2, 3]


def test_label_file_keeps_outer_blanks(spark, tmp_dir):
    from fraudlake.sources.schemas import FRAUD_LABELS
    notes = ["  two before", "one after ", ' "quoted" ', "a,\n b ", None]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(notes)], "transaction_id long, notes string")
    full = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in FRAUD_LABELS])
    path = os.path.join(tmp_dir, "labels")
    labels_csv.write_labels_csv(full, path)
    assert [r["notes"] for r in labels_csv.read_labels_csv(spark, path).orderBy("transaction_id").collect()] == notes
