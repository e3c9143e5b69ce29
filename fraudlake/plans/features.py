"""Feature retrieval: training sets, batch scoring, serving snapshots, pushes.

* Training retrieval joins each feature view onto an entity spine point in
  time (``fraudlake.operators.asof``); request-time transforms are native
  column expressions.
* The serving snapshot holds the newest row per entity.  It is materialized
  incrementally (each run takes the rows after the previous run's end) and
  merged newest-wins: a stored row is replaced only by a row with a later
  event time, or the same event time and a later created time, so late or
  replayed rows never displace fresher ones.
* Pushed rows enter both the feature history (once per distinct row) and the
  snapshot.  Each snapshot change is written as a new version and recorded in
  a small control table, so readers never see a half-written snapshot and a
  failed run leaves the previous version in place.
* Served feature rows can be logged to a table partitioned by date.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlake.functions.timestamps import as_utc, from_micros, instant
from fraudlake.operators.asof import asof_join, latest_created
from fraudlake.operators.dedup import latest_per_key
from fraudlake.operators.windows import DAY_US
from fraudlake.plans.staging import current_transactions_sql
from fraudlake.sources.lake import exists


@dataclass(frozen=True)
class FeatureView:
    name: str
    keys: tuple[str, ...]
    ts: str
    created: str | None
    features: tuple[str, ...]
    ttl_us: int
    #: Types of all columns, in DDL.
    types: str

    @property
    def columns(self) -> list[str]:
        return [*self.keys, *self.order, *self.features]

    @property
    def order(self) -> list[str]:
        """What makes a row newer than another of its entity."""
        return [self.ts, *([self.created] if self.created else [])]

    @property
    def schema(self) -> T.StructType:
        by_name = {f.name: f for f in T.StructType.fromDDL(self.types)}
        return T.StructType([by_name[c] for c in self.columns])


DRIVER_TYPES = ("driver_id long, event_timestamp timestamp, created timestamp, conv_rate float, acc_rate float, "
                "avg_daily_trips long")
DRIVER_FEATURES = ("conv_rate", "acc_rate", "avg_daily_trips")
DRIVER_HOURLY_STATS = FeatureView("driver_hourly_stats", ("driver_id",), "event_timestamp", "created",
                                  DRIVER_FEATURES, DAY_US, DRIVER_TYPES)
#: The same features, kept fresh by pushed rows.
DRIVER_HOURLY_STATS_FRESH = FeatureView("driver_hourly_stats_fresh", ("driver_id",), "event_timestamp", "created",
                                        DRIVER_FEATURES, DAY_US, DRIVER_TYPES)
TRANSACTION_FEATURES = FeatureView(
    "transaction_features", ("transaction_id",), "transaction_timestamp", None, ("amount", "channel"), 90 * DAY_US,
    "transaction_id long, transaction_timestamp timestamp, amount double, channel string")
FRAUD_LABELS = FeatureView("fraud_labels", ("transaction_id",), "label_time", None, ("is_fraud",), 90 * DAY_US,
                           "transaction_id long, label_time timestamp, is_fraud long")


def dedup_view(rows: DataFrame, view: FeatureView) -> DataFrame:
    """One row per (keys, event time): the latest created wins."""
    if view.created is None:
        return rows.dropDuplicates([*view.keys, view.ts])
    return latest_created(rows, view.keys, view.ts, view.created)


def historical_features(spine: DataFrame, rows: DataFrame, view: FeatureView,
                        features: tuple[str, ...] | None = None,
                        spine_ts: str = "event_timestamp") -> DataFrame:
    """Spine plus the view's features as of each spine row's time (TTL applied)."""
    feats = list(features or view.features)
    resolved = dedup_view(rows, view).select(*view.keys, view.ts, *feats)
    return asof_join(spine, resolved, view.keys, spine_ts, view.ts, feats, view.ttl_us)


def batch_scoring_features(entities: DataFrame, rows: DataFrame, view: FeatureView,
                           as_of: dt.datetime) -> DataFrame:
    """Every entity's newest features within the TTL before ``as_of``.

    With one as-of time for all entities this is a time filter plus a newest
    row per key, joined to the distinct entities.
    """
    as_of_col = instant(as_of)
    window = dedup_view(rows, view).where(
        (F.col(view.ts) <= as_of_col)
        & (F.unix_micros(view.ts) >= F.unix_micros(as_of_col) - F.lit(view.ttl_us)))
    newest = latest_per_key(window.select(*view.keys, view.ts, *view.features),
                            list(view.keys), [view.ts])
    ents = entities.select(*view.keys).distinct()
    return ents.join(newest, list(view.keys), "left").select(*view.keys, *view.features)


def fraud_training_set(stg_tx: DataFrame, labels: DataFrame, label_cutoff: dt.datetime,
                       lookback_us: int = 90 * DAY_US) -> DataFrame:
    """Amount and channel at transaction time plus the label known at the cutoff.

    The transaction's own row already is its point-in-time feature value, and
    labels are read as of one cutoff (a label arrives after its transaction,
    so a join at transaction time would never see one).
    """
    cutoff = instant(label_cutoff)
    known = labels.where((F.col("label_time") <= cutoff) & (
        F.unix_micros("label_time") >= F.unix_micros(cutoff) - F.lit(lookback_us)))
    latest = latest_per_key(known.select("transaction_id", "label_time", "is_fraud"),
                            ["transaction_id"], ["label_time"])
    lab = latest.select(F.col("transaction_id").alias("_tid"), "is_fraud")
    tx = stg_tx.select("transaction_id", F.col("transaction_timestamp").alias("event_timestamp"),
                       F.col("amount").cast("double").alias("amount"), "channel")
    return tx.join(lab, F.col("transaction_id") == F.col("_tid"), "left").drop("_tid")


def newest_wins(current: DataFrame, incoming: DataFrame, view: FeatureView) -> DataFrame:
    """Merge rows into a per-key snapshot keeping the newest (event time, created)."""
    both = current.unionByName(incoming.select(*current.columns))
    return latest_per_key(both, view.keys, view.order, drop_null_order=False)


def lookup_features(snapshot: DataFrame, entity_rows: DataFrame, keys: list[str],
                    features: list[str]) -> DataFrame:
    """Snapshot values for every entity row (unknown keys get NULLs)."""
    snap = snapshot.select(*[F.col(k).alias(f"_s_{k}") for k in keys], *features)
    cond = None
    for k in keys:
        term = F.col(k) == F.col(f"_s_{k}")
        cond = term if cond is None else cond & term
    out = entity_rows.join(snap, cond, "left")
    return out.select(*entity_rows.columns, *features)


CONTROL_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("materialized_end", T.TimestampType()),
    T.StructField("written_at", T.TimestampType()),
])


class SnapshotStore:
    """A serving snapshot kept as versioned Parquet plus a control table.

    ``root`` is a folder on storage shared by the cluster.  The control table
    records, per committed version, the end time materialized so far.
    """

    def __init__(self, spark: SparkSession, root: str, view: FeatureView = DRIVER_HOURLY_STATS):
        self.spark = spark
        self.root = root
        self.view = view
        self.control_path = os.path.join(root, "control")
        self.snapshot_path = os.path.join(root, "snapshot")
        self.history_path = os.path.join(root, "history")

    # -- control table (a handful of rows; only scalars are read back) --
    def _control(self) -> DataFrame | None:
        if not exists(self.spark, self.control_path):  # no version committed yet
            return None
        return self.spark.read.schema(CONTROL_SCHEMA).parquet(self.control_path)

    def _state(self) -> tuple[int | None, dt.datetime | None]:
        ctl = self._control()
        if ctl is None:
            return None, None
        row = ctl.agg(F.max("version"), F.unix_micros(F.max("materialized_end"))).first()
        return row[0], from_micros(row[1])

    def last_end(self) -> dt.datetime | None:
        return self._state()[1]

    def snapshot(self) -> DataFrame:
        version, _ = self._state()
        if version is None:
            return self.spark.createDataFrame([], self.view.schema)
        return self.spark.read.schema(self.view.schema).parquet(self._version_path(version))

    def _version_path(self, version: int) -> str:
        return os.path.join(self.snapshot_path, f"version={version}")

    def _commit(self, snapshot: DataFrame, end: dt.datetime | None) -> None:
        version, last_end = self._state()
        new_version = (version or 0) + 1
        # a new folder: the version that this one was made from stays as it is
        snapshot.write.mode("overwrite").parquet(self._version_path(new_version))
        keep_end = end if end is not None else last_end
        self.spark.createDataFrame(
            [(new_version, as_utc(keep_end), dt.datetime.now(dt.timezone.utc))],
            CONTROL_SCHEMA).coalesce(1).write.mode("append").parquet(self.control_path)

    # -- operations --
    def materialize(self, rows: DataFrame, end: dt.datetime) -> None:
        """Merge the newest row per key with event time in the run's window."""
        v = self.view
        last = self.last_end()
        end_col = instant(end)
        ts = F.col(v.ts)
        if last is None:
            window = (ts <= end_col) & (F.unix_micros(ts) >= F.unix_micros(end_col) - v.ttl_us)
        else:
            window = (ts > instant(last)) & (ts <= end_col)
        fresh = latest_per_key(rows.where(window).select(*v.columns), v.keys, v.order, drop_null_order=False)
        self._commit(newest_wins(self.snapshot(), fresh, v), end)

    def history(self) -> DataFrame:
        """Feature rows pushed so far (the push batch column included)."""
        schema = T.StructType(self.view.schema.fields + [T.StructField("push_batch", T.StringType())])
        if not exists(self.spark, self.history_path):  # nothing pushed yet
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.history_path)

    def push(self, rows: DataFrame, to: str = "both", batch_id: str | None = None) -> None:
        """Append new distinct rows to the history and/or merge them into the snapshot.

        A repeated row (same values) is stored once.  Re-running a push with the
        same ``batch_id`` rebuilds exactly that batch's history partition, so a
        replayed micro-batch changes nothing.
        """
        v = self.view
        pushed = rows.select(*v.columns).distinct()
        if to in ("both", "offline"):
            bid = str(batch_id) if batch_id is not None else uuid.uuid4().hex
            pushed = pushed.checkpoint(eager=True)
            lo, hi = pushed.agg(F.min(v.ts), F.max(v.ts)).first()
            # a stored row can only repeat a pushed one inside the pushed time range,
            # which prunes the history scan to the row groups that can match
            others = self.history().where(~F.col("push_batch").eqNullSafe(F.lit(bid))
                                          & F.col(v.ts).between(F.lit(lo), F.lit(hi)))
            cond = [pushed[c].eqNullSafe(others[c]) for c in v.columns]
            # cut lineage: the write below replaces a partition of the table read here
            new_rows = pushed.join(others, cond, "left_anti").checkpoint(eager=True)
            (new_rows.withColumn("push_batch", F.lit(bid))
                     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                     .partitionBy("push_batch").parquet(self.history_path))
        if to in ("both", "online"):
            fresh = latest_per_key(pushed, v.keys, v.order, drop_null_order=False)
            self._commit(newest_wins(self.snapshot(), fresh, v), None)


def log_served(served: DataFrame, log_path: str, service: str, run_ts: dt.datetime) -> None:
    """Append served rows to a log partitioned by ``log_date``; one run's rows
    form their own sub-partition, so logging the same run again replaces them."""
    run = f"{service}@{run_ts.isoformat()}"
    (served.withColumns({
        "service_name": F.lit(service),
        "request_ts": instant(run_ts),
        "log_date": F.to_date(instant(run_ts)),
        "log_run": F.lit(run)})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("log_date", "log_run").parquet(log_path))


def read_served_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.parquet(log_path).drop("log_run")


# ---- reference SQL (DuckDB dialect) ----

DRIVER_STATS_DEDUP_SQL = """
SELECT * REPLACE (event_timestamp AT TIME ZONE 'UTC' AS event_timestamp,
                  created AT TIME ZONE 'UTC' AS created)
FROM (SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY driver_id, event_timestamp
                                     ORDER BY created DESC, conv_rate DESC NULLS LAST,
                                     acc_rate DESC NULLS LAST, avg_daily_trips DESC NULLS LAST) AS _rn
        FROM driver_hourly_stats) WHERE _rn = 1)"""

DRIVER_ASOF_JOIN_SQL = f"""
WITH f AS ({DRIVER_STATS_DEDUP_SQL}),
s AS (SELECT * REPLACE (event_timestamp AT TIME ZONE 'UTC' AS event_timestamp)
      FROM driver_entity_rows)
SELECT s.driver_id, s.event_timestamp, s.label_driver_reported_satisfaction, s.val_to_add,
       s.val_to_add_2,
       CASE WHEN f.event_timestamp >= s.event_timestamp - INTERVAL 1 DAY THEN f.conv_rate END AS conv_rate,
       CASE WHEN f.event_timestamp >= s.event_timestamp - INTERVAL 1 DAY THEN f.acc_rate END AS acc_rate,
       CASE WHEN f.event_timestamp >= s.event_timestamp - INTERVAL 1 DAY THEN f.avg_daily_trips END
         AS avg_daily_trips
FROM s ASOF LEFT JOIN f ON s.driver_id = f.driver_id AND s.event_timestamp >= f.event_timestamp"""

ON_DEMAND_CONV_RATE_SQL = f"""
SELECT driver_id, event_timestamp,
       conv_rate::DOUBLE + val_to_add::DOUBLE AS conv_rate_plus_val1,
       conv_rate::DOUBLE + val_to_add_2::DOUBLE AS conv_rate_plus_val2
FROM ({DRIVER_ASOF_JOIN_SQL})"""

HISTORICAL_FEATURES_V2_SQL = f"""
SELECT *, conv_rate::DOUBLE + val_to_add::DOUBLE AS conv_rate_plus_val1,
       conv_rate::DOUBLE + val_to_add_2::DOUBLE AS conv_rate_plus_val2
FROM ({DRIVER_ASOF_JOIN_SQL})"""

FEATURE_SERVICE_V1_SQL = f"""
SELECT driver_id, event_timestamp, label_driver_reported_satisfaction, val_to_add, val_to_add_2,
       conv_rate, conv_rate::DOUBLE + val_to_add::DOUBLE AS conv_rate_plus_val1,
       conv_rate::DOUBLE + val_to_add_2::DOUBLE AS conv_rate_plus_val2
FROM ({DRIVER_ASOF_JOIN_SQL})"""

BATCH_SCORING_FEATURES_SQL = f"""
WITH f AS (SELECT * FROM ({DRIVER_STATS_DEDUP_SQL})
           WHERE event_timestamp <= TIMESTAMP '2024-04-30 12:00:00'
             AND event_timestamp >= TIMESTAMP '2024-04-29 12:00:00'),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY driver_id
                     ORDER BY event_timestamp DESC) AS _rn FROM f) WHERE _rn = 1)
SELECT e.driver_id, n.conv_rate, n.acc_rate, n.avg_daily_trips
FROM (SELECT DISTINCT driver_id FROM driver_entity_rows) e LEFT JOIN n USING (driver_id)"""

# Newest row per driver over both materialization windows: [end1 - 1 day, end1] and (end1, end2].
MATERIALIZE_SNAPSHOT_SQL = """
SELECT driver_id, event_timestamp AT TIME ZONE 'UTC' AS event_timestamp,
       created AT TIME ZONE 'UTC' AS created, conv_rate, acc_rate, avg_daily_trips
FROM (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY event_timestamp DESC,
                                   created DESC, conv_rate DESC NULLS LAST,
                                   acc_rate DESC NULLS LAST, avg_daily_trips DESC NULLS LAST) AS _rn
      FROM driver_hourly_stats
      WHERE event_timestamp >= TIMESTAMPTZ '2024-02-29 00:00:00+00'
        AND event_timestamp <= TIMESTAMPTZ '2024-04-30 23:00:00+00')
WHERE _rn = 1"""

ONLINE_LOOKUP_SQL = f"""
SELECT e.driver_id, e.val_to_add, e.val_to_add_2, s.conv_rate, s.acc_rate, s.avg_daily_trips,
       s.conv_rate::DOUBLE + e.val_to_add::DOUBLE AS conv_rate_plus_val1,
       s.conv_rate::DOUBLE + e.val_to_add_2::DOUBLE AS conv_rate_plus_val2
FROM driver_entity_rows e LEFT JOIN ({MATERIALIZE_SNAPSHOT_SQL}) s USING (driver_id)"""

PUSH_FEATURES_SQL = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY event_timestamp DESC, created DESC,
                               conv_rate DESC NULLS LAST, acc_rate DESC NULLS LAST,
                               avg_daily_trips DESC NULLS LAST) AS _rn
  FROM (SELECT * FROM ({MATERIALIZE_SNAPSHOT_SQL})
        UNION ALL
        SELECT driver_id, event_timestamp AT TIME ZONE 'UTC', created AT TIME ZONE 'UTC',
               conv_rate, acc_rate, avg_daily_trips FROM driver_stats_push))
WHERE _rn = 1"""

FEATURE_SERVICE_V3_LOOKUP_SQL = f"""
SELECT e.driver_id, e.val_to_add, e.val_to_add_2, s.conv_rate, s.acc_rate, s.avg_daily_trips,
       s.conv_rate::DOUBLE + e.val_to_add::DOUBLE AS conv_rate_plus_val1,
       s.conv_rate::DOUBLE + e.val_to_add_2::DOUBLE AS conv_rate_plus_val2
FROM driver_entity_rows e LEFT JOIN ({PUSH_FEATURES_SQL}) s USING (driver_id)"""

FEATURE_SERVICE_V3_TRAINING_SQL = f"""
WITH f AS (SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY driver_id, event_timestamp
                               ORDER BY created DESC, conv_rate DESC NULLS LAST,
                               acc_rate DESC NULLS LAST, avg_daily_trips DESC NULLS LAST) AS _rn
  FROM (SELECT * FROM driver_hourly_stats UNION ALL SELECT * EXCLUDE (pushed_at) FROM driver_stats_push))
  WHERE _rn = 1),
j AS (SELECT s.*, CASE WHEN f.event_timestamp >= s.event_timestamp - INTERVAL 1 DAY THEN f END AS f
      FROM driver_entity_rows s ASOF LEFT JOIN f
      ON s.driver_id = f.driver_id AND s.event_timestamp >= f.event_timestamp)
SELECT driver_id, event_timestamp AT TIME ZONE 'UTC' AS event_timestamp, label_driver_reported_satisfaction,
       val_to_add, val_to_add_2, f.conv_rate, f.acc_rate, f.avg_daily_trips,
       f.conv_rate::DOUBLE + val_to_add AS conv_rate_plus_val1, f.conv_rate::DOUBLE + val_to_add_2 AS conv_rate_plus_val2
FROM j"""

# Both materialization runs together reach from 90 days before the first end to the second end.
SERVE_FEATURES_BY_REFERENCE_SQL = """
WITH t AS ({current}),
tf AS (SELECT transaction_id, amount::DOUBLE AS amount, channel FROM t
       WHERE transaction_timestamp BETWEEN TIMESTAMP '2024-03-01' - INTERVAL 90 DAY AND TIMESTAMP '2024-04-30 23:00:00'),
l AS (SELECT transaction_id, is_fraud FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id
                                     ORDER BY label_time DESC, is_fraud DESC NULLS LAST) AS _rn
        FROM fraud_labels
        WHERE label_time BETWEEN TIMESTAMPTZ '2024-03-01 00:00:00+00' - INTERVAL 90 DAY
                             AND TIMESTAMPTZ '2024-04-30 23:00:00+00') WHERE _rn = 1)
SELECT 'driver' AS entity, e.driver_id AS entity_id, d.conv_rate AS driver_hourly_stats__conv_rate,
       p.conv_rate AS driver_hourly_stats_fresh__conv_rate, NULL::DOUBLE AS transaction_features__amount,
       NULL::VARCHAR AS transaction_features__channel, NULL::BIGINT AS fraud_labels__is_fraud
FROM (SELECT DISTINCT driver_id FROM driver_entity_rows) e
LEFT JOIN ({materialized}) d USING (driver_id) LEFT JOIN ({pushed}) p USING (driver_id)
UNION ALL
SELECT 'transaction', transaction_id, NULL, NULL, tf.amount, tf.channel, l.is_fraud
FROM (SELECT transaction_id FROM transactions UNION SELECT transaction_id FROM fraud_labels)
LEFT JOIN tf USING (transaction_id) LEFT JOIN l USING (transaction_id)""".format(
    current=current_transactions_sql(["amount", "channel"]), materialized=MATERIALIZE_SNAPSHOT_SQL,
    pushed=PUSH_FEATURES_SQL)

LOG_SERVED_FEATURES_SQL = f"""
SELECT driver_id, val_to_add, val_to_add_2, conv_rate, conv_rate_plus_val1, conv_rate_plus_val2,
       'driver_activity_v1' AS service_name, TIMESTAMP '2024-05-01 08:00:00' AS request_ts,
       DATE '2024-05-01' AS log_date
FROM ({ONLINE_LOOKUP_SQL})"""

# Columns the fraud training set reads from current transactions.
TRAINING_SET_COLUMNS = ["amount", "channel"]

FRAUD_TRAINING_SET_SQL = """
WITH t AS ({cur}),
l AS (SELECT * FROM (
        SELECT transaction_id, is_fraud, row_number() OVER (PARTITION BY transaction_id
               ORDER BY label_time DESC, is_fraud DESC NULLS LAST) AS _rn
        FROM fraud_labels
        WHERE label_time <= TIMESTAMPTZ '2024-05-01 00:00:00+00'
          AND label_time >= TIMESTAMPTZ '2024-05-01 00:00:00+00' - INTERVAL 90 DAY) WHERE _rn = 1)
SELECT t.transaction_id, t.transaction_timestamp AS event_timestamp, t.amount::DOUBLE AS amount,
       t.channel, l.is_fraud
FROM t LEFT JOIN l USING (transaction_id)""".format(
    cur=current_transactions_sql(TRAINING_SET_COLUMNS))
