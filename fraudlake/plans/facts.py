"""The transaction fact and its optional enrichments.

``fact_transactions`` shapes current transactions (``fact_input``) and looks
up every dimension with a left equi-join, so a transaction is never lost and
NULL never matches.  The fixed-size calendar dimensions (11,323 days, 1,440
minutes) are broadcast; the data-derived dimensions are left to adaptive
execution, which broadcasts them only when their measured size is under the
threshold and otherwise shuffles (splitting skewed keys such as a hot
customer).  The device lookup matches device and agent (NULL agents match
each other), so the fact keeps exactly one row per transaction.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlake.functions.timestamps import from_micros, instant, minute_of_day_key, parse_event_timestamp
from fraudlake.operators.incremental import changed_since
from fraudlake.operators.dedup import latest_per_key
from fraudlake.plans import dimensions as D
from fraudlake.plans import metrics as _metric_sql
from fraudlake.plans.staging import stg_transactions, transactions_latest, with_event_time
from fraudlake.session import stored
from fraudlake.sources.keyed import KeyedTable
from fraudlake.sources.lake import WatermarkStore, exists

FACT_COLUMNS = [
    "transaction_id", "date_key", "time_key", "customer_id", "account_id", "merchant_id",
    "channel_key", "location_key", "device_key", "payment_method_key", "amount",
    "is_recurring", "fraud_score", "anomaly_score", "z_score_amount", "rolling_30d_spend",
    "velocity_1h", "device_usage_count_30d", "distinct_merchants_30d", "ingestion_ts",
]

METRIC_TYPES = {
    "fraud_score": T.DoubleType(),
    "anomaly_score": T.DoubleType(),
    "z_score_amount": T.DoubleType(),
    "rolling_30d_spend": T.DecimalType(18, 2),
    "velocity_1h": T.LongType(),
    "device_usage_count_30d": T.LongType(),
    "distinct_merchants_30d": T.LongType(),
}


#: What a fact row is made from.
FACT_SOURCE_COLUMNS = [
    "transaction_id", "transaction_date", "transaction_timestamp", "customer_id", "account_id", "merchant_id", "channel",
    "customer_location_country", "customer_location_state", "customer_location_city", "device_id", "user_agent",
    "payment_method", "amount", "is_recurring",
]


@dataclass(frozen=True)
class Dimensions:
    date: DataFrame
    time: DataFrame
    channel: DataFrame
    payment_method: DataFrame
    device: DataFrame
    location: DataFrame
    customer: DataFrame
    account: DataFrame
    merchant: DataFrame


def build_dimensions(spark: SparkSession, stg_tx: DataFrame, stg_customers: DataFrame,
                     stg_accounts: DataFrame, stg_merchants: DataFrame) -> Dimensions:
    return Dimensions(
        date=D.dim_date(spark),
        time=D.dim_time(spark),
        channel=D.dim_channel(stg_tx),
        payment_method=D.dim_payment_method(stg_tx),
        device=D.dim_device(stg_tx),
        location=D.dim_location(stg_tx),
        customer=D.dim_customer(stg_customers),
        account=D.dim_account(stg_accounts),
        merchant=D.dim_merchant(stg_merchants),
    )


def _shape(stg_tx: DataFrame, extra: list[str]) -> DataFrame:
    return stg_tx.select(
        "transaction_id", "transaction_date",
        minute_of_day_key(F.col("transaction_timestamp")).alias("t_key"),
        F.col("customer_id").alias("cid"),
        F.col("account_id").alias("aid"),
        F.col("merchant_id").alias("mid"),
        F.col("channel").alias("channel_name"),
        F.struct("customer_location_country", "customer_location_state",
                 "customer_location_city").alias("loc"),
        "device_id", *extra, "payment_method", "amount", "is_recurring",
    )


def fact_input(stg_tx: DataFrame) -> DataFrame:
    """Current transactions shaped for the fact: renamed ids, minute key, packed location."""
    return _shape(stg_tx, ["customer_ip_address"])


def with_dimension_keys(enrich: DataFrame, dims: Dimensions) -> DataFrame:
    """Look up every dimension key of ``fact_input`` rows (left joins).

    Lookups by text come first, so that rows are short when those of large dimensions shuffle them.
    """
    f = enrich.alias("f")
    date = F.broadcast(dims.date.select(F.col("date_key")))
    time = F.broadcast(dims.time.select(F.col("time_key")))
    cust = dims.customer.select(F.col("customer_id").alias("_cust_id"))
    acct = dims.account.select(F.col("account_id").alias("_acct_id"))
    merch = dims.merchant.select(F.col("merchant_id").alias("_merch_id"))
    chan = dims.channel.select(F.col("channel_name").alias("_chan"), "channel_key")
    loc = dims.location.select(F.col("country_code").alias("_cc"), F.col("state").alias("_st"),
                               F.col("city").alias("_ci"), "location_key")
    dev = dims.device.select(F.col("device_id").alias("_dev"), F.col("user_agent").alias("_ua"),
                             "device_key")
    pay = dims.payment_method.select(F.col("payment_method").alias("_pm"), "payment_method_key")

    out = (f
           .join(date, F.col("f.transaction_date") == F.col("date_key"), "left")
           .join(time, F.col("f.t_key") == F.col("time_key"), "left")
           .join(chan, F.col("f.channel_name") == F.col("_chan"), "left")
           .join(loc, (F.col("f.loc.customer_location_country") == F.col("_cc"))
                 & (F.col("f.loc.customer_location_state") == F.col("_st"))
                 & (F.col("f.loc.customer_location_city") == F.col("_ci")), "left")
           .join(pay, F.col("f.payment_method") == F.col("_pm"), "left")
           .join(dev, (F.col("f.device_id") == F.col("_dev"))
                 & F.col("f.user_agent").eqNullSafe(F.col("_ua")), "left")
           .join(cust, F.col("f.cid") == F.col("_cust_id"), "left")
           .join(acct, F.col("f.aid") == F.col("_acct_id"), "left")
           .join(merch, F.col("f.mid") == F.col("_merch_id"), "left"))
    return out


def fact_transactions(stg_tx: DataFrame, dims: Dimensions, run_ts: dt.datetime,
                      metrics: DataFrame | None = None) -> DataFrame:
    """One row per current transaction with its dimension keys.

    The seven metric columns are typed NULLs unless ``metrics`` (keyed by
    transaction_id, holding any of those columns) is given.
    ``ingestion_ts`` is the load time ``run_ts``.
    """
    # the device lookup needs the agent as well as the device id
    enrich = _shape(stg_tx, ["user_agent"])
    keyed = with_dimension_keys(enrich, dims)
    cols = {
        "transaction_id": F.col("f.transaction_id"),
        "date_key": F.col("date_key"),
        "time_key": F.col("time_key"),
        "customer_id": F.col("_cust_id"),
        "account_id": F.col("_acct_id"),
        "merchant_id": F.col("_merch_id"),
        "channel_key": F.col("channel_key"),
        "location_key": F.col("location_key"),
        "device_key": F.col("device_key"),
        "payment_method_key": F.col("payment_method_key"),
        "amount": F.col("f.amount"),
        "is_recurring": F.col("f.is_recurring"),
    }
    for name, dtype in METRIC_TYPES.items():
        cols[name] = F.lit(None).cast(dtype)
    cols["ingestion_ts"] = instant(run_ts)
    fact = keyed.select(*[c.alias(n) for n, c in cols.items()])
    if metrics is not None:
        fact = fill_metrics(fact, metrics)
    return fact


def fill_metrics(fact: DataFrame, metrics: DataFrame) -> DataFrame:
    """Replace metric placeholders with the values in ``metrics`` (by transaction_id)."""
    present = [c for c in METRIC_TYPES if c in metrics.columns]
    m = metrics.select(F.col("transaction_id").alias("_mid"),
                       *[F.col(c).cast(METRIC_TYPES[c]).alias(f"_m_{c}") for c in present])
    joined = fact.join(m, fact["transaction_id"] == m["_mid"], "left")
    return joined.select(*[
        (F.col(f"_m_{c}").alias(c) if c in present else F.col(c)) for c in FACT_COLUMNS])


def write_fact(fact: DataFrame, path: str) -> None:
    """Write the fact as Parquet partitioned by ``date_key``.

    Only the partitions present in ``fact`` are replaced (dynamic partition
    overwrite), so an incremental run rewrites just the dates it touched.
    Rows are range-partitioned by (date_key, transaction_id): each task writes
    a contiguous run of dates (few files), and a busy date is split across
    tasks instead of landing in one.
    """
    n = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (fact.repartitionByRange(n, "date_key", "transaction_id").write
         .mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("date_key")
         .parquet(path))


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*FACT_COLUMNS)


# ---- reference SQL (DuckDB dialect) ----

FACT_INPUT_SQL = f"""
SELECT transaction_id, transaction_date, strftime(transaction_timestamp, '%H:%M:00') AS t_key,
       customer_id AS cid, account_id AS aid, merchant_id AS mid, channel AS channel_name,
       struct_pack(customer_location_country := customer_location_country,
                   customer_location_state := customer_location_state,
                   customer_location_city := customer_location_city) AS loc,
       device_id, customer_ip_address, payment_method, amount, is_recurring
FROM ({D.CURRENT_TRANSACTIONS_SQL})"""

FACT_TRANSACTIONS_SQL = f"""
WITH stg AS ({D.CURRENT_TRANSACTIONS_SQL}),
dd AS ({D.DIM_DATE_SQL}),
dc AS ({D.DIM_CUSTOMER_SQL}), da AS ({D.DIM_ACCOUNT_SQL}), dm AS ({D.DIM_MERCHANT_SQL}),
ch AS ({D.dim_channel_sql(D.CURRENT_TRANSACTIONS_SQL)}),
pm AS ({D.dim_payment_method_sql(D.CURRENT_TRANSACTIONS_SQL)}),
dv AS ({D.dim_device_sql(D.CURRENT_TRANSACTIONS_SQL)}),
lo AS ({D.dim_location_sql(D.CURRENT_TRANSACTIONS_SQL)})
SELECT t.transaction_id, dd.date_key,
       strftime(t.transaction_timestamp, '%H:%M:00') AS time_key,
       dc.customer_id, da.account_id, dm.merchant_id, ch.channel_key, lo.location_key,
       dv.device_key, pm.payment_method_key, t.amount, t.is_recurring,
       CAST(NULL AS DOUBLE) AS fraud_score, CAST(NULL AS DOUBLE) AS anomaly_score,
       CAST(NULL AS DOUBLE) AS z_score_amount, CAST(NULL AS DECIMAL(18,2)) AS rolling_30d_spend,
       CAST(NULL AS BIGINT) AS velocity_1h, CAST(NULL AS BIGINT) AS device_usage_count_30d,
       CAST(NULL AS BIGINT) AS distinct_merchants_30d,
       TIMESTAMP '2024-05-01 00:00:00' AS ingestion_ts
FROM stg t
LEFT JOIN dd ON t.transaction_date = dd.date_key
LEFT JOIN dc ON t.customer_id = dc.customer_id
LEFT JOIN da ON t.account_id = da.account_id
LEFT JOIN dm ON t.merchant_id = dm.merchant_id
LEFT JOIN ch ON t.channel = ch.channel_name
LEFT JOIN lo ON t.customer_location_country = lo.country_code
            AND t.customer_location_state = lo.state AND t.customer_location_city = lo.city
LEFT JOIN dv ON t.device_id = dv.device_id AND t.user_agent IS NOT DISTINCT FROM dv.user_agent
LEFT JOIN pm ON t.payment_method = pm.payment_method"""


class FactStore:
    """The transaction fact on shared storage, maintained incrementally.

    * ``fact/``: Parquet partitioned by ``date_key``.
    * ``versions/``: the delivery (cursor, date_key) each transaction's fact row
      comes from, so an older delivery never replaces a newer one and a moved
      transaction's old partition is known.  It is split by transaction, and a
      batch reads only the parts that hold its own transactions.
    * ``attempts/``: what a batch is about to write, noted before it touches the
      fact.  After a stop, the next attempt at the batch knows every partition
      in which an unfinished one may have left rows.  ``finish`` moves a batch's
      notes to ``versions/``.
    * ``cursor/``: the newest delivery cursor processed by ``run_increment``.

    ``apply`` rewrites only the ``date_key`` partitions a batch touches (new
    dates and the old dates of replaced rows), and a partition left with no
    rows is overwritten with an empty file set, so a transaction that moved
    to another date appears once, under its new date only.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.fact_path = os.path.join(root, "fact")
        self.versions = KeyedTable(spark, os.path.join(root, "versions"), ["transaction_id"], VERSIONS_SCHEMA)
        self.cursor = WatermarkStore(spark, os.path.join(root, "cursor"))

    def read(self) -> DataFrame:
        return read_fact(self.spark, self.fact_path)

    def _attempts_path(self, batch_key: str) -> str:
        return os.path.join(self.root, "attempts", f"batch={batch_key}")

    def _attempts(self, batch_key: str) -> DataFrame:
        """What the attempts at a batch noted so far."""
        path = self._attempts_path(batch_key)
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], VERSIONS_SCHEMA)
        return self.spark.read.schema(VERSIONS_SCHEMA).parquet(path)

    def finish(self, batch_key: str) -> None:
        """Record an applied batch's versions; a batch that is applied again changes nothing from then on."""
        self.versions.merge(latest_per_key(self._attempts(batch_key), ["transaction_id"], ["ingestion_timestamp"]),
                            newest_by="ingestion_timestamp")

    def apply(self, deliveries: DataFrame, dims: Dimensions, run_ts: dt.datetime,
              batch_key: str) -> DataFrame | None:
        """Upsert a batch of raw transaction deliveries into the fact.

        Returns the replaced and new versions' (customer_id, device_id, event
        time) for a metrics refresh, or None when nothing changed.
        """
        latest = transactions_latest(deliveries, FACT_SOURCE_COLUMNS).transform(stored)
        replaced = self.versions.lookup(latest).transform(stored)
        p = replaced.select("transaction_id", F.col("ingestion_timestamp").alias("_pts"))
        stale = latest.select("transaction_id", "ingestion_timestamp").join(p, "transaction_id") \
            .where(F.col("ingestion_timestamp") <= F.col("_pts")).select("transaction_id").transform(stored)
        winners = latest.join(stale, "transaction_id", "left_anti")
        new_rows = fact_transactions(with_event_time(winners), dims, run_ts).transform(stored)
        event_us = F.unix_micros(parse_event_timestamp(F.col("transaction_timestamp")))
        unfinished = self._attempts(batch_key).transform(stored)
        # the date of the row in the fact; a delivery with an unreadable time has none
        day = (F.col("transaction_date") == F.col("date_key")) & event_us.isNotNull()
        winners.join(F.broadcast(dims.date.select("date_key")), day, "left") \
            .withColumn("event_us", event_us).select(*VERSIONS_SCHEMA.names).write.mode("append").parquet(self._attempts_path(batch_key))
        # rows that an unfinished attempt wrote are replaced just like those of earlier batches
        before = replaced.unionByName(unfinished).join(winners.select("transaction_id"), "transaction_id", "left_semi")
        self._rewrite(winners, new_rows, before.select(F.col("date_key").alias("d")))
        changed = winners.select("customer_id", "device_id", event_us.alias("_ct")) \
            .unionByName(before.select("customer_id", "device_id", F.col("event_us").alias("_ct")))
        return changed.where(F.col("_ct").isNotNull())

    def _rewrite(self, winners: DataFrame, new_rows: DataFrame, old_dates: DataFrame) -> None:
        """Replace the fact rows of ``winners`` (newest deliveries) by ``new_rows``.

        ``old_dates`` (column ``d``) lists the date_key partitions their previous
        versions live in.  Only those and the new rows' partitions are rewritten;
        a partition left empty is overwritten with no rows.
        """
        spark = self.spark
        new_dates = new_rows.select(F.col("date_key").alias("d"))
        # distinct dates of one batch: bounded by the calendar
        touched = [r["d"] for r in old_dates.unionByName(new_dates).distinct().collect()]
        if not touched:
            return
        in_touched = F.col("date_key").isin([d for d in touched if d is not None])
        if None in touched:
            in_touched = in_touched | F.col("date_key").isNull()
        content = new_rows
        if exists(spark, self.fact_path):
            kept = self.read().where(in_touched).join(winners.select("transaction_id"), "transaction_id", "left_anti")
            content = kept.unionByName(new_rows).transform(stored)
        write_fact(content, self.fact_path)
        present = {r["date_key"] for r in content.select("date_key").distinct().collect()}
        for d in touched:
            if d not in present:
                name = "__HIVE_DEFAULT_PARTITION__" if d is None else d.isoformat()
                new_rows.limit(0).drop("date_key").write.mode("overwrite").parquet(
                    os.path.join(self.fact_path, f"date_key={name}"))

    def refresh_metrics(self, stage_tx: DataFrame, changed: DataFrame) -> None:
        """Recompute the trailing-window metrics a batch of changes can affect.

        ``changed`` holds (customer_id, device_id, _ct) of every new and every
        replaced version.  A change at time t of customer c (device d) affects
        c's (d's) rows in [t, t + 30 days], so per key the rows from its
        earliest to 30 days after its latest changed time are recomputed, with
        30 days of context before, and only their date partitions rewritten.
        """
        from fraudlake.plans import metrics as M
        span = M.WINDOW_30D_US
        current = stg_transactions(stage_tx, M.METRIC_COLUMNS + ["transaction_date"]).transform(stored)
        t_cur = F.unix_micros("transaction_timestamp")
        groups = []
        for key, metric_fn in (("customer_id", M.customer_metrics),
                               ("device_id", M.device_usage_count_30d)):
            r = changed.where(F.col(key).isNotNull()).groupBy(key).agg(
                F.min("_ct").alias("_lo"), F.max("_ct").alias("_hi"))
            context = current.join(r, key).where(
                (t_cur >= F.col("_lo") - span) & (t_cur <= F.col("_hi") + span))
            targets = context.where(t_cur >= F.col("_lo")).select("transaction_id")
            values = metric_fn(context.drop("_lo", "_hi")) \
                .join(targets, "transaction_id", "left_semi").transform(stored)
            groups.append(values)
        fact = self.read()
        touched = groups[0].select("transaction_id").unionByName(
            groups[1].select("transaction_id"))
        dates = [r["date_key"] for r in fact.join(touched, "transaction_id", "left_semi")
                 .select("date_key").distinct().collect()]
        if not dates:
            return
        in_dates = F.col("date_key").isin([d for d in dates if d is not None])
        if None in dates:
            in_dates = in_dates | F.col("date_key").isNull()
        rows = fact.where(in_dates)
        replaced = {}
        for g, values in enumerate(groups):
            cols = [c for c in values.columns if c != "transaction_id"]
            rows = rows.join(values.select(F.col("transaction_id").alias(f"_id{g}"),
                                           *[F.col(c).alias(f"_g{g}_{c}") for c in cols],
                                           F.lit(True).alias(f"_hit{g}")),
                             F.col("transaction_id") == F.col(f"_id{g}"), "left")
            replaced.update({c: g for c in cols})
        refreshed = rows.select(*[
            (F.when(F.col(f"_hit{replaced[c]}"),
                    F.col(f"_g{replaced[c]}_{c}").cast(METRIC_TYPES[c]))
             .otherwise(F.col(c)).alias(c) if c in replaced else F.col(c))
            for c in FACT_COLUMNS]).transform(stored)
        write_fact(refreshed, self.fact_path)

    def run_increment(self, stage_tx: DataFrame, dims: Dimensions, run_ts: dt.datetime,
                      with_metrics: bool = False) -> int:
        """Process deliveries at or after the stored cursor; returns rows read.

        Rows that share the cursor's instant may arrive late, so they are read
        again; those known already change nothing.  The run's key is the number
        of finished runs: a run repeated after a stop has the same key, takes all
        of its rows as new, and so refreshes their metrics as well.
        """
        run = f"run-{self.cursor.commits('fact_transactions')}"
        since = self.cursor.get("fact_transactions")
        batch = changed_since(stage_tx, "ingestion_timestamp", since)
        # taken before the rows are: what arrives in between is read again by the next run
        stats = batch.agg(F.count(F.lit(1)).alias("n"),
                          F.unix_micros(F.max("ingestion_timestamp")).alias("hw")).first()
        if not stats["n"]:
            return 0
        changed = self.apply(batch, dims, run_ts, batch_key=run)
        if with_metrics and changed is not None:
            self.refresh_metrics(stage_tx, changed)
        self.finish(run)
        self.cursor.commit("fact_transactions", from_micros(stats["hw"]))
        return int(stats["n"])


VERSIONS_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
    T.StructField("date_key", T.DateType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("event_us", T.LongType()),
])


FACT_WITH_RISK_METRICS_SQL = """
WITH f AS ({fact}), z AS ({z}), r AS ({r}), v AS ({v}), d AS ({d}), m AS ({m})
SELECT f.* REPLACE (z.z_score_amount AS z_score_amount,
                    CAST(r.rolling_30d_spend AS DECIMAL(18,2)) AS rolling_30d_spend,
                    v.velocity_1h AS velocity_1h, d.device_usage_count_30d AS device_usage_count_30d,
                    m.distinct_merchants_30d AS distinct_merchants_30d)
FROM f JOIN z USING (transaction_id) JOIN r USING (transaction_id) JOIN v USING (transaction_id)
JOIN d USING (transaction_id) JOIN m USING (transaction_id)""".format(
    fact=FACT_TRANSACTIONS_SQL, z=_metric_sql.z_score_amount_sql(D.CURRENT_TRANSACTIONS_SQL),
    r=_metric_sql.rolling_30d_spend_sql(D.CURRENT_TRANSACTIONS_SQL),
    v=_metric_sql.velocity_1h_sql(D.CURRENT_TRANSACTIONS_SQL),
    d=_metric_sql.device_usage_count_30d_sql(D.CURRENT_TRANSACTIONS_SQL),
    m=_metric_sql.distinct_merchants_30d_sql(D.CURRENT_TRANSACTIONS_SQL))
