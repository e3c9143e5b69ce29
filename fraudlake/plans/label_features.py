"""Fraud rates of a transaction's merchant and device, from the labels known before it.

For a transaction at ``t``, every other transaction with the same merchant (or
device) counts with the decision that its labels gave before ``t``.  A label is
therefore an event at its place: it adds its decision and takes back the one that
it replaces.  Counts at ``t`` are prefix sums of these events, less the
transaction's own, so a merchant with a third of all rows is split by time.

``LabelFeatureStore`` keeps deliveries, labels and features between runs.  A run
works out which places changed and since when, and computes the features of later
transactions there anew.  It stores them before it stores its input: a run that
was stopped and gets its input again therefore ends like one that wasn't.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlake.functions.timestamps import parse_event_timestamp
from fraudlake.operators.windows import prefix_sums
from fraudlake.plans import staging as S
from fraudlake.session import checkpoint_root, stored
from fraudlake.sources.keyed import KeyedTable
from fraudlake.sources.schemas import TRANSACTIONS

COLUMNS = ["transaction_timestamp", "merchant_id", "device_id"]
_VERSION = ["ingestion_timestamp", *[f.name for f in TRANSACTIONS.fields if f.name in COLUMNS]]
VERSION_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("version", T.StructType([T.StructField(c, TRANSACTIONS[c].dataType) for c in _VERSION]))])
#: ``decision``: 1 fraud, 0 none, -1 undecided.
LABEL_SCHEMA = T.StructType().add("transaction_id", "long").add("label_time", "timestamp").add("decision", "integer")
FEATURE_SCHEMA = T.StructType().add("transaction_id", "long") \
    .add("merchant_labels", "long").add("merchant_fraud_rate", "double") \
    .add("device_labels", "long").add("device_fraud_rate", "double").add("is_current", "boolean")


def _by_place(transactions: DataFrame) -> DataFrame:
    """One row for the merchant and one for the device (if any) of each ``version``."""
    def place(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value"))

    places = F.array(place("merchant", F.col("version.merchant_id")), place("device", F.col("version.device_id")))
    return transactions.withColumn("_place", F.explode(places)).where("_place.value IS NOT NULL") \
        .select("*", "_place.kind", "_place.value").drop("_place", "version")


def _with_time(transactions: DataFrame) -> DataFrame:
    """Transactions with a readable time, as ``t`` in microseconds."""
    return transactions.withColumn("t", F.unix_micros(parse_event_timestamp(F.col("version.transaction_timestamp")))) \
        .where("t IS NOT NULL")


def label_events(labels: DataFrame) -> DataFrame:
    """What each label adds to the counts of decided (``n``) and fraudulent (``f``) transactions."""
    before = F.lag("decision", 1, -1).over(Window.partitionBy("transaction_id").orderBy("label_time"))
    return labels.select("transaction_id", F.unix_micros("label_time").alias("at"), "decision", before.alias("_before")) \
        .select("transaction_id", "at",
                ((F.col("decision") >= 0).cast("long") - (F.col("_before") >= 0).cast("long")).alias("n"),
                ((F.col("decision") == 1).cast("long") - (F.col("_before") == 1).cast("long")).alias("f")) \
        .where("n != 0 OR f != 0")


def label_features(wanted: DataFrame, transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Features of the transactions in ``wanted`` among all ``transactions`` and ``labels``.

    ``wanted`` and ``transactions`` hold (transaction_id, version), one row per
    transaction; ``labels`` has one row per transaction and label time.
    """
    probes = _by_place(_with_time(wanted))
    labelled = _with_time(transactions).join(label_events(labels), "transaction_id")
    events = _by_place(labelled).join(probes.select("kind", "value").distinct(), ["kind", "value"], "left_semi")
    none = F.lit(None).cast("long")
    points = events.select("kind", "value", F.col("at").alias("_x"), F.lit(0).alias("_kind"), "n", "f",
                           none.alias("transaction_id")) \
        .unionByName(probes.select("kind", "value", (F.col("t") - 1).alias("_x"), F.lit(1).alias("_kind"),
                                   none.alias("n"), none.alias("f"), "transaction_id"))
    own = labelled.where("at < t").groupBy("transaction_id").agg(F.sum("n").alias("own_n"), F.sum("f").alias("own_f"))
    sums = prefix_sums(points, ["kind", "value"], ["n", "f"]).groupBy("transaction_id").agg(*[
        F.max(F.when(F.col("kind") == kind, F.col(v))).alias(f"{kind}_{v}")
        for kind in ("merchant", "device") for v in ("n", "f")])
    counted = wanted.select("transaction_id", parse_event_timestamp(F.col("version.transaction_timestamp"))
                            .isNotNull().alias("is_current")) \
        .join(sums, "transaction_id", "left").join(own, "transaction_id", "left")

    def others(column: str, own_column: str) -> Column:
        return F.col(column) - F.coalesce(F.col(own_column), F.lit(0))

    def rate(kind: str) -> Column:
        n = others(f"{kind}_n", "own_n")
        return F.when(n > 0, others(f"{kind}_f", "own_f") / n)

    return counted.select(
        "transaction_id",
        others("merchant_n", "own_n").alias("merchant_labels"), rate("merchant").alias("merchant_fraud_rate"),
        others("device_n", "own_n").alias("device_labels"), rate("device").alias("device_fraud_rate"), "is_current")


def _changed(new: DataFrame, table: KeyedTable, column: str) -> DataFrame:
    """Rows of ``new`` that are missing in ``table`` or have a greater ``column``, with the ``old`` one."""
    old = table.lookup(new).withColumnRenamed(column, "old")
    return new.join(old, table.keys, "left").where(F.col("old").isNull() | (F.col(column) > F.col("old"))) \
        .transform(stored)


def _applied(table: KeyedTable, changed: DataFrame) -> DataFrame:
    """The stored rows as they will be with ``changed``."""
    return table.read().join(changed.select(*table.keys), table.keys, "left_anti") \
        .unionByName(changed.select(*table.schema.names))


class LabelFeatureStore:
    """Features of all current transactions below ``root``, kept up to date run by run."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        checkpoint_root(spark)
        self.transactions = KeyedTable(spark, os.path.join(root, "transactions"), ["transaction_id"], VERSION_SCHEMA, buckets)
        self.labels = KeyedTable(spark, os.path.join(root, "labels"), ["transaction_id", "label_time"], LABEL_SCHEMA, buckets)
        self.features = KeyedTable(spark, os.path.join(root, "features"), ["transaction_id"], FEATURE_SCHEMA, buckets)

    def run(self, deliveries: DataFrame, labels: DataFrame) -> None:
        """Take in new transaction deliveries and label rows, in any order and as often as they come.

        Any split of the input into runs gives the same features.  Deliveries
        without an ingestion time and labels without a label time are left out.
        """
        versions = S.transactions_latest(deliveries, COLUMNS) \
            .select("transaction_id", F.struct(*_VERSION).alias("version"))
        decisions = labels.where("label_time IS NOT NULL").groupBy("transaction_id", "label_time") \
            .agg(F.max(F.coalesce("is_fraud", F.lit(-1))).cast("int").alias("decision"))
        moved = _changed(versions, self.transactions, "version")
        decided = _changed(decisions, self.labels, "decision")
        transactions, all_labels = _applied(self.transactions, moved), _applied(self.labels, decided)

        # a changed label counts from its own time on, a changed transaction from its first label on
        since = decided.select("transaction_id", "label_time") \
            .unionByName(all_labels.join(moved, "transaction_id", "left_semi").select("transaction_id", "label_time")) \
            .groupBy("transaction_id").agg(F.unix_micros(F.min("label_time")).alias("since"))
        before = moved.where("old IS NOT NULL").select("transaction_id", F.col("old").alias("version"))
        places = _by_place(transactions.unionByName(before).join(since, "transaction_id")) \
            .groupBy("kind", "value").agg(F.min("since").alias("since"))
        later = _by_place(_with_time(transactions)).join(places, ["kind", "value"]).where("t > since")
        wanted = later.select("transaction_id").unionByName(moved.select("transaction_id")).distinct()
        wanted = transactions.join(wanted, "transaction_id", "left_semi").transform(stored)

        self.features.merge(label_features(wanted, transactions, all_labels))
        self.labels.merge(decided)
        self.transactions.merge(moved)

    def read(self) -> DataFrame:
        """One row per current transaction; transactions that became unreadable are left out."""
        return self.features.read().where("is_current").drop("is_current")
