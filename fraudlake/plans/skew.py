"""Do models see the same feature values when they serve as when they are trained?"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.plans import features as FE
from fraudlake.plans.feature_registry import FeatureStore

SERVED = "served_"
COUNTS = ("equal", "changed", "only_served", "only_training")


def with_training_values(served: DataFrame, store: FeatureStore, history: Mapping[str, DataFrame],
                         references: Sequence[str], names: Sequence[str], asked_at: str = "request_ts") -> DataFrame:
    """Each served row, its features ``names`` renamed to ``served_*``, with what training would use for that moment."""
    renamed = served.withColumnsRenamed({n: SERVED + n for n in names})
    return store.training_set(renamed, history, references, spine_ts=asked_at)


def feature_skew(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per feature: how its served values compare with those of training, over all ``rows``.

    Two missing values are equal, and so are two NaN.  ``max_difference`` leaves out
    differences from NaN.  Without rows, all counts are 0.
    """
    def compare(name: str) -> DataFrame:
        served, trained = F.col(SERVED + name).cast("double"), F.col(name).cast("double")
        case = F.when(served.eqNullSafe(trained), "equal").when(trained.isNull(), "only_served") \
            .when(served.isNull(), "only_training").otherwise("changed")
        return rows.select(F.lit(name).alias("feature"), case.alias("case"), F.abs(served - trained).alias("difference"))

    differs = (F.col("case") == "changed") & ~F.isnan("difference")
    counted = reduce(DataFrame.unionByName, map(compare, names)).groupBy("feature").agg(
        F.count(F.lit(1)).alias("served_rows"), *[F.count(F.when(F.col("case") == c, 1)).alias(c) for c in COUNTS],
        F.max(F.when(differs, F.col("difference"))).alias("max_difference"))
    every = rows.sparkSession.createDataFrame([(n,) for n in names], "feature string")
    return every.join(counted, "feature", "left").fillna(0, ["served_rows", *COUNTS])


# ---- reference SQL (DuckDB dialect) ----

_NAMES = ("conv_rate", "conv_rate_plus_val1", "conv_rate_plus_val2")
_AS_SERVED = """(SELECT DISTINCT driver_id, val_to_add, val_to_add_2, NULL AS label_driver_reported_satisfaction,
                        TIMESTAMPTZ '2024-05-01 08:00:00+00' AS event_timestamp FROM driver_entity_rows)"""

TRAINING_SERVING_SKEW_SQL = f"""
WITH served AS ({FE.LOG_SERVED_FEATURES_SQL}),
trained AS ({FE.FEATURE_SERVICE_V3_TRAINING_SQL.replace("driver_entity_rows", _AS_SERVED)}),
both_values AS (SELECT s, t FROM served s LEFT JOIN trained t ON s.driver_id = t.driver_id
           AND s.val_to_add IS NOT DISTINCT FROM t.val_to_add AND s.val_to_add_2 IS NOT DISTINCT FROM t.val_to_add_2),
v AS ({" UNION ALL ".join(f"SELECT '{n}' AS feature, s.{n}::DOUBLE AS a, t.{n}::DOUBLE AS b FROM both_values" for n in _NAMES)})
SELECT feature, count(*) AS served_rows, count(*) FILTER (a IS NOT DISTINCT FROM b) AS equal,
       count(*) FILTER (a <> b) AS changed, count(*) FILTER (a IS NOT NULL AND b IS NULL) AS only_served,
       count(*) FILTER (a IS NULL AND b IS NOT NULL) AS only_training,
       max(abs(a - b)) FILTER (a <> b AND NOT isnan(a) AND NOT isnan(b)) AS max_difference
FROM v GROUP BY feature"""
