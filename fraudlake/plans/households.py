"""Households: customers connected through jointly owned accounts, transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.operators.graph import connected_components
from fraudlake.plans.staging import STG_ACCOUNTS_SQL


def joint_account_edges(stg_accounts: DataFrame) -> DataFrame:
    """Owner-to-co-owner links; NULL owners, NULL or empty lists and self-links give none."""
    return (stg_accounts.where(F.col("customer_id").isNotNull())
            .select(F.col("customer_id").alias("src"),
                    F.explode("joint_customer_ids").alias("dst"))
            .where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))))


def joint_account_households(stg_accounts: DataFrame) -> DataFrame:
    comps = connected_components(joint_account_edges(stg_accounts))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("household_size"))
    return comps.join(sizes, "component").select(
        F.col("vertex").alias("customer_id"), F.col("component").alias("household_id"),
        F.col("household_size").cast("long"))


JOINT_ACCOUNT_HOUSEHOLDS_SQL_TEMPLATE = """
WITH RECURSIVE e0 AS (
  SELECT customer_id AS u, unnest(joint_customer_ids) AS v FROM ({stg_accounts})
  WHERE customer_id IS NOT NULL),
e AS (SELECT u, v FROM e0 WHERE v IS NOT NULL AND u <> v
      UNION SELECT v, u FROM e0 WHERE v IS NOT NULL AND u <> v),
reach(a, b) AS (SELECT u, v FROM e UNION SELECT r.a, e.v FROM reach r JOIN e ON r.b = e.u),
comp AS (SELECT a AS customer_id, least(a, min(b)) AS household_id FROM reach GROUP BY a)
SELECT customer_id, household_id, count(*) OVER (PARTITION BY household_id) AS household_size
FROM comp"""

JOINT_ACCOUNT_HOUSEHOLDS_SQL = JOINT_ACCOUNT_HOUSEHOLDS_SQL_TEMPLATE.format(stg_accounts=STG_ACCOUNTS_SQL)
