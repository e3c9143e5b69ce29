"""How closely customers are tied to known fraud through devices and addresses they share.

Customers and places (a device or an IP address) form a graph with one link per
customer and place.  A walk starts at a customer with known fraud, follows links at
random and may end before every step; a customer's risk is the probability that it
ends there.  What is passed on in a round is the probability per link, since that is
simply averaged over neighbours: its changes can't grow from round to round, which
bounds what all later rounds can add, for every customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.plans import staging as S
from fraudlake.session import checkpoint_root, stored

NETWORK_COLUMNS = ["customer_id", "device_id", "customer_ip_address"]
#: Chance that the walk ends before a step.
STOP = 0.15
#: A customer or place with more than this share of all links is busy; there are fewer than 2,000 of either.
BUSY_SHARE = 1 / 1000


def customer_places(stg_tx: DataFrame) -> DataFrame:
    """Distinct (customer_id, place) of current transactions; a device and an address are never the same place."""
    def place(kind: str, column: str):
        return F.when(F.col(column).isNotNull(), F.struct(F.lit(kind).alias("kind"), F.col(column).alias("value")))

    places = F.array(place("device", "device_id"), place("address", "customer_ip_address"))
    return stg_tx.select("customer_id", F.explode(places).alias("place")) \
        .where("customer_id IS NOT NULL AND place IS NOT NULL").distinct()


def _averaged(links: DataFrame, values: DataFrame, source: str, target: str) -> DataFrame:
    """Each target's mean of ``y`` over the sources it is linked to.

    ``values`` has one row per source.  Busy sources are few and are broadcast, so
    no task gets all links of one of them.
    """
    columns = [source, "y"]
    busy, rest = F.col(f"{source}_busy"), links.where(~F.col(f"{source}_busy"))
    few = F.broadcast(values.where("busy").select(*columns))
    met = links.where(busy).join(few, source).unionByName(rest.join(values.where("NOT busy").select(*columns), source))
    return met.groupBy(target).agg(F.avg("y").alias("y"), F.first(f"{target}_busy").alias("busy"))


def fraud_network_risk(stg_tx: DataFrame, labels: DataFrame, precision: float = 0.002) -> DataFrame:
    """(customer_id, known_fraud, risk) of every customer with a device or an address.

    ``risk`` is exact up to a relative error of ``precision``.  It is 0 for customers
    that no known fraud reaches, and for all when no linked customer has known fraud.
    Transactions without a customer are left out; an empty table gives no rows.
    """
    checkpoint_root(stg_tx.sparkSession)
    fraud = S.latest_labels(labels.select("transaction_id", "label_time", "is_fraud")).where("is_fraud = 1")
    seeds = stg_tx.select("transaction_id", "customer_id").join(fraud, "transaction_id", "left_semi") \
        .select("customer_id").distinct().withColumn("known_fraud", F.lit(True))
    places = customer_places(stg_tx).transform(stored)
    many = places.count() * BUSY_SHARE
    degree = {c: places.groupBy(c).agg(F.count(F.lit(1)).alias(f"{c}_links")) for c in ("customer_id", "place")}
    customers = degree["customer_id"].join(seeds, "customer_id", "left") \
        .select("customer_id", F.col("customer_id_links").alias("links"),
                F.coalesce("known_fraud", F.lit(False)).alias("known_fraud")).transform(stored)
    links = places
    for c in degree:  # a broadcast again: only busy ones are listed
        listed = degree[c].where(F.col(f"{c}_links") > many).select(c, F.lit(True).alias(f"{c}_busy"))
        links = links.join(F.broadcast(listed), c, "left").fillna(False, [f"{c}_busy"])
    links = links.transform(stored)

    starts = customers.where("known_fraud").count()
    if not starts:
        return customers.select("customer_id", "known_fraud", F.lit(0.0).alias("risk"))
    again = (1 - STOP) ** 2  # a round goes to a place and on to a customer
    state = customers.select("*", (F.col("links") > many).alias("busy"),
                             F.when(F.col("known_fraud"), 1 / (starts * F.col("links"))).otherwise(0.0).alias("y")) \
        .withColumn("risk", STOP * F.col("links") * F.col("y"))
    reached, weight = starts, STOP
    while True:
        weight *= again
        at_places = _averaged(links, state, "customer_id", "place")
        moved = _averaged(links, at_places, "place", "customer_id").select("customer_id", F.col("y").alias("next"))
        state = state.join(moved, "customer_id").select(
            "customer_id", "links", "known_fraud", "busy", F.col("next").alias("y"), (F.col("next") - F.col("y")).alias("change"),
            (F.col("risk") + weight * F.col("links") * F.col("next")).alias("risk")).transform(stored)
        # later rounds add y at its present value, give or take ``change`` for each round until then
        later = weight * again / (1 - again)
        change, n, least = state.agg(
            F.max(F.abs("change")), F.count(F.when(F.col("y") > 0, 1)),
            F.min(F.when(F.col("y") > 0, F.col("risk") / F.col("links") + later * F.col("y")))).first()
        if n == reached and change * later / (1 - again) <= precision * least:
            return state.select("customer_id", "known_fraud",
                                (F.col("risk") + later * F.col("links") * F.col("y")).alias("risk"))
        reached = n


# ---- reference SQL (DuckDB dialect): 80 rounds of the walk ----

FRAUD_NETWORK_RISK_SQL = f"""
WITH RECURSIVE t AS ({S.current_transactions_sql(NETWORK_COLUMNS)}),
links AS (SELECT DISTINCT customer_id, 'd' || device_id AS place FROM t WHERE device_id IS NOT NULL
          UNION ALL SELECT DISTINCT customer_id, 'a' || customer_ip_address FROM t WHERE customer_ip_address IS NOT NULL),
fraud AS (SELECT transaction_id FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
            ORDER BY label_time DESC, is_fraud DESC NULLS LAST) AS _rn FROM fraud_labels) WHERE _rn = 1 AND is_fraud = 1),
c AS (SELECT customer_id, count(*) AS degree, customer_id IN (
        SELECT customer_id FROM t WHERE transaction_id IN (FROM fraud)) AS known_fraud FROM links GROUP BY customer_id),
p AS (SELECT place, count(*) AS degree FROM links GROUP BY place),
steps AS (SELECT a.customer_id AS source, b.customer_id AS target, sum(1.0::DOUBLE / c.degree / p.degree) AS chance
          FROM links a JOIN links b USING (place) JOIN p USING (place) JOIN c ON c.customer_id = a.customer_id
          GROUP BY ALL),
walk AS (SELECT 0 AS round, customer_id, 1.0::DOUBLE / (SELECT count(*) FROM c WHERE known_fraud) AS chance
         FROM c WHERE known_fraud
         UNION ALL
         SELECT max(round) + 1, target, sum(walk.chance * steps.chance * 0.7225)
         FROM walk JOIN steps ON customer_id = source WHERE round < 80 GROUP BY target)
SELECT customer_id, any_value(known_fraud) AS known_fraud, coalesce(sum(0.15 * chance), 0)::DOUBLE AS risk
FROM c LEFT JOIN walk USING (customer_id) GROUP BY customer_id"""
