"""Connected components of an undirected graph given as an edge DataFrame.

Minimum-label propagation with pointer jumping: every vertex starts with the
smallest id among itself and its neighbours; each round takes the smallest
label over each vertex's neighbours and then replaces every label by its
label's label, which roughly halves path lengths per round.  Each round is a
pair of joins and a grouped ``min`` (map-side combined, so a vertex with a
huge degree is pre-reduced), and the labels are checkpointed every round to
keep the lineage short.  Rounds repeat until no label changes; the final
label of every vertex is the smallest id of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component) for every vertex of ``edges``; component = min vertex id."""
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")) \
        .where(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct() \
        .checkpoint(eager=True)
    labels = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("label")) \
        .withColumnRenamed("u", "vertex").checkpoint(eager=True)
    while True:
        # smallest neighbour label
        hop = both.join(labels.withColumnRenamed("vertex", "u"), "u") \
            .groupBy(F.col("v").alias("vertex")).agg(F.min("label").alias("cand"))
        merged = labels.join(hop, "vertex", "left") \
            .select("vertex", F.least("label", F.coalesce("cand", "label")).alias("label"))
        # pointer jumping: adopt the label of the label
        jumped = merged.alias("a").join(
            merged.alias("b"), F.col("a.label") == F.col("b.vertex"), "left") \
            .select(F.col("a.vertex").alias("vertex"),
                    F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label")))
                    .alias("label")).checkpoint(eager=True)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "vertex") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
