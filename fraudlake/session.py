"""Session settings the library relies on, and the shared work folder.

All instants are handled in UTC: timestamps in the source tables are UTC
instants and every calendar function (dates, hours, minutes of day) must be
evaluated in UTC, whatever the cluster's default zone is.

Intermediate tables that cut lineage (checkpoints, incremental state, staged
copies) live under the folder the cluster names in ``spark.checkpoint.dir``,
which on a real cluster is shared storage reachable by every executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the runtime SQL settings the operators assume (UTC, AQE on)."""
    for key, value in UTC_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only
    when neither is set, which happens in local runs and tests, a private folder
    is created and registered so that ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not current:
        current = tempfile.mkdtemp(prefix="fraudlake-ckpt-")
        sc.setCheckpointDir(current)
        return current
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one job's working tables."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, "fraudlake-work", f"{label}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once, for steps that read it several times or change what it reads.

    It is kept as Parquet in a folder of its own, which takes a fraction of a
    checkpoint's room and lets later steps read only the columns they need.
    """
    path = os.path.join(scratch_dir(df.sparkSession, "stored"), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
