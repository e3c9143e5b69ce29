"""Streaming load of a raw zone table into stage.

The stream follows the record of landings, not the files themselves: a retried
batch has new files, but the same date and id.  Every micro-batch loads the batches
that landed since and replaces what stage holds of them, so a batch that is landed
or loaded again leaves one copy.  ``trigger(availableNow=True)`` processes whatever
has landed and stops, which suits an hourly schedule; a restart resumes at the
checkpoint.  There is no event-time watermark: rows are kept however late they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.sources import lake


def run_raw_to_stage(spark: SparkSession, raw_root: str, stage_root: str, checkpoint: str,
                     table: str = "transactions", max_landings_per_trigger: int | None = None) -> None:
    """Load every landing of ``table`` not loaded yet, then stop."""
    options = {"maxFilesPerTrigger": max_landings_per_trigger} if max_landings_per_trigger else {}
    landings = spark.readStream.schema(lake.LANDING_SCHEMA).options(**options).parquet(lake.landings_path(raw_root))

    def load(batch: DataFrame, _: int) -> None:
        lake.load_batches(batch.where(F.col("table_name") == table), raw_root, stage_root, table)

    query = (landings.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
