"""Streaming maintenance of the transaction fact.

Each micro-batch of deliveries is upserted into the ``FactStore``: the newest
delivery of each transaction wins (an older one never overwrites it), only
the date partitions the batch touches are rewritten, and the micro-batch id
keys the bookkeeping so a replay changes nothing.  ``ingestion_ts`` is the
processing time of the micro-batch that wrote the row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from fraudlake.plans.facts import Dimensions, FactStore
from fraudlake.sources.schemas import TRANSACTIONS


def run_fact_stream(spark: SparkSession, source_dir: str, store: FactStore, dims: Dimensions,
                    checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    stream = (spark.readStream.schema(TRANSACTIONS)
              .options(**{"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {})
              .parquet(source_dir))

    def upsert(batch_df, epoch_id):
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        store.apply(batch_df, dims, now, batch_key=f"epoch-{epoch_id}")
        store.finish(f"epoch-{epoch_id}")

    query = (stream.writeStream.foreachBatch(upsert)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
