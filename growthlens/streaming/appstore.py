"""Continuous cleaning of the App Store fetch log as it arrives.

Redelivered log lines are dropped exactly, however late they come: the streaming state keeps
every fetch_id seen, and a line that arrives late for the first time is kept. Each micro-batch
writes its cleaned records
and its quarantined bodies into folders named by the batch id, overwriting them, so a
batch that is replayed after a failure rewrites exactly the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from growthlens.operators import appstore as store
from growthlens.sources.tables import stream_table


def start_appstore_clean(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean fetch-log files from `source` into `output`/clean and `output`/quarantine."""
    lines = stream_table(spark, source, "appstore_fetches", max_files_per_trigger).dropDuplicates(["fetch_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        store.clean(store.records(batch, dedupe=False)).write.mode("overwrite").parquet(
            f"{output}/clean/batch_id={batch_id}"
        )
        store.quarantined(batch, dedupe=False).write.mode("overwrite").parquet(
            f"{output}/quarantine/batch_id={batch_id}"
        )
        batch.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_appstore_clean(spark: SparkSession, output: str) -> DataFrame:
    """The cleaned App Store records of every committed batch."""
    return spark.read.parquet(f"{output}/clean").drop("batch_id")
