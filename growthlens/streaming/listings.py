"""Continuous light cleaning of Play Store export lines as export files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from growthlens.operators.listings import light_clean
from growthlens.sources.tables import stream_table


def start_play_listings_clean(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean export files from `source` (a folder or glob) into a Parquet table at `output`.

    The cleaning is a pure projection, and the file sink records each committed batch in
    its own log under `output`, so a stopped or failed job restarted on the same
    `checkpoint` neither loses nor repeats lines. Late-loaded files are simply new files.
    """
    cleaned = light_clean(stream_table(spark, source, "play_listings", max_files_per_trigger))
    writer = cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output)


def read_play_listings_clean(spark: SparkSession, output: str) -> DataFrame:
    """The cleaned listings written so far (only committed batches are visible)."""
    return spark.read.parquet(output)
