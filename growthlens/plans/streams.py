"""Streaming jobs run to completion over a data folder, returning what they wrote.

Each call starts the stream on the folder's table files with an available-now trigger,
waits for it to drain, and reads the result table back. Outputs and checkpoints live in a
fresh folder under the session's shared root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.session import new_work_dir
from growthlens.sources.tables import table_glob
from growthlens.streaming.appstore import read_appstore_clean, start_appstore_clean
from growthlens.streaming.campaigns import read_campaign_metrics, start_campaign_metrics
from growthlens.streaming.listings import read_play_listings_clean, start_play_listings_clean


def play_listings_stream_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Light Play Store cleaning, run as a restartable stream over the export lines."""
    work = new_work_dir(spark, "play_listings_stream")
    start_play_listings_clean(
        spark, table_glob(data_dir, "play_listings"), f"{work}/out", f"{work}/checkpoint"
    ).awaitTermination()
    return read_play_listings_clean(spark, f"{work}/out")


def appstore_stream_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """App Store cleaning, run as a restartable stream over the fetch log."""
    work = new_work_dir(spark, "appstore_stream")
    start_appstore_clean(
        spark, table_glob(data_dir, "appstore_fetches"), f"{work}/out", f"{work}/checkpoint"
    ).awaitTermination()
    return read_appstore_clean(spark, f"{work}/out")


def campaign_stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored campaign rows maintained by the upload stream; a newer export replaces the older one."""
    work = new_work_dir(spark, "campaign_stream")
    start_campaign_metrics(
        spark,
        table_glob(data_dir, "workbook_sheets"),
        table_glob(data_dir, "sheet_rows"),
        f"{work}/out",
        f"{work}/checkpoint",
    ).awaitTermination()
    return read_campaign_metrics(spark, f"{work}/out")
