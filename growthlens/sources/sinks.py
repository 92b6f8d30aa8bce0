"""Writers for job outputs: Parquet tables, JSON records, report text and block files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: tuple[str, ...] = ()) -> None:
    """Write a result table as Parquet, optionally partitioned by the given columns."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_records(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON object per row, NULL fields written explicitly as null."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def write_text_file(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """Write a small text column (a report, a few blocks) as one file in `path`.

    Only for outputs already reduced to a handful of rows, such as a report or top-k copy.
    """
    df.select(F.col(column).alias("value")).coalesce(1).write.mode(mode).option("lineSep", "\n").text(path)


def write_partitioned_text(df: DataFrame, key: str, column: str, path: str, mode: str = "overwrite") -> None:
    """Write a text column into one folder per key value (for example one per draft)."""
    df.select(key, F.col(column).alias("value")).write.mode(mode).partitionBy(key).text(path)
