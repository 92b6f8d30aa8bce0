"""Ranking and saving helpers that stay distributed whatever the data size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.session import new_work_dir, shared_root

# monotonically_increasing_id() puts the partition id above bit 33 and the row's
# position inside its partition below it.
_ROW_BITS = 33


def ranked(df: DataFrame, order: Sequence[Column], rank_col: str = "rank", kind: str = "int") -> DataFrame:
    """Number all rows 1..n in a total order, without gathering them into one task.

    The rows are range-partitioned and sorted, then saved to the shared checkpoint folder
    so that the per-partition counts and the row positions come from one and the same
    layout. Offsets per partition (one row each) are summed and broadcast back.
    """
    shared_root(df.sparkSession)
    sorted_df = (
        df.orderBy(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    with_part = sorted_df.withColumn("_part", part)
    counts = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    pos = F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (
        with_part.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.col("_offset") + pos + 1).cast(kind))
        .drop("_mid", "_part", "_offset")
    )


def top_ranked(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in a total order, numbered from 1.

    Spark plans orderBy + limit as a per-partition top-k followed by a merge of k rows per
    partition, so only k x partitions rows ever meet in one place.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh folder under the shared root and read it back.

    What is read more than once is then computed once, and retried tasks start from files that every
    executor reaches.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
