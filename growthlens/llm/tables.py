"""Intermediate tables, and bounded filters made from them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.session import new_work_dir

_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def save(df: DataFrame, name: str, batch_bytes: int = 8 << 20) -> DataFrame:
    """Write `df` once to the shared folder and read it back.

    Later steps start from files that every executor reaches, so a lost executor costs no
    recomputation of what came before. Shuffle files of the write are released at its end.
    Python functions in `df` get their rows in batches of about `batch_bytes`, which both the
    executor and its Python workers hold outside the Java heap.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    before = {_CLEAN_SHUFFLES: spark.conf.get(_CLEAN_SHUFFLES, "false"), _BATCH_BYTES: spark.conf.get(_BATCH_BYTES, "64m")}
    spark.conf.set(_CLEAN_SHUFFLES, "true")
    spark.conf.set(_BATCH_BYTES, str(batch_bytes))
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    saved = spark.read.schema(df.schema).parquet(path)
    saved.saved_at = path
    return saved


def discard(saved: DataFrame) -> None:
    """Delete the files of a table that `save` wrote, after the last step that reads them has run."""
    spark = saved.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(saved.saved_at)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def arrow_rows(schema: pa.Schema, **columns: Iterable) -> pa.RecordBatch:
    """A record batch whose unsigned 64-bit columns are passed on as signed ones."""
    arrays = []
    for field in schema:
        values = columns[field.name]
        if isinstance(values, np.ndarray) and values.dtype == np.uint64:
            values = values.view(np.int64)
        arrays.append(values if isinstance(values, pa.Array) else pa.array(values, field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def tidy(run: Callable[..., Iterator[pa.RecordBatch]]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Gives memory that Arrow keeps for reuse back once `run`, a function for mapInArrow, has seen all batches.

    Python workers live on between tasks, so what they keep adds to the needs of every later step.
    """

    @wraps(run)
    def task(*args, **options) -> Iterator[pa.RecordBatch]:
        yield from run(*args, **options)
        pa.default_memory_pool().release_unused()

    return task


class KeyFilter:
    """Which 64-bit keys may be in a column: a bitmap of fixed size, so safe to send to all tasks.

    It never misses a key of the column. Other keys pass with a probability equal to the filled
    share of the bitmap, so it only saves work: callers still join or group exactly.
    """

    def __init__(self, keys: DataFrame, column: str, bits: int = 26):
        slot = F.col(column).bitwiseAND(F.lit((1 << bits) - 1))
        filled = (
            keys.select(F.shiftright(slot, 6).alias("word"), _bit(slot).alias("mask"))
            .groupBy("word")
            .agg(F.bit_or("mask").alias("mask"))
            .toArrow()
        )
        self.slots = np.uint64((1 << bits) - 1)
        bitmap = np.zeros(1 << (bits - 6), np.int64)
        bitmap[filled["word"].to_numpy()] = filled["mask"].to_numpy()
        self._shared = keys.sparkSession.sparkContext.broadcast(bitmap)

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        slot = keys.view(np.uint64) & self.slots
        words = self._shared.value.view(np.uint64)[slot >> np.uint64(6)]
        return (words >> (slot & np.uint64(63))) & np.uint64(1) == 1



def _bit(slot: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))


