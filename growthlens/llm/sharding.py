"""Longest-processing-time sharding of documents, with equal texts kept together."""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.llm.tables import save
from growthlens.llm.token_counts import digests

OVERHEAD = 16
# Group sizes are told apart to one part in 2**SIZE_BITS, so there are at most a few ten thousand
# different ones, whatever the data.
SIZE_BITS = 10


def numbered(df: DataFrame, keys: list[str], order: list[str], name: str, parts: int = 256) -> DataFrame:
    """Number the rows of each key from 0 without gaps.

    Rows of a key are numbered in `parts` hash ranges on their own and then moved behind those
    of the ranges before, so a key with most of the rows is still spread over many tasks.
    """
    df = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(*keys, "_part").agg(F.count("*").alias("_n"))
    counts = counts.select(*keys, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*order)) - 1
    return df.withColumn("_at", within).join(counts, [*keys, "_part"]).withColumn(name, F.col("_before") + F.col("_at")).drop("_part", "_at", "_before")


def place(sizes: np.ndarray, counts: np.ndarray, shards: int) -> list[np.ndarray]:
    """How many groups of each size, given largest first, go to each shard.

    Every group goes to the shard with the least load so far. Where one size has many groups,
    all shards are first filled up evenly in one step, and the heap places the rest.
    """
    load = np.zeros(shards)
    result = []
    for size, count in zip(sizes, counts):
        given = np.zeros(shards, np.int64)
        if count > shards:
            ascending = np.sort(load)
            levels = (np.cumsum(ascending) + count * size) / np.arange(1, shards + 1)
            level = levels[np.flatnonzero(levels >= ascending)[-1]]
            given = np.maximum(0, (level - load) // size).astype(np.int64)
            load = load + given * size
        heap = [(amount, shard) for shard, amount in enumerate(load)]
        heapq.heapify(heap)
        for _ in range(int(count - given.sum())):
            amount, shard = heap[0]
            heapq.heapreplace(heap, (amount + size, shard))
            given[shard] += 1
            load[shard] = amount + size
        result.append(given)
    return result


def _size_class(size: Column) -> Column:
    """Sizes that agree in their leading SIZE_BITS bits share a class; classes keep their order."""
    drop = F.greatest(F.floor(F.log2(size)) - SIZE_BITS, F.lit(0)).cast("int")
    return drop.cast("long") * (2 << SIZE_BITS) + F.call_function("shiftright", size, drop)


def shard_by_size(documents: DataFrame, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) with near-equal bytes per shard.

    Documents with equal texts form a group that stays together; groups go largest first to the
    least-loaded shard. size is the text's UTF-8 bytes plus 16. A null text counts as an empty
    one: size 16, text_crc32 0, and in the same group. slot numbers a shard's documents from 0
    without gaps. law is `bytes`; grown_shard is null, since this law says nothing about growth.
    doc_id must be unique and not null; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = save(
        documents.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            *digests(F.col("text")),
        ),
        "document_sizes",
    )
    groups = rows.groupBy("high", "low").agg(F.sum("size").alias("size")).withColumn("kind", _size_class(F.col("size")))
    kinds = groups.groupBy("kind").agg(F.count("*").alias("n"), F.sum("size").alias("size")).orderBy(F.desc("kind")).toArrow()
    counts = kinds["n"].to_numpy()
    placed = place(kinds["size"].to_numpy() / np.maximum(counts, 1), counts, shards)
    plan = documents.sparkSession.createDataFrame(
        [(k, np.cumsum(given).tolist()) for k, given in zip(kinds["kind"].to_pylist(), placed)], "kind long, ends array<long>"
    )
    number = numbered(groups, ["kind"], ["high", "low"], "number").join(plan, "kind")
    chosen = number.select("high", "low", F.size(F.filter("ends", lambda end: end <= F.col("number"))).alias("shard"))
    sharded = save(rows.join(chosen, ["high", "low"]), "document_shards")
    return numbered(sharded, ["shard"], ["doc_id"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
