"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_label: int, most: int) -> DataFrame:
    """Up to `per_label` documents of each label value and `most` in all, with their `label`.

    labels: (doc_id, label); a document with several labels keeps the smallest. The choice
    follows a hash of doc_id, so it is the same in every run. Its size is bounded by the two
    parameters, which is why it may be sent to all tasks; only chosen texts are then read on.
    """
    one = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.min(label).alias(label))
    spread = F.xxhash64("doc_id")
    # Hashes are spread evenly, so a label's first rows are found below a known hash. Ranking only
    # those keeps its task small however many rows have the label.
    # The largest labels, at most `most` of them, are enough to send to all tasks.
    enough = per_label + 8 * per_label**0.5 + 64
    sizes = one.groupBy(label).agg(F.count("*").alias("_size")).where(F.col("_size") > enough)
    large = F.broadcast(sizes.orderBy(F.desc("_size"), label).limit(most))
    early = one.join(large, label, "left").where((spread / 2.0**64 + 0.5) * F.coalesce("_size", F.lit(0)) <= enough)
    rank = F.row_number().over(Window.partitionBy(label).orderBy(spread, "doc_id"))
    chosen = early.withColumn("_rank", rank).where(F.col("_rank") <= per_label).orderBy("_rank", spread).limit(most)
    return documents.join(F.broadcast(chosen.select("doc_id", label)), "doc_id")
