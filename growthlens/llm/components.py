"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.tables import save


def _toward_lowest(edges: DataFrame, keep: str) -> tuple[DataFrame, DataFrame]:
    """Link every neighbour chosen by `keep` (and, for small stars, the node) to the lowest one."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    linked = edges.join(lowest, "a").where(keep).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return linked, lowest


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every linked node; the component is its smallest node id.

    Each step links neighbours to the lowest node around them and leaves no more links than
    before; it takes a number of steps logarithmic in the number of nodes. Links may repeat,
    point either way or join a node to itself. Nodes without a link to another are not returned.
    """
    a, b = F.col(left), F.col(right)
    edges = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    edges, mark = save(edges, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
        both = edges.union(edges.select("b", "a"))
        large, _ = _toward_lowest(both, "b > a")
        large = large.where("a != b").distinct()
        small, lowest = _toward_lowest(large, "b != low")
        edges = save(small.union(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
