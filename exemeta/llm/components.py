"""Connected components of a graph of links, by joins that shrink the graph to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exemeta.llm.common import stored


def _to_smallest(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """One star step over edges (u, v).

    Every node u learns the smallest node m among itself and its neighbours, and hands m to its
    larger neighbours (``keep_larger``) or to its smaller ones and itself.
    """
    if keep_larger:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        both = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    smallest = smallest.select("u", F.least("u", "m").alias("m"))
    joined = both.join(smallest, "u")
    if keep_larger:
        out = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = joined.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            smallest.where("u != m").select("u", F.col("m").alias("v")))
    return out.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (u, v): the smallest node it reaches.

    Alternates the two star steps until the edges stop changing, which takes a number of rounds
    logarithmic in the number of nodes. Self-links and repeated links do no harm; nodes without
    a link to another node are absent from the result. Each round is a stored table, and only
    its row count and checksum reach the driver.
    """
    edges = edges.select("u", "v").where("u != v")
    before = None
    while True:
        edges = stored(_to_smallest(_to_smallest(edges, True), False), "components")
        # An empty graph has no checksum and ends the loop at once.
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before or now[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
