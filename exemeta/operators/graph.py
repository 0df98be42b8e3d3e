"""Reachability over the library dependency graph, by breadth-first joins.

Most names are never imported themselves, so only libraries that are stored and import others can
lie inside a chain. The search runs between those: each round joins the newest reachable pairs with
the edge list and keeps pairs not seen before, so the first round that reaches a name gives its
fewest-edge distance. Every other name then reaches its own libraries and what those reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exemeta.session import pin

# Edges whose names one task gets, a bound on the pairs it holds.
TASK_EDGES = 50_000

# Up to so many pairs between libraries are sent to every task.
BROADCAST_PAIRS = 100_000


def _inner_pairs(links: DataFrame) -> DataFrame:
    """``src, dst, depth`` for every ``src`` that some name imports, by breadth-first search."""
    imported = links.select(F.col("dst").alias("src")).distinct()
    inner = pin(links.join(imported, "src", "left_semi"))
    reach = inner.select("src", "dst", F.lit(1).alias("depth"))
    frontier = reach
    while not frontier.isEmpty():
        step = (
            frontier.select("src", F.col("dst").alias("mid"), "depth")
            .join(inner.select(F.col("src").alias("mid"), "dst"), "mid")
            .groupBy("src", "dst")
            .agg((F.min("depth") + 1).alias("depth"))
        )
        frontier = pin(step.join(reach, ["src", "dst"], "left_anti"))
        reach = reach.unionByName(frontier)
    return reach


def dependency_closure(edges: DataFrame) -> DataFrame:
    """Per name with an outgoing edge: names reachable by one or more edges, and the depth.

    ``edges`` has ``name`` and ``library``. The start counts only if it lies on a cycle.
    """
    links = pin(edges.select(F.col("name").alias("src"), F.col("library").alias("dst")).distinct())
    libraries = links.select(F.col("dst").alias("mid")).distinct()
    itself = libraries.select("mid", F.col("mid").alias("dst"), F.lit(0).alias("depth"))
    behind = pin(itself.unionByName(_inner_pairs(links).withColumnRenamed("src", "mid")))
    if behind.count() <= BROADCAST_PAIRS:
        behind = F.broadcast(behind)
    tasks = -(-links.count() // TASK_EDGES)
    dealt = links.repartition(max(tasks, 1), "src").select("src", F.col("dst").alias("mid"))
    reach = dealt.join(behind, "mid").groupBy("src", "dst").agg((F.min("depth") + 1).alias("depth"))
    return reach.groupBy(F.col("src").alias("name")).agg(
        F.count(F.lit(1)).alias("reachable"), F.max("depth").cast("int").alias("depth")
    )
