"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.storage import saved


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Map each node of ``edges`` to the smallest node it can reach.

    Returns ``node`` and ``component`` for every node with at least one edge
    to another node; null ends and loops are ignored. Each round points every
    node's larger neighbours, then its smaller ones, at its smallest one, until
    the edges form stars around the smallest nodes. The number of rounds grows
    with the logarithm of the longest path, and each is a partial aggregate and
    a join, so a hub's edges need not meet in one task.
    """
    u, v = F.col(src).cast("long"), F.col(dst).cast("long")
    now = (edges.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v"))
           .where(u.isNotNull() & v.isNotNull() & (u != v)).distinct())
    now, before = saved(now), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                now.select("v", "v").distinct()).toDF("node", "component")
        before = state
        both = now.union(now.select("v", "u"))
        larger = (both.join(_lowest_neighbour(both), "u").where("v > u")
                  .select(F.col("v").alias("u"), F.least("u", "m").alias("v")))
        larger = saved(larger.distinct())
        smaller = larger.join(_lowest_neighbour(larger), "u")
        now = saved(smaller.select("u", F.col("m").alias("v"))
                    .union(smaller.where("v != m").select("v", "m")).distinct())
