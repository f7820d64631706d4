"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshkpi.llm.work import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every id that an edge names.

    edges has two long columns a and b.  The alternating star method points
    every node at ever smaller neighbours until each component is a star around
    its smallest id; the number of rounds grows with the logarithm of the graph.
    Minima are combined before the shuffle, so a node with very many edges is no
    hot spot.  Links take little room as files but much in memory, so they are joined
    by merging and never broadcast, which would gather them on the driver.  Returns (id, component), one row per id; edges with a null end or
    two equal ends link nothing and bring no row.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    links = stored(links, "links")
    before = None
    while True:
        both = links.union(links.select("lo", "hi"))
        near = both.groupBy("hi").agg(F.min("lo").alias("m")).select("hi", F.least("hi", "m").alias("m"))
        links = both.join(near.hint("merge"), "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo")).distinct()
        near = links.groupBy("hi").agg(F.min("lo").alias("m"))
        moved = links.join(near.hint("merge"), "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        links = stored(near.select("hi", F.col("m").alias("lo")).union(moved).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("hi").alias("id"), F.col("lo").alias("component")).union(
        links.select("lo", "lo").distinct()
    )
