"""Per-node views of the radio pairs, computed without windows over raw pairs.

Each is computed from pairs pre-aggregated per (arrival hour, run, node,
band) and expanded back to one row per pair, instead of a window over raw
pairs: the aggregate combines map-side, so many copies of one run in one
hour never have to meet in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meshkpi.operators.summary import node_band_cells

NODE = ["optimizationid", "arrival_hour", "nodemac"]


def node_radio_rank(pairs: DataFrame) -> DataFrame:
    """Number each node's pairs from 1 in proposed-band order.

    Pairs with equal proposed band are interchangeable, so a cell of m such
    pairs after an offset s takes the numbers s+1 .. s+m.
    """
    cells = pairs.groupBy(*NODE, "band", "opt_band").agg(F.count(F.lit(1)).alias("m"))
    before = Window.partitionBy(*NODE).orderBy("opt_band", "band").rowsBetween(Window.unboundedPreceding, -1)
    ranked = cells.withColumn("s", F.coalesce(F.sum("m").over(before), F.lit(0)))
    return ranked.select(
        "optimizationid", "arrival_hour", "nodemac", "band",
        F.explode(F.sequence(F.col("s") + 1, F.col("s") + F.col("m"))).alias("nodewin"),
    ).withColumn("nodewin", F.col("nodewin").cast("int"))


def node_has_uplink(pairs: DataFrame) -> DataFrame:
    """Spread 'Y' over all pairs of a node when any of them is an extender uplink."""
    cells = node_band_cells(pairs)
    node = Window.partitionBy(*NODE)
    spread = cells.withColumn("nodewithparent", F.max("band_withparent").over(node))
    return spread.select(
        "optimizationid", "arrival_hour", "nodemac", "band", "nodewithparent",
        F.explode(F.sequence(F.lit(1), F.col("pairs"))).alias("_copy"),
    ).drop("_copy")


def node_band_count(pairs: DataFrame) -> DataFrame:
    """Each pair with the number of pairs sharing its hour, run, node and band."""
    cells = node_band_cells(pairs)
    return cells.select(
        "optimizationid", "arrival_hour", "nodemac", "band",
        F.col("pairs").alias("nodebandcount"),
        F.explode(F.sequence(F.lit(1), F.col("pairs"))).alias("_copy"),
    ).drop("_copy")
