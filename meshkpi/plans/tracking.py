"""Reports that follow networks over time: what became of a proposal.

Firmware periods of access points, radar state per channel, the share of runs that
reach each step from delivery to success, and whether networks took over the
channels they were offered.  Instants come from the responses' own UTC texts, and
every report first reduces repeated deliveries to one value, so they add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meshkpi.functions.runs import decimal_number, event_hour
from meshkpi.functions.slots import arrival_hour
from meshkpi.operators import outcomes as OC
from meshkpi.operators import topology as TP
from meshkpi.plans.insights import STAGING, utc_instant
from meshkpi.sources.storage import read_table


def firmware_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which an access point ran one firmware version, in order.

    Going back to an older version starts a new period.  If deliveries of one
    instant disagree, the greatest version text counts.
    """
    nodes = read_table(spark, tables_dir, STAGING).select(utc_instant(F.col("createdAt")).alias("ts"), F.explode("topology").alias("n"))
    sightings = (
        nodes.select("ts", F.col("n.id").alias("nodemac"), F.col("n.firmwareVersion").alias("firmwareVersion"))
        .dropna().groupBy("nodemac", "ts").agg(F.max("firmwareVersion").alias("firmwareVersion"))
    )
    in_time = Window.partitionBy("nodemac").orderBy("ts")
    changed = sightings.withColumn("changed", ~F.col("firmwareVersion").eqNullSafe(F.lag("firmwareVersion").over(in_time)))
    periods = (
        changed.withColumn("period", F.sum(F.col("changed").cast("int")).over(in_time))
        .groupBy("nodemac", "period", "firmwareVersion")
        .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"), F.count("*").alias("sightings"))
    )
    replaced = F.lead("first_seen").over(Window.partitionBy("nodemac").orderBy("period"))
    return periods.withColumn("replaced_at", replaced).select(
        "nodemac", "firmwareVersion", "first_seen", "last_seen", "replaced_at", "sightings"
    )


def radar_channel_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access points that radar blocks, and how often it strikes, per region and channel.

    Only an access point's latest report on a channel counts.
    """
    reports = read_table(spark, tables_dir, STAGING).select(F.col("locationProfile.region").alias("Regulatory_domain"), F.explode("nol").alias("r"))
    per_node = ["Regulatory_domain", "channel", "nodeId"]
    at_instant = (
        reports.select("Regulatory_domain", "r.*").withColumn("ts", utc_instant(F.col("radarRateUpdatedAt")))
        .dropna(subset=["channel", "nodeId", "ts"])
        .groupBy(*per_node, "ts")
        .agg(
            F.max(F.when(F.col("state") == "nol", 1).otherwise(0)).alias("blocked"),
            F.max(F.when(F.col("state") == "not_started", 1).otherwise(0)).alias("uncleared"),
            F.max(decimal_number(F.col("radarsPerHour"))).alias("radars"),
        )
    )
    latest = at_instant.groupBy(*per_node).agg(F.max_by(F.struct("blocked", "uncleared", "radars"), "ts").alias("now"))
    return latest.groupBy("Regulatory_domain", "channel").agg(
        F.count("*").alias("nodes"),
        F.sum("now.blocked").alias("blocked_nodes"),
        F.sum("now.uncleared").alias("uncleared_nodes"),
        F.avg("now.radars").alias("mean_radars_per_hour"),
    )


def run_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of first delivery: runs, and how many of them got how far.

    The steps are a proposal, a changed channel or width, a rollout attempt, and a
    success; a run counts in a step only if it passed the ones before.
    """
    responses = read_table(spark, tables_dir, STAGING).where("id IS NOT NULL")
    runs = responses.groupBy("id").agg(
        F.min(F.substring(arrival_hour(), 1, 10)).alias("day"),
        F.max(F.coalesce(F.size("optimizedTopology") > 0, F.lit(False))).alias("proposed"),
    )
    changed = TP.radio_pairs(responses, keep=[F.col("id")]).where("channelchangeall = 1").select("id", F.lit(True).alias("changed")).distinct()
    hours = responses.select(F.col("id").alias("optimizationid"), event_hour(F.col("createdAt")).alias("timewindow")).distinct()
    outcomes = OC.mesh_outcomes(read_table(spark, tables_dir, "change_outcomes"))
    tried = OC.outcome_flags(hours, outcomes).groupBy(F.col("optimizationid").alias("id")).agg(F.max("_new_succeeded").alias("success"))
    steps = runs.join(changed, "id", "left").join(tried, "id", "left")
    attempted = F.col("changed") & F.col("success").isNotNull()
    return steps.groupBy("day").agg(
        F.count("*").alias("delivered"),
        F.count_if("proposed").alias("proposed"),
        F.count_if("changed").alias("changed"),
        F.count_if(attempted).alias("attempted"),
        F.count_if(attempted & (F.col("success") == 1)).alias("succeeded"),
    )


def proposal_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the proposed channel moves and how many the network later shows.

    A move is checked at the next instant at which the same radio is seen again.
    Moves and sightings are ordered together per radio, so even the busiest home
    network is split and no run is joined with all later ones.
    """
    responses = read_table(spark, tables_dir, STAGING).withColumn("ts", utc_instant(F.col("createdAt"))).where(
        "locationId IS NOT NULL AND id IS NOT NULL AND ts IS NOT NULL"
    )
    radio = ["locationId", "nodemac", "band", "ts"]
    moves = (
        TP.radio_pairs(responses, keep=[F.col("locationId"), F.col("id"), F.col("ts")]).where("opt_channel <> cur_channel")
        .select(*radio, F.struct("id", F.col("opt_channel").alias("channel")).alias("move"), F.lit(None).cast("string").alias("seen"))
    )
    nodes = responses.select("locationId", "ts", F.explode("topology").alias("n"))
    seen = (
        nodes.select("locationId", F.col("n.id").alias("nodemac"), "ts", F.explode("n.wifiConfig").alias("r"))
        .select("locationId", "nodemac", F.col("r.freqBand").alias("band"), "ts", F.lit(None).cast("struct<id:string,channel:string>").alias("move"), F.col("r.channel").alias("seen"))
        .dropna(subset=["nodemac", "band", "seen"])
    )
    instants = moves.union(seen).groupBy(*radio).agg(F.collect_set("move").alias("moves"), F.collect_set("seen").alias("seen"))
    later = Window.partitionBy("locationId", "nodemac", "band").orderBy(F.desc("ts")).rowsBetween(Window.unboundedPreceding, -1)
    following = F.last(F.when(F.size("seen") > 0, F.col("seen")), ignorenulls=True).over(later)
    checked = instants.withColumn("following", following).select("locationId", "following", F.explode("moves").alias("m"))
    return checked.groupBy("locationId", F.col("m.id").alias("optimizationid")).agg(
        F.count("*").alias("moves"),
        F.count("following").alias("observed"),
        F.count_if(F.array_contains("following", F.col("m.channel"))).alias("adopted"),
    )
