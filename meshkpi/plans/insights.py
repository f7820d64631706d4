"""Operational reports built on staging and the run summary.

Roll-ups for dashboards (per hour, per partner and day, per region), data
quality views (late arrivals, duplicate deliveries), proposal structure
(hop depth, unreachable nodes, uplink loops), optimiser runtime analysis
(outliers, approximate quantiles) and approximate distinct counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meshkpi.functions.runs import node_count
from meshkpi.functions.slots import arrival_hour, slot_text
from meshkpi.operators import graph as G
from meshkpi.operators import topology as TP
from meshkpi.operators.summary import run_summary
from meshkpi.sources.staging import read_summary
from meshkpi.sources.storage import read_table

STAGING = "solver_responses"


def _staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STAGING)


def _summary(spark: SparkSession, tables_dir: str, summary_path: str | None = None) -> DataFrame:
    """The stored run summary if a folder is given, else one built from staging."""
    return read_summary(spark, summary_path) if summary_path else run_summary(_staging(spark, tables_dir))


def hourly_band_kpis(spark: SparkSession, tables_dir: str, summary_path: str | None = None) -> DataFrame:
    """Runs, channel-changing runs per band, dormant radios and violations per event hour."""
    s = _summary(spark, tables_dir, summary_path)
    changed = {
        "changed_runs": "channelchangeall", "changed_5g_runs": "channelchange5g", "changed_5gl_runs": "channelchange5gl",
        "changed_5gu_runs": "channelchange5gu", "changed_6g_runs": "channelchange6g", "changed_24g_runs": "channelchange24g",
    }
    return s.groupBy("timewindow").agg(
        F.count(F.lit(1)).alias("runs"),
        *[F.count_if(F.col(src) == 1).alias(name) for name, src in changed.items()],
        F.sum("dormantall").alias("dormant_radios"),
        F.sum("dfsbadrecomm").alias("dfs_bad_radios"),
        F.sum("bhmismatch").alias("mismatched_uplinks"),
    )


def partner_daily_kpis(spark: SparkSession, tables_dir: str, summary_path: str | None = None) -> DataFrame:
    """Daily KPI roll-up per partner."""
    s = _summary(spark, tables_dir, summary_path).withColumn("day", F.substring("timewindow", 1, 10))
    return s.groupBy("partnerid", "day").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("channelchangeall") == 1).alias("changed_runs"),
        F.sum("islanded_nodes").alias("islanded_nodes"),
        F.sum("dormantall").alias("dormant_radios"),
        F.sum("dfsbadrecomm").alias("dfs_bad_radios"),
        F.avg("solver_runtime").alias("mean_solver_runtime"),
        F.avg("optimizer_e2e_runtime").alias("mean_e2e_runtime"),
    )


def dfs_violation_by_region(spark: SparkSession, tables_dir: str, summary_path: str | None = None) -> DataFrame:
    """Radar-channel violations per regulatory domain and DFS mode."""
    s = _summary(spark, tables_dir, summary_path)
    out = s.groupBy("Regulatory_domain", "dfsstate").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("dfsbadrecomm") > 0).alias("violating_runs"),
        F.sum("dfsbadrecomm").alias("dfs_bad_radios"),
    )
    return out.withColumn("violating_share", F.col("violating_runs") / F.col("runs"))


def firmware_change_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired, re-channelled and dormant radios and runs per current firmware."""
    pairs = TP.radio_pairs(_staging(spark, tables_dir), keep=[F.col("id").alias("optimizationid")])
    return pairs.groupBy("firmwareVersion").agg(
        F.count(F.lit(1)).alias("paired_radios"),
        F.count_if(F.col("channelchangeall") == 1).alias("changed_radios"),
        F.count_if(F.col("dormantall") == 1).alias("dormant_radios"),
        F.count_distinct("optimizationid").alias("runs"),
    )


def top_target_channels(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """Per band, the proposed channels radios are most often moved to."""
    pairs = TP.radio_pairs(_staging(spark, tables_dir), keep=[F.col("id").alias("optimizationid")])
    moves = pairs.where(
        F.col("opt_channel").isNotNull() & F.col("cur_channel").isNotNull() & (F.col("opt_channel") != F.col("cur_channel"))
    ).groupBy("band", F.col("opt_channel").alias("channel")).agg(F.count(F.lit(1)).alias("moves"))
    order = Window.partitionBy("band").orderBy(F.desc("moves"), F.asc("channel"))
    return moves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def location_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per home network: deliveries, runs, succeeded runs, active days, largest node count."""
    df = _staging(spark, tables_dir).where(F.col("locationId").isNotNull())
    return df.groupBy("locationId").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("id").alias("runs"),
        F.count_distinct(F.when(F.col("status") == "succeeded", F.col("id"))).alias("succeeded_runs"),
        F.count_distinct(F.substring("createdAt", 1, 10)).alias("days_active"),
        F.max(node_count(F.col("nodes"))).alias("max_node_count"),
    )


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ids delivered more than once, with slot and file spread."""
    df = _staging(spark, tables_dir).where(F.col("id").isNotNull()).withColumn("slot", slot_text())
    return (
        df.groupBy(F.col("id").alias("optimizationid"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("slot").alias("distinct_slots"),
            F.count_distinct(F.struct("slot", "filename")).alias("distinct_files"),
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
        )
        .where(F.col("deliveries") > 1)
    )


UTC_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)$"


def utc_instant(created_at) -> "F.Column":
    """An ISO-8601 UTC text ('Z' or '+00:00') as a timestamp without zone; NULL otherwise."""
    bare = F.regexp_replace(created_at, r"(Z|\+00:00)$", "")
    return F.when(created_at.rlike(UTC_INSTANT), bare.try_cast("timestamp_ntz"))


def reoptimisation_bursts(spark: SparkSession, tables_dir: str, gap_minutes: int = 30, min_runs: int = 3) -> DataFrame:
    """Bursts of runs of one home network, each within ``gap_minutes`` of the previous.

    Each run counts once, at its earliest instant.  Bursts are session windows per
    location and day, so a busy location is spread over tasks; those that reach
    across midnight are joined afterwards, at most two a day.  A gap of exactly
    ``gap_minutes`` continues the burst, hence the extra microsecond on the session gap.
    """
    df = _staging(spark, tables_dir).where(F.col("locationId").isNotNull() & F.col("id").isNotNull())
    runs = (
        df.select("locationId", "id", utc_instant(F.col("createdAt")).alias("ts"))
        .where(F.col("ts").isNotNull())
        .groupBy("locationId", "id")
        .agg(F.min("ts").alias("ts"))
    )
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    day = F.date_trunc("day", "ts").cast("timestamp_ntz")
    daily = runs.groupBy("locationId", day.alias("day"), F.session_window("ts", f"{gap_minutes * 60 * 1_000_000 + 1} microseconds")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("runs")
    )
    at_midnight = (F.col("first") - gap <= F.col("day")) | (F.col("last") + gap >= F.col("day") + F.expr("INTERVAL 1 DAY"))
    # A burst that midnight does not touch is complete and gets a window of its own.
    pieces = daily.withColumn("alone", F.when(~at_midnight, F.col("first")))
    order = Window.partitionBy("locationId", "alone").orderBy("first")
    starts = F.coalesce(F.col("first") > F.lag("last").over(order) + gap, F.lit(True))
    bursts = (
        pieces.withColumn("starts", starts)
        .withColumn("burst", F.count_if("starts").over(order))
        .groupBy("locationId", "alone", "burst")
        .agg(F.min("first").alias("burst_start"), F.max("last").alias("burst_end"), F.sum("runs").alias("runs"))
    )
    return bursts.where(F.col("runs") >= min_runs).select("locationId", "burst_start", "burst_end", "runs")


def channel_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per home network, how often consecutive proposals move a radio to another channel.

    A radio is a node's band.  It has one proposal per instant, the least channel if
    deliveries differ, so repeated deliveries add nothing.  Runs that leave the radio
    out do not interrupt the sequence.  Ordering is per radio, which splits even the
    busiest home network.
    """
    df = _staging(spark, tables_dir).where(F.col("locationId").isNotNull())
    nodes = df.select("locationId", utc_instant(F.col("createdAt")).alias("ts"), F.explode("optimizedTopology").alias("n")).where(F.col("ts").isNotNull())
    radios = nodes.select("locationId", "ts", F.col("n.id").alias("node"), F.explode("n.wifiConfig").alias("r"))
    proposals = (
        radios.select("locationId", "node", F.col("r.freqBand").alias("band"), "ts", F.col("r.channel").alias("channel"))
        .dropna()
        .groupBy("locationId", "node", "band", "ts")
        .agg(F.min("channel").alias("channel"))
    )
    previous = F.lag("channel").over(Window.partitionBy("locationId", "node", "band").orderBy("ts"))
    compared = proposals.withColumn("previous", previous)
    totals = compared.groupBy("locationId").agg(
        F.count_if(F.col("previous").isNull()).alias("radios"),
        F.count("previous").alias("comparisons"),
        F.count_if(F.col("previous") != F.col("channel")).alias("changes"),
    )
    return totals.withColumn("churn_rate", F.try_divide("changes", "comparisons"))


def runtime_outliers(spark: SparkSession, tables_dir: str, sigmas: float = 3.0, min_rows: int = 10) -> DataFrame:
    """Runs whose end-to-end runtime exceeds mean + ``sigmas`` deviations of their solver version."""
    # The summary is read twice (statistics, then the rows); materialise the
    # few columns needed once instead of planning and computing it twice.
    s = (
        _summary(spark, tables_dir)
        .select("optimizationid", "arrival_hour", "solver_version", "optimizer_e2e_runtime")
        .checkpoint()
        .where(F.col("optimizer_e2e_runtime").isNotNull() & F.col("solver_version").isNotNull())
    )
    stats = (
        s.groupBy("solver_version")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("optimizer_e2e_runtime").alias("mu"), F.stddev_samp("optimizer_e2e_runtime").alias("sd"))
        .where(F.col("n") >= min_rows)
    )
    joined = s.join(stats, "solver_version")
    return joined.where(F.col("optimizer_e2e_runtime") > F.col("mu") + F.lit(sigmas) * F.col("sd")).select(
        "optimizationid", "arrival_hour", "solver_version", "optimizer_e2e_runtime",
        F.try_divide(F.col("optimizer_e2e_runtime") - F.col("mu"), F.col("sd")).alias("zscore"),
    )


def approx_runtime_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of solver runtime per solver version."""
    s = _summary(spark, tables_dir)
    q = F.percentile_approx("solver_runtime", [0.5, 0.9, 0.99], accuracy)
    return s.groupBy("solver_version").agg(F.count(F.lit(1)).alias("runs"), q.alias("q")).select(
        "solver_version", "runs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_distinct_locations(spark: SparkSession, tables_dir: str, precision: int = 14) -> DataFrame:
    """Approximate distinct home networks per partner and day (HLL sketch, exact for small counts)."""
    df = _staging(spark, tables_dir).where(F.col("locationId").isNotNull() & F.col("createdAt").isNotNull())
    return df.groupBy(
        F.col("locationProfile").getField("features").getField("partnerId").alias("partnerid"),
        F.substring("createdAt", 1, 10).alias("day"),
    ).agg(F.hll_sketch_estimate(F.hll_sketch_agg("locationId", precision)).alias("locations"))


def approx_distinct_nodes(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct current access points per day (HyperLogLog++)."""
    df = _staging(spark, tables_dir).where(F.col("createdAt").isNotNull())
    ids = df.select(F.substring("createdAt", 1, 10).alias("day"), F.explode("topology").alias("n")).select(
        "day", F.col("n").getField("id").alias("node_id")
    )
    return ids.groupBy("day").agg(F.approx_count_distinct("node_id", rsd).alias("nodes"))


def proposed_hop_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hop depth of every proposed node from a gateway over proposed uplinks."""
    df = _staging(spark, tables_dir).where(F.array_size("optimizedTopology") > 0)
    with_depth = G.with_hop_depths(
        df.select(
            F.col("id").alias("optimizationid"),
            arrival_hour().alias("arrival_hour"),
            F.col("optimizedTopology").getField("id").alias("ids"),
            "optimizedTopology",
        )
    )
    # The outer form keeps Catalyst from inferring a size filter on the depth
    # array and evaluating the relaxation a second time below the shuffle;
    # proposals are non-empty here, so it adds no NULL row.
    return with_depth.select(
        "optimizationid", "arrival_hour", "ids", F.posexplode_outer("depths").alias("i", "depth")
    ).select(
        "optimizationid", "arrival_hour", F.try_element_at("ids", F.col("i") + 1).alias("nodemac"), F.col("depth").cast("int").alias("depth")
    )


def unreachable_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposed nodes per response that cannot reach a gateway over proposed uplinks."""
    df = _staging(spark, tables_dir).where(F.array_size("optimizedTopology") > 0)
    with_depth = G.with_hop_depths(
        df.select(F.col("id").alias("optimizationid"), arrival_hour().alias("arrival_hour"), "optimizedTopology")
    )
    return with_depth.select(
        "optimizationid",
        "arrival_hour",
        F.array_size("optimizedTopology").alias("proposed_nodes"),
        F.array_size(F.filter("depths", lambda d: d.isNull())).alias("unreachable"),
    )


def parent_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses whose proposed uplinks form a loop, with the nodes on loops."""
    df = _staging(spark, tables_dir).where(F.array_size("optimizedTopology") > 0)
    out = df.select(
        F.col("id").alias("optimizationid"),
        arrival_hour().alias("arrival_hour"),
        G.cycle_nodes(F.col("optimizedTopology")).alias("cycle_nodes"),
    )
    return out.where(F.array_size("cycle_nodes") > 0)


def uplink_band_mix(spark: SparkSession, tables_dir: str, summary_path: str | None = None) -> DataFrame:
    """Per partner and day, proposed uplinks per band and each band's share.

    Follows how backhaul moves between bands (for instance towards 6 GHz) as
    optimiser versions roll out.  Day is the event day of the run summary.
    Uplinks with any other band label (such as 24G) count as other, so shares
    add up to 1.
    """
    s = _summary(spark, tables_dir, summary_path).withColumn("day", F.substring("timewindow", 1, 10))
    bands = {"5g": "bhrecomm5g", "5gl": "bhrecomm5gl", "5gu": "bhrecomm5gu", "6g": "bhrecomm6g", "24g": "bhrecomm24g"}
    out = s.groupBy("partnerid", "day").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("bhrecomm").alias("uplinks"),
        *[F.sum(col).alias(f"uplinks_{b}") for b, col in bands.items()],
        (F.sum("bhrecomm") - sum(F.sum(col) for col in bands.values())).alias("uplinks_other"),
    )
    return out.withColumns(
        {f"share_{b}": F.try_divide(F.col(f"uplinks_{b}"), F.col("uplinks")) for b in [*bands, "other"]}
    )
