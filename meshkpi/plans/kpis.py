"""Topology-comparison reports over staged responses.

Every function reads the staging table ``solver_responses`` of a tables
folder.  They expose the steps of the run summary one by one (run attributes,
node and radio pairs, per-radio flags, per-run aggregates) as well as the
summary itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshkpi.config import DEFAULT_CONFIG
from meshkpi.functions import radios as R
from meshkpi.functions import runs as RU
from meshkpi.functions.slots import arrival_hour
from meshkpi.operators import nodes as N
from meshkpi.operators import topology as TP
from meshkpi.operators.summary import run_level, run_summary as build_run_summary
from meshkpi.sources.staging import read_summary, write_summary
from meshkpi.sources.storage import read_table, stored, work_path

STAGING = "solver_responses"


def _staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STAGING)


def run_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-level attributes of every response, malformed rows included."""
    features = F.col("locationProfile").getField("features")
    return _staging(spark, tables_dir).select(
        F.col("id").alias("optimizationid"),
        "status",
        F.col("optimizationType").alias("optimizationtype"),
        "triggers",
        features.getField("partnerId").alias("partnerid"),
        features.getField("dfsMode").alias("dfsstate"),
        F.col("locationProfile").getField("region").alias("Regulatory_domain"),
    )


def node_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes each response declares in its node map."""
    return _staging(spark, tables_dir).select(F.col("id").alias("optimizationid"), RU.node_count(F.col("nodes")).alias("node_count"))


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access points per optimiser cluster, one row per response and cluster."""
    df = _staging(spark, tables_dir)
    clusters = RU.cluster_names(df)
    sized = F.array(*[F.struct(F.lit(c).alias("cluster"), RU.ap_count(F.col("info"), c).alias("ap_count")) for c in clusters])
    return df.select(F.col("id").alias("optimizationid"), F.inline(sized))


def dominant_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Solver and app versions of the cluster with the most access points."""
    df = _staging(spark, tables_dir)
    clusters = RU.cluster_names(df)
    return df.select(
        F.col("id").alias("optimizationid"),
        RU.dominant_cluster_field(F.col("info"), clusters, "solver_version").alias("solver_version"),
        RU.dominant_cluster_field(F.col("info"), clusters, "app_version").alias("app_version"),
    )


def solver_runtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total final solver runtime over the clusters of each response."""
    df = _staging(spark, tables_dir)
    return df.select(F.col("id").alias("optimizationid"), RU.solver_runtime(F.col("info"), RU.cluster_names(df)).alias("solver_runtime"))


def e2e_runtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end optimiser runtime of each response as a number."""
    return _staging(spark, tables_dir).select(F.col("id").alias("optimizationid"), RU.e2e_runtime(F.col("info")).alias("optimizer_e2e_runtime"))


def event_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event hour label of each response's creation time."""
    return _staging(spark, tables_dir).select(F.col("id").alias("optimizationid"), RU.event_hour(F.col("createdAt")).alias("timewindow"))


def current_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per node of the current topologies."""
    return TP.current_nodes(_staging(spark, tables_dir))


def proposed_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per node of the proposed topologies."""
    return TP.proposed_nodes(_staging(spark, tables_dir))


def node_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current and proposed nodes matched by id within each response."""
    return TP.node_pairs(_staging(spark, tables_dir))


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    keep = [F.col("id").alias("optimizationid"), arrival_hour().alias("arrival_hour")]
    return TP.radio_pairs(_staging(spark, tables_dir), DEFAULT_CONFIG, keep=keep)


PAIR_ID = ["optimizationid", "nodemac", "band"]


def radio_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current and proposed radios matched by node id and band."""
    return _pairs(spark, tables_dir).select(
        *PAIR_ID, "cur_channel", "cur_width", "cur_vaps", "opt_channel", "opt_width",
        "opt_parentid", "opt_parentvaptype", "opt_region", "opt_vaps",
    )


def gateway_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each current node acts as gateway."""
    n = TP.current_nodes(_staging(spark, tables_dir))
    return n.select("optimizationid", "nodemac", "model", R.gateway_role(F.col("model"), F.col("isGateway")).alias("isgateway"))


def device_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current node's model as gateway model or extender model."""
    n = TP.current_nodes(_staging(spark, tables_dir))
    return n.select(
        "optimizationid", "nodemac",
        R.gateway_model(F.col("model"), F.col("isGateway")).alias("gateway_model"),
        R.extender_model(F.col("model"), F.col("isGateway")).alias("extender_model"),
    )


def fronthaul_vaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-facing VAPs on each paired current radio."""
    return _pairs(spark, tables_dir).select(*PAIR_ID, "fhvaps")


def backhaul_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band of each proposed uplink."""
    return _pairs(spark, tables_dir).select(*PAIR_ID, "bhtype")


def dormant_radios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Idle proposed radios, overall and per band."""
    return _pairs(spark, tables_dir).select(
        *PAIR_ID, "dormantall", "dormant5g", "dormant5gl", "dormant5gu", "dormant6g", "dormant24g"
    )


def channel_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Radios whose proposed channel or width differs, overall and per band."""
    return _pairs(spark, tables_dir).select(
        *PAIR_ID, "channelchange5g", "channelchange5gl", "channelchange5gu", "channelchange6g",
        "channelchange24g", "channelchangeall",
    )


def dfs_bad_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposed radios on a radar channel the network has not cleared."""
    return _pairs(spark, tables_dir).select(*PAIR_ID, "dfs_bad_rec")


def backhaul_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposed uplinks whose parent offers no radio on the uplink channel."""
    return _pairs(spark, tables_dir).select(*PAIR_ID, "bhmismatch")


def extender_uplink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Radios where a node that is not the gateway gets a proposed uplink."""
    return _pairs(spark, tables_dir).select(*PAIR_ID, "withparent_flag")


def node_radio_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each node's pairs numbered in proposed-band order."""
    return N.node_radio_rank(_pairs(spark, tables_dir)).select(
        "optimizationid", "arrival_hour", "nodemac", "band", "nodewin"
    )


def node_has_uplink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A node's extender-uplink flag on all of its pairs."""
    return N.node_has_uplink(_pairs(spark, tables_dir))


def node_band_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs sharing a run, node and band, per pair."""
    return N.node_band_count(_pairs(spark, tables_dir))


def run_device_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct firmware, models, uplink bands and nodes of each run."""
    return run_level(_staging(spark, tables_dir), ["device_firmwareversion", "gateway_model", "extender_model", "bhtype", "nodemac"])


def run_channel_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether any radio of a run changed channel or width, per band."""
    return run_level(
        _staging(spark, tables_dir),
        ["channelchange5g", "channelchange5gl", "channelchange5gu", "channelchange6g", "channelchange24g", "channelchangeall"],
    )


def run_dormant_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Idle proposed radios per run, per band."""
    return run_level(_staging(spark, tables_dir), ["dormantall", "dormant5g", "dormant5gl", "dormant5gu", "dormant6g", "dormant24g"])


def run_backhaul_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposed uplinks per run, per band."""
    return run_level(_staging(spark, tables_dir), ["bhrecomm5g", "bhrecomm5gu", "bhrecomm5gl", "bhrecomm6g", "bhrecomm24g", "bhrecomm"])


def run_islanded_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extender nodes of a run without an uplink on any paired radio."""
    return run_level(_staging(spark, tables_dir), ["islanded_nodes"])


def run_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Radar-channel violations and uplink channel mismatches per run."""
    return run_level(_staging(spark, tables_dir), ["dfsbadrecomm", "bhmismatch"])


def run_radio_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band-pair count and current home VAPs per run."""
    return run_level(_staging(spark, tables_dir), ["bandcount", "fhvaps"])


def run_summary(spark: SparkSession, tables_dir: str, summary_path: str | None = None) -> DataFrame:
    """The flagship KPI build over all staged responses.

    The summary is computed once and written partitioned by arrival hour, to a fresh
    work folder that is then read, or to ``summary_path``, which may hold other hours.
    """
    summary = build_run_summary(_staging(spark, tables_dir))
    if summary_path:
        summary = stored(summary, "run_summary")
        write_summary(summary, summary_path)
        return summary
    path = work_path(spark, "run_summary")
    write_summary(summary, path)
    return read_summary(spark, path)
