"""Unnesting the two topologies and matching them node by node, radio by radio.

A run's current and proposed topology live inside one row, so matching them is
an inner equi-join inside the row: a chain of explodes in which each current
item only meets the proposed items that carry its key (the lists are filtered
before they are exploded).  The run-wide lookups (uncleared radar channels,
the radios of each proposed node) are reduced to what they need while the row
is still whole.  No shuffle happens here, and no cross product of the two
lists is materialised.

Items with a NULL key, and items on one side only, produce no pair; repeated
keys multiply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshkpi.config import DEFAULT_CONFIG, KpiConfig
from meshkpi.functions import radios as R
from meshkpi.functions import runs as RU
from meshkpi.functions.slots import arrival_hour


def _or_empty(arr: Column, element_type: T.DataType) -> Column:
    return F.coalesce(arr, F.array().cast(T.ArrayType(element_type)))


def current_nodes(staging: DataFrame) -> DataFrame:
    """One row per current node: id, firmware, model, raw gateway flag, radio count."""
    node = F.col("node")
    return staging.select(F.col("id").alias("optimizationid"), F.explode("topology").alias("node")).select(
        "optimizationid",
        node.getField("id").alias("nodemac"),
        node.getField("firmwareVersion").alias("firmwareVersion"),
        node.getField("model").alias("model"),
        node.getField("isGateway").alias("isGateway"),
        F.array_size(node.getField("wifiConfig")).alias("radio_count"),
    )


def proposed_nodes(staging: DataFrame) -> DataFrame:
    """One row per proposed node: id and radio count."""
    node = F.col("node")
    return staging.select(F.col("id").alias("optimizationid"), F.explode("optimizedTopology").alias("node")).select(
        "optimizationid",
        node.getField("id").alias("nodemac"),
        F.array_size(node.getField("wifiConfig")).alias("radio_count"),
    )


_NODE_PAIR = T.StructType(
    [
        T.StructField("nodemac", T.StringType()),
        T.StructField("cur_radio_count", T.IntegerType()),
        T.StructField("opt_radio_count", T.IntegerType()),
    ]
)


def node_pair_array(topology: Column, proposed: Column) -> Column:
    """In-row join of current and proposed nodes on equal non-NULL id."""

    def per_current(c):
        matches = F.filter(proposed, lambda o: o.getField("id") == c.getField("id"))
        return _or_empty(
            F.transform(
                matches,
                lambda o: F.struct(
                    c.getField("id").alias("nodemac"),
                    F.array_size(c.getField("wifiConfig")).alias("cur_radio_count"),
                    F.array_size(o.getField("wifiConfig")).alias("opt_radio_count"),
                ),
            ),
            _NODE_PAIR,
        )

    return F.flatten(_or_empty(F.transform(topology, per_current), T.ArrayType(_NODE_PAIR)))


def node_pairs(staging: DataFrame) -> DataFrame:
    """One row per (response, current node, proposed node) with equal id."""
    return staging.select(
        F.col("id").alias("optimizationid"),
        F.explode(node_pair_array(F.col("topology"), F.col("optimizedTopology"))).alias("p"),
    ).select("optimizationid", "p.*")


def run_columns(staging: DataFrame) -> list[Column]:
    """The thirteen run-key columns and the arrival hour of each response."""
    clusters = RU.cluster_names(staging)
    info = F.col("info")
    features = F.col("locationProfile").getField("features")
    return [
        F.col("id").alias("optimizationid"),
        RU.node_count(F.col("nodes")).alias("node_count"),
        RU.event_hour(F.col("createdAt")).alias("timewindow"),
        F.col("status"),
        F.col("optimizationType").alias("optimizationtype"),
        features.getField("partnerId").alias("partnerid"),
        features.getField("dfsMode").alias("dfsstate"),
        F.col("locationProfile").getField("region").alias("Regulatory_domain"),
        F.col("triggers"),
        RU.dominant_cluster_field(info, clusters, "solver_version").alias("solver_version"),
        RU.dominant_cluster_field(info, clusters, "app_version").alias("app_version"),
        RU.solver_runtime(info, clusters).alias("solver_runtime"),
        RU.e2e_runtime(info).alias("optimizer_e2e_runtime"),
        arrival_hour().alias("arrival_hour"),
    ]


def radio_pairs(staging: DataFrame, cfg: KpiConfig = DEFAULT_CONFIG, keep: list[Column] | None = None) -> DataFrame:
    """One row per matched radio pair, with the per-radio KPI flags.

    ``keep`` lists the response-level columns carried onto every pair; by
    default the run key and the arrival hour.

    The join is a chain of explodes, each over a pre-filtered list: current
    nodes, the proposed nodes with the same id, the current radios, and the
    proposed radios of the same band.  The two run-wide lookups are reduced
    before exploding to what they need: the uncleared DFS channels, and each
    proposed node's id with its radio channels.
    """
    keep = run_columns(staging) if keep is None else keep
    uncleared = F.transform(
        F.filter("nol", lambda x: x.getField("state") == F.lit(cfg.nol_uncleared_state)), lambda x: x.getField("channel")
    )
    offers = F.transform(
        "optimizedTopology",
        lambda o: F.struct(
            o.getField("id").alias("id"),
            F.transform(o.getField("wifiConfig"), lambda r: F.struct(r.getField("channel").alias("channel"))).alias("wifiConfig"),
        ),
    )
    rows = staging.select(
        *keep, "topology", "optimizedTopology", uncleared.alias("_uncleared"), offers.alias("_offers")
    )
    kept = [c for c in rows.columns if c not in ("topology", "optimizedTopology", "_uncleared", "_offers")]
    carry = kept + ["_uncleared", "_offers"]
    nodes = rows.select(*carry, "optimizedTopology", F.explode("topology").alias("c"))
    # Outer explodes over the filtered lists, then an explicit NULL filter:
    # a plain explode makes Catalyst infer a size filter that evaluates each
    # list filter a second time.
    matched = nodes.select(
        *carry, "c",
        F.explode_outer(F.filter("optimizedTopology", lambda o: o.getField("id") == F.col("c").getField("id"))).alias("o"),
    ).where(F.col("o").isNotNull())
    cur = matched.select(*carry, "c", F.col("o").getField("wifiConfig").alias("_opt_radios"), F.explode(F.col("c").getField("wifiConfig")).alias("cr"))
    pairs = cur.select(
        *carry, "c", "cr",
        F.explode_outer(F.filter("_opt_radios", lambda r: r.getField("freqBand") == F.col("cr").getField("freqBand"))).alias("r"),
    ).where(F.col("r").isNotNull())
    c, cr, r = F.col("c"), F.col("cr"), F.col("r")
    dfs = F.when(
        r.getField("channel").isin(*cfg.dfs_channels), R.flag(F.array_contains("_uncleared", r.getField("channel")))
    ).otherwise(F.lit(0))
    flat = pairs.select(
        *kept,
        c.getField("id").alias("nodemac"),
        c.getField("firmwareVersion").alias("firmwareVersion"),
        c.getField("model").alias("model"),
        c.getField("isGateway").alias("isGateway"),
        cr.getField("freqBand").alias("band"),
        r.getField("freqBand").alias("opt_band"),
        cr.getField("channel").alias("cur_channel"),
        cr.getField("channelWidth").alias("cur_width"),
        cr.getField("vaps").alias("cur_vaps"),
        r.getField("channel").alias("opt_channel"),
        r.getField("channelWidth").alias("opt_width"),
        r.getField("parentId").alias("opt_parentid"),
        r.getField("parentVapType").alias("opt_parentvaptype"),
        r.getField("region").alias("opt_region"),
        r.getField("vaps").alias("opt_vaps"),
        dfs.alias("dfs_bad_rec"),
        R.backhaul_mismatch(r.getField("parentId"), r.getField("channel"), F.col("_offers")).alias("bhmismatch"),
    )
    return with_radio_flags(flat, cfg)


def radio_pair_array(cfg: KpiConfig = DEFAULT_CONFIG) -> Column:
    """The pairs of radio_pairs as one array per response, with what run KPIs need of them.

    NULL without a current topology.  Work that ends in one row per response needs
    neither a row per pair nor the response's columns on each of them.
    """

    def joined(items: Column, pairs_of) -> Column:
        return F.flatten(F.array_compact(F.transform(items, pairs_of)))

    def pair(c, cr, r):
        model, is_gateway = c.getField("model"), c.getField("isGateway")
        channel, parent = r.getField("channel"), r.getField("parentId")
        uncleared = F.exists("nol", lambda x: (x.getField("state") == F.lit(cfg.nol_uncleared_state)) & (x.getField("channel") == channel))
        changed = R.channel_changed(cr.getField("channel"), cr.getField("channelWidth"), channel, r.getField("channelWidth"))
        return F.struct(
            c.getField("id").alias("node"),
            cr.getField("freqBand").alias("band"),
            c.getField("firmwareVersion").alias("firmware"),
            R.gateway_model(model, is_gateway, cfg).alias("gateway_model"),
            R.extender_model(model, is_gateway).alias("extender_model"),
            R.flag(~R.gateway_role(model, is_gateway, cfg)).alias("extends"),
            R.flag(R.has_parent(parent)).alias("uplinked"),
            R.fronthaul_vaps(cr.getField("vaps"), cfg).alias("fhvaps"),
            changed.alias("changed"),
            R.dormant(parent, r.getField("vaps")).alias("dormant"),
            R.flag(channel.isin(*cfg.dfs_channels) & uncleared).alias("dfs_bad_rec"),
            R.backhaul_mismatch(parent, channel, F.col("optimizedTopology")).alias("bhmismatch"),
        )

    def of_radios(c, o):
        def same_band(cr):
            return F.filter(o.getField("wifiConfig"), lambda r: r.getField("freqBand") == cr.getField("freqBand"))

        return joined(c.getField("wifiConfig"), lambda cr: F.transform(same_band(cr), lambda r: pair(c, cr, r)))

    def of_node(c):
        return joined(F.filter("optimizedTopology", lambda o: o.getField("id") == c.getField("id")), lambda o: of_radios(c, o))

    return joined(F.col("topology"), of_node)


def with_radio_flags(pairs: DataFrame, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the per-radio predicates that only need the pair's own columns."""
    role = R.gateway_role(F.col("model"), F.col("isGateway"), cfg)
    changed = R.channel_changed(F.col("cur_channel"), F.col("cur_width"), F.col("opt_channel"), F.col("opt_width"))
    dormant = R.dormant(F.col("opt_parentid"), F.col("opt_vaps"))
    cols = {
        "isgateway": role,
        "gateway_model": R.gateway_model(F.col("model"), F.col("isGateway"), cfg),
        "extender_model": R.extender_model(F.col("model"), F.col("isGateway")),
        "fhvaps": R.fronthaul_vaps(F.col("cur_vaps"), cfg),
        "bhtype": R.backhaul_band(F.col("band"), F.col("opt_parentid")),
        "has_parent": F.coalesce(R.has_parent(F.col("opt_parentid")), F.lit(False)),
        "withparent_flag": R.extender_uplink(F.col("opt_parentid"), role),
        "dormantall": dormant,
    }
    for suffix, label in cfg.dormant_bands:
        cols[f"dormant{suffix}"] = F.when(F.col("opt_band") == F.lit(label), dormant).otherwise(F.lit(0))
    for suffix, label in cfg.change_bands:
        cols[f"channelchange{suffix}"] = F.when(F.col("band") == F.lit(label), changed).otherwise(F.lit(0))
    cols["channelchangeall"] = changed
    return pairs.withColumns(cols)
