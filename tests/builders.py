"""Hand-built optimiser responses for unit tests.

All ids, models and versions here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meshkpi.schema import CLUSTER_NAMES, STAGING_SCHEMA


def cur_radio(band, channel, width, vaps, parent="", vap_type=None, region=None):
    return {"channel": channel, "channelWidth": width, "freqBand": band, "parentId": parent,
            "parentVapType": vap_type, "region": region, "vaps": vaps}


def opt_radio(band, channel, width, parent, vaps, vap_type=None, region=None):
    return {"channel": channel, "channelWidth": width, "freqBand": band, "parentId": parent,
            "vaps": vaps, "parentVapType": vap_type, "region": region}


def cur_node(node_id, is_gateway, model, firmware, radios):
    return {"connectionState": "connected", "firmwareVersion": firmware, "id": node_id,
            "isGateway": is_gateway, "model": model, "wifiConfig": radios}


def opt_node(node_id, radios, is_gateway=None):
    return {"id": node_id, "model": None, "nickname": None, "wifiConfig": radios,
            "connectionState": None, "firmwareVersion": None, "isGateway": is_gateway}


def cluster(ap_list, solver_version, app_version, runtimes):
    return {"app_version": app_version, "solver_mipgap": None, "solver_status": None, "ap_list": ap_list,
            "solver_version": solver_version, "solver_objvalue": None, "solver_runtime": runtimes, "timestamp": None}


def info(clusters, e2e=None):
    out = {name: None for name in CLUSTER_NAMES}
    for name, value in zip(CLUSTER_NAMES, clusters):
        out[name] = value
    out.update({"baseline": None, "optimization_time_since_created": None, "optimizer_e2e_runtime": e2e})
    return out


def response(run_id="r1", created="2024-01-05T10:07:00Z", slot=("2024", "01", "05", "10", "00"), status="succeeded",
             nodes=None, topology=None, proposal=None, triggers=("radar",), partner="p1", dfs_mode="auto",
             region="US", clusters=(), e2e=None, nol=None, opt_type="scheduled", filename="f1.json"):
    year, month, day, hour, minute = slot
    return {
        "id": run_id, "createdAt": created, "status": status, "nodes": nodes, "topology": topology,
        "optimizationType": opt_type, "optimizedTopology": proposal,
        "locationProfile": {"features": {"configuredDfsMode": None, "dfsMode": dfs_mode, "excludeChannel13": None,
                                         "hasSplitSsid": None, "hopPenalty": None, "nonDfsClientPresent": None,
                                         "partnerId": partner, "powerManagement": None, "prefer160Mhz": None,
                                         "preferMultiple5gHomeVaps": None},
                            "profile": None, "region": region},
        "triggers": list(triggers) if triggers is not None else None,
        "info": info(list(clusters), e2e), "nol": nol,
        "year": year, "month": month, "day": day, "hour": hour, "minute": minute, "filename": filename,
    }


def staging(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, STAGING_SCHEMA)


def worked_example() -> dict:
    """A run with every KPI case in it: tied clusters, a vendor pod acting as gateway,
    a node missing from the proposal, uplinks, idle radios and a DFS violation."""
    topology = [
        cur_node("g", True, "GW1", "fw1", [cur_radio("2.4G", "6", "20", ["home"]), cur_radio("5G", "36", "80", ["home", "backhaul"])]),
        cur_node("a", False, "EX1", "fw1", [cur_radio("2.4G", "6", "20", ["home"]), cur_radio("5G", "36", "80", ["home"])]),
        cur_node("b", False, "EX2", "fw2", [cur_radio("2.4G", "6", "20", []), cur_radio("5G", "36", "80", ["home"])]),
        cur_node("c", True, "Acme-Pod", "fw2", [cur_radio("5G", "36", "80", ["home"])]),
        cur_node("d", False, "EX3", "fw3", [cur_radio("5G", "36", "80", ["home"])]),
    ]
    proposal = [
        opt_node("g", [opt_radio("2.4G", "6", "20", "", ["home"]), opt_radio("5G", "52", "80", "", ["home"])]),
        opt_node("a", [opt_radio("2.4G", "6", "20", "", []), opt_radio("5G", "52", "80", "g", ["home"])]),
        opt_node("b", [opt_radio("2.4G", "6", "40", "", ["home"]), opt_radio("5G", "36", "80", "g", ["home"])]),
        opt_node("c", [opt_radio("5G", "36", "80", "", [])]),
    ]
    clusters = [
        cluster(["g"], "s0", "a0", ["9", "1.5"]),
        cluster(["a", "b"], "s1", "a1", ["2.25"]),
        cluster(["c", "d"], "s2", "a2", ["n/a"]),
    ]
    nol = [{"cacFailureCount": None, "channel": "52", "freqBand": "5G", "nodeId": "x", "radarRateUpdatedAt": None,
            "radarsPerHour": None, "radarsPerHourDecayed": None, "state": "not_started"}]
    return response(
        nodes={k: "m" for k in ["g", "a", "b", "c", "d"]}, topology=topology, proposal=proposal,
        clusters=clusters, e2e="7.5", nol=nol,
    )
