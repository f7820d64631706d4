"""NULL, empty and duplicate cases of the topology comparison."""

from __future__ import annotations

from pyspark.sql import functions as F

from meshkpi.operators.summary import run_summary
from meshkpi.operators.topology import radio_pairs

from builders import cluster, cur_node, cur_radio, opt_node, opt_radio, response, staging


def _one_radio(cur, opt, proposal_extra=(), nol=None, model="EX1", is_gateway=False):
    topology = [cur_node("n1", is_gateway, model, "fw", [cur])]
    proposal = [opt_node("n1", [opt])] + list(proposal_extra)
    return response(nodes={"n1": "m"}, topology=topology, proposal=proposal, nol=nol,
                    clusters=[cluster(["n1"], "s", "a", ["1"])])


def _pair(spark, row):
    return radio_pairs(staging(spark, [row])).collect()


def test_malformed_and_empty_proposal_give_no_row(spark):
    malformed = {k: None for k in response()}
    malformed.update({"year": "2024", "month": "01", "day": "05", "hour": "10", "minute": "00", "filename": "f"})
    no_proposal = response(nodes={"n1": "m"}, topology=[cur_node("n1", True, "GW", "fw", [cur_radio("5G", "36", "80", [])])],
                           proposal=None)
    assert run_summary(staging(spark, [malformed, no_proposal])).count() == 0


def test_null_parent_with_empty_vaps_is_not_dormant(spark):
    [p] = _pair(spark, _one_radio(cur_radio("5G", "36", "80", []), opt_radio("5G", "36", "80", None, [])))
    assert p.dormantall == 0


def test_dormant_vap_lists(spark):
    cases = {("",): 1, (None,): 1, ("", ""): 0}
    for vaps, want in cases.items():
        [p] = _pair(spark, _one_radio(cur_radio("5G", "36", "80", []), opt_radio("5G", "36", "80", "", list(vaps))))
        assert p.dormantall == want, vaps
    [p] = _pair(spark, _one_radio(cur_radio("5G", "36", "80", []), opt_radio("5G", "36", "80", "", None)))
    assert p.dormantall == 0


def test_null_channel_with_equal_width_is_no_change(spark):
    [p] = _pair(spark, _one_radio(cur_radio("5G", "36", "80", []), opt_radio("5G", None, "80", "", [])))
    assert p.channelchangeall == 0 and p.channelchange5g == 0
    [p] = _pair(spark, _one_radio(cur_radio("5G", "36", "80", []), opt_radio("5G", None, "40", "", [])))
    assert p.channelchangeall == 1


def test_dfs_flag_ignores_node_of_radar_entry(spark):
    nol = [{"cacFailureCount": None, "channel": "100", "freqBand": "5GU", "nodeId": "other", "radarRateUpdatedAt": None,
            "radarsPerHour": None, "radarsPerHourDecayed": None, "state": "not_started"}]
    [p] = _pair(spark, _one_radio(cur_radio("5G", "100", "80", []), opt_radio("5G", "100", "80", "", []), nol=nol))
    assert p.dfs_bad_rec == 1
    [p] = _pair(spark, _one_radio(cur_radio("5G", "149", "80", []), opt_radio("5G", "149", "80", "", []), nol=nol))
    assert p.dfs_bad_rec == 0


def test_backhaul_mismatch_parent_cases(spark):
    absent = _one_radio(cur_radio("5G", "36", "80", []), opt_radio("5G", "36", "80", "ghost", []))
    assert _pair(spark, absent)[0].bhmismatch == 1
    no_radios = _one_radio(cur_radio("5G", "36", "80", []), opt_radio("5G", "36", "80", "p", []),
                           proposal_extra=[opt_node("p", None)])
    assert _pair(spark, no_radios)[0].bhmismatch == 0
    other_channel = _one_radio(cur_radio("5G", "36", "80", []), opt_radio("5G", "36", "80", "p", []),
                               proposal_extra=[opt_node("p", [opt_radio("5G", "149", "80", "", [])])])
    assert _pair(spark, other_channel)[0].bhmismatch == 1
    same_channel = _one_radio(cur_radio("5G", "36", "80", []), opt_radio("5G", "36", "80", "p", []),
                              proposal_extra=[opt_node("p", [opt_radio("2.4G", "36", "20", "", [])])])
    assert _pair(spark, same_channel)[0].bhmismatch == 0


def test_band_listed_twice_gives_four_pairs(spark):
    radios_cur = [cur_radio("5G", "36", "80", []), cur_radio("5G", "36", "80", [])]
    radios_opt = [opt_radio("5G", "36", "80", "", ["home"]), opt_radio("5G", "36", "80", "", ["home"])]
    row = response(nodes={"n1": "m"}, topology=[cur_node("n1", True, "GW", "fw", radios_cur)],
                   proposal=[opt_node("n1", radios_opt)])
    assert len(_pair(spark, row)) == 4
    [s] = run_summary(staging(spark, [row])).collect()
    assert s.bandcount == 16


def test_no_cluster_lists_give_null_versions_and_zero_runtime(spark):
    row = _one_radio(cur_radio("5G", "36", "80", []), opt_radio("5G", "36", "80", "", []))
    row["info"] = {**row["info"], "cluster_0": cluster(None, "s0", "a0", []), "cluster_1": cluster(None, "s1", "a1", None)}
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            [s] = run_summary(staging(spark, [row])).collect()
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
        assert s.solver_version is None and s.app_version is None and s.solver_runtime == 0.0


def test_event_hour_and_arrival_hour_are_separate(spark):
    late = _one_radio(cur_radio("5G", "36", "80", []), opt_radio("5G", "36", "80", "", []))
    late.update({"createdAt": "2024-01-05T09:59:00Z", "year": "2024", "month": "01", "day": "05", "hour": "10", "minute": "00"})
    [s] = run_summary(staging(spark, [late])).collect()
    assert s.timewindow == "2024-01-05 09" and s.arrival_hour == "2024-01-05 10"


def test_pairs_ignore_node_order(spark):
    row = response(
        nodes={"a": "m", "b": "m"},
        topology=[cur_node("a", True, "GW", "f", [cur_radio("5G", "36", "80", [])]),
                  cur_node("b", False, "EX", "f", [cur_radio("5G", "36", "80", [])])],
        proposal=[opt_node("a", [opt_radio("5G", "52", "80", "", [])]), opt_node("b", [opt_radio("5G", "36", "80", "a", [])])],
    )
    flipped = dict(row, topology=list(reversed(row["topology"])), optimizedTopology=list(reversed(row["optimizedTopology"])))
    a = run_summary(staging(spark, [row])).drop("nodemac").collect()
    b = run_summary(staging(spark, [flipped])).drop("nodemac").collect()
    assert a == b
