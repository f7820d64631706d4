"""Rollout and topology reports on small hand-built runs."""

from __future__ import annotations

from builders import cur_node, cur_radio, opt_node, opt_radio, response, staging

from meshkpi.plans import rollouts


def _relays(spark, path, nodes):
    """nodes: id -> (gateway?, parents)."""
    proposal = [opt_node(n, [opt_radio("5G", "36", "80", p, []) for p in parents], gateway) for n, gateway, parents in nodes]
    staging(spark, [response(proposal=proposal), response(run_id="none", proposal=None)]).write.parquet(f"{path}/solver_responses.parquet")
    return {r.nodemac: (r.is_gateway, r.dependants) for r in rollouts.critical_relays(spark, str(path)).collect()}


def test_relays_behind_one_gateway(spark, tmp_path):
    # g <- a <- b <- c, and d reaches g through a or directly.
    got = _relays(spark, tmp_path, [("c", None, ["b"]), ("b", False, ["a"]), ("a", None, ["g", ""]), ("g", True, []), ("d", None, ["a", "g"])])
    assert got == {"g": (True, 4), "a": (False, 2), "b": (False, 1)}


def test_relays_with_loops_two_gateways_and_repeated_items(spark, tmp_path):
    nodes = [
        ("g", True, ["h"]), ("h", True, []), ("a", None, ["g", "b"]), ("b", None, ["a"]), ("b", None, ["h"]), ("c", None, ["b", "c"]),
        ("x", None, ["y"]), ("y", None, ["x"]), (None, True, ["a"]), ("z", None, ["missing", None]),
    ]
    # a and b reach a gateway on two ways each; only c hangs on b, and x, y and z are cut off anyway.
    assert _relays(spark, tmp_path, nodes) == {"b": (False, 1)}


def test_clashes_leave_linked_pairs_and_missing_nodes_out(spark, tmp_path):
    current = [cur_node(n, n == "g", "M", "v", [cur_radio("5G", "36", "80", [], parent)]) for n, parent in (("g", ""), ("a", "g"), ("b", "g"), ("old", "g"))]
    proposal = [opt_node("g", [opt_radio("5G", "36", "80", "", [])]), opt_node("a", [opt_radio("5G", "36", "80", "g", [])]), opt_node("b", [opt_radio("5G", "44", "80", "g", [])])]
    rows = [response(topology=current, proposal=proposal)] * 2
    staging(spark, rows).write.parquet(f"{tmp_path}/solver_responses.parquet")
    assert [tuple(r) for r in rollouts.channel_clashes(spark, str(tmp_path)).collect()] == [("r1", "5G", 1, 0)]


def test_runs_around_a_rollout_are_counted_in_one_pass(spark, tmp_path, capsys):
    # The home runs every 6 hours for 6 days; r12 is rolled out at noon of the fourth day.
    runs = [(f"r{k}", "home", f"2026-03-{1 + k // 4:02d}T{k % 4 * 6:02d}:00:00Z") for k in range(24)]
    spark.createDataFrame(runs, "id string, locationId string, createdAt string").write.parquet(f"{tmp_path}/solver_responses.parquet")
    outcome = "SELECT 'c' AS change_id, 'r12' AS optimizationid, 'MESH' AS source_type, 'succeeded' AS topology_change_status, timestamp'2026-03-04 12:00:00' AS completed_at"
    spark.sql(outcome).write.parquet(f"{tmp_path}/change_outcomes.parquet")
    effect = rollouts.rollout_effect(spark, str(tmp_path))
    effect.explain()
    plan = capsys.readouterr().out
    assert plan.count("RangeFrame") == plan.count("RangeFrame, unboundedpreceding") > 0
    # Before: 12:00, 18:00 and 06:00, without r12 at midnight. After: 12:00 to 06:00.
    assert [tuple(r)[1:] for r in effect.collect()] == [("succeeded", 1, 3, 4, 0, 1)]
