"""A hand-derived run summary: every KPI of one run checked by value."""

from __future__ import annotations
from meshkpi.operators.summary import run_summary

from builders import staging, worked_example


def test_worked_example_summary(spark):
    rows = run_summary(staging(spark, [worked_example()])).collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    expected = {
        "optimizationid": "r1", "node_count": 5, "timewindow": "2024-01-05 10", "arrival_hour": "2024-01-05 10",
        "solver_version": "s1", "app_version": "a1", "solver_runtime": 3.75, "optimizer_e2e_runtime": 7.5,
        "nodemac": ["a", "b", "c", "g"], "device_firmwareversion": ["fw1", "fw2"],
        "gateway_model": ["GW1"], "extender_model": ["EX1", "EX2"], "bhtype": ["5G"],
        "bhrecomm5g": 2, "bhrecomm": 2, "bhrecomm5gu": 0, "bhrecomm5gl": 0, "bhrecomm6g": 0, "bhrecomm24g": 0,
        "channelchange5g": 1, "channelchange24g": 1, "channelchangeall": 1,
        "channelchange5gl": 0, "channelchange5gu": 0, "channelchange6g": 0,
        "dormantall": 2, "dormant5g": 1, "dormant24g": 0, "dormant5gl": 0, "dormant5gu": 0, "dormant6g": 0,
        "islanded_nodes": 1, "dfsbadrecomm": 2, "bhmismatch": 1, "bandcount": 7, "fhvaps": 6,
        "topology_change_succeeded": 0, "topology_change_failed": 0,
    }
    for key, value in expected.items():
        assert r[key] == value, key


def test_repeated_response_counts_again(spark):
    rows = run_summary(staging(spark, [worked_example(), worked_example()])).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.dormantall == 4 and r.bhrecomm == 4 and r.fhvaps == 12
    assert r.bandcount == 4 * 7
    assert r.islanded_nodes == 1


def test_different_responses_of_one_run_key(spark):
    """Two equal responses and one with fewer radios: KPIs over all radios see them together."""
    smaller = worked_example()
    smaller["optimizedTopology"] = smaller["optimizedTopology"][:2]
    rows = run_summary(staging(spark, [worked_example(), worked_example(), smaller])).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.bandcount == 4 * 3 * 3 + 3 * 2 * 2
    assert r.nodemac == ["a", "b", "c", "g"]
    assert r.dormantall == 2 * 2 + 1 and r.islanded_nodes == 1


def test_one_row_per_response_is_shuffled(spark):
    plan = run_summary(staging(spark, [worked_example()]))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Generate" not in plan
