"""Reports over time, on small hand-built runs with values worked out by hand."""

from __future__ import annotations

import datetime as dt

from builders import cur_node, cur_radio, opt_node, opt_radio, response, staging
from pyspark.sql import functions as F

from meshkpi.plans import tracking


def _network(minute, channel, firmware, proposed=None, run=None, **more):
    proposal = [opt_node("n", [opt_radio("5G", proposed, "80", "", [])])] if proposed else None
    return response(
        run_id=run or f"r{minute}", created=f"2024-01-05T10:{minute:02d}:00Z",
        topology=[cur_node("n", True, "GW", firmware, [cur_radio("5G", channel, "80", [])])], proposal=proposal, **more,
    )


def _radar(node, at, state, rate):
    return {"cacFailureCount": None, "channel": "52", "freqBand": "5G", "nodeId": node, "radarRateUpdatedAt": at,
            "radarsPerHour": rate, "radarsPerHourDecayed": None, "state": state}


def _tables(spark, path, rows, outcomes=()):
    staging(spark, rows).withColumn("locationId", F.lit("home")).write.parquet(f"{path}/solver_responses.parquet")
    schema = "optimizationid string, dt date, source_type string, topology_change_status string"
    spark.createDataFrame(list(outcomes), schema).write.parquet(f"{path}/change_outcomes.parquet")
    return str(path)


def _at(minute):
    return dt.datetime(2024, 1, 5, 10, minute)


def test_firmware_periods_with_rollback(spark, tmp_path):
    rows = [_network(1, "36", "v1"), _network(2, "36", "v1"), _network(2, "36", "v1"), _network(3, "36", "v2"), _network(4, "36", "v1"), _network(5, "36", None)]
    got = tracking.firmware_history(spark, _tables(spark, tmp_path, rows)).orderBy("first_seen").collect()
    assert [tuple(r) for r in got] == [
        ("n", "v1", _at(1), _at(2), _at(3), 2), ("n", "v2", _at(3), _at(3), _at(4), 1), ("n", "v1", _at(4), _at(4), None, 1),
    ]


def test_radar_map_uses_latest_report(spark, tmp_path):
    early, late = "2024-01-05T10:00:00Z", "2024-01-05T11:00:00+00:00"
    rows = [
        response(nol=[_radar("a", early, "nol", "9"), _radar("b", late, "not_started", "n/a"), _radar(None, late, "nol", "1")]),
        response(nol=[_radar("a", late, "cleared", "2"), _radar("a", late, "nol", "4"), _radar("c", "soon", "nol", "1")]),
    ]
    got = tracking.radar_channel_map(spark, _tables(spark, tmp_path, rows)).collect()
    assert [tuple(r) for r in got] == [("US", "52", 2, 1, 1, 4.0)]


def test_funnel_steps(spark, tmp_path):
    day = dt.date(2024, 1, 5)
    rows = [
        _network(1, "36", "v", run="none"), _network(2, "36", "v", "36", run="same"), _network(3, "36", "v", "44", run="moved"),
        _network(4, "36", "v", "44", run="won"), _network(4, "36", "v", "44", run="won", slot=("2024", "01", "06", "00", "00")),
        _network(5, "36", "v", "44", run="lost"),
    ]
    outcomes = [("won", day, "MESH", "failed"), ("won", day, "MESH", "succeeded"), ("lost", day, "MESH", "Succeeded"),
                ("same", day, "MESH", "succeeded"), ("moved", day, "OTHER", "succeeded"), ("moved", None, "MESH", "succeeded")]
    got = tracking.run_funnel(spark, _tables(spark, tmp_path, rows, outcomes)).collect()
    assert [tuple(r) for r in got] == [("2024-01-05", 5, 4, 3, 2, 1)]


def test_adoption_looks_at_next_sighting(spark, tmp_path):
    rows = [
        _network(1, "36", "v", "44"), _network(1, "36", "v", "44"), _network(2, None, "v"), _network(3, "44", "v", "52"),
        _network(4, "44", "v"), _network(5, "52", "v", "60"),
    ]
    got = tracking.proposal_adoption(spark, _tables(spark, tmp_path, rows)).orderBy("optimizationid").collect()
    assert [tuple(r) for r in got] == [("home", "r1", 1, 1, 1), ("home", "r3", 1, 1, 0), ("home", "r5", 1, 0, 0)]
