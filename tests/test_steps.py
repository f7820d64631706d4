"""The steps of the run summary and the reports on it, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools

from builders import cluster, cur_node, cur_radio, opt_node, opt_radio, response, staging, worked_example
from pyspark.sql import functions as F
from meshkpi.operators.summary import run_summary
from meshkpi.plans import insights, kpis, raw_lines, slots
from meshkpi.sources.staging import read_staging, write_summary


def _tables(spark, path, rows, location="home"):
    staging(spark, rows).withColumn("locationId", F.lit(location)).write.parquet(f"{path}/solver_responses.parquet")
    return str(path)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _run(run_id, created="2024-01-05T10:07:00Z", moves=(("36", "36"),), **more):
    """A run with one gateway whose radios move between the given channels."""
    return response(
        run_id=run_id, created=created,
        topology=[cur_node("n", True, "GW", "v1", [cur_radio("5G", old, "80", ["home"])]) for old, _ in moves[:1]],
        proposal=[opt_node("n", [opt_radio("5G", new, "80", "", ["home"]) for _, new in moves])], **more,
    )


def test_run_attributes_and_cluster_sizes(spark, tmp_path):
    tables = _tables(spark, tmp_path, [worked_example()])
    assert _rows(kpis.run_attributes(spark, tables)) == [("r1", "succeeded", "scheduled", ["radar"], "p1", "auto", "US")]
    sizes = {r.cluster: r.ap_count for r in kpis.cluster_sizes(spark, tables).collect()}
    assert sizes == {"cluster_0": 1, "cluster_1": 2, "cluster_2": 2} | {f"cluster_{k}": None for k in range(3, 10)}


def test_nodes_and_node_pairs(spark, tmp_path):
    tables = _tables(spark, tmp_path, [worked_example()])
    assert _rows(kpis.current_nodes(spark, tables)) == [
        ("r1", "a", "fw1", "EX1", False, 2), ("r1", "b", "fw2", "EX2", False, 2), ("r1", "c", "fw2", "Acme-Pod", True, 1),
        ("r1", "d", "fw3", "EX3", False, 1), ("r1", "g", "fw1", "GW1", True, 2),
    ]
    assert _rows(kpis.proposed_nodes(spark, tables)) == [("r1", "a", 2), ("r1", "b", 2), ("r1", "c", 1), ("r1", "g", 2)]
    assert _rows(kpis.node_pairs(spark, tables)) == [("r1", "a", 2, 2), ("r1", "b", 2, 2), ("r1", "c", 1, 1), ("r1", "g", 2, 2)]


def test_views_per_node(spark, tmp_path):
    tables = _tables(spark, tmp_path, [worked_example(), worked_example()])
    radios = [("a", "2.4G"), ("a", "5G"), ("b", "2.4G"), ("b", "5G"), ("c", "5G"), ("g", "2.4G"), ("g", "5G")]
    hour = "2024-01-05 10"
    uplinks = [("r1", n, b, "Y" if b == "5G" and n in "ab" else None) for n, b in radios]
    assert _rows(kpis.extender_uplink(spark, tables)) == sorted(uplinks * 2, key=repr)
    ranks = [("r1", hour, n, b, k) for n, b in radios for k in ((3, 4) if b == "5G" and n != "c" else (1, 2))]
    assert _rows(kpis.node_radio_rank(spark, tables)) == sorted(ranks, key=repr)
    spread = [("r1", hour, n, b, "Y" if n in "ab" else None) for n, b in radios]
    assert _rows(kpis.node_has_uplink(spark, tables)) == sorted(spread * 2, key=repr)
    assert _rows(kpis.node_band_count(spark, tables)) == sorted([("r1", hour, n, b, 2) for n, b in radios] * 2, key=repr)


def test_raw_lines_get_slot_and_file_and_bad_ones_are_set_aside(spark, tmp_path):
    path = "year=2024/month=01/day=05/hour=10/minute=15/f.json"
    # Made-up lines, some of them damaged on purpose.
    lines = ['{"id": "ok"}', '{"id": "a"} tail', '{"id": "a"}{"id": "b"}', '[{"id": "a"}]', "{'id': 'a'}", '{"id": "a', "", "text"]
    rows = [(path, k, line, dt.datetime(2024, 1, 5, 11)) for k, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "path string, line_no int, line string, landed_at timestamp").write.parquet(f"{tmp_path}/response_files.parquet")
    tables = str(tmp_path)
    assert _rows(raw_lines.slot_columns(spark, tables).where("line_no = 1")) == [(path, 1, "2024", "01", "05", "10", "15")]
    assert _rows(raw_lines.source_filename(spark, tables).where("line_no = 1")) == [(path, 1, "f.json")]
    bad = raw_lines.malformed_quarantine(spark, tables, f"{tmp_path}/bad", f"{tmp_path}/staged")
    assert _rows(bad) == [(path, k, line) for k, line in enumerate(lines, 1) if k > 1]
    assert _rows(read_staging(spark, f"{tmp_path}/staged").select("id", "minute", "filename")) == [("ok", "15", "f.json")]


def test_late_arrivals(spark, tmp_path):
    tables = _tables(spark, tmp_path, [_run("on-time"), _run("late", "2024-01-03T09:59:00Z")])
    assert _rows(slots.late_arrival_runs(spark, tables)) == [("late", "2024-01-05 10", "2024-01-03 09", "f1.json", 2)]


def _burst_tables(spark, path, instants):
    return _tables(spark, path, [_run(f"r{k}", at) for k, at in enumerate(instants)])


def test_gap_of_thirty_minutes_continues_a_burst(spark, tmp_path):
    at = ["2024-01-05T10:00:00Z", "2024-01-05T10:30:00Z", "2024-01-05T11:00:00+00:00", "2024-01-05T11:30:00.001Z", "2024-01-05T11:40:00Z"]
    got = _rows(insights.reoptimisation_bursts(spark, _burst_tables(spark, tmp_path, at)))
    assert got == [("home", dt.datetime(2024, 1, 5, 10), dt.datetime(2024, 1, 5, 11), 3)]


def test_bursts_across_midnight(spark, tmp_path):
    first = dt.datetime(2024, 1, 5, 23, 45)
    # One burst that lasts from the evening before to the morning after a whole day.
    long = [first + k * dt.timedelta(minutes=30) for k in range(52)]
    apart = [dt.datetime(2024, 1, 9, 23, 31), dt.datetime(2024, 1, 9, 23, 40), dt.datetime(2024, 1, 9, 23, 45), dt.datetime(2024, 1, 10, 0, 16)]
    tables = _burst_tables(spark, tmp_path, [f"{t:%Y-%m-%dT%H:%M:%S}Z" for t in long + apart])
    got = _rows(insights.reoptimisation_bursts(spark, tables))
    assert got == sorted([("home", long[0], long[-1], 52), ("home", apart[0], apart[2], 3)], key=repr)


def test_runtime_reports(spark, tmp_path):
    def solved(k, seconds, e2e):
        return _run(f"r{k}", clusters=[cluster(["n"], "s", "a", [str(seconds)])], e2e=str(e2e))

    rows = [solved(k, k, 10) for k in range(1, 20)] + [solved(20, 20, 1000)]
    tables = _tables(spark, tmp_path, rows)
    assert [r.optimizationid for r in insights.runtime_outliers(spark, tables).collect()] == ["r20"]
    assert _rows(insights.approx_runtime_quantiles(spark, tables)) == [("s", 20, 10.0, 18.0, 20.0)]


def test_distinct_nodes_skip_missing_ids(spark, tmp_path):
    rows = [worked_example(), worked_example(), response(topology=[cur_node(None, True, "m", "v", []), cur_node("G", True, "m", "v", [])])]
    assert _rows(insights.approx_distinct_nodes(spark, _tables(spark, tmp_path, rows))) == [("2024-01-05", 6)]


def test_target_channels_with_ties(spark, tmp_path):
    moves = ["44", "44", "52", "100", "36", None]
    tables = _tables(spark, tmp_path, [_run(f"r{k}", moves=(("36", new),)) for k, new in enumerate(moves)])
    got = insights.top_target_channels(spark, tables, top=2).select("band", "channel", "moves", "rank")
    assert _rows(got) == [("5G", "100", 1, 2), ("5G", "44", 2, 1)]


def test_roll_ups(spark, tmp_path):
    tables = _tables(spark, tmp_path, [worked_example()])
    assert _rows(insights.firmware_change_exposure(spark, tables)) == [("fw1", 4, 2, 1, 1), ("fw2", 3, 1, 1, 1)]
    assert _rows(insights.location_run_history(spark, tables)) == [("home", 1, 1, 1, 1, 5)]
    by_partner = [("p1", "2024-01-05", 1, 1, 1, 2, 2, 3.75, 7.5)]
    assert _rows(insights.partner_daily_kpis(spark, tables)) == by_partner
    assert _rows(insights.dfs_violation_by_region(spark, tables)) == [("US", "auto", 1, 1, 2, 1.0)]

    stored = f"{tmp_path}/summary"
    write_summary(run_summary(staging(spark, [worked_example()])), stored)
    assert _rows(insights.partner_daily_kpis(spark, "unused", summary_path=stored)) == by_partner
