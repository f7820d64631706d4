"""Which raw lines count, which files a stream takes, and what an append keeps."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from builders import opt_node, opt_radio, response, staging
from meshkpi.functions.runs import decimal_number
from meshkpi.operators.topology import radio_pairs
from meshkpi.plans import insights
from meshkpi.sources.staging import append_staging, read_staging
from meshkpi.sources.storage import read_table
from meshkpi.streaming.responses import read_late_files, read_stream_staging, stream_ingest

SLOT = "year=2024/month=01/day=05/hour=10/minute=00"

# Deliberately broken lines, made up for the test.
BROKEN = [
    '{"id":"b"} trailing', '{"id":"c"}{"id":"d"}', '[{"id":"e"},{"id":"f"}]', "{'id':'g'}", '{"id":NaN}', '{"id":"h"', "text", '"id"', '{"id":"i"},', "{}]",
]


def _land(root, lines, age_days=0):
    folder = root / SLOT
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"f{age_days}.json"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    stamp = time.time() - 86_400 * age_days
    os.utime(path, (stamp, stamp))


def test_stream_takes_files_of_any_age(spark, tmp_path):
    landing, out, progress = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "progress")
    _land(landing, ['{"id":"new"}'])
    stream_ingest(spark, str(landing), out, progress)
    _land(landing, ['{"id":"old"}'], age_days=30)
    stream_ingest(spark, str(landing), out, progress)
    assert {r.id for r in read_stream_staging(spark, out).collect()} == {"new", "old"}
    assert read_late_files(spark, str(tmp_path / "none")).count() == 0


def test_append_keeps_new_columns(spark, tmp_path):
    path = str(tmp_path / "staging")
    first = staging(spark, [response("a")]).drop("nol")
    append_staging(first, path)
    second = staging(spark, [response("b")]).withColumn("score", F.lit(3))
    second = second.withColumn("locationProfile", F.struct("locationProfile.*", F.lit("x").alias("zone")))
    append_staging(second, path)
    rows = {r.id: r for r in read_staging(spark, path).select("id", "score", "locationProfile.zone", "nol", "minute").collect()}
    assert (rows["a"].score, rows["a"].zone) == (None, None)
    assert (rows["b"].score, rows["b"].zone, rows["b"].minute) == (3, "x", "00")


def test_building_a_plan_starts_no_job(spark, small_dir):
    table = read_table(spark, small_dir, "solver_responses").repartition(3)
    spark.sparkContext.setJobGroup("planning", "none expected")
    radio_pairs(table)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("planning")) == 0
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_runtimes_are_decimal_numbers(spark):
    texts = {"12.5": 12.5, "-1e3": -1000.0, " 7 ": 7.0, ".5": 0.5, "NaN": None, "Infinity": None, "12d": None, "n/a": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", decimal_number(F.col("t")).alias("n")).collect()
    assert {r.t: r.n for r in rows} == texts


def test_approximate_locations_stay_close(spark, medium_dir):
    got = {(r.partnerid, r.day): r.locations for r in insights.approx_distinct_locations(spark, medium_dir).collect()}
    rows = read_table(spark, medium_dir, "solver_responses").where("locationId IS NOT NULL AND createdAt IS NOT NULL")
    exact = rows.groupBy(F.col("locationProfile.features.partnerId").alias("p"), F.substring("createdAt", 1, 10).alias("d")).agg(F.countDistinct("locationId").alias("n"))
    assert all(abs(got[r.p, r.d] - r.n) <= 0.05 * r.n for r in exact.collect())


def test_band_shares_add_up(spark, medium_dir):
    rows = insights.uplink_band_mix(spark, medium_dir).where("uplinks > 0").collect()
    assert rows and all(abs(sum(r[c] for c in r.asDict() if c.startswith("share_")) - 1) < 1e-9 for r in rows)


def test_channel_churn_compares_each_radio_with_its_last_proposal(spark, tmp_path):
    def run(minute, channels, location="home"):
        nodes = [opt_node(n, [opt_radio("5G", c, "80", "", [])]) for n, c in channels.items()]
        return response(f"r{minute}", f"2024-01-05T10:{minute}:00Z", proposal=nodes), location

    runs = [run("00", {"a": "36", "b": "1"}), run("05", {"b": "1"}), run("10", {"a": "40", "b": None}), run("10", {"a": "44"}), run("15", {"a": "40"}), run("20", {"c": "1"}, "other")]
    rows = staging(spark, [r for r, _ in runs]).join(
        spark.createDataFrame([("r20", "other")], "id string, place string"), "id", "left"
    ).withColumn("locationId", F.coalesce("place", F.lit("home"))).drop("place")
    rows.write.parquet(str(tmp_path / "solver_responses.parquet"))
    got = {tuple(r) for r in insights.channel_churn(spark, str(tmp_path)).collect()}
    assert got == {("home", 2, 3, 1, 1 / 3), ("other", 1, 0, 0, None)}
