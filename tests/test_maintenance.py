"""Table maintenance and streaming ingest on small inputs built here."""

from __future__ import annotations

import json
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from meshkpi.operators.summary import run_summary
from meshkpi.streaming import responses as ST

from builders import response, staging, worked_example


def _hour_rows(hour: str, run_prefix: str):
    rows = []
    for minute in ("00", "15", "30", "45"):
        row = worked_example()
        row.update({"id": f"{run_prefix}-{minute}", "createdAt": f"2024-01-05T{hour}:{minute}:00Z",
                    "year": "2024", "month": "01", "day": "05", "hour": hour, "minute": minute})
        rows.append(row)
    return rows


def _write_file(root, rel, lines):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_stream_ingest_resumes_and_takes_late_files(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    root, out, cp = (os.path.join(base, n) for n in ("landing", "staging", "cp"))
    # Made-up response lines; one is deliberately broken JSON.
    _write_file(root, "year=2024/month=01/day=05/hour=10/minute=00/a.json",
                [json.dumps({"id": "r1", "status": "succeeded"}), '{"id": "r2", "status": '])
    ST.stream_ingest(spark, root, out, cp)
    _write_file(root, "year=2024/month=01/day=05/hour=09/minute=45/late.json", [json.dumps({"id": "r3", "status": "failed"})])
    ST.stream_ingest(spark, root, out, cp)
    ST.stream_ingest(spark, root, out, cp)
    rows = ST.read_stream_staging(spark, out).collect()
    got = sorted((r.id or "", r.hour, r.minute, r.filename) for r in rows)
    assert got == sorted([("r1", "10", "00", "a.json"), ("", "10", "00", "a.json"), ("r3", "09", "45", "late.json")])

    counts_out, counts_cp = os.path.join(base, "counts"), os.path.join(base, "counts_cp")
    ST.stream_slot_counts(spark, root, counts_out, counts_cp)
    counts = {(r.hour, r.minute): (r.lines, r.parsed_runs, r.failed_runs) for r in spark.read.parquet(counts_out).collect()}
    assert counts == {("10", "00"): (2, 1, 0), ("09", "45"): (1, 1, 1)}


DONE_HOURS = T.StructType([T.StructField("arrival_hour", T.StringType()), T.StructField("done_at", T.TimestampType())])


def _outcomes(spark, *rows):
    """(date, run, status) of mesh outcomes."""
    schema = "dt string, optimizationid string, source_type string, topology_change_status string"
    return spark.createDataFrame([(day, run, "MESH", status) for day, run, status in rows], schema).withColumn("dt", F.col("dt").cast("date"))


class Stopped(Exception):
    """Stands for the loss of the application."""
