"""Jobs over raw response lines held as a table (path, line_no, line, landed_at)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshkpi.functions.slots import base_name, slot_parts_from_path
from meshkpi.schema import SLOT_COLUMNS
from meshkpi.sources.responses import is_json_object, parse_lines, to_staging
from meshkpi.sources.staging import append_staging
from meshkpi.sources.storage import read_table, work_path

def slot_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw line with the slot strings of its folder path."""
    rf = read_table(spark, tables_dir, "response_files")
    parts = slot_parts_from_path(F.col("path"))
    return rf.select("path", "line_no", *[parts[c].alias(c) for c in SLOT_COLUMNS])


def source_filename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw line with the base name of its file."""
    rf = read_table(spark, tables_dir, "response_files")
    return rf.select("path", "line_no", base_name(F.col("path")).alias("filename"))


def quarantine_split(lines: DataFrame, column: str = "line") -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined) lines of a table of raw lines."""
    ok = is_json_object(F.col(column))
    marked = lines.withColumn("_valid", ok)
    return marked.where("_valid").drop("_valid"), marked.where(~F.col("_valid")).drop("_valid")


def malformed_quarantine(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None, staging_path: str | None = None) -> DataFrame:
    """Stage the raw lines that are one complete JSON object; set all others aside.

    Valid lines are parsed and appended to staging_path.  The others are written to
    quarantine_path and returned from there.
    """
    path = quarantine_path or work_path(spark, "quarantine")
    good, bad = quarantine_split(read_table(spark, tables_dir, "response_files"))
    slots = slot_parts_from_path(F.col("path"))
    staged = parse_lines(good.withColumns({**slots, "filename": base_name(F.col("path"))}))
    append_staging(to_staging(staged), staging_path or work_path(spark, "staged_lines"))
    bad.select("path", "line_no", "line").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
