"""Outcome reconciliation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshkpi.operators import outcomes as OC
from meshkpi.operators.summary import run_summary
from meshkpi.plans.tables import reconcile_summary_folder
from meshkpi.sources.staging import read_summary, write_summary
from meshkpi.sources.storage import read_table, stored, work_path

STAGING = "solver_responses"


def recent_outcomes(spark: SparkSession, tables_dir: str, as_of: str = "2026-03-28", lookback_days: int = 1) -> DataFrame:
    """Recent mesh outcomes with their status normalised."""
    return OC.recent_outcomes(read_table(spark, tables_dir, "change_outcomes"), as_of, lookback_days)


def outcome_match(spark: SparkSession, tables_dir: str, as_of: str = "2026-03-28", lookback_days: int = 30) -> DataFrame:
    """Summary rows matched to recent outcomes."""
    summary = run_summary(read_table(spark, tables_dir, STAGING))
    recent = OC.recent_outcomes(read_table(spark, tables_dir, "change_outcomes"), as_of, lookback_days)
    return OC.outcome_match(summary, recent)


def outcome_update(
    spark: SparkSession, tables_dir: str, as_of: str = "2026-03-28", lookback_days: int = 1, summary_path: str | None = None
) -> DataFrame:
    """Build the summary folder, then reconcile its outcome flags in place.

    Only the arrival-hour partitions that hold a matched row whose flags
    change are rewritten.  Returns the summary as stored afterwards.
    """
    path = summary_path or work_path(spark, "run_summary")
    write_summary(run_summary(read_table(spark, tables_dir, STAGING)), path)
    recent = OC.recent_outcomes(read_table(spark, tables_dir, "change_outcomes"), as_of, lookback_days)
    reconcile_summary_folder(spark, path, recent)
    return read_summary(spark, path)


def outcome_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs with both a successful and an unsuccessful mesh outcome on one day."""
    oc = read_table(spark, tables_dir, "change_outcomes").where(
        (F.col("source_type") == "MESH") & F.col("optimizationid").isNotNull() & F.col("dt").isNotNull()
    )
    ok = F.col("topology_change_status") == F.lit("succeeded")
    return (
        oc.groupBy("optimizationid", "dt")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.array_sort(F.collect_set("topology_change_status")).alias("statuses"),
            F.count_if(ok).alias("_ok"),
            F.count_if(~F.coalesce(ok, F.lit(False))).alias("_bad"),
        )
        .where((F.col("_ok") > 0) & (F.col("_bad") > 0))
        .select("optimizationid", "dt", "attempts", "statuses")
    )


def outcome_success_rate(spark: SparkSession, tables_dir: str, as_of: str = "2026-03-31", lookback_days: int = 31) -> DataFrame:
    """Share of reconciled runs whose topology change succeeded, per partner."""
    # Reconciliation reads the summary twice (match keys, then rows): store what it needs once.
    summary = run_summary(read_table(spark, tables_dir, STAGING)).select("partnerid", *OC.OUTCOME_COLUMNS)
    summary = stored(summary, "run_summary")
    recent = OC.recent_outcomes(read_table(spark, tables_dir, "change_outcomes"), as_of, lookback_days)
    updated = OC.outcome_update(summary, recent)
    reconciled = (F.col("topology_change_succeeded") + F.col("topology_change_failed")) == 1
    out = updated.groupBy("partnerid").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(reconciled).alias("reconciled"),
        F.count_if(F.col("topology_change_succeeded") == 1).alias("succeeded"),
    )
    return out.withColumn(
        "success_rate", F.when(F.col("reconciled") > 0, F.col("succeeded") / F.col("reconciled"))
    )
