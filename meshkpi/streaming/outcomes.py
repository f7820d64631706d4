"""Continuous reconciliation of run summaries with topology-change outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meshkpi.operators.outcomes import mesh_outcomes
from meshkpi.plans.tables import reconcile_summary_folder
from meshkpi.streaming.responses import ANY_AGE, run_query


def stream_outcome_update(
    spark: SparkSession, outcomes_path: str, schema: T.StructType, summary_path: str, checkpoint: str,
    max_files: int = 100, available_now: bool = True,
):
    """Set the outcome flags of a stored summary as outcome files land.

    A success stands against earlier and later failures, so neither the order of
    arrival nor a replayed batch changes the result.  Only arrival hours whose flags
    change are rewritten.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        reconcile_summary_folder(spark, summary_path, mesh_outcomes(batch), keep_success=True)

    outcomes = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE).option("maxFilesPerTrigger", max_files).parquet(outcomes_path)
    return run_query(outcomes.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint), available_now)
