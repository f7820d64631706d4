"""Continuous ingest and monitoring of raw response files.

The file source keeps its progress (the files it has read) in the
checkpoint, so a stopped job resumes where it left off and late files in old
slot folders are picked up whenever they land.  Sinks are either Spark's file
sink, which commits each batch exactly once through its metadata log, or a
foreachBatch writer that overwrites a folder named after the batch, so that a
replayed batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshkpi.functions.slots import arrival_hour, relative_slot_path, slot_parts_from_path, slot_start
from meshkpi.operators import slots as SL
from meshkpi.operators.summary import run_summary
from meshkpi.schema import SLOT_COLUMNS, STAGING_COLUMNS, STAGING_READ_SCHEMA
from meshkpi.sources.responses import LINE_SCHEMA, day_folders, lines_to_responses, payload
from meshkpi.sources.staging import read_or_empty, read_summary, write_summary

#: Files count however old their time stamp is; by default a stream skips old ones.
ANY_AGE = "36500d"

RUN_STATUS = T.StructType([T.StructField("id", T.StringType()), T.StructField("status", T.StringType())])


def response_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Raw responses under ``root`` as a stream, with slot strings and file name."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return lines_to_responses(reader.text(root))


def line_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the files under ``root`` as a stream, with the file's path and time."""
    lines = spark.readStream.option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE).text(root)
    return lines.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_time"),
    )


def run_query(writer, available_now: bool):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def stream_ingest(spark: SparkSession, root: str, staging_path: str, checkpoint: str, available_now: bool = True):
    """Append landed responses to a staging folder of its own, partitioned by slot."""
    staged = response_stream(spark, root).select(*STAGING_COLUMNS)
    writer = (
        staged.writeStream.format("parquet")
        .partitionBy(*SLOT_COLUMNS)
        .option("path", staging_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return run_query(writer, available_now)


def read_stream_staging(spark: SparkSession, staging_path: str) -> DataFrame:
    """What the streaming ingest committed (its metadata log decides which files count)."""
    return spark.read.schema(STAGING_READ_SCHEMA).parquet(staging_path).select(*STAGING_COLUMNS)


def slot_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running counts per slot: lines, lines with a run id, failed runs."""
    lines = line_stream(spark, root)
    parsed = payload(F.col("line"), RUN_STATUS)
    parts = slot_parts_from_path(F.col("file_path"))
    return (
        lines.select(*[parts[c].alias(c) for c in SLOT_COLUMNS], parsed.alias("r"))
        .groupBy(*SLOT_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("r").getField("id").isNotNull()).alias("parsed_runs"),
            F.count_if(F.col("r").getField("id").isNotNull() & (F.col("r").getField("status") == "failed")).alias("failed_runs"),
        )
    )


def stream_slot_counts(spark: SparkSession, root: str, out_path: str, checkpoint: str, available_now: bool = True):
    """Keep the per-slot line counts in ``out_path``; state lives in the checkpoint."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = slot_counts_stream(spark, root).writeStream.outputMode("complete").foreachBatch(publish).option(
        "checkpointLocation", checkpoint
    )
    return run_query(writer, available_now)


def late_files(lines: DataFrame, max_delay_minutes: int = 60) -> DataFrame:
    """Files that landed more than ``max_delay_minutes`` after their slot closed.

    The landing time is the file's modification time, read as UTC wall-clock
    time like the slot folders.
    """
    session_zone = lines.sparkSession.conf.get("spark.sql.session.timeZone")
    files = lines.select(relative_slot_path(F.col("file_path")).alias("path"), "file_path", "file_time").distinct()
    parts = slot_parts_from_path(F.col("file_path"))
    landed = F.to_utc_timestamp(F.col("file_time"), session_zone).cast("timestamp_ntz")
    with_slot = files.withColumns(parts).select(
        "path", (slot_start() + F.expr("INTERVAL 15 MINUTES")).alias("slot_end"), landed.alias("landed_at")
    )
    out = with_slot.withColumn("delay_minutes", F.expr("timestampdiff(MINUTE, slot_end, landed_at)").cast("bigint"))
    return out.where(F.col("landed_at") > F.col("slot_end") + F.expr(f"INTERVAL {max_delay_minutes} MINUTES"))


def stream_late_files(spark: SparkSession, root: str, out_path: str, checkpoint: str, max_delay_minutes: int = 60, available_now: bool = True):
    """Append one alert row per late file; a replayed batch overwrites its own folder."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        late_files(batch, max_delay_minutes).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id:012d}")

    writer = line_stream(spark, root).writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return run_query(writer, available_now)


def read_late_files(spark: SparkSession, out_path: str) -> DataFrame:
    """All alerts so far; none if nothing was published yet."""
    schema = T.StructType.fromDDL("path string, slot_end timestamp_ntz, landed_at timestamp_ntz, delay_minutes bigint")
    return read_or_empty(spark, out_path, schema).select(*schema.names)


def stream_run_summary(
    spark: SparkSession, root: str, staging_path: str, summary_path: str, checkpoint: str, available_now: bool = True
):
    """Keep the run summary current as files land.

    Each batch is staged under a folder named after the batch (a replay
    overwrites it), then every arrival hour the batch touches is recomputed
    from all staged rows of that hour and replaced in the summary.  Of earlier
    batches only the days of those hours are listed.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = f"{staging_path}/batch={batch_id:012d}"
        batch.select(*STAGING_COLUMNS).write.mode("overwrite").partitionBy(*SLOT_COLUMNS).parquet(folder)
        written = spark.read.schema(STAGING_READ_SCHEMA).parquet(folder)
        hours = sorted(r[0] for r in written.select(arrival_hour()).distinct().collect())
        if not hours:
            return
        schema = T.StructType(list(STAGING_READ_SCHEMA.fields) + [T.StructField("batch", T.StringType())])
        staged = spark.read.schema(schema).option("basePath", staging_path).parquet(
            day_folders(f"{staging_path}/batch=*", [h[:10].split("-") for h in hours])
        )
        write_summary(run_summary(SL.hours_filter(staged.select(*STAGING_COLUMNS), hours)), summary_path)

    writer = response_stream(spark, root).writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return run_query(writer, available_now)


def read_stream_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    return read_summary(spark, summary_path)
