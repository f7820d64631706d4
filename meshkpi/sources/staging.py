"""The staging and summary tables as partitioned Parquet folders.

Staging holds one row per delivered response, partitioned by the five slot
strings; appends only add files.  The summary is partitioned by arrival hour,
so recomputing hours rewrites only their partitions (dynamic partition
overwrite), and rows that cross an hour boundary in event time never erase
another hour.

Two small folders inside staging, which readers of the data skip, save looking at the
data: ``_schemas`` has the table's schema after every append that widened it, and
``_files`` the response files that were loaded.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshkpi.schema import (
    SLOT_COLUMNS,
    STAGING_COLUMNS,
    STAGING_READ_SCHEMA,
    SUMMARY_COLUMNS,
    SUMMARY_SCHEMA,
)

FILE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in (*SLOT_COLUMNS, "filename")])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet folder under a schema; a missing folder is an empty table."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if _is_missing(err):
            return spark.createDataFrame([], schema)
        raise


def _is_missing(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err)


def logged_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The fields of a staging folder by its schema log; None if it has no log."""
    try:
        lines = [r.value for r in spark.read.text(f"{path}/_schemas").collect()]
    except AnalysisException as err:
        if _is_missing(err):
            return None
        raise
    schema = T.StructType([])
    for line in sorted(lines, key=lambda text: (len(text), text)):  # later ones have more fields
        schema = widened(schema, T.StructType.fromJson(json.loads(line)))
    return schema


def _stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """The fields of a staging folder by its log or, without one, by its files."""
    schema = logged_schema(spark, path)
    if schema is None:
        try:
            schema = spark.read.option("mergeSchema", "true").parquet(path).schema
        except AnalysisException as err:
            if not _is_missing(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
            schema = T.StructType([])
    return schema


def append_staging(staging: DataFrame, path: str) -> None:
    """Append staging rows, partitioned by slot; existing files are never rewritten.

    All columns are kept, new top-level and nested fields included; older rows read
    NULL there.  New fields are logged before the rows are written.  Rows are
    rebalanced first, so that a slot gets few files.
    """
    spark = staging.sparkSession
    logged = logged_schema(spark, path)
    known = _stored_schema(spark, path) if logged is None else logged
    schema = widened(known, T.StructType([f for f in staging.schema if f.name not in SLOT_COLUMNS]))
    if logged is None or schema != logged:
        spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.mode("append").text(f"{path}/_schemas")
    staging.hint("rebalance", *SLOT_COLUMNS).write.mode("append").partitionBy(*SLOT_COLUMNS).parquet(path)


def loaded_files(spark: SparkSession, path: str) -> DataFrame:
    """Slot and name of the response files recorded as loaded into a staging folder."""
    return read_or_empty(spark, f"{path}/_files", FILE_SCHEMA)


def record_files(files: DataFrame, path: str) -> None:
    """Record response files whose rows, if they have any, are in staging."""
    files.select(*FILE_SCHEMA.names).coalesce(1).write.mode("append").parquet(f"{path}/_files")


def widened(known: T.DataType, found: T.DataType) -> T.DataType:
    """The known type with the fields that only found has, at any depth."""
    if isinstance(known, T.StructType) and isinstance(found, T.StructType):
        more = {f.name: f.dataType for f in found}
        fields = [T.StructField(f.name, widened(f.dataType, more.pop(f.name, f.dataType))) for f in known]
        return T.StructType(fields + [T.StructField(f.name, widened(f.dataType, f.dataType)) for f in found if f.name in more])
    if isinstance(known, T.ArrayType) and isinstance(found, T.ArrayType):
        return T.ArrayType(widened(known.elementType, found.elementType))
    return known


def read_staging(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a staging folder; a missing folder reads as an empty table.

    Without a schema the table's logged schema counts, so no data file is opened to
    learn it; only a folder without a log has its files' schemas merged.  The staging
    columns come first, then any that were added since.  Rows written before a field
    existed show NULL for it.
    """
    if schema is not None:
        return read_or_empty(spark, path, schema)
    df = read_or_empty(spark, path, widened(STAGING_READ_SCHEMA, _stored_schema(spark, path)))
    return df.select(*STAGING_COLUMNS, *[c for c in df.columns if c not in STAGING_COLUMNS])


def write_summary(summary: DataFrame, path: str) -> None:
    """Write summary rows, replacing only the arrival-hour partitions present in them.

    Rows are rebalanced on the hour first, so each hour is written as few
    files (adaptive execution splits an oversized hour and packs small ones)
    instead of one file per hour and task.
    """
    (
        summary.select(*SUMMARY_COLUMNS)
        .hint("rebalance", "arrival_hour")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("arrival_hour")
        .parquet(path)
    )


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read a summary folder; a missing folder reads as an empty table."""
    return read_or_empty(spark, path, SUMMARY_SCHEMA).select(*SUMMARY_COLUMNS)
