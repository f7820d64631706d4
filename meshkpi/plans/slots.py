"""Load and summarise planning over the staging table's slots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshkpi.config import DEFAULT_CONFIG
from meshkpi.functions.runs import event_hour
from meshkpi.functions.slots import arrival_hour, slot_date
from meshkpi.functions.text import nested_as_json
from meshkpi.operators import slots as SL
from meshkpi.schema import STAGING_COLUMNS
from meshkpi.sources.storage import read_table

STAGING = "solver_responses"


def _staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STAGING)


def staging_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 11 payload fields and the slot and file lineage of each staged response."""
    return nested_as_json(_staging(spark, tables_dir).select(*STAGING_COLUMNS))


def hour_scan(spark: SparkSession, tables_dir: str, hours: list[str] | None = None) -> DataFrame:
    """Staged rows of the requested arrival hours (default: 2026-03-27 00 to 11)."""
    hours = hours if hours is not None else [f"2026-03-27 {h:02d}" for h in range(12)]
    return nested_as_json(SL.hours_filter(_staging(spark, tables_dir), hours))


def loaded_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slots present in staging."""
    return SL.loaded_slots(_staging(spark, tables_dir))


def latest_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest slot loaded in staging."""
    return SL.latest_slot(SL.loaded_slots(_staging(spark, tables_dir)))


def next_load_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day the next ingest starts from."""
    return SL.next_load_day(SL.latest_slot(SL.loaded_slots(_staging(spark, tables_dir))))


def slot_calendar(spark: SparkSession, tables_dir: str, days: int = 6, as_of: str = "2026-03-30") -> DataFrame:
    """Slots of ``days`` days from the next load day on, never after ``as_of``."""
    start = SL.next_load_day(SL.latest_slot(SL.loaded_slots(_staging(spark, tables_dir))))
    return SL.slot_calendar(start, days, as_of)


def missing_slots(
    spark: SparkSession, tables_dir: str, start: str = "2026-03-20", days: int = 12, as_of: str = "2026-03-31"
) -> DataFrame:
    """Calendar slots with no staged row."""
    calendar = SL.calendar_from(spark, start, days, as_of)
    last = dt.date.fromisoformat(start) + dt.timedelta(days=max(days - 1, 0))
    loaded = SL.loaded_slots(SL.staging_in_range(_staging(spark, tables_dir), start, last))
    return SL.missing_slots(calendar, loaded)


def hour_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded slots with their arrival hour label."""
    return SL.hour_label(SL.loaded_slots(_staging(spark, tables_dir)))


def complete_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival hours with all four quarter-hour slots present."""
    return SL.complete_hours(_staging(spark, tables_dir), DEFAULT_CONFIG.slots_per_hour)


def pending_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete arrival hours not summarised yet."""
    done = read_table(spark, tables_dir, "summarised_hours")
    return SL.pending_hours(SL.complete_hours(_staging(spark, tables_dir), DEFAULT_CONFIG.slots_per_hour), done)


def late_arrival_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses whose event hour differs from the arrival hour of their slot."""
    df = _staging(spark, tables_dir).where(F.col("createdAt").isNotNull())
    tw = event_hour(F.col("createdAt"))
    return df.select(
        F.col("id").alias("optimizationid"),
        arrival_hour().alias("arrival_hour"),
        tw.alias("timewindow"),
        "filename",
        F.date_diff(slot_date(), F.try_to_timestamp(F.substring(tw, 1, 10), F.lit("yyyy-MM-dd")).cast("date")).alias("days_late"),
    ).where(F.col("timewindow") != F.col("arrival_hour"))
