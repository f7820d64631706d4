"""Arrival-slot columns.

Raw responses land in folders ``year=YYYY/month=MM/day=DD/hour=HH/minute=MM``
(minute 00, 15, 30 or 45).  The five parts are zero-padded strings, so
comparing them as text in that order is chronological.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_PATH_PATTERN = r"year=([^/]*)/month=([^/]*)/day=([^/]*)/hour=([^/]*)/minute=([^/]*)/"


def arrival_hour(year="year", month="month", day="day", hour="hour") -> Column:
    """Arrival hour label 'yyyy-MM-dd HH' built from the slot strings."""
    return F.concat(F.col(year), F.lit("-"), F.col(month), F.lit("-"), F.col(day), F.lit(" "), F.col(hour))


def slot_text() -> Column:
    """Slot label 'yyyy-MM-dd HH:mm'."""
    return F.concat(arrival_hour(), F.lit(":"), F.col("minute"))


def slot_date() -> Column:
    """Calendar date of the slot."""
    return F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))


def slot_start() -> Column:
    """Start of the slot as a timestamp without zone."""
    return F.make_timestamp_ntz(
        F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"),
        F.col("hour").cast("int"), F.col("minute").cast("int"), F.lit(0),
    )


def slot_parts_from_path(path: Column) -> dict[str, Column]:
    """The five slot strings as the text after 'year=' ... 'minute=' in a path."""
    names = ["year", "month", "day", "hour", "minute"]
    return {n: F.regexp_extract(path, SLOT_PATH_PATTERN, i + 1) for i, n in enumerate(names)}


def relative_slot_path(path: Column) -> Column:
    """A file path from its slot folder on: 'year=.../minute=MM/<file>'."""
    return F.regexp_extract(path, r"(year=[^/]*/month=[^/]*/day=[^/]*/hour=[^/]*/minute=[^/]*/[^/]*)$", 1)


def base_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)
