"""Time expressions.

Event times arrive as epoch seconds or milliseconds in ``bigint`` columns and
are turned into timestamps once.  Local calendar days use a fixed offset
computed from epoch arithmetic, so results never depend on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def epoch_to_time(col: Column, unit: str) -> Column:
    """Timestamp of an epoch number; ``unit`` is ``"s"`` or ``"ms"`` (required:
    the same number can mean either)."""
    if unit == "s":
        return F.timestamp_seconds(col)
    if unit == "ms":
        return F.timestamp_millis(col)
    if unit == "us":
        return F.timestamp_micros(col)
    raise ValueError(f"unknown unit {unit!r}")


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounding toward minus infinity."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def local_day(ts_seconds: Column, offset_hours: int = 8) -> Column:
    """Calendar date of epoch seconds at a fixed UTC offset."""
    return F.date_from_unix_date(floor_div(ts_seconds + F.lit(offset_hours * 3600), SECONDS_PER_DAY).cast("int"))


def next_local_midnight(ts_seconds: Column, offset_hours: int = 8) -> Column:
    """UTC instant of 00:00 of the local day after the one holding ``ts``."""
    day_index = floor_div(ts_seconds + F.lit(offset_hours * 3600), SECONDS_PER_DAY)
    return F.timestamp_seconds((day_index + 1) * SECONDS_PER_DAY - offset_hours * 3600)


def next_local_midnight_seconds(ts_seconds: Column, offset_hours: int = 8) -> Column:
    day_index = floor_div(ts_seconds + F.lit(offset_hours * 3600), SECONDS_PER_DAY)
    return (day_index + 1) * SECONDS_PER_DAY - offset_hours * 3600


def with_processing_time(df, name: str = "proc_time"):
    """Append the wall clock: one value per query (or per micro-batch)."""
    return df.withColumn(name, F.current_timestamp())
