"""Late data and timers against an explicit watermark column.

In batch the watermark a row saw on arrival is a column (see
:mod:`eventide.operators.arrival`); these operators classify rows against
their window's end with it, exactly as a streaming window would have treated
them when they arrived.  All times are in the units of the columns given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ON_TIME, LATE, DROPPED = "on_time", "late", "dropped"


def lateness_class(window_end: Column, watermark: Column, delay, lateness=0) -> Column:
    """``on_time`` while ``watermark - delay < window_end``; ``late`` up to
    ``lateness`` after that (the window fires again); else ``dropped``.  No
    watermark yet means on time."""
    mark = watermark - F.lit(delay)
    return (F.when(watermark.isNull() | (mark < window_end), ON_TIME)
            .when(mark < window_end + F.lit(lateness), LATE).otherwise(DROPPED))


def drop_late(df: DataFrame, window_end: str, watermark: str, delay) -> DataFrame:
    """Rows whose window was still open when they arrived."""
    return df.where(lateness_class(F.col(window_end), F.col(watermark), delay) == ON_TIME)


def allowed_lateness(df: DataFrame, window_end: str, watermark: str, delay, lateness, out: str = "class") -> DataFrame:
    """Label rows ``on_time``, ``late`` (accepted, refiring the window) or
    ``dropped``."""
    return df.withColumn(out, lateness_class(F.col(window_end), F.col(watermark), delay, lateness))


def late_rows(df: DataFrame, window_end: str, watermark: str, delay, lateness) -> DataFrame:
    """The side output: rows past their window's allowed lateness."""
    return df.where(lateness_class(F.col(window_end), F.col(watermark), delay, lateness) == DROPPED)


def event_time_timer(df: DataFrame, keys, time: str, after, out: str = "fire_ts") -> DataFrame:
    """One timer per key and instant ``time + after``; at the end of input
    every timer has fired."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.select(*keys, (F.col(time) + F.lit(after)).alias(out)).distinct()


def processing_time_timer(df: DataFrame, after_s: int, stamp: str = "proc_time", out: str = "fire_time") -> DataFrame:
    """Stamp rows with the processing time and a marker ``after_s`` seconds of
    wall clock later."""
    return (df.withColumn(stamp, F.current_timestamp())
            .withColumn(out, F.col(stamp) + F.make_interval(secs=F.lit(after_s))))
