"""Arrival-order watermarks.

Logs arrive out of event-time order.  The watermark in force when a row
arrives is the largest event time among the rows that arrived before it (a
prefix maximum over the arrival position), less an out-of-order allowance.
The prefix maximum is computed range by range of the arrival position, so it
never needs the whole table in one task (see :mod:`eventide.operators.ordered`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import prior_max


def arrival_watermark(df: DataFrame, time: str, order: str | Sequence[str] = "seq",
                      out: str = "W", **kw) -> DataFrame:
    """Largest event time ``time`` among rows that arrived before each row."""
    return prior_max(df, time, order, out, **kw)


def window_open(window_end: Column, watermark: Column, delay: Column | int) -> Column:
    """True while a window can still take a row: no watermark yet, or its end is
    after ``watermark - delay`` (same units as the watermark)."""
    return watermark.isNull() | (window_end > watermark - delay)


def with_event_time(df: DataFrame, ts: str, unit: str, delay: str,
                    order: str | Sequence[str] = "seq", out_time: str = "event_time",
                    out_wm: str = "W", **bucket_kw) -> DataFrame:
    """Declare the event time of a log and its watermark.

    Adds ``out_time``, the timestamp of epoch ``ts`` (``unit`` "s" or "ms").
    On a stream this is ``withWatermark(out_time, delay)``; on a table the
    watermark each row saw on arrival is made explicit as ``out_wm`` (the
    largest earlier ``ts``, in ``ts`` units), which callers compare with their
    window ends less the delay.
    """
    from eventide.functions.time import epoch_to_time

    timed = df.withColumn(out_time, epoch_to_time(F.col(ts), unit))
    if df.isStreaming:
        return timed.withWatermark(out_time, delay)
    return arrival_watermark(timed, ts, order, out_wm, **bucket_kw)
