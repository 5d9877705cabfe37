"""Time windows: tumbling, sliding and session windows, epoch-aligned.

Windows are ``[start, end)`` structs from Spark's ``window`` /
``session_window``; empty windows produce nothing.  Aggregates are ordinary
``groupBy`` aggregates, so Spark combines partial results map-side before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(keys) -> list:
    return [keys] if isinstance(keys, (str, Column)) else list(keys or [])


def with_window(df: DataFrame, time: str, size: str, slide: str | None = None,
                name: str = "window") -> DataFrame:
    """Add the window struct; with ``slide`` a row is repeated once per
    window holding it (``size / slide`` windows)."""
    w = F.window(time, size, slide) if slide else F.window(time, size)
    return df.withColumn(name, w)


def tumbling_window(df: DataFrame, keys, time: str, size: str, *aggs: Column) -> DataFrame:
    """Aggregate per key and tumbling window: adds ``w_start``, ``w_end``."""
    g = df.groupBy(F.window(time, size).alias("window"), *_keys(keys)).agg(*aggs)
    return _flatten(g)


def sliding_window(df: DataFrame, keys, time: str, size: str, slide: str, *aggs: Column) -> DataFrame:
    """Aggregate per key and sliding window (``size`` long, every ``slide``)."""
    g = df.groupBy(F.window(time, size, slide).alias("window"), *_keys(keys)).agg(*aggs)
    return _flatten(g)


def session_window(df: DataFrame, keys, time: str, gap: str, *aggs: Column,
                   start: str = "s_start", end: str = "s_end") -> DataFrame:
    """Aggregate per key and session: rows at most ``gap`` apart merge; a
    session ends ``gap`` after its last row."""
    g = df.groupBy(F.session_window(time, gap).alias("window"), *_keys(keys)).agg(*aggs)
    return _flatten(g, start, end)


def window_collect(df: DataFrame, keys, time: str, size: str, value: str,
                   order: Sequence[str], out: str = "values") -> DataFrame:
    """Every ``value`` of each key and window, ordered by ``order``."""
    entry = F.struct(*[F.col(c) for c in order], F.col(value).alias("__v"))
    g = (df.groupBy(F.window(time, size).alias("window"), *_keys(keys))
         .agg(F.sort_array(F.collect_list(entry)).alias("__l")))
    return _flatten(g).withColumn(out, F.col("__l.__v")).drop("__l")


def _flatten(g: DataFrame, start: str = "w_start", end: str = "w_end") -> DataFrame:
    rest = [c for c in g.columns if c != "window"]
    return g.select(F.col("window.start").alias(start), F.col("window.end").alias(end), *rest)


def sessionize(df: DataFrame, keys, time: str, gap, order: Sequence[str] | None = None,
               out: str = "session", buckets=None) -> DataFrame:
    """Number each key's sessions 1, 2, 3 ...: a new session starts where the
    gap to the key's previous row (in ``order``, default ``time``) exceeds
    ``gap`` (same units as ``time``; a gap of exactly ``gap`` stays in the
    session).

    One pass per (key, range of the order column) finds the gaps inside the
    range and counts them; one summary row per range (first and last time,
    gaps inside) is aggregated from that pass without another shuffle, and a
    small per-key pass over the summaries decides whether each range starts a
    session and how many sessions came before it.  A key with a huge share of
    the rows is therefore spread over many tasks; per-session aggregates that
    follow are ordinary partial aggregates.
    """
    from eventide.operators.ordered import BUCKET, _as_ranges, _join_summary, _with_bucket

    keys = [keys] if isinstance(keys, str) else list(keys or [])
    order = list(order or [time])
    ranges = _as_ranges(df, keys, order[0], buckets, {})
    if ranges is None:
        return df.withColumn(out, F.lit(None).cast("long"))
    b = _with_bucket(df, keys, order[0], ranges)
    # Rows of whole keys stay dealt by key, so that what follows by key needs no shuffle.
    whole = ranges.hot is not None and not ranges.hot_count
    w = Window.partitionBy(*keys, *[] if whole else [BUCKET]).orderBy(*order)
    prev_t = F.lag(time).over(w)
    local = (b.withColumn("__first", prev_t.isNull())
             .withColumn("__gap", F.when(~F.col("__first") & (F.col(time) - prev_t > gap), 1).otherwise(0))
             .withColumn("__inner", F.sum("__gap").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    if whole:
        return local.select(*df.columns, (F.col("__inner") + 1).cast("long").alias(out))
    pos = F.struct(*[F.col(o) for o in order])
    summary = local.where("__split").groupBy(*keys, BUCKET).agg(F.min_by(time, pos).alias("__t0"), F.max_by(time, pos).alias("__t1"),
                                               F.sum("__gap").alias("__gaps"))
    sw = Window.partitionBy(*keys).orderBy(BUCKET)
    prev_last = F.lag("__t1").over(sw)
    summary = summary.withColumn("__opens", F.when(prev_last.isNull() | (F.col("__t0") - prev_last > gap), 1)
                                 .otherwise(0))
    summary = summary.withColumn("__before", F.coalesce(
        F.sum(F.col("__opens") + F.col("__gaps")).over(sw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    offsets = summary.select(*keys, BUCKET, "__opens", "__before")
    joined = _join_summary(local, offsets, keys, ranges)
    # Keys kept whole have no summary: their first row opens session 1.
    sid = (F.coalesce(F.col("__before"), F.lit(0)) + F.coalesce(F.col("__opens"), F.lit(1))
           + F.col("__inner")).cast("long")
    return joined.select(*df.columns, sid.alias(out))
