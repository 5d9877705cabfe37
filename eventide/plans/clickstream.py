"""Shop clickstream jobs: page views, visitors, trending items and sessions.

Input is the ``user_behavior`` log (one event per ``seq``; ``ts`` in epoch
seconds).  A view is ``behavior = 'pv'`` unless a job says otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import with_processing_time
from eventide.operators.aggregates import approx_distinct_window
from eventide.operators.arrival import arrival_watermark, with_event_time
from eventide.operators.ordered import Buckets, Ranges, plan_buckets, plan_ranges, prefix_aggregate
from eventide.operators.ranking import rank_by_count, top_n_per_group
from eventide.operators.windows import sessionize
from eventide.session import table_path
from eventide.sources.sinks import merge_new_rows, upsert_table
from eventide.sources.tables import one_per_position, read_events, read_table, views_exact

_COLS = ["user_id", "item_id", "category_id", "behavior", "ts"]


def _timed_events(spark: SparkSession, root: str, columns=("item_id", "behavior")) -> DataFrame:
    """Clickstream events with ``event_time`` and the arrival watermark ``W``
    (largest ``ts`` of any earlier event, seconds)."""
    ev = read_events(spark, root, "user_behavior", list(dict.fromkeys([*columns, "ts"])))
    # Ranges of seq and the per-range maxima come from the raw scan: copies
    # move neither quantiles nor maxima, so no second deduplication is needed.
    raw = read_table(spark, root, "user_behavior", ["seq", "ts"])
    ranges = plan_buckets(raw, "seq")
    return with_event_time(ev, "ts", "s", "5 seconds", buckets=ranges, summary_from=raw)


def _windowed_view_counts(spark: SparkSession, root: str, key: str, size: str, slide: str | None,
                          delay_s: int = 5, out: str = "item_count") -> DataFrame:
    """Views per ``key`` and window, each view left out of the windows that
    had closed (end <= W - delay) when it arrived."""
    ev = views_exact(_timed_events(spark, root, (key, "behavior")))
    if key != "item_id":
        ev = ev.where(F.col(key).isNotNull())
    win = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    w = ev.select(key, "W", win.alias("win"))
    kept = w.where(F.col("W").isNull() | (F.col("win.end") > F.timestamp_seconds(F.col("W") - delay_s)))
    return (kept.groupBy(F.col("win.start").alias("w_start"), F.col("win.end").alias("w_end"), key)
            .agg(F.count(F.lit(1)).alias(out)))


def hot_items(spark: SparkSession, root: str, size: str = "1 hour", slide: str = "10 minutes",
              n: int = 3) -> DataFrame:
    """Top ``n`` viewed items per sliding window end: ``w_end, rk, item_id,
    item_count`` (ties by ascending item id)."""
    counts = _windowed_view_counts(spark, root, "item_id", size, slide)
    top = top_n_per_group(counts, ["w_end"], [F.desc("item_count"), F.asc("item_id")], n)
    return top.select("w_end", F.col("rk").cast("int").alias("rk"), "item_id", "item_count")


def hot_items_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Top 3 viewed items over the last hour, every 10 minutes, upserted into
    the keyed table ``hot_items_sliding`` by ``(w_end, rk)``; returns the
    table's content."""
    result = hot_items(spark, root, "1 hour", "10 minutes", 3)
    return upsert_table(result, table_path(spark, "hot_items_sliding", root), ["w_end", "rk"])


def hot_items_hourly(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Top ``n`` viewed items per hour of event time, late rows dropped by a
    5 s watermark: ``item_id, w_end_ms, item_count, rk``."""
    counts = _windowed_view_counts(spark, root, "item_id", "1 hour", None)
    top = top_n_per_group(counts, ["w_end"], [F.desc("item_count"), F.asc("item_id")], n)
    return top.select("item_id", (F.unix_millis("w_end")).alias("w_end_ms"), "item_count",
                      F.col("rk").cast("int").alias("rk"))


def rank_viewed_items_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Every viewed item numbered within its sliding hourly window by views."""
    counts = _windowed_view_counts(spark, root, "item_id", "1 hour", "10 minutes")
    # Ranges of about a million views hold fewer items than that in any window.
    ranges = plan_buckets(read_table(spark, root, "user_behavior", ["item_id"]), "item_id", min_buckets=1)
    ranked = rank_by_count(counts, ["w_end"], "item_count", "item_id", ranges or Buckets(()))
    return ranked.select("w_end", "item_id", "item_count", F.col("rk").cast("int").alias("rk"))


def hot_categories_sliding(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Top ``n`` categories by views over the last hour, every 10 minutes."""
    counts = _windowed_view_counts(spark, root, "category_id", "1 hour", "10 minutes", out="cat_count")
    top = top_n_per_group(counts, ["w_end"], [F.desc("cat_count"), F.asc("category_id")], n)
    return top.select("w_end", F.col("rk").cast("int").alias("rk"), "category_id", "cat_count")


def page_view_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of page views (``pv`` in any case, spaces significant)."""
    ev = read_events(spark, root, "user_behavior", ["behavior"])
    views = ev.where(F.lower("behavior") == "pv")
    return views.agg(F.count(F.lit(1)).alias("pv"))


def unique_visitor_count(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct users with a page view (any case)."""
    ub = read_table(spark, root, "user_behavior", ["user_id", "behavior"])
    views = ub.where(F.lower("behavior") == "pv")
    # Copies of an event carry the same user, so no dedup by seq is needed.
    return views.select("user_id").distinct().agg(F.count(F.lit(1)).alias("uv"))


def windowed_unique_visitors(spark: SparkSession, root: str, size: str = "5 seconds",
                             delay_s: int = 5) -> DataFrame:
    """Distinct viewing users per tumbling window, late views dropped."""
    ev = views_exact(_timed_events(spark, root, ("user_id", "behavior")))
    w = ev.select("user_id", "W", F.window("event_time", size).alias("win"))
    kept = w.where(F.col("W").isNull() | (F.col("win.end") > F.timestamp_seconds(F.col("W") - delay_s)))
    # Distinct (window, user) first: a partial aggregate, so a crawler's many
    # views shrink map-side before the shuffle.
    pairs = kept.select(F.col("win.start").alias("w_start"), F.col("win.end").alias("w_end"), "user_id").distinct()
    return pairs.groupBy("w_start", "w_end").agg(F.count(F.lit(1)).alias("uv"))


def cumulative_unique_visitors(spark: SparkSession, root: str, size: str = "5 seconds") -> DataFrame:
    """Distinct viewing users seen so far, at each window holding a view."""
    ub = views_exact(read_table(spark, root, "user_behavior", ["user_id", "behavior", "ts"]))
    timed = ub.select("user_id", F.timestamp_seconds("ts").alias("t"))
    windows = timed.select(F.window("t", size).alias("win")).distinct().select(
        F.col("win.start").alias("w_start"), F.col("win.end").alias("w_end"))
    first = timed.groupBy("user_id").agg(F.min("t").alias("t"))
    new_users = (first.groupBy(F.window("t", size).alias("win")).agg(F.count(F.lit(1)).alias("new_users"))
                 .select(F.col("win.start").alias("w_start"), "new_users"))
    per_window = windows.join(new_users, "w_start", "left").fillna(0, ["new_users"])
    # Running total over windows: one row per window, so its size follows the
    # time span, not the data volume; still split by ranges of w_start, which are
    # planned on the times of the events.
    run = prefix_aggregate(per_window, [], "w_start", [("uv", "sum", "new_users")], buckets=plan_buckets(timed, "t"))
    return run.select("w_start", "w_end", F.col("uv").cast("long").alias("uv"))


def _sketch_hourly(spark: SparkSession, root: str, lg_k: int) -> DataFrame:
    ub = views_exact(read_table(spark, root, "user_behavior", ["user_id", "behavior", "ts"]))
    return (ub.groupBy(F.window(F.timestamp_seconds("ts"), "1 hour").alias("win"))
            .agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"))
            .select(F.col("win.start").alias("w_start"), F.col("win.end").alias("w_end"), "sketch"))


def approx_hourly_visitors(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct viewing users per hour from mergeable HLL
    sketches (relative standard error about 0.8 % at ``lg_k`` 14; exact
    while a sketch still lists its entries)."""
    ub = views_exact(read_table(spark, root, "user_behavior", ["user_id", "behavior", "ts"]))
    timed = ub.select("user_id", F.timestamp_seconds("ts").alias("t"))
    return approx_distinct_window(timed, "t", "1 hour", "user_id", lg_k).select("w_start", "w_end", "uv_approx")


def approx_daily_visitors_merged(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Daily distinct viewing users by merging the stored hourly sketches:
    the hourly table is written once and days are read back from it."""
    path = table_path(spark, "hourly_visitor_sketches", root)
    _sketch_hourly(spark, root, lg_k).write.mode("overwrite").parquet(path)
    hourly = spark.read.parquet(path)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("w_start") / 86400).cast("int"))
    return (hourly.groupBy(day.alias("day")).agg(F.hll_union_agg("sketch", True).alias("sketch"))
            .select("day", F.hll_sketch_estimate("sketch").alias("uv_approx")))


def hourly_behavior_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per hour and normalised behaviour: events and distinct users."""
    raw = read_table(spark, root, "user_behavior", ["seq", "user_id", "behavior", "ts"])
    norm = raw.select("seq", "user_id", F.lower(F.trim("behavior")).alias("behavior"), "ts",
                      F.window(F.timestamp_seconds("ts"), "1 hour").start.alias("w_start"))
    kept = norm.where(F.col("behavior").isin("pv", "cart", "fav", "buy"))
    # Copies and a user's events of an hour meet in one task; more events make more tasks, not larger ones.
    parts = max(spark.sparkContext.defaultParallelism, raw.count() >> 18)
    events = one_per_position(kept.repartition(parts, "user_id", "w_start"))
    users = events.groupBy("w_start", "behavior", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return users.groupBy("w_start", "behavior").agg(F.sum("n").alias("n_events"), F.count("user_id").alias("n_users"))


def user_behavior_sessions(spark: SparkSession, root: str, gap_s: int = 1800, **range_kw) -> DataFrame:
    """Per-user sessions split by more than ``gap_s`` seconds of inactivity:
    start, end (last event + gap), events, views and distinct items."""
    raw = read_table(spark, root, "user_behavior", ["seq", "user_id", "item_id", "behavior", "ts"])
    ranges = plan_ranges(raw, "user_id", "ts", **range_kw)
    rows = raw.select("seq", "user_id", "item_id", (F.col("behavior") == "pv").alias("viewed"), "ts")

    def sessions(rows: DataFrame, ranges: Ranges | None) -> DataFrame:
        s = sessionize(one_per_position(rows), "user_id", "ts", gap_s, ["ts", "seq"], buckets=ranges)
        return s.groupBy("user_id", "session").agg(
            F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n_events"),
            F.count_if("viewed").alias("n_views"), F.count_distinct("item_id").alias("n_items"))

    parts = ranges.parted(rows, ["user_id"]) if ranges else [(rows, None)]
    g = reduce(DataFrame.unionByName, [sessions(*part) for part in parts])
    return g.select("user_id", F.timestamp_seconds("first").alias("s_start"),
                    F.timestamp_seconds(F.col("last") + gap_s).alias("s_end"), "n_events", "n_views", "n_items")


def dedup_redelivered_events(spark: SparkSession, root: str) -> DataFrame:
    """Land the clickstream with one row per ``seq``: new rows are merged into
    the landed table by ``seq``, so reruns add only unseen events."""
    ev = read_events(spark, root, "user_behavior", _COLS)
    return merge_new_rows(ev.select("seq", *_COLS), table_path(spark, "user_behavior_clean", root), ["seq"])


def epoch_to_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Event time and its hour as timestamps."""
    ev = read_events(spark, root, "user_behavior", ["ts"])
    return ev.select("seq", F.timestamp_seconds("ts").alias("event_time"),
                     F.timestamp_seconds(F.col("ts") - F.pmod("ts", F.lit(3600))).alias("event_hour"))


def processing_time_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Every clickstream row with the processing wall-clock time."""
    return with_processing_time(read_table(spark, root, "user_behavior", ["seq"]), "proc_time")


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Events per hour and lateness band against the arrival watermark."""
    ev = read_events(spark, root, "user_behavior", ["ts"])
    wm = arrival_watermark(ev, "ts")
    lag = F.col("W") - F.col("ts")
    band = (F.when(F.col("W").isNull() | (lag <= 5), "on_time")
            .when(lag <= 3600, "late_minutes").otherwise("late_hours"))
    hour = F.timestamp_seconds(F.col("ts") - F.pmod("ts", F.lit(3600)))
    return wm.groupBy(hour.alias("w_start"), band.alias("band")).agg(F.count(F.lit(1)).alias("n"))
