"""Ad network jobs: click-fraud blacklist and click reports.

Input is ``ad_click_log`` (one click per ``seq``; ``ts`` epoch seconds).  Days
are calendar days at UTC+8, the network's local time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import normalise
from eventide.functions.time import local_day, next_local_midnight
from eventide.operators.ranking import top_n_per_group
from eventide.operators.windows import sessionize
from eventide.session import table_path
from eventide.sources.sinks import write_table
from eventide.sources.tables import read_events


def blacklist_rows(counts: DataFrame, limit: int) -> DataFrame:
    """Expand ``(user_id, ad_id, day, c)`` click counts into the blacklist
    trace: clicks 1 .. limit-1 pass with their running count, click ``limit``
    emits one warning, later clicks emit nothing."""
    passes = F.least(F.col("c"), F.lit(limit - 1))
    pass_rows = (counts.where(passes >= 1)
                 .select("user_id", "ad_id", "day", F.explode(F.sequence(F.lit(1).cast("long"),
                                                                         passes.cast("long"))).alias("n"),
                         F.lit("pass").alias("route")))
    warn_rows = counts.where(F.col("c") >= limit).select("user_id", "ad_id", "day",
                                                         F.lit(limit).cast("long").alias("n"),
                                                         F.lit("warn").alias("route"))
    return pass_rows.unionByName(warn_rows)


def daily_click_counts(clicks: DataFrame, offset_hours: int = 8) -> DataFrame:
    return (clicks.groupBy("user_id", "ad_id", local_day(F.col("ts"), offset_hours).alias("day"))
            .agg(F.count(F.lit(1)).alias("c")))


def ad_click_blacklist(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """Per user, ad and UTC+8 day: a ``pass`` row for each click up to
    ``limit - 1`` and one ``warn`` row at click ``limit``.  Warnings also go to
    the separate table ``ad_click_warnings``."""
    clicks = read_events(spark, root, "ad_click_log", ["user_id", "ad_id", "ts"])
    rows = blacklist_rows(daily_click_counts(clicks), limit)
    write_table(rows.where(F.col("route") == "warn"), table_path(spark, "ad_click_warnings", root))
    return rows


def local_click_day(spark: SparkSession, root: str) -> DataFrame:
    """UTC+8 calendar day of each click and the next local midnight (UTC)."""
    clicks = read_events(spark, root, "ad_click_log", ["ts"])
    return clicks.select("seq", local_day(F.col("ts")).alias("day"),
                         next_local_midnight(F.col("ts")).alias("next_midnight"))


def province_ad_clicks_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and distinct users per hour, normalised province and ad."""
    clicks = read_events(spark, root, "ad_click_log", ["user_id", "ad_id", "province", "ts"])
    hour = F.timestamp_seconds(F.col("ts") - F.pmod("ts", F.lit(3600)))
    return (clicks.groupBy(hour.alias("w_start"), normalise(F.col("province")).alias("province"), "ad_id")
            .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("users")))


def top_ads_per_province_day(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` most clicked ads per normalised province and UTC+8 day."""
    clicks = read_events(spark, root, "ad_click_log", ["ad_id", "province", "ts"])
    counts = (clicks.groupBy(normalise(F.col("province")).alias("province"), local_day(F.col("ts")).alias("day"),
                             "ad_id").agg(F.count(F.lit(1)).alias("clicks")))
    top = top_n_per_group(counts, ["province", "day"], [F.desc("clicks"), F.asc("ad_id")], n)
    return top.select("province", "day", F.col("rk").cast("int").alias("rk"), "ad_id", "clicks")


def ad_click_bursts(spark: SparkSession, root: str, gap_s: int = 10, min_clicks: int = 100) -> DataFrame:
    """Click-bot bursts: runs of one user's clicks on one ad with at most
    ``gap_s`` seconds between consecutive clicks, holding at least
    ``min_clicks`` clicks.  Bursts may cross local midnight, unlike the daily
    blacklist.  Output ``user_id, ad_id, burst_start, burst_end, clicks``."""
    clicks = read_events(spark, root, "ad_click_log", ["user_id", "ad_id", "ts"])
    s = sessionize(clicks, ["user_id", "ad_id"], "ts", gap_s, ["ts", "seq"])
    g = s.groupBy("user_id", "ad_id", "session").agg(F.min("ts").alias("first"), F.max("ts").alias("last"),
                                                     F.count(F.lit(1)).alias("clicks"))
    return g.where(F.col("clicks") >= min_clicks).select(
        "user_id", "ad_id", F.timestamp_seconds("first").alias("burst_start"),
        F.timestamp_seconds("last").alias("burst_end"), "clicks")
