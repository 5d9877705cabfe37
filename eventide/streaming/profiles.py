"""One current profile for each user, fed by the shop, ad, login and app-store logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.sinks import read_keyed_table, upsert_table
from eventide.streaming.runner import run_available, stream_dir, stream_table

# Largest first: later events, then those that arrived later.
_COMBINED = {"first_seen": F.min, "last_seen": F.max, "views": F.sum, "purchases": F.sum, "last_view": F.max,
             "ad_clicks": F.sum, "failed_logins": F.sum, "last_install": F.max}


def _combined(rows: DataFrame) -> DataFrame:
    """Profiles and parts of profiles brought together for each user."""
    return rows.groupBy("user_id").agg(*[fn(c).alias(c) for c, fn in _COMBINED.items()])


def _events(log: DataFrame, name: str, time: Column, **facts: Column) -> DataFrame:
    """Each event of a log as a profile of its own."""
    zero = F.lit(0).cast("long")
    counted = lambda c: F.when(facts[c], 1).otherwise(0).cast("long") if c in facts else zero
    latest = lambda c, kind: (facts[c] if c in facts else F.lit(None)).cast(f"struct<ts:bigint,seq:bigint,value:{kind}>")
    return log.select(
        F.lit(name).alias("log"), "seq", "user_id", time.alias("first_seen"), time.alias("last_seen"),
        counted("views").alias("views"), counted("purchases").alias("purchases"), latest("last_view", "bigint").alias("last_view"),
        counted("ad_clicks").alias("ad_clicks"), counted("failed_logins").alias("failed_logins"),
        latest("last_install", "string").alias("last_install"))


def user_profile_store(spark: SparkSession, root: str, spread: int = 32) -> DataFrame:
    """First and last sight of each user, what they did, the last item they viewed and the
    channel of their last install.

    Every batch is first reduced to one row for each of its users, which is then merged
    into the profiles; only parts of the table (``spread`` of them) with such a user are
    rewritten."""
    base = stream_dir(spark, "user_profile_store", root)
    shop, clicks, logins, apps = (stream_table(spark, root, t) for t in ("user_behavior", "ad_click_log", "login_log", "marketing_log"))
    seconds, at = F.timestamp_seconds("ts"), lambda value: F.struct("ts", "seq", value)
    view, install = F.col("behavior") == "pv", F.col("behavior") == "install"
    logs = [_events(shop, "shop", seconds, views=view, purchases=F.col("behavior") == "buy", last_view=F.when(view, at("item_id"))),
            _events(clicks, "ads", seconds, ad_clicks=F.lit(True)),
            _events(logins, "logins", seconds, failed_logins=F.col("event_type") == "fail"),
            _events(apps, "apps", F.timestamp_millis("ts"), last_install=F.when(install, at("channel")))]
    events = logs[0].union(logs[1]).union(logs[2]).union(logs[3]).dropDuplicates(["log", "seq"])

    def batch(b: DataFrame, bid: int) -> None:
        upsert_table(_combined(b), f"{base}/profiles", ["user_id"], spread=spread, batch=bid,
                     merge=lambda old, new: _combined(old.unionByName(new)))

    run_available(events, f"{base}/checkpoint", batch=batch)
    return read_keyed_table(spark, f"{base}/profiles").select(
        "user_id", "first_seen", "last_seen", "views", "purchases", F.col("last_view.value").alias("last_item"),
        "ad_clicks", "failed_logins", F.col("last_install.value").alias("channel"))
