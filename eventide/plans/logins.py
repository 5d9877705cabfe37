"""Login service jobs: repeated-failure alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordered import keyed_shift, plan_ranges
from eventide.operators.windows import sessionize
from eventide.sources.tables import read_events, read_table


def failure_pairs(attempts: DataFrame, within_s: int = 2, **range_kw) -> DataFrame:
    """Adjacent ``fail`` pairs per user, in ``(ts, seq)`` order, at most
    ``within_s`` seconds apart.  ``attempts`` holds ``seq, user_id,
    event_type, ts``; only ``fail`` and ``success`` take part."""
    kept = attempts.where(F.col("event_type").isin("fail", "success"))
    nxt = keyed_shift(kept, "user_id", ["ts", "seq"], ["seq", "ts", "event_type"], "next", "next_", **range_kw)
    alerts = nxt.where((F.col("event_type") == "fail") & (F.col("next_event_type") == "fail")
                       & (F.col("next_ts") - F.col("ts") <= within_s))
    return alerts.select("user_id", F.col("seq").alias("first_seq"), F.col("next_seq").alias("second_seq"),
                         F.col("ts").alias("first_ts"), F.col("next_ts").alias("second_ts"))


def login_failure_alerts(spark: SparkSession, root: str, within_s: int = 2) -> DataFrame:
    """One alert per pair of consecutive failures of a user at most
    ``within_s`` seconds apart (a success in between resets)."""
    attempts = read_events(spark, root, "login_log", ["user_id", "event_type", "ts"])
    ranges = plan_ranges(read_table(spark, root, "login_log", ["user_id", "ts"]), "user_id", "ts")
    return failure_pairs(attempts, within_s, buckets=ranges)


def login_attack_bursts(spark: SparkSession, root: str, gap_s: int = 5, min_attempts: int = 5) -> DataFrame:
    """Attack bursts: runs of a user's login attempts (any event type) at most
    ``gap_s`` seconds apart holding at least ``min_attempts`` attempts, with
    how many failed (``fail`` in any case).  Output ``user_id, burst_start,
    burst_end, attempts, fails``."""
    attempts = read_events(spark, root, "login_log", ["user_id", "event_type", "ts"])
    s = sessionize(attempts, "user_id", "ts", gap_s, ["ts", "seq"])
    g = s.groupBy("user_id", "session").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.lower("event_type") == "fail", 1)).alias("fails"))
    return g.where(F.col("attempts") >= min_attempts).select(
        "user_id", F.timestamp_seconds("first").alias("burst_start"), F.timestamp_seconds("last").alias("burst_end"),
        "attempts", "fails")
