"""App-store marketing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_events


def channel_behavior_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per channel and action as written (null channel its own group)."""
    ev = read_events(spark, root, "marketing_log", ["channel", "behavior"])
    return ev.groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("n"))
