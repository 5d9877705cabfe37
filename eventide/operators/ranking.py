"""Ranking and top-N per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.ordered import BUCKET, Buckets, join_on


def rank_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str = "rk") -> DataFrame:
    """Number rows 1, 2, 3 ... within each key by ``order`` (no gaps)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w))


def rank_by_count(df: DataFrame, keys: Sequence[str], count: str, tie: str, ranges: Buckets, out: str = "rk") -> DataFrame:
    """Number rows within each key by falling ``count``, ties by rising ``tie``.

    Rows of one count are numbered within ranges of ``tie``, and the sizes of all that
    come before (larger counts, then lower ranges) are added.  So no task holds a whole
    key, even where most rows share one count."""
    part = [*keys, count, BUCKET]
    rows = df.withColumn(BUCKET, ranges.column(F.col(tie)))
    before = Window.partitionBy(*keys).orderBy(F.desc(count), BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*part).agg(F.count("*").alias("__n")).withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    numbered = rows.withColumn("__at", F.row_number().over(Window.partitionBy(*part).orderBy(tie)))
    return join_on(numbered, sizes.drop("__n"), part, "inner").select(*df.columns, (F.col("__before") + F.col("__at")).alias(out))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    out: str = "rk") -> DataFrame:
    """The first ``n`` rows of each key by ``order`` (fewer when a key has
    fewer).  ``order`` must break ties for a deterministic result.  Spark plans
    this as a group limit: each task keeps its local top ``n`` per key before
    the shuffle, so a huge group never travels whole."""
    return rank_rows(df, keys, order, out).where(F.col(out) <= n)
