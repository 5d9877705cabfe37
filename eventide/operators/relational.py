"""Projection, filtering, flat-map, partitioning, routing and set operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, *exprs: Column) -> DataFrame:
    return df.select(*exprs)


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    return df.where(predicate)


def flat_map(df: DataFrame, array_expr: Column, keep: Sequence[str], name: str) -> DataFrame:
    """Zero or more output rows per input row: one per element of
    ``array_expr`` (an empty array emits nothing)."""
    return df.select(*keep, F.explode(array_expr).alias(name))


def partition_by_key(df: DataFrame, *keys: str | Column, n: int | None = None) -> DataFrame:
    """Hash-partition so that equal keys share a partition."""
    return df.repartition(n, *keys) if n else df.repartition(*keys)


def rebalance(df: DataFrame, n: int, seed: int | None = None) -> DataFrame:
    """Spread rows evenly over ``n`` partitions (round-robin, or random with a
    seed); rows are unchanged."""
    if seed is None:
        return df.repartition(n)
    return df.repartition(n, F.rand(seed)).drop()


def route(df: DataFrame, rules: Sequence[tuple[str, Column]], name: str = "route") -> DataFrame:
    """Tag each row with the first matching rule's route; rows matching none
    are dropped."""
    expr = None
    for label, cond in rules:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return df.withColumn(name, expr).where(F.col(name).isNotNull())


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union by column name; duplicates stay."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def connect(left: DataFrame, right: DataFrame, side: str = "side", names: tuple[str, str] = ("left", "right")) -> DataFrame:
    """Carry two differently shaped tables in one, tagged by ``side``;
    columns missing on a side are null."""
    return (left.withColumn(side, F.lit(names[0]))
            .unionByName(right.withColumn(side, F.lit(names[1])), allowMissingColumns=True))


def dedup_first(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """The first row (smallest ``order``) of each key, forever: an aggregate,
    so map-side partial results bound the shuffle."""
    first = F.min_by(F.struct(F.col(order), *[F.col(c) for c in cols]), F.col(order))
    g = df.groupBy(*keys).agg(first.alias("__f"))
    return g.select(*keys, F.col(f"__f.{order}").alias(order), *[F.col(f"__f.{c}").alias(c) for c in cols])


def sql_query(spark, text: str, **views: DataFrame) -> DataFrame:
    """Run Spark SQL over DataFrames registered as temporary views under the
    given names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
