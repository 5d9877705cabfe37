"""Running (rolling) aggregates per key in arrival or event-time order.

These are the batch form of keyed rolling aggregation: one output row per
input row holding the aggregate over the key's rows so far.  All are built on
:func:`eventide.operators.ordered.prefix_aggregate`, so a hot key is split into
ordered ranges instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.ordered import BUCKET, _as_ranges, _join_summary, _with_bucket, prefix_aggregate
from eventide.operators.ranking import top_n_per_group


def rolling_max_by(df: DataFrame, keys, order: str, value: str, cols: Sequence[str], prefix: str = "max_",
                   **range_kw) -> DataFrame:
    """The whole row holding the largest ``value`` so far; on ties the later
    row (larger ``order``) wins."""
    best = F.struct(F.col(value).alias("__v"), F.col(order).alias("__o"), *[F.col(c) for c in cols])
    out = prefix_aggregate(df.withColumn("__best", best), keys, order, [("__run", "max", "__best")], **range_kw)
    return out.select(*df.columns, *[F.col(f"__run.{c}").alias(f"{prefix}{c}") for c in cols]).drop("__best")


def retract_changelog(df: DataFrame, keys, order: str, value: str, out: str = "vc_sum", **range_kw) -> DataFrame:
    """Changelog of a running sum: each row gives ``(is_add false, old)`` when
    the key had a sum before, then ``(is_add true, new)``."""
    run = prefix_aggregate(df, keys, order, [("__new", "sum", value), ("__n", "count", value)], **range_kw)
    old = F.col("__new") - F.col(value)
    entries = F.when(F.col("__n") > 1, F.array(F.struct(F.lit(False).alias("is_add"), old.alias(out)),
                                               F.struct(F.lit(True).alias("is_add"), F.col("__new").alias(out)))
                     ).otherwise(F.array(F.struct(F.lit(True).alias("is_add"), F.col("__new").alias(out))))
    keys = [keys] if isinstance(keys, str) else list(keys)
    return run.select(order, *keys, F.inline(entries))


def _with_largest(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, k: int, out: str) -> DataFrame:
    """Add ``out``: the ``k`` largest ``value`` of the key up to each row.

    The largest is a running maximum.  The smaller of a row's value and the
    maximum before it is what the first rank gives away; the second rank is the
    running maximum of these, and so on.  All ranks share one sort.
    """
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    run = df.withColumn("__in", F.col(value))
    for i in range(k):
        run = run.withColumn("__before", F.max("__in").over(before))
        both = F.col("__in").isNotNull() & F.col("__before").isNotNull()
        run = run.withColumn(f"__top{i}", F.greatest("__in", "__before")).withColumn(
            "__in", F.when(both, F.least("__in", "__before")))
    tops = [f"__top{i}" for i in range(k)]
    return run.withColumn(out, F.array_compact(F.array(*tops))).drop("__in", "__before", *tops)


def running_top_k(df: DataFrame, keys, order: str, value: str, k: int, out: str = "top", **range_kw) -> DataFrame:
    """After each row, the key's ``k`` largest ``value`` so far (descending,
    repeats kept, nulls left out).

    Keys too large for one task are cut into order ranges; the ``k`` largest
    values of a key's earlier ranges, found from ``k`` rows per range, are
    merged into each row's own.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    vt = df.schema[value].dataType.simpleString()
    none = F.array().cast(f"array<{vt}>")
    ranges = _as_ranges(df, keys, order, range_kw.pop("buckets", None), range_kw)
    if ranges is None:
        return df.select(*keys, order).withColumn(out, none)
    b = _with_bucket(df.select(*keys, order, value), keys, order, ranges)
    local = _with_largest(b, [*keys, BUCKET], [order], value, k, "__local")
    best = top_n_per_group(b.where("__split"), [*keys, BUCKET], [F.desc(value)], k, "__r")
    ends = (_with_largest(best, keys, [BUCKET, "__r"], value, k, "__so_far")
            .groupBy(*keys, BUCKET).agg(F.max_by("__so_far", "__r").alias("__so_far")))
    earlier = ends.select(*keys, BUCKET, F.lag("__so_far").over(
        Window.partitionBy(*keys).orderBy(BUCKET)).alias("__earlier"))
    joined = _join_summary(local, earlier, keys, ranges)
    merged = F.concat(F.col("__local"), F.coalesce(F.col("__earlier"), none))
    return joined.select(*keys, order, F.slice(F.sort_array(merged, False), 1, k).alias(out))
