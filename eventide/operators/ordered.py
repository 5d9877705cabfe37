"""Order-dependent computations that stay parallel when one key is huge.

Running aggregates, "value of the previous / next row" and prefix maxima need
the rows of a key in order.  A plain ``Window.partitionBy(key)`` sends all rows
of a key to one task, so a key holding a third of the data would hold a third
of the job.  Here rows are also cut into contiguous ranges ("buckets") of the
first order column:

* inside each (key, bucket) an ordinary running window does the work;
* one summary row per (key, bucket) carries what later buckets need (bucket
  total, maximum, last row ...); a prefix over the summaries, ordered by
  bucket, gives each bucket what came before it;
* the two are combined with a join on (key, bucket).

A key's summary has at most one row per bucket, so the summary windows are
small even for the hottest key.  Bucket boundaries are approximate quantiles of
the order column: gaps, distant blocks and broken clocks change how wide a
bucket is, not how many rows it holds.  Only rows that share one value of that
column cannot be parted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "__bucket"


def _numeric(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(name).cast("timestamp"))
    return F.col(name).cast("long")


@dataclass(frozen=True)
class Buckets:
    """Ranges of an order column.  ``starts`` holds, ascending, the smallest
    value of every range but the first; ``rows`` is the number of rows seen
    when they were planned."""
    starts: tuple[int, ...]
    rows: int = 0

    def mirrored(self) -> "Buckets":
        """The same ranges for the negated (whole-number) order column."""
        return Buckets(tuple(sorted(1 - s for s in self.starts)), self.rows)

    @property
    def count(self) -> int:
        return len(self.starts) + 1

    def column(self, x: Column) -> Column:
        """Number of the range of ``x`` (nulls are in the first): how many
        ``starts`` are at most ``x``, by binary search."""
        if not self.starts:
            return F.lit(0).cast("long")
        starts = _numbers(self.starts, "bigint")
        steps = _numbers([1 << b for b in reversed(range(len(self.starts).bit_length()))], "int")
        return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
            x >= F.get(starts, at + step - 1), at + step).otherwise(at)).cast("long")


def _numbers(values: Sequence[float], dtype: str) -> Column:
    """A constant array, passed to Spark as one string."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{dtype}>")


@dataclass(frozen=True)
class Ranges:
    """Which rows are split into ranges: every row (``hot`` None) or only the
    rows of the hot keys listed in ``hot`` (a small table of key values)."""
    buckets: Buckets
    hot: DataFrame | None = None
    hot_count: int = 0

    def mirrored(self) -> "Ranges":
        return Ranges(self.buckets.mirrored(), self.hot, self.hot_count)

    def parted(self, df: DataFrame, keys: Sequence[str]) -> list[tuple[DataFrame, "Ranges"]]:
        """The rows of keys that stay whole and those of split keys, each with its ranges:
        few hot keys then don't cost the others a shuffle."""
        if self.hot is None or not self.hot_count:
            return [(df, self)]
        flagged = join_on(df, F.broadcast(self.hot.withColumn("__split", F.lit(True))), keys)
        return [(flagged.where("__split IS NULL").drop("__split"), Ranges(self.buckets, self.hot.limit(0), 0)),
                (flagged.where("__split").drop("__split"), self)]


HOT_KEY_ROWS = 1 << 20
MAX_HOT_KEYS = 1 << 16


def plan_ranges(df: DataFrame, keys, order_col: str, *, hot_key_rows: int = HOT_KEY_ROWS,
                buckets: Buckets | None = None, **bucket_kw) -> Ranges | None:
    """Plan the split of a keyed, ordered computation.

    ``df`` may be any table with about as many rows for each key and range as the one to
    be split: where that one is costly to derive, plan on the log that it comes from and
    hand the ranges to the operator.  ``buckets`` are ranges planned before.

    Without keys every row is split by ranges of ``order_col``.  With keys,
    only keys holding more than ``hot_key_rows`` rows are split (found by one
    partial count per key); all other keys are handled whole by one task each,
    which needs no summaries at all.  If there are too many hot keys to list,
    every key is split.
    """
    keys = _keys(keys)
    buckets = buckets or plan_buckets(df, order_col, **bucket_kw)
    if buckets is None or not keys:
        return None if buckets is None else Ranges(buckets)
    if buckets.rows <= hot_key_rows:
        # No key can hold more rows than the whole input.
        return Ranges(buckets, df.select(*keys).limit(0), 0)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > hot_key_rows)
    hot = counts.select(*keys).limit(MAX_HOT_KEYS + 1).collect()
    if len(hot) > MAX_HOT_KEYS:
        return Ranges(buckets)
    # Listed once, so that using the ranges doesn't count the keys again.
    return Ranges(buckets, df.sparkSession.createDataFrame(hot, df.select(*keys).schema), len(hot))


# Quantiles taken in one pass over the order column.
QUANTILES = 1000


def _quantiles(x: Column, parts: int) -> Column:
    """The values that cut ``x`` into ``parts`` of equal size, to a tenth of a part."""
    return F.call_function("percentile_approx", x, _numbers([i / parts for i in range(1, parts)], "double"),
                           F.lit(10 * parts))


def plan_buckets(df: DataFrame, order_col: str, *, rows_per_bucket: int = 1 << 20,
                 min_buckets: int | None = None) -> Buckets | None:
    """Choose ranges of ``order_col`` that hold about ``rows_per_bucket`` rows
    each, or fewer to get ``min_buckets`` ranges.

    One aggregate pass finds up to ``QUANTILES`` ranges; where more are needed, a
    second pass cuts each of these again.  The result has one number per range.
    """
    return plan_orders(df, [order_col], rows_per_bucket=rows_per_bucket, min_buckets=min_buckets)[0]


def plan_orders(df: DataFrame, order_cols: Sequence[str], **bucket_kw) -> list[Buckets | None]:
    """:func:`plan_buckets` for several order columns of a table in one pass over it."""
    stats = df.agg(*[a for i, c in enumerate(order_cols) for x in [_numeric(df, c)]
                     for a in (_quantiles(x, QUANTILES).alias(f"q{i}"), F.count(x).alias(f"n{i}"))]).first()
    return [_cut(df, c, stats[f"q{i}"], stats[f"n{i}"], **bucket_kw) for i, c in enumerate(order_cols)]


def _cut(df: DataFrame, order_col: str, quantiles: Sequence | None, n: int, *, rows_per_bucket: int = 1 << 20,
         min_buckets: int | None = None) -> Buckets | None:
    if not n:
        return None
    x = _numeric(df, order_col)
    if min_buckets is None:
        min_buckets = 4 * df.sparkSession.sparkContext.defaultParallelism
    parts = max(min_buckets, math.ceil(n / rows_per_bucket))
    taken = min(parts, QUANTILES)
    starts = {int(quantiles[i * QUANTILES // taken - 1]) for i in range(1, taken)}
    if parts > QUANTILES:
        finer = df.groupBy(Buckets(tuple(sorted(starts))).column(x).alias(BUCKET)).agg(
            _quantiles(x, math.ceil(parts / QUANTILES)).alias("q"))
        starts.update(int(v) for row in finer.collect() for v in row["q"] or [])
    return Buckets(tuple(sorted(starts)), n)


def join_on(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``cols`` with nulls equal to nulls (a null key is a key like
    any other); the result keeps ``left``'s copy of the columns."""
    r = right.select(*[F.col(c).alias(f"__j_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = [left[c].eqNullSafe(r[f"__j_{c}"]) for c in cols]
    return left.join(r, cond, how).drop(*[f"__j_{c}" for c in cols])


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys or [])


def _as_ranges(df: DataFrame, keys: list[str], order_col: str, buckets, bucket_kw) -> Ranges | None:
    if isinstance(buckets, Ranges):
        return buckets
    if isinstance(buckets, Buckets):
        return Ranges(buckets)
    return plan_ranges(df, keys, order_col, **bucket_kw)


def _with_bucket(df: DataFrame, keys: list[str], order_col: str, ranges: Ranges) -> DataFrame:
    """Add the range number (``BUCKET``) and whether the row's key is split
    (``__split``); rows of unsplit keys all get range 0."""
    rng = ranges.buckets.column(_numeric(df, order_col))
    if ranges.hot is None:
        return df.withColumn(BUCKET, rng).withColumn("__split", F.lit(True))
    if ranges.hot_count == 0:
        return df.withColumn(BUCKET, F.lit(0).cast("long")).withColumn("__split", F.lit(False))
    flagged = join_on(df, F.broadcast(ranges.hot.withColumn("__split", F.lit(True))), keys)
    flagged = flagged.withColumn("__split", F.coalesce(F.col("__split"), F.lit(False)))
    return flagged.withColumn(BUCKET, F.when(F.col("__split"), rng).otherwise(F.lit(0).cast("long")))


def _join_summary(local: DataFrame, summary: DataFrame, keys: list[str], ranges: Ranges) -> DataFrame:
    """Join per-range summaries back: broadcast when their size is bounded
    (no keys, or few hot keys), otherwise a shuffle join."""
    if not keys:
        return local.join(F.broadcast(summary), BUCKET, "left")
    if ranges.hot is not None and ranges.hot_count * ranges.buckets.count <= 2_000_000:
        return join_on(local, F.broadcast(summary), [*keys, BUCKET])
    return join_on(local, summary, [*keys, BUCKET])


# Aggregates that can be split by bucket: (within-bucket, bucket summary,
# combine-over-earlier-buckets, merge(local, earlier)).
def _local(fn: str, col: Column, frame) -> Column:
    if fn == "max":
        return F.max(col).over(frame)
    if fn == "min":
        return F.min(col).over(frame)
    if fn == "sum":
        return F.sum(col).over(frame)
    if fn == "count":
        return F.count(col).over(frame)
    if fn in ("first", "last"):
        return getattr(F, fn)(col, ignorenulls=True).over(frame)
    raise ValueError(fn)


def _summary(fn: str, col: Column, order: list[str]) -> Column:
    if fn in ("max", "min", "sum", "count"):
        return getattr(F, fn)(col)
    if fn in ("first", "last"):
        pick = F.min_by if fn == "first" else F.max_by
        return pick(col, F.when(col.isNotNull(), F.struct(*[F.col(o) for o in order])))
    raise ValueError(fn)


def _earlier(fn: str, col: Column, frame) -> Column:
    if fn == "max":
        return F.max(col).over(frame)
    if fn == "min":
        return F.min(col).over(frame)
    if fn in ("sum", "count"):
        return F.sum(col).over(frame)
    if fn in ("first", "last"):
        return getattr(F, fn)(col, ignorenulls=True).over(frame)
    raise ValueError(fn)


def _merge(fn: str, local: Column, earlier: Column) -> Column:
    if fn == "max":
        return F.greatest(local, earlier)
    if fn == "min":
        return F.least(local, earlier)
    if fn == "sum":
        return F.when(local.isNull() & earlier.isNull(), F.lit(None)).otherwise(
            F.coalesce(local, F.lit(0)) + F.coalesce(earlier, F.lit(0)))
    if fn == "count":
        return F.coalesce(local, F.lit(0)) + F.coalesce(earlier, F.lit(0))
    if fn == "last":
        return F.coalesce(local, earlier)
    if fn == "first":
        return F.coalesce(earlier, local)
    raise ValueError(fn)


def prefix_aggregate(df: DataFrame, keys, order: str | Sequence[str],
                     specs: Sequence[tuple[str, str, str | Column]], *, inclusive: bool = True,
                     buckets: "Buckets | Ranges | None" = None, summary_from: DataFrame | None = None,
                     **bucket_kw) -> DataFrame:
    """Running aggregates per key in ``order``.

    ``specs`` are ``(out, fn, column)`` with ``fn`` one of ``max``, ``min``,
    ``sum``, ``count``, ``first`` and ``last`` (first and last non-null value).  With ``inclusive``
    the current row counts, otherwise only strictly earlier rows do (null when
    there are none; zero for ``count``).  ``order`` must be unique within a key.

    ``summary_from`` may name a cheaper table with the same rows up to exact
    copies (for example the log before deduplication) to build the per-range
    summaries from; only ``max``, ``min``, ``first`` and ``last`` allow it, since copies
    do not change them.
    """
    keys = _keys(keys)
    order = [order] if isinstance(order, str) else list(order)
    ranges = _as_ranges(df, keys, order[0], buckets, bucket_kw)
    if ranges is None:
        out = df
        for name, fn, _ in specs:
            out = out.withColumn(name, F.lit(0 if fn == "count" else None).cast("long"))
        return out
    cols = {name: (F.col(c) if isinstance(c, str) else c) for name, _, c in specs}
    b = _with_bucket(df, keys, order[0], ranges)
    frame = (Window.partitionBy(*keys, BUCKET).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    local = b.select("*", *[_local(fn, cols[name], frame).alias(f"__l_{name}") for name, fn, _ in specs])
    src = b
    if summary_from is not None and all(fn in ("max", "min", "first", "last") for _, fn, _ in specs):
        src = _with_bucket(summary_from, keys, order[0], ranges)
    summary = (src.where("__split").groupBy(*keys, BUCKET)
               .agg(*[_summary(fn, cols[name], order).alias(f"__s_{name}") for name, fn, _ in specs]))
    before = (Window.partitionBy(*keys).orderBy(BUCKET)
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = summary.select(*keys, BUCKET, *[_earlier(fn, F.col(f"__s_{name}"), before).alias(f"__e_{name}")
                                              for name, fn, _ in specs])
    joined = _join_summary(local, earlier, keys, ranges)
    out = joined.select(*df.columns, *[_merge(fn, F.col(f"__l_{name}"), F.col(f"__e_{name}")).alias(name)
                                      for name, fn, _ in specs])
    return out


def keyed_shift(df: DataFrame, keys, order: str | Sequence[str], columns: Sequence[str],
                direction: str = "previous", prefix: str = "prev_", *,
                buckets: "Buckets | Ranges | None" = None, **bucket_kw) -> DataFrame:
    """Add the ``columns`` of the previous (or next) row of the same key in
    ``order`` as ``prefix + column``; null for the first (last) row.  Also adds
    ``prefix + "exists"``."""
    keys = _keys(keys)
    order = [order] if isinstance(order, str) else list(order)
    forward = direction == "next"
    ranges = _as_ranges(df, keys, order[0], buckets, bucket_kw)
    names = [f"{prefix}{c}" for c in columns] + [f"{prefix}exists"]
    if ranges is None:
        return df.select("*", *[F.lit(None).alias(n) for n in names])
    b = _with_bucket(df, keys, order[0], ranges)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    shift = F.lead if forward else F.lag
    row = F.struct(*[F.col(c) for c in columns], F.lit(True).alias("__present"))
    local = b.withColumn("__n", shift(row, 1).over(w))
    pos = F.struct(*[F.col(o) for o in order])
    pick = F.min_by if forward else F.max_by
    summary = b.where("__split").groupBy(*keys, BUCKET).agg(pick(row, pos).alias("__edge"))
    sw = Window.partitionBy(*keys).orderBy(BUCKET)
    neighbour = summary.select(*keys, BUCKET, shift(F.col("__edge"), 1).over(sw).alias("__nb"))
    joined = _join_summary(local, neighbour, keys, ranges)
    got = F.coalesce(F.col("__n"), F.col("__nb"))
    return joined.select(*df.columns, *[got[c].alias(f"{prefix}{c}") for c in columns],
                         F.coalesce(got["__present"], F.lit(False)).alias(f"{prefix}exists"))


def following_rows(df: DataFrame, keys, order: str | Sequence[str], columns: dict[str, Column], n: int, out: str, *,
                   buckets: "Buckets | Ranges | None" = None, **bucket_kw) -> DataFrame:
    """Add ``out``: up to ``n`` next rows of the same key, as an array of structs of
    ``columns``.  Of a split key's later ranges only the first ``n`` rows are looked at."""
    keys, order = _keys(keys), [order] if isinstance(order, str) else list(order)
    entry = F.struct(*[c.alias(name) for name, c in columns.items()])
    ranges = _as_ranges(df, keys, order[0], buckets, bucket_kw)
    if ranges is None:
        return df.withColumn(out, F.array(entry))
    b = _with_bucket(df.withColumn("__entry", entry), keys, order[0], ranges)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    local = b.withColumn("__own", F.collect_list("__entry").over(w.rowsBetween(1, n)))
    heads = b.where("__split").withColumn("__at", F.row_number().over(w)).where(F.col("__at") <= n)
    later = heads.withColumn("__next", F.collect_list("__entry").over(
        Window.partitionBy(*keys).orderBy(BUCKET, "__at").rowsBetween(1, n)))
    after = later.groupBy(*keys, BUCKET).agg(F.max_by("__next", "__at").alias("__next"))
    joined = _join_summary(local, after, keys, ranges)
    return joined.select(*df.columns, F.when(F.col("__next").isNull(), F.col("__own")).otherwise(
        F.slice(F.concat("__own", "__next"), 1, n)).alias(out))


def prior_max(df: DataFrame, value: str, order: str | Sequence[str], out: str = "W",
              **bucket_kw) -> DataFrame:
    """``out`` = max of ``value`` over all rows strictly earlier in ``order``."""
    return prefix_aggregate(df, [], order, [(out, "max", value)], inclusive=False, **bucket_kw)
