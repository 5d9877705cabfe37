"""Joins of two event logs: same window, time interval, match-once pairing and
as-of lookup of a slowly changing control table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.ordered import prefix_aggregate


def window_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_time: str,
                size: str) -> DataFrame:
    """Inner join of rows sharing ``keys`` and the same tumbling window of
    ``size``; adds ``w_start``.  The window is part of the equi-join key."""
    lw = left.withColumn("w_start", F.window(left_time, size).start)
    rw = right.withColumn("w_start", F.window(right_time, size).start)
    return lw.join(rw, [*keys, "w_start"], "inner")


def interval_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: Column,
                  right_time: Column, lower, upper) -> DataFrame:
    """Inner join on ``keys`` with ``left_time + lower <= right_time <=
    left_time + upper`` (both bounds inclusive); keeps one copy of ``keys``."""
    cond = [left[k] == right[k] for k in keys]
    cond.append(right_time.between(left_time + lower, left_time + upper))
    return left.join(right, cond, "inner").drop(*[right[k] for k in keys])


def pair_alternating(tagged: DataFrame, key: str, order: Sequence[Column]) -> tuple[DataFrame, DataFrame]:
    """The symmetric waiting buffer over ``tagged`` rows (``__side`` 0 or 1,
    payloads ``__l`` / ``__r``), taken per ``key`` in ``order``: a row
    waits, a row of the other side matches the waiting one and both are
    consumed, a newer row of the same side replaces the waiting one.

    Within a run of alternating sides the rows pair up two by two from its
    start, so the second row of each pair sits at an odd position of the run.
    Returns ``(matches, waiting)``: ``matches`` has ``__lrow`` and ``__rrow``;
    ``waiting`` is the row still waiting at the end of each key, if any.
    """
    w = Window.partitionBy(key).orderBy(*order)
    prev_side = F.lag("__side").over(w)
    runs = tagged.withColumn("__start", F.when(prev_side.isNull() | (prev_side == F.col("__side")), 1).otherwise(0))
    runs = runs.withColumn("__run", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    wr = Window.partitionBy(key, "__run").orderBy(*order)
    pos = (runs.withColumn("__pos", F.row_number().over(wr) - 1)
           .withColumn("__pl", F.lag("__l").over(wr)).withColumn("__pr", F.lag("__r").over(wr))
           .withColumn("__last", F.lead("__side").over(w).isNull()))
    matches = pos.where(F.col("__pos") % 2 == 1).select(
        "*", F.coalesce(F.col("__l"), F.col("__pl")).alias("__lrow"), F.coalesce(F.col("__r"), F.col("__pr")).alias("__rrow"))
    waiting = pos.where((F.col("__pos") % 2 == 0) & F.col("__last"))
    return matches, waiting


def match_once(left: DataFrame, right: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Pair rows of two sides sharing ``key`` as a symmetric waiting buffer
    does (see :func:`pair_alternating`).  Rows are taken in ``order``
    (columns on both sides); on ties in the first column left rows go first.
    Returns ``l_*`` / ``r_*`` columns for each match."""
    lcols, rcols = left.columns, right.columns
    ords = [f"__o{i}" for i in range(len(order))]
    l_struct = left.select(F.struct(*lcols).alias("s")).schema["s"].dataType
    r_struct = right.select(F.struct(*rcols).alias("s")).schema["s"].dataType
    tagged = (left.select(F.col(key).alias("__k"), *[F.col(o).alias(a) for o, a in zip(order, ords)],
                          F.lit(0).alias("__side"), F.struct(*lcols).alias("__l"), F.lit(None).cast(r_struct).alias("__r"))
              .unionByName(right.select(F.col(key).alias("__k"), *[F.col(o).alias(a) for o, a in zip(order, ords)],
                                        F.lit(1).alias("__side"), F.lit(None).cast(l_struct).alias("__l"),
                                        F.struct(*rcols).alias("__r"))))
    sort = [F.col(ords[0]), F.col("__side"), *[F.col(o) for o in ords[1:]]]
    m, _ = pair_alternating(tagged, "__k", sort)
    return m.select(*[F.col(f"__lrow.{c}").alias(f"l_{c}") for c in lcols],
                    *[F.col(f"__rrow.{c}").alias(f"r_{c}") for c in rcols])


def as_of_lookup(data: DataFrame, control: DataFrame, time: str, value: str, out: str,
                 control_order: Sequence[str] = ("ts", "seq"), **range_kw) -> DataFrame:
    """Attach to each ``data`` row the ``value`` of the latest ``control`` row
    at or before its ``time`` (ties by the later control ``seq``); null before
    the first control row and for a null ``time``.

    Control rows are interleaved with the data in time order, before data of the
    same time, and carried forward range by range of time.  ``range_kw`` are
    those of :func:`prefix_aggregate`.
    """
    ct, cseq = control_order
    latest = (control.where(F.col(ct).isNotNull()).groupBy(F.col(ct).alias("__t"))
              .agg(F.struct(F.max_by(value, cseq).alias("v")).alias("__set")))
    rows = (data.withColumn("__t", F.col(time)).withColumn("__is_data", F.lit(True))
            .unionByName(latest.withColumn("__is_data", F.lit(False)), allowMissingColumns=True))
    carried = prefix_aggregate(rows, [], ["__t", "__is_data"], [("__now", "last", "__set")], **range_kw)
    return carried.where("__is_data").select(*data.columns, F.col("__now.v").alias(out))
