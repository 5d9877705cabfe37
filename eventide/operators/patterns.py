"""Sequence patterns over keyed, ordered events.

Rows of a key are taken in ``(time, seq)`` order and every overlapping match is
reported.  Patterns are expressed with window functions and joins rather than
an automaton:

* single stage / combined conditions: a filter;
* ``next``: the row directly after, via :func:`keyed_shift`;
* ``followedBy``: the first later row meeting a condition, a carried-back
  value over the reversed order;
* ``followedByAny`` and pairs of repeats: a band join on time buckets whose
  width is the time bound, so a row only meets rows of its own and the next
  bucket;
* repeats: runs over the subsequence of rows meeting the condition.

Conditions are functions of a column-name prefix returning a boolean Column,
so the same condition can be applied to a row and to its neighbour.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import Ranges, following_rows, join_on, keyed_shift, prefix_aggregate

Condition = Callable[[str], Column]


def where(cond: Condition) -> Column:
    return cond("")


def match_single(df: DataFrame, cond: Condition) -> DataFrame:
    """Each row meeting ``cond`` is one match."""
    return df.where(cond(""))


def match_conditions(df: DataFrame, all_of: Sequence[Condition], or_else: Sequence[Condition] = ()) -> DataFrame:
    """``where(a).where(b).or(c)``: ``(a AND b) OR c``."""
    both = F.lit(True)
    for c in all_of:
        both = both & c("")
    for c in or_else:
        both = both | c("")
    return df.where(both)


def match_next(df: DataFrame, keys, order: Sequence[str], a: Condition, b: Condition,
               columns: Sequence[str], **range_kw) -> DataFrame:
    """Rows meeting ``a`` whose very next row of the key meets ``b``; adds
    ``next_*`` columns."""
    nxt = keyed_shift(df, keys, order, columns, "next", "next_", **range_kw)
    return nxt.where(a("") & F.col("next_exists") & b("next_"))


def match_followed_by(df: DataFrame, keys, order: Sequence[str], a: Condition, b: Condition,
                      columns: Sequence[str], time: str, within: int | None = None,
                      ranges: Ranges | None = None) -> DataFrame:
    """Each row meeting ``a`` with the first later row of the key meeting
    ``b`` (rows between are skipped), if no more than ``within`` later;
    adds ``b_*`` columns."""
    rev = [f"__neg{i}" for i in range(len(order))]
    neg = df.select("*", *[(-F.col(o)).alias(r) for o, r in zip(order, rev)])
    cand = F.when(b(""), F.struct(*[F.col(c) for c in columns]))
    carried = prefix_aggregate(neg.withColumn("__cand", cand), keys, rev, [("__b", "last", "__cand")],
                               inclusive=False, buckets=ranges and ranges.mirrored())
    hit = carried.where(a("") & F.col("__b").isNotNull())
    if within is not None:
        hit = hit.where(F.col(f"__b.{time}") - F.col(time) <= within)
    return hit.select(*df.columns, *[F.col(f"__b.{c}").alias(f"b_{c}") for c in columns])


def band_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, seq: str,
               within: int) -> DataFrame:
    """Pairs ``(l, r)`` of the same key with ``r`` after ``l`` in ``(time,
    seq)`` order and ``r.time - l.time <= within``; columns ``l_*``, ``r_*``.

    Rows are bucketed by ``floor(time / within)``; a right row is offered to
    its own bucket and the one before, so the equi-join on (key, bucket) finds
    every pair and nothing else needs comparing.
    """
    lb = left.select(*[F.col(k) for k in keys], F.struct(*left.columns).alias("l"),
                     F.floor(F.col(time) / within).alias("__b"))
    rb = right.select(*[F.col(k) for k in keys], F.struct(*right.columns).alias("r"),
                      F.explode(F.array(F.floor(F.col(time) / within), F.floor(F.col(time) / within) - 1))
                      .alias("__b"))
    j = join_on(lb, rb, [*keys, "__b"], "inner")
    after = (F.col(f"r.{time}") > F.col(f"l.{time}")) | (
        (F.col(f"r.{time}") == F.col(f"l.{time}")) & (F.col(f"r.{seq}") > F.col(f"l.{seq}")))
    j = j.where(after & (F.col(f"r.{time}") - F.col(f"l.{time}") <= within))
    return j.select(*[F.col(f"l.{c}").alias(f"l_{c}") for c in left.columns],
                    *[F.col(f"r.{c}").alias(f"r_{c}") for c in right.columns])


def match_followed_by_any(df: DataFrame, keys, a: Condition, b: Condition, time: str, seq: str,
                          within: int) -> DataFrame:
    """Every pair of a row meeting ``a`` and a later row meeting ``b``."""
    return band_pairs(df.where(a("")), df.where(b("")), [keys] if isinstance(keys, str) else list(keys),
                      time, seq, within)


def match_combinations(df: DataFrame, keys, cond: Condition, time: str, seq: str, within: int) -> DataFrame:
    """Every ordered pair of rows meeting ``cond`` (rows between skipped)."""
    hits = df.where(cond(""))
    return band_pairs(hits, hits, [keys] if isinstance(keys, str) else list(keys), time, seq, within)


def match_repeat(df: DataFrame, keys, cond: Condition, time: str, seq: str, within: int,
                 min_times: int = 2, max_times: int | None = None) -> DataFrame:
    """Runs of the subsequence of rows meeting ``cond``: every contiguous run
    with ``min_times`` .. ``max_times`` elements spanning at most ``within``.
    Returns ``first_seq``, ``n`` and ``seqs`` (in order) per match."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    hits = df.where(cond("")).select(*keys, time, seq)
    pairs = band_pairs(hits, hits, keys, time, seq, within)
    follow = (pairs.groupBy(*[F.col(f"l_{k}").alias(k) for k in keys], F.col(f"l_{seq}").alias("first_seq"),
                            F.col(f"l_{time}").alias("__t0"))
              .agg(F.sort_array(F.collect_list(F.struct(F.col(f"r_{time}").alias("t"),
                                                        F.col(f"r_{seq}").alias("s")))).alias("__after")))
    lists = follow.withColumn("__all", F.concat(F.array(F.col("first_seq")), F.col("__after.s")))
    top = F.size("__all") if max_times is None else F.least(F.size("__all"), F.lit(max_times))
    runs = lists.where(F.size("__all") >= min_times).select(
        *keys, "first_seq", "__all", F.explode(F.sequence(F.lit(min_times), top)).alias("n"))
    return runs.select(*keys, "first_seq", F.col("n").cast("int").alias("n"),
                       F.slice("__all", 1, F.col("n")).alias("seqs"))


def match_consecutive(df: DataFrame, keys, order: Sequence[str], cond: Condition, columns: Sequence[str],
                      **range_kw) -> DataFrame:
    """Two rows directly after one another that both meet ``cond``."""
    return match_next(df, keys, order, cond, cond, columns, **range_kw)


def match_optional_next(df: DataFrame, keys, order: Sequence[str], a: Condition, e: Condition,
                        seq: str, **range_kw) -> DataFrame:
    """``a{2}`` optional, then ``next(e)``: each row meeting ``e`` alone, and
    also after exactly two ``a`` rows, consecutive among the ``a`` rows, when
    it directly follows the second.  Returns ``e_seq`` and ``a_seqs``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    alone = df.where(e("")).select(*keys, F.col(seq).alias("e_seq"), F.array().cast("array<bigint>").alias("a_seqs"))
    nxt = keyed_shift(df, keys, order, [c for c in df.columns if c not in keys], "next", "next_", **range_kw)
    a_rows = nxt.where(a(""))
    prev_a = keyed_shift(a_rows, keys, order, [seq], "previous", "preva_", **range_kw)
    paired = prev_a.where(F.col("preva_exists") & F.col("next_exists") & e("next_"))
    after = paired.select(*keys, F.col(f"next_{seq}").alias("e_seq"),
                          F.array(F.col(f"preva_{seq}"), F.col(seq)).alias("a_seqs"))
    return alone.unionByName(after)


def match_greedy(df: DataFrame, keys, order: Sequence[str], loop: Condition, end: Condition,
                 min_times: int, max_times: int, seq: str, **range_kw) -> DataFrame:
    """``loop{min,max}`` greedy, then ``next(end)``.

    Starting at each row meeting ``loop``, the loop takes the following rows
    while they meet ``loop`` and it holds fewer than ``max_times`` rows, even
    when such a row would also meet ``end`` (greedy); the row directly after
    the loop must meet ``end``.  Returns ``first_seq``, ``n`` (loop length)
    and ``end_seq``.

    A match reaches at most ``max_times`` rows beyond its first, so each row is
    given whether these meet the two conditions.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    meets = {"loop": F.coalesce(loop(""), F.lit(False)), "end": F.coalesce(end(""), F.lit(False)), "seq": F.col(seq)}
    rows = following_rows(df, keys, order, meets, max_times, "__next", **range_kw).where(loop(""))
    stop = F.array_position(F.transform("__next", lambda r: r["loop"]), False)
    n = F.least(F.when(stop > 0, stop).otherwise(F.size("__next") + 1), F.lit(max_times)).cast("int")
    runs = rows.withColumn("n", n).where(F.col("n") >= min_times).withColumn("__end", F.get("__next", F.col("n") - 1))
    return runs.where("__end.end").select(*keys, F.col(seq).alias("first_seq"), "n", F.col("__end.seq").alias("end_seq"))
