"""Bucketed ordered operators against plain Python, with tiny buckets so that
keys span many buckets, and with one hot key."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators.ordered import Buckets, following_rows, keyed_shift, plan_buckets, prefix_aggregate, prior_max
from eventide.operators.ranking import rank_by_count
from eventide.operators.running import running_top_k


def _rows(seed, n, keys):
    rnd = random.Random(seed)
    seqs = rnd.sample(range(0, 50 * n), n)
    # One hot key holds about half of the rows.
    return [(s, "hot" if rnd.random() < 0.5 else rnd.choice(keys), rnd.randint(-5, 30)) for s in seqs]


@settings(max_examples=6, deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 60))
def test_prefix_aggregate_matches_brute_force(spark, seed, n):
    rows = _rows(seed, n, ["a", "b", None])
    df = spark.createDataFrame(rows, "seq bigint, k string, v int")
    b = Buckets(tuple(range(0, 50 * n, 37)))
    specs = [("s", "sum", "v"), ("mx", "max", "v"), ("c", "count", "v")]
    every_key_split = prefix_aggregate(df, "k", "seq", specs, inclusive=False, buckets=b).collect()
    hot_keys_split = prefix_aggregate(df, "k", "seq", specs, inclusive=False, hot_key_rows=3,
                                      rows_per_bucket=4, min_buckets=1).collect()
    for got in (every_key_split, hot_keys_split):
        out = {r.seq: (r.s, r.mx, r.c) for r in got}
        for s, k, v in rows:
            before = [x[2] for x in rows if x[1] == k and x[0] < s]
            assert out[s] == (sum(before) if before else None, max(before) if before else None, len(before))


@settings(max_examples=6, deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 60))
def test_keyed_shift_and_prior_max(spark, seed, n):
    rows = _rows(seed, n, ["a", "b"])
    df = spark.createDataFrame(rows, "seq bigint, k string, v int")
    b = Buckets(tuple(range(0, 50 * n, 23)))
    prev = {r.seq: (r.prev_v, r.prev_exists) for r in keyed_shift(df, "k", "seq", ["v"], buckets=b).collect()}
    hot = {r.seq: (r.prev_v, r.prev_exists) for r in keyed_shift(df, "k", "seq", ["v"], hot_key_rows=3,
                                                                   rows_per_bucket=4, min_buckets=1).collect()}
    assert hot == prev
    nxt = {r.seq: r.next_v for r in keyed_shift(df, "k", "seq", ["v"], "next", "next_", buckets=b).collect()}
    wm = {r.seq: r.W for r in prior_max(df, "v", "seq", buckets=b).collect()}
    for s, k, v in rows:
        same = sorted(x for x in rows if x[1] == k)
        i = same.index((s, k, v))
        assert prev[s] == ((same[i - 1][2], True) if i > 0 else (None, False))
        assert nxt[s] == (same[i + 1][2] if i + 1 < len(same) else None)
        earlier = [x[2] for x in rows if x[0] < s]
        assert wm[s] == (max(earlier) if earlier else None)


def test_running_top_k_with_ties(spark):
    rows = [(i, "a" if i % 3 else "b", v) for i, v in enumerate([5, 9, 9, 1, 9, 7, 3, 12, 0, 12, 2, 4])]
    df = spark.createDataFrame(rows, "seq bigint, id string, vc int")
    whole = {r.seq: r.top for r in running_top_k(df, "id", "seq", "vc", 3, "top").collect()}
    split = {r.seq: r.top for r in running_top_k(df, "id", "seq", "vc", 3, "top", hot_key_rows=2,
                                                 rows_per_bucket=2, min_buckets=1).collect()}
    for got in (whole, split):
        for s, k, v in rows:
            so_far = sorted((x[2] for x in rows if x[1] == k and x[0] <= s), reverse=True)[:3]
            assert got[s] == so_far


def test_empty_input(spark):
    df = spark.createDataFrame([], "seq bigint, k string, v int")
    assert prefix_aggregate(df, "k", "seq", [("s", "sum", "v")]).count() == 0
    assert prior_max(df, "v", "seq").count() == 0
    assert F is not None


@settings(max_examples=6, deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 50))
def test_sessionize_matches_brute_force(spark, seed, n):
    from eventide.operators.windows import sessionize

    rnd = random.Random(seed)
    # Times with many gaps exactly equal to the session gap (5).
    rows = [(i, "hot" if rnd.random() < 0.6 else rnd.choice(["a", None]), rnd.choice([0, 5, 5, 6, 1, 40]))
            for i in range(n)]
    t, out = 0, []
    for seq, k, step in rows:
        t += step
        out.append((seq, k, t))
    df = spark.createDataFrame(out, "seq bigint, k string, t bigint")
    got = {r.seq: r.session for r in sessionize(df, "k", "t", 5, ["t", "seq"], buckets=Buckets(tuple(range(0, 60 * n, 7)))).collect()}
    from eventide.operators.ordered import plan_ranges
    ranges = plan_ranges(df, "k", "t", hot_key_rows=3, rows_per_bucket=4, min_buckets=1)
    hot = {r.seq: r.session for r in sessionize(df, "k", "t", 5, ["t", "seq"], buckets=ranges).collect()}
    assert hot == got
    for k in {r[1] for r in out}:
        mine = sorted((r for r in out if r[1] == k), key=lambda r: (r[2], r[0]))
        sid, prev = 0, None
        for seq, _, tt in mine:
            if prev is None or tt - prev > 5:
                sid += 1
            prev = tt
            assert got[seq] == sid


def test_ranges_hold_similar_numbers_of_rows(spark):
    """Two distant blocks of positions, and outliers at both ends."""
    position = F.when(F.col("id") < 50, F.col("id") - 10**15).when(F.col("id") >= 99_950, F.col("id") + 10**15).when(
        F.col("id") < 30_000, F.col("id")).otherwise(F.col("id") * 3 + 10**12)
    df = spark.range(100_000).select(position.alias("seq"))
    for rows_per_bucket in (1000, 40):  # the second needs more ranges than one pass gives
        ranges = plan_buckets(df, "seq", rows_per_bucket=rows_per_bucket, min_buckets=1)
        sizes = [r["count"] for r in df.groupBy(ranges.column(F.col("seq"))).count().collect()]
        assert len(sizes) >= 100_000 / rows_per_bucket / 2
        assert max(sizes) <= 4 * rows_per_bucket


def test_running_top_k_runs_without_python(spark):
    df = spark.createDataFrame([(1, "a", 3), (2, "a", None), (3, "a", 1)], "seq bigint, id string, vc int")
    top = running_top_k(df, "id", "seq", "vc", 2, "top")
    assert {r.seq: r.top for r in top.collect()} == {1: [3], 2: [3], 3: [3, 1]}
    assert "Python" not in top._jdf.queryExecution().executedPlan().toString()


@settings(max_examples=6, deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 60), st.integers(1, 5))
def test_following_rows_reach_over_ranges(spark, seed, n, ahead):
    rows = _rows(seed, n, ["a", "b", None])
    df = spark.createDataFrame(rows, "seq bigint, k string, v int")
    for kw in ({"buckets": Buckets(tuple(range(0, 50 * n, 23)))}, {"hot_key_rows": 3, "rows_per_bucket": 4, "min_buckets": 1}, {}):
        got = {r.seq: [x.w for x in r.ahead] for r in following_rows(df, "k", "seq", {"w": F.col("v")}, ahead, "ahead", **kw).collect()}
        for s, k, _ in rows:
            assert got[s] == [v for _, _, v in sorted(x for x in rows if x[1] == k and x[0] > s)[:ahead]]


@settings(max_examples=6, deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 80))
def test_ranks_by_count_have_no_gaps_over_ranges(spark, seed, n):
    rnd = random.Random(seed)
    rows = [(rnd.choice("ab"), item, rnd.choice([1, 1, 1, 2, 3])) for item in range(n)]
    df = spark.createDataFrame(rows, "k string, item bigint, c bigint")
    got = {(r.k, r.item): r.rk for r in rank_by_count(df, ["k"], "c", "item", Buckets((5, 9, 30))).collect()}
    for key in "ab":
        order = sorted((-c, item) for k, item, c in rows if k == key)
        assert [got[key, item] for _, item in order] == list(range(1, len(order) + 1))
