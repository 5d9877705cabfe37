"""Joins and sequence patterns on small rows built here."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators import patterns as P
from eventide.operators.joins import as_of_lookup, match_once
from eventide.operators.ordered import Buckets


def _waiting_buffer(rows):
    """Plain-Python waiting buffer: rows are (key, ts, side, seq)."""
    out = []
    for key in {r[0] for r in rows}:
        pend = None
        for r in sorted(x for x in rows if x[0] == key):
            if pend is None or pend[2] == r[2]:
                pend = r
            else:
                o, rc = (pend, r) if pend[2] == 0 else (r, pend)
                out.append((o[3], rc[3]))
                pend = None
    return sorted(out)


@settings(max_examples=8, deadline=None)
@given(st.integers(0, 10_000))
def test_match_once_matches_waiting_buffer(spark, seed):
    rnd = random.Random(seed)
    rows = [(rnd.choice("xyz"), rnd.randint(0, 6), rnd.randint(0, 1), i) for i in range(rnd.randint(0, 25))]
    left = spark.createDataFrame([(k, t, s) for k, t, side, s in rows if side == 0] or [], "k string, ts int, seq int")
    right = spark.createDataFrame([(k, t, s) for k, t, side, s in rows if side == 1] or [], "k string, ts int, seq int")
    got = sorted((r.l_seq, r.r_seq) for r in match_once(left, right, "k", ["ts", "seq"]).collect())
    assert got == _waiting_buffer(rows)


def test_as_of_lookup(spark):
    ctl = spark.createDataFrame([(1, 100, "1"), (2, 200, "0"), (3, 200, "on"), (4, 300, None)],
                                "seq bigint, ts bigint, value string")
    data = spark.createDataFrame([(10, 50), (11, 100), (12, 199), (13, 200), (14, 250), (15, 300), (16, 999), (17, None)],
                                 "seq bigint, ts bigint")
    want = {10: None, 11: "1", 12: "1", 13: "on", 14: "on", 15: None, 16: None, 17: None}
    for ranges in (None, Buckets((150, 200, 260))):
        joined = as_of_lookup(data, ctl, "ts", "value", "v", buckets=ranges)
        assert {r.seq: r.v for r in joined.collect()} == want
        assert "NestedLoop" not in joined._jdf.queryExecution().executedPlan().toString()


# Sensor readings in file order: sensor 1 is "A", sensor 2 is "B"; lines 3 and
# 4 share a time and file order breaks the tie.
SENSOR = [(1, "sensor_1", 1000, 10), (2, "sensor_1", 2000, 20), (3, "sensor_2", 3000, 30),
          (4, "sensor_1", 3000, 40), (5, "sensor_2", 4000, 50), (6, "sensor_2", 5000, 60)]
A = (lambda p: F.col(f"{p}id") == "sensor_1")
B = (lambda p: F.col(f"{p}id") == "sensor_2")


def _sensor(spark):
    return spark.createDataFrame(SENSOR, "seq bigint, id string, ts bigint, vc int").withColumn("g", F.lit(1))


def test_patterns_over_one_unkeyed_stream(spark):
    df = _sensor(spark)
    order = ["ts", "seq"]
    assert sorted(r.seq for r in P.match_single(df, A).collect()) == [1, 2, 4]
    cond = P.match_conditions(df, [A, lambda p: F.col(f"{p}vc") > 30], [lambda p: F.col(f"{p}ts") > 3000])
    assert sorted(r.seq for r in cond.collect()) == [4, 5, 6]
    nxt = P.match_next(df, "g", order, A, B, ["seq", "id"])
    assert sorted((r.seq, r.next_seq) for r in nxt.collect()) == [(2, 3), (4, 5)]
    fb = P.match_followed_by(df, "g", order, A, B, ["seq", "ts"], "ts")
    assert sorted((r.seq, r.b_seq) for r in fb.collect()) == [(1, 3), (2, 3), (4, 5)]
    fba = P.match_followed_by_any(df, "g", A, B, "ts", "seq", 10_000)
    assert sorted((r.l_seq, r.r_seq) for r in fba.collect()) == [(1, 3), (1, 5), (1, 6), (2, 3), (2, 5), (2, 6),
                                                                  (4, 5), (4, 6)]
    rep = P.match_repeat(df, "g", A, "ts", "seq", 10_000, 2, 3)
    assert sorted(tuple(r.seqs) for r in rep.collect()) == [(1, 2), (1, 2, 4), (2, 4)]
    comb = P.match_combinations(df, "g", A, "ts", "seq", 10_000)
    assert sorted((r.l_seq, r.r_seq) for r in comb.collect()) == [(1, 2), (1, 4), (2, 4)]
    cons = P.match_consecutive(df, "g", order, A, ["seq", "id"])
    assert sorted((r.seq, r.next_seq) for r in cons.collect()) == [(1, 2)]
    opt = P.match_optional_next(df, "g", order, A, lambda p: F.col(f"{p}vc") == 30, "seq")
    assert sorted((r.e_seq, tuple(r.a_seqs)) for r in opt.collect()) == [(3, ()), (3, (1, 2))]


def test_greedy_loop_takes_rows_fitting_both(spark):
    # Levels made up for the test: 120 fits both the loop (>= 100) and the end (>= 60).
    vals = [120, 130, 120, 70, 50, 110, 115, 65]
    df = spark.createDataFrame([(i, "s", i * 1000, v) for i, v in enumerate(vals)], "seq bigint, id string, ts bigint, vc int")
    got = P.match_greedy(df, "id", ["ts", "seq"], lambda p: F.col(f"{p}vc") >= 100, lambda p: F.col(f"{p}vc") >= 60,
                         2, 3, "seq")
    # From 0: loop 0,1,2 (full), end 3.  From 1: loop 1,2, end 3.  From 2: one row only.
    # From 5: loop 5,6, end 7.
    assert sorted((r.first_seq, r.n, r.end_seq) for r in got.collect()) == [(0, 3, 3), (1, 2, 3), (5, 2, 7)]
