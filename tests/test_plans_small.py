"""Job logic on small rows built here, covering the edge cases of each rule."""

import datetime as dt
import os

from eventide.plans.ads import blacklist_rows
from eventide.plans.clickstream import hot_items
from eventide.plans.logins import failure_pairs
from eventide.plans.orders import classify_orders


def test_order_classification_edges(spark):
    # (order, event, ts): gaps of exactly 900, 901, 1200 and 1201 s, a pay
    # before its create, a lone create and a lone pay.
    rows = [(1, "create", 0), (1, "pay", 900), (2, "create", 0), (2, "pay", 901), (3, "create", 0), (3, "pay", 1200),
            (4, "create", 0), (4, "pay", 1201), (5, "create", 100), (5, "pay", 95), (6, "create", 5), (7, "pay", 9)]
    df = spark.createDataFrame(rows, "order_id bigint, event_type string, ts bigint")
    got = sorted(map(tuple, classify_orders(df).collect()))
    assert got == [(1, "paid"), (2, "paid_late"), (3, "paid_late"), (4, "pay_without_create"), (4, "timed_out"),
                   (5, "paid"), (6, "timed_out"), (7, "pay_without_create")]


def test_failure_pairs_edges(spark):
    rows = [
        # user 1: fails 2 s apart alert; a third fail 3 s later does not.
        (1, 1, "fail", 100), (2, 1, "fail", 102), (3, 1, "fail", 105),
        # user 2: a success between two fails resets.
        (4, 2, "fail", 100), (5, 2, "success", 100), (6, 2, "fail", 101),
        # user 3: three fails in one second give two overlapping alerts; FAIL and logout are ignored.
        (7, 3, "fail", 200), (8, 3, "FAIL", 200), (9, 3, "fail", 200), (10, 3, "logout", 200), (11, 3, "fail", 200),
    ]
    df = spark.createDataFrame(rows, "seq bigint, user_id bigint, event_type string, ts bigint")
    got = sorted((r.user_id, r.first_seq, r.second_seq) for r in failure_pairs(df, 2).collect())
    assert got == [(1, 1, 2), (3, 7, 9), (3, 9, 11)]


def test_blacklist_rows_at_the_limit(spark):
    counts = spark.createDataFrame([(1, 1, dt.date(2026, 3, 2), c) for c in (1, 2, 3, 5)],
                                   "user_id bigint, ad_id bigint, day date, c bigint")
    counts = counts.withColumn("user_id", counts.c)
    got = sorted((r.user_id, r.n, r.route) for r in blacklist_rows(counts, 3).collect())
    assert got == [(1, 1, "pass"), (2, 1, "pass"), (2, 2, "pass"), (3, 1, "pass"), (3, 2, "pass"), (3, 3, "warn"),
                   (5, 1, "pass"), (5, 2, "pass"), (5, 3, "warn")]


def test_hot_items_ties_and_short_windows(spark, tmp_path):
    t0 = 1_772_409_600  # a multiple of 600 s
    # Views made up for the test: items 7 and 9 tie (two views each), item 8
    # has one; a late view of item 8 arrives after the windows it belongs to
    # have closed.
    rows = [(1, 1, 9, 1, "pv", t0 + 10), (2, 2, 7, 1, "pv", t0 + 20), (3, 3, 9, 1, "pv", t0 + 30),
            (4, 4, 7, 1, "pv", t0 + 40), (5, 5, 8, 1, "pv", t0 + 50), (6, 6, 1, 1, "cart", t0 + 7200),
            (7, 7, 8, 1, "pv", t0 + 60), (8, 8, 5, 1, "PV", t0 + 70)]
    spark.createDataFrame(rows, "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, ts bigint") \
        .write.parquet(os.path.join(str(tmp_path), "user_behavior.parquet"))
    got = hot_items(spark, str(tmp_path), "1 hour", "10 minutes", 3).collect()
    first = sorted((r.rk, r.item_id, r.item_count) for r in got
                   if r.w_end == dt.datetime(2026, 3, 2, 0, 10))
    # Window ending 00:10: ties broken by item id; the late view of item 8
    # (W = t0 + 7200) is left out; 'PV' is not an exact view.
    assert first == [(1, 7, 2), (2, 9, 2), (3, 8, 1)]
    assert len({r.w_end for r in got}) == 6


def test_streamed_sensor_lines_equal_the_table(spark, root_odd, tmp_path):
    from eventide.plans.sensors import read_sensor_lines
    from eventide.streaming.runner import run_available

    run_available(read_sensor_lines(spark, root_odd, streaming=True), str(tmp_path / "ck"), sink=str(tmp_path / "out"))
    lines = lambda df: sorted((r.value for r in df.collect()), key=str)
    assert lines(spark.read.parquet(str(tmp_path / "out"))) == lines(read_sensor_lines(spark, root_odd))
