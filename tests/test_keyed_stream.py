"""Keyed state and event-time timers: what fires when, across batches and stops."""

from types import SimpleNamespace

from eventide.streaming.jobs import OrderWatch, ad_blacklist_stream, hot_items_sliding_stream, login_alert_stream, order_timeout_stream
from eventide.streaming.keyed import saved_state
from eventide.streaming.runner import read_batches, stream_dir

T0 = 1_772_409_600


def feed(spark, root, log, schema, rows):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/{log}.parquet")


def test_order_timers(spark, tmp_path):
    # Order events made up for the test.
    schema, root = "seq bigint, order_id bigint, event_type string, tx_id string, ts bigint", str(tmp_path)
    feed(spark, root, "order_log", schema, [(1, 1, "create", "", T0), (2, 1, "pay", "t1", T0 + 100), (3, 2, "create", "", T0), (4, 3, "pay", "t3", T0 + 10)])
    # Orders that still wait are reported, but not for good.
    assert sorted(map(tuple, order_timeout_stream(spark, root).collect())) == [(1, "paid"), (2, "timed_out"), (3, "pay_without_create")]
    feed(spark, root, "order_log", schema, [(5, 2, "pay", "t2", T0 + 1000), (6, 4, "create", "", T0 + 2600), (7, 3, "create", "", T0 + 5)])
    got = sorted(map(tuple, order_timeout_stream(spark, root).collect()))
    # 2 was paid after all; the create of 3 came when its payment had timed out.
    assert got == [(1, "paid"), (2, "paid_late"), (3, "pay_without_create"), (3, "timed_out"), (4, "timed_out")]


def test_click_counts_are_forgotten_after_their_day(spark, tmp_path):
    schema, root = "seq bigint, user_id bigint, ad_id bigint, province string, city string, ts bigint", str(tmp_path)
    click = lambda seq, ts: (seq, 1, 2, "p", "c", ts)
    feed(spark, root, "ad_click_log", schema, [click(i, T0 + i) for i in range(150)])
    rows = ad_blacklist_stream(spark, root).collect()
    assert sorted(r.n for r in rows) == list(range(1, 101)) and [r.n for r in rows if r.route == "warn"] == [100]
    state = lambda: saved_state(spark, f"{stream_dir(spark, 'ad_blacklist_stream', root)}/checkpoint", "count").count()
    assert state() == 1
    # Two days later the first day is closed: its count goes, and a click for it is dropped.
    feed(spark, root, "ad_click_log", schema, [click(200, T0 + 2 * 86400), click(201, T0 + 160)])
    assert ad_blacklist_stream(spark, root).count() == 101 and state() == 1


def test_login_alert_over_two_batches_with_a_success_between(spark, tmp_path):
    schema, root = "seq bigint, user_id bigint, ip string, event_type string, ts bigint", str(tmp_path)
    attempt = lambda seq, kind, ts, user=1: (seq, user, "::1", kind, T0 + ts)
    feed(spark, root, "login_log", schema, [attempt(1, "fail", 0), attempt(2, "fail", 2), attempt(3, "fail", 0, 2)])
    assert {(r.first_seq, r.second_seq) for r in login_alert_stream(spark, root).collect()} == {(1, 2)}
    feed(spark, root, "login_log", schema, [attempt(4, "success", 1), attempt(5, "fail", 2, 2), attempt(6, "fail", 60)])
    # The success arrived late, but in time to part the two failures of user 1.
    assert {(r.first_seq, r.second_seq) for r in login_alert_stream(spark, root).collect()} == {(3, 5)}


def test_click_counts_go_on_in_the_next_batch_without_python_state(spark, tmp_path):
    # Clicks made up for the test: 60 of a day, then 90 more and one of another user.
    schema, root = "seq bigint, user_id bigint, ad_id bigint, province string, city string, ts bigint", str(tmp_path)
    click = lambda seq, user=1: (seq, user, 2, "p", "c", T0 + seq)
    feed(spark, root, "ad_click_log", schema, [click(i) for i in range(60)])
    assert ad_blacklist_stream(spark, root).count() == 60
    feed(spark, root, "ad_click_log", schema, [click(i) for i in range(60, 150)] + [click(150, 3)])
    rows = ad_blacklist_stream(spark, root).collect()
    assert sorted((r.user_id, r.n, r.route) for r in rows) == [(1, n, "pass") for n in range(1, 100)] + [(1, 100, "warn"), (3, 1, "pass")]
    checkpoint = f"{stream_dir(spark, 'ad_blacklist_stream', root)}/checkpoint"
    assert spark.read.format("state-metadata").load(checkpoint).first().operatorName == "stateStoreSave"


def test_a_view_is_kept_once_for_all_its_windows(spark, tmp_path):
    # Views made up for the test.
    schema, root = "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, ts bigint", str(tmp_path)
    feed(spark, root, "user_behavior", schema, [(i, 1, i, 1, "pv", T0 + i) for i in range(5)])
    assert hot_items_sliding_stream(spark, root).count() == 6 * 3
    assert read_batches(spark, f"{stream_dir(spark, 'hot_items_sliding_stream', root)}/counts").count() == 5


def test_an_order_overdue_by_the_end_of_its_batch_sets_no_timer():
    class NoState:
        exists = staticmethod(lambda: False)

    watch = OrderWatch(900, 1200, 20)
    watch.pending, watch.handle = NoState(), None
    row = SimpleNamespace(seq=1, event_type="create", ts=T0, W=None, high=T0 + 1220)
    assert [r.status for r in watch.handleInputRows((1,), [row], None)] == ["timed_out"]
