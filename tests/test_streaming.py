"""Continuous jobs: stopped after the first segment of each log and resumed
on the rest, they end with the same result as the batch definition."""

import os

import pytest

from eventide.catalog import REFERENCE_SQL
from eventide.plans import orders
from eventide.streaming import jobs as streams
from tests.reference_check import compare, duck_rows

LOGS = {"word_lines": "line_no", "user_behavior": "seq", "login_log": "seq", "ad_click_log": "seq",
        "order_log": "seq", "receipt_log": "seq", "marketing_log": "seq", "sensor_lines": "seq",
        "sensor_messages": "msg_partition"}


@pytest.fixture(scope="module")
def segmented(spark, root_odd, tmp_path_factory):
    """Each log as a folder of two segments in arrival order; the second
    segment is added by ``grow``."""
    out = str(tmp_path_factory.mktemp("logs"))
    halves = {}
    for name, pos in LOGS.items():
        df = spark.read.parquet(os.path.join(root_odd, f"{name}.parquet"))
        cut = df.approxQuantile(pos, [0.5], 0.0)[0]
        df.where(df[pos] <= cut).coalesce(1).write.parquet(os.path.join(out, f"{name}.parquet"))
        halves[name] = df.where(df[pos] > cut)

    def grow():
        for name, rest in halves.items():
            rest.coalesce(1).write.mode("append").parquet(os.path.join(out, f"{name}.parquet"))

    return out, grow


JOBS = ["word_count_stream", "channel_counts_stream", "unique_visitor_stream", "sensor_quarantine_stream",
        "hot_items_sliding_stream", "login_alert_stream", "ad_blacklist_stream", "order_timeout_stream",
        # Of the topic, one part of the partitions arrives before all others.
        "topic_count_by_id", "sensor_topic_window_sums"]


def test_resume_after_stop_equals_batch(spark, segmented, root_odd):
    root, grow = segmented
    from eventide.catalog import JOBS as ALL

    for name in JOBS:
        ALL[name](spark, root).count()
    grow()
    for name in JOBS:
        assert compare(ALL[name](spark, root), REFERENCE_SQL[name], root_odd) is None, name
    # A rerun with nothing new changes nothing.
    for name in JOBS[:3]:
        assert compare(ALL[name](spark, root), REFERENCE_SQL[name], root_odd) is None, name


def test_reconciliation_stream_laws(spark, root_odd):
    got = streams.payment_reconciliation_stream(spark, root_odd).collect()
    assert len({r.order_seq for r in got}) == len(got)
    assert len({r.receipt_seq for r in got}) == len(got)
    _, one_each = duck_rows("""
        WITH o AS (SELECT DISTINCT seq, tx_id FROM order_log WHERE tx_id IS NOT NULL AND tx_id <> ''),
        r AS (SELECT DISTINCT seq, tx_id FROM receipt_log),
        oc AS (SELECT tx_id, count(*) n, min(seq) s FROM o GROUP BY tx_id),
        rc AS (SELECT tx_id, count(*) n, min(seq) s FROM r GROUP BY tx_id)
        SELECT oc.tx_id, oc.s, rc.s FROM oc JOIN rc USING (tx_id) WHERE oc.n = 1 AND rc.n = 1""", root_odd)
    pairs = {(r.tx_id, r.order_seq, r.receipt_seq) for r in got}
    assert set(one_each) <= pairs
    # In one micro-batch the stream pairs exactly as the batch job does.
    batch = {(r.tx_id, r.order_seq, r.receipt_seq) for r in orders.payment_reconciliation(spark, root_odd).collect()}
    assert pairs == batch


def test_reconciliation_stream_resumes(spark, root_odd, tmp_path):
    import os

    root = str(tmp_path)
    halves = {}
    for name in ("order_log", "receipt_log"):
        df = spark.read.parquet(os.path.join(root_odd, f"{name}.parquet"))
        cut = df.approxQuantile("seq", [0.5], 0.0)[0]
        df.where(df.seq <= cut).write.parquet(os.path.join(root, f"{name}.parquet"))
        halves[name] = df.where(df.seq > cut)
    streams.payment_reconciliation_stream(spark, root).count()
    for name, rest in halves.items():
        rest.write.mode("append").parquet(os.path.join(root, f"{name}.parquet"))
    got = streams.payment_reconciliation_stream(spark, root).collect()
    assert len({r.order_seq for r in got}) == len(got) == len({r.receipt_seq for r in got})
    _, one_each = duck_rows("""
        WITH o AS (SELECT DISTINCT seq, tx_id FROM order_log WHERE tx_id IS NOT NULL AND tx_id <> ''),
        r AS (SELECT DISTINCT seq, tx_id FROM receipt_log),
        oc AS (SELECT tx_id, count(*) n, min(seq) s FROM o GROUP BY tx_id),
        rc AS (SELECT tx_id, count(*) n, min(seq) s FROM r GROUP BY tx_id)
        SELECT oc.tx_id, oc.s, rc.s FROM oc JOIN rc USING (tx_id) WHERE oc.n = 1 AND rc.n = 1""", root_odd)
    assert set(one_each) <= {(r.tx_id, r.order_seq, r.receipt_seq) for r in got}


def test_bounded_dedup_keeps_one_row_per_key_within_bound(spark, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    from eventide.streaming.runner import dedup_stream

    # Events made up for the test: seq 1 repeats within the bound.
    t0 = dt.datetime(2026, 3, 2)
    rows = [(1, t0), (1, t0), (2, t0 + dt.timedelta(minutes=1))]
    spark.createDataFrame(rows, "seq bigint, t timestamp").write.parquet(str(tmp_path / "in"))
    s = spark.readStream.schema("seq bigint, t timestamp").parquet(str(tmp_path / "in"))
    out = dedup_stream(s, "seq", F.col("t"), "1 hour")
    q = (out.writeStream.format("parquet").option("path", str(tmp_path / "out"))
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    assert sorted(r.seq for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [1, 2]


def test_reconciliation_stream_matches_waiting_buffer_per_batch(spark, tmp_path):
    import random

    rnd = random.Random(7)
    # Order events and receipts made up for the test, over a few transaction ids.
    orders_rows, receipt_rows, seq = [], [], 0
    segments = []
    for segment in range(3):
        o, r = [], []
        for _ in range(rnd.randint(5, 15)):
            seq += 1
            tx = rnd.choice(["a", "b", "c", "d"])
            ts = rnd.randint(0, 50) + 100 * segment
            if rnd.random() < 0.5:
                o.append((seq, seq, "pay", tx, ts))
            else:
                r.append((seq, tx, rnd.choice(["card", "wallet"]), ts))
        segments.append((o, r))
    root = str(tmp_path / "logs")
    got = None
    for o, r in segments:
        spark.createDataFrame(o or [], "seq bigint, order_id bigint, event_type string, tx_id string, ts bigint") \
            .write.mode("append").parquet(f"{root}/order_log.parquet")
        spark.createDataFrame(r or [], "seq bigint, tx_id string, pay_channel string, ts bigint") \
            .write.mode("append").parquet(f"{root}/receipt_log.parquet")
        got = streams.payment_reconciliation_stream(spark, root).collect()
    # Brute force: one micro-batch per segment; the waiting row of a
    # transaction id comes before the new rows, which go by (ts, side, seq).
    waiting, want = {}, set()
    for o, r in segments:
        rows = sorted([(t, 0, s, tx) for s, _, _, tx, t in o] + [(t, 1, s, tx) for s, tx, _, t in r])
        for tx in sorted({x[3] for x in rows}):
            pend = waiting.get(tx)
            for t, side, s, _ in [x for x in rows if x[3] == tx]:
                if pend is None or pend[0] == side:
                    pend = (side, s)
                else:
                    want.add((tx, pend[1], s) if pend[0] == 0 else (tx, s, pend[1]))
                    pend = None
            waiting[tx] = pend
    assert {(x.tx_id, x.order_seq, x.receipt_seq) for x in got} == want


def test_damaged_state_is_an_error_and_missing_state_is_empty(spark, tmp_path):
    from eventide.streaming.runner import read_batches, write_batch

    path, schema = str(tmp_path / "state"), "a bigint"
    assert read_batches(spark, path, schema).count() == 0
    write_batch(spark.range(10).toDF("a").coalesce(1), path, 0)
    assert read_batches(spark, path, schema).count() == 10
    # Deliberately corrupted: the file keeps its name and loses its content.
    for part in (tmp_path / "state").rglob("*"):
        if part.is_file():
            part.write_bytes(b"damaged") if part.suffix == ".parquet" else part.unlink()
    with pytest.raises(Exception):
        read_batches(spark, path, schema).count()


def test_folder_of_segments_under_a_file_uri(spark, root_odd, tmp_path):
    spark.read.parquet(os.path.join(root_odd, "user_behavior.parquet")).repartition(3).write.parquet(str(tmp_path / "user_behavior.parquet"))
    plain = streams.unique_visitor_stream(spark, str(tmp_path)).first().uv
    assert plain > 0 and streams.unique_visitor_stream(spark, f"file:{tmp_path}").first().uv == plain


def test_replaying_readings_leaves_the_running_sums(spark, root_odd, tmp_path):
    from eventide.plans.sensors import add_to_sum_store
    from eventide.sources.sensors import readings

    r, path = readings(spark, root_odd), str(tmp_path / "sums")
    cut = r.approxQuantile("seq", [0.5], 0.0)[0]
    whole = sorted(map(tuple, add_to_sum_store(r, str(tmp_path / "whole")).collect()))
    add_to_sum_store(r.where(r.seq <= cut), path)
    assert sorted(map(tuple, add_to_sum_store(r, path).collect())) == whole
    assert sorted(map(tuple, add_to_sum_store(r.where(r.seq > cut), path).collect())) == whole
