"""Two live streams joined: bounds, order of arrival, restarts and bounded state."""

import itertools

import pytest

from eventide.plans.events_sql import PAYMENT_RECEIPT_INTERVAL_JOIN_SQL, PAYMENT_RECEIPT_WINDOW_JOIN_SQL
from eventide.streaming.payments import payment_receipt_interval_join_stream, payment_receipt_window_join_stream
from tests.reference_check import compare

ORDERS = "seq bigint, order_id bigint, event_type string, tx_id string, ts bigint"
RECEIPTS = "seq bigint, tx_id string, pay_channel string, ts bigint"
T0 = 1_772_409_600
# Logs made up for the test: receipts on, just inside and just outside both bounds.
PAYS = [(i, 10 + i, "pay", f"t{i}", T0 + 100 * i) for i in range(6)] + [
    (6, 16, "create", "t1", T0 + 100), (7, 17, "pay", "", T0), (8, 18, "pay", None, T0), (9, 19, "pay", "T1", T0 + 100)]
GOT = [(100 + 10 * i + k, f"t{i}", "card", T0 + 100 * i + gap) for i in range(6) for k, gap in enumerate((-3, -2, 0, 3, 4))]


def land(spark, root, name, schema, rows):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")


def pairs(df):
    rows = [(r.order_seq, r.receipt_seq) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("order", [("orders", "receipts"), ("receipts", "orders"), ("half", "half")])
def test_pairs_do_not_depend_on_arrival(spark, tmp_path, order):
    root = str(tmp_path)
    first = {"orders": (PAYS, []), "receipts": ([], GOT), "half": (PAYS[::2], GOT[1::2])}[order[0]]
    rest = {"orders": (PAYS, []), "receipts": ([], GOT), "half": (PAYS[1::2], GOT[::2])}[order[1]]
    interval = {(p[0], g[0]) for p, g in itertools.product(PAYS, GOT)
                if p[2] == "pay" and p[3] == g[1] and -2 <= g[3] - p[4] <= 3}
    window = {(p[0], g[0]) for p, g in itertools.product(PAYS, GOT) if p[2] == "pay" and p[3] == g[1] and g[3] // 5 == p[4] // 5}
    for orders, receipts in (first, rest, (PAYS[:3], GOT[:3])):  # the last are copies delivered again
        land(spark, root, "order_log", ORDERS, orders)
        land(spark, root, "receipt_log", RECEIPTS, receipts)
        in_interval = pairs(payment_receipt_interval_join_stream(spark, root))
        in_window = pairs(payment_receipt_window_join_stream(spark, root))
    assert in_interval == interval and in_window == window


def test_streams_equal_the_tables(spark, root_odd):
    assert compare(payment_receipt_interval_join_stream(spark, root_odd), PAYMENT_RECEIPT_INTERVAL_JOIN_SQL, root_odd) is None
    assert compare(payment_receipt_window_join_stream(spark, root_odd), PAYMENT_RECEIPT_WINDOW_JOIN_SQL, root_odd) is None


def test_bounded_state_forgets_old_payments(spark, tmp_path):
    root = str(tmp_path)
    for orders, receipts in ((PAYS[:1], []), ([(50, 1, "pay", "far", T0 + 90_000)], [(60, "far", "card", T0 + 90_000)]),
                             ([], [GOT[2], (61, "far", "card", T0 + 90_001)])):
        land(spark, root, "order_log", ORDERS, orders)
        land(spark, root, "receipt_log", RECEIPTS, receipts)
        got = pairs(payment_receipt_interval_join_stream(spark, root, late="1 hour"))
    assert got == {(50, 60), (50, 61)}
