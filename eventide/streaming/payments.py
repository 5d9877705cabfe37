"""Continuous joins of payments with provider receipts, both read as live streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventide.plans.orders import PAIR, pairs_in_interval, pairs_in_window, payment_sides
from eventide.streaming.runner import read_batches, run_available, stream_dir, stream_table

_TYPES = ", ".join(f"{c} {'string' if c == 'tx_id' else 'bigint'}" for c in PAIR)


def _joined(spark: SparkSession, root: str, job: str, pair: Callable[[DataFrame, DataFrame], DataFrame],
            schema: str, late: str | None) -> DataFrame:
    """Run ``pair`` over both streams into an exactly-once file sink.

    Spark's join state keeps each side until its counterparts have come.  Without
    ``late`` that is forever, so no pair is lost however far apart the two rows arrive.
    With ``late`` (for example ``"2 hours"``) rows are forgotten once the watermark is that
    far past them, which bounds the state; rows that come later still are dropped."""
    base = stream_dir(spark, job, root)
    pays, receipts = payment_sides(stream_table(spark, root, "order_log"), stream_table(spark, root, "receipt_log"))
    if late is None:
        pays, receipts = pays.dropDuplicates(["order_seq"]), receipts.dropDuplicates(["receipt_seq"])
    else:
        pays = pays.withWatermark("pay_time", late).dropDuplicatesWithinWatermark(["order_seq"])
        receipts = receipts.withWatermark("receipt_time", late).dropDuplicatesWithinWatermark(["receipt_seq"])
    run_available(pair(pays, receipts), f"{base}/checkpoint", sink=f"{base}/pairs")
    return read_batches(spark, f"{base}/pairs", schema)


def payment_receipt_window_join_stream(spark: SparkSession, root: str, late: str | None = None) -> DataFrame:
    """Payments and receipts of the same transaction in the same 5 s window, paired as
    they arrive; each pair is written once, also across restarts."""
    return _joined(spark, root, "payment_receipt_window_join_stream", pairs_in_window, f"{_TYPES}, w_start timestamp", late)


def payment_receipt_interval_join_stream(spark: SparkSession, root: str, late: str | None = None) -> DataFrame:
    """Each payment with the receipts of its transaction from 2 s before to 3 s after it,
    paired as they arrive; each pair is written once, also across restarts."""
    return _joined(spark, root, "payment_receipt_interval_join_stream", pairs_in_interval, _TYPES, late)
