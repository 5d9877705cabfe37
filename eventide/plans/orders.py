"""Order and payment jobs: order timeouts, payment reconciliation and joins
of payments with provider receipts.

``order_log`` has ``create`` and ``pay`` events (``tx_id`` set on payments);
``receipt_log`` has the provider's receipts.  Times are epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import local_day
from eventide.operators.joins import interval_join, match_once, window_join
from eventide.session import table_path
from eventide.sources.sinks import write_table
from eventide.sources.tables import read_events, read_table


def classify_orders(events: DataFrame, pay_within: int = 900, wait: int = 1200) -> DataFrame:
    """Per order: ``paid`` (pay - create <= pay_within, a negative gap
    counts), ``paid_late`` (<= wait); further apart both ``timed_out`` and
    ``pay_without_create``; a lone create ``timed_out``; a lone pay
    ``pay_without_create``."""
    per = events.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("ts"))).alias("c"),
        F.min(F.when(F.col("event_type") != "create", F.col("ts"))).alias("p"))
    gap = F.col("p") - F.col("c")
    status = (F.when(F.col("c").isNotNull() & F.col("p").isNotNull() & (F.abs(gap) <= wait),
                     F.array(F.when(gap <= pay_within, "paid").otherwise("paid_late")))
              .when(F.col("c").isNotNull() & F.col("p").isNotNull(),
                    F.array(F.lit("timed_out"), F.lit("pay_without_create")))
              .when(F.col("c").isNotNull(), F.array(F.lit("timed_out")))
              .otherwise(F.array(F.lit("pay_without_create"))))
    return per.select("order_id", F.explode(status).alias("status"))


def order_timeout_watch(spark: SparkSession, root: str) -> DataFrame:
    """Classify each order as paid, paid late, timed out or paid without a
    create (15 min to pay, 20 min to wait)."""
    events = read_events(spark, root, "order_log", ["order_id", "event_type", "ts"])
    return classify_orders(events)


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Pair order events carrying a transaction id with receipts of the same
    id, whichever side comes first; unmatched rows give nothing."""
    orders = read_events(spark, root, "order_log", ["order_id", "tx_id", "ts"]).where("tx_id <> ''")
    receipts = read_events(spark, root, "receipt_log", ["tx_id", "pay_channel", "ts"])
    m = match_once(orders.select("tx_id", "seq", "ts", "order_id"), receipts.select("tx_id", "seq", "ts", "pay_channel"), "tx_id", ["ts", "seq"])
    return m.select(F.col("l_tx_id").alias("tx_id"), F.col("l_order_id").alias("order_id"),
                    F.col("l_seq").alias("order_seq"), F.col("l_ts").alias("order_ts"),
                    F.col("r_seq").alias("receipt_seq"), F.col("r_ts").alias("receipt_ts"),
                    F.col("r_pay_channel").alias("pay_channel"))


def daily_settlement_report(spark: SparkSession, root: str) -> DataFrame:
    """Transactions per UTC+8 day and settlement status: ``settled`` (payment
    and receipt), ``no_receipt`` or ``no_payment``.  The day is that of the
    first payment, else of the first receipt.  Every unsettled transaction goes
    to the table ``settlement_followup``."""
    pays = read_table(spark, root, "order_log", ["event_type", "tx_id", "ts"]).where("event_type = 'pay'")
    receipts = read_table(spark, root, "receipt_log", ["tx_id", "ts"])
    none = F.lit(None).cast("long")
    sides = (pays.select("tx_id", F.col("ts").alias("paid"), none.alias("received"))
             .unionByName(receipts.select("tx_id", none.alias("paid"), F.col("ts").alias("received"))))
    # Smallest times only, so copies of a row change nothing.
    per_tx = sides.where(F.col("tx_id") != "").groupBy("tx_id").agg(
        F.min("paid").alias("paid"), F.min("received").alias("received"))
    status = (F.when(F.col("received").isNull(), "no_receipt").when(F.col("paid").isNull(), "no_payment")
              .otherwise("settled"))
    report = per_tx.select("tx_id", local_day(F.coalesce("paid", "received")).alias("day"), status.alias("status"))
    write_table(report.where("status <> 'settled'"), table_path(spark, "settlement_followup", root))
    return report.groupBy("day", "status").agg(F.count(F.lit(1)).alias("n"))


PAIR = ["tx_id", "order_id", "order_seq", "receipt_seq", "pay_ts", "receipt_ts"]


def payment_sides(orders: DataFrame, receipts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Payments and receipts (tables or streams) ready to be joined on ``tx_id``, with
    their times as ``pay_time`` and ``receipt_time``."""
    pays = orders.where("event_type = 'pay' AND tx_id <> ''").select(
        "tx_id", "order_id", F.col("seq").alias("order_seq"), F.col("ts").alias("pay_ts"),
        F.timestamp_seconds("ts").alias("pay_time"))
    return pays, receipts.select("tx_id", F.col("seq").alias("receipt_seq"), F.col("ts").alias("receipt_ts"),
                                 F.timestamp_seconds("ts").alias("receipt_time"))


def pairs_in_window(pays: DataFrame, receipts: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Pairs of a transaction that fall in the same window."""
    return window_join(pays, receipts, ["tx_id"], "pay_time", "receipt_time", size).select(*PAIR, "w_start")


def pairs_in_interval(pays: DataFrame, receipts: DataFrame, lower: int = -2, upper: int = 3) -> DataFrame:
    """Pairs whose receipt comes from ``lower`` to ``upper`` seconds after the payment (inclusive)."""
    seconds = lambda n: F.make_dt_interval(secs=F.lit(n))
    return interval_join(pays, receipts, ["tx_id"], pays["pay_time"], receipts["receipt_time"],
                         seconds(lower), seconds(upper)).select(*PAIR)


def _payment_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return payment_sides(read_events(spark, root, "order_log", ["order_id", "event_type", "tx_id", "ts"]),
                         read_events(spark, root, "receipt_log", ["tx_id", "ts"]))


def payment_receipt_window_join(spark: SparkSession, root: str) -> DataFrame:
    """Payments and receipts of the same transaction in the same 5 s window."""
    return pairs_in_window(*_payment_tables(spark, root))


def payment_receipt_interval_join(spark: SparkSession, root: str) -> DataFrame:
    """Each payment with the receipts of its transaction from 2 s before to 3 s after it."""
    return pairs_in_interval(*_payment_tables(spark, root))


def connect_orders_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Order events and receipts in one tagged table; each side stays
    addressable through ``side``."""
    orders = read_events(spark, root, "order_log", ["order_id", "event_type", "tx_id", "ts"])
    receipts = read_events(spark, root, "receipt_log", ["tx_id", "pay_channel", "ts"])
    o = orders.select(F.lit("order").alias("side"), "seq", "tx_id", "ts", "order_id", "event_type",
                      F.lit(None).cast("string").alias("pay_channel"))
    r = receipts.select(F.lit("receipt").alias("side"), "seq", "tx_id", "ts",
                        F.lit(None).cast("bigint").alias("order_id"), F.lit(None).cast("string").alias("event_type"),
                        "pay_channel")
    return o.unionByName(r)


def unmatched_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Receipts naming no payment: their ``tx_id`` (exact) appears on no
    order event.  Output ``seq, tx_id, pay_channel, ts``, one per receipt."""
    receipts = read_events(spark, root, "receipt_log", ["tx_id", "pay_channel", "ts"])
    known = read_table(spark, root, "order_log", ["tx_id"]).where(
        F.col("tx_id").isNotNull() & (F.col("tx_id") != "")).distinct()
    return receipts.join(known, "tx_id", "left_anti").select("seq", "tx_id", "pay_channel", "ts")
