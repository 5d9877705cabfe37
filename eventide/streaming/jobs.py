"""Continuous jobs.

Jobs whose result does not depend on arrival order use Spark's own streaming
aggregation, deduplication and state (update mode into keyed tables, or the
exactly-once file sink).  Jobs that drop late rows first take in their log
with the watermark that each row met on arrival (``landing.py``), and then work
by key in Spark's keyed state.  Batches are assumed to follow arrival order, as
the segments of a log do.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventide.functions.text import tokens
from eventide.functions.time import local_day, next_local_midnight_seconds
from eventide.operators.ordered import join_on
from eventide.operators.ranking import top_n_per_group
from eventide.plans.logins import failure_pairs
from eventide.plans.sensors import topic_window_sums
from eventide.sources.sensors import classify_lines, decode_messages
from eventide.sources.sinks import read_keyed_table, to_messages, upsert_table
from eventide.streaming.keyed import InTimeOrder, named, process_by_key, saved_state
from eventide.streaming.landing import highest_time, landed_stream
from eventide.streaming.runner import (dedup_stream, keyed_state_store, persisted, read_batches, run_available,
                                       stream_dir, stream_table, write_batch)


def _keyed_result(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return read_keyed_table(spark, path)
    except FileNotFoundError:
        return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- order-free aggregates

def word_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running word counts in update mode, upserted into a keyed table."""
    base = stream_dir(spark, "word_count_stream", root)
    lines = stream_table(spark, root, "word_lines")
    counts = (lines.select(F.explode(tokens(F.col("line"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    run_available(counts, f"{base}/checkpoint", output_mode="update",
                  batch=lambda b, _: upsert_table(b, f"{base}/result", ["word"]))
    return _keyed_result(spark, f"{base}/result", "word string, n bigint")


def channel_counts_stream(spark: SparkSession, root: str, dedup_within: str | None = None) -> DataFrame:
    """Running marketing counts per channel and action (one per seq).
    ``dedup_within`` bounds the deduplication state (see ``dedup_stream``)."""
    base = stream_dir(spark, "channel_counts_stream", root)
    ev = dedup_stream(stream_table(spark, root, "marketing_log"), "seq", F.timestamp_millis("ts"), dedup_within)
    counts = ev.groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("n"))
    run_available(counts, f"{base}/checkpoint", output_mode="update",
                  batch=lambda b, _: upsert_table(b, f"{base}/result", ["channel", "behavior"]))
    return _keyed_result(spark, f"{base}/result", "channel string, behavior string, n bigint")


def unique_visitor_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running exact count of distinct viewing users: the set of seen users
    lives in the checkpointed deduplication state."""
    base = stream_dir(spark, "unique_visitor_stream", root)
    views = stream_table(spark, root, "user_behavior").where(F.lower("behavior") == "pv")
    uv = views.select("user_id").dropDuplicates(["user_id"]).groupBy().agg(F.count(F.lit(1)).alias("uv"))
    run_available(uv, f"{base}/checkpoint", output_mode="update",
                  batch=lambda b, _: upsert_table(b.withColumn("k", F.lit(0)), f"{base}/result", ["k"]))
    res = _keyed_result(spark, f"{base}/result", "uv bigint, k int").select("uv")
    return res if res.head(1) else spark.createDataFrame([(0,)], "uv bigint")


def sensor_quarantine_stream(spark: SparkSession, root: str) -> DataFrame:
    """Parse the raw sensor feed continuously: typed readings to one table,
    malformed lines to a quarantine table, one row per seq."""
    base = stream_dir(spark, "sensor_quarantine_stream", root)
    c = dedup_stream(classify_lines(stream_table(spark, root, "sensor_lines")), "seq")

    def batch(b: DataFrame, bid: int) -> None:
        b = b.persist()
        write_batch(b.where("valid").select("seq", "id", "ts", "vc"), f"{base}/readings", bid)
        write_batch(b.where("NOT valid").select("seq", "line"), f"{base}/quarantine", bid)
        b.unpersist()

    run_available(c, f"{base}/checkpoint", batch=batch)
    return read_batches(spark, f"{base}/readings", "seq bigint, id string, ts bigint, vc int")


def topic_filter_relay(spark: SparkSession, root: str) -> DataFrame:
    """Relay ``sensor_1`` messages to an output topic (exactly-once file sink)."""
    base = stream_dir(spark, "topic_filter_relay", root)
    m = decode_messages(stream_table(spark, root, "sensor_messages"))
    kept = m.where(F.col("valid") & (F.col("id") == "sensor_1")).dropDuplicates(["msg_partition", "msg_offset"])
    run_available(to_messages(kept, ["id", "ts", "vc"]), f"{base}/checkpoint", sink=f"{base}/topic")
    return read_batches(spark, f"{base}/topic", "value string")


def topic_count_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages of the sensor topic counted per id; a restart goes on from the
    saved offsets and counts."""
    base = stream_dir(spark, "topic_count_by_id", root)
    m = decode_messages(stream_table(spark, root, "sensor_messages")).where("valid")
    counts = m.dropDuplicates(["msg_partition", "msg_offset"]).groupBy("id").agg(F.count(F.lit(1)).alias("cnt"))
    run_available(counts, f"{base}/checkpoint", output_mode="update",
                  batch=lambda b, _: upsert_table(b, f"{base}/result", ["id"]))
    return _keyed_result(spark, f"{base}/result", "id string, cnt bigint")


# ---------------------------------------------------------------- match-once pairing

_MATCH = "tx_id string, order_seq bigint, receipt_seq bigint, order_id bigint, pay_channel string"


class WaitingBuffer(StatefulProcessor):
    """Per transaction one row waits.  A row of the other side takes it, a row of the same
    side replaces it.  New rows go by time, orders before receipts."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.waiting = handle.getValueState("waiting", "side int, seq long, order_id long, pay_channel string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        waiting, out = tuple(self.waiting.get()) if self.waiting.exists() else None, []
        for row in sorted(rows, key=lambda r: (r.ts, r.side, r.seq)):
            row = row.side, row.seq, row.order_id, row.pay_channel
            if waiting is None or waiting[0] == row[0]:
                waiting = row
                continue
            order, receipt = sorted([waiting, row], key=lambda r: r[0])
            out.append((key[0], order[1], receipt[1], order[2], receipt[3]))
            waiting = None
        if waiting is None:
            self.waiting.clear()
        else:
            self.waiting.update(waiting)
        yield from named(out, ["tx_id", "order_seq", "receipt_seq", "order_id", "pay_channel"])

    def close(self) -> None:
        pass


def payment_reconciliation_stream(spark: SparkSession, root: str) -> DataFrame:
    """Match order events and receipts by transaction id as either arrives, however long
    the other takes; see :class:`WaitingBuffer`."""
    base = stream_dir(spark, "payment_reconciliation_stream", root)
    orders = stream_table(spark, root, "order_log").where("tx_id <> ''").select(
        "tx_id", F.lit(0).alias("side"), "seq", "ts", "order_id", F.lit(None).cast("string").alias("pay_channel"))
    receipts = stream_table(spark, root, "receipt_log").select(
        "tx_id", F.lit(1).alias("side"), "seq", "ts", F.lit(None).cast("bigint").alias("order_id"), "pay_channel")
    rows = orders.union(receipts).dropDuplicates(["side", "seq"])
    with keyed_state_store(spark):
        run_available(process_by_key(rows, ["tx_id"], WaitingBuffer(), _MATCH), f"{base}/checkpoint", sink=f"{base}/matches")
    return read_batches(spark, f"{base}/matches", _MATCH)


# ---------------------------------------------------------------- arrival-watermark jobs

def hot_items_sliding_stream(spark: SparkSession, root: str, size_s: int = 3600, slide_s: int = 600,
                             n: int = 3, delay_s: int = 5) -> DataFrame:
    """Sliding top-3 hot items as a continuous job: windows are written when
    the watermark closes them (and the rest at the end of input), upserted by
    ``(w_end, rk)``.

    The watermark that a view met decides which windows it counts in: those from the first
    that was open until the last that holds it.  Each batch therefore keeps counts per item
    and such span of windows, not views, and a window that closes adds up its counts."""
    job = "hot_items_sliding_stream"
    base = stream_dir(spark, job, root)
    counts_path, result = f"{base}/counts", f"{base}/result"
    closed_by = lambda high: None if high is None else (high - delay_s) // slide_s * slide_s

    def top(after: int | None, upto: int | None) -> DataFrame:
        """The best items of windows ending in ``(after, upto]``."""
        counts = read_batches(spark, counts_path, "first bigint, last bigint, item_id bigint, n bigint, day bigint")
        first, last = F.col("first"), F.col("last")
        if after is not None:  # days are folders, so their bounds leave the others unread
            counts = counts.where((F.col("day") >= after // 86400) & (last > after))
            first = F.greatest(first, F.lit(after + slide_s))
        if upto is not None:
            counts = counts.where((F.col("day") <= (upto + size_s) // 86400) & (F.col("first") <= upto))
            last = F.least(last, F.lit(upto))
        # Counts move to their item before they are repeated for each window, to more tasks the more there are.
        parts = max(spark.sparkContext.defaultParallelism, counts.count() >> 18)
        ends = F.explode(F.sequence(first, last, F.lit(slide_s).cast("long"))).alias("e")
        summed = counts.repartition(parts, "item_id").select("item_id", "n", ends).groupBy("item_id", "e").agg(F.sum("n").alias("item_count"))
        best = top_n_per_group(summed, ["e"], [F.desc("item_count"), F.asc("item_id")], n)
        return best.select(F.timestamp_seconds("e").alias("w_end"), F.col("rk").cast("int").alias("rk"), "item_id", "item_count")

    def batch(b: DataFrame, bid: int) -> None:
        slide, bound = F.col("ts") - F.pmod("ts", F.lit(slide_s)), F.col("W") - delay_s
        first = F.greatest(slide, bound - F.pmod(bound, F.lit(slide_s))) + slide_s
        met = b.where(F.col("behavior") == "pv").select("item_id", first.alias("first"), (slide + size_s).alias("last"))
        counted = met.where("first <= last").groupBy("first", "last", "item_id").agg(F.count("*").alias("n"))
        write_batch(counted.withColumn("day", F.floor(F.col("last") / 86400)), counts_path, bid, partition_by="day")
        # The first row met the highest time of earlier batches, the last leaves that of the next.
        before, after = b.agg(F.min_by("W", "seq"), F.greatest(F.max("W"), F.max("ts"))).first()
        if after is not None and closed_by(before) != closed_by(after):
            upsert_table(top(closed_by(before), closed_by(after)), result, ["w_end", "rk"])

    views = landed_stream(spark, root, job, "user_behavior", "item_id", "behavior")
    run_available(views, f"{base}/checkpoint", batch=batch)
    upsert_table(top(closed_by(highest_time(spark, root, job)), None), result, ["w_end", "rk"])
    return read_keyed_table(spark, result)


def sensor_topic_window_sums(spark: SparkSession, root: str) -> DataFrame:
    """Per-sensor 5 s sums from the topic read as a stream.

    Partitions of a topic may progress unevenly, so a message can arrive after others
    that were appended later.  Messages are therefore landed as they come, and late
    ones are told by append time over all that has landed."""
    base = stream_dir(spark, "sensor_topic_window_messages", root)
    m = decode_messages(stream_table(spark, root, "sensor_messages")).where("valid")
    m = m.select("msg_partition", "msg_offset", "msg_time", "id", "ts", "vc").dropDuplicates(
        ["msg_partition", "msg_offset"])
    run_available(m, f"{base}/checkpoint", batch=lambda b, bid: write_batch(b, f"{base}/messages", bid))
    return topic_window_sums(read_batches(
        spark, f"{base}/messages", "msg_partition int, msg_offset bigint, msg_time timestamp, id string, ts bigint, vc int"))


class FailurePairs(InTimeOrder):
    """Two failures of a user in a row, at most ``within`` seconds apart."""

    row, memory, start = "ts long, seq long, failed boolean", "ts long, seq long, failed boolean", (0, 0, False)
    columns = ["user_id", "first_seq", "second_seq", "first_ts", "second_ts"]

    def __init__(self, delay: int, within: int):
        super().__init__(delay)
        self.within = within

    def step(self, key, memory, rows):
        pairs = zip([memory, *rows], rows)
        return rows[-1], [(key, a[1], b[1], a[0], b[0]) for a, b in pairs if a[2] and b[2] and b[0] - a[0] <= self.within]


def login_alert_stream(spark: SparkSession, root: str, within_s: int = 2, delay_s: int = 5) -> DataFrame:
    """Two failures within 2 s, continuously: attempts more than 5 s behind the watermark
    are dropped, and an alert is written once no later attempt can come between its two
    failures.  Alerts on attempts that still wait at the end of the input are added."""
    job, schema = "login_alert_stream", "user_id bigint, first_seq bigint, second_seq bigint, first_ts bigint, second_ts bigint"
    base, watch = stream_dir(spark, job, root), FailurePairs(delay_s, within_s)
    kept = landed_stream(spark, root, job, "login_log", "user_id", "event_type").where(
        F.col("event_type").isin("fail", "success") & (F.col("W").isNull() | (F.col("ts") >= F.col("W") - delay_s)))
    alerts = process_by_key(kept.withColumn("failed", F.col("event_type") == "fail"), ["user_id"], watch, schema)
    with keyed_state_store(spark):
        run_available(alerts, f"{base}/checkpoint", sink=f"{base}/alerts")
    # Attempts that wait, after the last one taken of their user: every pair ends in a waiting one.
    waiting, last = (saved_state(spark, f"{base}/checkpoint", name).select("user_id", "state.*") for name in ("waiting", "memory"))
    attempts = waiting.unionByName(last).withColumn("event_type", F.when(F.col("failed"), "fail").otherwise("success"))
    return read_batches(spark, f"{base}/alerts", schema).unionByName(failure_pairs(attempts, within_s))


def ad_blacklist_stream(spark: SparkSession, root: str, limit: int = 100, delay_s: int = 20) -> DataFrame:
    """Per-day click counting with one warning at ``limit``: a click is
    dropped once its local day has closed under the watermark, and the
    counts of closed days are cleared.  Warnings also go to their own
    output."""
    job, schema = "ad_blacklist_stream", "user_id bigint, ad_id bigint, day date, n bigint, route string"
    base, keys = stream_dir(spark, job, root), ["user_id", "ad_id", "window"]
    clicks = landed_stream(spark, root, job, "ad_click_log", "user_id", "ad_id").withColumn(
        "time", F.timestamp_seconds("ts")).withWatermark("time", f"{delay_s} seconds")
    kept = clicks.where(F.col("W").isNull() | (F.col("W") - delay_s < next_local_midnight_seconds(F.col("ts"))))
    # Days at UTC+8 begin at 16:00 UTC.  As windows, they leave the state once the watermark has passed their end.
    counts = kept.groupBy("user_id", "ad_id", F.window("time", "1 day", startTime="16 hours").alias("window")).agg(F.count("*").alias("count"))

    def batch(b: DataFrame, bid: int) -> None:
        """Write the clicks that are new since the counts of the batch before."""
        if b.isEmpty():
            return
        numbered = b.withColumn("before", F.lit(0))
        if bid:
            earlier = saved_state(spark, f"{base}/checkpoint", "count", bid - 1)
            numbered = join_on(b, earlier.withColumnRenamed("state", "before"), keys)
        upto, after = F.least("count", F.lit(limit)), F.coalesce("before", F.lit(0)).cast("long")
        rows = numbered.where(after < upto).select(
            "user_id", "ad_id", local_day(F.unix_seconds("window.start")).alias("day"), F.explode(F.sequence(after + 1, upto)).alias("n"))
        write_batch(rows.where(F.col("n") < limit).withColumn("route", F.lit("pass")), f"{base}/passes", bid)
        write_batch(rows.where(F.col("n") == limit).withColumn("route", F.lit("warn")), f"{base}/warnings", bid)

    with keyed_state_store(spark):
        run_available(counts, f"{base}/checkpoint", output_mode="update", batch=persisted(batch))
    return read_batches(spark, f"{base}/passes", schema).unionByName(read_batches(spark, f"{base}/warnings", schema))


class OrderWatch(StatefulProcessor):
    """A lone create or pay waits, with a timer at its time + ``wait``.  Its counterpart
    deletes the timer and decides ``paid`` or ``paid_late``, or both timeouts when they are
    further apart; a timer that comes first reports ``timed_out`` or ``pay_without_create``.
    An order whose time is over by the end of its batch needs no timer."""

    alone = {"create": "timed_out", "pay": "pay_without_create"}

    def __init__(self, pay_within: int, wait: int, delay: int):
        self.pay_within, self.wait, self.delay = pay_within, wait, delay

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle, self.pending = handle, handle.getValueState("pending", "side string, ts long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        saved = pending = tuple(self.pending.get()) if self.pending.exists() else None
        out = []
        for row in sorted(rows, key=lambda r: r.seq):
            side, ts = "create" if row.event_type == "create" else "pay", row.ts
            if pending and row.W is not None and pending[1] + self.wait <= row.W - self.delay:
                out.append(self.alone[pending[0]])
                pending = None
            if pending is None or pending[0] == side:
                pending = (side, ts if pending is None else min(ts, pending[1]))
                continue
            gap = ts - pending[1] if side == "pay" else pending[1] - ts
            out += ["timed_out", "pay_without_create"] if abs(gap) > self.wait else ["paid" if gap <= self.pay_within else "paid_late"]
            pending = None
        if pending and pending[1] + self.wait <= row.high - self.delay:  # no later row comes in time
            out.append(self.alone[pending[0]])
            pending = None
        if pending != saved:
            if saved:
                self.handle.deleteTimer(self._due(saved))
                self.pending.clear()
            if pending:
                self.handle.registerTimer(self._due(pending))
                self.pending.update(pending)
        yield from named([(key[0], status) for status in out], ["order_id", "status"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        side, _ = self.pending.get()
        self.pending.clear()
        yield from named([(key[0], self.alone[side])], ["order_id", "status"])

    def _due(self, pending: tuple) -> int:
        return (pending[1] + self.wait + self.delay) * 1000

    def close(self) -> None:
        pass


def _watched_orders(spark: SparkSession, root: str, job: str, watch: StatefulProcessor) -> DataFrame:
    base, schema = stream_dir(spark, job, root), "order_id bigint, status string"
    orders = landed_stream(spark, root, job, "order_log", "order_id", "event_type")
    with keyed_state_store(spark):
        run_available(process_by_key(orders, ["order_id"], watch, schema, F.timestamp_seconds("ts")), f"{base}/checkpoint", sink=f"{base}/decisions")
    waiting = saved_state(spark, f"{base}/checkpoint", "pending")
    ended = waiting.select("order_id", F.when(F.col("state.side") == "create", "timed_out").otherwise("pay_without_create").alias("status"))
    return read_batches(spark, f"{base}/decisions", schema).unionByName(ended)


def order_timeout_stream(spark: SparkSession, root: str, pay_within: int = 900, wait: int = 1200, delay: int = 20) -> DataFrame:
    """Continuous order watch in event time (see :class:`OrderWatch`).  Orders that still
    wait at the end of the input are reported too, but stay open for the next run."""
    return _watched_orders(spark, root, "order_timeout_stream", OrderWatch(pay_within, wait, delay))


def keyed_process_function(spark: SparkSession, root: str, watch: StatefulProcessor | None = None) -> DataFrame:
    """A user's keyed function over the order log, with state of its own and timers that it
    sets and deletes: ``watch``, by default an :class:`OrderWatch`, returns ``order_id,
    status`` and keeps the side that waits as ``pending``."""
    return _watched_orders(spark, root, "keyed_process_function", watch or OrderWatch(900, 1200, 20))
