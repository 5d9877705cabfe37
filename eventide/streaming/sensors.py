"""Continuous jobs over the sensor feed.

``land_readings`` takes in the feed once for all of them: every batch adds its readings
to a table, each with the watermark that it met and its running counts.  What later
batches need from earlier ones is one summary row for each sensor, saved with the batch,
so a restart goes on where the last run stopped.

The other jobs read that table as a stream.  Per-sensor work runs in Spark's own keyed
state (:class:`Watch`, :class:`Changelog`, and :class:`InTimeOrder` for work that needs
readings in the order of their times).
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventide.operators.joins import as_of_lookup
from eventide.operators.ordered import prefix_aggregate
from eventide.sources.sensors import parse_records
from eventide.sources.sinks import keyed_table, read_keyed_table, upsert_table
from eventide.streaming.keyed import InTimeOrder, named, process_by_key, unfinished
from eventide.streaming.runner import (keyed_state_store, persisted, read_batches, run_available, stream_dir, stream_table,
                                       write_batch)

READING = "seq bigint, id string, ts bigint, vc int, W bigint, n_all bigint, n_id bigint"
SUMMARY = "id string, n bigint, last_seq bigint, max_ts bigint"
WINDOW_MS = 5000


def land_readings(spark: SparkSession, root: str) -> DataFrame:
    """Take in new lines of the sensor feed; returns all readings so far.

    ``W`` is the largest ``ts`` of the readings that arrived before, ``n_all`` and ``n_id``
    count the readings up to and including this one.  Segments must arrive in the order of
    ``seq``: a line whose ``seq`` is not beyond those of earlier batches is a copy."""
    base = stream_dir(spark, "sensor_readings", root)
    lines, _ = parse_records(stream_table(spark, root, "sensor_lines"))

    def batch(b: DataFrame, bid: int) -> None:
        before = (read_batches(spark, f"{base}/summary/batch_id={bid - 1}", SUMMARY) if bid
                  else spark.createDataFrame([], SUMMARY))
        last, high, n = before.agg(F.max("last_seq"), F.max("max_ts"), F.sum("n")).first()
        new = b.distinct() if last is None else b.where(F.col("seq") > last).distinct()
        new = new.withColumn("one", F.lit(1)).persist()
        met = prefix_aggregate(new, [], "seq", [("W", "max", "ts"), ("n_all", "count", "one")], inclusive=False, min_buckets=1)
        met = prefix_aggregate(met, "id", "seq", [("n_id", "count", "one")], min_buckets=1)
        met = met.join(before.select("id", "n"), "id", "left")
        write_batch(met.select("seq", "id", "ts", "vc", F.greatest("W", F.lit(high).cast("long")).alias("W"),
                               (F.col("n_all") + 1 + (n or 0)).alias("n_all"),
                               (F.col("n_id") + F.coalesce("n", F.lit(0))).alias("n_id")), f"{base}/readings", bid)
        added = new.groupBy("id").agg(F.count("*").alias("n"), F.max("seq").alias("last_seq"), F.max("ts").alias("max_ts"))
        write_batch(before.union(added).groupBy("id").agg(F.sum("n").alias("n"), F.max("last_seq").alias("last_seq"),
                                                          F.max("max_ts").alias("max_ts")), f"{base}/summary", bid)
        new.unpersist()

    run_available(lines, f"{base}/checkpoint", batch=persisted(batch))
    return read_batches(spark, f"{base}/readings", READING)


def _landed_stream(spark: SparkSession, root: str) -> DataFrame:
    """New readings as a stream, after taking in what has arrived."""
    land_readings(spark, root)
    columns = [c.split()[0] for c in READING.split(", ")]
    return spark.readStream.schema(READING).parquet(f"{stream_dir(spark, 'sensor_readings', root)}/readings").select(*columns)


def running_reading_count(spark: SparkSession, root: str) -> DataFrame:
    """Global and per-sensor running counts in arrival order.  A later run counts only new
    readings, from the counts that the last one saved."""
    return land_readings(spark, root).select("seq", "id", "n_all", "n_id")


# ---------------------------------------------------------------- late readings

def late_reading_stream(spark: SparkSession, root: str, delay_ms: int = 3000, lateness_ms: int = 2000) -> DataFrame:
    """Sum levels per sensor and 5 s window, and send readings past their window's allowed
    lateness to a late output (returned); the sums are those of ``accepted_window_sums``."""
    base = stream_dir(spark, "late_reading_stream", root)
    end = F.col("ts") - F.pmod("ts", F.lit(WINDOW_MS)) + WINDOW_MS
    late = F.coalesce(end + lateness_ms <= F.col("W") - delay_ms, F.lit(False))
    judged = _landed_stream(spark, root).select("seq", "id", "ts", "vc", F.timestamp_millis(end).alias("w_end"), late.alias("late"))

    def batch(b: DataFrame, bid: int) -> None:
        write_batch(b.where("late").drop("late"), f"{base}/late", bid)
        write_batch(b.where("NOT late").groupBy("id", "w_end").agg(F.sum(F.col("vc").cast("long")).alias("vc_sum")), f"{base}/sums", bid)

    run_available(judged, f"{base}/checkpoint", batch=persisted(batch))
    return read_batches(spark, f"{base}/late", "seq bigint, id string, ts bigint, vc int, w_end timestamp")


def accepted_window_sums(spark: SparkSession, root: str) -> DataFrame:
    """The main output of ``late_reading_stream``: ``id, w_end, vc_sum``.  Each batch has
    written what it added to a window; reading adds these up."""
    late_reading_stream(spark, root)
    parts = read_batches(spark, f"{stream_dir(spark, 'late_reading_stream', root)}/sums", "id string, w_end timestamp, vc_sum bigint")
    return parts.groupBy("id", "w_end").agg(F.sum("vc_sum").alias("vc_sum"))


# ---------------------------------------------------------------- control switch

def switch_control_stream(spark: SparkSession, root: str, slot_ms: int = 3_600_000, spread: int = 32) -> DataFrame:
    """Each reading with the branch that the control switch had set at its time, both live.

    Tagged readings are kept by slots of their time.  A batch tags its new readings, and
    tags again those whose value a new control row changes: from its time to the next
    control row.  Only slots with such readings are rewritten."""
    base = stream_dir(spark, "switch_control_stream", root)
    slot = F.floor(F.col("ts") / slot_ms)
    rows = _landed_stream(spark, root).select("seq", "id", "ts", F.lit(None).cast("string").alias("value"), F.lit(True).alias("reading"))
    switches = stream_table(spark, root, "control_switch").select("seq", F.lit(None).cast("string").alias("id"), "ts", "value", F.lit(False).alias("reading"))

    def batch(b: DataFrame, bid: int) -> None:
        write_batch(b.where("NOT reading").select("seq", "ts", "value").distinct(), f"{base}/switches/set", bid)
        control = read_batches(spark, f"{base}/switches/set", "seq bigint, ts bigint, value string")
        new = b.where("reading").select("seq", "id", "ts").withColumn("slot", slot)
        first, last = b.where("NOT reading").agg(F.min("ts"), F.max("ts")).first()
        table = f"{base}/tagged"
        if keyed_table(spark, table).version:
            old = read_keyed_table(spark, table).select("seq", "id", "ts", "slot")
            changed = F.lit(False)
            if first is not None:
                until = control.where(F.col("ts") > last).agg(F.min("ts")).first()[0]
                changed = F.col("slot") >= first // slot_ms
                changed = changed if until is None else changed & (F.col("slot") <= until // slot_ms)
            filled = new.select("slot").distinct().withColumn("filled", F.lit(True))
            new = new.unionByName(old.join(filled, "slot", "left").where(F.col("filled").isNotNull() | changed).drop("filled"))
        tagged = as_of_lookup(new, control, "ts", "value", "switch", min_buckets=1)
        branch = F.when(F.col("switch") == "1", "one").when(F.col("switch") == "0", "zero").otherwise("other")
        upsert_table(tagged.select("seq", "id", "ts", "slot", branch.alias("branch")), table, ["slot"], spread=spread, batch=bid)

    run_available(rows.union(switches), f"{base}/checkpoint", batch=persisted(batch))
    return read_keyed_table(spark, f"{base}/tagged").select("seq", "id", "ts", "branch")


# ---------------------------------------------------------------- keyed state, arrival order

class Watch(StatefulProcessor):
    """For each reading: the level before it, whether it jumped, whether its level is new,
    and the highest levels so far."""

    def __init__(self, threshold: int, k: int):
        self.threshold, self.k = threshold, k

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.previous = handle.getValueState("previous", "vc int")
        self.levels = handle.getMapState("levels", "vc int", "seen boolean")
        self.top = handle.getListState("top", "vc int")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        new = sorted((r.seq, r.vc) for r in rows)
        previous = self.previous.get()[0] if self.previous.exists() else 0
        top = [vc for (vc,) in self.top.get()] if self.top.exists() else []
        seen = {vc for vc in {vc for _, vc in new} if self.levels.containsKey((vc,))}
        out = []
        for seq, vc in new:
            top = sorted([*top, vc], reverse=True)[:self.k]
            out.append((seq, key[0], vc, previous, abs(vc - previous) >= self.threshold, vc not in seen, top))
            if vc not in seen:
                seen.add(vc)
                self.levels.updateValue((vc,), (True,))
            previous = vc
        self.previous.update((previous,))
        self.top.put([(vc,) for vc in top])
        yield from named(out, ["seq", "id", "vc", "prev_vc", "jump", "first_seen", "top3"])

    def close(self) -> None:
        pass


class Changelog(StatefulProcessor):
    """Every change of a sensor's level sum: the old sum taken back, then the new one."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.total = handle.getValueState("total", "vc_sum long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        total, out = self.total.get()[0] if self.total.exists() else None, []
        for seq, vc in sorted((r.seq, r.vc) for r in rows):
            if total is not None:
                out.append((seq, key[0], False, total))
            total = (total or 0) + vc
            out.append((seq, key[0], True, total))
        self.total.update((total,))
        yield from named(out, ["seq", "id", "is_add", "vc_sum"])

    def close(self) -> None:
        pass


def sensor_watch_stream(spark: SparkSession, root: str, threshold: int = 10, k: int = 3) -> DataFrame:
    """Watch every sensor: jump alerts and first-seen levels also go to outputs of their own."""
    base, schema = stream_dir(spark, "sensor_watch_stream", root), ("seq bigint, id string, vc int, prev_vc int, jump boolean, "
                                                                    "first_seen boolean, top3 array<int>")
    watched = process_by_key(_landed_stream(spark, root), ["id"], Watch(threshold, k), schema)

    def batch(b: DataFrame, bid: int) -> None:
        write_batch(b, f"{base}/watch", bid)
        write_batch(b.where("jump").select("seq", "id", "vc", "prev_vc"), f"{base}/alerts", bid)
        write_batch(b.where("first_seen").select("seq", "id", "vc"), f"{base}/first_seen", bid)

    with keyed_state_store(spark):
        run_available(watched, f"{base}/checkpoint", batch=persisted(batch))
    return read_batches(spark, f"{base}/watch", schema)


def sensor_changelog_stream(spark: SparkSession, root: str, least: int = 20) -> DataFrame:
    """Publish every change of the sensors' sums of levels of at least ``least``."""
    base, schema = stream_dir(spark, "sensor_changelog_stream", root), "seq bigint, id string, is_add boolean, vc_sum bigint"
    log = process_by_key(_landed_stream(spark, root).where(F.col("vc") >= least), ["id"], Changelog(), schema)
    with keyed_state_store(spark):
        run_available(log, f"{base}/checkpoint", sink=f"{base}/log")
    return read_batches(spark, f"{base}/log", schema)


# ---------------------------------------------------------------- keyed state, event-time order

class LevelSums(InTimeOrder):
    """Running sums and sums of two successive levels."""

    row = "ts long, seq long, vc int"
    memory, start = "total long, previous int", (0, 0)
    columns = ["seq", "id", "ts", "sum_vc", "sum2_vc"]

    def step(self, sensor, memory, rows):
        (total, previous), out = memory, []
        for ts, seq, vc in rows:
            total += vc
            out.append((seq, sensor, ts, total, vc + previous))
            previous = vc
        return (total, previous), out


class LevelMatches(InTimeOrder):
    """Falls (a high level, then the first low one within ``fall_ms``) and repeats (successive
    high levels within ``repeat_ms``, any others between skipped)."""

    row = "ts long, seq long, vc int"
    memory, start = "highs array<long>, high_ts array<long>, open array<long>, open_ts array<long>", ([], [], [], [])
    columns = ["id", "pattern", "first_seq", "n", "seqs"]

    def __init__(self, delay: int, high: int, low: int, fall_ms: int, repeat_ms: int):
        super().__init__(delay)
        self.high, self.low, self.fall_ms, self.repeat_ms = high, low, fall_ms, repeat_ms

    def step(self, sensor, memory, rows):
        highs, unfallen, out = list(zip(memory[0], memory[1])), list(zip(memory[2], memory[3])), []
        for ts, seq, vc in rows:
            if vc <= self.low:
                out += [(sensor, "fall", first, 2, [first, seq]) for first, t in unfallen if ts - t <= self.fall_ms]
                unfallen = []
            if vc >= self.high:
                highs = [(s, t) for s, t in highs if ts - t <= self.repeat_ms] + [(seq, ts)]
                seqs = [s for s, _ in highs]
                out += [(sensor, "repeat", s, len(seqs) - i, seqs[i:]) for i, s in enumerate(seqs[:-1])]
                unfallen = [(s, t) for s, t in unfallen if ts - t <= self.fall_ms] + [(seq, ts)]
        columns = [list(c) for pairs in (highs, unfallen) for c in (zip(*pairs) if pairs else ([], []))]
        return tuple(columns), out


def _in_time_order(spark: SparkSession, root: str, job: str, processor: InTimeOrder, schema: str) -> DataFrame:
    """Run ``processor`` over readings not behind the watermark by more than its delay.

    What it writes is final.  Readings that still wait when the input ends are read from
    the saved state and added to the result, but not written: the next run may put
    earlier ones before them."""
    base = stream_dir(spark, job, root)
    kept = _landed_stream(spark, root).where(F.col("W").isNull() | (F.col("ts") >= F.col("W") - processor.delay))
    with keyed_state_store(spark):
        run_available(process_by_key(kept, ["id"], processor, schema), f"{base}/checkpoint", sink=f"{base}/rows")
    return read_batches(spark, f"{base}/rows", schema).unionByName(unfinished(spark, f"{base}/checkpoint", "id", processor, schema))


def sensor_level_sums_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's running and two-reading level sums in event-time order; readings more
    than 1 s behind the watermark are dropped."""
    return _in_time_order(spark, root, "sensor_level_sums_stream", LevelSums(1000),
                          "seq bigint, id string, ts bigint, sum_vc bigint, sum2_vc bigint")


def sensor_match_stream(spark: SparkSession, root: str) -> DataFrame:
    """Sensors whose level of at least 100 falls to 80 or less within an hour, or stays at
    least 100 over several readings within 10 minutes; readings more than 5 s behind the
    watermark are dropped."""
    return _in_time_order(spark, root, "sensor_match_stream", LevelMatches(5000, 100, 80, 3_600_000, 600_000),
                          "id string, pattern string, first_seq bigint, n int, seqs array<bigint>")
