"""Water-level sensor jobs.

Readings come from the raw CSV line feed (``sensor_lines``: ``seq, line`` with
``id,ts,vc``; ``ts`` in epoch milliseconds) after validation, one per ``seq``;
see :mod:`eventide.sources.sensors`.  Event-time jobs use the arrival
watermark ``W``: the largest ``ts`` among readings with a smaller ``seq``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.codec import from_json_record, to_json_record
from eventide.operators import patterns as P
from eventide.operators.aggregates import group_aggregate, jump_alerts, over_rows, over_unbounded, rolling_reduce
from eventide.operators.arrival import arrival_watermark
from eventide.operators.lateness import allowed_lateness, event_time_timer, late_rows, processing_time_timer
from eventide.operators.joins import as_of_lookup
from eventide.operators.ordered import Buckets, Ranges, plan_buckets, plan_orders, plan_ranges, prefix_aggregate
from eventide.operators.ranking import top_n_per_group
from eventide.operators.relational import dedup_first, partition_by_key, rebalance, route, union_all
from eventide.operators.running import retract_changelog, rolling_max_by, running_top_k
from eventide.operators.udfs import (MergeableAggregate, SplitParts, code_point_length, map_with_resource,
                                     mergeable_aggregate, scalar_udf, table_udf)
from eventide.operators.windows import window_collect
from eventide.session import table_path
from eventide.sources.sensors import parse_records, readings, topic_readings
from eventide.sources.sinks import (keyed_table, read_delimited, read_keyed_table, to_messages, upsert_table, write_delimited,
                                    write_documents, write_table)
from eventide.sources.tables import one_per_position, read_table
from eventide.streaming.runner import stream_table

WINDOW_MS = 5000


# ---------------------------------------------------------------- feed and parsing

def parse_sensor_lines(spark: SparkSession, root: str) -> DataFrame:
    """Validate every line: typed readings go to the table ``readings`` and
    malformed lines, with their ``seq``, to ``readings_quarantine``."""
    lines = read_table(spark, root, "sensor_lines", ["seq", "line"])
    good, bad = parse_records(lines)
    write_table(one_per_position(bad, ["seq"]), table_path(spark, "readings_quarantine", root))
    path = table_path(spark, "readings", root)
    write_table(one_per_position(good, ["seq"]), path)
    return spark.read.parquet(path)


def read_sensor_lines(spark: SparkSession, root: str, streaming: bool = False) -> DataFrame:
    """The raw feed as one text value per line, copies included; with ``streaming`` as a
    stream, which run to the end of the input gives the same lines."""
    lines = stream_table(spark, root, "sensor_lines") if streaming else read_table(spark, root, "sensor_lines", ["line"])
    return lines.select(F.col("line").alias("value"))


def sensor_csv_count_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Readings (schema ``id string, ts bigint, vc int``) counted per id."""
    return readings(spark, root).groupBy("id").agg(F.count(F.lit(1)).alias("cnt"))


def union_sensor_sources(spark: SparkSession, root: str) -> DataFrame:
    """Readings from the line feed and the topic in one table, duplicates kept."""
    a = readings(spark, root).select("id", "ts", "vc", F.lit("lines").alias("source"))
    b = topic_readings(spark, root).select("id", "ts", "vc", F.lit("messages").alias("source"))
    return union_all(a, b)


# ---------------------------------------------------------------- projections

def rename_reading_columns(spark: SparkSession, root: str) -> DataFrame:
    r = readings(spark, root)
    return r.select("seq", F.col("id").alias("sensor"), F.col("ts").alias("event_ms"), F.col("vc").alias("level"))


def even_level_filter(spark: SparkSession, root: str) -> DataFrame:
    return readings(spark, root).where(F.col("vc") % 2 == 0)


def level_square_cube_flat_map(spark: SparkSession, root: str) -> DataFrame:
    """Two rows (square, cube) per even level; odd levels emit nothing."""
    r = readings(spark, root).where(F.col("vc") % 2 == 0)
    v = F.col("vc").cast("long")
    out = F.array(F.struct(F.lit("square").alias("kind"), (v * v).alias("value")),
                  F.struct(F.lit("cube").alias("kind"), (v * v * v).alias("value")))
    return r.select("seq", F.inline(out))


def level_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    r = readings(spark, root)
    v = F.col("vc").cast("long")
    return r.select("seq", (v * v).alias("vc_sq"), (F.col("vc") % 2 == 0).alias("is_even"),
                    F.expr("ts div 1000").alias("ts_s"),
                    F.abs(F.col("vc") - 50).alias("dist50"))


def sql_view_query(spark: SparkSession, root: str) -> DataFrame:
    """Readings registered as the view ``readings``, queried with SQL."""
    readings(spark, root).createOrReplaceTempView("readings")
    return spark.sql("SELECT seq, id, ts, vc FROM readings WHERE id = 'sensor_1'")


def partition_by_level_parity(spark: SparkSession, root: str) -> DataFrame:
    """Readings with ``parity`` (0 or 1), hash-partitioned by it."""
    r = readings(spark, root).withColumn("parity", F.pmod(F.col("vc"), F.lit(2)).cast("int"))
    return partition_by_key(r, "parity")


def rebalance_readings(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """Readings spread round-robin over ``n`` partitions."""
    return rebalance(readings(spark, root), n)


def json_record_codec(spark: SparkSession, root: str) -> DataFrame:
    """Readings encoded as JSON and decoded back."""
    r = readings(spark, root).select("seq", to_json_record("id", "ts", "vc").alias("json"))
    d = from_json_record(F.col("json"), "id string, ts bigint, vc int")
    return r.select("seq", "json", d["id"].alias("id2"), d["ts"].alias("ts2"), d["vc"].alias("vc2"))


def collection_functions(spark: SparkSession, root: str) -> DataFrame:
    """List and map helpers over each sensor's 5 s windows: sorted levels,
    size, the two highest, first element, a level-to-count map with an entry
    put in, lookup, containment and keys."""
    r = readings(spark, root).withColumn("t", F.timestamp_millis("ts"))
    w = window_collect(r, "id", "t", "5 seconds", "vc", ["ts", "seq"], "vcs")
    counts = F.map_from_entries(F.transform(F.array_distinct("vcs"),
                                            lambda v: F.struct(v, F.size(F.filter("vcs", lambda x: x == v)))))
    put = F.map_concat(F.map_filter(counts, lambda k, _: k != F.lit(-1)), F.create_map(F.lit(-1), F.size("vcs")))
    return w.select("id", "w_start", "w_end",
                    F.sort_array("vcs").alias("sorted"), F.size("vcs").alias("size"),
                    F.slice(F.sort_array("vcs", False), 1, 2).alias("top2"),
                    F.try_element_at("vcs", F.lit(1)).alias("first"),
                    put.alias("counts"),
                    F.try_element_at(put, F.lit(50)).alias("count_of_50"),
                    F.map_contains_key(put, F.lit(100)).alias("has_100"),
                    F.sort_array(F.map_keys(put)).alias("levels"))


# ---------------------------------------------------------------- keyed, arrival order

def sensor_jump_alerts(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    """Readings whose level moved by ``threshold`` or more from the sensor's
    previous reading (a first reading is compared with 0)."""
    r = jump_alerts(readings(spark, root), "id", "seq", "vc", threshold, 0, **_by_arrival(spark, root))
    return r.select("seq", "id", "ts", "vc", F.col("prev_vc").cast("int"))


def first_distinct_readings(spark: SparkSession, root: str) -> DataFrame:
    """The first reading (smallest seq) of each sensor and level."""
    return dedup_first(readings(spark, root), ["id", "vc"], "seq", ["ts"]).select("id", "vc", "seq", "ts")


def rolling_sum_min_max(spark: SparkSession, root: str) -> DataFrame:
    r = readings(spark, root)
    run = prefix_aggregate(r, "id", "seq", [("vc_sum", "sum", "vc"), ("vc_max", "max", "vc"), ("vc_min", "min", "vc"),
                                            ("first_ts", "first", "ts")], **_by_arrival(spark, root))
    return run.select("seq", "id", F.col("first_ts"), F.col("vc_sum").cast("long").alias("vc_sum"),
                      F.col("vc_max").cast("int").alias("vc_max"), F.col("vc_min").cast("int").alias("vc_min"))


def rolling_max_by_reading(spark: SparkSession, root: str) -> DataFrame:
    r = rolling_max_by(readings(spark, root), "id", "seq", "vc", ["seq", "ts", "vc"], "max_", **_by_arrival(spark, root))
    return r.select("seq", "id", "max_seq", "max_ts", "max_vc")


def rolling_reduce_readings(spark: SparkSession, root: str) -> DataFrame:
    r = rolling_reduce(readings(spark, root), "id", "seq", "vc", ["ts"], "vc_sum", **_by_arrival(spark, root))
    return r.select("seq", "id", F.col("first_ts").alias("ts"), F.col("vc_sum").cast("long").alias("vc_sum"))


def retract_changelog_sums(spark: SparkSession, root: str) -> DataFrame:
    r = readings(spark, root).where(F.col("vc") >= 20).withColumn("vc", F.col("vc").cast("long"))
    c = retract_changelog(r, "id", "seq", "vc", "vc_sum", **_by_arrival(spark, root))
    return c.select("seq", "id", "is_add", F.col("vc_sum").cast("long"))


def running_top3_levels(spark: SparkSession, root: str) -> DataFrame:
    return running_top_k(readings(spark, root), "id", "seq", "vc", 3, "top3", **_by_arrival(spark, root)).select("seq", "id", "top3")


def top2_levels_per_sensor(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's two highest levels (repeats fill both ranks)."""
    t = top_n_per_group(readings(spark, root), ["id"], [F.desc("vc"), F.asc("seq")], 2, "rnk")
    return t.select("id", "vc", F.col("rnk").cast("int"))


def sensor_hourly_levels(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and hour of reading time: readings, lowest, highest and mean
    level."""
    r = readings(spark, root)
    hour = F.timestamp_millis(F.col("ts") - F.pmod("ts", F.lit(3_600_000)))
    return r.groupBy("id", hour.alias("w_start")).agg(
        F.count(F.lit(1)).alias("n"), F.min("vc").alias("vc_min"), F.max("vc").alias("vc_max"),
        F.avg("vc").alias("vc_avg"))


def level_sum_at_least_20(spark: SparkSession, root: str) -> DataFrame:
    r = readings(spark, root).where(F.col("vc") >= 20)
    return group_aggregate(r, ["id"], F.sum(F.col("vc").cast("long")).alias("vc_sum"))


# ---------------------------------------------------------------- event time

def _parsed(spark: SparkSession, root: str) -> DataFrame:
    """Readings as parsed from the feed, copies included: what ranges are planned on."""
    return parse_records(read_table(spark, root, "sensor_lines", ["seq", "line"]))[0]


def _by_arrival(spark: SparkSession, root: str) -> dict[str, Ranges | None]:
    """Ranges of ``seq`` for keyed work on readings in arrival order."""
    return {"buckets": plan_ranges(_parsed(spark, root), "id", "seq")}


def _timed_readings(spark: SparkSession, root: str, buckets: Buckets | None = None) -> DataFrame:
    """Readings with the arrival watermark ``W`` (ms).  Ranges of ``seq`` and
    per-range maxima come from the parsed lines before deduplication: copies
    move neither quantiles nor maxima."""
    raw = _parsed(spark, root).select("seq", "ts")
    return arrival_watermark(readings(spark, root), "ts", buckets=buckets or plan_buckets(raw, "seq"), summary_from=raw)


def _window_cols(ts: F.Column) -> tuple[F.Column, F.Column]:
    start = ts - F.pmod(ts, F.lit(WINDOW_MS))
    return start, start + WINDOW_MS


def event_time_watermarks(spark: SparkSession, root: str, delay_ms: int = 3000) -> DataFrame:
    r = _timed_readings(spark, root)
    wm = F.col("W") - delay_ms
    return r.select("seq", "id", "ts", wm.alias("wm"), F.coalesce(F.col("ts") <= wm, F.lit(False)).alias("late"))


def _window_classes(spark: SparkSession, root: str, delay_ms: int, lateness_ms: int) -> DataFrame:
    r = _timed_readings(spark, root)
    start, end = _window_cols(F.col("ts"))
    r = r.withColumn("w_start_ms", start).withColumn("w_end_ms", end)
    return allowed_lateness(r, "w_end_ms", "W", delay_ms, lateness_ms, "class")


def watermarked_window_sums(spark: SparkSession, root: str) -> DataFrame:
    """Per-sensor 5 s sums in event time; readings whose window had closed
    (end <= W - 3 s) when they arrived are dropped."""
    c = _window_classes(spark, root, 3000, 0).where(F.col("class") == "on_time")
    g = c.groupBy("id", "w_start_ms", "w_end_ms").agg(F.count(F.lit(1)).alias("n"),
                                                     F.sum(F.col("vc").cast("long")).alias("vc_sum"))
    return g.select("id", F.timestamp_millis("w_start_ms").alias("w_start"),
                    F.timestamp_millis("w_end_ms").alias("w_end"), "n", "vc_sum")


def window_reading_lists(spark: SparkSession, root: str) -> DataFrame:
    """Every kept level of each sensor per 5 s window, in event-time order."""
    c = _window_classes(spark, root, 3000, 0).where(F.col("class") == "on_time")
    g = (c.groupBy("id", "w_start_ms", "w_end_ms")
         .agg(F.sort_array(F.collect_list(F.struct("ts", "seq", "vc"))).alias("__l")))
    return g.select("id", F.timestamp_millis("w_start_ms").alias("w_start"),
                    F.timestamp_millis("w_end_ms").alias("w_end"), F.col("__l.vc").alias("vcs"))


def allowed_lateness_window_sums(spark: SparkSession, root: str) -> DataFrame:
    """Window sums accepting readings up to 2 s past the watermark; each late
    reading fires the window again."""
    c = _window_classes(spark, root, 3000, 2000).where(F.col("class") != "dropped")
    g = c.groupBy("id", "w_start_ms", "w_end_ms").agg(
        F.sum(F.col("vc").cast("long")).alias("vc_sum"),
        (F.count(F.when(F.col("class") == "late", 1)) + 1).alias("n_firings"))
    return g.select("id", F.timestamp_millis("w_start_ms").alias("w_start"),
                    F.timestamp_millis("w_end_ms").alias("w_end"), "vc_sum", F.col("n_firings").cast("long"))


def late_reading_side_output(spark: SparkSession, root: str) -> DataFrame:
    """Readings past their window's allowed lateness go to the side output
    (returned); window sums of the accepted ones go to the main output
    table ``window_sums_accepted``."""
    c = _window_classes(spark, root, 3000, 2000)
    accepted = c.where(F.col("class") != "dropped").groupBy("id", "w_start_ms", "w_end_ms").agg(
        F.sum(F.col("vc").cast("long")).alias("vc_sum"))
    write_table(accepted, table_path(spark, "window_sums_accepted", root))
    late = late_rows(c, "w_end_ms", "W", 3000, 2000)
    return late.select("seq", "id", "ts", "vc", F.timestamp_millis("w_end_ms").alias("w_end"))


def _kept_by_watermark(spark: SparkSession, root: str, delay_ms: int) -> tuple[DataFrame, Ranges | None]:
    """Readings not behind ``W - delay_ms``, and ranges of ``ts`` for keyed work on them.
    One pass over the parsed feed plans both orders."""
    raw = _parsed(spark, root)
    by_seq, by_ts = plan_orders(raw, ["seq", "ts"])
    r = _timed_readings(spark, root, by_seq)
    kept = r.where(F.col("W").isNull() | (F.col("ts") >= F.col("W") - delay_ms)).drop("W")
    return kept, plan_ranges(raw, "id", "ts", buckets=by_ts) if by_ts else None


def over_running_sum(spark: SparkSession, root: str) -> DataFrame:
    """Running sum per sensor in event-time order, readings behind a 1 s
    watermark dropped."""
    k, ranges = _kept_by_watermark(spark, root, 1000)
    r = over_unbounded(k, "id", ["ts", "seq"], "vc", "sum", "sum_vc", buckets=ranges)
    return r.select("seq", "id", "ts", F.col("sum_vc").cast("long"))


def over_two_row_sum(spark: SparkSession, root: str) -> DataFrame:
    """Each level plus the previous kept level of the sensor in event time."""
    k, ranges = _kept_by_watermark(spark, root, 5000)
    return over_rows(k, "id", ["ts", "seq"], "vc", "vc_sum2", buckets=ranges).select("seq", "id", "ts", "vc_sum2")


def event_time_timer_markers(spark: SparkSession, root: str, after_ms: int = 5000) -> DataFrame:
    """One marker per sensor and timer instant (reading time + 5 s); the
    readings pass through unchanged to the table ``timer_readings``."""
    r = readings(spark, root)
    write_table(r, table_path(spark, "timer_readings", root))
    return event_time_timer(r, "id", "ts", after_ms)


def processing_time_timer_markers(spark: SparkSession, root: str, after_s: int = 5) -> DataFrame:
    """A marker 5 s of wall clock after each reading is processed."""
    r = processing_time_timer(readings(spark, root), after_s)
    return r.select("seq", "id", "proc_time", "fire_time")


def switch_controlled_readings(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with the branch chosen by the latest control value at or
    before its time: ``one`` for ``1``, ``zero`` for ``0``, else ``other``."""
    r = readings(spark, root)
    ctl = read_table(spark, root, "control_switch", ["seq", "ts", "value"])
    parsed, _ = parse_records(read_table(spark, root, "sensor_lines", ["seq", "line"]))
    tagged = as_of_lookup(r, ctl, "ts", "value", "switch", buckets=plan_buckets(parsed, "ts"))
    branch = F.when(F.col("switch") == "1", "one").when(F.col("switch") == "0", "zero").otherwise("other")
    return tagged.select("seq", "id", "ts", branch.alias("branch"))


def sensor_side_output_routing(spark: SparkSession, root: str) -> DataFrame:
    """``sensor_1`` readings to the main output, ``sensor_2`` to the side
    output (case ignored); the two are written as separate tables."""
    r = route(readings(spark, root), [("main", F.lower("id") == "sensor_1"), ("side", F.lower("id") == "sensor_2")])
    write_table(r.where(F.col("route") == "main"), table_path(spark, "routed_main", root))
    write_table(r.where(F.col("route") == "side"), table_path(spark, "routed_side", root))
    return spark.read.parquet(table_path(spark, "routed_main", root)).unionByName(
        spark.read.parquet(table_path(spark, "routed_side", root)))


def topic_window_sums(messages: DataFrame) -> DataFrame:
    """Per-sensor 5 s sums of topic messages; a message is dropped when its
    window had closed under the watermark of messages appended before it."""
    m = arrival_watermark(messages, "ts", ["msg_time", "msg_partition", "msg_offset"])
    start, end = _window_cols(F.col("ts"))
    m = m.withColumn("w_start_ms", start).withColumn("w_end_ms", end)
    kept = m.where(F.col("W").isNull() | (F.col("w_end_ms") > F.col("W") - 3000))
    g = kept.groupBy("id", "w_start_ms", "w_end_ms").agg(F.count(F.lit(1)).alias("n"),
                                                        F.sum(F.col("vc").cast("long")).alias("vc_sum"))
    return g.select("id", F.timestamp_millis("w_start_ms").alias("w_start"),
                    F.timestamp_millis("w_end_ms").alias("w_end"), "n", "vc_sum")


# ---------------------------------------------------------------- sinks

def sensor_pipe_export(spark: SparkSession, root: str) -> DataFrame:
    """``sensor_1`` readings written as headerless ``id|ts|vc`` files, read
    back with that schema."""
    path = table_path(spark, "sensor_pipe_export", root)
    r = readings(spark, root).where(F.col("id") == "sensor_1").select("id", "ts", "vc")
    write_delimited(r, path, "|")
    return read_delimited(spark, path, "id string, ts bigint, vc int", "|")


def topic_publish_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every reading published as one keyless JSON message."""
    path = table_path(spark, "readings_topic", root)
    msgs = to_messages(readings(spark, root), ["id", "ts", "vc"])
    msgs.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sensor_running_sum_store(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's running level sum kept in a hash keyed by sensor id;
    returns the store's content."""
    return add_to_sum_store(readings(spark, root), table_path(spark, "sensor_sums", root))


def add_to_sum_store(new: DataFrame, path: str) -> DataFrame:
    """Add readings to the hash of running sums at ``path``: ``id, ts, vc_sum``.

    An entry's value is JSON of the first reading's time, the sum and the ``seq`` of
    the last reading added.  Readings up to that ``seq`` are in the sum already, so
    replaying any part of the input changes nothing."""
    spark, fields = new.sparkSession, "ts bigint, vc_sum bigint, last_seq bigint"
    if not keyed_table(spark, path).version:
        old = spark.createDataFrame([], f"id string, {fields}")
    else:
        old = read_keyed_table(spark, path).select(F.col("field").alias("id"), from_json_record(F.col("value"), fields).alias("v")).select("id", "v.*")
    added = (new.join(old.select("id", "last_seq"), "id", "left").where("last_seq IS NULL OR seq > last_seq")
             .groupBy("id").agg(F.min_by("ts", "seq").alias("new_ts"), F.sum(F.col("vc").cast("long")).alias("new_sum"), F.max("seq").alias("new_seq")))
    entries = added.join(old, "id", "left").select(
        F.col("id").alias("field"), F.coalesce("ts", "new_ts").alias("ts"),
        (F.coalesce("vc_sum", F.lit(0)) + F.col("new_sum")).alias("vc_sum"), F.col("new_seq").alias("last_seq"))
    store = upsert_table(entries.select("field", to_json_record("ts", "vc_sum", "last_seq").alias("value")), path, ["field"])
    return store.select(F.col("field").alias("id"), from_json_record(F.col("value"), fields).alias("v")).select("id", "v.ts", "v.vc_sum")


def sensor_latest_document(spark: SparkSession, root: str) -> DataFrame:
    """One document per sensor holding its last-arrived reading, upserted
    into an index keyed by sensor id."""
    r = readings(spark, root).select("id", "seq", "ts", "vc")
    return write_documents(r, table_path(spark, "sensor_documents", root), "id", "seq")


# ---------------------------------------------------------------- user functions

def sensor_id_length_udf(spark: SparkSession, root: str) -> DataFrame:
    """``id_len`` from a registered scalar function, called from SQL."""
    scalar_udf(spark, code_point_length, "int", "id_len")
    readings(spark, root).createOrReplaceTempView("readings_for_udf")
    return spark.sql("SELECT seq, id, id_len(id) AS id_len FROM readings_for_udf")


def sensor_id_split_udtf(spark: SparkSession, root: str) -> DataFrame:
    """One row per ``_``-separated part of each id, from a registered table
    function joined laterally."""
    table_udf(spark, SplitParts, "split_parts")
    readings(spark, root).createOrReplaceTempView("readings_for_udtf")
    return spark.sql("SELECT r.seq, r.id, p.word FROM readings_for_udtf r, LATERAL split_parts(r.id) p")


class LevelSpread(MergeableAggregate):
    """The largest value minus the smallest."""

    accumulator = "low bigint, high bigint"

    def create(self) -> tuple:
        return None, None

    def add(self, acc: tuple, level: int) -> tuple:
        return self.merge(acc, (level, level))

    def merge(self, a: tuple, b: tuple) -> tuple:
        if a[0] is None or b[0] is None:
            return b if a[0] is None else a
        return min(a[0], b[0]), max(a[1], b[1])

    def result(self, acc: tuple) -> int | None:
        return None if acc[0] is None else acc[1] - acc[0]


def level_spread_udaf(spark: SparkSession, root: str) -> DataFrame:
    """The spread of each sensor's levels per hour, from a user's mergeable aggregate."""
    hour = F.timestamp_millis(F.col("ts") - F.pmod("ts", F.lit(3_600_000)))
    levels = readings(spark, root).where("vc IS NOT NULL").select("id", hour.alias("w_start"), "vc")
    return mergeable_aggregate(levels, ["id", "w_start"], ["vc"], LevelSpread(), "spread bigint")


class _Squarer:
    """A per-task resource: counts the rows it mapped."""

    def __init__(self):
        self.rows = 0

    def close(self):
        self.rows = -1


def _square(res: _Squarer, b: pd.DataFrame) -> pd.DataFrame:
    res.rows += len(b)
    vc = b["vc"].astype("int64")
    return pd.DataFrame({"seq": b["seq"], "id": b["id"], "vc_sq": vc * vc})


def levels_squared_with_resource(spark: SparkSession, root: str) -> DataFrame:
    """Squared levels from a mapper whose resource opens and closes once per
    task."""
    return map_with_resource(readings(spark, root), _Squarer, _square, lambda r: r.close(),
                             "seq bigint, id string, vc_sq bigint")


# ---------------------------------------------------------------- patterns

def _pattern_input(spark: SparkSession, root: str) -> tuple[DataFrame, Ranges | None]:
    """Readings kept for matching, those not behind ``W - 5 s``, and their ranges of ``ts``."""
    return _kept_by_watermark(spark, root, 5000)


def _vc(op: str, v: int):
    return lambda p: {">=": F.col(f"{p}vc") >= v, "<=": F.col(f"{p}vc") <= v, "<": F.col(f"{p}vc") < v}[op]


ORDER = ["ts", "seq"]


def match_single(spark: SparkSession, root: str) -> DataFrame:
    return P.match_single(_pattern_input(spark, root)[0], _vc(">=", 100)).select("id", "seq", "ts", "vc")


def match_conditions(spark: SparkSession, root: str) -> DataFrame:
    m = P.match_conditions(_pattern_input(spark, root)[0], [_vc(">=", 60), _vc("<=", 80)],
                           [lambda p: F.col(f"{p}vc") == 0])
    return m.select("id", "seq", "ts", "vc")


def match_next(spark: SparkSession, root: str) -> DataFrame:
    rows, ranges = _pattern_input(spark, root)
    m = P.match_next(rows, "id", ORDER, _vc(">=", 60), _vc("<", 60), ["seq", "ts", "vc"], buckets=ranges)
    return m.select("id", F.col("seq").alias("a_seq"), F.col("next_seq").alias("b_seq"),
                    F.col("ts").alias("a_ts"), F.col("next_ts").alias("b_ts"))


def match_followed_by(spark: SparkSession, root: str) -> DataFrame:
    rows, ranges = _pattern_input(spark, root)
    m = P.match_followed_by(rows, "id", ORDER, _vc(">=", 100), _vc("<=", 80),
                            ["seq", "ts"], "ts", 3_600_000, ranges)
    return m.select("id", F.col("seq").alias("a_seq"), F.col("b_seq"), F.col("ts").alias("a_ts"), F.col("b_ts"))


def match_followed_by_any(spark: SparkSession, root: str) -> DataFrame:
    m = P.match_followed_by_any(_pattern_input(spark, root)[0], "id", _vc(">=", 100), _vc("<=", 80), "ts", "seq",
                                3_600_000)
    return m.select(F.col("l_id").alias("id"), F.col("l_seq").alias("a_seq"), F.col("r_seq").alias("b_seq"),
                    F.col("l_ts").alias("a_ts"), F.col("r_ts").alias("b_ts"))


def match_repeat(spark: SparkSession, root: str) -> DataFrame:
    return P.match_repeat(_pattern_input(spark, root)[0], "id", _vc(">=", 100), "ts", "seq", 600_000)


def match_consecutive(spark: SparkSession, root: str) -> DataFrame:
    rows, ranges = _pattern_input(spark, root)
    m = P.match_consecutive(rows, "id", ORDER, _vc(">=", 100), ["seq", "vc"], buckets=ranges)
    return m.select("id", F.col("seq").alias("first_seq"), F.col("next_seq").alias("second_seq"))


def match_combinations(spark: SparkSession, root: str) -> DataFrame:
    m = P.match_combinations(_pattern_input(spark, root)[0], "id", _vc(">=", 100), "ts", "seq", 600_000)
    return m.select(F.col("l_id").alias("id"), F.col("l_seq").alias("first_seq"), F.col("r_seq").alias("second_seq"))


def match_optional_next(spark: SparkSession, root: str) -> DataFrame:
    rows, ranges = _pattern_input(spark, root)
    m = P.match_optional_next(rows, "id", ORDER, _vc(">=", 100), _vc("<=", 80), "seq", buckets=ranges)
    return m.select("id", "e_seq", "a_seqs")


def match_greedy(spark: SparkSession, root: str) -> DataFrame:
    """Greedy loop of 2 to 4 readings of at least 100, then directly a
    reading of at least 60 (a reading of 100 or more extends the loop while
    it has room)."""
    rows, ranges = _pattern_input(spark, root)
    return P.match_greedy(rows, "id", ORDER, _vc(">=", 100), _vc(">=", 60), 2, 4, "seq", buckets=ranges)
