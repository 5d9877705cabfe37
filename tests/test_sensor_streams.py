"""Continuous sensor jobs, stopped twice and continued, against the jobs over whole tables."""

import os

import pytest
from pyspark.sql import functions as F

from eventide.catalog import JOBS, REFERENCE_SQL
from eventide.streaming import sensors as live
from tests.reference_check import compare, spark_rows

STREAMS = ["running_reading_count", "late_reading_stream", "sensor_watch_stream", "sensor_changelog_stream",
           "sensor_level_sums_stream", "sensor_match_stream"]


def rows(df, *columns):
    return sorted(spark_rows(df.select(*columns) if columns else df)[1], key=repr)


@pytest.fixture(scope="module")
def stopped_twice(spark, root_odd, tmp_path_factory):
    """The sensor feed in three segments; every stream runs after each of them."""
    root = str(tmp_path_factory.mktemp("feed"))
    lines = spark.read.parquet(os.path.join(root_odd, "sensor_lines.parquet"))
    first, second = lines.approxQuantile("seq", [0.3, 0.6], 0.0)
    last = {}
    for low, high in [(None, first), (first, second), (second, None)]:
        part = lines.where((F.lit(low is None) | (F.col("seq") > low)) & (F.lit(high is None) | (F.col("seq") <= high)))
        part.repartition(3).write.mode("append").parquet(f"{root}/sensor_lines.parquet")
        last = {name: JOBS[name](spark, root) for name in STREAMS}
        for df in last.values():
            df.count()
    return root, last


def test_counts_late_rows_and_changelog_equal_the_tables(stopped_twice, root_odd):
    root, last = stopped_twice
    for name in ("running_reading_count", "late_reading_stream", "sensor_changelog_stream"):
        assert compare(last[name], REFERENCE_SQL[name], root_odd) is None, name


def test_every_reading_is_late_or_in_a_sum(spark, stopped_twice, root_odd):
    root, last = stopped_twice
    sums = live.accepted_window_sums(spark, root)
    assert rows(sums, "id", "w_end", "vc_sum") == rows(JOBS["allowed_lateness_window_sums"](spark, root_odd), "id", "w_end", "vc_sum")


def test_watch_equals_alerts_first_levels_and_top_three(spark, stopped_twice, root_odd):
    watch = stopped_twice[1]["sensor_watch_stream"]
    assert rows(watch.where("jump"), "seq", "id", "vc", "prev_vc") == rows(JOBS["sensor_jump_alerts"](spark, root_odd), "seq", "id", "vc", "prev_vc")
    assert rows(watch.where("first_seen"), "id", "vc", "seq") == rows(JOBS["first_distinct_readings"](spark, root_odd), "id", "vc", "seq")
    assert rows(watch, "seq", "id", "top3") == rows(JOBS["running_top3_levels"](spark, root_odd))


def test_sums_in_time_order_equal_the_tables(spark, stopped_twice, root_odd):
    sums = stopped_twice[1]["sensor_level_sums_stream"]
    assert rows(sums, "seq", "id", "ts", "sum_vc") == rows(JOBS["over_running_sum"](spark, root_odd))
    by_id = {}
    for seq, sensor, ts, total, pair in rows(sums, "seq", "id", "ts", "sum_vc", "sum2_vc"):
        by_id.setdefault(sensor, []).append((ts, seq, total, pair))
    for found in by_id.values():
        totals = [0, 0, *(total for _, _, total, _ in sorted(found))]
        assert [pair for *_, pair in sorted(found)] == [c - a for a, c in zip(totals, totals[2:])]


def test_matches_equal_the_patterns_over_tables(spark, stopped_twice, root_odd):
    found = stopped_twice[1]["sensor_match_stream"]
    falls = JOBS["match_followed_by"](spark, root_odd).select("id", F.array("a_seq", "b_seq").alias("seqs"))
    assert rows(found.where("pattern = 'fall' AND n = 2"), "id", "seqs") == rows(falls)
    assert rows(found.where("pattern = 'repeat'"), "id", "first_seq", "n", "seqs") == rows(JOBS["match_repeat"](spark, root_odd))


def test_made_up_matches_span_batches(spark, tmp_path):
    # Levels made up for the test: a high level in one batch, its fall and a late reading in the next.
    t0, root = 1_772_409_600_000, str(tmp_path)
    batches = [[(1, 0, 110), (2, 60_000, 120)], [(3, 59_000, 90), (4, 61_000, 130), (5, 58_500, 70), (6, 70_000, 10)], [(7, 90_000, 5)]]
    for batch in batches:
        spark.createDataFrame([(seq, f"s,{t0 + ms},{vc}") for seq, ms, vc in batch], "seq bigint, line string") \
            .coalesce(1).write.mode("append").parquet(f"{root}/sensor_lines.parquet")
        found = rows(live.sensor_match_stream(spark, root))
        sums = {r.seq: (r.sum_vc, r.sum2_vc) for r in live.sensor_level_sums_stream(spark, root).collect()}
    # 5 (level 70) comes 2.5 s late and before 3 in time, so it ends the first fall.
    assert found == sorted([("s", "fall", 1, 2, (1, 5)), ("s", "fall", 2, 2, (2, 6)), ("s", "fall", 4, 2, (4, 6)),
                            ("s", "repeat", 1, 2, (1, 2)), ("s", "repeat", 1, 3, (1, 2, 4)), ("s", "repeat", 2, 2, (2, 4))], key=repr)
    # With 1 s of patience 5 is dropped; 3 goes before 2.
    assert sums == {1: (110, 110), 3: (200, 200), 2: (320, 210), 4: (450, 250), 6: (460, 140), 7: (465, 15)}


def test_feed_without_readings(spark, tmp_path):
    for name, lines in (("none", []), ("bad", [(1, "broken"), (2, None)])):
        spark.createDataFrame(lines, "seq bigint, line string").write.parquet(f"{tmp_path}/{name}/sensor_lines.parquet")
        for job in STREAMS:
            assert JOBS[job](spark, f"{tmp_path}/{name}").count() == 0, (name, job)
