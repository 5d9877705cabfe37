"""Jobs whose result SQL cannot state exactly: checked by laws, round trips
and brute force over the same tables."""

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from eventide.catalog import REFERENCE_SQL
from eventide.plans import clickstream, sensors
from eventide.streaming import jobs as streams
from tests.reference_check import duck_rows


def _readings(root):
    _, rows = duck_rows(REFERENCE_SQL["parse_sensor_lines"], root)
    return rows


def test_approx_hourly_visitors_within_bounds(spark, root_small, root_odd):
    for root in (root_small, root_odd):
        got = {r.w_start: r.uv_approx for r in clickstream.approx_hourly_visitors(spark, root).collect()}
        _, exact = duck_rows("""SELECT make_timestamp((ts - ts % 3600) * 1000000) AS w, count(DISTINCT user_id)
                                FROM user_behavior WHERE behavior = 'pv' GROUP BY 1""", root)
        exact = dict(exact)
        assert set(got) == set(exact)
        close = 0
        for w, uv in exact.items():
            assert abs(got[w] - uv) <= 0.1 * uv
            close += abs(got[w] - uv) <= 0.03 * uv
            if uv <= 10:
                assert got[w] == uv
        assert close >= 0.95 * len(exact)


def test_approx_daily_visitors_within_bounds(spark, root_small):
    got = {r.day: r.uv_approx for r in clickstream.approx_daily_visitors_merged(spark, root_small).collect()}
    _, exact = duck_rows("""SELECT CAST(make_timestamp(ts * 1000000) AS DATE), count(DISTINCT user_id)
                            FROM user_behavior WHERE behavior = 'pv' GROUP BY 1""", root_small)
    for day, uv in exact:
        assert abs(got[day] - uv) <= (0.03 if uv > 1000 else 0.1) * uv


def test_processing_time_stamp_is_one_instant(spark, root_small):
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = clickstream.processing_time_stamp(spark, root_small).collect()
    after = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamps = {r.proc_time for r in rows}
    assert len(stamps) == 1
    (stamp,) = stamps
    assert before - dt.timedelta(seconds=1) <= stamp <= after + dt.timedelta(seconds=1)
    _, n = duck_rows("SELECT count(*) FROM user_behavior", root_small)
    assert len(rows) == n[0][0]


def test_processing_time_markers_fire_five_seconds_later(spark, root_small):
    rows = sensors.processing_time_timer_markers(spark, root_small).collect()
    assert rows and all(r.fire_time - r.proc_time == dt.timedelta(seconds=5) for r in rows)
    assert len(rows) == len(_readings(root_small))


def test_json_codec_round_trip(spark, root_odd):
    rows = sensors.json_record_codec(spark, root_odd).collect()
    assert len(rows) == len(_readings(root_odd))
    for r in rows:
        d = json.loads(r.json)
        assert (d["id"], d["ts"], d["vc"]) == (r.id2, r.ts2, r.vc2)


def test_json_codec_keeps_non_ascii(spark):
    from eventide.functions.codec import from_json_record, to_json_record

    # Made-up ids for the test, with accents and Chinese script.
    df = spark.createDataFrame([("传感器_1", 1, 2), ("capteur_é", -3, 0)], "id string, ts bigint, vc int")
    enc = df.select(to_json_record("id", "ts", "vc").alias("j"))
    back = enc.select(from_json_record(F.col("j"), "id string, ts bigint, vc int").alias("r")).select("r.*")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_published_messages_parse_back_to_readings(spark, root_odd):
    msgs = sensors.topic_publish_readings(spark, root_odd).collect()
    parsed = Counter((d["id"], d["ts"], d["vc"]) for d in (json.loads(m.value) for m in msgs))
    assert parsed == Counter((r[1], r[2], r[3]) for r in _readings(root_odd))


def test_relay_copies_sensor_1_messages(spark, root_odd):
    out = streams.topic_filter_relay(spark, root_odd).collect()
    parsed = Counter(tuple(json.loads(m.value)[k] for k in ("id", "ts", "vc")) for m in out)
    _, want = duck_rows("WITH " + __import__("eventide.plans.sensors_sql", fromlist=["x"]).TOPIC +
                        " SELECT id, ts, vc FROM topic WHERE id = 'sensor_1'", root_odd)
    assert parsed == Counter(want)
    assert all(set(json.loads(m.value)) == {"id", "ts", "vc"} for m in out)


def test_parity_partitions_co_locate(spark, root_small):
    df = sensors.partition_by_level_parity(spark, root_small)
    placed = df.select("parity", F.spark_partition_id().alias("p")).distinct().collect()
    per_parity = Counter(r.parity for r in placed)
    assert set(per_parity) <= {0, 1} and all(c == 1 for c in per_parity.values())


def test_rebalance_spreads_evenly(spark, root_small):
    df = sensors.rebalance_readings(spark, root_small, 4)
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert df.rdd.getNumPartitions() == 4
    assert max(sizes) - min(sizes) <= 0.1 * max(sizes) + 1
    assert sum(sizes) == len(_readings(root_small))


def test_collection_functions_by_brute_force(spark, root_odd):
    got = {(r.id, r.w_start): r for r in sensors.collection_functions(spark, root_odd).collect()}
    groups = {}
    for seq, sid, ts, vc in sorted(_readings(root_odd), key=lambda x: (x[2], x[0])):
        start = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ts - ts % 5000)
        groups.setdefault((sid, start), []).append(vc)
    assert set(got) == set(groups)
    for key, vcs in groups.items():
        r = got[key]
        assert r.sorted == sorted(vcs) and r.size == len(vcs) and r.top2 == sorted(vcs, reverse=True)[:2]
        assert r.first == vcs[0]
        counts = Counter(vcs)
        assert r.count_of_50 == counts.get(50) and r.has_100 == (100 in counts)
        assert r.levels == sorted(set(vcs) | {-1})


def test_levels_squared_resource_opens_once_per_task(spark, tmp_path):
    from eventide.operators.udfs import map_with_resource

    marks = tmp_path / "marks"
    marks.mkdir()

    class Res:
        def __init__(self):
            import uuid
            self.name = str(uuid.uuid4())
            (marks / f"open-{self.name}").write_text("")

    def close(res):
        (marks / f"close-{res.name}").write_text("")

    def fn(res, b):
        if (b["vc"] < 0).any():
            raise ValueError("negative level")
        return b.assign(vc_sq=b["vc"] * b["vc"])[["vc", "vc_sq"]]

    df = spark.createDataFrame([(i,) for i in range(100)], "vc int").repartition(3)
    assert map_with_resource(df, Res, fn, close, "vc int, vc_sq int").count() == 100
    opened = [p.name for p in marks.iterdir() if p.name.startswith("open-")]
    closed = [p.name for p in marks.iterdir() if p.name.startswith("close-")]
    assert len(opened) == 3 and len(closed) == 3
    bad = spark.createDataFrame([(-1,)], "vc int").coalesce(1)
    try:
        map_with_resource(bad, Res, fn, close, "vc int, vc_sq int").collect()
    except Exception:
        pass
    opened = [p for p in marks.iterdir() if p.name.startswith("open-")]
    closed = [p for p in marks.iterdir() if p.name.startswith("close-")]
    assert len(opened) == len(closed)


def test_greedy_matches_brute_force(spark, root_odd):
    _, kept = duck_rows("WITH " + __import__("eventide.plans.sensors_sql", fromlist=["x"]).PATTERN_INPUT +
                        " SELECT id, seq, ts, vc FROM kept", root_odd)
    want = []
    by_id = {}
    for sid, seq, ts, vc in sorted(kept, key=lambda x: (x[0], x[2], x[1])):
        by_id.setdefault(sid, []).append((seq, vc))
    for sid, rows in by_id.items():
        for i, (seq, vc) in enumerate(rows):
            n = 0
            while i + n < len(rows) and rows[i + n][1] >= 100 and n < 4:
                n += 1
            if n >= 2 and i + n < len(rows) and rows[i + n][1] >= 60:
                want.append((sid, seq, n, rows[i + n][0]))
    got = sorted((r.id, r.first_seq, r.n, r.end_seq) for r in sensors.match_greedy(spark, root_odd).collect())
    assert got == sorted(want)


def test_landing_rerun_adds_only_unseen_events(spark, root_odd, tmp_path):
    import os

    src = spark.read.parquet(os.path.join(root_odd, "user_behavior.parquet"))
    cut = src.approxQuantile("seq", [0.5], 0.0)[0]
    root = str(tmp_path)
    src.where(src.seq <= cut).write.parquet(os.path.join(root, "user_behavior.parquet"))
    first = clickstream.dedup_redelivered_events(spark, root).count()
    again = clickstream.dedup_redelivered_events(spark, root).count()
    assert first == again
    src.where(src.seq > cut).write.mode("append").parquet(os.path.join(root, "user_behavior.parquet"))
    full = clickstream.dedup_redelivered_events(spark, root)
    _, n = duck_rows("SELECT count(DISTINCT seq) FROM user_behavior", root_odd)
    assert full.count() == n[0][0] == full.select("seq").distinct().count()
