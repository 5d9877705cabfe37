"""Lateness, timers, user aggregates, sources and sinks on small rows."""

import json

import pandas as pd
from pyspark.sql import functions as F

from eventide.operators.lateness import allowed_lateness, drop_late, event_time_timer, late_rows
from eventide.operators.relational import connect, dedup_first, route, sql_query, union_all
from eventide.operators.udfs import aggregate_udf, table_aggregate
from eventide.operators.windows import session_window, sliding_window, tumbling_window
from eventide.sources.sinks import read_keyed_table, stream_etl, upsert_table, write_documents
from eventide.sources.tables import read_csv, read_lines


def test_lateness_boundaries(spark):
    # Window end 10, delay 3, lateness 2: on time while W - 3 < 10, late while < 12.
    rows = [(1, 10, None), (2, 10, 12), (3, 10, 13), (4, 10, 14), (5, 10, 15)]
    df = spark.createDataFrame(rows, "seq int, w_end int, W int")
    cls = {r.seq: r["class"] for r in allowed_lateness(df, "w_end", "W", 3, 2).collect()}
    assert cls == {1: "on_time", 2: "on_time", 3: "late", 4: "late", 5: "dropped"}
    assert sorted(r.seq for r in drop_late(df, "w_end", "W", 3).collect()) == [1, 2]
    assert [r.seq for r in late_rows(df, "w_end", "W", 3, 2).collect()] == [5]


def test_event_time_timers_fire_once_per_instant(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 1)], "id string, ts int")
    assert sorted(map(tuple, event_time_timer(df, "id", "ts", 5).collect())) == [("a", 6), ("a", 7), ("b", 6)]


def test_window_bounds(spark):
    t = F.timestamp_seconds(F.col("ts"))
    df = spark.createDataFrame([("a", 0), ("a", 4), ("a", 5), ("a", 10), ("a", 16)], "k string, ts int").withColumn("t", t)
    tw = {r.w_start.second: r.n for r in tumbling_window(df, "k", "t", "5 seconds", F.count("*").alias("n")).collect()}
    assert tw == {0: 2, 5: 1, 10: 1, 15: 1}
    sw = sliding_window(df, "k", "t", "10 seconds", "5 seconds", F.count("*").alias("n"))
    assert sum(r.n for r in sw.collect()) == 10
    # Rows exactly one gap apart stay in one session; 10 -> 16 splits.
    ss = sorted((r.s_start.second, r.n) for r in session_window(df, "k", "t", "5 seconds", F.count("*").alias("n")).collect())
    assert ss == [(0, 4), (16, 1)]


def test_user_aggregate_and_table_aggregate(spark):
    df = spark.createDataFrame([("a", 3), ("a", 9), ("a", 9), ("b", 4)], "k string, v int")
    spread = aggregate_udf(lambda s: int(s.max() - s.min()), "int")
    assert {r.k: r.d for r in df.groupBy("k").agg(spread("v").alias("d")).collect()} == {"a": 6, "b": 0}

    def top2(p: pd.DataFrame) -> pd.DataFrame:
        vals = sorted(p["v"], reverse=True)[:2]
        return pd.DataFrame({"k": [p["k"].iloc[0]] * len(vals), "v": vals, "rnk": list(range(1, len(vals) + 1))})

    got = sorted(map(tuple, table_aggregate(df, ["k"], top2, "k string, v int, rnk int").collect()))
    assert got == [("a", 9, 1), ("a", 9, 2), ("b", 4, 1)]


def test_relational_helpers(spark):
    a = spark.createDataFrame([(1, "x")], "id int, s string")
    b = spark.createDataFrame([(2, 7)], "id int, n int")
    c = connect(a, b)
    assert sorted((r.id, r.side) for r in c.collect()) == [(1, "left"), (2, "right")]
    assert union_all(a, a).count() == 2
    r = route(spark.createDataFrame([("S1",), ("s2",), ("s3",)], "id string"),
              [("main", F.lower("id") == "s1"), ("side", F.lower("id") == "s2")])
    assert sorted((x.id, x.route) for x in r.collect()) == [("S1", "main"), ("s2", "side")]
    d = dedup_first(spark.createDataFrame([(1, "a", 5), (0, "a", 6), (2, "b", 7)], "seq int, k string, v int"),
                    ["k"], "seq", ["v"])
    assert sorted(map(tuple, d.collect())) == [("a", 0, 6), ("b", 2, 7)]
    assert sql_query(spark, "SELECT count(*) AS n FROM t", t=a).first().n == 1


def test_sources_and_sinks(spark, tmp_path):
    # Lines made up for the test, with an empty line and a malformed number.
    (tmp_path / "in.txt").write_text("a,1,2\n\nb,x,3\n")
    assert [r.value for r in read_lines(spark, str(tmp_path / "in.txt")).collect()] == ["a,1,2", "", "b,x,3"]
    rows = read_csv(spark, str(tmp_path / "in.txt"), "id string, ts bigint, vc int").collect()
    assert ("a", 1, 2) in map(tuple, rows) and ("b", None, 3) in map(tuple, rows)

    path = str(tmp_path / "kt")
    upsert_table(spark.createDataFrame([(None, 1), ("a", 2)], "k string, v int"), path, ["k"])
    upsert_table(spark.createDataFrame([(None, 5)], "k string, v int"), path, ["k"])
    assert sorted(map(tuple, read_keyed_table(spark, path).collect()), key=str) == sorted([(None, 5), ("a", 2)], key=str)

    docs = write_documents(spark.createDataFrame([("s", 1, 10), ("s", 3, 30), ("t", 2, 20)], "id string, seq int, v int"),
                           str(tmp_path / "docs"), "id", "seq")
    assert sorted(map(tuple, docs.collect())) == [("s", 3, 30), ("t", 2, 20)]

    src = tmp_path / "stream"
    src.mkdir()
    spark.createDataFrame([("sensor_1", 1), ("sensor_2", 2)], "id string, ts bigint").write.parquet(str(src / "p1"))
    q = stream_etl(spark.readStream.schema("id string, ts bigint").parquet(str(src / "p1")),
                   F.col("id") == "sensor_1", str(tmp_path / "out"), str(tmp_path / "ck"))
    q.awaitTermination()
    assert [json.loads(r.value) for r in spark.read.parquet(str(tmp_path / "out")).collect()] == [{"id": "sensor_1", "ts": 1}]


class FileHash:
    """A made-up hash store client for the test: appends field/value pairs to
    one file per writer; the latest write of a field wins when read back."""

    def __init__(self, folder):
        import uuid
        self.path = f"{folder}/{uuid.uuid4()}.jsonl"

    def hset_many(self, name, entries):
        import time
        with open(self.path, "a") as f:
            for k, v in entries:
                f.write(json.dumps([name, k, v, time.time_ns()]) + "\n")

    def close(self):
        pass


def test_write_hash_is_idempotent(spark, tmp_path):
    from eventide.sources.sinks import write_hash

    folder = str(tmp_path)
    df = spark.createDataFrame([("s1", '{"sum": 3}'), ("s2", '{"sum": 5}')], "field string, value string").repartition(2)
    write_hash(df, "sums", "field", "value", lambda: FileHash(folder), batch=1)
    write_hash(df, "sums", "field", "value", lambda: FileHash(folder), batch=1)
    latest = {}
    for p in tmp_path.iterdir():
        for line in p.read_text().splitlines():
            name, k, v, t = json.loads(line)
            if k not in latest or t > latest[k][1]:
                latest[k] = (v, t)
    assert {k: v for k, (v, _) in latest.items()} == {"s1": '{"sum": 3}', "s2": '{"sum": 5}'}


def test_read_topic_with_schema(spark, tmp_path):
    from eventide.sources.sinks import read_topic, to_messages, write_topic

    df = spark.createDataFrame([("sensor_1", 5, 7)], "id string, ts bigint, vc int")
    write_topic(to_messages(df, ["id", "ts", "vc"]), str(tmp_path / "t"))
    got = read_topic(spark, str(tmp_path / "t"), schema="id string, ts bigint, vc int").collect()
    assert [(r.id, r.ts, r.vc) for r in got] == [("sensor_1", 5, 7)]


def test_registered_functions_agree_in_sql_and_inline(spark):
    from eventide.operators.udfs import SplitParts, code_point_length, scalar_udf, table_udf

    # Ids made up for the test, with accents, Chinese script and odd underscores.
    ids = [("sensor_12",), ("é_x",), ("传感器_1",), ("__a__b_",), ("___",), ("plain",)]
    df = spark.createDataFrame(ids, "id string")
    length = scalar_udf(spark, code_point_length, "int", "id_len_t")
    inline = {r.id: r.n for r in df.select("id", length("id").alias("n")).collect()}
    df.createOrReplaceTempView("ids_t")
    in_sql = {r.id: r.n for r in spark.sql("SELECT id, id_len_t(id) AS n FROM ids_t").collect()}
    assert inline == in_sql == {i: len(i) for (i,) in ids}

    table_udf(spark, SplitParts, "split_parts_t")
    sql_rows = sorted(map(tuple, spark.sql("SELECT i.id, p.word FROM ids_t i, LATERAL split_parts_t(i.id) p").collect()))
    api_rows = sorted(map(tuple, df.lateralJoin(SplitParts(F.col("id").outer())).select("id", "word").collect()))
    assert sql_rows == api_rows
    assert sorted(w for i, w in sql_rows if i == "__a__b_") == sorted(["", "", "a", "", "b"])
    assert all(i != "___" for i, _ in sql_rows)
