"""Column expressions on small rows built here, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from eventide.functions.codec import strict_json_fields
from eventide.functions.text import tokens
from eventide.functions.time import local_day, next_local_midnight
from eventide.sources.sensors import parse_records


def test_tokens_keep_inner_drop_trailing(spark):
    rows = [("a b",), ("",), (" a",), ("a  b",), ("a b  ",), ("   ",), ("a\tb c",), ("Kalo kalo",)]
    got = [r.t for r in spark.createDataFrame(rows, "line string").select(tokens(F.col("line")).alias("t")).collect()]
    assert got == [["a", "b"], [""], ["", "a"], ["a", "", "b"], ["a", "b"], [], ["a\tb", "c"], ["Kalo", "kalo"]]


def test_parse_sensor_lines_edge_cases(spark):
    lines = [(1, "sensor_1,1000,5"), (2, "sensor_1,1000,5,,"), (3, " sensor_2 ,1000,5"), (4, "sensor_1, 1000,5"),
             (5, "sensor_1,1000,n/a"), (6, "sensor_1,1000,37.5"), (7, "sensor_1,1000"), (8, "sensor_1,1000,5,6"),
             (9, ""), (10, ",1000,5"), (11, "sensor_1;1000;5"), (12, "SENSOR_3,-7,-2"),
             (13, "s,99999999999999999999,1"), (14, "s,1,3000000000"), (15, "s,1,2\n"), (16, "s,007,08")]
    good, bad = parse_records(spark.createDataFrame(lines, "seq bigint, line string"))
    g = {r.seq: (r.id, r.ts, r.vc) for r in good.collect()}
    assert g == {1: ("sensor_1", 1000, 5), 2: ("sensor_1", 1000, 5), 3: (" sensor_2 ", 1000, 5),
                 12: ("SENSOR_3", -7, -2), 16: ("s", 7, 8)}
    assert sorted(r.seq for r in bad.collect()) == [4, 5, 6, 7, 8, 9, 10, 11, 13, 14, 15]


def test_strict_json(spark):
    # Message values made up for the test, some deliberately malformed.
    vals = ['{"id": "s1", "ts": 5, "vc": 3}', '{"vc": 3, "ts": 5, "id": "s1", "x": [1]}', '{"id": "s1", "ts": 5, "vc": "3"}',
            '{"id": null, "ts": 5, "vc": 3}', '{"id": 7, "ts": 5, "vc": 3}', '{"id": "s1", "ts": 5', '',
            '{"id": "s1", "ts": 5}', '{"id": "s1", "ts": 5, "vc": 37.5}', '[1, 2]', '{"id":"s1","ts":5,"vc":3000000000}']
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    valid, values = strict_json_fields(F.col("v"), [("id", "string"), ("ts", "bigint"), ("vc", "int")])
    got = [(r.valid, r.id, r.ts, r.vc) for r in df.select(valid.alias("valid"), *values).collect()]
    assert [g[0] for g in got] == [True, True] + [False] * 9
    assert got[1][1:] == ("s1", 5, 3)


def test_local_day_and_next_midnight(spark):
    # 15:59:59 and 16:00:00 UTC fall on different UTC+8 days.
    ts = [int(dt.datetime(2026, 3, 2, 15, 59, 59, tzinfo=dt.timezone.utc).timestamp()),
          int(dt.datetime(2026, 3, 2, 16, 0, 0, tzinfo=dt.timezone.utc).timestamp()), 0]
    df = spark.createDataFrame([(t,) for t in ts], "ts bigint")
    got = df.select(local_day(F.col("ts")).alias("d"), next_local_midnight(F.col("ts")).alias("m")).collect()
    assert got[0].d == dt.date(2026, 3, 2) and got[1].d == dt.date(2026, 3, 3)
    assert got[0].m == dt.datetime(2026, 3, 2, 16, 0, 0) and got[1].m == dt.datetime(2026, 3, 3, 16, 0, 0)
    assert got[2].d == dt.date(1970, 1, 1)


def test_parse_delimited_other_schema(spark):
    from eventide.sources.sensors import parse_delimited

    # Pipe-separated lines made up for the test.
    lines = [("a|1|x|2",), ("a|1||2||",), ("|1|x|2",), ("a|1|x",), ("a|+1|x|2",), ("a|1|x|2|3",), ("a|1|x|128",)]
    df = spark.createDataFrame(lines, "line string")
    got = parse_delimited(df, "k string, n bigint, t string, m tinyint", "|", nonempty_text=False).collect()
    assert [r.valid for r in got] == [True, True, True, False, False, False, False]
    assert (got[1].k, got[1].n, got[1].t, got[1].m) == ("a", 1, "", 2)


def test_separators_that_are_pattern_characters(spark):
    from eventide.functions.text import split_keep_inner
    from eventide.sources.sensors import parse_delimited

    # Lines made up for the test.
    df = spark.createDataFrame([("a.1.2",), ("a.1.2..",), ("a$1$2",), ("a.b.1",)], "line string")
    dots = parse_delimited(df, "k string, n int, m int", ".").collect()
    assert [r.valid for r in dots] == [True, True, False, False]
    dollars = parse_delimited(df, "k string, n int, m int", "$").collect()
    assert [r.valid for r in dollars] == [False, False, True, False]
    parts = [r.p for r in df.select(split_keep_inner(F.col("line"), ".").alias("p")).collect()]
    assert parts == [["a", "1", "2"], ["a", "1", "2"], ["a$1$2"], ["a", "b", "1"]]
