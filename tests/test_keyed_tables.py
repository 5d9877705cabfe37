"""Keyed tables: an upsert rewrites only the parts that hold its keys, a replay nothing."""

import glob
import os

from pyspark.sql import functions as F

from eventide.sources.sinks import keyed_table, read_keyed_table, upsert_table


def content(spark, path):
    return dict(map(tuple, read_keyed_table(spark, path).collect()))


def test_an_update_of_one_key_rewrites_one_part(spark, tmp_path):
    path = str(tmp_path / "t")
    upsert_table(spark.range(1000).select("id", F.lit("a").alias("v")), path, ["id"], spread=16)
    before = keyed_table(spark, path)
    kept = read_keyed_table(spark, path)
    upsert_table(spark.createDataFrame([(7, "b")], "id bigint, v string"), path, ["id"])
    after = keyed_table(spark, path)
    assert len(before.parts) == 16 and sum(before.parts[p] != after.parts[p] for p in after.parts) == 1
    assert len(glob.glob(os.path.join(path, "v00000002", "__part=*"))) == 1
    assert content(spark, path) == {i: "b" if i == 7 else "a" for i in range(1000)}
    assert kept.where("v = 'b'").count() == 0  # a version read before stays as it was


def test_merging_and_replayed_batches(spark, tmp_path):
    path = str(tmp_path / "t")
    add = lambda old, new: old.unionByName(new).groupBy("k").agg(F.sum("n").alias("n"))
    batches = [[("a", 1), (None, 2)], [("a", 10), ("b", 5)], []]
    for number, rows in enumerate(batches):
        for _ in range(2):  # every batch comes twice
            upsert_table(spark.createDataFrame(rows, "k string, n bigint"), path, ["k"], merge=add, batch=number)
    assert content(spark, path) == {"a": 11, None: 2, "b": 5}


def test_a_broken_off_upsert_leaves_the_table(spark, tmp_path):
    path = str(tmp_path / "t")
    upsert_table(spark.createDataFrame([(1, "a")], "id bigint, v string"), path, ["id"])
    # What an upsert leaves that stopped before its last step: files that no version names.
    spark.createDataFrame([(1, "lost")], "id bigint, v string").write.parquet(f"{path}/v00000002/__part=0")
    assert content(spark, path) == {1: "a"}
    upsert_table(spark.createDataFrame([(2, "b")], "id bigint, v string"), path, ["id"])
    assert content(spark, path) == {1: "a", 2: "b"}


def test_table_without_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    none = spark.createDataFrame([], "id bigint, v string")
    assert upsert_table(none, path, ["id"]).columns == ["id", "v"] and upsert_table(none, path, ["id"]).count() == 0
    upsert_table(spark.createDataFrame([(2, "b")], "id bigint, v string"), path, ["id"])
    assert content(spark, path) == {2: "b"}
