"""Streams that keep their result in keyed tables: any interleaving of the logs, stops,
and what an update rewrites."""

import os

import pytest

from eventide.catalog import JOBS, REFERENCE_SQL
from eventide.sources.sinks import keyed_table
from eventide.streaming.runner import stream_dir
from tests.reference_check import compare

LOGS = {"user_profile_store": ["user_behavior", "ad_click_log", "login_log", "marketing_log"],
        "switch_control_stream": ["sensor_lines", "control_switch"]}


@pytest.mark.parametrize("job", LOGS)
@pytest.mark.parametrize("turned", [False, True])
def test_result_does_not_depend_on_interleaving(spark, root_odd, tmp_path, job, turned):
    root, logs = str(tmp_path), LOGS[job]
    parts = {}
    for name in logs:
        df = spark.read.parquet(os.path.join(root_odd, f"{name}.parquet"))
        cut = df.approxQuantile("seq", [0.5], 0.0)[0]
        parts[name] = [df.where(df.seq <= cut), df.where(df.seq > cut)]
    # The first log is ahead of the others by one batch, or behind.
    ahead, behind = (logs[:1], logs[1:]) if not turned else (logs[1:], logs[:1])
    steps = [[(n, 0) for n in ahead] + [(n, None) for n in behind], [(n, 1) for n in ahead] + [(n, 0) for n in behind],
             [(n, 1) for n in behind]]
    for step in steps:
        for name, i in step:
            rows = parts[name][0].limit(0) if i is None else parts[name][i]
            rows.coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")
        JOBS[job](spark, root)
    assert compare(JOBS[job](spark, root), REFERENCE_SQL[job], root_odd) is None


def test_an_event_of_one_user_rewrites_one_part(spark, root_odd, tmp_path):
    root = str(tmp_path)
    for name in LOGS["user_profile_store"]:
        spark.read.parquet(os.path.join(root_odd, f"{name}.parquet")).write.parquet(f"{root}/{name}.parquet")
    JOBS["user_profile_store"](spark, root)
    path = f"{stream_dir(spark, 'user_profile_store', root)}/profiles"
    before = keyed_table(spark, path)
    # A login made up for the test.
    spark.createDataFrame([(10**12, 5, "::1", "fail", 1_772_409_600)], "seq bigint, user_id bigint, ip string, event_type string, ts bigint") \
        .write.mode("append").parquet(f"{root}/login_log.parquet")
    JOBS["user_profile_store"](spark, root)
    after = keyed_table(spark, path)
    assert len([p for p in after.parts if after.parts[p] != before.parts.get(p)]) == 1
