"""Physical plans keep the properties the jobs rely on at scale."""

from pyspark.sql import functions as F

from eventide.catalog import JOBS, REFERENCE_SQL
from eventide.plans import clickstream
from eventide.sources.tables import read_events
from tests.reference_check import compare


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_reads_only_its_columns_and_limits_before_the_shuffle(spark, root_small):
    plan = _plan(clickstream.hot_items(spark, root_small))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert schemas and all("category_id" not in s and "user_id" not in s for s in schemas)
    assert "WindowGroupLimit" in plan
    assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan


def test_dedup_is_a_hash_aggregate(spark, root_small):
    plan = _plan(read_events(spark, root_small, "user_behavior", ["behavior", "ts"]).groupBy("behavior").count())
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_filters_reach_the_scan(spark, root_small):
    df = read_events(spark, root_small, "order_log", ["event_type", "tx_id"]).where(F.col("event_type") == "pay")
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,pay)]" in _plan(df)


def test_ordered_jobs_plan_once_on_the_feed(spark, root_small):
    """Ranges come from the feed as it is read, so a job's own plan derives readings once
    (for rows) and at most once more (for watermarks), however many steps follow."""
    for name, scans in [("rolling_sum_min_max", 1), ("running_top3_levels", 1), ("retract_changelog_sums", 1),
                        ("sensor_jump_alerts", 1), ("over_two_row_sum", 2), ("match_next", 2), ("match_followed_by", 2),
                        ("match_greedy", 2)]:
        plan = JOBS[name](spark, root_small)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [") == scans, (name, plan)


def test_planning_is_one_pass(spark, root_small):
    tracker, group = spark.sparkContext.statusTracker(), "planning"
    spark.sparkContext.setJobGroup(group, "count the jobs of planning")
    try:
        JOBS["match_greedy"](spark, root_small)
        stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # One aggregate: a scan with partial results and their sum.  Reading schemas is no pass over rows.
    assert len([s for s in stages if s and "ordered.py" in s.name and s.numCompletedTasks]) == 2


def test_funnel_deals_events_before_it_holds_any(spark, root_small):
    """Tasks that hash events get a bounded number of them, and reading tasks hash none."""
    plan = _plan(clickstream.hourly_behavior_funnel(spark, root_small))
    assert "HashAggregate" not in plan[plan.rindex("REPARTITION_BY_NUM"):]


def test_a_hot_user_does_not_cost_others_a_shuffle(spark, root_small):
    got = clickstream.user_behavior_sessions(spark, root_small, hot_key_rows=50)
    lines = _plan(got).split("Union\n")[1].splitlines()
    others = [line for line in lines if line[lines[0].index(":")] == ":"]
    # One for copies of an event, one for the events of a user.
    assert sum("Exchange hashpartitioning" in line for line in others) == 2
    assert compare(got, REFERENCE_SQL["user_behavior_sessions"], root_small) is None
