"""User aggregates in four parts: order and splitting must not matter, and only
accumulators may be shuffled."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from eventide.catalog import JOBS, REFERENCE_SQL
from eventide.operators.udfs import MergeableAggregate, mergeable_aggregate
from eventide.plans.sensors import LevelSpread
from tests.reference_check import compare


class Mean(MergeableAggregate):
    accumulator = "total double, n bigint"

    def create(self):
        return 0.0, 0

    def add(self, acc, value, weight):
        return (acc[0], acc[1]) if value is None else (acc[0] + value * weight, acc[1] + weight)

    def merge(self, a, b):
        return a[0] + b[0], a[1] + b[1]

    def result(self, acc):
        return acc[0] / acc[1] if acc[1] else None


@given(st.lists(st.integers(-2**31, 2**31 - 1), min_size=1), st.randoms())
def test_spread_split_and_merged_at_random(levels, rnd):
    spread, parts = LevelSpread(), [LevelSpread().create() for _ in range(4)]
    for level in levels:
        i = rnd.randrange(4)
        parts[i] = spread.add(parts[i], level)
    rnd.shuffle(parts)
    while len(parts) > 1:
        parts.append(spread.merge(parts.pop(), parts.pop(0)))
    assert spread.result(parts[0]) == max(levels) - min(levels)


@pytest.mark.parametrize("held", [1, 100_000])
def test_null_keys_and_full_tasks(spark, held):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([1, None]), rnd.choice([None, 2, 5]), rnd.randint(1, 3)) for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, j int, v int, w int").repartition(7)
    got = {(r.k, r.j): r.mean for r in mergeable_aggregate(df, ["k", "j"], ["v", "w"], Mean(), "mean double", held).collect()}
    want = {}
    for key in {r[:2] for r in rows}:
        values = [(v, w) for *k, v, w in rows if tuple(k) == key and v is not None]
        want[key] = sum(v * w for v, w in values) / sum(w for _, w in values)
    assert got == pytest.approx(want)
    assert mergeable_aggregate(df, [], ["v", "w"], Mean(), "mean double").count() == 1
    assert mergeable_aggregate(df.limit(0), ["k"], ["v", "w"], Mean(), "mean double").count() == 0


def test_only_accumulators_are_shuffled(spark, root_small):
    df = JOBS["level_spread_udaf"](spark, root_small)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("RepartitionByExpression")
    assert "MapInArrow merge" in above and "MapInArrow fold" in below
    assert compare(df, REFERENCE_SQL["level_spread_udaf"], root_small) is None


def test_odd_tables(spark, root_odd):
    assert compare(JOBS["level_spread_udaf"](spark, root_odd), REFERENCE_SQL["level_spread_udaf"], root_odd) is None
