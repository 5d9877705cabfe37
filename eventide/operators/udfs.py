"""User-function surface: registered scalar functions, table functions for
lateral joins, mergeable aggregates and per-task resources.  Functions with
state and timers by key are in :mod:`eventide.streaming.keyed`.

Built-in functions are preferred everywhere; these exist for user code that
has no built-in equivalent.  All Python code runs on Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf, udtf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventide.session import ship_package


def scalar_udf(spark: SparkSession, fn: Callable[[pd.Series], pd.Series], return_type: str, name: str):
    """Register a vectorised scalar function under ``name`` for SQL; returns
    the function for inline use."""
    ship_package(spark)
    f = pandas_udf(fn, return_type)
    spark.udf.register(name, f)
    return f


def table_udf(spark: SparkSession, cls: type, name: str):
    """Register a table function class (``eval`` yields rows) for SQL
    ``LATERAL`` use; returns it for ``lateralJoin`` in the DataFrame API."""
    ship_package(spark)
    spark.udtf.register(name, cls)
    return cls


def aggregate_udf(fn: Callable[[pd.Series], Any], return_type: str):
    """A vectorised user aggregate (grouped-aggregate pandas function); it
    sees each group whole, so keep it to bounded groups (windows)."""

    def aggregate(values: pd.Series) -> object:
        return fn(values)

    return pandas_udf(aggregate, return_type)


class MergeableAggregate:
    """A user aggregate in four parts.  ``accumulator`` is the DDL of the tuple that the
    parts exchange; merging in any order must give the same result."""

    accumulator: str

    def create(self) -> tuple:
        raise NotImplementedError

    def add(self, acc: tuple, *values: Any) -> tuple:
        raise NotImplementedError

    def merge(self, a: tuple, b: tuple) -> tuple:
        raise NotImplementedError

    def result(self, acc: tuple) -> Any:
        raise NotImplementedError


def mergeable_aggregate(df: DataFrame, keys: Sequence[str], columns: Sequence[str], aggregate: MergeableAggregate,
                        out: str, held: int = 100_000) -> DataFrame:
    """Aggregate ``columns`` per ``keys`` (null is a key) into ``out`` (DDL of one column).

    Every task first folds its rows into one accumulator for each key, so only accumulators
    are shuffled and a frequent key is no burden to one task.  A task holds at most about
    ``held`` of them at once; further ones for the same key are merged later."""
    ship_package(df.sparkSession)
    keys, k = list(keys), len(keys)
    fields = df.select(*keys).schema
    partial_schema = StructType([*fields, *StructType.fromDDL(aggregate.accumulator)])
    result_schema = StructType([*fields, *StructType.fromDDL(out)])

    def batch(rows: list[tuple], schema: StructType) -> pa.RecordBatch:
        arrow = to_arrow_schema(schema)
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(arrow)], schema=arrow)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accs: dict[tuple, tuple] = {}
        for part in batches:
            for row in zip(*(column.to_pylist() for column in part.columns)):
                key = row[:k]
                accs[key] = aggregate.add(accs[key] if key in accs else aggregate.create(), *row[k:])
            if len(accs) > held:
                yield batch([(*key, *acc) for key, acc in accs.items()], partial_schema)
                accs = {}
        yield batch([(*key, *acc) for key, acc in accs.items()], partial_schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Accumulators come sorted by key."""
        current: list[tuple] = []
        for part in batches:
            done = []
            for row in zip(*(column.to_pylist() for column in part.columns)):
                key, acc = row[:k], row[k:]
                if current and current[0][0] == key:
                    current = [(key, aggregate.merge(current[0][1], acc))]
                else:
                    done += current
                    current = [(key, acc)]
            yield batch([(*key, aggregate.result(acc)) for key, acc in done], result_schema)
        yield batch([(*key, aggregate.result(acc)) for key, acc in current], result_schema)

    partials = df.select(*keys, *columns).mapInArrow(fold, partial_schema)
    met = partials.repartition(*keys).sortWithinPartitions(*keys) if keys else partials.repartition(1)
    return met.mapInArrow(merge, result_schema)


def table_aggregate(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                    schema: str) -> DataFrame:
    """A user table aggregate: each key's rows in, zero or more rows out."""
    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInPandas(fn, schema)


def map_with_resource(df: DataFrame, open_fn: Callable[[], Any], fn: Callable[[Any, pd.DataFrame], pd.DataFrame],
                      close_fn: Callable[[Any], None], schema: str) -> DataFrame:
    """Map batches with a resource opened once per task and closed at task
    end, also when the task fails."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_fn()
        try:
            for b in batches:
                yield fn(resource, b)
        finally:
            close_fn(resource)

    ship_package(df.sparkSession)
    return df.mapInPandas(run, schema)


def split_keep_inner_py(text: str, sep: str) -> list[str]:
    """Split keeping inner empty parts and dropping trailing ones (an empty
    text is one empty part)."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@udtf(returnType="word: string")
class SplitParts:
    """Table function: one row per ``_``-separated part of a text."""

    def eval(self, text: str):
        if text is None:
            return
        for part in split_keep_inner_py(text, "_"):
            yield (part,)


def code_point_length(s: pd.Series) -> pd.Series:
    """Length in Unicode code points (Python string length)."""
    return s.str.len().astype("Int32")
