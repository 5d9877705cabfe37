"""Work by key on streams, in Spark's own checkpointed state with its event-time timers.

Users write a :class:`pyspark.sql.streaming.StatefulProcessor`; :func:`process_by_key` runs
it.  :class:`InTimeOrder` is one for work that needs a key's rows in the order of their times.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

# Added to event times, so that no row counts as late (see process_by_key).
_AHEAD_DAYS = 3650


def named(rows: Iterable[tuple], columns: Sequence[str]) -> Iterator[Row]:
    """Output rows of a processor."""
    return map(lambda values, row=Row(*columns): row(*values), rows)


def process_by_key(rows: DataFrame, keys: Sequence[str], processor: StatefulProcessor, schema: str,
                   time: Column | None = None) -> DataFrame:
    """Run ``processor`` over the rows of each key.

    With ``time`` (a timestamp) its event-time timers fire once the largest time of earlier
    batches has reached them.  Spark would also drop rows behind that watermark; which rows
    are too late is for the job to say, so times are moved ahead and the watermark back by
    as much.  Start the query within :func:`eventide.streaming.runner.keyed_state_store`.
    """
    # Spark also unpickles the processor in a process that doesn't see shipped packages.
    for module in {__name__, *(cls.__module__ for cls in type(processor).__mro__)}:
        if module.split(".")[0] not in ("builtins", "abc", "pyspark", "__main__"):
            cloudpickle.register_pickle_by_value(sys.modules[module])
    mode = "None"
    if time is not None:
        mode = "EventTime"
        rows = rows.withColumn("__time", time + F.make_dt_interval(F.lit(_AHEAD_DAYS))).withWatermark("__time", f"{_AHEAD_DAYS} days")
    return rows.groupBy(*keys).transformWithState(processor, schema, "Append", mode)


def saved_state(spark: SparkSession, checkpoint: str, name: str, batch: int | None = None) -> DataFrame:
    """The state variable ``name`` of a query, or its aggregate of that name, by key: the
    key's columns and ``state``, as of the last batch or of ``batch``."""
    reader = spark.read.format("statestore")
    if batch is not None:
        reader = reader.option("batchId", batch)
    operator = spark.read.format("state-metadata").load(checkpoint).first()["operatorName"]
    if operator == "stateStoreSave":
        return reader.load(checkpoint).select("key.*", F.col("value")[name].alias("state"))
    saved = reader.option("stateVarName", name).load(checkpoint)
    return saved.select("key.*", F.col("list_element" if "list_element" in saved.columns else "value").alias("state"))


class InTimeOrder(StatefulProcessor):
    """Takes the rows of each key in the order of (``ts``, ``seq``).

    A row waits until no earlier one can follow: later arrivals are at most ``delay``
    behind the watermark ``W`` that they meet.  Subclasses give ``row`` (the DDL of a waiting
    row, ``ts`` and ``seq`` first), ``memory`` (that of what they remember), its ``start``,
    the output ``columns``, and ``step``, which takes rows in order and returns the new
    memory and the output rows."""

    row: str
    memory: str
    start: tuple
    columns: list[str]

    def __init__(self, delay: int):
        self.delay = delay

    def step(self, key, memory: tuple, rows: list[tuple]) -> tuple[tuple, list[tuple]]:
        raise NotImplementedError

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.waiting = handle.getListState("waiting", self.row)
        self.state = handle.getValueState("memory", self.memory)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        new, names = list(rows), [f.split()[0] for f in self.row.split(", ")]
        bound = max(max(r["ts"], r["W"] or 0) for r in new) - self.delay
        held = [tuple(r) for r in self.waiting.get()] if self.waiting.exists() else []
        ordered = sorted(held + [tuple(r[c] for c in names) for r in new])
        ready = [r for r in ordered if r[0] <= bound]
        if ready:
            memory, out = self.step(key[0], tuple(self.state.get()) if self.state.exists() else self.start, ready)
            self.state.update(memory)
            yield from named(out, self.columns)
        if len(ready) < len(ordered):
            self.waiting.put(ordered[len(ready):])
        else:
            self.waiting.clear()

    def close(self) -> None:
        pass


def unfinished(spark: SparkSession, checkpoint: str, key: str, processor: InTimeOrder, schema: str) -> DataFrame:
    """What ``processor`` would return if no row came before those that still wait."""
    waiting = saved_state(spark, checkpoint, "waiting").withColumnRenamed("state", "row")
    memory = saved_state(spark, checkpoint, "memory").withColumnRenamed("state", "memory")

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        memory, rows = group["memory"].iloc[0], sorted(tuple(r.values()) for r in group["row"])
        _, out = processor.step(group[key].iloc[0], tuple(memory.values()) if memory else processor.start, rows)
        return pd.DataFrame(out, columns=processor.columns)

    return waiting.join(memory, key, "left").groupBy(key).applyInPandas(finish, schema)
