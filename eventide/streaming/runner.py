"""Stream sources, checkpoints and exactly-once batch writers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import checkpoint_dir, source_tag
from eventide.sources.sinks import _fs
from eventide.sources.tables import SCHEMAS, table_location


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Declare the log ``name`` under ``root`` as a file stream.

    The log is either one Parquet file ``name.parquet`` or a folder of that
    name holding its segments; new segments are picked up as they land, in
    the order they were written.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    loc = table_location(root, name)
    fs, path = _fs(spark, loc)
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return reader.parquet(loc)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


STATE_LABEL_CONF = "spark.eventide.stateLabel"

# Layout version of the state kept by continuous jobs; a new layout starts
# new state instead of resuming an incompatible one.
STATE_VERSION = 4


def stream_dir(spark: SparkSession, job: str, root: str) -> str:
    """Folder holding a streaming job's checkpoint and state.  The optional
    session setting ``spark.eventide.stateLabel`` names a separate set of
    state, for example to replay the same input as a new job."""
    label = spark.conf.get(STATE_LABEL_CONF, None)
    suffix = f"/{label}" if label else ""
    return f"{checkpoint_dir(spark)}/eventide-streams-v{STATE_VERSION}/{job}/{source_tag(root)}{suffix}"


def run_available(df: DataFrame, checkpoint: str, *, output_mode: str = "append",
                  batch: Callable[[DataFrame, int], None] | None = None, sink: str | None = None,
                  name: str | None = None) -> None:
    """Run a streaming query until all available input is consumed."""
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if batch is not None:
        w = w.foreachBatch(batch)
    else:
        w = w.format("parquet").option("path", sink)
    if name:
        w = w.queryName(name)
    q = w.trigger(availableNow=True).start()
    q.awaitTermination()


def persisted(fn):
    """Run a micro-batch function on the batch kept in memory: the batch is
    used by several actions and would otherwise be recomputed for each."""

    def run(b: DataFrame, bid: int) -> None:
        b = b.persist()
        try:
            fn(b, bid)
        finally:
            b.unpersist()

    return run


@contextmanager
def keyed_state_store(spark: SparkSession) -> Iterator[None]:
    """Start queries with the state store that typed keyed state needs (RocksDB)."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one micro-batch's rows to their own folder, replacing what a
    replay of the same batch wrote before; ``partition_by`` sub-divides it
    so later reads can skip what they do not need."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows written by :func:`write_batch` (without the batch column).

    With a ``schema``, a folder that is missing or holds no data file yet gives no
    rows.  Any other trouble with reading is an error: taken for an empty table, it
    would silently drop a job's state."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if schema is None or error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)
    return df.drop("batch_id")


def dedup_stream(df: DataFrame, keys, event_time=None, within: str | None = None) -> DataFrame:
    """One row per ``keys`` on a stream.

    Exact by default: the state holds every key seen, forever.  With
    ``within`` (for example ``"2 hours"``) and ``event_time`` (a column
    expression for a timestamp) the state only remembers keys for that long
    past the watermark, which bounds it; a copy arriving later than that is
    then kept a second time, so results can change.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if within is None:
        return df.dropDuplicates(keys)
    timed = df.withColumn("__dedup_time", event_time).withWatermark("__dedup_time", within)
    return timed.dropDuplicatesWithinWatermark(keys).drop("__dedup_time")
