"""Reading the event-log tables.

Every log carries an arrival position (``seq``, or ``msg_partition`` and
``msg_offset`` for the topic).  A redelivered row repeats exactly, position
included, so "one event per position" is a dedup on the position columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Explicit schemas of the logs (DDL), so that a stream can be declared over them.
SCHEMAS = {
    "user_behavior": "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, ts bigint",
    "ad_click_log": "seq bigint, user_id bigint, ad_id bigint, province string, city string, ts bigint",
    "login_log": "seq bigint, user_id bigint, ip string, event_type string, ts bigint",
    "order_log": "seq bigint, order_id bigint, event_type string, tx_id string, ts bigint",
    "receipt_log": "seq bigint, tx_id string, pay_channel string, ts bigint",
    "marketing_log": "seq bigint, user_id bigint, behavior string, channel string, ts bigint",
    "sensor_lines": "seq bigint, line string",
    "sensor_messages": "msg_partition int, msg_offset bigint, msg_key string, msg_value string, msg_time timestamp",
    "word_lines": "line_no bigint, received_ms bigint, line string",
    "control_switch": "seq bigint, ts bigint, value string",
}

# Arrival-position columns of each log.
POSITION = {
    "sensor_messages": ("msg_partition", "msg_offset"),
    "word_lines": ("line_no",),
}


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` under ``root``; ``columns`` prunes the scan."""
    df = spark.read.parquet(table_location(root, name))
    return df.select(*columns) if columns else df


def read_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Declare table ``name`` as a file stream with its fixed schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table_location(root, name))


def one_per_position(df: DataFrame, position: Sequence[str] = ("seq",)) -> DataFrame:
    """Keep one row per arrival position.

    Copies of an event are identical in every column, so distinct rows are
    one per position.  ``distinct`` is a hash aggregate with no buffer: Spark
    drops copies map-side before the shuffle, so a hot group of copies never
    reaches one task whole (``dropDuplicates`` would keep a ``first`` of each
    string column and fall back to a sort-based aggregate).
    """
    return df.distinct()


def read_events(spark: SparkSession, root: str, name: str,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Read a log with one row per arrival position."""
    pos = POSITION.get(name, ("seq",))
    cols = None
    if columns:
        cols = list(dict.fromkeys([*pos, *columns]))
    return one_per_position(read_table(spark, root, name, cols), pos)


def views_exact(df: DataFrame) -> DataFrame:
    """Page views spelled exactly ``pv``."""
    return df.where(F.col("behavior") == "pv")


def views_any_case(df: DataFrame) -> DataFrame:
    """Page views spelled ``pv`` in any case (surrounding spaces do count)."""
    return df.where(F.lower(F.col("behavior")) == "pv")


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """A text file or folder as one ``value`` row per line."""
    return (spark.readStream if streaming else spark.read).text(path)


def read_csv(spark: SparkSession, path: str, schema: str, sep: str = ",", streaming: bool = False) -> DataFrame:
    """A headerless delimited table with a declared schema (no inference;
    malformed values become null)."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(schema).option("sep", sep).option("header", "false").option("mode", "PERMISSIVE").csv(path)
