"""Sensor feeds: raw CSV lines and the JSON message topic.

A line is ``id,ts,vc``.  It is split on commas with empty trailing fields
dropped; it is valid when exactly three fields remain, the id is non-empty and
``ts`` and ``vc`` are an optional ``-`` and ASCII digits that fit ``bigint`` and
``int``.  Valid lines are "readings"; the others go to a quarantine table.

A topic message is valid when its value is a JSON object with a string ``id``
and integer ``ts`` and ``vc``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.codec import strict_json_fields
from eventide.sources.tables import one_per_position, read_table

READING_SCHEMA = "id string, ts bigint, vc int"

_INTEGRAL = {"tinyint", "smallint", "int", "bigint"}


def line_pattern(schema: str, sep: str = ",", nonempty_text: bool = True) -> str:
    """Whole-line pattern of a delimited record: one group per field of
    ``schema`` (text: anything but the separator; integral: an optional
    ``-`` and ASCII digits), then any number of trailing separators, which
    stand for empty trailing fields.  The last field may not be empty, since
    an empty trailing field does not count."""
    fields = [f.strip().split() for f in schema.split(",")]
    sep_re = "".join("\\" + ch if ch in ".$|()[]{}^?*+\\" else ch for ch in sep)
    neg = f"[^{sep_re}]"
    groups = []
    for i, (_, typ) in enumerate(fields):
        last = i == len(fields) - 1
        if typ.lower() in _INTEGRAL:
            groups.append("(-?[0-9]+)")
        else:
            groups.append(f"({neg}+)" if nonempty_text or last else f"({neg}*)")
    return "^" + sep_re.join(groups) + f"(?:{sep_re})*\\z"


def parse_delimited(lines: DataFrame, schema: str, sep: str = ",", line: str = "line",
                    nonempty_text: bool = True) -> DataFrame:
    """Parse delimited text lines into typed fields, marking each line valid.

    A line is split on ``sep`` with empty trailing fields dropped; it is valid
    when exactly as many fields remain as ``schema`` has, every integral field
    is an optional ``-`` and ASCII digits that fit its type, and (with
    ``nonempty_text``) every text field is non-empty.  Adds ``valid`` and the
    typed fields; nothing is trimmed.  ``schema`` holds text and integral
    fields, for example ``"id string, ts bigint, vc int"``.  One whole-line
    regular expression does the splitting and the shape checks.
    """
    fields = [f.strip().split() for f in schema.split(",")]
    pat = line_pattern(schema, sep, nonempty_text)
    src = F.col(line)
    valid = F.coalesce(src.rlike(pat), F.lit(False))
    typed = []
    for i, (name, typ) in enumerate(fields):
        raw = F.regexp_extract(src, pat, i + 1)
        if typ.lower() in _INTEGRAL:
            value = raw.try_cast(typ)
            valid = valid & value.isNotNull()
        else:
            value = raw.cast(typ)
        typed.append(value.alias(name))
    keep = [c for c in lines.columns if c not in {"valid", *[n for n, _ in fields]}]
    return lines.select(*keep, valid.alias("valid"), *typed)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``valid``, ``id``, ``ts`` and ``vc`` to a table of ``line`` values."""
    return parse_delimited(lines, READING_SCHEMA, ",")


def parse_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a ``(seq, line)`` table into typed readings and quarantined lines."""
    c = classify_lines(lines)
    good = c.where("valid").select("seq", "id", "ts", "vc")
    bad = c.where("NOT valid").select("seq", "line")
    return good, bad


def readings(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings of the sensor line feed, one per ``seq``:
    ``seq, id, ts (ms), vc``."""
    lines = read_table(spark, root, "sensor_lines", ["seq", "line"])
    good, _ = parse_records(lines)
    return one_per_position(good, ["seq"])


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "sensor_lines", ["seq", "line"])
    _, bad = parse_records(lines)
    return one_per_position(bad, ["seq"])


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``valid``, ``id``, ``ts`` and ``vc`` decoded from ``msg_value``."""
    valid, values = strict_json_fields(F.col("msg_value"), [("id", "string"), ("ts", "bigint"), ("vc", "int")])
    keep = [c for c in messages.columns if c not in ("valid", "id", "ts", "vc")]
    return messages.select(*keep, valid.alias("valid"), *values)


def topic_readings(spark: SparkSession, root: str) -> DataFrame:
    """Valid topic messages, one per (partition, offset):
    ``msg_partition, msg_offset, msg_time, id, ts, vc``."""
    msgs = read_table(spark, root, "sensor_messages", ["msg_partition", "msg_offset", "msg_time", "msg_value"])
    dec = decode_messages(msgs).where("valid")
    return one_per_position(dec.select("msg_partition", "msg_offset", "msg_time", "id", "ts", "vc"),
                            ["msg_partition", "msg_offset"])
