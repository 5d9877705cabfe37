"""Taking in a log as a stream, each row once and with the watermark that it met."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.arrival import arrival_watermark
from eventide.operators.ordered import plan_buckets
from eventide.streaming.runner import read_batches, run_available, stream_dir, stream_table, write_batch

_HIGH = "last_seq bigint, max_ts bigint"


def _high(spark: SparkSession, folder: str, batch: int) -> tuple[int | None, int | None]:
    """The largest ``seq`` and ``ts`` up to a batch, as saved with it."""
    row = read_batches(spark, f"{folder}/high/batch_id={batch}", _HIGH).first() if batch >= 0 else None
    return tuple(row) if row else (None, None)


def landed_stream(spark: SparkSession, root: str, job: str, log: str, *columns: str) -> DataFrame:
    """Take in what has arrived in ``log`` for ``job``, and return it as a stream of
    ``seq, ts``, ``columns``, ``W``, the largest ``ts`` of the rows that arrived before, and
    ``high``, that of all rows up to the end of the batch: later ones meet at least this.

    Segments must arrive in the order of ``seq``: a row whose ``seq`` is not beyond those of
    earlier batches is a copy.  What a batch needs of earlier ones is one saved row."""
    folder = f"{stream_dir(spark, job, root)}/landed"
    rows = stream_table(spark, root, log).select("seq", "ts", *columns)

    def batch(b: DataFrame, bid: int) -> None:
        last, high = _high(spark, folder, bid - 1)
        new = (b if last is None else b.where(F.col("seq") > last)).distinct()
        # Copies don't change a maximum, so maxima are taken of the rows as they came.
        now = b.agg(F.greatest(F.max("seq"), F.lit(last).cast("long")), F.greatest(F.max("ts"), F.lit(high).cast("long"))).first()
        met = arrival_watermark(new, "ts", "seq", buckets=plan_buckets(b, "seq", min_buckets=1), summary_from=b)
        met = met.withColumn("W", F.greatest("W", F.lit(high).cast("long"))).withColumn("high", F.lit(now[1]).cast("long"))
        write_batch(met, f"{folder}/rows", bid)
        write_batch(spark.createDataFrame([tuple(now)], _HIGH), f"{folder}/high", bid)

    run_available(rows, f"{folder}/checkpoint", batch=batch)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + ", W bigint, high bigint"
    return spark.readStream.schema(schema).parquet(f"{folder}/rows").select("seq", "ts", *columns, "W", "high")


def highest_time(spark: SparkSession, root: str, job: str) -> int | None:
    """The largest ``ts`` that ``job`` has taken in."""
    folder = f"{stream_dir(spark, job, root)}/landed"
    return spark.read.schema(_HIGH).parquet(f"{folder}/high").agg(F.max("max_ts")).first()[0]
