"""Helpers shared by the text operators: staged tables, labelled rows, batches."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import checkpoint_dir, ship_package
from eventide.sources.tables import table_location


def read_documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The ``documents`` table under ``root``, pruned to ``columns``."""
    df = spark.read.parquet(table_location(root, "documents"))
    return df.select(*columns) if columns else df


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared folder in ``spark.checkpoint.dir``."""
    return f"{checkpoint_dir(spark)}/eventide-llm/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The written table ends the lineage: what follows it reads files that
    survive the loss of any executor, and no expensive step runs twice.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(key: Column, folds: int) -> Column:
    """The fold of a row: crc32 of its key written as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def utf8(column: str = "text") -> Column:
    """Text as UTF-8 bytes with null as empty.

    Tasks split and lower-case bytes: ``bytes.split`` cuts at the six ASCII
    white-space characters only and ``bytes.lower`` changes A-Z only, and both
    are several times faster than the same work on ``str``.
    """
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def sliced(batches: Iterator[pa.RecordBatch], max_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` at most.

    Batches are bounded by rows; a run of very long texts would otherwise
    become Python objects all at once.  A single longer row stays whole.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        step = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, max_bytes)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, name: str) -> DataFrame:
    """At most ``rows`` labelled documents as ``text, label``, for fitting a model.

    ``labels`` has ``doc_id`` and ``label``; null labels are left out.  The rows
    with the smallest hashed ids are taken, so reruns agree.  Only the sampled
    ids, bounded by ``rows``, are broadcast; texts stay where they are.
    """
    ids = (labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
           .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return staged(texts.join(F.broadcast(ids), "doc_id").select("text", "label"), name)


def with_text_columns(docs: DataFrame, model: Any, compute: Callable[[Any, list[str | None]], dict[str, list]],
                      fields: str, keep_text: bool = True) -> DataFrame:
    """Add columns computed from whole texts in Arrow batches.

    ``compute(model, texts)`` returns a list for each of ``fields`` (DDL); the
    model, whose size the caller bounds, is broadcast once.  Columns of ``docs``
    with one of these names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    types = {f.split()[0]: {"long": pa.int64(), "double": pa.float64(), "string": pa.string()}[f.split()[1]]
             for f in fields.split(", ")}
    base = docs.drop(*types)
    kept = [f for f in base.schema if keep_text or f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            added = compute(shared.value, batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), *(pa.array(added[n], t) for n, t in types.items())],
                [*(f.name for f in kept), *types])

    return base.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), fields]))


def logistic(x: float) -> float:
    """1 / (1 + exp(-x)) without overflow."""
    return 1 / (1 + math.exp(-x)) if x > -500 else 0.0
