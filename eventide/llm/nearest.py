"""Nearest neighbours of embedding vectors through an inverted multi-index.

Each half of the (normalised) vectors is quantised by its own centroids, and a pair of
centroids names a cell, so a few centroids divide the space into very many cells.  A
search visits cells in order of the summed distance of their two centroids, taken from a
heap, until they hold enough rows, and ranks these rows by their true cosine.  How many
rows are enough is measured: a bounded number of queries is compared with all rows, and
the search goes as far as their true neighbours lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import sliced, staged
from eventide.llm.whitening import matrix, usable
from eventide.session import ship_package
from eventide.sources.tables import table_location

SAMPLE_ROWS = 20_000   # vectors on which the centroids are fitted
CELL_ROWS = 256        # rows of a cell on average, while there are fewer than MAX_CENTROIDS
MAX_CENTROIDS = 512    # of each half
TRIAL_QUERIES = 256    # queries compared with all rows, to set the length of a search
RECALL = 0.97          # share of their neighbours that the search must reach
BLOCK_ROWS = 4096      # rows of a cell that a task holds at once


@dataclass
class MultiIndex:
    """``rows`` are the distinct vectors (``ids``, the smallest ids that share it, ``unit``
    and ``cell``); ``halves`` are the centroids and ``sizes`` the rows of each cell."""

    rows: DataFrame
    halves: tuple[np.ndarray, np.ndarray]
    sizes: np.ndarray
    k: int


def centroids(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """``k`` means of ``points``, starting from the first ones."""
    means = points[:k].copy()
    for _ in range(rounds):
        near = closest(points, means)
        held = np.bincount(near, minlength=k)
        sums = np.zeros_like(means)
        np.add.at(sums, near, points)
        means[held > 0] = sums[held > 0] / held[held > 0, None]
    return means


def closest(points: np.ndarray, means: np.ndarray) -> np.ndarray:
    return np.argmin((means * means).sum(axis=1) - 2 * points @ means.T, axis=1)


def cells_by_distance(query: np.ndarray, halves: tuple[np.ndarray, np.ndarray]) -> Iterator[int]:
    """Cells in rising order of the summed squared distances of their two centroids."""
    cut = halves[0].shape[1]
    near = [((part - means) ** 2).sum(axis=1) for part, means in zip((query[:cut], query[cut:]), halves)]
    first, second = (np.argsort(d, kind="stable") for d in near)
    a, b = (d[o].tolist() for d, o in zip(near, (first, second)))
    # The heap holds one pair for each centroid of the first half reached so far.
    heap = [(a[0] + b[0], 0, 0)]
    while heap:
        _, i, j = heappop(heap)
        yield int(first[i]) * len(b) + int(second[j])
        if j == 0 and i + 1 < len(a):
            heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        if j + 1 < len(b):
            heappush(heap, (a[i] + b[j + 1], i, j + 1))


def unpacked(column: pa.Array) -> np.ndarray:
    """Binary vectors as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist())).reshape(len(column), -1)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``id`` and ``unit``, the vector (second column) scaled to length 1 as packed doubles.

    Rows without an id are left out, and vectors that are null or zero or hold null or
    non-finite entries.  Shorter vectors count as filled with zeros.
    """
    ident, vector = vectors.columns
    ship_package(vectors.sparkSession)
    rows = vectors.where(F.col(ident).isNotNull() & usable(vector) & F.exists(vector, lambda c: c != 0)).select(
        F.col(ident).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            v = matrix(batch.column(1), width)
            v /= np.abs(v).max(axis=1, keepdims=True)
            v /= np.sqrt((v * v).sum(axis=1, keepdims=True))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r.tobytes() for r in v + 0.0], pa.binary())], ["id", "unit"])

    return rows.mapInArrow(scale, "id long, unit binary")


def build_index(units: DataFrame, k: int) -> MultiIndex | None:
    """Index all rows of ``units`` for searches of ``k`` neighbours; null without rows.

    Equal vectors are indexed once, with their ``k`` + 1 smallest ids: no search returns
    more of them, so a vector that a third of all rows share is one row here.  Centroids
    are fitted on ``SAMPLE_ROWS`` vectors at most; every row is indexed.
    """
    spark = units.sparkSession
    order = Window.partitionBy("unit").orderBy("id")
    vectors = staged(units.withColumn("at", F.dense_rank().over(order)).where(F.col("at") <= k + 1)
                     .groupBy("unit").agg(F.sort_array(F.collect_set("id")).alias("ids")), "vectors")
    n = vectors.count()
    if not n:
        return None
    sample = vectors.select("unit").orderBy(F.xxhash64("unit"), "unit").limit(SAMPLE_ROWS).toArrow()
    points = unpacked(sample.column(0).combine_chunks())
    cut, many = (points.shape[1] + 1) // 2, int(np.clip(round((n / CELL_ROWS) ** 0.5), 1, min(MAX_CENTROIDS, len(points))))
    halves = centroids(points[:, :cut], many), centroids(points[:, cut:], many)
    shared = spark.sparkContext.broadcast(halves)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            v, (one, two) = unpacked(batch.column("unit")), shared.value
            cell = closest(v[:, :cut], one) * len(two) + closest(v[:, cut:], two)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32())], ["unit", "ids", "cell"])

    rows = staged(vectors.mapInArrow(assign, "unit binary, ids array<long>, cell int"), "multi-index")
    sizes = np.zeros(many * many, np.int64)
    for r in rows.groupBy("cell").count().collect():
        sizes[r["cell"]] = r["count"]
    return MultiIndex(rows, halves, sizes, k)


def best_rows(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` largest scores of each row, in any order."""
    return np.argpartition(-scores, k - 1, axis=1)[:, :k] if k < scores.shape[1] else np.tile(np.arange(scores.shape[1]), (len(scores), 1))


def search_length(index: MultiIndex, trials: np.ndarray) -> int:
    """Rows a search must see to reach ``RECALL`` of the true neighbours of ``trials``.

    The trial queries are compared with all rows; each task returns its best few."""
    shared, k = index.rows.sparkSession.sparkContext.broadcast(trials), index.k + 1

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, cells = np.zeros((len(trials), 0)), np.zeros((len(trials), 0), int)
        for batch in sliced(batches):
            scores = np.hstack([scores, shared.value @ unpacked(batch.column(0)).T])
            cells = np.hstack([cells, np.tile(batch.column(1).to_numpy(), (len(trials), 1))])
            best = best_rows(scores, k)
            scores, cells = np.take_along_axis(scores, best, 1), np.take_along_axis(cells, best, 1)
        if scores.size:
            trial = np.repeat(np.arange(len(trials)), scores.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(trial, pa.int32()), pa.array(scores.ravel()), pa.array(cells.ravel(), pa.int32())],
                                             ["trial", "score", "cell"])

    found = index.rows.select("unit", "cell").mapInArrow(nearest, "trial int, score double, cell int")
    order = Window.partitionBy("trial").orderBy(F.desc("score"), "cell")
    seen = []
    wanted: dict[int, list[int]] = {}
    for r in found.withColumn("at", F.row_number().over(order)).where(F.col("at") <= k).collect():
        wanted.setdefault(r.trial, []).append(r.cell)
    for trial, cells in wanted.items():
        passed, rows = {}, 0
        for cell in cells_by_distance(trials[trial], index.halves):
            rows += int(index.sizes[cell])
            passed[cell] = rows
            if all(c in passed for c in cells):
                break
        seen += [passed[c] for c in cells]
    return int(np.quantile(seen, RECALL, method="higher"))


def search(index: MultiIndex, queries: DataFrame) -> DataFrame:
    """The ``k`` nearest rows of each of ``queries`` (``id, unit``) but those of its own id:
    ``query_id, rank, id, score``, ties to the smaller id.

    Each distinct query vector is searched once.  Cells are compared in blocks of about
    ``BLOCK_ROWS`` rows, past which any number of queries streams.  Unequal vectors so close
    together that centroids can't divide them cost their number times that of their queries.
    """
    spark, k = queries.sparkSession, index.k
    asked = staged(queries.select("unit").distinct().withColumn("query", F.monotonically_increasing_id()), "queries")
    trials = asked.orderBy(F.xxhash64("unit"), "unit").limit(TRIAL_QUERIES).select("unit").toArrow().column(0).combine_chunks()
    if not len(trials):
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    shared = spark.sparkContext.broadcast((index.halves, index.sizes, search_length(index, unpacked(trials))))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries with each block of the cells that they reach."""
        halves, sizes, length = shared.value
        for batch in sliced(batches, 1 << 17):
            at, cells, blocks = [], [], []
            for i, query in enumerate(unpacked(batch.column("unit"))):
                seen = 0
                for cell in cells_by_distance(query, halves):
                    for block in range(-(-int(sizes[cell]) // BLOCK_ROWS)):
                        at.append(i)
                        cells.append(cell)
                        blocks.append(block)
                    seen += sizes[cell]
                    if seen >= length:
                        break
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(at, pa.int64())).columns, pa.array(cells, pa.int32()),
                                              pa.array(blocks, pa.int32())], [*batch.schema.names, "cell", "block"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows with their block of their cell."""
        sizes = shared.value[1]
        for batch in batches:
            blocks = batch.column("hash").to_numpy() % np.maximum(-(-sizes[batch.column("cell").to_numpy()] // BLOCK_ROWS), 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(blocks, pa.int32())], ["unit", "ids", "cell", "block"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best rows of each block for each query: a block's rows come before its queries."""
        block, ids, units = None, [], []
        for batch in sliced(batches, 1 << 20):
            keys = np.stack([batch.column(c).to_numpy() for c in ("cell", "block", "asks")])
            starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            for start, end in zip(starts, starts[1:]):
                part, (*key, asks) = batch.slice(start, end - start), keys[:, start]
                vectors = unpacked(part.column("unit"))
                if not asks:
                    if key != block:
                        block, ids, units = key, [], []
                    ids.append(part.column("ids"))
                    units.append(vectors)
                    continue
                if len(units) > 1:
                    ids, units = [pa.concat_arrays(ids)], [np.vstack(units)]
                best = best_rows(vectors @ units[0].T, k + 1)
                scores = np.einsum("qd,qkd->qk", vectors, units[0][best])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(part.column("query").to_numpy(), best.shape[1])), pa.array(scores.ravel()),
                     ids[0].take(pa.array(best.ravel()))], ["query", "score", "ids"])

    reached = asked.mapInArrow(visit, "unit binary, query long, cell int, block int").withColumn("asks", F.lit(1))
    placed = (index.rows.select("unit", "ids", "cell", F.xxhash64("unit").alias("hash"))
              .mapInArrow(place, "unit binary, ids array<long>, cell int, block int").withColumn("asks", F.lit(0)))
    met = (placed.unionByName(reached, allowMissingColumns=True).repartition("cell", "block")
           .sortWithinPartitions("cell", "block", "asks").mapInArrow(compare, "query long, score double, ids array<long>"))
    near = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = (met.select("query", "score", F.explode("ids").alias("id")).withColumn("at", F.row_number().over(near))
            .where(F.col("at") <= k + 1).drop("at"))
    rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (queries.distinct().withColumnRenamed("id", "query_id").join(asked, "unit").drop("unit").join(best, "query")
            .where("id != query_id").withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 5 embeddings with the largest cosine to every fiftieth one: ``query_id, rank,
    vec_id, score``.

    Queries are the rows whose ``vec_id`` is divisible by 50, and all other rows are
    searched.  Vectors that are null or zero or hold null or non-finite entries take no
    part, nor do rows without a ``vec_id``; a table without queries gives no rows.
    """
    units = unit_vectors(spark.read.parquet(table_location(root, "embeddings")).select("vec_id", "embedding"))
    index = build_index(units, 5)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return search(index, units.where("id % 50 = 0")).withColumnRenamed("id", "vec_id")
