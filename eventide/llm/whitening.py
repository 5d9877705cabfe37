"""Whitening of embedding vectors by Golub-Kahan-Lanczos bidiagonalisation.

The leading principal components come from products of the centred rows X with single
vectors, computed where the rows lie: u = Xv and then X'u, in one pass over the data for
each step.  The rows are reduced to a small bidiagonal matrix, whose singular values and
vectors give the components and the deviations along them.  Neither the covariance
matrix nor any column as long as the table is ever formed: each u is kept as the short
vector w with u = Xw, and all u and v are orthogonalised against all earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import sliced, staged
from eventide.session import ship_package
from eventide.sources.tables import table_location

BLOCK_BYTES = 1 << 20
TASK_BYTES = 64 << 20  # packed rows for each task of a pass, at least, beyond one task a core


@dataclass
class Whitening:
    """``count`` rows with the column sums ``sums``; the unit ``components`` (columns), the
    ``variances`` along them, all variance (``trace``), and the largest absolute entry of
    the whitened rows' covariance minus the identity (``error``)."""

    count: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    trace: float
    error: float

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - np.array(self.sums, float) / self.count) @ self.components / np.sqrt(self.variances)


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Arrow lists as the rows of a matrix; shorter ones are filled with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def centred_blocks(vectors: DataFrame, mean: np.ndarray) -> DataFrame:
    """Centred rows packed as the bytes of small matrices, written to the shared folder."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, BLOCK_BYTES):
            rows = matrix(batch.column(0), len(mean)) - mean
            yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary())], ["block"])

    return staged(vectors.mapInArrow(pack, "block binary"), "centred")


def bidiagonalise(total: Callable, width: int, variance: float, wanted: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors (columns) and squared singular values of X, largest first.

    ``total(f)`` sums ``f(block)`` over all blocks of X, and ``variance`` is the sum of all
    squared entries.  It ends when the ``wanted`` leading values have settled and all that
    the steps so far have not seen is less than the last of them, or after ``width`` steps,
    which span the whole space.
    """
    random, tiny = np.random.default_rng(seed), 1e-14 * np.sqrt(variance)
    V, W, Z = np.zeros((width, 0)), np.zeros((width, 0)), np.zeros((width, 0))  # right vectors, short forms of the left ones, X'u
    B, beta, left = np.zeros((width, width)), 0.0, variance

    def new_direction(v: np.ndarray) -> tuple[np.ndarray, float]:
        for _ in range(2):
            v = v - V @ (V.T @ v)
        return v, float(np.linalg.norm(v))

    v, size = new_direction(random.standard_normal(width))
    for step in range(width):
        v = v / size
        V = np.column_stack([V, v])
        w = v - beta * W[:, -1] if beta else v

        def products(rows: np.ndarray) -> np.ndarray:
            u = rows @ w
            return np.concatenate([[u @ u], (rows @ W).T @ u, rows.T @ u])

        sums = total(products)
        drift, z = sums[1:1 + W.shape[1]], sums[1 + W.shape[1]:]  # what rounding left of earlier u
        w, z = w - W @ drift, z - Z @ drift
        alpha = np.sqrt(max(sums[0] - drift @ drift, 0.0))
        B[W.shape[1] - 1, step] = beta
        left -= alpha ** 2 + beta ** 2
        beta = 0.0
        if alpha > tiny:
            B[W.shape[1], step] = alpha
            W, Z = np.column_stack([W, w / alpha]), np.column_stack([Z, z / alpha])
            v, beta = new_direction(Z[:, -1] - alpha * v)
        P, s, Qt = np.linalg.svd(B[:, :step + 1], full_matrices=False)
        settled = len(s) >= wanted and np.all(beta * np.abs(P[W.shape[1] - 1, :wanted]) <= 1e-13 * s[0])
        if left <= tiny ** 2 or settled and left < s[wanted - 1] ** 2:
            break
        size = beta
        if beta <= tiny:  # an invariant subspace: go on outside it
            beta = 0.0
            v, size = new_direction(random.standard_normal(width))
    return V @ Qt.T, s ** 2


def fit_whitening(vectors: DataFrame, column: str, components: int = 8, seed: int = 7) -> Whitening | None:
    """Fit on all rows of the numeric array ``column``; null without rows or variance.

    Entries may not be null or non-finite.  Vectors shorter than the longest count as
    filled with zeros.  Directions without variance can't be whitened, so there are fewer
    ``components`` if the rows span fewer dimensions.  The driver holds vectors and
    matrices as wide as a row, never one as long as the table.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    only = vectors.select(F.col(column).alias("v"))
    sums = only.select(F.posexplode("v")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    if not sums:
        return None
    n, totals = only.count(), [r.total for r in sums]
    width = len(totals)
    mean = np.array(totals, float) / n
    # Every pass visits every partition: small files are read together.
    tasks = max(spark.sparkContext.defaultParallelism, n * width * 8 // TASK_BYTES)
    blocks = (centred_blocks(only, mean).coalesce(tasks).rdd.map(lambda r: np.frombuffer(r.block).reshape(-1, width))
              .persist(StorageLevel.MEMORY_AND_DISK))

    def total(products: Callable) -> np.ndarray:
        def partial(blocks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
            found = [products(b) for b in blocks]
            return iter([np.sum(found, axis=0)] if found else [])

        # The sums of a few hundred tasks need no shuffle on their way.
        return blocks.mapPartitions(partial).treeReduce(np.add, depth=1 if tasks <= 256 else 2)

    variance = float(total(lambda rows: np.array([np.sum(rows * rows)]))[0])
    if variance <= (1e-14 * n * np.abs(mean).max()) ** 2:
        return None
    vectors_, squares = bidiagonalise(total, width, variance, min(components, width), seed)
    kept = np.flatnonzero(squares[:components] > 1e-20 * variance)
    axes, variances = vectors_[:, kept], squares[kept] / n
    scale = axes / np.sqrt(variances)

    def moments(rows: np.ndarray) -> np.ndarray:
        y = rows @ scale
        return np.vstack([y.sum(axis=0), y.T @ y])

    found = total(moments) / n
    blocks.unpersist()
    error = np.abs(found[1:] - np.outer(found[0], found[0]) - np.eye(len(kept))).max()
    return Whitening(n, totals, axes, variances, variance / n, float(error))


def whitened(vectors: DataFrame, column: str, model: Whitening, name: str = "whitened") -> DataFrame:
    """Add the rows' whitened coordinates, one for each component, as an array column."""
    ship_package(vectors.sparkSession)
    width = len(model.sums)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def project(rows):
        return type(rows)(list(shared.value.apply(matrix(pa.array(rows, pa.list_(pa.float64())), width))))

    return vectors.withColumn(name, project(F.col(column).cast("array<double>")))


def usable(column: str) -> Column:
    """True for arrays that are not null and hold only finite numbers."""
    return F.coalesce(F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Whitened coordinates of all embeddings: ``vec_id, component, n, deviation, whitened,
    explained, identity_error``.

    Entries c become the whole numbers floor(1024 c) + 100000, far from zero, so that only
    centred rows give right components.  ``deviation`` is the exact squared distance of a
    row from the mean, times n squared (null if that exceeds a long).  Rows whose vector is
    null or holds null or non-finite entries are left out; so are those with an entry of
    2^52 or more, whose whole number is no long.
    """
    whole = lambda c: F.when(F.abs(c.cast("double")) < 2.0 ** 52, F.floor(1024 * c.cast("double")) + 100000)
    rows = spark.read.parquet(table_location(root, "embeddings")).select(
        "vec_id", F.transform("embedding", whole).alias("x")).where(usable("x"))
    model = fit_whitening(rows, "x")
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    width = F.lit(len(model.sums))
    filled = F.concat("x", F.array_repeat(F.lit(0).cast("long"), width - F.size("x")))
    gaps = F.zip_with(filled, F.lit(model.sums), lambda x, total: F.try_subtract(F.try_multiply(F.lit(model.count), x), total))
    deviation = F.aggregate(gaps, F.lit(0).cast("long"), lambda s, gap: F.try_add(s, F.try_multiply(gap, gap)))
    explained = F.lit([float(v / model.trace) for v in model.variances])
    return (whitened(rows.withColumn("deviation", deviation), "x", model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(model.error).alias("identity_error")))
