"""Text quality from compression with dictionaries of good and bad text.

Two zstandard dictionaries are trained, one on text labelled good and one on
text labelled bad.  Text compresses better with the dictionary it resembles, so
the difference of both compressed sizes, per byte, says which side it is on.  A
logistic curve fitted on labelled rows turns the difference, and how well the
text compresses at all, into a probability.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import fold, labelled_sample, logistic, read_documents, with_text_columns
from eventide.sources.tables import table_location

# Labelled documents that a model is fitted on, at most.
SAMPLE_ROWS = 16_000
DICTIONARY_BYTES = 64 << 10
# Texts are compressed in blocks of this size, so that the dictionary and not
# the text's own beginning decides how well its end compresses.
BLOCK = 1024
# Blocks of one label that a dictionary is trained on, at most.
TRAIN_BLOCKS = 8_000
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the weights of the logistic curve."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]


def dictionary(parts: list[bytes]) -> bytes:
    """A trained dictionary, or the text itself where there is too little to train on."""
    parts = sorted(parts, key=lambda b: hashlib.md5(b).digest())[:TRAIN_BLOCKS]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(parts)[:DICTIONARY_BYTES]


@lru_cache(maxsize=4)
def compressor(data: bytes) -> zstandard.ZstdCompressor:
    if not data:
        return zstandard.ZstdCompressor(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(data))


def measures(good: bytes, bad: bytes, text: str | None) -> tuple[float, float]:
    """The normalised size difference and the log of the better compression ratio."""
    parts = blocks(text)
    if not parts:
        return 0.0, 0.0
    with_good, with_bad = compressor(good).compress, compressor(bad).compress
    a, b = sum(len(with_good(p)) for p in parts), sum(len(with_bad(p)) for p in parts)
    size = sum(map(len, parts)) + 32
    return 20 * (b - a) / size, math.log(min(a, b) / size)


def fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> tuple[float, ...]:
    """Logistic regression by Newton's method; the last weight is the offset."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) / len(y) + ridge * w
        bend = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x / len(y) + ridge * np.eye(len(w))
        w -= np.linalg.solve(bend, slope)
    return tuple(w.tolist())


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit dictionaries and curve on at most ``rows`` labelled documents.

    ``labels`` has ``doc_id, quality`` (1 good, 0 bad; null is left out).
    Dictionaries are trained on one half and the curve is fitted on the other, whose
    texts they have not seen.  Without any labels every text scores 0.5.
    """
    sample = labelled_sample(docs, labels, "quality", rows, "quality-sample")
    half = F.pmod(F.xxhash64("text"), F.lit(2)) == 0
    data = {}
    for label in (1, 0):
        cut = sample.where(half & (F.col("label") == label)).select(F.encode("text", "UTF-8").alias("text"))
        parts = cut.select(F.explode(F.transform(
            F.sequence(F.lit(0), F.floor((F.length("text") - 1) / BLOCK)),
            lambda i: F.substring("text", (i * BLOCK + 1).cast("int"), BLOCK))).alias("block"))
        chosen = parts.where(F.length("block") > 0).orderBy(F.md5("block")).limit(TRAIN_BLOCKS)
        data[label] = dictionary([bytes(r[0]) for r in chosen.collect()])
    measured = with_text_columns(
        sample.where(~half), (data[1], data[0]),
        lambda m, texts: dict(zip(("difference", "ratio"), zip(*(measures(*m, t) for t in texts)))),
        "difference double, ratio double", keep_text=False)
    found = measured.toPandas().sort_values(["difference", "ratio", "label"])
    if found.empty:
        return QualityModel(data[1], data[0], (0.0, 0.0, 0.0))
    return QualityModel(data[1], data[0], fit_curve(
        found[["difference", "ratio"]].to_numpy(), found["label"].to_numpy(dtype=float)))


def quality_scores(model: QualityModel, texts: list[str | None]) -> dict[str, list]:
    a, b, offset = model.weights
    found = (measures(model.good, model.bad, t) for t in texts)
    return {"score": [logistic(a * x + b * r + offset) for x, r in found]}


def score_quality(docs: DataFrame, model: QualityModel, keep_text: bool = True) -> DataFrame:
    """Add ``score``, the probability that a text is good (0 to 1).

    Whole texts are compressed.  Null and empty texts get the curve's value at
    no difference; equal texts score equally; a column ``score`` is replaced.
    """
    return with_text_columns(docs, model, quality_scores, "score double", keep_text)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier does not reject (score of 0.5 or more)."""
    return score_quality(docs, fit_quality(docs, labels)).where("score >= 0.5").select(*docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; rows of fold 1 of 3 are held out from fitting."""
    docs = read_documents(spark, root, "doc_id", "text")
    labels = spark.read.parquet(table_location(root, "labels")).select("doc_id", "quality")
    held_out = fold(F.col("doc_id"), 3) == 1
    scored = score_quality(docs, fit_quality(docs, labels.where(~held_out)), keep_text=False)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
