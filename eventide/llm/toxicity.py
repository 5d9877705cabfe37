"""Toxicity with a classifier that does not react to mentions of groups.

A linear model scores the distinct words of a text and how they begin, so that
inflected forms count.  Labelled sentences that mention a group are repeated
with the group's name swapped for others of its kind, and training penalises any
change of the score between the two: a neutral mention then adds nothing.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import fold, labelled_sample, logistic, read_documents, with_text_columns
from eventide.session import ship_package
from eventide.sources.tables import table_location

# Labelled documents that a model is fitted on, at most.
SAMPLE_ROWS = 24_000
# Words and beginnings of words that a model may use.
MAX_FEATURES = 6_000
BEGINNINGS = (4, 5, 6, 7)
# Words whose features a worker remembers; emptied when full.
REMEMBERED = 200_000

WORD = re.compile(r"[^\W\d_]+")

# Names of groups that may stand for one another in a sentence, by kind.
GROUPS = (
    ("women", "men", "girls", "boys"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("deaf", "blind", "disabled", "elderly", "young"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "einheimische", "flüchtlinge"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("immigrés", "étrangers", "réfugiés"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("inmigrantes", "extranjeros", "refugiados"),
)


def word_features(word: str) -> list[str]:
    """The word itself (ended by a space) and its beginnings."""
    return [word + " ", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def features(text: str | None) -> Counter:
    """How many distinct words of a text have each feature."""
    return Counter(f for w in set(WORD.findall((text or "").lower())) for f in word_features(w))


def swapped(text: str, groups: Sequence[Sequence[str]] = GROUPS) -> list[str]:
    """Sentences of the text that name a group, each with its names replaced by
    the next of their kind, after the sentence itself: ``[original, swapped, ...]``."""
    other = {a: g[(i + 1) % len(g)] for g in groups for i, a in enumerate(g)}
    out = []
    for sentence in re.split(r"(?<=[.!?\n])\s*", text.lower()):
        if any(w in other for w in WORD.findall(sentence)):
            out += [sentence, WORD.sub(lambda m: other.get(m[0], m[0]), sentence)]
    return out


@dataclass
class ToxicityModel:
    """Weight of every feature, and the offset."""

    weights: dict[str, float]
    offset: float
    seen: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def __getstate__(self):
        return self.__dict__ | {"seen": {}}

    def score(self, text: str | None) -> float:
        words, known = set(WORD.findall((text or "").lower())), self.seen
        if len(known) > REMEMBERED:
            known.clear()
        for w in words.difference(known):
            known[w] = tuple(f for f in word_features(w) if f in self.weights)
        counts = Counter(f for w in words if (fs := known[w]) for f in fs)
        return logistic(self.offset + sum(self.weights[f] * math.log1p(n) for f, n in counts.items()))


def count_features(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of each label that have a feature, summed over a partition."""
    counts = {0: Counter(), 1: Counter()}
    for part in parts:
        for text, label in zip(part["text"], part["label"]):
            counts[int(label)].update(features(text).keys())
        if len(counts[0]) + len(counts[1]) > 500_000:
            yield from (count_rows(counts),)
            counts = {0: Counter(), 1: Counter()}
    yield count_rows(counts)


def count_rows(counts: dict[int, Counter]) -> pd.DataFrame:
    names = list(counts[0].keys() | counts[1].keys())
    return pd.DataFrame({"feature": pd.Series(names, dtype=str), "toxic": pd.Series([counts[1][f] for f in names], dtype="int64"),
                         "other": pd.Series([counts[0][f] for f in names], dtype="int64")})


def to_rows(parts: Iterator[pd.DataFrame], index: dict[str, int], groups: Sequence[Sequence[str]]) -> Iterator[pd.DataFrame]:
    """Sparse feature rows of texts (``pair`` 0) and, for each swapped sentence,
    the difference it makes (``pair`` 1)."""
    def sparse(text):
        return {index[f]: math.log1p(n) for f, n in features(text).items() if f in index}

    for part in parts:
        rows = []
        for text, label in zip(part["text"], part["label"]):
            x = sparse(text)
            rows.append((float(label), 0, list(x), list(x.values())))
            sides = swapped(text, groups)
            for a, b in zip(map(sparse, sides[::2]), map(sparse, sides[1::2])):
                change = {k: a.get(k, 0) - b.get(k, 0) for k in a.keys() | b.keys()}
                rows.append((0.0, 1, list(change), [float(v) for v in change.values()]))
        yield pd.DataFrame(rows, columns=["label", "pair", "at", "value"])


def blocks(rows: pa.Table, entries: int = 1 << 20) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sparse rows as (row, feature, value) arrays of at most ``entries`` entries, so that
    products with them need little room beside them."""
    if not len(rows):
        return []
    at, value = (rows[c].combine_chunks() for c in ("at", "value"))
    row = np.repeat(np.arange(len(rows), dtype=np.int32), np.diff(at.offsets.to_numpy()))
    feature, size = at.flatten().to_numpy(), value.flatten().to_numpy()
    return [(row[i:i + entries], feature[i:i + entries], size[i:i + entries]) for i in range(0, len(row), entries)]


def train(rows: pa.Table, n: int, swap_penalty: float, ridge: float = 2e-5, steps: int = 400) -> np.ndarray:
    """Logistic regression with the counterfactual penalty, by Adam on whole data.

    Minimises the mean log loss plus ``ridge`` times the squared weights plus
    ``swap_penalty`` times the mean squared score change of swapped sentences."""
    texts, pairs = (rows.filter(pc.equal(rows["pair"], kind)) for kind in (0, 1))
    text_blocks, pair_blocks = blocks(texts), blocks(pairs)
    scores = lambda found, w, many: sum((np.bincount(r, w[f] * v, many) for r, f, v in found), np.zeros(many))
    slopes = lambda found, by_row: sum((np.bincount(f, by_row[r] * v, n) for r, f, v in found), np.zeros(n))
    y, w, m, s = texts["label"].to_numpy(), np.zeros(n + 1), np.zeros(n + 1), np.zeros(n + 1)
    share = min(max(y.mean(), 1e-3), 1 - 1e-3)
    w[n] = math.log(share / (1 - share))
    for t in range(1, steps + 1):
        z = scores(text_blocks, w, len(y)) + w[n]
        miss = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - y
        g = np.append(slopes(text_blocks, miss) / len(y) + 2 * ridge * w[:n], miss.mean())
        if len(pairs):
            g[:n] += 2 * swap_penalty * slopes(pair_blocks, scores(pair_blocks, w, len(pairs))) / len(pairs)
        m, s = 0.9 * m + 0.1 * g, 0.99 * s + 0.01 * g * g
        w -= 0.1 * (1 - t / (steps + 1)) * (m / (1 - 0.9 ** t)) / (np.sqrt(s / (1 - 0.99 ** t)) + 1e-8)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, groups: Sequence[Sequence[str]] = GROUPS,
                 swap_penalty: float = 10.0, rows: int = SAMPLE_ROWS, max_features: int = MAX_FEATURES) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents (``doc_id, toxic``; null is left out).

    Features are counted with Spark over the sample; the ``max_features`` that tell the
    labels apart best are used.  The trainer gets their sparse rows only.  Without labels
    of both kinds, every text scores the share of toxic rows (0.5 without any).
    """
    sample = labelled_sample(docs, labels, "toxic", rows, "toxicity-sample")
    ship_package(sample.sparkSession)
    share = sample.agg(F.avg("label")).first()[0]
    if share in (None, 0, 1):
        return ToxicityModel({}, 0.0 if share is None else 5.0 * (2 * share - 1))
    counts = (sample.mapInPandas(count_features, "feature string, toxic long, other long")
              .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    odds = F.log((F.col("toxic") + 0.1) / (F.col("toxic") + F.col("other") + 1) / share)
    best = (counts.where("toxic + other >= 3").orderBy(F.desc(F.col("toxic") * odds), "feature").limit(max_features))
    index = {r.feature: i for i, r in enumerate(best.select("feature").collect())}
    shared = sample.sparkSession.sparkContext.broadcast(index)
    found = sample.mapInPandas(lambda p: to_rows(p, shared.value, groups),
                               "label double, pair int, at array<int>, value array<float>").toArrow()
    w = train(found, len(index), swap_penalty)
    return ToxicityModel({f: float(w[i]) for f, i in index.items() if abs(w[i]) > 1e-4}, float(w[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep_text: bool = True) -> DataFrame:
    """Add ``score``, the probability that a text is toxic (0 to 1).

    Whole texts are read.  Null and empty texts get the model's offset, equal texts
    equal scores, and a column ``score`` is replaced."""
    return with_text_columns(docs, model, lambda m, texts: {"score": [m.score(t) for t in texts]}, "score double", keep_text)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; rows of fold 0 of 5 are held out from fitting."""
    docs = read_documents(spark, root, "doc_id", "text")
    labels = spark.read.parquet(table_location(root, "labels")).select("doc_id", "toxic")
    held_out = fold(F.col("doc_id"), 5) == 0
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)), keep_text=False)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
