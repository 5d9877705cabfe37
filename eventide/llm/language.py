"""Language of a text from known words first, then from ever shorter letter runs.

A word seen in labelled text is scored by its log frequency in each language.
An unseen word is scored by the longest of its letter runs that labelled text
holds: runs of five letters, else four, three, two and one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import fold, labelled_sample, read_documents, staged, with_text_columns

# Labelled documents that a model is fitted on, at most.
SAMPLE_ROWS = 20_000
# Words, and runs of each length, that a model keeps: the most frequent ones.
MAX_WORDS = 60_000
MAX_RUNS = 30_000
RUNS = (5, 4, 3, 2, 1)
UNKNOWN = "und"

LETTERS = re.compile(r"[^\W\d_]+")
# Unseen words whose scores a worker remembers; emptied when full.
REMEMBERED = 200_000


@dataclass
class LanguageModel:
    """Log frequencies, one row per word or run and one column per language.

    ``words`` and ``runs[n]`` give the row of a known string."""

    languages: list[str]
    words: dict[str, int]
    runs: dict[int, dict[str, int]]
    scores: np.ndarray
    seen: dict[str, int] = field(default_factory=dict)
    extra: list[np.ndarray] = field(default_factory=list)

    def __getstate__(self):
        return self.__dict__ | {"seen": {}, "extra": []}

    def unseen(self, word: str) -> np.ndarray:
        """Backed-off scores of an unseen word: the mean over its known runs of the
        longest length that has any; none at all says nothing."""
        padded = f"^{word}$"
        for n in RUNS:
            known = self.runs.get(n, {})
            rows = [r for i in range(len(padded) - n + 1) if (r := known.get(padded[i:i + n])) is not None]
            if rows:
                return self.scores[rows].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)

    def score(self, words: list[str]) -> np.ndarray:
        """Mean log score of the words in each language."""
        rows = np.fromiter(map(self.words.get, words, (-1 for _ in words)), np.int64, len(words))
        total = self.scores[rows[rows >= 0]].sum(axis=0, dtype=np.float64)
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
            self.extra.clear()
        for i in np.flatnonzero(rows < 0).tolist():
            at = self.seen.get(words[i])
            if at is None:
                at = self.seen[words[i]] = len(self.extra)
                self.extra.append(self.unseen(words[i]))
            total += self.extra[at]
        return total / len(words)


def top_counts(counts: DataFrame, key: str, rows: int) -> dict[str, dict[str, int]]:
    """The ``rows`` most frequent strings with their counts by language."""
    best = (counts.groupBy(key).agg(F.sum("n").alias("all"), F.collect_list(F.struct("label", "n")).alias("by"))
            .orderBy(F.desc("all"), key).limit(rows))
    return {r[0]: {x.label: x.n for x in r.by} for r in best.collect()}


def pieces(word: Column, n: int) -> Column:
    """All runs of ``n`` letters of a word with its ends marked."""
    padded = F.concat(F.lit("^"), word, F.lit("$"))
    last = F.length(padded) - n + 1
    return F.when(last >= 1, F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(padded, i, F.lit(n))))


def fit_languages(docs: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on at most ``rows`` documents that have a ``lang``.

    Counts are Spark aggregates over all sampled texts; the model keeps the most
    frequent strings, so its size is bounded.  Words and runs are counted by
    language, and each language weighs the same whatever its share of the rows.
    """
    sample = labelled_sample(docs, docs, "lang", rows, "language-sample")
    words = (sample.select("label", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
             .where("word != ''").groupBy("label", "word").agg(F.count("*").alias("n")))
    words = staged(words, "language-words")
    tables = {0: top_counts(words, "word", MAX_WORDS)}
    for n in RUNS:
        runs = words.select("label", "n", F.explode(pieces(F.col("word"), n)).alias("run"))
        tables[n] = top_counts(runs.groupBy("label", "run").agg(F.sum("n").alias("n")), "run", MAX_RUNS)
    languages = sorted({lang for t in tables.values() for by in t.values() for lang in by})
    index, scores = {}, []
    for n, table in tables.items():
        index[n] = {s: len(scores) + i for i, s in enumerate(table)}
        counts = np.array([[by.get(lang, 0) for lang in languages] for by in table.values()], dtype=float)
        if len(counts):
            # Half a count for what a language has not shown; scores are relative to
            # the mean over languages, so that every word weighs by what it tells.
            logs = np.log((counts + 0.5) / (counts.sum(axis=0) + 1))
            scores.extend(logs - logs.mean(axis=1, keepdims=True))
    return LanguageModel(languages, index.pop(0), index, np.array(scores, np.float32).reshape(len(scores), len(languages)))


def predict(model: LanguageModel, texts: list[str | None]) -> dict[str, list]:
    names, chances = [], []
    for text in texts:
        # The pattern also takes numerals such as ½, ① and Ⅷ, which are no letters.
        words = [w for w in LETTERS.findall((text or "").lower()) if w.isalpha() or any(map(str.isalpha, w))]
        if not words or not model.languages:
            names.append(UNKNOWN)
            chances.append(0.0)
            continue
        mean = model.score(words)
        odds = np.exp((mean - mean.max()) * min(len(words), 20))
        best = int(mean.argmax())
        names.append(model.languages[best])
        chances.append(float(odds[best] / odds.sum()))
    return {"lang_pred": names, "score": chances}


def identify_language(docs: DataFrame, model: LanguageModel, keep_text: bool = True) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its share among the languages, 0 to 1).

    Every word of the whole text counts.  Texts that are null or have no letter
    get ``und`` and 0; ties go to the first language by name; columns with these
    names are replaced."""
    return with_text_columns(docs, model, predict, "lang_pred string, score double", keep_text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; rows of fold 1 of 3 are held out from fitting."""
    docs = read_documents(spark, root, "doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = fit_languages(docs.where(~held_out))
    found = identify_language(docs.select("doc_id", "text"), model, keep_text=False)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
