"""Quality rules whose cutoffs carry a guarantee against rejecting good text.

Each rule measures a share (symbols per word, repeated words, ...) and has its own
ladder of cutoffs from loose to strict.  A part of the labelled rows puts the rungs
of all ladders in one order, those that good text reaches least first.  On the other
labelled rows, an exact binomial test asks of step after step whether all cutoffs up
to there together cost more than the allowed share of good documents; the first step
that cannot be cleared ends the climb.  Every stratum (length of the text) is tested
on its own.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import fold, read_documents, staged, with_text_columns
from eventide.sources.tables import table_location

# Share of the good documents passing the outright rules that all cutoffs together
# may reject in a stratum, and the chance that any stratum exceeds it.
MAX_FALSE_REJECTION = 0.01
ERROR = 0.05
# Texts of fewer words than these bounds form a stratum each, longer ones the last.
STRATA = (150, 600)
RUNGS = 20
# One labelled row in so many helps to order the rungs; the others test them.
ORDER_FOLDS = 4

COUNTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_lines long, n_capitals long, n_marks long")

# A measure (SQL over COUNTS) with its loosest and strictest cutoff.
MEASURES = {
    "symbols": ("n_symbols / n_words", 1.0, 0.02),
    "repeated lines": ("n_dup_lines / n_lines", 0.9, 0.1),
    "repeated words": ("n_repeat_words / n_words", 0.5, 0.05),
    "capitals": ("n_capitals / word_chars", 0.9, 0.15),
    "marks": ("n_marks / n_words", 1.0, 0.05),
}

BLANK = b" \t\n\r\x0b\x0c"


def repeated_words(words: Sequence[bytes]) -> int:
    """Words inside three-word windows that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def text_counts(_, texts: list[str | None]) -> dict[str, list]:
    """COUNTS of each text; words are runs of anything but ASCII white space."""
    rows = []
    for text in texts:
        data = (text or "").encode()
        words, bare = data.split(), data.translate(None, BLANK)
        lines = [line for line in data.split(b"\n") if line.strip()]
        rows.append((
            len(words), len(bare.decode()), len(data) - len(data.translate(None, b"#*$%&|<>")),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")), data.count(b"!")))
    names = [f.split()[0] for f in COUNTS.split(", ")]
    return dict(zip(names, zip(*rows))) if rows else {n: [] for n in names}


def stratum() -> Column:
    return sum(((F.col("n_words") >= b).cast("int") for b in STRATA), F.lit(0))


def failed_outright() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rungs() -> list[Column]:
    """The rung that a document reaches with each measure: 0 is none, 1 the
    strictest cutoff and RUNGS the loosest.  Cutoffs lie on a geometric ladder."""
    def reached(sql: str, loose: float, strict: float) -> Column:
        share = F.coalesce(F.expr(f"try_divide({sql.replace(' / ', ', ')})"), F.lit(0.0))
        step = math.log(loose / strict) / (RUNGS - 1)
        return F.when(share >= strict, F.least(F.floor(F.log(share / strict) / step + 1e-9) + 1, F.lit(RUNGS))).otherwise(0).cast("int")

    return [reached(*m) for m in MEASURES.values()]


def binomial_tail(k: int, n: int, p: float) -> float:
    """Chance of at most ``k`` successes in ``n`` trials of chance ``p``."""
    log = lambda i: (math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
                     + i * math.log(p) + (n - i) * math.log1p(-p))
    return min(1.0, sum(math.exp(log(i)) for i in range(k + 1)))


def certified_rung(good: Sequence[int], bad: Sequence[int], max_false: float, error: float) -> int | None:
    """The rung to reject from, given labelled documents by rung; None if no rung
    can be cleared.

    Rungs are tested from the loosest on, each at the full ``error``, and testing
    stops at the first failure, so the error holds for all of them together.  Of the
    cleared rungs the one with the most bad over good rejections is taken; ties go
    to the looser."""
    n, best, gain = sum(good), None, 0
    for r in range(len(good) - 1, 0, -1):
        false = sum(good[r:])
        if false >= n * max_false or binomial_tail(false, n, max_false) > error:
            break
        if sum(bad[r:]) - false > gain:
            best, gain = r, sum(bad[r:]) - false
    return best


def ordered_steps(good: Sequence[Sequence[int]], bad: Sequence[Sequence[int]]) -> list[tuple[int, int]]:
    """Cutoffs ``(measure, rung)`` in the order of their test, given documents by
    measure and rung: those that reject the fewest good documents first, then the
    looser.  Rungs without bad documents gain nothing and are left out."""
    steps = [(sum(good[m][r:]), -r, m) for m in range(len(good)) for r in range(1, RUNGS + 1) if bad[m][r]]
    return [(m, -r) for _, r, m in sorted(steps)]


def step_reached(steps: Sequence[tuple[int, int]]) -> Column:
    """The first of ``steps`` that rejects a document, counted from the last (1); 0 if none does."""
    levels = [[max([len(steps) - i for i, (k, limit) in enumerate(steps) if k == m and limit <= r], default=0)
               for r in range(RUNGS + 1)] for m in range(len(MEASURES))]
    return F.greatest(*[F.element_at(F.lit(level), F.col("rungs")[m] + 1) for m, level in enumerate(levels)])


def fit_cutoffs(counts: DataFrame, labels: DataFrame, max_false: float = MAX_FALSE_REJECTION, error: float = ERROR) -> dict[int, list[int]]:
    """The rung of each measure to reject from (above RUNGS: never) in each stratum
    that has a cleared step.

    ``labels`` has ``doc_id, quality`` (1 good, 0 bad; null is left out).  All
    labelled rows count that pass the outright rules, as only these are left to the
    cutoffs.  What reaches the driver is one count for each stratum, label and rung
    or step.  The error is divided by the number of strata; measures need no share
    of it, because each test is of all cutoffs together."""
    rows = (counts.where(~failed_outright())
            .select("doc_id", stratum().alias("stratum"), F.array(*rungs()).alias("rungs"))
            .join(labels.where("quality IS NOT NULL"), "doc_id")
            .select("stratum", "rungs", (F.col("quality") == 0).cast("int").alias("bad"), (fold(F.col("doc_id"), ORDER_FOLDS) == 0).alias("orders")))
    strata = range(len(STRATA) + 1)
    seen = {s: [[[0] * (RUNGS + 1) for _ in MEASURES] for _ in range(2)] for s in strata}
    for r in rows.where("orders").select("stratum", "bad", F.posexplode("rungs").alias("measure", "rung")).groupBy("stratum", "bad", "measure", "rung").count().collect():
        seen[r["stratum"]][r["bad"]][r["measure"]][r["rung"]] = r["count"]
    steps = {s: ordered_steps(*seen[s]) for s in strata}
    tables = {s: ([0] * (len(steps[s]) + 1), [0] * (len(steps[s]) + 1)) for s in strata}
    step = F.coalesce(*[F.when(F.col("stratum") == s, step_reached(steps[s])) for s in strata])
    for r in rows.where("NOT orders").groupBy("stratum", "bad", step.alias("step")).count().collect():
        tables[r["stratum"]][r["bad"]][r["step"]] = r["count"]
    found = {}
    for s, (good, bad) in tables.items():
        last = certified_rung(good, bad, max_false, error / len(tables))
        if last is not None:
            taken = steps[s][:len(steps[s]) - last + 1]
            found[s] = [min([r for k, r in taken if k == m], default=RUNGS + 1) for m in range(len(MEASURES))]
    return found


def judge_documents(docs: DataFrame, labels: DataFrame, max_false: float = MAX_FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """Counts and verdict of every document: ``doc_id``, COUNTS, ``base_failed, rung, kept``.

    Texts of under 50 words, or repeated words by more than half, fail outright.
    ``rung`` is the highest that any measure reaches; each measure rejects from its
    own.  Null and empty texts have no words and so fail; repeated rows are judged
    alike; without enough labelled rows only the outright rules reject."""
    counts = staged(with_text_columns(docs.select("doc_id", "text"), None, text_counts, COUNTS, keep_text=False), "text-counts")
    cutoffs = fit_cutoffs(counts, labels, max_false, error)
    rejected = F.lit(False)
    for s, limits in cutoffs.items():
        for reached, limit in zip(rungs(), limits):
            rejected |= (stratum() == s) & (reached >= limit)
    return (counts.withColumns({"base_failed": failed_outright(), "rung": F.greatest(*rungs())})
            .withColumn("kept", ~F.col("base_failed") & ~rejected))


def ruled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and verdict of every document of the corpus."""
    labels = spark.read.parquet(table_location(root, "labels")).select("doc_id", "quality")
    return judge_documents(read_documents(spark, root, "doc_id", "text"), labels)
