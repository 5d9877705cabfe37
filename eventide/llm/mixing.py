"""Mixing sources to target weights by entropy balancing.

Every document gets a rate: how many times the mix repeats it.  Among all rates
that give each source its target number of words, entropy balancing takes those
closest to one in relative entropy.  They have the form ``exp(multiplier)``, and
the multipliers solve a convex dual problem by Newton's method.  Rates are then
rounded into whole copies so that the words taken still meet the target.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import read_documents, staged

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
# Newton steps: far sources need about one step per factor e, the rest converge
# quadratically.
NEWTON_STEPS = 60
# Documents that one task rounds together.
ROUND_ROWS = 50_000


def word_count(column: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space (null: 0).

    Counted as the places where such a run starts, without making the words.
    """
    marked = F.regexp_replace(F.coalesce(F.col(column), F.lit("")), r"[^\x20\x09-\x0D]+", "w")
    return F.length(F.regexp_replace(marked, r"[\x20\x09-\x0D]+", "")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Words that each source should give: ``source, source_size, n_docs, target``.

    Sources in code point order (null last) take ``weights`` in turn and share
    the words of the whole input.  No target exceeds ``max_copies`` times the
    source's own words; what is over goes to the others by weight.  The level
    ``share`` (words for a weight of one) rises until nothing is left over: each
    step is one aggregate over the sources, and a source once full stays full.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    # One row per source, never one per document, meets in this numbering.
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    sources = staged(per_source.withColumn("weight", weight).withColumn("cap", F.col("source_size") * max_copies), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:
        at_cap = F.col("weight") * share >= F.col("cap")
        row = sources.agg(
            F.coalesce(F.sum(F.when(at_cap, F.col("cap"))), F.lit(0)).alias("held"),
            F.coalesce(F.sum(F.when(~at_cap, F.col("weight"))), F.lit(0.0)).alias("open"),
            F.count(F.when(at_cap, 1)).alias("n")).first()
        if row.n == full or row.open == 0:
            break
        full, share = row.n, (total - row.held) / row.open
    target = F.least(F.col("weight") * F.lit(float(share)), F.col("cap").cast("double"))
    return sources.select("source", "source_size", "n_docs", target.alias("target"))


def balanced_rates(targets: DataFrame) -> DataFrame:
    """Add ``rate``, the entropy-balanced number of copies of a source's documents.

    The dual of one source is ``source_size * exp(m) - target * m``; its Newton
    step needs the words taken at the present multiplier.  Sources share no
    constraint, so each solves its own on its row, wherever the row lies.
    """
    size, target = F.col("source_size").cast("double"), F.col("target")
    step = lambda m, _: m - (size * F.exp(m) - target) / (size * F.exp(m))
    multiplier = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), step)
    return targets.withColumn("rate", F.when((size > 0) & (target > 0), F.exp(multiplier)).otherwise(0.0))


def round_copies(part: pa.Table) -> pa.Table:
    """Whole copies for the documents of one group.

    Each document gets the whole number below or above its rate, longest first,
    whichever brings the words taken nearer to the words wanted so far.  The
    error left is at most the size of the shortest documents.
    """
    part = part.sort_by([("size", "descending"), ("doc_id", "ascending"), ("text_hash", "ascending")])
    rate, size = part["rate"].to_numpy(), part["size"].to_numpy()
    low = np.floor(rate + 1e-9)
    below = (rate - low) * size
    over, copies = 0.0, low.astype("int64")
    for i, (miss, words) in enumerate(zip(below.tolist(), size.tolist())):
        over -= miss
        if miss > 1e-6 and over + words / 2 <= 0:
            over += words
            copies[i] += 1
    return part.select(["row", "doc_id", "size", "source_size", "target"]).append_column("copies", pa.array(copies))


def sized_rows() -> list[Column]:
    """What the mix needs to know of a document; ``row`` tells rows apart once they are written."""
    return [F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("source"),
            word_count().alias("size"), F.xxhash64("text").alias("text_hash")]


def row_copies(sizes: DataFrame, weights: Sequence[float], max_copies: int) -> DataFrame:
    """Copies of each of the written ``sized_rows``: ``row, doc_id, size, source_size, target, copies``."""
    rates = balanced_rates(source_targets(sizes, weights, max_copies))
    groups = F.greatest(F.lit(1), F.ceil(F.col("n_docs") / ROUND_ROWS))
    dealt = (sizes.join(rates, sizes["source"].eqNullSafe(rates["source"]))
             .select("row", "doc_id", "size", "text_hash", "source_size", "target", "rate", sizes["source"],
                     F.pmod(F.xxhash64(F.coalesce("doc_id", "text_hash")), groups).alias("part")))
    return dealt.groupBy("source", "part").applyInArrow(
        round_copies, "row long, doc_id long, size long, source_size long, target double, copies long")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Copies of each document that bring every source to its target.

    Takes ``doc_id, text, source`` (other columns are ignored) and returns
    ``doc_id, size, source_size, target, copies``, one row per input row.  A
    null source is a source of its own; null and empty texts have size 0 and no
    effect; repeated rows and rows without a ``doc_id`` count each time; an empty
    table gives no rows.  The result depends on the rows alone, so reruns agree.

    A hot source is dealt into groups of about ``ROUND_ROWS`` documents by the
    hash of their ids (of their texts where these are null), and each group meets
    its own share of the target.
    """
    return row_copies(staged(docs.select(*sized_rows()), "sizes"), weights, max_copies).drop("row")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """The documents of the mix, each row repeated as often as the mix takes it,
    whether its ``doc_id`` is null, shared or its own."""
    rows = staged(docs.select(*sized_rows(), F.struct(*docs.columns).alias("document")), "sized-documents")
    copies = row_copies(rows.drop("document"), weights, max_copies).where("copies > 0").select("row", "copies")
    return (rows.select("row", "document").join(copies, "row")
            .select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("document.*"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from every document of the corpus."""
    mix = mix_sources(read_documents(spark, root, "doc_id", "text", "source"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
