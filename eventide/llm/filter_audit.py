"""How quality filters interact: what each one removes in every possible order.

A document that fails several filters is removed by whichever of them comes first,
so the harm or use of one filter depends on its place.  The audit counts documents by
the set of filters they fail, and then combines those sets with the positions that the
filters have in each order: the smallest position of a failed filter is the step that
removes the document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import read_documents, staged
from eventide.session import ship_package
from eventide.sources.tables import table_location

MAX_FILTERS = 8  # 40,320 orders


def removal_steps(fails: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The step (from 1) that removes each row in each order, or the number of filters + 1.

    ``fails`` is rows by filters, ``positions`` orders by filters.  This is their min-plus
    product: a failed filter costs 0, a passed one infinity.
    """
    never = positions.shape[1] + 1
    return np.where(fails[:, None, :], positions[None], never).min(axis=2)


def audit_filters(flags: DataFrame, filters: Sequence[str], part: str, lost: Mapping[str, Column]) -> DataFrame:
    """Effects of ``filters`` in each order and step, for each value of ``part``.

    ``filters`` are boolean columns of ``flags``, true where a document fails (null: it
    passes), named by one character each; ``lost`` maps names of output columns to
    conditions on documents whose removal is to be counted.  Returns ``part,
    filter_order, step, kept, removed, redundant, unique_fails``, a column for each of
    ``lost``, and ``shapley``:

    * ``kept``: documents left after this step; ``removed``: those that it removes;
    * ``redundant``: those that fail its filter but were removed earlier;
    * ``unique_fails``: those that fail its filter and no other;
    * ``shapley``: what its filter removes, summed over all orders.

    Only counts by failed set and condition leave the first aggregation, so a part that
    holds most documents is no more work than any other.  A table without rows gives none.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"1 to {MAX_FILTERS} filters can be audited, not {len(filters)}")
    ship_package(flags.sparkSession)
    names, losses, k = list(filters), list(lost), len(filters)
    orders = np.array(list(permutations(range(k))))
    positions = orders.argsort(axis=1) + 1
    spelled = ["".join(names[f] for f in order) for order in orders]

    def audit(groups: pd.DataFrame) -> pd.DataFrame:
        fails, n = groups[names].to_numpy(bool), groups["documents"].to_numpy(np.int64)
        steps = removal_steps(fails, positions)

        def scattered(weights: np.ndarray) -> np.ndarray:
            """Sums of ``weights`` by order and removing step."""
            sums = np.zeros((len(orders), k + 2), np.int64)
            np.add.at(sums, (np.arange(len(orders))[None], steps), weights[:, None])
            return sums[:, 1:k + 1]

        removed = scattered(n)
        unique = (n * (fails.sum(axis=1) == 1)) @ fails
        shapley = np.take_along_axis(removed, positions - 1, axis=1).sum(axis=0)
        columns = {"kept": n.sum() - removed.cumsum(axis=1), "removed": removed,
                   "redundant": (n @ fails)[orders] - removed, "unique_fails": unique[orders],
                   **{name: scattered(n * groups[name].to_numpy(bool)) for name in losses}, "shapley": shapley[orders]}
        return pd.DataFrame({part: groups[part].iloc[0], "filter_order": np.repeat(spelled, k),
                             "step": np.tile(np.arange(1, k + 1), len(orders)),
                             **{name: values.ravel() for name, values in columns.items()}})

    marked = flags.select(part, *(F.coalesce(f, F.lit(False)).alias(f) for f in names),
                          *(F.coalesce(c, F.lit(False)).alias(name) for name, c in lost.items()))
    counts = marked.groupBy(part, *names, *losses).agg(F.count("*").alias("documents"))
    longs = ", ".join(f"{c} long" for c in ["kept", "removed", "redundant", "unique_fails", *losses, "shapley"])
    kind = flags.schema[part].dataType.simpleString()
    return counts.groupBy(part).applyInPandas(audit, f"{part} {kind}, filter_order string, step int, {longs}")


def failed_filters(docs: DataFrame) -> DataFrame:
    """Which of five filters each document fails: ``doc_id, part, A, B, C, D, E``.

    Words are runs of characters other than ASCII white space; null text is empty.

    * ``A``: fewer than 100 words; ``B``: fewer than 80% of the words are distinct;
    * ``C``: more than 10% of the characters are capitals A-Z; ``D``: holds one of ``#$%&*|``;
    * ``E``: a document with a smaller ``doc_id`` has the same text, removed or not.

    ``part`` is the language, with null as the empty string.  Rows without a ``doc_id``
    count as the largest; rows that share one are not copies of each other.
    Texts are compared by digest, and only ids and digests are shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"),
                        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"))
    n = F.size("words")
    measured = staged(words.select(
        "doc_id", "part", F.unhex(F.md5("text")).alias("digest"), (n < 100).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 80 * n).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 10 * F.length("text")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D")), "filter-measures")
    first = measured.groupBy(F.col("digest").alias("same")).agg(F.min("doc_id").alias("first_id"), F.lit(False).alias("E"))
    # The key holds the id too, so that the copies of a frequent text spread over all tasks.
    return (measured.join(first, F.col("digest").eqNullSafe(F.col("same")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
            .select("doc_id", "part", "A", "B", "C", "D", F.coalesce("E", F.lit(True)).alias("E")))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit of five filters over all documents, by language: every order of the filters,
    every step, with the good and the toxic documents that the step removes."""
    labels = spark.read.parquet(table_location(root, "labels")).groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    flags = failed_filters(read_documents(spark, root, "doc_id", "text", "lang")).join(labels, "doc_id", "left")
    return audit_filters(flags, "ABCDE", "part", {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
