"""Joining texts whose word n-grams overlap, with a prefix tree.

Two texts link when their sets of n-grams (shingles) have a Jaccard similarity
of at least a threshold.  The join is exact and takes three steps:

1. A text can only link if most of its shingles occur in other texts, and linked
   texts have one of their rarest such shingles in common.  These shingles join texts
   into clusters; a passage common to many texts does not.
2. In a cluster, the sets lie in a prefix tree, rarest shingles first.  One walk
   compares a set with all others: sets with a common beginning share the count of
   common shingles, and a branch ends where what remains cannot reach the
   threshold.  Linked sets leave the tree, so a group of copies takes one walk each.
3. Links found join into components.

Equal sets count as one throughout, and large clusters are dealt to tasks as pairs
of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import read_documents, sliced, staged
from eventide.llm.components import connected_components
from eventide.session import ship_package

# Shingles in one block of a cluster, about.
BLOCK_SHINGLES = 2_000_000
# Shingles that one edge of the prefix tree holds.
STRIDE = 16
REMEMBERED = 500_000

ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, each on its own."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """Hash of each word, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


@lru_cache(maxsize=1)
def word_hashes() -> WordHashes:
    return WordHashes()


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles of a text.

    Words are lower-cased (A-Z) runs of anything but ASCII white space.  A text of
    fewer words is one shingle, a text without words none."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    known = word_hashes()
    hashes = np.fromiter((known[w] for w in words), np.uint64, len(words))
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = out * ODD + hashes[i:len(hashes) - size + 1 + i]
    return np.unique(mixed(out))


def least_common(n: int, threshold: float) -> int:
    """Shingles that a set of ``n`` has in common with any set it links with, at least."""
    return -(-round(threshold * 10_000) * n // 10_000)


def watched(hashes: np.ndarray, threshold: float) -> list[tuple[np.ndarray, int]]:
    """Shingles to look up in other sets, and how many of them a partner must have.

    A partner lacks few of a set's shingles, so those in one range of the hash space
    tell enough: of these it has two thirds or so.  A set with too few there shows
    them all, and all its shingles once more under other numbers, where it meets
    partners that have too few as well."""
    lacking = len(hashes) - least_common(len(hashes), threshold)
    share = min(1.0, 3 * (1 - threshold))
    some = hashes[:np.searchsorted(hashes, np.uint64(share * float((1 << 64) - (1 << 12))))]
    if len(some) > lacking:
        return [(some, len(some) - lacking)]
    return [(some, 0), (mixed(hashes + ODD), len(hashes) - lacking)]


def linked(common, a, b, threshold: float):
    """Whether sets of sizes ``a`` and ``b`` with ``common`` shingles reach the threshold."""
    return common * 10_000 >= round(threshold * 10_000) * (a + b - common)


class PrefixTree:
    """Sets of numbers in a tree by their members, rarest first.

    An edge holds STRIDE members and nodes of one depth lie in arrays, so that a
    walk takes one array step for each depth.  Members that no other set has are
    left out; they count in the sizes only."""

    def __init__(self, sets: list[np.ndarray], threshold: float):
        self.threshold, self.sizes = threshold, np.array([len(s) for s in sets])
        _, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        order = np.argsort(counts, kind="stable")
        rank = np.empty(len(counts), np.int64)
        rank[order] = np.arange(len(counts)) - np.count_nonzero(counts < 2)
        self.universe = int(np.count_nonzero(counts > 1))
        self.members = [np.sort(r[r >= 0]) for r in np.split(rank[at], np.cumsum(self.sizes)[:-1])]
        lengths = np.array([len(m) for m in self.members])
        self.levels, node, inside = [], np.zeros(len(sets), np.int64), np.arange(len(sets))
        depth = 0
        while len(inside):
            rows = np.full((len(inside), STRIDE + 1), self.universe)
            rows[:, 0] = node[inside]
            for i, s in enumerate(inside.tolist()):
                part = self.members[s][depth:depth + STRIDE]
                rows[i, 1:len(part) + 1] = part
            nodes, path = np.unique(rows, axis=0, return_inverse=True)
            path = path.reshape(-1)
            node[inside] = path
            rest = np.zeros(len(nodes), np.int64)
            np.maximum.at(rest, path, np.maximum(lengths[inside] - depth - STRIDE, 0))
            small = np.full(len(nodes), np.iinfo(np.int64).max)
            np.minimum.at(small, path, self.sizes[inside])
            ends = lengths[inside] <= depth + STRIDE
            where = np.full(len(sets), -1)
            where[inside] = path
            self.levels.append({
                "parent": nodes[:, 0], "edge": nodes[:, 1:], "rest": rest, "small": small, "node": where,
                "open": np.bincount(path, minlength=len(nodes)), "set": inside[ends], "end": path[ends]})
            inside, depth = inside[~ends], depth + STRIDE
        self.left = np.ones(len(sets), bool)

    def remove(self, sets: np.ndarray) -> None:
        self.left[sets] = False
        for level in self.levels:
            at = level["node"][sets]
            np.subtract.at(level["open"], at[at >= 0], 1)

    def partners(self, s: int) -> np.ndarray:
        """Sets still in the tree that link with set ``s``."""
        mine, size = self.members[s], self.sizes[s]
        has = np.zeros(self.universe + 1, bool)
        has[mine] = True
        found, common, kept = [], np.zeros(1, np.int64), np.ones(1, bool)
        for level in self.levels:
            at = np.flatnonzero(kept[level["parent"]] & (level["open"] > 0))
            if not len(at):
                break
            edge = level["edge"][at]
            count = common[level["parent"][at]] + has[edge].sum(axis=1)
            # What may still come: members below the node, and own members beyond its edge.
            ahead = len(mine) - np.searchsorted(mine, edge[:, -1], side="right")
            best = count + np.minimum(level["rest"][at], ahead)
            good = linked(best, size, level["small"][at], self.threshold)
            common, kept = np.zeros(len(level["parent"]), np.int64), np.zeros(len(level["parent"]), bool)
            common[at], kept[at] = count, good
            ends = level["set"][kept[level["end"]] & self.left[level["set"]]]
            if len(ends):
                found.append(ends[linked(common[level["node"][ends]], size, self.sizes[ends], self.threshold)])
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def join_sets(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """For each set, the first set that it is linked with directly or through others."""
    tree, root = PrefixTree(sets, threshold), np.arange(len(sets))
    for seed in range(len(sets)):
        if not tree.left[seed]:
            continue
        tree.remove(np.array([seed]))
        queue = [seed]
        while queue and tree.left.any():
            found = tree.partners(queue.pop())
            if len(found):
                tree.remove(found)
                root[found] = seed
                queue += found.tolist()
    return root


def batch(names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names.split())


def signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Size and two hashes of each text's set; equal for equal sets."""
    for part in sliced(batches):
        sets = [shingles(t, size) for t in part.column(1).to_pylist()]
        sums = [np.array([mixed(s + np.uint64(k)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for k in (1, 2)]
        yield batch("doc_id n h1 h2", part.column(0), np.array([len(s) for s in sets], np.int64), *sums)


def watched_rows(batches: Iterator[pa.RecordBatch], size: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """A row ``key, h1, need`` for each watched shingle of each text's set; copies
    within a task give their rows once."""
    seen: set[int] = set()
    for part in sliced(batches, 2 << 20):
        keys, ids, needs = [np.zeros(0, np.uint64)], [], []
        for text in part.column(0).to_pylist():
            s = shingles(text, size)
            own = int(mixed(s + np.uint64(1)).sum(dtype=np.uint64))
            if len(s) and own not in seen:
                seen.add(own)
                for some, need in watched(s, threshold):
                    keys.append(some)
                    ids.append(own)
                    needs.append(need)
        if len(seen) > REMEMBERED:
            seen.clear()
        sizes = [len(k) for k in keys[1:]]
        yield batch("key h1 need", np.concatenate(keys).view(np.int64), np.repeat(np.array(ids, np.uint64), sizes).view(np.int64),
                    np.repeat(np.array(needs, np.int32), sizes))


def clusters_of(rows: DataFrame) -> DataFrame:
    """Sets that may link, by cluster: ``h1, cluster``; takes rows ``key, h1, need``.

    Sets with a common shingle are neighbours only if it is among the rarest of both:
    with the shingles of a set ordered from rare to frequent, a partner that has
    ``need`` of them has one before the last ``need - 1``.  Passages that many texts
    share come last and so join nothing.  All steps are windows that sort and may
    spill; what shares a shingle is never held in memory."""
    together = Window.partitionBy("key")
    shared = (rows.withColumns({"low": F.min("h1").over(together), "high": F.max("h1").over(together),
                                "often": F.floor(F.log2(F.count("*").over(together)))})
              .where("low != high").select("key", "h1", "need", "often"))
    own = Window.partitionBy("h1", "need")
    rare = (shared.withColumn("rank", F.dense_rank().over(own.orderBy("often", "key")))
            .withColumn("all", F.max("rank").over(own))
            .where("all >= need AND rank <= all - need + 1").select("key", "h1"))
    found = connected_components(rare.select("h1", F.min("h1").over(together).alias("low")).where("low != h1"))
    return found.union(found.select("root", "root").distinct()).toDF("h1", "cluster")


def packed_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Each text's set; a row repeated within a task gives its set once."""
    seen: set[tuple] = set()
    for part in sliced(batches, 4 << 20):
        sets = [shingles(t, size).tobytes() for t in part.column(3).to_pylist()]
        rows = [(*row, xxhash.xxh3_64_intdigest(s)) for *row, s in zip(part.column(0).to_pylist(), part.column(2).to_pylist(), sets)]
        new = [i for i, row in enumerate(rows) if not (row in seen or seen.add(row))]
        if len(seen) > REMEMBERED:
            seen.clear()
        yield batch("cluster blocks doc_id hashes", *(part.column(i).take(pa.array(new, pa.int64())) for i in range(3)),
                    pa.array([sets[i] for i in new], pa.binary()))


def linked_documents(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """The group of every text: ``doc_id, n_shingles, component_id``.

    Takes ``doc_id, text`` (other columns are ignored).  ``component_id`` is the
    smallest ``doc_id`` that is reachable over links of ``threshold`` or more between
    sets of ``size``-word shingles, and the document's own if there is none.  Null
    and empty texts have no shingles and no links; repeated rows are each returned;
    different texts under one ``doc_id`` are one document with the links of all; a row
    without ``doc_id`` joins the group of its exact copies only; an empty table gives
    no rows.  No link is lost to sampling or size limits.
    """
    if not 0.7 <= threshold <= 1:
        raise ValueError("threshold must lie between 0.7 and 1")
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    sets = staged(texts.mapInArrow(lambda b: signatures(b, size), "doc_id long, n long, h1 long, h2 long"), "signatures")
    same = ["n", "h1", "h2"]
    classes = sets.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))

    # 1. Clusters of sets that have enough rare shingles in common.
    rows = texts.select("text").mapInArrow(lambda b: watched_rows(b, size, threshold), "key long, h1 long, need int")
    clusters = staged(clusters_of(rows), "clusters")

    # 2. The sets of each cluster, one for each class of copies, joined block by block.
    inside = classes.join(clusters, "h1").select("first_id", "n", "cluster")
    blocks = inside.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    inside = inside.join(blocks, "cluster").select("cluster", "blocks", F.col("first_id").alias("doc_id")).distinct()
    packed = (texts.join(inside, "doc_id").select("cluster", "blocks", "doc_id", "text")
              .mapInArrow(lambda b: packed_sets(b, size), "cluster long, blocks int, doc_id long, hashes binary"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    pairs = (packed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("cluster", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "doc_id", "hashes"))

    def join_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates().sort_values("doc_id")
        root = join_sets([np.frombuffer(h, np.uint64) for h in group["hashes"]], threshold)
        ids = group["doc_id"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[root]})[root != np.arange(len(root))]

    # 3. Components over the links of all blocks, passed on to all copies.
    links = pairs.groupBy("cluster", "a", "b").applyInPandas(join_group, "a long, b long")
    roots = connected_components(links)
    named = (classes.join(roots, F.col("first_id") == F.col("node"), "left")
             .select(*same, F.coalesce("root", "first_id").alias("component_id")))
    return (sets.join(named, same, "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """One document of each group of similar texts, the one with the smallest ``doc_id``.

    Different texts that share a ``doc_id`` are documents of their own here, so each
    stays unless a similar text does.  Rows without a ``doc_id`` cannot be told apart
    and stay."""
    key = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    named = docs.where("doc_id IS NOT NULL")
    groups = linked_documents(named.select(key.alias("doc_id"), "text"), size, threshold).select(F.col("doc_id").alias("key"), "component_id").distinct()
    first = (named.select("doc_id", key.alias("key")).join(groups, "key")
             .groupBy("component_id").agg(F.min(F.struct("doc_id", "key")).alias("first")).select("first.key"))
    keyed = named.select(F.struct(*docs.columns).alias("document"), key.alias("key"))
    kept = keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select("document.*")
    return kept.union(docs.where("doc_id IS NULL"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of the corpus by three-word shingles with a similarity of at least 0.9."""
    return linked_documents(read_documents(spark, root, "doc_id", "text"), 3, 0.9)
