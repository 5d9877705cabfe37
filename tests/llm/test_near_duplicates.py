"""Near-duplicate groups against all pairs compared one by one."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.llm.common import read_documents
from eventide.llm.components import connected_components
from eventide.llm.near_duplicates import join_sets, keep_one_of_each, linked_documents, watched

SCHEMA = "doc_id long, text string"


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def brute_force(rows, size, percent):
    """(doc_id, n_shingles, component_id) of every row, from all pairs."""
    sets, root = [(d, shingle_set(t, size)) for d, t in rows], {d: d for d, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (a, s) in enumerate(sets):
        for b, t in sets[:i]:
            if s and t and 100 * len(s & t) >= percent * len(s | t):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return sorted((d, len(s), find(d)) for d, s in sets)


def found(df):
    return sorted(map(tuple, df.select("doc_id", "n_shingles", "component_id").collect()))


def varied(seed, groups=12):
    """Made-up texts: chains of ever more edits, copies, and texts around a shared passage."""
    rng, rows = random.Random(seed), []
    word = lambda: f"w{rng.randrange(400)}"
    passage = [word() for _ in range(30)]
    for _ in range(groups):
        words = [word() for _ in range(rng.choice([1, 2, 3, 6, 20, 60, 200]))]
        for _ in range(rng.choice([1, 2, 8])):
            rows.append(" ".join(words))
            if rng.random() < 0.8:
                words[rng.randrange(len(words))] = word()
        rows.append(" ".join(passage + [word() for _ in range(rng.randrange(60))]))
    rng.shuffle(rows)
    return list(enumerate(rows)) + [(900, None), (901, ""), (902, " \t\n"), (903, "One"), (904, "one\x0b"), (905, "ÀB c"), (906, "àb C")]


@pytest.mark.parametrize("size,percent,seed", [(3, 90, 1), (5, 80, 2), (1, 70, 3)])
def test_equals_all_pairs(spark, size, percent, seed):
    rows = varied(seed, 40)
    assert found(linked_documents(spark.createDataFrame(rows, SCHEMA), size, percent / 100)) == brute_force(rows, size, percent)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_all_pairs_on_tables(spark, folder):
    docs = read_documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), "doc_id", "text")
    assert found(linked_documents(docs, 3, 0.9)) == brute_force(list(map(tuple, docs.collect())), 3, 90)


def test_repeated_rows_shared_ids_and_extra_columns(spark):
    long = " ".join(f"a{i}" for i in range(40))
    other = " ".join(f"b{i}" for i in range(40))
    rows = [(7, long), (7, long), (9, long + " end"), (7, other), (8, other + " end"), (None, "x y z"), (None, long)]
    docs = spark.createDataFrame([(*r, 1, 2, "k") for r in rows], SCHEMA + ", n long, h1 long, cluster string")
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in linked_documents(docs).collect()}
    # Both texts of document 7 have a partner, which makes one group of all.
    assert got == {(7, 36, 7), (9, 37, 7), (8, 37, 7), (None, 1, None), (None, 36, 7)}
    assert linked_documents(docs).count() == len(rows)
    assert linked_documents(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"a{i}" for i in range(60))
    docs = spark.createDataFrame([(3, long, "s"), (5, long + " x", "s"), (6, "else", None), (8, None, None)],
                                 SCHEMA + ", source string")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 6, 8]


@given(st.integers(0, 10_000), st.sampled_from([0.7, 0.8, 0.9]))
@settings(max_examples=40, deadline=None)
def test_linked_sets_meet_in_the_tree_and_have_watched_shingles_in_common(seed, threshold):
    rng = np.random.default_rng(seed)
    sets = []
    for _ in range(6):
        base = rng.integers(0, 1 << 63, rng.integers(1, 90), dtype=np.uint64)
        for _ in range(4):
            base = base.copy()
            base[: rng.integers(0, max(1, len(base) // 8) + 1)] = rng.integers(0, 1 << 63, dtype=np.uint64)
            sets.append(np.unique(base))
    similar = [[len(np.intersect1d(a, b)) >= threshold * len(np.union1d(a, b)) - 1e-9 for b in sets] for a in sets]
    root = join_sets(sets, threshold)
    reach = np.linalg.matrix_power(np.array(similar, float), 8) > 0
    for i in range(len(sets)):
        for j in range(i):
            assert reach[i, j] == (root[i] == root[j])
            if similar[i][j] and not np.array_equal(sets[i], sets[j]):
                ours, theirs = watched(sets[i], threshold), watched(sets[j], threshold)
                common = [np.intersect1d(a, b).size for (a, _), (b, _) in zip(ours, theirs)]
                assert all(c >= max(a[1], b[1]) for c, a, b in zip(common, ours, theirs)) and max(common) > 0


def test_components_of_a_long_path(spark):
    path = list(range(100))
    random.Random(1).shuffle(path)
    links = spark.createDataFrame(list(zip(path, path[1:])) + [(200, 201), (201, 200), (300, 300)], "a long, b long")
    assert dict(map(tuple, connected_components(links).collect())) == {**{i: 0 for i in range(1, 100)}, 201: 200}


def test_different_texts_under_one_id_each_keep_a_row(spark):
    """Texts made up for the test; 1 and 2 have near copies of what id 1 holds twice."""
    one, two = (" ".join(f"{c}{i}" for i in range(80)) for c in "xy")
    rows = [(1, one), (1, two), (1, two), (2, two + " end"), (3, one + " end"), (4, ""), (5, None), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (1, two), (4, ""), (5, None), (None, one)], key=str)
