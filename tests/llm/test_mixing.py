"""Source mixing: targets against a plain loop, totals near targets, stable reruns."""

import os
import re

import pytest

from eventide.llm.common import read_documents
from eventide.llm.mixing import mix_sources, mixed_documents, source_mix, source_targets

SCHEMA = "doc_id long, text string, source string"


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, held = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in held]
        rest = total - sum(held.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: most * sizes[s] for s in free if share[s] > most * sizes[s]}
        if not over:
            return held | share
        held |= over


def check(rows, texts):
    sizes = {}
    for _, text, source in texts:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want, taken, longest = plain_targets(sizes), {}, {}
    for r in rows:
        source = next(s for d, _, s in texts if d == r["doc_id"])
        assert r["source_size"] == sizes[source]
        assert r["target"] == pytest.approx(want[source])
        assert r["taken"] <= 3 * r["size"]
        taken[source] = taken.get(source, 0) + r["taken"]
        longest[source] = max(longest.get(source, 0), r["size"])
    for source, words in taken.items():
        assert abs(words - want[source]) <= max(longest[source] / 2, 0.02 * want[source]) + 1
    return taken


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_meet_targets_and_reruns_agree(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    texts = [tuple(r) for r in read_documents(spark, root, "doc_id", "text", "source").collect()]
    rows = sorted(source_mix(spark, root).collect())
    assert len(rows) == len(texts)
    check(rows, texts)
    assert sorted(source_mix(spark, root).collect()) == rows


def test_odd_rows(spark):
    texts = [(1, "a b c", "x"), (2, None, "x"), (3, "", None), (4, "d " * 100, None), (5, "e\x0bf\x1cg", "y"), (6, None, "empty"), (7, "h " * 40, "x")]
    docs = spark.createDataFrame([(*t, 1, 2) for t in texts], SCHEMA + ", size int, copies int")
    rows = [r.asDict() | {"taken": r.size * r.copies} for r in mix_sources(docs).collect()]
    assert {r["doc_id"]: r["size"] for r in rows} == {1: 3, 2: 0, 3: 0, 4: 100, 5: 2, 6: 0, 7: 40}
    check(rows, texts)
    assert mix_sources(docs.limit(0)).count() == 0
    assert source_targets(docs.limit(0).select("doc_id", "source", "size")).count() == 0


def test_documents_are_repeated_as_counted(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 7 + 1), "ab"[i % 9 == 0], i) for i in range(200)], SCHEMA + ", extra long")
    want = {r.doc_id: r.copies for r in mix_sources(docs).collect() if r.copies}
    got = {r.doc_id: r["count"] for r in mixed_documents(docs).groupBy("doc_id").count().collect()}
    assert got == want and mixed_documents(docs).columns == docs.columns


def test_rows_without_an_id_stay_in_the_mix(spark):
    big = 2**53 + 1
    texts = [(None, f"n{i} " * (i % 7 + 1), "a") for i in range(100)] + [(None, "w", "b"), (big, "w w", "b"), (big + 2, "w w w", "b")]
    docs = spark.createDataFrame(texts, SCHEMA)
    rows = mix_sources(docs).collect()
    assert len(rows) == len(texts) and {r.doc_id for r in rows} == {None, big, big + 2}
    mixed = mixed_documents(docs).collect()
    assert len(mixed) == sum(r.copies for r in rows)
    for source in "ab":
        words = sum(len(r.text.split()) for r in mixed if r.source == source)
        target = plain_targets({"a": sum(len(t.split()) for _, t, s in texts if s == "a"), "b": 6})[source]
        assert abs(words - target) <= 4


def test_rows_that_share_an_id_are_repeated_each_on_its_own(spark):
    docs = spark.createDataFrame([(i // 2, "w " * (i % 5 + 1), "ab"[i % 9 == 0]) for i in range(200)], SCHEMA)
    assert mixed_documents(docs).count() == sum(r.copies for r in mix_sources(docs).collect())
