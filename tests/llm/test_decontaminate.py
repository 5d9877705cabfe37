"""Benchmark passages against windows looked up one by one."""

import hashlib
import os
import random
import re

import pytest

import eventide.llm.decontaminate as decontaminate
from eventide.llm.common import read_documents
from eventide.llm.decontaminate import Automaton, contaminated_documents, find_contamination, remove_passages


def words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(text, items, window=10):
    doc, hit, found = words(text), set(), set()
    for item, other in items:
        own = words(other)
        size = min(window, len(own))
        grams = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(doc) - size + 1):
            if tuple(doc[i:i + size]) in grams:
                hit.update(range(i, i + size))
                found.add(item)
    return len(doc), len(hit), found


def made_up(seed):
    """Items and texts over few words, so that partial and overlapping matches abound."""
    rng = random.Random(seed)
    run = lambda n: [f"w{rng.randrange(4)}" for _ in range(n)]
    items = [(i, " ".join(run(rng.choice([0, 1, 3, 5, 9])))) for i in range(6)] + [(9, None), (10, "...")]
    return items, [" ".join(run(rng.randrange(40))) for _ in range(40)]


@pytest.mark.parametrize("seed", range(20))
def test_automaton_equals_windows(seed):
    items, texts = made_up(seed)
    automaton = Automaton(items, 4)
    for text in texts:
        ranges, found, longest = automaton.find(words(text))
        n, hit, want = brute_force(text, items, 4)
        assert found == want
        assert len({i for a, b in ranges for i in range(a, b)}) == hit
        assert longest <= n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_equal_windows(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    items = [tuple(r) for r in spark.read.parquet(f"{root}/benchmark.parquet").select("item_id", "text").collect()]
    texts = dict(map(tuple, read_documents(spark, root, "doc_id", "text").collect()))
    rows = contaminated_documents(spark, root).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        n, hit, found = brute_force(texts[r.doc_id], items)
        names = ",".join(sorted(map(str, found)))
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (n, hit, len(found), hashlib.sha256(names.encode()).hexdigest())
        assert r.contaminated == (hit > 0)
    assert any(r.contaminated for r in rows)


def test_several_automata_agree_with_one(spark, monkeypatch):
    items, texts = made_up(3)
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate([*texts, None, ""])], "doc_id long, text string, spans int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    one = sorted(map(tuple, find_contamination(docs, bench, 4).collect()))
    monkeypatch.setattr(decontaminate, "AUTOMATON_WORDS", 5)
    assert sorted(map(tuple, find_contamination(docs, bench, 4).collect())) == one
    assert len(one) == len(texts) + 2


def test_passages_are_cut_and_clean_text_stays(spark):
    passage = " ".join(f"p{i}" for i in range(12))
    own = " ".join(f"é{i}," for i in range(30))
    docs = spark.createDataFrame([(1, f"{own} {passage}! {own}", "s"), (2, passage, "s"), (3, own, None), (4, None, None), (4, None, None)],
                                 "doc_id long, text string, source string")
    bench = spark.createDataFrame([(1, passage.upper())], "item_id long, text string")
    kept = sorted(map(tuple, remove_passages(docs, bench).collect()), key=str)
    assert kept == sorted([(1, f"{own} {own}", "s"), (3, own, None), (4, None, None), (4, None, None)], key=str)
    assert remove_passages(docs, bench.limit(0)).count() == 5
    assert remove_passages(docs.limit(0), bench).count() == 0
