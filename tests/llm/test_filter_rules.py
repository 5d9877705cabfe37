"""Quality rules: counts against plain Python, cutoffs against the guarantee."""

import os
import re
from math import comb

import numpy as np
import pytest

from eventide.llm.common import read_documents
from eventide.llm.filter_rules import RUNGS, binomial_tail, certified_rung, judge_documents, ruled_documents

SPACE = r"[^\x20\x09-\x0D]+"


def counts(text):
    found = re.findall(SPACE, text or "")
    windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(set(windows)) < len(windows) else ()
    lines, seen = 0, set()
    for line in (text or "").split("\n"):
        if re.search(SPACE, line):
            lines += line in seen
            seen.add(line)
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), lines, len(repeated)


ODD = ["", None, " \n\t", "a b c a b c a b c", "x x x x", "one\none\n one\n\n\ntwo\none", "a\x0bb\x0cc\x1cd\x85e f", "# & | é😀 <>",
       "a b c d a b c", "\r\nline\r\nline\r\n"]


def test_counts_of_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, 4) for i, t in enumerate([*ODD, ODD[3]])], "doc_id long, text string, rung int")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = judge_documents(docs, labels).collect()
    assert len(rows) == len(ODD) + 1
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts([*ODD, ODD[3]][r.doc_id])
        assert r.base_failed and not r.kept
    assert judge_documents(docs.limit(0), labels).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_have_plain_counts(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    texts = dict(map(tuple, read_documents(spark, root, "doc_id", "text").where("coalesce(length(text), 0) < 20000").collect()))
    rows = ruled_documents(spark, root).collect()
    for r in (r for r in rows if r.doc_id in texts):
        want = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.kept and r.base_failed)


def test_binomial_tail_is_exact():
    for k, n, p in ((0, 10, 0.1), (3, 20, 0.05), (20, 20, 0.5)):
        assert binomial_tail(k, n, p) == pytest.approx(sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))


def test_cutoffs_seldom_reject_more_good_text_than_allowed():
    """Over many made-up labelled samples, the true share of good text rejected
    exceeds the limit no more often than the error allows."""
    rng, limit, error, over = np.random.default_rng(0), 0.05, 0.1, 0
    share = np.geomspace(1, 0.02, RUNGS + 1) / np.geomspace(1, 0.02, RUNGS + 1).sum()
    for _ in range(300):
        good, bad = rng.multinomial(400, share), rng.multinomial(400, share[::-1])
        rung = certified_rung(good.tolist(), bad.tolist(), limit, error)
        over += rung is not None and share[rung:].sum() > limit
    assert over <= 300 * error * 1.3


def test_nothing_is_certified_without_evidence():
    assert certified_rung([10] + [0] * RUNGS, [0] * RUNGS + [10], 0.01, 0.05) is None
    assert certified_rung([2000] + [0] * RUNGS, [0] * RUNGS + [10], 0.01, 0.05) == RUNGS


def made_up_texts(n, first, tail):
    """Texts made up for the test: 60 different words each, and ``tail``."""
    return [(first + i, " ".join(f"w{first + i}x{k}" for k in range(60)) + tail) for i in range(n)]


def test_outright_failures_do_not_block_the_cutoffs(spark):
    good = made_up_texts(1200, 0, "") + made_up_texts(30, 2000, " same old words" * 25)
    bad = made_up_texts(60, 3000, " #" + "#" * 80)
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 3000)) for i, _ in good + bad], "doc_id long, quality int")
    kept = {r.doc_id for r in judge_documents(docs, labels).where("kept").collect()}
    assert kept == set(range(1200))


def test_a_measure_that_good_text_reaches_does_not_block_another(spark):
    good = made_up_texts(1200, 0, "") + made_up_texts(60, 2000, " wow!!" * 2 + "!" * 70)
    bad = made_up_texts(60, 3000, " #" + "#" * 80) + made_up_texts(20, 4000, "!" * 80)
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 3000)) for i, _ in good + bad], "doc_id long, quality int")
    kept = {r.doc_id for r in judge_documents(docs, labels).where("kept").collect()}
    assert kept == {i for i, _ in good} | set(range(4000, 4020))


def test_all_measures_together_keep_to_the_limit(spark):
    """Each measure alone would reject 0.7 % of the good texts, three of them 2.1 %."""
    tails = [" #" + "#" * 80, "!" * 80, "\nsame" * 20 + "\n" + "A" * 9000]
    good = made_up_texts(3000, 0, "") + [t for k, tail in enumerate(tails) for t in made_up_texts(21, 4000 + 100 * k, tail)]
    bad = [t for k, tail in enumerate(tails) for t in made_up_texts(100, 5000 + 100 * k, tail)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 5000)) for i, _ in good + bad], "doc_id long, quality int")
    assert judge_documents(docs, labels).where("doc_id < 5000 AND NOT kept").count() <= 0.01 * len(good)
