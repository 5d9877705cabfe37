"""Secret scan against the patterns run one by one with Python's own engine."""

import hashlib
import os
import re

import pytest

from eventide.llm.common import read_documents
from eventide.llm.secret_scan import RULES, Rule, document_secrets, find_secrets, trigram_query

# Made up for the test: none of these credentials is real.
TEXTS = [
    "", None, "no secrets here", "password = hunter22 and PASSWORD: 'abc'", "passwd='abcdef' token=abcdefg secret:short",
    "é😀 ApiKey = \"ABCDEF123==\" tail", "AKIA" + "A1" * 8 + " AKIASHORT", "f" * 24 + " " + "a" * 23 + "g" + "0123456789abcdef" * 3,
    "api_key: AKIA" + "Z" * 16, "x" * 5000 + " api_key=" + "9" * 40, "https://user:made-up@host.example/",
    "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a" * 36, "tokentoken=secret=password=abcdefgh", "token = \n abcdefgh", "ſecret=abcdefgh toKen=abcdefgh",
]


def spans(text):
    out = []
    for order, rule in enumerate(RULES):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(m[rule.group]) >= rule.least:
                out.append((m.start(), order, m.end(), rule.kind))
    return sorted(out)


def test_equals_plain_patterns(spark):
    docs = spark.createDataFrame([(i, t, "extra", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, kinds string, secrets int")
    rows = find_secrets(docs).collect()
    assert len(rows) == len(TEXTS)
    assert {r.doc_id: [tuple(s) for s in r.secrets] for r in rows} == {i: spans(t) for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_equal_plain_patterns(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    texts = dict(map(tuple, read_documents(spark, root, "doc_id", "text").collect()))
    rows = document_secrets(spark, root).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    total = 0
    for r in rows:
        want = spans(texts[r.doc_id])
        total += len(want)
        written = lambda some: ",".join(f"{k}:{a}:{b}" for a, _, b, k in some)
        assert r.spans == written(want)
        assert r.base_sha256 == hashlib.sha256(written([s for s in want if s[1] < 3]).encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[1] == i for s in want) for i in range(3))
    assert total > 0


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "password=abcdef"), (1, "password=abcdef"), (None, "password=abcdef"), (1, "none")], "doc_id long, text string")
    assert sorted(len(r.secrets) for r in find_secrets(docs).collect()) == [0, 1, 1, 1]
    assert find_secrets(docs.limit(0)).count() == 0


def test_trigrams_are_necessary():
    assert trigram_query(r"[0-9a-f]{24,}") == []
    assert trigram_query("ab(cd|ef)+g") == []
    assert trigram_query("AKIA[A-Z]+") == [[frozenset({"aki", "kia"})]]
    assert {frozenset({"abc"}), frozenset({"abd"})} == set(trigram_query("ab[cd]")[0])
    # A rule without a mandatory trigram still finds its matches.
    assert trigram_query(Rule("digits", r"[0-9]{3}").pattern) == []
