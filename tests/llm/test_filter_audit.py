"""Filter audit against a plain simulation that removes documents filter by filter."""

import itertools
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.llm.filter_audit import audit_filters, document_filter_audit, failed_filters

COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def plain_fails(docs):
    """The failed filters of each row, by their definitions."""
    out = []
    for doc_id, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        key = lambda i: float("inf") if i is None else i
        smaller = any((t or "") == text and key(i) < key(doc_id) for i, t, _ in docs)
        out.append("".join(name for name, bad in [
            ("A", len(words) < 100), ("B", 100 * len(set(words)) < 80 * len(words)),
            ("C", 100 * len(re.findall("[A-Z]", text)) > 10 * len(text)), ("D", re.search(r"[#$%&*|]", text)),
            ("E", smaller)] if bad))
    return out


def plain_audit(docs, fails, good, toxic):
    out = {}
    for part in {lang or "" for _, _, lang in docs}:
        rows = [(f, d in good, d in toxic) for (d, _, lang), f in zip(docs, fails) if (lang or "") == part]
        shapley = Counter()
        for order in itertools.permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone, rest = [r for r in left if name in r[0]], [r for r in left if name not in r[0]]
                shapley[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(rest), len(gone), sum(name in r[0] for r in rows) - len(gone), sum(r[0] == name for r in rows),
                    sum(r[1] for r in gone), sum(r[2] for r in gone)]
                left = rest
        for (p, order, step), values in out.items():
            if p == part:
                values.append(shapley[order[step - 1]])
    return out


def audited(df):
    return {(r["part"], r["filter_order"], r["step"]): [r[c] for c in COLUMNS] for r in df.collect()}


# Texts made up for the test: null, empty, short, repeated words, capitals, symbols, copies.
LONG = " ".join(f"word{i}" for i in range(120))
DOCS = [(1, None, "en"), (2, "", "en"), (3, LONG, "en"), (4, LONG, None), (5, LONG, "de"), (6, LONG + " #", ""),
        (7, "ab " * 150, "en"), (8, "AB " * 150, "de"), (9, LONG.upper(), "de"), (9, LONG.upper(), "de"),
        (None, "AB " * 150, "en"), (None, "only here", "en"), (None, "only here", "en"), (10, "  ".join("abc"), "en"),
        (11, "x\x1fy & z " * 9000, "en")]


def test_audit_equals_a_simulation(spark, tmp_path):
    spark.createDataFrame(DOCS, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(3, 1, 0), (4, 1, 1), (5, None, 1), (8, 0, 1), (9, 1, None), (9, 1, 0), (77, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    fails = plain_fails(DOCS)
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    got = Counter((r.doc_id, r.part, "".join(f for f in "ABCDE" if r[f])) for r in failed_filters(docs).collect())
    assert got == Counter((d, lang or "", f) for (d, _, lang), f in zip(DOCS, fails))
    assert audited(document_filter_audit(spark, str(tmp_path))) == plain_audit(DOCS, fails, {3, 4, 9}, {4, 5, 8})


def test_audit_of_whole_tables(spark, root_odd):
    rows = {t: spark.read.parquet(os.path.join(root_odd, f"{t}.parquet")).collect() for t in ("documents", "labels")}
    docs = [(r.doc_id, r.text, r.lang) for r in rows["documents"]]
    marked = lambda label: {r.doc_id for r in rows["labels"] if r[label] == 1 and r.doc_id is not None}
    assert audited(document_filter_audit(spark, root_odd)) == plain_audit(docs, plain_fails(docs), marked("quality"), marked("toxic"))


def test_own_filters_null_flags_and_empty_tables(spark):
    flags = spark.createDataFrame([("a", True, None, "extra"), ("a", None, None, None), (None, True, True, "n")],
                                  "part string, X boolean, Y boolean, documents string")
    rows = audit_filters(flags, "XY", "part", {"extras_lost": F.col("documents") == "extra"}).collect()
    got = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.extras_lost, r.shapley) for r in rows}
    assert got["a", "XY", 1] == (1, 1, 0, 1, 2) and got["a", "YX", 1] == (1 + 1, 0, 0, 0, 0)
    assert got[None, "XY", 2] == (0, 0, 1, 0, 1) and len(got) == 8
    assert audit_filters(flags.limit(0), "XY", "part", {}).count() == 0
    with pytest.raises(ValueError):
        audit_filters(flags, "", "part", {})
