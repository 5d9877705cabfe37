"""Token records: exact round trips, damage, and shuffled reads."""

import json
import os
import random
import zlib

import numpy as np
import pytest

from eventide.llm import records
from eventide.llm.common import read_documents
from eventide.llm.records import (Encoder, default_tokenizer, read_file, read_index, read_records, read_shuffled, token_records,
                                  write_records)

TEXTS = ["", None, "Hello  world \n\n next\tline ", "<|endoftext|> inside", "é  x 😀😀", "don't we'll 123abc ...!!", "a" * 30_000,
         "\x1c\x1d sep \x85", "  lead", "trail  ", "日本語 テキスト", "x᠎y ​ z"]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(default_tokenizer())


def expected(tokenizer, rows):
    start, out = 0, []
    for doc, text in sorted(rows, key=lambda r: (r[0], (r[1] or "").encode())):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        out.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_chunked_encoding_equals_whole_texts(tokenizer):
    with open(default_tokenizer(), encoding="utf-8") as f:
        coder = Encoder(f.read())
    assert coder.chunked
    texts = [t or "" for t in TEXTS]
    got = [np.frombuffer(b, "<u2").tolist() for b in coder.encode(texts)]
    assert got == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_new_words_are_encoded_many_in_a_call(tokenizer, monkeypatch):
    with open(default_tokenizer(), encoding="utf-8") as f:
        coder = Encoder(f.read())
    alone, packed = [], coder.packed
    monkeypatch.setattr(coder, "packed", lambda texts: alone.extend(texts) or packed(texts))
    pick = random.Random(1)
    texts = [" ".join("".join(pick.choices("aeinorstñж", k=9)) + pick.choice(["", ",", "...\n"]) for _ in range(300)) for _ in range(5)]
    got = [np.frombuffer(b, "<u2").tolist() for b in coder.encode(texts)]
    assert got == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(alone) < 10


@pytest.mark.parametrize("merge", [None, ("e", ","), ("Ċ", "e"), ("Ā", "e")])
def test_cuts_and_merges_across_pieces(merge, monkeypatch):
    """Ids equal plain ones for any white space, a full memory, and merges that only the split prevents."""
    from tokenizers import Tokenizer

    monkeypatch.setattr(records, "REMEMBERED", 500)
    with open(default_tokenizer(), encoding="utf-8") as f:
        parts = json.load(f)
    if merge:
        parts["model"]["vocab"]["".join(merge)] = len(parts["model"]["vocab"])
        parts["model"]["merges"].insert(0, merge)
    coder, plain, pick = Encoder(json.dumps(parts)), Tokenizer.from_str(json.dumps(parts)), random.Random(2)
    signs = [*"  \n\n\t\r\0\x85\u2003e,.…5½日ж'", "the", "'s", "don't"]
    for _ in range(20):
        texts = ["".join(pick.choices(signs, k=pick.randint(0, 12))) for _ in range(200)]
        got = [np.frombuffer(b, f"<u{coder.width}").tolist() for b in coder.encode(texts)]
        assert got == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]


def test_round_trip_of_odd_rows(spark, tokenizer):
    rows = [(i * 3 - 5, t) for i, t in enumerate(TEXTS)] + [(4, "again"), (4, "again"), (4, "other")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, file string, start int")
    assert [tuple(r) for r in read_records(write_records(docs, default_tokenizer())).orderBy("start").collect()] == expected(tokenizer, rows)
    assert read_records(write_records(docs.limit(0), default_tokenizer())).count() == 0


def test_rows_without_an_id_come_first(spark):
    docs = spark.createDataFrame([(-9, "y"), (None, "x"), (None, None)], "doc_id long, text string")
    rows = read_records(write_records(docs, default_tokenizer())).orderBy("start").collect()
    assert [(r.doc_id, r.n_tokens) for r in rows] == [(None, 1), (None, 2), (-9, 2)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_equal_plain_encoding(spark, tokenizer, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [tuple(r) for r in read_documents(spark, root, "doc_id", "text").collect()]
    assert [tuple(r) for r in token_records(spark, root).orderBy("start").collect()] == expected(tokenizer, rows)


def test_index_shuffled_reads_and_damage(spark, tmp_path):
    docs = spark.createDataFrame([(i, "word " * i) for i in range(50)], "doc_id long, text string").coalesce(1)
    files = [r.file for r in write_records(docs, default_tokenizer(), str(tmp_path)).collect()]
    plain = {d: ids.tolist() for f in files for d, ids in read_file(f)}
    assert sorted(plain) == list(range(50))
    assert {d: ids.tolist() for f in files for d, ids in read_shuffled(f, 1)} == plain
    assert sum(len(read_index(f)) for f in files) == 50
    # Deliberately corrupted: one byte of a payload changes.
    path = max(tmp_path.glob("*.rec"), key=lambda p: p.stat().st_size)
    data = bytearray(path.read_bytes())
    data[-10] ^= 1
    path.write_bytes(data)
    with pytest.raises(ValueError, match="damaged"):
        list(read_file(str(path)[:-4]))
