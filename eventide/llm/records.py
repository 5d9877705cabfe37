"""Token ids in length-delimited binary record files with an offset index.

A record file is a plain sequence of frames:

    length   uint64   bytes of the payload
    check    uint32   masked CRC-32 of the length field
    payload  doc_id int64, width uint8 (2 or 4), then the ids, ``width`` bytes each
    check    uint32   masked CRC-32 of the payload

All numbers are little-endian.  The checksum is rotated and offset ("masked")
so that checksums of data which itself holds checksums stay useful.  Beside
``x.rec`` lies ``x.idx`` with three int64 per record (doc_id, byte offset,
number of ids), so that a shuffled reader can seek to any record.  The lowest
int64 stands for a missing doc_id.

The manifest, an ordinary Parquet table, names the files that count.  A task
that runs again after a lost executor writes files under new names, and those
of the lost attempt are in no manifest.
"""

from __future__ import annotations

import functools
import json
import os
import re
import string
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import new_folder, read_documents, sliced, staged, utf8
from eventide.session import ship_package

END_ID = 0
NO_ID = -1 << 63
# Characters of the chunks whose ids one worker remembers, each chunk counted as 20
# more.  When they are too many, only the chunks of the texts at hand are kept.
REMEMBERED = 40_000_000
# Text that one round of encoding takes.
ROUND_BYTES = 4 << 20

# Unicode white space, as the byte-level split pattern understands it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# Unions of neighbouring pieces of the byte-level split: the pieces of a chunk
# are the same whether it stands alone or in its text.
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# A text without this may also be cut before each space and line end, which is faster.
BLANKS = re.compile(f"\0|[{SPACE}][ \n](?![^{SPACE}])")
# Latin and Cyrillic letters, and chunks of a line end, a word of these and punctuation.
LETTERS = "".join(map(chr, [*range(65, 91), *range(97, 123), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x250),
                            *range(0x400, 0x482), *range(0x48A, 0x530)]))
WORD = re.compile(f"\n? ?[{LETTERS}]+[{re.escape(string.punctuation)}]*")
# Words that the tokenizer takes in one call.
JOINED = 100

FRAME, HEAD, INDEX = struct.Struct("<QI"), struct.Struct("<qB"), struct.Struct("<qqq")


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def chunks(text: str) -> list[str]:
    return CHUNK.findall(text) if BLANKS.search(text) else text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


def word_tokenizer(parts: dict):
    """A tokenizer for chunks like ``WORD`` joined by NUL, or None if their ids could differ.

    It does not split its input, which takes most of the time of short texts.  The
    ids stay the same where no merge holds a NUL or reaches from a line end to a
    word or from a word to punctuation.
    """
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(json.dumps(parts | {
        "pre_tokenizer": parts["pre_tokenizer"] | {"use_regex": False}, "added_tokens": [],
        "post_processor": None, "truncation": None, "padding": None}))
    # Characters that stand for the bytes of letters, of a space, a line end and NUL.
    inner = set(whole.pre_tokenizer.pre_tokenize_str(LETTERS)[0][0])
    space, line, nul = "ĠĊĀ"
    model = parts["model"]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", [])]
    crossing = any(nul in a + b or a[-1] == line and b[0] in inner | {space}
                   or b[0] in string.punctuation and a[-1] in inner and inner.issuperset(a.lstrip(space)) for a, b in pairs)
    other = any(model.get(k) for k in ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"))
    return None if crossing or other or not pairs or nul not in model["vocab"] else whole


class Encoder:
    """Texts to ids, as bytes of ``width`` each, with one tokenizer.

    Byte-level BPE never merges across white space, so words repeat their ids:
    the tokenizer encodes each distinct chunk once and texts are joined from the
    remembered ids.  New words are encoded many in a call.  Other tokenizers, and
    texts that hold a special token's string, are encoded whole.
    """

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        parts = json.loads(spec)
        split = parts.get("pre_tokenizer") or {}
        self.chunked = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                        and not split.get("add_prefix_space") and not parts.get("normalizer"))
        self.special = [t["content"] for t in parts.get("added_tokens", [])]
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.words = word_tokenizer(parts) if self.chunked else None
        self.gap = self.words and self.words.token_to_id("Ā")
        self.known: dict[str, bytes] = {}
        self.held = 0

    def packed(self, texts: list[str]) -> list[bytes]:
        code = "H" if self.width == 2 else "I"
        return [struct.pack(f"<{len(e.ids)}{code}", *e.ids)
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def packed_words(self, words: list[str]) -> Iterator[bytes]:
        for i in range(0, len(words), JOINED):
            ids = np.array(self.words.encode_batch_fast(["\0".join(words[i:i + JOINED])])[0].ids, f"<u{self.width}")
            data, start = ids.tobytes(), 0
            for end in (np.flatnonzero(ids == self.gap) * self.width).tolist():
                yield data[start:end]
                start = end + self.width
            yield data[start:]

    def remember(self, new: set[str]) -> None:
        """Encode chunks that are not known yet."""
        words = [c for c in new if WORD.fullmatch(c)] if self.words else []
        others = list(new.difference(words))
        self.known.update(zip(words, self.packed_words(words)))
        self.known.update(zip(others, self.packed(others)))
        self.held += sum(map(len, new)) + 20 * len(new)

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.chunked:
            return self.packed(texts)
        cut = [[] if any(s in t for s in self.special) else chunks(t) for t in texts]
        used = set().union(*cut)
        if self.held > REMEMBERED:
            self.known = {c: self.known[c] for c in used.intersection(self.known)}
            self.held = sum(map(len, self.known)) + 20 * len(self.known)
        self.remember(used.difference(self.known))
        return [b"".join(map(self.known.__getitem__, c)) if c or not t else self.packed([t])[0]
                for c, t in zip(cut, texts)]


@functools.lru_cache(maxsize=1)
def encoder(spec: str) -> Encoder:
    """The worker's encoder, kept between tasks."""
    return Encoder(spec)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that executors share."""
    return fs.FileSystem.from_uri(uri if ":" in uri else f"file://{os.path.abspath(uri)}")


def write_part(batches: Iterator[pa.RecordBatch], spec: str, folder: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Encode one sorted partition into a record file and its index."""
    coder, name, out, index, at, tokens, rows, first = encoder(spec), uuid.uuid4().hex, None, None, 0, 0, 0, None
    end = end_id.to_bytes(coder.width, "little")
    for batch in sliced(batches, ROUND_BYTES):
        if out is None:
            store, path = open_folder(folder)
            store.create_dir(path, recursive=True)
            out = store.open_output_stream(f"{path}/{name}.rec", buffer_size=1 << 20)
            index = store.open_output_stream(f"{path}/{name}.idx", buffer_size=1 << 16)
        ids = batch.column(0).to_pylist()
        first = ids[0] if first is None else first
        for doc, data in zip(ids, coder.encode([b.decode() for b in batch.column(1).to_pylist()])):
            doc = NO_ID if doc is None else doc
            payload = HEAD.pack(doc, coder.width) + data + end
            size = len(payload).to_bytes(8, "little")
            count = (len(payload) - HEAD.size) // coder.width
            out.write(b"".join((size, masked_crc(size).to_bytes(4, "little"), payload,
                                masked_crc(payload).to_bytes(4, "little"))))
            index.write(INDEX.pack(doc, at, count))
            at, tokens, rows = at + FRAME.size + len(payload) + 4, tokens + count, rows + 1
    if out is not None:
        out.close()
        index.close()
        yield pa.RecordBatch.from_pydict({"file": [name], "first_id": [first], "records": [rows], "tokens": [tokens], "bytes": [at]})


def write_records(docs: DataFrame, tokenizer_file: str, folder: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Encode texts and write them in ascending ``doc_id`` order.

    Takes ``doc_id, text`` (other columns are ignored) and returns the manifest:
    ``file, first_id, records, tokens, bytes, start``, where ``start`` counts the
    ids of all files before.  Each text, null as empty, ends with ``end_id``.
    Repeated ids are written each time, in the order of their texts; rows without
    a ``doc_id`` come first; an empty table gives no files.
    ``folder`` must be storage that every executor reaches.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or new_folder(spark, "records")
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())
    ordered = docs.select("doc_id", utf8().alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    parts = ordered.mapInArrow(lambda b: write_part(b, spec.value, folder, end_id),
                               "file string, first_id long, records long, tokens long, bytes long")
    # One row per file meets in this running sum.
    before = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    return (staged(parts, "manifest").withColumn("file", F.concat(F.lit(f"{folder}/"), "file"))
            .withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0))))


def parse_record(stream) -> tuple[int | None, np.ndarray] | None:
    """The next record of an open file as ``(doc_id, ids)``; None at the end."""
    head = stream.read(FRAME.size)
    if not head:
        return None
    size, check = FRAME.unpack(head)
    if masked_crc(head[:8]) != check:
        raise ValueError("record length is damaged")
    payload = stream.read(size)
    if len(payload) != size or masked_crc(payload) != int.from_bytes(stream.read(4), "little"):
        raise ValueError("record payload is damaged")
    doc, width = HEAD.unpack_from(payload)
    return None if doc == NO_ID else doc, np.frombuffer(payload, f"<u{width}", offset=HEAD.size)


def read_file(file: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """All records of one file, in order."""
    store, path = open_folder(file + ".rec")
    with store.open_input_stream(path, buffer_size=1 << 20) as stream:
        while (record := parse_record(stream)) is not None:
            yield record


def read_index(file: str) -> np.ndarray:
    """The offset index of one file: a row ``doc_id, offset, ids`` per record."""
    store, path = open_folder(file + ".idx")
    with store.open_input_stream(path) as stream:
        return np.frombuffer(stream.read(), "<i8").reshape(-1, 3)


def read_shuffled(file: str, seed: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """All records of one file in a random order, by seeking to each."""
    store, path = open_folder(file + ".rec")
    offsets = read_index(file)[:, 1]
    with store.open_input_file(path) as stream:
        for offset in np.random.default_rng(seed).permutation(offsets):
            stream.seek(int(offset))
            yield parse_record(stream)


def digest_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    for batch in batches:
        for file, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            rows = []
            for doc, ids in read_file(file):
                rows.append((doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                start += len(ids)
                if len(rows) == 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)


def read_records(manifest: DataFrame) -> DataFrame:
    """Read record files back, one row per record: ``doc_id``, ``start`` (ids of
    all records before it), ``n_tokens`` and ``ids_crc32`` (checksum of the ids
    as little-endian unsigned 32-bit integers).  Files are dealt evenly to tasks."""
    files = manifest.select("file", "start")
    return (files.repartition(max(1, manifest.count()))
            .mapInArrow(digest_files, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_records(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the corpus as token records and report every record read back."""
    docs = read_documents(spark, root, "doc_id", "text")
    return read_records(write_records(docs, tokenizer_file or default_tokenizer()))
