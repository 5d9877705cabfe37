"""Removing benchmark passages from training text with a suffix automaton.

One automaton holds every run of words of every benchmark item.  A document's
words stream through it; after each word its state is the longest run of words
ending there that some item contains.  A run of at least ``window`` words (or a
whole item that is shorter) is a hit.  Documents lose the spans that were hit,
or go entirely when the hits cover too much of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import read_documents, sliced, staged
from eventide.session import ship_package
from eventide.sources.tables import table_location

WINDOW = 10
MAX_COVERAGE = 0.5
# Item words in one automaton (about 1 kB of memory each); larger benchmarks
# are dealt to several automata, and documents pass through one after another.
AUTOMATON_WORDS = 100_000

# ASCII letters and digits, and every character beyond ASCII (lower-cased bytes).
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


class Automaton:
    """Generalised suffix automaton over the words of items ``(item_id, text)``."""

    def __init__(self, items: Iterable[tuple[int, str | None]], window: int = WINDOW):
        self.window, self.ids = window, {}
        self.step, self.link, self.length = [{}], [-1], [0]
        texts = []
        for item, text in items:
            words = [self.ids.setdefault(w, len(self.ids)) for w in WORD.findall((text or "").encode().lower())]
            if words:
                texts.append((item, words))
                state = 0
                for word in words:
                    state = self._extend(state, word)
        # Items that own a window ending in a state: (window's words, item).
        self.ends: dict[int, set[tuple[int, int]]] = {}
        for item, words in texts:
            size = min(window, len(words))
            for at, state, matched in self._walk(words):
                if matched >= size:
                    self.ends.setdefault(self._suffix(state, size), set()).add((size, item))
        # The nearest state, itself included, among a state's suffixes that ends a window.
        self.near = [0] * len(self.step)
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__):
            self.near[state] = state if state in self.ends else self.near[self.link[state]]
        self.shortest = min([window, *(len(w) for _, w in texts)])

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` after state ``last``; return the state of the longer run."""
        step, link, length = self.step, self.link, self.length
        old = step[last].get(word)
        if old is not None and length[old] == length[last] + 1:
            return old
        new = None
        if old is None:
            new = len(step)
            step.append({})
            link.append(0)
            length.append(length[last] + 1)
            at = last
            while at >= 0 and word not in step[at]:
                step[at][word] = new
                at = link[at]
            if at < 0:
                return new
            last, old = at, step[at][word]
            if length[old] == length[at] + 1:
                link[new] = old
                return new
        copy = len(step)
        step.append(dict(step[old]))
        link.append(link[old])
        length.append(length[last] + 1)
        link[old] = copy
        while last >= 0 and step[last].get(word) == old:
            step[last][word] = copy
            last = link[last]
        if new is None:
            return copy
        link[new] = copy
        return new

    def _suffix(self, state: int, size: int) -> int:
        """The state that holds the last ``size`` words of ``state``'s runs."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _walk(self, words: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Stream words; after each, its position, the state and the matched length."""
        step, link, length, state, matched = self.step, self.link, self.length, 0, 0
        for at, word in enumerate(words):
            while state and word not in step[state]:
                state = link[state]
                matched = length[state]
            state = step[state].get(word, 0)
            matched = matched + 1 if state else 0
            if state:
                yield at, state, matched

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int], int]:
        """Hit word ranges (end exclusive), the items whose windows occur, and
        the longest match of a window's length or more (else 0).  Only runs of words known to the items, as long as the
        shortest window at least, can hold a hit; the rest is skipped."""
        known = np.fromiter(map(self.ids.get, words, (-1 for _ in words)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], known >= 0, [False]))))
        ranges, items, longest = [], set(), 0
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start < self.shortest:
                continue
            for at, state, matched in self._walk(known[start:end].tolist()):
                longest = max(longest, matched)
                state = self.near[state]
                while state:
                    for size, item in self.ends.get(state, ()):
                        if size <= matched:
                            items.add(item)
                            ranges.append((start + at + 1 - size, start + at + 1))
                    state = self.near[self.link[state]]
        return ranges, items, longest if longest >= self.window else 0


def joined(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges without overlaps; ranges that touch become one."""
    out: list[list[int]] = []
    for start, end in sorted(set(ranges)):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def without(text: str, ranges: list[tuple[int, int]]) -> str:
    """The text less its word ranges and the white space that followed them."""
    data = text.encode()
    at = [m.span() for m in WORD.finditer(data.lower())]
    kept, last = [], 0
    for start, end in ranges:
        kept.append(data[last:at[start][0]])
        last = at[end][0] if end < len(at) else len(data)
    return b"".join([*kept, data[last:]]).decode()


FOUND = "n_words long, n_hit long, longest long, items array<long>, spans array<long>"


def scan_batches(batches: Iterator[pa.RecordBatch], automaton: Automaton, first: bool, text: str) -> Iterator[pa.RecordBatch]:
    """Add what ``automaton`` finds to the columns of FOUND.

    text: "keep" it, "drop" it, or "clean" it of the spans found so far."""
    for batch in sliced(batches):
        columns = {n: batch.column(n) for n in batch.schema.names}
        texts = columns["text"].to_pylist()
        before = [(0, []) for _ in texts] if first else list(
            zip(columns["longest"].to_pylist(), map(list, zip(columns["items"].to_pylist(), columns["spans"].to_pylist()))))
        n_words, hits, longest, items, spans = [], [], [], [], []
        for i, (value, (most, old)) in enumerate(zip(texts, before)):
            words = WORD.findall((value or "").encode().lower())
            ranges, found, run = automaton.find(words)
            if old:
                found.update(old[0])
                ranges += zip(old[1][::2], old[1][1::2])
            ranges = joined(ranges)
            n_words.append(len(words))
            hits.append(sum(b - a for a, b in ranges))
            longest.append(max(most, run))
            items.append(sorted(found))
            spans.append([x for r in ranges for x in r])
            if ranges and text == "clean":
                texts[i] = without(value, ranges)
        if text == "clean":
            columns["text"] = pa.array(texts, pa.string())
        elif text == "drop":
            del columns["text"]
        for name, values in zip(("n_words", "n_hit", "longest"), (n_words, hits, longest)):
            columns[name] = pa.array(values, pa.int64())
        columns |= {"items": pa.array(items, pa.list_(pa.int64())), "spans": pa.array(spans, pa.list_(pa.int64()))}
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def automata(items: DataFrame, window: int) -> list[Automaton]:
    """Automata over all items, each of about AUTOMATON_WORDS words."""
    built, part, words = [], [], 0
    for item, text in items.select("item_id", "text").orderBy("item_id", "text").toLocalIterator():
        part.append((item, text))
        words += len((text or "").split())
        if words >= AUTOMATON_WORDS:
            built, part, words = [*built, Automaton(part, window)], [], 0
    return [*built, Automaton(part, window)] if part or not built else built


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, text: str = "drop") -> DataFrame:
    """Benchmark passages in every document.

    ``docs`` needs ``text``, ``items`` needs ``item_id, text``.  Returns the
    columns of ``docs`` (its text dropped, kept or cleaned of the passages) and:
    ``n_words``, ``n_hit`` (words inside a passage), ``longest`` (longest run of
    ``window`` words or more shared with an item, 0 without one), ``items`` (whose windows occur) and ``spans``
    (start and end word of each passage in turn).  Columns of ``docs`` with one
    of these names are replaced.  Null and empty texts have no words, null and
    empty items no windows; repeated rows are each searched; without documents
    or items nothing is found.
    """
    spark = docs.sparkSession
    ship_package(spark)
    names = [f.split()[0] for f in FOUND.split(", ")]
    found = docs.drop(*names)
    parts = automata(items, window)
    for k, part in enumerate(parts):
        last, shared = k == len(parts) - 1, spark.sparkContext.broadcast(part)
        how = text if last else "keep"
        kept = [f for f in found.drop(*names).schema if how != "drop" or f.name != "text"]
        schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), FOUND])
        found = found.mapInArrow(lambda b, s=shared, k=k, h=how: scan_batches(b, s.value, k == 0, h), schema)
        if not last:
            found = staged(found, "scanned")
    return found


def remove_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """Documents without benchmark passages, with the columns of ``docs``.

    Passages of ``window`` words and more (and whole shorter items) are cut out;
    a document that consists of them by more than ``max_coverage`` goes."""
    found = find_contamination(docs, items, window, "clean")
    return found.where(F.col("n_hit") <= F.col("n_words") * max_coverage).select(*docs.columns)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """What every document of the corpus shares with the benchmark."""
    items = spark.read.parquet(table_location(root, "benchmark"))
    found = find_contamination(read_documents(spark, root, "doc_id", "text"), items)
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "longest")
