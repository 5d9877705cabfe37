"""Finding secrets in text through a trigram index, with DataFrame functions only.

From each rule's pattern follows which runs of three characters a match must
hold.  An inverted index lists, for each of these trigrams, the documents that
have it; intersecting the lists leaves the few documents in which a rule can
match at all, and only there its pattern runs.  A rule without such trigrams
scans every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import read_documents, staged


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of ``group`` in a match."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# The first three kinds are reported one by one, the others with all spans.
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("url_login", r"[a-z]{2,10}://[^/\x00-\x20:@]+:[^/\x00-\x20:@]+@"),
)

# Exact strings that one part of a pattern may stand for, at most.
MAX_STRINGS = 64

# A condition on the trigrams of a text: of every inner list, one set at least is there.
Query = list[list[frozenset[str]]]


def exact_strings(items) -> set[str] | None:
    """All strings that a piece of a parsed pattern matches, in lower case; None
    if there are too many to list."""
    out = {""}
    for kind, value in items:
        if kind is op.LITERAL:
            some = {chr(value).lower()}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            some = {chr(v).lower() for _, v in value}
        elif kind is op.SUBPATTERN:
            some = exact_strings(value[-1])
        elif kind is op.BRANCH:
            each = [exact_strings(b) for b in value[1]]
            some = None if None in each else set().union(*each)
        elif kind is op.MAX_REPEAT and value[1] <= 5 and (one := exact_strings(value[2])) is not None:
            some = set().union(*({"".join(p) for p in [[s] * n for s in one]} for n in range(value[0], value[1] + 1))) \
                if value[1] == 1 or len(one) == 1 else None
        else:
            some = None
        if some is None or len(out) * len(some) > MAX_STRINGS:
            return None
        out = {a + b for a in out for b in some}
    return out


def trigram_query(pattern: str) -> Query:
    """The trigrams (of the lower-cased text) without which a pattern cannot match."""
    runs, run = [], {""}
    for item in parser.parse(pattern):
        some = exact_strings([item])
        if some is None or len(run) * len(some) > MAX_STRINGS:
            runs, run = [*runs, run], some or {""}
        else:
            run = {a + b for a in run for b in some}
    sets = [[frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in sorted(run)] for run in [*runs, run]]
    # A set that holds all of another adds nothing to "one of them at least".
    return [[a for a in dict.fromkeys(any_of) if not any(b < a for b in any_of)] for any_of in sets if all(any_of)]


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Posting lists as rows: ``trigram, doc_id`` for each document that has it."""
    held = F.array(*[F.when(F.col("low").contains(t), F.lit(t)) for t in trigrams])
    return (docs.select("doc_id", F.lower("text").alias("low"))
            .select("doc_id", F.explode(F.array_compact(held)).alias("trigram")).distinct())


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Documents in which a rule can match: ``doc_id, kinds``.

    The posting lists meet by document; each rule's condition is then a few
    lookups in a set of at most as many trigrams as all rules have."""
    held = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))

    def holds(query: Query) -> Column:
        has = lambda grams: reduce(Column.__and__, [F.array_contains("held", g) for g in sorted(grams)])
        return reduce(Column.__and__, [reduce(Column.__or__, map(has, any_of)) for any_of in query])

    kinds = F.array_compact(F.array(*[F.when(holds(q), F.lit(k)) for k, q in queries.items()]))
    return held.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def matches(text: Column, rule: Rule, order: int) -> Column:
    """Spans of a rule's leftmost matches: ``start, order, end, kind``, in characters.

    Spark returns matched strings but not where they are; a span starts after all
    matches before it and the pieces of text between them."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    between = F.split(text, rule.pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["hit"])
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        value = pair["hit"] if rule.group == 0 else F.regexp_extract(pair["hit"], rule.pattern, rule.group)
        return F.struct(end.alias("at"), F.when(F.length(value) >= rule.least, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
    return F.when(text.rlike(rule.pattern), F.aggregate(pairs, start, add, lambda s: s["spans"])).otherwise(start["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets``: every match as ``start, order, end, kind`` (characters, end
    exclusive), by start and then by the order of the rules.

    ``docs`` needs ``doc_id, text``; whole texts are searched.  Null and empty texts
    have no secrets; repeated rows are each searched; a column ``secrets`` is replaced.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    queries = {k: q for k, q in queries.items() if q}
    texts = docs.drop("secrets", "kinds").withColumn("text", F.coalesce("text", F.lit("")))
    if queries:
        trigrams = sorted({g for q in queries.values() for any_of in q for grams in any_of for g in grams})
        index = staged(trigram_index(texts.select("doc_id", "text"), trigrams), "trigram-index")
        found = candidates(index, queries).withColumnRenamed("doc_id", "found_id").hint("shuffle_hash")
        texts = texts.join(found, texts["doc_id"].eqNullSafe(found["found_id"]), "left").drop("found_id")
    else:
        texts = texts.withColumn("kinds", F.array().cast("array<string>"))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    each = [matches(F.col("text"), r, i) if r.kind not in queries
            else F.when(F.array_contains("kinds", r.kind), matches(F.col("text"), r, i)).otherwise(none)
            for i, r in enumerate(rules)]
    return texts.withColumn("secrets", F.array_sort(F.concat(*each))).drop("kinds")


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document of the corpus, counted and located."""
    found = find_secrets(read_documents(spark, root, "doc_id", "text")).select("doc_id", "secrets")
    base = [r.kind for r in RULES[:3]]
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, base),
        F.sha2(written(F.filter("secrets", lambda s: s["order"] < len(base))).cast("binary"), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"))
