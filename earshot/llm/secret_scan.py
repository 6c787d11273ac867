"""Secrets in texts, by a trigram index over what the search patterns must contain.

Each pattern is analysed once: every text that matches it holds all the
trigrams of at least one clause. Texts are indexed by those trigrams, the postings of
a clause are intersected, and only documents that satisfy one are searched with
that pattern. A pattern without mandatory trigrams searches every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.common import ascii_lower, join_rows, load

GAP = "\0"
MOST_CLAUSES = 64
# Matches whose places are added up together.
BLOCK = 128


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


# Kinds in the order in which spans with one start are listed.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{15,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


def _shortened(text: str) -> str:
    """Drops what stands between two gaps and is too short for a trigram."""
    first, *inner = text.split(GAP)
    return GAP.join([first, *(x for x in inner[:-1] if len(x) > 2), *inner[-1:]])


def _literals(nodes) -> set[str]:
    """Lower-cased texts that between them every match contains, with GAP wherever anything may stand."""
    found = {""}
    for op, arg in nodes:
        name = str(op)
        if name == "LITERAL":
            part = {chr(arg).lower()}
        elif name == "IN" and len(arg) <= 8 and all(str(o) == "LITERAL" for o, _ in arg):
            part = {chr(c).lower() for _, c in arg}
        elif name == "BRANCH":
            part = set().union(*map(_literals, arg[1]))
        elif name == "SUBPATTERN":
            part = _literals(arg[3])
        elif name == "MAX_REPEAT" and arg[:2] == (0, 1):
            part = _literals(arg[2]) | {""}
        elif name == "MAX_REPEAT" and arg[0] > 0:
            part = {x + GAP for x in _literals(arg[2])}
        else:
            part = {GAP}
        found = {_shortened(a + b) for a in found for b in part}
        if len(found) > MOST_CLAUSES:
            found = {GAP}
    return found


def trigram_clauses(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams; a match contains all of one set. Empty if the pattern demands none."""
    clauses = {frozenset(run[i:i + 3] for run in text.split(GAP) for i in range(len(run) - 2))
               for text in _literals(regex_parser.parse(pattern))}
    if frozenset() in clauses:
        return []
    return sorted((c for c in clauses if not any(o < c for o in clauses)), key=sorted)


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running(sizes: Column) -> Column:
    """The sum of all elements before each one, and of all as the last."""
    return F.aggregate(sizes, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))


def _before(sizes: Column) -> Column:
    """The sum of all elements before each one, block by block, so that long arrays are not copied for each element."""
    def joined(blocks: Column) -> Column:
        totals = _running(F.transform(blocks, lambda b: F.element_at(b, -1)))
        return _let(totals, lambda t: F.flatten(F.transform(blocks, lambda b, k: F.transform(
            F.slice(b, 1, F.size(b) - 1), lambda x: x + F.get(t, k)))))

    return _let(sizes, lambda s: _let(F.transform(
        F.sequence(F.lit(0), F.floor(F.size(s) / BLOCK).cast("int")),
        lambda k: _running(F.slice(s, k * BLOCK + 1, BLOCK))), joined))


def _spans(text: Column, rule: Rule) -> Column:
    """Array of (start, end) of a rule's matches in code points."""
    pattern = F.lit(rule.pattern)
    between, found = F.split(text, rule.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    tested = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    steps = F.zip_with(F.slice(between, 1, F.size(found)), F.arrays_zip(found.alias("a"), tested.alias("b")),
                       lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m["a"]).alias("size"), F.length(m["b"]).alias("tested")))

    def placed(steps: Column) -> Column:
        before = _before(F.transform(steps, lambda s: s["gap"] + s["size"]))
        spans = F.zip_with(steps, before, lambda s, at: F.struct(
            (at + s["gap"]).alias("start"), (at + s["gap"] + s["size"]).alias("end"), s["tested"].alias("tested")))
        return F.transform(F.filter(spans, lambda s: s["tested"] >= rule.least),
                           lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))

    return _let(steps, placed)


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``rules`` (kinds) that each ``(id, text_hash)`` may match, from intersected postings."""
    clauses = [(r.kind, k, g, len(c)) for r in rules for k, c in enumerate(trigram_clauses(r.pattern)) for g in c]
    grams = sorted({c[2] for c in clauses})
    low = F.col("low")
    postings = docs.select("id", "text_hash", ascii_lower(F.col("text")).alias("low")).select("id", "text_hash", F.explode_outer(F.array_compact(
        F.array(*(F.when(F.contains(low, F.lit(g)), F.lit(g)) for g in grams)))).alias("gram"))
    needed = docs.sparkSession.range(1).select(F.inline(F.array(*(
        F.struct(*(F.lit(v).alias(n) for n, v in zip(("kind", "clause", "gram", "size"), c))) for c in clauses))))
    met = (postings.join(F.broadcast(needed), "gram")  # as many rows as the rules have trigrams
           .groupBy("id", "text_hash", "kind", "clause", "size").agg(F.count_distinct("gram").alias("present"))
           .filter("present = size"))
    return met.groupBy("id", "text_hash").agg(F.collect_set("kind").alias("rules"))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per input row: its id and ``spans``, an array of (start, end, kind) by start, then kind in the rules' order.

    Matches of one kind do not overlap and are found from the left; ends are exclusive.
    NULL and empty texts have no spans. Repeated rows and rows without an id are searched each for itself.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    indexed = tuple(r for r in rules if trigram_clauses(r.pattern))
    chosen = candidates(docs, indexed).checkpoint()
    joined = join_rows(docs, chosen, ["id", "text_hash"])
    none = F.array().cast("array<struct<start:int,end:int>>")
    spans = []
    for order, rule in enumerate(rules):
        wanted = F.array_contains("rules", rule.kind) if rule in indexed else F.rlike("text", F.lit(rule.pattern))
        spans.append(_marked(F.when(wanted, _spans(F.col("text"), rule)).otherwise(none), order))
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    ordered = F.array_sort(reduce(F.concat, spans))
    return joined.select(F.col("id").alias(id_column), F.transform(ordered, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.get(kinds, s["order"]).alias("kind"))).alias("spans"))


def _marked(spans: Column, order: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end")))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    base = [r.kind for r in RULES[:3]]

    def joined(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(load(spark, root, "documents")).select(
        "doc_id", *map(count, base),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        joined("spans").alias("spans"))
