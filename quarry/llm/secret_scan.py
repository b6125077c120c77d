"""Scan texts for secrets through a trigram inverted index, with built-in functions only.

Every rule is a regular expression. From its syntax tree follow the trigrams that any match
must contain, as alternatives of trigram sets. The index holds, per trigram, the ids of the
texts that contain it (case folded). A rule's candidates are found by intersecting the
postings of each alternative, and only candidates are matched with the expression itself.
A rule without mandatory trigrams is matched against every text.
"""

from __future__ import annotations

import re
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import read_table, rows_with_ids, rows_without_ids, saved


class Rule(NamedTuple):
    """``pattern`` finds candidates for secrets; those whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
#: Other well-known credential formats. A private key reaches to its last line, if the text has one.
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[\s\S]*?-----END [A-Z ]*PRIVATE KEY-----)?", 0, 1),
)
ALL_RULES = RULES + MORE_RULES
MASK = "[secret]"
_MOST_STRINGS = 64


def _join(left: set, right: set) -> set:
    found = {a | b for a, b in product(left, right)}
    return {a for a in found if not any(b < a for b in found)}


def _trigrams(strings: set[str]) -> set[frozenset[str]]:
    found = {frozenset(s[i:i + 3].lower() for i in range(len(s) - 2)) for s in strings}
    return {a for a in found if not any(b < a for b in found)}


def _needs(items) -> tuple[set[str] | None, set[frozenset[str]]]:
    """(all strings the items can match, or None if too many; alternatives of trigrams any match contains)."""
    run, whole, needs = {""}, True, {frozenset()}
    for op, arg in items:
        name, strings, inner = str(op), None, {frozenset()}
        if name == "LITERAL":
            strings = {chr(arg)}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
            strings = {chr(a) for _, a in arg}
        elif name == "SUBPATTERN":
            strings, inner = _needs(arg[-1])
        elif name == "BRANCH":
            parts = [_needs(p) for p in arg[1]]
            strings = None if any(s is None for s, _ in parts) else set().union(*[s for s, _ in parts])
            inner = set().union(*[n for _, n in parts])
        elif name == "MAX_REPEAT":
            low, high, body = arg
            strings, inner = _needs(body)
            if (low, high) == (0, 1) and strings is not None:
                strings = strings | {""}
            elif (low, high) != (1, 1):
                strings, inner = None, inner if low else {frozenset()}
        elif name == "AT":
            strings = {""}
        if strings is not None and len(run) * len(strings) <= _MOST_STRINGS:
            run = {a + b for a, b in product(run, strings)}
        else:
            needs = _join(_join(needs, _trigrams(run)), inner if strings is None else _trigrams(strings))
            run, whole = {""}, False
    return (run, _trigrams(run)) if whole else (None, _join(needs, _trigrams(run)))


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; every match of ``pattern`` contains all of at least one set.

    An empty list means that the pattern has no mandatory trigrams.
    """
    needs = _needs(re._parser.parse(pattern))[1]
    return [] if frozenset() in needs else sorted(needs, key=sorted)


def build_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, id) of ``texts`` (id, text) for the given lower-case trigrams."""
    folded = texts.select("id", F.lower("text").alias("folded"))
    present = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in trigrams]))
    return folded.select(F.explode(present).alias("trigram"), "id")


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """(id, kinds): texts that hold every trigram of some alternative of a rule, and those rules."""
    clauses = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(n).alias("clause"), F.lit(t).alias("trigram"), F.lit(len(clause)).alias("size"))
                        for kind, query in queries.items() for n, clause in enumerate(query) for t in sorted(clause)])
    table = index.sparkSession.range(1).select(F.inline(clauses))
    return (index.join(F.broadcast(table), "trigram").groupBy("kind", "clause", "id")
            .agg(F.countDistinct("trigram").alias("found"), F.first("size").alias("size")).where("found = size")
            .groupBy("id").agg(F.collect_set("kind").alias("kinds")))


def spans_of(text: Column, rule: Rule, rank: int) -> Column:
    """Array of (start, rank, end, kind) of a rule's matches, leftmost and non-overlapping, in code points."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.length).alias("before"),
                         F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("found"),
                         F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def step(state, part):
        start = state["at"] + part["before"]
        end = start + F.coalesce(part["found"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(part["value"] >= rule.least, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda s: s["spans"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[Rule, ...] = ALL_RULES) -> DataFrame:
    """(id, spans) for every text with secrets; spans are (start, rank, end, kind), sorted.

    Ends are exclusive, positions count code points. Null and empty texts have no secrets.
    Rows that repeat an id count as one document. Rows with a null id are not reported.
    """
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text")) \
        .where("id is not null and text <> ''")
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    found = []
    scanned = [(n, r) for n, r in enumerate(rules) if r.kind not in indexed]
    for n, rule in scanned:
        long_enough = rf"(?:{rule.pattern[:-1]}{{{rule.least},}})" if rule.group == 0 and rule.pattern.endswith("]+") else rule.pattern
        found.append(texts.where(F.col("text").rlike(long_enough)).select("id", spans_of(F.col("text"), rule, n).alias("spans")))
    if indexed:
        index = saved(build_index(texts, sorted(set().union(*[c for q in indexed.values() for c in q]))), "trigrams")
        hits = saved(candidates(index, indexed), "candidates")
        each = [F.when(F.array_contains("kinds", r.kind), spans_of(F.col("text"), r, n)) for n, r in enumerate(rules) if r.kind in indexed]
        found += [rows_with_ids(texts, "id", hits.select("id")).join(hits, "id")
                  .select("id", F.flatten(F.array_compact(F.array(*each))).alias("spans"))]
    spans = found[0]
    for more in found[1:]:
        spans = spans.unionByName(more)
    return spans.where(F.size("spans") > 0).groupBy("id").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans")) \
        .withColumnRenamed("id", id_col)


def mask_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = ALL_RULES,
                 mask: str = MASK) -> DataFrame:
    """``docs`` with every secret replaced by ``mask``; all rows and columns stay, other texts unchanged.

    Every row is scanned and masked by itself, whatever its id.
    """
    columns = docs.columns
    docs, id_col = saved(docs.withColumn("__row", F.monotonically_increasing_id()), "texts"), "__row"
    hits = saved(find_secrets(docs, id_col, text_col, rules).withColumnsRenamed({id_col: "__id", "spans": "__spans"}), "secrets")
    clean = rows_without_ids(docs, id_col, hits.select("__id"))
    text = F.col(text_col)

    def step(state, span):
        fresh = span["start"] >= state["at"]
        kept = F.concat(state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mask))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(fresh, kept).otherwise(state["out"]).alias("out"))

    masked = F.aggregate("__spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                         lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    found = rows_with_ids(docs, id_col, hits.select("__id"))
    found = found.join(hits, found[id_col] == hits["__id"]).withColumn(text_col, masked).drop("__id", "__spans")
    return clean.unionByName(found).select(*columns)


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of secrets of each basic kind, a digest of their positions, and the positions of all secrets as text."""
    docs, basic = read_table(spark, data_dir, "documents"), [r.kind for r in RULES]
    found = find_secrets(docs)
    counts = [F.size(F.filter("spans", _of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in basic]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = found.select("doc_id", *counts, listed(F.filter("spans", lambda s: s["kind"].isin(basic))).alias("base"), listed("spans").alias("spans"))
    zero = {f"n_{kind}": 0 for kind in basic} | {"base": "", "spans": ""}
    return (docs.select("doc_id").join(found, "doc_id", "left").fillna(zero)
            .select("doc_id", *[f"n_{kind}" for kind in basic], F.sha2("base", 256).alias("base_sha256"), "spans"))
