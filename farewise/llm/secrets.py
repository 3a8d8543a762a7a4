"""Secrets in texts, found through an inverted index of trigrams.

Every text that matches a rule's pattern must hold certain runs of three
characters. An index lists the documents that hold each such trigram; its
posting lists are intersected and united as the pattern demands, and only the
documents left are searched with the pattern. Rules whose pattern demands no
trigram are searched for in every text.
"""

from __future__ import annotations

import re
import re._parser as patterns
from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.llm.storage import materialise
from farewise.sources.tables import read_table

#: Alternative strings followed through one pattern before its trigrams are taken.
MOST_STRINGS = 64
REDACTED = "[secret removed]"
#: Spans that are gathered before they join those found earlier, and characters in a piece of a text.
_BLOCK, _CHUNK = 256, 4096


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Published formats of private keys, source-hosting tokens, chat tokens and signed web tokens.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("hosting", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES

_Strings = set[str] | None


def _parts(items) -> list[_Strings]:
    """What a parsed pattern's parts may match: a few strings each, or None for anything."""
    out: list[_Strings] = []
    for kind, value in items:
        name = str(kind)
        if name == "LITERAL":
            out.append({chr(value).lower()})
        elif name == "IN" and len(value) <= 6 and all(str(k) == "LITERAL" for k, _ in value):
            out.append({chr(v).lower() for _, v in value})
        elif name == "SUBPATTERN":
            out += _parts(value[3])
        elif name == "BRANCH":
            options = [_joined(_parts(option)) for option in value[1]]
            out.append(None if None in options else set().union(*options))
        elif name == "MAX_REPEAT" and value[1] == 1:
            inner = _joined(_parts(value[2]))
            out.append(None if inner is None else inner | {""})
        elif name != "AT":
            out.append(None)
    return out


def _joined(parts: list[_Strings]) -> _Strings:
    strings: set[str] = {""}
    for part in parts:
        if part is None or len(strings) * len(part) > MOST_STRINGS:
            return None
        strings = {a + b for a, b in product(strings, part)}
    return strings


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Lower-case trigrams a match must hold: all of the outer list, any of each
    inner list, every trigram of a set. Empty if the pattern demands none."""
    query, run = [], []
    for part in [*_parts(patterns.parse(pattern)), None]:
        if part is not None and _joined([*run, part]) is not None:
            run.append(part)
            continue
        sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in _joined(run)}
        if frozenset() not in sets:
            query.append(sorted((s for s in sets if not any(o < s for o in sets)), key=sorted))
        run = [part] if part is not None else []
    return query


def trigram_postings(docs: DataFrame, trigrams: list[str], id_col: str = "doc_id") -> DataFrame:
    """The inverted index: one row (trigram, id) per document that holds the trigram.

    One look-ahead pattern finds all of them, overlapping ones too, in a single
    pass; it branches on the first character.
    """
    branches = [re.escape(first) + "(?:" + "|".join(re.escape(t[1:]) for t in same) + ")"
                for first, same in groupby(sorted(trigrams), key=lambda t: t[0])]
    pattern = f"(?s)(?=({'|'.join(branches)}))."
    held = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(pattern), F.lit(1)))
    return docs.select(F.explode(held).alias("trigram"), F.col(id_col).alias("id"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...], id_col: str = "doc_id") -> DataFrame:
    """(id, kinds): the rules that each document may match, by its trigrams."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    wanted = sorted({t for query in queries.values() for any_of in query for s in any_of for t in s})
    postings = trigram_postings(docs, wanted, id_col)
    held = F.collect_set("trigram").alias("held")

    def meets(query: list[list[frozenset[str]]]) -> Column:
        out = F.lit(True)
        for any_of in query:
            either = F.lit(False)
            for needed in any_of:
                either = either | (F.size(F.array_except(F.array(*map(F.lit, sorted(needed))), "held")) == 0)
            out = out & either
        return out

    kinds = F.array_compact(F.array(*(F.when(meets(query), F.lit(kind)) for kind, query in queries.items())))
    return postings.groupBy("id").agg(held).select("id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _gathered(steps: Column, none: Column, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """What ``step`` adds for each of ``steps``, which it takes with the place reached so far.

    ``step`` gives the next place and an array like the empty ``none``. Spark copies the state of a
    fold at every step, so the steps are folded in blocks, and only whole blocks join what was found before.
    """
    def state(at: Column, items: Column) -> Column:
        return F.struct(at.alias("at"), items.alias("items"))

    def grow(reached: Column, x: Column) -> Column:
        at, added = step(reached["at"], x)
        return state(at, F.concat(reached["items"], added))

    def whole(every: Column) -> Column:
        def block(before: Column, i: Column) -> Column:
            return F.aggregate(F.slice(every, i * _BLOCK + 1, _BLOCK), state(before["at"], none), grow,
                               lambda s: state(s["at"], F.concat(before["items"], s["items"])))

        numbers = F.sequence(F.lit(0), F.floor((F.size(every) - 1) / _BLOCK).cast("int"))
        return F.aggregate(numbers, state(F.lit(0), none), block, lambda s: s["items"])

    return F.get(F.transform(F.array(steps), whole), F.lit(0))  # the steps are made once for each text


def _spans(rule: Rule, rank: int) -> Column:
    """Places of the rule's matches, from the lengths of the matches and of what lies between."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    value = found if rule.group == 0 else F.regexp_extract_all(text, pattern, F.lit(rule.group))
    steps = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), found.alias("found"), value.alias("value"))
    none = F.expr("cast(array() as array<struct<start:int,rank:int,end:int,kind:string>>)")

    def step(at: Column, x: Column) -> tuple[Column, Column]:
        start = at + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return end, F.when(F.length(x["value"]) >= rule.least, F.array(span)).otherwise(none)

    places = _gathered(steps, none, step)
    return F.when(text.rlike(rule.pattern), places).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id") -> DataFrame:
    """All columns of ``docs`` and ``secret_spans``: (start, rank, end, kind) in order.

    Places count characters from 0, ends are exclusive. Matches of one rule
    don't overlap; those of different rules may. Null and empty texts have none.
    Rows that repeat an id, or lack one, are each searched. A column already
    called ``secret_spans`` is replaced.
    """
    docs = docs.drop("secret_spans")
    indexed = tuple(rule for rule in rules if trigram_query(rule.pattern))
    possible = materialise(candidates(docs, indexed, id_col), "secret-candidates")
    none = F.expr("cast(array() as array<struct<start:int,rank:int,end:int,kind:string>>)")
    found = []
    for rank, rule in enumerate(rules):
        spans = _spans(rule, rank)
        found.append(F.when(F.array_contains("_kinds", rule.kind), spans).otherwise(none) if rule in indexed else spans)
    possible = possible.select(F.col("id").alias("_id"), F.col("kinds").alias("_kinds"))
    return (docs.join(possible, docs[id_col].eqNullSafe(possible["_id"]), "left")
            .withColumn("secret_spans", F.array_sort(F.concat(*found))).drop("_id", "_kinds"))


def remove_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with a mark in place of every secret in ``text``; other texts stay as they are."""
    def cleaned(chunks: Column) -> Column:
        def between(low: Column, high: Column) -> Column:
            """Characters from ``low`` to before ``high``, taken from the chunks they lie in."""
            def part(i: Column) -> Column:
                first = F.greatest(low - i * _CHUNK, F.lit(0))
                return F.substr(F.get(chunks, i), first + 1, F.least(high - i * _CHUNK, F.lit(_CHUNK)) - first)

            inside = F.sequence(F.floor(low / _CHUNK).cast("int"), F.floor((high - 1) / _CHUNK).cast("int"))
            return F.when(high > low, F.array_join(F.transform(inside, part), "")).otherwise("")

        def step(at: Column, x: Column) -> tuple[Column, Column]:
            fresh = F.when(x["start"] >= at, F.array(between(at, x["start"]), F.lit(REDACTED))).otherwise(none)
            return F.greatest(at, x["end"]), fresh

        end = F.struct(F.length("text").alias("start"), F.length("text").alias("end"))
        ends = F.transform("secret_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
        pieces = _gathered(F.concat(ends, F.array(end)), none, step)
        return F.array_join(F.slice(pieces, 1, F.size(pieces) - 1), "")  # no mark after the rest of the text

    none = F.expr("cast(array() as array<string>)")
    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_CHUNK}}}"), F.lit(0))
    clean = F.get(F.transform(F.array(chunks), cleaned), F.lit(0))  # the chunks are made once for each text
    return (find_secrets(docs, rules, id_col)
            .withColumn("text", F.when(F.size("secret_spans") > 0, clean).otherwise(F.col("text")))
            .drop("secret_spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts per basic kind, all places, and a digest of the basic ones."""
    found = find_secrets(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    base = F.filter("secret_spans", lambda s: s["rank"] < len(BASE_RULES))

    def count(rule: Rule) -> Column:
        of_kind = F.filter("secret_spans", lambda s: s["kind"] == rule.kind)
        return F.size(of_kind).cast("long").alias(f"n_{rule.kind}")

    return found.select("doc_id", *map(count, BASE_RULES), F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("secret_spans")).alias("spans"))
