"""Finding secrets in documents, with a trigram index to spare most regular expressions.

A rule's regular expression can only match a text that has certain letter triples:
``token`` needs ``tok``, ``oke`` and ``ken``. These needs are derived from the
expression as a Boolean query, an alternative of sets of trigrams. The index holds a
posting list for each trigram that a query uses, as one bit for each document. The bits
stand beside the text they describe, so intersecting posting lists is an AND of bits
and needs no shuffle. Only documents in the intersection are searched with the
expression. A rule without trigrams, such as a run of hex digits, searches all of them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_STRINGS = 64
BLOCK = 128


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what to search, and how long a group of the match must be at least."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: A key with a value, an access key, a run of hex digits; then keys that a fixed text introduces.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("git_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)


def _item(name: str, value) -> tuple[list[set[str]], set[str] | None]:
    """``_needs`` for one item of a parsed expression."""
    if name == "LITERAL":
        return [], {chr(value).lower()}
    if name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
        return [], {chr(c).lower() for _, c in value}
    if name == "SUBPATTERN":
        return _needs(value[3])
    if name == "BRANCH":
        parts = [_needs(x)[1] for x in value[1]]
        return [], None if None in parts else set().union(*parts)
    if name in ("MAX_REPEAT", "MIN_REPEAT"):
        least, most, inside = value
        needs, strings = _needs(inside)
        if strings is not None and most == 1:
            return [], strings if least else strings | {""}
        return ([*needs, strings] if strings else needs) if least else [], None
    return [], None


def _needs(items) -> tuple[list[set[str]], set[str] | None]:
    """Sets of lower-case strings of each of which a match has one; or all the matches, if they are few."""
    needs, strings, few = [], {""}, True
    for name, value in items:
        inner, own = _item(str(name), value)
        needs += inner
        if own is not None and len(own) * len(strings) <= MOST_STRINGS:
            strings = {a + b for a in strings for b in own}
        else:
            needs.append(strings)
            strings, few = own or {""}, False
    return ([], strings) if few else ([*needs, strings], None)


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """The trigrams that a lower-cased text must have to match ``pattern``.

    All entries must hold. An entry holds if the text has all trigrams of one of its
    sets. An empty list means that any text may match.
    """
    needs, strings = _needs(re._parser.parse(pattern))
    query = []
    for entry in [*needs, *([strings] if strings else [])]:
        sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in entry}
        if frozenset() not in sets:
            query.append(sorted((s for s in sets if not any(t < s for t in sets)), key=sorted))
    return query


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def _lengths(text: Column, rule: Rule) -> Column:
    """For each match the length of the ``gap`` before it and its own, and whether it ``counts``."""
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("match"),
                          F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("part"))
    # The text after the last match is a gap without a match.
    return F.transform(F.filter(pieces, lambda p: p["match"].isNotNull()), lambda p: F.struct(
        F.length(p["gap"]).alias("gap"), F.length(p["match"]).alias("match"), (F.length(p["part"]) >= rule.least).alias("counts")))


#: The place of a match is the sum of all lengths before it. An array that grows in the state of
#: an aggregation is copied at every step, so the sums are taken in three steps that keep only a
#: number: of each block of matches, over the blocks before, and within a block. The sums of blocks
#: are the argument of a function, as the optimizer would else compute them for every block.
_BLOCKS = f"transform(sequence(0, cast((size(m{{i}}) - 1) div {BLOCK} as int)), b -> slice(m{{i}}, b * {BLOCK} + 1, {BLOCK}))"
_SUMS = "transform(b{i}, block -> aggregate(block, 0, (n, x) -> n + x.gap + x.match))"
_SPANS = """transform(filter(flatten(transform(array(s{i}), sums -> transform(b{i}, (block, b) -> transform(array(aggregate(slice(sums, 1, b), 0, (n, x) -> n + x)), base ->
    transform(block, (x, i) -> struct(base + x.gap + aggregate(slice(block, 1, i), 0, (n, y) -> n + y.gap + y.match) as start, x.match, x.counts)))[0]))[0]), x -> x.counts),
    x -> struct(x.start as start, {i} as rule, x.start + x.match as end, '{kind}' as kind))"""


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The documents with ``secrets``: the ``start``, ``rule``, ``end`` and ``kind`` of each match, by start and rule.

    Places count code points from 0; ``end`` is the first after the match. Matches of one
    rule do not overlap, those of several rules may. Null and empty texts have none. A
    column named ``secrets`` is replaced.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({t for query in queries for entry in query for s in entry for t in s})
    place = {t: f"t{i}" for i, t in enumerate(trigrams)}
    rows = documents.select(F.struct("*").alias("row"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    low = rows.select("row", "text", F.lower("text").alias("low"))
    found = low.select("row", "text", F.struct(F.lit(True).alias("any"), *[F.contains("low", F.lit(t)).alias(place[t]) for t in trigrams]).alias("posting"))
    matches = []
    for number, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        candidate = _all([_any([_all([F.col("posting")[place[t]] for t in sorted(s)]) for s in entry]) for entry in query])
        matches.append(F.when(candidate & F.col("text").rlike(rule.pattern), _lengths(F.col("text"), rule)).alias(f"m{number}"))
    found = found.select("row", *matches)
    each = range(len(rules))
    found = found.select("row", *[F.expr(f"{_BLOCKS.format(i=i)} as b{i}") for i in each])
    found = found.select("row", *[f"b{i}" for i in each], *[F.expr(f"{_SUMS.format(i=i)} as s{i}") for i in each])
    spans = [F.expr(f"coalesce({_SPANS.format(i=i, kind=rule.kind)}, array())") for i, rule in enumerate(rules)]
    keep = [F.col("row")[c].alias(c) for c in documents.columns if c != "secrets"]
    return found.select(*keep, F.sort_array(F.concat(*spans)).alias("secrets"))


def list_spans(secrets: Column) -> Column:
    """The spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
