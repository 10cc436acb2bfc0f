"""Finding secrets in documents through a trigram index.

Every rule is a regular expression.  From its fixed parts follows a Boolean
query over trigrams: any text the rule matches must hold them.  An inverted
index tells which documents hold which of the trigrams that the rules ask for.
The postings are intersected and united as the queries say, and only documents
that remain are searched with the rule itself.  A rule without three fixed
characters in a row, as for long hexadecimal numbers, searches every document.

The index is cut into blocks of documents, so no posting list outgrows a task.
All steps are DataFrame operations.
"""

from __future__ import annotations

from functools import reduce
from re import _constants as sre
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplane.llm.common import match_places, staged


class Rule(NamedTuple):
    """A pattern, and how long its match (or the given group of it) must be."""

    pattern: str
    least: int = 0
    group: int = 0


# The first three kinds are counted one by one; all are reported as spans.
RULES = {
    "assign": Rule(r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6, 1),
    "access": Rule(r"AKIA[A-Z0-9]+", 20),
    "hex": Rule(r"[0-9a-f]{24,}+"),
    "code_host": Rule(r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    "chat": Rule(r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    "cloud": Rule(r"AIza[A-Za-z0-9_-]{35}"),
    "payment": Rule(r"[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    "web_token": Rule(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    "private_key": Rule(r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    "login": Rule(r"://[^\s/:@]{1,100}:[^\s/:@]{1,100}@"),
}
COUNTED = ("assign", "access", "hex")

# Documents whose postings are intersected in one task.
BLOCK_ROWS = 20_000
# The most texts that the fixed parts of a pattern are spelled out to.
_MOST_TEXTS = 64

Texts = set[str] | None


def _joined(parts: list[Texts]) -> Texts:
    """All texts that the parts form one after another; None if too many."""
    texts = {""}
    for part in parts:
        if part is None or len(texts) * len(part) > _MOST_TEXTS:
            return None
        texts = {a + b for a in texts for b in part}
    return texts


def _parts(tree) -> list[Texts]:
    """The parts of a parsed pattern in order: the texts, in lower case, that
    each can match, or None for one that can match too many."""
    parts: list[Texts] = []
    for kind, value in tree:
        if kind is sre.LITERAL:
            parts.append({chr(value).lower()})
        elif kind is sre.SUBPATTERN:
            parts += _parts(value[-1])
        elif kind is sre.IN and all(k is sre.LITERAL for k, _ in value):
            parts.append({chr(v).lower() for _, v in value})
        elif kind is sre.BRANCH:
            ways = [_joined(_parts(way)) for way in value[1]]
            parts.append(None if None in ways else set.union(*ways))
        elif kind in (sre.MAX_REPEAT, sre.MIN_REPEAT, sre.POSSESSIVE_REPEAT):
            least, most, repeated = value
            once = _joined(_parts(repeated))
            parts += [once] * min(least, 3)
            if most == 1 and least == 0 and once is not None:
                parts.append(once | {""})
            elif most > min(least, 3):
                parts.append(None)
        elif kind is not sre.AT:
            parts.append(None)
    return parts


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What a text must hold to match: of every clause at least one set of
    trigrams.  An empty query means that any text may match."""
    runs, run = [], {""}
    for part in [*_parts(_parser.parse(pattern)), None]:
        longer = None if part is None else _joined([run, part])
        if longer is None:
            runs.append(run)
        run = longer or part or {""}
    query = []
    for texts in runs:
        sets = {frozenset(text[k:k + 3] for k in range(len(text) - 2)) for text in texts}
        if all(sets):
            query.append(sorted((s for s in sets if not any(other < s for other in sets)), key=sorted))
    return query


def trigram_index(rows: DataFrame, blocks: int) -> DataFrame:
    """The inverted index: for each ``trigram`` and ``block`` the ``keys`` of
    the rows that hold it.  ``rows`` have a ``key`` and their ``trigrams``."""
    postings = rows.select(F.pmod("key", F.lit(blocks)).alias("block"), "key", F.explode("trigrams").alias("trigram"))
    return postings.groupBy("trigram", "block").agg(F.collect_set("key").alias("keys"))


def _candidates(index: DataFrame, queries: dict[str, list]) -> DataFrame:
    """The rows (``key``) that meet the queries of some ``rules``."""
    lists = index.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("trigram", "keys"))).alias("lists"))
    none = F.array().cast("array<bigint>")

    def matching(query: list[list[frozenset[str]]]) -> Column:
        clauses = []
        for sets in query:
            ways = [reduce(F.array_intersect, [F.coalesce(F.col("lists")[t], none) for t in sorted(s)]) for s in sets]
            clauses.append(reduce(F.array_union, ways))
        return reduce(F.array_intersect, clauses)

    found = [F.struct(F.lit(name).alias("rule"), matching(query).alias("keys")) for name, query in queries.items()]
    rows = lists.select(F.explode(F.array(*found)).alias("f")).select("f.rule", F.explode("f.keys").alias("key"))
    return rows.groupBy("key").agg(F.collect_set("rule").alias("rules"))


def _rarest(index: DataFrame, queries: dict[str, list]) -> list[str]:
    """A few trigrams of which every candidate holds at least one."""
    sizes = {r["trigram"]: r["n"] for r in index.groupBy("trigram").agg(F.sum(F.size("keys")).alias("n")).collect()}
    chosen: set[str] = set()
    for query in queries.values():
        clauses = [{min(sorted(s), key=lambda t: sizes.get(t, 0)) for s in sets} for sets in query]
        chosen |= min(clauses, key=lambda clause: sum(sizes.get(t, 0) for t in clause))
    return sorted(chosen)


def _spans(text: Column, number: int, rule: Rule) -> Column:
    """The places where a rule holds, with the rule's number."""
    found = match_places(text, rule.pattern)
    if rule.least:
        found = F.filter(found, lambda m: F.length(
            F.regexp_extract(m["match"], rule.pattern, rule.group)) >= rule.least)
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(number).alias("rule"), m["end"].alias("end")))


def find_secrets(documents: DataFrame, rules: dict[str, Rule] = RULES, counted: tuple[str, ...] = COUNTED,
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Secrets of every row: ``doc_id``, the number of spans of each ``counted``
    rule, the SHA-256 digest of these rules' spans, and all ``spans``.

    Spans are written as ``rule:start:end``, in code points with the end
    exclusive, by start and then in the order of the rules.  Those of one rule
    don't overlap; those of different rules may.  A null text counts as empty
    and has no spans.  Texts of any length are searched whole.  Repeated rows
    are each returned; other columns are not read.  An empty table gives an
    empty result.
    """
    names = list(rules)
    queries = {name: query for name, rule in rules.items() if (query := trigram_query(rule.pattern))}
    trigrams = sorted({t for query in queries.values() for sets in query for s in sets for t in s})
    empty = F.expr("cast(array() as array<struct<start: int, rule: int, end: int>>)")
    text = F.coalesce("text", F.lit(""))
    # Rows equal in both columns share a key, and so their results.
    keyed = documents.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("long"),
                             text.alias("text"), F.lower(text).alias("low"))

    def holds(trigram: str) -> Column:
        return F.contains("low", F.lit(trigram))

    rows = keyed.select("key", "doc_id", F.array_compact(F.array(*[
        F.when(holds(t), F.lit(t)) for t in trigrams])).alias("trigrams"), F.concat(empty, *[
            _spans(F.col("text"), k, rules[name]) for k, name in enumerate(names) if name not in queries]).alias("spans"))
    rows = staged(rows, "secret-rows")
    if queries:
        index = staged(trigram_index(rows, max(1, -(-rows.count() // block_rows))), "trigram-index")
        candidates = staged(_candidates(index, queries), "secret-candidates")
        # Texts without any of the rarest trigrams end at the scan.
        seeds = reduce(lambda a, b: a | b, map(holds, _rarest(index, queries)))
        searched = keyed.filter(seeds).select("key", "text").join(candidates, "key")
        found = searched.select("key", F.concat(*[
            F.when(F.array_contains("rules", name), _spans(F.col("text"), names.index(name), rules[name])).otherwise(empty)
            for name in queries]).alias("found")).filter(F.size("found") > 0)
        found = found.groupBy("key").agg(F.first("found").alias("found"))
        rows = rows.join(found, "key", "left").withColumn("spans", F.concat("spans", F.coalesce("found", empty)))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
            ":", F.array(*map(F.lit, names))[s["rule"]], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["rule"].isin([names.index(kind) for kind in kinds]))

    return rows.select("doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in counted],
                       F.sha2(written(of(*counted)), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
