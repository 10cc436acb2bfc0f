"""How the vocabulary of each source differs from the rest of its language.

Every (language, source) group and every language as a whole give each term of
the language's vocabulary a share in billionths, smoothed by one occurrence.
The divergence of a share p from a share q is (p - q)² / q.  Summed over the
vocabulary it tells how far two sources of a language lie apart; for single
terms it tells which words a source overuses.

The most overused terms are found by dominance.  A term that occurs at least as
often in the group, at most as often in the language, and comes first in byte
order ranks before the other, whatever the totals are.  So a partition needs to
pass on only terms that fewer than k others dominate (its k-skyband).  Skybands
are merged and thinned again before the few terms left are ranked exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplane.llm.common import SLICE_BYTES, staged

# A language keeps the terms found in at least this many of its documents.
LEAST_DOCUMENTS = 3
# How many overused terms are reported for each source.
TOP_TERMS = 200

SCALE = 1_000_000_000
# Distinct terms counted in a task before the counts are handed on.
_HELD_TERMS = 500_000
# Rows thinned together in a task.
_THINNED_ROWS = 1_000_000
# Terms of a language whose shares are compared in one task.
_TERMS_PER_TASK = 20_000
_MERGE_WAYS = 16

GROUP = ["lang", "source"]

# Letters A-Z in lower case; every other ASCII character parts terms.
_TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in runs of bounded size."""
    text = text.translate(_TERM_BYTES)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + SLICE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, summed
    within the task as far as memory allows."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def taken() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in counts.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.repeat(lang, len(n)), "source": pa.repeat(source, len(n)),
                "term": pa.array(n, pa.binary()).cast(pa.string()), "n": pa.array(n.values(), pa.int64()),
                "docs": pa.array([docs[term] for term in n], pa.int64())})
        counts.clear()

    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
            n, docs = counts.setdefault((lang, source), (Counter(), Counter()))
            seen: set[bytes] = set()
            for words in _words(text.as_py()):
                n.update(words)
                seen.update(words)
            docs.update(seen)
        if sum(len(n) for n, _ in counts.values()) > _HELD_TERMS:
            yield from taken()
    yield from taken()


def skyband(often: np.ndarray, common: np.ndarray, k: int) -> np.ndarray:
    """Which items fewer than ``k`` earlier ones dominate.

    The items come in ascending order of their text.  An earlier one dominates
    if it is at least as ``often`` in the group and at most as ``common`` in
    the language.
    """
    # Of items with equal counts only the first k can stay.
    order = np.lexsort((np.arange(len(often)), common, often))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(often[order]) != 0) | (np.diff(common[order]) != 0)
    place = np.arange(len(order)) - np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    left = np.sort(order[place < k])
    kept = left[:0]
    for first in range(0, len(left), 512):
        block = left[first:first + 512]
        above = (often[kept] >= often[block, None]) & (common[kept] <= common[block, None])
        block = block[above.sum(1) < k]
        above = (often[kept] >= often[block, None]) & (common[kept] <= common[block, None])
        inside = (often[block] >= often[block, None]) & (common[block] <= common[block, None])
        kept = np.append(kept, block[above.sum(1) + np.tril(inside, -1).sum(1) < k])
    return kept


def _thin(table: pa.Table, k: int) -> pa.Table:
    """The skyband of every group in the table."""
    table = table.sort_by([("lang", "ascending"), ("source", "ascending"), ("term", "ascending")]).combine_chunks()
    often, common = table["n"].to_numpy(), table["common"].to_numpy()
    names = [table[c].combine_chunks().dictionary_encode().indices.to_numpy() for c in GROUP]
    breaks = np.flatnonzero((np.diff(names[0]) != 0) | (np.diff(names[1]) != 0)) + 1
    limits = [0, *breaks.tolist(), len(table)]
    return table.take(np.concatenate([a + skyband(often[a:b], common[a:b], k) for a, b in zip(limits, limits[1:])]))


def _skybands(frame: DataFrame, k: int) -> DataFrame:
    """The skyband of every group within each partition of ``frame``."""

    def thinned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) > _THINNED_ROWS:
                held = _thin(pa.Table.from_batches(held), k).to_batches()
                if sum(map(len, held)) > _THINNED_ROWS // 2:
                    yield from held
                    held = []
        if sum(map(len, held)):
            yield from _thin(pa.Table.from_batches(held), k).to_batches()

    return frame.mapInArrow(thinned, frame.schema)


def _compare_sources(table: pa.Table) -> pa.Table:
    """Divergence of every source from every other over some terms of a
    language.  Rows without a term hold the share of terms a source lacks."""
    absent = pc.is_null(table["term"])
    sources, terms = table.filter(absent), table.filter(pc.invert(absent))
    names = sources["source"].combine_chunks()
    row = terms["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    column = pc.index_in(terms["source"].combine_chunks(), value_set=names).to_numpy()
    shares = np.tile(sources["p"].to_numpy(), (row.max(initial=-1) + 1, 1))
    shares[row, column] = terms["p"].to_numpy()
    value = np.concatenate([((shares[:, [k]] - shares) ** 2 // shares).sum(0) for k in range(len(names))])
    place = np.arange(len(names))
    return pa.table({
        "lang": pa.repeat(table["lang"][0], len(value)), "source": names.take(pa.array(np.repeat(place, len(place)))),
        "item": names.take(pa.array(np.tile(place, len(place)))), "value": value})


def _share(count: str, total: str) -> str:
    """A smoothed share in billionths, exact for counts of any size."""
    return f"1 + (cast({SCALE} as decimal(10, 0)) * ({count} + 1)) div ({total} + terms)"


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                      top_terms: int = TOP_TERMS) -> DataFrame:
    """How far each source of a language lies from every other, and which terms
    it overuses.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``
    (from 1 in each source and part, by falling value, then by the item's
    bytes).  In part ``pair`` the item is another source of the language; in
    part ``term`` it is a term that takes a larger share of the source than of
    the language, up to rank ``top_terms``.

    A null text, language or source counts as empty.  Repeated rows count each.
    A source without terms, and every source of a language without vocabulary,
    still has its pairs.  Texts of any length are read whole, in slices.  Other
    columns are not read.  An empty table gives an empty result.
    """
    rows = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", *GROUP)])
    counts = rows.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    counts = staged(counts.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "terms")
    vocabulary = counts.groupBy("lang", "term").agg(F.sum("n").alias("common"), F.sum("docs").alias("docs"))
    vocabulary = vocabulary.filter(F.col("docs") >= least_documents).drop("docs")
    kept = staged(counts.drop("docs").join(vocabulary, ["lang", "term"]), "kept-terms")

    langs = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    groups = staged(rows.select(*GROUP).distinct().join(langs, "lang", "left").join(totals, GROUP, "left")
                    .fillna(0, ["terms", "lang_total", "total"]), "source-totals")
    shares = kept.join(groups, GROUP).withColumn("p", F.expr(_share("n", "total")))

    tasks = F.ceil(F.col("terms") / _TERMS_PER_TASK)
    absent = groups.filter("terms > 0").select(
        "lang", "source", F.lit(None).cast("string").alias("term"), F.expr(_share("0", "total")).alias("p"),
        F.explode(F.sequence(F.lit(0).cast("long"), tasks - 1)).alias("task"))
    dealt = shares.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), tasks).alias("task"))
    apart = dealt.unionByName(absent).groupBy("lang", "task").applyInArrow(
        _compare_sources, "lang string, source string, item string, value long")
    apart = apart.groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))
    pairs = groups.select(*GROUP).join(groups.select("lang", F.col("source").alias("item")), "lang")
    pairs = pairs.filter("source != item").join(apart, [*GROUP, "item"], "left").fillna(0, ["value"])

    overused = shares.withColumn("q", F.expr(_share("common", "lang_total"))).filter("p > q")
    band = _skybands(overused.select(*GROUP, "term", "n", "common", "p", "q"), top_terms)
    for keys in ([*GROUP, F.pmod(F.xxhash64("term"), F.lit(_MERGE_WAYS))], GROUP):
        band = _skybands(band.repartition(*keys), top_terms)
    terms = band.select(*GROUP, F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))

    columns = ["lang", "source", "part", "item", "value", "rank"]
    return _ranked(pairs).withColumn("part", F.lit("pair")).select(*columns).unionByName(
        _ranked(terms).filter(F.col("rank") <= top_terms).withColumn("part", F.lit("term")).select(*columns))
