"""Best hits without reading all postings.

The documents that hold a token are kept in blocks of alike strength.  A block
says how much it can add to a score at most.  The strongest blocks of a request
give a first set of hits, and their lowest score is a bar.  Blocks that can't
lift a document over it, even together with the strongest block of every other
token, are never read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplane.operators.search import B, K1, tokens

# Documents in a block, about.
BLOCK_DOCUMENTS = 1_000
# Bars are lowered by this part, since scores that differ less count as equal.
_MARGIN = 1e-8


def posting_blocks(postings: DataFrame, lengths: DataFrame, size: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Blocks of the documents (``entries``) that hold each token of a field.

    For a given average length, BM25 falls with 1/tf and with dl/tf.  Blocks are
    made of documents with alike dl/tf (their ``level``), so the highest tf and
    the lowest dl/tf of a block bound its scores closely, and go on doing so
    when the average length changes.
    """
    counts = postings.groupBy("field", "token", "doc_id").agg(F.sum(F.size("positions")).cast("int").alias("tf"))
    entries = counts.join(lengths, ["doc_id", "field"]).withColumn("rate", F.col("dl") / F.col("tf"))
    entries = entries.withColumn("level", F.floor(F.log2("rate")).cast("int"))
    parts = entries.groupBy("field", "token", "level").agg(F.ceil(F.count("*") / size).alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).alias("part")
    return entries.join(parts, ["field", "token", "level"]).groupBy("field", "token", "level", part).agg(
        F.count("*").alias("docs"), F.max("tf").alias("best_tf"), F.min("rate").alias("least_rate"),
        F.collect_list(F.struct("doc_id", "tf", "dl")).alias("entries"))


def write_order(blocks: DataFrame) -> DataFrame:
    """Blocks in the order that lets a reader skip most of them by file statistics."""
    return blocks.repartitionByRange("level", "field", "token").sortWithinPartitions("level", "field", "token")


def idf(documents: Column | str, holding: Column | str) -> Column:
    """How much a token tells, by the number of documents that hold it."""
    n, df = (F.col(c) if isinstance(c, str) else c for c in (documents, holding))
    return F.log(1 + (n - df + 0.5) / (df + 0.5))


def wanted_tokens(queries: DataFrame, field: Column, dictionary: DataFrame, fields: DataFrame) -> DataFrame:
    """Each token a request looks for, with its weight (``idf``), the average
    length of the field and the request's cap.  ``dictionary`` holds the
    documents of each (field, token), ``fields`` documents and tokens of each field."""
    asked = queries.select("query_id", "max_docs", field.alias("field"), F.explode(
        F.array_distinct(tokens(F.col("query")))).alias("token"))
    stats = fields.select("field", F.col("field_docs").alias("N"), (F.col("field_tokens") / F.col("field_docs")).alias("avgdl"))
    known = asked.join(dictionary.select("field", "token", F.col("docs").alias("df")), ["field", "token"])
    return known.join(stats, "field").select("query_id", "max_docs", "field", "token", idf("N", "df").alias("idf"), "avgdl")


def bounded_blocks(blocks: DataFrame, wanted: DataFrame) -> DataFrame:
    """The blocks of each request with the most that each can add (``bound``);
    the documents themselves are not read."""
    bound = F.col("idf") * (K1 + 1) / (1 + K1 * (1 - B) / F.col("best_tf") + K1 * B * F.col("least_rate") / F.col("avgdl"))
    return blocks.drop("entries").join(wanted, ["field", "token"]).withColumn("bound", bound)


def block_scores(blocks: DataFrame, chosen: DataFrame, live: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(query_id, doc_id, score) of the documents in the chosen blocks, from
    these blocks alone.  ``live`` leaves out documents that have changed since
    their block was written."""
    keys = ["load", "field", "token", "level", "part"]
    rows = blocks.select(*keys, "entries").join(chosen.select(*keys, "query_id", "idf", "avgdl"), keys)
    rows = live(rows.select("query_id", "load", "idf", "avgdl", F.inline("entries")))
    norm = F.col("tf") + K1 * (1 - B + B * F.col("dl") / F.col("avgdl"))
    return rows.groupBy("query_id", "doc_id").agg(F.sum(F.col("idf") * F.col("tf") * (K1 + 1) / norm).alias("score"))


def strongest_blocks(bounded: DataFrame) -> DataFrame:
    """The blocks with the highest bounds of each capped request, enough to
    hold some more documents than it wants."""
    order = Window.partitionBy("query_id").orderBy(F.desc("bound"), "load", "field", "token", "level", "part")
    before = F.coalesce(F.sum("docs").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return bounded.filter("max_docs > 0").withColumn("before", before).filter("before < 2 * max_docs")


def score_bars(first: DataFrame, wanted: DataFrame) -> DataFrame:
    """(query_id, bar): a score that a request's best documents reach for sure,
    for requests with enough hits in their strongest blocks."""
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score")))
    caps = wanted.select("query_id", "max_docs").distinct()
    return first.withColumn("place", place).join(caps, "query_id").filter("place = max_docs").select(
        "query_id", (F.col("score") * (1 - _MARGIN)).alias("bar"))


def surviving_blocks(bounded: DataFrame, bars: DataFrame) -> DataFrame:
    """The blocks that may hold a document over the bar, together with the
    strongest block of every other token of the request."""
    best = bounded.groupBy("query_id", "field", "token").agg(F.max("bound").alias("best"))
    others = best.withColumn("all", F.sum("best").over(Window.partitionBy("query_id")))
    joined = bounded.join(others, ["query_id", "field", "token"]).join(bars, "query_id", "left")
    return joined.filter("bar is null or bound + all - best >= bar")


def over_bar(hits: DataFrame, bars: DataFrame) -> DataFrame:
    """Hits that can be among the best; the scores of all others may be incomplete."""
    return hits.join(bars, "query_id", "left").filter("bar is null or score >= bar").drop("bar")
