"""A published store of documents that answers text and geographic requests.

The store holds the documents, their search index and their points.  All of them
change together by segments: a change of some documents writes only their own
rows, whatever the size of the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplane.operators import blocks, dictionary, geo, search
from triplane.operators import documents as doc_ops
from triplane.plans import docs as doc_plans
from triplane.plans import search as search_plans
from triplane.plans.geo import PLACE_PROPERTIES
from triplane.plans.segments import Segments, publish_segment, published_segments, to_merge
from triplane.session import scratch_path
from triplane.sources.tables import read_input

TOKEN_KEYS = ["field", "token"]


def _token_counts(postings: DataFrame) -> DataFrame:
    """Documents and positions of each token of a field."""
    per_doc = postings.groupBy(*TOKEN_KEYS, "doc_id").agg(F.sum(F.size("positions")).alias("n"))
    return per_doc.groupBy(*TOKEN_KEYS).agg(
        F.count("*").alias("docs"), F.sum("n").cast("bigint").alias("occurrences"))


def _field_counts(docs: DataFrame, lengths: DataFrame) -> DataFrame:
    """Documents that have a field (for the whole text: any token), and its tokens."""
    stats = search.field_stats(docs, lengths)
    return stats.select("field", F.col("N").alias("field_docs"), F.round(F.col("N") * F.col("avgdl")).cast("bigint").alias(
        "field_tokens"))


def _change(now: DataFrame, before: DataFrame | None, keys: list[str]) -> DataFrame:
    """How counters changed; nothing is left of those that did not."""
    if before is None:
        return now
    counters = [c for c in now.columns if c not in keys]
    both = now.unionByName(before.select(*keys, *[(-F.col(c)).alias(c) for c in counters]))
    changed = both.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in counters])
    return changed.filter(" or ".join(f"{c} != 0" for c in counters))


def _write(spark: SparkSession, store: str, docs: DataFrame, before: DataFrame | None, gone: DataFrame,
           properties: list[str]) -> None:
    """Publish a segment with documents in their new state.  ``before`` holds
    their old state, which is analysed again to take it off the counters."""
    postings = doc_plans.stage(spark, search.text_postings(docs), "postings")
    lengths = doc_plans.stage(spark, search.field_lengths(postings), "lengths")
    old_tokens = old_fields = None
    if before is not None:
        old_postings = doc_plans.stage(spark, search.text_postings(before), "postings")
        old_tokens = _token_counts(old_postings)
        old_fields = _field_counts(before, search.field_lengths(old_postings))
    publish_segment(spark, store, {
        "docs": docs.select(*doc_ops.DOC_COLUMNS), "gone": gone, "postings": postings, "field_lengths": lengths,
        "blocks": blocks.write_order(blocks.posting_blocks(postings, lengths)),
        "token_counts": _change(_token_counts(postings), old_tokens, TOKEN_KEYS),
        "field_counts": _change(_field_counts(docs, lengths), old_fields, ["field"]),
        "points": geo.document_points(docs, properties)}, docs.count())


def create_store(spark: SparkSession, store: str, docs: DataFrame, properties: list[str] = PLACE_PROPERTIES) -> None:
    """Publish documents with their index, and the points they hold under ``properties``."""
    _write(spark, store, docs, None, docs.select("doc_id").limit(0), properties)


def change_documents(spark: SparkSession, store: str, log: DataFrame, properties: list[str] = PLACE_PROPERTIES) -> None:
    """Apply a request log.  Only the documents it changes are written and
    indexed again, in a segment of their own."""
    stored = Segments(spark, store).live("docs")
    replayed = doc_plans.stage(spark, doc_ops.apply_requests(stored, log, doc_plans.ALL_REQUESTS), "replayed")
    after = doc_plans.stage(spark, doc_ops.final_documents(replayed), "documents")
    before = doc_plans.stage(spark, stored.join(replayed.select("doc_id").distinct(), "doc_id", "left_semi"), "documents")

    def state(docs: DataFrame, name: str) -> DataFrame:
        return docs.select("doc_id", F.struct(
            "uri", "context", "text", doc_ops.sorted_props(F.col("props")).alias("props"), "version").alias(name))

    both = state(before, "was").join(state(after, "is"), "doc_id", "full_outer")
    changed = doc_plans.stage(spark, both.filter(~F.col("was").eqNullSafe(F.col("is"))).select("doc_id"), "changed")
    if not changed.isEmpty():
        _write(spark, store, after.join(changed, "doc_id", "left_semi"), before.join(changed, "doc_id", "left_semi"),
               changed, properties)
        merge_segments(spark, store)


def merge_segments(spark: SparkSession, store: str) -> None:
    """Make one segment of the latest ones that are no larger than what follows them."""
    run = to_merge(published_segments(spark, store))
    if not run:
        return
    part = Segments(spark, store, run)
    postings, lengths = part.live("postings"), part.live("field_lengths")
    publish_segment(spark, store, {
        "docs": part.live("docs"), "gone": part.rows("gone").select("doc_id").distinct(), "postings": postings,
        "field_lengths": lengths, "blocks": blocks.write_order(blocks.posting_blocks(postings, lengths)),
        "token_counts": part.totals("token_counts", TOKEN_KEYS), "field_counts": part.totals("field_counts", ["field"]),
        "points": part.live("points")}, sum(s.size for s in run), run[0].since)


def open_index(part: Segments) -> search.SearchIndex:
    """The index of a store as one table each."""
    stats = part.totals("field_counts", ["field"]).select(
        "field", F.col("field_docs").alias("N"), (F.col("field_tokens") / F.col("field_docs")).alias("avgdl"))
    return search.SearchIndex(part.live("docs"), part.live("postings"), part.live("field_lengths"), stats,
                              part.totals("token_counts", TOKEN_KEYS))


def best_plain_hits(part: Segments, dictionary: DataFrame, queries: DataFrame) -> DataFrame:
    """Hits of requests that search the whole store by plain words.  Only the
    blocks that can hold one of a request's best documents are read."""
    spark, rows = part.spark, part.rows("blocks")
    wanted = doc_plans.stage(spark, blocks.wanted_tokens(
        queries, search.search_field(queries), dictionary, part.totals("field_counts", ["field"])), "wanted")
    bounded = doc_plans.stage(spark, blocks.bounded_blocks(rows, wanted), "bounds")
    first = blocks.block_scores(rows, blocks.strongest_blocks(bounded), part.without_gone)
    bars = doc_plans.stage(spark, blocks.score_bars(first, wanted), "bars")
    chosen = blocks.surviving_blocks(bounded, bars)
    return blocks.over_bar(blocks.block_scores(rows, chosen, part.without_gone), bars)


def answer_texts(part: Segments, queries: DataFrame) -> DataFrame:
    """Ranked hits of text requests of any kind, with highlighted values."""
    whole = open_index(part)
    index = search_plans.requested_index(part.spark, whole, queries)
    free = F.col("clauses").isNull() & F.col("subject").isNull()
    hits = best_plain_hits(part, whole.dictionary, queries.filter(free)).unionByName(
        search_plans.batch_hits(index, queries.filter(~free)))
    return search_plans.answers(index, queries, doc_plans.stage(part.spark, hits, "hits"))


def answer_requests(spark: SparkSession, store: str, texts: DataFrame, places: DataFrame) -> DataFrame:
    """The ranked hits of all text and geographic requests, and one row for
    each failed geographic one."""
    part = Segments(spark, store)
    found = answer_texts(part, texts)
    near = geo.query_batch(part.live("points"), places)
    return found.select(
        F.lit("text").alias("kind"), "query_id", "rank", "doc_id", "score", F.lit(None).cast("double").alias("distance"),
        "highlighted", F.lit(None).cast("string").alias("error")).unionByName(near.select(
            F.lit("geo").alias("kind"), "query_id", "rank", "doc_id", "score", "distance",
            F.lit(None).cast("array<string>").alias("highlighted"), "error"))


def search_store(spark: SparkSession, folder: str) -> DataFrame:
    """All text and geographic requests, answered from the store of
    ``place_docs`` after the changes of ``place_ops``."""
    store = scratch_path(spark, "search-store")
    create_store(spark, store, read_input(spark, folder, "place_docs"))
    change_documents(spark, store, read_input(spark, folder, "place_ops"))
    return answer_requests(spark, store, read_input(spark, folder, "text_queries"), read_input(spark, folder, "geo_queries"))


def search_misspelt(spark: SparkSession, store: str, queries: DataFrame) -> DataFrame:
    """Ranked hits of requests whose words may be misspelt.

    A word stands for every token of the field that is a few typing errors away.
    For each document it counts with its best such token, whose BM25 score is
    lowered by the part of the word that is wrong.
    """
    index = open_index(Segments(spark, store))
    words = queries.select("query_id", search.search_field(queries).alias("field"), F.explode(
        F.array_distinct(search.tokens(F.col("query")))).alias("word"))
    meant = doc_plans.stage(spark, dictionary.expand_misspelt(index.dictionary, words), "meant")
    part = 1 - F.col("edits") / F.least(F.length("word"), F.length("token"))
    terms = search.bm25_terms(index.postings, index.lengths, index.stats, meant.withColumn("part", part))
    best = terms.groupBy("query_id", "doc_id", "word").agg(F.max(F.col("bm25") * F.col("part")).alias("score"))
    hits = best.groupBy("query_id", "doc_id").agg(F.sum("score").alias("score"))
    return search_plans.ranked(search.subject_filter(hits, index.docs, queries), queries).select(
        "query_id", "rank", "doc_id", "score")
