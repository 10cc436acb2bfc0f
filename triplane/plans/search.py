"""Search jobs over the stored document table and a table of requests.

Each job stages the postings of the document table once under the session's
workspace, then answers every request of the ``text_queries`` table in one
plan: there is no per-request loop on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplane.operators import ranking, search
from triplane.plans import docs as doc_plans
from triplane.plans import snapshots
from triplane.session import scratch_path
from triplane.sources.tables import read_input


def stage_index(spark: SparkSession, docs: DataFrame) -> search.SearchIndex:
    """Postings, field lengths and per-field corpus statistics of ``docs``,
    each written once and read back, so a batch of requests reuses them."""
    base = scratch_path(spark, "search_index")
    search.text_postings(docs).write.parquet(f"{base}/postings")
    postings = spark.read.parquet(f"{base}/postings")
    search.field_lengths(postings).write.parquet(f"{base}/field_lengths")
    lengths = spark.read.parquet(f"{base}/field_lengths")
    search.field_stats(docs, lengths).write.parquet(f"{base}/field_stats")
    return search.SearchIndex(docs, postings, lengths, spark.read.parquet(f"{base}/field_stats"))


def _index(spark: SparkSession, folder: str) -> search.SearchIndex:
    return stage_index(spark, read_input(spark, folder, "stored_docs"))


def _queries(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "text_queries")


def requested_index(spark: SparkSession, index: search.SearchIndex, queries: DataFrame) -> search.SearchIndex:
    """An index with only the postings of words that some request asks for,
    written once: every step of a batch reads these few instead of all."""
    asked = index.postings.join(search.requested_tokens(index, queries), "token", "left_semi")
    return search.SearchIndex(index.docs, doc_plans.stage(spark, asked, "postings"), index.lengths, index.stats)


def text_postings(spark: SparkSession, folder: str) -> DataFrame:
    return _index(spark, folder).postings


def refresh_postings(old_postings: DataFrame, new_docs: DataFrame, touched: DataFrame) -> DataFrame:
    """Postings of ``new_docs``, given the postings before a change and the
    ids of the documents the change touched (created, changed or deleted).

    Postings of untouched documents are kept as they are.  Only the touched
    documents that still exist are analysed again.
    """
    ids = touched.select("doc_id").distinct()
    kept = old_postings.join(ids, "doc_id", "left_anti")
    added = search.text_postings(new_docs.join(ids, "doc_id", "left_semi"))
    columns = ["token", "doc_id", "field", "value_no", "positions"]
    return kept.select(*columns).unionByName(added.select(*columns))


def publish_index(spark: SparkSession, store: str, docs: DataFrame, postings: DataFrame, lengths: DataFrame) -> None:
    """Publish documents, postings, field lengths and statistics together."""
    snapshots.publish_tables(spark, store, {
        "docs": docs, "postings": postings, "field_lengths": lengths,
        "field_stats": search.field_stats(docs, lengths), "token_stats": search.token_stats(postings, lengths)})


def create_index(spark: SparkSession, store: str, docs: DataFrame) -> None:
    """Publish a document table with its search index in a new store."""
    postings = doc_plans.stage(spark, search.text_postings(docs), "postings")
    publish_index(spark, store, docs, postings, search.field_lengths(postings))


def published_index(spark: SparkSession, store: str) -> search.SearchIndex:
    """The stored index, ready to be searched."""
    return search.SearchIndex(*[snapshots.latest_table(spark, store, name)
                                for name in ("docs", "postings", "field_lengths", "field_stats")])


def refresh_index(spark: SparkSession, store: str, log: DataFrame) -> None:
    """Apply a request log to the documents of a store; only the documents it
    changed are analysed again."""
    index = published_index(spark, store)
    docs, changed = doc_plans.replay_log(spark, index.docs, log)
    added = doc_plans.stage(spark, search.text_postings(docs.join(changed, "doc_id", "left_semi")), "postings")
    postings = index.postings.join(changed, "doc_id", "left_anti").unionByName(added)
    lengths = index.lengths.join(changed, "doc_id", "left_anti").unionByName(search.field_lengths(added))
    publish_index(spark, store, docs, postings, lengths)


def search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Token statistics of the index of ``stored_docs``, kept current through ``doc_ops``."""
    store = scratch_path(spark, "search")
    create_index(spark, store, read_input(spark, folder, "stored_docs"))
    refresh_index(spark, store, read_input(spark, folder, "doc_ops"))
    return snapshots.latest_table(spark, store, "token_stats")


def text_postings_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Postings after applying the request log, touching changed documents only."""
    stored = read_input(spark, folder, "stored_docs")
    old = stage_index(spark, stored)
    new_docs, changed = doc_plans.replay_log(spark, stored, read_input(spark, folder, "doc_ops"))
    out = scratch_path(spark, "postings_refreshed")
    refresh_postings(old.postings, new_docs, changed).write.parquet(out)
    return spark.read.parquet(out)


def search_text(spark: SparkSession, folder: str) -> DataFrame:
    return search.scored_search(_index(spark, folder), _queries(spark, folder), False, False)


def search_property(spark: SparkSession, folder: str) -> DataFrame:
    queries = _queries(spark, folder).filter(F.col("property").isNotNull())
    return search.scored_search(_index(spark, folder), queries, True, False)


def search_subject(spark: SparkSession, folder: str) -> DataFrame:
    queries = _queries(spark, folder).filter(F.col("subject").isNotNull())
    return search.scored_search(_index(spark, folder), queries, True, True)


def search_clauses(spark: SparkSession, folder: str) -> DataFrame:
    queries = _queries(spark, folder).filter(F.col("clauses").isNotNull())
    return search.clause_search(requested_index(spark, _index(spark, folder), queries), queries)


def search_highlight(spark: SparkSession, folder: str) -> DataFrame:
    queries = _queries(spark, folder).filter(F.col("highlight"))
    index = _index(spark, folder)
    hits = search.scored_search(index, queries, True, True)
    return search.highlight(index, hits, queries)


def ranked(hits: DataFrame, queries: DataFrame) -> DataFrame:
    """Hits in the order of their score, up to each request's cap."""
    capped = hits.join(queries.select("query_id", "max_docs"), "query_id")
    order = [F.desc(ranking.round_significant(F.col("score"))), F.col("doc_id")]
    return ranking.top_k(capped, "query_id", order, F.col("max_docs"))


def search_top_k(spark: SparkSession, folder: str) -> DataFrame:
    queries = _queries(spark, folder)
    hits = search.scored_search(_index(spark, folder), queries, False, False)
    return ranked(hits, queries).select("query_id", "rank", "doc_id", "score")


def batch_hits(index: search.SearchIndex, queries: DataFrame) -> DataFrame:
    """Hits of every request: clauses when given, else the query string on
    its property or the catch-all text; subject restriction applied."""
    return search.clause_search(index, search.as_clauses(queries))


def search_count(spark: SparkSession, folder: str) -> DataFrame:
    queries = _queries(spark, folder)
    index = requested_index(spark, _index(spark, folder), queries)
    counts = batch_hits(index, queries).groupBy("query_id").agg(
        F.count_distinct("doc_id").alias("n_hits"))
    return (queries.select("query_id").join(counts, "query_id", "left")
            .select("query_id", F.coalesce(F.col("n_hits"), F.lit(0)).cast("bigint").alias("n_hits")))


def answers(index: search.SearchIndex, queries: DataFrame, hits: DataFrame) -> DataFrame:
    """Ranked and capped hits, with highlighted values where a request wants them."""
    best = ranked(hits, queries)
    fragments = search.highlight(index, best.select("query_id", "doc_id"), queries.filter("highlight"))
    grouped = fragments.groupBy("query_id", "doc_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("property", "value_no", "fragment"))),
                    lambda x: x["fragment"]).alias("_fragments"))
    out = best.join(grouped, ["query_id", "doc_id"], "left").join(queries.select("query_id", "highlight"), "query_id")
    highlighted = F.when(F.col("highlight"), F.coalesce(F.col("_fragments"), F.array().cast("array<string>")))
    return out.select("query_id", "rank", "doc_id", "score", highlighted.alias("highlighted"))


def search_query_batch(spark: SparkSession, folder: str) -> DataFrame:
    queries = _queries(spark, folder)
    index = requested_index(spark, _index(spark, folder), queries)
    return answers(index, queries, doc_plans.stage(spark, batch_hits(index, queries), "hits"))
