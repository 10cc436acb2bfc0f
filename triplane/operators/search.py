"""Full-text search over the document table.

Analysis lower-cases a value and takes maximal runs of letters and digits as
tokens (everything else, combining marks included, separates them).  The
postings table holds one row per (token, doc_id, field, value_no) with the
token's positions; ``field`` is a props key, or '' for the catch-all text.

Scoring is BM25 (k1 = 1.2, b = 0.75, idf = ln(1 + (N - df + 0.5)/(df + 0.5)))
over the documents that have the searched field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplane.operators.dictionary import expand_prefixes

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
K1 = 1.2
B = 0.75
CATCH_ALL = ""
HIGHLIGHT_OPEN = "<B>"
HIGHLIGHT_CLOSE = "</B>"


def simple_lower(value: Column) -> Column:
    """Unicode simple lower-casing.  Spark's ``lower`` applies the full
    mapping, which differs from the simple one only for capital sigma (the
    final-sigma rule) and capital I with dot above; those two are mapped to
    their simple lower-case forms first."""
    return F.lower(F.translate(value, "\u03a3\u0130", "\u03c3i"))


def tokens(value: Column) -> Column:
    """Tokens of a value, in order."""
    return F.regexp_extract_all(simple_lower(value), F.lit(TOKEN_PATTERN), 0)


def field_values(docs: DataFrame) -> DataFrame:
    """Every field value: (doc_id, field, value_no, value); '' is the catch-all text.

    One generator walks the text list and every props entry of a document,
    so the documents are read (and, for postings, partitioned) once.
    """
    props = F.coalesce(F.col("props"), F.create_map().cast("map<string,array<string>>"))
    lists = F.concat(
        F.array(F.struct(F.lit(CATCH_ALL).alias("field"), F.col("text").alias("values"))),
        F.transform(F.map_entries(props), lambda e: F.struct(e["key"].alias("field"), e["value"].alias("values"))),
    )
    fields = docs.select("doc_id", F.explode(lists).alias("_f"))
    return fields.select("doc_id", F.col("_f.field").alias("field"),
                         F.posexplode("_f.values").alias("value_no", "value"))


def text_postings(docs: DataFrame) -> DataFrame:
    """Postings of every field value with sorted token positions.

    Documents are hash partitioned by id first, so all rows of a value are
    in one partition and the grouping by (doc_id, field, value_no, token)
    needs no second shuffle of the much larger token stream.
    """
    values = field_values(docs.repartition("doc_id"))
    toks = values.select("doc_id", "field", "value_no", F.posexplode(tokens(F.col("value"))).alias("pos", "token"))
    return toks.groupBy("doc_id", "field", "value_no", "token").agg(
        F.array_sort(F.collect_list("pos")).alias("positions")
    ).select("token", "doc_id", "field", F.col("value_no").cast("int"), "positions")


def field_lengths(postings: DataFrame) -> DataFrame:
    """Tokens per (doc_id, field): the document length of BM25."""
    return postings.groupBy("doc_id", "field").agg(F.sum(F.size("positions")).cast("long").alias("dl"))


def field_stats(docs: DataFrame, lengths: DataFrame) -> DataFrame:
    """Per field: N (documents in the field's corpus) and avgdl.

    The catch-all corpus is the documents with at least one text token; a
    property's corpus is the documents having that key, tokens or not.
    """
    catch_all = lengths.filter((F.col("field") == CATCH_ALL) & (F.col("dl") > 0)).groupBy("field").agg(
        F.count("*").alias("N"), F.avg("dl").alias("avgdl"))
    keyed = docs.select("doc_id", F.explode(F.map_keys("props")).alias("field"))
    prop = (keyed.join(lengths, ["doc_id", "field"], "left")
            .groupBy("field").agg(F.count("*").alias("N"), F.avg(F.coalesce(F.col("dl"), F.lit(0))).alias("avgdl")))
    return catch_all.unionByName(prop)


def token_stats(postings: DataFrame, lengths: DataFrame) -> DataFrame:
    """Documents and positions per (field, token), with the field's totals."""
    per_token = postings.groupBy("field", "token", "doc_id").agg(F.sum(F.size("positions")).alias("n"))
    per_token = per_token.groupBy("field", "token").agg(
        F.count("*").alias("docs"), F.sum("n").cast("bigint").alias("occurrences"))
    fields = lengths.filter("dl > 0").groupBy("field").agg(
        F.count("*").alias("field_docs"), F.sum("dl").cast("bigint").alias("field_tokens"))
    return per_token.join(fields, "field").select(
        "field", "token", "docs", "occurrences", "field_docs", "field_tokens")


class SearchIndex:
    """The document table with its postings, field lengths, corpus statistics
    and dictionary (``field``, ``token``): everything a query batch reads."""

    def __init__(self, docs: DataFrame, postings: DataFrame, lengths: DataFrame | None = None,
                 stats: DataFrame | None = None, dictionary: DataFrame | None = None):
        self.docs = docs
        self.postings = postings
        self.lengths = lengths if lengths is not None else field_lengths(postings)
        self.stats = stats if stats is not None else field_stats(docs, self.lengths)
        self.dictionary = dictionary if dictionary is not None else postings.select("field", "token").distinct()


def query_tokens(queries: DataFrame, text_col: str = "query") -> DataFrame:
    """Distinct (query_id, token) of each query string."""
    return (queries.select("query_id", F.explode(tokens(F.col(text_col))).alias("token"))
            .distinct())


def bm25_terms(postings: DataFrame, lengths: DataFrame, stats: DataFrame,
               wanted: DataFrame) -> DataFrame:
    """The BM25 contribution of each ``wanted`` token to each document.

    ``wanted`` rows are (query_id, field, token) and any other columns, such
    as a clause -- the tokens each query looks for in a field.  df is taken per
    (field, token) over the whole corpus, before any subject restriction.
    """
    needed = wanted.select("field", "token").distinct()
    hits = postings.join(needed, ["field", "token"])
    tf = hits.groupBy("field", "token", "doc_id").agg(F.sum(F.size("positions")).alias("tf"))
    df = tf.groupBy("field", "token").agg(F.count("*").alias("df"))
    scored = (tf.join(df, ["field", "token"])
              # Field lengths are far larger in memory than their files, too large to broadcast.
              .join(lengths.hint("merge"), ["doc_id", "field"])
              .join(stats, "field"))
    idf = F.log(1 + (F.col("N") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = F.col("tf") + K1 * (1 - B + B * F.col("dl") / F.col("avgdl"))
    contribution = idf * F.col("tf") * (K1 + 1) / norm
    return scored.select("field", "token", "doc_id", contribution.alias("bm25")).join(wanted, ["field", "token"])


def search_field(queries: DataFrame) -> Column:
    """The field a query searches: its property, else the catch-all text."""
    return F.coalesce(F.col("property"), F.lit(CATCH_ALL))


def scored_search(index: SearchIndex, queries: DataFrame, use_property: bool,
                  restrict_subject: bool) -> DataFrame:
    """(query_id, doc_id, score) for query strings with OR-ed tokens."""
    field = search_field(queries) if use_property else F.lit(CATCH_ALL)
    wanted = (queries.select("query_id", field.alias("field"), F.explode(tokens(F.col("query"))).alias("token"))
              .distinct())
    terms = bm25_terms(index.postings, index.lengths, index.stats, wanted)
    hits = terms.groupBy("query_id", "doc_id").agg(F.sum("bm25").alias("score"))
    if restrict_subject:
        hits = subject_filter(hits, index.docs, queries)
    return hits


def subject_filter(hits: DataFrame, docs: DataFrame, queries: DataFrame) -> DataFrame:
    """Keep hits of queries without a subject, and hits of queries with one
    whose document's uri equals it."""
    subjects = queries.select("query_id", "subject").distinct()
    named = (docs.join(subjects.select(F.col("subject").alias("uri")), "uri", "left_semi")
             .select("doc_id", F.col("uri").alias("subject"), F.lit(True).alias("_named")).distinct())
    known = hits.join(subjects, "query_id").join(named, ["doc_id", "subject"], "left")
    return known.filter(F.col("subject").isNull() | F.col("_named")).select(*hits.columns)


# --- compound clauses ---------------------------------------------------------

def clause_rows(queries: DataFrame) -> DataFrame:
    """One row per clause: query_id, clause_no, occur, kind, text, field and the
    number of clauses the query must meet (``need``)."""
    return queries.filter(F.col("clauses").isNotNull()).select(
        "query_id", search_field(queries).alias("field"),
        F.size(F.filter("clauses", lambda c: c["occur"] == "must")).alias("need"),
        F.posexplode("clauses").alias("clause_no", "c"),
    ).select("query_id", "field", "need", "clause_no", F.col("c.occur").alias("occur"),
             F.col("c.kind").alias("kind"), F.col("c.text").alias("text"))


def as_clauses(queries: DataFrame) -> DataFrame:
    """Queries without clauses as compound ones: their string is a term clause."""
    whole = F.array(F.struct(F.lit("should").alias("occur"), F.lit("term").alias("kind"), F.col("query").alias("text")))
    given = F.transform("clauses", lambda c: F.struct(
        c["occur"].alias("occur"), c["kind"].alias("kind"), c["text"].alias("text")))
    return queries.withColumn("clauses", F.coalesce(given, whole))


def requested_tokens(index: SearchIndex, queries: DataFrame) -> DataFrame:
    """Every token that some request looks for, prefixes spelled out."""
    clauses = clause_rows(queries)
    prefixes = clauses.filter("kind = 'prefix'").select("field", simple_lower(F.col("text")).alias("prefix")).distinct()
    words = queries.select(F.col("query").alias("text")).unionByName(clauses.select("text"))
    return words.select(F.explode(tokens(F.col("text"))).alias("token")).unionByName(
        expand_prefixes(index.dictionary, prefixes).select("token")).distinct()


def phrase_matches(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """(query_id, clause_no, doc_id) of values that hold all tokens of a phrase
    in a row.  ``phrases`` has a row per token with its ``offset`` and their number."""
    places = postings.join(phrases, ["field", "token"]).select(
        "query_id", "clause_no", "doc_id", "value_no", "length", "offset", F.explode("positions").alias("pos"))
    starts = places.groupBy("query_id", "clause_no", "length", "doc_id", "value_no", (F.col("pos") - F.col("offset")).alias("start"))
    return starts.agg(F.size(F.collect_set("offset")).alias("found")).filter("found = length").select(
        "query_id", "clause_no", "doc_id")


def clause_search(index: SearchIndex, queries: DataFrame) -> DataFrame:
    """(query_id, doc_id, score) for must / should / must_not clauses of
    terms, phrases and prefixes, subject restriction applied.

    Every way to meet a clause gives rows of one table, which is grouped once
    by clause and once by query.
    """
    clauses = clause_rows(queries)
    words = tokens(F.col("text"))
    spelled = clauses.filter(F.col("kind").isin("term", "phrase")).select(
        "query_id", "clause_no", "field", "kind", F.size(words).alias("length"), F.posexplode(words).alias("offset", "token"))
    wanted = spelled.select("query_id", "clause_no", "kind", "field", "token").distinct()
    scored = bm25_terms(index.postings, index.lengths, index.stats, wanted).select(
        "query_id", "clause_no", "doc_id", "bm25", (F.col("kind") == "term").alias("met"))
    phrases = phrase_matches(index.postings, spelled.filter("kind = 'phrase'"))

    prefixes = clauses.filter("kind = 'prefix'").select(
        "query_id", "clause_no", "field", simple_lower(F.col("text")).alias("prefix"))
    begun = index.postings.join(expand_prefixes(index.dictionary, prefixes), ["field", "token"])

    met = scored
    for rows in (phrases, begun):
        met = met.unionByName(rows.select("query_id", "clause_no", "doc_id", F.lit(0.0).alias("bm25"), F.lit(True).alias("met")))
    met = met.groupBy("query_id", "clause_no", "doc_id").agg(F.sum("bm25").alias("bm25"), F.max("met").alias("met"))
    flagged = met.filter("met").join(clauses.select("query_id", "clause_no", "occur", "kind", "need"), ["query_id", "clause_no"])
    score = F.when(F.col("kind") == "prefix", 1.0).otherwise(F.col("bm25"))
    per_doc = flagged.groupBy("query_id", "doc_id").agg(
        F.max("need").alias("need"),
        F.count(F.when(F.col("occur") == "must", 1)).alias("musts"),
        F.count(F.when(F.col("occur") == "should", 1)).alias("shoulds"),
        F.count(F.when(F.col("occur") == "must_not", 1)).alias("nots"),
        F.sum(F.when(F.col("occur") != "must_not", score).otherwise(0.0)).alias("score"),
    )
    hits = per_doc.filter("nots = 0 and musts = need and (need > 0 or shoulds > 0)").select("query_id", "doc_id", "score")
    return subject_filter(hits, index.docs, queries)


# --- highlighting -------------------------------------------------------------

def highlight(index: SearchIndex, hits: DataFrame, queries: DataFrame) -> DataFrame:
    """(query_id, doc_id, property, value_no, fragment) for each props value
    of a hit holding a query token, with every such token wrapped in tags."""
    docs, postings = index.docs, index.postings
    qt = queries.select("query_id", "property", F.explode(tokens(F.col("query"))).alias("token")).distinct()
    wanted = qt.groupBy("query_id").agg(F.collect_set("token").alias("wanted"))
    relevant = (postings.filter(F.col("field") != CATCH_ALL)
                .join(qt, "token")
                .filter(F.col("property").isNull() | (F.col("property") == F.col("field")))
                .join(hits.select("query_id", "doc_id"), ["query_id", "doc_id"], "left_semi")
                .select("query_id", "doc_id", "field", "value_no").distinct())
    shown = docs.join(hits.join(queries, "query_id", "left_semi"), "doc_id", "left_semi")
    values = field_values(shown).filter(F.col("field") != CATCH_ALL)
    out = relevant.join(values, ["doc_id", "field", "value_no"]).join(wanted, "query_id")
    pieces = F.regexp_extract_all("value", F.lit(TOKEN_PATTERN + "|(?s:.)"), F.lit(0))
    fragment = F.array_join(F.transform(pieces, lambda x: F.when(
        F.array_contains("wanted", simple_lower(x)), F.concat(F.lit(HIGHLIGHT_OPEN), x, F.lit(HIGHLIGHT_CLOSE))
    ).otherwise(x)), "")
    return out.select("query_id", "doc_id", F.col("field").alias("property"), "value_no",
                      fragment.alias("fragment"))
