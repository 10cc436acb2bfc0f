"""Jobs that build, merge and maintain the search-document table.

The document table lives in a store folder as numbered snapshots; a new
snapshot is written whole and published by a marker written last, so
readers of the previous snapshot are never disturbed and a stopped job
leaves the published table untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplane.operators import documents as doc_ops
from triplane.operators import quads as quad_ops
from triplane.plans import snapshots
from triplane.plans.loads import DUMPS_SOURCE, source_quads
from triplane.session import scratch_path
from triplane.sources.tables import read_input

# The graph the standing context filter selects.
CORE_GRAPH = "http://kg.example.net/graph/core"


# --- the document store ------------------------------------------------------

def current_documents(spark: SparkSession, store: str, ids: DataFrame | None = None) -> DataFrame | None:
    """The published document table of a store, or None when there is none.

    The table is the latest base snapshot plus the deltas published after
    it; a document's row comes from the latest load holding it.  With
    ``ids`` (a ``doc_id`` column) only those documents are read: the id set
    is broadcast once a count proves it small, so the stored table is
    filtered where it lies and never shuffled.
    """
    published = snapshots.published_loads(spark, store)
    if not published:
        return None
    bases = [n for n in snapshots.base_loads(spark, store) if n in published]
    start = bases[-1] if bases else published[0]
    loads = [n for n in published if n >= start]
    frames = [spark.read.schema(doc_ops.DOC_SCHEMA).parquet(f"{store}/docs/load={n}")
              .withColumn("_load", F.lit(n)) for n in loads]
    table = frames[0]
    for frame in frames[1:]:
        table = table.unionByName(frame)
    if ids is not None:
        table = table.join((ids.select("doc_id").distinct()), "doc_id", "left_semi")
    if len(loads) == 1:
        return table.drop("_load")
    latest = table.groupBy("doc_id").agg(
        F.max_by(F.struct(*[c for c in doc_ops.DOC_COLUMNS if c != "doc_id"]), "_load").alias("_d"))
    return latest.select("doc_id", *[F.col(f"_d.{c}").alias(c) for c in doc_ops.DOC_COLUMNS if c != "doc_id"])


def publish_documents(spark: SparkSession, store: str, docs: DataFrame) -> DataFrame:
    """Write a whole table as a new base snapshot and publish it; return it."""
    load = snapshots.next_load(spark, store)
    path = f"{store}/docs/load={load}"
    docs.select(*doc_ops.DOC_COLUMNS).write.parquet(path)
    snapshots.publish_base(spark, store, load)
    return spark.read.schema(doc_ops.DOC_SCHEMA).parquet(path)


def publish_delta(spark: SparkSession, store: str, changed: DataFrame) -> None:
    """Publish the documents a load created or changed, on top of the table."""
    load = snapshots.next_load(spark, store)
    changed.select(*doc_ops.DOC_COLUMNS).write.parquet(f"{store}/docs/load={load}")
    snapshots.publish(spark, store, load)


def create_table(spark: SparkSession, store: str) -> DataFrame:
    """Create an empty document table if the store has none; return the table."""
    existing = current_documents(spark, store)
    if existing is not None:
        return existing
    return publish_documents(spark, store, doc_ops.empty_documents(spark))


def seeded_store(spark: SparkSession, stored: DataFrame) -> str:
    """A new store whose first snapshot is ``stored``."""
    store = scratch_path(spark, "docstore")
    publish_documents(spark, store, stored)
    return store


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "stored_docs")


def _ops(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "doc_ops")


# --- loads --------------------------------------------------------------------

def documents_by_subject(spark: SparkSession, folder: str, properties: list[str] | None = None) -> DataFrame:
    literals = quad_ops.filter_properties(
        quad_ops.filter_literals(quad_ops.line_set(read_input(spark, folder, "nt_lines"))), properties)
    return doc_ops.documents_by_subject(literals)


def stage(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result once to the workspace and read it back."""
    path = scratch_path(spark, name)
    frame.write.parquet(path)
    return spark.read.parquet(path)


def replace_into(spark: SparkSession, store: str, new_docs: DataFrame) -> None:
    """Put whole documents by id and publish the replaced and new ones as a delta."""
    create_table(spark, store)
    new_docs = stage(spark, new_docs, "new_documents")
    current = current_documents(spark, store, new_docs.select("doc_id"))
    publish_delta(spark, store, doc_ops.replace_documents(current, new_docs))


def merge_into(spark: SparkSession, store: str, literals: DataFrame) -> None:
    """Merge literal quads into their (subject, graph) documents and publish
    the documents that gained values as a delta."""
    create_table(spark, store)
    batches = stage(spark, doc_ops.statement_batches(quad_ops.statement_documents(literals)), "merge_batches")
    current = current_documents(spark, store, batches.select("doc_id"))
    merged = doc_ops.merge_batches(current, batches)
    publish_delta(spark, store, merged)


def initial_load(spark: SparkSession, folder: str, store: str, source: str | list[str],
                 properties: list[str] | None, strict: bool, by_context: bool = False) -> DataFrame:
    """One document per subject from all graphs (or, with ``by_context``,
    per subject and graph), replacing stored documents by id."""
    literals = quad_ops.filter_properties(
        quad_ops.filter_literals(source_quads(spark, folder, source, strict)), properties)
    replace_into(spark, store, doc_ops.documents_by_subject(literals, by_context))
    return current_documents(spark, store)


def incremental_load(spark: SparkSession, folder: str, store: str, source: str | list[str],
                     properties: list[str] | None, strict: bool) -> DataFrame:
    """Merge each literal statement into its (subject, graph) document."""
    literals = quad_ops.filter_properties(
        quad_ops.filter_literals(source_quads(spark, folder, source, strict)), properties)
    merge_into(spark, store, literals)
    return current_documents(spark, store)


def fulltext_initial_load(spark: SparkSession, folder: str, source: str = DUMPS_SOURCE,
                          properties: list[str] | None = None, strict: bool = False) -> DataFrame:
    store = seeded_store(spark, _stored(spark, folder))
    return initial_load(spark, folder, store, source, properties, strict)


def fulltext_incremental_load(spark: SparkSession, folder: str, source: str = DUMPS_SOURCE,
                              properties: list[str] | None = None, strict: bool = False) -> DataFrame:
    store = seeded_store(spark, _stored(spark, folder))
    return incremental_load(spark, folder, store, source, properties, strict)


def rerun_fulltext_request(spark: SparkSession, folder: str, store: str, request) -> DataFrame:
    """Rerun one full-text load request against a store; a stopped attempt
    published nothing, so this equals one uninterrupted run."""
    properties = list(request["properties"]) if request["properties"] is not None else None
    run = initial_load if request["initial_load"] else incremental_load
    return run(spark, folder, store, request["source"], properties, False)


# --- table maintenance ---------------------------------------------------------

def docs_create(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table exists, so it is returned unchanged."""
    return create_table(spark, seeded_store(spark, _stored(spark, folder)))


def docs_clear(spark: SparkSession, folder: str) -> DataFrame:
    store = seeded_store(spark, _stored(spark, folder))
    return publish_documents(spark, store, doc_ops.empty_documents(spark))


ALL_REQUESTS = ("merge", "put", "insert", "update", "delete", "clear_contexts")


def changed_ids(old: DataFrame, new: DataFrame, touched: DataFrame) -> DataFrame:
    """Ids (``doc_id``) of the touched documents that were created, deleted or
    given other content; refused and idle requests leave none."""
    ids = touched.select("doc_id").distinct()

    def content(docs: DataFrame, name: str) -> DataFrame:
        return docs.join(ids, "doc_id", "left_semi").select("doc_id", F.struct(
            "uri", "context", "text", doc_ops.sorted_props(F.col("props")).alias("props")).alias(name))

    both = content(old, "_old").join(content(new, "_new"), "doc_id", "full_outer")
    return both.filter(~F.col("_old").eqNullSafe(F.col("_new"))).select("doc_id")


def replay_log(spark: SparkSession, stored: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents after all requests of a log, and the ids of those it changed."""
    replayed = stage(spark, doc_ops.apply_requests(stored, log, ALL_REQUESTS), "replayed")
    docs = stage(spark, doc_ops.final_documents(replayed, stored), "documents")
    return docs, stage(spark, changed_ids(stored, docs, replayed), "changed")


def docs_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that disagree with the statements of the line set.  The
    missing and extra values are written as a repair list, then counted."""
    literals = quad_ops.filter_literals(quad_ops.line_set(read_input(spark, folder, "nt_lines")))
    stored = _stored(spark, folder)
    repairs = stage(spark, doc_ops.repair_list(stored, quad_ops.statement_documents(literals)), "repairs")
    return doc_ops.audit(stored, repairs)


def replay_requests(spark: SparkSession, folder: str, kinds: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Replay requests, stage the result once, publish the documents and
    return (documents, outcomes)."""
    stored = _stored(spark, folder)
    replayed = doc_ops.apply_requests(stored, _ops(spark, folder), kinds)
    stage = scratch_path(spark, "replayed")
    replayed.write.parquet(stage)
    staged = spark.read.parquet(stage)
    store = scratch_path(spark, "docstore")
    docs = publish_documents(spark, store, doc_ops.final_documents(staged, stored))
    outcome_path = scratch_path(spark, "outcomes")
    doc_ops.outcomes(staged).write.parquet(outcome_path)
    return docs, spark.read.parquet(outcome_path)


def _request_outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.select("op_id", "doc_id", "outcome", "version")


def docs_put(spark: SparkSession, folder: str) -> DataFrame:
    return replay_requests(spark, folder, ("put",))[0]


def docs_merge_values(spark: SparkSession, folder: str) -> DataFrame:
    return replay_requests(spark, folder, ("merge",))[0]


def docs_insert(spark: SparkSession, folder: str) -> DataFrame:
    return _request_outcomes(replay_requests(spark, folder, ("insert",))[1])


def docs_update(spark: SparkSession, folder: str) -> DataFrame:
    return _request_outcomes(replay_requests(spark, folder, ("update",))[1])


def docs_delete(spark: SparkSession, folder: str) -> DataFrame:
    return _request_outcomes(replay_requests(spark, folder, ("delete",))[1])


def docs_apply_ops(spark: SparkSession, folder: str) -> DataFrame:
    return replay_requests(spark, folder, ALL_REQUESTS)[0]


def docs_clear_contexts(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the documents of every graph any clear request lists; publish
    the rest and return the deleted (doc_id, context)."""
    stored = _stored(spark, folder)
    lists = _ops(spark, folder).filter(F.col("op") == "clear_contexts")
    items = lists.select(F.explode("contexts").alias("context"))
    kept, deleted = doc_ops.clear_contexts(stored, items)
    publish_documents(spark, seeded_store(spark, stored), kept)
    return deleted.select("doc_id", "context")


def docs_get(spark: SparkSession, folder: str) -> DataFrame:
    ids = _ops(spark, folder).select("doc_id").filter(F.col("doc_id").isNotNull()).distinct()
    return _stored(spark, folder).join(ids, "doc_id", "left_semi")


def docs_get_by_subject(spark: SparkSession, folder: str) -> DataFrame:
    subjects = (read_input(spark, folder, "text_queries").select(F.col("subject"))
                .filter(F.col("subject").isNotNull()).distinct())
    stored = _stored(spark, folder)
    return subjects.join(stored, subjects["subject"] == stored["uri"]).select("subject", *doc_ops.DOC_COLUMNS)


def docs_property_fields(spark: SparkSession, folder: str) -> DataFrame:
    return doc_ops.property_fields(_stored(spark, folder))


def filter_context(spark: SparkSession, folder: str) -> DataFrame:
    stored = _stored(spark, folder)
    core = doc_ops.filter_context(stored, CORE_GRAPH).select(F.lit(1).alias("param_no"), "doc_id")
    named = doc_ops.filter_context(stored, None).select(F.lit(2).alias("param_no"), "doc_id")
    return core.unionByName(named)


# Expected-result SQL (DuckDB dialect, tables as views under their names).
# Property keys in use, their field names and document counts.
DOCS_PROPERTY_FIELDS_SQL = """
SELECT property, 'p_' || replace(property, '.', '^') AS field, count(*) AS n_docs
FROM (SELECT unnest(map_keys(props)) AS property FROM stored_docs)
GROUP BY property
"""

# Documents of the core graph (1) and of any named graph (2).
FILTER_CONTEXT_SQL = """
SELECT 1 AS param_no, doc_id FROM stored_docs WHERE context = 'http://kg.example.net/graph/core'
UNION ALL
SELECT 2 AS param_no, doc_id FROM stored_docs WHERE context IS NOT NULL
"""

# Stored documents deleted by the union of every clear request's graphs.
DOCS_CLEAR_CONTEXTS_SQL = """
SELECT doc_id, context FROM stored_docs d
WHERE EXISTS (SELECT 1 FROM (SELECT unnest(contexts) AS c FROM doc_ops WHERE op = 'clear_contexts') x
              WHERE x.c IS NOT DISTINCT FROM d.context)
"""
