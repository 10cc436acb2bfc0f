"""Search documents: building them from literal statements, merging loads
into a stored table, and applying a log of document requests.

A document is ``doc_id, uri, context, text, props, version``: ``props`` maps
each predicate IRI to its values and ``text`` is the catch-all list.  Lists
keep their stored order; new values are appended.  String order is Spark's
binary order, which for UTF-8 is code-point order.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplane.functions.fields import document_id, text_field
from triplane.session import ensure_workers_import

DOC_SCHEMA = ("doc_id string, uri string, context string, text array<string>, "
              "props map<string,array<string>>, version bigint")
DOC_COLUMNS = ["doc_id", "uri", "context", "text", "props", "version"]
_PROPS_TYPE = "map<string,array<string>>"


def _empty() -> Column:
    return F.array().cast("array<string>")


def empty_documents(spark) -> DataFrame:
    return spark.createDataFrame([], DOC_SCHEMA)


def sorted_props(props: Column) -> Column:
    """A map's entries sorted by key: a comparable form of ``props``."""
    return F.array_sort(F.map_entries(props))


def text_of(props: Column) -> Column:
    """All values of ``props``, properties by code point, values in list order."""
    return F.flatten(F.transform(sorted_props(props), lambda e: F.filter(e["value"], lambda v: v.isNotNull())))


# --- building documents from literal quads ------------------------------------

def documents_by_subject(literals: DataFrame, by_context: bool = False) -> DataFrame:
    """One context-free document per subject gathering its literal values
    from all graphs: one entry per distinct quad, lists sorted.  With
    ``by_context`` there is one document per (subject, graph) instead, keyed
    like the documents of an incremental load.

    Values are first collected per (subject, predicate), so a subject with
    many predicates is assembled from pre-aggregated lists; the last step
    builds one row per subject, which for a very large subject is one very
    large row.
    """
    keys = ["s", "g"] if by_context else ["s"]
    per_property = literals.groupBy(*keys, "p").agg(F.sort_array(F.collect_list("o")).alias("values"))
    per_subject = per_property.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("p", "values"))).alias("props"),
        F.sort_array(F.flatten(F.collect_list("values"))).alias("text"),
    )
    context = F.col("g") if by_context else F.lit(None).cast("string")
    return per_subject.select(
        document_id(F.col("s"), context).alias("doc_id"), F.col("s").alias("uri"),
        context.alias("context"), "text", "props")


def replace_documents(stored: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Put whole documents by id: a new id gets version 1, a replaced one
    its stored version + 1 when its content changes, else stays the same."""
    old = stored.select(*[F.col(c).alias(f"old_{c}") for c in DOC_COLUMNS])
    joined = new_docs.join(old, new_docs["doc_id"] == old["old_doc_id"], "full_outer")
    is_new = F.col("doc_id").isNotNull()
    changed = (sorted_props(F.col("props")) != sorted_props(F.col("old_props"))) | (F.col("text") != F.col("old_text"))
    version = (F.when(F.col("old_doc_id").isNull(), F.lit(1).cast("bigint"))
               .when(changed, F.col("old_version") + 1)
               .otherwise(F.col("old_version")))
    return joined.select(
        F.when(is_new, F.col("doc_id")).otherwise(F.col("old_doc_id")).alias("doc_id"),
        F.when(is_new, F.col("uri")).otherwise(F.col("old_uri")).alias("uri"),
        F.when(is_new, F.col("context")).otherwise(F.col("old_context")).alias("context"),
        F.when(is_new, F.col("text")).otherwise(F.col("old_text")).alias("text"),
        F.when(is_new, F.col("props")).otherwise(F.col("old_props")).alias("props"),
        F.when(is_new, version).otherwise(F.col("old_version")).alias("version"),
    )


def statement_batches(stmt_docs: DataFrame) -> DataFrame:
    """Pre-aggregate single-field statement documents into one merge request
    per document: each property's distinct values sorted, and the distinct
    values of all properties sorted."""
    per_property = stmt_docs.groupBy("doc_id", "uri", "context", "property").agg(
        F.array_sort(F.collect_set("value")).alias("values"))
    return per_property.groupBy("doc_id", "uri", "context").agg(
        F.map_from_entries(F.collect_list(F.struct("property", "values"))).alias("new_props"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("values")))).alias("new_text"),
    )


def merge_batches(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Set-merge pre-aggregated values into stored documents.

    For each property (and for ``text``) the new values not already in the
    stored list are appended as a sorted list; stored entries, their order
    and repeats stay.  A missing document is created with version 1; a
    stored one gets version + 1 when anything was added.
    """
    old = stored.select(*[F.col(c).alias(f"old_{c}") for c in DOC_COLUMNS])
    joined = old.join(batches, old["old_doc_id"] == batches["doc_id"], "full_outer")

    def append_new(old_list: Column, new_list: Column) -> Column:
        old_list = F.coalesce(old_list, _empty())
        return F.concat(old_list, F.array_sort(F.array_except(F.coalesce(new_list, _empty()), old_list)))

    merged_props = F.map_zip_with(
        F.coalesce(F.col("old_props"), F.create_map().cast(_PROPS_TYPE)),
        F.coalesce(F.col("new_props"), F.create_map().cast(_PROPS_TYPE)),
        lambda k, v1, v2: append_new(v1, v2))
    merged_text = append_new(F.col("old_text"), F.col("new_text"))
    added = (F.aggregate(F.map_values(merged_props), F.lit(0), lambda acc, v: acc + F.size(v))
             + F.size(merged_text)
             != F.aggregate(F.map_values(F.coalesce(F.col("old_props"), F.create_map().cast(_PROPS_TYPE))),
                            F.lit(0), lambda acc, v: acc + F.size(v))
             + F.size(F.coalesce(F.col("old_text"), _empty())))
    exists = F.col("old_doc_id").isNotNull()
    return joined.select(
        F.coalesce(F.col("old_doc_id"), F.col("doc_id")).alias("doc_id"),
        F.when(exists, F.col("old_uri")).otherwise(F.col("uri")).alias("uri"),
        F.when(exists, F.col("old_context")).otherwise(F.col("context")).alias("context"),
        F.when(F.col("doc_id").isNull(), F.col("old_text")).otherwise(merged_text).alias("text"),
        F.when(F.col("doc_id").isNull(), F.col("old_props")).otherwise(merged_props).alias("props"),
        F.when(~exists, F.lit(1).cast("bigint"))
        .when(F.col("doc_id").isNotNull() & added, F.col("old_version") + 1)
        .otherwise(F.col("old_version")).alias("version"),
    )


# --- simple table operations ---------------------------------------------------

def filter_context(docs: DataFrame, graph: str | None) -> DataFrame:
    """Documents of one named graph, or of every named graph when None."""
    if graph is None:
        return docs.filter(F.col("context").isNotNull())
    return docs.filter(F.col("context") == graph)


def clear_contexts(docs: DataFrame, contexts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into (kept, deleted) for a table of graphs to clear
    (column ``context``; a null item is the default graph).

    The graph list is small and proven so by a count, then broadcast; the
    null-safe join never shuffles the documents.
    """
    items = (contexts.select(F.col("context").alias("_ctx")).distinct())
    cond = docs["context"].eqNullSafe(items["_ctx"])
    deleted = docs.join(items, cond, "left_semi")
    kept = docs.join(items, cond, "left_anti")
    return kept, deleted


def property_fields(docs: DataFrame) -> DataFrame:
    """Property keys in use, their stored field names and how many documents have each."""
    keys = docs.select(F.explode(F.map_keys("props")).alias("property"))
    return keys.groupBy("property").agg(F.count("*").alias("n_docs")).select(
        "property", text_field(F.col("property")).alias("field"), "n_docs")


# --- comparing documents with statements ---------------------------------------

def repair_list(stored: DataFrame, stmt_docs: DataFrame) -> DataFrame:
    """Distinct values that documents lack (``missing``) or hold without a
    statement (``extra``): doc_id, property, value, fault.

    A document without a graph may hold what any graph says about its subject.
    """
    stated = stmt_docs.select("doc_id", "uri", "property", "value").filter(F.col("value").isNotNull()).distinct()
    held = stored.select("doc_id", "uri", "context", F.explode("props").alias("property", "values"))
    held = held.select("doc_id", "uri", "context", "property", F.explode("values").alias("value"))
    held = held.filter(F.col("value").isNotNull()).distinct()
    key = ["doc_id", "property", "value"]
    missing = stated.select(*key).distinct().join(held.select(*key), key, "left_anti")
    extra = held.filter(F.col("context").isNotNull()).select(*key).join(stated.select(*key), key, "left_anti")
    anywhere = ["uri", "property", "value"]
    free = held.filter(F.col("context").isNull()).join(stated.select(*anywhere).distinct(), anywhere, "left_anti")
    return missing.withColumn("fault", F.lit("missing")).unionByName(
        extra.unionByName(free.select(*key)).withColumn("fault", F.lit("extra")))


def audit(stored: DataFrame, repairs: DataFrame) -> DataFrame:
    """Faults per document: missing and extra values of a repair list, and
    values that the document's own text lacks."""
    counts = repairs.groupBy("doc_id").agg(
        F.count_if(F.col("fault") == "missing").alias("missing"), F.count_if(F.col("fault") == "extra").alias("extra"))
    values = F.array_compact(F.flatten(F.transform(F.map_values("props"), lambda v: F.coalesce(v, _empty()))))
    unsearchable = F.size(F.array_except(values, F.coalesce(F.col("text"), _empty())))
    known = stored.select("doc_id", F.lit(True).alias("stored"), unsearchable.alias("unsearchable"))
    joined = known.join(counts, "doc_id", "full_outer")
    faults = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("missing", "extra", "unsearchable")]
    return joined.select("doc_id", F.coalesce("stored", F.lit(False)).alias("stored"), *faults).filter(
        "missing > 0 or extra > 0 or unsearchable > 0")


# --- the document request log ------------------------------------------------

OUTCOME_SCHEMA = "op_id bigint, op string, doc_id string, outcome string, version bigint"
_EVENT_OUT = ("row_type string, doc_id string, uri string, context string, text_json string, "
              "props_json string, version bigint, op_id bigint, op string, outcome string")
_EVENT_ARROW = pa.schema([
    ("row_type", pa.string()), ("doc_id", pa.string()), ("uri", pa.string()), ("context", pa.string()),
    ("text_json", pa.string()), ("props_json", pa.string()), ("version", pa.int64()),
    ("op_id", pa.int64()), ("op", pa.string()), ("outcome", pa.string()),
])


def _append_values(doc: dict, props: dict) -> bool:
    """Merge ``props`` into ``doc`` value by value; return whether anything was added."""
    added = False
    for key in sorted(props):
        values = [v for v in props[key] or [] if v is not None]
        if not values:
            continue
        target = doc["props"].setdefault(key, [])
        for value in values:
            if value not in target:
                target.append(value)
                added = True
            if value not in doc["text"]:
                doc["text"].append(value)
                added = True
    return added


def _all_values(props: dict) -> list:
    return [v for key in sorted(props) for v in (props[key] or []) if v is not None]


def _apply_requests(table: pa.Table) -> pa.Table:
    """Replay one document's stored state and requests in order."""
    rows = table.to_pylist()
    doc_id = rows[0]["doc_id"]
    doc = None
    for r in rows:
        if r["ev"] == 0:
            doc = {"uri": r["uri"], "context": r["context"], "text": json.loads(r["text_json"]) or [],
                   "props": json.loads(r["props_json"]) or {}, "version": int(r["version"])}
    ops = sorted((r for r in rows if r["ev"] == 1), key=lambda r: (r["issued_at"], r["op_id"]))
    out = []
    for r in ops:
        op, op_id = r["op"], int(r["op_id"])
        props = json.loads(r["props_json"]) if r["props_json"] is not None else None
        want = r["version"]
        outcome, version = "conflict", None
        if op == "merge":
            if doc is None:
                given = {}
                for k in sorted(props or {}):
                    values = given.setdefault(k, [])
                    for v in (props[k] or []):
                        if v is not None and v not in values:
                            values.append(v)
                doc = {"uri": r["uri"], "context": r["context"], "props": given,
                       "text": _all_values(given), "version": 1}
                outcome, version = "created", 1
            elif _append_values(doc, props or {}):
                doc["version"] += 1
                outcome, version = "merged", doc["version"]
            else:
                outcome, version = "unchanged", doc["version"]
        elif op == "put":
            given = {k: list(v or []) for k, v in (props or {}).items()}
            version = 1 if doc is None else doc["version"] + 1
            doc = {"uri": r["uri"], "context": r["context"], "props": given,
                   "text": _all_values(given), "version": version}
            outcome = "put"
        elif op == "insert":
            if doc is None:
                given = {k: list(v or []) for k, v in (props or {}).items()}
                doc = {"uri": r["uri"], "context": r["context"], "props": given,
                       "text": _all_values(given), "version": 1}
                outcome, version = "created", 1
        elif op == "update":
            if doc is not None and want is not None and doc["version"] == want:
                for k, v in (props or {}).items():
                    doc["props"][k] = list(v or [])
                doc["text"] = _all_values(doc["props"])
                doc["version"] += 1
                outcome, version = "updated", doc["version"]
        elif op == "delete":
            version = want
            if doc is not None and want is not None and doc["version"] == want:
                doc = None
                outcome = "deleted"
        elif op == "clear_contexts":
            items = json.loads(r["contexts_json"]) if r["contexts_json"] is not None else []
            if doc is not None and doc["context"] in items:
                doc = None
                outcome = "deleted"
            else:
                continue
        out.append(("outcome", doc_id, None, None, None, None, version, op_id, op, outcome))
    if doc is not None:
        out.append(("doc", doc_id, doc["uri"], doc["context"], json.dumps(doc["text"]),
                    json.dumps(doc["props"]), int(doc["version"]), None, None, None))
    names = ["row_type", "doc_id", "uri", "context", "text_json", "props_json", "version", "op_id", "op", "outcome"]
    return pa.Table.from_pylist([dict(zip(names, row)) for row in out], schema=_EVENT_ARROW)


def _request_rows(ops: DataFrame) -> DataFrame:
    no_contexts = F.lit(None).cast("string").alias("contexts_json")
    return ops.filter(F.col("op") != "clear_contexts").select(
        F.coalesce(F.col("doc_id"), document_id(F.col("uri"), F.col("context"))).alias("doc_id"),
        F.lit(1).alias("ev"), "op_id", F.unix_micros("issued_at").alias("issued_at"), "op",
        "uri", "context", F.lit(None).cast("string").alias("text_json"),
        F.to_json("props").alias("props_json"), "version", no_contexts,
    ).filter(F.col("doc_id").isNotNull())


def _clear_items(ops: DataFrame) -> DataFrame:
    """One row per clear request and graph it lists (``graph``, null for the default graph)."""
    clears = ops.filter(F.col("op") == "clear_contexts").select(
        F.struct(F.unix_micros("issued_at").alias("issued_at"), "op_id",
                 F.to_json("contexts").alias("contexts_json")).alias("clear"),
        F.array_distinct("contexts").alias("graphs"))
    return clears.select(F.explode("graphs").alias("graph"), "clear")


def _first_clears(rows: DataFrame, items: DataFrame) -> DataFrame:
    """``rows`` with the first clear request of their graph (``context``), if any lists it."""
    first = items.groupBy("graph").agg(F.min("clear").alias("clear"))
    return rows.join(first, rows["context"].eqNullSafe(first["graph"])).drop("graph")


def _next_clears(requests: DataFrame, items: DataFrame) -> DataFrame:
    """For each request (``doc_id``, ``graph``, ``at``) the first later clear
    request that lists the graph.

    It is looked up among the requests of the same hour, then in the next hour
    that has one, so a graph that most requests are about is still spread.
    """
    events = requests.select("doc_id", "graph", "at", F.lit(None).cast(items.schema["clear"].dataType).alias("clear"))
    events = events.unionByName(items.select(F.lit(None).cast("string").alias("doc_id"), "graph", F.struct(
        "clear.issued_at", "clear.op_id").alias("at"), "clear"))
    events = events.withColumn("hour", F.floor(F.col("at.issued_at") / 3_600_000_000))
    later = Window.partitionBy("graph", "hour").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    near = events.withColumn("near", F.last("clear", ignorenulls=True).over(later)).filter(F.col("clear").isNull())
    hours = events.groupBy("graph", "hour").agg(F.min("clear").alias("clear"))
    later = Window.partitionBy("graph").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(F.col("graph").alias("_graph"), F.col("hour").alias("_hour"),
                         F.last("clear", ignorenulls=True).over(later).alias("far")).filter(F.col("far").isNotNull())
    found = near.join(hours, near["graph"].eqNullSafe(hours["_graph"]) & (near["hour"] == hours["_hour"]), "left")
    return found.select("doc_id", F.coalesce("near", "far").alias("clear")).filter(F.col("clear").isNotNull())


def _clear_rows(stored: DataFrame, items: DataFrame, requests: DataFrame) -> DataFrame:
    """The clear requests that can delete a document with requests of its own.

    A document is deleted by the first clear request of its graph after it was
    stored or last written; later ones find nothing until it is written again.
    So one is enough for each request and each graph the document may be in.
    """
    graphs = stored.select("doc_id", "context").unionByName(requests.select("doc_id", "context")).distinct()
    at = F.struct("issued_at", "op_id").alias("at")
    asked = requests.select("doc_id", at).join(graphs, "doc_id").withColumnRenamed("context", "graph")
    clears = _first_clears(stored.select("doc_id", "context"), items).select("doc_id", "clear").unionByName(
        _next_clears(asked, items))
    return clears.select(
        "doc_id", F.lit(1).alias("ev"), F.col("clear.op_id").alias("op_id"), F.col("clear.issued_at").alias("issued_at"),
        F.lit("clear_contexts").alias("op"), F.lit(None).cast("string").alias("uri"),
        F.lit(None).cast("string").alias("context"), F.lit(None).cast("string").alias("text_json"),
        F.lit(None).cast("string").alias("props_json"), F.lit(None).cast("bigint").alias("version"),
        F.col("clear.contexts_json").alias("contexts_json")).dropDuplicates(["doc_id", "op_id"])


def apply_requests(stored: DataFrame, ops: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Replay requests of the given kinds against the stored documents, per
    document in (issued_at, op_id) order.

    Requests on different documents never interact, so each document with
    requests forms one group, replayed by a small state machine together
    with its stored state and the clear requests that reach it.  A document
    reached only by clear requests needs no replay: the first of them
    deletes it, which a grouped minimum finds without leaving the JVM.
    Documents nothing reaches are left out.

    Returns rows of two types for touched documents: ``doc`` (their final
    state; a deleted document has none) and ``outcome`` (one per request
    and document).  Use :func:`final_documents` for the whole table.
    """
    ensure_workers_import(stored.sparkSession)
    ops = ops.filter(F.col("op").isin(*kinds)).dropDuplicates(["op_id"])
    requests = _request_rows(ops)
    with_requests = requests.select("doc_id").distinct()
    events = requests
    clear_only = None
    if "clear_contexts" in kinds:
        items = _clear_items(ops)
        events = events.unionByName(_clear_rows(stored.join(with_requests, "doc_id", "left_semi"), items, requests))
        others = stored.filter(F.col("doc_id").isNotNull()).join(with_requests, "doc_id", "left_anti")
        clear_only = _first_clears(others.select("doc_id", "context"), items)
    state = stored.join(with_requests, "doc_id", "left_semi").select(
        "doc_id", F.lit(0).alias("ev"), F.lit(None).cast("bigint").alias("op_id"),
        F.lit(None).cast("bigint").alias("issued_at"), F.lit(None).cast("string").alias("op"),
        "uri", "context", F.to_json("text").alias("text_json"), F.to_json("props").alias("props_json"),
        "version", F.lit(None).cast("string").alias("contexts_json"))
    replayed = state.unionByName(events).groupBy("doc_id").applyInArrow(_apply_requests, _EVENT_OUT)
    if clear_only is not None:
        first = clear_only.groupBy("doc_id").agg(F.min("clear").alias("clear")).select("doc_id", "clear.op_id")
        replayed = replayed.unionByName(first.select(
            F.lit("outcome").alias("row_type"), "doc_id", F.lit(None).cast("string").alias("uri"),
            F.lit(None).cast("string").alias("context"), F.lit(None).cast("string").alias("text_json"),
            F.lit(None).cast("string").alias("props_json"), F.lit(None).cast("bigint").alias("version"),
            "op_id", F.lit("clear_contexts").alias("op"), F.lit("deleted").alias("outcome")))
    return replayed


def final_documents(replayed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The document table after a replay: replayed documents, plus the
    stored documents the requests did not touch."""
    docs = replayed.filter(F.col("row_type") == "doc").select(
        "doc_id", "uri", "context",
        F.from_json("text_json", "array<string>").alias("text"),
        F.from_json("props_json", _PROPS_TYPE).alias("props"),
        "version")
    if stored is None:
        return docs
    touched = replayed.select("doc_id").distinct()
    return stored.select(*DOC_COLUMNS).join(touched, "doc_id", "left_anti").unionByName(docs)


def outcomes(replayed: DataFrame) -> DataFrame:
    return replayed.filter(F.col("row_type") == "outcome").select("op_id", "op", "doc_id", "outcome", "version")
