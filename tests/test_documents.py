"""Document merges, replacements and the request log on one stored document."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from triplane.operators import documents as docs

OPS_SCHEMA = ("op_id bigint, issued_at timestamp, op string, doc_id string, uri string, context string, "
              "props map<string,array<string>>, version bigint, contexts array<string>")


@pytest.fixture(scope="module")
def stored(spark):
    return spark.createDataFrame([("a", "a", None, ["x"], {"name": ["x"]}, 1)], docs.DOC_SCHEMA)


def ops(spark, *rows):
    base = dt.datetime(2026, 1, 1)
    full = [(i + 1, base + dt.timedelta(minutes=i), *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, OPS_SCHEMA)


def replay(spark, stored, kinds, *rows):
    out = docs.apply_requests(stored, ops(spark, *rows), kinds).cache()
    final = {r["doc_id"]: r for r in docs.final_documents(out, stored).collect()}
    outcomes = {r["op_id"]: r for r in docs.outcomes(out).collect()}
    return final, outcomes


def test_merge_cases(spark, stored):
    same, _ = replay(spark, stored, ("merge",), ("merge", "a", "a", None, {"name": ["x"]}, None, None))
    assert same["a"]["version"] == 1 and same["a"]["text"] == ["x"]
    more, _ = replay(spark, stored, ("merge",), ("merge", "a", "a", None, {"name": ["y"]}, None, None))
    assert more["a"]["props"] == {"name": ["x", "y"]} and more["a"]["text"] == ["x", "y"]
    assert more["a"]["version"] == 2
    note, _ = replay(spark, stored, ("merge",), ("merge", "a", "a", None, {"note": ["x"]}, None, None))
    assert note["a"]["props"] == {"name": ["x"], "note": ["x"]} and note["a"]["text"] == ["x"]
    assert note["a"]["version"] == 2


def test_put_insert_update_delete(spark, stored):
    put, _ = replay(spark, stored, ("put",), ("put", "a", "a", None, {"note": ["z"]}, None, None))
    assert put["a"]["props"] == {"note": ["z"]} and put["a"]["version"] == 2
    _, ins = replay(spark, stored, ("insert",), ("insert", "a", "a", None, {"note": ["z"]}, None, None))
    assert ins[1]["outcome"] == "conflict"
    upd, out = replay(spark, stored, ("update",), ("update", "a", "a", None, {"note": ["z"]}, 1, None))
    assert upd["a"]["props"] == {"name": ["x"], "note": ["z"]} and upd["a"]["text"] == ["x", "z"]
    assert upd["a"]["version"] == 2 and out[1]["outcome"] == "updated"
    stale, out = replay(spark, stored, ("update", "delete"),
                        ("update", "a", "a", None, {"note": ["z"]}, 7, None),
                        ("delete", "a", "a", None, None, 7, None))
    assert stale["a"]["version"] == 1 and {o["outcome"] for o in out.values()} == {"conflict"}


def test_clear_contexts(spark, stored):
    kept, _ = replay(spark, stored, ("clear_contexts",), ("clear_contexts", None, None, None, None, None, ["g1"]))
    assert "a" in kept
    gone, _ = replay(spark, stored, ("clear_contexts",), ("clear_contexts", None, None, None, None, None, [None]))
    assert "a" not in gone


def test_incremental_merge_is_idempotent(spark, stored):
    stmts = spark.createDataFrame(
        [("a", "a", None, "name", "y"), ("a", "a", None, "name", "x"), ("b", "b", "g", "tag", "t")],
        "doc_id string, uri string, context string, property string, value string")
    once = docs.merge_batches(stored, docs.statement_batches(stmts))
    twice = docs.merge_batches(once, docs.statement_batches(stmts))
    rows = {r["doc_id"]: r for r in twice.collect()}
    assert rows["a"]["props"] == {"name": ["x", "y"]} and rows["a"]["version"] == 2
    assert rows["b"]["version"] == 1 and rows["b"]["text"] == ["t"]


def test_documents_by_subject(spark):
    literals = spark.createDataFrame(
        [("s", "p", "b", "literal", None, None, None), ("s", "p", "b", "literal", None, "en", None),
         ("s", "q", "a", "literal", None, None, "g")],
        "s string, p string, o string, o_kind string, o_datatype string, o_lang string, g string")
    row = docs.documents_by_subject(literals).collect()[0]
    assert row["props"] == {"p": ["b", "b"], "q": ["a"]} and row["text"] == ["a", "b", "b"]


def test_clear_contexts_null_safe(spark, stored):
    items = spark.createDataFrame([(None,)], "context string")
    kept, deleted = docs.clear_contexts(stored, items)
    assert kept.count() == 0 and deleted.select(F.col("doc_id")).collect()[0]["doc_id"] == "a"


def test_documents_by_subject_and_graph(spark):
    literals = spark.createDataFrame(
        [("s", "p", "b", "literal", None, None, None), ("s", "p", "c", "literal", None, None, "g")],
        "s string, p string, o string, o_kind string, o_datatype string, o_lang string, g string")
    rows = {r["doc_id"]: r for r in docs.documents_by_subject(literals, by_context=True).collect()}
    assert set(rows) == {"s", "s g"} and rows["s g"]["context"] == "g" and rows["s g"]["text"] == ["c"]


def test_each_write_meets_the_next_clear_of_its_graph(spark, stored):
    base = dt.datetime(2026, 1, 1)
    clear, put = ("clear_contexts", None, None, None, None, None, [None, "g"]), ("put", "a", "a", None, {"n": ["z"]}, None, None)
    # One request every 25 minutes: the next clear comes in the same hour or days later.
    steps = [clear] * 5 + [put] + [clear] * 5 + [put] + [("merge", "b", "b", "g", {"n": ["y"]}, None, None)] + [put] * 200 + [clear] * 9
    log = spark.createDataFrame([(i + 1, base + dt.timedelta(minutes=25 * i), *s) for i, s in enumerate(steps)], OPS_SCHEMA)
    replayed = docs.apply_requests(stored, log, ("put", "merge", "clear_contexts"))
    deleted = docs.outcomes(replayed).filter("outcome = 'deleted'").collect()
    assert sorted((r["doc_id"], r["op_id"]) for r in deleted) == [("a", 1), ("a", 7), ("a", 214), ("b", 214)]
    found = docs._clear_rows(stored, docs._clear_items(log), docs._request_rows(log)).collect()
    assert sorted((r["doc_id"], r["op_id"]) for r in found) == [("a", 1), ("a", 7), ("a", 214), ("b", 214)]
