"""BM25 scores, clauses, highlighting, ranking and geographic search on
small worked examples."""

import math

import pytest
from pyspark.sql import functions as F

from triplane.functions import geo as G
from triplane.operators import documents as docs
from triplane.operators import geo, ranking, search
from triplane.plans import search as search_plans

QUERY_SCHEMA = ("query_id bigint, subject string, query string, property string, highlight boolean, "
                "max_docs int, clauses array<struct<occur string, kind string, text string>>")


@pytest.fixture(scope="module")
def index(spark):
    rows = [("d1", "red fox"), ("d2", "red red hen runs"), ("d3", "blue fox den")]
    frame = spark.createDataFrame(
        [(d, d, None, [t], {"name": [t]}, 1) for d, t in rows], docs.DOC_SCHEMA)
    return search.SearchIndex(frame, search.text_postings(frame).cache())


def queries(spark, *rows):
    return spark.createDataFrame(list(rows), QUERY_SCHEMA)


def scores(frame):
    return {(r["query_id"], r["doc_id"]): round(r["score"], 6) for r in frame.collect()}


def test_bm25(spark, index):
    q = queries(spark, (1, None, "Red", None, False, 0, None), (2, None, "red, FOX!", None, False, 0, None))
    got = scores(search.scored_search(index, q, False, False))
    assert got[(1, "d1")] == 0.544215 and got[(1, "d2")] == 0.590862 and (1, "d3") not in got
    assert got[(2, "d1")] == 1.088429 and got[(2, "d2")] == 0.590862 and got[(2, "d3")] == 0.470004


def test_empty_query_has_no_hits(spark, index):
    assert search.scored_search(index, queries(spark, (1, None, " ,.! ", None, False, 0, None)), False, False).count() == 0


def test_clauses(spark, index):
    q = queries(
        spark,
        (1, None, "", None, False, 0, [("must", "phrase", "red fox")]),
        (2, None, "", None, False, 0, [("must", "term", "fox"), ("must_not", "term", "blue")]),
        (3, None, "", None, False, 0, [("should", "prefix", "Ru")]),
    )
    got = scores(search.clause_search(index, q))
    assert set(got) == {(1, "d1"), (2, "d1"), (3, "d2")}
    assert got[(3, "d2")] == 1.0


def test_highlight(spark, index):
    q = queries(spark, (1, None, "red", None, True, 0, None))
    hits = search.scored_search(index, q, True, True)
    frags = {r["doc_id"]: r["fragment"] for r in search.highlight(index, hits, q).collect()}
    assert frags["d1"] == "<B>red</B> fox" and frags["d2"] == "<B>red</B> <B>red</B> hen runs"


def test_rank_within_spreads_and_orders(spark):
    frame = spark.range(0, 50).select(
        (F.col("id") % 2).alias("query_id"), F.col("id").cast("string").alias("doc_id"),
        (F.col("id") % 7).cast("double").alias("score"))
    ranked = ranking.rank_within(frame, "query_id", [F.desc("score"), F.col("doc_id")]).collect()
    for qid in (0, 1):
        mine = sorted((r for r in ranked if r["query_id"] == qid), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, len(mine) + 1))
        expected = sorted(mine, key=lambda r: (-r["score"], r["doc_id"]))
        assert [r["doc_id"] for r in mine] == [r["doc_id"] for r in expected]


GEO_SCHEMA = ("query_id bigint, property string, lon double, lat double, unit string, distance double, "
              "context string, max_docs int, relation string, shape_wkt string")
METRE = "http://www.opengis.net/def/uom/OGC/1.0/metre"


def test_radius_and_decay(spark):
    pts = spark.createDataFrame(
        [("p00", "p00", None, "loc", 0.0, 0.0), ("p10", "p10", None, "loc", 1.0, 0.0),
         ("p02", "p02", None, "loc", 0.0, 2.0), ("w", "w", None, "loc", -179.5, 0.0),
         ("n", "n", None, "loc", 180.0, 89.5)],
        "doc_id string, uri string, context string, property string, lon double, lat double")
    q = spark.createDataFrame([
        (1, "loc", 0.0, 0.0, METRE, 200000.0, None, 0, None, None),
        (2, "loc", 179.5, 0.0, METRE, 200000.0, None, 0, None, None),
        (3, "loc", 0.0, 89.5, METRE, 200000.0, None, 0, None, None),
    ], GEO_SCHEMA)
    hits = {(r["query_id"], r["doc_id"]): r for r in geo.decay_rank(geo.within_distance(pts, q), q).collect()}
    assert hits[(1, "p00")]["score"] == 1.0 and round(hits[(1, "p10")]["distance"], 1) == 111195.1
    assert round(hits[(1, "p10")]["score"], 6) == 0.722012 and (1, "p02") not in hits
    assert round(hits[(2, "w")]["score"], 6) == 0.722012
    assert round(hits[(3, "n")]["score"], 6) == 0.722012


def test_units(spark):
    frame = spark.createDataFrame([("x/degree", 1.0), ("x/radian", 1.0), ("x/unity", 1.0), ("x/foot", 1.0)],
                                  "unit string, d double")
    got = [r["m"] for r in frame.select(G.to_metres(F.col("d"), F.col("unit")).alias("m")).collect()]
    assert round(got[0], 2) == 111319.49 and round(got[1], 2) == 6371008.77
    assert round(got[2], 2) == round(math.pi * 6371008.7714, 2) and got[3] is None


def test_polygon_relations(spark):
    pts = spark.createDataFrame(
        [("in", "in", None, "loc", 1.0, 1.0), ("edge", "edge", None, "loc", 0.0, 1.0),
         ("out", "out", None, "loc", 5.0, 5.0)],
        "doc_id string, uri string, context string, property string, lon double, lat double")
    square = "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))"
    q = spark.createDataFrame([(i, "loc", None, None, None, None, None, 0, rel, square)
                               for i, rel in enumerate(["intersects", "disjoint", "within", "covers"])], GEO_SCHEMA)
    got = {}
    for r in geo.relation_hits(pts, q).collect():
        got.setdefault(r["query_id"], set()).add(r["doc_id"])
    assert got[0] == {"in", "edge"} and got[1] == {"out"} and got[2] == {"in"} and got[3] == {"in", "edge"}


def test_points_parse(spark):
    wkt = spark.createDataFrame([(" point(1.5 -2) ",), ("POINT (200 0)",), ("POINT (1)",), ("POLYGON ((0 0))",)],
                                "w string")
    got = [r["p"] for r in wkt.select(G.point_struct(F.col("w")).alias("p")).collect()]
    assert (got[0]["lon"], got[0]["lat"]) == (1.5, -2.0) and got[1:] == [None, None, None]


def test_simple_lower_casing(spark):
    frame = spark.createDataFrame([("ΟΔΟΣ İstanbul",)], "v string")
    assert frame.select(search.tokens(F.col("v")).alias("t")).collect()[0]["t"] == ["οδοσ", "istanbul"]


def joins(frame):
    """Joins in the plan of a query.  Spark's driver keeps the plan and every
    table it sends to all tasks, so their number decides its memory."""
    return frame._jdf.queryExecution().optimizedPlan().toString().count("Join ")


def test_clauses_of_all_kinds_share_their_joins(spark, index):
    q = queries(spark, (1, None, "", None, False, 0, [("must", "phrase", "red fox"), ("should", "prefix", "r"), ("should", "term", "fox")]))
    found = search.clause_search(index, q)
    assert set(scores(found)) == {(1, "d1")}
    assert joins(found) <= 20


def test_a_batch_stays_one_small_plan(spark, index):
    q = queries(
        spark,
        (1, None, "red", None, False, 0, None),
        (2, "d1", "fox", "name", False, 0, None),
        (3, None, "", None, False, 0, [("must", "phrase", "red fox"), ("should", "prefix", "r")]),
        (4, "d3", "", None, False, 0, [("must_not", "term", "hen"), ("must", "term", "fox")]),
    )
    found = search_plans.batch_hits(index, q)
    assert set(scores(found)) == {(1, "d1"), (1, "d2"), (2, "d1"), (3, "d1"), (4, "d3")}
    assert joins(found) <= 20


def test_subjects_are_checked_in_one_pass_over_the_hits(spark, index):
    q = queries(spark, (1, None, "", None, False, 0, None), (2, "d1", "", None, False, 0, None))
    hits = spark.range(1, 3).selectExpr("id as query_id", "explode(array('d1', 'd2')) as doc_id", "1.0D as score")
    kept = search.subject_filter(hits, index.docs, q)
    assert set(scores(kept)) == {(1, "d1"), (1, "d2"), (2, "d1")}
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1


def test_a_batch_keeps_the_postings_it_asks_for(spark, index):
    q = queries(spark, (1, None, "Red", None, True, 0, None), (2, None, "", None, False, 0, [("must", "prefix", "de")]))
    kept = search_plans.requested_index(spark, index, q)
    assert {r["token"] for r in kept.postings.select("token").collect()} == {"red", "den"}
