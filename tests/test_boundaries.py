"""Inputs at the edges of what the readers, globs, radii and searches accept."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import lines_frame
from triplane.functions import geo as geo_functions
from triplane.operators import geo, quads
from triplane.sources import lines, routing

OGC = "http://www.opengis.net/def/uom/OGC/1.0/"


@pytest.mark.parametrize("pattern, expected", [
    ("{/l/x,/l/y}/*.nt", {"/l/x/a.nt", "/l/y/b.nt"}), ("*/l.nt", {"d/l.nt"}), ("?/l.nt", {"d/l.nt"}),
    ("/l/{x,y}/*.nt", {"/l/x/a.nt", "/l/y/b.nt"}), ("/l/x/a.nt", {"/l/x/a.nt"})])
def test_globs_may_start_with_a_wildcard(spark, pattern, expected):
    listing = spark.createDataFrame([(p, False) for p in ("/l/x/a.nt", "/l/y/b.nt", "d/l.nt", "/l/z/c.nq")],
                                    "path string, is_dir boolean")
    found = routing.match_globs(spark.createDataFrame([(pattern,)], "pattern string"), listing)
    assert {r["path"] for r in found.collect()} == expected


def test_only_whole_unit_names_count(spark):
    units = {"metre": 1.0, "degree": 111_319.4908, "kilometre": None, "centimetre": None, "metres": None}
    rows = spark.createDataFrame([(OGC + u,) for u in units], "unit string")
    found = {r["unit"]: r["f"] for r in rows.select("unit", geo_functions.unit_factor(F.col("unit")).alias("f")).collect()}
    assert found == {OGC + u: f for u, f in units.items()}


def test_points_exactly_on_the_radius_are_hits(spark):
    radius = geo_functions.EARTH_RADIUS_M
    centres = [(k, 10.0, -80.0 + k * 0.37) for k in range(400)]
    points = spark.createDataFrame([(f"d{k}", None, "p", lon, float(math.floor(lat))) for k, lon, lat in centres],
                                   "doc_id string, context string, property string, lon double, lat double")
    exact = spark.createDataFrame([(k, lon, lat, float(math.floor(lat))) for k, lon, lat in centres],
                                  "query_id long, lon double, lat double, to double")
    requests = exact.select("query_id", F.lit("p").alias("property"), "lon", "lat", F.lit(OGC + "metre").alias("unit"),
                            geo_functions.haversine_m(F.col("lon"), F.col("lat"), F.col("lon"), F.col("to")).alias(
                                "distance"), F.lit(None).cast("string").alias("context"), F.lit(None).cast("string")
                            .alias("relation"))
    hits = {(r["query_id"], r["doc_id"]) for r in geo.within_distance(points, requests).collect()}
    assert radius > 0 and {(k, f"d{k}") for k, *_ in centres} <= hits


def test_escapes(spark):
    def values(text):
        rows = lines.read_nquads(lines_frame(spark, f'<http://a/s> <http://a/p> "{text}" .'), strict=False).collect()
        return [r["o"] for r in rows]

    assert values(r"a\uD83D\uDE00b") == ["a😀b"] and values(r"\U0001F600") == ["😀"]
    assert values(r"\U0000FEFFx") == ["\ufeffx"] and values(r"\uFEFF") == ["\ufeff"]
    assert values(r"\U00110000") == values(r"\uD83D") == values(r"\uDE00\uD83D") == values(r"\U0000D800") == []
    bad = lines.find_bad_files(lines_frame(spark, r'<http://a/s> <http://a/p> "\U00110000" .'))
    assert [r["line_no"] for r in bad.collect()] == [1]


def test_statements_are_not_shuffled_by_path(spark):
    text = "\n".join(f"<http://a/{k}> <http://a/p> <http://a/o> ." for k in range(50))
    rows = lines.line_statements(lines_frame(spark, text), strict=False)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning(path" not in plan


def test_a_list_led_by_a_tab_keeps_all(spark):
    rows = spark.createDataFrame([(1, ["\t", "x"]), (2, ["x"]), (3, [" x"])], "run_id long, properties array<string>")
    kept = rows.filter(quads.keeps_all_column(F.col("properties"))).collect()
    assert [r["run_id"] for r in kept] == [1]
