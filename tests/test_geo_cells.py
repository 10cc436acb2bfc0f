"""Geographic requests on dense made-up points, against all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from triplane.functions import geo as G
from triplane.operators import geo

POINTS = "doc_id string, uri string, context string, property string, lon double, lat double"
REQUESTS = ("query_id bigint, property string, lon double, lat double, unit string, distance double, "
            "context string, max_docs int, relation string, shape_wkt string")
METRE = "http://www.opengis.net/def/uom/OGC/1.0/metre"


@pytest.fixture(scope="module")
def places():
    """Points around the antimeridian, both poles, a city and everywhere."""
    draw = random.Random(3)
    found = [(draw.uniform(-180, 180), 89.9 + 0.1 * draw.random()) for _ in range(150)]
    found += [(draw.uniform(-180, 180), -88 - 2 * draw.random()) for _ in range(150)]
    found += [((179.9 + draw.random() * 0.2 + 180) % 360 - 180, draw.uniform(-0.2, 0.2)) for _ in range(300)]
    found += [(draw.gauss(13.4, 0.1), draw.gauss(52.5, 0.1)) for _ in range(500)]
    found += [(draw.uniform(-180, 180), draw.uniform(-90, 90)) for _ in range(300)]
    found += [(180.0, 0.0), (-180.0, 0.0), (0.0, 90.0), (77.0, 90.0), (0.0, -90.0), (13.4, 52.5), (13.4, 52.5)]
    return [(f"d{k // 2}", f"d{k // 2}", "g" if k // 2 % 2 else None, "p" if k % 3 else "q", *xy) for k, xy in enumerate(found)]


def metres(lon1, lat1, lon2, lat2):
    a, b, c, d = map(math.radians, (lon1, lat1, lon2, lat2))
    h = math.sin((d - b) / 2) ** 2 + math.cos(b) * math.cos(d) * math.sin((c - a) / 2) ** 2
    return 2 * 6_371_008.7714 * math.asin(min(1.0, math.sqrt(h)))


def test_radius_requests_equal_all_pairs(spark, places):
    centres = [(180.0, 0.0), (-179.95, 0.1), (12.0, 90.0), (-50.0, 89.95), (100.0, -89.0), (13.4, 52.5), (0.0, 0.0)]
    radii = [0.0, 300.0, 5_000.0, 40_000.0, 900_000.0, 9_000_000.0, 20_100_000.0]
    asked = [(n, "p" if n % 4 else "q", *centre, METRE, radius, "g" if n % 5 == 0 else None, 0, None, None)
             for n, (centre, radius) in enumerate((c, r) for c in centres for r in radii)]
    want = {}
    for n, prop, lon, lat, _, radius, context, *_ in asked:
        for doc, _, own, p, x, y in places:
            if p == prop and (context is None or own == context) and (d := metres(lon, lat, x, y)) <= radius:
                want[n, doc] = min(d, want.get((n, doc), d))
    points, requests = spark.createDataFrame(places, POINTS), spark.createDataFrame(asked, REQUESTS)
    got = {(r["query_id"], r["doc_id"]): r["distance_m"] for r in geo.within_distance(points, requests).collect()}
    assert len(want) > 2_000 and got.keys() == want.keys()
    assert all(abs(got[k] - d) < 1e-3 for k, d in want.items())


def test_few_points_are_compared(spark, places):
    """A small circle meets the points of its own cells only."""
    points = spark.createDataFrame(places, POINTS).withColumn("property", F.lit("p"))
    for lon, lat in ((13.4, 52.5), (180.0, 0.0), (0.0, 90.0)):
        asked = spark.createDataFrame([(1, "p", lon, lat, 500.0, None, 0.0)],
                                      "query_id int, wanted string, lon0 double, lat0 double, radius_m double, "
                                      "within_context string, extent double")
        met = geo.in_cells(points, asked, G.circle_box(F.col("lon0"), F.col("lat0"), F.col("radius_m"))).count()
        band = sum(math.floor(y) == min(89, math.floor(lat)) for *_, y in places)
        assert met < band / 5


SHAPES = {
    "lake with an island": "POLYGON ((13 52, 14 52, 14 53, 13 53, 13 52), (13.3 52.4, 13.5 52.4, 13.5 52.6, 13.3 52.6, 13.3 52.4))",
    "triangle": "polygon((-170 -80, 170 -80, 0 89.95, -170 -80))",
    "point on an edge": "POLYGON ((13.4 52.5, 20 52.5, 20 60, 13.4 60, 13.4 52.5))",
}


def edges_of(wkt):
    rings = [[tuple(map(float, c.split())) for c in ring.split(",")] for ring in
             wkt[wkt.index("((") + 2:-2].replace("), (", "|").split("|")]
    return [(a, b) for ring in rings for a, b in zip(ring, ring[1:])]


def test_shape_requests_equal_ray_casting(spark, places):
    asked, want = [], set()
    for shape in SHAPES.values():
        edges = edges_of(shape)

        def place(x, y):
            for (ax, ay), (bx, by) in edges:
                if (abs((bx - ax) * (y - ay) - (by - ay) * (x - ax)) <= 1e-12 and min(ax, bx) <= x <= max(ax, bx)
                        and min(ay, by) <= y <= max(ay, by)):
                    return "on"
            return "in" if sum((ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax
                               for (ax, ay), (bx, by) in edges) % 2 else "out"

        for relation in geo.RELATIONS:
            for context in (None, "g"):
                n = len(asked)
                asked.append((n, "p", None, None, None, None, context, 0, relation, shape))
                found = {}
                for doc, _, own, p, x, y in places:
                    if p == "p" and (context is None or own == context):
                        found.setdefault(doc, []).append(place(x, y))
                want |= {(n, doc) for doc, at in found.items() if {
                    "intersects": set(at) != {"out"}, "disjoint": set(at) == {"out"}, "within": set(at) == {"in"},
                    "covers": "out" not in at}[relation]}
    points, requests = spark.createDataFrame(places, POINTS), spark.createDataFrame(asked, REQUESTS)
    got = [tuple(r) for r in geo.relation_hits(points, requests).collect()]
    assert set(got) == want and len(got) == len(want)


def test_an_unknown_relation_fails(spark, places):
    points = spark.createDataFrame(places[:5], POINTS)
    asked = spark.createDataFrame([(7, "p", None, None, None, None, None, 0, "near", SHAPES["triangle"])], REQUESTS)
    assert geo.relation_hits(points, asked).count() == 0
    with pytest.raises(Exception, match="request 7: unknown relation"):
        geo.relation_hits(points, asked, strict=True).collect()
