"""Geographic search over points taken from WKT literals.

Requests meet points in the cells of a longitude-latitude grid.  The grid has
several sizes, and each request covers a few cells of the size that fits it, also
across the antimeridian and around the poles.  Exact distance, or the exact test
against the polygon, then decides for the points in these cells alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplane.functions import geo as G
from triplane.functions.fields import document_id
from triplane.functions.terms import GEO_WKT_LITERAL
from triplane.operators import ranking

RELATIONS = ("intersects", "disjoint", "within", "covers")


def geo_points(literals: DataFrame) -> DataFrame:
    """One row per distinct (doc_id, property, lon, lat) of WKT point literals."""
    wkt = literals.filter(F.col("o_datatype") == GEO_WKT_LITERAL)
    pts = wkt.select("s", "p", "g", G.point_struct(F.col("o")).alias("pt")).filter(F.col("pt").isNotNull())
    return pts.select(
        document_id(F.col("s"), F.col("g")).alias("doc_id"), F.col("s").alias("uri"),
        F.col("g").alias("context"), F.col("p").alias("property"),
        F.col("pt.lon").alias("lon"), F.col("pt.lat").alias("lat"),
    ).distinct()


def document_points(docs: DataFrame, properties: list[str]) -> DataFrame:
    """The distinct points that documents hold under the given predicates."""
    values = docs.select("doc_id", "uri", "context", F.explode("props").alias("property", "values"))
    values = values.filter(F.col("property").isin(properties)).withColumn("value", F.explode("values"))
    # Adding zero makes a negative zero the same number as zero.
    return values.withColumn("pt", G.point_struct(F.col("value"))).filter(F.col("pt").isNotNull()).select(
        "doc_id", "uri", "context", "property", (F.col("pt.lon") + 0.0).alias("lon"),
        (F.col("pt.lat") + 0.0).alias("lat")).distinct()


def radius_requests(queries: DataFrame) -> DataFrame:
    """Radius requests with their radius in metres and their error, if any."""
    radius = queries.filter(F.col("relation").isNull())
    factor = G.unit_factor(F.col("unit"))
    error = (F.when(factor.isNull(), F.lit(G.UNSUPPORTED_UNIT))
             .when(F.col("distance") < 0, F.lit("negative distance")))
    return radius.select("*", factor.alias("factor"), (F.col("distance") * factor).alias("radius_m"),
                         error.alias("error"))


def in_cells(points: DataFrame, requests: DataFrame, box: Column) -> DataFrame:
    """Points joined with the requests whose ``box`` shares a cell with them.
    The request's columns must be named apart from those of the points."""
    extent = F.greatest(F.col("box.north") - F.col("box.south"), F.col("extent"))
    sized = requests.withColumn("box", box).withColumn("size", G.fitting_size(extent))
    covered = sized.select("*", F.explode(G.box_cells(F.col("size"), F.col("box"))).alias("cell")).drop("box", "extent")
    # A point is placed in the grids that requests for its property use.
    used = sized.select("wanted", F.col("size").alias("grid")).distinct()
    placed = points.join(used, points["property"] == used["wanted"]).drop("wanted").withColumn(
        "at", G.cell(F.col("grid"), F.col("lon"), F.col("lat")))
    pairs = placed.join(covered, (F.col("property") == F.col("wanted")) & (F.col("at") == F.col("cell")))
    return pairs.filter("within_context is null or context = within_context")


def within_distance(points: DataFrame, queries: DataFrame) -> DataFrame:
    """(query_id, doc_id, distance_m, distance) for documents whose nearest
    point of the request's property lies within its radius (boundary
    included), honouring the request's graph restriction."""
    asked = radius_requests(queries).filter(
        F.col("error").isNull() & F.col("radius_m").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull())
    asked = asked.select("query_id", F.col("property").alias("wanted"), F.col("lon").alias("lon0"), F.col("lat").alias("lat0"),
                         "radius_m", "factor", F.col("context").alias("within_context"), F.lit(0.0).alias("extent"))
    pairs = in_cells(points, asked, G.circle_box(F.col("lon0"), F.col("lat0"), F.col("radius_m")))
    dist = G.haversine_m(F.col("lon0"), F.col("lat0"), F.col("lon"), F.col("lat"))
    near = pairs.select("query_id", "doc_id", "radius_m", "factor", dist.alias("d")).filter("d <= radius_m")
    return near.groupBy("query_id", "doc_id").agg(
        F.min("d").alias("distance_m"), F.first("radius_m").alias("radius_m"), F.first("factor").alias("factor")).select(
        "query_id", "doc_id", "distance_m", "radius_m", (F.col("distance_m") / F.col("factor")).alias("distance"))


def decay_score(distance_m, radius_m):
    return F.when(radius_m == 0, F.lit(1.0)).otherwise(
        F.greatest(F.lit(0.0), 1 - 0.5 * distance_m / radius_m))


def decay_rank(hits: DataFrame, queries: DataFrame) -> DataFrame:
    """Rank radius hits by linear decay (1 at the centre, 0.5 at the radius),
    then doc_id; keep ranks up to max_docs when it is positive."""
    scored = hits.withColumn("score", decay_score(F.col("distance_m"), F.col("radius_m")))
    caps = queries.select("query_id", "max_docs")
    order = [F.desc(ranking.round_significant(F.col("score"))), F.col("doc_id")]
    return ranking.top_k(scored.join(caps, "query_id"), "query_id", order, F.col("max_docs"))


def shape_requests(queries: DataFrame) -> DataFrame:
    shapes = queries.filter(F.col("relation").isNotNull())
    error = (F.when(~F.col("relation").isin(*RELATIONS), F.lit("unknown relation"))
             .when(G.polygon_edges(F.col("shape_wkt")).isNull(), F.lit("invalid shape")))
    return shapes.select("*", error.alias("error"))


def relation_hits(points: DataFrame, queries: DataFrame, strict: bool = False) -> DataFrame:
    """(query_id, doc_id) of documents satisfying each shape request.  Failed
    requests have no hits; with ``strict`` they fail the job."""
    asked = shape_requests(queries)
    if strict:
        asked = asked.withColumn("error", F.when(F.col("error").isNotNull(), F.raise_error(F.concat(
            F.lit("request "), F.col("query_id").cast("string"), F.lit(": "), "error"))))
    asked = asked.filter("error is null").select(
        "query_id", "relation", F.col("property").alias("wanted"), F.col("context").alias("within_context"),
        G.polygon_edges(F.col("shape_wkt")).alias("edges"))
    box = G.edges_box(F.col("edges"))
    pairs = in_cells(points, asked.withColumn("extent", box["east"] - box["west"]), box)
    x, y = F.col("lon"), F.col("lat")
    tested = pairs.select("query_id", "relation", "doc_id", "property", G.inside_edges(F.col("edges"), x, y).alias("inside"),
                          G.on_edges(F.col("edges"), x, y).alias("on"))
    touched = tested.filter("inside or on").groupBy("query_id", "relation", "doc_id", "property").agg(
        F.count_if("inside").alias("inside"), F.count("*").alias("covered"))
    # Points elsewhere lie outside, so their number is enough.
    whole = touched.filter("relation in ('within', 'covers')").join(
        points.groupBy("doc_id", "property").agg(F.count("*").alias("points")), ["doc_id", "property"])
    whole = whole.filter((F.col("relation") == "within") & (F.col("inside") == F.col("points"))
                         | (F.col("relation") == "covers") & (F.col("covered") == F.col("points")))
    apart = asked.filter("relation = 'disjoint'").join(
        points.select("doc_id", "context", "property").distinct(), F.col("property") == F.col("wanted"))
    apart = apart.filter("within_context is null or context = within_context").select("query_id", "doc_id").join(
        touched, ["query_id", "doc_id"], "left_anti")
    return touched.filter("relation = 'intersects'").select("query_id", "doc_id").unionByName(
        whole.select("query_id", "doc_id")).unionByName(apart)


def query_batch(points: DataFrame, queries: DataFrame) -> DataFrame:
    """Every request ranked and capped; failed requests give one error row."""
    radius = decay_rank(within_distance(points, queries), queries).select(
        "query_id", "rank", "doc_id", "distance", "score", F.lit(None).cast("string").alias("error"))
    shapes = relation_hits(points, queries)
    caps = queries.select("query_id", "max_docs")
    shape_ranked = ranking.top_k(shapes.join(caps, "query_id"), "query_id", [F.col("doc_id")], F.col("max_docs"))
    shape_rows = shape_ranked.select(
        "query_id", "rank", "doc_id", F.lit(None).cast("double").alias("distance"),
        F.lit(None).cast("double").alias("score"), F.lit(None).cast("string").alias("error"))
    failed_radius = radius_requests(queries).filter(F.col("error").isNotNull()).select("query_id", "error")
    failed_shape = shape_requests(queries).filter(F.col("error").isNotNull()).select("query_id", "error")
    failures = failed_radius.unionByName(failed_shape).select(
        "query_id", F.lit(0).alias("rank"), F.lit(None).cast("string").alias("doc_id"),
        F.lit(None).cast("double").alias("distance"), F.lit(None).cast("double").alias("score"), "error")
    return radius.unionByName(shape_rows).unionByName(failures)
