"""Geographic search jobs over the line set and the table of geo requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplane.functions import geo as G
from triplane.operators import geo, quads
from triplane.plans import docs as doc_plans
from triplane.plans import snapshots
from triplane.session import scratch_path
from triplane.sources.tables import read_input


# Predicates whose values are places.
PLACE_PROPERTIES = ["http://vocab.example.org/kg#location", "http://vocab.example.org/kg#entrance"]


def refresh_points(spark: SparkSession, store: str, log: DataFrame, properties: list[str]) -> None:
    """Apply a request log to the documents of a store and replace the points
    of the documents it changed; both tables are published together."""
    docs, changed = doc_plans.replay_log(spark, snapshots.latest_table(spark, store, "docs"), log)
    kept = snapshots.latest_table(spark, store, "points").join(changed, "doc_id", "left_anti")
    added = geo.document_points(docs.join(changed, "doc_id", "left_semi"), properties)
    snapshots.publish_tables(spark, store, {"docs": docs, "points": kept.unionByName(added)})


def geo_points_refresh(spark: SparkSession, folder: str, properties: list[str] = PLACE_PROPERTIES) -> DataFrame:
    """The point table of ``place_docs`` after the requests of ``place_ops``."""
    store = scratch_path(spark, "places")
    docs = read_input(spark, folder, "place_docs")
    snapshots.publish_tables(spark, store, {"docs": docs, "points": geo.document_points(docs, properties)})
    refresh_points(spark, store, read_input(spark, folder, "place_ops"), properties)
    return snapshots.latest_table(spark, store, "points")


def points(spark: SparkSession, folder: str) -> DataFrame:
    """The point table of the line set, staged once per job."""
    literals = quads.filter_literals(quads.line_set(read_input(spark, folder, "nt_lines")))
    out = scratch_path(spark, "points")
    geo.geo_points(literals).write.parquet(out)
    return spark.read.parquet(out)


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "geo_queries")


def geo_points(spark: SparkSession, folder: str) -> DataFrame:
    return points(spark, folder)


def fn_distance_units(spark: SparkSession, folder: str) -> DataFrame:
    reqs = _requests(spark, folder).filter(F.col("unit").isNotNull())
    factor = G.unit_factor(F.col("unit"))
    return reqs.select(
        "query_id",
        (F.col("distance") * factor).alias("metres"),
        F.when(factor.isNull(), F.lit(G.UNSUPPORTED_UNIT)).alias("error"))


def geo_within_distance(spark: SparkSession, folder: str) -> DataFrame:
    return geo.within_distance(points(spark, folder), _requests(spark, folder)).select(
        "query_id", "doc_id", "distance")


def geo_decay_rank(spark: SparkSession, folder: str) -> DataFrame:
    reqs = _requests(spark, folder)
    ranked = geo.decay_rank(geo.within_distance(points(spark, folder), reqs), reqs)
    return ranked.select("query_id", "rank", "doc_id", "distance", "score")


def geo_relation(spark: SparkSession, folder: str) -> DataFrame:
    return geo.relation_hits(points(spark, folder), _requests(spark, folder), strict=True)


def geo_query_batch(spark: SparkSession, folder: str) -> DataFrame:
    return geo.query_batch(points(spark, folder), _requests(spark, folder))


# Expected-result SQL (DuckDB dialect, tables as views under their names): each
# request's radius in metres, or the unsupported-unit error.
FN_DISTANCE_UNITS_SQL = """
SELECT query_id, distance * factor AS metres, CASE WHEN factor IS NULL THEN 'unsupported unit' END AS error
FROM (SELECT query_id, distance,
             CASE regexp_extract(unit, '[^/#]*$') WHEN 'metre' THEN 1.0 WHEN 'degree' THEN 111319.4908
                  WHEN 'radian' THEN 6371008.7714 WHEN 'unity' THEN pi() * 6371008.7714 END AS factor
      FROM geo_queries WHERE unit IS NOT NULL)
"""
