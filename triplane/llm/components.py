"""Connected components of a link table, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplane.llm.common import Staging


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame, staging: Staging | None = None) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of all nodes that appear
    in ``links`` (``a``, ``b``) with another node.

    Nodes hand their smallest neighbour to their larger neighbours, then to
    their smaller ones, until every component is a star around its smallest
    node.  This takes a number of steps in the order of the logarithm of the
    longest path.  Each step is written to the shared folder, and the one
    before it removed.
    """
    staging = staging or Staging(links.sparkSession)
    edges = staging.write(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a != b").distinct(), "links")
    state = _state(edges)
    while state[0]:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        least = least.select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        previous, edges = edges, staging.write(small.select("e.*").filter("a != b").distinct(), "links")
        staging.drop(previous)
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
