"""Cardinality statistics of a load, and adding them to stored counters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplane.operators.quads import OBJECT_COLUMNS

COUNTER_COLUMNS = ["kind", "id1", "id2", "n"]
COUNTER_KEY = ["kind", "id1", "id2"]


def card_context(quads: DataFrame) -> DataFrame:
    """Statements per graph; g null is the default graph."""
    return quads.groupBy("g").agg(F.count("*").alias("n"))


def card_predicate(quads: DataFrame) -> DataFrame:
    """Statements per predicate across graphs."""
    return quads.groupBy("p").agg(F.count("*").alias("n"))


def card_predicate_object(quads: DataFrame) -> DataFrame:
    """Statements per predicate and object term across graphs."""
    return quads.groupBy("p", *OBJECT_COLUMNS).agg(F.count("*").alias("n"))


def cardinalities(encoded: DataFrame) -> DataFrame:
    """Per-graph (C), per-predicate (P) and per-predicate-object (PO) counts
    of encoded quads in one aggregation and one shuffle.

    Grouping sets expand each quad into its three keys before the partial
    aggregate, so a common predicate collapses map-side.  ``grouping_id``
    tells the default graph's null key apart from a rolled-up column.
    """
    grouped = encoded.groupingSets(
        [["g_id"], ["p_id"], ["p_id", "o_id"]], "g_id", "p_id", "o_id"
    ).agg(F.count("*").alias("n"), F.grouping_id().alias("_gid"))
    # grouping_id bits, high to low: g_id, p_id, o_id (1 = rolled up).
    kind = (F.when(F.col("_gid") == 3, F.lit("C"))
            .when(F.col("_gid") == 5, F.lit("P"))
            .otherwise(F.lit("PO")))
    return grouped.select(
        kind.alias("kind"),
        F.when(F.col("_gid") == 3, F.col("g_id")).otherwise(F.col("p_id")).alias("id1"),
        F.when(F.col("_gid") == 4, F.col("o_id")).alias("id2"),
        F.col("n"),
    )


def cardinalities_increment(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Stored counters plus a load's counts, per (kind, id1, id2), null-safe.

    The union is aggregated with a map-side partial sum, so untouched stored
    keys pass through and each key is shuffled once.
    """
    both = stored.select(*COUNTER_COLUMNS).unionByName(delta.select(*COUNTER_COLUMNS))
    return both.groupBy(*COUNTER_KEY).agg(F.sum("n").cast("bigint").alias("n"))


def distinct_per_predicate(quads: DataFrame) -> DataFrame:
    """Per predicate: distinct quads, distinct subjects and distinct object
    terms.

    The counts are exact, which meets any error bound a planner sets; each
    distinct count is a two-level aggregate keyed by (p, value), so a hot
    predicate is spread by its values rather than sent to one task.
    """
    obj = F.struct(*[F.col(c) for c in OBJECT_COLUMNS])
    return quads.groupBy("p").agg(
        F.count("*").alias("n"),
        F.count_distinct("s").alias("subjects"),
        F.count_distinct(obj).alias("objects"),
    )
