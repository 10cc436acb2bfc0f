"""Term keys: the term dictionary, and encoding and decoding quads.

A term's key is the MD5 digest of its N-Triples form, so encoding needs no
join with the dictionary: every task computes keys on its own.  The
dictionary exists for decoding and is checked for collisions as it is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplane.functions.terms import object_term, resource_term, term_id

ENCODED_COLUMNS = ["s_id", "p_id", "o_id", "g_id"]


def quad_terms(quads: DataFrame) -> DataFrame:
    """N-Triples forms of the four terms of each quad (g null for the default graph)."""
    return quads.select(
        resource_term(F.col("s")).alias("s_term"),
        resource_term(F.col("p")).alias("p_term"),
        object_term(F.col("o"), F.col("o_kind"), F.col("o_datatype"), F.col("o_lang")).alias("o_term"),
        F.when(F.col("g").isNotNull(), resource_term(F.col("g"))).alias("g_term"),
    )


def terms_by_id(terms: DataFrame) -> DataFrame:
    """The distinct ``term`` of each key ``id`` (16 bytes), grouped with a
    map-side partial step.  A key reached by two different terms fails the job."""
    by_id = terms.groupBy(term_id(F.col("term")).alias("id")).agg(
        F.min("term").alias("_lo"), F.max("term").alias("_hi"))
    checked = F.when(
        F.col("_lo") != F.col("_hi"),
        F.raise_error(F.concat(F.lit("term key collision: "), F.col("_lo"), F.lit(" / "), F.col("_hi"))),
    ).otherwise(F.col("_lo"))
    return by_id.select("id", checked.cast("string").alias("term"))


def term_dictionary(quads: DataFrame) -> DataFrame:
    """One row per distinct term of some quads: ``id`` and ``term``."""
    return terms_by_id(quad_terms(quads).select(
        F.explode(F.array("s_term", "p_term", "o_term", "g_term")).alias("term")).filter(F.col("term").isNotNull()))


def encode_quads(quads: DataFrame) -> DataFrame:
    """Each distinct quad as four term keys; ``g_id`` is null for the default graph."""
    terms = quad_terms(quads)
    return terms.select(
        term_id(F.col("s_term")).alias("s_id"),
        term_id(F.col("p_term")).alias("p_id"),
        term_id(F.col("o_term")).alias("o_id"),
        term_id(F.col("g_term")).alias("g_id"),
    )


def decode_quads(encoded: DataFrame, terms: DataFrame) -> DataFrame:
    """Encoded rows back to N-Triples terms through the dictionary.

    Subject and object keys are spread evenly, so they join by shuffle.
    Predicates and graphs are few; their dictionary slices are broadcast
    when a count proves them small, which also keeps a hot predicate from
    landing on one task.  A key missing from the dictionary fails the job.
    Other columns stay, in front.
    """
    t = terms.select(F.col("id"), F.col("term"))

    def lookup(frame: DataFrame, col: str, out: str, small: bool) -> DataFrame:
        side = t.withColumnRenamed("id", f"_{col}").withColumnRenamed("term", out)
        if small:
            keys = frame.select(F.col(col).alias(f"_{col}")).filter(F.col(f"_{col}").isNotNull()).distinct()
            side = (side.join(keys, f"_{col}", "left_semi"))
        joined = frame.join(side, frame[col] == side[f"_{col}"], "left").drop(f"_{col}")
        missing = frame[col].isNotNull() & F.col(out).isNull()
        return joined.withColumn(out, F.when(missing, F.raise_error(
            F.concat(F.lit(f"{col} missing from the term table: "), F.hex(F.col(col))))).otherwise(F.col(out)))

    out = lookup(encoded, "p_id", "p", True)
    out = lookup(out, "g_id", "g", True)
    out = lookup(out, "s_id", "s", False)
    out = lookup(out, "o_id", "o", False)
    others = [c for c in encoded.columns if c not in ENCODED_COLUMNS]
    return out.select(*others, *[F.col(c).cast("string") for c in ("s", "p", "o", "g")])
