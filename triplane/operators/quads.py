"""The quad set of a load and the filters that run over it.

A load is a set: repeated statements collapse to one distinct quad, compared
null-safe on all seven columns (Spark's grouping treats nulls as equal).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplane.functions.fields import document_id
from triplane.sources.lines import QUAD_COLUMNS, line_statements, parse_lines

OBJECT_COLUMNS = ["o", "o_kind", "o_datatype", "o_lang"]

# More allow-list items than this are matched by a join instead of IN.
_INLINE_LIST_LIMIT = 1000


def line_set(lines: DataFrame) -> DataFrame:
    """Distinct quads of every readable line file (bad files left out)."""
    return line_statements(lines, strict=False).select(*QUAD_COLUMNS).distinct()


def distinct_quads(lines: DataFrame) -> DataFrame:
    """One row per distinct quad with the number of statement lines stating it.

    Repeated copies of a (path, line_no) row count once: the partial
    aggregate on (quad, path, line_no) removes them before the shuffle on
    the quad, so a popular statement never sends its copies to one task.
    """
    stmts = line_statements(lines, strict=False)
    per_line = stmts.select(*QUAD_COLUMNS, "path", "line_no").distinct()
    return per_line.groupBy(*QUAD_COLUMNS).agg(F.count("*").alias("occurrences"))


def statement_occurrences(lines: DataFrame) -> DataFrame:
    """Each statement line once: quad columns of distinct (path, line_no)."""
    stmts = line_statements(lines.dropDuplicates(["path", "line_no"]), strict=False)
    return stmts.select(*QUAD_COLUMNS)


def filter_literals(quads: DataFrame) -> DataFrame:
    """Quads whose object is a literal, of any datatype or language."""
    return quads.filter(F.col("o_kind") == "literal")


def filter_named_graphs(quads: DataFrame) -> DataFrame:
    """Quads in a named graph (IRI or blank node); the default graph is dropped."""
    return quads.filter(F.col("g").isNotNull())


def keeps_all(properties: list[str] | None) -> bool:
    """An absent or empty allow-list, or one whose first item is blank, keeps all."""
    return not properties or properties[0] is None or not str(properties[0]).strip()


def filter_properties(quads: DataFrame, properties: list[str] | None) -> DataFrame:
    """Quads whose predicate equals an allow-list item exactly."""
    if keeps_all(properties):
        return quads
    items = sorted({p for p in properties if p is not None})
    if len(items) <= _INLINE_LIST_LIMIT:
        return quads.filter(F.col("p").isin(items))
    allowed = quads.sparkSession.createDataFrame([(p,) for p in items], "p string")
    return quads.join(allowed, "p", "left_semi")


def keeps_all_column(properties: Column) -> Column:
    """Column form of :func:`keeps_all` for allow-lists stored in a table."""
    first = F.get(properties, F.lit(0))
    return properties.isNull() | (F.size(properties) == 0) | first.isNull() | ~first.rlike(r"(?U)\S")


def filter_properties_per_run(quads: DataFrame, runs: DataFrame) -> DataFrame:
    """(run_id, quad) for each run's allow-list, as one equi-join.

    A keep-all run joins every quad through a reserved key; a run with a list
    joins on the predicate.  Each quad offers both keys, so no pair of rows
    is formed that is not in the result.
    """
    all_flag = keeps_all_column(F.col("properties"))
    keyed_runs = runs.select(
        "run_id",
        F.when(all_flag, F.array(F.lit("")))
        .otherwise(F.array_distinct(F.filter(F.col("properties"), lambda x: x.isNotNull())))
        .alias("_keys"),
        all_flag.alias("_all"),
    ).select("run_id", F.explode("_keys").alias("_key"), "_all")
    keyed_quads = quads.select(
        "*",
        F.explode(F.array(
            F.struct(F.col("p").alias("_key"), F.lit(False).alias("_all")),
            F.struct(F.lit("").alias("_key"), F.lit(True).alias("_all")),
        )).alias("_k"),
    ).select(*quads.columns, "_k._key", "_k._all")
    # The runs side is small and the reserved key is hot, so the runs are
    # broadcast (after a count proves them small) and quads never shuffle.
    joined = keyed_quads.join((keyed_runs), ["_key", "_all"])
    return joined.select("run_id", *quads.columns)


def key_by_subject(literals: DataFrame) -> DataFrame:
    """Each literal quad keyed by its subject string, without grouping."""
    return literals.select(
        F.col("s").alias("uri"), F.col("p").alias("property"),
        F.col("o").alias("value"), F.col("g").alias("context"))


def statement_documents(literals: DataFrame) -> DataFrame:
    """One single-field document per literal quad, keyed by subject and graph."""
    return literals.select(
        document_id(F.col("s"), F.col("g")).alias("doc_id"),
        F.col("s").alias("uri"), F.col("g").alias("context"),
        F.col("p").alias("property"), F.col("o").alias("value"))


__all__ = [
    "QUAD_COLUMNS", "OBJECT_COLUMNS", "line_set", "distinct_quads", "statement_occurrences",
    "filter_literals", "filter_named_graphs", "filter_properties", "filter_properties_per_run",
    "key_by_subject", "statement_documents", "keeps_all", "parse_lines",
]
