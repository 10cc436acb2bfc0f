"""Splittable readers for N-Triples and N-Quads statement lines.

Input is a DataFrame of ``(path, line_no, value)`` text lines -- the shape
``spark.read.text`` plus ``_metadata.file_path`` gives for landed files.  Each
line is parsed on its own, so any split of a file parses the same way; blank
nodes are scoped to their file by a hash of its path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from triplane.functions.terms import BLANK_OR_COMMENT, STATEMENT_PARTS, parse_statement, statement_parts
from triplane.session import scratch_path
from triplane.sources.routing import has_format

QUAD_COLUMNS = ["s", "p", "o", "o_kind", "o_datatype", "o_lang", "g"]


class UnparseableFileError(ValueError):
    """A strict read met a file with a line that does not parse."""

    def __init__(self, path: str, line_no: int | None):
        self.path = path
        self.line_no = line_no
        where = f" (first bad line {line_no})" if line_no is not None else ""
        super().__init__(f"cannot parse RDF file {path}{where}")


def read_text_lines(spark, paths: list[str] | str) -> DataFrame:
    """Landed line files as ``(path, line_no, value)``.

    ``spark.read.text`` splits plain files across tasks (``.gz`` files are
    read whole).  Line numbers are rebuilt without moving the lines: each
    split counts its rows, a small per-split table turns the counts into
    offsets, and a row's number is its split's offset plus its position in
    the split.
    """
    raw = (spark.read.text(paths, lineSep="\n")
           .select(F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_block_start").alias("_start"),
                   F.monotonically_increasing_id().alias("_rid"),
                   F.col("value")))
    splits = raw.groupBy("path", "_start").agg(F.min("_rid").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("path", "_start", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (raw.join(offsets, ["path", "_start"])
            .select("path", (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).alias("line_no"), "value"))


def statement_lines(lines: DataFrame, formats: tuple[str, ...]) -> DataFrame:
    """Lines of files routed to one of ``formats``, without blank and comment lines."""
    return lines.filter(has_format(F.col("path"), formats)).filter(~F.col("value").rlike(BLANK_OR_COMMENT))


def parse_lines(lines: DataFrame, formats: tuple[str, ...] = ("ntriples", "nquads"),
                scope_bnodes: bool = True) -> DataFrame:
    """Every statement line of the given formats, parsed: ``path, line_no, ok``
    and the quad columns (null when ``ok`` is false)."""
    stmts = statement_lines(lines, formats).select(
        "path", "line_no", statement_parts(F.col("value")).alias("_parts"))
    row = parse_statement(F.col("_parts"), F.col("path"), has_format(F.col("path"), ("nquads",)), scope_bnodes)
    # The row is built in a generated-code projection; ``inline`` then
    # flattens it, and filters on its fields cannot be pushed beneath it
    # (which would re-run the regular expression).
    rows = stmts.select("path", "line_no", row.alias("_row"))
    return rows.select("path", "line_no", F.inline(F.array("_row")))


def bad_files(parsed: DataFrame) -> DataFrame:
    """Files with at least one unparseable line, with the first such line,
    from lines already parsed by :func:`parse_lines`."""
    return (parsed.filter(~F.col("ok"))
            .groupBy("path").agg(F.min("line_no").alias("line_no")))


def find_bad_files(lines: DataFrame, formats: tuple[str, ...] = ("ntriples", "nquads")) -> DataFrame:
    """Files with at least one unparseable line, with the first such line,
    straight from raw lines: only the statement pattern is matched, no rows
    are built, so this costs a fraction of a full parse."""
    stmts = statement_lines(lines, formats)
    parses = F.size(statement_parts(F.col("value"))) == STATEMENT_PARTS
    return (stmts.filter(~parses)
            .groupBy("path").agg(F.min("line_no").alias("line_no")))


def raise_first_bad(bad: DataFrame) -> None:
    """Fail naming the first bad file (by path), if there is one."""
    first = bad.orderBy("path").limit(1).collect()
    if first:
        raise UnparseableFileError(first[0]["path"], first[0]["line_no"])


def good_statements(parsed: DataFrame, bad: DataFrame, strict: bool) -> DataFrame:
    """Parsed statements of files without bad lines.

    With ``strict`` a bad file raises ``UnparseableFileError``; otherwise the
    whole file is left out.  The bad-file table has one row per bad file; it
    is written first, so the planner knows its size and need not shuffle the
    statements by path.
    """
    if strict:
        raise_first_bad(bad)
        return parsed.filter(F.col("ok")).drop("ok")
    path = scratch_path(bad.sparkSession, "bad-files")
    bad.select("path").write.parquet(path)
    bad = bad.sparkSession.read.schema("path string").parquet(path)
    return parsed.filter(F.col("ok")).join(bad, "path", "left_anti").drop("ok")


def read_statement_lines(lines: DataFrame, fmt: str, strict: bool = True,
                         scope_bnodes: bool = True) -> DataFrame:
    """One row per (path, line_no) statement line of files routed as ``fmt``.

    Rows repeated with the same (path, line_no) are copies of one line and
    count once.
    """
    unique = lines.dropDuplicates(["path", "line_no"])
    parsed = parse_lines(unique, (fmt,), scope_bnodes)
    bad = find_bad_files(lines, (fmt,))
    return good_statements(parsed, bad, strict).select("path", "line_no", *QUAD_COLUMNS)


def read_ntriples(lines: DataFrame, strict: bool = True, scope_bnodes: bool = True) -> DataFrame:
    """Parse N-Triples lines into quad rows with a null graph."""
    return read_statement_lines(lines, "ntriples", strict, scope_bnodes)


def read_nquads(lines: DataFrame, strict: bool = True, scope_bnodes: bool = True) -> DataFrame:
    """Parse N-Quads lines, with their optional graph term, into quad rows."""
    return read_statement_lines(lines, "nquads", strict, scope_bnodes)


def line_statements(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Quad rows of every statement line of every line file (both formats),
    one row per line occurrence: the bag the line set is taken from."""
    return good_statements(parse_lines(lines), find_bad_files(lines), strict)
