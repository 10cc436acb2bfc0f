"""Routing landing entries to readers, and matching source globs to entries.

A file's format is a pure function of its path, so line files are routed
with a column expression on their own ``path`` column and need no join with
the landing listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_FORMATS = ("ntriples", "nquads")
FILE_FORMATS = ("turtle", "n3")

# File extensions (compared without case) and the RDF format each names.
_EXTENSIONS = {"nt": "ntriples", "nq": "nquads", "ttl": "turtle", "n3": "n3"}


def _file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"[^/]*$", 0)


def is_compressed(path: Column) -> Column:
    """True when the path ends in '.gz' (any case)."""
    return F.lower(path).endswith(".gz")


def route_format(path: Column, is_dir: Column | None = None) -> Column:
    """RDF format of a landing entry: ntriples, nquads, turtle, n3, unknown or directory."""
    name = _file_name(path)
    base = F.when(is_compressed(name), F.substring(name, F.lit(1), F.length(name) - 3)).otherwise(name)
    ext = F.lower(F.regexp_extract(base, r"\.([^.]*)$", 1))
    fmt = F.lit("unknown")
    for extension, name_ in reversed(list(_EXTENSIONS.items())):
        fmt = F.when(ext == extension, F.lit(name_)).otherwise(fmt)
    if is_dir is not None:
        fmt = F.when(is_dir, F.lit("directory")).otherwise(fmt)
    return fmt


def has_format(path: Column, formats: tuple[str, ...]) -> Column:
    """Whether a file's format, by its name, is one of some.  The same rule as
    :func:`route_format` in one pattern, for use on every line of a file."""
    endings = "|".join(ending for ending, fmt in _EXTENSIONS.items() if fmt in formats)
    return path.rlike(rf"(?i)\.(?:{endings})(?:\.gz)?\z")


def route_branch(fmt: Column) -> Column:
    """Reader branch for a format: 'line', 'file' or 'skip'."""
    return (F.when(fmt.isin(*LINE_FORMATS), F.lit("line"))
            .when(fmt.isin(*FILE_FORMATS), F.lit("file"))
            .otherwise(F.lit("skip")))


def source_routing(listing: DataFrame) -> DataFrame:
    """One row per landing entry with its format, reader branch and compression."""
    fmt = route_format(F.col("path"), F.col("is_dir"))
    return listing.select(
        "path",
        fmt.alias("format"),
        route_branch(fmt).alias("branch"),
        is_compressed(F.col("path")).alias("compressed"),
    )


# --- source globs ------------------------------------------------------------

def split_source(source: Column) -> Column:
    """Split a source string at commas outside braces, trim spaces and tabs
    around items and drop empty items."""
    items = F.split(source, r",(?![^{]*\})")
    trimmed = F.transform(items, lambda x: F.regexp_replace(x, r"^[ \t]+|[ \t]+$", ""))
    return F.filter(trimmed, lambda x: x != "")


def glob_regex(pattern: Column) -> Column:
    """Whole-path regular expression for a glob: '*' is any run of characters
    other than '/', '?' one such character, '{a,b}' any listed alternative."""
    out = F.regexp_replace(pattern, r"([.+()^$|\[\]\\])", r"\\$1")
    out = F.replace(out, F.lit("?"), F.lit("[^/]"))
    out = F.replace(out, F.lit("*"), F.lit("[^/]*"))
    out = F.replace(out, F.lit("{"), F.lit("(?:"))
    out = F.replace(out, F.lit("}"), F.lit(")"))
    out = F.replace(out, F.lit(","), F.lit("|"))
    return F.concat(F.lit("^"), out, F.lit("$"))


def has_wildcard(pattern: Column) -> Column:
    return pattern.rlike(r"[*?{]")


def glob_prefix(pattern: Column) -> Column:
    """The literal directory a glob starts from: its text up to the last '/'
    before the first wildcard; empty if there is none."""
    return F.regexp_extract(pattern, r"^[^*?{]*/", 0)


def path_ancestors(path: Column) -> Column:
    """Every directory prefix of a path, each ending in '/', and the empty one."""
    segments = F.split(path, "/")
    return F.transform(
        F.sequence(F.lit(0), F.size(segments) - 1),
        lambda i: F.when(i == 0, "").otherwise(F.concat(F.array_join(F.slice(segments, 1, i), "/"), F.lit("/"))),
    )


def match_globs(patterns: DataFrame, listing: DataFrame) -> DataFrame:
    """Join (key columns..., pattern) rows to the listed entries each pattern matches.

    Entries are joined on equality of the glob's literal prefix with one of
    the entry's ancestor directories, so each entry meets only the patterns
    rooted above it, and the regular expression then decides.  A pattern with
    no wildcard that matches nothing keeps one row with a null path.
    """
    pats = (patterns
            .withColumn("_regex", glob_regex(F.col("pattern")))
            .withColumn("_prefix", glob_prefix(F.col("pattern")))
            .withColumn("_plain", ~has_wildcard(F.col("pattern"))))
    entries = listing.select(
        F.col("path"), F.col("is_dir"), F.explode(path_ancestors(F.col("path"))).alias("_dir"))
    joined = pats.join(
        entries,
        (pats["_prefix"] == entries["_dir"]) & F.expr("regexp_like(path, _regex)"),
        "left",
    )
    joined = joined.filter(F.col("path").isNotNull() | F.col("_plain"))
    return joined.drop("_regex", "_prefix", "_plain", "_dir")


def source_manifest(runs: DataFrame, listing: DataFrame) -> DataFrame:
    """For every load request, the landing entries each of its globs matches."""
    patterns = (runs
                .select("run_id", F.explode(split_source(F.col("source"))).alias("pattern"))
                .distinct())
    return match_globs(patterns, listing).select("run_id", "pattern", "path", "is_dir")


def source_globs(spark, source: str | list[str]) -> DataFrame:
    """Patterns of one source argument as a one-column DataFrame."""
    if isinstance(source, str):
        frame = spark.createDataFrame([(source,)], "source string")
        return frame.select(F.explode(split_source(F.col("source"))).alias("pattern")).distinct()
    return spark.createDataFrame([(p.strip(),) for p in source if p.strip()], "pattern string").distinct()
