"""Jobs over a landing area: routing, reading, the quad set, term keys,
statistics and indexes.

Each job takes a session and the folder holding the landing tables
(``nt_lines``, ``ttl_files``, ``source_listing``, ``load_runs``,
``stored_counters``) and returns a DataFrame.  Jobs that publish a table
write it under the session's workspace and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplane.functions.fields import literal_text
from triplane.functions.terms import nquads_line
from triplane.operators import encoding, indexes, quads, stats
from triplane.session import scratch_path
from triplane.sources import lines as line_reader
from triplane.plans.bulk import write_indexes_and_terms
from triplane.sources import rdf, routing, turtle
from triplane.sources.tables import read_input

# Patterns of match_triple_pattern's two standing lookups: every Person, and
# everything said about the registry resource.
STANDING_PATTERNS = [
    (None, "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>", "<http://vocab.example.org/kg#Person>", None),
    ("<http://kg.example.net/id/registry/main>", None, None, None),
]


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "nt_lines")


def the_line_set(spark: SparkSession, folder: str) -> DataFrame:
    return quads.line_set(_lines(spark, folder))


def source_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return routing.source_manifest(read_input(spark, folder, "load_runs"),
                                   read_input(spark, folder, "source_listing"))


def source_routing(spark: SparkSession, folder: str) -> DataFrame:
    return routing.source_routing(read_input(spark, folder, "source_listing"))


def read_ntriples(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    return line_reader.read_ntriples(_lines(spark, folder), strict=strict)


def read_nquads(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    return line_reader.read_nquads(_lines(spark, folder), strict=strict)


def distinct_quads(spark: SparkSession, folder: str) -> DataFrame:
    return quads.distinct_quads(_lines(spark, folder))


def export_nquads(spark: SparkSession, folder: str) -> DataFrame:
    """Write the line set as canonical N-Quads text files and return the lines."""
    qs = the_line_set(spark, folder)
    out = scratch_path(spark, "export_nquads")
    qs.select(nquads_line(*[F.col(c) for c in quads.QUAD_COLUMNS]).alias("value")).write.text(out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def term_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the terms table of the line set."""
    terms = encoding.term_dictionary(the_line_set(spark, folder))
    out = scratch_path(spark, "terms")
    terms.write.parquet(out)
    return spark.read.parquet(out)


def encode_quads(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.encode_quads(the_line_set(spark, folder))


def decode_quads(spark: SparkSession, folder: str) -> DataFrame:
    qs = the_line_set(spark, folder)
    return encoding.decode_quads(encoding.encode_quads(qs), encoding.term_dictionary(qs))


def card_context(spark: SparkSession, folder: str, distinct: bool = True) -> DataFrame:
    source = (the_line_set(spark, folder) if distinct
              else quads.statement_occurrences(_lines(spark, folder)))
    return stats.card_context(source)


def card_predicate(spark: SparkSession, folder: str) -> DataFrame:
    return stats.card_predicate(the_line_set(spark, folder))


def card_predicate_object(spark: SparkSession, folder: str) -> DataFrame:
    return stats.card_predicate_object(the_line_set(spark, folder))


def cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    return stats.cardinalities(encoding.encode_quads(the_line_set(spark, folder)))


def cardinalities_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Add the line set's counters to the stored ones and write the result."""
    delta = stats.cardinalities(encoding.encode_quads(the_line_set(spark, folder)))
    total = stats.cardinalities_increment(read_input(spark, folder, "stored_counters"), delta)
    out = scratch_path(spark, "counters")
    total.write.parquet(out)
    return spark.read.parquet(out)


def approx_distinct_per_predicate(spark: SparkSession, folder: str) -> DataFrame:
    return stats.distinct_per_predicate(the_line_set(spark, folder))


def filter_literals(spark: SparkSession, folder: str) -> DataFrame:
    return quads.filter_literals(the_line_set(spark, folder))


def filter_named_graphs(spark: SparkSession, folder: str) -> DataFrame:
    return quads.filter_named_graphs(the_line_set(spark, folder))


def filter_properties(spark: SparkSession, folder: str) -> DataFrame:
    runs = read_input(spark, folder, "load_runs").filter(F.col("job") == "fulltext_load")
    return quads.filter_properties_per_run(quads.filter_literals(the_line_set(spark, folder)), runs)


def key_by_subject(spark: SparkSession, folder: str, properties: list[str] | None = None) -> DataFrame:
    literals = quads.filter_properties(quads.filter_literals(the_line_set(spark, folder)), properties)
    return quads.key_by_subject(literals)


def statement_documents(spark: SparkSession, folder: str, properties: list[str] | None = None) -> DataFrame:
    literals = quads.filter_properties(quads.filter_literals(the_line_set(spark, folder)), properties)
    return quads.statement_documents(literals)


def fn_literal_text(spark: SparkSession, folder: str) -> DataFrame:
    literals = quads.filter_literals(the_line_set(spark, folder))
    return (literals.select("o", "o_datatype", "o_lang").distinct()
            .withColumn("text", literal_text(F.col("o"))))


def _index(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Write one statement index, range partitioned and sorted by its key, and read it back."""
    path = scratch_path(spark, name)
    indexes.build_index(encoding.encode_quads(the_line_set(spark, folder)), name).write.parquet(path)
    return spark.read.parquet(path)


def index_spoc(spark: SparkSession, folder: str) -> DataFrame:
    return _index(spark, folder, "index_spoc")


def index_posc(spark: SparkSession, folder: str) -> DataFrame:
    return _index(spark, folder, "index_posc")


def index_ospc(spark: SparkSession, folder: str) -> DataFrame:
    return _index(spark, folder, "index_ospc")


def index_cspo(spark: SparkSession, folder: str) -> DataFrame:
    return _index(spark, folder, "index_cspo")


def index_cpos(spark: SparkSession, folder: str) -> DataFrame:
    return _index(spark, folder, "index_cpos")


def index_cosp(spark: SparkSession, folder: str) -> DataFrame:
    return _index(spark, folder, "index_cosp")


def match_triple_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Answer the standing patterns from written indexes of the line set."""
    qs = the_line_set(spark, folder)
    tables = write_indexes_and_terms(spark, qs, scratch_path(spark, "pattern_store"))
    results = []
    for number, (s, p, o, g) in enumerate(STANDING_PATTERNS, start=1):
        hits = indexes.match_pattern(tables["indexes"], s, p, o, g)
        decoded = encoding.decode_quads(hits, tables["terms"])
        results.append(decoded.select(F.lit(number).alias("pattern_no"), "s", "p", "o", "g"))
    out = results[0]
    for frame in results[1:]:
        out = out.unionByName(frame)
    return out


def read_turtle(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    return turtle.read_turtle(read_input(spark, folder, "ttl_files"), strict=strict)


def read_rdf(spark: SparkSession, folder: str, strict: bool = False, report: str | None = None) -> DataFrame:
    """The statements of all landed files.  Entries that are skipped, with the
    reason, are written to ``report``, by default in the session's workspace."""
    routed = routing.source_routing(read_input(spark, folder, "source_listing"))
    rdf.skipped_entries(routed).write.parquet(report or scratch_path(spark, "skipped-sources"))
    return rdf.read_rdf(_lines(spark, folder), read_input(spark, folder, "ttl_files"), strict=strict)


def read_error_policy(spark: SparkSession, folder: str) -> DataFrame:
    return rdf.read_error_policy(read_input(spark, folder, "source_listing"), _lines(spark, folder),
                                 read_input(spark, folder, "ttl_files"))


def validate_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per-entry report; bad files are also written as a quarantine list."""
    report = rdf.validate_sources(read_input(spark, folder, "source_listing"), _lines(spark, folder),
                                  read_input(spark, folder, "ttl_files"))
    out = scratch_path(spark, "validated_sources")
    report.write.parquet(out)
    written = spark.read.parquet(out)
    written.filter(F.col("status") == "bad").select("path", "first_bad_line").write.parquet(
        scratch_path(spark, "quarantine"))
    return written


# Expected-result SQL (DuckDB dialect, tables as views under their names): the
# format, branch and compression of every landing entry.
SOURCE_ROUTING_SQL = r"""
SELECT path,
       CASE WHEN is_dir THEN 'directory'
            ELSE CASE lower(regexp_extract(regexp_replace(regexp_extract(path, '[^/]*$', 0), '(?i)\.gz$', ''),
                                           '\.([^.]*)$', 1))
                 WHEN 'nt' THEN 'ntriples' WHEN 'nq' THEN 'nquads'
                 WHEN 'ttl' THEN 'turtle' WHEN 'n3' THEN 'n3' ELSE 'unknown' END END AS format,
       CASE WHEN is_dir THEN 'skip'
            ELSE CASE lower(regexp_extract(regexp_replace(regexp_extract(path, '[^/]*$', 0), '(?i)\.gz$', ''),
                                           '\.([^.]*)$', 1))
                 WHEN 'nt' THEN 'line' WHEN 'nq' THEN 'line'
                 WHEN 'ttl' THEN 'file' WHEN 'n3' THEN 'file' ELSE 'skip' END END AS branch,
       lower(path) LIKE '%.gz' AS compressed
FROM source_listing
"""


def load_run_preview(spark: SparkSession, folder: str) -> DataFrame:
    """For every load request, the landing entries its source names, with
    each entry's format, status and statement count: what the load would
    read, skip or fail on, before it runs.  A plain source item naming no
    entry shows with status 'missing'."""
    manifest = source_manifest(spark, folder)
    report = rdf.validate_sources(read_input(spark, folder, "source_listing"), _lines(spark, folder),
                                  read_input(spark, folder, "ttl_files"))
    joined = manifest.join(report, "path", "left")
    return joined.select(
        "run_id", "pattern", "path", "format",
        F.when(F.col("path").isNull(), F.lit("missing")).otherwise(F.col("status")).alias("status"),
        "statements", "first_bad_line")
