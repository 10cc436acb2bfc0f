"""Bulk-load jobs over the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplane.operators import quads as quad_ops
from triplane.plans import bulk
from triplane.sources import rdf
from triplane.sources.lines import QUAD_COLUMNS
from triplane.sources.tables import read_input

# The source the standing bulk and full-text loads read: every dump file.
DUMPS_SOURCE = "/landing/kg/dumps/*/*/*"


def source_quads(spark: SparkSession, folder: str, source: str | list[str], strict: bool) -> DataFrame:
    """Distinct quads of the files a source names."""
    statements = rdf.read_source(
        spark, source,
        read_input(spark, folder, "source_listing"),
        read_input(spark, folder, "nt_lines"),
        read_input(spark, folder, "ttl_files"),
        strict=strict,
    )
    return statements.select(*QUAD_COLUMNS).distinct()


def run_bulk_load(spark: SparkSession, folder: str, store: str, source: str | list[str],
                  strict: bool = True) -> DataFrame:
    """Load the files of ``source`` into ``store``; return the counters after
    the load.  The store's counters start from the stored counters table.
    Safe to rerun after a stop: unpublished output is ignored and quads
    already stored are neither indexed nor counted again."""
    qs = source_quads(spark, folder, source, strict)
    bulk.write_load(spark, qs, store, initial_counters=read_input(spark, folder, "stored_counters"),
                    report=False)
    return bulk.stored_tables(spark, store)["counters"]


def bulk_load(spark: SparkSession, folder: str, source: str = DUMPS_SOURCE, strict: bool = False) -> DataFrame:
    return run_bulk_load(spark, folder, bulk.new_store(spark), source, strict)


def write_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Write terms, six indexes and counters for the line set; report rows."""
    qs = quad_ops.line_set(read_input(spark, folder, "nt_lines"))
    return bulk.write_load(spark, qs, bulk.new_store(spark),
                           initial_counters=read_input(spark, folder, "stored_counters"))


def interrupted_bulk_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load requests that stopped or failed, latest first."""
    runs = read_input(spark, folder, "load_runs")
    return (runs.filter((F.col("job") == "bulk_load") & F.col("status").isin("stopped", "failed"))
            .orderBy(F.desc("requested_at"), F.desc("run_id")))
