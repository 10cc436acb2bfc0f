"""Export and naming jobs over the stored documents and request tables."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplane.functions import fields
from triplane.operators import sinks
from triplane.session import scratch_path
from triplane.sources.tables import read_input

BATCH_SIZE = 1000


def fn_field_names(spark: SparkSession, folder: str) -> DataFrame:
    keys = read_input(spark, folder, "stored_docs").select(F.explode(F.map_keys("props")).alias("property"))
    geo_props = read_input(spark, folder, "geo_queries").select("property")
    iris = keys.unionByName(geo_props).filter(F.col("property").isNotNull()).distinct()
    text = fields.text_field(F.col("property"))
    return iris.select(
        "property", text.alias("text_field"),
        fields.point_field(F.col("property")).alias("point_field"),
        fields.shape_field(F.col("property")).alias("shape_field"),
        fields.decode_text_field(text).alias("decoded"))


def fn_document_id(spark: SparkSession, folder: str) -> DataFrame:
    pairs = (read_input(spark, folder, "doc_ops").select("uri", "context")
             .filter(F.col("uri").isNotNull()).distinct())
    return pairs.select("uri", "context", fields.document_id(F.col("uri"), F.col("context")).alias("doc_id"))


class ParquetBatchWriter:
    """A writer that stores each batch as one Parquet file in a folder; a
    stand-in for an external bulk endpoint.  A file is named by partition
    and batch number, so a task retried after a lost executor rewrites the
    same files instead of adding copies."""

    def __init__(self, folder: str):
        self.folder = folder
        self.count = 0

    def __call__(self, table: pa.Table) -> bool:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        name = f"part-{ctx.partitionId():05d}-{self.count:06d}.parquet"
        filesystem, root = pafs.FileSystem.from_uri(self.folder)
        filesystem.create_dir(root, recursive=True)
        pq.write_table(table, f"{root}/{name}", filesystem=filesystem)
        self.count += 1
        return True


def write_batched(spark: SparkSession, folder: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Hand the stored documents to a batch writer; return the receipts."""
    target = scratch_path(spark, "batched")
    receipts = sinks.write_batched(read_input(spark, folder, "stored_docs"), ParquetBatchWriter(target), batch_size)
    out = scratch_path(spark, "receipts")
    receipts.write.parquet(out)
    return spark.read.parquet(out)


def export_bulk_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored documents as NDJSON index actions; return the pairs."""
    actions = sinks.bulk_actions(read_input(spark, folder, "stored_docs"))
    out = scratch_path(spark, "bulk_actions")
    staged = scratch_path(spark, "bulk_actions_rows")
    actions.write.parquet(staged)
    written = spark.read.parquet(staged)
    sinks.write_ndjson(written, out)
    return written


# Expected-result SQL (DuckDB dialect, tables as views under their names).
# Field names of every predicate in use, and the decoded text field.
FN_FIELD_NAMES_SQL = """
SELECT property,
       'p_' || replace(property, '.', '^') AS text_field,
       '_geopoint_' || replace(property, '.', '^') AS point_field,
       '_geoshape_' || replace(property, '.', '^') AS shape_field,
       replace(replace(property, '.', '^'), '^', '.') AS decoded
FROM (SELECT DISTINCT property
      FROM (SELECT unnest(map_keys(props)) AS property FROM stored_docs
            UNION ALL SELECT property FROM geo_queries)
      WHERE property IS NOT NULL)
"""

# Document id of every (uri, context) pair of the request log.
FN_DOCUMENT_ID_SQL = """
SELECT DISTINCT uri, context, CASE WHEN context IS NULL THEN uri ELSE uri || ' ' || context END AS doc_id
FROM doc_ops WHERE uri IS NOT NULL
"""
