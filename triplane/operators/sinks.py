"""Handing rows to external systems: batched writers and search-server actions.

``write_batched`` cuts each partition, in place and without a shuffle, into
consecutive batches of at most N rows and calls a writer per batch inside
the task; one receipt row per batch comes back.  A failing batch fails its
task, and so the job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplane.functions.fields import text_field
from triplane.session import ensure_workers_import

RECEIPT_SCHEMA = "partition_id int, batch_no int, n_rows int"


class BatchWriteError(RuntimeError):
    """A writer reported a failed batch."""


class NullRowError(ValueError):
    """A row with every column null was handed to the batcher."""


def _batches(writer: Callable[[pa.RecordBatch], None], batch_size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        pending: list[pa.RecordBatch] = []
        pending_rows = 0
        batch_no = 0
        receipts: list[tuple[int, int, int]] = []

        def flush(rows: pa.Table) -> None:
            nonlocal batch_no
            result = writer(rows)
            if result is False:
                raise BatchWriteError(f"batch {batch_no} of partition {partition} failed")
            receipts.append((partition, batch_no, rows.num_rows))
            batch_no += 1

        for batch in batches:
            if batch.num_rows == 0:
                continue
            nulls = None
            for column in batch.columns:
                col_null = column.is_null()
                nulls = col_null if nulls is None else pa.compute.and_(nulls, col_null)
            if nulls is not None and pa.compute.any(nulls).as_py():
                raise NullRowError(f"a null row reached the batcher in partition {partition}")
            pending.append(batch)
            pending_rows += batch.num_rows
            while pending_rows >= batch_size:
                table = pa.Table.from_batches(pending)
                flush(table.slice(0, batch_size))
                rest = table.slice(batch_size)
                pending = rest.to_batches()
                pending_rows = rest.num_rows
        if pending_rows:
            flush(pa.Table.from_batches(pending))
        if receipts:
            yield pa.RecordBatch.from_pandas(
                pd.DataFrame(receipts, columns=["partition_id", "batch_no", "n_rows"]).astype("int32"),
                preserve_index=False)
    return run


def write_batched(rows: DataFrame, writer: Callable[[pa.Table], object], batch_size: int = 1000) -> DataFrame:
    """Receipts (partition_id, batch_no, n_rows) of handing ``rows`` to
    ``writer`` in batches of at most ``batch_size`` per partition.

    ``writer`` runs inside the tasks with an Arrow table per batch; it fails
    a batch by raising or by returning False.  No empty batch is sent.
    """
    if batch_size < 1:
        raise ValueError("batch size must be positive")
    ensure_workers_import(rows.sparkSession)
    return rows.mapInArrow(_batches(writer, batch_size), RECEIPT_SCHEMA)


def bulk_actions(docs: DataFrame) -> DataFrame:
    """(doc_id, action, source): an index action and the document source as
    JSON, with property fields named 'p_' + IRI ('.' replaced by '^').

    Predicates that differ only in these signs share a field, which gets the
    values of all of them."""
    names = F.array_distinct(F.transform(F.map_keys("props"), text_field))
    shared = F.map_from_arrays(names, F.transform(names, lambda name: F.flatten(F.filter(F.transform(F.filter(
        F.map_entries("props"), lambda e: text_field(e["key"]) == name), lambda e: e["value"]), F.isnotnull))))
    fields = F.when(F.size(names) < F.size("props"), shared).otherwise(F.transform_keys("props", lambda k, v: text_field(k)))
    source = F.to_json(F.struct(
        F.col("uri").alias("uri"), F.col("context").alias("context"), F.col("text").alias("text")))
    props_json = F.to_json(fields)
    # Merge the fixed fields and the per-property fields into one JSON object.
    merged = F.when(F.size("props") == 0, F.col("_src")).otherwise(
        F.concat(F.expr("substring(_src, 1, length(_src) - 1)"), F.lit(","),
                 F.expr("substring(_props, 2, length(_props) - 1)")))
    out = docs.select("doc_id", source.alias("_src"), props_json.alias("_props"), "props")
    action = F.to_json(F.struct(F.struct(F.col("doc_id").alias("_id")).alias("index")))
    return out.select("doc_id", action.alias("action"), merged.alias("source"))


def write_ndjson(actions: DataFrame, path: str) -> None:
    """Write action and source lines, one pair per document, as text files."""
    lines = actions.select(F.concat_ws("\n", "action", "source").alias("value"))
    lines.write.text(path)
