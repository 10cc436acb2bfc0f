"""Helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplane.session import scratch_path

# Bytes handled at once inside a task; bounds the numpy arrays made from text.
SLICE_BYTES = 1 << 20


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once to the shared working folder and read it back, so
    later steps neither repeat its work nor depend on any executor's disk."""
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class Staging:
    """Tables that one job writes to the shared working folder, and removes
    again when it no longer needs them."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[int, tuple[DataFrame, str]] = {}

    def write(self, frame: DataFrame, name: str) -> DataFrame:
        """Write ``frame`` once and read it back."""
        path = scratch_path(self.spark, name)
        frame.write.parquet(path)
        table = self.spark.read.schema(frame.schema).parquet(path)
        self.paths[id(table)] = table, path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables written by this job; others are left alone."""
        for table in tables:
            _, path = self.paths.pop(id(table), (None, None))
            if path:
                folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def share(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Send a value of bounded size to the executors once; tasks call the
    result to get it.  Objects of this package's classes travel whole."""
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(sent.value)


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def match_places(text: Column, pattern: str) -> Column:
    """Start, end and text of every match, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    empty = F.expr("cast(array() as array<struct<start: int, end: int, match: string>>)")

    def add(acc: Column, x: Column) -> Column:
        start = acc["at"] + x["gap"]
        end = start + F.length(x["match"])
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"), x["match"].alias("match")))).alias("spans"))

    paired = F.zip_with(found, F.slice(gaps, 1, F.size(found)),
                        lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    spans = F.aggregate(paired, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda acc: acc["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(empty)


def flat_utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column in one array, and where each row starts
    (one entry more than rows).  A null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[starts[0]:starts[-1]], starts - starts[0]


def row_slices(offsets: np.ndarray, size: int = SLICE_BYTES):
    """Split rows into runs of about ``size`` bytes; a longer row stands alone."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
# Letters, digits and every byte of a multi-byte character belong to words.
_WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range."""
    values = (values ^ (values >> np.uint64(32))) * _SPREAD
    return values ^ (values >> np.uint64(29))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and 64-bit hash of every word in a run of rows.

    ``offsets`` are the rows' limits in ``data``; no word crosses one.
    Works through the bytes in slices, so memory beyond the result is bounded
    (but for a single word longer than a slice).
    """
    inside = _WORD_BYTES[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    limits = offsets[(offsets > 0) & (offsets < len(data))]
    opens[limits] = inside[limits]
    starts = np.flatnonzero(opens)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[limits - 1] = inside[limits - 1]
    lengths = np.flatnonzero(closes) + 1 - starts
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + SLICE_BYTES)))
        low, high = starts[first], starts[last - 1] + lengths[last - 1]
        begin = starts[first:last] - low
        span = np.diff(np.append(begin, high - low))
        place = np.arange(high - low) - np.repeat(begin, span)
        value = _BYTE_VALUES[data[low:high]] * (2 * place + 1).astype(np.uint64)
        value[~inside[low:high]] = 0
        hashes[first:last] = np.add.reduceat(value, begin)
        first = last
    return starts, lengths, mix(hashes)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * _SPREAD + hashes[k:k + count]
    return mix(total)
