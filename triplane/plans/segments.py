"""Tables that change by small segments instead of being rewritten.

A store is a folder of numbered segments.  Each holds the rows of the documents
it changed, and the ids of documents whose older rows no longer count (``gone``).
A segment becomes visible through one marker file, written last, whose name also
says how many documents it holds and which earlier segments it replaces.

Segments are merged by size: a new one takes in the latest ones that are no
larger.  So every row is rewritten a number of times in the order of the
logarithm of the table's size, and readers meet few segments.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplane.plans import snapshots

MARKERS = "_segments"
GONE = "gone"


class Segment(NamedTuple):
    load: int
    since: int  # the first segment whose rows this one holds
    size: int


def published_segments(spark: SparkSession, store: str) -> list[Segment]:
    """The segments that make up the store now, oldest first."""
    names = snapshots.list_names(spark, f"{store}/{MARKERS}")
    found = sorted(Segment(*map(int, m.groups())) for n in names
                   if (m := re.fullmatch(r"load=(\d+)-since=(\d+)-size=(\d+)", n)))
    current: list[Segment] = []
    for segment in reversed(found):
        if not current or segment.load < current[-1].since:
            current.append(segment)
    return current[::-1]


def to_merge(segments: list[Segment]) -> list[Segment]:
    """The latest segments that should become one: each older one that is no
    larger than all after it together."""
    run = segments[-1:]
    for segment in reversed(segments[:-1]):
        if segment.size > sum(s.size for s in run):
            break
        run.insert(0, segment)
    return run if len(run) > 1 else []


class Segments:
    """The tables of a store, or of some of its segments."""

    def __init__(self, spark: SparkSession, store: str, chosen: list[Segment] | None = None):
        self.spark, self.store = spark, store
        self.chosen = published_segments(spark, store) if chosen is None else chosen

    def rows(self, name: str) -> DataFrame:
        """All rows of a table, with the number of their segment as ``load``."""
        folder = f"{self.store}/{name}"
        return self.spark.read.option("basePath", folder).parquet(*[f"{folder}/load={s.load}" for s in self.chosen])

    def gone(self) -> DataFrame:
        """Since which segment a document's older rows no longer count."""
        return self.rows(GONE).groupBy("doc_id").agg(F.max("load").alias("gone"))

    def without_gone(self, rows: DataFrame) -> DataFrame:
        """Leave out rows of documents that a later segment changed or removed."""
        if len(self.chosen) > 1:
            gone = self.gone().withColumnRenamed("doc_id", "gone_id")
            rows = rows.join(gone, (F.col("doc_id") == F.col("gone_id")) & (F.col("load") < F.col("gone")), "left_anti")
        return rows.drop("load")

    def live(self, name: str) -> DataFrame:
        """The rows of a table that still count."""
        return self.without_gone(self.rows(name))

    def totals(self, name: str, keys: list[str]) -> DataFrame:
        """Counters added up over the segments, which hold their changes."""
        rows = self.rows(name).drop("load")
        counters = [c for c in rows.columns if c not in keys]
        if len(self.chosen) > 1:
            rows = rows.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in counters])
        return rows.filter(" or ".join(f"{c} != 0" for c in counters))


def publish_segment(spark: SparkSession, store: str, tables: dict[str, DataFrame], size: int,
                    since: int | None = None) -> None:
    """Write the tables of a segment, then make them visible together."""
    load = snapshots.next_load(spark, store)
    for name, frame in tables.items():
        frame.write.parquet(f"{store}/{name}/load={load}")
    snapshots.touch(spark, f"{store}/{MARKERS}/load={load}-since={since or load}-size={size}")
