"""Ranking within groups without sending a group to one task.

``rank_within`` numbers rows 1, 2, ... per group in a given order.  Rows
are range partitioned on (group, order), so a large group spreads over many
tasks; each task numbers its rows, a small table of per-task counts turns
them into offsets, and a row's rank is its task's offset for the group plus
its position in the task.  A group is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from triplane.session import workspace


def round_significant(value: Column, digits: int = 9) -> Column:
    """A double rounded to ``digits`` significant digits (for stable ties)."""
    return F.format_string(f"%.{digits - 1}e", value).cast("double")


def rank_within(frame: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Add ``rank`` (int, from 1) per ``group`` in the given sort order."""
    sort_cols = [F.col(group), *order]
    ordered = frame.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    # Position tags depend on task layout, so the tagged rows are written
    # once to the shared checkpoint folder and both uses below read them.
    workspace(frame.sparkSession)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint()
    runs = tagged.groupBy("_pid", group).agg(F.min("_mid").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select("_pid", group, "_first",
                          F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    ranked = tagged.join(offsets, ["_pid", group])
    rank = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int")
    return ranked.withColumn("rank", rank).drop("_pid", "_mid", "_first", "_offset")


def top_k(frame: DataFrame, group: str, order: list[Column], cap: Column) -> DataFrame:
    """Rank per group and keep ranks up to ``cap`` when it is positive."""
    ranked = rank_within(frame, group, order)
    return ranked.filter((cap <= 0) | cap.isNull() | (F.col("rank") <= cap))
