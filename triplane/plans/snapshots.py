"""Publishing tables atomically on a shared file system.

A store is a folder.  Every load writes its output under a new, numbered
load folder and publishes it by creating one marker file last.  Readers see
only published loads, so a job that stops part-way leaves nothing visible,
and a rerun never finds half-written rows.  Nothing is overwritten in place.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

PUBLISHED = "_published"
BASES = "_bases"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (the last step of a publish)."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()


def published_loads(spark: SparkSession, store: str) -> list[int]:
    """Numbers of the published loads of a store, ascending."""
    names = list_names(spark, f"{store}/{PUBLISHED}")
    return sorted(int(m.group(1)) for n in names if (m := re.fullmatch(r"load=(\d+)", n)))


def next_load(spark: SparkSession, store: str) -> int:
    """A load number above every load folder of the store, published or not,
    so a rerun never writes into a stopped attempt's folder."""
    numbers = [0]
    for table in list_names(spark, store):
        for name in list_names(spark, f"{store}/{table}"):
            if m := re.fullmatch(r"load=(\d+)", name):
                numbers.append(int(m.group(1)))
    return max(numbers) + 1


def publish(spark: SparkSession, store: str, load: int) -> None:
    touch(spark, f"{store}/{PUBLISHED}/load={load}")


def load_paths(spark: SparkSession, store: str, table: str) -> list[str]:
    """Folders of a table written by published loads."""
    return [f"{store}/{table}/load={n}" for n in published_loads(spark, store)
            if exists(spark, f"{store}/{table}/load={n}")]


def publish_base(spark: SparkSession, store: str, load: int) -> None:
    """Mark a load as a whole table: readers need no earlier load."""
    touch(spark, f"{store}/{BASES}/load={load}")
    publish(spark, store, load)


def write_tables(tables: dict[str, DataFrame]) -> None:
    """Write each table to the folder it is given under, all side by side.

    The last tasks of one table and the planning of the next then leave no
    core idle, which is most of the time of a small load.  A write that fails
    fails the call, once the others have ended.
    """
    if not tables:
        return
    with ThreadPoolExecutor(len(tables)) as pool:
        writes = [pool.submit(inheritable_thread_target(frame.sparkSession)(frame.write.parquet), path)
                  for path, frame in tables.items()]
    for write in writes:
        write.result()


def publish_tables(spark: SparkSession, store: str, tables: dict[str, DataFrame]) -> None:
    """Write whole tables as one new load and make them visible together."""
    load = next_load(spark, store)
    write_tables({f"{store}/{name}/load={load}": frame for name, frame in tables.items()})
    publish_base(spark, store, load)


def latest_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A table as last published by :func:`publish_tables`."""
    return spark.read.parquet(f"{store}/{name}/load={base_loads(spark, store)[-1]}")


def base_loads(spark: SparkSession, store: str) -> list[int]:
    names = list_names(spark, f"{store}/{BASES}")
    return sorted(int(m.group(1)) for n in names if (m := re.fullmatch(r"load=(\d+)", n)))
