"""Keyed tables as a sequence of versions, for one writer and any number of readers.

Every write is a folder ``version=N`` of its own, which appears at once, by a rename. Odd versions hold
the rows of one write. Even ones are whole tables, made by compaction from all versions before them. A
reader lists the folders once and takes the last whole table and what was written since, so it sees the
table as it was after some whole write, whatever happens meanwhile.

On an object store without atomic renames, readers may see part of the last write.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

VERSION = "version"

# Version folders that this process has written, in tables it has written to; only these does it ever delete.
_written: set[str] = set()


def on_file_system(spark: SparkSession, path: str):
    """The file system of ``path`` (local, HDFS or object store), and ``path`` in its form."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, hpath = on_file_system(spark, path)
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` unless it exists."""
    fs, hpath = on_file_system(spark, path)
    fs.mkdirs(hpath)


def rename(spark: SparkSession, path: str, new_path: str) -> bool:
    """Give ``path`` a new name at once. False if ``path`` is gone."""
    fs, hpath = on_file_system(spark, path)
    return bool(fs.rename(hpath, on_file_system(spark, new_path)[1]))


def versions(spark: SparkSession, path: str) -> list[int]:
    """The versions of a table, oldest first, from one listing; none if there is no table."""
    if not path_exists(spark, path):
        return []
    fs, hpath = on_file_system(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return sorted(int(name.split("=")[1]) for name in names if name.startswith(f"{VERSION}="))


def needed(found: list[int]) -> list[int]:
    """The last whole table and the writes since."""
    whole = max((v for v in found if v % 2 == 0), default=-1)
    return [v for v in found if v >= whole]


def read_versions(spark: SparkSession, path: str, schema: StructType, found: list[int] | None = None) -> DataFrame:
    """The rows of all needed versions, with their ``version``; of each key the latest row counts."""
    wanted = needed(versions(spark, path) if found is None else found)
    schema = StructType([*schema.fields, StructField(VERSION, LongType())])
    if not wanted:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/{VERSION}={v}" for v in wanted])


def latest_rows(rows: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """Of the rows of ``read_versions`` the latest one of each key.

    Few rows share a key, so the rows are dealt out by key first: grouped where they are read, a task would have
    to hold all keys of a file.
    """
    return rows.repartition(*key).groupBy(*key).agg(*[F.max_by(name, VERSION).alias(name) for name in values])


def next_version(found: list[int]) -> int:
    """An odd version later than all others, from the clock unless it runs behind."""
    after = max(found, default=-1)
    return max(time.time_ns() // 1000 * 2 + 1, after + 1 + after % 2)


def write_version(rows: DataFrame, path: str, version: int, partition_by: str | None = None) -> None:
    """Add ``rows`` to the table as ``version``, all at once."""
    spark = rows.sparkSession
    unfinished = f"{path}/_{uuid.uuid4().hex}"
    rows.write.partitionBy(*filter(None, [partition_by])).parquet(unfinished)
    if not rename(spark, unfinished, f"{path}/{VERSION}={version}"):
        raise RuntimeError(f"could not write version {version} of {path}")
    _written.add(f"{path}/{VERSION}={version}")


def replace_all(rows: DataFrame, path: str, found: list[int], partition_by: str | None = None) -> None:
    """Make ``rows``, computed from the versions ``found``, the whole table in their place.

    Writes that come meanwhile stay on top of it. A reader may still be busy with the versions replaced now. Those that
    the replacement before this one had put aside are deleted, as far as this process has written them.
    """
    if partition_by:
        rows = rows.hint("rebalance", partition_by)
    write_version(rows, path, found[-1] + 1 + (found[-1] + 1) % 2, partition_by)
    fs, _ = on_file_system(rows.sparkSession, path)
    for version in set(found) - set(needed(found)):
        folder = f"{path}/{VERSION}={version}"
        if folder in _written:
            fs.delete(on_file_system(rows.sparkSession, folder)[1], True)
            _written.discard(folder)
