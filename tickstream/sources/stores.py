"""Keyed stores on Parquet: the two bar stores and the price cache.

A bar store is partitioned by ``bar_date`` (the UTC date of the bucket) and keyed by
``(symbol, bucket)``; the price cache is keyed by ``cache_key``. Writing is an upsert:
a written row replaces the stored row of its key and never adds to it, so a replayed
micro-batch or a re-run backfill is harmless.

An upsert writes only its own rows, as a version of its own (``sources.versions``), and
leaves the stored files alone. Readers take the latest row of each key. So a write costs as
much as its batch, however large the store is, and a reader sees the store as it was after
some whole write. Each store has one writer at a time.

Replaced rows and small files pile up until ``compact_bar_store`` or ``compact_price_cache`` writes the
latest rows as one new version in larger files. Run that from time to time, in the process that
writes, from another thread if the writer should go on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tickstream.schemas import PRICE_CACHE, bar_schema
from tickstream.session import ensure_utc
from tickstream.sources.tables import widen_bars
from tickstream.sources.versions import (
    latest_rows,
    make_folder,
    next_version,
    read_versions,
    replace_all,
    versions,
    write_version,
)

PARTITION_COLUMN = "bar_date"


def _bar_file_schema(bucket: str) -> StructType:
    return StructType([*bar_schema(bucket).fields, StructField(PARTITION_COLUMN, DateType())])


def create_bar_store(spark: SparkSession, path: str, bucket: str) -> None:
    """Create an empty bar store at ``path`` unless one exists."""
    make_folder(spark, path)


def read_bar_store(spark: SparkSession, path: str, bucket: str, found: list[int] | None = None) -> DataFrame:
    """The bars of a store, one per ``(symbol, bucket)``, with the ``bar_date`` partition column."""
    rows = read_versions(spark, path, _bar_file_schema(bucket), found)
    bars = latest_rows(rows, ["symbol", bucket, PARTITION_COLUMN], ["num_transactions", "total_volume"])
    return bars.select(*bar_schema(bucket).names, PARTITION_COLUMN)


def upsert_bars(spark: SparkSession, bars: DataFrame, path: str, bucket: str) -> None:
    """Merge ``bars`` into the store at ``path``: same key replaces, others stay.

    ``bars`` holds at most one row per ``(symbol, bucket)``. Applying the same
    bars twice leaves the store as applying them once.
    """
    ensure_utc(spark)
    rows = widen_bars(bars, bucket).withColumn(PARTITION_COLUMN, F.to_date(F.col(bucket)))
    write_version(rows, path, next_version(versions(spark, path)), PARTITION_COLUMN)


def compact_bar_store(spark: SparkSession, path: str, bucket: str, keep: Column | None = None) -> None:
    """Replace the versions of a store by one, in place, while others read and write it.

    With ``keep``, only the bars for which it is true stay; bars must not be written meanwhile.
    """
    ensure_utc(spark)
    found = versions(spark, path)
    if found and (keep is not None or found[-1] % 2):
        bars = read_bar_store(spark, path, bucket, found)
        replace_all(bars if keep is None else bars.where(keep), path, found, PARTITION_COLUMN)


def create_price_cache(spark: SparkSession, path: str) -> None:
    """Create an empty price cache at ``path`` unless one exists."""
    make_folder(spark, path)


def read_price_cache_store(spark: SparkSession, path: str, found: list[int] | None = None) -> DataFrame:
    """All ``(cache_key, price_text)`` entries of a price cache."""
    return latest_rows(read_versions(spark, path, PRICE_CACHE, found), ["cache_key"], ["price_text"])


def upsert_price_cache(spark: SparkSession, entries: DataFrame, path: str) -> None:
    """Overwrite the cache entries named in ``entries`` (one row per ``cache_key``), keep the rest."""
    write_version(entries.select("cache_key", "price_text"), path, next_version(versions(spark, path)))


def compact_price_cache(spark: SparkSession, path: str) -> None:
    """Replace the versions of a price cache by one, in place, while others read and write it."""
    found = versions(spark, path)
    if found and found[-1] % 2:
        replace_all(read_price_cache_store(spark, path, found), path, found)
