"""Batch readers for the feed, the trade topic, the bar tables and the price cache.

Every reader declares its schema, so nothing is inferred and column pruning
and filter pushdown reach the Parquet scan. Bar tables are widened to
64-bit counts and volumes on read, whatever width the writer used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.schemas import FEED_FRAMES, PRICE_CACHE, TRADE_RECORDS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet table per name."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_feed_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw socket frames ``(frame_seq, received_at, frame)``."""
    return spark.read.schema(FEED_FRAMES).parquet(table_path(tables_dir, "feed_frames"))


def read_trade_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade topic records ``(topic_partition, record_offset, published_at, value)``."""
    return spark.read.schema(TRADE_RECORDS).parquet(table_path(tables_dir, "trade_records"))


def read_trade_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived topic records, with the columns of ``read_trade_records``; a record may be there several times."""
    return spark.read.schema(TRADE_RECORDS).parquet(table_path(tables_dir, "trade_archive"))


def read_price_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key-value price cache ``(cache_key, price_text)``."""
    return spark.read.schema(PRICE_CACHE).parquet(table_path(tables_dir, "price_cache"))


def widen_bars(bars: DataFrame, bucket: str) -> DataFrame:
    """Bar rows as ``(symbol, bucket, num_transactions, total_volume)`` with 64-bit measures."""
    return bars.select(
        F.col("symbol").cast("string").alias("symbol"),
        F.col(bucket).cast("timestamp").alias(bucket),
        F.col("num_transactions").cast("bigint").alias("num_transactions"),
        F.col("total_volume").cast("bigint").alias("total_volume"),
    )


def read_bar_table(spark: SparkSession, path: str, bucket: str) -> DataFrame:
    """A bar table written by any earlier run (32- or 64-bit measures)."""
    return widen_bars(spark.read.parquet(path), bucket)


def read_minute_bar_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored minute bars ``(symbol, minute, num_transactions, total_volume)``."""
    return read_bar_table(spark, table_path(tables_dir, "minute_bar_store"), "minute")


def read_hour_bar_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored hour bars ``(symbol, hour, num_transactions, total_volume)``."""
    return read_bar_table(spark, table_path(tables_dir, "hour_bar_store"), "hour")
