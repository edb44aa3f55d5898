"""Jobs that write the keyed stores: bar upserts, backfill, price cache, feed rebuild.

Each job works on stores under ``store_dir`` (by default a new folder in the
shared checkpoint folder). A store that does not exist yet is created and
filled from the snapshot table of the same name in ``tables_dir``, the bars
and prices an earlier deployment left behind; an existing store is used as
it is. Each job returns what the stores hold after it ran.

Jobs that write both bar stores read the trades once: they keep the minute
bars, and sum the hours up from them.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.times import as_utc
from tickstream.operators import bars as bar_ops
from tickstream.operators import frames as frame_ops
from tickstream.operators import prices as price_ops
from tickstream.operators import records as record_ops
from tickstream.session import ensure_utc, new_run_dir
from tickstream.sources.stores import (
    compact_bar_store,
    read_bar_store,
    read_price_cache_store,
    upsert_bars,
    upsert_price_cache,
)
from tickstream.sources.tables import (
    read_feed_frames,
    read_hour_bar_store,
    read_minute_bar_store,
    read_price_cache,
    read_trade_archive,
    read_trade_records,
)
from tickstream.sources.versions import path_exists

MINUTE_STORE = "minute_bar_store"
HOUR_STORE = "hour_bar_store"
PRICE_CACHE = "price_cache"


def _store_dir(spark: SparkSession, store_dir: str | None, name: str) -> str:
    return store_dir.rstrip("/") if store_dir else new_run_dir(spark, name)


def open_bar_store(spark: SparkSession, tables_dir: str, store_dir: str, store: str) -> str:
    """Path of bar store ``store`` under ``store_dir``, filled from its snapshot if new.

    A task sorts its bars by date to write them, so the bars of a large file are first spread over several.
    """
    path = f"{store_dir}/{store}"
    if not path_exists(spark, path):
        if store == MINUTE_STORE:
            upsert_bars(spark, read_minute_bar_store(spark, tables_dir).hint("rebalance"), path, "minute")
        else:
            upsert_bars(spark, read_hour_bar_store(spark, tables_dir).hint("rebalance"), path, "hour")
    return path


def open_price_cache(spark: SparkSession, tables_dir: str, store_dir: str) -> str:
    """Path of the price cache under ``store_dir``, filled from its snapshot if new."""
    path = f"{store_dir}/{PRICE_CACHE}"
    if not path_exists(spark, path):
        upsert_price_cache(spark, read_price_cache(spark, tables_dir), path)
    return path


def read_stores(spark: SparkSession, minute_path: str, hour_path: str) -> DataFrame:
    """Both bar stores as ``(store, symbol, bucket, num_transactions, total_volume)``."""
    minutes = bar_ops.store_rows(MINUTE_STORE, read_bar_store(spark, minute_path, "minute"), "minute")
    hours = bar_ops.store_rows(HOUR_STORE, read_bar_store(spark, hour_path, "hour"), "hour")
    return minutes.unionByName(hours)


def upsert_both(spark: SparkSession, trades: DataFrame, minute_path: str, hour_path: str) -> None:
    """Merge the minute and hour bars of ``trades`` into their stores."""
    minutes = bar_ops.bar_sums(trades, bar_ops.MINUTE, "minute").persist()
    upsert_bars(spark, bar_ops.in_64_bits(minutes), minute_path, "minute")
    upsert_bars(spark, bar_ops.hours_from_minutes(minutes), hour_path, "hour")
    minutes.unpersist()


def repair_late_bars(
    spark: SparkSession, trades: DataFrame, late: DataFrame, path: str, bucket: str, report_path: str
) -> DataFrame:
    """Rebuild the stored bars that the trades in ``late`` missed, and only those, from all ``trades``.

    ``late`` has ``(symbol, made_at)`` of each trade that a bar stream dropped, as ``read_late_trades`` gives
    them. Returns one row per rebuilt bar, also kept at ``report_path``: ``(symbol, bucket, late_trades, old_transactions,
    old_volume, num_transactions, total_volume)``. The report is written first; the store gets its values from
    there. So a repair that was stopped can be made again, and one made twice changes nothing more.
    """
    window = F.window("made_at", bar_ops.MINUTE if bucket == "minute" else bar_ops.HOUR)
    missed = late.groupBy("symbol", window.alias("bar")).agg(F.count(F.lit(1)).alias("late_trades"))
    touched = trades.withColumn("bar", window).join(missed.select("symbol", "bar"), ["symbol", "bar"], "left_semi")
    rebuilt = bar_ops.bars_of(touched, "bar", bucket)
    stored = read_bar_store(spark, path, bucket).select(
        "symbol", bucket, F.col("num_transactions").alias("old_transactions"), F.col("total_volume").alias("old_volume")
    )
    report = (
        rebuilt.join(missed.select("symbol", F.col("bar.start").alias(bucket), "late_trades"), ["symbol", bucket])
        .join(stored, ["symbol", bucket], "left")
        .select("symbol", bucket, "late_trades", "old_transactions", "old_volume", "num_transactions", "total_volume")
    )
    report.write.mode("errorifexists").parquet(report_path)
    report = spark.read.schema(report.schema).parquet(report_path)
    upsert_bars(spark, report, path, bucket)
    return report


def expire_minute_bars(spark: SparkSession, minute_path: str, hour_path: str, cutoff: dt.datetime) -> None:
    """Remove the stored minute bars before ``cutoff``, a full hour, and keep their totals as hour bars.

    Hours that the hour store has already stay as they are. The hours are stored first, so a run that was
    stopped can be made again.
    """
    old = read_bar_store(spark, minute_path, "minute").where(F.col("minute") < F.lit(cutoff))
    stored = read_bar_store(spark, hour_path, "hour").select("symbol", "hour")
    upsert_bars(spark, bar_ops.hours_from_minutes(old).join(stored, ["symbol", "hour"], "left_anti"), hour_path, "hour")
    compact_bar_store(spark, minute_path, "minute", keep=F.col("minute") >= F.lit(cutoff))


def bar_retention(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, keep_days: int = 7, as_of: str | None = "2026-03-12T17:45:30Z"
) -> DataFrame:
    """Expire minute bars from before the last ``keep_days`` whole days; returns both stores."""
    if keep_days < 1:
        raise ValueError("keep_days must be at least 1")
    ensure_utc(spark)
    root = _store_dir(spark, store_dir, "bar_retention")
    minute_path = open_bar_store(spark, tables_dir, root, MINUTE_STORE)
    hour_path = open_bar_store(spark, tables_dir, root, HOUR_STORE)
    today = (as_utc(as_of) or dt.datetime.now(dt.timezone.utc)).replace(hour=0, minute=0, second=0, microsecond=0)
    expire_minute_bars(spark, minute_path, hour_path, today - dt.timedelta(days=keep_days))
    return read_stores(spark, minute_path, hour_path)


def bar_store_compaction(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Upsert the topic's bars day by day, while another thread compacts both stores and reads them; returns them."""
    ensure_utc(spark)
    root = _store_dir(spark, store_dir, "bar_store_compaction")
    trades = record_ops.valid_trades(record_ops.parse_records(read_trade_records(spark, tables_dir)))
    minutes = bar_ops.bar_sums(trades, bar_ops.MINUTE, "minute").persist()
    bars = {"minute": bar_ops.in_64_bits(minutes), "hour": bar_ops.hours_from_minutes(minutes)}
    paths = {b: open_bar_store(spark, tables_dir, root, s) for b, s in (("minute", MINUTE_STORE), ("hour", HOUR_STORE))}
    days = [row.day for row in minutes.select(F.to_date("minute").alias("day")).distinct().orderBy("day").collect()]

    def write() -> None:
        for day in days:
            for bucket, path in paths.items():
                upsert_bars(spark, bars[bucket].where(F.to_date(bucket) == F.lit(day)), path, bucket)

    with ThreadPoolExecutor(1) as pool:
        writing = pool.submit(write)
        seen = dict.fromkeys(paths, 0)
        while not writing.done():
            for bucket, path in paths.items():
                compact_bar_store(spark, path, bucket)
                found, keys = read_bar_store(spark, path, bucket).agg(F.count("*"), F.count_distinct("symbol", bucket)).first()
                if found < seen[bucket] or keys != found:
                    raise RuntimeError(f"a read of {path} missed bars or found some twice")
                seen[bucket] = found
        writing.result()
    minutes.unpersist()
    for bucket, path in paths.items():
        compact_bar_store(spark, path, bucket)
    return read_stores(spark, paths["minute"], paths["hour"])


def minute_bar_upsert(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the topic's minute bars into the minute store; returns the store."""
    ensure_utc(spark)
    root = _store_dir(spark, store_dir, "minute_bar_upsert")
    path = open_bar_store(spark, tables_dir, root, MINUTE_STORE)
    trades = record_ops.valid_trades(record_ops.parse_records(read_trade_records(spark, tables_dir)))
    upsert_bars(spark, bar_ops.minute_bars(trades), path, "minute")
    return read_bar_store(spark, path, "minute").drop("bar_date")


def hour_bar_upsert(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the topic's hour bars into the hour store; returns the store."""
    ensure_utc(spark)
    root = _store_dir(spark, store_dir, "hour_bar_upsert")
    path = open_bar_store(spark, tables_dir, root, HOUR_STORE)
    trades = record_ops.valid_trades(record_ops.parse_records(read_trade_records(spark, tables_dir)))
    upsert_bars(spark, bar_ops.hour_bars(trades), path, "hour")
    return read_bar_store(spark, path, "hour").drop("bar_date")


def bar_backfill(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Recompute complete minute and hour bars from the whole topic and upsert both stores."""
    ensure_utc(spark)
    root = _store_dir(spark, store_dir, "bar_backfill")
    minute_path = open_bar_store(spark, tables_dir, root, MINUTE_STORE)
    hour_path = open_bar_store(spark, tables_dir, root, HOUR_STORE)
    trades = record_ops.valid_trades(record_ops.parse_records(read_trade_records(spark, tables_dir)))
    upsert_both(spark, trades, minute_path, hour_path)
    return read_stores(spark, minute_path, hour_path)


def price_cache_upsert(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the feed's latest prices (all symbols) into the price cache; returns the cache."""
    ensure_utc(spark)
    root = _store_dir(spark, store_dir, "price_cache_upsert")
    path = open_price_cache(spark, tables_dir, root)
    latest = price_ops.latest_prices(frame_ops.frames_to_trades(read_feed_frames(spark, tables_dir)))
    upsert_price_cache(spark, price_ops.cache_entries(latest), path)
    return read_price_cache_store(spark, path)


def archive_bar_rebuild(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Rebuild both bar tables from an archive that holds some records several times.

    A record is known by its place in the topic and counts once.
    """
    ensure_utc(spark)
    root = _store_dir(spark, store_dir, "archive_bar_rebuild")
    records = read_trade_archive(spark, tables_dir).select("topic_partition", "record_offset", "value")
    trades = record_ops.valid_trades(record_ops.parse_records(records)).drop("side", "price")
    once = trades.dropDuplicates(["topic_partition", "record_offset"])
    minute_path, hour_path = f"{root}/{MINUTE_STORE}", f"{root}/{HOUR_STORE}"
    upsert_both(spark, once, minute_path, hour_path)
    return read_stores(spark, minute_path, hour_path)


def feed_bars_batch(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Rebuild complete minute and hour bars of the subscribed symbols from an archive of frames.

    Undecodable frames go to a quarantine table; bars go to two new bar
    tables. Returns the rows of both tables.
    """
    ensure_utc(spark)
    root = _store_dir(spark, store_dir, "feed_bars_batch")
    frames = read_feed_frames(spark, tables_dir)
    frame_ops.rejected_frames(frames).write.mode("overwrite").parquet(f"{root}/quarantine_frames")
    published = frame_ops.publish_records(frame_ops.subscribed(frame_ops.frames_to_trades(frames)))
    trades = record_ops.valid_trades(record_ops.parse_records(published))
    minute_path, hour_path = f"{root}/{MINUTE_STORE}", f"{root}/{HOUR_STORE}"
    upsert_both(spark, trades, minute_path, hour_path)
    return read_stores(spark, minute_path, hour_path)
