"""Per-symbol minute and hour bars, their rollup and the store audit.

A bar is the trade count and the summed size (never size times price) of
one exact symbol in one epoch-aligned bucket; both sides count together and
empty buckets are absent. Bars are computed with ``window`` so the same
function serves a batch and a watermarked stream.

The aggregation is a hash aggregate with a map-side partial step, so a hot
symbol is pre-reduced to one row per bucket and task before the shuffle on
``(symbol, bucket)``; no task ever holds a symbol's raw trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.operators.spreads import place_in_hour

MINUTE = "1 minute"
HOUR = "1 hour"


def bar_sums(trades: DataFrame, width: str, bucket: str) -> DataFrame:
    """Bars of ``width`` with volumes of up to 38 digits, which further sums can build on."""
    return _sums(trades, F.window("made_at", width), bucket)


def bars_of(trades: DataFrame, window_col: str, bucket: str) -> DataFrame:
    """Bars over trades that already have their window in ``window_col``."""
    return in_64_bits(_sums(trades, F.col(window_col), bucket))


def _sums(trades: DataFrame, window: Column, bucket: str) -> DataFrame:
    return (
        trades.groupBy("symbol", window.alias("_window"))
        .agg(
            F.count(F.lit(1)).alias("num_transactions"),
            F.sum(F.col("size").cast("decimal(38,0)")).alias("total_volume"),
        )
        .select(
            "symbol",
            F.col("_window.start").alias(bucket),
            "num_transactions",
            "total_volume",
        )
    )


def in_64_bits(sums: DataFrame) -> DataFrame:
    """Bars with volumes as 64-bit numbers; absurd ones become null and do not fail the job."""
    return sums.withColumn("total_volume", F.col("total_volume").try_cast("bigint"))


def bars(trades: DataFrame, width: str, bucket: str) -> DataFrame:
    """Bars of ``width`` over trades ``(made_at, symbol, size, ...)``: ``(symbol, bucket, n, volume)``."""
    return in_64_bits(bar_sums(trades, width, bucket))


def minute_bars(trades: DataFrame) -> DataFrame:
    return bars(trades, MINUTE, "minute")


def hour_bars(trades: DataFrame) -> DataFrame:
    """Hour bars computed from trades, not from minute bars (streams keep their own lateness)."""
    return bars(trades, HOUR, "hour")


def priced_trades(trades: DataFrame) -> DataFrame:
    """Trades with a finite positive price and a positive size: those that tell what was paid."""
    return trades.where((F.col("price") > 0) & (F.col("price") < float("inf")) & (F.col("size") > 0))


def price_candles(trades: DataFrame) -> DataFrame:
    """Hourly opening, highest, lowest and closing price, traded value and mean price by volume.

    Only ``priced_trades`` count. The first and the last trade are found by time, then by place in the topic.
    """
    place = place_in_hour()
    return (
        priced_trades(trades).groupBy("symbol", F.date_trunc("hour", "made_at").alias("hour"))
        .agg(
            F.min_by("price", place).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max_by("price", place).alias("close_price"),
            F.count(F.lit(1)).alias("num_transactions"),
            F.sum(F.col("size").cast("decimal(38,0)")).try_cast("bigint").alias("total_volume"),
            F.sum(F.col("price") * F.col("size")).alias("traded_value"),
            F.sum(F.col("size").cast("double")).alias("_size"),
        )
        .withColumn("vwap", F.col("traded_value") / F.col("_size"))
        .drop("_size")
    )


def hours_from_minutes(minute_bars: DataFrame) -> DataFrame:
    """Roll minute bars up to hours; sums ignore nulls and a sum of only nulls is null."""
    return (
        minute_bars.groupBy("symbol", F.window("minute", HOUR).start.alias("hour"))
        .agg(
            F.sum("num_transactions").cast("bigint").alias("num_transactions"),
            F.sum(F.col("total_volume").cast("decimal(38,0)")).try_cast("bigint").alias("total_volume"),
        )
    )


def audit_hours(stored_hours: DataFrame, rolled_hours: DataFrame) -> DataFrame:
    """Hour keys where the stored bar and the minute rollup disagree or one side lacks the key.

    Values compare null-safely. Columns ``(symbol, hour, stored_transactions,
    rolled_transactions, stored_volume, rolled_volume)``.
    """
    stored = stored_hours.select(
        "symbol",
        "hour",
        F.col("num_transactions").alias("stored_transactions"),
        F.col("total_volume").alias("stored_volume"),
        F.lit(True).alias("_in_store"),
    )
    rolled = rolled_hours.select(
        "symbol",
        "hour",
        F.col("num_transactions").alias("rolled_transactions"),
        F.col("total_volume").alias("rolled_volume"),
        F.lit(True).alias("_in_rollup"),
    )
    both = stored.join(rolled, ["symbol", "hour"], "full_outer")
    agree = (
        F.col("_in_store").isNotNull()
        & F.col("_in_rollup").isNotNull()
        & F.col("stored_transactions").eqNullSafe(F.col("rolled_transactions"))
        & F.col("stored_volume").eqNullSafe(F.col("rolled_volume"))
    )
    return both.where(~agree).select(
        "symbol",
        "hour",
        "stored_transactions",
        "rolled_transactions",
        "stored_volume",
        "rolled_volume",
    )


def store_rows(store: str, bars: DataFrame, bucket: str) -> DataFrame:
    """Bars tagged with their store name, with the bucket column named ``bucket``."""
    return bars.select(
        F.lit(store).alias("store"),
        "symbol",
        F.col(bucket).alias("bucket"),
        F.col("num_transactions").cast("bigint").alias("num_transactions"),
        F.col("total_volume").cast("bigint").alias("total_volume"),
    )
