"""Named batch jobs over a folder of tables (one Parquet table per name).

Each job takes ``(spark, tables_dir)`` plus keyword parameters and returns a
lazy DataFrame; nothing is collected. The report jobs default to a fixed
``as_of`` inside the sample feed's span so that their output is
reproducible; pass ``as_of=None`` to report against the cluster clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators import bars as bar_ops
from tickstream.operators import feed_quality
from tickstream.operators import frames as frame_ops
from tickstream.operators import price_summaries, reports
from tickstream.operators import prices as price_ops
from tickstream.operators import records as record_ops
from tickstream.operators import spreads as spread_ops
from tickstream.session import ensure_utc, new_run_dir
from tickstream.sources.tables import (
    read_feed_frames,
    read_hour_bar_store,
    read_minute_bar_store,
    read_price_cache,
    read_trade_records,
)

# Report parameters used when none are given: an instant inside the sample
# feed's fortnight, the most traded symbol, twelve hours of minutes, top three.
DEFAULT_AS_OF = "2026-03-12T17:45:30Z"
DEFAULT_SYMBOL = "ETHUSD"
DEFAULT_MINUTES = 720
DEFAULT_TOP_N = 3
DEFAULT_SCAN_RANGE = ("2026-03-05T22:00:00Z", "2026-03-06T02:00:00Z")
DEFAULT_DAY_RANGE = ("2026-03-10T00:00:00Z", "2026-03-11T00:00:00Z")


def _stored(spark: SparkSession, rows: DataFrame, name: str, out: str | None) -> DataFrame:
    """Write ``rows`` to a new table, ``out`` or a folder of its own among the job state, and read it."""
    path = out or new_run_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


# ---------------------------------------------------------------- feed frames


def frames_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames that decode as one JSON object, with their table tag and data array size."""
    ensure_utc(spark)
    return frame_ops.decoded_frames(read_feed_frames(spark, tables_dir))


def frames_rejected(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the frames that are not one complete JSON object, verbatim, to a quarantine table; returns it."""
    ensure_utc(spark)
    return _stored(spark, frame_ops.rejected_frames(read_feed_frames(spark, tables_dir)), "rejected_frames", out)


def trade_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded frames tagged exactly ``trade``."""
    ensure_utc(spark)
    return frame_ops.trade_frames(read_feed_frames(spark, tables_dir))


def frames_to_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per complete trade element of every trade frame."""
    ensure_utc(spark)
    return frame_ops.frames_to_trades(read_feed_frames(spark, tables_dir))


def subscribed_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed trades of the four subscribed symbols."""
    ensure_utc(spark)
    return frame_ops.subscribed(frame_ops.frames_to_trades(read_feed_frames(spark, tables_dir)))


def _published(spark: SparkSession, tables_dir: str) -> DataFrame:
    trades = frame_ops.subscribed(frame_ops.frames_to_trades(read_feed_frames(spark, tables_dir)))
    return frame_ops.publish_records(trades)


def trade_records_publish(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the subscribed feed trades as flat UTF-8 JSON topic records; returns what was written."""
    ensure_utc(spark)
    return _stored(spark, _published(spark, tables_dir), "trade_topic", out)


def feed_valid_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid typed trades of the subscribed feed after the publish and parse round trip."""
    ensure_utc(spark)
    parsed = record_ops.parse_records(_published(spark, tables_dir))
    return record_ops.valid_trades(parsed).select(
        "frame_seq", "position", "made_at", "symbol", "side", "size", "price"
    )


def latest_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last-arriving price per exact (symbol, side) over all feed trades."""
    ensure_utc(spark)
    return price_ops.latest_prices(frame_ops.frames_to_trades(read_feed_frames(spark, tables_dir)))


def feed_quality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account for every frame and trade of the feed by day: rejected, ignored, sent again, dropped or passed on."""
    ensure_utc(spark)
    return feed_quality.daily_feed_quality(read_feed_frames(spark, tables_dir))


# --------------------------------------------------------------- trade topic


def trade_records_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record with its five fields parsed strictly (nulls where malformed)."""
    ensure_utc(spark)
    return record_ops.parse_records(read_trade_records(spark, tables_dir))


def valid_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records whose five fields all parse."""
    ensure_utc(spark)
    parsed = record_ops.parse_records(read_trade_records(spark, tables_dir))
    return record_ops.valid_trades(parsed).drop("published_at")


def trade_record_rejects(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the records failing validation, and the fields that did not parse, to a quarantine table; returns it."""
    ensure_utc(spark)
    return _stored(spark, record_ops.rejected_records(read_trade_records(spark, tables_dir)), "rejected_records", out)


def topic_valid_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trades of the whole topic, the input of every bar job."""
    return record_ops.valid_trades(record_ops.parse_records(read_trade_records(spark, tables_dir)))


def minute_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol minute bars of every valid trade in the topic (no lateness limit)."""
    ensure_utc(spark)
    return bar_ops.minute_bars(topic_valid_trades(spark, tables_dir))


def price_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly opening, highest, lowest and closing price of every symbol, with traded value."""
    ensure_utc(spark)
    return bar_ops.price_candles(topic_valid_trades(spark, tables_dir))


def hour_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol hour bars of every valid trade in the topic (no lateness limit)."""
    ensure_utc(spark)
    return bar_ops.hour_bars(topic_valid_trades(spark, tables_dir))


def lookback_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report ranges for each distinct publication instant of the topic."""
    ensure_utc(spark)
    instants = read_trade_records(spark, tables_dir).select(F.col("published_at").alias("as_of"))
    return reports.lookback_bounds(instants, minutes=DEFAULT_MINUTES)


# ---------------------------------------------------------------- bar stores


def hour_bars_from_minute_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored minute bars rolled up to hours."""
    ensure_utc(spark)
    return bar_ops.hours_from_minutes(read_minute_bar_store(spark, tables_dir))


def bar_consistency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hour bars that disagree with the rollup of the stored minute bars, or lack a side."""
    ensure_utc(spark)
    rolled = bar_ops.hours_from_minutes(read_minute_bar_store(spark, tables_dir))
    return bar_ops.audit_hours(read_hour_bar_store(spark, tables_dir), rolled)


def bar_range_scan(
    spark: SparkSession, tables_dir: str, symbol: str = DEFAULT_SYMBOL, start=None, end=None
) -> DataFrame:
    """Stored minute bars of one symbol over a half-open range."""
    ensure_utc(spark)
    start = start or DEFAULT_SCAN_RANGE[0]
    end = end or DEFAULT_SCAN_RANGE[1]
    return reports.bar_range(read_minute_bar_store(spark, tables_dir), symbol, start, end)


def symbol_volume_in_range(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Stored minute volume per symbol over a range, unranked."""
    ensure_utc(spark)
    start = start or DEFAULT_DAY_RANGE[0]
    end = end or DEFAULT_DAY_RANGE[1]
    return reports.symbol_volume_in_range(read_minute_bar_store(spark, tables_dir), start, end)


def trade_count_in_range(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Stored trade count over a range, all symbols together."""
    ensure_utc(spark)
    start = start or DEFAULT_DAY_RANGE[0]
    end = end or DEFAULT_DAY_RANGE[1]
    return reports.trade_count_in_range(read_minute_bar_store(spark, tables_dir), start, end)


# ------------------------------------------------------------------- reports


def hourly_trade_counts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    ensure_utc(spark)
    return reports.hourly_trade_counts(read_hour_bar_store(spark, tables_dir), as_of)


def hourly_volume(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    ensure_utc(spark)
    return reports.hourly_volume(read_hour_bar_store(spark, tables_dir), as_of)


def hourly_stats(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    ensure_utc(spark)
    return reports.hourly_stats(read_hour_bar_store(spark, tables_dir), as_of)


def hourly_trade_counts_series(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.series_by_symbol(hourly_trade_counts(spark, tables_dir, as_of))


def hourly_volume_series(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.series_by_symbol(hourly_volume(spark, tables_dir, as_of))


def hourly_stats_series(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.series_by_symbol(hourly_stats(spark, tables_dir, as_of))


def symbol_activity_series(
    spark: SparkSession, tables_dir: str, minutes: int = DEFAULT_MINUTES, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Every symbol's stored trade count and volume by minute over the trailing ``minutes``."""
    ensure_utc(spark)
    return reports.symbol_activity(read_minute_bar_store(spark, tables_dir), minutes, as_of)


def recent_trade_count(
    spark: SparkSession,
    tables_dir: str,
    symbol: str = DEFAULT_SYMBOL,
    minutes: int = DEFAULT_MINUTES,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    ensure_utc(spark)
    return reports.recent_trade_count(read_minute_bar_store(spark, tables_dir), symbol, minutes, as_of)


def top_symbols_by_volume(
    spark: SparkSession, tables_dir: str, top_n: int = DEFAULT_TOP_N, as_of=DEFAULT_AS_OF
) -> DataFrame:
    ensure_utc(spark)
    return reports.top_symbols_by_volume(read_minute_bar_store(spark, tables_dir), top_n, as_of)


def current_price(spark: SparkSession, tables_dir: str, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """The cached buy and sell price of one symbol (one row, nulls when absent)."""
    ensure_utc(spark)
    return price_ops.current_price(read_price_cache(spark, tables_dir), symbol)


def current_prices_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buy and sell price side by side for every symbol in the price cache."""
    ensure_utc(spark)
    return price_ops.current_prices_all(read_price_cache(spark, tables_dir))


def trade_spreads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spread between buyers' and sellers' prices at every trade of the topic."""
    ensure_utc(spark)
    records = read_trade_records(spark, tables_dir).drop("published_at")
    return spread_ops.trade_spreads(record_ops.valid_trades(record_ops.parse_records(records)))


def price_distribution(spark: SparkSession, tables_dir: str, summaries: str | None = None) -> DataFrame:
    """Typical and extreme prices by hour, day and month, from the hourly summaries written to ``summaries``."""
    ensure_utc(spark)
    records = read_trade_records(spark, tables_dir).select("value")
    hourly = price_summaries.hourly_summaries(record_ops.valid_trades(record_ops.parse_records(records)))
    return price_summaries.price_distribution(_stored(spark, hourly, "price_summaries", summaries))


def top_symbols_timeline(spark: SparkSession, tables_dir: str, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """The most traded symbols of the trailing hour, at every minute of the stored history."""
    ensure_utc(spark)
    return reports.top_symbols_timeline(read_minute_bar_store(spark, tables_dir), top_n)


def volume_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and volumes of the stored hours with all subtotals."""
    ensure_utc(spark)
    return reports.volume_totals(read_hour_bar_store(spark, tables_dir))
