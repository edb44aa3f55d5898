"""The trade reports over stored bars, as lazy DataFrames.

Every report takes an ``as_of`` instant (text, datetime, or None for now).
``H`` and ``M`` are ``as_of`` floored to the hour and to the minute, in UTC.
Ranges are half-open, ``start <= bucket < end``:

* hourly trade counts and hourly volume: ``[H-7h, H-1h)``, skipping the current
  and the previous hour;
* hourly stats: ``[H-12h, H)``, skipping only the current hour;
* recent trade count of one symbol: ``[M-(minutes+1), M-1)`` minutes;
* top symbols by volume: the trailing sixty complete minutes ``[M-60, M)``.

Stored rows are returned as stored (bigint, nulls kept); hours or minutes
without a stored row are absent, not zero. When the bars come from a store
partitioned by ``bar_date``, the range also prunes partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.times import as_utc, floor_hour, floor_minute

PARTITION_COLUMN = "bar_date"

HOURLY_LOOKBACK_HOURS = 6
STATS_LOOKBACK_HOURS = 12
TOP_LOOKBACK_MINUTES = 60


def in_range(bars: DataFrame, bucket: str, start: Column, end: Column) -> DataFrame:
    """Rows with ``start <= bucket < end``; also prunes ``bar_date`` partitions when present."""
    cond = (F.col(bucket) >= start) & (F.col(bucket) < end)
    if PARTITION_COLUMN in bars.columns:
        cond = cond & (F.col(PARTITION_COLUMN) >= F.to_date(start)) & (F.col(PARTITION_COLUMN) <= F.to_date(end))
    return bars.where(cond)


def hour_bounds(as_of, back_hours: int, skip_hours: int) -> tuple[Column, Column]:
    """``[H - back_hours - skip_hours, H - skip_hours)`` as UTC instants."""
    t = as_utc(as_of)
    if t is not None:
        h = floor_hour(t)
        return (
            F.lit(h - dt.timedelta(hours=back_hours + skip_hours)),
            F.lit(h - dt.timedelta(hours=skip_hours)),
        )
    h = F.date_trunc("hour", F.current_timestamp())
    return (
        h - F.make_dt_interval(F.lit(0), F.lit(back_hours + skip_hours)),
        h - F.make_dt_interval(F.lit(0), F.lit(skip_hours)),
    )


def minute_bounds(as_of, back_minutes: int, skip_minutes: int) -> tuple[Column, Column]:
    """``[M - back_minutes - skip_minutes, M - skip_minutes)`` as UTC instants."""
    t = as_utc(as_of)
    if t is not None:
        m = floor_minute(t)
        return (
            F.lit(m - dt.timedelta(minutes=back_minutes + skip_minutes)),
            F.lit(m - dt.timedelta(minutes=skip_minutes)),
        )
    m = F.date_trunc("minute", F.current_timestamp())
    return (
        m - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(back_minutes + skip_minutes)),
        m - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(skip_minutes)),
    )


def _hour_rows(hour_bars: DataFrame, as_of, back: int, skip: int, measures: list[str]) -> DataFrame:
    start, end = hour_bounds(as_of, back, skip)
    return in_range(hour_bars, "hour", start, end).select(
        "symbol", "hour", *[F.col(m).cast("bigint").alias(m) for m in measures]
    )


def hourly_trade_counts(hour_bars: DataFrame, as_of=None) -> DataFrame:
    """``(symbol, hour, num_transactions)`` for the six full hours before the previous hour."""
    return _hour_rows(hour_bars, as_of, HOURLY_LOOKBACK_HOURS, 1, ["num_transactions"])


def hourly_volume(hour_bars: DataFrame, as_of=None) -> DataFrame:
    """``(symbol, hour, total_volume)`` for the six full hours before the previous hour."""
    return _hour_rows(hour_bars, as_of, HOURLY_LOOKBACK_HOURS, 1, ["total_volume"])


def hourly_stats(hour_bars: DataFrame, as_of=None) -> DataFrame:
    """``(symbol, hour, num_transactions, total_volume)`` for the twelve full hours before the current one."""
    return _hour_rows(hour_bars, as_of, STATS_LOOKBACK_HOURS, 0, ["num_transactions", "total_volume"])


def series_by_symbol(rows: DataFrame, bucket: str = "hour") -> DataFrame:
    """Nest report rows into one row per symbol: ``(symbol, series)`` oldest first.

    The series holds the report's other columns as structs led by the bucket,
    so sorting the array sorts by time. A report range bounds each series
    (at most one element per stored hour in the range).
    """
    fields = [c for c in rows.columns if c not in ("symbol", bucket)]
    return rows.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct(bucket, *fields))).alias("series")
    )


def recent_trade_count(minute_bars: DataFrame, symbol: str, minutes: int, as_of=None) -> DataFrame:
    """One row ``(symbol, num_trades)``: trades of ``symbol`` over the last ``minutes``
    complete minutes before the previous minute. Unknown symbols and empty ranges give 0.
    """
    if minutes is None or int(minutes) < 1:
        raise ValueError("minutes must be at least 1")
    start, end = minute_bounds(as_of, int(minutes), 1)
    rows = in_range(minute_bars.where(F.col("symbol") == F.lit(symbol)), "minute", start, end)
    return rows.agg(F.coalesce(F.sum("num_transactions"), F.lit(0)).cast("bigint").alias("num_trades")).select(
        F.lit(symbol).alias("symbol"), "num_trades"
    )


def symbol_activity(minute_bars: DataFrame, minutes: int, as_of=None) -> DataFrame:
    """``(symbol, series)`` of the stored minutes among the last ``minutes`` complete ones."""
    if minutes is None or int(minutes) < 1:
        raise ValueError("minutes must be at least 1")
    start, end = minute_bounds(as_of, int(minutes), 0)
    measures = [F.col(m).cast("bigint").alias(m) for m in ("num_transactions", "total_volume")]
    return series_by_symbol(in_range(minute_bars, "minute", start, end).select("symbol", "minute", *measures), "minute")


def volume_by_symbol(minute_bars: DataFrame, start: Column, end: Column) -> DataFrame:
    """``(symbol, total_volume)`` summed over ``[start, end)``; all-null volumes total 0, and sums past 64 bits are null."""
    return (
        in_range(minute_bars, "minute", start, end)
        .groupBy("symbol")
        .agg(F.coalesce(F.sum(F.col("total_volume").cast("decimal(38,0)")), F.lit(0)).try_cast("bigint").alias("total_volume"))
    )


def top_symbols_by_volume(minute_bars: DataFrame, top_n: int, as_of=None) -> DataFrame:
    """``(rank, symbol, total_volume)`` of the ``top_n`` symbols over the trailing sixty minutes.

    Ties break by symbol in code-point order; the limit is the report's
    point, and ranks are numbered after it, over at most ``top_n`` rows.
    """
    if top_n is None or int(top_n) < 1:
        raise ValueError("top_n must be at least 1")
    start, end = minute_bounds(as_of, TOP_LOOKBACK_MINUTES, 0)
    ordering = [F.col("total_volume").desc(), F.col("symbol").asc()]
    top = volume_by_symbol(minute_bars, start, end).orderBy(*ordering).limit(int(top_n))
    return top.select(
        F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"), "symbol", "total_volume"
    )


def top_symbols_timeline(minute_bars: DataFrame, top_n: int) -> DataFrame:
    """``(at, rank, symbol, total_volume)``: what ``top_symbols_by_volume`` gives at every minute with bars in range.

    A bar adds its volume to its symbol's total from the next minute on and takes it away an hour later. Only at
    these instants does a total change; it is then repeated for the minutes up to the next one.
    """
    if top_n is None or int(top_n) < 1:
        raise ValueError("top_n must be at least 1")

    def change(after: int, sign: int) -> Column:
        at = F.date_trunc("minute", "minute") + F.make_dt_interval(mins=F.lit(after))
        volume = F.coalesce(F.col("total_volume"), F.lit(0)).cast("decimal(38,0)")
        return F.struct(at.alias("at"), (volume * sign).cast("decimal(38,0)").alias("volume"), F.lit(sign).alias("bars"))

    changes = minute_bars.select("symbol", F.inline(F.array(change(1, 1), change(TOP_LOOKBACK_MINUTES + 1, -1))))
    changes = changes.groupBy("symbol", "at").agg(F.sum("volume").alias("volume"), F.sum("bars").alias("bars"))
    of_symbol = Window.partitionBy("symbol").orderBy("at")
    totals = changes.select(
        "symbol",
        "at",
        F.lead("at").over(of_symbol).alias("next"),
        F.sum("volume").over(of_symbol).try_cast("bigint").alias("total_volume"),
        F.sum("bars").over(of_symbol).alias("bars"),
    ).where("bars > 0")
    minute = F.make_dt_interval(mins=F.lit(1))
    by_minute = totals.select(F.explode(F.sequence("at", F.col("next") - minute, minute)).alias("at"), "symbol", "total_volume")
    order = Window.partitionBy("at").orderBy(F.desc("total_volume"), "symbol")
    return by_minute.select("at", F.row_number().over(order).alias("rank"), "symbol", "total_volume").where(F.col("rank") <= int(top_n))


def volume_totals(hour_bars: DataFrame) -> DataFrame:
    """``(level, symbol, day, num_transactions, total_volume)`` by symbol and day, by symbol, by day and over all.

    ``level`` tells a total from a group whose symbol is null. Sums past 64 bits are null.
    """

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0).cast("decimal(38,0)"))

    measures = ("num_transactions", "total_volume")
    days = hour_bars.groupBy("symbol", F.to_date("hour").alias("day")).agg(
        *[F.sum(F.col(name).cast("decimal(28,0)")).alias(name) for name in measures]
    )
    grouped = days.groupingSets([["symbol", "day"], ["symbol"], ["day"], []], "symbol", "day").agg(
        F.grouping_id().alias("totals"), *[total(name).try_cast("bigint").alias(name) for name in measures]
    )
    level = F.element_at(F.array(*map(F.lit, ("symbol_day", "symbol", "day", "all"))), F.col("totals").cast("int") + 1)
    return grouped.select(level.alias("level"), "symbol", "day", *measures)


def bar_range(minute_bars: DataFrame, symbol: str, start, end) -> DataFrame:
    """Stored minute bars of one exact ``symbol`` with ``start <= minute < end``."""
    rows = in_range(
        minute_bars.where(F.col("symbol") == F.lit(symbol)), "minute", F.lit(as_utc(start)), F.lit(as_utc(end))
    )
    return rows.select("symbol", "minute", "num_transactions", "total_volume")


def symbol_volume_in_range(minute_bars: DataFrame, start, end) -> DataFrame:
    """Total stored volume per symbol over ``[start, end)``, unranked."""
    return volume_by_symbol(minute_bars, F.lit(as_utc(start)), F.lit(as_utc(end)))


def trade_count_in_range(minute_bars: DataFrame, start, end) -> DataFrame:
    """One row ``num_trades``: stored trade count over ``[start, end)`` across all symbols."""
    rows = in_range(minute_bars, "minute", F.lit(as_utc(start)), F.lit(as_utc(end)))
    return rows.agg(F.coalesce(F.sum("num_transactions"), F.lit(0)).cast("bigint").alias("num_trades"))


def lookback_bounds(instants: DataFrame, column: str = "as_of", minutes: int = 720) -> DataFrame:
    """For each distinct instant, the ranges the five bar reports read with it as ``as_of``.

    ``minutes`` is the recent trade count's lookback. Columns ``as_of`` and
    ``q1_start`` .. ``q5_end``; every range includes its start and excludes its end.
    """

    def hours(n: int) -> Column:
        return F.make_dt_interval(F.lit(0), F.lit(n))

    def mins(n: int) -> Column:
        return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(n))

    h = F.date_trunc("hour", "as_of")
    m = F.date_trunc("minute", "as_of")
    return (
        instants.select(F.col(column).alias("as_of"))
        .distinct()
        .select(
            "as_of",
            (h - hours(HOURLY_LOOKBACK_HOURS + 1)).alias("q1_start"),
            (h - hours(1)).alias("q1_end"),
            (h - hours(STATS_LOOKBACK_HOURS)).alias("q3_start"),
            h.alias("q3_end"),
            (m - mins(minutes + 1)).alias("q4_start"),
            (m - mins(1)).alias("q4_end"),
            (m - mins(TOP_LOOKBACK_MINUTES)).alias("q5_start"),
            m.alias("q5_end"),
        )
    )


def report_snapshot(
    minute_bars: DataFrame,
    hour_bars: DataFrame,
    cache: DataFrame,
    as_of=None,
    symbol: str = "ETHUSD",
    minutes: int = 720,
    top_n: int = 3,
) -> DataFrame:
    """All six reports as one DataFrame, for a dashboard that reads the live stores.

    One row per report row: ``(report, symbol, bucket, num_transactions,
    total_volume, rank, buy_price, sell_price)``, with null where a report has
    no such column. The stores may be written at the same time.
    """
    from tickstream.operators.prices import current_price

    columns = {
        "symbol": "string",
        "bucket": "timestamp",
        "num_transactions": "bigint",
        "total_volume": "bigint",
        "rank": "int",
        "buy_price": "double",
        "sell_price": "double",
    }

    def shaped(name: str, df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
        renames = renames or {}
        present = {renames.get(c, c): c for c in df.columns}
        return df.select(
            F.lit(name).alias("report"),
            *[(F.col(present[c]) if c in present else F.lit(None)).cast(t).alias(c) for c, t in columns.items()],
        )

    parts = [
        shaped("hourly_trade_counts", hourly_trade_counts(hour_bars, as_of), {"hour": "bucket"}),
        shaped("hourly_volume", hourly_volume(hour_bars, as_of), {"hour": "bucket"}),
        shaped("hourly_stats", hourly_stats(hour_bars, as_of), {"hour": "bucket"}),
        shaped(
            "recent_trade_count",
            recent_trade_count(minute_bars, symbol, minutes, as_of),
            {"num_trades": "num_transactions"},
        ),
        shaped("top_symbols_by_volume", top_symbols_by_volume(minute_bars, top_n, as_of)),
        shaped("current_price", current_price(cache, symbol)),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
