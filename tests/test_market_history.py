"""Spreads, price summaries, the ranking timeline, totals and repairs."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import defaultdict

import pytest

from tests import pyoracle as po
from tests.conftest import sample
from tests.rows import diff, python_rows, spark_rows
from tickstream.operators import price_summaries, reports
from tickstream.operators.bars import minute_bars
from tickstream.operators.spreads import trade_spreads
from tickstream.plans import batch
from tickstream.plans.stores import repair_late_bars
from tickstream.sources.stores import read_bar_store, upsert_bars

TRADE = "topic_partition int, record_offset long, made_at timestamp, symbol string, side string, size long, price double"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def priced(request):
    """Sample folder and its valid trades with a finite positive price: (partition, offset, made_at, symbol, side, size, price)."""
    path = sample(request.param)
    return path, [t for t in po.valid(po.parse_records(po.table(path, "trade_records"))) if 0 < t[6] < float("inf")]


def spreads(trades):
    last, out = {}, []
    for part, offset, at, symbol, side, _size, price in sorted(trades, key=lambda t: (t[2], t[0], t[1])):
        if side in ("Buy", "Sell"):
            other = last.get((symbol, "Sell" if side == "Buy" else "Buy"))
            gap = None if other is None else price - other if side == "Buy" else other - price
            out.append((part, offset, at, symbol, side, price, other, gap))
            last[symbol, side] = price
    return python_rows(out)


def test_spreads_of_topic(spark, priced):
    path, trades = priced
    got, want = spark_rows(batch.trade_spreads(spark, path)), spreads(trades)
    assert got == want, diff(got, want)


def test_spreads_across_silent_days_and_ties(spark):
    # Made-up trades: equal times, a side that is silent for two days, large offsets, and unusable prices.
    t = lambda day, hour, second=0: dt.datetime(2024, 1, day, hour, 0, second)
    rows = [(0, 2**62, t(1, 1), "A", "Buy", 1, 9.0), (1, 1, t(1, 1), "A", "Sell", 1, 8.0), (0, 3, t(1, 1), "A", "Buy", 1, 7.0),
            (0, 4, t(3, 5), "A", "Sell", 1, 6.0), (0, 5, t(3, 5, 1), "a", "Buy", 1, 5.0), (0, 6, t(4, 5), "A", "Buy", 0, 4.0),
            (0, 7, t(4, 4), "A", "Sell", 1, float("nan")), (0, 8, t(4, 4), "A", "sell", 1, 1.0), (0, 9, t(4, 4), "A", "Sell", 1, -1.0)]
    got = spark_rows(trade_spreads(spark.createDataFrame(rows, TRADE)))
    assert got == spreads([r for r in rows if r[6] > 0])


def test_price_distribution(spark, priced):
    path, trades = priced
    prices = defaultdict(list)
    for _part, _offset, at, symbol, _side, size, price in trades:
        if size > 0:
            hour = at.replace(minute=0, second=0, microsecond=0)
            for period, start in (("hour", hour), ("day", hour.replace(hour=0)), ("month", hour.replace(hour=0, day=1))):
                prices[symbol, period, start].append(price)
    got = batch.price_distribution(spark, path).collect()
    assert len(got) == len(prices)
    for row in got:
        of_row = prices[tuple(row)[:3]]
        assert row.num_transactions == len(of_row) and row.p05 <= row.p50 <= row.p95
        for q, price in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            below, upto = (sum(c(p) for p in of_row) / len(of_row) for c in (price.__gt__, price.__ge__))
            assert below <= q + 0.01 and upto >= q - 0.01


def test_summaries_of_many_trades_stay_accurate(spark):
    trades = spark.range(300_000).selectExpr(
        "'A' symbol", "timestamp_seconds(1704067200 + id % 2000000) made_at", "1L size", "CAST(1 + id * 7919 % 300000 AS DOUBLE) price"
    )
    month = price_summaries.price_distribution(price_summaries.hourly_summaries(trades)).where("period = 'month'").first()
    for q, price in ((0.05, month.p05), (0.5, month.p50), (0.95, month.p95)):
        assert abs(price / 300_000 - q) < 0.01


def test_timeline_equals_the_report_at_each_minute(spark):
    at = lambda h, m: dt.datetime(2024, 1, 1, h, m)
    rows = [("A", at(10, 0), 1, 5), ("A", at(10, 30), 1, -7), ("B", at(10, 1), 1, None), ("b", at(10, 59), 1, 5), (None, at(11, 0), 1, 5), ("A", at(13, 0), 1, 2**62), ("A", at(13, 1), 1, 2**62)]
    bars = spark.createDataFrame(rows, "symbol string, minute timestamp, num_transactions long, total_volume long").cache()
    got = [tuple(r) for r in reports.top_symbols_timeline(bars, 2).orderBy("at", "rank").collect()]
    assert {r[0] for r in got} == {at(10, 1) + dt.timedelta(minutes=i) for i in range(120)} | {at(13, 1) + dt.timedelta(minutes=i) for i in range(61)}
    for minute in (at(10, 1), at(10, 2), at(10, 31), at(11, 0), at(11, 1), at(11, 30), at(12, 0), at(13, 2), at(14, 1)):
        assert [r[1:] for r in got if r[0] == minute] == [tuple(r) for r in reports.top_symbols_by_volume(bars, 2, minute).collect()]
    with pytest.raises(ValueError):
        reports.top_symbols_timeline(bars, 0)


def test_totals_tell_null_symbols_apart(spark):
    rows = [(None, dt.datetime(2024, 1, 1, 5), 1, 2**63 - 1), ("A", dt.datetime(2024, 1, 1, 6), None, 1), ("A", dt.datetime(2024, 1, 2), 2, None)]
    bars = spark.createDataFrame(rows, "symbol string, hour timestamp, num_transactions long, total_volume long")
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert spark_rows(reports.volume_totals(bars)) == python_rows([
        ("symbol_day", None, first, 1, 2**63 - 1), ("symbol_day", "A", first, 0, 1), ("symbol_day", "A", second, 2, 0),
        ("symbol", None, None, 1, 2**63 - 1), ("symbol", "A", None, 2, 1), ("day", None, first, 1, None), ("day", None, second, 2, 0),
        ("all", None, None, 3, None)])
    assert reports.volume_totals(bars.limit(0)).count() == 0


def test_repair_rebuilds_only_touched_bars(spark):
    root = tempfile.mkdtemp(prefix="repair-")
    at = lambda m, s=0: dt.datetime(2024, 1, 1, 10, m, s)
    trades = spark.createDataFrame([(at(0, 1), "A", 1), (at(0, 2), "A", 2), (at(1), "A", 4), (at(2), "B", 8)], "made_at timestamp, symbol string, size long")
    upsert_bars(spark, minute_bars(trades.where("size IN (1, 4)")), f"{root}/store", "minute")
    upsert_bars(spark, minute_bars(trades.where("size = 4").selectExpr("made_at", "symbol", "77L size")), f"{root}/store", "minute")
    late = trades.where("size IN (2, 8)")
    got = spark_rows(repair_late_bars(spark, trades, late, f"{root}/store", "minute", f"{root}/first"))
    assert got == python_rows([("A", at(0), 1, 1, 1, 2, 3), ("B", at(2), 1, None, None, 1, 8)])
    stored = spark_rows(read_bar_store(spark, f"{root}/store", "minute").drop("bar_date"))
    assert stored == python_rows([("A", at(0), 2, 3), ("A", at(1), 1, 77), ("B", at(2), 1, 8)])  # the wrong bar was not touched
    repair_late_bars(spark, trades, late, f"{root}/store", "minute", f"{root}/second")
    assert spark_rows(read_bar_store(spark, f"{root}/store", "minute").drop("bar_date")) == stored
