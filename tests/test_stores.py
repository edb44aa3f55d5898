"""Keyed store jobs: upserts replace by key, keep the rest, and are idempotent."""

from __future__ import annotations

import datetime as dt
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import pyoracle as po
from tests.conftest import sample
from tests.rows import diff, plain, python_rows, spark_rows
from tickstream.plans import stores
from tickstream.sources.stores import compact_bar_store, read_bar_store, upsert_bars
from tickstream.sources.versions import versions


def widened(rows, bucket):
    return [(r["symbol"], plain(r[bucket]), r["num_transactions"], r["total_volume"]) for r in rows]


def merged(stored, fresh):
    out = {(r[0], r[1]): r for r in stored}
    out.update({(r[0], r[1]): r for r in fresh})
    return list(out.values())


@pytest.fixture(scope="module")
def topic():
    path = sample("sf0.01")
    trades = po.valid(po.parse_records(po.table(path, "trade_records")))
    return path, trades


def test_minute_bar_upsert_replaces_and_is_idempotent(spark, topic):
    path, trades = topic
    store_dir = tempfile.mkdtemp(prefix="store-")
    want = python_rows(merged(widened(po.table(path, "minute_bar_store"), "minute"), po.bars(trades, po.minute_floor)))
    first = spark_rows(stores.minute_bar_upsert(spark, path, store_dir))
    assert first == want, diff(first, want)
    again = spark_rows(stores.minute_bar_upsert(spark, path, store_dir))
    assert again == want, diff(again, want)


def test_hour_bar_upsert(spark, topic):
    path, trades = topic
    want = python_rows(merged(widened(po.table(path, "hour_bar_store"), "hour"), po.bars(trades, po.hour_floor)))
    got = spark_rows(stores.hour_bar_upsert(spark, path))
    assert got == want, diff(got, want)


def test_bar_backfill_twice_equals_once(spark, topic):
    path, trades = topic
    store_dir = tempfile.mkdtemp(prefix="store-")
    minutes = merged(widened(po.table(path, "minute_bar_store"), "minute"), po.bars(trades, po.minute_floor))
    hours = merged(widened(po.table(path, "hour_bar_store"), "hour"), po.bars(trades, po.hour_floor))
    want = python_rows([("minute_bar_store", *r) for r in minutes] + [("hour_bar_store", *r) for r in hours])
    assert spark_rows(stores.bar_backfill(spark, path, store_dir)) == want
    got = spark_rows(stores.bar_backfill(spark, path, store_dir))
    assert got == want, diff(got, want)


def test_price_cache_upsert(spark):
    path = sample("sf0.01")
    latest = po.latest_prices(po.frames_to_trades(po.table(path, "feed_frames")))
    cache = {r["cache_key"]: r["price_text"] for r in po.table(path, "price_cache")}
    fresh = {key: price for _s, _d, key, price, _f, _p in latest}
    store_dir = tempfile.mkdtemp(prefix="store-")
    for _ in range(2):
        got = {r.cache_key: r.price_text for r in stores.price_cache_upsert(spark, path, store_dir).collect()}
        assert set(got) == set(cache) | set(fresh)
        for key, text in got.items():
            if key in fresh:
                value = float(text)
                assert po.finite_or_nan(value) == po.finite_or_nan(fresh[key]), (key, text)
            else:
                assert text == cache[key]


def test_feed_bars_batch(spark):
    path = sample("sf0.01")
    trades = []
    for seq, pos, ts, symbol, side, size, price in po.frames_to_trades(po.table(path, "feed_frames")):
        made_at = po.parse_time(ts)
        if symbol in po.SUBSCRIBED and None not in (made_at, side, size, price):
            trades.append((seq, pos, made_at, symbol, side, size, price))
    want = [("minute_bar_store", *r) for r in po.bars(trades, po.minute_floor)]
    want += [("hour_bar_store", *r) for r in po.bars(trades, po.hour_floor)]
    got = spark_rows(stores.feed_bars_batch(spark, path))
    assert got == python_rows(want), diff(got, python_rows(want))


def test_readers_find_all_bars_while_others_are_written(spark):
    path = tempfile.mkdtemp(prefix="store-") + "/minutes"
    schema = "symbol string, minute timestamp, num_transactions long, total_volume long"

    def bars(volume):
        return spark.createDataFrame([("ETHUSD", dt.datetime(2024, 1, 1, 10, m), 1, volume) for m in range(50)], schema)

    upsert_bars(spark, bars(0), path, "minute")
    with ThreadPoolExecutor(1) as pool:
        writer = pool.submit(lambda: [upsert_bars(spark, bars(n), path, "minute") for n in range(1, 16)])
        while not writer.done():
            assert read_bar_store(spark, path, "minute").count() == 50
        writer.result()
    assert {r.total_volume for r in read_bar_store(spark, path, "minute").collect()} == {15}
    before = spark_rows(read_bar_store(spark, path, "minute"))
    compact_bar_store(spark, path, "minute")
    assert spark_rows(read_bar_store(spark, path, "minute")) == before


def test_compacted_stores_stay_small_and_readable(spark):
    path = tempfile.mkdtemp(prefix="store-") + "/minutes"
    schema = "symbol string, minute timestamp, num_transactions long, total_volume long"
    sizes = []
    for n in range(12):
        upsert_bars(spark, spark.createDataFrame([(f"S{n % 3}", dt.datetime(2024, 1, 1), 1, n)], schema), path, "minute")
        if n % 3 == 2:
            reader = read_bar_store(spark, path, "minute")  # begun before the compaction
            compact_bar_store(spark, path, "minute")
            assert {r.total_volume for r in reader.collect()} == {n - 2, n - 1, n}
            sizes.append(len(versions(spark, path)))
    assert {r.symbol: r.total_volume for r in read_bar_store(spark, path, "minute").collect()} == {"S0": 9, "S1": 10, "S2": 11}
    assert sizes[1:] == sizes[1:2] * 3
    compact_bar_store(spark, path, "minute")  # nothing new: nothing to do
    assert len(versions(spark, path)) == sizes[-1]


def test_store_compaction_equals_backfill(spark, topic):
    path, _ = topic
    got, want = spark_rows(stores.bar_store_compaction(spark, path)), spark_rows(stores.bar_backfill(spark, path))
    assert got == want, diff(got, want)


def test_retention_moves_old_minutes_into_hours(spark):
    path = sample("odd")
    cutoff = dt.datetime(2026, 3, 5)
    minutes, hours = (widened(po.table(path, f"{b}_bar_store"), b) for b in ("minute", "hour"))
    rolled = {}
    for symbol, minute, count, volume in minutes:
        if minute < cutoff:
            of_hour = rolled.setdefault((symbol, minute.replace(minute=0)), [None, None])
            for i, value in enumerate((count, volume)):
                of_hour[i] = value if of_hour[i] is None else of_hour[i] + (value or 0)
    known = {(r[0], r[1]) for r in hours}
    want = [("minute_bar_store", *r) for r in set(minutes) if r[1] >= cutoff]
    want += [("hour_bar_store", *r) for r in set(hours)] + [("hour_bar_store", *k, *v) for k, v in rolled.items() if k not in known]
    store_dir = tempfile.mkdtemp(prefix="store-")
    for _ in range(2):
        got = spark_rows(stores.bar_retention(spark, path, store_dir))
        assert got == python_rows(want), diff(got, python_rows(want))
    with pytest.raises(ValueError):
        stores.bar_retention(spark, path, store_dir, keep_days=0)


def test_hours_with_absurd_sizes(spark):
    root = tempfile.mkdtemp(prefix="store-")
    huge = 2**63 - 1
    trades = [("ETHUSD", dt.datetime(2024, 1, 1, 10, m), size) for m, size in ((0, huge), (0, huge), (1, -huge), (2, 5))]
    frame = spark.createDataFrame(trades, "symbol string, made_at timestamp, size long")
    stores.upsert_both(spark, frame, f"{root}/minutes", f"{root}/hours")
    minutes = {r.minute.minute: r.total_volume for r in read_bar_store(spark, f"{root}/minutes", "minute").collect()}
    assert minutes == {0: None, 1: -huge, 2: 5}
    assert [r.total_volume for r in read_bar_store(spark, f"{root}/hours", "hour").collect()] == [None]


def test_tasks_that_read_a_store_group_nothing(spark, tmp_path):
    rows = [("A", dt.datetime(2024, 1, 1, 10, minute), 1, 1) for minute in range(9)]
    bars = spark.createDataFrame(rows, "symbol string, minute timestamp, num_transactions long, total_volume long")
    upsert_bars(spark, bars, f"{tmp_path}/bars", "minute")
    plan = read_bar_store(spark, f"{tmp_path}/bars", "minute")._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Aggregate(") < plan.index("Exchange hashpartitioning") < plan.index("FileScan")
