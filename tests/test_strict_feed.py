"""Text that only looks like JSON, old files, absurd sizes and tables that jobs write."""

from __future__ import annotations

import datetime as dt

import os
import time
from collections import defaultdict

import pytest

from tests.conftest import sample
from tickstream.functions.times import parse_trade_time
from tickstream.operators import bars, frames, records
from tickstream.plans import batch, stores
from tickstream.schemas import FEED_FRAMES
from tickstream.session import ensure_utc
from tickstream.sources import tables
from tickstream.sources.streams import stream_feed_frames

TRADE = '{"timestamp":"2026-03-02T10:00:00","symbol":"A","side":"Buy","size":1,"price":2.5}'
# Deliberately broken frames, made up for the test, and whether each decodes.
FRAMES = {
    '{"table":"trade","data":[%s]}' % TRADE: True,
    ' {"table":"trade","data":[%s]}\n' % TRADE: True,
    '{"table":"trade","data":[%s]}]' % TRADE: False,
    '{"table":"trade","data":[%s]}] junk' % TRADE: False,
    '{"table":"trade"},{"table":"trade"}': False,
    "{'table':'trade','data':[]}": False,
    '{"table":"trade","data":[{"price":+INF}]}': False,
    '{"table":"trade","data":[{"price":-Infinity,"symbol":"INF \\" +INF"}]}': True,
    '{"table":"trade","data":[%s]}' % TRADE.replace('"size":1', '"size":1,"size":2'): True,
    "null": False,
    "": False,
}


def test_only_whole_json_objects_decode(spark):
    ensure_utc(spark)
    now = dt.datetime(2026, 3, 2)
    df = spark.createDataFrame([(i, now, text) for i, text in enumerate(FRAMES)], FEED_FRAMES)
    got = {r.frame_seq for r in frames.decoded_frames(df).collect()}
    assert got == {i for i, good in enumerate(FRAMES.values()) if good}
    assert {r.frame_seq for r in frames.rejected_frames(df).collect()} == set(range(len(FRAMES))) - got
    assert [r["size"] for r in frames.frames_to_trades(df).orderBy("frame_seq").collect()] == [1, 1, 2]
    bodies = spark.createDataFrame([(TRADE.encode(),), ((TRADE + "]").encode(),)], "value binary")
    assert records.valid_trades(records.parse_records(bodies)).count() == 1


def test_trade_time_ends_with_the_text(spark):
    df = spark.createDataFrame([("2026-03-02T10:00:00",), ("2026-03-02T10:00:00\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_trade_time(df.t)).collect()] == [False, True]


def test_sizes_beyond_64_bits_do_not_stop_bars(spark):
    at = dt.datetime(2026, 3, 2)
    rows = [("A", at, 2**63 - 1)] * 2 + [("B", at, 2**63 - 1), ("B", at, 1), ("B", at, -1)]
    got = bars.minute_bars(spark.createDataFrame(rows, "symbol string, made_at timestamp, size long")).collect()
    assert {r.symbol: (r.num_transactions, r.total_volume) for r in got} == {"A": (2, None), "B": (3, 2**63 - 1)}


def test_streams_read_old_files(spark, tmp_path):
    now = dt.datetime(2026, 3, 2)
    for i in range(2):
        spark.createDataFrame([(i, now, "{}")], FEED_FRAMES).coalesce(1).write.parquet(str(tmp_path / f"in/{i}"))
    for file in (tmp_path / "in/1").glob("part-*"):
        os.utime(file, (time.time() - 8 * 86400,) * 2)
    frames_in = stream_feed_frames(spark, str(tmp_path / "in/*"), max_files_per_trigger=1)
    query = frames_in.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True)
    query.start(str(tmp_path / "out")).awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


@pytest.mark.parametrize("job", [batch.frames_rejected, batch.trade_record_rejects, batch.trade_records_publish])
def test_jobs_store_what_they_return(spark, tmp_path, job):
    out = str(tmp_path / "table")
    rows = job(spark, sample("sf0.01"), out)
    assert rows.count() == spark.read.parquet(out).count() > 0


def valid(spark, records_in):
    ensure_utc(spark)
    return records.valid_trades(records.parse_records(records_in)).collect()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_price_candles(spark, folder):
    hours = defaultdict(list)
    for r in valid(spark, tables.read_trade_records(spark, sample(folder))):
        if 0 < r.price < float("inf") and r["size"] > 0:
            hours[r.symbol, r.made_at.replace(minute=0, second=0, microsecond=0)].append(r)
    got = {(r.symbol, r.hour): r for r in batch.price_candles(spark, sample(folder)).collect()}
    assert got.keys() == hours.keys() and got
    for key, trades in hours.items():
        trades.sort(key=lambda r: (r.made_at, r.topic_partition, r.record_offset))
        prices, row = [r.price for r in trades], got[key]
        assert (row.open_price, row.close_price) == (prices[0], prices[-1])
        assert (row.high_price, row.low_price) == (max(prices), min(prices))
        assert (row.num_transactions, row.total_volume) == (len(trades), sum(r["size"] for r in trades))
        assert row.vwap == pytest.approx(sum(r.price * r["size"] for r in trades) / row.total_volume)


def test_archive_counts_each_record_once(spark):
    folder, want = sample("sf0.01"), defaultdict(lambda: [0, 0])
    rows = valid(spark, tables.read_trade_archive(spark, folder))
    once = {(r.topic_partition, r.record_offset): r for r in rows}
    assert len(once) < len(rows)
    for r in once.values():
        minute = r.made_at.replace(second=0, microsecond=0)
        for key in (("minute_bar_store", r.symbol, minute), ("hour_bar_store", r.symbol, minute.replace(minute=0))):
            want[key][0] += 1
            want[key][1] += r["size"]
    got = stores.archive_bar_rebuild(spark, folder).collect()
    assert {(r.store, r.symbol, r.bucket): [r.num_transactions, r.total_volume] for r in got} == want

