"""Feed frame and topic record jobs against the brute-force Python rules."""

from __future__ import annotations

import json

import pytest

from tests import pyoracle as po
from tests.conftest import sample
from tests.rows import diff, python_rows, spark_rows
from tickstream.plans import batch

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = sample(request.param)
    return path, po.table(path, "feed_frames"), po.table(path, "trade_records")


def check(df, rows):
    got, want = spark_rows(df), python_rows(rows)
    assert got == want, diff(got, want)


def test_frames_decode(spark, folder):
    path, frames, _ = folder
    check(batch.frames_decode(spark, path), po.frames_decode(frames))


def test_frames_rejected(spark, folder):
    path, frames, _ = folder
    check(batch.frames_rejected(spark, path), po.frames_rejected(frames))


def test_trade_frames(spark, folder):
    path, frames, _ = folder
    want = [(s, r, n) for s, r, tag, n in po.frames_decode(frames) if tag == "trade"]
    check(batch.trade_frames(spark, path), want)


def test_frames_to_trades(spark, folder):
    path, frames, _ = folder
    check(batch.frames_to_trades(spark, path), po.frames_to_trades(frames))


def test_feed_quality_daily(spark, folder):
    path, frames, _ = folder
    day = {f["frame_seq"]: f["received_at"].date() for f in frames}
    text = {f["frame_seq"]: f["frame"] for f in frames}
    decoded, trades = po.frames_decode(frames), po.frames_to_trades(frames)
    trade_seqs = [d[0] for d in decoded if d[2] == "trade"]
    first = {}
    for seq in sorted(text):
        first.setdefault(text[seq], seq)
    days = {d: [0] * 9 for d in day.values()}

    def count(column, seqs):
        for seq in seqs:
            days[day[seq]][column] += 1

    count(0, text)
    count(1, [r[0] for r in po.frames_rejected(frames)])
    count(2, trade_seqs)
    count(3, [d[0] for d in decoded if d[2] != "trade"])
    count(4, [seq for seq in trade_seqs if first[text[seq]] < seq])
    for seq, _, tag, size in decoded:
        days[day[seq]][5] += (size or 0) if tag == "trade" else 0
    for trade in trades:
        days[day[trade[0]]][5] -= 1
        wanted = trade[3] in po.SUBSCRIBED
        complete = po.parse_time(trade[2]) is not None and all(v is not None for v in trade[3:])
        days[day[trade[0]]][6 if not wanted else 8 if complete else 7] += 1
    check(batch.feed_quality_daily(spark, path), [(d, *counts) for d, counts in days.items()])


def test_subscribed_trades(spark, folder):
    path, frames, _ = folder
    want = [t for t in po.frames_to_trades(frames) if t[3] in po.SUBSCRIBED]
    check(batch.subscribed_trades(spark, path), want)


def test_latest_prices(spark, folder):
    path, frames, _ = folder
    check(batch.latest_prices(spark, path), po.latest_prices(po.frames_to_trades(frames)))


def test_published_records_round_trip(spark, folder):
    path, frames, _ = folder
    want = [t for t in po.frames_to_trades(frames) if t[3] in po.SUBSCRIBED]
    got = []
    for row in batch.trade_records_publish(spark, path).collect():
        body = json.loads(bytes(row.value).decode("utf-8"))
        assert sorted(body) == sorted(po.FIELDS)
        got.append((row.frame_seq, row.position, *[body[k] for k in po.FIELDS]))
    got = [(s, p, ts, sym, side, size, None if price is None else float(price)) for s, p, ts, sym, side, size, price in got]
    assert python_rows(got) == python_rows(want)


def test_feed_valid_trades(spark, folder):
    path, frames, _ = folder
    want = []
    for seq, pos, ts, symbol, side, size, price in po.frames_to_trades(frames):
        made_at = po.parse_time(ts)
        if symbol in po.SUBSCRIBED and None not in (made_at, side, size, price):
            want.append((seq, pos, made_at, symbol, side, size, price))
    check(batch.feed_valid_trades(spark, path), want)


def test_trade_records_parse(spark, folder):
    path, _, records = folder
    check(batch.trade_records_parse(spark, path), po.parse_records(records))


def test_valid_trades(spark, folder):
    path, _, records = folder
    check(batch.valid_trades(spark, path), po.valid(po.parse_records(records)))


def test_trade_record_rejects(spark, folder):
    path, _, records = folder
    check(batch.trade_record_rejects(spark, path), po.rejects(records))


def test_minute_and_hour_bars(spark, folder):
    path, _, records = folder
    trades = po.valid(po.parse_records(records))
    check(batch.minute_bars(spark, path), po.bars(trades, po.minute_floor))
    check(batch.hour_bars(spark, path), po.bars(trades, po.hour_floor))
