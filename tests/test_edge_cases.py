"""Decoding, validation and report rules on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tickstream.operators import frames as frame_ops
from tickstream.operators import prices as price_ops
from tickstream.operators import records as record_ops
from tickstream.operators import reports
from tickstream.schemas import FEED_FRAMES, PRICE_CACHE, TRADE_RECORDS, bar_schema

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def frames_df(spark, texts):
    return spark.createDataFrame([(i, T0, t) for i, t in enumerate(texts)], FEED_FRAMES)


def records_df(spark, bodies):
    rows = [(0, i, T0, None if b is None else bytearray(b if isinstance(b, bytes) else b.encode())) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, TRADE_RECORDS)


# Feed frames, topic records and cache entries in this file are made up for the tests.
TRADE = '{"timestamp": "2024-01-01T10:00:10.000Z", "symbol": "ETHUSD", "side": "Buy", "size": 3, "price": 2301.55}'


def test_frames_that_are_not_one_object_are_rejected(spark):
    texts = [
        '{"table": "trade", "data": []}',
        '  {"table": "trade", "data": []}\n',
        '{"table": "trade", "data": []} junk',
        '{"table": "trade", "data": []}}',
        '[{"table": "trade", "data": []}]',
        '{"table": "trade", "data": [',
        "", "null", "ping", "5", '"text"', "true",
        '{"table": "trade", "data": [{"price": NaN}]}',
    ]
    df = frames_df(spark, texts)
    decoded = sorted(r.frame_seq for r in frame_ops.decoded_frames(df).collect())
    rejected = sorted(r.frame_seq for r in frame_ops.rejected_frames(df).collect())
    assert decoded == [0, 1, 12]
    assert rejected == [2, 3, 4, 5, 6, 7, 8, 9, 10, 11]


def test_table_tag_and_data_size_follow_json_types(spark):
    texts = [
        '{"table": "trade", "data": [1, 2, 3]}',
        '{"table": "Trade", "data": {"a": 1}}',
        '{"table": 5}',
        '{"data": []}',
    ]
    got = {r.frame_seq: (r.table_tag, r.data_size) for r in frame_ops.decoded_frames(frames_df(spark, texts)).collect()}
    assert got == {0: ("trade", 3), 1: ("Trade", None), 2: (None, None), 3: (None, 0)}
    assert [r.frame_seq for r in frame_ops.trade_frames(frames_df(spark, texts)).collect()] == [0]


def test_trade_elements_keep_position_and_strict_types(spark):
    frame = (
        '{"table": "trade", "data": ['
        + TRADE + ", 7, "
        '{"timestamp": 1704103210, "symbol": null, "side": "BUY", "size": 1.5, "price": "2.5"}, '
        '{"timestamp": "t", "symbol": "A", "side": "Sell", "size": 3.0, "price": NaN}, '
        '{"timestamp": "t", "symbol": "A", "side": "Sell", "price": 1}, '
        '{"timestamp": "t", "symbol": "A", "side": "Sell", "size": 99999999999999999999, "price": -Infinity}'
        "]}"
    )
    rows = {r.position: r for r in frame_ops.frames_to_trades(frames_df(spark, [frame])).collect()}
    assert sorted(rows) == [0, 2, 3, 5]
    assert (rows[0].symbol, rows[0].size, rows[0].price) == ("ETHUSD", 3, 2301.55)
    assert (rows[2].timestamp, rows[2].symbol, rows[2].side, rows[2].size, rows[2].price) == (None, None, "BUY", None, None)
    assert rows[3].size is None and math.isnan(rows[3].price)
    assert rows[5].size is None and rows[5].price == float("-inf")


def test_subscribed_symbols_match_exactly(spark):
    symbols = ["ETHUSD", " ETHUSD", "ethusd", "ETHUSD​", "ＥTHUSD", "XBTUSD", "", "SOLUSD"]
    data = ", ".join(
        f'{{"timestamp": "t", "symbol": "{s}", "side": "Buy", "size": 1, "price": 1}}' for s in symbols
    )
    df = frames_df(spark, ['{"table": "trade", "data": [' + data + "]}"])
    got = sorted(r.symbol for r in frame_ops.subscribed(frame_ops.frames_to_trades(df)).collect())
    assert got == ["ETHUSD", "SOLUSD"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-01T10:00:10Z", dt.datetime(2024, 1, 1, 10, 0, 10)),
        ("2024-01-01T10:00:10.5Z", dt.datetime(2024, 1, 1, 10, 0, 10, 500000)),
        ("2024-01-01T10:00:10.123456Z", dt.datetime(2024, 1, 1, 10, 0, 10, 123456)),
        ("2024-01-01T12:00:00+02:00", dt.datetime(2024, 1, 1, 10, 0, 0)),
        ("2024-01-01T08:30:00-01:30", dt.datetime(2024, 1, 1, 10, 0, 0)),
        ("2024-01-01T10:00:00", dt.datetime(2024, 1, 1, 10, 0, 0)),
        ("2024-01-01T10:00:10.1234567Z", None),
        ("2024-01-01 10:00:10Z", None),
        ("2024/01/01T10:00:10Z", None),
        ("1704103210", None),
        ("2024-02-30T10:00:00Z", None),
        ("2024-01-01T24:00:00Z", None),
        ("0000-01-01T10:00:00Z", None),
        ("junk", None),
        ("", None),
    ],
)
def test_trade_time_format(spark, text, expected):
    body = TRADE.replace("2024-01-01T10:00:10.000Z", text)
    row = record_ops.parse_records(records_df(spark, [body])).first()
    assert row.made_at == expected


def test_record_validation_and_rejects(spark):
    bodies = [
        TRADE,
        TRADE.replace('"size": 3', '"size": 0'),
        TRADE.replace('"size": 3', '"size": 3000000000'),
        TRADE.replace('"size": 3', '"size": "5"'),
        TRADE.replace('"price": 2301.55', '"price": NaN'),
        TRADE.replace('"price": 2301.55', '"price": null'),
        TRADE.replace('"side": "Buy"', '"side": ""'),
        TRADE[:-5],
        "[" + TRADE + "]",
        "",
        None,
        b'{"timestamp": "2024-01-01T10:00:10Z", "symbol": "ETH\xff", "side": "Buy", "size": 1, "price": 1}',
        '{"extra": 1, ' + TRADE[1:],
    ]
    records = records_df(spark, bodies)
    valid = sorted(r.record_offset for r in record_ops.valid_trades(record_ops.parse_records(records)).collect())
    assert valid == [0, 1, 2, 4, 6, 11, 12]
    rejects = {r.record_offset: r for r in record_ops.rejected_records(records).collect()}
    assert sorted(rejects) == [3, 5, 7, 8, 9, 10]
    assert rejects[3].bad_fields == ["size"]
    assert rejects[5].bad_fields == ["price"]
    assert rejects[7].bad_fields == ["made_at", "symbol", "side", "size", "price"]
    assert rejects[10].value is None
    symbol = [r.symbol for r in record_ops.parse_records(records).collect() if r.record_offset == 11][0]
    assert symbol == "ETH�"


def test_published_record_round_trips(spark):
    frame = '{"table": "trade", "data": [' + TRADE.replace('"price": 2301.55', '"price": NaN').replace(
        "ETHUSD", "SOLUSD"
    ) + ', {"timestamp": null, "symbol": "ETHUSD", "side": "Sell", "size": null, "price": 1.0E-7}]}'
    trades = frame_ops.frames_to_trades(frames_df(spark, [frame]))
    published = frame_ops.publish_records(trades).withColumnRenamed("position", "pos")
    back = {r.pos: r for r in record_ops.parse_records(published).collect()}
    assert math.isnan(back[0].price) and back[0].size == 3
    assert back[1].price == 1.0e-7 and back[1].size is None and back[1].made_at is None


def test_latest_price_is_last_to_arrive(spark):
    texts = [
        '{"table": "trade", "data": [{"timestamp": "2024-01-01T11:00:00Z", "symbol": "A", "side": "Buy", "size": 1, "price": 1.0}]}',
        '{"table": "trade", "data": [{"timestamp": "2024-01-01T09:00:00Z", "symbol": "A", "side": "Buy", "size": 1, "price": 2.0},'
        ' {"timestamp": "junk", "symbol": "A", "side": "Buy", "size": 1.5, "price": 3.0},'
        ' {"timestamp": "t", "symbol": "A", "side": "Buy", "size": 1, "price": null},'
        ' {"timestamp": "t", "symbol": "A", "side": "BUY", "size": 1, "price": 0}]}',
    ]
    got = {(r.symbol, r.side): (r.price, r.frame_seq, r.position) for r in
           price_ops.latest_prices(frame_ops.frames_to_trades(frames_df(spark, texts))).collect()}
    assert got == {("A", "Buy"): (3.0, 1, 1), ("A", "BUY"): (0.0, 1, 3)}


def test_price_text_both_ways(spark):
    cache = spark.createDataFrame(
        [("A_Buy", " 1.5 "), ("A_Sell", "nan"), ("B_Buy", '"2.5"'), ("B_Sell", ""), ("C_Buy", "0.0"),
         ("C_Sell", "INF"), ("C_BUY", "9"), ("_Sell", "4"), ("D_", "5")],
        PRICE_CACHE,
    )
    got = {r.symbol: (r.buy_price, r.sell_price) for r in price_ops.current_prices_all(cache).collect()}
    assert got["A"][0] == 1.5 and math.isnan(got["A"][1])
    assert got["B"] == (None, None)
    assert got["C"] == (0.0, float("inf"))
    assert got[""] == (None, 4.0)
    assert set(got) == {"A", "B", "C", ""}
    one = price_ops.current_price(cache, "Z").collect()
    assert [tuple(r) for r in one] == [("Z", None, None)]
    prices = spark.createDataFrame([(1.0e-7,), (3122.34,), (float("nan"),), (float("-inf"),)], "price double")
    from tickstream.functions.prices import price_to_text, text_to_price
    texts = [r[0] for r in prices.select(price_to_text(F.col("price"))).collect()]
    assert texts[2] == "nan" and texts[3] == "-inf"
    assert [float(t) for t in texts[:2]] == [1.0e-7, 3122.34]
    back = prices.select(text_to_price(price_to_text(F.col("price")))).collect()
    assert back[0][0] == 1.0e-7 and math.isnan(back[2][0])


def minute_store(spark, rows):
    return spark.createDataFrame(rows, bar_schema("minute"))


def test_report_ranges_are_half_open(spark):
    as_of = "2024-01-30T23:30:30Z"
    rows = [
        ("ETHUSD", dt.datetime(2024, 1, 30, 22, 30), 1, 10),
        ("ETHUSD", dt.datetime(2024, 1, 30, 23, 29), 2, 20),
        ("ETHUSD", dt.datetime(2024, 1, 30, 23, 30), 4, 40),
        ("XBTUSD", dt.datetime(2024, 1, 30, 22, 29), 8, 80),
        ("XBTUSD", dt.datetime(2024, 1, 30, 23, 0), 16, None),
        ("DOGE", dt.datetime(2024, 1, 30, 23, 0), 1, 30),
        ("ADA", dt.datetime(2024, 1, 30, 23, 0), 1, 30),
    ]
    store = minute_store(spark, rows)
    top = [tuple(r) for r in reports.top_symbols_by_volume(store, 10, as_of).collect()]
    assert top == [(1, "ADA", 30), (2, "DOGE", 30), (3, "ETHUSD", 30), (4, "XBTUSD", 0)]
    assert [tuple(r) for r in reports.top_symbols_by_volume(store, 1, as_of).collect()] == [(1, "ADA", 30)]
    count = reports.recent_trade_count(store, "ETHUSD", 60, as_of).collect()
    assert [tuple(r) for r in count] == [("ETHUSD", 1)]
    assert [tuple(r) for r in reports.recent_trade_count(store, "nope", 5, as_of).collect()] == [("nope", 0)]
    with pytest.raises(ValueError):
        reports.top_symbols_by_volume(store, 0, as_of)
    with pytest.raises(ValueError):
        reports.recent_trade_count(store, "ETHUSD", 0, as_of)


def test_hour_reports_and_series(spark):
    as_of = "2024-01-30T17:45:30Z"
    hours = spark.createDataFrame(
        [("A", dt.datetime(2024, 1, 30, h), h, None if h == 12 else 10 * h) for h in range(3, 18)],
        bar_schema("hour"),
    )
    counts = sorted(r.hour.hour for r in reports.hourly_trade_counts(hours, as_of).collect())
    assert counts == [10, 11, 12, 13, 14, 15]
    stats = sorted(r.hour.hour for r in reports.hourly_stats(hours, as_of).collect())
    assert stats == list(range(5, 17))
    series = reports.series_by_symbol(reports.hourly_volume(hours, as_of)).collect()
    assert len(series) == 1
    assert [(s.hour.hour, s.total_volume) for s in series[0].series] == [
        (10, 100), (11, 110), (12, None), (13, 130), (14, 140), (15, 150)
    ]
