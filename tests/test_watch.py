"""Streams that watch the topic, on small landed files with restarts; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.rows import python_rows, spark_rows
from tickstream.sources.streams import file_stream, stream_trade_records
from tickstream.sources.versions import versions
from tickstream.streaming import bursts
from tickstream.streaming.watch import busy_spells, read_undelivered, start_silence_alarms, start_undelivered_watch

AVAILABLE_NOW = {"availableNow": True}
RECORD = "topic_partition int, record_offset long, published_at timestamp, value binary"


def at(hour, minute=0, second=0):
    return dt.datetime(2024, 1, 1, hour, minute, second)


def record(published_at, symbol="A", made_at=None, size=1):
    body = {"timestamp": f"{(made_at or published_at).isoformat()}Z", "symbol": symbol, "side": "Buy", "size": size, "price": 1.0}
    return (0, 0, published_at, bytearray(json.dumps(body).encode() if symbol else b"junk"))


def test_one_alarm_for_each_silence(spark):
    root = tempfile.mkdtemp(prefix="silence-")
    days = [[record(at(1)), record(at(1, 30), "B")], [record(at(2)), record(at(2), "B")], [record(at(8), None)], [record(at(9)), record(at(15), None)]]
    for i, day in enumerate(days):  # each run goes on from the checkpoint of the one before
        spark.createDataFrame(day, RECORD).write.parquet(f"{root}/in/{i}")
        records = stream_trade_records(spark, f"{root}/in/*/*.parquet")
        start_silence_alarms(records, f"{root}/out", f"{root}/ck", trigger=AVAILABLE_NOW, state_partitions=2).awaitTermination()
        if i == 2:  # raised during the silence, at exactly six hours
            assert spark_rows(spark.read.parquet(f"{root}/out")) == python_rows([("A", at(2), at(8)), ("B", at(2), at(8))])
    assert spark_rows(spark.read.parquet(f"{root}/out")) == python_rows([("A", at(2), at(8)), ("B", at(2), at(8)), ("A", at(9), at(15))])


@given(st.lists(st.integers(0, 60), min_size=1), st.integers(1, 9))
def test_spells_found_in_pieces_are_those_of_all_times(times, patience):
    times = np.array(times, "datetime64[us]")
    as_spells = lambda t: np.column_stack([t, t])
    whole = busy_spells(as_spells(times), np.timedelta64(patience, "us"))
    pieces = np.zeros((0, 2), "datetime64[us]")
    for i in range(0, len(times), 3):
        pieces = busy_spells(np.concatenate([pieces, as_spells(times[i : i + 3])]), np.timedelta64(patience, "us"))
    ordered = np.unique(times).astype(int)
    breaks = np.flatnonzero(np.diff(ordered) > patience)
    assert whole.astype(int).tolist() == np.column_stack([ordered[np.r_[0, breaks + 1]], ordered[np.r_[breaks, -1]]]).tolist()
    assert len(pieces) >= len(whole) and set(whole[-1]) <= set(pieces.ravel())


def test_missing_and_late_records_are_reported_once(spark):
    root = tempfile.mkdtemp(prefix="undelivered-")
    sent_type, came_type = "frame_seq long, position int, symbol string, sent_at timestamp", "frame_seq long, position int, arrived_at timestamp"
    sent = [[(1, 0, "A", at(1)), (1, 1, "A", at(1)), (2, 0, "B", at(1))], [(3, 0, "A", at(3)), (4, 0, "A", at(9))]]
    came = [[(1, 0, at(2))], [(1, 1, at(2, 0, 1)), (4, 0, at(9))]]
    for i, (s, c) in enumerate(zip(sent, came)):
        spark.createDataFrame(s, sent_type).write.parquet(f"{root}/sent/{i}")
        spark.createDataFrame(c, came_type).write.parquet(f"{root}/came/{i}")
        streams = [file_stream(spark, f"{root}/{name}/*/*.parquet", spark.createDataFrame([], t).schema) for name, t in (("sent", sent_type), ("came", came_type))]
        start_undelivered_watch(*streams, f"{root}/out", f"{root}/ck", trigger=AVAILABLE_NOW, state_partitions=2).awaitTermination()
    want = [(1, 1, "A", at(1), at(2, 0, 1)), (2, 0, "B", at(1), None), (3, 0, "A", at(3), None)]
    assert spark_rows(read_undelivered(spark, f"{root}/out")) == python_rows(want)


def test_late_trades_extend_and_join_bursts(spark, monkeypatch):
    monkeypatch.setattr(bursts, "COMPACT_AFTER", 2)
    root = tempfile.mkdtemp(prefix="bursts-")
    batches = [[at(10), at(10, 20), at(12)], [at(10, 10)], [at(9, 49, 59), at(12, 10)], [at(10, 30, 1)], [at(12, 5)]]
    for i, times in enumerate(batches):
        spark.createDataFrame([record(at(20), made_at=t, size=2) for t in times], RECORD).write.parquet(f"{root}/in/{i}")
        records = stream_trade_records(spark, f"{root}/in/*/*.parquet")
        bursts.start_trading_bursts(records, f"{root}/out", f"{root}/ck", trigger=AVAILABLE_NOW).awaitTermination()
        if i == 1:
            assert spark_rows(bursts.read_bursts(spark, f"{root}/out")) == python_rows([("A", at(10), at(10, 20), 3, 6), ("A", at(12), at(12), 1, 2)])
    want = [("A", at(9, 49, 59), at(9, 49, 59), 1, 2), ("A", at(10), at(10, 20), 3, 6), ("A", at(10, 30, 1), at(10, 30, 1), 1, 2), ("A", at(12), at(12, 10), 3, 6)]
    assert spark_rows(bursts.read_bursts(spark, f"{root}/out")) == python_rows(want)
    assert len(versions(spark, f"{root}/out")) < 2 * len(batches)


def test_a_batch_is_read_once_for_its_bursts(spark):
    root = tempfile.mkdtemp(prefix="bursts-")
    spark.createDataFrame([record(at(hour)) for hour in range(1, 8)], RECORD).coalesce(1).write.parquet(f"{root}/in/0")
    records = stream_trade_records(spark, f"{root}/in/*/*.parquet")
    query = bursts.start_trading_bursts(records, f"{root}/out", f"{root}/ck", trigger=AVAILABLE_NOW)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 7
    assert bursts.read_bursts(spark, f"{root}/out").count() == 7
