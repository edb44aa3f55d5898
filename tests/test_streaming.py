"""The streaming bar and price jobs on small landed files, one file per micro-batch."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from tickstream.schemas import PUBLISHED_RECORDS
from tickstream.sources.stores import read_bar_store, read_price_cache_store, upsert_bars
from tickstream.sources.streams import (
    from_headers,
    kafka_source_options,
    stream_feed_frames,
    stream_trade_records,
    with_headers,
)
from tickstream.streaming import bars as bar_streams
from tickstream.streaming import feed as feed_streams
from tickstream.streaming.service import start_trade_service

AVAILABLE_NOW = {"availableNow": True}

# One symbol's trades as (time of day, size), one list per micro-batch; made up for the tests.
TRACE = [
    [("10:00:10", 1), ("10:00:50", 2)],
    [("10:02:00", 4)],
    [("10:00:20", 8)],
    [("10:00:30", 16), ("10:01:30", 32)],
    [("10:05:00", 64)],
]


def land(spark, root, batches, make_row, schema):
    for i, batch in enumerate(batches):
        out = f"{root}/{i:03d}"
        spark.createDataFrame([make_row(i, j, item) for j, item in enumerate(batch)], schema).coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            os.utime(os.path.join(out, name), (1_600_000_000 + i, 1_600_000_000 + i))
    return f"{root}/*/*.parquet"


def record(i, j, item):
    t, size = item
    body = {"timestamp": f"2024-01-01T{t}Z", "symbol": "ETHUSD", "side": "Buy", "size": size, "price": 1.0}
    return (0, 100 * i + j, dt.datetime(2024, 1, 1, 10), bytearray(json.dumps(body).encode()))


SCHEMA = "topic_partition int, record_offset long, published_at timestamp, value binary"


def test_lateness_trace_emits_each_bar_once(spark):
    root = tempfile.mkdtemp(prefix="trace-")
    glob = land(spark, f"{root}/landing", TRACE, record, SCHEMA)
    records = stream_trade_records(spark, glob, max_files_per_trigger=1)
    query = bar_streams.start_bar_files(
        records, f"{root}/bars", f"{root}/ck", "1 minute", "1 minute", "minute", AVAILABLE_NOW
    )
    query.awaitTermination()
    got = sorted((r.minute.strftime("%H:%M"), r.num_transactions, r.total_volume)
                 for r in spark.read.parquet(f"{root}/bars").collect())
    assert got == [("10:00", 3, 11), ("10:01", 1, 32), ("10:02", 1, 4)]


def bars_and_late(spark, root, batches, emit_when_idle=True, **options):
    """Minute bars and offsets of late trades after streaming ``batches``, one per micro-batch."""
    glob = land(spark, f"{root}/landing", batches, record, SCHEMA)
    bar_streams.start_bar_upserts(
        stream_trade_records(spark, glob, max_files_per_trigger=1), f"{root}/store", f"{root}/ck", "1 minute", "1 minute",
        "minute", AVAILABLE_NOW, emit_when_idle, late_path=f"{root}/late", state_partitions=2, **options,
    ).awaitTermination()
    bars = {r.minute.strftime("%H:%M"): (r.num_transactions, r.total_volume) for r in read_bar_store(spark, f"{root}/store", "minute").collect()}
    return bars, sorted(r.record_offset for r in bar_streams.read_late_trades(spark, f"{root}/late").collect())


def test_late_trades_are_those_that_bars_lack(spark):
    bars, late = bars_and_late(spark, tempfile.mkdtemp(prefix="late-"), TRACE)
    assert bars == {"10:00": (3, 11), "10:01": (1, 32), "10:02": (1, 4)} and late == [300]


def test_late_trades_after_an_idle_gap(spark):
    # While the feed is idle, Spark runs a batch without data, which lets the watermark pass one batch earlier.
    root = tempfile.mkdtemp(prefix="gap-")
    first = [[("10:00:10", 1)], [("10:05:00", 2)]]
    assert bars_and_late(spark, root, first) == ({"10:00": (1, 1)}, [])
    for i, batch in ((2, [("10:00:20", 4), ("10:05:30", 8)]), (3, [("10:09:00", 16)])):
        out = f"{root}/landing/{i:03d}"
        spark.createDataFrame([record(i, j, item) for j, item in enumerate(batch)], SCHEMA).coalesce(1).write.parquet(out)
    bar_streams.start_bar_upserts(
        stream_trade_records(spark, f"{root}/landing/*/*.parquet"), f"{root}/store", f"{root}/ck", "1 minute", "1 minute",
        "minute", AVAILABLE_NOW, late_path=f"{root}/late",
    ).awaitTermination()
    bars = {r.minute.strftime("%H:%M"): r.total_volume for r in read_bar_store(spark, f"{root}/store", "minute").collect()}
    assert bars == {"10:00": 1, "10:05": 10}
    assert [r.record_offset for r in bar_streams.read_late_trades(spark, f"{root}/late").collect()] == [200]


def test_bars_and_late_trades_share_one_parse(spark):
    root = tempfile.mkdtemp(prefix="parse-")
    glob = land(spark, f"{root}/landing", TRACE, record, SCHEMA)
    query = bar_streams.start_bar_upserts(
        stream_trade_records(spark, glob), f"{root}/store", f"{root}/ck", "1 minute", "1 minute", "minute", AVAILABLE_NOW,
        late_path=f"{root}/late", state_partitions=2,
    )
    query.awaitTermination()
    plan = query._jsq.streamingQuery().lastExecution().executedPlan().toString()
    assert plan.count("from_json") == 1 and "ReusedExchange" in plan


def test_repeated_records_count_once(spark):
    # The second batch repeats the first; a trade whose own time is past, but not its bar, still counts.
    root = tempfile.mkdtemp(prefix="again-")
    batches = [TRACE[0], [*TRACE[0], ("10:01:50", 4)], [("10:01:01", 8), *TRACE[0]], [("10:09:00", 16)]]
    key = lambda i, j, item: (0, item[1], *record(i, j, item)[2:])
    glob = land(spark, f"{root}/landing", batches, key, SCHEMA)
    records = stream_trade_records(spark, glob, max_files_per_trigger=1)
    bar_streams.start_bar_upserts(
        records, f"{root}/store", f"{root}/ck", "1 minute", "1 minute", "minute", AVAILABLE_NOW,
        trade_key=("topic_partition", "record_offset"),
    ).awaitTermination()
    bars = {r.minute.strftime("%H:%M"): (r.num_transactions, r.total_volume) for r in read_bar_store(spark, f"{root}/store", "minute").collect()}
    assert bars == {"10:00": (2, 3), "10:01": (2, 12)}


def test_kafka_headers_carry_the_identity_of_a_trade(spark):
    rows = [(2**40, 3, bytearray(b"{}")), (1, 0, bytearray(b""))]
    records = spark.createDataFrame(rows, PUBLISHED_RECORDS)
    assert from_headers(with_headers(records)).collect() == records.collect()
    foreign = spark.sql("SELECT CAST('x' AS BINARY) value, CAST(NULL AS ARRAY<STRUCT<key: STRING, value: BINARY>>) headers")
    assert [tuple(r)[:2] for r in from_headers(foreign).collect()] == [(None, None)]


def trade_frame(i, j, item):
    data = [{"timestamp": f"2024-01-01T{t}Z", "symbol": "ETHUSD", "side": "Buy", "size": size, "price": 1.0} for t, size in [item]]
    return (100 * i + j, dt.datetime(2024, 1, 1, 10), json.dumps({"table": "trade", "data": data}))


def test_service_ends_with_its_failure_and_goes_on(spark):
    root = tempfile.mkdtemp(prefix="service-")
    schema = "frame_seq long, received_at timestamp, frame string"
    glob = land(spark, f"{root}/frames", TRACE, trade_frame, schema)
    frames = stream_feed_frames(spark, glob)
    failed = []

    def fail_once(session, bars, path, bucket):
        upsert_bars(session, bars, path, bucket)
        if bucket == "minute" and not failed:
            failed.append(True)
            raise RuntimeError("made-up failure")

    queries = start_trade_service(frames, f"{root}/out", state_partitions=2, upsert=fail_once)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        bar_streams.run_together(queries)
    assert not any(query.isActive for query in queries)

    queries = start_trade_service(frames, f"{root}/out", state_partitions=2, upsert=fail_once)
    for query in queries:
        query.processAllAvailable()
    queries[0].stop()
    bar_streams.run_together(queries)
    assert not any(query.isActive for query in queries)
    bars = {r.minute.strftime("%H:%M"): r.total_volume for r in read_bar_store(spark, f"{root}/out/minute_bar_store", "minute").collect()}
    assert bars == {"10:00": 27, "10:01": 32, "10:02": 4}  # all frames came in one batch, so none is late


def test_store_upserts_survive_a_restart(spark):
    root = tempfile.mkdtemp(prefix="restart-")
    landing = f"{root}/landing"
    land(spark, landing, TRACE[:3], record, SCHEMA)
    store = f"{root}/minute_store"

    def run(emit_when_idle):
        records = stream_trade_records(spark, f"{landing}/*/*.parquet", max_files_per_trigger=1)
        bar_streams.start_bar_upserts(
            records, store, f"{root}/ck", "1 minute", "1 minute", "minute", AVAILABLE_NOW, emit_when_idle
        ).awaitTermination()

    run(emit_when_idle=False)
    later = [(i + 3, b) for i, b in enumerate(TRACE[3:])]
    for i, batch in later:
        land(spark, f"{root}/more", [batch], lambda _i, j, item, k=i: record(k, j, item), SCHEMA)
        os.rename(f"{root}/more/000", f"{landing}/{i:03d}")
        for name in os.listdir(f"{landing}/{i:03d}"):
            os.utime(os.path.join(landing, f"{i:03d}", name), (1_600_000_000 + i, 1_600_000_000 + i))
    run(emit_when_idle=True)
    got = sorted((r.minute.strftime("%H:%M"), r.num_transactions, r.total_volume)
                 for r in read_bar_store(spark, store, "minute").collect())
    assert got == [("10:00", 3, 11), ("10:01", 1, 32), ("10:02", 1, 4)]


def test_price_stream_keeps_last_arrival(spark):
    root = tempfile.mkdtemp(prefix="prices-")

    def frame(i, j, item):
        side, price = item
        body = {"table": "trade", "data": [
            {"timestamp": "2024-01-01T10:00:00Z", "symbol": "ETHUSD", "side": side, "size": 1, "price": price}]}
        return (10 * i + j, dt.datetime(2024, 1, 1, 10), json.dumps(body))

    batches = [[("Buy", 1.0), ("Sell", 2.0)], [("Buy", 3.0)], [("Buy", float("nan")), ("BUY", 5.0)]]
    glob = land(spark, f"{root}/landing", batches, frame, "frame_seq long, received_at timestamp, frame string")
    frames = stream_feed_frames(spark, glob, max_files_per_trigger=1)
    cache = f"{root}/cache"
    feed_streams.start_latest_price_stream(frames, cache, f"{root}/ck", trigger=AVAILABLE_NOW).awaitTermination()
    got = {r.cache_key: r.price_text for r in read_price_cache_store(spark, cache).collect()}
    assert got == {"ETHUSD_Buy": "nan", "ETHUSD_Sell": "2.0", "ETHUSD_BUY": "5.0"}


def test_kafka_source_options():
    options = kafka_source_options("host:9092", "trades", 1000)
    assert options == {
        "kafka.bootstrap.servers": "host:9092",
        "subscribe": "trades",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1000",
    }
    assert "maxOffsetsPerTrigger" not in kafka_source_options("host:9092", "trades")


def test_bar_streams_end_together(spark):
    root = tempfile.mkdtemp(prefix="together-")
    glob = land(spark, f"{root}/landing", TRACE[:1], record, SCHEMA)
    queries = bar_streams.start_bar_aggregation(
        stream_trade_records(spark, glob), f"{root}/minutes", f"{root}/hours", f"{root}/ck", state_partitions=2
    )
    queries[1].processAllAvailable()
    queries[1].stop()
    bar_streams.run_together(queries)
    assert not any(query.isActive for query in queries)
