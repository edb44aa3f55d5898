"""Readers and keyed stores: batch tables, streams, bar stores and the price cache."""

from tickstream.sources.stores import (
    compact_bar_store,
    compact_price_cache,
    create_bar_store,
    create_price_cache,
    read_bar_store,
    read_price_cache_store,
    upsert_bars,
    upsert_price_cache,
)
from tickstream.sources.streams import (
    TRADE_KEY,
    file_stream,
    stream_feed_frames,
    stream_kafka_feed_frames,
    stream_kafka_published_records,
    stream_kafka_trade_records,
    stream_trade_records,
)
from tickstream.sources.tables import (
    read_bar_table,
    read_feed_frames,
    read_hour_bar_store,
    read_minute_bar_store,
    read_price_cache,
    read_trade_records,
    table_path,
    widen_bars,
)

__all__ = [
    "TRADE_KEY",
    "compact_bar_store",
    "compact_price_cache",
    "create_bar_store",
    "create_price_cache",
    "file_stream",
    "read_bar_store",
    "read_bar_table",
    "read_feed_frames",
    "read_hour_bar_store",
    "read_minute_bar_store",
    "read_price_cache",
    "read_price_cache_store",
    "read_trade_records",
    "stream_feed_frames",
    "stream_kafka_feed_frames",
    "stream_kafka_published_records",
    "stream_kafka_trade_records",
    "stream_trade_records",
    "table_path",
    "upsert_bars",
    "upsert_price_cache",
    "widen_bars",
]
