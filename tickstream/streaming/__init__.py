"""Structured Streaming jobs: bar aggregation, late-trade side output, feed ingest, price cache."""

from tickstream.streaming.bars import (
    bar_stream,
    read_late_trades,
    run_together,
    start_bar_aggregation,
    start_bar_files,
    start_bar_upserts,
)
from tickstream.streaming.feed import (
    start_feed_ingest,
    start_latest_price_stream,
    start_publisher,
    start_quarantine,
)
from tickstream.streaming.service import start_trade_service

__all__ = [
    "bar_stream",
    "read_late_trades",
    "run_together",
    "start_bar_aggregation",
    "start_bar_files",
    "start_bar_upserts",
    "start_feed_ingest",
    "start_latest_price_stream",
    "start_publisher",
    "start_quarantine",
    "start_trade_service",
]
