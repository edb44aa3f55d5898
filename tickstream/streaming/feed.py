"""Streaming feed reader: frames to published trade records, quarantine and last prices.

Three queries read the frame stream, each with its own checkpoint so that
it resumes after a stop without losing or repeating frames:

* publish: subscribed trades serialised as topic records, appended to the
  topic folder by the Parquet file sink (exactly once; a downstream file
  stream sees each committed batch whole);
* quarantine: undecodable frames, appended verbatim to a quarantine table;
* prices: the last-arriving price per (symbol, side), kept as streaming
  state in update mode (one state row per key, no watermark) and upserted
  into the price cache after every batch.

Spark shares no scan between queries, so each decodes the frames itself;
on a cluster the three run concurrently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickstream.operators import frames as frame_ops
from tickstream.operators import prices as price_ops
from tickstream.session import session_setting
from tickstream.sources.stores import create_price_cache, upsert_price_cache
from tickstream.sources.streams import with_headers


def _with_trigger(writer, trigger: dict | None):
    return writer.trigger(**trigger) if trigger else writer


def start_latest_price_stream(
    frames: DataFrame,
    cache_path: str,
    checkpoint: str,
    symbols: tuple[str, ...] | None = None,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the price cache at ``cache_path`` current from a frame stream.

    ``symbols`` limits the prices to those symbols; by default every symbol
    in the feed sets its price. ``state_partitions`` sizes the state of a new
    checkpoint (one state row per symbol and side).
    """
    trades = frame_ops.frames_to_trades(frames)
    if symbols:
        trades = frame_ops.subscribed(trades, symbols)
    create_price_cache(frames.sparkSession, cache_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_price_cache(batch.sparkSession, price_ops.cache_entries(batch), cache_path)

    writer = _with_trigger(
        price_ops.latest_prices(trades)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint),
        trigger,
    )
    partitions = str(state_partitions) if state_partitions else None
    with session_setting(frames.sparkSession, "spark.sql.shuffle.partitions", partitions):
        return writer.start()


def start_publisher(
    frames: DataFrame,
    topic_path: str,
    checkpoint: str,
    symbols: tuple[str, ...] = frame_ops.SUBSCRIBED_SYMBOLS,
    trigger: dict | None = None,
    kafka: dict[str, str] | None = None,
) -> StreamingQuery:
    """Append one record ``(frame_seq, position, value)`` per subscribed trade to the topic folder.

    With ``kafka``, the options of Spark's Kafka sink (``kafka.bootstrap.servers`` and ``topic``),
    they go to that topic instead, each at least once, with ``frame_seq`` and ``position`` as headers.
    ``sources.stream_kafka_published_records`` reads them back, and bar streams that take these two as their
    ``trade_key`` count each trade once.
    """
    records = frame_ops.publish_records(frame_ops.subscribed(frame_ops.frames_to_trades(frames), symbols))
    if kafka:
        writer = with_headers(records).writeStream.format("kafka").options(**kafka)
        return _with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()
    return _with_trigger(
        records.writeStream.outputMode("append")
        .format("parquet")
        .option("path", topic_path)
        .option("checkpointLocation", checkpoint),
        trigger,
    ).start()


def start_quarantine(
    frames: DataFrame, quarantine_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append frames that are not one complete JSON object to the quarantine table."""
    return _with_trigger(
        frame_ops.rejected_frames(frames)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", checkpoint),
        trigger,
    ).start()


def start_feed_ingest(
    frames: DataFrame,
    topic_path: str,
    quarantine_path: str,
    cache_path: str,
    checkpoint_root: str,
    symbols: tuple[str, ...] = frame_ops.SUBSCRIBED_SYMBOLS,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    kafka: dict[str, str] | None = None,
) -> list[StreamingQuery]:
    """Start the feed reader's three queries: publish, quarantine and prices."""
    return [
        start_publisher(frames, topic_path, f"{checkpoint_root}/publish", symbols, trigger, kafka),
        start_quarantine(frames, quarantine_path, f"{checkpoint_root}/quarantine", trigger),
        start_latest_price_stream(
            frames, cache_path, f"{checkpoint_root}/prices", symbols, trigger, state_partitions
        ),
    ]
