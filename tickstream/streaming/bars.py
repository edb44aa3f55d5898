"""Streaming bar aggregation: trade topic to closed minute and hour bars.

Each bar width runs as its own streaming query with its own watermark and
checkpoint, as the aggregator service runs them: minute bars tolerate one
minute of lateness and hour bars one hour. Hour bars are computed from
trades, never chained off streaming minute bars, which would give them the
minute stream's tolerance.

Semantics are Spark's append mode with a watermark on ``made_at``: a bar is
emitted once, when its end is at or before the watermark, and a trade whose
bar already closed (end at or before the previous batch's watermark) is
dropped. Bars still open when the feed stops are not emitted.

Emitted bars are upserted into the keyed bar store in ``foreachBatch``;
replaying a micro-batch after a failure rewrites the same keys with the same
values, so delivery is effectively exactly-once.

A topic may deliver a record more than once. With ``trade_key``, the columns that
identify a trade, each trade counts once: the stream remembers the trades of open bars,
and those of closed bars are dropped as late.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstream.operators import bars as bar_ops
from tickstream.operators import records as record_ops
from tickstream.session import session_setting
from tickstream.sources.stores import create_bar_store, upsert_bars

MINUTE_LATENESS = "1 minute"
HOUR_LATENESS = "1 hour"

_NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def _start(writer, spark: SparkSession, trigger: dict | None, state_partitions: int | None, no_data: str | None = None):
    """Start ``writer``; ``state_partitions`` sizes the state of a new checkpoint."""
    if trigger:
        writer = writer.trigger(**trigger)
    with session_setting(spark, _SHUFFLE_PARTITIONS, str(state_partitions) if state_partitions else None):
        with session_setting(spark, _NO_DATA_BATCHES, no_data):
            return writer.start()


def stream_trades(records: DataFrame) -> DataFrame:
    """Valid typed trades of a record stream (any key columns are kept)."""
    return record_ops.valid_trades(record_ops.parse_records(records))


def bar_stream(
    records: DataFrame, width: str, lateness: str, bucket: str, trade_key: Sequence[str] = ()
) -> DataFrame:
    """Closed bars of ``width`` from a record stream, with a watermark of ``lateness``.

    Records that repeat a ``trade_key`` count once.
    """
    return _closed_bars(stream_trades(records), width, lateness, bucket, trade_key)


def _closed_bars(trades: DataFrame, width: str, lateness: str, bucket: str, trade_key: Sequence[str]) -> DataFrame:
    trades = trades.select("made_at", "symbol", "size", *trade_key).withWatermark("made_at", lateness)
    if not trade_key:
        return bar_ops.bars(trades, width, bucket)
    # The bar is part of the key, so Spark forgets a trade when its bar closes, not when its own time is past.
    in_bars = trades.withColumn("bar", F.window("made_at", width)).drop("made_at")
    return bar_ops.bars_of(in_bars.dropDuplicates([*trade_key, "bar"]), "bar", bucket)


LATE_TRADE = ("topic_partition", "record_offset", "made_at", "symbol", "size")


def _bars_and_trades(records: DataFrame, width: str, lateness: str, bucket: str, trade_key: Sequence[str]) -> DataFrame:
    """The bars that a batch closes, and all trades that the batch brings as the struct ``trade``.

    Dealing out the trades by their place in the topic lets both read the same shuffle, so records are parsed once.
    """
    trades = stream_trades(records).select(*dict.fromkeys([*LATE_TRADE, *trade_key]))
    trades = trades.repartition("topic_partition", "record_offset")
    bars = _closed_bars(trades, width, lateness, bucket, trade_key)
    return bars.unionByName(trades.select(F.struct(*LATE_TRADE).alias("trade")), allowMissingColumns=True)


def _write_late(batch: DataFrame, batch_id: int, path: str, width: str, lateness: str) -> None:
    """Keep the trades of ``batch`` that its query dropped, as its watermark had passed their bars.

    The watermark that drops trades of a batch comes from the batches before the last one. Each batch
    leaves its largest ``made_at`` so far in a folder of its own; a repeated batch replaces it.
    """
    spark = batch.sparkSession
    trades = batch.where("trade IS NOT NULL").select("trade.*")

    def largest(earlier: int):
        if earlier < 0:
            return None
        return spark.read.schema("made_at timestamp").parquet(f"{path}/largest/batch_id={earlier}").first()[0]

    passed, before = largest(batch_id - 2), largest(batch_id - 1)
    end = F.window("made_at", width).end
    late = trades.where(end <= F.lit(passed) - F.expr(f"INTERVAL {lateness}")) if passed else trades.limit(0)
    late.write.mode("overwrite").parquet(f"{path}/late/batch_id={batch_id}")
    so_far = trades.agg(F.greatest(F.max("made_at"), F.lit(before).cast("timestamp")).alias("made_at"))
    so_far.write.mode("overwrite").parquet(f"{path}/largest/batch_id={batch_id}")


def start_bar_upserts(
    records: DataFrame,
    store_path: str,
    checkpoint: str,
    width: str,
    lateness: str,
    bucket: str,
    trigger: dict | None = None,
    emit_when_idle: bool = True,
    name: str | None = None,
    state_partitions: int | None = None,
    trade_key: Sequence[str] = (),
    late_path: str | None = None,
    upsert: Callable[[SparkSession, DataFrame, str, str], None] = upsert_bars,
) -> StreamingQuery:
    """Start one bar stream that upserts every emitted bar into the store at ``store_path``.

    ``emit_when_idle=False`` stops Spark from running an extra batch when the
    watermark moves but no data arrives; a graceful stop then leaves the
    watermark history exactly as an uninterrupted run would have it.
    ``state_partitions`` sets the number of state partitions of a new
    checkpoint (by default the session's shuffle partitions); size it to the
    number of open bars, not to the trade volume.

    ``trade_key`` names the columns that identify a trade in a topic that may repeat it.
    With ``late_path`` the trades that the stream drops as late are kept there, for
    ``read_late_trades``; each record must then have a ``topic_partition`` and
    a ``record_offset``. Give it from the first start on. ``upsert`` stores a batch of bars and must bear repetition.
    """
    spark = records.sparkSession
    create_bar_store(spark, store_path, bucket)
    rows_of = _bars_and_trades if late_path else bar_stream

    def write(batch: DataFrame, batch_id: int) -> None:
        if not late_path:
            upsert(batch.sparkSession, batch, store_path, bucket)
            return
        batch = batch.persist()
        try:
            upsert(batch.sparkSession, batch.where("trade IS NULL").drop("trade"), store_path, bucket)
            _write_late(batch, batch_id, late_path, width, lateness)
        finally:
            batch.unpersist()

    writer = (
        rows_of(records, width, lateness, bucket, trade_key)
        .writeStream.outputMode("append")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    return _start(writer, spark, trigger, state_partitions, None if emit_when_idle else "false")


def start_bar_aggregation(
    records: DataFrame,
    minute_store: str,
    hour_store: str,
    checkpoint_root: str,
    trigger: dict | None = None,
    emit_when_idle: bool = True,
    state_partitions: int | None = None,
    trade_key: Sequence[str] = (),
    late_root: str | None = None,
    upsert: Callable[[SparkSession, DataFrame, str, str], None] = upsert_bars,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the minute and hour bar streams, one checkpoint each, upserting both stores.

    With ``late_root``, late trades are kept in its folders ``minute`` and ``hour``. The other options are those
    of ``start_bar_upserts``.
    """
    minutes, hours = (
        start_bar_upserts(
            records, store, f"{checkpoint_root}/{bucket}_bars", width, lateness, bucket, trigger, emit_when_idle,
            state_partitions=state_partitions, trade_key=trade_key,
            late_path=f"{late_root}/{bucket}" if late_root else None, upsert=upsert,
        )
        for store, bucket, width, lateness in (
            (minute_store, "minute", bar_ops.MINUTE, MINUTE_LATENESS),
            (hour_store, "hour", bar_ops.HOUR, HOUR_LATENESS),
        )
    )
    return minutes, hours


def run_together(queries: Sequence[StreamingQuery]) -> None:
    """Wait until one of the queries ends, and stop the others. Raises the error that ended it, if any."""
    try:
        while all(query.isActive for query in queries):
            queries[0].awaitTermination(1)
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        query.awaitTermination()


def start_bar_files(
    records: DataFrame,
    out_path: str,
    checkpoint: str,
    width: str,
    lateness: str,
    bucket: str,
    trigger: dict | None = None,
    emit_when_idle: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start one bar stream that appends every emitted bar to Parquet files (exactly once).

    ``emit_when_idle`` and ``state_partitions`` are those of ``start_bar_upserts``.
    """
    writer = (
        bar_stream(records, width, lateness, bucket)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, records.sparkSession, trigger, state_partitions, None if emit_when_idle else "false")


def read_late_trades(spark: SparkSession, late_path: str) -> DataFrame:
    """The trades that a bar stream with this ``late_path`` has dropped so far."""
    schema = "topic_partition int, record_offset long, made_at timestamp, symbol string, size long, batch_id long"
    return spark.read.schema(schema).parquet(f"{late_path}/late").drop("batch_id")
