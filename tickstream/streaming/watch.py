"""Streams that watch the topic: records that never arrive, and symbols that fall silent."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickstream.operators.records import parse_records, valid_trades
from tickstream.session import session_setting


def _started(rows: DataFrame, path: str, checkpoint: str, trigger: dict | None, state_partitions: int | None) -> StreamingQuery:
    """Append the rows of a stream to Parquet files under ``path``, each once."""
    writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**trigger) if trigger else writer
    with session_setting(rows.sparkSession, "spark.sql.shuffle.partitions", str(state_partitions) if state_partitions else None):
        return writer.start()


UNDELIVERED = "frame_seq long, position int, symbol string, sent_at timestamp, arrived_at timestamp"


def start_undelivered_watch(
    published: DataFrame,
    arrived: DataFrame,
    path: str,
    checkpoint: str,
    patience: str = "1 hour",
    lateness: str = "1 minute",
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Report published trade records that the topic does not have by ``sent_at + patience``.

    ``published`` streams ``(frame_seq, position, symbol, sent_at)``, and ``arrived`` ``(frame_seq, position, arrived_at)``
    as the topic's consumer sees them; rows of either may be out of order by ``lateness``. An outer
    join of the two remembers each record until its match or its deadline, whichever comes first. What stays
    single is written: a record once its deadline has passed, and an arrival that was too late for its record.
    ``read_undelivered`` puts these together. Both streams must go on for time to pass.
    """
    sent = published.withWatermark("sent_at", lateness).alias("sent")
    came = arrived.withWatermark("arrived_at", lateness).alias("came")
    same = (F.col("sent.frame_seq") == F.col("came.frame_seq")) & (F.col("sent.position") == F.col("came.position"))
    in_time = F.expr(f"came.arrived_at >= sent.sent_at AND came.arrived_at <= sent.sent_at + INTERVAL {patience}")
    single = F.col("sent.sent_at").isNull() | F.col("came.arrived_at").isNull()
    key = [F.coalesce(f"sent.{name}", f"came.{name}").alias(name) for name in ("frame_seq", "position")]
    found = sent.join(came, same & in_time, "full_outer").where(single).select(*key, "symbol", "sent_at", "arrived_at")
    return _started(found, path, checkpoint, trigger, state_partitions)


def read_undelivered(spark: SparkSession, path: str) -> DataFrame:
    """Records reported so far, one row each; ``arrived_at`` is null for those that have not come since."""
    rows = spark.read.schema(UNDELIVERED).parquet(path)
    by_record = rows.groupBy("frame_seq", "position").agg(*[F.min(name).alias(name) for name in ("symbol", "sent_at", "arrived_at")])
    return by_record.where("sent_at IS NOT NULL")


_SECOND = np.timedelta64(1, "s")


def busy_spells(times: np.ndarray, patience: np.timedelta64) -> np.ndarray:
    """First and last time of each spell without a pause longer than ``patience``, given as rows of such pairs."""
    times = times[np.argsort(times[:, 0])]
    last = np.maximum.accumulate(times[:, 1].astype("int64")).astype(times.dtype)
    starts = np.flatnonzero(np.r_[True, times[1:, 0] - last[:-1] > patience])
    return np.column_stack([times[starts, 0], last[np.r_[starts[1:], len(times)] - 1]])


def silence_alarms(records: DataFrame, patience_seconds: int = 21_600) -> DataFrame:
    """A stream of ``(symbol, last_trade_at, alarm_at)``: one row for each silence of a symbol.

    The clock is the topic's own, ``published_at``, and every record moves it. A silence begins with the last
    trade of a symbol and is reported as soon as a record comes ``patience_seconds`` later, to the millisecond,
    even if the symbol never trades again. Records must come in the order of their publication, up to ties.

    For each symbol only the time of its last trade is kept, with a timer. A task sees a batch's
    trades in pieces and keeps no more than the spells between pauses.
    """
    patience = patience_seconds * _SECOND

    def watch(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        spells = np.zeros((0, 2), "datetime64[us]")
        if state.exists:
            last = np.datetime64(state.get[0], "us")
            spells = np.array([[last, last]])
        if state.hasTimedOut:
            ended = spells[:, 1]
            state.remove()
        else:
            for batch in batches:
                times = batch["published_at"].to_numpy().astype("datetime64[us]")
                spells = busy_spells(np.concatenate([spells, np.column_stack([times, times])]), patience)
            ended, last = spells[:-1, 1], spells[-1, 1]
            state.update((int(last.astype("int64")),))
            # A timer fires when the watermark, a millisecond behind the clock, has passed it.
            due = int((last + patience).astype("int64")) // 1000 - 2
            state.setTimeoutTimestamp(max(due, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame({"symbol": [key[0]] * len(ended), "last_trade_at": ended, "alarm_at": ended + patience})

    clocked = records.withWatermark("published_at", "1 millisecond")
    trades = valid_trades(parse_records(clocked)).select("symbol", "published_at")
    return trades.groupBy("symbol").applyInPandasWithState(
        watch, "symbol string, last_trade_at timestamp, alarm_at timestamp", "last_us long", "append", GroupStateTimeout.EventTimeTimeout
    )


def start_silence_alarms(
    records: DataFrame,
    path: str,
    checkpoint: str,
    patience_seconds: int = 21_600,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append the alarms of ``silence_alarms`` to Parquet files under ``path``, each once."""
    return _started(silence_alarms(records, patience_seconds), path, checkpoint, trigger, state_partitions)
