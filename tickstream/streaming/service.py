"""The feed reader and both bar streams as one service.

Five queries run at once, each with its own checkpoint: three read the frames (publish trade
records, quarantine, last prices), two read the published records and keep the bar stores. None is of
use without the others, so the service ends when any of them ends, and its failure reaches the caller.
Started again with the same folder, every query goes on where it stopped: no frame is skipped and no
trade counts twice, however far the others had come.

    run_together(start_trade_service(frames, "/shared/trades"))
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickstream.operators.frames import SUBSCRIBED_SYMBOLS
from tickstream.schemas import PUBLISHED_RECORDS
from tickstream.sources.stores import upsert_bars
from tickstream.sources.streams import file_stream
from tickstream.sources.versions import make_folder
from tickstream.streaming.bars import start_bar_aggregation
from tickstream.streaming.feed import start_feed_ingest


def start_trade_service(
    frames: DataFrame,
    root: str,
    symbols: tuple[str, ...] = SUBSCRIBED_SYMBOLS,
    emit_when_idle: bool = True,
    state_partitions: int | None = None,
    upsert: Callable[[SparkSession, DataFrame, str, str], None] = upsert_bars,
) -> list[StreamingQuery]:
    """Start the service in the folder ``root`` and return its queries, for ``run_together``.

    ``root`` gets the folders ``topic``, ``quarantine``, ``price_cache``, ``minute_bar_store``, ``hour_bar_store``
    and ``checkpoints``. The last three options are those of ``start_bar_upserts``.
    """
    spark = frames.sparkSession
    make_folder(spark, f"{root}/topic")  # the bar streams may look for records before there are any
    queries = start_feed_ingest(
        frames, f"{root}/topic", f"{root}/quarantine", f"{root}/price_cache", f"{root}/checkpoints", symbols,
        state_partitions=state_partitions,
    )
    try:
        queries += start_bar_aggregation(
            file_stream(spark, f"{root}/topic", PUBLISHED_RECORDS), f"{root}/minute_bar_store", f"{root}/hour_bar_store",
            f"{root}/checkpoints", None, emit_when_idle, state_partitions, upsert=upsert,
        )
    except Exception:
        for query in queries:
            query.stop()
        raise
    return queries
