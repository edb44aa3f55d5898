"""Daily accounts of the feed: what became of every frame and trade."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.json import array_length, json_string
from tickstream.operators.frames import SUBSCRIBED_SYMBOLS, TRADE_TABLE, decode_frames, frames_to_trades, record_json
from tickstream.operators.records import all_present, parse_records

COUNTS = (
    "frames",
    "rejected_frames",
    "trade_frames",
    "other_frames",
    "repeated_trade_frames",
    "incomplete_trades",
    "unsubscribed_trades",
    "invalid_trades",
    "valid_trades",
)


def daily_feed_quality(frames: DataFrame, symbols: tuple[str, ...] = SUBSCRIBED_SYMBOLS) -> DataFrame:
    """One row per UTC day of arrival with the counts ``COUNTS``; a trade belongs to its frame's day.

    A trade frame is repeated when a frame of a smaller number has exactly its text, on any day.
    Every text's first frame is found instead and the others counted, so a text that fills much of
    the feed is summed up within each task before the shuffle.
    """
    frames = frames.withColumn("day", F.to_date("received_at"))
    is_trade = F.coalesce(json_string(F.col("decoded.table")) == TRADE_TABLE, F.lit(False))
    decoded = decode_frames(frames).select(
        "day",
        "frame_seq",
        "frame",
        F.col("decoded").isNull().alias("rejected"),
        is_trade.alias("is_trade"),
        F.coalesce(array_length(F.col("decoded.data")), F.lit(0)).alias("data_size"),
    )
    by_frame = decoded.groupBy("day").agg(
        F.count("*").alias("frames"),
        F.count_if("rejected").alias("rejected_frames"),
        F.count_if("is_trade").alias("trade_frames"),
        F.count_if(~F.col("rejected") & ~F.col("is_trade")).alias("other_frames"),
        F.sum(F.when(F.col("is_trade"), F.col("data_size")).otherwise(0)).alias("elements"),
    )
    first = decoded.where("is_trade").groupBy(F.sha2("frame", 256)).agg(F.min_by("day", "frame_seq").alias("day"))
    by_text = first.groupBy("day").agg(F.count("*").alias("texts"))

    trades = frames_to_trades(frames, ["day"])
    wanted = F.coalesce(F.col("symbol").isin(*symbols), F.lit(False))
    records = trades.select("day", wanted.alias("wanted"), F.encode(record_json(trades), "UTF-8").alias("value"))
    by_trade = (
        parse_records(records)
        .groupBy("day")
        .agg(
            F.count("*").alias("trades"),
            F.count_if(~F.col("wanted")).alias("unsubscribed_trades"),
            F.count_if(F.col("wanted") & ~all_present()).alias("invalid_trades"),
            F.count_if(F.col("wanted") & all_present()).alias("valid_trades"),
        )
    )
    counts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (by_frame, by_text, by_trade))
    days = counts.groupBy("day").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts.columns if name != "day"]
    )
    return days.withColumns(
        {
            "repeated_trade_frames": F.col("trade_frames") - F.col("texts"),
            "incomplete_trades": F.col("elements") - F.col("trades"),
        }
    ).select("day", *COUNTS)
