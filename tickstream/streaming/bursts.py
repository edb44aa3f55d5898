"""Bursts of trading, kept current as trades arrive in any order.

Two trades of a symbol next to each other in time belong to one burst if they are at most a given gap apart. A
late trade can extend a burst of long ago or join two. So bursts are rows of a keyed table rather
than session windows, which would have to close some day.

Each micro-batch is first summed up by symbol and stretch of time no longer than the gap; what falls into one
stretch is in one burst. Only these sums meet the stored bursts of their symbols. So a busy symbol costs a task its
stretches and bursts, not its trades. A batch is stored as one version with its number, at once, and a
batch that comes again is known by it: no trade counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickstream.sources.versions import latest_rows, make_folder, read_versions, replace_all, versions, write_version
from tickstream.streaming.bars import stream_trades

BURST = (
    StructType()
    .add("symbol", "string")
    .add("started_at", "timestamp")
    .add("ended_at", "timestamp")
    .add("num_transactions", "long")
    .add("total_volume", "decimal(38,0)")
)
COMPACT_AFTER = 50  # batches


def _stored(spark: SparkSession, path: str, found: list[int] | None = None) -> DataFrame:
    rows = latest_rows(read_versions(spark, path, BURST, found), ["symbol", "started_at"], BURST.names[2:])
    return rows.where("ended_at IS NOT NULL")  # else it was joined to another one


def read_bursts(spark: SparkSession, path: str) -> DataFrame:
    """``(symbol, started_at, ended_at, num_transactions, total_volume)`` of all bursts so far.

    Volumes past 64 bits are null.
    """
    return _stored(spark, path).withColumn("total_volume", F.col("total_volume").try_cast("bigint"))


def trade_stretches(trades: DataFrame, gap_seconds: int) -> DataFrame:
    """``trades`` summed up by symbol and stretch of time no longer than the gap, in the columns of bursts."""
    stretch = F.floor(F.unix_micros("made_at") / (gap_seconds * 1_000_000))
    sums = trades.groupBy("symbol", stretch.alias("_stretch")).agg(
        F.min("made_at").alias("started_at"),
        F.max("made_at").alias("ended_at"),
        F.count(F.lit(1)).alias("num_transactions"),
        F.sum(F.col("size").cast("decimal(28,0)")).alias("total_volume"),
    )
    return sums.drop("_stretch")


def changed_bursts(stored: DataFrame, new: DataFrame, gap_seconds: int) -> DataFrame:
    """The bursts that the stretches ``new`` start, extend or join, and a row without an end for each stored one that they replace.

    ``new`` is read twice. Of the stored bursts only those within reach of a symbol's new trades take part.
    """
    gap = gap_seconds * 1_000_000
    spans = new.groupBy("symbol").agg(F.min("started_at").alias("_first"), F.max("ended_at").alias("_last"))
    in_reach = (F.unix_micros("_first") - F.unix_micros("ended_at") <= gap) & (
        F.unix_micros("started_at") - F.unix_micros("_last") <= gap
    )
    touched = stored.join(spans, "symbol").where(in_reach).select(*BURST.names, F.lit(True).alias("_old"))
    parts = new.withColumn("_old", F.lit(False)).unionByName(touched)

    in_time = Window.partitionBy("symbol").orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.unix_micros("started_at") - F.unix_micros(reached) > gap, F.lit(True))
    numbered = parts.withColumn("_apart", apart.cast("int")).withColumn("_burst", F.sum("_apart").over(in_time))
    bursts = numbered.groupBy("symbol", "_burst").agg(
        F.collect_list(F.when(F.col("_old"), F.col("started_at"))).alias("_replaced"),
        F.every("_old").alias("_same"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("num_transactions").alias("num_transactions"),
        F.sum("total_volume").cast("decimal(38,0)").alias("total_volume"),
    )
    # One list of rows for each burst, as a union would work out all bursts twice.
    nothing = [F.lit(None).cast(BURST[name].dataType).alias(name) for name in BURST.names[2:]]
    gone = F.transform(
        F.array_except("_replaced", F.array("started_at")),
        lambda started_at: F.struct(F.col("symbol"), started_at.alias("started_at"), *nothing),
    )
    return bursts.where("NOT _same").select(F.inline(F.concat(F.array(F.struct(*BURST.names)), gone)))


def start_trading_bursts(
    records: DataFrame, path: str, checkpoint: str, gap_seconds: int = 600, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the table of bursts at ``path`` current from a record stream. Read it with ``read_bursts``."""
    make_folder(records.sparkSession, path)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, version = batch.sparkSession, 2 * batch_id + 1
        found = versions(spark, path)
        if found and found[-1] >= version:
            return  # stored before the stream could note it
        if len(found) > COMPACT_AFTER:
            replace_all(_stored(spark, path, found), path, found)
            found = versions(spark, path)
        new = trade_stretches(batch, gap_seconds).persist()
        try:
            write_version(changed_bursts(_stored(spark, path, found), new, gap_seconds), path, version)
        finally:
            new.unpersist()

    trades = stream_trades(records).select("symbol", "made_at", "size")
    writer = trades.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()
