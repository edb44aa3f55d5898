"""The spread at every trade: an as-of join of each trade with the last one on the other side.

One window over all trades of a symbol would put the busiest symbol into one task. So trades are
arranged by symbol and hour. Within an hour a window finds the last price of each side so far. What
earlier hours left behind is their closing price of each side: one row per symbol and hour,
filled forward and joined back. However long a side is silent, its last price is found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.operators.prices import BUY, SELL


def place_in_hour() -> Column:
    """One number that orders the trades of an hour by time, then by place in the topic.

    Aggregates that find a first or last trade by it hash; by a struct, they would sort all trades.
    """
    micros = "CAST(unix_micros(made_at) - unix_micros(date_trunc('hour', made_at)) AS DECIMAL(38, 0))"
    return F.expr(f"({micros} * 1000000000 + topic_partition) * CAST(10000000000000000000 AS DECIMAL(20, 0)) + record_offset")


def trade_spreads(trades: DataFrame) -> DataFrame:
    """``trades`` with a side and a finite positive price, with ``opposite_price`` and ``spread``.

    The spread is the Buy price less the Sell price. Both are null before the other side's first trade.
    ``(topic_partition, record_offset)`` identifies a trade.
    """
    usable = trades.where(F.col("side").isin(BUY, SELL) & (F.col("price") > 0) & (F.col("price") < float("inf")))
    columns = ["topic_partition", "record_offset", "made_at", "symbol", "side", "price"]
    # The window and the closing prices use this one shuffle.
    by_hour = usable.select(*columns, F.date_trunc("hour", "made_at").alias("hour")).repartition("symbol", "hour")
    price_of = {side: F.when(F.col("side") == side, F.col("price")) for side in (BUY, SELL)}

    closing = by_hour.groupBy("symbol", "hour").agg(
        *[F.max_by("price", F.when(F.col("side") == side, place_in_hour())).alias(f"_{side}") for side in price_of]
    )
    earlier = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = closing.select(
        "symbol",
        "hour",
        *[F.last(f"_{side}", ignorenulls=True).over(earlier).alias(f"_{side}") for side in price_of],
    )

    before = Window.partitionBy("symbol", "hour").orderBy("made_at", "topic_partition", "record_offset")
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    last = {side: F.last(price, ignorenulls=True).over(before) for side, price in price_of.items()}
    in_hour = by_hour.withColumn("_opposite", F.when(F.col("side") == BUY, last[SELL]).otherwise(last[BUY]))
    left_behind = F.when(F.col("side") == BUY, F.col(f"_{SELL}")).otherwise(F.col(f"_{BUY}"))
    opposite = F.col("opposite_price")
    return (
        in_hour.join(carried, ["symbol", "hour"], "left")
        .select(*columns, F.coalesce("_opposite", left_behind).alias("opposite_price"))
        .withColumn("spread", F.when(F.col("side") == BUY, F.col("price") - opposite).otherwise(opposite - F.col("price")))
    )
