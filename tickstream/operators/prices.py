"""Last prices: the latest trade per symbol and side, and the price cache views.

"Current" is the last trade to arrive, by ``(frame_seq, position)``, not the
latest by event time. A trade sets the price when its symbol, side and price
are present; its time and size do not matter. Keys are exact: ``Buy`` and
``BUY`` are different sides.

The per-key maximum is a hash-style aggregate with a partial step, so even a
symbol carrying a third of the feed is reduced to one row per task before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.prices import price_to_text, text_to_price

BUY = "Buy"
SELL = "Sell"


def price_key(symbol: F.Column, side: F.Column) -> F.Column:
    """The cache key ``{symbol}_{side}``."""
    return F.concat(symbol, F.lit("_"), side)


def latest_prices(trades: DataFrame) -> DataFrame:
    """``(symbol, side, price_key, price, frame_seq, position)`` of the last trade per key."""
    # One number per arrival keeps this a hash aggregate; a struct would have every trade sorted.
    arrival = F.expr("CAST(frame_seq AS DECIMAL(20, 0)) * 10000000000 + position")
    last = (
        trades.where(F.col("symbol").isNotNull() & F.col("side").isNotNull() & F.col("price").isNotNull())
        .groupBy("symbol", "side")
        .agg(*[F.max_by(name, arrival).alias(name) for name in ("price", "frame_seq", "position")])
    )
    return last.select(
        "symbol",
        "side",
        price_key(F.col("symbol"), F.col("side")).alias("price_key"),
        "price",
        "frame_seq",
        "position",
    )


def cache_entries(latest: DataFrame) -> DataFrame:
    """Latest prices as price cache entries ``(cache_key, price_text)``."""
    return latest.select(F.col("price_key").alias("cache_key"), price_to_text(F.col("price")).alias("price_text"))


def cached_sides(cache: DataFrame) -> DataFrame:
    """Cache entries for the sides ``Buy`` and ``Sell``: ``(symbol, side, price)``.

    Keys with other endings (``_BUY``, ``_sell``, a bare ``_``) are ignored.
    """
    key = F.col("cache_key")
    side = F.when(key.endswith("_" + BUY), F.lit(BUY)).when(key.endswith("_" + SELL), F.lit(SELL))
    return (
        cache.withColumn("side", side)
        .where(F.col("side").isNotNull())
        .select(
            F.expr("left(cache_key, char_length(cache_key) - char_length(side) - 1)").alias("symbol"),
            "side",
            text_to_price(F.col("price_text")).alias("price"),
        )
    )


def current_prices_all(cache: DataFrame) -> DataFrame:
    """Buy and sell price side by side for every symbol with a Buy or Sell key."""
    return cached_sides(cache).groupBy("symbol").agg(
        F.max(F.when(F.col("side") == BUY, F.col("price"))).alias("buy_price"),
        F.max(F.when(F.col("side") == SELL, F.col("price"))).alias("sell_price"),
    )


def current_price(cache: DataFrame, symbol: str) -> DataFrame:
    """One row ``(symbol, buy_price, sell_price)`` for ``symbol``; nulls where a key is absent."""
    wanted = cache.where(F.col("cache_key").isin(f"{symbol}_{BUY}", f"{symbol}_{SELL}"))
    return wanted.agg(
        F.max(F.when(F.col("cache_key") == f"{symbol}_{BUY}", text_to_price(F.col("price_text")))).alias("buy_price"),
        F.max(F.when(F.col("cache_key") == f"{symbol}_{SELL}", text_to_price(F.col("price_text")))).alias(
            "sell_price"
        ),
    ).select(F.lit(symbol).alias("symbol"), "buy_price", "sell_price")
