"""Price distributions from hourly summaries that can be added up.

A summary is a KLL sketch of the prices of one symbol and hour. Sketches merge, so a day or a month
is made of its hours without reading their trades again. ``ACCURACY`` prices are kept exactly;
beyond that the rank of a quantile is off by a few thousandths, for a month as for an hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.operators.bars import priced_trades

ACCURACY = 1_000
SHARES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
PERIODS = ("hour", "day", "month")


def hourly_summaries(trades: DataFrame) -> DataFrame:
    """``(symbol, hour, num_transactions, prices)`` with ``prices`` as a sketch."""
    return priced_trades(trades).groupBy("symbol", F.date_trunc("hour", "made_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("num_transactions"), F.kll_sketch_agg_double("price", F.lit(ACCURACY)).alias("prices")
    )


def merged(summaries: DataFrame, period: str) -> DataFrame:
    """Summaries of each symbol and ``period`` from those of its hours."""
    return summaries.groupBy("symbol", F.date_trunc(period, "hour").alias("hour")).agg(
        F.sum("num_transactions").alias("num_transactions"), F.kll_merge_agg_double("prices", F.lit(ACCURACY)).alias("prices")
    )


def price_distribution(summaries: DataFrame) -> DataFrame:
    """Low, middle and high price of every symbol by hour, day and month: ``(symbol, period, period_start, ...)``."""

    def quantiles(period: str) -> DataFrame:
        of_period = summaries if period == "hour" else merged(summaries, period)
        return of_period.select(
            "symbol",
            F.lit(period).alias("period"),
            F.col("hour").alias("period_start"),
            "num_transactions",
            *[F.kll_sketch_get_quantile_double("prices", F.lit(share)).alias(name) for name, share in SHARES.items()],
        )

    hours, days, months = map(quantiles, PERIODS)
    return hours.union(days).union(months)
