"""Declared schemas of the feed, the trade topic and the keyed stores.

Nothing is inferred: every reader and stream declares its schema. Counts,
volumes and sizes are 64-bit and prices are doubles throughout.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw messages from the exchange socket, one row per message, in arrival order.
FEED_FRAMES = StructType(
    [
        StructField("frame_seq", LongType()),
        StructField("received_at", TimestampType()),
        StructField("frame", StringType()),
    ]
)

# The trade topic as a consumer reads it.
TRADE_RECORDS = StructType(
    [
        StructField("topic_partition", IntegerType()),
        StructField("record_offset", LongType()),
        StructField("published_at", TimestampType()),
        StructField("value", BinaryType()),
    ]
)

# Trade records published by the feed reader: keyed by frame and position.
PUBLISHED_RECORDS = StructType(
    [
        StructField("frame_seq", LongType()),
        StructField("position", IntegerType()),
        StructField("value", BinaryType()),
    ]
)

PRICE_CACHE = StructType(
    [
        StructField("cache_key", StringType()),
        StructField("price_text", StringType()),
    ]
)

# The five fields of a trade, as they travel in frames and topic records.
TRADE_FIELDS = ("timestamp", "symbol", "side", "size", "price")

# Field names of a typed trade, in the order rejects name them.
TYPED_TRADE_FIELDS = ("made_at", "symbol", "side", "size", "price")


def bar_schema(bucket: str) -> StructType:
    """Schema of a bar table whose bucket column is ``minute`` or ``hour``."""
    return StructType(
        [
            StructField("symbol", StringType()),
            StructField(bucket, TimestampType()),
            StructField("num_transactions", LongType()),
            StructField("total_volume", LongType()),
        ]
    )
