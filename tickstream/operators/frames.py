"""Feed frames to typed trades and to publishable trade records.

A frame is a JSON object ``{"table": ..., "data": [trade, ...]}`` from the
exchange socket. Frames that are not one complete JSON object are
quarantined rather than skipped. Frames tagged ``trade`` are flattened into
one row per element of ``data``, in array order, keeping the five trade
fields; an element that lacks any of them is dropped on its own and the rest
of its frame is kept. Arrival order is ``(frame_seq, position)``.

Everything here is a narrow transform (one JSON parse per frame, then an
explode), so it runs in the scan's stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.columns import computed_once
from tickstream.functions.json import (
    array_length,
    json_integer,
    json_member,
    json_number,
    json_string,
    single_object,
    wrapped_objects,
)
from tickstream.schemas import TRADE_FIELDS

# Symbols the feed reader subscribes to on the exchange socket.
SUBSCRIBED_SYMBOLS = ("ETHUSD", "ADAUSD", "DOGEUSD", "SOLUSD")

# The tag of frames that carry trades.
TRADE_TABLE = "trade"

_FRAME_FIELDS = {"table": "variant", "data": "array<variant>"}


def decode_frames(frames: DataFrame) -> DataFrame:
    """Add ``decoded``: the frame's ``table`` and ``data`` members, null when undecodable.

    Each frame is parsed once; ``decoded`` is then a plain column.
    """
    parsed = computed_once(frames, frames.columns, _objects=wrapped_objects(F.col("frame"), _FRAME_FIELDS))
    return parsed.select(*frames.columns, single_object(F.col("_objects")).alias("decoded"))


def decoded_frames(frames: DataFrame) -> DataFrame:
    """Frames that are one JSON object: ``(frame_seq, received_at, table_tag, data_size)``.

    ``table_tag`` is the ``table`` member when it is a JSON string, and
    ``data_size`` the length of ``data`` when it is a JSON array.
    """
    decoded = decode_frames(frames)
    return decoded.where(F.col("decoded").isNotNull()).select(
        "frame_seq",
        "received_at",
        json_string(F.col("decoded.table")).alias("table_tag"),
        array_length(F.col("decoded.data")).cast("int").alias("data_size"),
    )


def rejected_frames(frames: DataFrame) -> DataFrame:
    """Frames that are not one complete JSON object, verbatim: ``(frame_seq, received_at, frame)``."""
    return decode_frames(frames).where(F.col("decoded").isNull()).select("frame_seq", "received_at", "frame")


def trade_frames(frames: DataFrame) -> DataFrame:
    """Decoded frames tagged exactly ``trade``: ``(frame_seq, received_at, data_size)``."""
    return (
        decoded_frames(frames)
        .where(F.col("table_tag") == TRADE_TABLE)
        .select("frame_seq", "received_at", "data_size")
    )


def frames_to_trades(frames: DataFrame, frame_cols: Sequence[str] = ("frame_seq",)) -> DataFrame:
    """One row per trade in a trade frame, in array order.

    Columns: those of the frame named in ``frame_cols``, then ``(position, timestamp, symbol, side, size, price)``:
    strings only when the JSON value is a string, ``size`` only for a JSON
    integer within 64 bits, ``price`` for any JSON number including ``NaN``.
    """
    exploded = (
        decode_frames(frames)
        .where(json_string(F.col("decoded.table")) == TRADE_TABLE)
        .select(*frame_cols, F.posexplode("decoded.data").alias("position", "element"))
    )
    elements = computed_once(
        exploded,
        [*frame_cols, "position"],
        **{f"_{name}": json_member(F.col("element"), name) for name in TRADE_FIELDS},
    )
    complete = elements.where(
        F.col("_timestamp").isNotNull()
        & F.col("_symbol").isNotNull()
        & F.col("_side").isNotNull()
        & F.col("_size").isNotNull()
        & F.col("_price").isNotNull()
    )
    return complete.select(
        *frame_cols,
        F.col("position").cast("int").alias("position"),
        json_string(F.col("_timestamp")).alias("timestamp"),
        json_string(F.col("_symbol")).alias("symbol"),
        json_string(F.col("_side")).alias("side"),
        json_integer(F.col("_size")).alias("size"),
        json_number(F.col("_price")).alias("price"),
    )


def subscribed(trades: DataFrame, symbols: tuple[str, ...] = SUBSCRIBED_SYMBOLS) -> DataFrame:
    """Trades whose symbol equals one of ``symbols`` exactly (case and white space matter)."""
    return trades.where(F.col("symbol").isin(*symbols))


def record_json(trades: DataFrame) -> F.Column:
    """The flat JSON text of a trade record: the five keys, nulls written as ``null``.

    Non-finite prices are written as the bare tokens ``NaN``, ``Infinity``
    and ``-Infinity``, which the record parser reads back as numbers.
    """
    body = F.to_json(
        F.struct(*[F.col(name) for name in TRADE_FIELDS]),
        {"ignoreNullFields": "false"},
    )
    return F.regexp_replace(body, r'"price":"(NaN|Infinity|-Infinity)"\}$', r'"price":$1}')


def publish_records(trades: DataFrame) -> DataFrame:
    """Serialise each trade as one UTF-8 JSON record: ``(frame_seq, position, value)``."""
    return trades.select("frame_seq", "position", F.encode(record_json(trades), "UTF-8").alias("value"))
