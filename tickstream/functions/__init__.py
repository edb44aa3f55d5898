"""Column expressions shared by the operators; all run JVM-side."""

from tickstream.functions.json import (
    array_length,
    json_integer,
    json_member,
    json_number,
    json_string,
)
from tickstream.functions.prices import price_to_text, text_to_price
from tickstream.functions.times import TRADE_TIME_PATTERN, as_utc, parse_trade_time

__all__ = [
    "TRADE_TIME_PATTERN",
    "array_length",
    "as_utc",
    "json_integer",
    "json_member",
    "json_number",
    "json_string",
    "parse_trade_time",
    "price_to_text",
    "text_to_price",
]
