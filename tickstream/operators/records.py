"""Trade topic records to typed trades, valid trades and quarantined rejects.

A record body is UTF-8 JSON ``{timestamp, symbol, side, size, price}``.
Invalid UTF-8 bytes become U+FFFD before parsing. A body that is not one
complete JSON object gives five nulls. Each field is read strictly by its
JSON type (see ``tickstream.functions.json``) and the time by the strict
trade time format. A trade is valid when all five typed fields are non-null;
no other check applies, so NaN prices, zero or negative sizes and any side
text stay. Records are never deduplicated: a repeated body counts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.columns import computed_once
from tickstream.functions.json import json_integer, json_number, json_string, single_object, wrapped_objects
from tickstream.functions.times import parse_trade_time
from tickstream.schemas import TRADE_FIELDS, TYPED_TRADE_FIELDS

_RECORD_FIELDS = {name: "variant" for name in TRADE_FIELDS}


def record_text(value: F.Column) -> F.Column:
    """A record body as text, with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parse_records(records: DataFrame, keep_text: bool = False) -> DataFrame:
    """Typed fields of every record: its other columns, then ``made_at, symbol, side, size, price``.

    With ``keep_text`` the decoded body is kept as ``value_text``.
    """
    others = [name for name in records.columns if name != "value"]
    text = records.select(*others, record_text(F.col("value")).alias("value_text"))
    parsed = computed_once(
        text, [*others, "value_text"], _objects=wrapped_objects(F.col("value_text"), _RECORD_FIELDS)
    )
    body = single_object(F.col("_objects"))
    kept = [*others, *(["value_text"] if keep_text else [])]
    fields = computed_once(
        parsed,
        kept,
        _timestamp=json_string(body.getField("timestamp")),
        symbol=json_string(body.getField("symbol")),
        side=json_string(body.getField("side")),
        size=json_integer(body.getField("size")),
        price=json_number(body.getField("price")),
    )
    return computed_once(
        fields,
        kept,
        made_at=parse_trade_time(F.col("_timestamp")),
        **{name: F.col(name) for name in ("symbol", "side", "size", "price")},
    )


def all_present() -> F.Column:
    """Whether a parsed record is valid: none of its five typed fields is null."""
    condition = F.lit(True)
    for name in TYPED_TRADE_FIELDS:
        condition = condition & F.col(name).isNotNull()
    return condition


def valid_trades(parsed: DataFrame) -> DataFrame:
    """Parsed records whose five typed fields are all non-null."""
    return parsed.where(all_present())


def rejected_records(records: DataFrame) -> DataFrame:
    """Records failing validation: their keys, ``value`` as text and the null fields, in order."""
    parsed = parse_records(records, keep_text=True)
    keys = [name for name in records.columns if name not in ("value", "published_at")]
    bad = F.array_compact(
        F.array(*[F.when(F.col(name).isNull(), F.lit(name)) for name in TYPED_TRADE_FIELDS])
    )
    return parsed.where(~all_present()).select(*keys, F.col("value_text").alias("value"), bad.alias("bad_fields"))
