"""Trade time parsing and the lookback arithmetic of the reports.

A trade time is valid only when written ``yyyy-mm-ddThh:mm:ss`` with an
optional 1 to 6 digit fraction and an optional zone ``Z`` or ``+hh:mm`` /
``-hh:mm``; no zone means UTC. Anything else (epoch digits, slashes, a
space instead of ``T``, words, impossible dates) is null, where Spark's own
timestamp cast would accept several of these.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local date-time part (group 1, year 0001 or later) and optional zone (group 2).
TRADE_TIME_PATTERN = (
    r"^((?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)

_MICROS_PER_MINUTE = 60_000_000


def parse_trade_time(text: Column) -> Column:
    """Parse trade time text into a timestamp, or null when it is not valid.

    One regular expression validates the text; after that the zone sits at
    a fixed place at the end (``Z`` or six characters ``+hh:mm``), so it is
    split off with plain string functions. The local part is read as UTC
    (the result never depends on the session zone) and the written offset is
    then subtracted.
    """
    n = F.length(text)
    has_z = text.endswith("Z")
    has_offset = F.substring(text, -6, 1).isin("+", "-")
    local = F.when(has_z, F.left(text, n - 1)).when(has_offset, F.left(text, n - 6)).otherwise(text)
    sign = F.when(F.substring(text, -6, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(
        has_offset,
        sign * (F.substring(text, -5, 2).cast("int") * 60 + F.substring(text, -2, 2).cast("int")),
    ).otherwise(F.lit(0))
    local_utc = F.try_to_timestamp(F.concat(local, F.lit("Z")))
    shifted = F.timestamp_micros(
        F.unix_micros(local_utc) - offset_minutes.cast("long") * F.lit(_MICROS_PER_MINUTE)
    )
    return F.when(text.rlike(TRADE_TIME_PATTERN), shifted)


def as_utc(value: str | dt.datetime | None) -> dt.datetime | None:
    """Normalise a report's ``as_of`` argument to an aware UTC datetime.

    Text is read as ISO-8601; text or datetimes without a zone are UTC.
    ``None`` stays ``None`` (meaning: now, on the cluster clock).
    """
    if value is None:
        return None
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def floor_hour(t: dt.datetime) -> dt.datetime:
    return t.replace(minute=0, second=0, microsecond=0)


def floor_minute(t: dt.datetime) -> dt.datetime:
    return t.replace(second=0, microsecond=0)
