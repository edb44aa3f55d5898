"""Brute-force Python versions of the decoding, validation and bar rules.

They read the small sample tables into memory and apply the rules one row at
a time with the standard library, as an independent check of the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

SUBSCRIBED = {"ETHUSD", "ADAUSD", "DOGEUSD", "SOLUSD"}
FIELDS = ("timestamp", "symbol", "side", "size", "price")
TIME_RE = re.compile(r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?")
UTC = dt.timezone.utc


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def one_object(text):
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def as_string(value):
    return value if isinstance(value, str) else None


def as_integer(value):
    if isinstance(value, int) and not isinstance(value, bool) and -(2**63) <= value < 2**63:
        return value
    return None


def as_number(value):
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return float(value)
    return None


def parse_time(text):
    if not isinstance(text, str):
        return None
    m = TIME_RE.fullmatch(text)
    if not m:
        return None
    local, zone = m.group(1), m.group(2) or "Z"
    if zone != "Z" and (int(zone[1:3]) > 23 or int(zone[4:6]) > 59):
        return None
    frac = ""
    if "." in local:
        local, frac = local.split(".")
    try:
        base = dt.datetime.strptime(local, "%Y-%m-%dT%H:%M:%S").replace(tzinfo=UTC)
    except ValueError:
        return None
    base += dt.timedelta(microseconds=int(frac.ljust(6, "0")) if frac else 0)
    if zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        base -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base.replace(tzinfo=None)


def frames_decode(frames):
    out = []
    for f in frames:
        obj = one_object(f["frame"])
        if obj is None:
            continue
        data = obj.get("data")
        out.append((f["frame_seq"], f["received_at"], as_string(obj.get("table")),
                    len(data) if isinstance(data, list) else None))
    return out


def frames_rejected(frames):
    return [(f["frame_seq"], f["received_at"], f["frame"]) for f in frames if one_object(f["frame"]) is None]


def frames_to_trades(frames):
    out = []
    for f in frames:
        obj = one_object(f["frame"])
        if obj is None or as_string(obj.get("table")) != "trade" or not isinstance(obj.get("data"), list):
            continue
        for pos, e in enumerate(obj["data"]):
            if not isinstance(e, dict) or any(k not in e for k in FIELDS):
                continue
            out.append((f["frame_seq"], pos, as_string(e["timestamp"]), as_string(e["symbol"]),
                        as_string(e["side"]), as_integer(e["size"]), as_number(e["price"])))
    return out


def parse_records(records):
    out = []
    for r in records:
        raw = r["value"]
        obj = one_object(raw.decode("utf-8", "replace")) if raw is not None else None
        obj = obj or {}
        out.append((r["topic_partition"], r["record_offset"], r["published_at"],
                    parse_time(obj.get("timestamp")), as_string(obj.get("symbol")), as_string(obj.get("side")),
                    as_integer(obj.get("size")), as_number(obj.get("price"))))
    return out


def valid(parsed):
    return [p[:2] + p[3:] for p in parsed if all(v is not None for v in p[3:])]


def rejects(records):
    out = []
    names = ("made_at", "symbol", "side", "size", "price")
    for r, p in zip(records, parse_records(records)):
        bad = [n for n, v in zip(names, p[3:]) if v is None]
        if bad:
            text = r["value"].decode("utf-8", "replace") if r["value"] is not None else None
            out.append((r["topic_partition"], r["record_offset"], text, bad))
    return out


def bars(trades, floor):
    acc = defaultdict(lambda: [0, 0])
    for t in trades:
        made_at, symbol, size = t[-5], t[-4], t[-2]
        key = (symbol, floor(made_at))
        acc[key][0] += 1
        acc[key][1] += size
    return [(k[0], k[1], v[0], v[1]) for k, v in acc.items()]


def minute_floor(t):
    return t.replace(second=0, microsecond=0)


def hour_floor(t):
    return t.replace(minute=0, second=0, microsecond=0)


def latest_prices(trades):
    best = {}
    for seq, pos, _ts, symbol, side, _size, price in trades:
        if symbol is None or side is None or price is None:
            continue
        key = (symbol, side)
        if key not in best or (seq, pos) > best[key][:2]:
            best[key] = (seq, pos, price)
    return [(s, d, f"{s}_{d}", v[2], v[0], v[1]) for (s, d), v in best.items()]


def finite_or_nan(x):
    return "NaN" if isinstance(x, float) and math.isnan(x) else x
