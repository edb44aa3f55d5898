"""Find credentials in texts, confirming encoded ones by their structure.

Three plain kinds are reported as their patterns match: a value assigned to a
name such as ``password`` (12 characters or more), an access key id (18 or
more) and a run of lower-case hex digits (16 or more).

Encoded candidates are decoded first and reported only when the content has the
structure of a secret:

* ``key``: base64 or hex, in either case, of an ASN.1 private key, whose nested lengths
  must add up to the end, or of an OpenSSH private key, whose length-prefixed fields must.
  Line breaks in base64 may be escaped, as in JSON strings;
* ``jwt``: a signed token whose header decodes to a JSON object naming an algorithm.

Spans count code points from 0, the end excluded. A null text is empty and has
none. Every row gives one row, repeated ones too. All patterns pass over a text
once.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.common import in_small_batches

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
HEX_KEYS = (HEX, re.compile(r"[0-9A-F]{16,}"), re.compile(r"[0-9A-Fa-f]{16,}"))
BREAK = r"(?:\r?\n|(?:\\+r)?\\+n)"
# Full lines, with a shorter last one only where an END marker follows it. The letter of an escaped break starts none.
BASE64 = re.compile(
    rf"(?!(?<=\\)[nr])[A-Za-z0-9+/]{{40,}}(?:{BREAK}[A-Za-z0-9+/]{{40,}})*"
    rf"(?:{BREAK}[A-Za-z0-9+/]+={{0,2}}(?={BREAK}-----END))?={{0,2}}"
)
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "key", "jwt")


def der_elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tags and contents of ASN.1 elements that fill ``data`` exactly, or None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 0x80:
            width = length - 0x80
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            length, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + length > len(data):
            return None
        found.append((tag, data[at : at + length]))
        at += length
    return found


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is an ASN.1 private key (RSA, EC or PKCS#8) or an OpenSSH one."""
    if data.startswith(b"openssh-key-v1\0"):
        at = len(b"openssh-key-v1\0")
        for field in range(3):  # cipher, key derivation and its options
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at + 4 < len(data) and 1 <= int.from_bytes(data[at : at + 4], "big") <= 16
    if data[:1] != b"\x30":
        return False
    outer = der_elements(data)
    inner = der_elements(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner or len(inner) < 3 or inner[0][0] != 0x02 or inner[0][1] not in (b"\0", b"\1"):
        return False
    tags = [tag for tag, _ in inner]
    numbers = len(inner) >= 9 and set(tags[:9]) == {0x02}  # the nine numbers of an RSA key
    curve = tags[1] == 0x04 and len(inner[1][1]) >= 16
    wrapped = tags[1:3] == [0x30, 0x04] and (der_elements(inner[1][1]) or [(0, b"")])[0][0] == 0x06
    return numbers or curve or wrapped


def _decoded(text: str) -> bytes:
    text = re.sub(r"\\+[rn]|[\r\n]", "", text).rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def _signed_header(token: str) -> bool:
    head = token.split(".", 1)[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_in_text(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every secret, by start and kind; kinds are places in ``KINDS``."""
    found = []
    low = text.lower()
    if any(name in low for name in ASSIGNED_NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    runs = {(m.start(), m.end()) for pattern in HEX_KEYS for m in pattern.finditer(text) if m[0].startswith("30")}
    found += [(a, 3, b) for a, b in runs if (b - a) % 2 == 0 and is_private_key(bytes.fromhex(text[a:b]))]
    for m in BASE64.finditer(text):
        if m[0].startswith(("M", "b3BlbnNzaC1rZXktdjE")) and is_private_key(_decoded(m[0])):
            found.append((m.start(), 3, m.end()))
    if "eyJ" in text:
        found += [(m.start(), 4, m.end()) for m in SIGNED.finditer(text) if _signed_header(m[0])]
    return sorted(found)


def span_text(found: list[tuple[int, int, int]]) -> str:
    """``kind:start:end``, comma-joined."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, the number of spans of each plain kind and of ``key`` and ``jwt``,
    ``base_sha256`` (digest of the spans of plain kinds) and ``spans``."""
    counts = [f"n_{kind}" for kind in KINDS]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_in_text(text.as_py() or "") for text in batch.column(1)]
            base = [span_text([s for s in spans if s[1] < len(BASE_KINDS)]) for spans in found]
            columns = [pa.array([sum(s[1] == k for s in spans) for spans in found], pa.int64()) for k in range(len(KINDS))]
            columns.append(pa.array([hashlib.sha256(text.encode()).hexdigest() for text in base], pa.string()))
            columns.append(pa.array([span_text(spans) for spans in found], pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_col, *counts, "base_sha256", "spans"])

    rows = docs.select(F.col(id_col), F.col(text_col))
    kind = rows.schema[0].dataType.simpleString()
    return in_small_batches(rows).mapInArrow(scan, f"`{id_col}` {kind}, {', '.join(f'{c} long' for c in counts)}, base_sha256 string, spans string")
