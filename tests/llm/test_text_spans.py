"""Personal data and secrets: column expressions and scanners against the plain patterns."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import sample
from tickstream.llm import personal_data, queries, secret_scan


def luhn(text):
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def n_digits(text):
    return sum(c.isdigit() for c in text)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= n_digits(m[0]) <= 19 and luhn(m[0])),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= n_digits(m[0]) <= 15),
}
SECRET = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}


def plain_spans(kinds, text):
    found = [
        (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
        for order, (kind, (pattern, passes)) in enumerate(kinds.items())
        for m in re.finditer(pattern, text or "")
        if passes(m)
    ]
    return [span for _, _, span in sorted(found)]


# Made-up addresses and numbers.
ODD_TEXTS = [
    None,
    "",
    "a@b.co_x@d.ef and é a.b+c@d-e.f.g, @x.y z@ z@w",
    "1.2.3.4.5.6.7.8 256.1.1.1 0001.002.3.4 9.9.9",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 5 -4111111111111111 41111111111111111111111",
    "+1 (555) 010-9999 +12345 +44 20 7946 0958.. ++1 2 3 4 5 6 7 8 9 +1-",
    "\U0001f600 iban GB82 WEST 1234 5698 7654 32 or DE89370400440532013000 not DE89370400440532013001",
    "7" * 3_000 + " " + "x" * 3_000 + "@" + "1 " * 3_000,
    "token token=abcdefghijkl PASSWORD : 'abc.def=ghi/jkl' ſecret=abcdefghijklmn api_key=short",
    "AKIA" + "A1" * 7 + " AKIAAKIA0000 deadbeefdeadbeef0 DEADBEEFDEADBEEF",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_personal_data_of_documents(spark, folder):
    texts = {r.doc_id: r.text for r in queries.documents(spark, sample(folder)).select("doc_id", "text").collect()}
    rows = queries.personal_data_spans(spark, sample(folder)).collect()
    assert len(rows) == queries.documents(spark, sample(folder)).count()
    assert sum(r.n_email + r.n_ip + r.n_card + r.n_phone for r in rows) > 10
    for row in rows:
        want = plain_spans(PERSONAL, texts[row.doc_id])
        assert [s for s in row.spans.split(",") if s and not s.startswith("iban")] == want
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()


def test_personal_data_of_odd_texts(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    found = personal_data.find_personal_data(docs)
    rows = {r.doc_id: r for r in found.select("doc_id", "found", personal_data.span_text(F.col("found")).alias("s")).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert [s for s in rows[i].s.split(",") if s and not s.startswith("iban")] == plain_spans(PERSONAL, text)
    accounts = [s for s in rows[6].s.split(",") if s.startswith("iban")]
    assert accounts == ["iban:7:34", "iban:38:60"]
    assert rows[6].found[0].score > rows[6].found[1].score  # the word before the first names it
    assert find_empty(spark, personal_data.find_personal_data) == 0


def find_empty(spark, find):
    return find(spark.createDataFrame([], "doc_id long, text string")).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_secrets_of_documents(spark, folder):
    texts = {r.doc_id: r.text for r in queries.documents(spark, sample(folder)).select("doc_id", "text").collect()}
    rows = queries.secrets(spark, sample(folder)).collect()
    assert sum(r.n_assign + r.n_access + r.n_hex for r in rows) > 10
    for row in rows:
        want = plain_spans(SECRET, texts[row.doc_id])
        assert row.n_hex == sum(s.startswith("hex") for s in want)
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()


def test_secrets_of_odd_texts(spark):
    for text in ODD_TEXTS:
        spans = secret_scan.span_text([s for s in secret_scan.find_in_text(text or "") if s[1] < 3])
        assert [s for s in spans.split(",") if s] == plain_spans(SECRET, text)
    assert find_empty(spark, secret_scan.find_secrets) == 0


def der(tag, content):
    size = len(content)
    length = bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")
    return bytes([tag]) + length + content


def test_secrets_are_confirmed_by_structure():
    # Keys with the right structure and made-up numbers.
    rsa = der(0x30, der(2, b"\0") + b"".join(der(2, bytes([i]) * 40) for i in range(1, 9)))
    text = base64.b64encode(rsa).decode()
    kinds = lambda t: [secret_scan.KINDS[kind] for _, kind, _ in secret_scan.find_in_text(t)]
    assert kinds(f"-- {text} --") == ["key"]
    lines = "\n".join(text[i : i + 64] for i in range(0, len(text), 64))
    assert kinds(f"-----BEGIN RSA PRIVATE KEY-----\n{lines}\n-----END RSA PRIVATE KEY-----") == ["key"]
    assert kinds(rsa.hex()) == ["hex", "key"]
    assert kinds(base64.b64encode(rsa[:-3] + b"abcdef").decode()) == []  # lengths do not add up
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    assert kinds(f"{part({'alg': 'HS256'})}.{part({'sub': 1})}.c2lnbmF0dXJl") == ["jwt"]
    assert kinds(f"{part({'a': 'HS256'})}.{part({'sub': 1})}.c2lnbmF0dXJl") == []


def test_keys_of_any_length_and_notation():
    # Keys with the right structure and made-up numbers.
    oid, secret = der(6, b"\x2a\x86\x48\xce\x3d\x02\x01"), bytes(range(7, 39))
    curve = der(6, b"\x2a\x86\x48\xce\x3d\x03\x01\x07")
    short = der(0x30, der(2, b"\1") + der(4, secret) + der(0xA0, curve))
    p256 = der(0x30, der(2, b"\0") + der(0x30, oid + curve) + der(4, der(0x30, der(2, b"\1") + der(4, secret))))
    ed448 = der(0x30, der(2, b"\0") + der(0x30, der(6, b"\x2b\x65\x71")) + der(4, der(4, secret + secret[:25])))
    rsa = der(0x30, der(2, b"\0") + b"".join(der(2, bytes([i]) * 40) for i in range(1, 9)))
    for key, start in ((short, "MDEC"), (p256, "MEEC"), (ed448, "MEcC"), (rsa, "MIIB")):
        text = base64.b64encode(key).decode()
        assert text.startswith(start)
        lines = "\n".join(text[i : i + 64] for i in range(0, len(text), 64))
        block = f"-----BEGIN PRIVATE KEY-----\n{lines}\n-----END PRIVATE KEY-----\n"
        for written in (text, block, json.dumps(block), json.dumps(json.dumps(block)), json.dumps(block.replace("\n", "\r\n"))):
            found = [written[a:b] for a, kind, b in secret_scan.find_in_text(written) if secret_scan.KINDS[kind] == "key"]
            assert [secret_scan._decoded(x) for x in found] == [key]
        for written in (key.hex(), key.hex().upper()):
            assert (0, secret_scan.KINDS.index("key"), len(written)) in secret_scan.find_in_text(written)


def test_addresses_of_a_server_log_take_time_in_proportion(spark):
    # A made-up log. Twice the addresses may take about twice the time, never four times.
    took = {}
    for n in (1_000, 50_000, 100_000):
        log = " ".join(f"10.0.{i % 256}.{i % 100} é" for i in range(n))
        df = spark.createDataFrame([(1, log)], "doc_id long, text string")
        begin = time.monotonic()
        found = personal_data.find_personal_data(df).first().found
        took[n] = time.monotonic() - begin
        assert len(found) == n and all(log[s.start : s.end].startswith("10.0.") for s in found[:: n // 100])
        assert found[-1].end == len(log) - 2
    assert took[100_000] < 3 * took[50_000] + 1
