r"""Find personal data in texts with column expressions alone.

Regular expressions propose spans: e-mail addresses, IP addresses, payment
cards, phone numbers and bank accounts (IBAN). Validators confirm them: address
parts up to 255, the Luhn sum of cards, the number of digits of phones, mod 97
of accounts. Words just before a span, such as "card" or "call", raise its
score; they never drop a span.

The patterns match exactly what the plain ones below match, leftmost and without
overlap, but do not go back over long runs of letters or digits, so that a text
of any length takes time in proportion to it:

    email  [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    ip     [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    card   [0-9]([ -]?[0-9])+, with 12 to 19 digits
    phone  \+[0-9][ ().0-9-]+[0-9], with 9 to 15 digits

Spans count code points from 0, the end excluded. A null text is empty and has
none. Every row gives one row, repeated ones too.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions.columns import computed_once

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
CONTEXT_CHARS = 40


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(text: Column) -> Column:
    """Whether the digits of ``text`` have a Luhn sum divisible by ten."""
    reverse = F.reverse(_digits(text))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(reverse, place, F.lit(1)).cast("int")
        twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(reverse)), F.lit(0), add) % 10 == 0


def passes_mod97(text: Column) -> Column:
    """Whether an account number, its first four characters moved to the end and letters read as 10 to 35, leaves 1."""
    plain = F.replace(text, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, place: Column) -> Column:
        code = F.ascii(F.substring(turned, place, F.lit(1)))
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def _phone_digits(text: Column) -> Column:
    return F.length(_digits(text)).between(9, 15)


class Kind(NamedTuple):
    name: str
    pattern: str
    needs: str  # a string without which the text has no match; empty: none known
    confirmed: object  # Column -> Column
    score: float
    context: str


KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda m: F.lit(True),
        0.9,
        "mail|contact|write",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        ".",
        lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        0.6,
        r"\bip\b|address|host|server",
    ),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
        "",
        passes_luhn,
        0.7,
        "card|visa|credit|payment",
    ),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", _phone_digits, 0.6, "phone|call|tel|mobile"),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,4})?(?![A-Za-z0-9])",
        "",
        passes_mod97,
        0.8,
        "iban|account|bank|transfer",
    ),
)
CONTEXT_BONUS = 0.2
TOGETHER = 256
_FOUND = "array<struct<start:int,kind:int,end:int,score:double>>"


def _starts(lengths: Column) -> Column:
    """The sum of all lengths before each of an array column.

    Growing an array copies it, so this is done for ``TOGETHER`` lengths at a time, from the sum before them.
    """
    parts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.size(lengths) / TOGETHER).cast("int") - 1))

    def part(i: Column) -> Column:
        places = F.sequence(i * TOGETHER, F.least((i + 1) * TOGETHER, F.size(lengths)) - 1)
        return F.transform(places, lambda place: F.get(lengths, place))

    def running(values: Column, start: Column) -> Column:
        def add(state: Column, n: Column) -> Column:
            return F.struct((state["at"] + n).alias("at"), F.concat(state["starts"], F.array(state["at"])).alias("starts"))

        first = F.struct(start.cast("int").alias("at"), F.array().cast("array<int>").alias("starts"))
        return F.aggregate(values, first, add, lambda s: s["starts"])

    sums = F.transform(parts, lambda i: F.aggregate(part(i), F.lit(0), lambda a, n: a + n))
    # A lambda's argument is computed once, however often it is used.
    before = F.transform(F.array(running(sums, F.lit(0))), lambda b: F.transform(parts, lambda i: running(part(i), F.get(b, i))))
    return F.flatten(F.get(before, F.lit(0)))


def _spans(number: int, kind: Kind) -> Column:
    """Place the matches of a kind: the text between them tells where each starts."""
    between, matches, ends = (F.col(f"__{kind.name}{part}") for part in ("_gaps", "", "_ends"))

    def span(match: Column, i: Column) -> Column:
        gap, end = F.get(between, i), F.get(ends, i)
        near = F.lower(F.substring(gap, F.greatest(F.lit(1), F.length(gap) - CONTEXT_CHARS + 1), F.lit(CONTEXT_CHARS)))
        score = F.lit(kind.score) + F.when(near.rlike(kind.context), F.lit(CONTEXT_BONUS)).otherwise(F.lit(0.0))
        found = F.struct((end - F.length(match)).alias("start"), F.lit(number).alias("kind"), end.alias("end"), F.least(score, F.lit(1.0)).alias("score"))
        return F.when(kind.confirmed(match), found)

    return F.array_compact(F.transform(matches, span)).cast(_FOUND)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id and ``found``: an array of ``(start, kind, end, score)`` by start and kind,
    where ``kind`` is a place in ``KINDS``."""
    texts = docs.select(F.col(id_col).alias("__id"), F.coalesce(F.col(text_col), F.lit("")).alias("__text"))

    def matches(kind: Kind) -> Column:
        every = F.regexp_extract_all("__text", F.lit(kind.pattern), 0)
        return F.when(F.contains("__text", F.lit(kind.needs)), every).otherwise(F.array().cast("array<string>"))

    def lengths(kind: Kind) -> Column:
        """Of each gap and the match behind it; 0 for no text."""
        one = F.zip_with(f"__{kind.name}_gaps", f"__{kind.name}", lambda g, m: F.length(g) + F.coalesce(F.length(m), F.lit(0)))
        return F.when(F.size(f"__{kind.name}") > 0, one).otherwise(F.array(F.lit(0)))

    def ends(kind: Kind) -> Column:
        """Where each match ends: what is before the gap behind it."""
        return F.slice(_starts(F.col(f"__{kind.name}_lengths")), 2, F.size(f"__{kind.name}"))

    proposed = computed_once(texts, ["__id", "__text"], **{f"__{k.name}": matches(k) for k in KINDS})
    kept = ["__id", *[f"__{k.name}" for k in KINDS]]
    no_gaps = F.array().cast("array<string>")
    gaps = {f"__{k.name}_gaps": F.when(F.size(f"__{k.name}") > 0, F.split("__text", k.pattern, -1)).otherwise(no_gaps) for k in KINDS}
    proposed = computed_once(proposed, kept, **gaps)
    proposed = computed_once(proposed, proposed.columns, **{f"__{k.name}_lengths": lengths(k) for k in KINDS})
    proposed = computed_once(proposed, proposed.columns, **{f"__{k.name}_ends": ends(k) for k in KINDS})
    spans = [_spans(i, k) for i, k in enumerate(KINDS)]
    return proposed.select(F.col("__id").alias(id_col), F.array_sort(F.concat(*spans)).alias("found"))


def span_text(found: Column, kinds: int = len(KINDS)) -> Column:
    """``kind:start:end`` of the first ``kinds`` kinds, comma-joined."""
    names = F.array(*[F.lit(k.name) for k in KINDS])
    wanted = F.filter(found, lambda s: s["kind"] < kinds)
    return F.array_join(F.transform(wanted, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
