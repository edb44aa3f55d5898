"""Strict, type-aware JSON field extraction, all in native expressions.

The feed is dirty: objects cut short, top-level arrays, bare ``NaN`` tokens,
quoted numbers, ``3.0`` where an integer belongs, missing keys next to
explicit nulls. Plain ``from_json`` with typed fields blurs these cases (a
number read as a string field comes back as its text; a quoted ``"NaN"``
reads as a double; a missing key and a JSON null look the same), and it
accepts junk after a complete object.

So text is parsed once into a struct whose fields are VARIANT values, which
keep the JSON type of each value and tell a missing key (SQL NULL) from a
JSON null. The text is first made an element of an array whose second element
carries a hash of the text. Only if both come back was the text one complete
value; a top-level value that is not an object comes back as null. Where a key
is repeated, the last value counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON types, as ``schema_of_variant`` names them, that count as numbers.
_NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT")


def _has_foreign_number(text: Column) -> Column:
    """Whether ``text`` holds, outside strings, one of the parser's own names for infinity."""
    outside = F.regexp_replace(text, r'"(?:[^"\\]++|\\.)*+"', "")
    suspect = F.contains(text, F.lit("INF")) | F.contains(text, F.lit("+Infinity"))
    return F.when(suspect, outside.rlike(r"INF|\+Infinity")).otherwise(F.lit(False))


def wrapped_objects(text: Column, fields: Mapping[str, str]) -> Column:
    """An array with the struct of ``fields`` that ``text`` holds, empty unless it is one JSON object.

    ``fields`` maps each wanted key to a Spark type string, usually
    ``"variant"``; keys not listed are skipped unparsed.
    """
    body = ", ".join(f"`{name}`: {kind}" for name, kind in fields.items())
    mark = F.xxhash64(text).cast("string")
    marked = F.concat(F.lit("["), F.when(~_has_foreign_number(text), text), F.lit(', {"_end": "'), mark, F.lit('"}]'))
    parsed = F.from_json(marked, f"array<struct<{body}, `_end`: string>>", {"allowSingleQuotes": "false"})
    # The lambda lets the parsed value be used several times without parsing again.
    whole = F.filter(F.array(parsed), lambda p: (F.size(p) == 2) & (F.get(p, F.lit(1))["_end"] == mark))
    return F.filter(F.transform(whole, lambda p: F.get(p, F.lit(0))), lambda found: found.isNotNull())


def single_object(parsed: Column) -> Column:
    """The one object of a ``wrapped_objects`` result, or null when the text was anything else."""
    return F.when(F.size(parsed) == 1, parsed.getItem(0))


def json_member(obj: Column, key: str) -> Column:
    """The value of ``key`` in a VARIANT object; SQL NULL when absent."""
    return F.variant_get(obj, f"$.{key}", "variant")


def json_string(value: Column) -> Column:
    """The text of a VARIANT holding a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def json_integer(value: Column) -> Column:
    """A VARIANT holding a JSON integer within 64 bits, else null.

    ``1.5`` and ``3.0`` parse as decimals and integers past 64 bits as wide
    decimals, so neither passes; neither does a quoted number.
    """
    return F.when(F.schema_of_variant(value) == "BIGINT", F.variant_get(value, "$", "bigint"))


def json_number(value: Column) -> Column:
    """A VARIANT holding any JSON number (``NaN`` and infinities included) as a double.

    The value goes through its exact decimal text, so the double is the
    correctly rounded value of the number as written. Quoted numbers are
    strings and give null.
    """
    kind = F.schema_of_variant(value)
    is_number = kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")
    return F.when(is_number, F.variant_get(value, "$", "string").cast("double"))


def array_length(value: Column) -> Column:
    """Number of elements of an ARRAY<VARIANT> column, null when the column is null."""
    return F.when(value.isNotNull(), F.size(value))
