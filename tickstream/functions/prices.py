"""Price text as the key-value price cache stores it.

The cache holds prices as text. Writing uses a decimal text that parses back
to exactly the same double (``nan``, ``inf`` and ``-inf`` for the special
values); reading accepts a decimal number with white space around it and
``nan`` / ``inf`` / ``infinity`` in any case, and gives null for anything
else (empty, quoted, words).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent.
_DECIMAL_TEXT = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"


def price_to_text(price: Column) -> Column:
    """Double price to cache text that parses back to exactly the same value."""
    return (
        F.when(F.isnan(price), F.lit("nan"))
        .when(price == float("inf"), F.lit("inf"))
        .when(price == float("-inf"), F.lit("-inf"))
        .otherwise(price.cast("string"))
    )


def text_to_price(text: Column) -> Column:
    """Cache text to a double price; null when absent, empty or not a number."""
    stripped = F.regexp_replace(text, r"^\s+|\s+$", "")
    word = F.lower(stripped)
    return (
        F.when(word.isin("nan", "+nan", "-nan"), F.lit(float("nan")))
        .when(word.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
        .when(word.isin("-inf", "-infinity"), F.lit(float("-inf")))
        .when(stripped.rlike(_DECIMAL_TEXT), stripped.cast("double"))
    )
