"""Judge URLs by a short list of rules and a long list of blocked pages.

A rule names a host and the start of a path. It fits the host and all its
subdomains; of the rules that fit, the longest decides. Rules are few and are
compared within the row.

URLs that no rule fits are looked up in the list of blocked pages, which may be
of any length. Both sides are brought to one canonical form. A blocked Bloom
filter, one 64-bit word per block with three bits per listed page, lets most
unlisted URLs through at once; an exact hash join on the rest removes the false
positives. The filter never exceeds ``max_blocks`` words. A longer list fills it
further, so that more URLs reach the join; the verdicts stay exact.

A URL that is null or has no ``://`` has an empty host and path, fits no rule,
is not listed, and is allowed. Repeated rows are judged alike, and an empty list
blocks nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm.common import UPPER, materialize

URLS_PER_BLOCK = 5
BITS_PER_URL = 3


def url_host(url: Column) -> Column:
    """The part between ``://`` and the next ``/``, ``?`` or ``#``, A to Z lower-cased."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def canonical_url(host: Column, path: Column) -> Column:
    """Host without a leading ``www.`` or ``m.`` and path without a closing ``/``, ``.html`` or ``index.html``."""
    return F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, r"(/index)?(\.html?|/)?$", ""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest fitting rule of ``(host, path, verdict)`` as a struct of ``rule`` and ``verdict``, or null."""
    fitting = [
        F.when(
            ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path),
            F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for rule_host, rule_path, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), -len(r[0])))
    ]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _block_and_bits(url: Column, blocks: int) -> list[Column]:
    h = F.xxhash64(url)
    places = [F.shiftrightunsigned(h, 40 + 6 * i).bitwiseAND(63).cast("int") for i in range(BITS_PER_URL)]
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]
    return [F.pmod(h, F.lit(blocks)).alias("__block"), bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).alias("__bits")]


def judge_urls(
    pages: DataFrame,
    listed: DataFrame,
    rules: Sequence[tuple[str, str, str]] = (),
    url_col: str = "url",
    max_blocks: int = 2**20,
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null where none fits) and ``verdict``.

    ``listed`` holds the blocked pages in its column ``url``. Columns of ``pages``
    that have the names of results are replaced.
    """
    keys = materialize(
        listed.select(canonical_url(url_host(F.col("url")), url_path(F.col("url"))).alias("__listed"))
        .where("__listed <> ''")
        .distinct()
    )
    blocks = max(1, min(keys.count() // URLS_PER_BLOCK, max_blocks))
    words = keys.select(*_block_and_bits(F.col("__listed"), blocks)).groupBy("__block").agg(F.bit_or("__bits").alias("__word"))

    results = ("host", "path", "rule", "verdict")
    kept = [c for c in pages.columns if c not in results]
    judged = (
        pages.select(*[c for c in pages.columns if c not in results or c == url_col])
        .withColumns({"__host": url_host(F.col(url_col)), "__path": url_path(F.col(url_col))})
        .withColumn("__rule", longest_rule(F.col("__host"), F.col("__path"), rules))
        .withColumn("__canonical", canonical_url(F.col("__host"), F.col("__path")))
        .select("*", *_block_and_bits(F.col("__canonical"), blocks))
        # At most max_blocks rows of two longs.
        .join(F.broadcast(words), "__block", "left")
        .withColumn("__hit", F.coalesce(F.expr("__rule IS NULL AND (__word & __bits) = __bits"), F.lit(False)))
    )

    def result(df: DataFrame, otherwise: Column) -> DataFrame:
        return df.select(
            *kept,
            F.col("__host").alias("host"),
            F.col("__path").alias("path"),
            F.col("__rule.rule").alias("rule"),
            F.coalesce("__rule.verdict", otherwise).alias("verdict"),
        )

    possible = judged.where("__hit").join(keys, F.col("__canonical") == F.col("__listed"), "left")
    on_list = F.when(F.col("__listed").isNotNull(), F.lit("block")).otherwise(F.lit("allow"))
    return result(judged.where("NOT __hit"), F.lit("allow")).union(result(possible, on_list))
