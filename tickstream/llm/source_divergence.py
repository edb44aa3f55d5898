"""Audit how much the sources of each language differ in their use of words.

The terms of a language are the words that at least ``MIN_DOCS`` of its documents have. In each group,
which is a source within a language, a term has a smoothed share of all terms, in whole billionths. Two
groups differ in a term by (p - q)² / (p + q), and in all by the sum.

That sum needs only the joint table of each pair of groups: how many terms occur a times in
one and b times in the other. All joint tables of a language come from one matrix: a row for
each term, and for each group and count level an indicator column. Its transpose times itself has every
table as a block. Each cell is then priced once, however many terms share it.

The product is made in blocks of terms of similar frequency, which share few levels, and of at most
``GROUPS`` groups. Blocks hold few enough terms for 32-bit floats to count them exactly, and
everything after that is integer arithmetic. Tasks price their own blocks; prices add up.

Null texts, languages and sources count as empty. Repeated rows count as documents of their own. A
language without terms still has all pairs, with value 0; an empty table has no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.llm.common import broadcast_if_small, in_small_batches, materialize

# DuckDB SQL for what the audit returns with default settings, over ``documents``.
SOURCE_DIVERGENCE_SQL = Path(__file__).with_suffix(".sql").read_text()

MIN_DOCS = 10
TOP_TERMS = 10
UNIT = 1_000_000_000
HELD_TERMS = 200_000  # in a task's memory before it passes its counts on
CELLS = 100_000  # terms times groups in a block
GROUPS = 32
LEVELS = 1_024  # indicator columns of a block of groups

# Letters in lower case, bytes of other alphabets as they are, all else as spaces.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``, already added up within each task. Rows of a term may repeat."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = (text or "").encode().translate(_TO_WORDS).split()
                times, docs_with = uses.setdefault((lang or "", source or ""), (Counter(), Counter()))
                times.update(words)
                docs_with.update(set(words))
            if sum(len(times) for times, _ in uses.values()) > HELD_TERMS:
                yield from tables(uses)
                uses = {}
        yield from tables(uses)

    def tables(uses: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, docs_with) in uses.items():
            terms = pa.array(times.keys(), pa.binary()).cast(pa.string())
            same = [pa.array([name]).take(pa.array(np.zeros(len(times), np.int32))) for name in (lang, source)]
            numbers = [pa.array(times.values(), pa.int64()), pa.array([docs_with[t] for t in times], pa.int64())]
            yield pa.RecordBatch.from_arrays([*same, terms, *numbers], ["lang", "source", "term", "n", "docs"])

    columns = [F.col(name).cast("string").alias(name) for name in ("lang", "source", "text")]
    return in_small_batches(docs).select(*columns).mapInArrow(count, "lang string, source string, term string, n long, docs long")


def kept_terms(counts: DataFrame, min_docs: int) -> DataFrame:
    """``(lang, term, total, uses)`` of the terms to compare; ``uses`` lists the sources that have it."""
    # One shuffle serves both sums.
    by_source = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("uses")
    )
    return by_term.where(F.col("docs") >= min_docs).drop("docs")


def all_groups(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """``(lang, source, base, lang_base)`` of every group: the denominators of its and its language's shares."""
    groups = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    sizes = kept.select("lang", F.inline("uses")).groupBy("lang", "source").agg(F.sum("n").alias("size"))
    langs = kept.groupBy("lang").agg((2 * F.count("*")).alias("smooth"), F.sum("total").alias("lang_size"))
    found = groups.join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    return found.select("lang", "source", (F.col("size") + F.col("smooth")).alias("base"), (F.col("lang_size") + F.col("smooth")).alias("lang_base"))


def _share(count: str, base: str) -> F.Column:
    return 1 + F.expr(f"CAST({count} + 2 AS DECIMAL(28, 0)) * {UNIT} div {base}")


def telling_terms(kept: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The terms that each group uses more than its language, those with the largest difference."""
    uses = kept.select("lang", "term", "total", F.inline("uses")).join(broadcast_if_small(groups), ["lang", "source"])
    shares = uses.select("lang", "source", "term", _share("n", "base").alias("p"), _share("total", "lang_base").alias("q"))
    priced = shares.where("p > q").selectExpr("lang", "source", "'term' part", "term item", "(p - q) * (p - q) div (p + q) value")
    return _ranked(priced).where(F.col("rank") <= top)


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _shares(counts: np.ndarray, bases: np.ndarray) -> np.ndarray:
    """As ``_share``. Three digits at a time, so that nothing leaves 64 bits."""
    share, rest = 0, counts + 2
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, bases)
        share = share * 1000 + digits
    return share + 1


def _levels(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``group * (largest count + 1) + count`` and, for each term and group, its place there."""
    keys = counts + np.arange(counts.shape[1]) * (counts.max() + 1)
    levels, column = np.unique(keys, return_inverse=True)
    return levels, column.reshape(counts.shape)


def _indicators(counts: np.ndarray, bases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The indicator columns, their shares, and the first column of each group."""
    levels, column = _levels(counts)
    group, count = np.divmod(levels, counts.max() + 1)
    ones = np.zeros((len(counts), len(levels)), np.float32)
    ones[np.arange(len(counts))[:, None], column] = 1
    return ones, _shares(count, bases[group]), np.searchsorted(group, np.arange(counts.shape[1]))


def price_pairs(counts: np.ndarray, bases: np.ndarray) -> np.ndarray:
    """Differences of all pairs of groups over some terms, from the count of each term in each group."""
    n = len(bases)
    starts = range(0, n, GROUPS)
    if len(counts) * GROUPS > LEVELS and any(len(_levels(counts[:, s : s + GROUPS])[0]) > LEVELS for s in starts):
        half = len(counts) // 2
        return price_pairs(counts[:half], bases) + price_pairs(counts[half:], bases)
    total = np.zeros((n, n), np.int64)
    blocks = [(s, *_indicators(counts[:, s : s + GROUPS], bases[s : s + GROUPS])) for s in starts]
    for at, (i, left, p, first) in enumerate(blocks):
        for j, right, q, second in blocks[at:]:
            joint = (left.T @ right).astype(np.int64)
            joint *= (p[:, None] - q) ** 2 // (p[:, None] + q)
            sums = np.add.reduceat(np.add.reduceat(joint, first, axis=0), second, axis=1)
            total[i : i + GROUPS, j : j + GROUPS] = sums
            total[j : j + GROUPS, i : i + GROUPS] = sums.T
    return total


def differing_pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """For each group the difference to every other source of its language."""
    sources = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "base"))).alias("sources"))
    similar = kept.select("lang", "term", "uses", F.floor(F.log2("total") * 4).alias("frequency"))
    blocks = similar.groupBy("lang", "frequency").count().join(sources.select("lang", F.size("sources").alias("n")), "lang")
    blocks = materialize(blocks.select("lang", "frequency", F.ceil(F.col("count") * F.col("n") / CELLS).alias("blocks")))
    dealt = similar.join(broadcast_if_small(blocks), ["lang", "frequency"]).withColumn("block", F.pmod(F.xxhash64("term"), "blocks"))
    packed = dealt.groupBy("lang", "frequency", "block").agg(F.collect_list("uses").alias("terms")).join(sources, "lang")

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, terms, groups in zip(*batch.columns):
                names, bases = (groups.values.field(i) for i in range(2))
                uses = terms.values.flatten()
                term = np.repeat(np.arange(len(terms.values)), terms.values.value_lengths())
                counts = np.zeros((len(terms.values), len(names)), np.int64)
                counts[term, pa.compute.index_in(uses.field(0), value_set=names)] = uses.field(1)
                value = price_pairs(counts, bases.to_numpy())
                a, b = np.nonzero(~np.eye(len(names), dtype=bool))
                columns = [pa.array([lang.as_py()] * len(a), pa.string()), names.take(pa.array(a)), names.take(pa.array(b)), pa.array(value[a, b])]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])

    priced = packed.select("lang", "terms", "sources").mapInArrow(price, "lang string, source string, item string, value long")
    values = priced.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    return _ranked(pairs.join(values, ["lang", "source", "item"], "left").selectExpr("lang", "source", "'pair' part", "item", "coalesce(value, 0) value"))


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: part ``pair`` has the other sources, ``term`` the telling terms.

    ``docs`` needs the columns ``text``, ``lang`` and ``source``. Values are differences in billionths.
    """
    kept = materialize(kept_terms(term_counts(docs), min_docs))
    groups = materialize(all_groups(docs, kept))
    return differing_pairs(kept, groups).unionByName(telling_terms(kept, groups, top_terms))
