"""Mix document sources to target weights along a curriculum.

Each source has a weight that changes linearly over the training run. The
integral of that schedule is the source's share of all words taken. A source
may be repeated at most ``max_repeats`` times; what it cannot supply is shared
among the others by weight until no source is above its limit.

Documents of a source are dealt into buckets by a hash of their id. The mix
takes all buckets as often as the target holds the whole source, then fills
the rest of the target with as many buckets as fit. The words taken before a
document, set against the source's cumulative demand, give the moment at which
the run asks for it, its training position between 0 and 1.

Buckets are summed before anything is joined, so one source holding a third of
the corpus costs no more than the others, and a document finds its place
without sorting the corpus. The same input always gives the same mix.

A null text has no words. A null source is a source of its own, after all
others. Rows that repeat an id are taken or left together. Documents without
words are taken as often as the documents of their bucket. An empty table gives
an empty mix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.llm.common import WORD, materialize

BUCKETS = 256  # per source
BROADCAST_SOURCES = 2_000  # sources whose plans (about 10 kB each) are sent to every task

# Weight at the start and at the end of the run, dealt to the sources in turn: 3, 1 and 2 on average.
SCHEDULES = ((4.0, 2.0), (1.0, 1.0), (1.0, 3.0))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, schedules: Sequence[tuple[float, float]], share: float, max_repeats: float):
    """Add ``start_weight``, ``end_weight`` and ``target`` to one row per source with its ``source_size``.

    A target is the smaller of the source's limit and its weight times a level
    common to all. Taking the first k sources, in the order of limit by weight,
    to be at their limits gives a level for each k; the right one is the largest.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("__source"))) - 1
    schedule = F.array(*[F.array(F.lit(float(start)), F.lit(float(end))) for start, end in schedules])
    weighted = (
        totals.withColumn("__schedule", F.get(schedule, (turn % len(schedules)).cast("int")))
        .withColumn("start_weight", F.get("__schedule", F.lit(0)))
        .withColumn("end_weight", F.get("__schedule", F.lit(1)))
        .withColumn("__weight", F.expr("(start_weight + end_weight) / 2"))
        .withColumn("__limit", F.col("source_size") * float(max_repeats))
    )
    everything = Window.partitionBy()
    order = Window.orderBy(F.expr("__limit / __weight"), F.asc_nulls_last("__source"))
    at_limit = F.coalesce(F.sum("__limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("source_size").over(everything) * float(share) - at_limit
    level = left / F.sum("__weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (
        weighted.withColumn("__level", level)
        .withColumn("target", F.least("__limit", F.max("__level").over(everything) * F.col("__weight")))
        .drop("__schedule", "__weight", "__limit", "__level")
    )


def fill(sizes: Sequence[int], target: float) -> tuple[list[list[int | None]], int]:
    """Choose buckets for each pass over a source until the target is met.

    Returns, per pass, the words taken before each bucket (null: left out), and
    the words taken in all. Whole passes come first. The last one takes every
    bucket that still fits, then the smallest one left if that ends nearer to
    the target.
    """
    passes: list[list[int | None]] = []
    before, whole = 0, sum(sizes)
    while whole and before < target:
        room, used = target - before, 0
        starts: list[int | None] = []
        for words in sizes:
            fits = used + words <= room
            starts.append(before + used if fits else None)
            used += words if fits else 0
        passes.append(starts)
        if used < whole:
            words, bucket = min((words, i) for i, words in enumerate(sizes) if starts[i] is None)
            if words < 2 * (room - used):
                starts[bucket] = before + used
                used += words
            return passes, before + used
        before += used
    return passes, before


def _plan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        plans = [fill(sizes.tolist(), target) for sizes, target in zip(frame["sizes"], frame["target"])]
        yield frame.assign(starts=[p for p, _ in plans], source_taken=[n for _, n in plans])


def mix(
    docs: DataFrame,
    schedules: Sequence[tuple[float, float]] = SCHEDULES,
    share: float = 1.5,
    max_repeats: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with a column ``mix``: a struct of ``size`` and ``source_size`` in words, the source's
    ``target``, ``taken`` (words the mix takes of the document, repeats counted) and ``positions``
    (the training position of each copy). A column of that name is replaced."""
    h = F.xxhash64(F.col(id_col), F.lit("mix"))
    keyed = docs.select(
        "*",
        F.col(source_col).cast("string").alias("__source"),
        word_count(F.col(text_col)).alias("__size"),
        F.pmod(h, F.lit(BUCKETS)).cast("int").alias("__bucket"),
        (F.shiftrightunsigned(h, 11) / F.lit(float(2**53))).alias("__within"),
    )
    buckets = keyed.groupBy("__source", "__bucket").agg(F.sum("__size").alias("__words"))
    words = F.map_from_entries(F.collect_list(F.struct("__bucket", "__words")))
    totals = buckets.groupBy("__source").agg(F.sum("__words").alias("source_size"), words.alias("__map"))
    no_words = F.lit(0).cast("long")
    sizes = F.transform(F.sequence(F.lit(0), F.lit(BUCKETS - 1)), lambda i: F.coalesce(F.col("__map")[i], no_words))
    totals = materialize(totals.withColumn("sizes", sizes).drop("__map"))
    # Targets need all sources at once, but only their names and sizes.
    targets = source_targets(totals.select("__source", "source_size"), schedules, share, max_repeats)
    bucket_sizes = totals.select(F.col("__source").alias("__of"), "sizes")
    targets = targets.join(bucket_sizes, F.col("__source").eqNullSafe(F.col("__of")))
    fields = "source_size long, sizes array<long>, start_weight double, end_weight double, target double"
    planned = targets.select("__source", *[f.split()[0] for f in fields.split(", ")]).mapInPandas(
        _plan, f"__source string, {fields}, starts array<array<long>>, source_taken long"
    )
    plans = materialize(planned.select(F.col("__source").alias("__of"), F.struct(*planned.columns[1:]).alias("__plan")))
    if plans.count() <= BROADCAST_SOURCES:
        plans = F.broadcast(plans)
    joined = keyed.join(plans, F.col("__source").eqNullSafe(F.col("__of")), "left")

    plan = F.col("__plan")
    bucket_starts = F.filter(F.transform(plan["starts"], lambda p: F.get(p, F.col("__bucket"))), lambda s: s.isNotNull())
    inside = F.col("__within") * F.get(plan["sizes"], F.col("__bucket"))

    def position(start: Column) -> Column:
        """The moment t at which the source's demand, the integral of its weight up to t, reaches the copy."""
        first, rise = plan["start_weight"], (plan["end_weight"] - plan["start_weight"]) / 2
        demand = (first + rise) * (start + inside) / plan["source_taken"]
        moment = 2 * demand / (first + F.sqrt(F.greatest(first * first + 4 * rise * demand, F.lit(0.0))))
        return F.when(demand > 0, moment).otherwise(F.lit(0.0))  # a weight that starts at 0 has no moment for no demand

    return joined.withColumn("__starts", bucket_starts).select(
        *[c for c in docs.columns if c != "mix"],
        F.struct(
            F.col("__size").alias("size"),
            plan["source_size"].alias("source_size"),
            plan["target"].alias("target"),
            (F.col("__size") * F.size("__starts")).alias("taken"),
            F.transform("__starts", position).alias("positions"),
        ).alias("mix"),
    )


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row per copy that the mix takes, range-sorted by training position, without the ``mix`` column."""
    copies = mixed.select("*", F.explode("mix.positions").alias("__position")).drop("mix")
    return copies.repartitionByRange("__position").sortWithinPartitions("__position").drop("__position")
