"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.session import session_setting, work_root

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD = r"[^\x20\x09-\x0D]+"


CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there.

    Later steps then neither recompute it nor depend on the executors that made it. So nothing needs
    the shuffle files behind it any more, and Spark removes them as soon as the checkpoint is written.
    """
    spark = df.sparkSession
    work_root(spark)
    with session_setting(spark, CLEAN_UP, "true"):  # read when a query is made
        query = df.select("*")
    return query.checkpoint()


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, in a session that hands Python few rows at a time: texts can be long."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return df


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only. ``lower`` does just that to texts of one byte per character, and is faster."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Components of an undirected graph given as ``(a, b)`` rows of long ids.

    Returns ``(id, component_id)`` for every id that has a link; the component
    is named by its smallest id. Each round points every vertex's neighbours
    at the smallest id near it, first the larger neighbours, then the smaller
    ones; the rounds end when the links form stars, after about the logarithm
    of the longest path.
    """

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = state(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        edges = materialize(
            larger.join(smallest, "a")
            .select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
            .select(F.col("e.a").alias("a"), F.col("e.m").alias("b"))
            .where("a <> b")
            .distinct()
        )
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        edges.select("b", "b").distinct()
    )


BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a materialized table for a broadcast join when it has few rows; else joins shuffle."""
    return F.broadcast(df) if df.count() <= rows else df


CELL = 1_000


def split_into_cells(keyed: DataFrame, keys: list[str], id_col: str, size: int = CELL) -> DataFrame:
    """Arrange rows so that those with equal ``keys`` can be compared in tasks of bounded size.

    A key with more than ``size`` rows is split into blocks by a hash of the id, and each cell holds
    two of them. Adds ``cell`` (all rows of a cell are in one partition, one after another), ``block``
    and ``across``: true where only rows of different blocks are to be compared.
    """
    crowded = keyed.groupBy(*keys).count().where(F.col("count") > size)
    crowded = materialize(crowded.select(*keys, F.ceil(F.col("count") / size).alias("blocks")))
    split = (
        keyed.join(broadcast_if_small(crowded), keys, "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64(id_col), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("cell", F.xxhash64(*keys, F.least("block", "other"), F.greatest("block", "other")))
        .withColumn("across", F.col("block") != F.col("other"))
    )
    return split.drop("blocks", "other").repartition("cell").sortWithinPartitions("cell")


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[tuple[int, int]]]]:
    """Tables that no cell straddles, with the first and last row of each cell of two rows or more."""
    rest = None
    for batch in chain(batches, [None]):
        if batch is None:
            held, last = rest, len(rest) if rest is not None else 0
        else:
            new = pa.Table.from_batches([batch])
            held = new if rest is None else pa.concat_tables([rest, new])
            cell = held["cell"].to_numpy()
            last = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0  # the last cell may go on
            rest = held.slice(last)
        if last:
            ready = held.slice(0, last).combine_chunks()
            cell = ready["cell"].to_numpy()
            bounds = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1], True]).tolist()
            yield ready, [(a, b) for a, b in zip(bounds[:-1], bounds[1:]) if b - a > 1]
