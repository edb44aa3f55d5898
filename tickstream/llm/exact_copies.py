"""Exact de-duplication that shuffles only rows whose text may be repeated.

A first pass over the texts sets two bits per text digest in a Bloom filter
that remembers which bits were set more than once. A second pass looks every
digest up: a text whose two bits were not both set twice is certainly unique
and stays where it is; only the rest are grouped by digest.

The filter is sized to the number of documents up to ``max_filter_mb``. A
corpus too large for that has more unique rows among those that shuffle; the
result is the same.

Texts are equal when they are identical after lower-casing A to Z. A null
text counts as empty. Of equal texts the row with the largest id stays; rows
that repeat both text and id stay or go together in ``mark_exact_copies``,
and ``drop_exact_copies`` keeps one of them. Null ids never name the row that
stays unless all ids of the group are null: then ``mark_exact_copies`` names
none, and ``drop_exact_copies`` keeps any one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm.common import ascii_lower, materialize

SEGMENT_BITS = 32768  # bits of the filter that travel as one row
DOCS_PER_SEGMENT = 2048  # 16 bits a document
SLOTS_PER_TASK = 1_000_000


def text_digest(text: Column) -> Column:
    """SHA-256, as hex, of the text as it is compared."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))), 256)


def _places(digest: Column, segments: int) -> list[Column]:
    """The filter segment of a digest and its two bits there."""
    h = F.xxhash64(digest)
    return [
        F.pmod(h, F.lit(segments)).cast("int").alias("__segment"),
        F.shiftrightunsigned(h, 34).bitwiseAND(SEGMENT_BITS - 1).cast("int").alias("__bit1"),
        F.shiftrightunsigned(h, 49).bitwiseAND(SEGMENT_BITS - 1).cast("int").alias("__bit2"),
    ]


def repeated_filter(digests: DataFrame, segments: int, rows: int) -> DataFrame:
    """Bits that at least two rows set, as ``(__segment, __bits array<long>)``.

    Each task first reduces its own rows, sending a bit at most twice, so a
    text that fills a third of the corpus is no heavier than any other.
    """
    tasks = max(8, 2 * rows // SLOTS_PER_TASK)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(0, np.int64)]
        for batch in batches:
            segment, one, two = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns)
            found += [segment * SEGMENT_BITS + one, (segment * SEGMENT_BITS + two)[one != two]]
        slots, times = np.unique(np.concatenate(found), return_counts=True)
        slots = np.repeat(slots, np.minimum(times, 2))
        task = slots // SEGMENT_BITS % tasks
        order = np.argsort(task, kind="stable")
        keys, starts = np.unique(task[order], return_index=True)
        blobs = [part.tobytes() for part in np.split(slots[order], starts[1:])] if len(keys) else []
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(blobs, pa.binary())], ["task", "slots"])

    def merge(table: pa.Table) -> pa.Table:
        slots = np.concatenate([np.frombuffer(x, np.int64) for x in table["slots"].to_pylist()])
        slots, times = np.unique(slots, return_counts=True)
        slots = slots[times > 1]
        keys, starts = np.unique(slots // SEGMENT_BITS, return_index=True)
        words = []
        for part in np.split(slots, starts[1:]) if len(keys) else []:
            bits = np.zeros(SEGMENT_BITS, np.uint8)
            bits[part % SEGMENT_BITS] = 1
            words.append(np.packbits(bits, bitorder="little").view(np.int64))
        return pa.table({"__segment": pa.array(keys, pa.int32()), "__bits": pa.array(words, pa.list_(pa.int64()))})

    return (
        digests.mapInArrow(gather, "task long, slots binary")
        .groupBy("task")
        .applyInArrow(merge, "__segment int, __bits array<long>")
    )


def _maybe_repeated(df: DataFrame, digest: Column, bloom: DataFrame, segments: int) -> DataFrame:
    """``df`` with a ``__maybe`` column: false only where the digest is certainly unique."""

    def is_set(bit: str) -> Column:
        word = F.get("__bits", F.shiftright(F.col(bit), 6))
        return F.coalesce(F.getbit(word, F.col(bit).bitwiseAND(63)) == 1, F.lit(False))

    placed = df.select("*", *_places(digest, segments))
    # At most max_filter_mb in all, whatever the corpus holds.
    joined = placed.join(F.broadcast(bloom), "__segment", "left")
    return joined.withColumn("__maybe", is_set("__bit1") & is_set("__bit2")).drop(
        "__segment", "__bit1", "__bit2", "__bits"
    )


def _find(docs: DataFrame, id_col: str, text_col: str, max_filter_mb: int):
    digests = materialize(docs.select(F.col(id_col).alias("__id"), text_digest(F.col(text_col)).alias("__digest")))
    rows = digests.count()
    segments = max(1, min(rows // DOCS_PER_SEGMENT + 1, max_filter_mb * 2**20 * 8 // SEGMENT_BITS))
    bloom = materialize(repeated_filter(digests.select(*_places(F.col("__digest"), segments)), segments, rows))
    marked = _maybe_repeated(digests, F.col("__digest"), bloom, segments)
    groups = materialize(
        marked.where("__maybe").groupBy("__digest").agg(F.max("__id").alias("__keep"), F.count("*").alias("__size"))
    )
    return marked, groups, bloom, segments


def mark_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_filter_mb: int = 32
) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the row of its text that stays),
    ``group_size``, ``kept`` and ``text_sha256``."""
    marked, groups, _, _ = _find(docs, id_col, text_col, max_filter_mb)
    unique = marked.where("NOT __maybe").select(
        F.col("__id").alias(id_col),
        F.col("__id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        F.col("__digest").alias("text_sha256"),
    )
    repeated = marked.where("__maybe").join(groups, "__digest")
    return unique.union(
        repeated.select("__id", "__keep", "__size", F.coalesce(F.expr("__id = __keep"), F.lit(False)), "__digest")
    )


def drop_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_filter_mb: int = 32
) -> DataFrame:
    """``docs`` with one row of each text left; unique rows pass through without a shuffle."""
    _, groups, bloom, segments = _find(docs, id_col, text_col, max_filter_mb)
    digest = text_digest(F.col(text_col))
    marked = _maybe_repeated(docs.withColumn("__digest", digest), F.col("__digest"), bloom, segments)
    staying = groups.select(F.col("__digest").alias("__of"), "__keep")
    stays = (F.col("__digest") == F.col("__of")) & F.col("__id").eqNullSafe(F.col("__keep"))
    repeated = (
        marked.where("__maybe")
        .withColumn("__id", F.col(id_col))
        .join(staying, stays, "left_semi")
        .dropDuplicates(["__digest"])
    )
    return marked.where("NOT __maybe").select(*docs.columns).union(repeated.select(*docs.columns))
