"""Join documents whose word shingles overlap by at least a given Jaccard similarity.

Two similar sets differ in few members: at 0.8, in at most a ninth of their sizes
added up, H. So the universe of shingles is cut, by hash, into more than H segments,
and by the pigeonhole principle similar sets agree in one of them.

* **Size bands.** The number of segments follows the size. A set is indexed in its own
  band and, where it may have smaller partners there, in the one below.
* **Segment subsets.** What a set has in a segment is one key. With m segments, similar
  sets share at least m - H keys, so H + 1 of them suffice, if all sets choose by one
  order. They choose the segments with most members, which other texts share least, and keys
  that many sets share only when the others do not suffice.
* **One-deletion neighbourhoods.** A segment can also be indexed by its members and by
  all but one of them. That finds sets that differ there by one, so the segment counts
  for two. It takes more keys, but fuller segments.
* **Cost-based allocation.** Each band takes the number of such segments that needs the
  fewest keys, with keys from (nearly) empty segments counted as ``THIN_COST``.

Candidates are verified exactly, by the sizes of union and intersection. No similar pair
is missed.

Documents with equal sets are one candidate. A key that many sets share is reduced
within each task before the shuffle. Of the sets with a common key, each is first
compared with one other only. What these links connect needs no further comparison; sets
with a common key that are still apart are then compared with each other, first by short
sketches that rule out most pairs. So a large group of near copies takes about one comparison
of whole sets per document.

A null or empty text has no shingles and stands for itself. Rows that repeat an id are
returned each, with the component of their own text. Ids must be integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.llm.common import broadcast_if_small, connected_components, in_small_batches, materialize, split_into_cells, whole_cells
from tickstream.llm.shingles import scramble, shingle_sets

BAND_RATIO = 1.6
SPARE = 1.25  # segments for each one used
FREQUENT = 30  # sets with a key from which it is used last
ALWAYS = -(2**30)  # the place of keys that are used in any case
THIN_COST = 1000.0
DOCS_PER_TASK = 4_000
TEXTS = 100  # texts at a time
SKETCH_BITS = 2048
ROWS_AT_ONCE = 64
KEYS_AT_ONCE = 400_000  # held by a task before it passes them on


@dataclass(frozen=True)
class Band:
    """Set sizes ``low`` to ``high`` and how their shingles are cut into segments."""

    number: int
    low: int
    high: int
    loose: int  # segments indexed with one-deletion neighbourhoods
    tight: int  # segments indexed as they are


def most_different(small: int, large: int, similarity: int) -> int:
    """Members in which two sets of these sizes may differ. ``similarity`` is in per cent."""
    return (small + large) * (100 - similarity) // (100 + similarity)


def _largest_partner(size: int, similarity: int) -> int:
    return size * 100 // similarity


def _poisson(k: int, mean: float) -> float:
    return math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else 0.0


def _allocate(number: int, low: int, high: int, similarity: int) -> Band:
    differ = most_different(high, _largest_partner(high, similarity), similarity)
    best: tuple[float, int, int] | None = None
    for loose in range(0, min(3, (differ + 1) // 2) + 1):
        used = max(0, differ + 1 - 2 * loose)
        tight = math.ceil(used * SPARE)
        members = low / max(1, loose + tight)
        empty = math.exp(-members)
        # Chance that a neighbourhood is empty, and segments without members beyond those to spare.
        thin = loose * empty * (1 + members) if loose + tight > 1 else 0.0
        mean = tight * empty
        spare = tight - used
        thin += sum((k - spare) * _poisson(k, mean) for k in range(spare + 1, min(tight, spare + 30) + 1))
        cost = loose * (members + 1) + used + THIN_COST * thin
        if best is None or cost < best[0]:
            best = cost, loose, tight
    return Band(number, low, high, best[1], best[2])


@cache
def band_of(number: int, similarity: int) -> Band:
    low = 1 if number == 0 else band_of(number - 1, similarity).high + 1
    return _allocate(number, low, max(low, int(low * BAND_RATIO)), similarity)


@cache
def bands_for(size: int, similarity: int) -> tuple[tuple[Band, int], ...]:
    """The bands a set of this size is indexed in, each with the most it may differ from a partner there."""
    number = 0
    while band_of(number, similarity).high < size:
        number += 1
    found = [(band_of(number, similarity), most_different(size, _largest_partner(size, similarity), similarity))]
    while number and band_of(number - 1, similarity).high * 100 >= size * similarity:
        number -= 1
        band = band_of(number, similarity)
        found.append((band, most_different(band.high, size, similarity)))
    return tuple(found)


def index_keys(members: np.ndarray, similarity: int) -> np.ndarray:
    """``(key, order)`` of a set of shingle hashes: all of its keys, spare ones too.

    ``order`` packs the key's place among those of its band, counted from the first spare one,
    the number of spare keys, and the band.
    """
    found = []
    spread = scramble(members + np.uint64(1))
    for band, differ in bands_for(len(members), similarity):
        segments = band.loose + band.tight
        segment = (members % np.uint64(segments)).astype(np.int64)
        sums = np.zeros(segments, np.uint64)
        np.add.at(sums, segment, spread)
        keys = scramble(sums ^ scramble(np.arange(segments, dtype=np.uint64) + np.uint64(band.number << 32)))
        for s in range(band.loose):
            one_less = scramble(sums[s] - spread[segment == s] + np.uint64(band.number << 8 | s))
            whole = scramble(sums[s : s + 1] + np.uint64(band.number << 8 | s))
            both = np.append(one_less, whole).view(np.int64)
            found.append(np.column_stack([both, np.full(len(both), ALWAYS << 32 | band.number)]))
        used = differ + 1 - 2 * band.loose
        if used > 0:
            tight = keys[band.loose :]
            held = np.minimum(np.bincount(segment, minlength=segments)[band.loose :], 255).astype(np.uint64)
            tight = tight[np.argsort(((np.uint64(255) - held) << np.uint64(56)) | (tight >> np.uint64(8)))]
            place = np.arange(len(tight)) - used
            found.append(np.column_stack([tight.view(np.int64), place << 32 | (len(tight) - used) << 8 | band.number]))
    return np.concatenate(found)


def set_name(members: np.ndarray) -> int:
    """A hash of a whole set."""
    return int(scramble(scramble(members).sum(dtype=np.uint64, keepdims=True) + np.uint64(members.size)).view(np.int64)[0])


def _shared(rows: np.ndarray) -> np.ndarray:
    """Distinct rows of ``(key, set, order)`` whose key several sets have, sorted."""
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    rows = rows[np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)]] if len(rows) else rows
    same = rows[1:, 0] == rows[:-1, 0]
    return rows[np.r_[False, same] | np.r_[same, False]] if len(rows) else rows


def _index(docs: DataFrame, similarity: int, tasks: int) -> DataFrame:
    """``(is_key, a, b, c)``: documents as id, set and size, and shared keys as key, set and order."""

    def blobs(rows: np.ndarray, kind: int, task: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
        order = np.lexsort((rows[:, 1], task))
        found, starts = np.unique(task[order], return_index=True)
        for number, part in zip(found.tolist(), np.split(order, starts[1:])):
            yield number, kind, rows[part].T.tobytes()  # by column and set: that compresses well

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, keys, held = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                for doc_id, members in zip(part.column(0).to_pylist(), shingle_sets(part.column(1).to_pylist())):
                    name = set_name(members)
                    documents.append((doc_id, name, len(members)))
                    if len(members):
                        keys.append(np.insert(index_keys(members, similarity), 1, name, axis=1))
                        held += len(keys[-1])
                if held > KEYS_AT_ONCE:
                    yield packed(documents, keys)
                    documents, keys, held = [], [], 0
        if documents:
            yield packed(documents, keys)

    def packed(documents: list[tuple[int, int, int]], keys: list[np.ndarray]) -> pa.RecordBatch:
        documents = np.array(documents, np.int64)
        keys = np.concatenate([np.zeros((0, 3), np.int64), *keys])
        keys = keys[np.lexsort((keys[:, 1], keys[:, 0]))]
        # Of sets that share a key here, one goes on under it; that they share it is passed on as it is.
        first = np.r_[True, keys[1:, 0] != keys[:-1, 0]][: len(keys)]
        together = _shared(keys)
        rows = [
            *blobs(documents, 0, np.arange(len(documents)) // 500 % tasks),
            *blobs(together, 1, np.arange(len(together)) // 500 % tasks),
            *blobs(keys[first], 2, keys[first][:, 0] % tasks),
        ]
        types = (pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["task", "kind", "rows"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = {}
        for batch in batches:
            for task, kind, raw in zip(*(c.to_pylist() for c in batch.columns)):
                rows = np.frombuffer(raw, np.int64).reshape(3, -1).T
                if kind == 2:
                    parts.setdefault(task, []).append(rows)
                else:
                    yield output(rows, kind)
        for rows in parts.values():
            yield output(_shared(np.concatenate(rows)), 1)

    def output(rows: np.ndarray, kind: int) -> pa.RecordBatch:
        columns = [pa.array(np.full(len(rows), kind == 1)), *(pa.array(np.ascontiguousarray(c)) for c in rows.T)]
        return pa.RecordBatch.from_arrays(columns, ["is_key", "a", "b", "c"])

    blobs_by_task = in_small_batches(docs).mapInArrow(gather, "task long, kind long, rows binary").repartition(tasks, "task")
    return blobs_by_task.mapInArrow(merge, "is_key boolean, a long, b long, c long")


def _verify(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` of sets that are similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(x) + len(y) - len(np.union1d(x, y))
                similar.append(100 * both >= similarity * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))

    left = sets.select(F.col("name").alias("a"), F.col("members").alias("x"))
    right = sets.select(F.col("name").alias("b"), F.col("members").alias("y"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")
    return both.mapInArrow(compare, "a long, b long")


def _maybe_similar(keyed: DataFrame, similarity: int) -> DataFrame:
    """Pairs ``(a, b)`` of sets with a common key, of different groups, that their sketches do not rule out."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cells in whole_cells(batches):
            name, group, size, block, across = (rows[c].to_numpy() for c in ("name", "group", "size", "block", "across"))
            sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(len(rows), -1)
            found = [np.zeros((0, 2), np.int64)]
            for first, end in cells:
                for at in range(first, end, ROWS_AT_ONCE):
                    x, y = slice(at, min(end, at + ROWS_AT_ONCE)), slice(first, end)
                    total = size[x, None] + size[None, y]
                    apart = (group[x, None] < group[None, y]) & (100 * np.minimum(size[x, None], size[None, y]) >= similarity * np.maximum(size[x, None], size[None, y]))
                    if across[first]:
                        apart &= block[x, None] != block[None, y]
                    a, b = np.nonzero(apart)
                    differ = np.bitwise_count(sketch[x][a] ^ sketch[y][b]).sum(axis=1, dtype=np.int64)
                    near = differ * (100 + similarity) <= total[a, b] * (100 - similarity)
                    found.append(np.column_stack([name[x][a[near]], name[y][b[near]]]))
            pairs = np.unique(np.concatenate(found), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in pairs.T], ["a", "b"])

    cells = split_into_cells(keyed, ["key"], "name")
    return cells.select("cell", "name", "group", "size", "sketch", "block", "across").mapInArrow(compare, "a long, b long")


def sketch_of(members: np.ndarray) -> bytes:
    """For each of ``SKETCH_BITS`` parts of the universe, whether the set has an odd number of members there.

    Sketches never differ in more bits than the sets differ in members.
    """
    odd = np.bincount((members >> np.uint64(20)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def _members(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(name, members, size, sketch)`` for the documents ``(id, name)``, from their texts.

    Other texts under the same id have other names and are left out.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                sets = shingle_sets(part.column(1).to_pylist())
                columns = [pa.array([s.tobytes() for s in sets], pa.binary()), pa.array(map(len, sets), pa.int64())]
                columns.append(pa.array(map(sketch_of, sets), pa.binary()))
                found = pa.RecordBatch.from_arrays([part.column(0), *columns], ["name", "members", "size", "sketch"])
                yield found.filter(pa.array([set_name(s) == name for s, name in zip(sets, part.column(0).to_pylist())], pa.bool_()))

    return docs.join(broadcast_if_small(wanted), "id").select("name", "text").mapInArrow(
        collect, "name long, members binary, size long, sketch binary"
    )


def _used_keys(keys: DataFrame) -> DataFrame:
    """Of all shared keys ``(key, name, order)`` those that each set uses, frequent ones last.

    Passages that many texts quote fill whole segments now and then. Their keys would pair unrelated
    texts; the spare ones stand in for them. All sets agree on which keys are frequent, so similar
    sets still share one that both use.
    """
    frequent = keys.groupBy("key").count().where(F.col("count") > FREQUENT).select("key", F.lit(1).alias("often"))
    placed = keys.join(frequent, "key", "left").select(
        "key",
        "name",
        F.shiftright("order", 32).alias("place"),
        F.shiftright(F.col("order").bitwiseAND(2**32 - 1), 8).alias("spare"),
        F.col("order").bitwiseAND(255).alias("band"),
        F.coalesce("often", F.lit(0)).alias("often"),
    )
    placed = placed.withColumn("often", F.when(F.col("place") == ALWAYS, 0).otherwise(F.col("often")))
    of_set = Window.partitionBy("name", "band")
    before = F.coalesce(F.sum("often").over(of_set.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = F.sum("often").over(of_set) - F.col("spare")
    used = F.when(F.col("often") == 1, F.col("before") < F.col("last")).otherwise(F.col("place") < F.col("before"))
    return placed.withColumns({"before": before, "last": last}).where(used).select("key", "name")


def near_copy_components(docs: DataFrame, similarity: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, ``n_shingles`` and ``component_id``, the smallest id reachable by links."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    tasks = max(16, texts.count() // DOCS_PER_TASK)
    index = materialize(_index(texts, similarity, tasks))
    documents = index.where("NOT is_key").select(F.col("a").alias("id"), F.col("b").alias("name"), F.col("c").alias("size"))
    shared = index.where("is_key").select(F.col("a").alias("key"), F.col("b").alias("name"), F.col("c").alias("order"))
    keys = materialize(_used_keys(shared.distinct()))

    # A set at the centre of its group shares most. Each set is paired with the most central one under
    # each of its keys, and of these with the one that it shares most keys with.
    sharing = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    weights = keys.join(sharing, "key").groupBy("name").agg(F.sum("n").alias("weight"))
    central = keys.join(weights, "name").groupBy("key").agg(F.max_by("name", F.struct("weight", "name")).alias("b"))
    near = keys.join(central, "key").where("name <> b").groupBy(F.col("name").alias("a"), "b").count()
    pairs = materialize(near.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")))

    compared = weights.select("name")
    texts_of = documents.groupBy("name").agg(F.min("id").alias("id"))
    wanted = materialize(texts_of.join(compared, "name", "left_semi"))
    sets = materialize(_members(texts, wanted).dropDuplicates(["name"]))
    links = materialize(_verify(pairs, sets, similarity))
    groups = connected_components(links)

    # Sets under one key that are still apart.
    placed = keys.join(groups.select(F.col("id").alias("name"), F.col("component_id").alias("group")), "name", "left")
    placed = placed.withColumn("group", F.coalesce("group", "name"))
    apart = placed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    left = materialize(placed.join(apart.select("key"), "key", "left_semi").join(sets.select("name", "size", "sketch"), "name"))
    others = _maybe_similar(left, similarity).distinct()
    more = materialize(_verify(others, sets, similarity))
    groups = connected_components(links.union(more))

    grouped = documents.join(groups.withColumnRenamed("id", "name"), "name", "left")
    grouped = materialize(grouped.select("id", "size", F.coalesce("component_id", "name").alias("group")))
    smallest = materialize(grouped.groupBy("group").agg(F.min("id").alias("component_id")))
    has_words = F.col("size") > 0
    return (
        grouped.where(has_words)
        .join(smallest, "group")
        .select("id", "size", "component_id")
        .union(grouped.where(~has_words).select("id", "size", "id"))
        .toDF(id_col, "n_shingles", "component_id")
    )


def drop_near_copies(docs: DataFrame, similarity: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the document of the smallest id left of each group that links connect.

    Ids may be null, which counts as largest, repeated or of any type: rows are told apart by id
    and text. Rows that repeat both stay or go together.
    """
    own = F.xxhash64(F.col(id_col).isNull(), F.col(id_col), F.col(text_col).isNull(), F.col(text_col))
    keyed = docs.withColumn("__row", own)
    found = near_copy_components(keyed, similarity, "__row", text_col).where("__row <> component_id")
    others = materialize(found.select("__row", F.col("component_id").alias("__group")).distinct())
    groups = materialize(others.union(others.select("__group", "__group").distinct()))
    order = F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), F.col("__row").alias("row"))
    linked = materialize(keyed.select("__row", order.alias("order")).join(broadcast_if_small(groups), "__row"))
    first = materialize(linked.groupBy("__group").agg(F.min("order").alias("first")))
    dropped = materialize(linked.join(broadcast_if_small(first), "__group").where("order.row <> first.row").select("__row").distinct())
    return keyed.join(broadcast_if_small(dropped), "__row", "left_anti").select(*docs.columns)
