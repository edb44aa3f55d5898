"""Pack tokenized documents into as few training sequences of fixed length as possible.

Documents longer than a sequence are cut into full pieces and a rest; no other
document is cut. How many pieces there are of each length is all the plan needs,
so it is made from a histogram that is never longer than a sequence, whatever the
size of the corpus:

1. enumerate patterns of two or three pieces, on a coarse grid of lengths, that
   fill a sequence;
2. fit how often to use each pattern to the histogram by non-negative least
   squares, and round down;
3. deal real pieces to the patterns as long as they fill a sequence, then put the rest, longest
   first, where it leaves the least room, opening a sequence only when none has
   room.

Pieces of equal length are interchangeable. The plan says which places the first,
second, ... piece of a length takes; counting pieces within buckets of rows and
adding up the buckets numbers them without gathering a length in one task.

``pack_in_order`` keeps an order of training: it plans stretches of consecutive pieces
one by one, each in a task of its own, and numbers their sequences one stretch after another.

A null text has no tokens but the closing one. Repeated rows are packed as often
as they occur. An empty table gives no sequences.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.llm.common import in_small_batches, materialize
from tickstream.llm.tokens import WordIds

CAPACITY = 4096
CLOSING_ID = 1
GRID = 32  # steps of the coarse lengths in a sequence
FEW = 3  # pieces in a pattern
BATCH_TEXTS = 500
ROWS_PER_BUCKET = 20_000
STRETCH = 5_000  # pieces that are packed together where the order matters

PIECE = "piece int, start long, length long, ids_crc32 long"


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece: document id, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``."""
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema[0].dataType.simpleString()
    closing = np.array([CLOSING_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with WordIds(tokenizer_path) as words:
            yield from cut_with(words, batches)

    def cut_with(words: WordIds, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                found = []
                for row, ids in enumerate(words.encode(part.column(1))):
                    ids += closing
                    for number, start in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[start : start + 4 * capacity]
                        found.append((row, number, start // 4, len(piece) // 4, zlib.crc32(piece), piece))
                row, number, start, length, crc, pieces = zip(*found)
                columns = [part.column(0).take(pa.array(row)), pa.array(number, pa.int32())]
                columns += [pa.array(c, pa.int64()) for c in (start, length, crc)]
                if with_ids:
                    columns.append(pa.array([np.frombuffer(p, "<u4").astype(np.int32) for p in pieces], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"`{id_col}` {id_type}, {PIECE}" + (", ids array<int>" if with_ids else "")
    names = [id_col, "piece", "start", "length", "ids_crc32"] + (["ids"] if with_ids else [])
    return in_small_batches(rows).mapInArrow(cut, schema)


def fit_patterns(coarse: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """How often to use each pattern of coarse lengths (1 to GRID, adding up to GRID).

    ``coarse[k]`` is the number of pieces of coarse length ``k``. Least squares under
    non-negative counts, by multiplicative steps, which keep every count above zero.
    """
    patterns = [p for n in range(2, FEW + 1) for p in combinations_with_replacement(range(1, GRID), n) if sum(p) == GRID]
    uses = np.zeros((GRID + 1, len(patterns)))
    for column, pattern in enumerate(patterns):
        for length in pattern:
            uses[length, column] += 1
    wanted, gram = uses.T @ coarse, uses.T @ uses
    counts = np.full(len(patterns), coarse.sum() / len(patterns) / FEW + 1e-9)
    for _ in range(2000):
        counts *= wanted / np.maximum(gram @ counts, 1e-12)
    return [(pattern, int(n)) for pattern, n in zip(patterns, counts) if n >= 1]


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Places for all pieces of a histogram ``{length: pieces}``.

    Each row puts pieces ``first_rank`` to ``first_rank + repeats - 1`` of a ``length``
    into as many sequences from ``first_sequence`` on, all at ``offset``.
    """
    left = dict(histogram)
    step = capacity / GRID
    coarse = np.zeros(GRID + 1)
    for length, count in left.items():
        coarse[-int(-length // step)] += count

    rows: list[tuple[int, int, int, int, int]] = []
    ranks: dict[int, int] = defaultdict(int)
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room left: runs (first sequence, repeats)
    sizes: list[int] = []  # the keys of rooms, ascending
    sequences = 0

    def place(length: int, first_sequence: int, repeats: int, offset: int) -> None:
        rows.append((length, ranks[length], repeats, first_sequence, offset))
        ranks[length] += repeats
        left[length] -= repeats

    def keep_open(room: int, first_sequence: int, repeats: int) -> None:
        if room and repeats:
            if not rooms[room]:
                insort(sizes, room)
            rooms[room].append((first_sequence, repeats))

    lengths, slack = sorted(left), capacity // 500

    def longest(most: int, taken: list[int]) -> int:
        """The longest piece of at most ``most`` tokens that is left besides those taken, or 0."""
        at = bisect_right(lengths, most) - 1
        while at >= 0 and left[lengths[at]] <= taken.count(lengths[at]):
            if not left[lengths[at]]:
                lengths.pop(at)
            at -= 1
        return lengths[at] if at >= 0 else 0

    patterns = fit_patterns(coarse * (np.arange(GRID + 1) < GRID))
    for pattern, wanted in sorted(((p[::-1], n) for p, n in patterns), reverse=True):
        while wanted:
            # The longest piece of each coarse length, then the longest that still fits. What would
            # not fill the sequence is left for the last step.
            chosen: list[int] = []
            for k in pattern[:-1]:
                chosen.append(longest(int(k * step), chosen))
            chosen.append(longest(capacity - sum(chosen), chosen))
            if not all(chosen) or sum(chosen) < capacity - slack:
                break
            repeats = min(wanted, *(left[length] // chosen.count(length) for length in chosen))
            offset = 0
            for length in chosen:
                place(length, sequences, repeats, offset)
                offset += length
            keep_open(capacity - offset, sequences, repeats)
            sequences += repeats
            wanted -= repeats

    for length in sorted(left, reverse=True):
        while left[length]:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                repeats = -(-left[length] // (capacity // length))  # enough new sequences to take them all
                keep_open(capacity, sequences, repeats)
                sequences += repeats
                continue
            room = sizes[at]
            first, repeats = rooms[room].pop()
            if not rooms[room]:
                sizes.pop(at)
            used = min(repeats, left[length])
            place(length, first, used, capacity - room)
            keep_open(room, first + used, repeats - used)
            keep_open(room - length, first, used)
    return pd.DataFrame(rows, columns=["length", "first_rank", "repeats", "first_sequence", "offset"], dtype="int64")


def planned_places(histogram: dict[int, int], capacity: int) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function from lengths, and ranks among the pieces of that length, to sequences and offsets."""
    plan = plan_sequences(histogram, capacity).sort_values(["length", "first_rank"])
    starts = plan["length"].to_numpy() << 44 | plan["first_rank"].to_numpy()
    shift = (plan["first_sequence"] - plan["first_rank"]).to_numpy()
    offsets = plan["offset"].to_numpy()

    def find(length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = np.searchsorted(starts, length << 44 | rank, side="right") - 1
        return rank + shift[row], offsets[row]

    return find


def pack(pieces: DataFrame, capacity: int = CAPACITY, id_col: str = "doc_id") -> DataFrame:
    """``pieces`` with the ``sequence_id`` each goes to and its ``offset`` there.

    ``pieces`` needs the columns of ``token_pieces``.
    """
    counted = pieces.groupBy("length").count().toPandas()  # a row per length, capacity rows at most
    find = planned_places(dict(zip(counted["length"].tolist(), counted["count"].tolist())), capacity)

    buckets = max(8, int(counted["count"].sum()) // ROWS_PER_BUCKET)
    keyed = pieces.withColumn("__bucket", F.pmod(F.xxhash64(id_col, "piece"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = keyed.groupBy("length", "__bucket").count()
    sums = sums.select("length", "__bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy("length", "__bucket").orderBy(id_col, "piece")
    ranked = keyed.join(sums, ["length", "__bucket"]).withColumn("__rank", F.col("__before") + F.row_number().over(within) - 1)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = find(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return ranked.withColumn("__place", place("length", "__rank")).select(
        *[c for c in pieces.columns if c not in ("sequence_id", "offset")], "__place.sequence_id", "__place.offset"
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, id_col: str = "doc_id") -> DataFrame:
    """Cut, tokenize and pack ``docs``: one row per piece with its place. Texts are tokenized once."""
    return pack(materialize(token_pieces(docs, tokenizer_path, capacity, id_col)), capacity, id_col)


def pack_in_order(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, id_col: str = "doc_id", stretch: int = STRETCH
) -> DataFrame:
    """Like ``pack_documents``, with sequences numbered in the order of ``docs``, to within a stretch of pieces.

    ``docs`` must come straight from files that one job wrote. Their order is that of the job's
    partitions, which the file names count, and of the rows in each file.
    """
    file = F.col("_metadata.file_name")
    part = F.regexp_extract(file, r"^part-(\d+)", 1).try_cast("long")
    at = F.struct(F.col(id_col).alias("id"), part.alias("part"), file.alias("file"), F.col("_metadata.row_index").alias("row"))
    pieces = materialize(token_pieces(docs.select(at.alias("at"), "text"), tokenizer_path, capacity, "at"))
    pieces = pieces.select(F.col("at.id").alias(id_col), "piece", "start", "length", "ids_crc32", "at.part", "at.file", "at.row")

    earlier = (Window.unboundedPreceding, -1)
    files = pieces.groupBy("part", "file").count()  # a row per file
    before = F.sum("count").over(Window.orderBy("part", "file").rowsBetween(*earlier))
    files = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("file").orderBy("row", "piece")) - 1
    numbered = pieces.join(files, "file").withColumn("number", F.col("before") + within).drop("part", "file", "row", "before")
    numbered = numbered.withColumn("stretch", F.floor(F.col("number") / stretch))

    def place(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("number")
        length = rows["length"].to_numpy()
        values, counts = np.unique(length, return_counts=True)
        rank = pd.Series(length).groupby(length).cumcount().to_numpy()
        sequence, offset = planned_places(dict(zip(values.tolist(), counts.tolist())), capacity)(length, rank)
        return rows.append_column("sequence", pa.array(sequence)).append_column("offset", pa.array(offset))

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in numbered.dtypes)
    packed = materialize(numbered.groupBy("stretch").applyInArrow(place, f"{kinds}, sequence long, offset long"))
    stretches = packed.groupBy("stretch").agg((F.max("sequence") + 1).alias("sequences"))
    first = F.sum("sequences").over(Window.orderBy("stretch").rowsBetween(*earlier))
    stretches = stretches.select("stretch", F.coalesce(first, F.lit(0)).alias("first"))
    return packed.join(stretches, "stretch").select(
        id_col, "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("sequence")).alias("sequence_id"), "offset"
    )
