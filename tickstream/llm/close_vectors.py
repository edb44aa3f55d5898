"""Find groups of nearly equal vectors with learned binary codes.

1. Equal vectors are merged and counted; only one of each is compared.
2. Iterative quantisation, fitted to a bounded sample, learns rotations after
   which the signs of the coordinates are balanced bits that close vectors mostly
   share.
3. The bits are cut into tables of short keys. Vectors that share the key of any
   table are candidates. Keys get longer with the number of vectors, so that a key
   keeps a few candidates, and there are enough tables to find a pair at the very
   threshold with a chance of ``recall``; closer pairs are found more surely.
   Bits are balanced best around the mean vector, but angles are larger there, which
   takes more tables. Where it would take too many, bits are taken around zero.
4. Candidates are compared by the cosine of their original vectors.

A key with more than ``CELL`` vectors is split into blocks, and each task compares
two blocks, so no task gets more than twice that. A pair that shares several keys
is counted for the first only. Tasks return a vector's number of links and the
smallest vector it is connected with, never pairs.

Vectors that are null, zero or of a length other than the usual one, or hold null
or non-finite components, link with nothing and stand for themselves. Rows that
repeat an id are vectors of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.common import CELL, connected_components, materialize, split_into_cells, whole_cells

SAMPLE = 10_000
STEPS = 30  # of quantisation
MOST_TABLES = 4  # times as many as around zero


def learn_rotations(sample: np.ndarray, count: int) -> np.ndarray:
    """``count`` rotations, side by side, whose signs lose as little of the sample as possible."""
    rng = np.random.default_rng(0)
    dims = sample.shape[1]
    rotations = []
    for _ in range(count):
        rotation = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
        for _ in range(STEPS):
            bits = np.sign(sample @ rotation)
            left, _, right = np.linalg.svd(sample.T @ bits)
            rotation = left @ right
        rotations.append(rotation)
    return np.hstack(rotations)


def key_width(vectors: int) -> int:
    return min(24, max(4, math.ceil(math.log2(max(2, vectors))) - 4))


def table_count(width: int, threshold: float, recall: float, squares: np.ndarray, most: float = math.inf) -> int | None:
    """Tables needed for unit vectors at these squared distances from the centre, or None if more than ``most``.

    Two vectors at an angle a, seen from the centre, differ in a bit with chance a / pi.
    """
    angles = np.arccos(np.clip(1 - (1 - threshold) / np.maximum(squares, 1e-12), -1, 1))
    other_key = 1 - (1 - angles / math.pi) ** width
    tables, missed = 1, other_key.copy()
    while missed.mean() > 1 - recall:
        if tables >= most:
            return None
        tables += 1
        missed *= other_key
    return tables


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of unit length in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def link_close_vectors(
    vectors: DataFrame, threshold: float = 0.95, recall: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Per row its id, ``n_links``, ``component_id`` (the smallest id reachable by links) and ``kept``."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    element = F.col("vector")
    finite = ~F.exists(element, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(finite & F.exists(element, lambda x: x != 0), F.lit(False))
    rows = materialize(rows.withColumn("vector", F.when(usable, element)))
    length = rows.where("vector IS NOT NULL").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dims = length["n"] if length else 0
    comparable = F.coalesce(F.size("vector") == dims, F.lit(False))
    distinct = materialize(rows.where(comparable).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    n = distinct.count()

    width = key_width(n)
    sample = distinct.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    units = _matrix(sample) if len(sample) else np.zeros((1, max(1, dims)))
    mean = units.mean(axis=0)
    around_zero = table_count(width, threshold, recall, np.ones(1))
    tables = table_count(width, threshold, recall, ((units - mean) ** 2).sum(axis=1), MOST_TABLES * around_zero)
    if tables is None:
        tables, mean = around_zero, np.zeros_like(mean)
    rotations = learn_rotations(units - mean, -(-width * tables // max(1, dims)))[:, : width * tables]
    places = 1 << np.arange(width)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bits = (_matrix(batch.column(0)) - mean) @ rotations > 0
                keys = (bits.reshape(len(bits), tables, width) @ places).astype(np.int32)
                yield batch.append_column("keys", pa.array(list(keys), pa.list_(pa.int32())))

    vector_type = distinct.schema["vector"].dataType.simpleString()
    id_type = distinct.schema["id"].dataType.simpleString()
    coded = materialize(distinct.mapInArrow(encode, f"vector {vector_type}, id {id_type}, copies long, keys array<int>"))
    keyed = coded.select("*", F.posexplode("keys").alias("table", "key"))
    cells = split_into_cells(keyed, ["table", "key"], "id", CELL)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cells in whole_cells(batches):
            yield links_within(rows, cells)

    def links_within(rows: pa.Table, cells: list[tuple[int, int]]) -> pa.RecordBatch:
        found: list[list[np.ndarray]] = [[], [], []]
        if cells:
            table, block, across, ids, copies = (rows[c].to_numpy() for c in ("table", "block", "across", "id", "copies"))
            keys = np.stack(rows["keys"].to_numpy())
            units = _matrix(rows["vector"].combine_chunks())
            for start, end in cells:
                part = slice(start, end)
                close = units[part] @ units[part].T >= threshold
                np.fill_diagonal(close, False)
                if not close.any():
                    continue
                if across[start]:
                    close &= block[part, None] != block[None, part]
                a, b = np.nonzero(close)
                first = ~(keys[part][a, : table[start]] == keys[part][b, : table[start]]).any(axis=1)
                a, b = a[first], b[first]
                if not len(a):
                    continue
                order = np.argsort(ids[part], kind="stable")
                root = np.argsort(order)  # the smallest rank by id that is reachable so far
                while True:
                    nearer = root.copy()
                    np.minimum.at(nearer, a, root[b])
                    if (nearer == root).all():
                        break
                    root = nearer
                linked = np.unique(a)
                found[0].append(ids[part][linked])
                found[1].append(np.bincount(a, copies[part][b], end - start)[linked].astype(np.int64))
                found[2].append(ids[part][order[root[linked]]])
        columns = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in found]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "links", "root"])

    found = materialize(
        cells.select("cell", "table", "block", "across", "id", "copies", "keys", "vector").mapInArrow(
            compare, "id long, links long, root long"
        )
    )
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = materialize(
        distinct.join(links, "id", "left")
        .join(components, "id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    linked = rows.where(comparable).join(groups, "vector").select("id", "n_links", "component_id")
    alone = rows.where(~comparable).select("id", F.lit(0).cast("long"), "id")
    return linked.union(alone).select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
