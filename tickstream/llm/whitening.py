"""Principal components and whitening of embeddings by Chebyshev-filtered subspace iteration.

Vectors are first put on a grid: entry c becomes x = floor(``GRID`` * c), an integer. Repeated
vectors count once. With the mean taken off, their covariance V is never formed. All that is
needed of it is its product with a narrow block of vectors Q, which is one pass over the data:
each task centres its vectors X and adds up Xᵀ(XQ).

A three-term recurrence of such passes applies a Chebyshev polynomial of V to the block. The
polynomial stays small over the part of the spectrum below the block's own eigenvalues and grows fast
above it. Orthonormal again by QR, the block gives new eigenpairs by Rayleigh-Ritz. This repeats
until each wanted pair is certified: V times the vector differs from the eigenvalue times the
vector by less than ``TOLERANCE`` of the largest eigenvalue.

Left out are vectors that are null, that hold null or non-finite entries or entries too large for the
grid, and vectors whose length is not the most frequent one (the longer one of a tie). Components
without variance have no rows, so a table of equal vectors gives none, nor does an empty one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.common import materialize

GRID = 256
LARGEST = 2.0**40  # entries beyond this would not add up exactly
TOLERANCE = 1e-13
DEGREE = 12  # passes between two Rayleigh-Ritz steps
MAX_ROUNDS = 200
BLOCK = 32  # vectors iterated, more than are wanted: a pass costs its reading, and a wider block needs fewer
ROWS = 4_096  # vectors in a stored piece
TASK_BYTES = 64_000_000  # read by a task of a pass
FEW_TASKS = 64  # whose sums the driver adds up itself


@dataclass(frozen=True)
class Components:
    """The fitted model: ``vectors`` has one column for each of the ``variances``, falling."""

    count: int
    sums: list[int]
    vectors: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return _mean(self.count, self.sums)

    @property
    def scaled(self) -> np.ndarray:
        return self.vectors / np.sqrt(self.variances)


def _mean(count: int, sums: list[int]) -> np.ndarray:
    return np.array([s / count for s in sums])


def on_grid(df: DataFrame, vector_col: str, out_col: str) -> DataFrame:
    """The usable rows of ``df`` with their integer vectors in ``out_col``."""
    scaled = F.transform(vector_col, lambda c: F.floor(c.cast("double") * GRID))
    usable = df.where(F.forall(vector_col, lambda c: c.isNotNull() & (F.abs(c.cast("double")) <= LARGEST)))
    lengths = usable.groupBy(F.size(vector_col).alias("length")).count().where("length > 0")
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return usable.where(F.size(vector_col) == (most.length if most else -1)).withColumn(out_col, scaled)


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _pieces(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """The distinct vectors of the only column of ``vectors``, many to a row: ``(n, x)``.

    Also their number, and the number of tasks that read them: a pass is short, so no more than needed.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = _rows(batch.column(0).slice(at, ROWS)).astype("<i8")
                yield pa.RecordBatch.from_arrays([pa.array([len(part)]), pa.array([part.tobytes()])], ["n", "x"])

    pieces = materialize(vectors.distinct().mapInArrow(pack, "n long, x binary"))
    count, size = pieces.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.octet_length("x")), F.lit(0))).first()
    tasks = max(pieces.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES)
    return pieces.coalesce(tasks), count, tasks


def _added_up(pieces: DataFrame, tasks: int, part_of, kind: str) -> list[int | float]:
    """Sum of the arrays that ``part_of(x)`` gives for the vectors of each piece, flattened."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for n, raw in zip(*(c.to_pylist() for c in batch.columns)):
                part = part_of(np.frombuffer(raw, "<i8").reshape(n, -1)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "v"])

    sums = pieces.mapInArrow(parts, f"i long, v {kind}")
    if tasks > FEW_TASKS:
        sums = sums.groupBy("i").agg(F.sum(F.col("v").cast("decimal(38,0)") if kind == "long" else F.col("v")))
    total = defaultdict(int)
    for i, v in sums.collect():
        total[i] += v
    return [total[i] for i in range(len(total))]


def _dominant(multiply, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and eigenvectors of the matrix behind ``multiply``."""
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(size, max(BLOCK, 2 * wanted)))))[0]
    for _ in range(MAX_ROUNDS):
        product = multiply(block)
        small = block.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        block, product = block @ turn[:, ::-1], product @ turn[:, ::-1]
        values = np.maximum(values[::-1], 0)
        errors = np.linalg.norm(product - block * values, axis=0)[:wanted]
        if (errors <= TOLERANCE * values[0]).all():
            return values[:wanted], block[:, :wanted]
        # Chebyshev polynomials of the matrix, with [0, edge] mapped to [-1, 1] and scaled to 1 at the top.
        half = (values[-1] or values[0] / 2) / 2
        scale = first = half / (values[0] - half)
        before, now = block, (product - half * block) * (scale / half)
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first - scale)
            before, now = now, (multiply(now) - half * now) * (2 * following / half) - before * (scale * following)
            scale = following
        block = np.linalg.qr(now)[0]
    raise RuntimeError(f"components not certified after {MAX_ROUNDS} rounds; errors {errors}")


def fit_components(vectors: DataFrame, wanted: int = 4) -> tuple[Components, float] | None:
    """Up to ``wanted`` components of the distinct integer vectors of a one-column table.

    The second result is the largest entry by which the covariance of the whitened vectors, measured
    in a pass of its own, differs from the identity. None without variance.
    """
    pieces, count, tasks = _pieces(vectors)
    if not count:
        return None
    sums = [int(s) for s in _added_up(pieces, tasks, lambda x: x.sum(axis=0), "long")]
    mean = _mean(count, sums)

    def moments(of) -> np.ndarray:
        """The mean over all vectors of what ``of(centred)`` adds up for many of them."""
        sums = _added_up(pieces, tasks, lambda x: of(x - mean), "double")
        return np.array(sums).reshape(of(np.zeros((1, len(mean)))).shape) / count

    total = moments(lambda x: np.square(x).sum(keepdims=True)).item()
    if not total:
        return None
    values, block = _dominant(lambda q: moments(lambda x: x.T @ (x @ q)), len(mean), min(wanted, len(mean)))
    real = values > 1e-12 * total
    model = Components(count, sums, block[:, real], values[real], total)
    projected = lambda x: np.column_stack([np.ones(len(x)), x @ model.scaled])
    products = moments(lambda x: projected(x).T @ projected(x))
    covariance = products[1:, 1:] - np.outer(products[0, 1:], products[0, 1:])
    return model, float(np.abs(covariance - np.eye(len(covariance))).max())


def _deviations(x: np.ndarray, model: Components) -> list[int | None]:
    """Sum of (n * x - sum)² of each row, exact; null past 64 bits."""
    most = model.count * int(np.abs(x).max(initial=0)) + max(map(abs, model.sums))
    fits = most * most * x.shape[1] < 2**63
    kind = np.int64 if fits else object
    apart = x.astype(kind) * model.count - np.array(model.sums, kind)
    return [d if d < 2**63 else None for d in (apart * apart).sum(axis=1).tolist()]


def whiten(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", wanted: int = 4) -> DataFrame:
    """One row for each usable vector and component.

    ``component`` counts from 1, ``n`` is the number of distinct vectors, ``deviation`` the vector's sum of
    (n * x - sum of x)², ``whitened`` its place on the component in standard deviations, ``explained``
    the component's share of all variance, and ``identity_error`` the second result of ``fit_components``.
    """
    usable = on_grid(df.select(id_col, vector_col), vector_col, "__x").select(id_col, "__x")
    fitted = fit_components(usable.select("__x"), wanted)
    schema = usable.select(id_col).schema.add("component", "integer").add("n", "long").add("deviation", "long")
    schema = schema.add("whitened", "double").add("explained", "double").add("identity_error", "double")
    if fitted is None:
        return df.sparkSession.createDataFrame([], schema)
    model, error = fitted

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = len(model.variances)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _rows(batch.column(1))
            each = np.repeat(np.arange(len(x)), parts)
            constant = lambda value, kind: pa.array(np.full(len(each), value, kind))
            columns = [
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, parts + 1, dtype=np.int32), len(x))),
                constant(model.count, np.int64),
                pa.array(_deviations(x, model), pa.int64()).take(pa.array(each)),
                pa.array(((x - model.mean) @ model.scaled).ravel()),
                pa.array(np.tile(model.variances / model.total_variance, len(x))),
                constant(error, np.float64),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return usable.mapInArrow(project, schema)
