"""Whitened embeddings against eigenvectors of the whole covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import sample
from tickstream.llm import queries, whitening
from tickstream.llm.whitening import whiten


def expected(rows, wanted=4):
    """``{id: (deviation, whitened)}``, the explained shares and the number of distinct vectors."""
    x = {i: np.floor(256 * np.array(v, float)).astype(int) for i, v in rows if v and None not in v and np.isfinite(v).all()}
    fit = np.array(sorted({tuple(v) for v in x.values()}))
    centred = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    values, vectors = values[::-1][:wanted], vectors[:, ::-1][:, :wanted]
    sums = [int(s) for s in fit.sum(axis=0)]
    deviation = lambda v: sum((len(fit) * int(a) - s) ** 2 for a, s in zip(v, sums))
    whitened = {i: (deviation(v), (v - fit.mean(axis=0)) @ vectors / np.sqrt(values)) for i, v in x.items()}
    return whitened, values / np.trace(centred.T @ centred / len(fit)), len(fit)


def check(got, rows, wanted=4):
    want, explained, n = expected(rows, wanted)
    assert len(got) == len(want) * len(explained)
    assert {r.n for r in got} <= {n} and max(r.identity_error for r in got) < 1e-9
    for number, share in enumerate(explained):
        part = [r for r in got if r.component == number + 1]
        assert len(part) == len(want) and all(r.explained == pytest.approx(share, rel=1e-9) for r in part)
        assert all(r.deviation == want[r[0]][0] for r in part)
        mine, theirs = np.array([r.whitened for r in part]), np.array([want[r[0]][1][number] for r in part])
        assert np.abs(mine - theirs * np.sign(mine @ theirs)).max() < 1e-7


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vectors_of_table(spark, folder):
    rows = spark.read.parquet(f"{sample(folder)}/embeddings.parquet").select("vec_id", "embedding").collect()
    check(queries.whitened_vectors(spark, sample(folder)).collect(), rows)


def test_odd_vectors_copies_and_ties(spark):
    # Made-up vectors: many copies of one, equal variances, and rows that cannot be used.
    rng = np.random.default_rng(1)
    vectors = [[*v, 0.0] for v in (rng.standard_normal((300, 3)) * [9, 3, 1]).tolist()]
    vectors += [vectors[0]] * 200
    odd = [None, [], [1.0], [1.0, None, 0.0, 0.0], [float("nan")] * 4, [float("inf")] * 4, [1e300] * 4]
    df = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    df = df.withColumn("__x", df.vec_id).withColumn("component", df.vec_id)
    check(whiten(df).collect(), list(enumerate(vectors)), wanted=3)
    square = [(i, v) for i, v in enumerate([[1.0, 1.0], [1.0, -1.0], [-1.0, 1.0], [-1.0, -1.0]])]
    got = whiten(spark.createDataFrame(square, "vec_id long, embedding array<double>")).collect()
    assert len(got) == 8 and all(r.explained == pytest.approx(0.5) for r in got)


def test_nothing_to_whiten(spark):
    schema = "vec_id long, embedding array<float>"
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], schema)
    assert whiten(same).count() == whiten(same.limit(0)).count() == 0


def test_deviations_past_64_bits_are_null(spark):
    df = spark.createDataFrame([(0, [1e12]), (1, [0.0]), (2, [1.0])], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.deviation for r in whiten(df).collect()}
    total = 256 * (10**12 + 1)
    assert got == {0: None, 1: None, 2: None} and (3 * 256 - total) ** 2 > 2**63


def test_sums_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FEW_TASKS", 0)
    rows = [(i, v) for i, v in enumerate(np.random.default_rng(2).standard_normal((50, 2)).tolist())]
    check(whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect(), rows, wanted=2)
