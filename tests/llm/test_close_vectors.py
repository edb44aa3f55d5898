"""Nearly equal vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import sample
from tickstream.llm import close_vectors, queries


def all_pairs(rows, threshold=0.95):
    """``{(id, row): (links, smallest id reachable)}`` by comparing every pair."""
    usable = [v is not None and len(v) == len(rows[0][1]) and None not in v and np.isfinite(v).all() and any(v) for _, v in rows]
    units = np.array([np.array(v, float) / np.linalg.norm(v) if ok else np.full(len(rows[0][1]), np.nan) for (_, v), ok in zip(rows, usable)])
    close = units @ units.T >= threshold
    np.fill_diagonal(close, False)
    smallest = np.array([i for i, _ in rows])
    while True:
        nearer = np.array([min([smallest[i], *smallest[close[i]]]) for i in range(len(rows))])
        if (nearer == smallest).all():
            return [(i, int(n), int(c), i == c) for (i, _), n, c in zip(rows, close.sum(axis=1), smallest)]
        smallest = nearer


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vectors_of_table(spark, folder):
    rows = spark.read.parquet(f"{sample(folder)}/embeddings.parquet").select("vec_id", "embedding").collect()
    rows.sort(key=lambda r: r.embedding is None)
    got = queries.close_vectors(spark, sample(folder)).collect()
    assert sorted(map(tuple, got)) == sorted(all_pairs(rows))


def test_crowded_keys_copies_and_odd_vectors(spark, monkeypatch):
    # Made-up vectors: a crowd around one direction, looser groups, copies, and rows that cannot be compared.
    monkeypatch.setattr(close_vectors, "CELL", 50)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((60, 16))
    near = [centres[0] + rng.normal(0, 0.05, 16) for _ in range(300)]
    near += [centres[i % 60] + rng.normal(0, 0.22, 16) for i in range(600)]
    vectors = [v.tolist() for v in near] + [near[0].tolist()] * 40
    vectors += [None, [0.0] * 16, [1.0] * 15 + [float("nan")], [1.0] * 15 + [None], [1.0], [1e-300] * 16, [1e300] * 16]
    rows = [(1000 - i, v) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    # The last two rows are equal in direction, but their squares leave the range of doubles.
    want = {r[0]: r for r in all_pairs(rows[:-2])}
    got = {r.vec_id: tuple(r) for r in close_vectors.link_close_vectors(df).collect()}
    assert len(got) == len(rows) and got[rows[-1][0]][1] == got[rows[-2][0]][1] == 1
    total = sum(r[1] for r in want.values())
    found = sum(got[i][1] for i in want)
    assert all(got[i][1] <= want[i][1] for i in want)
    assert found >= 0.97 * total
    assert sum(got[i][2] == want[i][2] for i in want) >= 0.97 * len(want)
    assert close_vectors.link_close_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("common", [0.5, 0.9])
def test_vectors_with_a_common_direction(spark, monkeypatch, common):
    # Made-up pairs just above the threshold, with long keys as in large tables; ``common`` is the squared mean length.
    monkeypatch.setattr(close_vectors, "key_width", lambda vectors: 20)
    rng = np.random.default_rng(4)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    across = lambda v, *axes: unit(v - sum((v * a).sum(axis=1, keepdims=True) * a for a in axes))
    axis = np.tile(np.eye(64)[:1], (1000, 1))
    own = across(rng.standard_normal((1000, 64)), axis)
    other = across(rng.standard_normal((1000, 64)), axis, own)
    cosine = (0.951 - common) / (1 - common)
    first = common**0.5 * axis + (1 - common) ** 0.5 * own
    second = common**0.5 * axis + (1 - common) ** 0.5 * (cosine * own + (1 - cosine**2) ** 0.5 * other)
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([first, second]))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in close_vectors.link_close_vectors(df).collect()}
    assert sum(n > 0 for n in got.values()) >= 0.96 * len(rows)
