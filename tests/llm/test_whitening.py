"""Whitened vectors against exact fractions and numpy, on small made-up vectors."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from headway.llm.whitening import MAX_ENTRY, covariance, column_sums, whiten, whiten_embeddings


def exact_covariance(x: list[list[int]]) -> np.ndarray:
    n = len(x)
    means = [Fraction(sum(column), n) for column in zip(*x)]
    away = [[v - m for v, m in zip(row, means)] for row in x]
    columns = list(zip(*away))
    return np.array([[float(sum(p * q for p, q in zip(a, b)) / n) for b in columns] for a in columns])


@pytest.mark.parametrize("spread", [40, 1 << 39])
def test_covariances_are_exact_also_for_large_entries(spark, spread):
    random = np.random.default_rng(1)
    x = random.integers(-spread, spread, (60, 5)) + 1_000_000
    rows = spark.createDataFrame([(row.astype("<i8").tobytes(),) for row in x], "x binary").repartition(4)
    n, sums = column_sums(rows, 5)
    assert (n, sums) == (60, x.sum(axis=0).tolist())
    assert (covariance(rows, n, sums) == exact_covariance(x.tolist())).all()


def test_whitened_rows_match_a_plain_computation(spark):
    random = np.random.default_rng(2)
    vectors = (random.standard_normal((80, 6)) @ random.standard_normal((6, 6))).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 5, [math.nan] * 6, [math.inf] + [0.0] * 5, [None] + [0.0] * 5, [float(MAX_ENTRY)] * 6]
    rows = [(k, v, "extra", 1) for k, v in enumerate(vectors + odd)] + [(None, vectors[0], "extra", 1)] * 30
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string, whitened int").repartition(5)
    found = whiten(table, components=4).collect()
    assert sorted(r.vec_id for r in found if r.vec_id is not None) == list(range(80))
    assert sum(r.vec_id is None for r in found) == 30  # copies keep their rows but weigh nothing

    x = [[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors]
    matrix = exact_covariance(x)
    values = np.linalg.eigvalsh(matrix)[::-1]
    sums = [sum(column) for column in zip(*x)]
    z = np.array([r.whitened for r in sorted(found, key=lambda r: -1 if r.vec_id is None else r.vec_id)[30:]])
    assert np.allclose(z.T @ z / 80, np.eye(4), atol=1e-9) and np.allclose(z.mean(axis=0), 0, atol=1e-9)
    for k in range(4):  # z is x on a unit eigenvector, over the root of its eigenvalue
        direction = (np.array(x) - np.mean(x, axis=0)).T @ z[:, k] / 80 / np.sqrt(values[k])
        assert np.isclose(np.linalg.norm(direction), 1) and np.allclose(matrix @ direction, values[k] * direction, atol=1e-6)
    for row in found:
        assert row.deviation == sum((80 * v - s) ** 2 for v, s in zip(x[row.vec_id or 0], sums))
        assert row.n == 80 and row.identity_error < 1e-9
        assert np.allclose(row.explained, values[:4] / values.sum())


def test_tables_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25])], "vec_id long, embedding array<float>")
    assert [(r.vec_id, r.n, int(r.deviation), r.whitened) for r in whiten(same).orderBy("vec_id").collect()] == [(1, 1, 0, []), (2, 1, 0, [])]
    assert whiten(same.where("vec_id > 2")).collect() == []
    nothing = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert whiten(nothing).collect() == []


def test_embeddings_table(spark, odd):
    rows = whiten_embeddings(spark, odd).collect()
    usable = spark.read.parquet(f"{odd}/embeddings.parquet").where("embedding is not null").count()
    assert len(rows) == 16 * usable and {r.component for r in rows} == set(range(1, 17))
    assert max(r.identity_error for r in rows) < 1e-9 and all(r.deviation > 0 for r in rows)
