"""Whitening against NumPy on the expanded list of vectors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from vitalspark.llm.whitening import whiten


def on_grid(vector: list[float]) -> list[int]:
    return [math.floor(64 * c) + 1_000_000 for c in vector]


def by_id(found) -> dict[int, object]:
    return {r.vec_id: r for r in found.collect()}


def check(found: dict, rows: list[tuple[int, list[float]]], fitted: list[list[int]]) -> None:
    n, dimensions = len(fitted), len(fitted[0])
    sums = [sum(x[d] for x in fitted) for d in range(dimensions)]
    exact = [[n * x - s for x, s in zip(v, sums, strict=True)] for v in fitted]
    covariance = np.array(exact, dtype=float).T @ np.array(exact, dtype=float) / n**3
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    signs = None
    for vec_id, vector in rows:
        r, off = found[vec_id], [n * x - s for x, s in zip(on_grid(vector), sums, strict=True)]
        assert r.n == n and int(r.deviation) == sum(o * o for o in off)
        k = len(r.whitened)
        expected = np.array(off, dtype=float) / n @ vectors[:, :k] / np.sqrt(values[:k])
        if signs is None or not signs.all():
            signs = np.sign(np.array(r.whitened) * expected)
        np.testing.assert_allclose(r.whitened, signs * expected, atol=1e-7)
        np.testing.assert_allclose(r.explained, values[:k] / values.sum(), rtol=1e-9)
        assert r.identity_error < 1e-9


def test_copies_count_as_weights_and_each_row_gets_its_vector(spark):
    rng = np.random.default_rng(1)
    rows = [(i, v) for i, v in enumerate((rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5]).tolist())]
    rows += [(1_000 + i, rows[7][1]) for i in range(150)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("x", F.lit("kept apart"))
    found = by_id(whiten(table.repartition(5), components=4))
    assert len(found) == len(rows) and len(found[0].whitened) == 4
    check(found, rows, [on_grid(v) for _, v in rows])
    once = by_id(whiten(table, components=4, by_copies=False))
    check(once, rows, [list(x) for x in {tuple(on_grid(v)) for _, v in rows}])


def test_unusable_vectors_are_left_out_and_lengths_are_fitted_apart(spark):
    nan, inf = float("nan"), float("inf")
    rng = np.random.default_rng(2)
    pairs = [(i, v) for i, v in enumerate((rng.normal(size=(40, 2)) * 9).tolist())]
    triples = [(100 + i, v) for i, v in enumerate((rng.normal(size=(40, 3)) * 9).tolist())]
    bad = [(200, None), (201, []), (202, [nan, 1.0]), (203, [1.0, inf]), (204, [None, 1.0]), (205, [1e300, 1.0])]
    table = spark.createDataFrame(pairs + triples + bad, "vec_id long, embedding array<double>")
    found = by_id(whiten(table))
    assert set(found) == {i for i, _ in pairs + triples}
    check(found, pairs, [on_grid(v) for _, v in pairs])
    check(found, triples, [on_grid(v) for _, v in triples])
    assert whiten(table.limit(0)).count() == 0


def test_directions_without_variance_have_no_component(spark):
    rows = [(i, [float(i), 3.0 * i, 7.0]) for i in range(20)] + [(None, [0.0, 0.0, 7.0])]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(found) == 21 and {len(r.whitened) for r in found} == {1}
    same = spark.createDataFrame([(1, [2.0, 3.0])] * 3, "vec_id long, embedding array<double>")
    assert [(r.n, int(r.deviation), r.whitened, r.identity_error) for r in whiten(same).collect()] == [(3, 0, [], 0.0)] * 3


def test_wide_deviations_stay_exact(spark):
    rows = [(i, [3e7 * (-1) ** i, i / 7]) for i in range(9)]
    found = by_id(whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")))
    fitted = [on_grid(v) for _, v in rows]
    sums = [sum(x[d] for x in fitted) for d in (0, 1)]
    for i, x in enumerate(fitted):
        assert int(found[i].deviation) == sum((9 * c - s) ** 2 for c, s in zip(x, sums, strict=True))
