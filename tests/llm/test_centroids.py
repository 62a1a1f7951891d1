"""Clusters over blocks against plain loops in Python integers."""

from __future__ import annotations

import hashlib
import itertools
import math

import numpy as np
import pytest

from vitalspark.llm import centroids as C
from vitalspark.llm.centroids import cluster_vectors, hilbert_keys


def plain(rows: list[tuple[int, list[float]]], clusters: int, rounds: int) -> dict[int, tuple]:
    x = {i: [math.floor(256 * c) for c in v] for i, v in rows}
    first = sorted(x, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]
    centres = [x[i] for i in first]

    def nearest(v: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        own = {i: nearest(v)[1] for i, v in x.items()}
        for k in range(len(centres)):
            members = [x[i] for i in x if own[i] == k]
            if members:
                centres[k] = [sum(c) // len(members) for c in zip(*members, strict=True)]
    found = {i: nearest(v) for i, v in x.items()}
    per_cluster = {k: sum(d for d, c in found.values() if c == k) for k in range(len(centres))}
    total = sum(per_cluster.values())
    return {i: (k, d, per_cluster[k], total, centres[k]) for i, (d, k) in found.items()}


def clustered(table, **options) -> dict[int, tuple]:
    return {r.vec_id: tuple(r)[1:] for r in cluster_vectors(table, **options).collect()}


@pytest.mark.parametrize("scale", [1.0, 30_000.0])
def test_clusters_equal_plain_loops(spark, monkeypatch, scale):
    monkeypatch.setattr(C, "BLOCK", 16)
    rng = np.random.default_rng(3)
    near = rng.normal(size=(12, 5)) * 9
    rows = [(i, (scale * (near[i % 12] + rng.normal(size=5))).tolist()) for i in range(400)]
    rows += [(1_000 + i, rows[0][1]) for i in range(200)]  # many equal vectors, and centroids that stay empty
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    assert clustered(table, clusters=9, rounds=3, dimensions=5) == plain(rows, 9, 3)


def test_unusable_vectors_are_left_out(spark):
    nan = float("nan")
    rows = [(1, [0.5, 0.0]), (2, [0.25, 9.0]), (None, [0.5, 0.0]), (3, None), (4, [1.0]), (5, [nan, 1.0]), (6, [None, 1.0])]
    table = spark.createDataFrame([(*r, 0) for r in [*rows, (7, [1e30, 0.0])]], "vec_id long, embedding array<double>, x int")
    found = clustered(table, dimensions=2)
    assert {i: r[1] for i, r in found.items()} == {1: 0, 2: 0, None: 0}
    assert clustered(table.limit(0), dimensions=2) == {} == clustered(table.where("vec_id is null"), dimensions=2)


def test_the_curve_visits_every_cell_by_single_steps():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    order = cells[np.lexsort(hilbert_keys(cells, 3).T[::-1])]
    assert (np.abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()


def test_boxes_leave_out_only_centroids_that_are_nearest_to_none():
    rng = np.random.default_rng(4)
    for _ in range(200):
        x, centres = rng.integers(-5, 5, size=(6, 3)), rng.integers(-30, 30, size=(9, 3))
        cluster, distance = C.assign(x, x.min(0), x.max(0), centres)
        expected = ((x[:, None] - centres) ** 2).sum(-1)
        assert (cluster == expected.argmin(1)).all() and (distance == expected.min(1)).all()
    far = np.array([[0, 0, 0], [900, 900, 900]])
    assert C.candidates(np.array([1, 1, 1]), np.array([2, 2, 2]), far).tolist() == [0]
