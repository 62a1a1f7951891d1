"""Vector links against all pairwise cosines."""

from __future__ import annotations

import math

import numpy as np
import pytest

from vitalspark.llm import vector_links
from vitalspark.llm.vector_links import near_vectors


def by_brute_force(rows: list[tuple[int, list[float]]], least: float = 0.9) -> dict[int, tuple[int, int]]:
    ids = [i for i, _ in rows]
    x = np.array([v for _, v in rows], dtype=np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= least
    np.fill_diagonal(linked, False)
    component = list(range(len(ids)))
    for a in range(len(ids)):
        for b in np.flatnonzero(linked[a]).tolist():
            old, new = component[b], component[a]
            if old != new:
                component = [new if c == old else c for c in component]
    low = {}
    for i, c in zip(ids, component, strict=True):
        low[c] = min(i, low.get(c, i))
    return {i: (int(linked[a].sum()), low[component[a]]) for a, i in enumerate(ids)}


def perturbed(rng, centre: np.ndarray, cosine: float) -> np.ndarray:
    noise = rng.normal(size=len(centre))
    noise -= noise @ centre * centre
    return cosine * centre + math.sqrt(1 - cosine**2) * noise / np.linalg.norm(noise)


@pytest.mark.parametrize("block", [1_500, 20])
def test_close_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_links, "BLOCK", block)
    rng = np.random.default_rng(5)
    rows = []
    for size in [1] * 200 + [2] * 40 + [30, 60]:
        centre = rng.normal(size=32)
        centre /= np.linalg.norm(centre)
        rows += [perturbed(rng, centre, 0.99) * rng.uniform(0.5, 2) for _ in range(size)]
    rows += [rows[-1]] * 50
    table = [(i * 11 % len(rows), [float(np.float32(c)) for c in v]) for i, v in enumerate(rows)]
    found = near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == by_brute_force(table)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_recall_at_the_threshold_is_over_nine_tenths_and_no_link_is_false(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(1_500, 64))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    rows = [*centres, *(perturbed(rng, c, rng.uniform(0.9, 0.95)) for c in centres[:700])]
    table = [(i, v.tolist()) for i, v in enumerate(rows)]
    expected = by_brute_force(table)
    found = {r.vec_id: r.n_links for r in near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()}
    assert all(found[i] <= n for i, (n, _) in expected.items())
    assert sum(found.values()) >= 0.9 * sum(n for n, _ in expected.values())


def test_a_large_group_of_near_vectors_keeps_its_links(spark):
    rng = np.random.default_rng(7)
    rows = rng.normal(size=(6_000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows[:2_000] = [perturbed(rng, rows[0], 0.99) for _ in range(2_000)]
    table = [(i, v.tolist()) for i, v in enumerate(rows)]
    expected = (rows @ rows.T >= 0.9).sum(axis=1) - 1
    found = near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()
    assert all(r.n_links <= expected[r.vec_id] for r in found)
    assert sum(r.n_links for r in found) >= 0.99 * expected.sum()
    assert {r.component_id for r in found if r.vec_id < 2_000} == {0}


def test_vectors_that_point_in_much_the_same_direction(spark):
    """Vectors made up for the test with an average mutual cosine of 0.85; a third of them have a near partner."""
    rng = np.random.default_rng(8)
    rows = math.sqrt(0.85) * np.eye(1, 768) + math.sqrt(0.15 / 768) * rng.normal(size=(2_000, 768))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows = np.concatenate([rows, [perturbed(rng, v, rng.uniform(0.95, 0.99)) for v in rows[:700]]])
    links = (rows @ rows.T >= 0.9).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in near_vectors(table).collect()}
    assert all(found[i] <= n for i, n in enumerate(links)) and sum(found.values()) >= 0.9 * links.sum()
    pivots, mean = vector_links.choose_pivots(rows[:2_000], 0.9, 64)
    near = np.sort(vector_links.nearest_pivots(vector_links.from_mean(rows, mean), pivots), axis=1)
    lists = np.zeros((len(pivots), len(pivots)), dtype=int)
    for a in range(6):
        for b in range(a + 1, 6):
            np.add.at(lists, (near[:, a], near[:, b]), 1)
    assert (lists**2).sum() < 0.2 * len(rows) ** 2  # comparisons against those of all pairs


def test_unusable_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], "a"), (2, [2.0, 0.0], None), (3, None, "a"), (4, [0.0, 0.0], "a"), (5, [nan, 1.0], "a")]
    rows += [(6, [inf, 1.0], "a"), (7, [None, 1.0], "a"), (8, [1.0], "a"), (10, [3.0], "a"), (None, [1.0, 0.0], "a"), (9, [], "a")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(table).collect()}
    assert found.pop(1) == (1, 1, True) and found.pop(2) == (1, 1, False)
    assert found.pop(8) == (1, 8, True) and found.pop(10) == (1, 8, False)
    assert found == {i: (0, i, True) for i in (3, 4, 5, 6, 7, 9, None)}
    assert near_vectors(table.limit(0)).count() == 0
