"""Level shifts, similar cases and unusual stretches against plain searches over all possibilities."""

from __future__ import annotations

import datetime as dt
import itertools
from functools import lru_cache

import numpy as np
import pytest

from vitalspark.operators import courses as C
from vitalspark.plans import jobs

START = dt.datetime(2020, 1, 1)
SAMPLES = "case_id long, ts timestamp_ntz, hr double, spo2 double, sbp double, dbp double, mbp double"


def samples(spark, series: dict[int, list[float | None]], step: int):
    """Heart rates made up for the test, one every ``step`` seconds."""
    rows = [
        (case, START + dt.timedelta(seconds=step * i), v, None, None, None, None)
        for case, values in series.items()
        for i, v in enumerate(values)
        if v is not None
    ]
    return spark.createDataFrame(rows, SAMPLES)


def test_levels_have_the_least_total_of_all_cuttings():
    rng = np.random.default_rng(1)

    def total(values: np.ndarray, starts) -> float:
        return sum(((p - p.mean()) ** 2).sum() + 5 for p in np.split(values, starts[1:]))

    for _ in range(60):
        values = rng.choice([0.0, 3.0, 9.0], size=9) + rng.normal(size=9)
        cuttings = [(0, *c) for n in range(9) for c in itertools.combinations(range(1, 9), n)]
        found = C.level_starts(values, 5)
        assert total(values, found) == pytest.approx(min(total(values, c) for c in cuttings))
        assert C.level_starts(values + 1e6, 5) == found


def test_a_shift_is_found_with_its_means(spark):
    table = samples(spark, {1: [60.0] * 20 + [300.0] + [90.0] * 30, 2: [70.0] * 9, 3: [500.0]}, step=60)
    (row,) = C.level_shifts(table).collect()
    assert tuple(row) == (1, "hr", START + dt.timedelta(minutes=21), 30, 60.0, 90.0)
    assert C.level_shifts(table.limit(0)).count() == 0


def by_recursion(a: list[float], b: list[float]) -> float:
    @lru_cache(None)
    def best(i: int, j: int) -> float:
        before = [best(x, y) for x, y in ((i - 1, j), (i, j - 1), (i - 1, j - 1)) if x >= 0 and y >= 0]
        return abs(a[i] - b[j]) + min(before, default=0.0)

    return best(len(a) - 1, len(b) - 1)


def test_similar_cases_are_those_of_a_full_search(spark):
    rng = np.random.default_rng(2)
    series = {i: (80 + rng.normal() * 20 + np.cumsum(rng.normal(size=rng.integers(1, 25)))).tolist() for i in range(40)}
    series[7] = [v for v in series[0] for _ in range(2)]  # the same course at half the speed
    found = C.similar_cases(samples(spark, series, 60), k=5).collect()
    distance = {i: by_recursion(series[0], s) / (len(series[0]) + len(s)) for i, s in series.items() if i}
    expected = sorted(distance, key=lambda i: (distance[i], i))[:5]
    assert [r.case_id for r in found] == expected and [r["rank"] for r in found] == [1, 2, 3, 4, 5] and expected[0] == 7
    assert [r.distance for r in found] == pytest.approx([distance[i] for i in expected])
    assert C.similar_cases(samples(spark, series, 60), given_case=-1).count() == 0
    for a, b in itertools.product(list(series.values())[:12], repeat=2):
        assert C.distance_bound(np.array(a), np.array(b)) <= by_recursion(a, b) + 1e-9


def test_stretches_are_compared_with_all_others_of_their_case(spark, monkeypatch):
    monkeypatch.setattr(C, "BLOCK", 25)
    rng = np.random.default_rng(3)
    series = {1: (80 + rng.normal(size=90)).tolist(), 2: [80.0, 90.0, 70.0, 80.0], 3: [80.0, None, 90.0, 70.0]}
    series[1][40] = None
    found = {(r.case_id, r.started_at): r for r in C.unusual_stretches(samples(spark, series, 10), length=4).collect()}
    expected = {}
    for case, values in series.items():
        runs = {i: values[i : i + 4] for i in range(len(values) - 3) if None not in values[i : i + 4]}
        runs = {i: np.array(v) - np.mean(v) for i, v in runs.items()}
        for i, v in runs.items():
            expected[case, i] = min((float(np.sqrt(((v - w) ** 2).mean())) for j, w in runs.items() if abs(i - j) >= 4), default=None)
    place = lambda moment: (moment - START).total_seconds() / 10
    assert {(c, place(t)): r.distance for (c, t), r in found.items()} == pytest.approx(expected)
    assert all((r.nearest_at is None) == (r.distance is None) for r in found.values())


@pytest.mark.parametrize("name", ["level_shifts", "similar_cases", "unusual_stretches"])
def test_jobs_run_over_odd_tables(spark, odd, name):
    rows = getattr(jobs, name)(spark, odd).collect()
    assert rows and len(set(rows)) == len(rows)
