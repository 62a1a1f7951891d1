"""Joins in time and period percentiles against plain loops."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from vitalspark.operators.temporal import overlapping_periods, with_record_as_of
from vitalspark.plans import jobs
from vitalspark.plans import layers as L
from vitalspark.operators.ingest import accepted_readings

START = dt.datetime(2024, 3, 1)


def test_latest_record_as_of_every_event(spark):
    r = random.Random(1)
    moment = lambda: START + dt.timedelta(minutes=r.randint(0, 600))
    events = [(r.choice([1, 2, None]), moment(), i) for i in range(300)] + [(3, START, 300)]
    records = [(r.choice([1, 2]), moment(), i, r.choice(["a", None])) for i in range(120)]
    found = with_record_as_of(
        spark.createDataFrame(events, "g int, at timestamp, event int"),
        spark.createDataFrame(records, "g int, since timestamp, version int, note string"),
        "g", "at", "since", "version", chunk_seconds=3_600,
    ).collect()
    assert len(found) == len(events)
    for row in found:
        known = [(s, v, n) for g, s, v, n in records if g == row["g"] and s <= row["at"]]
        best = max(known, key=lambda k: k[:2], default=None)
        assert (row.record and tuple(row.record)) == best


def test_overlapping_periods_once_per_pair(spark):
    r = random.Random(2)

    def periods(n: int) -> list[tuple]:
        starts = [START + dt.timedelta(minutes=r.randint(0, 2_000)) for _ in range(n)]
        return [(r.choice([1, 2]), i, s, s + dt.timedelta(minutes=r.choice([0, 5, 400]))) for i, s in enumerate(starts)]

    one, other = periods(80), periods(60)
    schema = "g int, period int, started_at timestamp_ntz, ended_at timestamp_ntz"
    found = overlapping_periods(spark.createDataFrame(one, schema), spark.createDataFrame(other, schema), "g").collect()
    expected = {(a[1], b[1], max(a[2], b[2]), min(a[3], b[3])) for a in one for b in other if a[0] == b[0] and max(a[2], b[2]) <= min(a[3], b[3])}
    assert {(f.one.period, f.other.period, f.overlap_start, f.overlap_end) for f in found} == expected
    assert len(found) == len(expected)


def test_percentiles_from_stored_summaries_are_close(spark, odd, scratch):
    found = {(r.week_start, r.track): r for r in jobs.period_percentiles(spark, odd, scratch).collect()}
    rows = accepted_readings(L.tables(spark, odd).readings()).distinct().toPandas()
    rows["week"] = rows["received_at"].dt.to_period("W-SUN").dt.start_time.dt.date
    groups = dict(list(rows.groupby(["week", "track"])["value"]))
    assert set(groups) == set(found)
    for key, values in groups.items():
        r, values = found[key], np.sort(values)
        assert (r.n_values, r.min, r.max) == (len(values), values[0], values[-1])
        assert r.min <= r.p05 <= r.p50 <= r.p95 <= r.max
        for q, p in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert (values < p).mean() <= q + 0.01 + 1 / len(values) and (values <= p).mean() >= q - 0.01 - 1 / len(values)
