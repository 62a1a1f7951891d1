"""Silence alerts over a feed that arrives late, repeated and in any order."""

from __future__ import annotations

import datetime as dt
import os
import random

from vitalspark.schema import READINGS_SCHEMA
from vitalspark.streaming.bronze import readings_stream
from vitalspark.streaming.silence import SENSORS, current_alerts, watch_sensors

START = dt.datetime(2024, 5, 1, 8, 0, 30)
HR, SPO2 = SENSORS


def reading(case: int, track: str, second: float, value: float | None = 80.0) -> tuple:
    return case, track, float(second), value, START + dt.timedelta(seconds=second)


def plain(rows: list[tuple]) -> set[tuple]:
    minute, found = dt.timedelta(seconds=60), set()
    for case, track in {(r[0], r[1]) for r in rows if r[1] in SENSORS}:
        heard = sorted({r[4] for r in rows if r[:2] == (case, track) and r[2] >= 0 and r[3] is not None})
        for since, resumed in zip(heard, [*heard[1:], None]):
            if (resumed is None or resumed > since + minute) and max(r[4] for r in rows) > since + minute:
                silent = not any(r[0] == case and since < r[4] <= since + minute for r in rows)
                found.add((case, track, since, since + minute, resumed, silent))
    return found


def test_alerts_follow_each_delivery_and_survive_restarts(spark, scratch):
    r = random.Random(3)
    tracks = [HR, HR, SPO2, "Solar8000/NIBP_SBP"]
    rows = [reading(r.choice([1, 2]), r.choice(tracks), r.choice([0, 1, 20, 40]) + 60 * r.randint(0, 60), r.choice([None, 80.0, 81.0])) for _ in range(150)]
    deliveries = [
        [reading(1, HR, 0), reading(2, SPO2, 5), reading(2, HR, 61)],  # case 2 lets a minute pass for case 1
        [reading(1, HR, 50)],  # late, refutes the alert
        rows[:75] + rows[:9],
        rows[75:],
    ]
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    arrived = []
    for number, delivery in enumerate(deliveries):
        arrived += delivery
        spark.createDataFrame(delivery, READINGS_SCHEMA).coalesce(1).write.parquet(os.path.join(feed, f"delivery={number}"))
        watch_sensors(readings_stream(spark, feed), out, os.path.join(scratch, "checkpoint")).awaitTermination()
        assert sorted(map(tuple, current_alerts(spark, out).collect()), key=str) == sorted(plain(arrived), key=str)
        if number < 2:
            assert current_alerts(spark, out).where("case_id = 1").count() == 1 - number
