"""Streaming bronze and alerts equal their batch results, whatever the batches and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import spark_rows
from vitalspark.operators.ingest import bronze_grid
from vitalspark.plans import jobs
from vitalspark.schema import READINGS_SCHEMA, TRACKS, VALUE_COLS
from vitalspark.sources.tables import read_readings
from vitalspark.streaming import bronze as SB


def split_by_arrival(source: str, folder: str, parts: int) -> None:
    """Write the readings as ``parts`` files in arrival order, the last part holding the late rows too."""
    table = pq.read_table(source).sort_by("received_at")
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    step = (n + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_stream_with_restart_equals_batch(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001", "vital_readings.parquet")
    feed = os.path.join(scratch, "feed")
    split_by_arrival(source, feed, 5)
    out = os.path.join(scratch, "bronze")
    ckpt = os.path.join(scratch, "checkpoint")

    # First run: two micro-batches, then the job stops.
    query = SB.start_bronze_stream(
        SB.readings_stream(spark, feed, max_files_per_trigger=1), out, ckpt, available_now=False, processing_time="1 second"
    )
    while len(query.recentProgress) < 2:
        query.awaitTermination(1)
    query.stop()
    # Restart from the checkpoint; the remaining files arrive in single-file batches.
    query = SB.start_bronze_stream(SB.readings_stream(spark, feed, max_files_per_trigger=1), out, ckpt)
    query.awaitTermination()

    batches = spark.read.parquet(os.path.join(out, SB.UPDATES)).select("batch_id").distinct().count()
    assert batches >= 3
    want = bronze_grid(read_readings(spark, source))
    got = SB.bronze_from_winners(SB.merged_winners(spark, out))
    assert spark_rows(got) == spark_rows(want)

    alerts = SB.alerts_from_winners(SB.merged_winners(spark, out))
    assert alerts.where("NOT (shock_alert OR hypotension_alert)").count() == 0


def test_compaction_keeps_the_merged_result(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001", "vital_readings.parquet")
    feed = os.path.join(scratch, "feed")
    split_by_arrival(source, feed, 4)
    out = os.path.join(scratch, "bronze")
    ckpt = os.path.join(scratch, "checkpoint")
    files = sorted(os.listdir(feed))
    staging = os.path.join(scratch, "staging")
    os.rename(feed, staging)
    os.makedirs(feed)
    # Two files arrive, the log is compacted, then the rest arrive.
    for name in files[:2]:
        os.rename(os.path.join(staging, name), os.path.join(feed, name))
    SB.start_bronze_stream(SB.readings_stream(spark, feed, max_files_per_trigger=1), out, ckpt).awaitTermination()
    upto = SB.compact(spark, out)
    assert upto is not None and SB.committed_snapshot(spark, out) == upto
    for name in files[2:]:
        os.rename(os.path.join(staging, name), os.path.join(feed, name))
    SB.start_bronze_stream(SB.readings_stream(spark, feed, max_files_per_trigger=1), out, ckpt).awaitTermination()
    want = bronze_grid(read_readings(spark, source))
    assert spark_rows(SB.bronze_from_winners(SB.merged_winners(spark, out))) == spark_rows(want)
    SB.compact(spark, out)
    assert spark_rows(SB.bronze_from_winners(SB.merged_winners(spark, out))) == spark_rows(want)


def test_alert_lookback_crosses_chunks(spark):
    rows = [(1, 10, None, None, 100.0, None), (1, 3605, 120.0, None, None, None), (1, 4000, 120.0, None, None, None)]
    schema = "case_id long, tick long, hr double, spo2 double, sbp double, mbp double"
    w = spark.createDataFrame(rows, schema).withColumn("dbp", F.lit(None).cast("double")).select("case_id", "tick", *VALUE_COLS)
    got = {r["t_sec"]: r["sbp"] for r in SB.alerts_from_winners(w, lookback=300, chunk_ticks=3600).collect()}
    assert got == {}
    rows[0] = (1, 3400, None, None, 100.0, None)
    w = spark.createDataFrame(rows, schema).withColumn("dbp", F.lit(None).cast("double")).select("case_id", "tick", *VALUE_COLS)
    got = {r["t_sec"]: r["sbp"] for r in SB.alerts_from_winners(w).collect()}
    assert got == {3605.0: 100.0}


def test_alerts_look_back_in_one_pass(spark, capsys):
    rows = [(1, 0, 90.0, 95.0, 80.0, 60.0, 70.0), (1, 300, None, 95.0, None, None, None), (1, 301, None, 95.0, None, None, None)]
    winners = spark.createDataFrame(rows, "case_id long, tick long, hr double, spo2 double, sbp double, dbp double, mbp double")
    alerts = SB.alerts_from_winners(winners)
    assert sorted(r["t_sec"] for r in alerts.collect()) == [0.0, 300.0]
    capsys.readouterr()
    alerts.explain()
    assert "RangeFrame" not in capsys.readouterr().out


def test_cases_found_in_the_log_give_the_same_grid(spark, scratch):
    # Made-up readings: a later batch repeats some, replaces one and extends the case; one case lacks tracks, one has no id.
    def batch(rows):
        times = [(c, raw, t, v, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s)) for c, raw, t, v, s in rows]
        return SB.batch_winners(spark.createDataFrame(times, READINGS_SCHEMA))

    first = [(c, t.raw, 0.0, 70.0, 0) for c in (1, None) for t in TRACKS] + [(2, TRACKS[0].raw, 1.0, 70.0, 0)]
    later = [*first[:3], (1, TRACKS[0].raw, 0.5, 80.0, 1), (1, TRACKS[1].raw, 2.0, 90.0, 1)]
    for i, rows in enumerate((first, later)):
        batch(rows).write.parquet(os.path.join(scratch, SB.UPDATES, f"batch_id={i}"))
    log = SB.winners_log(spark, scratch)
    grid = SB.bronze_from_winners(SB.merged_winners(spark, scratch, log), log)
    assert spark_rows(grid) == spark_rows(SB.bronze_from_winners(SB.merged_winners(spark, scratch)))
    assert sorted((r["t_sec"], r["hr"]) for r in grid.where("case_id = 1").collect()) == [(0.0, 80.0), (1.0, None), (2.0, None)]
    assert grid.where("case_id IS NULL").count() == 1 and grid.where("case_id = 2").count() == 0


def test_grid_job_merges_the_log_once(spark, data_root, capsys):
    grid = jobs.stream_bronze_grid(spark, os.path.join(data_root, "sf0.001"))
    capsys.readouterr()
    grid.explain()
    assert capsys.readouterr().out.count("partial_max(w_hr") == 1
