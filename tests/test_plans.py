"""Physical-plan properties: pushed filters, pruned columns, partitioned windows, Python only in the models."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import spark_rows
from vitalspark.plans import jobs
from vitalspark.plans import layers as L

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapCoGroupsInPandas")

NON_MODEL_JOBS = [
    "bronze_ingest", "bronze_to_silver", "silver_to_gold", "gold_scan", "summary_stats", "downsample", "case_kpis",
    "zscore_flags", "zscore_flags_pooled", "standardize", "percentile_flag", "current_anomalies", "anomaly_page",
    "anomaly_detail", "anomaly_run_compare", "detection_json_export", "list_cases", "null_rate",
]


def plan_text(df) -> str:
    """The executed physical plan, with scan metadata (pushed filters, read schema) untruncated."""
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(plan: str) -> list[str]:
    """Window specifications without a partition column: they start with their ordering or their frame."""
    specs = re.findall(r"windowspecdefinition\((.*?)(?:specifiedwindowframe|unspecifiedframe)", plan)
    partitions = [re.split(r", |$", spec.strip())[0] for spec in specs]
    return [spec for spec, first in zip(specs, partitions, strict=True) if not first or re.search(r" (ASC|DESC) NULLS", first)]


def test_a_window_over_all_rows_is_noticed(spark):
    rows = spark.range(5).withColumn("g", F.col("id") % 2)
    whole = rows.withColumn("n", F.row_number().over(Window.orderBy("id")))
    grouped = rows.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("id")))
    assert unpartitioned_windows(plan_text(whole)) and not unpartitioned_windows(plan_text(grouped))


@pytest.mark.parametrize("name", NON_MODEL_JOBS)
def test_no_python_and_no_unpartitioned_window(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    # Numbering a whole table adds up the sizes of at most 65 buckets in one window.
    assert all(name == "list_cases" and "_bucket" in spec for spec in unpartitioned_windows(plan))


def test_case_filter_and_projection_reach_the_scan(spark, sf001):
    samples = L.samples(L.tables(spark, sf001))
    one = samples.select("case_id").first()["case_id"]
    df = samples.where(F.col("case_id") == one).groupBy("case_id").agg(F.avg("hr"))
    plan = plan_text(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "vital_signals" in line][0]
    assert f"EqualTo(case_id,{one})" in scan


def test_projection_reaches_the_scan(spark, sf001):
    # Gold samples are distinct rows, so their scans read every column; the readings need four of five.
    plan = plan_text(jobs.cases_with_tracks(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "vital_readings" in line][0]
    assert "received_at" not in scan.split("ReadSchema:")[1]


def test_readings_filter_is_pushed(spark, sf001):
    plan = plan_text(jobs.bronze_ingest(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "vital_readings" in line]
    assert scans and all("GreaterThanOrEqual(t_sec,0.0)" in s and "In(track" in s for s in scans)


@pytest.mark.parametrize("name", ["bronze_to_silver", "gold_scan", "anomaly_page", "percentile_flag"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(getattr(jobs, name)(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(getattr(jobs, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


@pytest.mark.parametrize("name", ["case_quality_profile", "before_after"])
def test_comparing_the_layers_reads_the_readings_once(spark, sf001, name):
    # The winners of the readings are kept before the plan is built, so no part of it scans the readings again.
    scans = [line for line in plan_text(getattr(jobs, name)(spark, sf001)).splitlines() if "FileScan parquet" in line]
    assert not any("vital_readings" in scan for scan in scans)
