"""Layer writes: gold loads and the registry, bronze reruns, snapshots and per-case exports."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pandas as pd
import pytest

from vitalspark.operators import anomalies as A
from vitalspark.operators.gold import registered_samples, registry_entries
from vitalspark.plans import exports as X
from vitalspark.plans import jobs
from vitalspark.plans import layers as L

LOAD_TIME = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def small_tables(spark, data_root):
    return L.tables(spark, os.path.join(data_root, "sf0.001"))


def test_skipped_cases_are_listed_with_their_reason(spark, small_tables, scratch):
    found = {r.case_id: r for r in jobs.skipped_cases(spark, small_tables.folder, scratch).collect()}
    landed = {r.case_id for r in jobs.cases_with_tracks(spark, small_tables.folder).collect()}
    assert set(found) == {r.case_id for r in small_tables.readings().select("case_id").distinct().collect()} - landed
    assert all(r.reason.startswith("no valid reading of Solar8000/") and r.n_readings > 0 for r in found.values())


def one_file_per_case(path: str, extension: str) -> list[str]:
    folders = glob.glob(os.path.join(path, "case_id=*"))
    files = [glob.glob(os.path.join(folder, "*" + extension)) for folder in folders]
    assert folders and all(len(f) == 1 for f in files)
    return [open(f[0], encoding="utf-8").read() for f in files]


def test_each_case_has_one_headed_csv_file(spark, small_tables, scratch):
    rows = A.anomaly_csv_rows(L.current(small_tables), L.samples(small_tables)).repartition(40)
    path = os.path.join(scratch, "csv")
    X.write_anomaly_csv(rows, path)
    texts = [t.splitlines() for t in one_file_per_case(path, ".csv")]
    assert len(texts) == rows.select("case_id").distinct().count()
    assert all(t[0].startswith("Timestamp,") and t[1:] == sorted(t[1:]) for t in texts)
    assert sum(len(t) - 1 for t in texts) == rows.count()
    assert all(line.startswith('"') for t in texts for line in t[1:])


def test_each_case_has_one_valid_json_file(spark, small_tables, scratch):
    docs = X.series_documents(L.samples(small_tables)).repartition(40)
    path = os.path.join(scratch, "json")
    X.write_series_json(docs, path)
    series = [json.loads(t) for t in one_file_per_case(path, ".json")]
    assert all([r["timestamp"] for r in s] == sorted(r["timestamp"] for r in s) for s in series)
    assert sum(map(len, series)) == docs.count()


def test_clinical_reader_takes_case_id_and_tolerates_absence(spark, scratch):
    from vitalspark.operators.clean import clinical_dimension
    from vitalspark.sources.tables import read_clinical

    assert clinical_dimension(read_clinical(spark, os.path.join(scratch, "none.parquet"))).count() == 0
    path = os.path.join(scratch, "clinical_case_id.parquet")
    now = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Clinical rows made up for the test, keyed by case_id instead of caseid.
    spark.createDataFrame(
        [(7, "Cardiac", 70.0, "M", now), (7, "Thoracic", 71.0, "M", now + dt.timedelta(hours=1))],
        "case_id long, department string, age double, sex string, updated_at timestamp",
    ).write.parquet(path)
    got = clinical_dimension(read_clinical(spark, path)).collect()
    assert [(r["caseid"], r["department"], r["n_versions"]) for r in got] == [(7, "Thoracic", 2)]
