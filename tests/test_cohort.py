"""Detection on chosen cases and refreshed gold metadata."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from vitalspark.operators.cohort import outdated_cases
from vitalspark.plans import jobs
from vitalspark.plans import layers as L


def test_chosen_cases_are_detected_with_their_own_cuts(spark, sf001, scratch):
    ids = [r.case_id for r in L.samples(L.tables(spark, sf001)).select("case_id").distinct().orderBy("case_id").limit(2).collect()]
    found = jobs.detect_chosen_cases(spark, sf001, [*ids, -1], anomaly_dir=scratch)
    rows = found.toPandas()
    assert set(rows["case_id"]) == set(ids)
    for _, case in rows.groupby("case_id"):
        for score, flag, q in (("isolation_score", "isolation_forest_anomaly", 98), ("reconstruction_error", "autoencoder_anomaly", 99)):
            assert np.array_equal(case[flag], case[score] > np.percentile(case[score], q))
    flagged = rows[[c for c in rows.columns if c.endswith("_anomaly")]].any(axis=1).sum()
    assert spark.read.parquet(scratch).count() == flagged
    assert jobs.detect_chosen_cases(spark, sf001, []).count() == 0


def test_refreshed_metadata_follows_the_clinical_record_and_settles(spark, sf001, scratch):
    fresh = jobs.gold_metadata_refresh(spark, sf001, scratch)
    t = L.tables(spark, sf001)
    record = {r.caseid: (r.department, None if r.age is None else int(r.age), r.sex) for r in L.dimension(t).collect()}
    stored = L.samples(t).select("case_id", "department", "age", "sex").distinct().collect()
    expected = {(r.case_id, *record.get(r.case_id, (r.department, r.age, r.sex))) for r in stored}
    assert {tuple(r) for r in fresh.select("case_id", "department", "age", "sex").distinct().collect()} == expected
    assert fresh.exceptAll(fresh.distinct()).count() == 0
    changed = spark.read.parquet(os.path.join(scratch, "samples-changed-cases")).select(F.collect_set("case_id")).first()[0]
    today = {case: record.get(case) for case in {r.case_id for r in stored}}
    assert set(changed) == {case for case, *rest in stored if today[case] not in (None, tuple(rest))}


def test_a_case_with_some_outdated_samples_is_listed(spark):
    samples = spark.createDataFrame(
        [(1, "A", 40, "F"), (1, "Old", 40, "F"), (2, "B", None, None), (3, "C", 1, "M")],
        "case_id long, department string, age int, sex string",
    )
    record = [(1, "A", 40.6, "F"), (2, "B", None, None)]
    dimension = spark.createDataFrame(record, "caseid long, department string, age double, sex string")
    assert [r.case_id for r in outdated_cases(samples, dimension).collect()] == [1]
