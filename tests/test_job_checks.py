"""Checks for jobs whose exact output depends on a model, a sketch or a text format."""

from __future__ import annotations

import json
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalspark.plans import jobs
from vitalspark.plans import layers as L


@pytest.mark.parametrize("job,flag,score", [
    (jobs.isolation_forest, "isolation_forest_anomaly", "score"),
    (jobs.autoencoder, "autoencoder_anomaly", "reconstruction_error"),
])
def test_per_case_models_flag_at_most_five_percent(spark, sf001, job, flag, score):
    df = job(spark, sf001)
    per_case = df.groupBy("case_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(flag).alias("k")).collect()
    assert per_case and all(r["k"] <= math.ceil(0.05 * r["n"]) for r in per_case)
    one = per_case[0]["case_id"]
    rows = df.where(F.col("case_id") == one).select(score, flag).collect()
    s = np.array([r[score] for r in rows])
    assert np.array_equal(np.array([r[flag] for r in rows]), s > np.percentile(s, 95))


def test_pooled_models_and_evaluation(spark, sf001):
    forest = jobs.isolation_forest_pooled(spark, sf001)
    stats = forest.agg(F.count(F.lit(1)).alias("n"), F.count_if("isolation_forest_anomaly").alias("k"), F.min("score"), F.max("score")).first()
    assert stats["k"] <= math.ceil(0.05 * stats["n"])
    assert 0 < stats["min(score)"] and stats["max(score)"] <= 1
    report = {(r["model"], r["label"]): r for r in jobs.evaluate_models(spark, sf001).collect()}
    assert len(report) == 10
    n = report[("isolation_forest", "accuracy")]["support"]
    assert n == stats["n"]
    assert report[("autoencoder", "0")]["support"] + report[("autoencoder", "1")]["support"] == n


def test_approximate_pooled_percentile(spark, sf001):
    got = jobs.pooled_percentile_flag_approx(spark, sf001).first()
    scores = jobs.percentile_flag(spark, sf001)  # rows with a score, per case
    all_scores = np.array([r["shock_index"] for r in scores.select("shock_index").collect()])
    assert got["n_scored"] == len(all_scores)
    share = (all_scores <= got["threshold"]).mean()
    assert 0.94 <= share <= 0.96
    assert got["n_flagged"] == int((all_scores > got["threshold"]).sum())


def test_detection_documents_parse_and_count(spark, sf001):
    docs = jobs.detection_json_export(spark, sf001).collect()
    current = {r["case_id"]: r["n"] for r in jobs.current_anomalies(spark, sf001).groupBy("case_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {r["case_id"] for r in docs} == set(current)
    for r in docs:
        doc = json.loads(r["document"])
        assert doc["case_id"] == r["case_id"] and doc["anomaly_count"] == current[r["case_id"]]
        assert len(doc["anomalies"]) == doc["anomaly_count"]
        assert set(doc["summary_by_method"]) == {"shock_index", "severe_hypotension", "statistical", "isolation_forest", "autoencoder"}
        stamps = [a["timestamp"] for a in doc["anomalies"]]
        assert stamps == sorted(stamps)
        assert all("hr" in a and "shock_index" in a for a in doc["anomalies"])


def test_series_documents_hold_explicit_nulls(spark, sf001):
    docs = jobs.series_json_export(spark, sf001).collect()
    samples = L.samples(L.tables(spark, sf001)).collect()
    expected = Counter((r.case_id, r.ts, r.hr, r.spo2, r.sbp, r.dbp, r.mbp) for r in samples)
    names = ("Solar8000_HR", "Solar8000_PLETH_SPO2", "Solar8000_NIBP_SBP", "Solar8000_NIBP_DBP", "Solar8000_NIBP_MBP")
    assert Counter((r.case_id, r.ts, *map(json.loads(r.document).get, names)) for r in docs) == expected
    keys = {"timestamp", "Solar8000_HR", "Solar8000_PLETH_SPO2", "Solar8000_NIBP_SBP", "Solar8000_NIBP_DBP", "Solar8000_NIBP_MBP"}
    for r in docs:
        doc = json.loads(r["document"])
        assert set(doc) == keys
        assert doc["timestamp"] == r["ts"].strftime("%Y-%m-%d %H:%M:%S")


def test_gold_documents_omit_null_metrics(spark, sf001):
    rows = jobs.gold_documents(spark, sf001).collect()
    assert rows and all(r["metrics"] and all(v is not None for v in r["metrics"].values()) for r in rows)
    assert jobs.gold_documents(spark, sf001).count() == jobs.gold_repair(spark, sf001).where(
        F.coalesce("hr", "spo2", "sbp", "dbp", "mbp").isNotNull()
    ).count()


def test_evaluation_side_tables(spark, sf001):
    hist = jobs.model_error_histogram(spark, sf001).collect()
    assert len(hist) == 50 and len({r["threshold"] for r in hist}) == 1
    assert sum(r["n"] for r in hist) == jobs.gold_repair(spark, sf001).count()
    corr = {(r["flag_a"], r["flag_b"]): r["corr"] for r in jobs.model_flag_correlation(spark, sf001).collect()}
    assert len(corr) == 16
    assert corr[("isolation_forest", "isolation_forest")] == pytest.approx(1.0)
