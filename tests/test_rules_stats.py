"""Clinical rules, scope statistics, percentiles, windows and reports on small inputs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalspark.operators import rules as RL
from vitalspark.operators import series as SR
from vitalspark.operators import stats as ST
from vitalspark.operators.ordered import exact_percentile
from vitalspark.schema import GOLD_SCHEMA

TS0 = dt.datetime(2020, 1, 1)


def gold(spark, rows):
    """rows: (case_id, second, hr, spo2, sbp, dbp, mbp)."""
    full = [(c, TS0 + dt.timedelta(seconds=s), "Solar8000", "D", 50, "F", *v) for c, s, *v in rows]
    return spark.createDataFrame(full, GOLD_SCHEMA)


def test_shock_index_edges(spark):
    rows = [(1, i, hr, None, sbp, None, None) for i, (hr, sbp) in enumerate([(90.0, 100.0), (80.0, 0.0), (0.0, 0.0), (None, 100.0), (100.0, 100.0)])]
    out = RL.clinical_rules(gold(spark, rows)).orderBy("ts").collect()
    assert [r["shock_index_anomaly"] for r in out] == [False, True, False, False, True]
    assert out[1]["shock_index"] is None and out[2]["shock_index"] is None
    assert out[4]["shock_index"] == 1.0


def test_severe_hypotension_edges(spark):
    pairs = [(65.0, 89.0), (64.0, 90.0), (64.0, None), (64.0, 89.0), (50.0, 85.0), (90.0, 98.0)]
    rows = [(1, i, None, spo2, None, None, mbp) for i, (mbp, spo2) in enumerate(pairs)]
    out = RL.clinical_rules(gold(spark, rows)).orderBy("ts").collect()
    assert [r["severe_hypotension_anomaly"] for r in out] == [False, False, False, True, True, False]
    assert [r["label"] for r in out] == [False, False, False, True, True, False]


def test_zscore_uses_sample_deviation(spark):
    rows = [(1, i, 0.0, None, None, None, None) for i in range(10)] + [(1, 10, 1.0, None, None, None, None)]
    out = ST.zscore_flags(gold(spark, rows), ["hr"], threshold=3.1)
    assert out.where("statistical_anomaly").count() == 0
    out = ST.zscore_flags(gold(spark, rows), ["hr"], threshold=3.0)
    assert out.where("statistical_anomaly").count() == 1


def test_zscore_constant_and_single_row_give_no_flags(spark):
    rows = [(1, i, 70.0, None, None, None, None) for i in range(5)] + [(2, 0, 80.0, None, None, None, None)]
    out = ST.zscore_flags(gold(spark, rows), ["hr"], 3.0)
    assert out.where("statistical_anomaly").count() == 0


def test_pooled_and_case_scopes_differ(spark):
    rows = [(1, i, 60.0 + (i % 2), None, None, None, None) for i in range(20)]
    rows += [(2, i, 120.0 + (i % 2), None, None, None, None) for i in range(20)]
    rows += [(2, 20, 200.0, None, None, None, None)]
    case = ST.zscore_flags(gold(spark, rows), ["hr"], 3.0, "case").where("statistical_anomaly").count()
    pooled = ST.zscore_flags(gold(spark, rows), ["hr"], 3.0, "pooled").where("statistical_anomaly").count()
    assert case == 1 and pooled == 1
    with pytest.raises(ValueError):
        ST.zscore_flags(gold(spark, rows), ["hr"], 3.0, "everything")


def test_standardize_constant_and_missing_tracks(spark):
    rows = [(1, i, 70.0, None, float(i), None, None) for i in range(4)] + [(1, 4, 70.0, None, None, None, None)]
    out = ST.standardize(gold(spark, rows).select("case_id", "ts", "hr", "spo2", "sbp", "dbp", "mbp")).collect()
    assert all(r["hr"] == 0.0 for r in out)
    assert all(r["spo2"] is None for r in out)
    sbp = np.array([r["sbp"] for r in out])
    assert abs(sbp.mean()) < 1e-12 and abs(sbp.std() - 1.0) < 1e-12


def scores_df(spark, values, case_id=1):
    schema = T.StructType([T.StructField("case_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()), T.StructField("s", T.DoubleType())])
    return spark.createDataFrame([(case_id, TS0 + dt.timedelta(seconds=i), v) for i, v in enumerate(values)], schema)


def test_percentile_flag_interpolates(spark):
    out = ST.percentile_flag(scores_df(spark, [1.0, 2.0, 4.0, 10.0]), "s").orderBy("s").collect()
    assert abs(out[0]["p95"] - 9.1) < 1e-12
    assert [r["flagged"] for r in out] == [False, False, False, True]


@pytest.mark.parametrize("n", [1, 2, 7, 101, 2000])
def test_exact_percentile_matches_numpy(spark, n):
    rng = np.random.default_rng(n)
    vals = [float(v) for v in np.round(rng.normal(size=n), 2)]
    out = ST.percentile_flag(scores_df(spark, vals), "s", 0.95, "case").first()["p95"]
    assert abs(out - np.percentile(vals, 95)) < 1e-12
    pooled = ST.percentile_flag(scores_df(spark, vals), "s", 0.95, "pooled").first()["p95"]
    assert abs(pooled - np.percentile(vals, 95)) < 1e-12


def test_summary_counts_rows_and_values(spark):
    rows = [(1, 0, 1.0, 98.0, None, None, None), (1, 1, None, 98.0, None, None, None), (1, 2, 3.0, 98.0, None, None, None)]
    out = {r["track"]: r for r in SR.summary_stats(gold(spark, rows)).collect()}
    hr = out["Solar8000_HR"]
    assert (hr["n_rows"], hr["n_values"], hr["mean"], hr["std_pop"]) == (3, 2, 2.0, 1.0)
    assert out["Solar8000_NIBP_SBP"]["n_values"] == 0 and out["Solar8000_NIBP_SBP"]["mean"] is None


def test_seven_second_window_counts_from_2000(spark):
    out = SR.downsample(gold(spark, [(1, 0, 70.0, None, None, None, None)]), 7).first()
    assert out["window_start"] == dt.datetime(2019, 12, 31, 23, 59, 57)
    with pytest.raises(ValueError):
        SR.downsample(gold(spark, [(1, 0, 70.0, None, None, None, None)]), -1)


def test_histogram_puts_maximum_in_last_bin(spark):
    out = ST.histogram(scores_df(spark, [0.0, 0.5, 1.0]), "s", 50).orderBy("bin").collect()
    assert len(out) == 50 and out[-1]["n"] == 1 and out[0]["n"] == 1 and sum(r["n"] for r in out) == 3
    same = ST.histogram(scores_df(spark, [2.0, 2.0]), "s", 50).collect()
    assert sum(r["n"] for r in same) == 2 and min(r["bin_start"] for r in same) == 1.5


def test_correlation_of_constant_flag_is_null(spark):
    df = scores_df(spark, [1.0, 2.0, 3.0, 4.0])
    out = ST.flag_correlation(df, {"a": F.col("s") > 2, "never": F.lit(False)})
    got = {(r["flag_a"], r["flag_b"]): r["corr"] for r in out.collect()}
    assert got[("a", "a")] == pytest.approx(1.0)
    assert got[("a", "never")] is None and got[("never", "never")] is None


def test_classification_report_zero_for_undefined(spark):
    df = scores_df(spark, [1.0, 2.0, 3.0, 4.0])
    out = {r["label"]: r for r in ST.classification_report(df, F.col("s") > 3, F.lit(False)).collect()}
    assert out["1"]["precision"] == 0.0 and out["1"]["recall"] == 0.0 and out["1"]["support"] == 1
    assert out["accuracy"]["f1_score"] == 0.75 and out["accuracy"]["precision"] is None


def test_percentile_of_a_whole_table_merges_coarse_sketches(spark, capsys):
    rows = spark.range(60_000).select((F.col("id") * 7919 % 60_013).cast("double").alias("x"))
    out = exact_percentile(rows, [], "x", 0.95)
    capsys.readouterr()
    out.explain()
    assert "100000" not in capsys.readouterr().out
    assert out.first()["p"] == pytest.approx(np.percentile(np.arange(60_000) * 7919 % 60_013, 95), abs=1e-9)
