"""Clinical rules: shock index and severe hypotension.

A null operand makes a rule false, never null. ``hr / sbp`` is null when
either is null or ``sbp = 0``; a positive heart rate over zero systolic
pressure is still flagged, while 0 / 0 is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHOCK_INDEX_THRESHOLD = 0.9
MBP_THRESHOLD = 65.0
SPO2_THRESHOLD = 90.0


def shock_index(hr: Column | str = "hr", sbp: Column | str = "sbp") -> Column:
    hr = F.col(hr) if isinstance(hr, str) else hr
    sbp = F.col(sbp) if isinstance(sbp, str) else sbp
    return F.when(sbp != 0, F.try_divide(hr, sbp))


def shock_flag(hr: Column | str = "hr", sbp: Column | str = "sbp", threshold: float = SHOCK_INDEX_THRESHOLD) -> Column:
    hr = F.col(hr) if isinstance(hr, str) else hr
    sbp = F.col(sbp) if isinstance(sbp, str) else sbp
    return F.coalesce(
        (shock_index(hr, sbp) > F.lit(threshold)) | ((sbp == 0) & (hr > 0)), F.lit(False)
    )


def hypotension_flag(
    mbp: Column | str = "mbp",
    spo2: Column | str = "spo2",
    mbp_threshold: float = MBP_THRESHOLD,
    spo2_threshold: float = SPO2_THRESHOLD,
) -> Column:
    mbp = F.col(mbp) if isinstance(mbp, str) else mbp
    spo2 = F.col(spo2) if isinstance(spo2, str) else spo2
    return F.coalesce((mbp < F.lit(mbp_threshold)) & (spo2 < F.lit(spo2_threshold)), F.lit(False))


def clinical_rules(df: DataFrame, threshold: float = SHOCK_INDEX_THRESHOLD) -> DataFrame:
    """Add shock_index, shock_index_anomaly, severe_hypotension_anomaly and label (their OR)."""
    return df.withColumns(
        {
            "shock_index": shock_index(),
            "shock_index_anomaly": shock_flag(threshold=threshold),
            "severe_hypotension_anomaly": hypotension_flag(),
        }
    ).withColumn("label", F.col("shock_index_anomaly") | F.col("severe_hypotension_anomaly"))
