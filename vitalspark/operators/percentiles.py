"""Percentiles of any period from small hourly summaries that are kept as a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.operators.ingest import accepted_readings

# Accuracy of the quantile sketches: ranks are off by about 0.1% of the values, well under the 1% that reports may be.
SKETCH_SIZE = 2_000


def hourly_summaries(readings: DataFrame) -> DataFrame:
    """One row per UTC hour of arrival and track: exact count, minimum and maximum, and a quantile sketch.

    Exact repeats of a reading count once. Columns: hour, track, n_values, min, max, sketch.
    """
    distinct = accepted_readings(readings).select("case_id", "track", "t_sec", "value", "received_at").distinct()
    return distinct.groupBy(F.date_trunc("hour", "received_at").alias("hour"), "track").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"),
    )


def period_percentiles(summaries: DataFrame, period: Column, shares: Sequence[float] = (0.05, 0.5, 0.95)) -> DataFrame:
    """Count, range and approximate percentiles per period and track, from hourly summaries alone.

    ``period`` maps ``hour`` to the period that holds it and names the first
    column. Percentiles are columns like ``p05``. The sketches of a period are merged.
    """
    merged = summaries.groupBy(period, "track").agg(
        F.sum("n_values").alias("n_values"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
    )
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"p{round(100 * q):02d}") for q in shares]
    return merged.select(merged.columns[0], "track", "n_values", "min", *found, "max")
