"""The layer plans every job starts from: bronze, silver, registered gold, current anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.operators import anomalies, clean, gold, ingest
from vitalspark.schema import VALUE_COLS
from vitalspark.sources.tables import Tables


def bronze(t: Tables, winners: DataFrame | None = None) -> DataFrame:
    """Bronze grid of every case whose readings cover all five vital tracks."""
    return ingest.bronze_grid(t.readings(), winners=winners)


def dimension(t: Tables) -> DataFrame:
    """Latest clinical record per case."""
    return clean.clinical_dimension(t.clinical())


def value_rows(t: Tables, unloaded: bool = False, winners: DataFrame | None = None) -> DataFrame:
    """Bronze rows that hold a value, with their chunk, without generating the empty ticks that cleaning drops.

    With ``unloaded``, readings of registered cases are left out before anything else is done.
    """
    readings = t.readings()
    if unloaded:
        readings = readings.join(t.registry().select("case_id"), on="case_id", how="left_anti")
    winners = ingest.ordered_winners(readings, winners)
    return winners.select("case_id", "_chunk", F.col("tick").cast("double").alias("t_sec"), *VALUE_COLS)


def silver(t: Tables, unloaded: bool = False, winners: DataFrame | None = None) -> DataFrame:
    """Cleaned bronze rows with outlier flags and department, of all cases or of those not loaded yet."""
    return clean.bronze_to_silver(value_rows(t, unloaded, winners), dimension(t))


def bronze_and_silver(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Both layers of all cases, for comparing them: the readings are reduced to their winners once for the two."""
    winners = ingest.kept_winners(t.readings())
    return bronze(t, winners), silver(t, winners=winners)


def samples(t: Tables) -> DataFrame:
    """Distinct gold rows of registered cases, of registered loads only where gold is stored load by load."""
    return gold.registered_samples(t.gold(loads=True), t.registry(loads=True))


def current(t: Tables) -> DataFrame:
    """Current anomalies: each case's latest detection run."""
    return anomalies.current_anomalies(t.anomaly_log())


def tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)
