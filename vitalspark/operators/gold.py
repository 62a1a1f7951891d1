"""Gold layer: registered samples, loading silver into gold, and the load registry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions import event_time, nan_to_null
from vitalspark.schema import LOAD_STEP, SCHEMA_VERSION, SENSOR_NAME, VALUE_COLS


def registered_samples(gold: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct gold rows of cases that have a registry row.

    Exact repeated rows (left by a load that was stopped and rerun) count once,
    and rows of a case whose load was never registered are not visible. If both
    tables have a ``load_id``, a row is visible only if its own load registered
    its case, so what a stopped load left behind stays hidden after the load is
    redone; a missing load id, as in flat tables, fits every load. The
    registry side is one row per case and is broadcast at run time when small.
    """
    registered = registry.where(F.col("case_id").isNotNull())
    if "load_id" not in gold.columns or "load_id" not in registry.columns:
        return gold.join(registered.select("case_id"), on="case_id", how="left_semi").distinct()
    own = registered.select(F.col("case_id").alias("_case"), F.col("load_id").alias("_load"))
    same_load = F.coalesce(F.col("load_id") == F.col("_load"), F.lit(True))
    return gold.join(own, (F.col("case_id") == F.col("_case")) & same_load, "left_semi").drop("load_id").distinct()


def unloaded_cases(silver: DataFrame, registry: DataFrame) -> DataFrame:
    """Silver cases without any registry row, with their row counts.

    Columns: case_id, silver_rows, loadable_rows (rows with at least one value).
    """
    loadable = F.coalesce(*[F.col(c) for c in VALUE_COLS]).isNotNull()
    counts = silver.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("silver_rows"), F.count_if(loadable).alias("loadable_rows")
    )
    return counts.join(registry.select("case_id"), on="case_id", how="left_anti")


def gold_rows(silver: DataFrame, dimension: DataFrame, registry: DataFrame) -> DataFrame:
    """Gold rows the next load appends: unregistered cases only, rows with a value.

    Adds the wall-clock time, the sensor name and the case metadata of the
    latest clinical record (age truncated toward zero); drops the flags.
    """
    todo = silver.join(registry.select("case_id"), on="case_id", how="left_anti")
    todo = todo.where(F.coalesce(*[F.col(c) for c in VALUE_COLS]).isNotNull())
    meta = case_metadata(dimension).select(
        "case_id",
        F.col("department").alias("_dept"),
        F.col("age").alias("_age"),
        F.col("sex").alias("_sex"),
    )
    return todo.join(meta, on="case_id", how="left").select(
        "case_id",
        event_time("t_sec").alias("ts"),
        F.lit(SENSOR_NAME).alias("sensor_name"),
        F.col("_dept").alias("department"),
        F.col("_age").alias("age"),
        F.col("_sex").alias("sex"),
        *VALUE_COLS,
    )


def case_metadata(dimension: DataFrame) -> DataFrame:
    """Per clinical case: the constant sensor name, department, age truncated toward zero, sex.

    Columns: case_id, sensor_name, department, age (int, null for a missing
    or NaN age), sex.
    """
    return dimension.select(
        F.col("caseid").alias("case_id"),
        F.lit(SENSOR_NAME).alias("sensor_name"),
        "department",
        nan_to_null(F.col("age")).cast("int").alias("age"),
        "sex",
    )


def registry_entries(gold_rows_df: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """One registry row per loaded case: record count, schema version, provenance."""
    counts = gold_rows_df.groupBy("case_id").agg(F.count(F.lit(1)).alias("record_count"))
    return counts.select(
        "case_id",
        F.col("record_count").cast("long"),
        F.lit(SCHEMA_VERSION).alias("schema_version"),
        F.struct(
            F.lit(LOAD_STEP).alias("step"), F.lit(loaded_at).cast("timestamp").alias("timestamp")
        ).alias("provenance"),
    )
