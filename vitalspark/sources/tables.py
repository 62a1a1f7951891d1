"""Read the project's Parquet tables with explicit schemas.

Every reader fixes the schema instead of inferring it, turns NaN into null in
measurement columns, and leaves filters and projections to Catalyst so that
they reach the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from vitalspark import schema as S
from vitalspark.functions import nan_to_null


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table file or folder with exactly the schema's columns (partition folders add none)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Raw monitor readings; NaN values become null on read."""
    df = _read(spark, path, S.READINGS_SCHEMA)
    return df.withColumn("value", nan_to_null("value"))


def read_clinical(spark: SparkSession, path: str) -> DataFrame:
    """Clinical record rows with their position in the files (for tie-breaking).

    The case id column is ``caseid``, or ``case_id`` in tables written that
    way; a missing table, or one without either column, is an empty table.
    """
    try:
        columns = spark.read.parquet(path).columns
    except AnalysisException:
        columns = []
    id_col = "caseid" if "caseid" in columns else "case_id" if "case_id" in columns else None
    if id_col is None:
        empty = spark.createDataFrame([], S.CLINICAL_SCHEMA)
        pos = T.StructType([T.StructField("file", T.StringType()), T.StructField("row", T.LongType())])
        return empty.withColumn("file_pos", F.lit(None).cast(pos))
    schema = T.StructType(
        [T.StructField(id_col, f.dataType) if f.name == "caseid" else f for f in S.CLINICAL_SCHEMA.fields]
    )
    df = spark.read.schema(schema).parquet(path)
    pos = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    df = df.select(
        *[F.col(id_col).alias("caseid") if f.name == "caseid" else F.col(f.name) for f in S.CLINICAL_SCHEMA.fields],
        pos.alias("file_pos"),
    )
    return df.withColumn("age", nan_to_null("age"))


def _with_loads(schema: T.StructType) -> T.StructType:
    """The schema with the ``load_id`` of tables written load by load; flat tables have none there."""
    return T.StructType([*schema.fields, T.StructField("load_id", T.StringType())])


def read_gold(spark: SparkSession, path: str, loads: bool = False) -> DataFrame:
    df = _read(spark, path, _with_loads(S.GOLD_SCHEMA) if loads else S.GOLD_SCHEMA)
    return df.withColumns({c: nan_to_null(c) for c in S.VALUE_COLS})


def read_registry(spark: SparkSession, path: str, loads: bool = False) -> DataFrame:
    return _read(spark, path, _with_loads(S.REGISTRY_SCHEMA) if loads else S.REGISTRY_SCHEMA)


def read_anomaly_log(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, S.ANOMALY_SCHEMA)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, S.CATALOG_SCHEMA)


def read_catalog_changes(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, S.CATALOG_CHANGES_SCHEMA)


@dataclass(frozen=True)
class Tables:
    """The project's tables stored as ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def readings(self) -> DataFrame:
        return read_readings(self.spark, self.path("vital_readings"))

    def clinical(self) -> DataFrame:
        return read_clinical(self.spark, self.path("clinical_cases"))

    def gold(self, loads: bool = False) -> DataFrame:
        return read_gold(self.spark, self.path("vital_signals"), loads)

    def registry(self, loads: bool = False) -> DataFrame:
        return read_registry(self.spark, self.path("load_registry"), loads)

    def anomaly_log(self) -> DataFrame:
        return read_anomaly_log(self.spark, self.path("anomaly_log"))

    def catalog(self) -> DataFrame:
        return read_catalog(self.spark, self.path("track_catalog"))

    def catalog_changes(self) -> DataFrame:
        return read_catalog_changes(self.spark, self.path("track_catalog_changes"))
