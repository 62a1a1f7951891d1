"""Read folders of per-case series files named ``case_<id>.parquet``.

Landing tools often write one Parquet file per case, without a case column:
``Time`` (seconds from the case start) and one column per raw track name.
Files may sit at any depth, for example in department folders. The case id
comes from the file name, which Spark exposes as ``_metadata.file_name``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalspark.functions import nan_to_null
from vitalspark.operators.clean import bronze_to_silver
from vitalspark.schema import TRACKS
from vitalspark.sources.storage import read_silver, skipped_cases, write_silver

CASE_FILE_PATTERN = r"^case_([0-9]+)\.parquet$"
CASE_FILE_GLOB = "case_*.parquet"


def case_file_schema(tracks=TRACKS) -> T.StructType:
    """Schema of a case file: Time and one double column per raw track name."""
    return T.StructType([T.StructField("Time", T.DoubleType())] + [T.StructField(t.raw, T.DoubleType()) for t in tracks])


@dataclass
class CaseFileScan:
    rows: DataFrame  # case_id, t_sec and one column per track
    unread: DataFrame  # path, length: matching files that yielded no rows (unreadable or empty)


def scan_case_files(spark: SparkSession, folder: str, tracks: Sequence = TRACKS) -> CaseFileScan:
    """All rows of the case files under ``folder``, at any depth.

    Only files named exactly ``case_<digits>.parquet`` are read. A track
    missing from a file is an all-null column, NaN becomes null, and an
    unreadable file is skipped and listed in ``unread``.
    """
    tracks = list(tracks)
    data = (
        spark.read.schema(case_file_schema(tracks))
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", CASE_FILE_GLOB)
        .option("ignoreCorruptFiles", "true")
        .parquet(folder)
        .select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_path").alias("_path"))
    )
    data = data.where(F.col("_file").rlike(CASE_FILE_PATTERN))
    rows = data.select(
        F.regexp_extract("_file", CASE_FILE_PATTERN, 1).cast("long").alias("case_id"),
        nan_to_null(F.col("Time")).alias("t_sec"),
        *[nan_to_null(F.col(f"`{t.raw}`")).alias(t.column) for t in tracks],
    )
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", CASE_FILE_GLOB)
        .load(folder)
        .select("path", "length")
        .where(F.regexp_extract("path", r"([^/]+)$", 1).rlike(CASE_FILE_PATTERN))
    )
    seen = data.select(F.col("_path").alias("path")).distinct()
    unread = listed.join(seen, on="path", how="left_anti")
    return CaseFileScan(rows, unread)


def clean_case_files(spark: SparkSession, folder: str, dimension: DataFrame, silver_path: str) -> DataFrame:
    """Clean all case files under ``folder``, write silver, and return the cases that gave no rows.

    A file that cannot be cleaned never stops the others. Columns of the
    result: case_id, n_readings (rows of its files) and reason.
    """
    scan = scan_case_files(spark, folder)
    write_silver(bronze_to_silver(scan.rows, dimension), silver_path)
    read = scan.rows.groupBy("case_id").agg(F.count(F.lit(1)).alias("n_readings"))
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    unread = scan.unread.select(
        F.regexp_extract(name, CASE_FILE_PATTERN, 1).cast("long").alias("case_id"), F.lit(0).cast("long").alias("n_readings")
    )
    candidates = read.withColumn("reason", F.lit("no row holds a value")).unionByName(
        unread.distinct().withColumn("reason", F.lit("unreadable or empty file")).join(read, "case_id", "left_anti")
    )
    return skipped_cases(candidates, read_silver(spark, silver_path))
