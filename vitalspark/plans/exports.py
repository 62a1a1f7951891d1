"""Exports: per-case CSV of anomalies and JSON series documents.

Executors write one file per case under a folder per case. Rows are
partitioned by case and sorted within the partition; that sort spills to
disk, so a long case is never held in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions import timestamp_text
from vitalspark.operators.anomalies import CSV_HEADER
from vitalspark.operators.ordered import ordered_positions, shuffle_partitions
from vitalspark.operators.series import downsample
from vitalspark.schema import KEY_OF_COLUMN, VALUE_COLS

QUOTED_CSV_FIELDS = ("Timestamp", "Metodi")


def series_documents(samples: DataFrame, width_seconds: int | None = None) -> DataFrame:
    """One JSON record per sample (or per window when a positive width is given).

    Columns: case_id, ts, document. The record holds ``timestamp`` as
    YYYY-MM-DD HH:MM:SS and the five gold keys, with explicit nulls.
    """
    if width_seconds:
        rows = downsample(samples, width_seconds).withColumnRenamed("window_start", "ts")
    else:
        rows = samples.select("case_id", "ts", *VALUE_COLS)
    doc = F.struct(timestamp_text("ts").alias("timestamp"), *[F.col(c).alias(KEY_OF_COLUMN[c]) for c in VALUE_COLS])
    return rows.select("case_id", "ts", F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"))


def _write_lines(lines: DataFrame, path: str, extension: str) -> None:
    """Replace ``path`` by one file per case with the column ``value`` as its lines, ordered by ``_k`` and ``_p``."""
    rows = lines.repartition(shuffle_partitions(lines), "case_id").sortWithinPartitions("case_id", "_k", "_p")
    # The values are whole lines: a separator that no line holds keeps the CSV writer from quoting them.
    plain = {"sep": "\x01", "quote": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    writer = rows.select("case_id", "value").write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.options(**plain, extension=extension).partitionBy("case_id").csv(path)


def _csv_field(name: str) -> F.Column:
    c = F.col(name)
    if name in QUOTED_CSV_FIELDS:
        return F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))
    return c


def write_anomaly_csv(rows: DataFrame, path: str) -> None:
    """Write each case's CSV file under ``path/case_id=<id>/`` in timestamp order.

    The header is the first line; Timestamp and Metodi are quoted.
    Any display limit is ignored: every row of ``rows`` is written.
    """
    header = ",".join(CSV_HEADER)
    body = rows.select(
        "case_id", F.lit(1).alias("_k"), F.col("Timestamp").alias("_p"),
        F.concat_ws(",", *[_csv_field(n) for n in CSV_HEADER]).alias("value"),
    )
    heads = rows.select("case_id").distinct().select(
        "case_id", F.lit(0).alias("_k"), F.lit("").alias("_p"), F.lit(header).alias("value")
    )
    _write_lines(body.unionByName(heads), path, "csv")


def write_series_json(docs: DataFrame, path: str) -> None:
    """Write each case's JSON array as one file under ``path/case_id=<id>/``, records in time order.

    Records are numbered per case with chunked positions; every record but the
    first is prefixed by a comma, and the brackets open and close each file.
    """
    hour = F.floor(F.unix_micros(F.col("ts").cast("timestamp")) / F.lit(3600 * 1_000_000))
    ranked = ordered_positions(docs, ["case_id"], [F.col("ts"), F.col("document")], hour)
    body = ranked.select(
        "case_id",
        F.lit(1).alias("_k"),
        F.col("position").alias("_p"),
        F.when(F.col("position") > 1, F.concat(F.lit(","), F.col("document"))).otherwise(F.col("document")).alias("value"),
    )
    cases = docs.select("case_id").distinct()
    heads = cases.select("case_id", F.lit(0).alias("_k"), F.lit(0).cast("long").alias("_p"), F.lit("[").alias("value"))
    tails = cases.select("case_id", F.lit(2).alias("_k"), F.lit(0).cast("long").alias("_p"), F.lit("]").alias("value"))
    _write_lines(body.unionByName(heads).unionByName(tails), path, "json")
