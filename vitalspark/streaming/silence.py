"""Streaming alerts for heart-rate and oxygen sensors that fall silent.

Two readings that arrive within one minute of the clock leave no silence of a
minute between them. So each micro-batch keeps only the first and last moment
per sensor and minute, under ``<out>/heard/batch_id=<n>/``. These are minima
and maxima: late, repeated and unordered deliveries merge into the same log.

After each micro-batch the alerts that hold now are worked out from the log and
written to ``<out>/alerts/batch_id=<n>/``. An alert that a late delivery
refutes is missing there, and time passes for all cases as soon as any case
sends something. A batch replayed after a failure rewrites its own folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalspark.operators.ingest import accepted_readings

SENSORS = ("Solar8000/HR", "Solar8000/PLETH_SPO2")
SILENCE = "INTERVAL 60 SECONDS"
HEARD, ALERTS = "heard", "alerts"


def heard_minutes(readings: DataFrame) -> DataFrame:
    """First and last arrival per case, sensor and minute; ``track`` is null for readings of any kind."""
    either = readings.select("case_id", F.lit(None).cast("string").alias("track"), "received_at")
    moments = accepted_readings(readings, SENSORS).select("case_id", "track", "received_at").unionByName(either)
    return moments.groupBy("case_id", "track", F.date_trunc("minute", "received_at").alias("minute")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )


def silence_alerts(log: DataFrame) -> DataFrame:
    """Alerts that hold, from the minutes heard so far.

    Columns: case_id, track, silent_since, alert_at (a minute later),
    resumed_at (null while silent) and monitor_silent (no reading of the case
    at all arrived within that minute).
    """
    minutes = log.groupBy("case_id", "track", "minute").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_time = Window.partitionBy("case_id", "track").orderBy("minute")
    spans = minutes.withColumn("next", F.lead("first").over(in_time)).withColumn("alert_at", F.col("last") + F.expr(SILENCE))
    # A one-row table.
    spans = spans.crossJoin(F.broadcast(log.agg(F.max("last").alias("now"))))
    silent = spans.where("track is not null and (next is null or next > alert_at) and now > alert_at")
    # The minute after the last arrival touches two minutes of the clock.
    any_kind = minutes.where("track is null").select("case_id", "minute", F.array("first", "last").alias("moments"))
    same = any_kind.select("case_id", "minute", F.col("moments").alias("_same"))
    following = any_kind.select(
        "case_id", (F.col("minute") - F.expr(SILENCE)).alias("minute"), F.col("moments").alias("_following")
    )
    joined = silent.join(same, ["case_id", "minute"], "left").join(following, ["case_id", "minute"], "left")
    within = lambda moments: F.coalesce(F.exists(moments, lambda m: (m > F.col("last")) & (m <= F.col("alert_at"))), F.lit(False))
    return joined.select(
        "case_id",
        "track",
        F.col("last").alias("silent_since"),
        "alert_at",
        F.col("next").alias("resumed_at"),
        (~within("_same") & ~within("_following")).alias("monitor_silent"),
    )


def watch_sensors(readings: DataFrame, out_dir: str, checkpoint_dir: str, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream that keeps the alerts under ``out_dir`` current.

    Without ``processing_time`` it works off what is there and stops. Reusing
    ``checkpoint_dir`` resumes where the last run stopped.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        heard_minutes(batch).write.mode("overwrite").parquet(os.path.join(out_dir, HEARD, f"batch_id={batch_id}"))
        log = batch.sparkSession.read.parquet(os.path.join(out_dir, HEARD)).where(F.col("batch_id") <= batch_id)
        alerts = silence_alerts(log)
        alerts.write.mode("overwrite").parquet(os.path.join(out_dir, ALERTS, f"batch_id={batch_id}"))

    writer = readings.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts that hold after the last micro-batch."""
    alerts = spark.read.parquet(os.path.join(out_dir, ALERTS))
    # A batch without alerts has no rows, so the log tells which batch was the last.
    last = spark.read.parquet(os.path.join(out_dir, HEARD)).agg(F.max("batch_id")).first()[0]
    return alerts.where(F.col("batch_id") == last).drop("batch_id")
