"""Streaming bronze: keep the one-second grid and the vital alerts current as readings arrive.

Each micro-batch reduces its own readings to the winning reading per (case,
tick, track) and writes them under ``<out>/updates/batch_id=<n>/``. A winner
is a maximum, so readers take the maximum per track over all batches: no state
is kept in the stream, no reading is too late, and repeats change nothing. A
batch replayed after a failure rewrites its own folder, so a restart neither
loses nor repeats readings. ``compact`` folds the log into a snapshot, after
which readers skip the batches it covers.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from vitalspark.functions import nan_to_null
from vitalspark.operators.ingest import accepted_readings, grid_from_winners
from vitalspark.operators.ordered import chunk_of, shuffle_partitions
from vitalspark.operators.rules import hypotension_flag, shock_flag
from vitalspark.schema import READINGS_SCHEMA, TRACKS, VALUE_COLS

UPDATES = "updates"
SNAPSHOTS = "snapshots"
MANIFEST = "manifest"
# Ticks of history a track's current value may come from, for the alerts.
LOOKBACK_TICKS = 300
# Ticks per chunk when the alert look-back is evaluated.
ALERT_CHUNK_TICKS = 3600


def readings_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Readings from Parquet files as they land in ``folder``; NaN values become null.

    ``file_glob`` keeps only the files whose name matches it. The schema is
    fixed, so new files are never inferred.
    """
    reader = spark.readStream.schema(READINGS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder).withColumn("value", nan_to_null("value"))


def stream_source(spark: SparkSession, table: str) -> tuple[str, str | None]:
    """(folder, file name filter) that streams the Parquet table at ``table``, a file or a folder."""
    files = spark.read.schema(READINGS_SCHEMA).parquet(table).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + os.path.basename(table.rstrip("/"))):
        return os.path.dirname(table.rstrip("/")), os.path.basename(table.rstrip("/"))
    return table, None


def _winner_struct() -> Column:
    return F.struct(F.col("t_sec"), F.col("received_at"), F.col("value"))


def batch_winners(readings: DataFrame) -> DataFrame:
    """Per (case_id, tick), the winning reading of each vital track among these readings.

    The winner is the greatest (t_sec, received_at, value), so exact repeats
    change nothing and the result does not depend on arrival order.
    """
    acc = accepted_readings(readings).withColumn("tick", F.floor("t_sec").cast("long"))
    return acc.groupBy("case_id", "tick").agg(
        *[F.max(F.when(F.col("track") == F.lit(t.raw), _winner_struct())).alias(f"w_{t.column}") for t in TRACKS]
    )


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        path = os.path.join(out_dir, UPDATES, f"batch_id={int(batch_id)}")
        batch_winners(batch).write.mode("overwrite").parquet(path)

    return write


def start_bronze_stream(
    readings: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream that keeps the winners log under ``out_dir``.

    ``checkpoint_dir`` holds the offsets; reusing it resumes where the last run
    stopped.
    """
    writer = readings.writeStream.foreachBatch(_write_batch(out_dir)).option("checkpointLocation", checkpoint_dir)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


WINNER_COLS = [f"w_{c}" for c in VALUE_COLS]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def committed_snapshot(spark: SparkSession, out_dir: str) -> int | None:
    """The last batch id folded into a committed snapshot, or None."""
    manifest = _read_or_none(spark, os.path.join(out_dir, MANIFEST))
    if manifest is None:
        return None
    return manifest.agg(F.max("upto")).first()[0]


def winners_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """Snapshot rows (if any) and every update row after the snapshot, each with its batch_id."""
    upto = committed_snapshot(spark, out_dir)
    updates = _read_or_none(spark, os.path.join(out_dir, UPDATES))
    parts = []
    if upto is not None:
        parts.append(spark.read.parquet(os.path.join(out_dir, SNAPSHOTS, f"upto={int(upto)}")))
        if updates is not None:
            updates = updates.where(F.col("batch_id") > F.lit(int(upto)))
    if updates is not None:
        parts.append(updates)
    if not parts:
        raise FileNotFoundError(f"no stream output under {out_dir}")
    cols = ["case_id", "tick", "batch_id", *WINNER_COLS]
    log = parts[0].select(*cols)
    for p in parts[1:]:
        log = log.unionByName(p.select(*cols))
    return log


def _winners_of(log: DataFrame) -> DataFrame:
    columns = ("batch_id", *WINNER_COLS)
    return log.groupBy("case_id", "tick").agg(*[F.max(c).alias(c) for c in columns])


def _values() -> list[Column]:
    return [F.col(f"w_{c}.value").alias(c) for c in VALUE_COLS]


def merged_winners(spark: SparkSession, out_dir: str, log: DataFrame | None = None) -> DataFrame:
    """Current winners per (case_id, tick): the greatest reading of each track over all batches.

    Reads the last committed snapshot and only the batches after it, or ``log``, the ``winners_log`` read before.
    Columns: case_id, tick and one winning value column per vital track.
    """
    log = winners_log(spark, out_dir) if log is None else log
    return _winners_of(log).select("case_id", "tick", *_values())


def compact(spark: SparkSession, out_dir: str) -> int | None:
    """Fold the winners log into a new snapshot and return the last batch id it covers.

    The snapshot goes to its own new folder, ``snapshots/upto=<batch>``; the
    manifest row that makes readers use it is written only after the snapshot
    has committed, so a failed compaction changes nothing. Older folders stay
    in place and are simply no longer read.
    """
    log = winners_log(spark, out_dir)
    upto = log.agg(F.max("batch_id")).first()[0]
    if upto is None or upto == committed_snapshot(spark, out_dir):
        return upto
    snapshot = _winners_of(log)
    snapshot = snapshot.repartition(shuffle_partitions(snapshot), "case_id", chunk_of(F.col("tick"), ALERT_CHUNK_TICKS))
    snapshot.write.mode("errorifexists").parquet(os.path.join(out_dir, SNAPSHOTS, f"upto={int(upto)}"))
    marker = spark.createDataFrame([(int(upto),)], "upto long")
    marker.write.mode("errorifexists").parquet(os.path.join(out_dir, MANIFEST, f"at={int(upto)}"))
    return upto


def bronze_from_winners(winners: DataFrame, log: DataFrame | None = None) -> DataFrame:
    """The bronze grid from current winners: every tick 0..last of each case with all five tracks.

    With ``log``, the ``winners_log`` they were merged from, the cases are found there and the merge runs once.
    """
    candidates = None if log is None else log.select("case_id", "tick", *_values())
    return grid_from_winners(winners, candidates=candidates).drop("_chunk")


def alerts_from_winners(
    winners: DataFrame, lookback: int = LOOKBACK_TICKS, chunk_ticks: int = ALERT_CHUNK_TICKS
) -> DataFrame:
    """Shock-index and hypotension alerts at every tick holding a winner.

    A track's current value at tick T is its winner at the latest tick in
    [T - lookback, T]. Ticks are split into chunks; each chunk also receives
    the last ``lookback`` ticks of the chunk before it, so the look-back is
    exact while no task holds a whole case.
    """
    if lookback >= chunk_ticks:
        raise ValueError("lookback must be shorter than a chunk")
    rows = winners.where(F.coalesce(*[F.col(c) for c in VALUE_COLS]).isNotNull())
    chunk = F.floor(F.col("tick") / F.lit(chunk_ticks)).cast("long")
    own = rows.withColumn("_chunk", chunk).withColumn("_halo", F.lit(False))
    halo = (
        rows.where(F.pmod(F.col("tick"), F.lit(chunk_ticks)) >= F.lit(chunk_ticks - lookback))
        .withColumn("_chunk", chunk + 1)
        .withColumn("_halo", F.lit(True))
    )
    both = own.unionByName(halo)
    # The last value so far is the current one unless it is too old: one step per row, whatever the look-back.
    w = Window.partitionBy("case_id", "_chunk").orderBy("tick").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def current_value(c: str) -> Column:
        latest = F.last(F.when(F.col(c).isNotNull(), F.struct("tick", F.col(c).alias("value"))), ignorenulls=True).over(w)
        return F.when(latest["tick"] >= F.col("tick") - lookback, latest["value"]).alias(c)

    current = both.select(
        "case_id",
        "tick",
        "_halo",
        *[current_value(c) for c in ("hr", "spo2", "sbp", "mbp")],
    ).where(~F.col("_halo"))
    flagged = current.withColumns(
        {"shock_alert": shock_flag("hr", "sbp"), "hypotension_alert": hypotension_flag("mbp", "spo2")}
    )
    return flagged.where(F.col("shock_alert") | F.col("hypotension_alert")).select(
        "case_id",
        F.col("tick").cast("double").alias("t_sec"),
        "hr",
        "spo2",
        "sbp",
        "mbp",
        "shock_alert",
        "hypotension_alert",
    )
