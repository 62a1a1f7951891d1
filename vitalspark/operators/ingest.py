"""Bronze landing: accept readings, select cases, and put them on a one-second grid.

Readings are accepted when their track is exactly one of the five vital track
names, ``t_sec >= 0`` and the value is present. Within a (case, track, tick)
the reading with the greatest ``t_sec`` wins, then the latest ``received_at``,
then the larger value, so exact repeats change nothing. Every reduction is a
grouped aggregate with map-side combine, so a case that holds many readings
never has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.operators.ordered import chunk_of, global_positions, row_partitions, shuffle_partitions
from vitalspark.schema import OTHER_KNOWN_TRACKS, RAW_NAMES, TRACKS, VALUE_COLS
from vitalspark.session import materialize

# Ticks of one bronze grid chunk: grid rows are generated and cleaned per chunk.
GRID_CHUNK_TICKS = 3600


def accepted_readings(readings: DataFrame, tracks: Sequence[str] = RAW_NAMES) -> DataFrame:
    """Readings of the given tracks (exact names) with t_sec >= 0 and a value."""
    return readings.where(
        F.col("track").isin(list(tracks))
        & (F.col("t_sec") >= 0)
        & F.col("value").isNotNull()
        & ~F.isnan("value")
    )


def cases_with_tracks(readings: DataFrame, tracks: Sequence[str] = RAW_NAMES) -> DataFrame:
    """Cases with at least one accepted reading of every track in ``tracks``.

    Columns: case_id, n_readings (accepted readings, repeats included), last_t_sec.
    """
    per_track = (
        accepted_readings(readings, tracks)
        .groupBy("case_id", "track")
        .agg(F.count(F.lit(1)).alias("n"), F.max("t_sec").alias("last"))
    )
    per_case = per_track.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("n_tracks"),
        F.sum("n").alias("n_readings"),
        F.max("last").alias("last_t_sec"),
    )
    return per_case.where(F.col("n_tracks") == len(set(tracks))).select(
        "case_id", F.col("n_readings").cast("long"), "last_t_sec"
    )


def track_coverage(readings: DataFrame, tracks: Sequence[str] = RAW_NAMES) -> DataFrame:
    """Every case in the readings with the tracks of which it has no accepted reading.

    Columns: case_id, n_readings (all, also rejected ones), missing (in the order of ``tracks``).
    """
    valid = (F.col("t_sec") >= 0) & F.col("value").isNotNull() & ~F.isnan("value")
    per_case = readings.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("n_readings"), *[F.count_if(valid & (F.col("track") == t)).alias(t) for t in tracks]
    )
    missing = F.array_compact(F.array(*[F.when(F.col(f"`{t}`") == 0, F.lit(t)) for t in tracks]))
    return per_case.select("case_id", "n_readings", missing.alias("missing"))


def missing_tracks(readings: DataFrame, tracks: Sequence[str] = RAW_NAMES) -> DataFrame:
    """Every case in the readings with the reason for which it cannot be landed, null if it has all tracks.

    Columns: case_id, n_readings (all, also rejected ones), reason.
    """
    names = F.concat(F.lit("no valid reading of "), F.array_join("missing", ", "))
    reason = F.when(F.size("missing") > 0, names)
    return track_coverage(readings, tracks).select("case_id", "n_readings", reason.alias("reason"))


def first_cases(qualifying: DataFrame, n: int | None = 50) -> DataFrame:
    """The ``n`` qualifying cases with the smallest ids, numbered from 1; all if n is None."""
    ids = qualifying.select("case_id")
    if n is None:
        # All cases: positions come from bucketed ranks, never one window over every case.
        ranked = global_positions(ids, "case_id", [F.col("case_id")])
        return ranked.select("case_id", F.col("position").cast("int"))
    ids = ids.orderBy("case_id").limit(int(n))
    return ids.withColumn("position", F.row_number().over(Window.orderBy("case_id")).cast("int"))


def _winner(track: str) -> Column:
    key = F.struct(F.col("t_sec"), F.col("received_at"), F.col("value"))
    return F.max(F.when(F.col("track") == F.lit(track), key))["value"]


def tick_winners(
    readings: DataFrame,
    tracks: Sequence[tuple[str, str]] | None = None,
    chunk_ticks: int = GRID_CHUNK_TICKS,
    partitions: int | None = None,
) -> DataFrame:
    """One wide row per (case, tick) that holds an accepted reading.

    Columns: case_id, ``_chunk`` (the tick's chunk of ``chunk_ticks``), tick
    and one column per track with its winning value. Accepted readings are
    hash-partitioned by tick, a near-unique grouping for which map-side
    combining saves little. Several monitors may send any number of readings
    for the ticks of one chunk, so a chunk's readings never meet in one task.
    ``partitions`` defaults to ``row_partitions`` of the readings.
    """
    pairs = list(tracks) if tracks is not None else [(t.raw, t.column) for t in TRACKS]
    acc = accepted_readings(readings, [raw for raw, _ in pairs]).withColumn(
        "tick", F.floor("t_sec").cast("long")
    )
    acc = acc.withColumn("_chunk", chunk_of(F.col("tick"), chunk_ticks))
    acc = acc.repartition(partitions or row_partitions(readings), "case_id", "_chunk", "tick")
    return acc.groupBy("case_id", "_chunk", "tick").agg(*[_winner(raw).alias(col) for raw, col in pairs])


def grid_skeleton(
    last_ticks: DataFrame, chunk_ticks: int = GRID_CHUNK_TICKS, partitions: int | None = None
) -> DataFrame:
    """Every tick 0..last_tick per case, generated chunk by chunk.

    ``last_ticks`` has case_id and last_tick. Each case first becomes one row
    per chunk; chunks are hash-partitioned by (case_id, _chunk) before their
    ticks are generated, so a long case is expanded by many tasks.
    Columns: case_id, _chunk, tick.
    """
    c = int(chunk_ticks)
    chunks = last_ticks.select(
        "case_id",
        "last_tick",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("last_tick") / c).cast("long"))).alias("_chunk"),
    )
    chunks = chunks.repartition(partitions or shuffle_partitions(chunks), "case_id", "_chunk")
    start = F.col("_chunk") * c
    end = F.least(start + (c - 1), F.col("last_tick"))
    return chunks.select("case_id", "_chunk", F.explode(F.sequence(start, end)).alias("tick"))


def kept_winners(readings: DataFrame) -> DataFrame:
    """``tick_winners`` worked out once and kept, for steps and layers that each read them."""
    return materialize(tick_winners(readings))


def ordered_winners(readings: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Per-tick winners of the cases with a value of every vital track, each chunk in one task, as the gap filling needs them.

    These are exactly the bronze rows that hold a value; the grid adds only
    empty ticks. A chunk has one row per tick by now, however many readings it had.
    ``winners`` are the ``kept_winners`` of the same readings, if they are there already.
    """
    # Choosing the cases and every step of the gap filling read the winners: the readings are reduced to them once.
    if winners is None:
        winners = kept_winners(readings)
    n = winners.rdd.getNumPartitions()
    # The ids, one per case, are broadcast: joining by shuffle would gather whole cases in single tasks.
    per_case = winners.groupBy("case_id").agg(*[F.count(c).alias(f"_n_{c}") for c in VALUE_COLS])
    ok = per_case.where(F.least(*[F.col(f"_n_{c}") for c in VALUE_COLS]) > 0).select("case_id")
    return winners.join(F.broadcast(ok), on="case_id", how="left_semi").repartition(n, "case_id", "_chunk")


def grid_from_winners(
    winners: DataFrame,
    qualifying: DataFrame | None = None,
    partitions: int | None = None,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Bronze grid rows (with ``_chunk``) from per-tick winners.

    A case qualifies when its winners hold a value of every vital track, which
    is exactly when it has an accepted reading of each; ``qualifying``
    (case_id) overrides that choice. The grid runs from tick 0 to the case's
    last winning tick. ``partitions`` is the number of tasks that join the grid,
    by default the configured shuffle parallelism. ``candidates`` are the rows with the
    same columns that ``winners`` are chosen from: they hold the same cases, tracks
    and last ticks, so with them the choice is made only once.
    """
    n = partitions or shuffle_partitions(winners)
    per_case = (winners if candidates is None else candidates).groupBy("case_id").agg(
        F.max("tick").alias("last_tick"), *[F.count(c).alias(f"_n_{c}") for c in VALUE_COLS]
    )
    if qualifying is None:
        last = per_case.where(F.least(*[F.col(f"_n_{c}") for c in VALUE_COLS]) > 0).select("case_id", "last_tick")
    else:
        last = per_case.join(qualifying.select("case_id"), on="case_id", how="left_semi").select("case_id", "last_tick")
    keys = ["case_id", "_chunk", "tick"]
    right = winners if "_chunk" in winners.columns else winners.withColumn("_chunk", chunk_of(F.col("tick"), GRID_CHUNK_TICKS))
    # The ticks are estimated by their chunks, 3,600 times too small, so that a later filter on values would have them
    # broadcast. The hint keeps both sides distributed.
    ticks = grid_skeleton(last, partitions=n).repartition(n, *keys).hint("merge")
    grid = ticks.join(right.select(*keys, *VALUE_COLS).repartition(n, *keys), on=keys, how="left")
    return grid.select("case_id", "_chunk", F.col("tick").cast("double").alias("t_sec"), *VALUE_COLS)


def bronze_grid_chunked(
    readings: DataFrame, qualifying: DataFrame | None = None, winners: DataFrame | None = None
) -> DataFrame:
    """``bronze_grid`` with its ``_chunk`` column kept."""
    if winners is not None:
        return grid_from_winners(winners, qualifying, winners.rdd.getNumPartitions())
    n = row_partitions(readings)
    return grid_from_winners(tick_winners(readings, partitions=n), qualifying, n)


def bronze_grid(
    readings: DataFrame, qualifying: DataFrame | None = None, winners: DataFrame | None = None
) -> DataFrame:
    """The bronze grid: one row per qualifying case and tick 0..last tick.

    Columns: case_id, t_sec (the tick as a double), hr, spo2, sbp, dbp, mbp;
    a track is null where its tick holds no accepted reading. Impossible values
    are kept. ``qualifying`` (case_id) defaults to the cases with all five tracks.
    ``winners`` are the ``kept_winners`` of the same readings, if they are there already.
    """
    return bronze_grid_chunked(readings, qualifying, winners).drop("_chunk")


QUARANTINE_REASONS: tuple[str, ...] = ("unknown_track", "negative_time", "missing_value", "duplicate")


def reading_quarantine(readings: DataFrame, known_tracks: Sequence[str] | None = None) -> DataFrame:
    """Readings that ingestion rejects, each with its first failing reason.

    Checks in order: unknown_track (not an exact known track name),
    negative_time (t_sec < 0), missing_value (null or NaN). Among rows that
    pass, n exact copies of one row give n - 1 rows with reason duplicate.
    """
    known = list(known_tracks) if known_tracks is not None else [*RAW_NAMES, *OTHER_KNOWN_TRACKS]
    cols = ["case_id", "track", "t_sec", "value", "received_at"]
    reason = (
        F.when(~F.col("track").isin(known), F.lit("unknown_track"))
        .when(F.col("t_sec") < 0, F.lit("negative_time"))
        .when(F.col("value").isNull() | F.isnan("value"), F.lit("missing_value"))
    )
    tagged = readings.select(*cols).withColumn("reason", reason)
    rejected = tagged.where(F.col("reason").isNotNull()).withColumn(
        "value", F.when(~F.isnan("value"), F.col("value"))
    )
    copies = (
        tagged.where(F.col("reason").isNull())
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
    )
    dups = copies.select(
        *cols, F.explode(F.sequence(F.lit(2).cast("long"), F.col("_n"))).alias("_copy")
    ).select(*cols, F.lit("duplicate").alias("reason"))
    return rejected.unionByName(dups)


def quarantine_counts(quarantine: DataFrame) -> DataFrame:
    """Rejected rows per reason."""
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))
