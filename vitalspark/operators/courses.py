"""Shapes of a case's vital signs over time: level shifts, cases alike, recurring and unusual stretches.

Samples are first reduced to window means inside the valid range, so a case
that holds many samples is a series of a few thousand values at most.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions import micros_between
from vitalspark.operators.ordered import shuffle_partitions
from vitalspark.operators.series import WINDOW_ORIGIN, window_start
from vitalspark.schema import TRACKS
from vitalspark.session import materialize

# Stretches of one series that are compared with those of another block at once.
BLOCK = 2_000


def window_means(samples: DataFrame, width_seconds: int, columns: Sequence[str] | None = None) -> DataFrame:
    """Mean of the valid values per case, track and window; windows without one are left out.

    Columns: case_id, track, window_start, value. No columns means all five tracks.
    """
    tracks = [t for t in TRACKS if columns is None or t.column in columns]
    valid = [F.avg(F.when(F.col(t.column).between(t.lo, t.hi), F.col(t.column))).alias(t.column) for t in tracks]
    windows = samples.groupBy("case_id", window_start("ts", width_seconds).alias("window_start")).agg(*valid)
    pairs = F.array(*[F.struct(F.lit(t.column).alias("track"), F.col(t.column).alias("value")) for t in tracks])
    return windows.select("case_id", "window_start", F.inline(pairs)).where("value is not null").select(
        "case_id", "track", "window_start", "value"
    )


def level_starts(values: np.ndarray, penalty: float) -> list[int]:
    """Positions at which the levels of a series begin.

    The series is cut so that the squared deviations from each level's mean,
    plus ``penalty`` per level, have the least total. For every end the best
    last level is searched; a start that is already worse than a new level
    would be can never win again and is dropped, which keeps the search short.
    """
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    best, before = np.zeros(len(values) + 1), np.zeros(len(values) + 1, dtype=np.int64)
    starts = np.array([0])
    for end in range(1, len(values) + 1):
        cost = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = best[starts] + cost
        chosen = int(total.argmin())
        best[end], before[end] = total[chosen] + penalty, starts[chosen]
        starts = np.append(starts[total <= best[end]], end)
    found, end = [], len(values)
    while end:
        end = int(before[end])
        found.append(end)
    return found[::-1]


def level_shifts(samples: DataFrame, width_seconds: int = 60, penalty: float = 500.0) -> DataFrame:
    """Moments at which a track of a case moves to another level, with the means before and after.

    One row per level except the first: case_id, track, shifted_at, n_windows, mean_before, mean_after.
    """

    def cut(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("window_start")
        values = part["value"].to_numpy()
        starts = level_starts(values, penalty)
        sizes = np.diff([*starts, len(values)])
        means = np.add.reduceat(values, starts) / sizes
        rows = part.iloc[starts[1:]]
        return rows[["case_id", "track"]].assign(
            shifted_at=rows["window_start"], n_windows=sizes[1:], mean_before=means[:-1], mean_after=means[1:]
        )

    schema = "case_id long, track string, shifted_at timestamp_ntz, n_windows long, mean_before double, mean_after double"
    means = window_means(samples, width_seconds)
    means = means.repartition(shuffle_partitions(means), "case_id", "track")
    return means.groupBy("case_id", "track").applyInPandas(cut, schema)


def warped_distance(a: np.ndarray, b: np.ndarray) -> float:
    """Least sum of |a_i - b_j| over all alignments that run through both series from end to end."""
    last, older = np.full(len(a) + 1, np.inf), np.full(len(a) + 1, np.inf)
    older[0] = 0.0  # before the first pair
    for diagonal in range(len(a) + len(b) - 1):
        i = np.arange(max(0, diagonal - len(b) + 1), min(len(a), diagonal + 1))
        now = np.full(len(a) + 1, np.inf)
        now[i + 1] = np.abs(a[i] - b[diagonal - i]) + np.minimum(np.minimum(last[i], last[i + 1]), older[i])
        last, older = now, last
    return float(last[-1])


def distance_bound(a: np.ndarray, b: np.ndarray) -> float:
    """No alignment costs less: every value meets one inside the other series' range, and the ends meet."""

    def outside(x: np.ndarray, y: np.ndarray) -> float:
        return float(np.maximum(0, np.maximum(x - y.max(), y.min() - x)).sum())

    ends = abs(a[0] - b[0]) + (abs(a[-1] - b[-1]) if len(a) + len(b) > 2 else 0.0)
    return max(outside(a, b), outside(b, a), float(ends))


def similar_cases(samples: DataFrame, given_case: int | None = None, k: int = 10, column: str = "hr") -> DataFrame:
    """The ``k`` cases whose course resembles that of a given case most, even if faster, slower or shifted.

    The distance is that of the best alignment of both series of minute means,
    divided by their joint length. ``given_case`` defaults to the smallest id
    with a series; without a series there are no rows. Columns: given_case, case_id, rank, distance.

    A lower bound is worked out for every case, the ``k`` cases with the
    smallest bounds are aligned, and then only those whose bound is no larger
    than the k-th distance found.
    """
    pairs = F.sort_array(F.collect_list(F.struct("window_start", "value")))
    series = window_means(samples, 60, [column]).groupBy("case_id").agg(pairs["value"].alias("series"))
    series = materialize(series.repartition(shuffle_partitions(series), "case_id"))
    if given_case is None:
        given_case = series.agg(F.min("case_id")).first()[0]
    own = series.where(F.col("case_id") == F.lit(given_case)).first()
    given = np.array(own.series if own else [0.0])
    others = series.where(F.col("case_id") != F.lit(given_case)) if own else series.limit(0)

    def measured(rows: DataFrame, measure) -> DataFrame:
        def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [measure(given, s) / (len(given) + len(s)) for s in batch["series"]]
                yield batch[["case_id"]].assign(distance=np.array(found, dtype=float))

        return rows.select("case_id", "series").mapInPandas(each, "case_id long, distance double")

    bounds = materialize(measured(others, distance_bound).withColumnRenamed("distance", "bound"))
    likely = [r.case_id for r in bounds.orderBy("bound", "case_id").limit(k).collect()]
    first = materialize(measured(others.where(F.col("case_id").isin(likely)), warped_distance))
    farthest = first.agg(F.max("distance")).first()[0] or 0.0
    # Rounding must not cost a case that ties.
    open_cases = bounds.where(~F.col("case_id").isin(likely) & (F.col("bound") <= F.lit(farthest * (1 + 1e-9))))
    rest = measured(others.join(open_cases.select("case_id"), "case_id", "left_semi"), warped_distance)
    nearest = first.unionByName(rest).orderBy("distance", "case_id").limit(k)
    rank = F.row_number().over(Window.orderBy("distance", "case_id"))  # over k rows
    return nearest.select(F.lit(given_case).cast("long").alias("given_case"), "case_id", rank.alias("rank"), "distance")


def stretches(places: np.ndarray, values: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First places of all runs of ``length`` successive windows, and their values less their own mean."""
    if len(places) < length:
        return places[:0], np.zeros((0, length))
    whole = np.flatnonzero(places[length - 1 :] - places[: len(places) - length + 1] == length - 1)
    found = np.lib.stride_tricks.sliding_window_view(values, length)[whole]
    return places[whole], found - found.mean(axis=1, keepdims=True)


def unusual_stretches(samples: DataFrame, column: str = "hr", width_seconds: int = 10, length: int = 30) -> DataFrame:
    """How far every stretch of a case's series is from the most similar other one of the case.

    A stretch is ``length`` successive window means less their own mean, and
    the distance of two is the root of their mean squared difference. Only
    stretches that do not overlap are compared. Columns: case_id, started_at,
    distance, nearest_at; the last two are null without another stretch.

    A series is cut into blocks that overlap by one stretch. Each pair of
    blocks of a case is compared on its own, so a long case is spread over many tasks.
    """
    origin = F.lit(WINDOW_ORIGIN).cast("timestamp_ntz")
    width = width_seconds * 1_000_000
    means = window_means(samples, width_seconds, [column])
    placed = means.select("case_id", (micros_between(origin, F.col("window_start")) / width).cast("long").alias("place"), "value")
    block = F.floor(F.col("place") / BLOCK)
    shared = F.when(F.pmod("place", F.lit(BLOCK)) < length - 1, F.array(block, block - 1)).otherwise(F.array(block))
    in_order = F.sort_array(F.collect_list(F.struct("place", "value")))
    blocks = placed.withColumn("block", F.explode(shared)).groupBy("case_id", "block").agg(in_order.alias("windows"))
    blocks = materialize(
        blocks.select("case_id", "block", F.col("windows.place").alias("places"), F.col("windows.value").alias("values"))
    )
    other = blocks.select("case_id", *[F.col(c).alias(f"other_{c}") for c in ("block", "places", "values")])
    pairs = blocks.join(other, "case_id").repartition(shuffle_partitions(blocks), "case_id", "block", "other_block")

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                starts, a = stretches(pair.places, pair.values, length)
                others, b = stretches(pair.other_places, pair.other_values, length)
                # Stretches that begin in the overlap belong to the next block.
                own = starts // BLOCK == pair.block
                starts, a = starts[own], a[own]
                found = pd.DataFrame({"case_id": pair.case_id, "place": starts, "distance": np.nan, "nearest": np.int64(0)})
                if len(a) and len(b):
                    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
                    squares[np.abs(starts[:, None] - others) < length] = np.inf
                    best = squares.argmin(axis=1)
                    exact = np.sqrt(((a - b[best]) ** 2).mean(axis=1))
                    found["distance"] = np.where(np.isinf(squares[np.arange(len(a)), best]), np.nan, exact)
                    found["nearest"] = others[best]
                yield found

    found = pairs.select("case_id", "block", "places", "values", "other_places", "other_values").mapInPandas(
        nearest, "case_id long, place long, distance double, nearest long"
    )
    match = F.when(F.nanvl("distance", F.lit(None)).isNotNull(), F.struct("distance", "nearest"))
    best = found.groupBy("case_id", "place").agg(F.min(match).alias("best"))
    moment = lambda place: F.timestamp_add("MICROSECOND", F.col(place) * F.lit(width), origin)
    return best.select(
        "case_id", moment("place").alias("started_at"), "best.distance", moment("best.nearest").alias("nearest_at")
    )
