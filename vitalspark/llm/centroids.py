"""Nearest-centroid clustering of embeddings over blocks with zone maps.

Vectors are put in the order of a Hilbert curve and cut into blocks, each with
the smallest and largest value of every component. From that box alone most
blocks can tell which centroids may be nearest to one of their vectors; only
those are compared with the vectors themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.operators.ordered import shuffle_partitions
from vitalspark.session import materialize

# Vectors in a block.
BLOCK = 128
# The curve runs through this many components, those that spread most, each cut into 2**BITS steps.
CURVE_COMPONENTS = 16
BITS = 4


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of grid cells on a Hilbert curve, as rows of bytes that sort like the curve.

    ``cells`` holds one row per vector, each entry from 0 to 2**bits - 1. This
    is the usual transposition: undo the rotation of every level, then the Gray code.
    """
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in axes:
            high = (axis >> level) & 1 == 1
            swapped = np.where(high, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(high, below, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros_like(axes[-1])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= flips
    levels = np.arange(bits - 1, -1, -1)
    digits = (axes[None, :, :] >> levels[:, None, None]) & 1
    return np.packbits(digits.reshape(-1, cells.shape[0]).T.astype(np.uint8), axis=1)


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors to integer centroids."""
    widest = max(int(np.abs(x).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    if 4 * x.shape[1] * widest**2 < 2**53:  # then every step is a whole number that a double holds
        a, b = x.astype(float), centroids.astype(float)
        return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)
    return np.stack([((x - c) ** 2).sum(1) for c in centroids], axis=1)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to a vector between ``low`` and ``high``, ties included."""
    nearest = (np.maximum(0, np.maximum(low - centroids, centroids - high)) ** 2).sum(1)
    farthest = (np.maximum(np.abs(centroids - low), np.abs(centroids - high)) ** 2).sum(1)
    return np.flatnonzero(nearest <= farthest.min())


def assign(x: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector in a block, the smaller one in a tie, and its squared distance."""
    near = candidates(low, high, centroids)
    distances = squared_distances(x, centroids[near])
    best = distances.argmin(axis=1)
    return near[best].astype(np.int32), distances[np.arange(len(x)), best]


def curve_blocks(rows: DataFrame, dimensions: int) -> DataFrame:
    """``rows(vec_id, x array<long>)`` as blocks ``(vec_ids, x, low, high)`` of neighbours on a Hilbert curve.

    Equal vectors are told apart by id, so a frequent one is dealt to several tasks.
    """
    spread = rows.select(F.posexplode("x")).groupBy("pos")
    spread = spread.agg(F.min("col").alias("low"), F.max("col").alias("high"), F.var_pop("col").alias("variance"))
    widest = spread.orderBy(F.desc("variance"), "pos").limit(CURVE_COMPONENTS).collect()
    chosen = np.array([r.pos for r in widest], dtype=np.int64)
    low = np.array([r.low for r in widest], dtype=np.int64)
    width = np.array([r.high - r.low + 1 for r in widest], dtype=np.int64)

    def with_place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, dimensions)
            places = hilbert_keys(((x[:, chosen] - low) << BITS) // width, BITS)
            column = pa.array([p.tobytes() for p in places], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], ["vec_id", "x", "place"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, dimensions)
            starts = np.arange(0, len(x), BLOCK)
            ends = pa.array(np.append(starts, len(x)).astype(np.int32))
            boxes = pa.array(np.arange(len(starts) + 1, dtype=np.int32) * dimensions)
            columns = [
                pa.ListArray.from_arrays(ends, batch.column("vec_id")),
                pa.ListArray.from_arrays(pa.array(ends.to_numpy() * np.int32(dimensions)), pa.array(x.ravel())),
                *(
                    pa.ListArray.from_arrays(boxes, pa.array(bound.reduceat(x, starts).ravel()))
                    for bound in (np.minimum, np.maximum)
                ),
            ]
            if len(x):
                yield pa.RecordBatch.from_arrays(columns, ["vec_ids", "x", "low", "high"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    placed = rows.mapInArrow(with_place, f"vec_id {kind}, x array<long>, place binary")
    in_order = placed.repartitionByRange(shuffle_partitions(rows), "place", "vec_id").sortWithinPartitions("place", "vec_id")
    schema = f"vec_ids array<{kind}>, x array<long>, low array<long>, high array<long>"
    return in_order.select("vec_id", "x").mapInArrow(cut, schema)


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Of each block: ids, vectors, nearest centroids and squared distances."""
    for ids, x, low, high in zip(*(batch.column(c) for c in ("vec_ids", "x", "low", "high")), strict=True):
        low, high = low.values.to_numpy(), high.values.to_numpy()
        x = x.values.to_numpy().reshape(-1, len(low))
        yield ids.values, x, *assign(x, low, high, centroids)


def _cluster_totals(blocks: DataFrame, centroids: np.ndarray) -> dict[int, list[int]]:
    """Per non-empty cluster: the sum of each component, the number of vectors and the sum of squared distances."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), centroids.shape[1] + 2), dtype=np.int64)
        for batch in batches:
            for _, x, cluster, distance in _assigned(batch, centroids):
                rows = np.column_stack([x, np.ones(len(x), dtype=np.int64), distance])
                np.add.at(totals, cluster, rows)
        cluster, place = np.nonzero(np.broadcast_to(totals[:, -2:-1] > 0, totals.shape))
        columns = [cluster.astype(np.int32), place.astype(np.int32), totals[cluster, place]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "place", "total"])

    parts = blocks.mapInArrow(partial, "cluster int, place int, total long")
    summed = parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    found: dict[int, list[int]] = {}
    for r in summed.orderBy("cluster", "place").collect():
        found.setdefault(r.cluster, []).append(int(r.total))
    return found


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: int = 2
) -> DataFrame:
    """Cluster embeddings around ``clusters`` centroids in exact integer arithmetic.

    ``vectors(vec_id, embedding)`` to one row per usable row: ``vec_id``,
    ``cluster``, ``distance`` (squared, to its centroid), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid``. Every component becomes floor(scale * component). The first
    centroids are the vectors whose ids, written ``<seed>:<vec_id>``, have the
    smallest SHA-256. Each round assigns all vectors to the nearest centroid
    (in a tie, the one with the smaller number) and moves every non-empty
    centroid to the floored mean of its vectors; then all are assigned again.

    Rows whose vector is null, of another length than ``dimensions``, or holds
    null, NaN, infinite or huge components (distances must fit 64 bits) are
    left out. Fewer rows than ``clusters`` give fewer centroids. Rows without
    id are clustered but never start a centroid. Repeated rows count each;
    other columns are ignored. The driver holds centroids and their sums only.
    """
    largest = math.isqrt(2**62 // dimensions) // 2
    entries = F.col("embedding").cast("array<double>")
    usable = (F.size("embedding") == dimensions) & F.forall(entries, lambda c: c.isNotNull() & (F.abs(c * scale) < largest))
    rows = vectors.where(usable).select("vec_id", F.transform(entries, lambda c: F.floor(c * scale)).alias("x"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = rows.where("vec_id is not null").orderBy(order, "x").limit(clusters).select("x").collect()
    centroids = np.array([r.x for r in first], dtype=np.int64).reshape(len(first), dimensions)
    if not len(centroids):
        # No vector has an id, so none can start a centroid.
        rows, centroids = rows.limit(0), np.zeros((1, dimensions), dtype=np.int64)
    blocks = materialize(curve_blocks(rows, dimensions))
    for _ in range(rounds):
        for cluster, (*sums, n, _) in _cluster_totals(blocks, centroids).items():
            centroids[cluster] = [s // n for s in sums]
    inertia = {cluster: totals[-1] for cluster, totals in _cluster_totals(blocks, centroids).items()}

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, cluster, distance in _assigned(batch, centroids):
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    summary = [(c, total, sum(inertia.values()), centroids[c].tolist()) for c, total in inertia.items()]
    table = rows.sparkSession.createDataFrame(
        summary, "cluster int, cluster_inertia long, inertia long, centroid array<long>"
    )
    # One row per centroid.
    return blocks.mapInArrow(each, f"vec_id {kind}, cluster int, distance long").join(F.broadcast(table), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
