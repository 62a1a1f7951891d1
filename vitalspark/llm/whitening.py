"""Whitening of embeddings, fitted on distinct vectors weighted by how often they occur."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.session import materialize

# Entries beyond this many steps of the grid count as not finite: their sums could lose digits.
LARGEST = 2.0**31


@dataclass(frozen=True)
class Fit:
    """What a whole table says about its vectors of one length."""

    n: int
    sums: list[int]
    explained: list[float]
    whiten: np.ndarray  # dimensions x components: unit eigenvectors over the roots of their eigenvalues

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean. Whole parts are subtracted as integers, so an offset shared by all costs no digits."""
        return centred(x, self.n, self.sums)

    def deviations(self, x: np.ndarray) -> list[Decimal]:
        """Exactly the sum over the dimensions of (n x - sum)^2 of each vector."""
        low = np.array([s // self.n for s in self.sums])
        rest = np.array([s % self.n for s in self.sums])
        widest = self.n * (int(np.abs(x - low).max(initial=0)) + 1)
        kind = np.int64 if widest**2 * len(low) < 2**63 else object
        off = self.n * (x - low).astype(kind) - rest.astype(kind)
        return [Decimal(int(d)) for d in (off * off).sum(axis=1)]


def centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    return (x - np.array([s // n for s in sums])) - np.array([s % n / n for s in sums])


def weighted_sums(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exact weighted sum of each column, as Python integers."""
    fits = int(weights.sum()) * int(np.abs(x).max(initial=0)) < 2**63
    return (weights @ x if fits else weights.astype(object) @ x.astype(object)).astype(object)


def by_length(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Of each value of ``length`` in a batch: that value, its row numbers and their vectors as a matrix."""
    lengths = batch.column("length").to_numpy()
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        values = batch.column(column).take(pa.array(rows)).flatten().to_numpy()
        yield length, rows, values.reshape(len(rows), len(values) // len(rows))


def _added_up(
    nodes: DataFrame, column: str, per_batch: Callable[[int, np.ndarray, np.ndarray], np.ndarray], kind: str
) -> dict[int, list]:
    """Sum ``per_batch(length, weights, matrix)``, a list of numbers, over all vectors of each length.

    Each task adds up its own vectors first. The driver receives one list per length.
    """
    arrow = pa.float64() if kind == "double" else pa.decimal128(38, 0)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            weights = batch.column("weight").to_numpy()
            for length, rows, x in by_length(batch, column):
                totals[length] = totals.get(length, 0) + per_batch(length, weights[rows], x)
        for length, total in totals.items():
            values = total if kind == "double" else [Decimal(v) for v in total]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(total), length, np.int32)),
                    pa.array(np.arange(len(total), dtype=np.int32)),
                    pa.array(values, arrow),
                ],
                ["length", "place", "value"],
            )

    parts = nodes.select("length", "weight", column).mapInArrow(partial, f"length int, place int, value {kind}")
    found: dict[int, list] = {}
    for r in parts.groupBy("length", "place").agg(F.sum("value").alias("value")).orderBy("length", "place").collect():
        found.setdefault(r.length, []).append(r.value)
    return found


def gram(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Weighted products of every two columns, row by row."""
    return ((x * weights[:, None]).T @ x).ravel()


def fit_whitening(nodes: DataFrame, components: int) -> dict[int, Fit]:
    """Fit ``nodes(x array<long>, weight long)`` per vector length.

    Two passes: exact sums first, then the covariance of the centred vectors.
    The driver holds one matrix per length, never vectors. Directions in which
    nothing varies are left out, since no scale gives them variance one.
    """
    sums = _added_up(nodes, "x", lambda _, w, x: np.append(weighted_sums(w, x), int(w.sum())), "decimal(38,0)")
    totals = {length: (int(n), [int(s) for s in per_dimension]) for length, (*per_dimension, n) in sums.items()}
    grams = _added_up(nodes, "x", lambda length, w, x: gram(w, centred(x, *totals[length])), "double")
    fits = {}
    for length, (n, per_dimension) in totals.items():
        covariance = np.array(grams[length]).reshape(length, length) / n
        values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
        values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
        varies = values > 4 * length * np.finfo(float).eps * max(values[0], 0)
        values, vectors = values[varies], vectors[:, varies]
        explained = (values / np.trace(covariance)).tolist() if len(values) else []
        fits[length] = Fit(n, per_dimension, explained, vectors / np.sqrt(values))
    return fits


def whiten(
    vectors: DataFrame, components: int = 32, scale: int = 64, shift: int = 1_000_000, by_copies: bool = True
) -> DataFrame:
    """Whitened coordinates of each embedding along the directions of greatest variance.

    ``vectors(vec_id, embedding)`` to one row per usable row: ``vec_id``, ``n``
    (vectors fitted on), ``deviation`` (sum over the dimensions of
    (n x - sum)^2, exact, decimal), ``whitened`` and ``explained`` (one entry
    per component, by falling variance) and ``identity_error`` (largest entry
    by which the covariance of the whitened vectors differs from the identity).

    Entries are first put on a grid, x = floor(scale * entry) + shift. Equal
    grid vectors are grouped, and each distinct one is fitted with its number
    of copies as weight (``by_copies=False``: with weight one) and whitened
    once. Rows whose vector is null, or holds null, NaN, infinite or huge entries
    (2**31 grid steps), are left out, as are empty vectors. Vectors of different
    lengths are fitted apart. There are fewer components if fewer directions
    vary: vectors that are all equal have none. Null and repeated ids are kept;
    other columns are ignored.
    """
    entries = F.col("embedding").cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c * scale) < LARGEST)) & (F.size("embedding") > 0)
    rows = vectors.where(usable).select("vec_id", F.transform(entries, lambda c: F.floor(c * scale) + shift).alias("x"))
    weight = F.count(F.lit(1)) if by_copies else F.max(F.lit(1).cast("long"))
    nodes = materialize(rows.groupBy("x").agg(weight.alias("weight")).withColumn("length", F.size("x")))
    fits = fit_whitening(nodes, components)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, numbers, x in by_length(batch, "x"):
                whitened = fits[length].centred(x) @ fits[length].whiten
                ends = np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1]
                columns = [
                    *batch.take(pa.array(numbers)).columns,
                    pa.array(fits[length].deviations(x), pa.decimal128(38, 0)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["x", "weight", "length", "deviation", "whitened"])

    schema = "x array<long>, weight long, length int, deviation decimal(38,0), whitened array<double>"
    distinct = materialize(nodes.mapInArrow(each, schema))
    # Whitened vectors have mean zero, since the mean went before the linear map.
    squares = _added_up(distinct, "whitened", lambda _, w, x: gram(w, x), "double")
    summaries = []
    for length, fit in fits.items():
        identity = np.eye(len(fit.explained))
        off = np.reshape(squares.get(length, []), identity.shape) / fit.n - identity
        summaries.append((length, fit.n, fit.explained, float(np.abs(off).max(initial=0))))
    table = nodes.sparkSession.createDataFrame(
        summaries, "length int, n long, explained array<double>, identity_error double"
    )
    # The table of fits has one row per vector length.
    return (
        rows.join(distinct.drop("weight"), "x")
        .join(F.broadcast(table), "length")
        .select("vec_id", "n", "deviation", "whitened", "explained", "identity_error")
    )
