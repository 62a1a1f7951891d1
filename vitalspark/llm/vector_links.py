"""Near-duplicate vectors by a pivot-permutation index."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.components import connected_components
from vitalspark.session import materialize

# A vector is described by its NEAREST pivots; a pair is compared if it shares SHARED of them.
NEAREST = 6
SHARED = 2
FEWEST_PIVOTS, MOST_PIVOTS = 32, 2_048
# Members of a posting list that are compared at once; longer lists are compared block by block.
BLOCK = 1_500
# Postings that one task call compares, list by list.
BIN = 20_000


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Per unit vector, the numbers of its nearest pivots, nearest first; ties go to the smaller number."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :NEAREST]


def spread_out(candidates: np.ndarray, most: float, wanted: int) -> np.ndarray:
    """The first ``wanted`` unit vectors of which no two have a cosine over ``most``.

    A large group of near vectors thus gets few pivots, and its members agree on most of their nearest ones.
    """
    chosen, free = [], np.ones(len(candidates), dtype=bool)
    while free.any() and len(chosen) < wanted:
        first = int(np.argmax(free))
        chosen.append(first)
        free &= candidates @ candidates[first] <= most
        free[first] = False
    return candidates[chosen]


def choose_pivots(drawn: np.ndarray, least: float, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Pivots from drawn unit vectors, and the mean that all vectors are compared from.

    Members of one group should find the same pivots nearest, so pivots lie at
    least twice the squared distance of a link apart. Some models give vectors
    that all point in much the same direction; then few lie so far apart, and
    the distance is halved until there are enough. Seen from their mean, such
    vectors point in all directions, and no pivot is near to all of them.
    """
    apart = 4 * (1 - least)
    chosen = spread_out(drawn, 1 - apart / 2, wanted)
    while len(chosen) < min(FEWEST_PIVOTS, len(drawn)) and apart > 1e-6:
        apart /= 2
        chosen = spread_out(drawn, 1 - apart / 2, wanted)
    mean = drawn.mean(axis=0) if len(drawn) else np.zeros(drawn.shape[1])
    return from_mean(chosen, mean), mean


def from_mean(vectors: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Directions of unit vectors as seen from ``mean``."""
    moved = vectors - mean
    return moved / np.maximum(np.linalg.norm(moved, axis=1, keepdims=True), 1e-12)


def forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect what a symmetric boolean matrix connects, each vertex to where it was reached from."""
    edges = []
    left = linked.any(axis=1)
    while left.any():
        reached = [int(np.argmax(left))]
        left[reached[0]] = False
        while reached:
            a = reached.pop()
            new = np.flatnonzero(linked[a] & left)
            left[new] = False
            edges += [(a, b) for b in new.tolist()]
            reached += new.tolist()
    return edges


def compare(
    key: tuple[int, ...], vectors: np.ndarray, pivots: np.ndarray, least: float, block: np.ndarray | None = None
) -> np.ndarray:
    """Pairs of a posting list to count here, as a symmetric matrix.

    A pair meets in every list of pivots that it shares; it counts only in the
    list of the smallest ones. With ``block``, only pairs of different blocks count.
    """
    earlier = (pivots < key[-1]) & ~np.isin(pivots, key)
    present, place = np.unique(pivots[earlier], return_inverse=True)
    has = np.zeros((len(vectors), max(1, len(present))), dtype=np.float32)
    has[np.nonzero(earlier)[0], place] = 1
    ours = has @ has.T == 0
    if block is not None:
        ours &= block[:, None] != block[None, :]
    np.fill_diagonal(ours, False)
    return ours & (vectors @ vectors.T >= least) if ours.any() else ours


def near_vectors(vectors: DataFrame, least: float = 0.9, pivots: int | None = None) -> DataFrame:
    """Links between vectors with a cosine of ``least`` or more, and the groups they form.

    ``vectors(vec_id, embedding)`` to one row per row: ``vec_id, n_links``
    (other rows linked directly), ``component_id`` (smallest id reachable) and
    ``kept`` (whether the row is that one). Each vector is described by its 6
    nearest of a set of reference vectors (``pivots`` of them; by default the
    square root of the vector count, within bounds, drawn by hashed id), no two
    of which are as near as members of one group.
    Inverted lists hold the vectors by every two of these, so a list's members
    share at least two pivots, and the cosines of its pairs are verified in
    double precision. Lists of any length are worked off in blocks.

    Equal vectors are indexed once and counted as often as they occur. Rows
    with a null id, or whose vector is null, zero or not all finite, link with
    nothing. Vectors of each length are linked among themselves. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))
    finite = F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    ) & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(F.col("vec_id").isNotNull() & finite, F.lit(False))
    valid = rows.where(usable)
    lengths = [r.length for r in valid.select(F.size("embedding").alias("length")).distinct().orderBy("length").collect()]
    unlinked = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked = [_links_of_length(valid.where(F.size("embedding") == n), n, least, pivots) for n in lengths]
    both = reduce(DataFrame.unionByName, linked, unlinked)
    return both.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _links_of_length(valid: DataFrame, length: int, least: float, pivots: int | None) -> DataFrame:
    """``vec_id, n_links, component_id`` of usable vectors of one length."""
    nodes = materialize(valid.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    count = nodes.count()
    wanted = pivots or min(MOST_PIVOTS, max(FEWEST_PIVOTS, math.isqrt(count)))
    drawn = nodes.orderBy(F.xxhash64("node"), "node").limit(max(wanted, MOST_PIVOTS)).select("embedding").collect()
    references = np.array([r.embedding for r in drawn], dtype=np.float64).reshape(len(drawn), length)
    references /= np.maximum(np.abs(references).max(axis=1, keepdims=True, initial=0), 1e-300)
    references /= np.linalg.norm(references, axis=1, keepdims=True)
    references, mean = choose_pivots(references, least, wanted)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["embedding"].to_numpy())
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                near = np.sort(nearest_pivots(from_mean(x, mean), references), axis=1).astype(np.int32)
                yield batch[["node", "copies"]].assign(vector=list(x), near=list(near))

    described = materialize(
        nodes.mapInPandas(describe, "node long, copies long, vector array<double>, near array<int>")
    )
    shared = min(SHARED, len(references))
    near = F.col("near")
    keys = [F.array(*(near[i] for i in c)) for c in combinations(range(min(NEAREST, len(references))), shared)]
    postings = described.withColumn("key", F.explode(F.array(*keys) if keys else F.array().cast("array<array<int>>")))
    hot = postings.groupBy("key").count().where(F.col("count") > BLOCK)
    hot = materialize(hot.select("key", "count", F.ceil(F.col("count") / BLOCK).alias("n")))
    copied = hot.agg(F.coalesce(F.sum(F.col("count") * (F.col("n") - 1)), F.lit(0))).first()[0]
    bins = 1 + (count * len(keys) + copied) // BIN
    n, own, other = F.coalesce("n", F.lit(1)), F.col("own"), F.col("other")
    lists = (
        postings.join(hot.drop("count"), "key", "left")
        .withColumn("own", F.pmod(F.xxhash64("node"), n))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), n - 1)))
        .withColumn("list", F.concat_ws(" ", F.concat_ws(",", "key"), F.least(own, other), F.greatest(own, other)))
        .select("key", "list", "own", (own != other).alias("across"), "node", "copies", "vector", "near")
        .withColumn("bin", F.pmod(F.xxhash64("list"), F.lit(bins)))
    )

    def verify(part: pd.DataFrame) -> pd.DataFrame:
        codes = pd.factorize(part["list"])[0]
        order = np.argsort(codes, kind="stable")
        ends = np.cumsum(np.bincount(codes))
        x, near = np.stack(part["vector"].to_numpy()), np.stack(part["near"].to_numpy())
        node, copies, block = (part[c].to_numpy() for c in ("node", "copies", "own"))
        a, b, links = [], [], []
        for members in np.split(order, ends[:-1]):
            if len(members) < 2:
                continue
            # In a list of two blocks, each member has its own block's number.
            across = part["across"].iloc[members].any()
            key = tuple(part["key"].iloc[members[0]])
            linked = compare(key, x[members], near[members], least, block[members] if across else None)
            if linked.any():
                edges = members[np.array(forest(linked))]
                a += [node[members], node[edges[:, 0]]]
                b += [node[members], node[edges[:, 1]]]
                links += [linked @ copies[members], np.zeros(len(edges), np.int64)]
        none = np.zeros(0, np.int64)
        found = pd.DataFrame({k: np.concatenate([none, *v]) for k, v in (("a", a), ("b", b), ("links", links))})
        return found[(found["links"] > 0) | (found["a"] != found["b"])]

    found = materialize(lists.groupBy("bin").applyInPandas(verify, "a long, b long, links long"))
    direct = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("a", "b"))
    named = (
        nodes.join(direct, "node", "left")
        .join(groups, "node", "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    return valid.join(named, "embedding").select("vec_id", "n_links", "component_id")
