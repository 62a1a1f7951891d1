"""Byte-balanced shards of indivisible groups by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.session import materialize

# Partial partitions that one task combines into one.
GROUP = 2_000
# Rows that one task numbers within a shard.
SLOT_ROWS = 20_000


def difference(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine the partial partitions in the rows of ``sums`` into one.

    The two with the largest spread (largest minus smallest bin) are joined
    again and again, the fullest bin of one with the emptiest of the other.
    Returns, per row, the final bin of each of its bins, and the final sums.
    Ties fall to the earlier row, so equal input gives equal output.
    """
    n, k = sums.shape
    nodes = [row for row in sums]
    heap = [(int(row.min() - row.max()), i) for i, row in enumerate(nodes)]
    heapq.heapify(heap)
    joined: list[tuple[int, int, np.ndarray, np.ndarray]] = []
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        fullest = np.argsort(-nodes[a], kind="stable")
        emptiest = np.argsort(nodes[b], kind="stable")
        joined.append((a, b, fullest, emptiest))
        total = nodes[a][fullest] + nodes[b][emptiest]
        nodes[a] = nodes[b] = None
        nodes.append(total)
        heapq.heappush(heap, (int(total.min() - total.max()), len(nodes) - 1))
    places: list[np.ndarray | None] = [None] * len(nodes)
    places[-1] = np.arange(k)
    for step in range(len(joined) - 1, -1, -1):
        a, b, fullest, emptiest = joined[step]
        here, places[n + step] = places[n + step], None
        for child, order in ((a, fullest), (b, emptiest)):
            places[child] = np.empty(k, dtype=np.int64)
            places[child][order] = here
    return np.array(places[:n]), nodes[-1]


def _combine(shards: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def combine(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("node", kind="stable")
        sums = np.zeros((len(part), shards), dtype=np.int64)
        for i, values in enumerate(part["sums"]):
            sums[i, : len(values)] = values
        places, total = difference(sums)
        out = pd.DataFrame({"node": part["node"].to_numpy(), "parent": part["parent"].to_numpy()})
        out["places"] = list(places.astype(np.int32))
        out["total"] = [total if i == 0 else None for i in range(len(part))]
        return out

    return combine


def assign_groups(groups: DataFrame, shards: int, group: int = GROUP) -> DataFrame:
    """Shard of each group: ``groups(node binary, size long)`` to ``(node, shard int)``.

    Differencing is associative, so it runs as a tree: each task combines up to
    about ``group`` partial partitions into one, and the next level combines
    those, until one is left. The bins of the last are the shards, and the
    levels' bin maps lead back down. No task sees more than a few thousand rows.
    """
    level = groups.select("node", F.array("size").alias("sums"))
    count = groups.count()
    levels: list[DataFrame] = []
    while True:
        parents = max(1, math.ceil(count / group))
        parent = F.unhex(F.lpad(F.hex(F.pmod(F.xxhash64("node"), F.lit(parents))), 16, "0"))
        done = materialize(
            level.withColumn("parent", parent)
            .groupBy("parent")
            .applyInPandas(_combine(shards), "node binary, parent binary, places array<int>, total array<long>")
        )
        levels.append(done)
        if parents == 1:
            break
        level = done.where("total is not null").select(F.col("parent").alias("node"), F.col("total").alias("sums"))
        count = parents
    placed = levels.pop().select("node", "places")
    while levels:
        above = placed.select(F.col("node").alias("parent"), F.col("places").alias("above"))
        placed = (
            levels.pop()
            .join(above, "parent")
            .select("node", F.transform("places", lambda bin_: F.element_at("above", bin_ + 1)).alias("places"))
        )
    return placed.select("node", F.element_at("places", 1).alias("shard"))


def shard_documents(docs: DataFrame, shards: int = 24, group: int = GROUP) -> DataFrame:
    """Deal ``docs(doc_id, text)`` into shards of near equal bytes, equal texts always together.

    A row's size is its text's UTF-8 bytes plus 8. Returns ``doc_id, size,
    text_crc32, shard, slot``: slots count the rows of a shard from 0 without
    gaps, by hashed id. A null text counts as empty and goes with the empty
    ones; repeated rows are dealt like any other; an empty table gives no rows.
    A group larger than a shard's fair share has its shard almost to itself.
    Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.unhex(F.sha2(text.cast("binary"), 256)).alias("node"),
        )
    )
    shard_of = assign_groups(rows.groupBy("node").agg(F.sum("size").alias("size")), shards, group)
    chunks = max(1, math.ceil(rows.count() / shards / SLOT_ROWS))
    placed = materialize(
        rows.join(shard_of, "node").withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)))
    )
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        placed.groupBy("shard", "chunk")
        .agg(F.count("*").alias("n"))
        .select("shard", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_slot"))
    )
    within = Window.partitionBy("shard", "chunk").orderBy("doc_id", "node")
    return (
        placed.withColumn("place", F.row_number().over(within) - 1)
        .join(first, ["shard", "chunk"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place")).alias("slot"))
    )
