"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.session import materialize


def _to_smallest(links: DataFrame) -> DataFrame:
    """Of each node ``a``, the smallest of itself and its neighbours ``b``."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links(a, b)`` by the smallest node reachable from each.

    Returns ``(node, component)`` for every node with a link to another one;
    nodes without links are not listed, and self-links and nulls are ignored.
    Alternates two steps until nothing changes: hang each node's larger
    neighbours under its smallest neighbour, then its smaller ones. The number
    of links never grows, and a long chain takes logarithmically many rounds.
    Minima are pre-aggregated and attached by joins, which adaptive execution
    splits, so a node with very many links does not end up in one task.
    """
    links = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            both.where("b > a")
            .join(_to_smallest(both), "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .distinct()
        )
        low = _to_smallest(large)
        small = (
            large.join(low, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(low.select("a", F.col("low").alias("b")))
            .where("a <> b")
            .distinct()
        )
        links = materialize(small)
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component"))
    )
