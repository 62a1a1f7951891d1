"""Near-duplicate documents by SimHash and an inverted index over the bytes of the fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalspark.llm.batches import text_runs
from vitalspark.llm.components import connected_components
from vitalspark.operators.ordered import shuffle_partitions
from vitalspark.session import materialize

SEED = 42
BYTES = 8


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text.

    A-Z are lower-cased, words are cut at ASCII white space, and every run of
    ``shingle`` words (a shorter text: all its words) is hashed with XXH64. A
    bit is set if it is set in over half of the hashes; repeats count. A text
    without words, or null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[: n - 1]))
    ends = ends[-n:] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)), np.uint64, n
    )
    set_bits = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        block = hashes[at : at + (1 << 16)]
        set_bits += np.unpackbits(block.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > n).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with ``fingerprint long``, the 64 bits as a signed number, in the place of ``text``."""
    others = docs.drop("text").schema
    names = others.fieldNames()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, end in text_runs(texts):
                found = np.array([fingerprint(t, shingle) for t in texts[start:end]], dtype=np.uint64)
                kept = batch.select(names).slice(start, end - start).columns
                yield pa.RecordBatch.from_arrays([*kept, pa.array(found.view(np.int64))], [*names, "fingerprint"])

    return docs.mapInArrow(each, T.StructType([*others.fields, T.StructField("fingerprint", T.LongType())]))


def _postings(prints: Column, shared: int) -> Column:
    """One key per choice of ``shared`` byte positions: the choice and the bytes there."""
    keys = []
    for number, positions in enumerate(combinations(range(BYTES), shared)):
        mask = sum(0xFF << (8 * p) for p in positions)
        keys.append(F.struct(F.lit(number).alias("choice"), prints.bitwiseAND(_signed(mask)).alias("bytes")))
    return F.array(*keys)


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def spanning_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all pairs within ``max_bits`` of each other would.

    Starts from unvisited fingerprints and spreads through the list; each
    fingerprint is linked once, to the one it was reached from.
    """
    left = np.sort(prints)
    a, b = [], []
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            near = np.bitwise_count((left ^ reached[0]).view(np.uint64)) <= max_bits
            new = left[near]
            a.append(new)
            b.append(np.full(len(new), reached[0]))
            left = left[~near]
            reached = np.concatenate((reached[1:], new))
    return (np.concatenate(a), np.concatenate(b)) if a else (prints[:0], prints[:0])


def link_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at most ``max_bits`` bits apart.

    ``max_bits`` differing bits touch at most as many bytes, so a pair to keep
    shares at least ``8 - max_bits`` of its 8 positional bytes. The inverted
    index posts each distinct fingerprint under every choice of that many
    positions, so pairs that reach the guaranteed count, and only they, meet
    in a posting list; there the bit distance is verified. The free bytes
    bound a list's length (65,536 fingerprints for 2 bits), however many
    documents there are, and a list yields links that span its groups, never
    all pairs.
    """
    if not 1 <= max_bits <= 3:
        raise ValueError("max_bits must be 1, 2 or 3: more would leave posting lists without a useful bound")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = [], []
            for members in batch["members"]:
                if len(members) == 2:
                    if (int(members[0]) ^ int(members[1])).__and__((1 << 64) - 1).bit_count() <= max_bits:
                        a.append(members[:1])
                        b.append(members[1:])
                else:
                    some_a, some_b = spanning_links(members, max_bits)
                    a.append(some_a)
                    b.append(some_b)
            none = np.zeros(0, np.int64)
            yield pd.DataFrame({"a": np.concatenate([none, *a]), "b": np.concatenate([none, *b])})

    return (
        prints.select("fingerprint")
        .distinct()
        .repartition(shuffle_partitions(prints), F.xxhash64("fingerprint"))  # each row becomes many postings
        .select("fingerprint", F.explode(_postings(F.col("fingerprint"), BYTES - max_bits)).alias("posting"))
        .groupBy("posting")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
        .mapInPandas(verify, "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked, directly or through others.

    ``docs(doc_id, text)`` to one row per row: ``doc_id, fingerprint``
    (16 lowercase hex digits) and ``component_id``, the smallest id in the
    group. Documents with equal fingerprints are in one group, so exact copies
    cost one node. Rows with a null id get their group's smallest id (null if
    it has none), and repeated rows repeated results. Other columns are ignored.
    """
    return _grouped(docs.select("doc_id", "text"), shingle, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _grouped(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``docs`` with ``fingerprint``, ``component`` (a fingerprint that names the group) and ``component_id`` for ``text``."""
    prints = materialize(with_fingerprints(docs, shingle))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low"))
    groups = connected_components(link_fingerprints(nodes, max_bits))
    linked = nodes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = linked.groupBy("component").agg(F.min("low").alias("component_id"))
    return prints.join(linked.join(smallest, "component").drop("low"), "fingerprint")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of each group of ``near_duplicates``, the one with the smallest id, with all its columns.

    If an id repeats with quite different texts, these are in different groups
    and each stays; repeated rows of one id and text count as copies. Rows
    without an id cannot be told apart, so they all stay.
    """
    address = F.coalesce(F.unhex(F.md5(docs["text"].cast("binary"))), F.lit(b""))
    grouped = _grouped(docs.where("doc_id is not null").select("doc_id", "text", address.alias("address")), shingle, max_bits)
    first = grouped.groupBy("component").agg(F.min(F.struct("doc_id", "address")).alias("first")).select("first.*")
    first = first.groupBy("doc_id").agg(F.collect_set("address").alias("addresses"))
    chosen = (docs["doc_id"] == first["doc_id"]) & F.array_contains(first["addresses"], address)
    kept = docs.join(first, chosen, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(docs.where("doc_id is null"))
