"""Balanced shards of whole groups, and benchmark passages with substitutions."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np

from vitalspark.llm import decontamination, queries
from vitalspark.llm.decontamination import benchmark_passages, without_benchmark
from vitalspark.llm.sharding import difference, shard_documents


def test_differencing_joins_every_part_once():
    sums = np.array([[8, 0], [7, 0], [6, 0], [5, 0], [4, 0]])
    places, total = difference(sums)
    assert sorted(total) == [14, 16]
    bins = [sum(int(s[0]) for s, p in zip(sums, places, strict=True) if p[0] == b) for b in (0, 1)]
    assert bins == total.tolist()


def test_documents_are_dealt_whole_and_evenly(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    rows = queries.byte_balanced_shards(spark, path).collect()
    assert len(rows) == len(texts)
    size, slots, shards = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        text = texts[r.doc_id]
        assert (r.size, r.text_crc32) == (len(text) + 8, zlib.crc32(text))
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        shards[text].add(r.shard)
    assert set(size) == set(range(24)) and max(size.values()) - min(size.values()) < 0.001 * sum(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())


def test_levels_of_shards_and_odd_rows(spark):
    rows = [(i % 90, "x" * (i % 37), i) for i in range(300)] + [(None, None, 0), (None, "", 0)] + [(500, "heavy" * 900, 0)] * 3
    docs = spark.createDataFrame(rows, "doc_id int, text string, shard int")
    for group in (2_000, 4):
        found = shard_documents(docs, shards=5, group=group).collect()
        assert len(found) == len(rows)
        assert len({r.shard for r in found if r.size > 4_000}) == 1
        assert len({r.shard for r in found if r.size == 8}) == 1
    assert shard_documents(docs.limit(0)).count() == 0


ITEM = "The quick brown fox jumps over the lazy dog while seven wizards quietly box up their old jugs"


def test_passages_are_found_despite_substitutions(spark):
    words = ITEM.split()
    changed = [*words[:3], "cat", *words[4:9], "wolf", *words[10:]]
    too_changed = ["no" if i % 4 == 0 else w for i, w in enumerate(words)]
    texts = {
        1: ITEM, 2: "before " * 50 + ITEM.upper() + "! after", 3: " ".join(changed), 4: " ".join(words[2:14]),
        5: " ".join(words[:9]), 6: " ".join(too_changed), 7: None, 8: "", 9: "a b c d e f", 10: "x. Six words, that must match! y",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, address string")
    items = [(1, ITEM), (2, ITEM.replace(" ", ", ")), (3, "six words that must match"), (4, "a b"), (5, None), (6, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.matched_tokens for r in benchmark_passages(docs, benchmark).collect()}
    twice = {(doc, item): n for doc, n in ((1, 18), (2, 18), (3, 16), (4, 12)) for item in (1, 2)}
    assert found == twice | {(10, 3): 5}
    kept = without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {5, 6, 7, 8, 9}
    assert benchmark_passages(docs, benchmark.limit(0)).count() == 0
    assert without_benchmark(docs.limit(0), benchmark).count() == 0


def all_windows(text: str, item: str) -> int:
    """Words of an item in passages of a text, by comparing every window with every other."""
    text, item, covered = text.lower().split(), item.lower().split(), set()
    length = min(12, len(item))
    allowed = 2 if length == 12 else int(length >= 8)
    for i in range(len(item) - length + 1):
        for j in range(len(text) - length + 1):
            same = {i + k for k in range(length) if item[i + k] == text[j + k]}
            if length >= 5 and len(same) >= length - allowed:
                covered |= same
    return len(covered)


def test_passages_equal_a_comparison_of_all_windows(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "RUN", 400)  # texts are cut and hashed in several runs
    r = random.Random(8)
    words = ["über", "b", "c", "dd", "e"] + [f"w{i}" for i in range(40)]
    items = [" ".join(r.choices(words, k=r.randint(3, 30))) for _ in range(60)]
    texts = []
    for _ in range(150):
        parts = r.choices(words, k=r.randint(0, 150))
        for item in r.sample(items, 2):
            copied = [w if r.random() > 0.12 else "other" for w in item.split()]
            at = r.randint(0, len(parts))
            parts[at:at] = copied
        texts.append(" ".join(parts))
    texts += texts[:3]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string").repartition(3)
    found = benchmark_passages(docs, spark.createDataFrame(list(enumerate(items)), "item_id int, text string")).collect()
    expected = {(i, k): n for i, t in enumerate(texts) for k, item in enumerate(items) if (n := all_windows(t, item))}
    assert len(found) == len(expected) and {(r.doc_id, r.item_id): r.matched_tokens for r in found} == expected


def test_only_documents_with_items_are_found(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    items = [r.text for r in spark.read.parquet(f"{path}/benchmark.parquet").collect()]
    holders = {
        r.doc_id
        for r in spark.read.parquet(f"{path}/documents.parquet").collect()
        if any(" ".join(i.split()) in " ".join((r.text or "").split()) for i in items)
    }
    found = {r.doc_id for r in queries.benchmark_leaks(spark, path).collect()}
    assert holders and holders <= found and len(found - holders) <= 0.05 * len(holders)
