"""SimHash groups against all pairs of fingerprints, and connected components."""

from __future__ import annotations

import os
import random

import pytest
import xxhash

from vitalspark.llm.components import connected_components
from vitalspark.llm.simhash import fingerprint, near_duplicates, without_near_duplicates


def plain_fingerprint(text: str, shingle: int = 3) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(nodes: dict, linked) -> dict:
    group = {n: n for n in nodes}

    def top(n):
        while group[n] != n:
            n = group[n]
        return n

    every = sorted(nodes)
    for i, a in enumerate(every):
        for b in every[:i]:
            if linked(nodes[a], nodes[b]):
                x, y = top(a), top(b)
                group[max(x, y)] = min(x, y)
    return {n: top(n) for n in nodes}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_document_groups_equal_all_pairs(spark, data_root, folder):
    docs = spark.read.parquet(os.path.join(data_root, folder, "documents.parquet"))
    prints = {r.doc_id: plain_fingerprint(r.text or "") for r in docs.collect()}
    expected = plain_groups(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    rows = near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{p:016x}", expected[i]) for i, p in prints.items()
    }


def test_one_document_of_each_group_stays(spark):
    text = "one two three four five six seven"
    rows = [(3, text, "a"), (1, text.upper(), "b"), (1, text, "b"), (2, "", None), (5, None, "c"), (None, text, "d"), (7, "other words", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 2, 7]
    assert near_duplicates(docs.limit(0)).count() == 0
    assert fingerprint(None) == fingerprint(" \t\n") == 0


def test_one_id_with_different_texts_keeps_both(spark):
    one, other = "one two three four five six seven", "quite another text that nobody has copied here"
    rows = [(1, one, 0), (1, other, 1), (1, other, 2), (2, one.upper(), 3), (3, other, 4), (4, None, 5), (4, "", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, address int")
    kept = sorted((r.doc_id, r.text or "") for r in without_near_duplicates(docs).collect())
    assert kept == [(1, one), (1, other), (4, "")]
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(7, 7)]
    links += [(rng.randrange(1_000, 1_200), rng.randrange(1_000, 1_200)) for _ in range(110)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    wanted = {tuple(sorted(link)) for link in links}
    nodes = {n: n for link in links for n in link if link[0] != link[1]}
    assert found == plain_groups(nodes, lambda a, b: (min(a, b), max(a, b)) in wanted)
