"""Document scores against sequential context-tree weighting and plain word counts."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from vitalspark.llm import queries
from vitalspark.llm.context_tree import DEPTH, SPLIT_DEPTH, SharedNodes, Subtrees, grams
from vitalspark.llm.language_model import _regroup, pack, pack_keys, score_texts, split_pairs, unpack_keys

TRAINING = [b"the cat sat on the mat.", b"the cat and the hat", b"", "café the".encode(), b"the cat sat on the mat."]
ROWS = [*((t.decode(), True) for t in TRAINING), ("The CAT sat on zebras", False), (None, None), ("", False)]


class PlainTree:
    """The same mixture, one decision at a time: a node's counts are kept by context and bits seen so far."""

    def __init__(self, texts: list[bytes]):
        self.counts: dict[tuple[bytes, str], list[int]] = defaultdict(lambda: [0, 0])
        self.children: dict[tuple[bytes, str], set[bytes]] = defaultdict(set)
        for text in texts:
            padded = b"\xff" * DEPTH + text + b"\xff"
            for at in range(DEPTH, len(padded)):
                bits = f"{padded[at]:08b}"
                for depth in range(DEPTH + 1):
                    context = padded[at - depth : at]
                    for k in range(8):
                        self.counts[context, bits[:k]][int(bits[k])] += 1
                        if depth < DEPTH:
                            self.children[context, bits[:k]].add(padded[at - depth - 1 : at])

    def own(self, node) -> float:
        a, b = self.counts[node]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def weighted(self, context: bytes, bits: str) -> float:
        own = self.own((context, bits))
        if len(context) == DEPTH:
            return own
        below = sum(self.weighted(child, bits) for child in sorted(self.children[context, bits]))
        return float(np.logaddexp(own, below)) + math.log(0.5)

    def probability_of_one(self, context: bytes, bits: str, depth: int = 0) -> float:
        here = context[len(context) - depth :]
        a, b = self.counts[here, bits]
        one = (b + 0.5) / (a + b + 1)
        deeper = context[len(context) - depth - 1 :]
        if depth == DEPTH or deeper not in self.children.get((here, bits), ()):
            return one
        stop = math.exp(self.own((here, bits)) + math.log(0.5) - self.weighted(here, bits))
        return stop * one + (1 - stop) * self.probability_of_one(context, bits, depth + 1)

    def score(self, text: bytes) -> float:
        padded, total = b"\xff" * DEPTH + text + b"\xff", 0.0
        for at in range(DEPTH, len(padded)):
            bits = f"{padded[at]:08b}"
            for k in range(8):
                one = self.probability_of_one(padded[at - DEPTH : at], bits[:k])
                total += math.log10(one if bits[k] == "1" else 1 - one)
        return total


def test_scores_equal_a_plain_context_tree(spark):
    tree = PlainTree(TRAINING)
    docs = spark.createDataFrame([(i, t, x, 0.0) for i, (t, x) in enumerate(ROWS)], "doc_id long, text string, training boolean, score double")
    for block_bytes in (10_000, 20, 2):
        found = {r.doc_id: r for r in score_texts(docs, block_bytes).collect()}
        assert len(found) == len(ROWS)
        for i, (text, _) in enumerate(ROWS):
            assert found[i].score == pytest.approx(tree.score((text or "").encode().lower()), rel=1e-6)
    assert score_texts(docs.limit(0)).count() == 0
    untrained = score_texts(docs.where("doc_id = 5")).first()
    assert untrained.score == pytest.approx(8 * (len("The CAT sat on zebras".encode()) + 1) * math.log10(0.5))


NO_NODES = np.zeros((4, 0))


def _top_nodes(tree: Subtrees) -> np.ndarray:
    nodes, sums = tree.shared_nodes()
    return np.array([nodes, *sums])


def test_grams_dealt_by_their_last_three_context_bytes_score_the_same():
    codes, n = np.unique(grams(TRAINING)[0], return_counts=True)
    whole = Subtrees(codes, n)
    expected = whole.log_probabilities(codes, SharedNodes(_top_nodes(whole), NO_NODES))
    # Grams after "th" and "e " are split by the byte before, as if there were too many for one task.
    pairs = (codes >> np.uint64(8)) & np.uint64(0xFFFF)
    split = np.isin(pairs, [int.from_bytes(b"th", "big"), int.from_bytes(b"e ", "big")])
    third = (codes >> np.uint64(24)) & np.uint64(0xFF)
    parts = [split & (third == b) for b in np.unique(third[split])]
    assert len(parts) > 2
    rest = Subtrees(codes[~split], n[~split])
    trees = [Subtrees(codes[p], n[p], SPLIT_DEPTH) for p in parts]
    nodes = np.concatenate([_top_nodes(t) for t in trees], axis=1)
    numbers, place = np.unique(nodes[0], return_inverse=True)
    shared = SharedNodes(_top_nodes(rest), np.array([numbers, *(np.bincount(place, weights=v) for v in nodes[1:])]))
    assert rest.log_probabilities(codes[~split], shared) == pytest.approx(expected[~split])
    for part, tree in zip(parts, trees, strict=True):
        assert tree.log_probabilities(codes[part], shared) == pytest.approx(expected[part])


def test_a_dominant_pair_of_bytes_is_split(spark):
    # One pair precedes most grams, with many different bytes before it.
    text = "".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}ing{chr(97 + i % 7)}" for i in range(26 * 26))
    keys = np.unique(grams([text.encode()])[0])
    split = split_pairs(spark.createDataFrame([(pack_keys(keys),)], "keys binary"), 8)
    assert int.from_bytes(b"ng", "big") in split.tolist()
    rows = pa.record_batch({"keys": [pack_keys(keys)], "counts": [pack(np.ones(len(keys), np.int64))]})
    dealt = [(t, unpack_keys(k)) for b in _regroup(8, split)([rows]) for t, k in zip(b["tree"].to_pylist(), b["keys"].to_pylist(), strict=True)]
    assert np.array_equal(np.sort(np.concatenate([k for _, k in dealt])), keys)
    ending = {t for t, k in dealt if ((k >> np.uint64(8)) & np.uint64(0xFFFF) == int.from_bytes(b"in", "big")).any()}
    assert len(ending) > 2


def test_probabilities_of_all_next_bytes_add_up_to_one():
    codes, n = np.unique(grams(TRAINING)[0], return_counts=True)
    tree = Subtrees(codes, n)
    shared = SharedNodes(_top_nodes(tree), NO_NODES)
    contexts = [b"e cat", b"xxcat", b"\xff\xff\xff\xff\xff", b"zzzzz"]
    for context in contexts:
        every = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], dtype=np.uint64)
        assert np.exp(tree.log_probabilities(every, shared)).sum() == pytest.approx(1)


def test_word_columns_equal_plain_counts_and_held_out_texts_compress(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    docs = {i: text.encode().lower().split() for i, text in texts.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in docs}
    counts = Counter(w for i, words in docs.items() if not held_out[i] for w in [*words, None])
    total, distinct = sum(counts.values()), len(counts)
    rows = queries.document_scores(spark, path).collect()
    assert len(rows) == len(docs)
    for row in rows:
        c = [counts[w] for w in [*docs[row.doc_id], None]]
        assert (row.held_out, row.n_tokens, row.n_known) == (held_out[row.doc_id], len(c), sum(n > 0 for n in c))
        assert row.train_tokens == total
        assert row.base_score == pytest.approx(sum(math.log10((n + 1) / (total + distinct + 1)) for n in c))
    size = sum(len(texts[r.doc_id].encode()) for r in rows if r.held_out)
    assert -sum(r.score for r in rows if r.held_out) / math.log10(2) < 2.5 * size  # bits a byte of texts not learned from
