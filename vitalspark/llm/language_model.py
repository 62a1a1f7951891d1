"""Score texts by a context-tree model and a word model learned from a whole corpus.

Documents are dealt into blocks. Each block asks once for the distinct words
and grams in it; counts are summed over all blocks, and each block gets back
only what it asked for. So nothing that grows with the corpus is broadcast,
and no task holds more than a block or a share of the distinct keys.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.batches import text_runs
from vitalspark.llm.context_tree import SHARED_DEPTH, SPLIT_DEPTH, SharedNodes, Subtrees, grams
from vitalspark.session import materialize

BLOCK_BYTES = 24_000_000
# A pair of context bytes with over this share of all distinct grams is split, so at most 1,000 pairs are.
SPLIT_SHARE = 1 / 1_000
WORD, GRAM = 0, 1


def pack(values: np.ndarray) -> bytes:
    """Compress an array of 8-byte numbers, their bytes grouped by significance."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + (pa.compress(planes, "zstd", asbytes=True) if planes else b"")


def unpack(blob: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(blob[:8], "little")
    planes = pa.decompress(blob[8:], size, "zstd", asbytes=True) if size else b""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(kind).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(blob: bytes) -> np.ndarray:
    return np.cumsum(unpack(blob, np.uint64), dtype=np.uint64)


def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their summed counts."""
    every, n = np.concatenate([np.zeros(0, np.uint64), *keys]), np.concatenate([np.zeros(0, np.int64), *counts])
    if not len(every):
        return every, n
    order = np.argsort(every, kind="stable")
    starts = np.flatnonzero(np.diff(every[order], prepend=every[order][0] + np.uint64(1)))
    return every[order][starts], np.add.reduceat(n[order], starts)


def word_key(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) >> 8


def by_share(keys: np.ndarray, shares: int) -> Iterator[tuple[int, np.ndarray]]:
    """Deal keys evenly: the places of each share's keys, in order."""
    share = ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20)) % np.uint64(shares)
    order = np.argsort(share, kind="stable")
    ends = np.cumsum(np.bincount(share.astype(np.int64), minlength=shares))
    return ((i, places) for i, places in enumerate(np.split(order, ends[:-1])) if len(places))


def _lower(texts: list[str | None]) -> list[bytes]:
    return [(t or "").encode("utf-8", "replace").lower() for t in texts]


def _asked(shares: int) -> Callable[[pa.Table], pa.Table]:
    """Per block, its distinct words and grams with their counts in training texts, by share."""

    def ask(block: pa.Table) -> pa.Table:
        texts, training = block.column("text").to_pylist(), block.column("training").to_pylist()
        words: Counter[bytes] = Counter()
        keys, counts = [], []
        for start, end in text_runs(texts):
            for learn in (True, False):
                raw = _lower([t for t, x in zip(texts[start:end], training[start:end], strict=True) if x == learn])
                found = b"\n".join(raw).split()
                words.update(found if learn else dict.fromkeys(found, 0))
                codes, n = np.unique(grams(raw)[0], return_counts=True)
                keys.append(codes)
                counts.append(n if learn else np.zeros(len(codes), np.int64))
        hashed = np.fromiter(map(word_key, words), np.uint64, len(words))
        rows = []
        for kind, (k, n) in (
            (WORD, merged([hashed], [np.fromiter(words.values(), np.int64, len(words))])),
            (GRAM, merged(keys, counts)),
        ):
            rows += [(kind, share, pack_keys(k[at]), pack(n[at])) for share, at in by_share(k, shares)]
        kind, share, packed, n = zip(*rows, strict=True) if rows else [()] * 4
        return pa.table(
            {
                "block": pa.array([block.column("block")[0].as_py()] * len(rows), pa.int64()),
                "kind": pa.array(kind, pa.int32()),
                "share": pa.array(share, pa.int64()),
                "keys": pa.array(packed, pa.binary()),
                "counts": pa.array(n, pa.binary()),
            }
        )

    return ask


def _sum_counts(part: pa.Table) -> pa.Table:
    keys, counts = merged(
        [unpack_keys(k) for k in part.column("keys").to_pylist()],
        [unpack(c, np.int64) for c in part.column("counts").to_pylist()],
    )
    row = {"kind": part.column("kind")[0].as_py(), "share": part.column("share")[0].as_py()}
    row |= {"keys": pack_keys(keys), "counts": pack(counts)}
    row |= {"total": int(counts.sum()), "known": int((counts > 0).sum())}
    packed = {"keys": pa.binary(), "counts": pa.binary(), "total": pa.int64(), "known": pa.int64()}
    return pa.Table.from_pylist([row], _schema(kind=pa.int32(), share=pa.int64(), **packed))


def _schema(**fields: pa.DataType) -> pa.Schema:
    return pa.schema(list(fields.items()))


def _pair_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct grams per last two context bytes."""
    sizes = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for packed in batch.column("keys").to_pylist():
            pairs = (unpack_keys(packed) >> np.uint64(8)) & np.uint64(0xFFFF)
            sizes += np.bincount(pairs.astype(np.int64), minlength=1 << 16)
    found = np.flatnonzero(sizes)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(sizes[found])], ["pair", "n"])


def split_pairs(known_grams: DataFrame, shares: int) -> np.ndarray:
    """Pairs of context bytes whose grams would fill more than a share, and more than ``SPLIT_SHARE`` of all."""
    # At most 65,536 rows.
    rows = known_grams.select("keys").mapInArrow(_pair_sizes, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect()
    pairs, sizes = np.array([tuple(r) for r in rows], np.int64).reshape(-1, 2).T
    return pairs[sizes > sizes.sum() * max(SPLIT_SHARE, 1 / shares)].astype(np.uint64)


def _regroup(shares: int, split: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Deal grams anew, so that those with the same last two context bytes meet, or last three if the pair is split.

    Trees of split pairs are numbered from ``shares`` on.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, n in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                keys, counts = unpack_keys(packed), unpack(n, np.int64)
                context = keys >> np.uint64(8)
                is_split = np.isin(context & np.uint64(0xFFFF), split)
                rows = []
                for chosen, bits, first in ((~is_split, 0xFFFF, 0), (is_split, 0xFFFFFF, shares)):
                    k, c = keys[chosen], counts[chosen]
                    for tree, at in by_share(context[chosen] & np.uint64(bits), shares):
                        rows.append((first + tree, pack_keys(k[at]), pack(c[at])))
                trees, tree_keys, tree_counts = zip(*rows, strict=True)
                columns = [pa.array(trees, pa.int64()), pa.array(tree_keys, pa.binary()), pa.array(tree_counts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["tree", "keys", "counts"])

    return each


def _subtrees(tree: pa.Table, shares: int) -> tuple[np.ndarray, Subtrees]:
    """The distinct grams of a tree, and its nodes below the shared ones."""
    keys, counts = merged(
        [unpack_keys(k) for k in tree.column("keys").to_pylist()],
        [unpack(c, np.int64) for c in tree.column("counts").to_pylist()],
    )
    return keys, Subtrees(keys, counts, SHARED_DEPTH if tree.column("tree")[0].as_py() < shares else SPLIT_DEPTH)


def _shared_sums(shares: int) -> Callable[[pa.Table], pa.Table]:
    def sums_of(tree: pa.Table) -> pa.Table:
        _, subtrees = _subtrees(tree, shares)
        nodes, sums = subtrees.shared_nodes()
        depth = pa.array(np.full(len(nodes), subtrees.above), pa.int32())
        return pa.table({"depth": depth, "node": pa.array(nodes), "zeros": sums[0], "ones": sums[1], "children": sums[2]})

    return sums_of


def _evaluate(shared: SharedNodes, shares: int) -> Callable[[pa.Table], pa.Table]:
    def evaluate(tree: pa.Table) -> pa.Table:
        keys, subtrees = _subtrees(tree, shares)
        values = subtrees.log_probabilities(keys, shared) / np.log(10)
        rows = [
            {"kind": GRAM, "share": share, "keys": pack_keys(keys[at]), "values": pack(values[at])}
            for share, at in by_share(keys, shares)
        ]
        packed = {"keys": pa.binary(), "values": pa.binary()}
        return pa.Table.from_pylist(rows, _schema(kind=pa.int32(), share=pa.int64(), **packed))

    return evaluate


def _answer(asked: pa.Table, known: pa.Table) -> pa.Table:
    """Look up what each block asked of this share."""
    keys = np.concatenate([np.zeros(0, np.uint64), *(unpack_keys(k) for k in known.column("keys").to_pylist())])
    values = np.concatenate([np.zeros(0), *(unpack(v, np.float64) for v in known.column("values").to_pylist())])
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    found = [pack(values[np.searchsorted(keys, unpack_keys(k))]) for k in asked.column("keys").to_pylist()]
    return asked.select(["block", "kind", "keys"]).append_column("values", pa.array(found, pa.binary()))


def _lookup(answers: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    rows = [r for r in answers.to_pylist() if r["kind"] == kind]
    keys = np.concatenate([np.zeros(0, np.uint64), *(unpack_keys(r["keys"]) for r in rows)])
    values = np.concatenate([np.zeros(0), *(unpack(r["values"], np.float64) for r in rows)])
    order = np.argsort(keys, kind="stable")
    return keys[order], values[order]


def _score(total: int, distinct: int, ends: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        word_keys, word_counts = _lookup(answers, WORD)
        gram_keys, gram_values = _lookup(answers, GRAM)
        counts_of: dict[bytes, float] = {}
        texts = block.column("text").to_pylist()
        tokens, known, base, score_ = [], [], [], []
        for start, end in text_runs(texts):
            raw = _lower(texts[start:end])
            words = [t.split() for t in raw]
            new = [w for w in {w for text in words for w in text} if w not in counts_of]
            hashed = np.fromiter(map(word_key, new), np.uint64, len(new))
            counts_of.update(zip(new, word_counts[np.searchsorted(word_keys, hashed)].tolist(), strict=True))
            n = np.fromiter(map(len, words), np.int64, len(words)) + 1
            each = (c for text in words for c in (*map(counts_of.__getitem__, text), ends))
            c = np.fromiter(each, np.float64, n.sum())
            starts = np.cumsum(n) - n
            tokens.append(n)
            known.append(np.add.reduceat((c > 0).astype(np.int64), starts))
            base.append(np.add.reduceat(np.log10((c + 1) / (total + distinct + 1)), starts))
            codes, lengths = grams(raw)
            order = np.argsort(codes)
            values = np.empty(len(codes))
            values[order] = gram_values[np.searchsorted(gram_keys, codes[order])]
            score_.append(np.add.reduceat(values, np.cumsum(lengths) - lengths))
        return pa.table(
            {
                "doc_id": block.column("doc_id"),
                "training": block.column("training"),
                "n_tokens": np.concatenate(tokens),
                "n_known": np.concatenate(known),
                "train_tokens": np.full(len(texts), total),
                "base_score": np.concatenate(base),
                "score": np.concatenate(score_),
            }
        )

    return score


def score_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Log10 probabilities of ``docs(doc_id, text, training)``, learned from the rows marked as training.

    A-Z count as lower case. ``score`` is the context-tree model's probability
    of the text's bytes and its end; ``base_score`` that of its words and its
    end under add-one word counts. Also returns ``training, n_tokens, n_known``
    (tokens met in training) and ``train_tokens``, one row per row. Null texts
    count as empty, a null mark as false; repeated rows count repeatedly.
    Without training rows every decision has even odds. Other columns are ignored.
    """
    rows = docs.select("doc_id", "text", F.coalesce("training", F.lit(False)).alias("training"))
    size, ends = rows.agg(
        F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if(F.col("training"))
    ).first()
    shares = 1 + size // block_bytes
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(shares)))
    packed = "keys binary, counts binary"
    asked = materialize(
        dealt.groupBy("block").applyInArrow(_asked(shares), f"block long, kind int, share long, {packed}")
    )
    summed = f"kind int, share long, {packed}, total long, known long"
    counted = materialize(asked.groupBy("kind", "share").applyInArrow(_sum_counts, summed))
    words = counted.where(F.col("kind") == WORD)
    total, distinct = words.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("known"), F.lit(0))).first()
    known_grams = counted.where(F.col("kind") == GRAM)
    split = split_pairs(known_grams, shares)
    trees = known_grams.mapInArrow(_regroup(shares, split), f"tree long, {packed}").groupBy("tree")
    sums = (
        trees.applyInArrow(_shared_sums(shares), "depth int, node long, zeros double, ones double, children double")
        .groupBy("depth", "node")
        .agg(F.sum("zeros"), F.sum("ones"), F.sum("children"))
        .collect()
    )
    nodes = np.array([tuple(r) for r in sums], dtype=np.float64).reshape(-1, 5).T
    shared = SharedNodes(*(nodes[1:, nodes[0] == depth] for depth in (SHARED_DEPTH, SPLIT_DEPTH)))

    def as_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [pack(unpack(c, np.int64).astype(np.float64)) for c in batch.column("counts").to_pylist()]
            kept = batch.select(["kind", "share", "keys"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(values, pa.binary())], [*kept.schema.names, "values"])

    answer = "kind int, share long, keys binary, values binary"
    known = words.mapInArrow(as_values, answer).unionByName(trees.applyInArrow(_evaluate(shared, shares), answer))
    answers = (
        asked.select("block", "kind", "share", "keys")
        .groupBy("kind", "share")
        .cogroup(known.groupBy("kind", "share"))
        .applyInArrow(_answer, "block long, kind int, keys binary, values binary")
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        dealt.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(
            _score(total + ends, distinct + int(ends > 0), ends),
            f"doc_id {kind}, training boolean, n_tokens long, n_known long, train_tokens long, "
            "base_score double, score double",
        )
    )
