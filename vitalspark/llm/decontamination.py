"""Benchmark passages in training documents, found by joining spaced-seed hashes.

A passage is a window of words of which a few may differ. Masks choose which
words of a window are hashed, so that for every choice of differing words one
mask looks at none of them. Windows of benchmark items and of documents that
share such a hash are compared word by word.

Documents first pass a filter of fixed size that knows all hashes of the
benchmark. Only the stretches of words that it lets through are shuffled, and
equal stretches of many documents are compared once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations
from string import punctuation, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.session import materialize

# Words in a window; shorter items are windows of their own. An item of fewer words than SHORTEST is no passage:
# so few words stand in many harmless texts.
WINDOW = 12
SHORTEST = 5
ONE_MISMATCH_FROM = 8
# Bits of the filter: 16 MB, whatever the size of the benchmark.
FILTER_BITS = 27
# Bytes of text that are hashed at once. Longer texts are cut, with one window of overlap.
RUN = 1_000_000
WORD_FACTOR = 0x9E3779B97F4A7C15
SEPARATORS = bytes.maketrans((punctuation + whitespace).encode(), b" " * len(punctuation + whitespace))


def mismatches(length: int) -> int:
    """How many words of a window may differ."""
    return 2 if length == WINDOW else int(length >= ONE_MISMATCH_FROM)


def masks(length: int) -> list[tuple[range, ...]]:
    """The parts of a window that each mask looks at.

    The window has two parts more than words may differ (one part, if none
    may). Differing words touch at most as many parts, so two parts (or one) stay untouched.
    """
    allowed = mismatches(length)
    parts = {0: 1, 1: 2, 2: 4}[allowed]
    cuts = [length * p // parts for p in range(parts + 1)]
    blocks = [range(a, b) for a, b in zip(cuts, cuts[1:], strict=False)]
    return list(combinations(blocks, parts - allowed))


def normalized(text: str | None) -> bytes:
    """Lower-cased text with blanks for ASCII punctuation and white space."""
    return (text or "").lower().encode("utf-8", "replace").translate(SEPARATORS)


def segments(data: bytes) -> Iterator[bytes]:
    """A normalized text, cut between words if it is long; each piece repeats the last words of the one before."""
    if len(data) > RUN:
        data = b" ".join(data.split())
    start, end = 0, RUN
    while end < len(data) and (end := data.find(b" ", end)) >= 0:
        back = end
        for _ in range(WINDOW - 1):
            back = data.rfind(b" ", start, back) if back > 0 else back
        if back > start:
            yield data[start:end]
            start = back + 1
        end += RUN
    yield data[start:]


def words_of(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word, without a loop over words.

    The hash is a polynomial in the bytes; differences of running sums give it for every word at once.
    """
    letters = np.frombuffer(data, dtype=np.uint8)
    blank = np.concatenate([[True], letters == 32, [True]])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = (
        np.multiply.accumulate(np.full(len(letters) + 1, factor, dtype=np.uint64))
        for factor in (WORD_FACTOR, pow(WORD_FACTOR, -1, 1 << 64))
    )
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((letters + np.uint64(1)) * powers[:-1], dtype=np.uint64)])
    return starts, ends, (sums[ends] - sums[starts]) * inverses[starts]


def seeds(words: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Per mask, the hash of the words it looks at, for every window of ``length`` words."""
    n = len(words) - length + 1
    looked_at = masks(length)
    totals = {}
    for part in {part for mask in looked_at for part in mask}:
        totals[part] = np.zeros(n, dtype=np.uint64)
        for k in part:
            totals[part] += words[k : k + n] * np.uint64(pow(WORD_FACTOR, 2 * k + 3, 1 << 64))
    for number, mask in enumerate(looked_at):
        mixed = sum((totals[part] for part in mask), np.uint64(100 * length + number)) * np.uint64(0xD6E8FEB86659FD93)
        yield (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def window_rows(keys: list, texts: list[bytes], lengths: list[list[int]], known: np.ndarray | None) -> pa.RecordBatch:
    """``key, start, seed, words`` for every window and mask of normalized texts, or for those that ``known`` lets through."""
    found: tuple[list, list, list, list] = ([], [], [], [])
    for key, text, wanted in zip(keys, texts, lengths, strict=True):
        starts, ends, words = words_of(text)
        for length in wanted:
            if length <= len(words):
                for hashes in seeds(words, length):
                    at = np.flatnonzero(passes(known, hashes)) if known is not None else np.arange(len(hashes))
                    found[0].extend([key] * len(at))
                    found[1].extend(at.tolist())
                    found[2].append(hashes[at].view(np.int64))
                    found[3].extend(b" ".join(text[starts[i] : ends[i + length - 1]].split()) for i in at)
    hashes = np.concatenate([np.zeros(0, np.int64), *found[2]])
    columns = [pa.array(found[0], pa.binary()), pa.array(found[1], pa.int32()), pa.array(hashes), pa.array(found[3], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["key", "start", "seed", "words"])


WINDOW_SCHEMA = "key binary, start int, seed long, words binary"


def passes(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the filter knows; it may know some more than it was given."""
    slots = hashes >> np.uint64(64 - FILTER_BITS)
    return (known[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


def seed_filter(windows: DataFrame) -> np.ndarray:
    """The filter of all seeds, as 64-bit words."""
    slot = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    words = windows.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    table = words.toArrow()
    known = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
    known[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return known


def suspicious(texts: list[str | None], lengths: list[int], known: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """``(row, words)`` for every stretch of a text that consists of windows which the filter lets through."""
    pieces = [(row, piece) for row, text in enumerate(texts) if text for piece in segments(normalized(text))]
    at = 0
    while at < len(pieces):
        until, size = at, 0
        while until < len(pieces) and (until == at or size + len(pieces[until][1]) <= RUN):
            size += len(pieces[until][1]) + 1
            until += 1
        data = b" ".join(piece for _, piece in pieces[at:until])
        limits = np.cumsum([len(piece) + 1 for _, piece in pieces[at:until]])
        starts, ends, words = words_of(data)
        owner = np.searchsorted(limits, starts, "right")
        # +1 where a window opens and -1 after it closes; what lies in one adds up to more than 0.
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        for length in lengths:
            if length <= len(words):
                whole = owner[: len(words) - length + 1] == owner[length - 1 :]
                hit = np.zeros(len(whole), dtype=bool)
                for hashes in seeds(words, length):
                    hit |= passes(known, hashes)
                first = np.flatnonzero(hit & whole)
                np.add.at(edges, first, 1)
                np.add.at(edges, first + length, -1)
        inside = np.cumsum(edges[:-1]) > 0
        # A stretch also ends where the next text begins.
        fresh = inside & np.concatenate([[True], ~inside[:-1] | (owner[1:] != owner[:-1])])[: len(inside)]
        last = inside & np.concatenate([~inside[1:] | (owner[1:] != owner[:-1]), [True]])[: len(inside)]
        for a, b in zip(np.flatnonzero(fresh).tolist(), np.flatnonzero(last).tolist(), strict=True):
            yield pieces[at + owner[a]][0], b" ".join(data[starts[a] : ends[b]].split())
        at = until


def _address(text: Column) -> Column:
    """Content address of a text."""
    return F.unhex(F.md5(text.cast("binary")))


def text_passages(texts: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages in ``texts(text)``: ``address`` of the text, ``item_id``, ``matched_tokens`` and ``item_tokens``."""

    def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [b" ".join(normalized(t).split()) for t in batch.column("text").to_pylist()]
            columns = [pa.array([hashlib.md5(w).digest() for w in words], pa.binary()), pa.array(words, pa.binary())]
            columns.append(pa.array([w.count(b" ") + bool(w) for w in words], pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), *columns], ["item_id", "item", "words", "item_tokens"])

    schema = "item_id long, item binary, words binary, item_tokens long"
    wanted = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    items = materialize(wanted.mapInArrow(normalize, schema).where(F.col("item_tokens") >= SHORTEST).distinct())
    # At most one length per number of words up to a whole window.
    window = F.least("item_tokens", F.lit(WINDOW))
    lengths = sorted(r.length for r in items.select(window.alias("length")).distinct().collect())

    def item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, sizes = batch.column("words").to_pylist(), batch.column("item_tokens").to_pylist()
            yield window_rows(batch.column("item").to_pylist(), words, [[min(n, WINDOW)] for n in sizes], None)

    windows = materialize(items.dropDuplicates(["item"]).mapInArrow(item_windows, WINDOW_SCHEMA))
    known = seed_filter(windows)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(suspicious(batch.column("text").to_pylist(), lengths, known))
            addresses = batch.column("address").take(pa.array([row for row, _ in found], pa.int64()))
            yield pa.RecordBatch.from_arrays([addresses, pa.array([w for _, w in found], pa.binary())], ["address", "words"])

    def stretch_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("words").to_pylist()
            yield window_rows([hashlib.md5(w).digest() for w in words], words, [lengths] * len(words), known)

    stretch = F.unhex(F.md5("words")).alias("stretch")
    found = materialize(texts.select(_address(F.col("text")).alias("address"), "text").mapInArrow(stretches, "address binary, words binary").distinct())
    ours = found.select("words").distinct().mapInArrow(stretch_windows, WINDOW_SCHEMA)
    hits = ours.select(F.col("key").alias("stretch"), "seed", F.col("words").alias("own")).join(windows, "seed")
    one, other = (F.split(F.col(c).cast("string"), " ") for c in ("own", "words"))
    same = F.zip_with(one, other, lambda a, b: a == b)
    places = F.filter(F.transform(same, lambda s, i: F.when(s, F.col("start") + i)), lambda place: place.isNotNull())
    allowed = F.when(F.size(one) >= WINDOW, 2).when(F.size(one) >= ONE_MISMATCH_FROM, 1).otherwise(0)
    hits = hits.where((F.size(one) == F.size(other)) & (F.size(places) >= F.size(one) - allowed))
    union = lambda column: F.array_distinct(F.flatten(F.collect_set(column)))
    verified = hits.groupBy("stretch", F.col("key").alias("item")).agg(union(places).alias("places"))
    per_text = found.select("address", stretch).join(verified, "stretch").groupBy("address", "item")
    matched = per_text.agg(F.size(union("places")).cast("long").alias("matched_tokens"))
    return matched.join(items.select("item_id", "item", "item_tokens"), "item").drop("item")


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item, one row per document row and item.

    A passage is a run of 12 words of which at most 2 differ from the item's
    (substitutions). An item of 5 to 11 words must occur whole, with one
    differing word from 8 words on; a shorter one is no passage. Case and ASCII
    punctuation don't count. Returns ``doc_id, item_id, matched_tokens,
    item_tokens``, where ``matched_tokens`` are the item's words found in passages.

    ``docs(doc_id, text)``, ``benchmark(item_id, text)``. Each item is reported
    under every id it has, repeated document rows and null ids each get their
    rows, and null and empty texts match nothing. Other columns are ignored.
    """
    found = text_passages(docs, benchmark)
    rows = docs.where("text is not null").select("doc_id", _address(F.col("text")).alias("address"))
    return rows.join(found, "address").select("doc_id", "item_id", "matched_tokens", "item_tokens")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` holds no passage of a benchmark item, with all their columns."""
    found = text_passages(docs, benchmark).select("address").distinct()
    return docs.join(found, _address(docs["text"]) == found["address"], "left_anti")
