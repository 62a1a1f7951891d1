"""SentencePiece encoding and decoding with a given BPE vocabulary, giant documents in parallel chunks.

A sequence of pieces is a text's BPE encoding exactly if every two neighbours
are: if merging their joined text gives back the two. So encoding is a search
for the path through the lattice of pieces whose neighbour weights, 0 or minus
infinity, add up to 0. That max-plus form is associative, and a chunk can be
worked off for every state its border may be in before its neighbours are known.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.batches import text_runs
from vitalspark.session import materialize

# Texts longer than this many characters are split into chunks of about this length.
CHUNK = 50_000
# Units up to this length are merged directly and remembered; longer ones are searched.
SHORT = 64
REMEMBER = 200_000
# No piece holds a line break, or a space after something else, so these units never share a piece.
UNIT = re.compile(r"\n|\x20*[^\x20\n]+|\x20+")
NEVER = float("inf")
State = tuple[int, str]  # characters that the last piece reaches past a border, and that piece
CLEAN: State = (0, "")
NO_IDS = np.zeros(0, dtype=np.int32)


class Units(dict[str, bytes]):
    """Ids of units as 32-bit numbers, worked out when first asked for; long units are not kept."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, unit: str) -> bytes:
        ids = self.encode(unit)
        if len(unit) <= SHORT:
            self[unit] = ids
        return ids


class Vocabulary:
    """Pieces of a SentencePiece BPE model, written with plain spaces, with byte fallback."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        self.model = model
        self.pieces: dict[str, tuple[int, float]] = {}
        self.byte_ids = [0] * 256
        for i in range(model.get_piece_size()):
            if model.is_byte(i):
                self.byte_ids[int(model.id_to_piece(i)[3:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.pieces[model.id_to_piece(i).replace("▁", " ")] = (i, model.get_score(i))
        self.order = {piece: -score for piece, (_, score) in self.pieces.items()}
        self.longest = max(map(len, self.pieces))
        if any("\n" in p or " " in p.lstrip(" ") for p in self.pieces):
            raise ValueError("pieces that span words are not supported")
        self.units = Units(self._unit)
        self.pairs: dict[tuple[str, str], bool] = {}

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a ``.model`` file."""
        return cls(sentencepiece.SentencePieceProcessor(model_file=path))

    def __reduce__(self):
        return Vocabulary, (self.model,)

    def merge(self, text: str) -> list[str]:
        """Join the neighbours that make the best-scored piece, leftmost first, until none do."""
        parts = list(text)
        order = self.order
        ranks = [order.get(a + b, NEVER) for a, b in zip(parts, parts[1:], strict=False)]
        while ranks and (best := min(ranks)) != NEVER:
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at < len(ranks):
                ranks[at] = order.get(parts[at] + parts[at + 1], NEVER)
            if at:
                ranks[at - 1] = order.get(parts[at - 1] + parts[at], NEVER)
        return parts

    def neighbours(self, a: str, b: str) -> bool:
        """Whether piece ``b`` may follow piece ``a``; anything may follow a clean border."""
        found = self.pairs.get((a, b))
        if found is None:
            if len(self.pairs) >= REMEMBER:
                self.pairs.clear()
            found = self.pairs[a, b] = self.merge(a + b) == ([a, b] if a else [b])
        return found

    def search(self, text: str, start: int, before: str, like: list[str | None] | None = None) -> list[str | None]:
        """Per position, the piece that ends there on the only path from ``start`` after the piece ``before``.

        If the path falls in with the one of an earlier search, ``like``, for
        the length of a piece, they are the same from there on.
        """
        last: list[str | None] = [None] * (len(text) + 1)
        last[start] = before
        same = 0
        for end in range(start + 1, len(text) + 1):
            for begin in range(max(start, end - self.longest), end):
                previous = last[begin]
                if previous is not None and (end - begin == 1 or text[begin:end] in self.pieces):
                    if self.neighbours(previous, text[begin:end]):
                        last[end] = text[begin:end]
                        break
            if like:
                same = same + 1 if last[end] == like[end] else 0
                if same > 2 * self.longest:
                    last[end:] = like[end:]
                    break
        return last

    def trace(self, last: list[str | None], start: int, end: int) -> list[str]:
        """The pieces between two positions of a search."""
        parts = []
        while end > start:
            parts.append(last[end])
            end -= len(last[end])
        return parts[::-1]

    def ids(self, parts: list[str]) -> np.ndarray:
        """Numbers of pieces; a character outside the vocabulary becomes its UTF-8 bytes."""
        out: list[int] = []
        for part in parts:
            if part in self.pieces:
                out.append(self.pieces[part][0])
            else:
                out.extend(self.byte_ids[b] for b in part.encode("utf-8", "replace"))
        return np.array(out, dtype=np.int32)

    def _unit(self, unit: str) -> bytes:
        short = len(unit) <= SHORT
        return self.ids(self.merge(unit) if short else self.trace(self.search(unit, 0, ""), 0, len(unit))).tobytes()

    def encode(self, *texts: str) -> list[np.ndarray]:
        """Encode texts that start and end at clean borders.

        The library works out the texts' new words in one call. It puts a space
        before what it encodes and reads U+2581 as a space, so it is given the
        units that start with a space, without it, and none with that character.
        """
        found = [UNIT.findall(text) for text in texts]
        if len(self.units) >= REMEMBER:
            self.units.clear()
        new = {unit for units in found for unit in units}.difference(self.units)
        words = [u for u in new if u[0] == " " and 1 < len(u) <= SHORT and "▁" not in u]
        for word, ids in zip(words, self.model.encode([w[1:] for w in words], num_threads=1), strict=True):
            self.units[word] = array("i", ids).tobytes()
        return [np.frombuffer(b"".join(map(self.units.__getitem__, units)), dtype=np.int32) for units in found]


def split_text(text: str, size: int, context: int) -> Iterator[tuple[str, int, int]]:
    """Chunks of about ``size`` characters: the text with its context, and where the chunk begins and ends in it.

    A chunk ends before a line break or a space after another character if its
    second half has one; such a border is clean and needs no context.
    """
    start, clean = 0, True
    while start < len(text):
        end = min(len(text), start + size)
        next_clean = end == len(text)
        if not next_clean:
            for at in range(end, start + size // 2, -1):
                if text[at] == "\n" or (text[at] == " " and text[at - 1] != " "):
                    end, next_clean = at, True
                    break
        low = start if clean else max(0, start - context)
        high = end if next_clean else min(len(text), end + context)
        yield text[low:high], start - low, end - low
        start, clean = end, next_clean


def border_states(vocabulary: Vocabulary, text: str, border: int) -> list[State]:
    """Every piece that may end at a border or reach past it."""
    if border in (0, len(text)):
        return [CLEAN]
    found = []
    for end in range(border, min(len(text), border + vocabulary.longest - 1) + 1):
        for begin in range(max(0, end - vocabulary.longest), border):
            if end - begin == 1 or text[begin:end] in vocabulary.pieces:
                found.append((end - border, text[begin:end]))
    return found


def ends_at(vocabulary: Vocabulary, last: list[str | None], border: int) -> list[State]:
    """The states in which a search crosses a border."""
    if border == len(last) - 1:
        return [CLEAN] if last[border] is not None else []
    ends = range(border, min(len(last), border + vocabulary.longest))
    return [(end - border, last[end]) for end in ends if last[end] is not None and len(last[end]) > end - border]


def transfer(vocabulary: Vocabulary, text: str, begin: int, end: int) -> dict[State, list[State]]:
    """The finite entries of a chunk's transfer matrix: the states it can end in, by the state it starts in."""
    if begin == 0 and end == len(text):
        return {CLEAN: [CLEAN]}
    like, found = None, {}
    for state in border_states(vocabulary, text, begin):
        last = vocabulary.search(text, begin + state[0], state[1], like)
        like = like or last
        found[state] = ends_at(vocabulary, last, end)
    return {state: ends for state, ends in found.items() if ends}


def combine(first: dict[State, list[State]], second: dict[State, list[State]]) -> dict[State, list[State]]:
    """Max-plus product of two transfer matrices; associative."""
    joined = {a: sorted({c for b in ends for c in second.get(b, ())}) for a, ends in first.items()}
    return {a: ends for a, ends in joined.items() if ends}


def choose_states(matrices: list[dict[State, list[State]]]) -> list[State]:
    """The border states of the one path through all chunks, the clean ones at both ends included."""
    behind = [{CLEAN: [CLEAN]}]
    for matrix in reversed(matrices):
        behind.append(combine(matrix, behind[-1]))
    states = [CLEAN]
    for matrix, rest in zip(matrices, behind[-2::-1], strict=True):
        states.append(next(s for s in matrix[states[-1]] if s in rest))
    return states


def encode_chunk(vocabulary: Vocabulary, text: str, begin: int, end: int, first: State, final: State) -> np.ndarray:
    """Backtrace one chunk on its own between two known border states."""
    if begin == 0 and end == len(text):
        return vocabulary.encode(text)[0]
    start = begin + first[0]
    last = vocabulary.search(text, start, first[1])
    return vocabulary.ids(vocabulary.trace(last, start, end + final[0]))


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([NO_IDS, *rows])))


def _encode_long(docs: DataFrame, vocabulary: Vocabulary, chunk: int) -> DataFrame:
    """Distinct long texts ``(address, text)`` to ``(address, ids)``, chunk by chunk."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for address, text in zip(batch["address"], batch["text"], strict=True):
                rows = [(address, i, *c) for i, c in enumerate(split_text(" " + text, chunk, vocabulary.longest))]
                yield pd.DataFrame(rows, columns=["address", "number", "text", "begin", "end"])

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for chunk in zip(batch["text"], batch["begin"], batch["end"], strict=True):
                entries = transfer(vocabulary, *chunk).items()
                found.append([{"a": a, "b": b, "ends": [{"a": c, "b": d} for c, d in ends]} for (a, b), ends in entries])
            yield batch[["address", "number"]].assign(matrix=found)

    def path(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("number")
        states = choose_states(
            [{(r["a"], r["b"]): [(e["a"], e["b"]) for e in r["ends"]] for r in matrix} for matrix in part["matrix"]]
        )
        return part[["address", "number"]].assign(
            first_over=[s[0] for s in states[:-1]],
            first_piece=[s[1] for s in states[:-1]],
            final_over=[s[0] for s in states[1:]],
        )

    def backtrace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                first, final = (r.first_over, r.first_piece), (r.final_over, "")
                ids = encode_chunk(vocabulary, r.text, r.begin, r.end, first, final)
                yield pd.DataFrame({"address": [r.address], "number": [r.number], "ids": [ids]})

    chunks = materialize(
        docs.mapInPandas(cut, "address binary, number int, text string, begin int, end int").repartition(
            "address", "number"
        )
    )
    state = "struct<a:int,b:string>"
    matrix = f"array<struct<a:int,b:string,ends:array<{state}>>>"
    states = (
        chunks.mapInPandas(matrices, f"address binary, number int, matrix {matrix}")
        .groupBy("address")
        .applyInPandas(
            path, "address binary, number int, first_over int, first_piece string, final_over int"
        )
    )
    return (
        chunks.join(states, ["address", "number"])
        .mapInPandas(backtrace, "address binary, number int, ids array<int>")
        .groupBy("address")
        .agg(F.array_sort(F.collect_list(F.struct("number", "ids"))).alias("parts"))
        .select("address", F.flatten("parts.ids").alias("ids"))
    )


def encode_documents(docs: DataFrame, model_path: str | None = None, chunk: int = CHUNK) -> DataFrame:
    """``docs(doc_id, text)`` to ``(doc_id, ids array<int>)``, one row per row.

    The ids are those of the SentencePiece model at ``model_path`` (by default
    ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``), except that a
    literal U+2581 becomes bytes, so that decoding always gives back the text.
    Null and empty texts have no ids, repeated rows the same ids, and other
    columns are ignored. Texts over ``chunk`` characters are encoded in chunks,
    each distinct one once.
    """
    vocabulary = Vocabulary.load(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, end in text_runs(texts):
                ids = _lists(vocabulary.encode(*(" " + t if t else "" for t in texts[start:end])))
                doc_ids = batch.column("doc_id").slice(start, end - start)
                yield pa.RecordBatch.from_arrays([doc_ids, ids], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    is_long = F.coalesce(F.length("text"), F.lit(0)) > chunk
    short = docs.where(~is_long).select("doc_id", "text").mapInArrow(each, f"doc_id {kind}, ids array<int>")
    address = F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("address")
    long = docs.where(is_long).select("doc_id", address, "text")
    encoded = _encode_long(long.select("address", "text").dropDuplicates(["address"]), vocabulary, chunk)
    return short.unionByName(long.select("doc_id", "address").join(encoded, "address").select("doc_id", "ids"))


def decode_documents(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``encoded(doc_id, ids)`` back to ``(doc_id, ids, text)``; no ids (or null) give the empty text."""
    vocabulary = Vocabulary.load(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = {i: piece.encode() for piece, (i, _) in vocabulary.pieces.items()}
        table |= {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
        for batch in batches:
            # A few hundred texts at a time: ids and text together take many times the memory of either.
            for start in range(0, batch.num_rows, 256):
                part, texts = batch.slice(start, 256), []
                for ids in part.column("ids"):
                    numbers = ids.values.to_numpy().tolist() if ids.is_valid else []
                    texts.append(b"".join(map(table.__getitem__, numbers))[1:].decode("utf-8", "replace"))
                columns = [*part.columns, pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(each, f"doc_id {kind}, ids array<int>, text string")
