"""Byte-level BPE by a deterministic automaton over tokens.

The automaton reads tokens and accepts exactly the token sequences that BPE
gives. It starts with one arc per byte from every state, so it accepts every
text as single bytes. Then each merge ``a b -> c`` is built in, in order:

* wherever ``a`` and ``b`` can follow each other, an arc for ``c`` spans both;
* the state after ``c`` starts as a copy of the state after ``b``;
* the arc for ``b`` goes from the state after ``a``.

A copy is kept as a reference to its original and the merge at which it was
taken, so that each merge adds one entry to every table, and looking up an arc
follows these references. A word's encoding is the one path that spells it.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import pre_tokenizers

from vitalspark.llm.batches import text_runs

WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"


def word_pattern() -> re.Pattern[str]:
    """The words of byte-level BPE: contractions; letters, digits or other signs after at most one space; white space.

    Letters and digits are listed up to U+FFFF, since such sets are looked up in one step.
    """
    sets = {"L": [], "N": []}
    for code in range(0x10000):
        if (kind := unicodedata.category(chr(code))[0]) in sets:
            sets[kind].append(f"\\u{code:04x}")
    letters, digits = map("".join, sets.values())
    kinds = f" ?[{letters}]+| ?[{digits}]+| ?[^{WHITE_SPACE}{letters}{digits}]+"
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|{kinds}|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")


# No word goes on with white space after another character, so long texts are cut there.
CUT = re.compile(r"\S(?=[ \n])")
SEGMENT = 1_000_000
# Words up to this length are remembered, until there are so many.
SHORT, REMEMBER = 64, 300_000
NO_TOKEN = -1
AFTER_ALL = float("inf")  # later than every merge


def byte_letters() -> dict[str, int]:
    """The letters that vocabulary files write for bytes: printable ones as they are, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAutomaton:
    """Arcs between the states after each token; see the module's notes."""

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        size = max(vocabulary.values(), default=0) + 1
        self.arcs: dict[tuple[int, int], bool] = {}
        self.removed: dict[tuple[int, int], int] = {}  # arc (token before, token) and the merge that took it
        self.born = [-1] * size  # the merge that made a token; bytes come before all merges
        self.parts = [(NO_TOKEN, NO_TOKEN)] * size
        live = {token: vocabulary[token] for token in (bytes([b]) for b in range(256)) if token in vocabulary}
        if len(live) < 256:
            raise ValueError("the vocabulary lacks some single bytes")
        missed: set[bytes] = set()
        for number, (left, right) in enumerate(merges):
            if left not in live or right not in live:
                missed |= {left, right} - live.keys()
                continue
            a, b, joined = live[left], live[right], left + right
            if not self.has_arc(a, b):
                continue  # earlier merges never leave these two side by side
            if joined in live or joined in missed:
                raise ValueError(f"merge {number} makes a token that an earlier merge made or used")
            c = live[joined] = vocabulary[joined]
            self.removed[a, b], self.born[c], self.parts[c] = number, number, (a, b)
        self.labels = [b""] * size
        for label, token in live.items():
            self.labels[token] = label
        # For every beginning of a token: the longest token that it starts with.
        self.longest: dict[bytes, int] = {}
        beginnings = {label[:n] for label in live for n in range(1, len(label) + 1)}
        for beginning in sorted(beginnings, key=len):
            self.longest[beginning] = live.get(beginning, self.longest.get(beginning[:-1], NO_TOKEN))
        self.shorter = [self.longest.get(label[:-1], NO_TOKEN) for label in self.labels]

    def follows(self, before: int, token: int) -> bool:
        """``has_arc``, looked up once for each two tokens while there is room."""
        known = self.arcs.get((before, token))
        if known is None:
            known = self.has_arc(before, token)
            if len(self.arcs) < REMEMBER:
                self.arcs[before, token] = known
        return known

    def has_arc(self, before: int, token: int) -> bool:
        """Whether ``token`` may follow ``before``."""
        now = AFTER_ALL
        while self.removed.get((before, token), now) >= now:
            if self.born[before] > self.born[token]:
                now = self.born[before]
                before = self.parts[before][1]
            elif self.born[token] >= 0:
                # Of equal tokens in a row the left two merge first, so the merge itself counts here.
                now = self.born[token] + 1
                token = self.parts[token][0]
            else:
                return True
        return False

    def _first(self, word: bytes, at: int) -> int:
        """The longest token at a place of a word."""
        found, end = NO_TOKEN, at + 1
        while end <= len(word) and (token := self.longest.get(word[at:end])) is not None:
            found, end = token, end + 1
        return found

    def encode(self, word: bytes) -> list[int]:
        """The tokens along the one path that spells a word.

        Longer arcs are tried first. Every beginning of a word has one path
        too, so a place that led nowhere once need not be tried again.
        """
        path, at, closed = [], 0, set()
        token = self._first(word, 0)
        while at < len(word):
            while token != NO_TOKEN and (
                at + len(self.labels[token]) in closed or path and not self.follows(path[-1], token)
            ):
                token = self.shorter[token]
            if token != NO_TOKEN:
                path.append(token)
                at += len(self.labels[token])
                token = self._first(word, at)
            else:
                closed.add(at)
                token = path.pop()
                at -= len(self.labels[token])
                token = self.shorter[token]
        return path


class Splitter:
    """Splits texts into words as the tokenizers library does.

    The library may know other letters than Python, as Unicode adds some each
    year. A text with a character that the two class differently is split by
    the library itself, which is slower.
    """

    def __init__(self) -> None:
        self.pattern = word_pattern()
        self.library = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.same: dict[str, bool] = {}

    def _by_library(self, text: str) -> list[str]:
        return [text[start:end] for _, (start, end) in self.library.pre_tokenize_str(text)]

    def _agrees(self, character: str) -> bool:
        if character not in self.same:
            sample = f"a{character}a1{character}1!{character}!"
            self.same[character] = self._by_library(sample) == self.pattern.findall(sample)
        return self.same[character]

    def words(self, text: str) -> Iterator[list[str]]:
        """The words in order, in one list per segment of a long text."""
        split = self.pattern.findall if text.isascii() or all(map(self._agrees, set(text))) else self._by_library
        at = 0
        while at < len(text):
            cut = CUT.search(text, at + SEGMENT)
            end = cut.end() if cut else len(text)
            yield split(text[at:end])
            at = end


class Tokenizer(dict[str, bytes]):
    """Ids of words as 32-bit numbers, worked out when first asked for."""

    def __init__(self, definition: str):
        """Take a byte-level BPE tokenizer as the tokenizers library writes it (JSON)."""
        super().__init__()
        read = json.loads(definition)
        model, splits = read["model"], read["pre_tokenizer"] or {}
        plain = splits.get("type") == "ByteLevel" and splits.get("use_regex", True) and not splits.get("add_prefix_space")
        odd = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
        if model["type"] != "BPE" or not plain or read["normalizer"] or any(model.get(k) for k in odd):
            raise ValueError("not a plain byte-level BPE tokenizer")
        letters = byte_letters()
        as_bytes = lambda token: bytes(map(letters.__getitem__, token))
        added = {t["content"]: t["id"] for t in read["added_tokens"]}
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in read["added_tokens"]):
            raise ValueError("added tokens that depend on what stands beside them are not supported")
        vocabulary = {as_bytes(t): i for t, i in model["vocab"].items() if t not in added}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.automaton = TokenAutomaton(vocabulary, [(as_bytes(a), as_bytes(b)) for a, b in merges])
        self.splitter = Splitter()
        self.added = {text: np.int32(i).tobytes() for text, i in added.items()}
        longest_first = sorted(map(re.escape, added), key=len, reverse=True)
        self.apart = re.compile(f"({'|'.join(longest_first)})") if added else None
        self.labels = dict(enumerate(self.automaton.labels)) | {i: text.encode() for text, i in added.items()}

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self.automaton.encode(word.encode())).tobytes()
        if len(word) <= SHORT and len(self) < REMEMBER:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        found = []
        for part in self.apart.split(text) if self.apart else [text]:
            if part in self.added:
                found.append(self.added[part])
            else:
                found += (b"".join(map(self.__getitem__, words)) for words in self.splitter.words(part))
        return b"".join(found)

    def decode(self, ids: list[int]) -> str:
        """The labels of the arcs in a row; what is no valid UTF-8 becomes U+FFFD."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def tokenizer_of(definition: str) -> Tokenizer:
    """Compiled once per process."""
    return Tokenizer(definition)


def _definition(path: str | None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``docs(doc_id, text)`` to ``(doc_id, ids array<int>)``, one row per row.

    The ids are those of the tokenizer file (by default ``byte_bpe_50k.json``
    in the folder ``TOKENIZER_DIR``), whole texts at a time, without special
    tokens around them. Special tokens written out in a text are found. Null
    and empty texts have no ids, repeated rows the same ids; null ids of
    documents are kept and other columns are ignored. The file is read by the
    driver, and each task's process compiles it once.
    """
    definition = _definition(tokenizer_path)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(definition)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, end in text_runs(texts):
                ids = [tokenizer.encode(text or "") for text in texts[start:end]]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                values = pa.array(np.frombuffer(b"".join(ids), dtype=np.int32))
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)
                doc_ids = batch.column("doc_id").slice(start, end - start)
                yield pa.RecordBatch.from_arrays([doc_ids, lists], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(each, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``encoded(doc_id, ids)`` back to ``(doc_id, ids, text)``; no ids (or null) give the empty text."""
    definition = _definition(tokenizer_path)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(definition)
        for batch in batches:
            # A few hundred texts at a time: ids and text together take many times the memory of either.
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [tokenizer.decode(i.values.to_numpy().tolist() if i.is_valid else []) for i in part.column("ids")]
                columns = [*part.columns, pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(each, f"doc_id {kind}, ids array<int>, text string")
