"""Restore disguised words: a noisy channel decoded by Viterbi search under a character language model."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.batches import text_runs

# Letters that a digit or symbol may stand for.
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i",
}
EDGE = """.,;:?"'`#%&*)]}[{<>=/\\^~_-"""
SYMBOLS = 27  # the word boundary, then a to z
TO_SYMBOL = bytes(c - 96 if 97 <= c <= 122 else 0 for c in range(256))
# Log probability of the channel writing one letter as two.
DOUBLED = -3.0
# Letters read as one word within a longer run of spaced letters.
LONGEST_WORD = 30
SPACED = re.compile(r"(?<![^\x20\n])(?:[^\s][\x20]){2,}[^\s](?![^\s])")
JOINTS = re.compile(r"\w(?:[.\-_*~]\w){2,}")
DOUBLE = re.compile(r"(.)\1")


def letter_counts(docs: DataFrame) -> DataFrame:
    """How often each run of three symbols (``a``-``z``, all else a word boundary) occurs in ``docs(text)``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SYMBOLS**3, dtype=np.int64)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, end in text_runs(texts):
                joined = "\n\n".join(["", *(t or "" for t in texts[start:end]), ""]).lower()
                s = np.frombuffer(joined.encode("utf-8", "replace").translate(TO_SYMBOL), dtype=np.uint8)
                code = s[:-2].astype(np.int16) * SYMBOLS**2 + s[1:-1].astype(np.int16) * SYMBOLS + s[2:]
                counts += np.bincount(code, minlength=SYMBOLS**3)
        runs = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(runs.astype(np.int32)), pa.array(counts[runs])], ["run", "n"])

    return docs.select("text").mapInArrow(each, "run int, n long").groupBy("run").agg(F.sum("n").alias("n"))


class LetterModel:
    """Letter trigrams with counts discounted towards bigrams and single letters."""

    def __init__(self, counts: np.ndarray):
        three = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(np.float64)
        two, one = three.sum(0), three.sum((0, 1))
        single = (one + 1) / (one.sum() + SYMBOLS)
        pair = (two + 5 * single) / (two.sum(1, keepdims=True) + 5)
        triple = (three + 5 * pair) / (three.sum(2, keepdims=True) + 5)
        self.log = np.log(triple).tolist()

    @classmethod
    def fit(cls, docs: DataFrame) -> LetterModel:
        """Count over every text of ``docs(text)``; at most 27^3 counts come back."""
        counts = np.zeros(SYMBOLS**3, dtype=np.int64)
        for run, n in letter_counts(docs).collect():
            counts[run] = n
        return cls(counts)

    def decode(self, lattice: list[list[tuple[str, float]]]) -> str:
        """The likeliest string through a lattice of alternatives, each with its channel log probability."""
        # The last two symbols of each path, its score, and its last letters with those before them.
        paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        for column in [*lattice, [(" ", 0.0)]]:
            reached: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (score, before) in paths.items():
                for letters, cost in column:
                    x, y, total = a, b, score + cost
                    for letter in letters:
                        z = ord(letter) - 96 if "a" <= letter <= "z" else 0
                        total += self.log[x][y][z]
                        x, y = y, z
                    if (x, y) not in reached or total > reached[x, y][0]:
                        reached[x, y] = (total, (before, letters))
            paths = reached
        _, link = max(paths.values(), key=lambda path: path[0])
        letters = []
        while link:
            link, last = link
            letters.append(last)
        return "".join(reversed(letters)).strip()


def lattice_of(token: str) -> list[list[tuple[str, float]]]:
    """Alternatives for each run of equal characters of a lower-case token."""
    lattice = []
    for char, run in groupby(token):
        length = len(list(run))
        letters = DISGUISES.get(char, char)
        column = [(letter, 0.0) for letter in letters]
        if length > 1:
            column = [(letter, DOUBLED if length == 2 else 0.0) for letter in letters]
            column += [(letter * 2, 0.0) for letter in letters]
        lattice.append(column)
    return lattice


class Restorer:
    """Features of a text's words with their disguises undone; answers for single tokens are remembered."""

    def __init__(self, model: LetterModel, features: Callable[[str], Iterable[str]], remember: int = 200_000):
        self.model, self.features, self.remember = model, features, remember
        self.known: dict[str, tuple[str, ...]] = {}

    def _of_token(self, token: str) -> tuple[str, ...]:
        found = self.known.get(token)
        if found is None:
            if len(self.known) >= self.remember:
                self.known.clear()
            found = self.known[token] = tuple({f for word in self.readings(token) for f in self.features(word)})
        return found

    def readings(self, token: str) -> set[str]:
        """A lower-case token's plain core, and what it decodes to if it looks disguised."""
        core = token.strip(EDGE)
        bare = core.strip("".join(DISGUISES))
        readings = {bare} if bare else set()
        if JOINTS.fullmatch(core):
            core = re.sub(r"[.\-_*~]", "", core)
            readings.add(core)
        if core and (not core.isalpha() or DOUBLE.search(core)) and any(c.isalpha() for c in core):
            readings.add(self.model.decode(lattice_of(core)))
            if bare != core and DOUBLE.search(bare):
                readings.add(self.model.decode(lattice_of(bare)))
        return readings

    def of(self, text: str | None) -> Counter[str]:
        """How often the words of a text, as they read once restored, have each feature; null counts as empty.

        Spaced letters may run on from a word of one letter, so a run is read from each of its letters.
        """
        lower = (text or "").lower()
        found: Counter[str] = Counter()
        for token, n in Counter(lower.split()).items():
            for feature in self._of_token(token):
                found[feature] += n
        for run in SPACED.findall(lower):
            letters = run.replace(" ", "")
            if any("a" <= c <= "z" for c in letters):
                word = self.model.decode(lattice_of(letters))
                found.update({f for at in range(len(word)) for f in self.features(word[at : at + LONGEST_WORD])})
        return found
