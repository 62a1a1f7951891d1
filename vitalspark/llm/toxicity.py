"""Toxic documents: restore disguised words, then score the text with a word classifier."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.batches import text_runs
from vitalspark.llm.deobfuscation import LetterModel, Restorer
from vitalspark.session import materialize

# Labelled documents the classifier is fitted on (about: drawn by hashed id).
TRAINING_DOCUMENTS = 10_000
# Word beginnings of these lengths are features, besides whole words: insults are inflected and compounded.
BEGINNINGS = range(3, 9)
# A text also has a feature's repeats up to this count: chance hits are single, insults come in numbers.
REPEATS = 4
# A feature is weighed if toxic documents hold it this many standard errors more often than others.
SIGNIFICANCE = 4.0


def word_features(word: str) -> set[str]:
    """The word, marked as whole, and its beginnings."""
    return {f"{word} "} | {word[:n] for n in BEGINNINGS if n <= len(word)}


def with_repeats(counts: Counter[str]) -> set[str]:
    """``feature*k`` for each feature that occurs at least ``k`` times."""
    return {f"{feature}*{k}" for feature, n in counts.items() for k in range(1, min(n, REPEATS) + 1)}


@dataclass(frozen=True)
class ToxicityModel:
    """A letter model for restoring words, and a logistic regression on the presence of word features."""

    letters: LetterModel
    weights: dict[str, float]
    bias: float

    def restorer(self) -> Restorer:
        """Reads texts for the features that the classifier weighs."""
        weighed = {feature.rpartition("*")[0] for feature in self.weights}
        return Restorer(self.letters, lambda word: weighed & word_features(word))

    def score(self, counts: Counter[str]) -> float:
        """Probability that a text with these features is toxic."""
        logit = self.bias + sum(self.weights.get(f, 0.0) for f in sorted(with_repeats(counts)))
        return float(1 / (1 + np.exp(-np.clip(logit, -500, 500))))


def _fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 2_000) -> tuple[np.ndarray, float]:
    """Sparse logistic regression by accelerated proximal gradient; the bias is not penalised."""
    n = max(1, len(y))
    penalty = 1 / n
    x = np.column_stack([x, np.ones(len(y))]).astype(np.float64)
    rate = 4 * n / max(1.0, float(np.linalg.norm(x.T @ x, 2)))
    w = np.zeros(x.shape[1])
    w[-1] = np.log((y.sum() + 0.5) / (n - y.sum() + 0.5))
    ahead = w.copy()
    for step in range(steps):
        gradient = x.T @ (1 / (1 + np.exp(-x @ ahead)) - y) / n
        new = ahead - rate * gradient
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - rate * penalty, 0)
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    The letter model counts every text. The classifier is fitted on at most
    about ``TRAINING_DOCUMENTS`` labelled documents, drawn by hashed id, so the
    labels sent to the tasks and the matrix fitted on the driver stay bounded.
    Rows with a null id or label teach nothing. Without labels of both kinds
    every text scores the share of toxic labels.
    """
    letters = LetterModel.fit(docs)
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    kept = min(1.0, TRAINING_DOCUMENTS / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(kept * 1_000_000)).dropDuplicates()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(letters, word_features)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, end in text_runs(texts):
                found = [list(with_repeats(restorer.of(t))) for t in texts[start:end]]
                features = pa.array(found, pa.list_(pa.string()))
                toxic = batch.column("toxic").slice(start, end - start)
                yield pa.RecordBatch.from_arrays([toxic, features], ["toxic", "features"])

    sample = materialize(
        docs.select("doc_id", "text")
        .join(F.broadcast(drawn), "doc_id")
        .select("toxic", "text")
        .mapInArrow(each, "toxic int, features array<string>")
    )
    total = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = total.get(1, 0), total.get(0, 0)
    share = lambda label, n: (F.sum((F.col("toxic") == label).cast("int")) + 0.5) / (n + 1)
    p, q = F.col("p"), F.col("q")
    lexicon = [
        r["feature"]
        for r in sample.select("toxic", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(share(1, toxic).alias("p"), share(0, clean).alias("q"))
        .withColumn("errors", (p - q) / F.sqrt(p * (1 - p) / (toxic + 1) + q * (1 - q) / (clean + 1)))
        .where(F.col("errors") > SIGNIFICANCE)
        .orderBy(F.desc("errors"), "feature")
        .collect()
    ]
    weighed = F.array_intersect(F.array(*(F.lit(f) for f in lexicon)).cast("array<string>"), "features")
    rows = sample.select("toxic", weighed.alias("features")).groupBy("toxic", "features").count().collect()
    place = {feature: i for i, feature in enumerate(lexicon)}
    x, y = np.zeros((toxic + clean, len(lexicon)), dtype=np.float32), np.zeros(toxic + clean)
    at = 0
    for row in rows:
        x[at : at + row["count"], [place[f] for f in row["features"]]] = 1
        y[at : at + row["count"]] = row["toxic"]
        at += row["count"]
    weights, bias = _fit_logistic(x, y)
    return ToxicityModel(letters, {f: float(v) for f, v in zip(lexicon, weights, strict=True) if v}, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs(doc_id, text)`` to ``doc_id, score, predicted``, one row per row.

    ``score`` is the probability that the restored text is toxic, ``predicted``
    whether it is 0.5 or more. Null and empty texts have no words and get the
    classifier's base score. Other columns are ignored.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = model.restorer()
        for batch in batches:
            scores = np.array([model.score(restorer.of(t.as_py())) for t in batch.column("text")], dtype=np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(each, f"doc_id {kind}, score double, predicted int")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores below 0.5, with all their columns."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = model.restorer()
        for batch in batches:
            clean = [model.score(restorer.of(t.as_py())) < 0.5 for t in batch.column("text")]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(each, docs.schema)
