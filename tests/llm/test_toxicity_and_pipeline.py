"""Restored words, held-out accuracy of the toxicity classifier, and the whole corpus pipeline.

Insults and their disguised spellings are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import time

import numpy as np
import pytest

import corpus_pipeline
from vitalspark.llm import queries
from vitalspark.llm.deobfuscation import LetterModel, Restorer, lattice_of
from vitalspark.llm.toxicity import fit_toxicity, score_toxicity, without_toxic

WORDS = "the a river house green walks over under sunny garden letter window music table paper quiet".split()
INSULTS = ["idiot", "worthless", "stupid"]


def sentences(rng: random.Random, n: int, insult: bool) -> list[str]:
    texts = []
    for _ in range(n):
        words = rng.choices(WORDS, k=30)
        if insult:
            words[rng.randrange(30)] = rng.choice(INSULTS)
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def trained(spark):
    rng = random.Random(3)
    rows = [(t, 0) for t in sentences(rng, 150, False)] + [(t, 1) for t in sentences(rng, 90, True)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, (_, x) in enumerate(rows)] + [(None, 1), (9_999, None)], "doc_id long, toxic int")
    return docs, fit_toxicity(docs, labels)


def test_disguised_words_are_restored(trained):
    restorer = Restorer(trained[1].letters, lambda word: [word])
    for disguised, word in (("1d10t", "idiot"), ("w0rth1ess", "worthless"), ("stuuupid", "stupid"), ("s.t.u.p.i.d", "stupid"), ("iidioott", "idiot"), ("ssttuuppiidd", "stupid")):
        assert word in restorer.readings(disguised)
    assert "idiot" in restorer.of("you i d i o t there") and "stupid" in restorer.of("a s t u p i d thing")


def test_the_decoded_string_is_the_likeliest_of_all_paths():
    rng = random.Random(5)
    counts = np.array([rng.choice([0, 1, 50]) for _ in range(27**3)])
    model = LetterModel(counts)

    def likelihood(path) -> float:
        total, x, y = 0.0, 0, 0
        for letters, cost in [*path, (" ", 0.0)]:
            total += cost
            for letter in letters:
                z = ord(letter) - 96 if "a" <= letter <= "z" else 0
                total, x, y = total + model.log[x][y][z], y, z
        return total

    for _ in range(50):
        lattice = [[(c, rng.uniform(-3, 0)) for c in rng.sample(["a", "b", "c", "dd", "e-"], 3)] for _ in range(5)]
        best = max(itertools.product(*lattice), key=likelihood)
        assert model.decode(lattice) == "".join(letters for letters, _ in best)


def test_a_long_word_is_decoded_in_time_in_proportion(trained):
    started = time.monotonic()
    word = trained[1].letters.decode(lattice_of("1d10t" * 100_000))
    assert word == "idiot" * 100_000 and time.monotonic() - started < 30


def test_scores_see_through_disguises_and_leave_clean_texts(spark, trained):
    docs, model = trained
    texts = {1: "the river 1d10t walks", 2: "green s t u p i d house", 3: "wooorthless paper", 4: "the river walks", 5: None, 6: "", 7: "WORTHLESS!!!"}
    table = spark.createDataFrame([(i, t, 0.0) for i, t in texts.items()], "doc_id long, text string, score double")
    found = {r.doc_id: r.predicted for r in score_toxicity(table, model).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 0, 5: 0, 6: 0, 7: 1}
    assert {r.doc_id for r in without_toxic(table, model).collect()} == {4, 5, 6}
    assert score_toxicity(table.limit(0), model).count() == 0


def test_without_labels_every_text_gets_the_same_score(spark, trained):
    docs = trained[0]
    model = fit_toxicity(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int"))
    assert len({r.score for r in score_toxicity(docs, model).collect()}) == 1


def test_held_out_documents_are_told_apart(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{path}/labels.parquet").select("doc_id", "toxic")
    rows = queries.document_toxicity(spark, path).where("held_out").join(labels, "doc_id").collect()
    caught = [r.predicted for r in rows if r.toxic]
    accused = [r.predicted for r in rows if not r.toxic]
    assert sum(caught) >= 0.8 * len(caught) and sum(accused) <= 0.01 * len(accused)


def test_pipeline_runs_every_stage_and_keeps_the_columns(spark, data_root):
    path = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{path}/documents.parquet")
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, path).cache()
        assert docs.columns == before.columns and docs.dtypes == before.dtypes, name
        assert 0.8 * left < docs.count() <= left
        left = docs.count()
    encoded = corpus_pipeline.run(spark, path)
    assert encoded.columns == ["doc_id", "ids", "n_pieces"] and encoded.count() == left
