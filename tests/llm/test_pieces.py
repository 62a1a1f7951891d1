"""Piece encoding against the SentencePiece library, and exact round trips."""

from __future__ import annotations

import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from vitalspark.llm.pieces import Vocabulary, choose_states, decode_documents, encode_chunk, encode_documents
from vitalspark.llm.pieces import split_text, transfer

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
VOCABULARY = Vocabulary.load(MODEL)
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=MODEL)


def in_chunks(text: str, size: int) -> list[int]:
    chunks = list(split_text(" " + text, size, VOCABULARY.longest))
    states = choose_states([transfer(VOCABULARY, *chunk) for chunk in chunks])
    return [
        i for chunk, a, b in zip(chunks, states, states[1:], strict=False) for i in encode_chunk(VOCABULARY, *chunk, a, b).tolist()
    ]


@settings(max_examples=150, deadline=None)
@given(st.text(alphabet="aethinorsé \n0日\U0001f600", min_size=1, max_size=150), st.integers(20, 60))
def test_whole_and_chunked_encodings_equal_the_library(text, size):
    expected = LIBRARY.encode(text)
    assert VOCABULARY.encode(" " + text)[0].tolist() == expected
    assert in_chunks(text, size) == expected


def test_long_unbroken_texts_equal_the_library():
    for text in ("thereinandthisationing" * 40, "a" * 900, " " * 300, "international" * 9 + "  x\n\n" + "9" * 200):
        assert VOCABULARY.encode(" " + text)[0].tolist() == LIBRARY.encode(text)
        assert in_chunks(text, 100) == LIBRARY.encode(text)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_match_the_library_and_decode_to_their_text(spark, data_root, folder):
    docs = spark.read.parquet(os.path.join(data_root, folder, "documents.parquet"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = decode_documents(encode_documents(docs, MODEL, chunk=3_000), MODEL).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.text == texts[row.doc_id]
        assert list(row.ids) == LIBRARY.encode(texts[row.doc_id])


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, "", "x"), (None, "▁ ▁a", None), (2, "b" * 500, "x"), (2, "b" * 500, "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string")
    found = decode_documents(encode_documents(docs, MODEL, chunk=100), MODEL).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == sorted((i or 0, t or "") for i, t, _ in rows)
    assert encode_documents(docs.limit(0), MODEL).count() == 0
