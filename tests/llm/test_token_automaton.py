"""The token automaton against merging by hand and against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer as Library

from vitalspark.llm import token_automaton as A
from vitalspark.llm.token_automaton import TokenAutomaton, decode_ids, encode_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def merged(word: bytes, merges: list[tuple[bytes, bytes]]) -> list[bytes]:
    """Plain BPE: every merge in turn, from left to right."""
    parts = [bytes([b]) for b in word]
    for left, right in merges:
        at = 0
        while at < len(parts) - 1:
            if parts[at] == left and parts[at + 1] == right:
                parts[at : at + 2] = [left + right]
            at += 1
    return parts


@pytest.mark.parametrize("seed", range(40))
def test_random_merges_give_the_same_tokens(seed):
    """Merges made up for the test, over two or three letters so that they often compete."""
    r = random.Random(seed)
    letters = [b"a", b"b", b"c"][: r.randint(1, 3)]
    vocabulary, merges = {bytes([b]): b for b in range(256)}, []
    for _ in range(12):
        a, b = r.choice([*letters, *(x + y for x, y in merges)]), r.choice([*letters, *(x + y for x, y in merges)])
        if a + b not in vocabulary:
            vocabulary[a + b] = len(vocabulary)
            merges.append((a, b))
    automaton = TokenAutomaton(vocabulary, merges)
    for length in [*range(12), 40]:
        word = b"".join(r.choices(letters, k=length))
        assert [automaton.labels[t] for t in automaton.encode(word)] == merged(word, merges)


def test_merges_out_of_order_are_refused():
    single = {bytes([b]): b for b in range(256)}
    with pytest.raises(ValueError):
        TokenAutomaton(single | {b"ab": 256, b"abc": 257}, [(b"ab", b"c"), (b"a", b"b")])
    with pytest.raises(ValueError):
        TokenAutomaton({b"a": 0}, [])


def test_texts_are_encoded_as_the_library_does_and_come_back(spark, monkeypatch):
    monkeypatch.setattr(A, "SEGMENT", 50)
    r = random.Random(7)
    tokenizer = A.tokenizer_of(A._definition(FILE))
    words = [label.decode("utf-8", "ignore") for label in tokenizer.automaton.labels]
    texts = ["", " ", "\n\n a\x1c \x85 　b", "x<|endoftext|> y <|endoftext|>", "it's 'tis\u0000", "-" * 300, "Ⅷ𐊂𝟘𠀀ꟍ١͸"]
    texts += ["".join(r.choices(words, k=r.randint(1, 60))) for _ in range(400)]
    texts += ["".join(r.choices("ab -'st\né中\U0001f600𑄀ՠ０", k=r.randint(1, 200))) for _ in range(400)]
    long = "".join(r.choices("etaoin", k=300_000))
    table = spark.createDataFrame([*enumerate([*texts, long, long]), (None, None)], "doc_id long, text string")
    encoded = encode_texts(table.selectExpr("*", "'kept apart' as ids"), FILE)
    found = {row.doc_id: row for row in decode_ids(encoded, FILE).collect()}
    library = Library.from_file(FILE)
    for i, text in enumerate([*texts, long, long]):
        expected = library.encode(text, add_special_tokens=False).ids
        assert found[i].ids == expected
        assert found[i].text == library.decode(expected, skip_special_tokens=False) == text
    assert (found[None].ids, found[None].text) == ([], "")
    assert encode_texts(table.limit(0), FILE).count() == 0


def test_broken_byte_sequences_decode_to_replacement_signs(spark):
    ids = Library.from_file(FILE).encode("\U0001f600é", add_special_tokens=False).ids
    table = spark.createDataFrame([(1, ids[1:]), (2, ids[:1]), (3, None)], "doc_id int, ids array<int>")
    library = Library.from_file(FILE)
    found = {row.doc_id: row.text for row in decode_ids(table, FILE).collect()}
    assert found == {1: library.decode(ids[1:]), 2: library.decode(ids[:1]), 3: ""}
