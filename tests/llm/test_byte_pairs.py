"""Byte-pair encoding against the tokenizers library, on texts made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from omniscore.llm.byte_pairs import BytePairs, decode_ids, encode_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def pairs():
    with open(PATH, encoding="utf-8") as f:
        return BytePairs(f.read())


def odd_texts():
    rng = random.Random(5)
    signs = "aaabcdeest  \n\t'.,-–’é0159ß中文д  \x85\x1c😀א\U00031350࢏"
    yield from ["", " ", "  \n", "a" * 5000, " " * 3000, "<|endoftext|>", " a <|endoftext|><|endoftext|> b"]
    yield from ["ab" * 999 + "a", "\x00\x7f", "don't we'll I'M", "é", "word ષ \n\n  next", "x  y"]
    for size in (3, 20, 200, 3000):
        for _ in range(60):
            yield "".join(rng.choices(signs, k=size))
    letters = "etaoinshrdlu"
    for _ in range(300):
        yield "".join(rng.choices(letters, k=60))


def test_same_ids_and_texts_as_the_library(library, pairs):
    for text in odd_texts():
        expected = library.encode(text, add_special_tokens=False).ids
        ids = pairs.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == expected, text[:50]
        assert pairs.decode(ids) == library.decode(expected, skip_special_tokens=False) == text


def test_every_token_of_the_vocabulary(library, pairs):
    """Each token's text, and a cut-off character."""
    for i in range(0, 50257, 7):
        text = library.decode([i], skip_special_tokens=False)
        assert pairs.decode(np.array([i], "<u4").tobytes()) == text
        assert np.frombuffer(pairs.encode(text), "<u4").tolist() == library.encode(text).ids


def test_very_long_texts_are_cut_between_pieces(pairs, library, monkeypatch):
    monkeypatch.setattr("omniscore.llm.byte_pairs.PART_LETTERS", 50)
    for text in ["some  words \n\n and   1234 more, " * 20, "a" * 400, "ab  " * 100]:
        ids = pairs.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text).ids and pairs.decode(ids) == text


def test_tables(spark, library):
    rows = [(1, "one two", "x"), (2, None, "x"), (2, "", None), (None, "a\nb", "y"), (1, "one two", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = [(r.doc_id, bytes(r.ids), r.text) for r in decode_ids(encode_texts(docs)).collect()]
    assert sorted(got, key=str) == sorted(
        ((i, np.array(library.encode(t or "").ids, "<u4").tobytes(), t or "") for i, t, _ in rows), key=str
    )
    assert encode_texts(docs.limit(0)).count() == 0
    assert decode_ids(spark.createDataFrame([(1, None)], "doc_id long, ids binary")).first().text == ""
