"""Encoding and decoding against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random
import sys

import pytest
from tokenizers import Tokenizer

from ridelake.llm.bpe import BytePairEncoder, decode, encode, read_definition, round_trip

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(read_definition(PATH))


def odd_texts():
    """Texts made up for the test."""
    rng = random.Random(2)
    yield from ["", " ", "  a  b ", "it's we'll I'D", "\n\n x\t", "a<|endoftext|> b", "<|endoftext|>", "ab" * 3000]
    alphabet = "aaabcdeeghiilmnoorssttuy   '.,0123\n\tÉßñ漢😀  \x00\x1c\x85"
    for size in (5, 20, 80, 300):
        for _ in range(250):
            yield "".join(rng.choice(alphabet) for _ in range(size))


def test_ids_equal_those_of_the_library(encoder):
    library = Tokenizer.from_file(PATH)
    for text in odd_texts():
        ids = encoder.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
        assert encoder.decode(ids).decode() == text == library.decode(ids.tolist(), skip_special_tokens=False)


def test_every_character_is_cut_as_in_the_library(encoder):
    library = Tokenizer.from_file(PATH)
    chars = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}1{c} {c}" for c in chars[i : i + 200]) for i in range(0, len(chars), 200)]
    wrong = [
        t
        for t, e in zip(texts, library.encode_batch(texts, add_special_tokens=False))
        if encoder.encode(t).tolist() != e.ids
    ]
    assert not wrong, [hex(ord(t[1])) for t in wrong]


def test_columns_and_nulls(spark):
    schema = "doc_id long, text string, token_ids string, extra int"
    docs = spark.createDataFrame([(1, "Hello  there", "x", 1), (1, None, None, 2), (3, "", "y", None)], schema)
    definition = read_definition(PATH)
    tokens = encode(docs, definition)
    assert tokens.columns == ["doc_id", "extra", "token_ids"]
    back = decode(tokens, definition)
    assert sorted(r["text"] for r in back.collect()) == ["", "", "Hello  there"]
    empty = hashlib.sha256(b"").hexdigest()
    assert {tuple(r)[1:] for r in round_trip(docs.where("extra = 2"), definition).collect()} == {(0, empty, empty)}
    assert round_trip(docs.limit(0), definition).count() == 0
