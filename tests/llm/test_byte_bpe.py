"""Byte-level BPE against the library that defines it, and its round trip."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from shopmetrics.llm import byte_bpe

# Texts made up for the test: contractions, white space of all kinds, long words, several scripts.
TEXTS = ["", None, " ", "it's  we'll\n\n they'd\t x", "a" * 3000, "ab" * 700 + " " * 50, "   \n  leading", "naïve café 北京 ½ ²³",
         "\x1c\x85\xa0 odd　spaces ", "<|endoftext|>", "emoji 👩‍👩‍👧 1234567", "x" * 64 + " " + "y" * 65]


@pytest.fixture(scope="module")
def vocabulary():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(vocabulary), special_tokens={})


def as_bytes(ids):
    return np.array(ids, dtype="<u4").tobytes()


def test_random_texts(vocabulary, library):
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab 1'st\n\t  \xa0é!.\x1c　llthe") for _ in range(rng.randrange(80))) for _ in range(3000)]
    assert byte_bpe.text_encoder(vocabulary)(texts) == [as_bytes(library.encode_ordinary(t)) for t in texts]


def test_both_ways_of_merging_agree(vocabulary):
    encoder = byte_bpe.BytePairEncoder(byte_bpe.read_ranks(vocabulary))
    rng = random.Random(4)
    words = [bytes(rng.choice(b"abcdehinot ") for _ in range(rng.randrange(2, 33))) for _ in range(500)]
    assert encoder.merge_many(words, 32) == [as_bytes(encoder.merge_one(w)) for w in words]


def test_encode_and_decode(spark, vocabulary, library):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)] + [(0, "again", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_tokens string")
    decoded = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, vocabulary), vocabulary).collect()
    assert decoded[0].asDict().keys() == {"doc_id", "n_tokens", "token_ids", "decoded"}
    for row, (_, text, _) in zip(decoded, rows):
        ids = library.encode_ordinary(text or "")
        assert (row["n_tokens"], bytes(row["token_ids"]), bytes(row["decoded"]).decode()) == (len(ids), as_bytes(ids), text or "")


def test_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, vocabulary), vocabulary).count() == 0
