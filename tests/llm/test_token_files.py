"""Token files: written, laid out and scanned, on texts and ids made up for the test."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shopmetrics.llm.token_files import read_token_files, text_encoder, token_layout, write_token_files
from shopmetrics.llm.token_scan import count_tokens
from shopmetrics.session import new_work_dir


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def local(path):
    return Path(path.removeprefix("file://"))


def test_words_are_encoded_as_the_library_does(definition):
    rng = random.Random(5)
    texts = ["".join(rng.choice("aB .,'st\n\xa0éÉ!9²\x1c　界ǅ́") for _ in range(rng.randrange(60))) for _ in range(4000)]
    # Marks that join some letters in lower case only: a capital must not be lowered before they are joined.
    texts += ["".join(rng.choice("hHtTwWyYjJ ., \u0331\u0308\u030a\u030c\u0344") for _ in range(30)) for _ in range(1000)]
    texts += ["it's. We'll, ok.. a.b, İstanbul ΑΣ. <|endoftext|>", ""]
    library = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    found = text_encoder(definition)(t.encode() for t in texts)
    assert found == [np.array(e.ids, dtype="<u4").tobytes() for e in library]


def test_upper_case_special_tokens_are_ordinary_text(definition):
    text = "A <|ENDOFTEXT|> b <|EndOfText|>c <|endoftext|>"
    ids = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert text_encoder(definition)([text.encode()]) == [np.array(ids, dtype="<u4").tobytes()]


def test_layout_and_selective_reads(spark, definition):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choice(["the", "of", "Strange.", "x"]) for _ in range(rng.randrange(90))), "n") for i in range(500)]
    rows += [(1000, None, "null"), (1001, "", "empty")]
    rng.shuffle(rows)
    path = new_work_dir(spark, "tokens")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, tokens string"), path, definition, end_id=2)
    library = Tokenizer.from_str(definition)
    start, want = 0, []
    for doc_id, text, _ in sorted(rows):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_layout(spark, path).collect())) == want
    assert [len(r["tokens"]) for r in read_token_files(spark, path, 1000, 1001).collect()] == [1, 1]
    assert all(pq.ParquetFile(f).metadata.row_group(0).column(0).has_offset_index for f in local(path).glob("*.parquet"))


def test_no_documents(spark, definition):
    path = new_work_dir(spark, "tokens")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, definition, end_id=2)
    assert token_layout(spark, path).count() == 0


def plain_counts(ids, end_id):
    """Documents of one file: start and length, an unclosed one at the end included."""
    found, start = [], 0
    for i, token in enumerate(ids):
        if token == end_id:
            found.append((start, i - start))
            start = i + 1
    return found + [(start, len(ids) - start)] * (start < len(ids))


@pytest.mark.parametrize("block_bytes", [2, 14, 64, 1 << 20])
def test_counts_do_not_depend_on_blocks(spark, block_bytes):
    rng = random.Random(7)
    files = {"a": [rng.choice([9, 9, 1, 2, 3]) for _ in range(200)], "b": [1] * 150 + [9], "c": [5], "d": [9], "none": [],
             "open": [9, 1, 1], "long": [4] * 90}
    path = new_work_dir(spark, "flat")
    folder = local(path)
    folder.mkdir(parents=True)
    for name, ids in files.items():
        (folder / name).write_bytes(np.array(ids, dtype="<u2").tobytes() + b"\x01" * (name == "a"))
    found = {}
    for r in count_tokens(spark, path, 9, block_bytes=block_bytes).collect():
        found.setdefault(r["file"].rpartition("/")[2], []).append((r["doc_index"], r["start"], r["n_tokens"]))
    want = {name: [(i, *doc) for i, doc in enumerate(plain_counts(ids, 9))] for name, ids in files.items() if ids}
    assert {name: sorted(docs) for name, docs in found.items()} == want
