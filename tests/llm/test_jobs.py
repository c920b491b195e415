"""Result columns of the jobs, worked out again in plain Python for a small folder of made-up tables."""

import hashlib
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from shopmetrics.llm import byte_bpe, jobs

# Repeated texts that differ in white space only, nulls in every column, no words, other scripts.
DOCS = [(1, "one  two\tthree", "b"), (2, "one two three", "a"), (3, None, None), (4, "", "a"), (5, " \n", "a"), (6, "\t ", "c"),
        (7, "naïve café 北京 x", None), (8, "<|endoftext|> you'll see " * 40, "a"), (9, "one two three ", "b"),
        *((i, f"page {i} says " + "word " * (i % 13), "abcd"[i % 4]) for i in range(10, 90))]


def as_bytes(ids):
    return np.array(ids, dtype="<u4").tobytes()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(DOCS, "doc_id long, text string, source string").write.parquet(f"{path}/documents.parquet")
    labels = [(i, i % 2) for i, _, _ in DOCS]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def rows_of(job, spark, folder):
    rows = {row["doc_id"]: row for row in job(spark, folder).collect()}
    assert rows.keys() == {i for i, _, _ in DOCS}
    return rows


def test_exact_copies(spark, folder):
    plain = {i: re.sub(r"[\x20\x09-\x0d]+", " ", text or "") for i, text, _ in DOCS}
    sizes = Counter(plain.values())
    for i, row in rows_of(jobs.exact_copies, spark, folder).items():
        keep = min(j for j, text in plain.items() if text == plain[i])
        assert tuple(row[:5]) == (i, keep, sizes[plain[i]], keep == i, hashlib.sha256(plain[i].encode()).hexdigest())


def test_byte_tokens(spark, folder):
    ranks = byte_bpe.read_ranks(Path(os.environ["TOKENIZER_DIR"], jobs.BYTE_VOCABULARY).read_bytes())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = rows_of(jobs.byte_tokens, spark, folder)
    for i, text, _ in DOCS:
        ids = library.encode_ordinary(text or "")
        assert tuple(found[i][:4]) == (i, len(ids), hashlib.sha256(as_bytes(ids)).hexdigest(),
                                       hashlib.sha256((text or "").encode()).hexdigest())


def test_stored_tokens(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_TOKENIZER))
    found = rows_of(jobs.stored_tokens, spark, folder)
    start = 0
    for i, text, _ in DOCS:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, jobs.END_ID]
        row = found[i]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(as_bytes(ids)))
        start += len(ids)


def test_toxic_documents(spark, folder):
    for i, row in rows_of(jobs.toxic_documents, spark, folder).items():
        assert row["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)


def test_source_mix(spark, folder):
    size = {i: len(re.findall(r"[^\x20\x09-\x0d]+", text or "")) for i, text, _ in DOCS}
    total = Counter()
    for i, _, source in DOCS:
        total[source] += size[i]
    # Sources without words are full at once; what they can't take goes to the others by weight.
    weights = dict(zip([*sorted(s for s in total if s is not None), None], [1, 2, 3] * len(total)))
    target, open_, left = {}, set(total), sum(total.values())
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level > 3 * total[s]}
        target |= {s: 3 * total[s] for s in full} if full else {s: weights[s] * level for s in open_}
        left -= sum(3 * total[s] for s in full)
        open_ = open_ - full if full else set()
    taken = Counter()
    found = rows_of(jobs.source_mix, spark, folder)
    for i, _, source in DOCS:
        row = found[i]
        assert (row["size"], row["source_size"]) == (size[i], total[source])
        assert row["target"] == pytest.approx(target[source])
        assert row["taken"] % max(size[i], 1) == 0 and row["taken"] <= 3 * size[i]
        taken[source] += row["taken"]
    assert all(abs(taken[s] - target[s]) <= 3 * max(size.values()) for s in total)


def test_balanced_shards(spark, folder):
    slots = {}
    found = rows_of(jobs.balanced_shards, spark, folder)
    for i, text, _ in DOCS:
        data, row = (text or "").encode(), found[i]
        assert (row["size"], row["text_crc32"], row["law"]) == (len(data) + 16, zlib.crc32(data), "rows")
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert slots.keys() == set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {len(DOCS) // 40, len(DOCS) // 40 + 1}
