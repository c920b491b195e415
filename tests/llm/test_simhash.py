"""SimHash fingerprints and their links, against comparing every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopmetrics.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [simhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(ids, values):
    """Smallest id reachable over links, by comparing all pairs."""
    values = np.array(values, dtype=np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3
    label = np.arange(len(values))
    while True:
        least = np.where(near, label[None, :], len(values)).min(axis=1)
        if (least == label).all():
            break
        label = least
    smallest = {}
    for i, group in zip(ids, label):
        smallest[group] = min(i, smallest.get(group, i))
    return [smallest[group] for group in label]


def flip(value, bits):
    for bit in bits:
        value ^= 1 << int(bit)
    return value


def test_every_word_is_near_one_codeword_and_neighbours_share_a_key():
    rng = np.random.default_rng(5)
    words = rng.integers(0, 1 << 23, 3000)
    own = simhash.nearby_codewords(words)
    for bit in range(23):
        other = simhash.nearby_codewords(words ^ (1 << bit))
        common = (own[:, :, None] == other[:, None, :]) & (own[:, :, None] >= 0)
        assert common.any(axis=(1, 2)).all()


def test_fingerprints_up_to_three_bits_apart_share_a_key():
    rng = np.random.default_rng(6)
    for _ in range(400):
        value = int(rng.integers(0, 1 << 63)) * 2 + int(rng.integers(0, 2))
        near = flip(value, rng.choice(64, rng.integers(0, 4), replace=False))
        rows, keys = simhash.fuzzy_keys(np.array([value, near], dtype=np.uint64))
        assert set(keys[rows == 0]) & set(keys[rows == 1])


TEXTS = ["", None, "  \n", "one", "One two", "one TWO\tthree", "a b c d e f g a b c d", "Ünï ÉÀ é ß",
         "x " * 70000, "many different words " + " ".join(map(str, range(3000)))]


def test_fingerprint_matches_plain_definition_and_spark_hash(spark):
    for text in TEXTS:
        assert simhash.fingerprint(text and text.encode()) == plain_fingerprint(text)
    lone = spark.createDataFrame([("one two three",)], "text string").select(F.xxhash64("text")).first()[0]
    assert simhash.fingerprint(b"ONE  two three") == lone % 2**64


@pytest.mark.parametrize("small_bucket", [2, 64])
def test_links_connect_what_comparing_all_pairs_connects(spark, small_bucket):
    rng = np.random.default_rng(7)
    values = {int(v) for v in rng.integers(0, 1 << 63, 300)}
    centre = 0x9234_5678_9ABC_DEF0
    values |= {flip(centre, rng.choice(20, rng.integers(0, 5), replace=False)) for _ in range(300)}
    chain = 1 << 40
    for step in range(0, 60, 3):  # each three bits from the next
        chain = flip(chain, range(step, step + 3))
        values.add(chain)
    values = sorted(values)
    nodes = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "node long")
    links = simhash.similar_fingerprints(nodes, small_bucket)
    assert links.where("bit_count(a ^ b) > 3").isEmpty()
    found = dict(simhash.connected_components(links).collect())
    groups = {}
    for value, group in zip(values, plain_groups(range(len(values)), values)):
        groups.setdefault(group, set()).add(found.get(value - (1 << 64) if value >> 63 else value, value))
    assert all(len(g) == 1 for g in groups.values())
    assert len(set.union(*groups.values())) == len(groups)


def test_groups_of_odd_rows(spark):
    texts = [*TEXTS, TEXTS[-1], TEXTS[-1] + " more", None]
    ids = [*range(20, 20 + len(texts) - 1), None]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in zip(ids, texts)], "doc_id int, text string, node int, fingerprint int")
    rows = simhash.fingerprint_groups(docs).collect()
    assert sorted(map(str, (r.id for r in rows))) == sorted(map(str, ids))
    values = [plain_fingerprint(t) for t in texts[:-1]]
    expected = dict(zip(ids, plain_groups(ids[:-1], values)))
    for row in rows:
        assert row.component_id == expected.get(row.id, 20)
        if row.id is not None:
            assert row.fingerprint % 2**64 == values[row.id - 20]


def test_empty_table(spark):
    assert simhash.fingerprint_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
