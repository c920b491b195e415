"""Exact and near duplicates against brute force, on rows made up for the test."""

import random
import re

import pytest

from shopmetrics.llm import ngram_join
from shopmetrics.llm.components import connected_components
from shopmetrics.llm.exact_dedup import DigestIndex, deduplicate, drop_copies
from shopmetrics.llm.ngram_join import banding, bands_for, drop_near_copies, similarity_join
from shopmetrics.session import new_work_dir

SCHEMA = "doc_id long, text string, kept string, node string"
ROWS = [(5, "a  b", "x", None), (3, "a\tb", "y", None), (9, "a b", "z", None), (1, " a b", None, None), (7, None, None, "n"),
        (2, "", None, None), (None, "alone", None, None), (None, "a b", None, None), (4, "same", "s", "s"), (4, "same", "s", "s"),
        (8, "a\xa0b", None, None)]


@pytest.fixture
def index(spark):
    return DigestIndex(spark, new_work_dir(spark, "index"), buckets=4)


def test_equal_texts(spark, index):
    found = deduplicate(spark.createDataFrame(ROWS, SCHEMA), index).collect()
    groups = {}
    for doc_id, text, *_ in ROWS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    want = [(i, min((j for j in ids if j is not None), default=None), len(ids)) for ids in groups.values() for i in ids]
    assert sorted(map(str, want)) == sorted(str((r["id"], r["keep_id"], r["group_size"])) for r in found)
    assert all(r["kept"] == (r["id"] == r["keep_id"]) for r in found)


def test_later_loads_meet_the_index(spark, index):
    first = spark.createDataFrame([(10, "one"), (11, "two")], "doc_id long, text string")
    second = spark.createDataFrame([(1, "two"), (2, "three"), (3, "three")], "doc_id long, text string")
    assert {r["id"] for r in deduplicate(first, index).where("kept").collect()} == {10, 11}
    again = DigestIndex(spark, new_work_dir(spark, "other"), buckets=4)
    assert again.read().count() == 0
    found = {r["id"]: (r["keep_id"], r["kept"]) for r in deduplicate(second, index).collect()}
    assert found == {1: (11, False), 2: (2, True), 3: (2, False)}
    assert index.read().count() == 3
    assert drop_copies(second, index).count() == 0


def test_one_row_of_each_text_stays_whole(spark, index):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = drop_copies(docs, index)
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(
        map(str, [ROWS[1], ROWS[3], ROWS[5], ROWS[6], ROWS[8], ROWS[10]]))


def test_index_is_read_without_a_shuffle(spark, index):
    deduplicate(spark.createDataFrame([(1, "x")], "doc_id long, text string"), index)
    new = spark.createDataFrame([(b"1", 1)], "digest binary, keep_id long")
    plan = new.hint("merge").join(index.read(), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1


def test_components(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, j) for j in range(101, 140)] + [(200, 200)]
    edges += [(300 + rng.randrange(40), 300 + rng.randrange(40)) for _ in range(25)]
    rng.shuffle(edges)
    root = {n: n for e in edges for n in e if e[0] != e[1]}
    for _ in root:
        for a, b in edges:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == root and len(found) == len(root)


def ngram_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def near_rows():
    """Random word lists with edited copies, a group larger than a block, and odd rows."""
    rng = random.Random(8)
    def fresh(n):
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    rows = []
    for _ in range(25):
        base = fresh(rng.randrange(30, 200))
        for _ in range(rng.randrange(1, 6)):
            words = list(base)
            for _ in range(rng.randrange(0, 4)):
                words[rng.randrange(len(words))] = "edited"
            rows.append(" ".join(words))
    base = fresh(120)
    rows += [" ".join(base[:k % 120] + [f"x{k}"] + base[k % 120 + 1:]) for k in range(300)]
    rows += ["", None, "  ", "a b", "a  b", "a b c", rows[0], rows[0], " ".join(["again"] * 50), " ".join(["again"] * 60)]
    return [(i, text, "clash") for i, text in enumerate(rows)]


@pytest.fixture(scope="module")
def near(spark):
    rows = near_rows()
    sets = [ngram_set(text) for _, text, _ in rows]
    links, root = [0] * len(rows), list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, own in enumerate(sets):
        for j in range(i):
            if own and sets[j] and len(own & sets[j]) / len(own | sets[j]) >= 0.8:
                links[i] += 1
                links[j] += 1
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return rows, links, [find(i) for i in range(len(rows))]


def test_similar_texts_match_brute_force(spark, near):
    rows, links, root = near
    found = similarity_join(spark.createDataFrame(rows, "doc_id long, text string, node string")).collect()
    assert len(found) == len(rows)
    assert {r["id"]: (r["n_links"], r["class_id"]) for r in found} == {i: (links[i], root[i]) for i, _, _ in rows}


def test_cutting_clusters_loses_no_link(spark, near, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 3)  # so that nearly all groups are larger than a block
    rows, links, root = near
    found = similarity_join(spark.createDataFrame(rows, "doc_id long, text string, node string")).collect()
    assert {r["id"]: (r["n_links"], r["class_id"]) for r in found} == {i: (links[i], root[i]) for i, _, _ in rows}


def test_texts_with_common_passages_are_not_compared(spark, monkeypatch):
    """Work on texts that share half their words grows with their number: each meets a few others at most."""
    compared = []
    cut = ngram_join.blocks_of_clusters

    def observed(texts, nodes, clusters, *options):
        members = cut(texts, nodes, clusters, *options)
        compared.append((clusters.groupBy("component").count().agg({"count": "max"}).first()[0],
                         members.groupBy("component").count().agg({"count": "max"}).first()[0]))
        return members

    monkeypatch.setattr(ngram_join, "blocks_of_clusters", observed)
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 16)
    common = " ".join(f"menu{k}" for k in range(100))
    rows = [(i, f"{common} " + " ".join(f"t{i // 2 if i < 20 else i}w{k}" for k in range(100)) + f" {i}") for i in range(1500)]
    found = similarity_join(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["id"]: r["n_links"] for r in found} == {i: int(i < 20) for i, _ in rows}
    before, after = compared[0]
    assert before > 300 and after <= 16


def test_one_row_of_each_near_group_stays(spark, near):
    rows, _, root = near
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    kept = drop_near_copies(docs).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(root))
    assert {tuple(r) for r in kept} <= set(rows)


def test_links_count_once_when_blocks_are_empty(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", 50)  # so that two short texts are cut into several blocks
    rows = [(2 * i + j, " ".join(f"t{i}w{k}" for k in range(100 + j))) for i in range(12) for j in range(2)]
    found = similarity_join(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["id"]: (r["n_links"], r["class_id"]) for r in found} == {i: (1, i - i % 2) for i, _ in rows}


def test_repeated_rows_and_null_ids(spark):
    text = " ".join(map(str, range(30)))
    rows = [(1, text), (1, text), (None, text + " more"), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = similarity_join(docs).collect()
    assert sorted(r["n_links"] for r in found) == [0, 2, 2, 2]
    assert sorted(map(str, map(tuple, drop_near_copies(docs).collect()))) == sorted(map(str, [rows[0], rows[3]]))


def test_empty_table(spark, index):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similarity_join(docs).count() == deduplicate(docs, index).count() == drop_copies(docs, index).count() == 0
    assert drop_near_copies(docs).count() == 0


def test_bands_reach_the_recall():
    bands = bands_for(0.8, 0.9999, 4)
    assert 1 - (1 - 0.8**4) ** bands >= 0.9999 > 1 - (1 - 0.8**4) ** (bands - 1)
    bands, rows = banding(0.8, 0.9999, 32)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.9999 and bands <= 32 < bands_for(0.8, 0.9999, rows + 1)


def test_a_load_repeated_by_name_keeps_the_same_rows(spark, index):
    first = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "doc_id long, text string")
    second = spark.createDataFrame([(4, "b"), (5, "c"), (6, "c")], "doc_id long, text string")

    def kept(docs, load):
        decided = sorted(map(tuple, deduplicate(docs, index, load=load).select("id", "keep_id", "kept").collect()))
        assert sorted(r.doc_id for r in drop_copies(docs, index, load=load).collect()) == [i for i, _, k in decided if k]
        return decided

    for _ in range(2):
        assert kept(first, "monday") == [(1, 1, True), (2, 2, True), (3, 1, False)]
    for _ in range(2):
        assert kept(second, "tuesday") == [(4, 2, False), (5, 5, True), (6, 5, False)]
    assert kept(second, None) == [(4, 2, False), (5, 5, False), (6, 5, False)]
    assert index.read().count() == 3
