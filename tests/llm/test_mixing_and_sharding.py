"""Source mixtures and shards, on rows made up for the test."""

import random

import pytest

from shopmetrics.llm.mixing import mix_sources, source_targets, take_mix
from shopmetrics.llm.sharding import interleave

SCHEMA = "doc_id long, text string, source string, size string, slot string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = ["b"] * 400 + ["a"] * 200 + ["c"] * 150 + [None] * 50 + [f"single{i}" for i in range(40)]
    rows = [(i, " ".join(["w"] * rng.randrange(1, 60)), s, "clash", "clash") for i, s in enumerate(sources)]
    rows += [(None, None, "a", None, None), (5, "", "b", None, None), (5, "", "b", None, None), (9000, " \t", "empty", None, None)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def plain_targets(sizes, weights, limit):
    """Share the total by weight again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = {}, float(sum(sizes.values())), set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > limit * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: limit * sizes[s] for s in full}
        left -= sum(limit * sizes[s] for s in full)
        open_ -= full
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, None: 100}, {"a": 1000, "b": 5, "c": 1, "d": 300, None: 2}, {"only": 7}, {"a": 0, "b": 10, "c": 0}])
def test_targets(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r["source"]: r["target"] for r in source_targets(table, (1, 2, 3), 3.0).collect()}
    assert found == pytest.approx(plain_targets(sizes, (1, 2, 3), 3.0))


def test_mix_comes_near_its_targets(docs):
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count() and rows[0].asDict().keys() == {
        "doc_id", "text", "source", "slot", "size", "source_size", "target", "copies"}
    by_source = {}
    for r in rows:
        assert r["size"] == len((r["text"] or "").split()) and 0 <= r["copies"] <= 3
        by_source.setdefault(r["source"], []).append(r)
    for own in by_source.values():
        assert {r["source_size"] for r in own} == {sum(r["size"] for r in own)}
        taken = sum(r["size"] * r["copies"] for r in own)
        assert abs(taken - own[0]["target"]) <= 1.5 * max(r["size"] for r in own)


def test_mix_repeats_whole_rows(docs):
    expected = {}
    for r in mix_sources(docs).where("doc_id IS NOT NULL AND doc_id <> 5").collect():
        expected[r["doc_id"]] = r["copies"]
    taken = take_mix(docs)
    assert taken.columns == docs.columns
    counts = {r["doc_id"]: r["count"] for r in taken.groupBy("doc_id").count().collect()}
    assert {i: counts.get(i, 0) for i in expected} == expected


def test_shards_are_even_and_alike(docs):
    n = docs.count()
    rows = interleave(docs, shards=7).collect()
    assert len(rows) == n
    slots, sources = {}, {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        sources.setdefault(r["source"], [0] * 7)[r["shard"]] += 1
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert {len(own) for own in slots.values()} <= {n // 7, n // 7 + 1} and set(slots) == set(range(7))
    assert all(abs(count - sum(own) / 7) <= 2 for own in sources.values() for count in own)


def test_reruns_agree(docs):
    def places(df):
        return {r["doc_id"]: (r["shard"], r["slot"]) for r in interleave(df, shards=7).where("doc_id <> 5").collect()}

    assert places(docs) == places(docs.repartition(5))
    assert sorted(mix_sources(docs).select("doc_id", "copies").collect(), key=str) == sorted(
        mix_sources(docs.repartition(3)).select("doc_id", "copies").collect(), key=str)


def test_few_rows_and_none(spark, docs):
    few = interleave(docs.where("doc_id < 3"), shards=40).collect()
    assert sorted(r["slot"] for r in few) == [0, 0, 0] and len({r["shard"] for r in few}) == 3
    none = docs.limit(0)
    assert interleave(none).count() == mix_sources(none).count() == take_mix(none).count() == 0
