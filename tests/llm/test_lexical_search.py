"""Ranked search against scoring every document for every item by the formula."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shopmetrics.llm import lexical_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, top=10):
    counted = [(i, Counter(terms_of(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    total, length = len(counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in counted:
            damping = 100 - 90 + 90 * c.total() * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 8 * damping)) for t in set(terms_of(text)) & set(c))
            if score > 0:
                scores.append((-score, i is None, i, score))
        rows += [(item, rank, s[2], s[3]) for rank, s in enumerate(sorted(scores)[:top], 1)]
    return rows


def made_up(rng, n, longest):
    words = ["alpha", "Beta", "GAMMA", "delta", "ñu", "Ñu", "x9", "42", "the", "THE", "of", "été", "a-b", "_", "…"]
    return [" ".join(rng.choices(words + [f"w{rng.randrange(40)}"], k=rng.randrange(longest))) for _ in range(n)]


@pytest.mark.parametrize("block_terms", [12, 20_000])
def test_search_matches_plain_scoring(spark, block_terms):
    rng = random.Random(3)
    texts = [*made_up(rng, 150, 30), None, "", "  ..", "alpha beta", "alpha beta", "alpha " * 90_000]
    docs = [*enumerate(texts), (None, "alpha beta")]
    items = [*enumerate(made_up(rng, 12, 9)), (50, None), (51, "nowhere"), (52, ""), (None, "alpha delta"), (53, "alpha beta gamma")]
    found = search.search(spark.createDataFrame([(i, t, 0, 0) for i, t in docs], "doc_id int, text string, id int, terms int").repartition(3),
                          spark.createDataFrame(items, "item_id int, text string"), block_terms=block_terms)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, plain_search(docs, items)))


def test_graph_adds_shared_terms_once():
    rng = np.random.default_rng(4)
    common = set(range(10))
    items = [common | set(rng.integers(10, 60, 5).tolist()) for _ in range(30)] + [set(), {3}, common]
    graph = search.shared_sums(items, 60)
    values = np.zeros(graph.size, dtype=np.int64)
    values[:60] = rng.integers(1, 1000, 60)
    for node, a, b in graph.steps:
        values[node] = values[a] + values[b]
    for i, item in enumerate(items):
        assert values[graph.parts[graph.first[i]:graph.first[i + 1]]].sum() == sum(values[t] for t in item)
    additions = sum(len(node) for node, _, _ in graph.steps) + len(graph.parts) - len(items)
    assert additions < sum(map(len, items)) / 2


@pytest.mark.parametrize("docs,items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])])
def test_nothing_to_find(spark, docs, items):
    found = search.search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert found.count() == 0
