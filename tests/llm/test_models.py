"""URL filter and toxicity model: rules by example, models by held-out accuracy on made-up rows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shopmetrics.llm.toxicity import noisy_or, score_toxicity, text_scores, train
from shopmetrics.llm.url_filter import UrlRule, judge_urls

RULES = (UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/"), UrlRule("block", "bad.org", "/x"))


@pytest.mark.parametrize(("url", "host", "path", "rule", "verdict"), [
    ("http://Example.NET/en/1?q#f", "example.net", "/en/1", "example.net/en/", "allow"),
    ("http://a.example.net/de/", "a.example.net", "/de/", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("https://bad.org/xyz", "bad.org", "/xyz", "bad.org/x", "block"),
    ("https://notbad.org/xyz", "notbad.org", "/xyz", None, None),
    ("x://y://a.net/", "y:", "//a.net/", None, None),
    ("http://a.net?u=/en/", "a.net", "", None, None),
    ("http://É.net/\nx#", "É.net", "/\nx", "net/", "block"),
    ("a.net/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
])
def test_rules(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "clash", 7)], "page_id int, url string, host string, score int")
    row = judge_urls(pages, RULES).first()
    assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
    assert row["verdict"] == verdict or verdict is None and row["verdict"] in ("allow", "block")


def test_model_separates_urls_without_a_rule(spark):
    rng = random.Random(3)
    good, bad = ["garden", "history", "science", "library"], ["casino", "jackpot", "pills", "xxxbet"]
    rows = []
    for i in range(1500):
        spam = rng.random() < 0.4
        words = "-".join(rng.choice(bad if spam else good) for _ in range(3))
        top = rng.choice(["com", "net" if spam else "edu"])
        rows.append((i, f"http://{words}.{top}/{rng.randrange(99)}", spam))
    pages = spark.createDataFrame(rows, "page_id int, url string, spam boolean")
    judged = judge_urls(pages, (UrlRule("block", "net"), UrlRule("allow", "edu"))).where("rule IS NULL").collect()
    assert np.mean([(r["verdict"] == "block") == r["spam"] for r in judged]) > 0.95


def test_model_grows_with_the_ruled_urls(spark):
    """Each verdict has thousands of made-up words of its own, which only exact counts keep apart."""
    rng = random.Random(5)
    words = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(25_000)] for _ in range(2)]
    rows = [(f"http://{words[spam][i]}{words[spam][-i]}.{'net' if spam else 'edu'}/", spam) for spam in (0, 1) for i in range(25_000)]
    rows += [(f"http://{rng.choice(words[spam])}{rng.choice(words[spam])}.com/", spam) for spam in (0, 1) for _ in range(500)]
    pages = spark.createDataFrame(rows, "url string, spam int")
    judged = judge_urls(pages, (UrlRule("block", "net"), UrlRule("allow", "edu"))).where("rule IS NULL").collect()
    assert np.mean([(r["verdict"] == "block") == r["spam"] for r in judged]) > 0.98


def test_model_reads_query_and_fragment(spark):
    rows = [(f"http://shop{i % 7}.{top}/{mark}{word}={i}",) for i in range(300)
            for top, word in (("net", "casino"), ("edu", "lesson")) for mark in "?#"]
    asked = [("http://shop.com/?casino=1", "block"), ("http://shop.com/?lesson=1", "allow"),
             ("http://shop.com/#casino=1", "block"), ("http://shop.com/#lesson=1", "allow")]
    pages = spark.createDataFrame(rows + [(url,) for url, _ in asked], "url string")
    judged = judge_urls(pages, (UrlRule("block", "net"), UrlRule("allow", "edu"))).where("rule IS NULL").collect()
    assert {(r["url"], r["verdict"]) for r in judged} == set(asked)


def test_no_urls(spark):
    assert judge_urls(spark.createDataFrame([], "page_id int, url string"), RULES).count() == 0


def made_up_texts(n):
    """Sentences of neutral words; toxic texts hold one sentence with a made-up insult."""
    rng = random.Random(9)
    rows = []
    for i in range(n):
        toxic = i % 4 == 0
        parts = [" ".join(f"word{rng.randrange(300)}" for _ in range(6)) for _ in range(rng.randrange(2, 12))]
        if toxic:
            parts.insert(rng.randrange(len(parts)), f"you {rng.choice(['Grumblefoot', 'snotgobbler', 'grumbleface'])} there")
        rows.append((i, ". ".join(parts) + ".", int(toxic)))
    return rows


def test_documents_and_sentences(spark):
    rows = made_up_texts(900)
    docs = spark.createDataFrame([(i, text, "clash") for i, text, _ in rows] + [(None, None, None), (5000, "", None), (5001, "?! ", None)],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i < 600] + [(None, 1), (7, None)], "id long, toxic int")
    found = score_toxicity(docs, labels).collect()
    assert len(found) == len(rows) + 3
    by_id = {r["doc_id"]: r for r in found}
    held_out = [(by_id[i], toxic) for i, _, toxic in rows if i >= 600]
    assert np.mean([(r["score"] >= 0.7) == bool(toxic) for r, toxic in held_out]) > 0.97
    assert all("there" in r["worst_sentence"] for r, toxic in held_out if toxic and r["score"] >= 0.7)
    assert all(by_id[i]["score"] == 0 and by_id[i]["worst_sentence"] is None for i in (None, 5000, 5001))


def test_long_clean_text_is_not_toxic(spark):
    rows = made_up_texts(900)
    long = ". ".join(f"word{i % 300} word{i % 7} word{i % 11}" for i in range(5000))
    docs = spark.createDataFrame([(i, text) for i, text, _ in rows] + [(-1, long)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], "id long, toxic int")
    assert score_toxicity(docs, labels).where("doc_id = -1").first()["score"] < 0.7


def test_doubtful_sentences_never_add_up_to_toxic():
    """Sentences of 2% each: 50,000 of them in one text, 1 in another, and 50,000 with one toxic sentence in the last."""
    logits = np.full(100_002, -3.9)
    logits[-1] = 3.0
    text = np.repeat([0, 1, 2], [50_000, 1, 50_001])
    long, short, toxic = text_scores(logits, text, 3)
    assert 0.015 < short < long < 0.1
    assert toxic > 0.95
    assert noisy_or(logits, text, 3)[0] > 900


def test_long_texts_train_the_model(spark):
    """All labelled texts have over 50,000 characters; the toxic ones hold a made-up insult."""
    rng = random.Random(4)
    rows = [(i, " ".join(f"word{rng.randrange(300)}" for _ in range(8000)) + ("." if i % 3 else ". You grumblefoot there."), int(i % 3 == 0))
            for i in range(90)]
    docs = spark.createDataFrame([(i, text) for i, text, _ in rows] + [(-1, "you grumblefoot")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], "id long, toxic int")
    assert score_toxicity(docs, labels).where("doc_id = -1").first()["score"] >= 0.7


@pytest.mark.parametrize(("labels", "low", "high"), [([], 0, 0.01), ([0, 0], 0, 0.01), ([1, 1], 0.99, 1)])
def test_one_sided_labels(labels, low, high):
    weights = train(pa.array(["some text"] * len(labels), type=pa.string()), np.array(labels, dtype=bool))
    assert low <= 1 / (1 + np.exp(-weights[-1])) <= high
