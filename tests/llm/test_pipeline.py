"""The document pipeline, on the test tables and on rows made up for the test."""

import os
import random

import pytest

import corpus_pipeline
from shopmetrics.llm.repetition import judge_quality, keep_good

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, n_words string"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_hand_on_documents(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = stage(spark, docs, data_dir)
        assert docs.columns == columns, name
        assert docs.exceptAll(before).isEmpty() or name == "source mix", name
    tokens = corpus_pipeline.run(spark, data_dir)
    assert tokens.where("n_tokens <= 0 OR token_ids IS NULL").isEmpty() and tokens.count() > 0


@pytest.fixture(scope="module")
def odd_rows(spark):
    rng = random.Random(4)

    def words(n):
        return " ".join(f"w{rng.randrange(9999)}" for _ in range(n))

    good = [words(40) for _ in range(20)]
    rows = [(i, text, "en", "a", 1, "clash", "clash") for i, text in enumerate(good)]
    rows += [rows[0], (None, None, None, None, None, None, None), (50, "", None, None, None, None, None),
             (None, good[3], None, None, None, None, None), (51, "x" * 300_000, None, None, None, None, None),
             (52, words(60_000), None, "long", None, None, None), (53, "spam ham " * 40, "en", "a", 1, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_stages_take_odd_rows(spark, odd_rows):
    docs = odd_rows
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_rows.limit(0), "").isEmpty(), name
        docs = stage(spark, docs, "")
        if name == "quality rules":
            assert docs.count() == 23  # the good texts with both repeats, and the long one
        if name == "exact dedup":
            assert sorted(r["doc_id"] for r in docs.collect()) == [*range(20), 52]
    assert {"kept", "n_words", "n_tokens", "token_ids"} <= set(docs.columns)


def test_quality_facts_replace_columns_of_their_name(spark, odd_rows):
    judged = judge_quality(odd_rows)
    assert judged.count() == odd_rows.count() and len(set(judged.columns)) == len(judged.columns)
    assert {r["n_words"] for r in judged.where("text IS NULL OR text = ''").collect()} == {0}
    assert keep_good(odd_rows).columns == odd_rows.columns
