"""Columns of the input stay, whatever they are called."""

import pytest
from pyspark.sql import functions as F

from shopmetrics.llm.exact_dedup import DigestIndex, drop_copies
from shopmetrics.llm.mixing import mix_sources
from shopmetrics.llm.ngram_join import drop_near_copies
from shopmetrics.llm.sharding import interleave
from shopmetrics.llm.url_filter import UrlRule, judge_urls
from shopmetrics.session import new_work_dir

EXTRA = ["name", "_host", "_path", "_group", "_order", "_block", "_size", "_before", "_place", "_start", "_rank", "_fraction",
         "_offset", "_content", "_of", "_id", "_row", "stays", "id", "key", "_c0"]


@pytest.mark.parametrize("operator", [
    lambda docs: judge_urls(docs, (UrlRule("block", "net"),), "text"), mix_sources, interleave, drop_near_copies,
    lambda docs: drop_copies(docs, DigestIndex(docs.sparkSession, new_work_dir(docs.sparkSession, "digest-index")))],
    ids=["judge_urls", "mix_sources", "interleave", "drop_near_copies", "drop_copies"])
def test_extra_columns_stay(spark, operator):
    rows = [(1, "http://a.net/x y", "s"), (2, "http://b.org/ some words", "t"), (2, "http://b.org/ some words", "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").select(
        "*", *(F.lit(f"kept {name}").alias(name) for name in EXTRA))
    found = operator(docs).collect()
    assert {r.doc_id for r in found} == {1, 2}
    assert all(r[name] == f"kept {name}" for r in found for name in EXTRA)
