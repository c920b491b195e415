"""From raw documents to token ids, in stages that are each written and read again.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with their columns;
the last returns their token ids. :func:`run` applies the stages to ``<data_dir>/documents.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.llm import byte_bpe
from shopmetrics.llm.exact_dedup import DigestIndex, drop_copies
from shopmetrics.llm.jobs import BYTE_VOCABULARY, tokenizer_file
from shopmetrics.llm.mixing import take_mix
from shopmetrics.llm.ngram_join import drop_near_copies
from shopmetrics.llm.repetition import keep_good
from shopmetrics.session import new_work_dir
from shopmetrics.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop short, repetitive and symbol-ridden documents."""
    return keep_good(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_copies(docs, DigestIndex(spark, new_work_dir(spark, "digest-index")))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_copies(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the target weights of the sources ask for."""
    return take_mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the text of every document by its byte-level BPE ids."""
    return byte_bpe.encode_texts(docs, tokenizer_file(BYTE_VOCABULARY))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages and return what the last one wrote."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
