"""The operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)``, reads whole tables named ``<data_dir>/<table>.parquet`` and
returns a row for every row of its table, or the best matches in it. Tokenizer files come from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm import (alignment, byte_bpe, lexical_search, mixing, ngram_join, repetition, sharding, simhash,
                             token_files, toxicity, url_filter)
from shopmetrics.llm.exact_dedup import DigestIndex, deduplicate
from shopmetrics.session import new_work_dir
from shopmetrics.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
URL_RULES = (
    url_filter.UrlRule("block", "net"),
    url_filter.UrlRule("allow", "example.net", "/en/"),
    url_filter.UrlRule("block", "example.com", "/de/"),
    url_filter.UrlRule("allow", "org", "/fr/"),
)
TOXIC_FROM = 0.7


def tokenizer_file(name: str) -> bytes:
    """Content of a tokenizer file, read where the job is started and sent along with it."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat a text, and which one of each text stays."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    decided = deduplicate(docs, DigestIndex(spark, new_work_dir(spark, "digest-index")))
    return decided.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                          F.lower(F.hex("digest")).alias("text_sha256"))


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text that they decode to."""
    vocabulary = tokenizer_file(BYTE_VOCABULARY)
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    decoded = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or else by the language model."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url"])
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group and number of similar documents of every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return ngram_join.similarity_join(docs).select(
        F.col("id").alias("doc_id"), "class_id", "n_links", "copy_id", "n_copies")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the ids is held out of training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"]).where(~held_out)
    scored = toxicity.score_toxicity(docs, labels.withColumnRenamed("doc_id", "id"))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "worst_sentence", "worst_score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into the mix of all sources."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])
    return mixing.mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition facts of every document and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return repetition.judge_quality(docs).drop("text")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to Parquet and return where each document lies."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(docs, path, tokenizer_file(WORD_TOKENIZER).decode(), END_ID)
    return token_files.token_layout(spark, path).withColumnRenamed("id", "doc_id")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document; shards have equal row counts and the same mixture."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "source"]).select(
        "doc_id", "source", (F.octet_length(text) + sharding.SLOT_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return sharding.interleave(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def fingerprint_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of every document and the smallest id among those with similar fingerprints."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return simhash.fingerprint_groups(docs).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return lexical_search.search(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer cover every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    aligned = alignment.align_tokens(docs, tokenizer_file(BYTE_TOKENIZER).decode(), tokenizer_file(PIECE_MODEL))
    return aligned.withColumnRenamed("id", "doc_id")
