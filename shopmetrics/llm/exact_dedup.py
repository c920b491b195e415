"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A new load is compared with it by a
sort-merge anti-join that shuffles only the load's digests, never the index, and the digests not
seen before are appended. A load that is given a name can be repeated after a crash: what an earlier attempt
has appended counts as new.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.grouping import keep_one_each
from shopmetrics.session import new_work_dir

SPACE_RUN = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of ASCII white space as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUN, " "), 256))


class DigestIndex:
    """Digests of every text kept so far, with the id of the row that holds the text.

    ``path`` is a folder that all executors reach. A later session that names the same path and
    number of buckets goes on with the same index.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.buckets = buckets
        self.table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        quoted = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, load STRING) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{quoted}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, digests: DataFrame, load: str | None = None) -> DataFrame:
        """Append the rows ``(digest, keep_id)`` whose digest no other load has brought, and return those rows.

        Digests must not repeat within ``digests``. What an earlier attempt of the same ``load`` has
        appended is returned too, and not appended again.
        """
        known = self.read()
        if load is not None:
            earlier = known.where(F.col("load") == load)
            known = known.where(~F.col("load").eqNullSafe(F.lit(load)))
        path = new_work_dir(self.spark, "new-digests")
        digests.select("digest", "keep_id").hint("merge").join(known, "digest", "left_anti").write.parquet(path)
        new = self.spark.read.parquet(path)
        missing = new if load is None else new.hint("merge").join(earlier, "digest", "left_anti")
        missing.withColumn("load", F.lit(load or uuid.uuid4().hex)).repartition(self.buckets, "digest").write.insertInto(self.table)
        return new


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text: str = "text",
                load: str | None = None) -> DataFrame:
    """Decide for every row whether it stays: ``(id, digest, keep_id, group_size, kept)``.

    Rows are equal when their texts are, white space runs counting as one space. ``keep_id`` is the
    id of the row that stays: of an earlier load if the index has the text, else the smallest id of
    this load. ``group_size`` counts the equal rows of this load. ``kept`` holds for the row that
    stays (for each of them, if the same id and text come twice). A group without any id has a null
    ``keep_id`` and keeps all its rows. Repeating a named ``load`` gives the same rows again.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "exact-dedup")
    docs.select(F.col(id_col).alias("id"), text_digest(F.col(text)).alias("digest")).write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")
    first = digests.groupBy("digest").agg(F.min("id").cast("bigint").alias("keep_id"), F.count("*").alias("group_size"))
    first.write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    new = index.add(first, load).select("digest", F.lit(True).alias("new"))
    known = index.read().select("digest", "keep_id")
    groups = (first.drop("keep_id").hint("merge").join(known, "digest")
              .join(new, "digest", "left").withColumn("new", F.coalesce("new", F.lit(False))))
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    return digests.join(groups, "digest").select(
        "id", "digest", "keep_id", "group_size", (F.col("new") & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"))


def drop_copies(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text: str = "text",
                load: str | None = None) -> DataFrame:
    """The rows whose text the index did not have, one for each text, with all their columns.

    Of equal texts the row with the smallest id stays; a null id counts as the largest, and of rows
    that repeat an id one stays. The kept texts are appended to the index. Repeating a named ``load`` gives the same rows again.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "distinct-texts")
    docs.select(F.col(id_col).alias("id"), text_digest(F.col(text)).alias("content")).write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")
    new = index.add(digests.groupBy(F.col("content").alias("digest")).agg(F.min("id").cast("bigint").alias("keep_id")), load)
    new = new.select(F.col("digest").alias("content"), F.lit(False).alias("seen"))
    rows = digests.join(new, "content", "left").select(
        "id", "content", F.col("content").alias("group"), F.coalesce("seen", F.lit(True)).alias("seen"))
    return keep_one_each(docs, text_digest(F.col(text)), rows, id_col)
