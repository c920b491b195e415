"""Token counts of the documents in flat token files.

Such a file is nothing but ids of fixed width, each document closed by an end-of-document id; it has
no index. Blocks of the files are searched for that id independently, and the documents that
cross from one block into the next are stitched by a prefix scan over one row for each block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
#: Spark's names of a scheme that pyarrow calls s3.
S3_SCHEME = re.compile("^s3[an]:")
ROWS_AT_ONCE = 100_000


def count_tokens(spark: SparkSession, path: str, end_id: int, id_type: str = "<u2",
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(file, doc_index, start, n_tokens)`` of every document in the files below ``path``.

    ``doc_index`` counts the documents of a file from 0, ``start`` is the position of its first id in
    the file, and ``n_tokens`` leaves the end id out. Ids after a file's last end id are a document
    too. Two end ids in a row enclose an empty document; an empty file has none. Bytes after the
    last whole id are ignored. The files can be in any store that pyarrow opens by its URI.
    """
    width = np.dtype(id_type).itemsize
    block_ids = max(1, block_bytes // width)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select(F.col("path").alias("file"), F.expr(f"length DIV {width}").alias("ids")).where("ids > 0"))
    blocks = files.select("file", "ids", F.explode(F.expr(f"sequence(0L, (ids - 1) DIV {block_ids})")).alias("block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, total, block in zip(*(batch.column(c).to_pylist() for c in ("file", "ids", "block"))):
                store, name = fs.FileSystem.from_uri(S3_SCHEME.sub("s3:", file))
                first = block * block_ids
                with store.open_input_file(name) as source:
                    data = source.read_at(min(block_ids, total - first) * width, first * width)
                ends = np.flatnonzero(np.frombuffer(data, dtype=id_type) == end_id) + first
                for i in range(0, len(ends), ROWS_AT_ONCE):
                    part = ends[i:i + ROWS_AT_ONCE]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file] * len(part)), pa.array(np.full(len(part), block)),
                         pa.array(np.arange(i, i + len(part))), pa.array(part)], names=["file", "block", "nth", "end"])

    found = (blocks.repartition(F.col("file"), F.col("block"))
             .mapInArrow(search, "file string, block long, nth long, end long"))
    return stitch(found, files)


def stitch(found: DataFrame, files: DataFrame) -> DataFrame:
    """Documents from the end ids ``(file, block, nth, end)`` of all blocks and ``(file, ids)``."""
    own = Window.partitionBy("file", "block").orderBy("nth")
    rows = found.withColumn("previous", F.lag("end").over(own))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = found.groupBy("file", "block").agg(F.count("*").alias("docs"), F.max("end").alias("last"))
    before = blocks.select("file", "block", F.coalesce(F.sum("docs").over(earlier), F.lit(0)).alias("docs_before"),
                           F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("end_before"))
    start = F.coalesce("previous", "end_before") + 1
    closed = rows.join(before, ["file", "block"]).select(
        "file", (F.col("docs_before") + F.col("nth")).alias("doc_index"), start.alias("start"),
        (F.col("end") - start).alias("n_tokens"))
    totals = blocks.groupBy("file").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))
    open_ = files.join(totals, "file", "left").select(
        "file", F.coalesce("docs", F.lit(0)).alias("doc_index"), (F.coalesce("last", F.lit(-1)) + 1).alias("start"),
        (F.col("ids") - F.coalesce("last", F.lit(-1)) - 1).alias("n_tokens")).where("n_tokens > 0")
    return closed.unionByName(open_)
