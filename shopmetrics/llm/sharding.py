"""Shards that each hold the corpus's mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source. The rank as a fraction of the
source's rows places them on one common line, along which every source is spread evenly; the line
is then cut into shards of equal row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.llm.grouping import blocks_for, numbered_columns, restored_columns, running_rank

SLOT_BYTES = 16
GOLDEN = 0.6180339887498949
RESULTS = ("shard", "slot")


def interleave(docs: DataFrame, shards: int = 40, seed: int = 11, id_col: str = "doc_id",
               source: str = "source") -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (from 0, without gaps) to every row.

    Shards differ by one row at most, and each gets its share of every source, give or take about
    two rows. The columns replace others of their names. A null source is a source of its own.
    The same rows and seed give the same shards; with fewer rows than shards some stay empty.
    """
    given = docs
    docs, (id_col, source) = numbered_columns(docs, id_col, source)
    total = docs.count()
    bits = max(1, blocks_for(total).bit_length())
    rows = (docs.withColumn("_group", F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")))
            .withColumn("_order", F.xxhash64(F.lit(seed), id_col))
            .withColumn("_block", F.shiftrightunsigned("_order", 64 - bits)))
    # Each source starts at a point of its own, or all sources of one row would meet; multiples of the
    # golden ratio spread these points evenly.
    turn = F.row_number().over(Window.partitionBy().orderBy("_group"))
    sizes = rows.groupBy("_group").agg(F.count("*").alias("_size")).withColumn("_start", turn * GOLDEN % 1)
    ranked = running_rank(rows, ["_group"], "_block", ["_order"], "_rank").join(sizes, "_group")
    placed = (ranked.withColumn("_fraction", (F.col("_rank") - 1 + F.col("_start")) / F.col("_size"))
              .withColumn("_block", F.floor(F.col("_fraction") * (1 << bits))))
    lined = running_rank(placed, [], "_block", ["_fraction", "_group", "_order"], "_place")
    shard = F.expr(f"CAST((_place - 1) * {shards} DIV {max(total, 1)} AS INT)")
    slot = F.col("_place") - 1 - F.expr(f"(shard * {total}L + {shards - 1}) DIV {shards}")
    return restored_columns(lined.withColumn("shard", shard).withColumn("slot", slot), given, RESULTS)
