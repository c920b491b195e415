"""Mixing sources to target weights by systematic sampling.

Each document of a source expects the same number of copies: the source's target size over its
size. The expected copies are summed up along the source, a random offset is added once, and
a document is emitted once for every whole number that the sum crosses at it. Documents are taken
in order of size, so that large and small ones are drawn evenly and the words taken come close to
the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.binding import with_bound
from shopmetrics.llm.grouping import block_offsets, blocks_for, numbered_columns, restored_columns
from shopmetrics.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"
CLASSES_PER_DOUBLING = 4
RESULTS = ("size", "source_size", "target", "copies")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], limit: float) -> DataFrame:
    """Add ``target`` to one row for each source: ``(source, source_size)``.

    Sources take the weights in turn, in code point order with null last, and share the total size
    by weight. No target exceeds ``limit`` times its source's size; what a source cannot take goes
    to the others by weight. The targets are then ``min(cap, level * weight)`` for one common level,
    found by closing sources in the order in which a rising level reaches their caps.
    """
    by_name = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*(F.lit(float(w)) for w in weights))
    filling = Window.partitionBy().orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    closed, open_ = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.withColumn("_weight", F.element_at(turn, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
        .withColumn("_cap", F.col("source_size") * float(limit))
        .withColumn("_level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(closed), F.lit(0.0)))
                    / F.sum("_weight").over(open_))
        .withColumn("target", F.least("_cap", F.max("_level").over(everything) * F.col("_weight")))
        .drop("_weight", "_cap", "_level"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), limit: float = 3.0, seed: int = 7,
                id_col: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``copies`` to every row.

    ``copies`` is how often the mix takes the document, at most ``limit`` times rounded up; the
    columns replace others of their names. The same rows and seed give the same copies. A null text
    has size 0, a null source is a source of its own, and a source without words gets no copies.
    """
    spark = docs.sparkSession
    given = docs
    docs, (id_col, text, source) = numbered_columns(docs, id_col, text, source)
    parts = blocks_for(docs.count()) // (4 * CLASSES_PER_DOUBLING) + 1  # of each size class
    group = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    size_class = F.floor(F.log2(F.col("_size") + 1) * CLASSES_PER_DOUBLING)
    rows = (with_bound(docs, docs.columns, _size=word_count(F.col(text)))
            .withColumn("_group", group)
            .withColumn("_order", F.xxhash64(F.lit(seed), id_col))
            .withColumn("_block", size_class * parts + F.pmod("_order", F.lit(parts))))

    path = new_work_dir(spark, "mix-blocks")
    rows.groupBy("_group", "_block").agg(
        F.first(source).alias("source"), F.count("*").alias("_rows"), F.sum("_size").alias("_words")).write.parquet(path)
    blocks = spark.read.parquet(path)
    sizes = blocks.groupBy("_group").agg(F.first("source").alias("source"), F.sum("_words").alias("source_size"))
    targets = source_targets(sizes, weights, limit).drop("source")
    plan = blocks.withColumn("_before", block_offsets(blocks, ["_group"], "_block", "_rows")).select(
        "_group", "_block", "_before").join(targets, "_group")

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    start = F.pmod(F.xxhash64(F.lit(seed), "_group"), F.lit(1 << 20)) / float(1 << 20)
    place = F.row_number().over(Window.partitionBy("_group", "_block").orderBy("_size", "_order")) + F.col("_before")
    mixed = (
        rows.join(plan, ["_group", "_block"])
        .withColumn("_place", place)
        .withColumn("copies", F.floor(F.col("_place") * rate + start) - F.floor((F.col("_place") - 1) * rate + start))
        .withColumnRenamed("_size", "size"))
    return restored_columns(mixed, given, RESULTS)


def take_mix(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The rows of the mix, each as often as it is taken, with the columns of ``docs``."""
    plain, (id_col, text, source) = numbered_columns(docs, id_col, text, source)
    mixed = mix_sources(plain, id_col=id_col, text=text, source=source, **options)
    taken = mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return taken.select(*plain.columns).toDF(*docs.columns)
