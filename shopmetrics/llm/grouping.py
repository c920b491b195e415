"""Ranks within groups of any size, and one row kept of each group."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.llm.components import stored
from shopmetrics.session import new_work_dir


def blocks_for(rows: int) -> int:
    """Blocks that a table's rows are dealt into: the root of their number.

    Neither a block's rows nor the table of all blocks then outgrows a task.
    """
    return math.isqrt(rows) + 1


def block_offsets(blocks: DataFrame, group: list[str], block: str, count: str) -> Column:
    """Rows of the group in earlier blocks, for a table with one row for each group and block."""
    earlier = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(count).over(earlier), F.lit(0))


def running_rank(rows: DataFrame, group: list[str], block: str, order: list[str], name: str) -> DataFrame:
    """Add each row's rank in its group, from 1, in the order of ``block`` and then ``order``.

    Only the counts of the blocks are put in sequence; rows are numbered within their block, so no
    task holds a group. ``group`` and ``block`` hold no nulls and are functions of the row, which
    makes the counts of the first pass hold in the second.
    """
    counts = rows.groupBy(*group, block).agg(F.count("*").alias("_rows"))
    offsets = counts.select(*group, block, block_offsets(counts, group, block, "_rows").alias("_offset"))
    within = F.row_number().over(Window.partitionBy(*group, block).orderBy(*order))
    return rows.join(offsets, [*group, block]).withColumn(name, F.col("_offset") + within).drop("_offset")


def keep_one_each(docs: DataFrame, content: Column, rows: DataFrame, id_col: str) -> DataFrame:
    """Drop all rows of each group but one, or all of them if the group is ``seen``, and no other row.

    ``rows`` has ``(id, content, group, seen)`` for every row of ``docs``, ``content`` being a digest that
    the column of that name computes from a row; a null group keeps the row. The row with the
    smallest id stays, a null id counting as the largest; of rows that repeat it with equal content
    one stays. What is to go is worked out on digests, so whole rows are shuffled only if the list of
    dropped rows is too long to be sent to every task. Both sides of the join on groups are written
    first, so that Spark can split a hot group.
    """
    folder = new_work_dir(docs.sparkSession, "rows-to-drop")
    rows = stored(rows, f"{folder}/rows").where("group IS NOT NULL")
    best = F.min(F.struct(F.col("id").isNull(), "id", "content"))
    same = rows.groupBy("group", "id", "content").agg(F.count("*").alias("n"), F.max("seen").alias("seen"))
    stays = stored(rows.groupBy("group").agg(best.alias("best")), f"{folder}/stays")
    marked = stored(
        same.join(stays, "group")
        .withColumn("stays", ~F.col("seen") & F.col("id").eqNullSafe(F.col("best.id")) & (F.col("content") == F.col("best.content")))
        .where("NOT stays OR n > 1").select(F.col("id").alias("_id"), F.col("content").alias("_of"), "stays"),
        f"{folder}/marked")
    # More underscores than any column of the rows begins with.
    free = "_" * (1 + max(len(c) - len(c.lstrip("_")) for c in docs.columns))
    own, of, of_id, row = (f"{free}{name}" for name in ("content", "of", "id", "row"))
    marked = marked.withColumnsRenamed({"_of": of, "_id": of_id, "stays": f"{free}stays"})
    keyed = docs.withColumn(own, content)
    match = F.col(own).eqNullSafe(F.col(of)) & F.col(id_col).eqNullSafe(F.col(of_id))
    kept = keyed.join(marked, match, "left_anti").drop(own)
    staying = marked.where(F.col(f"{free}stays"))
    if staying.isEmpty():
        return kept
    repeated = keyed.join(staying, match, "left_semi")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    one = repeated.groupBy(id_col, own).agg(F.first(F.struct(*columns)).alias(row)).select(f"{row}.*")
    return kept.unionByName(one)


def restored_columns(result: DataFrame, docs: DataFrame, added: tuple[str, ...]) -> DataFrame:
    """Undo :func:`numbered_columns` in what was made from it, and put the columns ``added`` in place of others of their names."""
    names = {name.lower() for name in added}
    kept = [F.col(f"_c{i}").alias(name) for i, name in enumerate(docs.columns) if name.lower() not in names]
    return result.select(*kept, *added)


def numbered_columns(docs: DataFrame, *names: str) -> tuple[DataFrame, list[str]]:
    """The same rows with columns named by position, which clash with nothing, and the new names of ``names``."""
    return docs.toDF(*(f"_c{i}" for i in range(len(docs.columns)))), [f"_c{docs.columns.index(n)}" for n in names]
