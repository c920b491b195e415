"""Global ordering with consecutive positions, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shopmetrics.session import shared_dir

_P, _M, _N, _TIE = "_part", "_mono", "_n", "_tie"


def with_global_position(df: DataFrame, order: list[Column | str], name: str = "seq") -> DataFrame:
    """Sort ``df`` and number its rows 1, 2, ... in that order.

    The sort is range partitioned, with a unique tiebreaker after the sort
    keys so that many identical rows can still be split across tasks (equal
    rows are interchangeable). The sorted rows are checkpointed so that both
    passes below see the same partitions; each partition's row count (one
    row per partition) gives its starting offset, and the offsets are
    broadcast, their size being bounded by the number of partitions.
    """
    shared_dir(df.sparkSession)  # the checkpoint folder must be set
    tied = df.withColumn(_TIE, F.monotonically_increasing_id())
    sorted_df = tied.orderBy(*order, _TIE).drop(_TIE).checkpoint(eager=True)
    located = sorted_df.select("*", F.spark_partition_id().alias(_P),
                               F.monotonically_increasing_id().alias(_M))
    counts = located.groupBy(_P).agg(F.count(F.lit(1)).alias(_N))
    before = Window.orderBy(_P).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_P, F.coalesce(F.sum(_N).over(before), F.lit(0)).alias("_offset"))
    local = F.col(_M) - F.shiftleft(F.col(_P).cast("bigint"), 33)
    numbered = located.join(F.broadcast(offsets), _P)
    cols = [c for c in df.columns]
    return numbered.select((F.col("_offset") + local + 1).alias(name), *cols)
