"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.session import new_work_dir

MAX_ROUNDS = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches, as rows ``(node, component)``.

    ``edges`` has the columns ``a`` and ``b`` of one sortable type; nodes without an edge to another
    node are not returned. Edges are rewired to ever smaller neighbours (alternating large-star and
    small-star steps) until every component is a star around its smallest node. No step gathers the
    neighbours of a node: each takes a minimum, combined before the shuffle, and a join, whose hot
    keys Spark splits. Every round is written to the shared folder, so a lost executor costs at
    most the round it was working on.
    """
    spark = edges.sparkSession
    folder = new_work_dir(spark, "components")
    edges = (edges.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    for step in range(MAX_ROUNDS):
        path = f"{folder}/round-{step}"
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        if all_stars(edges):
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(edges.select("b", "b").distinct()))
        edges = small_star(large_star(edges, f"{path}-large"), f"{path}-small")
    raise RuntimeError(f"components still change after {MAX_ROUNDS} rounds")


def all_stars(edges: DataFrame) -> bool:
    """Whether every node is either linked to one smaller node only, or linked to by larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("links"), F.lit(0).alias("centre")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    roles = ends.groupBy("node").agg((F.sum("links") + F.max("centre")).alias("roles"))
    return roles.where("roles > 1").count() == 0


def stored(least: DataFrame, path: str) -> DataFrame:
    """Write and read a table: as a plain scan, it lets Spark split the hot keys of a join."""
    least.write.parquet(path)
    return least.sparkSession.read.parquet(path)


def large_star(edges: DataFrame, path: str) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour, or to the node."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return (both.where("b > a").join(stored(least, path), "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def small_star(edges: DataFrame, path: str) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = stored(edges.groupBy("a").agg(F.min("b").alias("least")), path)
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).where("a <> b").distinct()
