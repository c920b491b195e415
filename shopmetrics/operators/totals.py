"""Shop totals served from live rows plus the hourly table.

Live rows not yet rolled up are aggregated directly; rolled-up hours come
from the hourly table. Distinct sessions are summed across hours and across
the two parts, so a session buying in two hours counts twice once rolled up.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopmetrics.functions.measures import ratio
from shopmetrics.operators.events import is_clean, is_live, is_purchase

NAME_RE = re.compile(r"[A-Za-z0-9_.]+")


def live_totals(live: DataFrame) -> DataFrame:
    """Revenue (summed exactly as an integer) and distinct sessions of live clean purchases."""
    buys = live.filter(is_live() & is_clean() & is_purchase())
    return buys.agg(F.coalesce(F.sum(F.col("item_price").cast("bigint")), F.lit(0)).cast("double").alias("revenue"),
                    F.count_distinct("sessionId").alias("purchases"))


def archived_totals(hourly: DataFrame) -> DataFrame:
    return hourly.agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
                      F.coalesce(F.sum("purchases"), F.lit(0)).cast("bigint").alias("purchases"))


def union_live_archived(live: DataFrame, archived: DataFrame) -> DataFrame:
    """Both subtotals stacked, repeats kept."""
    return (live.select(F.lit("live").alias("source"), "revenue", "purchases")
            .unionByName(archived.select(F.lit("archived").alias("source"), "revenue", "purchases")))


def combined_totals(subtotals: DataFrame) -> DataFrame:
    """One row: summed revenue and purchases, and their ratio (null without purchases)."""
    summed = subtotals.agg(F.sum("revenue").alias("revenue"), F.sum("purchases").cast("bigint").alias("purchases"))
    return summed.select("revenue", "purchases", ratio("revenue", "purchases").alias("aov"))


def shop_totals(live: DataFrame, hourly: DataFrame, view: str | None = "shop_totals") -> DataFrame:
    """Totals from live rows and the hourly table, optionally published as a temp view."""
    totals = combined_totals(union_live_archived(live_totals(live), archived_totals(hourly)))
    if view:
        totals.createOrReplaceTempView(view)
    return totals


def check_name(name: str) -> str:
    if not isinstance(name, str) or not NAME_RE.fullmatch(name):
        raise ValueError(f"invalid name: {name!r}")
    return name


def select_stats_fields(spark: SparkSession, table: str, fields: str | list[str]) -> DataFrame:
    """Caller-named fields of a caller-named table, as text.

    Names may hold only ASCII letters, digits, '_' and '.'; any other
    character, or a field the table lacks, raises ``ValueError`` before
    anything is read.
    """
    check_name(table)
    names = fields.split(",") if isinstance(fields, str) else list(fields)
    for n in names:
        check_name(n)
    df = spark.table(table)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown fields: {missing}")
    return df.select(*[F.col(f"`{n}`").cast("string").alias(n) for n in names])
