"""What happens within a session: where it came from, and which items were dealt with together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shopmetrics.functions.measures import ratio
from shopmetrics.functions.urls import url_domain
from shopmetrics.operators.events import is_purchase

RELATED_ITEMS = 10


def traffic_source_kpis(clean: DataFrame) -> DataFrame:
    """Shop KPIs per referring domain, each session credited to the one that it came from.

    That is the referer's domain of the session's earliest event, of several the least, and the empty text
    if none has a domain. Events are first summed per session and visitor, so that a busy visitor
    or source spreads over many tasks.
    """
    domain = url_domain("referer")
    visits = clean.groupBy("sessionId", "partyId").agg(
        F.min(F.struct(F.col("timestamp").isNull(), "timestamp", domain.isNull(), domain.alias("domain"))).alias("entry"),
        F.sum(F.when(is_purchase(), F.col("item_price"))).cast("bigint").alias("revenue"),
        F.max(is_purchase()).alias("bought"))
    entry = F.min("entry").over(Window.partitionBy("sessionId"))
    sourced = visits.withColumn("source", F.coalesce(entry["domain"], F.lit("")))
    kpis = sourced.groupBy("source").agg(
        F.count_distinct("sessionId").alias("sessions"), F.count_distinct("partyId").alias("visitors"),
        F.count_distinct(F.when(F.col("bought"), F.col("partyId"))).alias("buyers"),
        F.count_distinct(F.when(F.col("bought"), F.col("sessionId"))).alias("purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("revenue"))
    return kpis.select("*", ratio("buyers", "visitors").alias("cr"), ratio("revenue", "purchases").alias("aov"))


def related_items(clean: DataFrame, top: int = RELATED_ITEMS) -> DataFrame:
    """For each item the ``top`` items that most visitors dealt with in the same session.

    A visitor counts once for a pair of items, in however many sessions they met. Equal numbers are ranked by item id.
    """
    met = clean.where("item_id IS NOT NULL").select("partyId", "sessionId", "item_id").distinct()
    pairs = met.alias("a").join(met.alias("b"), F.expr(
        "a.partyId = b.partyId AND a.sessionId = b.sessionId AND a.item_id < b.item_id"))
    visitors = (pairs.select("a.partyId", F.col("a.item_id").alias("one"), F.col("b.item_id").alias("other")).distinct()
                .groupBy("one", "other").agg(F.count("*").alias("visitors")))
    both = visitors.select(F.inline(F.array(
        F.struct(F.col("one").alias("item_id"), F.col("other").alias("related_item_id"), "visitors"),
        F.struct(F.col("other").alias("item_id"), F.col("one").alias("related_item_id"), "visitors"))))
    order = Window.partitionBy("item_id").orderBy(F.desc("visitors"), "related_item_id")
    return (both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item_id", "rank", "related_item_id", "visitors"))
