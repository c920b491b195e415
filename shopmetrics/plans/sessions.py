"""Reports on the sessions of the live event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.operators import sessions
from shopmetrics.operators.events import filter_clean_events
from shopmetrics.plans.audience import domain_sql
from shopmetrics.sources.tables import SHOP_EVENTS, read_table

FLAGS = ["detectedDuplicate", "detectedCorruption"]


def traffic_source_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which referring sites bring visitors who buy: sessions, visitors, buyers and revenue per site."""
    events = read_table(spark, data_dir, SHOP_EVENTS, [
        "timestamp", "referer", "partyId", "sessionId", "eventType", "item_price", *FLAGS])
    return sessions.traffic_source_kpis(filter_clean_events(events)).select(
        "source", "sessions", "visitors", "buyers", "purchases", "revenue", "cr", "aov")


def related_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten items that most visitors of each item also dealt with in the same session."""
    events = read_table(spark, data_dir, SHOP_EVENTS, ["partyId", "sessionId", "item_id", *FLAGS])
    return sessions.related_items(filter_clean_events(events))


# SQL stating the results (DuckDB) over a view named shop_events.
_CLEAN = "(SELECT * FROM shop_events WHERE detectedDuplicate = 0 AND detectedCorruption = 0)"

TRAFFIC_SOURCE_KPIS_SQL = f"""
WITH c AS (SELECT *, {domain_sql('referer')} AS domain FROM {_CLEAN}),
s AS (SELECT sessionId, coalesce(min(domain COLLATE "C") FILTER (WHERE timestamp = first), '') AS source
      FROM (SELECT *, min(timestamp) OVER (PARTITION BY sessionId) AS first FROM c) GROUP BY sessionId),
k AS (SELECT source, count(DISTINCT sessionId) AS sessions, count(DISTINCT partyId) AS visitors,
             count(DISTINCT CASE WHEN eventType = 'itemBuyEvent' THEN partyId END) AS buyers,
             count(DISTINCT CASE WHEN eventType = 'itemBuyEvent' THEN sessionId END) AS purchases,
             coalesce(sum(CASE WHEN eventType = 'itemBuyEvent' THEN item_price END), 0)::BIGINT AS revenue
      FROM c JOIN s USING (sessionId) GROUP BY source)
SELECT source, sessions, visitors, buyers, purchases, revenue, buyers / visitors AS cr,
       CASE WHEN purchases = 0 THEN NULL ELSE revenue / purchases END AS aov FROM k
"""

RELATED_ITEMS_SQL = f"""
WITH m AS (SELECT DISTINCT partyId, sessionId, item_id FROM {_CLEAN} WHERE item_id IS NOT NULL),
p AS (SELECT a.item_id, b.item_id AS related_item_id, count(DISTINCT a.partyId) AS visitors
      FROM m a JOIN m b ON a.partyId = b.partyId AND a.sessionId = b.sessionId AND a.item_id <> b.item_id GROUP BY ALL)
SELECT item_id, CAST(rank AS INTEGER) AS rank, related_item_id, visitors FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY visitors DESC, related_item_id COLLATE "C") AS rank FROM p)
WHERE rank <= 10
"""
