"""Hourly KPI jobs over the live event table.

The cutoff is the newest event time over all rows, floored to the hour. Rows
that are live (``isDeleted = 0``), clean (both quality flags 0) and strictly
before the cutoff are pending: the next rollup cycle aggregates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopmetrics.functions.json import encode_json
from shopmetrics.functions.time import epoch_seconds, hour_end, hour_start, year_month
from shopmetrics.operators import events as ev
from shopmetrics.operators import kpis
from shopmetrics.sources.tables import SHOP_EVENTS, read_table, scan_event_table

ROLLUP_COLUMNS = ["timestamp", "eventType", "item_price", "partyId", "sessionId",
                  "isDeleted", "detectedDuplicate", "detectedCorruption"]


def _events(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_table(spark, data_dir, SHOP_EVENTS, columns)


def _pending(spark: SparkSession, data_dir: str) -> DataFrame:
    cutoff = ev.latest_hour_cutoff(_events(spark, data_dir, ["timestamp"]))
    return ev.pending_clean(_events(spark, data_dir, ROLLUP_COLUMNS), cutoff)


def latest_hour_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the rollup cutoff in epoch seconds."""
    return ev.latest_hour_cutoff_frame(_events(spark, data_dir, ["timestamp"]))


def scan_event_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five columns of the live table that the rollup reads."""
    return scan_event_table(spark, data_dir)


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live events without a duplicate or corrupt flag (a null flag is not clean)."""
    return ev.filter_clean_events(_events(spark, data_dir))


def pending_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live rows not yet retired and strictly before the rollup cutoff (flags ignored)."""
    cutoff = ev.latest_hour_cutoff(_events(spark, data_dir, ["timestamp"]))
    return ev.filter_pending_events(_events(spark, data_dir), cutoff)


def purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live rows whose event type is exactly the sale type."""
    return ev.filter_purchases(_events(spark, data_dir))


def masked_purchase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live row with price, visitor and session kept only on clean purchases."""
    return ev.mask_purchase_columns(_events(spark, data_dir))


def hourly_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour holding a pending clean purchase: revenue, distinct buyers, distinct buying sessions."""
    return kpis.hourly_purchases(_pending(spark, data_dir))


def hourly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct visitors per hour over pending clean events of every type."""
    return kpis.hourly_visitors(_pending(spark, data_dir))


def filled_hourly_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly purchase figures for every hour from the first to the last purchase hour, gaps as zeros."""
    return kpis.fill_empty_hours(hourly_purchases(spark, data_dir))


def hourly_purchases_with_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled hourly purchase figures with the hour's visitors attached (null where none)."""
    pending = _pending(spark, data_dir)
    return kpis.join_hourly_visitors(kpis.fill_empty_hours(kpis.hourly_purchases(pending)),
                                     kpis.hourly_visitors(pending))


def hourly_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rate and average order value per purchase-span hour, null where undefined."""
    return kpis.kpi_ratios(hourly_purchases_with_visitors(spark, data_dir))


def hourly_kpis_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly purchase figures with visitors and ratios, every missing value and 0/0 ratio as 0."""
    joined = hourly_purchases_with_visitors(spark, data_dir)
    return kpis.fill_missing_kpis(joined.join(kpis.kpi_ratios(joined), "ts_start"))


def hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs of every closed hour from the first to the last purchase hour."""
    return kpis.hourly_kpis(_pending(spark, data_dir), span="purchases")


def hourly_kpis_all_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs of every hour holding a pending clean row, visitor-only hours included."""
    return kpis.hourly_kpis(_pending(spark, data_dir), span="all")


def hourly_kpi_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly KPI rows encoded as JSON objects, null fields left out."""
    rows = hourly_kpis(spark, data_dir)
    return rows.select("ts_start", encode_json(*rows.columns).alias("value"))


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct event times with their UTC hour and year-month key."""
    ts = _events(spark, data_dir, ["timestamp"]).distinct()
    return ts.select("timestamp", hour_start("timestamp").alias("hour_start"),
                     year_month("timestamp").alias("yyyymm"))


def bucket_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct UTC hour of the event times with its end, one hour later."""
    hours = _events(spark, data_dir, ["timestamp"]).select(hour_start("timestamp").alias("hour_start")).distinct()
    return hours.select("hour_start", hour_end("hour_start").alias("hour_end"))


def timestamp_to_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct event times with their whole epoch seconds."""
    ts = _events(spark, data_dir, ["timestamp"]).distinct()
    return ts.select("timestamp", epoch_seconds("timestamp").alias("epoch_s"))


def conditional_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales revenue per 10-minute window of clean rows, 0 for windows without sales."""
    return kpis.conditional_revenue(_events(spark, data_dir, ["timestamp", "eventType", "item_price",
                                                               "detectedDuplicate", "detectedCorruption"]))


def approx_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors, buyers and buying sessions per hour of clean rows (5% relative error)."""
    return kpis.approx_audience(_events(spark, data_dir, ["timestamp", "eventType", "partyId", "sessionId",
                                                           "detectedDuplicate", "detectedCorruption"]))


def count_loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a visitor id in the live table."""
    return _events(spark, data_dir, ["partyId"]).agg(F.count("partyId").alias("n"))


# SQL stating the results (DuckDB) for the jobs above, over a view named shop_events.
_PENDING_TEMPLATE = """
cut AS (SELECT (floor(epoch(max(timestamp)))::BIGINT // 3600) * 3600 AS cutoff FROM {source}),
pend AS (
  SELECT (floor(epoch(timestamp))::BIGINT // 3600) * 3600 AS ts_start, e.*
  FROM {source} e, cut
  WHERE isDeleted = 0 AND detectedDuplicate = 0 AND detectedCorruption = 0
    AND epoch(timestamp) < cutoff)"""
_PENDING_SQL = _PENDING_TEMPLATE.format(source="shop_events")

HOURLY_PURCHASES_SQL = f"""
WITH {_PENDING_SQL}
SELECT ts_start, CAST(coalesce(sum(item_price), 0) AS DOUBLE) AS revenue,
       count(DISTINCT partyId) AS buyers, count(DISTINCT sessionId) AS purchases
FROM pend WHERE eventType = 'itemBuyEvent' GROUP BY ts_start
"""

HOURLY_VISITORS_SQL = f"""
WITH {_PENDING_SQL}
SELECT ts_start, count(DISTINCT partyId) AS visitors FROM pend GROUP BY ts_start
"""

_HOURLY_KPIS_TEMPLATE = """
WITH {pending},
m AS (
  SELECT ts_start,
         sum(CASE WHEN eventType = 'itemBuyEvent' THEN item_price END) AS revenue,
         count(DISTINCT CASE WHEN eventType = 'itemBuyEvent' THEN partyId END) AS buyers,
         count(DISTINCT CASE WHEN eventType = 'itemBuyEvent' THEN sessionId END) AS purchases,
         count(DISTINCT partyId) AS visitors,
         max(CASE WHEN eventType = 'itemBuyEvent' THEN 1 ELSE 0 END) AS has_purchase
  FROM pend GROUP BY ts_start),
b AS (SELECT min(ts_start) AS lo, max(ts_start) AS hi FROM m {anchor}),
spine AS (SELECT unnest(range(lo, hi + 1, 3600)) AS ts_start FROM b WHERE lo IS NOT NULL)
SELECT s.ts_start,
       CAST(coalesce(revenue, 0) AS DOUBLE) AS revenue,
       coalesce(buyers, 0) AS buyers, coalesce(purchases, 0) AS purchases,
       coalesce(visitors, 0) AS visitors,
       CASE WHEN coalesce(visitors, 0) = 0 THEN 0.0 ELSE buyers / visitors END AS cr,
       CASE WHEN coalesce(purchases, 0) = 0 THEN 0.0 ELSE coalesce(revenue, 0) / purchases END AS aov,
       s.ts_start + 3600 AS ts_end
FROM spine s LEFT JOIN m USING (ts_start)
"""

HOURLY_KPIS_SQL = _HOURLY_KPIS_TEMPLATE.format(pending=_PENDING_SQL, anchor="WHERE has_purchase = 1")



def hourly_kpis_sql(source: str) -> str:
    """Hourly KPI SQL over any relation with the live-table columns."""
    return _HOURLY_KPIS_TEMPLATE.format(pending=_PENDING_TEMPLATE.format(source=source),
                                        anchor="WHERE has_purchase = 1")

HOURLY_KPIS_ALL_HOURS_SQL = _HOURLY_KPIS_TEMPLATE.format(pending=_PENDING_SQL, anchor="")

FILLED_HOURLY_PURCHASES_SQL = f"""
WITH {_PENDING_SQL},
p AS (SELECT ts_start, CAST(coalesce(sum(item_price), 0) AS DOUBLE) AS revenue,
             count(DISTINCT partyId) AS buyers, count(DISTINCT sessionId) AS purchases
      FROM pend WHERE eventType = 'itemBuyEvent' GROUP BY ts_start),
spine AS (SELECT unnest(range(min(ts_start), max(ts_start) + 1, 3600)) AS ts_start FROM p HAVING count(*) > 0)
SELECT s.ts_start, coalesce(revenue, 0.0) AS revenue, coalesce(buyers, 0) AS buyers,
       coalesce(purchases, 0) AS purchases
FROM spine s LEFT JOIN p USING (ts_start)
"""

HOURLY_PURCHASES_WITH_VISITORS_SQL = f"""
WITH {_PENDING_SQL},
p AS (SELECT ts_start, CAST(coalesce(sum(item_price), 0) AS DOUBLE) AS revenue,
             count(DISTINCT partyId) AS buyers, count(DISTINCT sessionId) AS purchases
      FROM pend WHERE eventType = 'itemBuyEvent' GROUP BY ts_start),
v AS (SELECT ts_start, count(DISTINCT partyId) AS visitors FROM pend GROUP BY ts_start),
spine AS (SELECT unnest(range(min(ts_start), max(ts_start) + 1, 3600)) AS ts_start FROM p HAVING count(*) > 0)
SELECT s.ts_start, coalesce(revenue, 0.0) AS revenue, coalesce(buyers, 0) AS buyers,
       coalesce(purchases, 0) AS purchases, v.visitors
FROM spine s LEFT JOIN p USING (ts_start) LEFT JOIN v USING (ts_start)
"""

HOURLY_RATIOS_SQL = f"""
WITH j AS ({HOURLY_PURCHASES_WITH_VISITORS_SQL})
SELECT ts_start,
       CASE WHEN visitors IS NULL OR visitors = 0 THEN NULL ELSE buyers / visitors END AS cr,
       CASE WHEN purchases = 0 THEN NULL ELSE revenue / purchases END AS aov
FROM j
"""

HOURLY_KPIS_FILLED_SQL = f"""
WITH j AS ({HOURLY_PURCHASES_WITH_VISITORS_SQL})
SELECT ts_start, revenue, buyers, purchases, coalesce(visitors, 0) AS visitors,
       CASE WHEN visitors IS NULL OR visitors = 0 THEN 0.0 ELSE buyers / visitors END AS cr,
       CASE WHEN purchases = 0 THEN 0.0 ELSE revenue / purchases END AS aov
FROM j
"""

LATEST_HOUR_CUTOFF_SQL = """
SELECT (floor(epoch(max(timestamp)))::BIGINT // 3600) * 3600 AS cutoff FROM shop_events
"""

SCAN_EVENT_COLUMNS_SQL = """
SELECT eventType, item_price, partyId, sessionId, timestamp FROM shop_events
"""

CLEAN_EVENTS_SQL = """
SELECT * FROM shop_events WHERE detectedDuplicate = 0 AND detectedCorruption = 0
"""

PENDING_EVENTS_SQL = """
SELECT * FROM shop_events
WHERE isDeleted = 0
  AND epoch(timestamp) < (SELECT (floor(epoch(max(timestamp)))::BIGINT // 3600) * 3600 FROM shop_events)
"""

PURCHASE_EVENTS_SQL = """
SELECT * FROM shop_events WHERE eventType = 'itemBuyEvent'
"""

MASKED_PURCHASE_COLUMNS_SQL = """
SELECT timestamp, partyId, isDeleted,
       CASE WHEN b THEN item_price END AS buy_price,
       CASE WHEN b THEN partyId END AS buy_party,
       CASE WHEN b THEN sessionId END AS buy_session
FROM (SELECT *, coalesce(detectedDuplicate = 0 AND detectedCorruption = 0
                         AND eventType = 'itemBuyEvent', false) AS b FROM shop_events)
"""

TIME_BUCKETS_SQL = """
SELECT DISTINCT timestamp,
       to_timestamp((floor(epoch(timestamp))::BIGINT // 3600) * 3600) AS hour_start,
       CAST(year(timestamp AT TIME ZONE 'UTC') * 100 + month(timestamp AT TIME ZONE 'UTC') AS INTEGER) AS yyyymm
FROM shop_events
"""

BUCKET_END_SQL = """
SELECT DISTINCT to_timestamp((floor(epoch(timestamp))::BIGINT // 3600) * 3600) AS hour_start,
       to_timestamp((floor(epoch(timestamp))::BIGINT // 3600) * 3600 + 3600) AS hour_end
FROM shop_events
"""

TIMESTAMP_TO_SECONDS_SQL = """
SELECT DISTINCT timestamp, CAST(floor(epoch(timestamp)) AS BIGINT) AS epoch_s FROM shop_events
"""

CONDITIONAL_REVENUE_SQL = """
SELECT (floor(epoch(timestamp))::BIGINT // 600) * 600 AS start_ts,
       CAST(coalesce(sum(CASE WHEN eventType = 'itemBuyEvent' THEN item_price END), 0) AS BIGINT) AS revenue
FROM shop_events WHERE detectedDuplicate = 0 AND detectedCorruption = 0
GROUP BY 1
"""

COUNT_LOADED_ROWS_SQL = """
SELECT count(partyId) AS n FROM shop_events
"""
