"""Batch jobs over the click topic's messages (table ``click_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopmetrics.operators import messages as msg
from shopmetrics.operators.kpis import BATCH_WINDOW_COLUMNS, window_kpis, window_start_end
from shopmetrics.session import new_work_dir
from shopmetrics.sources.tables import CLICK_MESSAGES, read_spread, read_table
from shopmetrics.sources.topic import preview
from shopmetrics.streaming.sinks import as_json_messages, read_folder_sink, write_message_batch


def _messages(spark: SparkSession, data_dir: str, columns=("msg_offset", "value")) -> DataFrame:
    return read_spread(spark, data_dir, CLICK_MESSAGES, list(columns))


def read_topic_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message once, payload undecoded."""
    return read_table(spark, data_dir, CLICK_MESSAGES, ["msg_offset", "msg_partition", "value"])


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 earliest messages for inspection."""
    return preview(read_table(spark, data_dir, CLICK_MESSAGES, ["msg_offset", "value"]), 20)


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 typed event fields of every message."""
    return msg.decode_messages(_messages(spark, data_dir))


def message_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's event time as a timestamp (milliseconds kept, null stays null)."""
    decoded = msg.decode_messages(_messages(spark, data_dir))
    return msg.with_event_time(decoded).select("msg_offset", "event_time")


def message_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message prices as sent and as integers (null when not an integer)."""
    return msg.price_casts(_messages(spark, data_dir))


def clean_click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded click events without duplicate or corrupt flags: time, type, price, visitor, session."""
    return msg.clean_events(_messages(spark, data_dir, ("value",)))


def window_kpis_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact KPIs per 10-minute event-time window: the batch check of the streams."""
    return window_kpis(clean_click_events(spark, data_dir), distinct="exact", columns=BATCH_WINDOW_COLUMNS)


def event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct 10-minute windows of clean events, as epoch-second bounds."""
    clean = clean_click_events(spark, data_dir).filter(F.col("event_time").isNotNull())
    return (clean.select(F.window("event_time", "600 seconds").alias("window"))
            .select(*window_start_end()).distinct())


def quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages a load would set aside: payloads that are not one JSON object."""
    columns = ["msg_offset", "msg_partition", "value"]
    return msg.parse_messages(_messages(spark, data_dir, columns), keep=columns).filter(
        F.col("payload").isNull()).select(*columns)


def window_kpi_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact window KPIs published as keyless JSON messages, read back from the sink."""
    sink = new_work_dir(spark, "window-kpi-sink")
    kpis = window_kpis_exact(spark, data_dir).select(
        "start_ts", "end_ts", "revenue", "visitors", "purchases", "aov")
    write_message_batch(as_json_messages(kpis), sink, 0)
    back = read_folder_sink(spark, sink)
    return back.select(F.get_json_object("value", "$.start_ts").cast("bigint").alias("start_ts"), "value")


# SQL stating the results (DuckDB) over a view named click_messages.
_OBJ = ("CASE WHEN ltrim(value) LIKE '{%' AND "
        "(CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT' THEN value END")


def _t(f):
    return f"json_type(j, '$.{f}')"


def _s(f):
    return f"json_extract_string(j, '$.{f}')"


def _string_field(f):
    return (f"CASE WHEN {_t(f)} = 'VARCHAR' THEN {_s(f)} "
            f"WHEN {_t(f)} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN CAST(json_extract(j, '$.{f}') AS VARCHAR) "
            f"END AS {f}")


def _flag_field(f):
    return (f"CASE WHEN {_t(f)} = 'BOOLEAN' THEN {_s(f)} = 'true' "
            f"WHEN {_t(f)} IN ('BIGINT', 'UBIGINT') AND {_s(f)} IN ('0', '1') THEN {_s(f)} = '1' END AS {f}")


_PRICE = ("CASE WHEN json_type(j, '$.item_price') IN ('BIGINT', 'UBIGINT') "
          "THEN TRY_CAST(json_extract_string(j, '$.item_price') AS INTEGER) "
          "WHEN json_type(j, '$.item_price') = 'VARCHAR' "
          "AND regexp_matches(json_extract_string(j, '$.item_price'), '^[+-]?[0-9]+$') "
          "THEN TRY_CAST(json_extract_string(j, '$.item_price') AS INTEGER) END")

_FIELDS_SQL = ",\n  ".join([
    "CASE WHEN json_type(j, '$.timestamp') = 'BIGINT' OR (json_type(j, '$.timestamp') = 'UBIGINT' "
    "AND TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) IS NOT NULL) "
    "THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) END AS timestamp",
    *[_string_field(f) for f in ("referer", "location", "remoteHost", "partyId", "sessionId",
                                 "pageViewId", "eventType", "item_id")],
    f"{_PRICE} AS item_price",
    _string_field("item_url"), _string_field("basket_price"),
    *[_flag_field(f) for f in ("detectedDuplicate", "detectedCorruption", "firstInSession")],
    _string_field("userAgentName"),
])

DECODED_MESSAGES_SQL = f"""
WITH m AS (SELECT msg_offset, {_OBJ} AS j FROM click_messages)
SELECT msg_offset,
  {_FIELDS_SQL}
FROM m
"""

MESSAGE_EVENT_TIMES_SQL = f"""
SELECT msg_offset, make_timestamptz(timestamp * 1000) AS event_time FROM ({DECODED_MESSAGES_SQL})
"""

MESSAGE_PRICES_SQL = f"""
WITH m AS (SELECT msg_offset, {_OBJ} AS j FROM click_messages)
SELECT msg_offset,
       CASE WHEN json_type(j, '$.item_price') = 'VARCHAR' THEN json_extract_string(j, '$.item_price')
            ELSE CAST(json_extract(j, '$.item_price') AS VARCHAR) END AS price_text,
       {_PRICE} AS item_price
FROM m WHERE json_type(j, '$.item_price') IS NOT NULL AND json_type(j, '$.item_price') <> 'NULL'
"""

CLEAN_CLICK_EVENTS_SQL = f"""
SELECT make_timestamptz(timestamp * 1000) AS event_time, eventType, item_price, partyId, sessionId
FROM ({DECODED_MESSAGES_SQL})
WHERE detectedDuplicate = false AND detectedCorruption = false
"""

WINDOW_KPIS_EXACT_SQL = f"""
WITH c AS ({CLEAN_CLICK_EVENTS_SQL}),
w AS (
  SELECT (floor(epoch_ms(event_time) / 600000) * 600)::BIGINT AS start_ts,
         CAST(coalesce(sum(CASE WHEN eventType = 'itemBuyEvent' THEN item_price END), 0) AS BIGINT) AS revenue,
         count(DISTINCT CASE WHEN eventType = 'itemBuyEvent' THEN partyId END) AS buyers,
         count(DISTINCT partyId) AS visitors,
         count(DISTINCT CASE WHEN eventType = 'itemBuyEvent' THEN sessionId END) AS purchases
  FROM c WHERE event_time IS NOT NULL GROUP BY 1)
SELECT start_ts, start_ts + 600 AS end_ts, revenue, buyers, visitors, purchases,
       CASE WHEN visitors = 0 THEN NULL ELSE buyers / visitors END AS cr,
       CASE WHEN purchases = 0 THEN NULL ELSE revenue / purchases END AS aov
FROM w
"""

EVENT_WINDOWS_SQL = f"""
SELECT DISTINCT (floor(epoch_ms(event_time) / 600000) * 600)::BIGINT AS start_ts,
       (floor(epoch_ms(event_time) / 600000) * 600)::BIGINT + 600 AS end_ts
FROM ({CLEAN_CLICK_EVENTS_SQL}) WHERE event_time IS NOT NULL
"""

READ_TOPIC_BATCH_SQL = """
SELECT msg_offset, msg_partition, value FROM click_messages
"""

PREVIEW_ROWS_SQL = """
SELECT msg_offset, value FROM click_messages ORDER BY msg_offset LIMIT 20
"""

WINDOW_KPIS_STREAM_EXACT_SQL = f"""
SELECT start_ts, end_ts, revenue, visitors, purchases, aov FROM ({WINDOW_KPIS_EXACT_SQL})
"""

QUARANTINED_MESSAGES_SQL = f"""
SELECT msg_offset, msg_partition, value FROM click_messages
WHERE NOT coalesce(ltrim(value) LIKE '{{%' AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT',
                   false)
"""
