"""Shop KPIs per 10-minute event-time window, as streaming queries.

The transformation is the batch one (:func:`shopmetrics.operators.kpis.window_kpis`)
applied to a streaming DataFrame, so batch checks and streams share it.

* update mode publishes every changed window and has no watermark by default,
  so a late event always revises its window (state is never evicted);
* ``watermark=`` bounds the state: windows older than the watermark are
  evicted and later events for them are dropped;
* complete mode re-publishes every window after each batch and adds ``cr``;
* ``distinct='exact'`` counts visitors and sessions exactly, for checks
  against batch results: each (window, kind, id) key is kept once by
  streaming deduplication, whose state is spread over partitions by key, and
  the counts are sums over the deduplicated keys. No window ever holds its
  whole set of ids in one state row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from shopmetrics.functions.measures import ratio
from shopmetrics.operators.events import is_purchase
from shopmetrics.operators.kpis import (COMPLETE_WINDOW_COLUMNS, EVENT_COUNT, UPDATE_WINDOW_COLUMNS, WINDOW, window_kpis,
                                        window_start_end)
from shopmetrics.operators.messages import clean_events
from shopmetrics.streaming.sinks import as_json_messages, latest_messages, start_folder_sink

WINDOW_MESSAGE_SCHEMA = StructType([
    StructField("start_ts", LongType()), StructField("end_ts", LongType()),
    StructField("revenue", LongType()), StructField("visitors", LongType()),
    StructField("purchases", LongType()), StructField("cr", DoubleType()),
    StructField("aov", DoubleType()), StructField(EVENT_COUNT, LongType()),
])


def exact_window_kpis(clean: DataFrame, columns: list[str], duration: str = WINDOW) -> DataFrame:
    """Window KPIs with exact distinct counts from deduplicated keys (streams or batches).

    Each event becomes one revenue row and up to three key rows (visitor,
    buyer, buying session) in a single projection; only the key rows go
    through deduplication, then everything is summed per window. Both kinds come
    from one shuffle of the clean events, so that messages are decoded once.
    """
    buy = is_purchase()
    no_key = F.lit(None).cast("string")

    def row(kind, key, revenue):
        return F.struct(F.lit(kind).alias("kind"), key.alias("id"), revenue.cast("bigint").alias("revenue"))

    rows = F.array(
        row("revenue", no_key, F.when(buy, F.col("item_price")).otherwise(0)),
        row("visitor", F.col("partyId"), F.lit(0)),
        row("buyer", F.when(buy, F.col("partyId")), F.lit(0)),
        row("session", F.when(buy, F.col("sessionId")), F.lit(0)))
    exploded = (clean.filter(F.col("event_time").isNotNull())
                .repartition(clean.sparkSession.sparkContext.defaultParallelism)
                .select(F.window("event_time", duration).alias("window"), F.inline(rows)))
    revenue = exploded.filter(F.col("kind") == "revenue")
    keys = exploded.filter((F.col("kind") != "revenue") & F.col("id").isNotNull())
    unique = keys.dropDuplicates(["window", "kind", "id"])

    def count(kind: str):
        return F.sum(F.when(F.col("kind") == kind, 1).otherwise(0)).cast("bigint")

    agg = revenue.unionByName(unique).groupBy("window").agg(
        F.sum("revenue").alias("revenue"), count("buyer").alias("buyers"),
        count("visitor").alias("visitors"), count("session").alias("purchases"))
    out = agg.select(*window_start_end(), "revenue", "buyers", "visitors", "purchases",
                     ratio("buyers", "visitors").alias("cr"), ratio("revenue", "purchases").alias("aov"))
    return out.select(*columns)


def window_kpi_stream(messages: DataFrame, mode: str = "update", distinct: str = "approx",
                      watermark: str | None = None, ts_unit: str = "ms", with_events: bool = False) -> DataFrame:
    """Clean events of a message stream aggregated into window KPIs, on request with their number."""
    clean = clean_events(messages, ts_unit)
    if watermark:
        clean = clean.withWatermark("event_time", watermark)
    columns = COMPLETE_WINDOW_COLUMNS if mode == "complete" else UPDATE_WINDOW_COLUMNS
    if distinct == "exact":
        return exact_window_kpis(clean, columns)
    return window_kpis(clean, distinct=distinct, columns=columns + [EVENT_COUNT] * with_events)


def start_window_kpi_stream(messages: DataFrame, sink_dir: str, checkpoint_dir: str,
                            mode: str = "update", distinct: str = "approx",
                            watermark: str | None = None, available_now: bool = True,
                            ts_unit: str = "ms", with_events: bool = False) -> StreamingQuery:
    """Publish window KPIs of a message stream as keyless JSON messages."""
    kpis = window_kpi_stream(messages, mode=mode, distinct=distinct, watermark=watermark, ts_unit=ts_unit,
                             with_events=with_events)
    return start_folder_sink(as_json_messages(kpis), sink_dir, checkpoint_dir, mode, available_now)


def final_windows(spark: SparkSession, sink_dir: str, mode: str = "update", with_events: bool = False) -> DataFrame:
    """The last published state of each window."""
    columns = COMPLETE_WINDOW_COLUMNS if mode == "complete" else UPDATE_WINDOW_COLUMNS
    return latest_messages(spark, sink_dir, WINDOW_MESSAGE_SCHEMA, "start_ts").select(
        *columns, *[EVENT_COUNT] * with_events)
