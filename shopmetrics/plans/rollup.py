"""Rollup, retirement, ingest and totals jobs over a rollup store.

Each job registers ``shop_events`` as the live table of a fresh store (its
``loaded_at`` becomes the rising load id), then runs the cycle, replay or
load it describes and returns what readers of the store see afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopmetrics.functions.time import year_month
from shopmetrics.operators import rollup as ro
from shopmetrics.operators import totals as to
from shopmetrics.operators.ingest import INGESTED_COLUMNS, messages_to_live_rows
from shopmetrics.operators.kpis import hourly_kpis as hourly_kpi_rows
from shopmetrics.operators.events import latest_hour_cutoff, pending_clean
from shopmetrics.schemas import HOURLY_KPI_COLUMNS, LIVE_EVENT_COLUMNS
from shopmetrics.session import new_work_dir
from shopmetrics.sources.rollup_store import RollupStore, RunRecord
from shopmetrics.sources.tables import CLICK_MESSAGES, SHOP_EVENTS, read_spread, read_table, table_path
from shopmetrics.plans.hourly import HOURLY_KPIS_SQL, hourly_kpis_sql
from shopmetrics.plans.click_topic import DECODED_MESSAGES_SQL

STATS_TABLE = "shop_events"
#: Runs after which the hourly table's small files are merged.
MERGE_AFTER = 32
STATS_FIELDS = "partyId,eventType,item_price"


def open_store(spark: SparkSession, data_dir: str, name: str) -> RollupStore:
    """A fresh store whose live table is ``shop_events``, attached in place, one load per ``loaded_at``."""
    store = RollupStore(spark, new_work_dir(spark, name))
    store.attach_live(table_path(data_dir, SHOP_EVENTS), "loaded_at")
    return store


def ingest_messages(store: RollupStore, messages: DataFrame) -> int | None:
    """Append JSON-object messages as one new load; quarantine the rest.

    Returns the load id, or None when no message is a JSON object (the live
    table is then unchanged).
    """
    rows, rejected = messages_to_live_rows(messages)
    load_id = (store.max_load() or 0) + 1
    batch = store.append_live(rows.withColumn("loaded_at", F.current_timestamp()), load_id)
    store.quarantine(rejected, batch)
    return None if batch is None else load_id


def write_run(store: RollupStore, rows: DataFrame, record: RunRecord) -> None:
    """Stage and commit one run's hourly rows; writing the same run again replaces it."""
    attempt = store.new_attempt()
    store.write_hourly_attempt(rows.withColumn("run_id", F.lit(record.run_id).cast("bigint")), attempt)
    store.commit([RunRecord(record.run_id, attempt, record.max_load, record.cutoff)])


# -- jobs ------------------------------------------------------------------

def hourly_rollup_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rollup cycle; returns the hourly rows it appended."""
    return ro.run_cycle(open_store(spark, data_dir, "rollup-cycle"))


def load_and_roll_up(spark: SparkSession, store_path: str, events: DataFrame) -> RollupStore:
    """Add one load to the tables kept at ``store_path``, run the next cycle and return the store.

    The first call starts with empty tables; each later one goes on with what it finds there. Every call is a
    run with a number of its own, whether or not it finds hours to add.
    """
    store = RollupStore(spark, store_path)
    store.append_live(events)
    before = store.last_run()
    ro.run_cycle(store)
    if store.last_run() == before:
        store.commit([before.next_idle() if before else RunRecord.first_idle()])
    if store.hourly_attempts() > MERGE_AFTER:
        store.merge_hourly()
    return store


def rollup_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a cycle, load the click messages, and return the live table rewritten without retired rows."""
    store = open_store(spark, data_dir, "compaction")
    ro.run_cycle(store)
    ingest_messages(store, read_spread(spark, data_dir, CLICK_MESSAGES))
    store.compact_live()
    return store.live_events().drop("loaded_at")


def retire_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retire every row before the cutoff and return the live table as readers see it."""
    store = open_store(spark, data_dir, "retire")
    ro.retire_before_cutoff(store)
    return store.live_events()


def append_hourly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the hourly KPIs as run 1, write the same run again, and read the table back."""
    store = open_store(spark, data_dir, "append-hourly")
    live = store.stored_rows()
    cutoff = latest_hour_cutoff(live)
    rows = hourly_kpi_rows(pending_clean(live, cutoff))
    record = RunRecord(1, "", store.max_load(), cutoff)
    write_run(store, rows, record)
    write_run(store, rows, record)
    return store.hourly()


def shop_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals after one cycle, also published as the temp view ``shop_totals``."""
    store = open_store(spark, data_dir, "totals")
    ro.run_cycle(store)
    return to.shop_totals(*store.live_and_hourly())


def union_live_archived(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live and archived subtotals after one cycle, stacked."""
    store = open_store(spark, data_dir, "totals-union")
    ro.run_cycle(store)
    live, hourly = store.live_and_hourly()
    return to.union_live_archived(to.live_totals(live), to.archived_totals(hourly))


def live_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and distinct buying sessions over live clean purchases of the table as stored."""
    return to.live_totals(read_table(spark, data_dir, SHOP_EVENTS))


def archived_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the hourly table holding the current hourly KPIs."""
    events = read_table(spark, data_dir, SHOP_EVENTS)
    return to.archived_totals(hourly_kpi_rows(pending_clean(events, latest_hour_cutoff(events))))


def stats_fields_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named fields of the named table as text (here partyId, eventType, item_price of shop_events)."""
    read_table(spark, data_dir, SHOP_EVENTS).createOrReplaceTempView(STATS_TABLE)
    return to.select_stats_fields(spark, STATS_TABLE, STATS_FIELDS)


def ingest_click_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load click messages into an empty live table and return the appended rows."""
    store = RollupStore(spark, new_work_dir(spark, "ingest"))
    load_id = ingest_messages(store, read_spread(spark, data_dir, CLICK_MESSAGES))
    rows = store.stored_rows()
    if load_id is not None:
        rows = rows.filter(F.col("load_id") == load_id)
    return rows.select(*INGESTED_COLUMNS)


def rollup_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the click messages next to shop_events, then run one cycle over both."""
    store = open_store(spark, data_dir, "ingest-rollup")
    ingest_messages(store, read_spread(spark, data_dir, CLICK_MESSAGES))
    return ro.run_cycle(store)


def replay_hourly_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hourly row a cycle after each load would have appended, with the load time."""
    store = open_store(spark, data_dir, "replay")
    rows = ro.replay_cycles(store)
    return rows.select(F.timestamp_micros("run_load").alias("run_at"), *HOURLY_KPI_COLUMNS)


def totals_after_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals served after replaying a rollup cycle after every load."""
    store = open_store(spark, data_dir, "replay-totals")
    ro.replay_cycles(store)
    return to.shop_totals(*store.live_and_hourly())


def monthly_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the events in one folder per calendar month, time ordered, and read them back.

    Range partitioning on (month, time) gives every task a contiguous time
    range, so a month with most of the rows is still split across tasks; a
    unique tiebreaker lets even many rows with one timestamp spread out.
    """
    path = new_work_dir(spark, "monthly-events")
    events = (read_table(spark, data_dir, SHOP_EVENTS).withColumn("yyyymm", year_month("timestamp"))
              .withColumn("_tie", F.monotonically_increasing_id()))
    (events.repartitionByRange("yyyymm", "timestamp", "_tie").drop("_tie")
     .sortWithinPartitions("yyyymm", "timestamp")
     .write.mode("errorifexists").partitionBy("yyyymm").parquet(path))
    back = spark.read.parquet(path)
    return back.select(*LIVE_EVENT_COLUMNS, F.col("yyyymm").cast("int"))


# SQL stating the results (DuckDB) over a view named shop_events.
LIVE_TOTALS_SQL = """
SELECT CAST(coalesce(sum(item_price), 0) AS DOUBLE) AS revenue, count(DISTINCT sessionId) AS purchases
FROM shop_events
WHERE isDeleted = 0 AND detectedDuplicate = 0 AND detectedCorruption = 0 AND eventType = 'itemBuyEvent'
"""

STATS_FIELDS_SQL = """
SELECT partyId, eventType, CAST(item_price AS VARCHAR) AS item_price FROM shop_events
"""

RETIRE_EVENTS_SQL = """
SELECT timestamp, referer, location, remoteHost, partyId, sessionId, pageViewId, eventType, item_id,
       item_price, item_url, basket_price, detectedDuplicate, detectedCorruption, firstInSession,
       userAgentName,
       CAST(CASE WHEN epoch(timestamp) < (SELECT (floor(epoch(max(timestamp)))::BIGINT // 3600) * 3600
                                          FROM shop_events) THEN 1 ELSE isDeleted END AS TINYINT) AS isDeleted,
       loaded_at
FROM shop_events
"""

MONTHLY_EVENT_STORE_SQL = """
SELECT *, CAST(year(timestamp AT TIME ZONE 'UTC') * 100 + month(timestamp AT TIME ZONE 'UTC') AS INTEGER) AS yyyymm
FROM shop_events
"""

INGESTED_ROWS_SQL = f"""
SELECT msg_offset, make_timestamptz(timestamp * 1000) AS timestamp, referer, location, remoteHost, partyId,
       sessionId, pageViewId, eventType, item_id, item_price, item_url, basket_price,
       CAST(detectedDuplicate AS TINYINT) AS detectedDuplicate,
       CAST(detectedCorruption AS TINYINT) AS detectedCorruption,
       CAST(firstInSession AS TINYINT) AS firstInSession, userAgentName, CAST(0 AS TINYINT) AS isDeleted
FROM ({DECODED_MESSAGES_SQL})
WHERE msg_offset IN (SELECT msg_offset FROM click_messages
                     WHERE ltrim(value) LIKE '{{%'
                       AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
"""

ROLLUP_STORE_COMPACTION_SQL = f"""
SELECT * EXCLUDE (loaded_at) FROM ({RETIRE_EVENTS_SQL}) WHERE isDeleted IS DISTINCT FROM 1
UNION ALL
SELECT * EXCLUDE (msg_offset) FROM ({INGESTED_ROWS_SQL})
"""

_LIVE_AND_INGESTED = f"""(
  SELECT timestamp, eventType, item_price, partyId, sessionId, isDeleted, detectedDuplicate, detectedCorruption
  FROM shop_events
  UNION ALL
  SELECT timestamp, eventType, item_price, partyId, sessionId, isDeleted, detectedDuplicate, detectedCorruption
  FROM ({INGESTED_ROWS_SQL}))"""

ROLLUP_AFTER_INGEST_SQL = hourly_kpis_sql(_LIVE_AND_INGESTED)

_SUBTOTALS = f"""
h AS ({HOURLY_KPIS_SQL}),
c AS (SELECT (floor(epoch(max(timestamp)))::BIGINT // 3600) * 3600 AS cutoff FROM shop_events),
p AS (SELECT count(*) AS n FROM shop_events, c
      WHERE isDeleted = 0 AND detectedDuplicate = 0 AND detectedCorruption = 0 AND epoch(timestamp) < cutoff),
live AS (
  SELECT 'live' AS source, CAST(coalesce(sum(item_price), 0) AS DOUBLE) AS revenue,
         count(DISTINCT sessionId) AS purchases
  FROM shop_events, c, p
  WHERE isDeleted = 0 AND detectedDuplicate = 0 AND detectedCorruption = 0 AND eventType = 'itemBuyEvent'
    AND (epoch(timestamp) >= cutoff OR p.n = 0)),
arch AS (SELECT 'archived' AS source, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue,
                CAST(coalesce(sum(purchases), 0) AS BIGINT) AS purchases FROM h)"""

UNION_LIVE_ARCHIVED_SQL = f"""
WITH {_SUBTOTALS}
SELECT * FROM live UNION ALL SELECT * FROM arch
"""

SHOP_TOTALS_SQL = f"""
WITH {_SUBTOTALS},
u AS (SELECT * FROM live UNION ALL SELECT * FROM arch)
SELECT sum(revenue) AS revenue, CAST(sum(purchases) AS BIGINT) AS purchases,
       CASE WHEN sum(purchases) = 0 THEN NULL ELSE sum(revenue) / sum(purchases) END AS aov
FROM u
"""

ARCHIVED_TOTALS_SQL = f"""
SELECT CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue, CAST(coalesce(sum(purchases), 0) AS BIGINT) AS purchases
FROM ({HOURLY_KPIS_SQL})
"""

_REPLAY_CTES = """
e AS (SELECT *, floor(epoch(timestamp))::BIGINT AS ts, epoch_us(loaded_at) AS load FROM shop_events),
loads AS (SELECT load, max(ts) AS newest FROM e GROUP BY load),
cyc AS (SELECT load, (max(newest) OVER (ORDER BY load ROWS UNBOUNDED PRECEDING) // 3600) * 3600 AS cutoff
        FROM loads),
cand AS (SELECT e.*, (SELECT min(c.load) FROM cyc c WHERE c.load >= e.load AND c.cutoff > e.ts) AS run_load
         FROM e WHERE isDeleted = 0),
pend AS (SELECT *, (ts // 3600) * 3600 AS hour FROM cand
         WHERE run_load IS NOT NULL AND detectedDuplicate = 0 AND detectedCorruption = 0),
m AS (SELECT run_load, hour,
             sum(CASE WHEN eventType = 'itemBuyEvent' THEN item_price END) AS revenue,
             count(DISTINCT CASE WHEN eventType = 'itemBuyEvent' THEN partyId END) AS buyers,
             count(DISTINCT CASE WHEN eventType = 'itemBuyEvent' THEN sessionId END) AS purchases,
             count(DISTINCT partyId) AS visitors,
             max(CASE WHEN eventType = 'itemBuyEvent' THEN 1 ELSE 0 END) AS has_purchase
      FROM pend GROUP BY run_load, hour),
b AS (SELECT run_load, min(hour) AS lo, max(hour) AS hi FROM m WHERE has_purchase = 1 GROUP BY run_load),
spine AS (SELECT run_load, unnest(range(lo, hi + 1, 3600)) AS ts_start FROM b),
r AS (
  SELECT s.run_load, s.ts_start, CAST(coalesce(revenue, 0) AS DOUBLE) AS revenue,
         coalesce(buyers, 0) AS buyers, coalesce(purchases, 0) AS purchases, coalesce(visitors, 0) AS visitors,
         CASE WHEN coalesce(visitors, 0) = 0 THEN 0.0 ELSE buyers / visitors END AS cr,
         CASE WHEN coalesce(purchases, 0) = 0 THEN 0.0 ELSE coalesce(revenue, 0) / purchases END AS aov,
         s.ts_start + 3600 AS ts_end
  FROM spine s LEFT JOIN m ON m.run_load = s.run_load AND m.hour = s.ts_start)"""

REPLAY_HOURLY_CYCLES_SQL = f"""
WITH {_REPLAY_CTES}
SELECT make_timestamptz(run_load) AS run_at, ts_start, revenue, buyers, purchases, visitors, cr, aov, ts_end FROM r
"""

TOTALS_AFTER_REPLAY_SQL = f"""
WITH {_REPLAY_CTES},
live AS (SELECT CAST(coalesce(sum(item_price), 0) AS DOUBLE) AS revenue, count(DISTINCT sessionId) AS purchases
         FROM cand WHERE run_load IS NULL AND detectedDuplicate = 0 AND detectedCorruption = 0
           AND eventType = 'itemBuyEvent'),
arch AS (SELECT CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue, CAST(coalesce(sum(purchases), 0) AS BIGINT)
         AS purchases FROM r),
u AS (SELECT * FROM live UNION ALL SELECT * FROM arch)
SELECT sum(revenue) AS revenue, CAST(sum(purchases) AS BIGINT) AS purchases,
       CASE WHEN sum(purchases) = 0 THEN NULL ELSE sum(revenue) / sum(purchases) END AS aov
FROM u
"""
