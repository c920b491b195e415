"""Shop KPIs: revenue, buyers, purchases, visitors, conversion rate and order value.

Three variants share these expressions and differ only where their
definitions differ:

* the hourly rollup counts exactly, fills empty hours with zeros and turns
  undefined ratios into 0;
* event-time window KPIs (batch check and streams) skip empty windows and
  leave undefined ratios null;
* the audience estimate counts with HyperLogLog sketches.

The KPI jobs compute one conditional aggregate per bucket: a single pass
with map-side partial aggregation, never a join of separate purchase and
visitor passes over the raw rows. The step-by-step operators (hourly
purchases, hourly visitors, their join, ratios, zero fill) serve the reports
that show those intermediate tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shopmetrics.functions.measures import ratio, ratio_or_zero
from shopmetrics.functions.time import HOUR_S, epoch_seconds, hour_start_seconds
from shopmetrics.operators.events import is_clean, is_purchase

WINDOW = "600 seconds"


def _buy_value(c: str) -> Column:
    return F.when(is_purchase(), F.col(c))


# -- hourly rollup ---------------------------------------------------------

def hourly_purchases(pending: DataFrame) -> DataFrame:
    """Per hour holding a purchase: revenue, distinct buyers, distinct buying sessions."""
    return (pending.filter(is_purchase())
            .groupBy(hour_start_seconds("timestamp").alias("ts_start"))
            .agg(F.coalesce(F.sum(F.col("item_price").cast("bigint")), F.lit(0)).cast("double").alias("revenue"),
                 F.count_distinct("partyId").alias("buyers"),
                 F.count_distinct("sessionId").alias("purchases")))


def hourly_visitors(pending: DataFrame) -> DataFrame:
    """Exact distinct visitors per hour over rows of every event type."""
    return (pending.groupBy(hour_start_seconds("timestamp").alias("ts_start"))
            .agg(F.count_distinct("partyId").alias("visitors")))


def fill_hour_gaps(rows: DataFrame, zeros: dict[str, str], by: list[str] = (),
                   anchor: Column | None = None) -> DataFrame:
    """Every hour from the first to the last anchor row, per group of ``by``.

    ``rows`` has one row per group and ``ts_start`` (epoch seconds). Hours
    between rows get 0 in each column of ``zeros`` (name -> type); rows
    outside the anchors' span are dropped (``anchor`` defaults to every row).
    One pass: each row also emits the empty hours up to the next row, and
    the span comes from windows over these per-hour rows, never a join. A gap
    is cut into days, which spread over tasks before their hours are made.
    """
    by = list(by)
    group = Window.partitionBy(*by)
    at = F.when(anchor, F.col("ts_start")) if anchor is not None else F.col("ts_start")
    located = rows.select("*", F.min(at).over(group).alias("_lo"), F.max(at).over(group).alias("_hi"),
                          F.lead("ts_start").over(group.orderBy("ts_start")).alias("_next"))
    inside = located.filter((F.col("ts_start") >= F.col("_lo")) & (F.col("ts_start") <= F.col("_hi")))
    last = F.least(F.coalesce(F.col("_next") - HOUR_S, F.col("ts_start")), F.col("_hi"))
    day, hour = F.lit(24 * HOUR_S).cast("bigint"), F.lit(HOUR_S).cast("bigint")
    days = inside.select("*", last.alias("_last"), F.explode(F.sequence("ts_start", last, day)).alias("_day"))
    hours = days.repartition(*by, "_day").select("*", F.explode(F.sequence(
        "_day", F.least(F.col("_day") + day - hour, "_last"), hour)).alias("_hour"))
    own = F.col("_hour") == F.col("ts_start")
    return hours.select(*by, F.col("_hour").alias("ts_start"), *[
        F.when(own, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast(t).alias(c) for c, t in zeros.items()])


def fill_empty_hours(purchases: DataFrame) -> DataFrame:
    """Hourly purchase figures with every hour of their span, empty ones as zeros."""
    return fill_hour_gaps(purchases, {"revenue": "double", "buyers": "bigint", "purchases": "bigint"})


def join_hourly_visitors(purchases: DataFrame, visitors: DataFrame) -> DataFrame:
    """Attach visitors to purchase-side hours; visitor-only hours are dropped."""
    return purchases.join(visitors, "ts_start", "left").select(
        "ts_start", "revenue", "buyers", "purchases", "visitors")


def kpi_ratios(kpis: DataFrame) -> DataFrame:
    """cr = buyers / visitors and aov = revenue / purchases, null when undefined."""
    return kpis.select("ts_start", ratio("buyers", "visitors").alias("cr"),
                       ratio("revenue", "purchases").alias("aov"))


def fill_missing_kpis(kpis: DataFrame) -> DataFrame:
    """Every null KPI becomes 0."""
    doubles = ("revenue", "cr", "aov")
    return kpis.select("ts_start", *[
        F.coalesce(F.col(c), F.lit(0).cast("double" if c in doubles else "bigint")).alias(c)
        for c in ("revenue", "buyers", "purchases", "visitors", "cr", "aov")])


def hourly_measures(pending: DataFrame, by: list[str] = ()) -> DataFrame:
    """One aggregate per hour (and group) with every measure the rollup needs."""
    return (pending.groupBy(*by, hour_start_seconds("timestamp").alias("ts_start"))
            .agg(F.sum(_buy_value("item_price").cast("bigint")).alias("revenue"),
                 F.count_distinct(_buy_value("partyId")).alias("buyers"),
                 F.count_distinct(_buy_value("sessionId")).alias("purchases"),
                 F.count_distinct("partyId").alias("visitors"),
                 F.max(is_purchase().cast("int")).alias("has_purchase")))


def hourly_kpis(pending: DataFrame, span: str = "purchases", by: list[str] = ()) -> DataFrame:
    """KPIs for each hour of pending clean rows, separately per group of ``by``.

    ``span='purchases'`` runs from the first to the last purchase hour, so
    visitor-only hours outside it are absent and no purchase gives no rows;
    ``span='all'`` covers every hour holding a row. Hours inside the span
    without rows are zeros, and undefined ratios are 0. The events are
    aggregated once; the span and empty hours come from that aggregate.
    """
    if span not in ("purchases", "all"):
        raise ValueError("span must be 'purchases' or 'all'")
    by = list(by)
    anchor = (F.col("has_purchase") == 1) if span == "purchases" else None
    hours = fill_hour_gaps(hourly_measures(pending, by), {
        "revenue": "double", "buyers": "bigint", "purchases": "bigint", "visitors": "bigint"}, by, anchor)
    return hours.select(
        *by, "ts_start", "revenue", "buyers", "purchases", "visitors",
        ratio_or_zero("buyers", "visitors").alias("cr"), ratio_or_zero("revenue", "purchases").alias("aov"),
        (F.col("ts_start") + HOUR_S).alias("ts_end"))


# -- event-time windows ----------------------------------------------------

def window_start_end(window_col: str = "window") -> list[Column]:
    """A window struct expanded into epoch-second bounds."""
    return [epoch_seconds(F.col(f"{window_col}.start")).alias("start_ts"),
            epoch_seconds(F.col(f"{window_col}.end")).alias("end_ts")]


def estimated_distinct(c: Column) -> Column:
    """Distinct texts of a column by a sketch that is exact for small counts and within 3% beyond.

    Sketches ignore empty texts, so each text is counted with a character before it.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), c), F.lit(12))), F.lit(0).cast("bigint"))


def window_kpi_aggregates(distinct: str = "approx") -> list[Column]:
    """Aggregates of the window KPI jobs.

    ``distinct`` picks how distinct ids are counted: 'approx' (a sketch,
    what the streams publish) or 'exact' (count distinct, batch only; exact
    streams deduplicate keys instead, see ``streaming.kpi_stream``).
    """
    def count_distinct(c: Column) -> Column:
        if distinct == "approx":
            return estimated_distinct(c)
        if distinct == "exact":
            return F.count_distinct(c)
        raise ValueError(distinct)

    return [
        F.coalesce(F.sum(F.when(is_purchase(), F.col("item_price")).otherwise(0).cast("bigint")),
                   F.lit(0).cast("bigint")).alias("revenue"),
        count_distinct(_buy_value("partyId")).alias("buyers"),
        count_distinct(F.col("partyId")).alias("visitors"),
        count_distinct(_buy_value("sessionId")).alias("purchases"),
        F.count("*").alias(EVENT_COUNT),
    ]


#: How many events a window holds, for runs that compare streams.
EVENT_COUNT = "events"
BATCH_WINDOW_COLUMNS = ["start_ts", "end_ts", "revenue", "buyers", "visitors", "purchases", "cr", "aov"]
UPDATE_WINDOW_COLUMNS = ["start_ts", "end_ts", "revenue", "visitors", "purchases", "aov"]
COMPLETE_WINDOW_COLUMNS = ["start_ts", "end_ts", "revenue", "visitors", "purchases", "cr", "aov"]


def window_kpis(clean: DataFrame, time_col: str = "event_time", distinct: str = "approx",
                columns: list[str] = BATCH_WINDOW_COLUMNS, duration: str = WINDOW) -> DataFrame:
    """KPIs per tumbling event-time window over clean events.

    Windows are epoch aligned and half open; only windows holding an event
    appear, and events without a time are ignored. Ratios are null when
    their denominator is 0. Works on batch and streaming DataFrames.
    """
    agg = (clean.filter(F.col(time_col).isNotNull())
           .groupBy(F.window(time_col, duration).alias("window"))
           .agg(*window_kpi_aggregates(distinct)))
    out = agg.select(*window_start_end(), "revenue", "buyers", "visitors", "purchases",
                     ratio("buyers", "visitors").alias("cr"), ratio("revenue", "purchases").alias("aov"), EVENT_COUNT)
    return out.select(*columns)


def conditional_revenue(events: DataFrame, duration: str = WINDOW) -> DataFrame:
    """Revenue per window over clean rows; windows without sales show 0."""
    clean = events.filter(is_clean())
    return (clean.groupBy(F.window("timestamp", duration).alias("window"))
            .agg(F.sum(F.when(is_purchase(), F.col("item_price")).otherwise(0).cast("bigint")).alias("revenue"))
            .select(epoch_seconds(F.col("window.start")).alias("start_ts"),
                    F.coalesce("revenue", F.lit(0).cast("bigint")).alias("revenue")))


def approx_audience(events: DataFrame) -> DataFrame:
    """Estimated distinct visitors, buyers and buying sessions per hour over clean rows."""
    clean = events.filter(is_clean())
    return (clean.groupBy(hour_start_seconds("timestamp").alias("ts_start"))
            .agg(estimated_distinct(F.col("partyId")).alias("visitors"),
                 estimated_distinct(_buy_value("partyId")).alias("buyers"),
                 estimated_distinct(_buy_value("sessionId")).alias("purchases")))
