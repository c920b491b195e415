"""Hourly rollup cycles over a :class:`~shopmetrics.sources.rollup_store.RollupStore`.

A cycle fixes a snapshot (the highest visible load ``L``), takes the cutoff
``C`` (newest event time over every row up to ``L``, floored to the hour,
read from the batch manifests without scanning), reads only batches not
already fully retired,
aggregates the pending clean rows before ``C`` into hourly KPIs, stages them
under a new attempt and commits ``(run, attempt, L, C)`` in one record:
appending the hourly rows and retiring the live rows become visible
together. A cycle without any pending clean row commits nothing.

:func:`replay_by_load` computes what one cycle after every load would have
produced, for all loads in one distributed pass instead of one job per load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shopmetrics.functions.time import HOUR_S, epoch_seconds, hour_start_seconds
from shopmetrics.operators.events import is_clean, is_live, pending_clean
from shopmetrics.operators.kpis import hourly_kpis
from shopmetrics.schemas import HOURLY_KPI_COLUMNS
from shopmetrics.sources.rollup_store import RollupStore, RunRecord

def stage_cycle(store: RollupStore) -> RunRecord | None:
    """Compute one cycle and stage its hourly rows; returns the record to commit.

    None when there is nothing to do (no load, or no pending clean row).
    """
    store.refresh()
    max_load = store.max_load()
    if max_load is None:
        return None
    last = store.last_run()
    newest = store.newest_event()
    cutoff = None if newest is None else newest - newest % HOUR_S
    live = store.stored_rows(max_load, unretired_after=last).withColumn("isDeleted", store.retired_flag(last))
    pending = pending_clean(live, cutoff)
    if pending.isEmpty():
        return None
    run_id = (last.run_id + 1) if last else 1
    attempt = store.new_attempt()
    rows = hourly_kpis(pending, span="purchases").withColumn("run_id", F.lit(run_id).cast("bigint"))
    store.write_hourly_attempt(rows, attempt)
    return RunRecord(run_id, attempt, max_load, cutoff)


def run_cycle(store: RollupStore) -> DataFrame:
    """One committed cycle; returns the hourly rows it appended (possibly none)."""
    record = stage_cycle(store)
    if record is None:
        return store.hourly().limit(0)
    store.commit([record])
    return store.hourly(with_run=True).filter(F.col("run_id") == record.run_id).select(*HOURLY_KPI_COLUMNS)


def retire_before_cutoff(store: RollupStore) -> RunRecord | None:
    """Retire every visible row older than the current cutoff, without aggregating."""
    store.refresh()
    max_load = store.max_load()
    if max_load is None:
        return None
    last = store.last_run()
    newest = store.newest_event()
    if newest is None:
        return None
    cutoff = newest - newest % HOUR_S
    record = RunRecord((last.run_id + 1) if last else 1, store.new_attempt(), max_load, cutoff)
    store.commit([record])
    return record


def replay_by_load(rows: DataFrame, start_after: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Hourly rows and run records of one cycle after every load, in load order.

    ``rows`` are live rows with ``load_id`` and the retirement state at the
    start; cycles run after each load greater than ``start_after``. Returns
    ``(hourly, runs)``: hourly rows tagged with the ``load_id`` of the cycle
    that appended them, and one ``(load_id, cutoff)`` per committed cycle.

    Cutoffs only grow with the load order, so a pending row is rolled up by
    the first cycle at or after its load whose cutoff lies beyond its hour.
    Every lookup table below has one row per load or per hour, never per event.
    """
    t = epoch_seconds("timestamp")
    per_load = rows.groupBy("load_id").agg(F.max(t).alias("newest"))
    upto = Window.orderBy("load_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    newest = F.max("newest").over(upto)
    cycles = per_load.select("load_id", (newest - F.pmod(newest, F.lit(HOUR_S))).alias("cutoff"))
    if start_after is not None:
        cycles = cycles.filter(F.col("load_id") > start_after)
    first_cycle = cycles.groupBy("cutoff").agg(F.min("load_id").alias("first_load"))

    # For each hour boundary h: the first cycle whose cutoff is at least h.
    h_next = hour_start_seconds("timestamp") + HOUR_S
    bounds = rows.select(h_next.alias("h")).distinct().select("h", F.lit(None).cast("bigint").alias("first_load"),
                                                               F.lit(0).alias("is_cut"))
    keys = bounds.unionByName(first_cycle.select(F.col("cutoff").alias("h"), "first_load", F.lit(1).alias("is_cut")))
    down = Window.orderBy(F.col("h").desc(), F.col("is_cut").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    lookup = (keys.select("h", "is_cut", F.last("first_load", ignorenulls=True).over(down).alias("retire_from"))
              .filter(F.col("is_cut") == 0).select(F.col("h").alias("_h"), "retire_from"))

    tagged = rows.filter(is_live()).withColumn("_h", h_next).join(lookup, "_h", "left")
    rolled = (tagged.filter(is_clean() & F.col("retire_from").isNotNull())
              .withColumn("run_load", F.greatest("load_id", "retire_from")))
    hourly = hourly_kpis(rolled, span="purchases", by=["run_load"])
    runs = rolled.select("run_load").distinct().join(
        cycles.select(F.col("load_id").alias("run_load"), "cutoff"), "run_load")
    return hourly, runs


def replay_cycles(store: RollupStore) -> DataFrame:
    """Replay one committed cycle per load in a single pass and commit them together.

    Returns the appended hourly rows with ``run_load``, the load each cycle followed.
    """
    store.refresh()
    last = store.last_run()
    rows = store.stored_rows().withColumn("isDeleted", store.retired_flag(last))
    hourly, runs = replay_by_load(rows, last.max_load if last else None)
    first_run = (last.run_id + 1) if last else 1
    attempt = store.new_attempt()
    # One record per replayed cycle, numbered in load order. The list has one
    # entry per load (hourly loads: under 9,000 a year), so it is collected.
    cycles = runs.orderBy("run_load").collect()
    records = [RunRecord(first_run + i, attempt, r.run_load, r.cutoff) for i, r in enumerate(cycles)]
    if not records:
        return store.hourly(with_run=True).limit(0).withColumn("run_load", F.lit(None).cast("bigint")).drop("run_id")
    numbering = store.spark.createDataFrame([(r.max_load, r.run_id) for r in records],
                                            "run_load bigint, run_id bigint")
    store.write_hourly_attempt(hourly.join(F.broadcast(numbering), "run_load").drop("run_load"), attempt)
    store.commit(records)
    return store.hourly(with_run=True).join(F.broadcast(numbering), "run_id").drop("run_id")
