"""Physical plan shapes the jobs rely on to scale: pushdown, pruning, partial top-k, parse once."""

from pyspark.sql import functions as F

from shopmetrics.operators import rollup as ro
from shopmetrics.plans import hourly
from shopmetrics.sources.tables import read_table
from tests.compare import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_cutoff_reaches_the_scan_and_only_needed_columns_are_read(spark):
    plan = plan_of(hourly.hourly_kpis(spark, data_dir("sf0.01")))
    assert "LessThan(timestamp," in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("referer" not in s and "userAgentName" not in s for s in scans)


def test_events_are_aggregated_once_for_hourly_kpis(spark):
    plan = plan_of(hourly.hourly_kpis(spark, data_dir("sf0.01")))
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan


def test_replay_lookup_is_bounded_and_broadcast(spark):
    events = read_table(spark, data_dir("sf0.001"), "shop_events")
    hourly_rows, _ = ro.replay_by_load(events.withColumn("load_id", F.unix_seconds("loaded_at")))
    plan = plan_of(hourly_rows)
    assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan
