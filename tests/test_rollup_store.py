"""Rollup cycles, retirement, crash safety and totals on small event tables built here."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopmetrics.operators import kpis
from shopmetrics.operators import rollup as ro
from shopmetrics.operators import totals as to
from shopmetrics.operators.events import latest_hour_cutoff, pending_clean
from shopmetrics.plans import rollup
from shopmetrics.plans.rollup import load_and_roll_up
from shopmetrics.schemas import LIVE_EVENT_SCHEMA
from shopmetrics.sources import rollup_store
from shopmetrics.sources.rollup_store import RollupStore

H = 1709287200  # 2024-03-01 10:00 UTC
LOAD = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)


def ev(spark, rows):
    """Events from (seconds after H, type, price, party, session[, dup, corrupt, deleted, loaded_at])."""
    out = []
    for r in rows:
        s, kind, price, party, session, *rest = r
        dup, corrupt, deleted, loaded = (rest + [0, 0, 0, LOAD][len(rest):]) if rest else (0, 0, 0, LOAD)
        ts = dt.datetime.fromtimestamp(H + s, dt.timezone.utc)
        out.append((ts, None, None, None, party, session, None, kind, None, price, None, None,
                    dup, corrupt, 0, None, deleted, loaded))
    return spark.createDataFrame(out, LIVE_EVENT_SCHEMA)


def store_with(spark, events):
    store = RollupStore(spark, tempfile.mkdtemp(prefix="rollup-test-") + "/store")
    store.append_live(events.withColumn("load_id", F.unix_seconds("loaded_at")))
    return store


BUY, VIEW = "itemBuyEvent", "itemViewEvent"


def rows_of(df):
    return sorted(tuple(r) for r in df.select("ts_start", "revenue", "buyers", "purchases", "visitors").collect())


def test_gap_hours_are_zero_and_visitor_only_edges_follow_span(spark):
    events = ev(spark, [
        (0, VIEW, 5, "v", "sv"),                # visitor-only hour before the first purchase
        (3600, BUY, 10, "a", "s1"),
        (3 * 3600, BUY, 20, "b", "s2"),         # hour 2 in between is empty
        (3 * 3600 + 10, BUY, None, "b", "s3"),
        (5 * 3600, VIEW, 1, "c", "sc"),         # newest row: sets the cutoff at hour 5
    ])
    pending = pending_clean(events, latest_hour_cutoff(events))
    assert rows_of(kpis.hourly_kpis(pending)) == [
        (H + 3600, 10.0, 1, 1, 1), (H + 7200, 0.0, 0, 0, 0), (H + 3 * 3600, 20.0, 1, 2, 1)]
    assert rows_of(kpis.hourly_kpis(pending, span="all"))[0] == (H, 0.0, 0, 0, 1)
    assert len(rows_of(kpis.hourly_kpis(pending, span="all"))) == 4


def test_cutoff_counts_every_row_and_the_row_at_the_cutoff_stays_live(spark):
    events = ev(spark, [
        (10, BUY, 10, "a", "s1"),
        (7200, BUY, 7, "b", "s2"),                 # exactly at the cutoff: stays live
        (7205, VIEW, 1, "c", "s3", 0, 1),          # newest row is corrupt, still sets the cutoff
    ])
    store = store_with(spark, events)
    appended = ro.run_cycle(store)
    assert rows_of(appended) == [(H, 10.0, 1, 1, 1)]
    assert store.last_run().cutoff == H + 7200
    live = {(r.partyId, r.isDeleted) for r in store.live_events().collect()}
    assert live == {("a", 1), ("b", 0), ("c", 0)}


def test_second_cycle_appends_nothing_and_revenue_is_conserved(spark):
    events = ev(spark, [(0, BUY, 10, "a", "s1"), (60, BUY, 5, "a", "s1"), (3600, BUY, 7, "b", "s2"),
                        (7300, VIEW, 1, "c", "s3")])
    store = store_with(spark, events)
    first = ro.run_cycle(store)
    second = ro.run_cycle(store)
    assert first.count() == 2 and second.count() == 0
    totals = to.shop_totals(store.live_events(), store.hourly(), view=None).first()
    assert totals.revenue == 22.0


def test_late_row_gives_a_second_row_for_its_hour(spark):
    events = ev(spark, [(0, BUY, 10, "a", "s1"), (7300, VIEW, 1, "c", "s3")])
    store = store_with(spark, events)
    ro.run_cycle(store)
    late = ev(spark, [(100, BUY, 4, "d", "s9", 0, 0, 0, LOAD + dt.timedelta(hours=1)),
                      (7400, VIEW, 1, "c", "s3", 0, 0, 0, LOAD + dt.timedelta(hours=1))])
    store.append_live(late.withColumn("load_id", F.unix_seconds("loaded_at")))
    ro.run_cycle(store)
    assert sorted(r.revenue for r in store.hourly().filter(F.col("ts_start") == H).collect()) == [4.0, 10.0]


def test_session_buying_in_two_hours_counts_once_live_and_twice_rolled_up(spark):
    events = ev(spark, [(0, BUY, 10, "a", "s1"), (3600, BUY, 5, "a", "s1"), (7300, VIEW, 1, "c", "s3")])
    assert to.live_totals(events).first().purchases == 1
    store = store_with(spark, events)
    ro.run_cycle(store)
    assert to.shop_totals(store.live_events(), store.hourly(), view=None).first().purchases == 2


def test_crashed_attempt_is_invisible_and_a_rerun_replaces_it(spark):
    events = ev(spark, [(0, BUY, 10, "a", "s1"), (3600, BUY, 7, "b", "s2"), (7300, VIEW, 1, "c", "s3")])
    clean = store_with(spark, events)
    expected = rows_of(ro.run_cycle(clean))
    store = store_with(spark, events)
    staged = ro.stage_cycle(store)
    assert staged is not None
    assert store.hourly().count() == 0                     # nothing committed yet
    assert store.live_events().filter("isDeleted = 1").count() == 0
    ro.run_cycle(store)
    assert rows_of(store.hourly()) == expected


def test_no_pending_row_commits_nothing(spark):
    events = ev(spark, [(0, BUY, 10, "a", "s1", 1, 0), (7300, VIEW, 1, "c", "s3")])
    store = store_with(spark, events)
    assert ro.run_cycle(store).count() == 0
    assert store.last_run() is None


def test_pending_rows_without_purchases_are_still_retired(spark):
    events = ev(spark, [(0, VIEW, 10, "a", "s1"), (7300, VIEW, 1, "c", "s3")])
    store = store_with(spark, events)
    assert ro.run_cycle(store).count() == 0
    assert store.live_events().filter("isDeleted = 1").count() == 1


def test_empty_ingest_leaves_the_table_unchanged(spark):
    store = RollupStore(spark, tempfile.mkdtemp(prefix="rollup-test-") + "/store")
    empty = spark.createDataFrame([], LIVE_EVENT_SCHEMA)
    assert store.append_live(empty) is None
    assert store.stored_rows().count() == 0


def test_stats_fields_reject_bad_names(spark):
    spark.createDataFrame([("a", 1)], "partyId string, item_price int").createOrReplaceTempView("stats_test")
    assert [tuple(r) for r in to.select_stats_fields(spark, "stats_test", "partyId,item_price").collect()] == [
        ("a", "1")]
    for table, fields in [("stats_test", "partyId;drop"), ("stats test", "partyId"), ("stats_test", "nope"),
                          ("stats_test", "party'Id")]:
        with pytest.raises(ValueError):
            to.select_stats_fields(spark, table, fields)


def test_retiring_twice_gives_the_same_rows(spark):
    events = ev(spark, [(0, BUY, 10, "a", "s1"), (3600, VIEW, 1, "b", "s2"), (7300, VIEW, 1, "c", "s3")])
    store = store_with(spark, events)
    ro.retire_before_cutoff(store)
    once = sorted(map(tuple, store.live_events().collect()))
    ro.retire_before_cutoff(store)
    assert sorted(map(tuple, store.live_events().collect())) == once
    assert [r.partyId for r in store.live_events().filter("isDeleted = 1").collect()] in (["a", "b"], ["b", "a"])


def test_replaying_again_appends_nothing(spark):
    loads = [LOAD + dt.timedelta(hours=h) for h in range(3)]
    events = ev(spark, [(0, BUY, 10, "a", "s1", 0, 0, 0, loads[0]), (3700, BUY, 5, "b", "s2", 0, 0, 0, loads[1]),
                        (200, BUY, 3, "c", "s3", 0, 0, 0, loads[2]), (7300, VIEW, 1, "d", "s4", 0, 0, 0, loads[2])])
    store = store_with(spark, events)
    first = ro.replay_cycles(store).collect()
    assert sorted((r.run_load, r.ts_start, r.revenue) for r in first) == [
        (int(loads[1].timestamp()), H, 10.0), (int(loads[2].timestamp()), H, 3.0),
        (int(loads[2].timestamp()), H + 3600, 5.0)]
    assert ro.replay_cycles(store).count() == 0


def test_later_cycles_skip_batches_that_are_fully_retired(spark):
    store = store_with(spark, ev(spark, [(0, BUY, 10, "a", "s1"), (100, VIEW, 1, "b", "s2")]))
    later = ev(spark, [(7300, VIEW, 1, "c", "s3", 0, 0, 0, LOAD + dt.timedelta(hours=1))])
    store.append_live(later.withColumn("load_id", F.unix_seconds("loaded_at")))
    assert rows_of(ro.run_cycle(store)) == [(H, 10.0, 1, 1, 2)]
    read = store.stored_rows(unretired_after=store.last_run())
    assert sorted(r.partyId for r in read.collect()) == ["c"]
    assert store.live_events().filter("isDeleted = 1").count() == 2


def test_open_readers_see_the_cycles_of_others(spark):
    store = store_with(spark, ev(spark, [(0, BUY, 10, "a", "s1"), (3600, VIEW, 1, "b", "s2")]))
    reader = RollupStore(spark, store.path)
    assert (reader.live_events().where("isDeleted = 1").count(), reader.hourly().count()) == (0, 0)
    ro.run_cycle(store)
    assert (reader.live_events().where("isDeleted = 1").count(), reader.hourly().count()) == (1, 1)
    live, hourly = reader.live_and_hourly()
    assert (live.where("isDeleted = 1").count(), hourly.count()) == (1, 1)


def test_loads_within_one_second_are_cycles_of_their_own(spark):
    half = LOAD + dt.timedelta(milliseconds=500)
    events = ev(spark, [(0, BUY, 10, "a", "s1", 0, 0, 0, LOAD), (3600, VIEW, 1, "b", "s2", 0, 0, 0, LOAD),
                        (10, BUY, 20, "c", "s3", 0, 0, 0, half)])
    folder = tempfile.mkdtemp(prefix="rollup-test-")
    events.write.parquet(f"{folder}/events")
    store = RollupStore(spark, f"{folder}/store")
    store.attach_live(f"{folder}/events")
    cycles = ro.replay_cycles(store).select(F.timestamp_micros("run_load").alias("at"), "revenue")
    want = spark.createDataFrame([(LOAD, 10.0), (half, 20.0)], cycles.schema)
    assert sorted(cycles.collect()) == sorted(want.collect())


def test_compaction_drops_retired_rows_and_changes_no_later_result(spark):
    first = ev(spark, [(0, BUY, 10, "a", "s1"), (3600, BUY, 20, "b", "s2"), (7300, BUY, 5, "c", "s3", 0, 0, 1)])
    late = ev(spark, [(10, BUY, 7, "d", "s4"), (7250, VIEW, None, "e", "s5")])
    plain, compacted = store_with(spark, first), store_with(spark, first)
    for store in (plain, compacted):
        ro.run_cycle(store)
        store.append_live(late)
    before = [tuple(r) for r in to.shop_totals(*compacted.live_and_hourly()).collect()]
    reader = RollupStore(spark, compacted.path)
    assert reader.live_events().count() == 5
    assert len(compacted.compact_live()) == 2
    assert reader.live_events().count() == 2  # the newest event was among the removed rows
    assert [tuple(r) for r in to.shop_totals(*compacted.live_and_hourly()).collect()] == before
    compacted.compact_live()
    assert compacted.live_events().count() == 2
    assert rows_of(ro.run_cycle(compacted)) == rows_of(ro.run_cycle(plain)) == [(H, 7.0, 1, 1, 1)]


def test_a_later_start_goes_on_with_the_tables_at_the_path(spark):
    path = tempfile.mkdtemp(prefix="rollup-test-") + "/store"
    load_and_roll_up(spark, path, ev(spark, [(0, BUY, 10, "a", "s1"), (3600, BUY, 20, "b", "s2")]))
    reader = RollupStore(spark, path)
    assert rows_of(reader.hourly()) == [(H, 10.0, 1, 1, 1)]
    load_and_roll_up(spark, path, ev(spark, [(5, BUY, 3, "c", "s3"), (7200, VIEW, None, "d", "s4")]))
    both = [(H, 3.0, 1, 1, 1), (H, 10.0, 1, 1, 1), (H + 3600, 20.0, 1, 1, 1)]
    assert rows_of(reader.hourly()) == both
    again = load_and_roll_up(spark, path, ev(spark, []))
    assert rows_of(again.hourly()) == both


def test_starts_are_numbered_even_without_hours_to_add(spark):
    path = tempfile.mkdtemp(prefix="rollup-starts-") + "/store"
    load_and_roll_up(spark, path, ev(spark, [(0, VIEW, 1, "a", "s")]))      # no closed hour yet
    store = load_and_roll_up(spark, path, ev(spark, [(10, BUY, 7, "a", "s"), (7200, VIEW, 1, "b", "t")]))
    assert [(r.run_id, r.revenue) for r in store.hourly(with_run=True).collect()] == [(2, 7.0)]
    store = load_and_roll_up(spark, path, ev(spark, []))                    # an idle start retires and adds nothing
    assert store.hourly().count() == 1 and store.live_events().where("isDeleted = 0").count() == 1
    store = load_and_roll_up(spark, path, ev(spark, [(7300, BUY, 5, "a", "u"), (4 * 3600, VIEW, 1, "b", "t")]))
    assert sorted((r.run_id, r.revenue) for r in store.hourly(with_run=True).collect()) == [(2, 7.0), (4, 5.0)]


def test_logs_and_hourly_files_stay_few(spark, monkeypatch):
    monkeypatch.setattr(rollup_store, "CHECKPOINT_AFTER", 3)
    monkeypatch.setattr(rollup, "MERGE_AFTER", 2)
    path = tempfile.mkdtemp(prefix="rollup-many-") + "/store"
    for hour in range(8):
        store = load_and_roll_up(spark, path, ev(spark, [(hour * 3600, BUY, hour + 1, "a", f"s{hour}")]))
        assert store.hourly_attempts() <= 3
    reader = RollupStore(spark, path)
    assert [r[1] for r in rows_of(reader.hourly())] == [float(h + 1) for h in range(7)]
    assert to.shop_totals(*reader.live_and_hourly()).first()[0] == 36
    for folder in (reader.commit_dir, reader.manifest_dir):
        covered = max(int(os.path.basename(p).split("=")[1]) for p in glob.glob(f"{folder}/checkpoint=*"))
        assert len(glob.glob(f"{folder}/batch=*")) - covered < 3
        for old in glob.glob(f"{folder}/batch=1"):                           # covered by a checkpoint: never read again
            os.rename(old, f"{path}/unread-{os.path.basename(folder)}")
    assert rows_of(RollupStore(spark, path).hourly()) == rows_of(store.hourly())
