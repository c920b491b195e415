"""Streams equal their batch definitions, across micro-batches and restarts."""

import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopmetrics.functions.time import hour_start_seconds
from shopmetrics.operators.events import is_clean, is_purchase
from shopmetrics.operators.kpis import BATCH_WINDOW_COLUMNS, window_kpis
from shopmetrics.plans import click_streams, click_topic, hourly
from shopmetrics.plans.hourly import approx_audience
from shopmetrics.session import stream_session
from shopmetrics.sources import topic
from shopmetrics.sources.rollup_store import RollupStore
from shopmetrics.sources.tables import read_table
from shopmetrics.sources.topic import TOPIC_SCHEMA, publish_segments, read_topic_stream
from shopmetrics.streaming.kpi_stream import exact_window_kpis, final_windows, start_window_kpi_stream
from shopmetrics.streaming.sinks import read_folder_sink, write_message_batch
from tests.compare import data_dir


def _by_start(df):
    return {r.start_ts: r for r in df.collect()}


def _close(a, b, rel, floor=0):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= max(floor, rel * abs(b))


@pytest.fixture(scope="module")
def exact(spark):
    return _by_start(click_topic.window_kpis_exact(spark, data_dir("sf0.01")))


def test_update_stream_estimates_within_bounds(spark, exact):
    got = _by_start(click_streams.stream_window_kpis_update(spark, data_dir("sf0.01")))
    assert set(got) == set(exact)
    for k, r in got.items():
        e = exact[k]
        assert r.revenue == e.revenue and r.end_ts == e.end_ts
        assert _close(r.visitors, e.visitors, 0.15, 1) and _close(r.purchases, e.purchases, 0.15, 1)
        assert (r.aov is None) == (e.aov is None) and _close(r.aov, e.aov, 0.18, 0)


def test_complete_stream_has_conversion_rate(spark, exact):
    got = click_streams.stream_window_kpis_complete(spark, data_dir("sf0.01"))
    assert got.columns == ["start_ts", "end_ts", "revenue", "visitors", "purchases", "cr", "aov"]
    rows = _by_start(got)
    assert set(rows) == set(exact)
    assert all(_close(r.cr, exact[k].cr, 0.18, 0.02) for k, r in rows.items())


def test_restart_resumes_without_loss_or_double_count(spark, exact):
    base = tempfile.mkdtemp(prefix="stream-restart-")
    folders = click_streams.StreamFolders(f"{base}/topic", f"{base}/sink", f"{base}/cp")
    messages = read_table(spark, data_dir("sf0.01"), "click_messages")
    median = messages.agg(F.percentile("msg_offset", 0.5)).first()[0]
    publish_segments(messages.filter(F.col("msg_offset") < median), folders.topic, 2)
    click_streams.run_window_kpis(spark, folders, "update", "exact")
    first_run_batches = spark.read.parquet(folders.sink).select("batch_id").distinct().count()
    publish_segments(messages.filter(F.col("msg_offset") >= median), folders.topic, 2)
    click_streams.run_window_kpis(spark, folders, "update", "exact")
    got = _by_start(click_streams.final_windows(spark, folders.sink))
    assert first_run_batches == 2
    assert {k: (r.revenue, r.visitors, r.purchases) for k, r in got.items()} == {
        k: (e.revenue, e.visitors, e.purchases) for k, e in exact.items()}


def test_segments_are_single_files_in_offset_order(spark, monkeypatch):
    monkeypatch.setattr(topic, "SEGMENT_BYTES", 20_000, raising=False)
    folder = tempfile.mkdtemp(prefix="segments-") + "/topic"
    rows = spark.range(2000).select(F.col("id").alias("msg_offset"), F.lit(0).alias("msg_partition"),
                                    F.current_timestamp().alias("msg_time"), F.lit("x" * 100).alias("value"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as if each range filled many tasks
    try:
        publish_segments(rows.repartition(8), folder, 2)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted(glob.glob(f"{folder}/*.parquet"), key=lambda path: os.stat(path).st_mtime_ns)
    offsets = [[r.msg_offset for r in spark.read.parquet(path).collect()] for path in files]
    assert sum(offsets, []) == list(range(2000))
    assert len(files) == 10 and max(map(len, offsets)) < 400


def test_no_task_writes_two_segments_and_few_batches_read_them(spark, monkeypatch):
    moved, move = [], topic.files.move_in_order
    monkeypatch.setattr(topic, "SEGMENT_BYTES", 10_000)
    monkeypatch.setattr(topic.files, "move_in_order", lambda s, paths, to: (moved.extend(paths), move(s, paths, to)))
    base = tempfile.mkdtemp(prefix="segments-")
    rows = spark.range(2000).select(F.col("id").alias("msg_offset"), F.lit(0).alias("msg_partition"),
                                    F.current_timestamp().alias("msg_time"), F.lit("x" * 100).alias("value"))
    publish_segments(rows, f"{base}/topic")
    tasks = [os.path.basename(path).split("-")[1] for path in moved]
    assert len(tasks) == len(set(tasks)) == 20
    batches = []
    (read_topic_stream(spark, f"{base}/topic").writeStream.option("checkpointLocation", f"{base}/checkpoint")
     .foreachBatch(lambda batch, _: batches.append(sorted(r.msg_offset for r in batch.collect())))
     .trigger(availableNow=True).start().awaitTermination())
    assert len(batches) == 4 and sum(batches, []) == list(range(2000))


def test_segments_stay_small_where_offsets_have_gaps(spark, monkeypatch):
    monkeypatch.setattr(topic, "SEGMENT_BYTES", 20_000)
    folder = tempfile.mkdtemp(prefix="segments-") + "/topic"
    offset = F.expr("CASE WHEN id = 0 THEN 0 WHEN id < 1000 THEN 1000000000000 + id ELSE 5000000000000 + 7 * id END")
    rows = spark.range(2000).select(offset.alias("msg_offset"), F.lit(0).alias("msg_partition"),
                                    F.current_timestamp().alias("msg_time"), F.lit("x" * 100).alias("value"))
    publish_segments(rows, folder)
    files = sorted(glob.glob(f"{folder}/*.parquet"), key=lambda path: os.stat(path).st_mtime_ns)
    offsets = [[r.msg_offset for r in spark.read.parquet(path).collect()] for path in files]
    assert sum(offsets, []) == [r.msg_offset for r in rows.orderBy("msg_offset").collect()]
    assert len(files) < 20 and max(map(len, offsets)) <= 400


def test_topic_scan_sees_each_offset_once_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="topic-scan-")
    messages = read_table(spark, data_dir("odd"), "click_messages")
    for part in (F.col("msg_offset") % 2 == 0, F.col("msg_offset") % 2 == 1):
        publish_segments(messages.filter(part), f"{base}/topic", 2)
        q = (read_topic_stream(spark, f"{base}/topic").select("msg_offset", "value").writeStream
             .format("parquet").option("path", f"{base}/out").option("checkpointLocation", f"{base}/cp")
             .trigger(availableNow=True).start())
        q.awaitTermination()
    out = spark.read.parquet(f"{base}/out")
    assert out.count() == messages.count() == out.select("msg_offset").distinct().count()


def test_sink_messages_are_keyless_json_in_column_order(spark, exact):
    rows = click_topic.window_kpi_messages(spark, data_dir("sf0.01")).collect()
    assert len(rows) == len(exact)
    for r in rows:
        obj = json.loads(r.value)
        e = exact[r.start_ts]
        keys = ["start_ts", "end_ts", "revenue", "visitors", "purchases"] + (["aov"] if e.aov is not None else [])
        assert list(obj) == keys
        assert obj["revenue"] == e.revenue and obj["visitors"] == e.visitors
        if e.aov is not None:
            assert obj["aov"] == pytest.approx(e.aov, rel=1e-9)


def test_hourly_messages_round_trip(spark):
    d = data_dir("sf0.01")
    rows = {r.ts_start: r.asDict() for r in hourly.hourly_kpis(spark, d).collect()}
    for m in hourly.hourly_kpi_messages(spark, d).collect():
        obj = json.loads(m.value)
        assert list(obj) == ["ts_start", "revenue", "buyers", "purchases", "visitors", "cr", "aov", "ts_end"]
        for k, v in obj.items():
            assert v == pytest.approx(rows[m.ts_start][k], rel=1e-12)


def test_estimated_audience_within_bounds(spark):
    d = data_dir("odd")
    events = read_table(spark, d, "shop_events").filter(is_clean())

    def buy(c):
        return F.when(is_purchase(), F.col(c))

    exact = {r.ts_start: r for r in events.groupBy(hour_start_seconds("timestamp").alias("ts_start")).agg(
        F.count_distinct("partyId").alias("visitors"), F.count_distinct(buy("partyId")).alias("buyers"),
        F.count_distinct(buy("sessionId")).alias("purchases")).collect()}
    got = {r.ts_start: r for r in approx_audience(spark, d).collect()}
    assert set(got) == set(exact)
    for k, r in got.items():
        for c in ("visitors", "buyers", "purchases"):
            e, a = exact[k][c], r[c]
            assert (a == 0) == (e == 0) and abs(a - e) <= max(1, 0.15 * e)


def _message(offset, ms, party, kind="itemViewEvent", price=1):
    # A click message made up for the test.
    return (offset, 0, None, json.dumps({"timestamp": ms, "partyId": party, "sessionId": party, "eventType": kind,
                                         "item_price": price, "detectedDuplicate": False,
                                         "detectedCorruption": False}))


def test_watermark_drops_events_older_than_it_and_keeps_later_ones(spark):
    base = tempfile.mkdtemp(prefix="watermark-")
    t = 1709287200000  # 2024-03-01 10:00 UTC, in milliseconds
    first = [_message(0, t, "a"), _message(1, t + 5 * 3600 * 1000, "b")]
    late = [_message(2, t + 1000, "c", "itemBuyEvent", 7),               # 5 h behind: beyond the watermark
            _message(3, t + 4 * 3600 * 1000, "d", "itemBuyEvent", 9)]   # 1 h behind: kept
    for batch in (first, late):
        publish_segments(spark.createDataFrame(batch, TOPIC_SCHEMA), f"{base}/topic", 1)
        q = start_window_kpi_stream(read_topic_stream(stream_session(spark), f"{base}/topic"), f"{base}/sink",
                                    f"{base}/cp", watermark="2 hours")
        q.awaitTermination()
    got = {r.start_ts: (r.revenue, r.visitors) for r in final_windows(spark, f"{base}/sink").collect()}
    start = t // 1000
    assert got[start] == (0, 1)                      # the late purchase at 10:00 was dropped
    assert got[start + 4 * 3600] == (9, 1)          # the purchase within the watermark counts
    assert got[start + 5 * 3600] == (0, 1)


def test_folder_sink_publishes_each_batch_once(spark):
    sink = tempfile.mkdtemp(prefix="sink-") + "/out"
    batch = spark.createDataFrame([('{"a": 1}',), ('{"a": 2}',)], "value string")
    write_message_batch(batch, sink, 0)
    write_message_batch(batch, sink, 0)                     # a retried micro-batch
    os.makedirs(f"{sink}/batch_id=1/attempt=unfinished")    # an attempt that never completed
    write_message_batch(batch.limit(1), sink, 2)
    got = sorted((r.batch_id, r.value) for r in read_folder_sink(spark, sink).collect())
    assert got == [(0, '{"a": 1}'), (0, '{"a": 2}'), (2, '{"a": 1}')]


def test_restated_windows_complete_the_published_ones(spark, exact):
    restated = _by_start(click_streams.restate_late_windows(spark, data_dir("sf0.01")))
    published = _by_start(click_streams.stream_window_kpis_watermark(spark, data_dir("sf0.01")))
    assert restated and all(r.late_messages > 0 for r in restated.values())
    for start, row in restated.items():
        assert row.published_revenue == (published[start].revenue if start in published else None)
        assert (row.revenue, row.buyers, row.visitors, row.purchases, row.cr, row.aov) == tuple(exact[start][2:])
    revenue = {k: r.revenue for k, r in published.items()} | {k: r.revenue for k, r in restated.items()}
    assert revenue == {k: r.revenue for k, r in exact.items()}


def test_messages_delivered_again_are_loaded_once(spark):
    base = tempfile.mkdtemp(prefix="ingest-once-")
    # Made-up payloads: an object, one that differs by a blank, an empty object, and values that are none.
    values = ['{"item_price": 5}', '{"item_price":5}', "{}", "[]", None, "", "{", '{"item_price": 6}']
    schema = "msg_offset long, msg_partition int, msg_time timestamp, value string"
    store = RollupStore(spark, f"{base}/store")
    for run, part in enumerate([values[:5], values, values[::-1]]):
        rows = [(100 * run + i, i % 2, None, value) for i, value in enumerate(part)]
        publish_segments(spark.createDataFrame(rows, schema), f"{base}/topic", 2)
        click_streams.load_new_messages(spark, f"{base}/topic", store, f"{base}/checkpoint")
    assert sorted(str(r.item_price) for r in store.live_events().collect()) == ["5", "5", "6", "None"]
    rejected = [r.value for r in read_folder_sink(spark, store.quarantine_dir).collect()]
    assert sorted(map(str, rejected)) == ["", "None", "[]", "{"]


def test_empty_ids_are_counted(spark):
    events = spark.createDataFrame([("itemBuyEvent", 10, "p", ""), ("itemBuyEvent", 10, "", "s"), ("x", 1, None, None)],
                                   "eventType string, item_price int, partyId string, sessionId string")
    row = window_kpis(events.withColumn("event_time", F.timestamp_seconds(F.lit(0)))).first()
    assert (row.purchases, row.visitors, row.aov) == (2, 2, 10)


def test_exact_window_kpis_decode_each_event_once(spark):
    decoded = spark.sparkContext.accumulator(0)

    def party(i):
        decoded.add(1)
        return str(i % 7)

    events = spark.range(100).select(
        F.timestamp_seconds(F.lit(0)).alias("event_time"), F.lit("itemBuyEvent").alias("eventType"),
        F.lit(2).alias("item_price"), F.udf(party)("id").alias("partyId"), F.lit("s").alias("sessionId"))
    row = exact_window_kpis(events, BATCH_WINDOW_COLUMNS).first()
    assert (row.revenue, row.buyers, row.visitors, row.purchases) == (200, 7, 7, 1)
    assert decoded.value == 100
