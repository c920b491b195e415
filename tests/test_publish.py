"""Avro publishing conforms lines to the required-field schema; ordering numbers rows."""

import json
import random

from pyspark.sql import functions as F

from shopmetrics.operators.ordering import with_global_position
from shopmetrics.operators.records import conform
from shopmetrics.plans import publish
from shopmetrics.sources.avro import record_fields
from tests.compare import data_dir

SCHEMA = ('{"type":"record","name":"FlatVisit","fields":[{"name":"uid","type":"string"},'
          '{"name":"gender_age","type":"string"},{"name":"timestamp_s","type":"long"},'
          '{"name":"url","type":"string"}]}')

# Lines of a visits export, made up for the test.
LINES = [
    '{"uid": "u1", "gender_age": "F:18-24", "timestamp_s": 1, "url": "http://a", "extra": [1]}',
    '{"uid": "u2", "gender_age": "M:25-34", "timestamp_s": "2", "url": "http://b"}',
    '{"uid": "u3", "gender_age": "M:25-34", "timestamp": 3, "url": "http://c"}',
    '{"uid": "u4", "gender_age": "M:25-34", "timestamp_s": 4, "url": null}',
    '{"uid": "u5", "timestamp_s": 5, "url": "http://e"}',
    ' {"uid": "u6", "gender_age": "F:18-24", "timestamp_s": 6, "url": "http://f"}',
    'uid,gender_age,timestamp_s,url',
    '{"uid": "u7", "gender_age": "F:18-24", "timestamp_s": 7, "url": "http://g"',
    ']',
]


def test_conform_keeps_only_complete_typed_records(spark):
    lines = spark.createDataFrame([(l,) for l in LINES], "line string")
    records, rejected = conform(lines, record_fields(SCHEMA))
    assert [tuple(r) for r in records.collect()] == [("u1", "F:18-24", 1, "http://a")]
    assert rejected.count() == 5  # lines starting with '{' that break the schema


def _varint(buf, i):
    shift = value = 0
    while True:
        b = buf[i]
        i += 1
        value |= (b & 0x7F) << shift
        shift += 7
        if not b & 0x80:
            return (value >> 1) ^ -(value & 1), i


def avro_file_schema(path):
    """The writer schema stored in an Avro container file's header."""
    buf = open(path, "rb").read(1 << 16)
    assert buf[:4] == b"Obj\x01"
    count, i = _varint(buf, 4)
    meta = {}
    for _ in range(count):
        n, i = _varint(buf, i)
        key = buf[i:i + n].decode()
        i += n
        n, i = _varint(buf, i)
        meta[key] = buf[i:i + n]
        i += n
    return json.loads(meta["avro.schema"])


def test_published_avro_declares_required_fields(spark, tmp_path):
    out = publish.publish_avro_visits(spark, data_dir("odd"))
    assert out.columns == ["uid", "gender_age", "timestamp_s", "url"]
    files = [f.replace("file:", "") for f in out.inputFiles()]
    schema = avro_file_schema([f for f in files if f.endswith(".avro")][0])
    assert [(f["name"], f["type"]) for f in schema["fields"]] == [
        ("uid", "string"), ("gender_age", "string"), ("timestamp_s", "long"), ("url", "string")]
    assert out.filter(F.col("url").isNull() | F.col("uid").isNull()).count() == 0


def test_global_position_numbers_rows_in_sort_order(spark):
    rnd = random.Random(7)
    rows = [(str(rnd.randint(-50, 50)), rnd.randint(0, 5), "u" + str(rnd.randint(0, 3))) for _ in range(500)]
    df = spark.createDataFrame(rows, "uid string, ts_ms bigint, url string").repartition(7)
    got = [tuple(r) for r in with_global_position(df, ["uid", "ts_ms", "url"]).orderBy("seq").collect()]
    assert [g[0] for g in got] == list(range(1, 501))
    assert [g[1:] for g in got] == sorted(rows, key=lambda r: (r[0].encode(), r[1], r[2].encode()))


def test_monthly_store_is_time_ordered_within_each_month(spark):
    import os

    import pyarrow.parquet as pq

    from shopmetrics.plans import rollup

    out = rollup.monthly_event_store(spark, data_dir("odd"))
    files = sorted({f.replace("file:", "") for f in out.inputFiles()})
    by_month = {}
    for f in files:
        ts = pq.read_table(f, columns=["timestamp"]).column("timestamp").to_pylist()
        assert ts == sorted(ts)
        if ts:
            by_month.setdefault(os.path.basename(os.path.dirname(f)), []).append((ts[0], ts[-1]))
    for ranges in by_month.values():
        ranges.sort()
        assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    assert out.count() == spark.read.parquet(f"{data_dir('odd')}/shop_events.parquet").count()
