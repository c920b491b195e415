"""Declared schemas of the data the library reads and writes."""

from pyspark.sql.types import (ArrayType, BooleanType, ByteType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampType)

# The sixteen fields of a click event message, in message order.
CLICK_EVENT_FIELDS = [
    ("timestamp", LongType()),
    ("referer", StringType()),
    ("location", StringType()),
    ("remoteHost", StringType()),
    ("partyId", StringType()),
    ("sessionId", StringType()),
    ("pageViewId", StringType()),
    ("eventType", StringType()),
    ("item_id", StringType()),
    ("item_price", IntegerType()),
    ("item_url", StringType()),
    ("basket_price", StringType()),
    ("detectedDuplicate", BooleanType()),
    ("detectedCorruption", BooleanType()),
    ("firstInSession", BooleanType()),
    ("userAgentName", StringType()),
]
CLICK_EVENT_SCHEMA = StructType([StructField(n, t) for n, t in CLICK_EVENT_FIELDS])

FLAG_FIELDS = ("detectedDuplicate", "detectedCorruption", "firstInSession")

# The live event table: one row per tracked event as loaded.
LIVE_EVENT_SCHEMA = StructType([
    StructField("timestamp", TimestampType()),
    StructField("referer", StringType()),
    StructField("location", StringType()),
    StructField("remoteHost", StringType()),
    StructField("partyId", StringType()),
    StructField("sessionId", StringType()),
    StructField("pageViewId", StringType()),
    StructField("eventType", StringType()),
    StructField("item_id", StringType()),
    StructField("item_price", IntegerType()),
    StructField("item_url", StringType()),
    StructField("basket_price", StringType()),
    StructField("detectedDuplicate", ByteType()),
    StructField("detectedCorruption", ByteType()),
    StructField("firstInSession", ByteType()),
    StructField("userAgentName", StringType()),
    StructField("isDeleted", ByteType()),
    StructField("loaded_at", TimestampType()),
])
LIVE_EVENT_COLUMNS = [f.name for f in LIVE_EVENT_SCHEMA.fields]

# Rows of the hourly KPI table, bounds in epoch seconds.
HOURLY_KPI_SCHEMA = StructType([
    StructField("ts_start", LongType()),
    StructField("revenue", DoubleType()),
    StructField("buyers", LongType()),
    StructField("purchases", LongType()),
    StructField("visitors", LongType()),
    StructField("cr", DoubleType()),
    StructField("aov", DoubleType()),
    StructField("ts_end", LongType()),
])
HOURLY_KPI_COLUMNS = [f.name for f in HOURLY_KPI_SCHEMA.fields]

VISIT_STRUCT = StructType([StructField("timestamp", LongType()), StructField("url", StringType())])

# An audience profile; ``gender_age`` is absent on profiles to be scored.
PROFILE_SCHEMA = StructType([
    StructField("uid", StringType()),
    StructField("gender_age", StringType()),
    StructField("visits", ArrayType(VISIT_STRUCT)),
])
SCORING_PROFILE_SCHEMA = StructType([
    StructField("uid", StringType()),
    StructField("visits", ArrayType(VISIT_STRUCT)),
])

# A flat visit record as published to the visits topic.
FLAT_VISIT_SCHEMA = StructType([
    StructField("uid", StringType(), False),
    StructField("gender_age", StringType(), False),
    StructField("timestamp_s", LongType(), False),
    StructField("url", StringType(), False),
])
