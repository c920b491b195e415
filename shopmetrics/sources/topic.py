"""The click topic: messages with an offset, a partition, a broker time and a text payload.

Production reads Kafka (``kafka_batch`` / ``kafka_stream``); the same jobs
also run over a folder of Parquet segments (``read_topic`` /
``read_topic_stream``), each segment a range of offsets, which is how tests
and replays feed them.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from shopmetrics.session import new_work_dir
from shopmetrics.sources import files

#: One task sorts and writes a segment in memory.
SEGMENT_BYTES = 32 << 20
#: A stream takes its backlog in this many micro-batches, and in more if one would read over MAX_BATCH_SEGMENTS.
BACKLOG_BATCHES = 4
MAX_BATCH_SEGMENTS = 64
TOPIC_SCHEMA = StructType([
    StructField("msg_offset", LongType()),
    StructField("msg_partition", IntegerType()),
    StructField("msg_time", TimestampType()),
    StructField("value", StringType()),
])


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Kafka source columns renamed to the topic schema, payload as text."""
    return df.select(F.col("offset").alias("msg_offset"), F.col("partition").alias("msg_partition"),
                     F.col("timestamp").alias("msg_time"), F.col("value").cast("string").alias("value"))


def kafka_batch(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Bounded read of a Kafka topic from the earliest to the latest offset."""
    raw = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", "earliest")
           .option("endingOffsets", "latest").load())
    return from_kafka_columns(raw)


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting).load())
    return from_kafka_columns(raw)


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of a segment folder once, earliest to latest, undecoded."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(folder)


def segments_per_batch(spark: SparkSession, folder: str) -> int:
    """How many segments a micro-batch reads: one of a few, else enough to keep many tasks busy."""
    backlog = len(files.glob_paths(spark, f"{folder}/*.parquet"))
    return min(max(1, math.ceil(backlog / BACKLOG_BATCHES)), MAX_BATCH_SEGMENTS)


def read_topic_stream(spark: SparkSession, folder: str, max_segments_per_batch: int | str | None = "auto") -> DataFrame:
    """A segment folder as an unbounded stream from the earliest segment.

    A micro-batch reads as many segments as :func:`segments_per_batch` says, at most a given number, or all (None).
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_segments_per_batch == "auto":
        max_segments_per_batch = segments_per_batch(spark, folder)
    if max_segments_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(max_segments_per_batch))
    return reader.parquet(folder)


def in_segments(messages: DataFrame, starts: list[int], first: int) -> DataFrame:
    """Messages with the number of their ``segment``; ``starts`` are the segments' lowest offsets, counted from ``first``."""
    if len(starts) == 1:
        return messages.withColumn("segment", F.lit(0))
    splits = [float("-inf"), *map(float, starts[1:]), float("inf")]
    numbered = Bucketizer(splits=splits, inputCol="distance", outputCol="segment").transform(
        messages.withColumn("distance", (F.col("msg_offset") - first).cast("double")))
    return numbered.withColumn("segment", F.col("segment").cast("int")).drop("distance")


def segment_starts(messages: DataFrame, segments: int) -> tuple[list[int], int]:
    """The lowest offset of each segment, counted from the topic's first offset, and that offset.

    Ranges are equally wide at first. Where offsets have gaps, a few ranges can hold most messages; each that
    holds more than two segments' payload is cut again between its own first and last offset, until none is left.
    """
    size = F.sum(F.octet_length("value")).alias("size")
    payload, first, last = messages.agg(size, F.min("msg_offset"), F.max("msg_offset")).first()
    first, n = first or 0, max(segments, math.ceil((payload or 0) / SEGMENT_BYTES))
    width = max(1, math.ceil(((last or 0) - first + 1) / n))
    starts, known = [k * width for k in range(n)], 0
    while n > segments and len(starts) > known:
        known = len(starts)
        held = in_segments(messages, starts, first).groupBy("segment").agg(
            size, F.min("msg_offset").alias("low"), F.max("msg_offset").alias("high"))
        for r in held.where(F.col("size") > 2 * SEGMENT_BYTES).collect():
            step = max(1, math.ceil((r.high - r.low + 1) / math.ceil(r.size / SEGMENT_BYTES)))
            starts += range(r.low - first, r.high - first + 1, step)
        starts = sorted({int(float(start)) for start in starts})
    return starts, first


def publish_segments(messages: DataFrame, folder: str, segments: int = 4) -> None:
    """Append messages to a segment folder as consecutive offset ranges of one file each.

    There are ``segments`` of them, or as many as keep each at about SEGMENT_BYTES of payload (see
    :func:`segment_starts`); the same messages always give the same segments. All files
    are written at once, each by a task of its own, beside the folder and then moved into it with rising modification times:
    a stream that reads the oldest file first sees the messages in offset order.
    """
    spark = messages.sparkSession
    rows = messages.select(*TOPIC_SCHEMA.fieldNames())
    starts, first = segment_starts(rows, segments)
    staged = f"{new_work_dir(spark, 'topic-segments')}/staged"
    (in_segments(rows, starts, first).repartitionById(len(starts), "segment").sortWithinPartitions("segment", "msg_offset")
     .write.option("maxRecordsPerFile", 0).partitionBy("segment").parquet(staged))
    files.make_dirs(spark, folder)
    written = {int(path.rsplit("segment=", 1)[1].split("/")[0]): path
               for path in files.glob_paths(spark, f"{staged}/segment=*/*.parquet")}
    files.move_in_order(spark, [written[k] for k in sorted(written)], folder)


def preview(messages: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` messages with the smallest offsets (a top-k, not a full sort)."""
    return messages.orderBy("msg_offset").limit(n).select("msg_offset", "value")


def as_messages(df: DataFrame) -> DataFrame:
    """Rows as topic messages: a unique offset and the row as a JSON object."""
    return df.select(F.monotonically_increasing_id().alias("msg_offset"),
                     F.spark_partition_id().alias("msg_partition"),
                     F.current_timestamp().alias("msg_time"),
                     F.to_json(F.struct(*df.columns)).alias("value"))
