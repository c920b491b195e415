"""Message sinks for streaming queries.

A sink receives keyless JSON messages in a ``value`` column. Kafka is the
production target; a folder sink keeps one sub-folder per micro-batch. A
micro-batch writes a new attempt folder; once one attempt of a batch is
complete, a retry of that batch writes nothing, and readers take one
complete attempt per batch, so replays after a failure neither duplicate
nor lose messages, and nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shopmetrics.functions.json import encode_json
from shopmetrics.sources import files

BATCH_COLUMN = "batch_id"


def as_json_messages(df: DataFrame) -> DataFrame:
    """Each row as one JSON object in column order; null fields are left out."""
    return df.select(encode_json(*df.columns).alias("value"))


def write_message_batch(batch: DataFrame, sink_dir: str, batch_id: int) -> None:
    """Publish one micro-batch, unless an earlier attempt of it already completed."""
    folder = f"{sink_dir}/{BATCH_COLUMN}={batch_id}"
    if files.glob_parent_paths(batch.sparkSession, f"{folder}/attempt=*/_SUCCESS"):
        return
    batch.select("value").write.mode("errorifexists").parquet(f"{folder}/attempt={uuid.uuid4().hex}")


def start_folder_sink(messages: DataFrame, sink_dir: str, checkpoint_dir: str, mode: str,
                      available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Publish a stream of JSON messages to a folder, one sub-folder per micro-batch."""
    writer = (messages.writeStream.outputMode(mode)
              .foreachBatch(lambda batch, batch_id: write_message_batch(batch, sink_dir, batch_id))
              .option("checkpointLocation", checkpoint_dir))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_kafka_sink(messages: DataFrame, servers: str, topic: str, checkpoint_dir: str,
                     mode: str) -> StreamingQuery:
    """Publish a stream of JSON messages to a Kafka topic (needs Spark's Kafka connector)."""
    return (messages.writeStream.format("kafka").outputMode(mode)
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint_dir).start())


def read_folder_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Every message of a folder sink with the micro-batch that published it (one attempt per batch)."""
    chosen: dict[str, str] = {}
    for path in files.glob_parent_paths(spark, f"{sink_dir}/{BATCH_COLUMN}=*/attempt=*/_SUCCESS"):
        batch = path.rstrip("/").rsplit("/", 2)[-2]
        chosen.setdefault(batch, path)
    if not chosen:
        return spark.createDataFrame([], f"value string, {BATCH_COLUMN} int")
    rows = spark.read.schema("value string").option("basePath", sink_dir).parquet(*chosen.values())
    return rows.select("value", F.col(BATCH_COLUMN).cast("int"))


def latest_messages(spark: SparkSession, sink_dir: str, schema: StructType, key: str) -> DataFrame:
    """The last published version of each key, decoded under ``schema``.

    In update mode a window is re-published whenever it changes; its final
    value is the message of the latest micro-batch.
    """
    msgs = read_folder_sink(spark, sink_dir).select(
        BATCH_COLUMN, F.from_json("value", schema).alias("m"))
    latest = msgs.groupBy(F.col(f"m.{key}").alias("_key")).agg(
        F.max_by("m", BATCH_COLUMN).alias("m"))
    return latest.select("m.*")
