"""Streaming jobs over the click topic.

Each job replays the ``click_messages`` table into a fresh segment folder
(the file-backed stand-in for the Kafka topic), runs its streaming query
until every available segment is processed, in a few micro-batches,
and returns what the query published. Checkpoints live next to the sink,
one per query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopmetrics.operators.ingest import messages_to_live_rows
from shopmetrics.operators.kpis import BATCH_WINDOW_COLUMNS, EVENT_COUNT, window_kpis
from shopmetrics.operators.messages import clean_events
from shopmetrics.plans.rollup import INGESTED_ROWS_SQL
from shopmetrics.session import new_work_dir, stream_session
from shopmetrics.sources.rollup_store import RollupStore
from shopmetrics.sources.tables import CLICK_MESSAGES, read_table
from shopmetrics.sources.topic import publish_segments, read_topic, read_topic_stream
from shopmetrics.streaming.kpi_stream import final_windows, start_window_kpi_stream
from shopmetrics.streaming.sinks import as_json_messages, read_folder_sink, write_message_batch

SEGMENTS = 4
WATERMARK = "2 hours"


@dataclass(frozen=True)
class StreamFolders:
    topic: str
    sink: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamFolders":
        base = new_work_dir(spark, name)
        return cls(f"{base}/topic", f"{base}/sink", f"{base}/checkpoint")


def stage_click_topic(spark: SparkSession, data_dir: str, topic_dir: str, segments: int = SEGMENTS) -> None:
    publish_segments(read_table(spark, data_dir, CLICK_MESSAGES), topic_dir, segments)


def run_window_kpis(spark: SparkSession, folders: StreamFolders, mode: str, distinct: str,
                    watermark: str | None = None, with_events: bool = False) -> None:
    """Run the window KPI stream over everything in the topic folder, then stop."""
    streams = stream_session(spark)
    query = start_window_kpi_stream(read_topic_stream(streams, folders.topic), folders.sink,
                                    folders.checkpoint, mode=mode, distinct=distinct, watermark=watermark,
                                    with_events=with_events)
    query.awaitTermination()


def _window_job(spark: SparkSession, data_dir: str, mode: str, distinct: str,
                watermark: str | None = None) -> DataFrame:
    folders = StreamFolders.fresh(spark, f"window-kpis-{mode}")
    stage_click_topic(spark, data_dir, folders.topic)
    run_window_kpis(spark, folders, mode, distinct, watermark)
    return final_windows(spark, folders.sink, mode)


def stream_window_kpis_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window KPIs in update mode with estimated distinct counts, no watermark."""
    return _window_job(spark, data_dir, "update", "approx")


def stream_window_kpis_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window KPIs in complete mode, conversion rate included."""
    return _window_job(spark, data_dir, "complete", "approx")


def stream_window_kpis_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window KPIs in update mode with exact distinct counts."""
    return _window_job(spark, data_dir, "update", "exact")


def stream_window_kpis_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window KPIs in update mode whose state is evicted behind a two-hour watermark."""
    return _window_job(spark, data_dir, "update", "approx", WATERMARK)


def restate_late_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact KPIs of the windows whose published ones lack messages that came behind the watermark.

    The watermark stream publishes with each window how many events it has counted; where the topic holds more, the rest
    came too late. Each restated window is published as a message of its own.
    """
    folders = StreamFolders.fresh(spark, "late-windows")
    stage_click_topic(spark, data_dir, folders.topic)
    run_window_kpis(spark, folders, "update", "approx", WATERMARK, with_events=True)
    published = final_windows(spark, folders.sink, with_events=True).select(
        "start_ts", F.col("revenue").alias("published_revenue"), F.col(EVENT_COUNT).alias("counted"))
    exact = window_kpis(clean_events(read_topic(spark, folders.topic)), distinct="exact",
                        columns=[*BATCH_WINDOW_COLUMNS, EVENT_COUNT])
    late = (F.col(EVENT_COUNT) - F.coalesce("counted", F.lit(0))).alias("late_messages")
    restated = exact.join(published, "start_ts", "left").select(
        "start_ts", "end_ts", late, "published_revenue", *BATCH_WINDOW_COLUMNS[2:]).where("late_messages > 0")
    write_message_batch(as_json_messages(restated), f"{folders.sink}-restated", 0)
    messages = read_folder_sink(spark, f"{folders.sink}-restated")
    return messages.select(F.from_json("value", restated.schema).alias("m")).select("m.*")


def load_new_messages(spark: SparkSession, topic_dir: str, store: RollupStore, checkpoint_dir: str) -> None:
    """Load every message of the topic that no earlier run has seen, whatever its offset, and then stop.

    Messages are the same if their text is. A micro-batch is one load of the live table, numbered
    by the batch, so that a batch repeated after a crash isn't loaded twice. The stream must be the table's only writer.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        store.refresh()
        if (store.max_load() or 0) > batch_id:
            return
        batch.persist()  # else every write below would look the messages up in the stream's state again
        rows, rejected = messages_to_live_rows(batch)
        write_message_batch(rejected, store.quarantine_dir, batch_id)
        store.append_live(rows.withColumn("loaded_at", F.current_timestamp()), batch_id + 1)
        batch.unpersist()

    streams = stream_session(spark)
    new = (read_topic_stream(streams, topic_dir).withColumn("digest", F.sha2(F.coalesce("value", F.lit("")), 256))
           .withColumn("missing", F.col("value").isNull()).dropDuplicates(["digest", "missing"]))
    query = (new.select("msg_offset", "value").writeStream.foreachBatch(load)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def ingest_each_message_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live table after loading each different message of the topic once, however often it was delivered."""
    folders = StreamFolders.fresh(spark, "ingest-once")
    stage_click_topic(spark, data_dir, folders.topic)
    store = RollupStore(spark, folders.sink)
    load_new_messages(spark, folders.topic, store, folders.checkpoint)
    return store.live_events().drop("loaded_at")


def _append_to_files(stream: DataFrame, folders: StreamFolders) -> None:
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("path", folders.sink).option("checkpointLocation", folders.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded, unflagged click events as a stream, collected in a file sink."""
    folders = StreamFolders.fresh(spark, "clean-events")
    stage_click_topic(spark, data_dir, folders.topic)
    _append_to_files(clean_events(read_topic_stream(spark, folders.topic)), folders)
    return spark.read.parquet(folders.sink)


def scan_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic read as a stream from the earliest offset, payload as text."""
    folders = StreamFolders.fresh(spark, "topic-scan")
    stage_click_topic(spark, data_dir, folders.topic)
    _append_to_files(read_topic_stream(spark, folders.topic).select("msg_offset", "value"), folders)
    return spark.read.parquet(folders.sink).select("msg_offset", F.col("value"))


# SQL stating the results (DuckDB) over a view named click_messages.
INGESTED_ONCE_SQL = f"""
SELECT * EXCLUDE (msg_offset) FROM ({INGESTED_ROWS_SQL})
WHERE msg_offset IN (SELECT min(msg_offset) FROM click_messages GROUP BY value)
"""
