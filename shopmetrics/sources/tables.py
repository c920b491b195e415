"""Named Parquet tables in a data folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOP_EVENTS = "shop_events"
CLICK_MESSAGES = "click_messages"
VISIT_LOG = "visit_log"
AUDIENCE_PROFILES = "audience_profiles"
FLAT_VISIT_LINES = "flat_visit_lines"
AVRO_SCHEMAS = "avro_schemas"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one table; with ``columns`` only those reach the scan."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def scan_event_table(spark: SparkSession, data_dir: str,
                     columns=("eventType", "item_price", "partyId", "sessionId", "timestamp")) -> DataFrame:
    """The live event table, narrowed to the columns a rollup needs."""
    return read_table(spark, data_dir, SHOP_EVENTS, list(columns))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition a scan that yields fewer partitions than the cluster has cores.

    Parsing (regular expressions, JSON, URLs) is the expensive step of several
    jobs; a small table stored as one row group would otherwise be parsed by
    a single task. Large inputs already split into many partitions and are
    returned unchanged, without a shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_spread(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """:func:`read_table` for jobs whose per-row work dominates; see :func:`spread`."""
    return spread(read_table(spark, data_dir, name, columns))
