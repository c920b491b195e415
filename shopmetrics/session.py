"""Spark session defaults and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Time zone: every time function in the
# library is written to be zone independent, but UTC keeps printed
# timestamps unambiguous. windowGroupLimitThreshold: the per-user history
# keeps the newest 4,096 visits; above the default threshold of 1,000 Spark
# would not apply the partial top-k before the shuffle, and one heavy user
# would then ship all of its rows to a single task. State store: window
# state without a watermark is never evicted, so it is kept in RocksDB on
# local disk rather than on the executor heap, and each batch commits only its
# changelog instead of a full state snapshot.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "8192",
    "spark.ui.enabled": "false",
}

WINDOW_GROUP_LIMIT_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"
RDD_CHECKPOINTS = "/rdd-checkpoints"


def build_session(master: str | None = None, app_name: str = "shopmetrics",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_min_conf(spark: SparkSession, key: str, value: int) -> None:
    """Raise a numeric SQL setting to at least ``value``."""
    current = spark.conf.get(key, None)
    try:
        if current is not None and int(current) >= value:
            return
    except ValueError:
        pass
    spark.conf.set(key, str(value))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir``. A local session
    without one gets a fresh temporary folder; a cluster session without one
    is an error, because executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            # Spark checkpoints into <folder>/<random id>; the shared folder is
            # the parent of the folder given to it.
            folder = os.path.dirname(current.rstrip("/"))
            base = os.path.dirname(folder) if folder.endswith(RDD_CHECKPOINTS) else folder
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="shopmetrics-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base.rstrip("/") + RDD_CHECKPOINTS)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A child session for starting stateful streams, leaving the caller's settings alone.

    Streaming aggregations keep one state store per shuffle partition, fixed
    at the first run and not coalesced adaptively; they default here to the
    cluster's parallelism instead of the session's batch shuffle setting.
    """
    child = spark.newSession()
    n = state_partitions or spark.sparkContext.defaultParallelism
    child.conf.set("spark.sql.shuffle.partitions", str(max(1, int(n))))
    for key in ("spark.sql.streaming.stateStore.providerClass",
                "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"):
        value = spark.conf.get(key, None)
        if value:
            child.conf.set(key, value)
    return child
