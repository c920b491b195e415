"""Live event table, hourly KPI table and the commit log that ties them together.

Parquet has no ``UPDATE``, so retiring rows and appending hourly rows are
made atomic through a commit log instead of rewriting data:

* ``live/batch=B/`` holds the rows of one load batch. Every row carries a
  rising ``load_id``. The batch becomes visible once its manifest
  ``live_manifest/batch=B/`` (batch, highest load id, row count) is written.
  An existing, immutable table can be attached instead of copied: its
  manifest names its folder and the column whose epoch microseconds are the
  load id (for example ``loaded_at``). The manifest of a compacted batch names
  the newest batch that it ``replaces``: with it, that batch and all earlier
  ones leave the live table together.
* ``hourly/attempt=A/`` holds the hourly rows one cycle attempt wrote, each
  tagged with its ``run_id``.
* ``commits/batch=C/`` holds run records ``(run_id, attempt, max_load,
  cutoff)``; a batch counts once Spark's ``_SUCCESS`` marker is there.

Readers see hourly rows only of committed (run, attempt) pairs, so a crashed
attempt stays invisible and a rerun of the same run replaces it. A row is
retired when its stored ``isDeleted`` is 1, or its ``load_id`` is at most the
latest run's ``max_load`` and its time is before that run's ``cutoff``.
Because both values only grow from run to run, the latest record alone
describes every retirement so far: raw rows are never rewritten. The store
assumes one writer at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shopmetrics.functions.time import epoch_seconds
from shopmetrics.schemas import HOURLY_KPI_COLUMNS, LIVE_EVENT_COLUMNS, LIVE_EVENT_SCHEMA
from shopmetrics.sources import files

STORED_LIVE_SCHEMA = StructType(LIVE_EVENT_SCHEMA.fields + [
    StructField("load_id", LongType()), StructField("msg_offset", LongType())])

MANIFEST_SCHEMA = StructType([
    StructField("batch", LongType()), StructField("max_load", LongType()), StructField("rows", LongType()),
    StructField("path", StringType()), StructField("load_column", StringType()),
    StructField("max_ts", LongType()), StructField("replaces", LongType())])

COMMIT_SCHEMA = StructType([
    StructField("run_id", LongType()), StructField("attempt", StringType()),
    StructField("max_load", LongType()), StructField("cutoff", LongType())])


#: Attempt of runs without hourly rows.
NO_ATTEMPT = "none"
#: Log batches after which their records are written together.
CHECKPOINT_AFTER = 20


@dataclass(frozen=True)
class RunRecord:
    run_id: int
    attempt: str
    max_load: int
    cutoff: int

    @classmethod
    def first_idle(cls) -> RunRecord:
        """A first run that added no hours and retired nothing."""
        return cls(1, NO_ATTEMPT, -1, 0)

    def next_idle(self) -> RunRecord:
        """A run after this one that added no hours; what this one retired stays retired."""
        return RunRecord(self.run_id + 1, NO_ATTEMPT, self.max_load, self.cutoff)


def log_fields(schema: StructType) -> list[StructField]:
    """Fields of a log's records as they are read: the batch number comes last."""
    return [f for f in schema.fields if f.name != "batch"] + [StructField("batch", LongType())]


class RollupStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.live_dir = f"{self.path}/live"
        self.manifest_dir = f"{self.path}/live_manifest"
        self.hourly_dir = f"{self.path}/hourly"
        self.commit_dir = f"{self.path}/commits"
        self.quarantine_dir = f"{self.path}/quarantine"
        # Log contents as of the last refresh or own write.
        self._logs: dict[str, list] = {}

    # -- logs -------------------------------------------------------------

    def _complete_batches(self, folder: str) -> list[str]:
        """Batch folders whose write finished, found with one listing."""
        done = files.glob_parents(self.spark, f"{folder}/batch=*/_SUCCESS")
        return [f"{folder}/{name}" for name in sorted(done, key=lambda n: int(n.split("=", 1)[1]))]

    def _next_batch(self, folder: str) -> int:
        used = files.int_partition_values(self.spark, folder, "batch")
        return (max(used) + 1) if used else 1

    def _read_log(self, folder: str, schema: StructType) -> list:
        """Rows of every complete log batch, each with its ``batch`` number.

        They come from the newest checkpoint and the batches after it.
        """
        if folder in self._logs:
            return self._logs[folder]
        done = files.glob_parents(self.spark, f"{folder}/checkpoint=*/_SUCCESS")
        covered = max((int(name.split("=", 1)[1]) for name in done), default=0)
        batches = [b for b in self._complete_batches(folder) if int(b.rsplit("=", 1)[1]) > covered]
        fields = log_fields(schema)
        rows = []
        if covered:
            rows += self.spark.read.schema(StructType(fields)).parquet(f"{folder}/checkpoint={covered}").collect()
        if batches:
            log = self.spark.read.option("basePath", folder).schema(schema).parquet(*batches)
            rows += log.select(*(f.name for f in fields[:-1]), F.col("batch").cast("bigint")).collect()
        self._logs[folder] = rows
        return rows

    def _manifest(self) -> list:
        """One record for each batch that makes up the live table."""
        rows = self._read_log(self.manifest_dir, MANIFEST_SCHEMA)
        replaced = max((r.replaces for r in rows if r.replaces is not None), default=0)
        return [r for r in rows if r.batch > replaced]

    def refresh(self) -> None:
        """See what other writers have committed since the logs were read."""
        self._logs.clear()

    def _log_written(self, folder: str) -> None:
        """Forget the log as read before, and write its records together after every CHECKPOINT_AFTER batches."""
        self._logs.pop(folder, None)
        newest = self._next_batch(folder) - 1
        checkpoint = f"{folder}/checkpoint={newest}"
        if newest % CHECKPOINT_AFTER == 0 and not files.exists(self.spark, checkpoint):
            schema = MANIFEST_SCHEMA if folder == self.manifest_dir else COMMIT_SCHEMA
            rows = [tuple(r) for r in self._read_log(folder, schema)]
            self.spark.createDataFrame(rows, StructType(log_fields(schema))).coalesce(1).write.parquet(checkpoint)

    def runs(self) -> list[RunRecord]:
        """Committed runs in run order; a run committed again is replaced by its newest record.

        Small: one record per rollup run.
        """
        latest: dict[int, tuple[int, RunRecord]] = {}
        for r in self._read_log(self.commit_dir, COMMIT_SCHEMA):
            rec = RunRecord(r.run_id, r.attempt, r.max_load, r.cutoff)
            if r.run_id not in latest or r.batch > latest[r.run_id][0]:
                latest[r.run_id] = (r.batch, rec)
        return [latest[k][1] for k in sorted(latest)]

    def last_run(self) -> RunRecord | None:
        runs = self.runs()
        return runs[-1] if runs else None

    def max_load(self) -> int | None:
        """Highest load id among visible batches."""
        loads = [r.max_load for r in self._manifest() if r.max_load is not None]
        return max(loads) if loads else None

    # -- live table -------------------------------------------------------

    def append_live(self, rows: DataFrame, load_id: int | None = None) -> int | None:
        """Append one load batch. Rows without a ``load_id`` column get ``load_id``.

        Returns the batch number, or None when there was nothing to append.
        """
        if rows.isEmpty():
            return None
        if "load_id" not in rows.columns:
            if load_id is None:
                current = self.max_load()
                load_id = (current or 0) + 1
            rows = rows.withColumn("load_id", F.lit(int(load_id)).cast("bigint"))
        for c in STORED_LIVE_SCHEMA.fieldNames():
            if c not in rows.columns:
                rows = rows.withColumn(c, F.lit(None).cast(STORED_LIVE_SCHEMA[c].dataType))
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in STORED_LIVE_SCHEMA.fields])
        batch = self._next_live_batch()
        target = f"{self.live_dir}/batch={batch}"
        rows.write.mode("append").parquet(target)
        stored = self.spark.read.schema(STORED_LIVE_SCHEMA).parquet(target)
        summary = stored.agg(F.lit(batch).cast("bigint").alias("batch"), F.max("load_id").alias("max_load"),
                             F.count(F.lit(1)).alias("rows"), F.lit(None).cast("string").alias("path"),
                             F.lit(None).cast("string").alias("load_column"),
                             F.max(epoch_seconds("timestamp")).alias("max_ts"),
                             F.lit(None).cast("bigint").alias("replaces"))
        summary.coalesce(1).write.mode("append").parquet(f"{self.manifest_dir}/batch={batch}")
        self._log_written(self.manifest_dir)
        return batch

    def _next_live_batch(self) -> int:
        """Number past every data folder, including one a crashed append left without a manifest; it is never read."""
        return max(self._next_batch(self.live_dir), self._next_batch(self.manifest_dir))

    def compact_live(self) -> list[str]:
        """Rewrite the live table without its retired rows; returns the folders it no longer needs.

        Readers change over with one manifest record. It carries on the newest load and event time of
        the replaced batches, so the next cycle has the same cutoff even if the newest event is gone.
        Nothing is deleted: the caller can remove the returned folders once no reader uses them. An
        attached table is left out of the list, as it belongs to others.
        """
        self.refresh()
        replaced = self._manifest()
        if not replaced:
            return []
        rows = self.stored_rows().withColumn("isDeleted", self.retired_flag(self.last_run()))
        batch = self._next_live_batch()
        kept = rows.where("isDeleted IS DISTINCT FROM 1").select(*STORED_LIVE_SCHEMA.fieldNames())
        kept.hint("rebalance").write.mode("append").parquet(f"{self.live_dir}/batch={batch}")
        record = (batch, self.max_load(), None, None, None, self.newest_event(), max(r.batch for r in replaced))
        self.spark.createDataFrame([record], MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.manifest_dir}/batch={batch}")
        self._log_written(self.manifest_dir)
        return [f"{self.live_dir}/batch={r.batch}" for r in replaced if r.path is None]

    def attach_live(self, path: str, load_column: str = "loaded_at") -> int:
        """Register an existing live-table folder as one batch without copying it.

        Each row's load id is the epoch microseconds of ``load_column``. The folder
        must not change afterwards; later loads are appended as new batches.
        """
        rows = self.spark.read.schema(LIVE_EVENT_SCHEMA).parquet(path)
        stats = rows.agg(F.max(F.unix_micros(load_column)).alias("l"),
                         F.max(epoch_seconds("timestamp")).alias("t")).first()
        batch = self._next_live_batch()
        record = self.spark.createDataFrame([(batch, stats.l, None, path, load_column, stats.t, None)], MANIFEST_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(f"{self.manifest_dir}/batch={batch}")
        self._log_written(self.manifest_dir)
        return batch

    def newest_event(self) -> int | None:
        """Greatest event time (epoch seconds) over every visible row, from the manifests alone."""
        times = [r.max_ts for r in self._manifest() if r.max_ts is not None]
        return max(times) if times else None

    def stored_rows(self, max_load: int | None = None, unretired_after: "RunRecord | None" = None) -> DataFrame:
        """Visible rows as stored, with ``load_id`` and ``msg_offset``.

        With ``unretired_after``, batches that run retired completely (every
        load at most its ``max_load``, every event before its ``cutoff``) are
        not read at all, so a rollup cycle scans new loads and the not yet
        retired tail instead of the whole history.
        """
        manifest = self._manifest()
        if unretired_after is not None:
            run = unretired_after
            manifest = [r for r in manifest if not (
                r.max_load is not None and r.max_load <= run.max_load
                and (r.max_ts is None or r.max_ts < run.cutoff))]
        own = [f"{self.live_dir}/batch={r.batch}" for r in manifest if r.path is None]
        parts = [self.spark.read.schema(STORED_LIVE_SCHEMA).parquet(*own)] if own else []
        for r in manifest:
            if r.path is not None:
                attached = self.spark.read.schema(LIVE_EVENT_SCHEMA).parquet(r.path)
                parts.append(attached.select(*LIVE_EVENT_SCHEMA.fieldNames(),
                                             F.unix_micros(r.load_column).alias("load_id"),
                                             F.lit(None).cast("bigint").alias("msg_offset")))
        if not parts:
            return self.spark.createDataFrame([], STORED_LIVE_SCHEMA)
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        if max_load is not None:
            rows = rows.filter(F.col("load_id") <= F.lit(max_load))
        return rows

    def retired_flag(self, run: RunRecord | None):
        """``isDeleted`` as of a run: stored flag, or covered by the run's (max_load, cutoff)."""
        if run is None:
            return F.col("isDeleted")
        covered = ((F.col("load_id") <= F.lit(run.max_load))
                   & (F.col("timestamp") < F.timestamp_seconds(F.lit(run.cutoff))))
        return F.when(F.coalesce(covered, F.lit(False)), F.lit(1).cast("tinyint")).otherwise(F.col("isDeleted"))

    def live_events(self, with_load: bool = False) -> DataFrame:
        """The live table as readers see it: stored rows with the current retirement state."""
        self.refresh()
        return self._live_events(with_load)

    def live_and_hourly(self) -> tuple[DataFrame, DataFrame]:
        """Both tables as of the same run, so that no event counts in both or in neither."""
        self.refresh()
        hourly = self._hourly()
        return self._live_events(), hourly

    def _live_events(self, with_load: bool = False) -> DataFrame:
        rows = self.stored_rows().withColumn("isDeleted", self.retired_flag(self.last_run()))
        cols = LIVE_EVENT_COLUMNS + (["load_id"] if with_load else [])
        return rows.select(*cols)

    def quarantine(self, rows: DataFrame, batch: int | None = None) -> None:
        folder = f"{self.quarantine_dir}/batch={batch or self._next_batch(self.quarantine_dir)}"
        rows.write.mode("append").parquet(folder)

    # -- hourly table -----------------------------------------------------

    def new_attempt(self) -> str:
        return uuid.uuid4().hex

    def write_hourly_attempt(self, rows: DataFrame, attempt: str) -> None:
        """Stage hourly rows (with a ``run_id`` column) under a new attempt; invisible until committed."""
        rows.select("run_id", *[c for c in rows.columns if c != "run_id"]) \
            .write.mode("append").parquet(f"{self.hourly_dir}/attempt={attempt}")

    def commit(self, records: list[RunRecord] | DataFrame) -> None:
        """Publish run records in one commit batch."""
        if isinstance(records, list):
            if not records:
                return
            df = self.spark.createDataFrame(
                [(r.run_id, r.attempt, r.max_load, r.cutoff) for r in records], COMMIT_SCHEMA)
        else:
            df = records.select(*COMMIT_SCHEMA.fieldNames())
        df.coalesce(1).write.mode("append").parquet(f"{self.commit_dir}/batch={self._next_batch(self.commit_dir)}")
        self._log_written(self.commit_dir)

    def hourly_attempts(self) -> int:
        """Number of folders that the hourly table is read from."""
        return len({r.attempt for r in self.runs()} - {NO_ATTEMPT})

    def merge_hourly(self) -> None:
        """Write the rows of all runs to one folder; readers change over with one commit."""
        attempt = self.new_attempt()
        self.write_hourly_attempt(self.hourly(with_run=True).coalesce(1), attempt)
        self.commit([RunRecord(r.run_id, attempt, r.max_load, r.cutoff) for r in self.runs()])

    def _empty_hourly(self) -> DataFrame:
        return self.spark.createDataFrame([], "run_id bigint, attempt string, " + ", ".join(
            f"{c} {'double' if c in ('revenue', 'cr', 'aov') else 'bigint'}" for c in HOURLY_KPI_COLUMNS))

    def hourly(self, with_run: bool = False) -> DataFrame:
        """Committed hourly rows; attempts that were never committed are skipped."""
        self.refresh()
        return self._hourly(with_run)

    def _hourly(self, with_run: bool = False) -> DataFrame:
        runs = self.runs()
        written = set(files.partition_values(self.spark, self.hourly_dir, "attempt"))
        folders = [f"{self.hourly_dir}/attempt={a}" for a in sorted({r.attempt for r in runs}) if a in written]
        if folders:
            committed = self.spark.createDataFrame([(r.run_id, r.attempt) for r in runs],
                                                   "run_id bigint, attempt string")
            rows = self.spark.read.option("basePath", self.hourly_dir).parquet(*folders)
            rows = rows.join(F.broadcast(committed), ["run_id", "attempt"], "left_semi")
        else:
            rows = self._empty_hourly()
        cols = (["run_id"] if with_run else []) + HOURLY_KPI_COLUMNS
        return rows.select(*cols)

