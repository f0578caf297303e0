"""Where streaming jobs keep their checkpoints and outputs, and how they run.

A job given an ``output`` folder keeps everything there, and resumes from it when
it is started again.  Without one, it starts afresh in a new folder under the
cluster's shared ``spark.checkpoint.dir``.

Outputs are written exactly once: file sinks keep a commit log next to their
data, and ``foreachBatch`` writers go through :func:`write_batch_once`, which
writes each micro-batch to its own folder and skips a batch already committed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.checkpoints import shared_root
from tidemark.sources.logs import read_log_stream

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


@dataclass(frozen=True)
class StreamJob:
    """One streaming job: its inputs, how it runs, and its folders.

    ``inputs`` may hold a stream of envelope rows for any log, such as one read
    from a message topic; other logs are read from ``source``.  ``trigger`` holds
    the arguments of Spark's ``trigger``: by default the job ends once it has
    caught up, and with ``{"processingTime": "1 minute"}`` it keeps running.
    ``partitions`` is the number of state partitions, by default the session's number
    of shuffle partitions.  A job keeps the number it first started with.  With ``stop_after``, a run is stopped once each writer has
    done that many micro-batches with records.

    Jobs that follow log order also ask whether the logs are ``complete`` once a run has
    caught up with them.  If more will follow, the newest records wait for the next run.
    ``log_partitions`` is the number of partitions that the job's logs have in all.
    """

    spark: SparkSession
    name: str
    source: str | None = None
    output: str | None = None
    inputs: Mapping[str, DataFrame] = field(default_factory=dict)
    trigger: Mapping[str, object] = field(default_factory=lambda: {"availableNow": True})
    partitions: int | None = None
    log_partitions: int | None = None
    complete: bool = True
    stop_after: int | None = None

    @property
    def ends(self) -> bool:
        """Whether the job ends by itself once it has caught up."""
        return bool(self.trigger.get("availableNow") or self.trigger.get("once"))

    @cached_property
    def root(self) -> str:
        if self.output:
            return self.output.rstrip("/")
        return f"{shared_root(self.spark)}/tidemark-jobs/{self.name}-{uuid.uuid4()}"

    def records(self, log: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The stream of a log's stored rows."""
        if log in self.inputs:
            return self.inputs[log]
        return read_log_stream(self.spark, self.source, log, max_files_per_trigger)

    def checkpoint(self, part: str) -> str:
        return f"{self.root}/_checkpoints/{part}"

    def folder(self, part: str) -> str:
        return f"{self.root}/{part}"

    def run(self, *writers, after_batch: Callable[[], None] | None = None) -> bool:
        """Start stream writers and wait until they end; if one fails, stop the others and raise.

        Returns whether they ended by themselves.  ``after_batch`` is called while they run,
        whenever micro-batches have been done since.  State is kept in RocksDB, on disk.  The
        session's own settings are restored once the writers have started.
        """
        settings = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER}
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        conf = self.spark.conf
        before = {name: conf.get(name, None) for name in settings}
        queries = []
        try:
            for name, value in settings.items():
                conf.set(name, value)
            for writer in writers:
                queries.append(writer.trigger(**self.trigger).start())
        except Exception:
            for query in queries:
                query.stop()
            raise
        finally:
            for name, value in before.items():
                conf.unset(name) if value is None else conf.set(name, value)
        stopped, done = False, None
        while any(q.isActive for q in queries):
            if any(q.exception() for q in queries) or all(map(self._has_run_enough, queries)):
                stopped = True
                for query in queries:
                    query.stop()
            elif after_batch and done != (done := [q.lastProgress and q.lastProgress.batchId for q in queries]):
                after_batch()
            time.sleep(0.1)
        for query in queries:
            query.awaitTermination()
        return not stopped

    def _has_run_enough(self, query: StreamingQuery) -> bool:
        return self.stop_after is not None and sum(p.numInputRows > 0 for p in query.recentProgress) >= self.stop_after


def committed_attempt(spark: SparkSession, target: str) -> str | None:
    """The first committed ``attempt=<k>`` under ``target``, or None."""
    if not path_exists(spark, target):
        return None
    fs, root = _hadoop_fs(spark, target)
    attempts = []
    for entry in fs.listStatus(root):
        name = entry.getPath().getName()
        if entry.isDirectory() and name.startswith("attempt=") and path_exists(spark, f"{target}/{name}/_SUCCESS"):
            attempts.append(int(name.split("=", 1)[1]))
    return f"{target}/attempt={min(attempts)}" if attempts else None


def committed_paths(spark: SparkSession, folder: str, prefix: str) -> dict[int, str]:
    """For each ``<prefix>=<n>`` folder written by :func:`commit_once`, its committed attempt."""
    if not path_exists(spark, folder):
        return {}
    fs, root = _hadoop_fs(spark, folder)
    found = {}
    for entry in fs.listStatus(root):
        name = entry.getPath().getName()
        if entry.isDirectory() and name.startswith(prefix + "="):
            attempt = committed_attempt(spark, f"{folder}/{name}")
            if attempt:
                found[int(name.split("=", 1)[1])] = attempt
    return found


def commit_once(df: DataFrame, folder: str, prefix: str, number: int) -> None:
    """Write ``df`` as ``<folder>/<prefix>=<number>`` unless that is already committed.

    Each try writes a new ``attempt=<k>`` sub-folder, and the writer's commit
    marker makes it count.  A retry after a crash finds the committed attempt
    and skips the write, or, if the crash came before the commit, writes a
    fresh attempt next to the partial one.  Nothing is deleted or replaced;
    readers take the first committed attempt.  Only this number's folder is
    listed, so the cost of a commit does not grow with the job's history.
    """
    spark = df.sparkSession
    target = f"{folder}/{prefix}={number}"
    if committed_attempt(spark, target):
        return
    attempt = 0
    if path_exists(spark, target):
        fs, root = _hadoop_fs(spark, target)
        attempt = len(fs.listStatus(root))
    df.write.parquet(f"{target}/attempt={attempt}")


def write_batch_once(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch to ``<folder>/batch_id=<n>`` exactly once (see :func:`commit_once`)."""
    commit_once(df, folder, "batch_id", batch_id)


def batch_sink(df: DataFrame, job: StreamJob, part: str) -> DataStreamWriter:
    """A writer that appends what each micro-batch changed to the job's folder ``part``, once."""
    folder = job.folder(part)
    writer = df.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: write_batch_once(batch, folder, batch_id))
    return writer.option("checkpointLocation", job.checkpoint(part))


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Every committed batch of a ``write_batch_once`` folder, with ``batch_id``."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType(), True)])
    paths = committed_paths(spark, folder, "batch_id")
    if not paths:
        return spark.createDataFrame([], full)
    df = spark.read.option("basePath", folder).schema(
        T.StructType([*schema.fields, T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.IntegerType())])
    ).parquet(*paths.values())
    return df.select(*schema.fieldNames(), "batch_id")


def file_sink(df: DataFrame, job: StreamJob, part: str, partition_by: Sequence[str] = ()) -> DataStreamWriter:
    """A writer that appends a stream to the job's folder ``part``, each row once."""
    writer = df.writeStream.format("parquet").outputMode("append").option("path", job.folder(part))
    return writer.option("checkpointLocation", job.checkpoint(part)).partitionBy(*partition_by)


def read_sink(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The committed rows of a file-sink folder (its commit log filters out partial files)."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)
