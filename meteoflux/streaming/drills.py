"""Recovery drills for the ingest job: stop and restart it from its checkpoint, or make
a batch fail between its writes, and return what the job stored in total. A drill
lands the messages as several files so the stream runs in several batches.

The results must equal one clean run; the drills are how that is checked on real data.
"""

from __future__ import annotations

import math

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.schemas import POSITION
from meteoflux.session import new_run_folder
from meteoflux.sources.tables import read_table, table_path
from meteoflux.sources.topic import read_topic_files
from meteoflux.streaming.ingest import start_ingest
from meteoflux.streaming.store import TelemetryStore


# Messages that one task lands at most, about.
MESSAGES_PER_FILE = 1_000_000


class InjectedFailure(RuntimeError):
    """Raised on purpose by a drill to stop a batch between two writes."""


def land_messages(messages: DataFrame, folder: str, batches: int,
                  messages_per_file: int = MESSAGES_PER_FILE) -> int:
    """Write topic rows as Parquet files, split by broker time ranges, for a stream of `batches`
    batches. Returns the files of a batch, which grow in number with the messages, not in size."""
    files = max(1, math.ceil(messages.count() / (batches * messages_per_file)))
    messages.repartitionByRange(batches * files, "timestamp", "partition", "offset") \
        .write.parquet(folder)
    return files


def _run(spark: SparkSession, path: str, root: str, folder: str, files_per_batch: int,
         **job_args) -> TelemetryStore:
    stream = read_topic_files(spark, path, max_files_per_trigger=files_per_batch)
    query, job = start_ingest(spark, stream, root, table_path(folder, "reading_log"),
                              table_path(folder, "alert_log"), **job_args)
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
    return job.store


def _delete_own_file(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, False)


def _last_spark_commit(spark: SparkSession, checkpoint: str) -> str | None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits")
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    done = sorted(int(n) for n in names if n.isdigit())
    return f"{checkpoint}/commits/{done[-1]}" if done else None


def restart_run(spark: SparkSession, folder: str, batches: int = 4,
                messages_per_file: int = MESSAGES_PER_FILE) -> TelemetryStore:
    """Ingest the first half of the messages (by broker time), stop, let the rest
    arrive, force the last committed batch to be replayed, and restart."""
    root = new_run_folder(spark, "restart")
    messages = read_table(spark, folder, "weather_messages")
    middle = messages.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    half = max(1, batches // 2)
    files = land_messages(messages.where(F.col("timestamp") < F.lit(middle)), f"{root}/landing/a",
                          half, messages_per_file)
    _run(spark, f"{root}/landing/*", root, folder, files)
    files = land_messages(messages.where(F.col("timestamp") >= F.lit(middle)), f"{root}/landing/b",
                          batches - half, messages_per_file)
    last = _last_spark_commit(spark, f"{root}/checkpoint")
    if last is not None:
        # Only this drill's own checkpoint file: Spark then runs that batch again.
        _delete_own_file(spark, last)
    return _run(spark, f"{root}/landing/*", root, folder, files)


def failure_run(spark: SparkSession, folder: str, batches: int = 3, fail_batch: int = 0,
                messages_per_file: int = MESSAGES_PER_FILE) -> TelemetryStore:
    """Fail a batch (the first from `fail_batch` on that writes anything) after its first writes
    and before its metrics and its commit, then restart. Raises if messages were stored without
    the failure."""
    root = new_run_folder(spark, "failure")
    files = land_messages(read_table(spark, folder, "weather_messages"), f"{root}/landing/all",
                          batches, messages_per_file)

    failed = []

    def fail(stage: str, batch_id: int) -> None:
        if batch_id >= fail_batch and not failed:
            failed.append(stage)
            raise InjectedFailure(f"drill failure after the {stage} write of batch {batch_id}")

    try:
        store = _run(spark, f"{root}/landing/*", root, folder, files, on_stage=fail)
        if len(store.commits()) > 1:
            raise RuntimeError("the drill stored batches without making one fail")
    except StreamingQueryException as e:
        if "drill failure" not in str(e):
            raise
    return _run(spark, f"{root}/landing/*", root, folder, files)


def ingest_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Readings appended over a stop and restart, with their source positions."""
    return restart_run(spark, folder).appended_readings().select(
        *POSITION, "id", "city", "temperature", "timestamp")


def ingest_failure_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Readings appended over a batch failure and restart, with their source positions."""
    return failure_run(spark, folder).appended_readings().select(
        *POSITION, "id", "city", "temperature", "timestamp")


