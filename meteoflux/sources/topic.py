"""The telemetry topic: read it as a stream (Kafka, or landed files of the same shape)
and publish readings to it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meteoflux.config import DEFAULT_TOPIC
from meteoflux.functions.payloads import encode_payload
from meteoflux.schemas import MESSAGE


# Spark ignores files older than this before the newest file seen (7 days by default).
NO_AGE_LIMIT = "36500d"
# Input of one micro-batch unless told otherwise, so that a backlog is not one batch.
BYTES_PER_TRIGGER = 64 << 30
OFFSETS_PER_TRIGGER = 500_000_000


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether `path` is a plain file, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_topic_kafka(spark: SparkSession, brokers: str, topic: str,
                     starting_offsets: str = "earliest",
                     max_offsets_per_trigger: int | None = OFFSETS_PER_TRIGGER,
                     options: dict | None = None) -> DataFrame:
    """Subscribe to `topic`. Stored data needs `earliest`; `latest` skips what is there.

    A backlog is read in batches of at most `max_offsets_per_trigger` messages (None: at once).
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_topic_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     max_bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """Stream landed message files (Parquet with the message schema); see `stream_files`."""
    return stream_files(spark, path, MESSAGE, max_files_per_trigger, max_bytes_per_trigger)


def stream_files(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """Stream landed Parquet files.

    `path` is a folder of files, or a single Parquet file, which is streamed from its
    folder with a file-name filter. Files are read however old they are: a backfill or a
    copy may bring files with dates long before those already read. A batch has at most
    `max_files_per_trigger` files, or about `max_bytes_per_trigger` if that is not given.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", NO_AGE_LIMIT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    folder, name = os.path.split(path.rstrip("/"))
    if name.endswith(".parquet") and is_file(spark, path):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def readings_as_messages(readings: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Readings as topic rows: no key, JSON value, the topic name."""
    return readings.select(F.lit(None).cast("binary").alias("key"),
                           encode_payload(F.col("city"), F.col("temperature"), F.col("timestamp"))
                           .alias("value"), F.lit(topic).alias("topic"))


def land_readings(readings: DataFrame, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Publish readings as files that `read_topic_files` streams, where there is no broker.

    Every task writes one topic partition with offsets from 0. Returns the written messages.
    """
    first = F.spark_partition_id().cast("long") * F.lit(1 << 33)
    readings_as_messages(readings, topic).select(
        "key", "value", "topic", F.spark_partition_id().alias("partition"),
        (F.monotonically_increasing_id() - first).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType")) \
        .write.parquet(folder)
    return readings.sparkSession.read.schema(MESSAGE).parquet(folder)


def publish_readings(readings: DataFrame, brokers: str, topic: str = DEFAULT_TOPIC,
                     options: dict | None = None) -> None:
    """Write readings to the topic, each acknowledged by all in-sync replicas, 3 retries."""
    w = (readings_as_messages(readings, topic).write.format("kafka")
         .option("kafka.bootstrap.servers", brokers).option("kafka.acks", "all")
         .option("kafka.retries", "3").option("topic", topic))
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save()
