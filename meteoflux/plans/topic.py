"""Queries over the landed topic messages (`weather_messages`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.config import DEFAULT_TOPIC
from meteoflux.functions.payloads import default_event_time as with_default_time
from meteoflux.functions.payloads import encode_payload as encode
from meteoflux.operators import diagnostics
from meteoflux.operators.messages import judged_positions
from meteoflux.schemas import POSITION
from meteoflux.session import new_run_folder
from meteoflux.sources.tables import read_table
from meteoflux.sources.topic import land_readings
from meteoflux.operators.ids import assign_ids as position_ids


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_messages")


def decode_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Payload text of every distinct message position."""
    return judged_positions(messages(spark, folder), ["payload"])


def parse_payload(spark: SparkSession, folder: str) -> DataFrame:
    return judged_positions(messages(spark, folder),
                            ["city", "temperature", "epoch_seconds", "malformed"])


def event_time(spark: SparkSession, folder: str) -> DataFrame:
    return judged_positions(messages(spark, folder), ["epoch_seconds", "event_time"])


def default_event_time(spark: SparkSession, folder: str,
                       as_of: str = "2024-03-31 23:59:59") -> DataFrame:
    """Event time, or the report time `as_of` where a message has none."""
    df = judged_positions(messages(spark, folder), ["event_time"])
    return df.select(*POSITION, with_default_time(F.col("event_time"), as_of).alias("event_time"),
                     F.col("event_time").isNull().alias("defaulted"))


def to_stored_types(spark: SparkSession, folder: str) -> DataFrame:
    df = judged_positions(messages(spark, folder), ["temperature", "stored"])
    return df.where(F.col("temperature").isNotNull())


def validate_readings(spark: SparkSession, folder: str) -> DataFrame:
    return judged_positions(messages(spark, folder), ["accepted", "reason"])


def filter_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted readings above 35.0 or below 0.0 before rounding."""
    df = judged_positions(messages(spark, folder),
                          ["accepted", "alert_type", "city", "temperature", "event_time"])
    return df.where(F.col("accepted") & F.col("alert_type").isNotNull()).select(
        *POSITION, "city", "temperature", F.col("event_time").alias("timestamp"))


def classify_alerts(spark: SparkSession, folder: str) -> DataFrame:
    df = judged_positions(messages(spark, folder),
                          ["accepted", "city", "stored", "alert_type", "event_time"])
    return df.where("accepted").select(*POSITION, "city", F.col("stored").alias("temperature"),
                                       "alert_type", F.col("event_time").alias("timestamp"))


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Log ids for every accepted position, above the reading log's largest id."""
    last = read_table(spark, folder, "reading_log").agg(F.max("id")).first()[0] or 0
    accepted = judged_positions(messages(spark, folder), ["accepted"]).where("accepted")
    return position_ids(accepted.select(*POSITION), int(last))


def late_readings(spark: SparkSession, folder: str, lateness_seconds: float = 3600.0) -> DataFrame:
    judged = judged_positions(messages(spark, folder),
                              ["accepted", "city", "event_time", "broker_time"])
    return diagnostics.late_readings(judged, lateness_seconds)


def partition_progress(spark: SparkSession, folder: str) -> DataFrame:
    judged = judged_positions(messages(spark, folder), ["accepted", "broker_time"])
    return diagnostics.partition_progress(judged)


def quarantine_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    judged = judged_positions(messages(spark, folder), ["accepted", "reason"])
    return diagnostics.quarantine_reason_counts(judged)


def message_position_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.message_position_duplicates(messages(spark, folder))


def retried_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.retried_payloads(messages(spark, folder))


def encode_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored reading as the JSON payload a sender puts on the topic."""
    log = read_table(spark, folder, "reading_log")
    return log.select("id", encode(F.col("city"), F.col("temperature"), F.col("timestamp"))
                      .alias("value"))


def publish_readings(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Publish the reading log to a topic of landed files, and return the written messages."""
    landed = land_readings(read_table(spark, folder, "reading_log"),
                           new_run_folder(spark, "published"), topic)
    return landed.select("key", "value", "topic")


# Reference SQL (DuckDB) for the queries that need no payload parsing.

REPEATED_POSITIONS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM weather_messages GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

RETRIED_PAYLOADS_SQL = """
SELECT topic, "partition", value, min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS offsets
FROM (SELECT DISTINCT topic, "partition", "offset", value FROM weather_messages
      WHERE value IS NOT NULL AND octet_length(value) > 0)
GROUP BY topic, "partition", value HAVING count(*) > 1
"""
