"""Data-quality and monitoring reports over the stored logs and the message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflux.functions.payloads import ltz_to_utc_ntz, ntz_micros
from meteoflux.functions.text import city_normal_form
from meteoflux.operators.metrics import averages_and_counts, city_state
from meteoflux.operators.messages import one_per_position
from meteoflux.schemas import POSITION


def key_violations(keyed: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """For each (table_name, frame, key column): key values that are null or repeated."""
    out = None
    for name, df, key in keyed:
        counts = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("occurrences"))
        bad = counts.where(F.col("_k").isNull() | (F.col("occurrences") > 1)).select(
            F.lit(name).alias("table_name"), F.col("_k").cast("string").alias("key_value"),
            "occurrences")
        out = bad if out is None else out.unionByName(bad)
    return out


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Readings (city, temperature, timestamp) stored under more than one id.

    The repeated keys are found with a partial count first; only rows of those keys
    are gathered into id lists.
    """
    key = ["city", "temperature", "timestamp"]
    repeated = readings.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    rows = readings.select(*key, "id").join(repeated.select(*key), key, "left_semi")
    ids = rows.groupBy(*key).agg(F.sort_array(F.collect_list("id")).alias("ids"))
    return ids.select(*key, F.size("ids").cast("long").alias("copies"), "ids")


def city_spelling_variants(readings: DataFrame) -> DataFrame:
    """Distinct stored city strings whose normal form another stored string shares."""
    per_city = readings.groupBy("city").agg(F.count(F.lit(1)).alias("readings"))
    forms = per_city.withColumn("normal_form", city_normal_form(F.col("city")))
    shared = Window.partitionBy("normal_form")
    return (forms.withColumn("_spellings", F.count(F.lit(1)).over(shared))
            .where("_spellings > 1").select("city", "normal_form", "readings"))


def metrics_drift(metrics: DataFrame, readings: DataFrame) -> DataFrame:
    """Cities whose stored average is missing, extra, or differs from the reading log's."""
    recomputed = averages_and_counts(city_state(readings))
    stored = metrics.select("city", F.col("avg_temperature").alias("stored_avg"))
    both = stored.join(recomputed.withColumnRenamed("avg_temperature", "recomputed_avg"),
                       "city", "full_outer")
    differs = (F.col("stored_avg").isNull() | F.col("recomputed_avg").isNull()
               | (F.col("stored_avg") != F.col("recomputed_avg")))
    return both.where(differs).select("city", "stored_avg", "recomputed_avg",
                                      F.coalesce("readings", F.lit(0)).alias("readings"))


def city_alert_counts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("city", "alert_type").agg(F.count(F.lit(1)).alias("alerts"),
                                                    F.max("timestamp").alias("latest"))


def message_position_duplicates(messages: DataFrame) -> DataFrame:
    return (messages.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("copies"))
            .where("copies > 1"))


def retried_payloads(messages: DataFrame) -> DataFrame:
    """Non-empty payload bytes seen at two or more offsets of one partition.

    Positions are made unique first; grouping on (topic, partition, value) then counts
    offsets with partial aggregation, so a hot partition is combined map-side.
    """
    distinct = one_per_position(messages.select(*POSITION, "value"))
    sent = distinct.where(F.col("value").isNotNull() & (F.length("value") > 0))
    return (sent.groupBy("topic", "partition", "value")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.count(F.lit(1)).alias("offsets"))
            .where("offsets > 1"))


def partition_progress(judged: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct positions, accepted and rejected, and
    newest broker time. `judged` has one row per position with `accepted`."""
    return judged.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.max("broker_time").alias("last_broker_time"))


def quarantine_reason_counts(judged: DataFrame) -> DataFrame:
    return (judged.where(~F.col("accepted")).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("messages")))


def late_readings(judged: DataFrame, lateness_seconds: float = 3600.0) -> DataFrame:
    """Accepted positions whose broker time is more than `lateness_seconds` after the
    event time. Lag is computed in whole microseconds."""
    broker = ltz_to_utc_ntz(F.col("broker_time"))
    lag_us = F.unix_micros(F.col("broker_time")) - ntz_micros(F.col("event_time"))
    df = judged.where("accepted").select(*POSITION, "city", "event_time",
                                         broker.alias("broker_time"), lag_us.alias("_lag"))
    return (df.where(F.col("_lag") > F.lit(int(round(lateness_seconds * 1_000_000))))
            .select(*POSITION, "city", "event_time", "broker_time",
                    (F.col("_lag") / F.lit(1_000_000.0)).alias("lag_seconds")))
