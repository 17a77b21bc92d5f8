"""Figures over the whole message stream that the ingest job keeps up to date batch by batch.

Each is a running table: a small summary of the readings that batches add to, and from which the
figure follows. Late readings count like all others, and any split into batches gives the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoflux.config import HEAT_LABEL
from meteoflux.functions.payloads import micros_to_ntz, ntz_micros
from meteoflux.operators.metrics import mean_six_places
from meteoflux.schemas import ALERT_NOTICES, POSITION
from meteoflux.sources.tables import table_path
from meteoflux.sources.topic import stream_files
from meteoflux.streaming.jobs import ingest_folder, land_stream
from meteoflux.streaming.store import RunningTable

HOUR_MICROS = 3_600_000_000
ROLLING_HOURS = 24
EPISODE_GAP_HOURS = 6
NOTICE_DEADLINE_MINUTES = 10


def running_result(spark: SparkSession, folder: str, table: RunningTable,
                   **job_args) -> DataFrame:
    """A running table after ingesting the folder's messages, without storing the messages."""
    store = ingest_folder(spark, folder, with_history=table.with_history, keep_rows=False,
                          tables=(table,), **job_args)
    return store.running_table(table)


def slot(time: Column, micros: int) -> Column:
    """The number of the slot of that length that a time lies in, by whole numbers."""
    at = ntz_micros(time)
    return F.call_function("div", at - F.pmod(at, F.lit(micros)), F.lit(micros))


# Rolling averages

def hourly_sums(readings: DataFrame) -> DataFrame:
    return readings.groupBy("city", slot(F.col("timestamp"), HOUR_MICROS).alias("hour_number")).agg(
        F.sum(F.col("temperature").cast("decimal(38,2)")).cast("decimal(38,2)").alias("temperature_sum"),
        F.count(F.lit(1)).alias("readings"))


def merge_hourly_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy("city", "hour_number").agg(
        F.sum("temperature_sum").cast("decimal(38,2)").alias("temperature_sum"),
        F.sum("readings").alias("readings"))


HOURLY_SUMS = RunningTable("hourly-sums", hourly_sums, merge_hourly_sums)


def rolling_averages(sums: DataFrame, hours: int = ROLLING_HOURS) -> DataFrame:
    """For each city and hour with readings, the mean over the `hours` hours that end with it."""
    span = Window.partitionBy("city").orderBy("hour_number").rangeBetween(1 - hours, 0)
    totals = sums.select(
        "city", micros_to_ntz(F.col("hour_number") * F.lit(HOUR_MICROS)).alias("hour"),
        F.sum("temperature_sum").over(span).cast("decimal(38,2)").alias("temperature_sum"),
        F.sum("readings").over(span).alias("readings"))
    return totals.select("city", "hour", mean_six_places().alias("avg_temperature"), "readings")


def rolling_city_averages(spark: SparkSession, folder: str, **job_args) -> DataFrame:
    """Average temperature per city over the 24 hours that end with each hour that has readings."""
    return rolling_averages(running_result(spark, folder, HOURLY_SUMS, **job_args))


# Alert episodes

def peak(temperature: Column) -> Column:
    """The highest temperature of heat alerts, the lowest of freeze alerts."""
    return F.when(F.first("alert_type") == HEAT_LABEL, F.max(temperature)).otherwise(F.min(temperature))


def alert_slots(gap_hours: float) -> RunningTable:
    """Parts of episodes. Alerts of one slot as long as the gap are never more than it apart, so a
    batch adds at most one part per slot, however many alerts it has."""
    gap = int(gap_hours * HOUR_MICROS)

    def summarise(readings: DataFrame) -> DataFrame:
        alerts = readings.where("alert_type IS NOT NULL")
        return alerts.groupBy("city", "alert_type", slot(F.col("timestamp"), gap).alias("slot")).agg(
            F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"),
            F.count(F.lit(1)).alias("alerts"), peak(F.col("temperature")).alias("peak"))

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy("city", "alert_type", "slot").agg(
            F.min("started").alias("started"), F.max("ended").alias("ended"),
            F.sum("alerts").alias("alerts"), peak(F.col("peak")).alias("peak"))

    return RunningTable(f"alert-slots-{gap}", summarise, merge)


def join_episodes(slots: DataFrame, gap_hours: float) -> DataFrame:
    """Join parts of episodes that are less than the gap apart."""
    in_order = Window.partitionBy("city", "alert_type").orderBy("slot")
    pause = ntz_micros(F.col("started")) - ntz_micros(F.lag("ended").over(in_order))
    starts = F.coalesce((pause >= int(gap_hours * HOUR_MICROS)).cast("int"), F.lit(0))
    return slots.withColumn("starts", starts).withColumn("episode", F.sum("starts").over(in_order)) \
        .groupBy("city", "alert_type", "episode").agg(
            F.min("started").alias("started"), F.max("ended").alias("ended"),
            F.sum("alerts").alias("alerts"), peak(F.col("peak")).alias("peak")).drop("episode")


def alert_episodes(spark: SparkSession, folder: str, gap_hours: float = EPISODE_GAP_HOURS,
                   **job_args) -> DataFrame:
    """Heat and freeze episodes of each city: alerts that follow each other within `gap_hours`."""
    return join_episodes(running_result(spark, folder, alert_slots(gap_hours), **job_args), gap_hours)


# Percentiles

def temperature_counts(readings: DataFrame) -> DataFrame:
    return readings.groupBy("city", "temperature").agg(F.count(F.lit(1)).alias("readings"))


def merge_temperature_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("city", "temperature").agg(F.sum("readings").alias("readings"))


TEMPERATURE_COUNTS = RunningTable("temperature-counts", temperature_counts,
                                  merge_temperature_counts, with_history=True)


def percentiles(counts: DataFrame, shares: dict[str, int]) -> DataFrame:
    """Exact percentiles per city: the smallest temperature that enough readings do not exceed."""
    below = Window.partitionBy("city").orderBy("temperature")
    ranked = counts.withColumn("upto", F.sum("readings").over(below)) \
        .withColumn("all", F.sum("readings").over(Window.partitionBy("city")))
    return ranked.groupBy("city").agg(F.sum("readings").alias("readings"), *[
        F.min(F.when(F.col("upto") * 100 >= F.col("all") * percent, F.col("temperature"))).alias(name)
        for name, percent in shares.items()])


def city_temperature_percentiles(spark: SparkSession, folder: str, **job_args) -> DataFrame:
    """Median, 5th and 95th percentile of each city's temperature, over history and stream.

    Stored temperatures have two decimals, so a city has few different ones. Their counts are a
    summary that merges without loss, and the percentiles are exact.
    """
    return percentiles(running_result(spark, folder, TEMPERATURE_COUNTS, **job_args),
                       {"p05": 5, "median": 50, "p95": 95})


# Notices that are overdue

DUE_NOTICES = RunningTable("due-notices", lambda readings: readings.where("alert_type IS NOT NULL").select(
    *POSITION, "city", "temperature", "alert_type", "broker_time"), lambda rows: rows)


def without_notice(due: DataFrame, notices: DataFrame, minutes: float) -> DataFrame:
    """Alerts for which no notice was sent between the message and the deadline."""
    keys = [*POSITION, "alert_type"]
    deadline = F.timestamp_add("MICROSECOND", F.lit(int(minutes * 60_000_000)), F.col("broker_time"))
    due = due.withColumn("due_by", deadline)
    sent = notices.select(*[F.col(k).alias(f"sent_{k}") for k in keys], "sent_at")
    in_time = F.col("sent_at").between(F.col("broker_time"), F.col("due_by"))
    for k in keys:
        in_time &= F.col(k) == F.col(f"sent_{k}")
    return due.join(sent, in_time, "left_anti").select(*POSITION, "city", "temperature", "alert_type",
                                                      "due_by")


def overdue_alert_notices(spark: SparkSession, folder: str, minutes: float = NOTICE_DEADLINE_MINUTES,
                          **job_args) -> DataFrame:
    """Hot and freezing readings without a notice in time, after both streams were read."""
    notices = land_stream(spark, stream_files(spark, table_path(folder, "alert_notices"),
                                              ALERT_NOTICES), "notices")
    return without_notice(running_result(spark, folder, DUE_NOTICES, **job_args), notices, minutes)
