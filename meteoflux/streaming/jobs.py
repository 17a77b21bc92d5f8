"""Streaming queries over a folder of stored tables: each runs its stream over every
landed message now present (available-now trigger), into a new run folder under the
shared checkpoint root, and returns a frame over the committed results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoflux.config import (FREEZE_LABEL, HEAT_LABEL, LATEST_ALERTS_N, LATEST_READINGS_N,
                              RECENT_LOG_N, TREND_N)
from meteoflux.functions.display import format_event_time, reading_report
from meteoflux.functions.payloads import default_event_time
from meteoflux.operators.messages import decode_messages, one_per_position, spread_positions
from meteoflux.operators.metrics import averages_and_counts
from meteoflux.operators.ranking import newest
from meteoflux.operators.views import latest_alerts, latest_readings, metrics_by_city
from meteoflux.schemas import POSITION
from meteoflux.session import new_run_folder
from meteoflux.sources.tables import read_table, table_path
from meteoflux.sources.topic import land_readings, read_topic_files
from meteoflux.streaming.ingest import run_ingest_files
from meteoflux.streaming.store import TelemetryStore

# Landed messages after which the serving figures are refreshed while a backlog is read.
REFRESH_BYTES = 256 << 20


def ingest_folder(spark: SparkSession, folder: str, with_history: bool = True,
                  **job_args) -> TelemetryStore:
    """Run the ingest job over `<folder>/weather_messages.parquet` on top of the folder's
    reading log and alert log (or on no history), in a new run folder."""
    root = new_run_folder(spark, "ingest")
    history = (table_path(folder, "reading_log"), table_path(folder, "alert_log")) \
        if with_history else (None, None)
    return run_ingest_files(spark, table_path(folder, "weather_messages"), root, *history,
                            **job_args)


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Readings the ingest job appended, with their source position and log id."""
    return ingest_folder(spark, folder).appended_readings() \
        .select(*POSITION, "id", "city", "temperature", "timestamp")


def ingest_stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_folder(spark, folder).appended_alerts() \
        .select(*POSITION, "id", "city", "temperature", "alert_type", "timestamp")


def ingest_stream_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics snapshot the ingest job left: history plus appended readings."""
    return ingest_folder(spark, folder).metrics()


def ingest_stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_folder(spark, folder).quarantine()


def batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, alerts and rejects summed over the batches of one ingest run."""
    return ingest_folder(spark, folder).batch_totals()


def stream_city_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Per-city running average over the message stream alone (no stored history)."""
    return averages_and_counts(
        ingest_folder(spark, folder, with_history=False, keep_rows=False).state())


def stream_latest_readings(spark: SparkSession, folder: str, n: int = LATEST_READINGS_N) -> DataFrame:
    store = ingest_folder(spark, folder)
    source = store.latest_readings() if n <= store.keep_readings else store.reading_log()
    return latest_readings(source, n).select("position", "city", "temperature", "timestamp")


def stream_latest_alerts(spark: SparkSession, folder: str, n: int = LATEST_ALERTS_N) -> DataFrame:
    store = ingest_folder(spark, folder)
    source = store.latest_alerts() if n <= store.keep_alerts else store.alert_log()
    return latest_alerts(source, n).select("position", "city", "temperature", "alert_type",
                                           "timestamp")


def stream_serving_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The serving figures after the last committed batch of the ingest run."""
    return ingest_folder(spark, folder).serving_figures()


def serving_refresh(spark: SparkSession, folder: str,
                    refresh_bytes: int = REFRESH_BYTES) -> DataFrame:
    """The serving figures as refreshed after each committed batch of the ingest run.

    A batch is about `refresh_bytes` of landed messages, however many files they came in: every
    batch has a fixed cost, so one for each small file would take most of the time.
    """
    return ingest_folder(spark, folder, max_bytes_per_trigger=refresh_bytes).kpis()


def republish_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stored reading log to a new topic and ingest it into new, empty tables, as when
    setting up a second site. Returns what each city has there: readings, avg_temperature,
    heat_alerts and freeze_alerts."""
    root = new_run_folder(spark, "second-site")
    land_readings(read_table(spark, folder, "reading_log"), f"{root}/topic")
    store = run_ingest_files(spark, f"{root}/topic", f"{root}/store", None, None)
    readings = store.appended_readings().groupBy("city").agg(F.count(F.lit(1)).alias("readings"))
    alerts = store.appended_alerts().groupBy("city").agg(
        F.count_if(F.col("alert_type") == HEAT_LABEL).alias("heat_alerts"),
        F.count_if(F.col("alert_type") == FREEZE_LABEL).alias("freeze_alerts"))
    return readings.join(store.metrics(), "city").join(alerts, "city", "left").select(
        "city", "readings", "avg_temperature",
        F.coalesce("heat_alerts", F.lit(0)).alias("heat_alerts"),
        F.coalesce("freeze_alerts", F.lit(0)).alias("freeze_alerts"))


def serve_ingested_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Every panel of the dashboard, as of the last commit of an ingest run.

    One row per shown item: panel, position, and the columns that the panel has. Of rows with one
    timestamp, those that come first by city, temperature and alert type count as newer.
    """
    store = ingest_folder(spark, folder)
    figures = store.serving_figures().select(F.explode(F.create_map(
        F.lit("total_readings"), F.col("total_readings").cast("double"),
        F.lit("global_average"), F.col("global_average"),
        F.lit("active_alerts"), F.col("active_alerts").cast("double"))).alias("panel", "figure")) \
        .withColumn("position", F.lit(1))
    cities = metrics_by_city(store.metrics()).withColumnRenamed("avg_temperature", "temperature")
    ties = [F.col("city").cast("binary"), F.col("temperature")]
    order = [F.col("timestamp").desc(), *ties]
    readings = newest(store.reading_log(), TREND_N, order)
    trend = readings.withColumn("position", (F.count(F.lit(1)).over(
        Window.partitionBy()) - F.col("position") + 1).cast("int"))
    alerts = newest(store.alert_log(), LATEST_ALERTS_N, [*order, F.col("alert_type")])
    panels = {"city_averages": cities, "alerts": alerts, "trend": trend,
              "log": readings.where(F.col("position") <= RECENT_LOG_N)}
    rows = figures
    for name, panel in panels.items():
        rows = rows.unionByName(panel.drop("id", "last_updated").withColumn("panel", F.lit(name))
                                .withColumn("temperature", F.col("temperature").cast("decimal(9,6)")),
                                allowMissingColumns=True)
    return rows.select("panel", "position", "city", "temperature", "alert_type", "timestamp",
                       "figure")


def land_stream(spark: SparkSession, stream: DataFrame, purpose: str) -> DataFrame:
    """Write a stream to Parquet (exactly-once file sink) until all input is read, and
    return the landed rows."""
    root = new_run_folder(spark, purpose)
    q = (stream.writeStream.format("parquet").option("path", f"{root}/rows")
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return spark.read.schema(stream.schema).parquet(f"{root}/rows")


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The topic read as a stream from its earliest position, one row per position."""
    stream = read_topic_files(spark, table_path(folder, "weather_messages"))
    return one_per_position(spread_positions(land_stream(spark, stream, "topic")))


def reading_feed(spark: SparkSession, folder: str, as_of: str = "2024-03-31 23:59:59") -> DataFrame:
    """The console feed: one report line per message, bad messages included."""
    stream = read_topic_files(spark, table_path(folder, "weather_messages"))
    d = decode_messages(stream)
    shown = format_event_time(default_event_time(F.col("event_time"), as_of))
    lines = d.select(*POSITION, F.coalesce("city", F.lit("None")).alias("city"), "temperature",
                     shown.alias("shown_time"))
    lines = lines.withColumn("report", reading_report(F.col("city"), F.col("temperature"),
                                                      F.col("shown_time")))
    return one_per_position(spread_positions(land_stream(spark, lines, "feed")))


