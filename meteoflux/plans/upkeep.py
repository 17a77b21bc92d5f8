"""Upkeep of the stored logs: history reports, a cleaned reading log and lost alerts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoflux.config import FREEZE_BELOW, FREEZE_LABEL, HEAT_ABOVE, HEAT_LABEL
from meteoflux.functions.alerts import alert_type
from meteoflux.functions.text import city_normal_form
from meteoflux.session import new_run_folder
from meteoflux.sources.tables import read_table
from meteoflux.streaming.store import child_names, path_exists


def city_hourly_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest stored temperature and the number of readings per city and UTC hour."""
    hour = F.date_trunc("hour", "timestamp").cast("timestamp_ntz")
    return read_table(spark, folder, "reading_log").groupBy("city", hour.alias("hour")).agg(
        F.min("temperature").alias("lowest"), F.max("temperature").alias("highest"),
        F.count(F.lit(1)).alias("readings"))


def alert_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and stored alerts per UTC day, and the share of readings that raised an alert."""
    day = F.to_date("timestamp").alias("day")
    readings = read_table(spark, folder, "reading_log").select(day, F.lit(None).alias("alert_type"))
    alerts = read_table(spark, folder, "alert_log").select(day, "alert_type")
    counted = readings.groupBy("day").agg(
        F.count(F.lit(1)).alias("readings"), F.lit(0).cast("long").alias("heat_alerts"),
        F.lit(0).cast("long").alias("freeze_alerts")).unionByName(alerts.groupBy("day").agg(
            F.lit(0).cast("long").alias("readings"),
            F.count_if(F.col("alert_type") == HEAT_LABEL).alias("heat_alerts"),
            F.count_if(F.col("alert_type") == FREEZE_LABEL).alias("freeze_alerts")))
    days = counted.groupBy("day").agg(*[F.sum(c).alias(c) for c in counted.columns[1:]])
    return days.withColumn("alert_share", F.when(F.col("readings") > 0, (
        F.col("heat_alerts") + F.col("freeze_alerts")) / F.col("readings")))


def clean_reading_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write a copy of the reading log with each reading once and each place under one spelling.

    A place takes the spelling that most of its rows have (then the first in byte order). Returns
    the written rows: id (the smallest of the merged rows), city, temperature, timestamp, copies.
    """
    log = read_table(spark, folder, "reading_log")
    spellings = log.groupBy("city").agg(F.count(F.lit(1)).alias("rows")) \
        .withColumn("place", city_normal_form(F.col("city")))
    common = Window.partitionBy("place").orderBy(F.col("rows").desc(), F.col("city").cast("binary"))
    chosen = spellings.select("city", F.first("city").over(common).alias("spelling"))
    clean = log.join(chosen, "city").groupBy("spelling", "temperature", "timestamp").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).select(
        "id", F.col("spelling").alias("city"), "temperature", "timestamp", "copies")
    path = new_run_folder(spark, "clean-reading-log")
    clean.write.parquet(path)
    return spark.read.schema(clean.schema).parquet(path)


def lost_alerts(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Combinations of city, temperature, alert_type and timestamp with fewer stored alerts than
    readings beyond the thresholds, and how many are `missing`."""
    keys = ["city", "temperature", "alert_type", "timestamp"]
    kind = alert_type(F.col("temperature"), HEAT_ABOVE, FREEZE_BELOW)
    due = readings.withColumn("alert_type", kind).where("alert_type IS NOT NULL") \
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("due"))
    stored = alerts.groupBy(*keys).agg(F.count(F.lit(1)).alias("stored"))
    missing = F.col("due") - F.coalesce("stored", F.lit(0))
    return due.join(stored, keys, "left").select(*keys, missing.alias("missing")) \
        .where("missing > 0")


def stored_alerts(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """The folder's alert log with the alerts that were restored under `root`."""
    alerts = read_table(spark, folder, "alert_log")
    parts = [f"{root}/restored-alerts/part-{name}"
             for name in child_names(spark, f"{root}/restored-alerts", "part-")]
    whole = [part for part in parts if path_exists(spark, f"{part}/_SUCCESS")]
    return alerts.unionByName(spark.read.schema(alerts.schema).parquet(*whole)) if whole else alerts


def restore_lost_alerts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Append the alerts that failed batches never stored to the alert log, and return which were
    missing. New rows are kept under `root` (a new folder if not given), with ids above all old ones,
    so a second run with the same root finds nothing missing."""
    root = root or new_run_folder(spark, "alert-log")
    alerts = stored_alerts(spark, folder, root)
    last = alerts.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    path = f"{root}/restored-alerts/part-{uuid.uuid4().hex}"
    lost_alerts(read_table(spark, folder, "reading_log"), alerts) \
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "missing"))) \
        .select((F.monotonically_increasing_id() + last + 1).alias("id"), "city", "temperature",
                "alert_type", "timestamp").write.parquet(path)
    keys = ["city", "temperature", "alert_type", "timestamp"]
    return spark.read.schema(alerts.schema).parquet(path).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("missing"))


# The same results in SQL, for comparison on another engine.

HOURLY_EXTREMES_PER_CITY_SQL = """
SELECT city, date_trunc('hour', timestamp) AS hour, min(temperature) AS lowest,
       max(temperature) AS highest, count(*) AS readings
FROM reading_log GROUP BY ALL
"""

ALERT_SHARE_PER_DAY_SQL = """
WITH r AS (SELECT CAST(timestamp AS DATE) AS day, count(*) AS readings FROM reading_log GROUP BY 1),
a AS (SELECT CAST(timestamp AS DATE) AS day,
             count(*) FILTER (alert_type = 'Extreme Heat Alert') AS heat_alerts,
             count(*) FILTER (alert_type = 'Freeze Alert') AS freeze_alerts
      FROM alert_log GROUP BY 1)
SELECT day, coalesce(readings, 0) AS readings, coalesce(heat_alerts, 0) AS heat_alerts,
       coalesce(freeze_alerts, 0) AS freeze_alerts,
       (coalesce(heat_alerts, 0) + coalesce(freeze_alerts, 0)) / nullif(readings, 0)::DOUBLE
         AS alert_share
FROM r FULL JOIN a USING (day)
"""

ALERTS_NEVER_STORED_SQL = """
WITH due AS (
  SELECT city, temperature,
         CASE WHEN temperature > 35 THEN 'Extreme Heat Alert' ELSE 'Freeze Alert' END AS alert_type,
         timestamp, count(*) AS due
  FROM reading_log WHERE temperature > 35 OR temperature < 0 GROUP BY ALL),
stored AS (SELECT city, temperature, alert_type, timestamp, count(*) AS stored
           FROM alert_log GROUP BY ALL)
SELECT city, temperature, alert_type, timestamp, due - coalesce(stored, 0) AS missing
FROM due LEFT JOIN stored USING (city, temperature, alert_type, timestamp)
WHERE due > coalesce(stored, 0)
"""

ONE_ROW_PER_CLEAN_READING_SQL = """
WITH s AS (
  SELECT city, count(*) AS n,
         lower(trim(regexp_replace(nfc_normalize(city),
               '[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+',
               ' ', 'g'))) AS place
  FROM reading_log GROUP BY city),
c AS (SELECT city, first_value(city) OVER (PARTITION BY place ORDER BY n DESC, encode(city)) AS spelling
      FROM s)
SELECT min(id) AS id, spelling AS city, temperature, timestamp, count(*) AS copies
FROM reading_log JOIN c USING (city) GROUP BY spelling, temperature, timestamp
"""
