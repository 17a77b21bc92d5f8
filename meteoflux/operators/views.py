"""Serving views and KPI figures over the reading log, alert log and metrics snapshot.

Latest-N views are global top-k (TakeOrderedAndProject), ties going to the higher id.
KPIs are one-row aggregates combined by a union and one more aggregate, not a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflux.config import (LATEST_ALERTS_N, LATEST_READINGS_N, PREVIEW_ALERTS_N,
                              RECENT_LOG_N, TREND_N)
from meteoflux.functions.display import one_decimal_celsius, round_half_even, thousands
from meteoflux.operators.ranking import newest, newest_first, sorted_positions


def latest_readings(readings: DataFrame, n: int = LATEST_READINGS_N) -> DataFrame:
    top = newest(readings.select("id", "city", "temperature", "timestamp"), n, newest_first())
    return top.select("position", "id", "city", "temperature", "timestamp")


def latest_alerts(alerts: DataFrame, n: int = LATEST_ALERTS_N) -> DataFrame:
    top = newest(alerts.select("id", "city", "temperature", "alert_type", "timestamp"), n,
                 newest_first())
    return top.select("position", "id", "city", "temperature", "alert_type", "timestamp")


def temperature_trend(readings: DataFrame, n: int = TREND_N) -> DataFrame:
    """The newest `n` readings of all cities, numbered oldest first."""
    top = latest_readings(readings, n).drop("position")
    oldest_first = Window.orderBy(F.col("timestamp").asc(), F.col("id").asc())
    return top.withColumn("position", F.row_number().over(oldest_first).cast("int")) \
        .select("position", "id", "city", "temperature", "timestamp")


def recent_log(readings: DataFrame, n: int = RECENT_LOG_N) -> DataFrame:
    return latest_readings(readings, n).select("position", "city", "temperature", "timestamp")


def preview_alerts(alerts: DataFrame, n: int = PREVIEW_ALERTS_N) -> DataFrame:
    """Any `n` stored alerts; a plain limit, so only a few input splits are read."""
    return alerts.select("id", "city", "temperature", "alert_type", "timestamp").limit(n)


def metrics_by_city(metrics: DataFrame) -> DataFrame:
    """Every metrics row with its position in binary (UTF-8 byte) order of city."""
    ranked = sorted_positions(metrics, [F.col("city").cast("binary").asc()])
    return ranked.select("position", "city", "avg_temperature", "last_updated")


def total_readings(readings: DataFrame) -> DataFrame:
    return readings.agg(F.count(F.lit(1)).alias("total"))


def global_average(metrics: DataFrame) -> DataFrame:
    """Mean of the stored city averages (each city weighted equally), one decimal,
    halves to even; 0.0 without rows. The decimal mean keeps ten places."""
    m = F.avg("avg_temperature")
    return metrics.agg(F.coalesce(round_half_even(m, 1), F.lit(0.0)).alias("global_average"))


def active_alerts(alerts: DataFrame, cap: int = LATEST_ALERTS_N) -> DataFrame:
    """Alerts on the alert view: at most `cap`, so at most `cap` rows are read."""
    n = alerts.limit(cap).agg(F.count(F.lit(1)).alias("active_alerts"))
    return n.withColumn("has_alerts", F.col("active_alerts") > 0)


def dashboard_kpis(readings: DataFrame, metrics: DataFrame, alerts: DataFrame,
                   cap: int = LATEST_ALERTS_N) -> DataFrame:
    """total_readings, global_average, active_alerts, has_alerts in one row."""
    parts = [
        total_readings(readings).select(F.col("total").alias("total_readings"),
                                        F.lit(None).cast("double").alias("global_average"),
                                        F.lit(None).cast("bigint").alias("active_alerts")),
        global_average(metrics).select(F.lit(None).cast("bigint").alias("total_readings"),
                                       "global_average",
                                       F.lit(None).cast("bigint").alias("active_alerts")),
        active_alerts(alerts, cap).select(F.lit(None).cast("bigint").alias("total_readings"),
                                          F.lit(None).cast("double").alias("global_average"),
                                          "active_alerts"),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    one = union.agg(F.max("total_readings").alias("total_readings"),
                    F.max("global_average").alias("global_average"),
                    F.max("active_alerts").alias("active_alerts"))
    return one.withColumn("has_alerts", F.col("active_alerts") > 0)


def kpi_labels(kpis: DataFrame) -> DataFrame:
    return kpis.select(thousands(F.col("total_readings")).alias("total_label"),
                       one_decimal_celsius(F.col("global_average")).alias("average_label"),
                       F.col("active_alerts").cast("string").alias("alerts_label"))


def round_temperature(metrics: DataFrame) -> DataFrame:
    return metrics.select("city", round_half_even(F.col("avg_temperature"), 1).alias("rounded"))
