"""Queries over the stored reading log, alert log and metrics snapshot: serving views,
KPI figures and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.config import (LATEST_ALERTS_N, LATEST_READINGS_N, PREVIEW_ALERTS_N,
                              RECENT_LOG_N, TREND_N)
from meteoflux.functions.display import format_event_time as shown
from meteoflux.operators import diagnostics, metrics, views
from meteoflux.sources import tables


def _log(spark, folder):
    return tables.read_table(spark, folder, "reading_log")


def _alerts(spark, folder):
    return tables.read_table(spark, folder, "alert_log")


def _metrics(spark, folder):
    return tables.read_table(spark, folder, "city_metrics")


def scan_history(spark: SparkSession, folder: str) -> DataFrame:
    return tables.scan_history(spark, folder)


def read_or_empty(spark: SparkSession, folder: str, name: str = "reading_log") -> DataFrame:
    return tables.read_or_empty(spark, folder, name)


def city_averages(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.city_averages(_log(spark, folder))


def total_readings(spark: SparkSession, folder: str) -> DataFrame:
    return views.total_readings(tables.read_or_empty(spark, folder, "reading_log"))


def global_average(spark: SparkSession, folder: str) -> DataFrame:
    return views.global_average(tables.read_or_empty(spark, folder, "city_metrics"))


def active_alerts(spark: SparkSession, folder: str, cap: int = LATEST_ALERTS_N) -> DataFrame:
    return views.active_alerts(tables.read_or_empty(spark, folder, "alert_log"), cap)


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return views.dashboard_kpis(tables.read_or_empty(spark, folder, "reading_log"),
                                tables.read_or_empty(spark, folder, "city_metrics"),
                                tables.read_or_empty(spark, folder, "alert_log"))


def kpi_labels(spark: SparkSession, folder: str) -> DataFrame:
    return views.kpi_labels(dashboard_kpis(spark, folder))


def latest_readings(spark: SparkSession, folder: str, n: int = LATEST_READINGS_N) -> DataFrame:
    return views.latest_readings(_log(spark, folder), n)


def latest_alerts(spark: SparkSession, folder: str, n: int = LATEST_ALERTS_N) -> DataFrame:
    return views.latest_alerts(_alerts(spark, folder), n)


def temperature_trend(spark: SparkSession, folder: str, n: int = TREND_N) -> DataFrame:
    return views.temperature_trend(_log(spark, folder), n)


def recent_log(spark: SparkSession, folder: str, n: int = RECENT_LOG_N) -> DataFrame:
    return views.recent_log(_log(spark, folder), n)


def preview_alerts(spark: SparkSession, folder: str, n: int = PREVIEW_ALERTS_N) -> DataFrame:
    return views.preview_alerts(_alerts(spark, folder), n)


def metrics_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return views.metrics_by_city(_metrics(spark, folder))


def round_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return views.round_temperature(_metrics(spark, folder))


def format_event_time(spark: SparkSession, folder: str) -> DataFrame:
    return _log(spark, folder).select("id", shown(F.col("timestamp")).alias("shown_time"))


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.key_violations([("reading_log", _log(spark, folder), "id"),
                                       ("alert_log", _alerts(spark, folder), "id"),
                                       ("city_metrics", _metrics(spark, folder), "city")])


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.duplicate_readings(_log(spark, folder))


def city_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.city_spelling_variants(_log(spark, folder))


def metrics_drift(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.metrics_drift(_metrics(spark, folder), _log(spark, folder))


def city_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.city_alert_counts(_alerts(spark, folder))


# Reference SQL (DuckDB) stating what some of these queries return, over the stored
# tables registered as views under their own names. Tests compare the Spark results
# with them.

# Mean per city in integer hundredths, rounded half away from zero to six places.
MEAN_TEMPERATURE_PER_CITY_SQL = """
SELECT city,
       CAST(CAST(sign(s) * ((abs(s) * 20000 + n) // (2 * n)) AS DECIMAL(18,0)) * 0.000001
            AS DECIMAL(9,6)) AS avg_temperature
FROM (SELECT city, CAST(sum(temperature) * 100 AS HUGEINT) AS s, count(*) AS n
      FROM reading_log GROUP BY city)
"""

READING_COUNT_SQL = "SELECT count(*) AS total FROM reading_log"

MEAN_OF_CITY_MEANS_SQL = """
SELECT coalesce(CAST(round_even(avg(avg_temperature) * 10, 0) / 10 AS DOUBLE), 0.0) AS global_average
FROM city_metrics
"""

CAPPED_ALERT_COUNT_SQL = """
SELECT least(count(*), 20) AS active_alerts, least(count(*), 20) > 0 AS has_alerts FROM alert_log
"""

SERVING_FIGURES_SQL = """
SELECT (SELECT count(*) FROM reading_log) AS total_readings,
       (SELECT coalesce(CAST(round_even(avg(avg_temperature) * 10, 0) / 10 AS DOUBLE), 0.0)
        FROM city_metrics) AS global_average,
       (SELECT least(count(*), 20) FROM alert_log) AS active_alerts,
       (SELECT least(count(*), 20) > 0 FROM alert_log) AS has_alerts
"""

SERVING_FIGURE_LABELS_SQL = """
SELECT format('{:,}', total_readings) AS total_label,
       printf('%.1f C', global_average) AS average_label,
       CAST(active_alerts AS VARCHAR) AS alerts_label
FROM (""" + SERVING_FIGURES_SQL + ")"

NEWEST_50_READINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, id DESC) AS INTEGER) AS position,
       id, city, temperature, timestamp
FROM reading_log ORDER BY timestamp DESC, id DESC LIMIT 50
"""

NEWEST_20_ALERTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, id DESC) AS INTEGER) AS position,
       id, city, temperature, alert_type, timestamp
FROM alert_log ORDER BY timestamp DESC, id DESC LIMIT 20
"""

NEWEST_30_OLDEST_FIRST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY timestamp, id) AS INTEGER) AS position,
       id, city, temperature, timestamp
FROM (SELECT * FROM reading_log ORDER BY timestamp DESC, id DESC LIMIT 30)
"""

NEWEST_20_LOG_LINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, id DESC) AS INTEGER) AS position,
       city, temperature, timestamp
FROM reading_log ORDER BY timestamp DESC, id DESC LIMIT 20
"""

METRICS_IN_CITY_BYTE_ORDER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY encode(city)) AS INTEGER) AS position,
       city, avg_temperature, last_updated
FROM city_metrics
"""

CITY_MEAN_TO_ONE_DECIMAL_SQL = """
SELECT city, CAST(round_even(avg_temperature, 1) AS DOUBLE) AS rounded FROM city_metrics
"""

WHOLE_SECOND_TIMES_SQL = """
SELECT id, strftime(timestamp, '%Y-%m-%d %H:%M:%S') AS shown_time FROM reading_log
"""

WHOLE_READING_LOG_SQL = "SELECT id, city, temperature, timestamp FROM reading_log"

BROKEN_KEYS_SQL = """
SELECT 'reading_log' AS table_name, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM reading_log GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'alert_log', CAST(id AS VARCHAR), count(*) FROM alert_log
GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'city_metrics', city, count(*) FROM city_metrics
GROUP BY city HAVING city IS NULL OR count(*) > 1
"""

REPEATED_READINGS_SQL = """
SELECT city, temperature, timestamp, count(*) AS copies, list(id ORDER BY id) AS ids
FROM reading_log GROUP BY city, temperature, timestamp HAVING count(*) > 1
"""

ALERTS_PER_CITY_AND_TYPE_SQL = """
SELECT city, alert_type, count(*) AS alerts, max(timestamp) AS latest
FROM alert_log GROUP BY city, alert_type
"""

STORED_VERSUS_RECOMPUTED_SQL = """
WITH r AS (
  SELECT city, CAST(CAST(sign(s) * ((abs(s) * 20000 + n) // (2 * n)) AS DECIMAL(18,0)) * 0.000001
                    AS DECIMAL(9,6)) AS recomputed_avg, n AS readings
  FROM (SELECT city, CAST(sum(temperature) * 100 AS HUGEINT) AS s, count(*) AS n
        FROM reading_log GROUP BY city))
SELECT coalesce(m.city, r.city) AS city, m.avg_temperature AS stored_avg, r.recomputed_avg,
       coalesce(r.readings, 0) AS readings
FROM city_metrics m FULL OUTER JOIN r ON m.city = r.city
WHERE m.city IS NULL OR r.city IS NULL OR m.avg_temperature <> r.recomputed_avg
"""

# Normal form: NFC, white space runs (any Unicode white space) to one space, trimmed,
# lower case.
SPELLING_VARIANTS_SQL = """
WITH c AS (
  SELECT city, count(*) AS readings,
         lower(trim(regexp_replace(nfc_normalize(city),
               '[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+',
               ' ', 'g'))) AS normal_form
  FROM reading_log GROUP BY city)
SELECT city, normal_form, readings FROM c
WHERE normal_form IN (SELECT normal_form FROM c GROUP BY normal_form HAVING count(*) > 1)
"""

# The rebuilt metrics snapshot, stamped with the default as_of of `replace_metrics`.
REBUILT_METRICS_SQL = MEAN_TEMPERATURE_PER_CITY_SQL.replace(
    "AS DECIMAL(9,6)) AS avg_temperature",
    "AS DECIMAL(9,6)) AS avg_temperature, TIMESTAMP '2024-03-01 00:00:00' AS last_updated")
