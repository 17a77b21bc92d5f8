"""Defaults of the telemetry job; every one of them is also a function argument."""

# Alert thresholds, both strict: a reading alerts above HEAT_ABOVE or below FREEZE_BELOW.
HEAT_ABOVE = 35.0
FREEZE_BELOW = 0.0

# Alert labels as stored in the alert log.
HEAT_LABEL = "Extreme Heat Alert"
FREEZE_LABEL = "Freeze Alert"

# Serving view sizes: latest readings, latest alerts, trend series, raw log panel,
# ad hoc alert preview.
LATEST_READINGS_N = 50
LATEST_ALERTS_N = 20
TREND_N = 30
RECENT_LOG_N = 20
PREVIEW_ALERTS_N = 10

# Longest city string the logs accept, in Unicode code points.
MAX_CITY_LENGTH = 50

# Default topic that readings are published to.
DEFAULT_TOPIC = "wx.readings.raw"

# Stored table names.
MESSAGES = "weather_messages"
READING_LOG = "reading_log"
ALERT_LOG = "alert_log"
CITY_METRICS = "city_metrics"

# A small side of a join is broadcast only when it has at most this many rows.
BROADCAST_ROW_LIMIT = 200_000
