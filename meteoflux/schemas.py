"""Fixed schemas of the wire format and of the stored tables. Nothing is inferred."""

from pyspark.sql import types as T

# Rows as a stream reader of the topic returns them.
MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# JSON payload fields; `timestamp` is fractional epoch seconds. `_corrupt` receives the
# raw text of a payload that does not fit.
CORRUPT_FIELD = "_corrupt"
PAYLOAD_DDL = f"city string, temperature double, timestamp double, {CORRUPT_FIELD} string"

READING_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("temperature", T.DecimalType(5, 2)),
    T.StructField("timestamp", T.TimestampNTZType()),
])

ALERT_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("temperature", T.DecimalType(5, 2)),
    T.StructField("alert_type", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])

CITY_METRICS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("avg_temperature", T.DecimalType(9, 6)),
    T.StructField("last_updated", T.TimestampNTZType()),
])

POSITION = ["topic", "partition", "offset"]

POSITIONS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

# Accepted readings of a batch, as running tables summarise them.
ACCEPTED = T.StructType(POSITIONS.fields + [
    T.StructField("city", T.StringType()),
    T.StructField("temperature", T.DecimalType(5, 2)),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("broker_time", T.TimestampType()),
])

ALERT_NOTICES = T.StructType([
    T.StructField("notice_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.LongType()),
    T.StructField("offset", T.LongType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])

# Readings and alerts appended by the ingest job keep their source position.
APPENDED_READING = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
     T.StructField("offset", T.LongType())] + READING_LOG.fields)

APPENDED_ALERT = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
     T.StructField("offset", T.LongType())] + ALERT_LOG.fields)

QUARANTINE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("reason", T.StringType()),
])

# Running state of the per-city average: exact sum of stored temperatures and count.
CITY_STATE = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("temperature_sum", T.DecimalType(38, 2)),
    T.StructField("readings", T.LongType()),
])

# Offset ranges [first_offset, last_offset] of a partition already seen by the ingest job.
SEEN_RANGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("first_offset", T.LongType()),
    T.StructField("last_offset", T.LongType()),
])

TABLES = {
    "reading_log": READING_LOG,
    "alert_log": ALERT_LOG,
    "city_metrics": CITY_METRICS,
    "weather_messages": MESSAGE,
}
