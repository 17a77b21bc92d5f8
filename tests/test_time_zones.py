"""Results do not depend on the session time zone: stored times are UTC wall times."""

import pytest

from meteoflux.plans import logs, topic


def as_text(df):
    cols = [f"unix_micros({c})" if t == "timestamp" else f"cast({c} as string)" for c, t in df.dtypes]
    return sorted(map(tuple, df.selectExpr(*cols).collect()))


@pytest.mark.parametrize("query", [topic.event_time, topic.late_readings, topic.encode_payload,
                                   topic.partition_progress, topic.default_event_time,
                                   logs.format_event_time, logs.latest_readings])
def test_same_rows_in_any_session_zone(spark, small, query):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = as_text(query(spark, small))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = as_text(query(spark, small))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
