"""Build small message tables for tests."""

from __future__ import annotations

import datetime as dt

from meteoflux.schemas import MESSAGE

BROKER_T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def message_rows(payloads, partition=0, first_offset=0, topic="wx.readings.raw", broker=None):
    out = []
    for i, p in enumerate(payloads):
        value = None if p is None else (p.encode("utf-8") if isinstance(p, str) else bytes(p))
        ts = broker[i] if broker else BROKER_T0 + dt.timedelta(seconds=i)
        out.append((None, value, topic, partition, first_offset + i, ts, 0))
    return out


def messages_df(spark, payloads, **kw):
    return spark.createDataFrame(message_rows(payloads, **kw), MESSAGE)


def write_messages(spark, rows, path):
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.parquet(path)
