"""Figures that the ingest job keeps up to date, and repaired messages, against plain Python.
All payloads are made up."""

import datetime as dt
import json
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import plain_model
import pytest
from compare import assert_same, rows
from messages import BROKER_T0, message_rows

from meteoflux.plans import sensors
from meteoflux.schemas import ALERT_NOTICES, MESSAGE
from meteoflux.streaming import ingest, running
from meteoflux.streaming.store import open_store

HOUR = dt.timedelta(hours=1)
TABLES = (running.HOURLY_SUMS, running.alert_slots(6), running.TEMPERATURE_COUNTS, running.DUE_NOTICES)


def mean(values):
    return (sum(values) / len(values)).quantize(Decimal("0.000001"), ROUND_HALF_UP)


@pytest.fixture(scope="module")
def messages():
    rng = random.Random(3)
    payloads = [json.dumps({"city": rng.choice("AAB"), "temperature": round(rng.uniform(-15, 50), 1),
                            "timestamp": 1709251200.0 + rng.randrange(4 * 86400) + rng.choice([0, .5])})
                for _ in range(150)] + ["{}"]
    return message_rows(payloads) + message_rows(payloads[:9])  # some landed twice


@pytest.mark.parametrize("batches", [1, 3, 7])
def test_running_tables_equal_a_plain_count(spark, scratch, messages, batches, monkeypatch):
    monkeypatch.setattr(ingest, "PARTS_TO_MERGE", 2)
    store = open_store(spark, scratch)
    store.seed(None, None)
    job = ingest.IngestJob(store, keep_rows=False, tables=TABLES)
    mixed = random.Random(batches).sample(messages, len(messages))
    for b in range(batches):
        job.process_batch(spark.createDataFrame(mixed[b::batches], MESSAGE), b)
    hourly, slots, counts, due = (store.running_table(t) for t in TABLES)
    found = [(m, plain_model.judge(m[1])) for m in {m[4]: m for m in messages}.values()]
    found = [(m, r) for m, r in found if r["accepted"]]
    rolling, shares = [], []
    for city in "AB":
        own = [r for _, r in found if r["city"] == city]
        for hour in {r["event_time"].replace(minute=0, second=0, microsecond=0) for r in own}:
            span = [r["stored"] for r in own if hour - 23 * HOUR <= r["event_time"] < hour + HOUR]
            rolling.append((city, hour, mean(span), len(span)))
        values = sorted(r["stored"] for r in own)
        shares.append((city, len(own), *(values[-(-len(own) * p // 100) - 1] for p in (5, 50, 95))))
    assert rows(running.rolling_averages(hourly).collect()) == rows(rolling)
    assert rows(running.percentiles(counts, {"a": 5, "b": 50, "c": 95}).collect()) == rows(shares)
    episodes = []
    for key in {(r["city"], r["alert_type"]) for _, r in found if r["alert_type"]}:
        for r in sorted((r for _, r in found if (r["city"], r["alert_type"]) == key),
                        key=lambda r: r["event_time"]):
            if not episodes or episodes[-1][0] != key or r["event_time"] - episodes[-1][1][-1][0] >= 6 * HOUR:
                episodes.append((key, []))
            episodes[-1][1].append((r["event_time"], r["stored"]))
    assert rows(running.join_episodes(slots, 6).collect()) == rows(
        (*key, e[0][0], e[-1][0], len(e), (max if "Heat" in key[1] else min)(t for _, t in e))
        for key, e in episodes)
    alerts = [(m, r) for m, r in found if r["alert_type"]]
    delays = [-1, 0, 600, 601, None]
    notices = [(i, m[2], m[3], m[4], r["alert_type"], m[5] + dt.timedelta(seconds=delays[i % 5]))
               for i, (m, r) in enumerate(alerts) if i % 5 < 4]
    late = running.without_notice(due, spark.createDataFrame(notices, ALERT_NOTICES), 10).collect()
    assert sorted(r["offset"] for r in late) == sorted(
        m[4] for i, (m, _) in enumerate(alerts) if i % 5 not in (1, 2))
    assert min(r["due_by"] for r in late).replace(tzinfo=None) >= BROKER_T0.replace(tzinfo=None)


def mended(value):
    """The message value with the three faults mended, or None if it is no object."""
    try:
        fields = json.loads(plain_model.decode(value) or "")
    except ValueError:
        return None
    if not isinstance(fields, dict):
        return None
    out = {}
    for name in ("city", "temperature", "timestamp"):
        alike = [k for k in fields if k.lower() == name]
        if name in fields or len(alike) == 1:
            x = out[name] = fields[name] if name in fields else fields[alike[0]]
            if name != "city" and isinstance(x, str) and re.fullmatch(
                    r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", x):
                out[name] = float(x)
    time = out.get("timestamp")
    if isinstance(time, (int, float)) and abs(time) < 1e18 and plain_model.event_time(float(time)) is None:
        out["timestamp"] = int(time * 1000.0) / 1e6
    return json.dumps(out).encode()


def test_sensor_checks_equal_their_sql(spark, small, odd):
    for folder in (small, odd):
        assert_same(sensors.unusual_readings(spark, folder), folder, sensors.FAR_FROM_OTHERS_AT_THAT_HOUR_SQL)
        assert_same(sensors.stuck_sensors(spark, folder), folder, sensors.LONGEST_EQUAL_RUNS_SQL)
