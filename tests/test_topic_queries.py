"""Queries over the stored topic messages, checked against the plain-Python model."""

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest

import plain_model
from meteoflux.functions.payloads import ntz_micros
from meteoflux.operators.messages import judged_positions
from meteoflux.plans import topic
from meteoflux.sources.tables import read_table


def model(folder):
    t = pq.read_table(f"{folder}/weather_messages.parquet").to_pylist()
    out = {}
    for r in t:
        j = plain_model.judge(r["value"])
        j.update(broker=r["timestamp"].replace(tzinfo=None), value=r["value"])
        out[(r["topic"], r["partition"], r["offset"])] = j
    return out


@pytest.fixture(scope="module")
def small_model(small):
    return model(small)


def test_filter_and_classify(spark, small, small_model):
    hot = {k for k, j in small_model.items() if j["accepted"] and j["alert_type"]}
    got = {(r[0], r[1], r[2]) for r in topic.filter_anomalies(spark, small).collect()}
    assert got == hot
    labels = {(r["topic"], r["partition"], r["offset"]): (r["alert_type"], r["temperature"])
              for r in topic.classify_alerts(spark, small).collect()}
    want = {k: (j["alert_type"], j["stored"]) for k, j in small_model.items() if j["accepted"]}
    assert labels == want


def test_reason_counts_and_progress(spark, small, small_model):
    got = {r["reason"]: r["messages"] for r in topic.quarantine_reason_counts(spark, small).collect()}
    assert got == dict(Counter(j["reason"] for j in small_model.values() if j["reason"]))
    progress = {(r["topic"], r["partition"]): r for r in topic.partition_progress(spark, small).collect()}
    for (t, p), r in progress.items():
        mine = {k: j for k, j in small_model.items() if k[:2] == (t, p)}
        assert r["messages"] == len(mine)
        assert r["accepted"] == sum(j["accepted"] for j in mine.values())
        assert r["first_offset"] == min(k[2] for k in mine)
        assert r["last_offset"] == max(k[2] for k in mine)
    assert sum(r["messages"] for r in progress.values()) == len(small_model)


def test_late_readings(spark, small, small_model):
    got = {(r[0], r[1], r[2]): r["lag_seconds"] for r in topic.late_readings(spark, small).collect()}
    want = {}
    for k, j in small_model.items():
        if j["accepted"]:
            lag = j["broker"] - j["event_time"]
            if lag > dt.timedelta(hours=1):
                want[k] = lag / dt.timedelta(microseconds=1) / 1e6
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-6 for k in got)


def test_default_event_time(spark, small, small_model):
    as_of = "2024-03-31 23:59:59"
    got = {(r[0], r[1], r[2]): (r["event_time"], r["defaulted"])
           for r in topic.default_event_time(spark, small, as_of).collect()}
    fixed = dt.datetime(2024, 3, 31, 23, 59, 59)
    assert got == {k: (j["event_time"] or fixed, j["event_time"] is None) for k, j in small_model.items()}


def test_to_stored_types_covers_every_temperature(spark, small, small_model):
    got = {(r[0], r[1], r[2]): r["stored"] for r in topic.to_stored_types(spark, small).collect()}
    assert got == {k: j["stored"] for k, j in small_model.items() if j["temperature"] is not None}


def test_assign_ids_laws(spark, small):
    last = read_table(spark, small, "reading_log").agg({"id": "max"}).first()[0]
    rows = topic.assign_ids(spark, small).collect()
    ids = [r["id"] for r in rows]
    assert len(ids) == len(set(ids)) and min(ids) > last
    by_part = {}
    for r in sorted(rows, key=lambda r: (r["partition"], r["offset"])):
        by_part.setdefault(r["partition"], []).append(r["id"])
    assert all(v == sorted(v) for v in by_part.values())
    again = {(r[0], r[1], r[2]): r["id"] for r in topic.assign_ids(spark, small).collect()}
    assert again == {(r[0], r[1], r[2]): r["id"] for r in rows}


def test_encode_and_publish_round_trip(spark, small):
    log = read_table(spark, small, "reading_log")
    msgs = topic.publish_readings(spark, small)
    assert msgs.where("key IS NOT NULL").count() == 0
    assert {r[0] for r in msgs.select("topic").distinct().collect()} == {"wx.readings.raw"}
    framed = msgs.selectExpr("CAST(NULL AS binary) AS key", "value", "topic",
                             "0 AS partition", "monotonically_increasing_id() AS offset",
                             "TIMESTAMP'2024-03-01 00:00:00' AS timestamp", "0 AS timestampType")
    back = judged_positions(framed, ["accepted", "city", "stored", "event_time"])
    assert back.where("NOT accepted").count() == 0
    want = Counter((r["city"], r["temperature"], ntz) for r, ntz in
                   ((r, r["timestamp"]) for r in log.collect()))
    got = Counter((r["city"], r["stored"], r["event_time"]) for r in back.collect())
    # Times come back within one microsecond.
    assert sum(got.values()) == sum(want.values())
    exact = got & want
    rest_got, rest_want = got - exact, want - exact
    for (c, t, ts), n in rest_got.items():
        near = [k for k in rest_want if k[:2] == (c, t) and abs(k[2] - ts) <= dt.timedelta(microseconds=1)]
        assert near, (c, t, ts)
    enc = topic.encode_payload(spark, small)
    assert enc.count() == log.count()
    assert enc.select("id").distinct().count() == log.count()
    assert log.select(ntz_micros(log["timestamp"])).count() == log.count()


def test_two_decoded_inputs_can_be_joined(spark, small):
    a = topic.validate_readings(spark, small)
    b = topic.classify_alerts(spark, small)
    assert a.join(b, ["topic", "partition", "offset"]).count() == a.where("accepted").count()
