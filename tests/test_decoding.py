"""Payload decoding and validation: the edge cases, and every message of the stored
topic tables against a plain-Python model of the same rules."""

import datetime as dt
import math
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from messages import messages_df

import plain_model
from meteoflux.operators.messages import decode_messages, judged_positions
from meteoflux.sources.tables import read_table

# (payload, stored temperature or None, alert or None, reject reason or None)
EDGES = [
    ('{"city":"A","temperature":21.5,"timestamp":1700000000.25}', "21.50", None, None),
    ('{"city":"A","temperature":35.0,"timestamp":1700000000}', "35.00", None, None),
    ('{"city":"A","temperature":35.1,"timestamp":1700000000}', "35.10", "Extreme Heat Alert", None),
    ('{"city":"A","temperature":0.0,"timestamp":1700000000}', "0.00", None, None),
    ('{"city":"A","temperature":-0.0,"timestamp":1700000000}', "0.00", None, None),
    ('{"city":"A","temperature":-0.1,"timestamp":1700000000}', "-0.10", "Freeze Alert", None),
    ('{"city":"A","temperature":35.004,"timestamp":1700000000}', "35.00", "Extreme Heat Alert", None),
    ('{"city":"A","temperature":-0.004,"timestamp":1700000000}', "0.00", "Freeze Alert", None),
    ('{"city":"A","temperature":2.675,"timestamp":1700000000}', "2.68", None, None),
    ('{"city":"A","temperature":21,"timestamp":1700000000,"x":1}', "21.00", None, None),
    ('{"city":7,"temperature":1.0,"timestamp":1700000000}', "1.00", None, None),
    ('{"city":"A","temperature":999.994,"timestamp":1700000000}', "999.99", "Extreme Heat Alert", None),
    ('{"city":"A","temperature":999.995,"timestamp":1700000000}', None, None, "bad_temperature"),
    ('{"city":"A","temperature":NaN,"timestamp":1700000000}', None, None, "bad_temperature"),
    ('{"city":"A","temperature":Infinity,"timestamp":1700000000}', None, None, "bad_temperature"),
    ('{"city":"A","temperature":"21.5","timestamp":1700000000}', None, None, "malformed"),
    ('{"city":"A","temperature":"NaN","timestamp":1700000000}', None, None, "malformed"),
    ('{"city":true,"temperature":1.0,"timestamp":1700000000}', None, None, "malformed"),
    ('{"city":{"a":1},"temperature":1.0,"timestamp":1700000000}', None, None, "malformed"),
    ('{"city":"A","timestamp":1700000000}', None, None, "missing_temperature"),
    ('{"City":"A","temperature":1.0,"timestamp":1700000000}', None, None, "missing_city"),
    ('{"city":"A","temperature":1.0}', None, None, "missing_timestamp"),
    ('{"city":"A","temperature":1.0,"timestamp":null}', None, None, "missing_timestamp"),
    ('{"city":"A","temperature":1.0,"timestamp":NaN}', None, None, "bad_timestamp"),
    ('{"city":"A","temperature":1.0,"timestamp":1700000000000}', None, None, "bad_timestamp"),
    ('{}', None, None, "missing_city"),
    ('not json', None, None, "malformed"),
    ('[{"city":"A","temperature":1.0,"timestamp":1}]', None, None, "malformed"),
    ('{"city":"A","temperature":1.0,', None, None, "malformed"),
    ('{"city":"A","temperature":1.0,"timestamp":1700000000} junk', None, None, "malformed"),
    ('{"city":"A","temperature":1.0,"timestamp":1700000000}\n ', "1.00", None, None),
    ("{'city':'A','temperature':1.0,'timestamp':1700000000}", None, None, "malformed"),
    ('{"city":"A","temperature":1.0,"timestamp":1}{"city":"B"}', None, None, "malformed"),
    ('{"city":"A","temperature":1.0,"timestamp":1} , }', None, None, "malformed"),
    ('{"city":"A","temperature":1.0,"timestamp":1}], [{"x":1}', None, None, "malformed"),
    ('{"city":"A","temperature":1.0,"timestamp":1},"last":1}, {"x":{}}', None, None, "malformed"),
    ('{"city":true,"temperature":NaN,"timestamp":1700000000}', None, None, "malformed"),
    ('{"city":{"a":1},"temperature":NaN,"timestamp":1700000000}', None, None, "malformed"),
    ('{"city":true,"temperature":1.0,"timestamp":1,"x":1,"x":2}', None, None, "malformed"),
    ('{"city":"A","temperature":"NaN","timestamp":NaN}', None, None, "malformed"),
    ('{"city":"A}","temperature":1.0,"timestamp":1700000000,"x":{}}', "1.00", None, None),
    ('', None, None, "malformed"),
    (None, None, None, "malformed"),
    ('{"city":"' + "x" * 50 + '","temperature":1.0,"timestamp":1700000000}', "1.00", None, None),
    ('{"city":"' + "x" * 51 + '","temperature":1.0,"timestamp":1700000000}', None, None, "city_too_long"),
    ('{"city":"","temperature":1.0,"timestamp":1700000000}', "1.00", None, None),
    ('{"city":"  Zürich\\t","temperature":-5,"timestamp":1700000000}', "-5.00", "Freeze Alert", None),
]


def test_edge_payloads(spark):
    df = decode_messages(messages_df(spark, [e[0] for e in EDGES]))
    got = {r["offset"]: r for r in df.collect()}
    for i, (payload, stored, alert, reason) in enumerate(EDGES):
        r = got[i]
        assert r["reason"] == reason, payload
        assert r["accepted"] == (reason is None)
        if reason is None:
            assert r["stored"] == Decimal(stored), payload
            assert r["alert_type"] == alert, payload


def test_partial_fields_survive(spark):
    r = decode_messages(messages_df(
        spark, ['{"city":"A","temperature":"21.5","timestamp":1700000000}'])).first()
    assert r["malformed"] and r["city"] == "A" and r["temperature"] is None
    assert r["epoch_seconds"] == 1700000000.0


def test_event_time_truncates_to_microseconds(spark):
    r = decode_messages(messages_df(
        spark, ['{"city":"A","temperature":1,"timestamp":1700000000.25}',
                '{"city":"A","temperature":1,"timestamp":1709251505.6202881}'])).orderBy("offset").collect()
    assert r[0]["event_time"] == dt.datetime(2023, 11, 14, 22, 13, 20, 250000)
    us = int(1709251505.6202881 * 1000000.0)
    assert r[1]["event_time"] == dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)


def test_invalid_utf8_becomes_replacement_characters(spark):
    raw = b'{"city":"A\xff","temperature":1,"timestamp":1}'
    r = decode_messages(messages_df(spark, [raw])).first()
    assert r["payload"] == raw.decode("utf-8", "replace")
    assert r["city"] == "A�"


def _model_rows(folder):
    table = pq.read_table(f"{folder}/weather_messages.parquet",
                          columns=["topic", "partition", "offset", "value"]).to_pylist()
    return {(r["topic"], r["partition"], r["offset"]): plain_model.judge(r["value"]) for r in table}


def _same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_every_stored_message_matches_model(spark, request, which):
    folder = request.getfixturevalue(which)
    cols = ["payload", "city", "temperature", "epoch_seconds", "malformed", "event_time",
            "stored", "reason", "accepted", "alert_type"]
    want = _model_rows(folder)
    got = {(r["topic"], r["partition"], r["offset"]): r for r in
           judged_positions(read_table(spark, folder, "weather_messages"), cols).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        for c in cols:
            assert _same(got[k][c], w[c]), (k, c, got[k][c], w[c])
