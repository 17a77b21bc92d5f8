"""A plain-Python model of message decoding and validation, used as the test oracle.

It follows the written rules directly, one message at a time, with the standard
library's JSON parser and decimal arithmetic; the library does the same work with
Spark expressions.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import ROUND_HALF_UP, Decimal

EPOCH = dt.datetime(1970, 1, 1)
MIN_US = -62135596800000000
MAX_US = 253402300799999999


def decode(value: bytes | None) -> str | None:
    return None if value is None else bytes(value).decode("utf-8", "replace")


def _number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def parse(payload: str | None):
    """(city, temperature, epoch_seconds, malformed)"""
    if payload is None or payload == "":
        return None, None, None, True
    try:
        obj = json.loads(payload)
    except (ValueError, RecursionError):
        return None, None, None, True
    if not isinstance(obj, dict):
        return None, None, None, True
    malformed = False
    city = obj.get("city")
    if city is None or isinstance(city, str):
        pass
    elif _number(city):
        city = str(city)
    else:
        city, malformed = None, True
    out = [city]
    for name in ("temperature", "timestamp"):
        v = obj.get(name)
        if v is None:
            out.append(None)
        elif _number(v):
            try:
                out.append(float(v))
            except OverflowError:
                out.append(math.copysign(math.inf, v))
        else:
            out.append(None)
            malformed = True
    return out[0], out[1], out[2], malformed


def event_time(epoch_seconds: float | None):
    if epoch_seconds is None or math.isnan(epoch_seconds) or math.isinf(epoch_seconds):
        return None
    us = int(epoch_seconds * 1000000.0)  # int() truncates toward zero
    if not MIN_US <= us <= MAX_US:
        return None
    return EPOCH + dt.timedelta(microseconds=us)


def stored(temperature: float | None):
    if temperature is None or math.isnan(temperature) or math.isinf(temperature):
        return None
    d = Decimal(repr(temperature))
    if abs(d) >= 1000:
        return None
    d = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return d if abs(d) <= Decimal("999.99") else None


def judge(value: bytes | None):
    """Everything about one message: dict of decoded fields, reason and alert."""
    payload = decode(value)
    city, temp, epoch, malformed = parse(payload)
    ts, st = event_time(epoch), stored(temp)
    if malformed:
        reason = "malformed"
    elif city is None:
        reason = "missing_city"
    elif len(city) > 50:
        reason = "city_too_long"
    elif temp is None:
        reason = "missing_temperature"
    elif st is None:
        reason = "bad_temperature"
    elif epoch is None:
        reason = "missing_timestamp"
    elif ts is None:
        reason = "bad_timestamp"
    else:
        reason = None
    alert = None
    if reason is None:
        alert = ("Extreme Heat Alert" if temp > 35.0 else "Freeze Alert" if temp < 0.0 else None)
    return {"payload": payload, "city": city, "temperature": temp, "epoch_seconds": epoch,
            "malformed": malformed, "event_time": ts, "stored": st, "reason": reason,
            "accepted": reason is None, "alert_type": alert}
