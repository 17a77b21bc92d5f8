"""Random payloads, decoded by Spark and by the plain-Python model, agree field by field."""

import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from messages import messages_df

import plain_model
from meteoflux.operators.messages import decode_messages

# Made-up payload values for the test: numbers of every kind, strings, other JSON types.
numbers = st.one_of(st.integers(-10**6, 10**13), st.floats(allow_nan=True, allow_infinity=True),
                    st.floats(-1000, 1000).map(lambda x: round(x, 3)))
values = st.one_of(st.none(), numbers, st.text(max_size=60), st.booleans(),
                   st.lists(st.integers(), max_size=2), st.dictionaries(st.text(max_size=3), st.integers(), max_size=1))
# A non-integer number as city comes back in Spark's own number text (1.0E7 for
# 10000000.0), which the model does not imitate, so cities are never floats here.
city_values = st.one_of(st.none(), st.integers(-10**6, 10**13), st.text(max_size=60),
                        st.booleans(), st.lists(st.integers(), max_size=2))
fields = st.fixed_dictionaries({}, optional={
    "city": city_values, "temperature": values, "timestamp": values, "City": values, "x": values})


def render(obj, style):
    text = json.dumps(obj, ensure_ascii=style % 2 == 0, allow_nan=True)
    if style == 3:
        return text[: max(1, len(text) // 2)]       # truncated
    if style == 4:
        return "[" + text + "]"                      # top-level array
    if style == 5:
        return text.encode("utf-8") + b"\xff"        # not valid UTF-8
    return text


payloads = st.one_of(st.tuples(fields, st.integers(0, 5)).map(lambda t: render(*t)),
                     st.text(max_size=40), st.just(""), st.none())


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payloads, min_size=1, max_size=40))
def test_random_payloads_match_the_model(spark, batch):
    got = {r["offset"]: r for r in decode_messages(messages_df(spark, batch)).collect()}
    for i, p in enumerate(batch):
        raw = p.encode("utf-8") if isinstance(p, str) else p
        want = plain_model.judge(raw)
        for c in ("city", "temperature", "epoch_seconds", "malformed", "event_time", "stored",
                  "reason", "alert_type"):
            assert same(got[i][c], want[c]), (p, c, got[i][c], want[c])
